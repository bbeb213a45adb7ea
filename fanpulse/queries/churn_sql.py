"""DuckDB reference SQL for the churn queries."""

from fanpulse.queries.common_sql import (
    KNOWN_FAN_SNAPSHOTS,
    LAST_WEEK,
    STORED_SNAPSHOTS,
    TIER_EXPR,
    build_churn_rule_sql,
)

_CHURN_RULE_RESULTS = build_churn_rule_sql(STORED_SNAPSHOTS)

RISK_THRESHOLD = f"""
SELECT week, count(score) AS n_scored, quantile_cont(score, 0.25) AS risk_threshold, count(*) FILTER (is_low) AS n_low
FROM {_CHURN_RULE_RESULTS} GROUP BY week
"""

LOW_SCORE_GATE = (
    f"SELECT fan_id, week, score AS engagement_score, is_low FROM {_CHURN_RULE_RESULTS}"
)

LOOKUP_STREAK = f"SELECT fan_id, week, score AS engagement_score, is_declining FROM {_CHURN_RULE_RESULTS} WHERE week = {LAST_WEEK}"

CHURN_FLAGS = (
    f"SELECT fan_id, week, is_declining, is_low, at_risk FROM {_CHURN_RULE_RESULTS}"
)

ASSEMBLE_SNAPSHOT = f"SELECT fan_id, week, score AS engagement_score, {TIER_EXPR} AS tier, at_risk FROM {_CHURN_RULE_RESULTS}"

DECLINE_STREAK = f"""
WITH steps AS (
    SELECT s.fan_id, s.week, s.score, coalesce(s.score < p.score, false) AS dropped
    FROM {STORED_SNAPSHOTS} s LEFT JOIN {STORED_SNAPSHOTS} p ON p.fan_id = s.fan_id AND p.week = s.week - 1
)
SELECT s.fan_id, s.week, s.week - max(p.week) AS streak_weeks,
       CASE WHEN s.dropped THEN arg_max(p.score, p.week) - s.score ELSE 0 END AS points_lost,
       s.week - max(p.week) >= 3 AS is_declining
FROM steps s JOIN steps p ON p.fan_id = s.fan_id AND p.week <= s.week AND NOT p.dropped
GROUP BY s.fan_id, s.week, s.score, s.dropped
"""

SUSTAINED_LOW_FLAGS = f"""
WITH tested AS (
    SELECT *, count(*) FILTER (is_low) OVER (PARTITION BY fan_id ORDER BY week) AS low_so_far FROM {_CHURN_RULE_RESULTS}
)
SELECT t.fan_id, t.week, t.at_risk AS rule_fired, min(u.week) IS NOT NULL AS at_risk, min(u.week) AS flagged_since
FROM tested t LEFT JOIN tested u
  ON u.fan_id = t.fan_id AND u.at_risk AND u.week <= t.week AND t.low_so_far - u.low_so_far = t.week - u.week
GROUP BY t.fan_id, t.week, t.at_risk
"""

RISK_EPISODES = f"""
WITH episodes AS (
    SELECT fan_id, min(week) AS start_week, max(week) AS end_week, count(*)::INT AS n_weeks, min(score) AS lowest_score
    FROM (SELECT *, week - row_number() OVER (PARTITION BY fan_id ORDER BY week) AS run FROM {STORED_SNAPSHOTS} WHERE flagged)
    GROUP BY fan_id, run
)
SELECT e.fan_id, (row_number() OVER (PARTITION BY e.fan_id ORDER BY start_week))::INT AS episode_no,
       start_week, end_week, n_weeks, lowest_score,
       CASE WHEN end_week = {LAST_WEEK} THEN 'open' WHEN s.week IS NULL THEN 'unobserved' ELSE 'cleared' END AS ending
FROM episodes e LEFT JOIN stored_snapshots s ON s.fan_id = e.fan_id AND s.week = end_week + 1
"""

AT_RISK_LIST_CHANGES = f"""
SELECT fan_id,
       CASE WHEN c.flagged AND p.flagged THEN 'stayed' WHEN c.flagged THEN 'joined'
            WHEN c.week IS NULL THEN 'unobserved' ELSE 'cleared' END AS change_kind,
       p.score AS previous_score, c.score AS current_score
FROM (SELECT * FROM {STORED_SNAPSHOTS} WHERE week = {LAST_WEEK}) c
FULL JOIN (SELECT * FROM {STORED_SNAPSHOTS} WHERE week = {LAST_WEEK} - 1) p USING (fan_id)
WHERE c.flagged OR p.flagged
"""

UNFLAGGED_SURVIVAL = f"""
WITH spans AS (
    SELECT plan_tier, coalesce(min(week) FILTER (flagged), max(week)) - min(week) + 1 AS duration_weeks,
           bool_or(flagged) AS ever_flagged
    FROM {KNOWN_FAN_SNAPSHOTS} GROUP BY fan_id, plan_tier
), endings AS (
    SELECT plan_tier, duration_weeks,
           (sum(count(*)) OVER (PARTITION BY plan_tier ORDER BY duration_weeks DESC))::BIGINT AS n_exposed,
           count(*) FILTER (ever_flagged) AS n_flagged, count(*) FILTER (NOT ever_flagged) AS n_censored
    FROM spans GROUP BY plan_tier, duration_weeks
)
SELECT *, product(1 - n_flagged / n_exposed) OVER (PARTITION BY plan_tier ORDER BY duration_weeks) AS survival
FROM endings
"""
