"""SQL implementations of the report queries."""

from fanpulse.queries.common_sql import (
    COHORT_EXPR,
    KNOWN_FAN_SNAPSHOTS,
    LAST_WEEK,
    STORED_SNAPSHOTS,
)
from fanpulse.queries.storage_sql import COERCE_FLAGS, SCAN_SNAPSHOT_CSV, SCAN_TABLE

_SCORE_DELTA_EXPR = "score - lag(score) OVER (PARTITION BY fan_id ORDER BY week)"
_TIERS = "['Dormant', 'Cooling', 'Engaged', 'Super Fan']"


def _build_tier_distribution_sql(snapshots_sql: str) -> str:
    return f"""
    SELECT week, tier, count(*) AS n_rows, (row_number() OVER (ORDER BY count(*) DESC, tier))::INT AS list_position
    FROM (SELECT * FROM ({snapshots_sql}) QUALIFY week = max(week) OVER ())
    WHERE tier IS NOT NULL GROUP BY week, tier
    """


def _build_tier_transitions_sql(snapshots_sql: str) -> str:
    return f"""(
        SELECT s.*, p.tier AS from_tier
        FROM {snapshots_sql} s JOIN stored_snapshots p ON p.fan_id = s.fan_id AND p.week = s.week - 1
        WHERE s.tier IN {_TIERS} AND p.tier IN {_TIERS}
    )"""


SCORE_DELTA = f"SELECT fan_id, week, score AS engagement_score, {_SCORE_DELTA_EXPR} AS score_delta FROM {STORED_SNAPSHOTS}"

SCORE_TREND_VOLATILITY = f"""
SELECT t.fan_id, t.week, count(s.score)::INT AS n_scores, avg(s.score) AS mean_score,
       CASE WHEN count(s.score) > 1 THEN regr_slope(s.score, s.week) END AS trend, stddev_samp(s.score) AS volatility
FROM stored_snapshots t JOIN {STORED_SNAPSHOTS} s ON s.fan_id = t.fan_id AND s.week BETWEEN t.week - 5 AND t.week
GROUP BY t.fan_id, t.week
"""

SCORE_BY_PLAN = f"""
SELECT week, plan_tier, avg(score) AS avg_engagement_score, count(*) AS n_fans FROM {KNOWN_FAN_SNAPSHOTS} GROUP BY week, plan_tier
"""

LATEST_WEEK = f"{SCAN_TABLE} WHERE week = {LAST_WEEK}"

ATTACH_FAN_ATTRIBUTES = f"""
SELECT s.*, tenure_years, plan_tier, is_planted_churn FROM ({SCAN_TABLE}) s JOIN ({COERCE_FLAGS}) f USING (fan_id)
"""

AT_RISK_CURRENT = f"""
SELECT fan_id, score AS engagement_score, tier, row_number() OVER (ORDER BY score NULLS LAST, fan_id) AS list_position
FROM {STORED_SNAPSHOTS} WHERE flagged AND week = {LAST_WEEK}
"""

FAN_DRILLDOWN = f"""
SELECT fan_id, week, score AS engagement_score, {_SCORE_DELTA_EXPR} AS score_delta, flagged AS at_risk,
       labelled AS is_planted_churn
FROM {KNOWN_FAN_SNAPSHOTS} WHERE fan_id IN (SELECT fan_id FROM ({AT_RISK_CURRENT}))
"""

TIER_COUNTS_WIDE = f"""
SELECT week, count(*) FILTER (tier = 'Super Fan') AS super_fan_count,
       count(*) FILTER (tier = 'Engaged') AS engaged_count, count(*) FILTER (tier = 'Cooling') AS cooling_count,
       count(*) FILTER (tier = 'Dormant') AS dormant_count,
       count(*) - count(*) FILTER (tier IN {_TIERS}) AS other_count, count(*) FILTER (flagged) AS at_risk_count
FROM {STORED_SNAPSHOTS} GROUP BY ROLLUP (week)
"""

AT_RISK_COUNT = f"SELECT week, count(*) FILTER (flagged) AS at_risk_count FROM {STORED_SNAPSHOTS} GROUP BY ROLLUP (week)"

TIER_DISTRIBUTION = _build_tier_distribution_sql(SCAN_TABLE)

ENGAGEMENT_REPORT = _build_tier_distribution_sql(SCAN_SNAPSHOT_CSV)

SCORE_HISTOGRAM = f"""
WITH bounded AS (
    SELECT score, lowest - padding AS lo, highest + padding AS hi FROM (
        SELECT score, min(score) OVER () AS lowest, max(score) OVER () AS highest,
               CASE WHEN lowest = highest THEN 0.5 ELSE 0 END AS padding
        FROM {STORED_SNAPSHOTS} WHERE week = {LAST_WEEK} AND score IS NOT NULL
    )
)
SELECT bin_no::INT AS bin_no, lo + (bin_no - 1) * (hi - lo) / 20 AS bin_lower,
       lo + bin_no * (hi - lo) / 20 AS bin_upper,
       count(*) FILTER (least(floor(20 * (score - lo) / (hi - lo)) + 1, 20) = bin_no) AS n_fans
FROM (SELECT *, unnest(range(1, 21)) AS bin_no FROM bounded) GROUP BY bin_no, lo, hi
"""

POPULATION_SUMMARY = f"""
SELECT count(*) AS n_fans, count(*) FILTER (is_planted_churn <> 0) AS n_labelled,
       (SELECT count(*) FROM fan_signals) AS n_signal_rows,
       (SELECT count(DISTINCT fan_id) FROM fan_signals) AS n_signal_fans,
       (SELECT count(*) FROM fans ANTI JOIN fan_signals USING (fan_id)) AS n_silent_fans,
       (SELECT count(*) FROM stored_snapshots) AS n_snapshot_rows, {LAST_WEEK} AS last_week
FROM fans
"""

SAMPLE_FANS = "SELECT fan_id FROM stored_snapshots GROUP BY fan_id ORDER BY md5('1:' || fan_id), fan_id LIMIT 5"

SAMPLE_HISTORIES = f"SELECT fan_id, week, engagement_score, tier FROM stored_snapshots WHERE fan_id IN ({SAMPLE_FANS})"

ORDERED_PREVIEW = f"""
SELECT report_end, (row_number() OVER (PARTITION BY report_end ORDER BY fan_id, week))::INT AS list_position,
       fan_id, week, engagement_score, score_delta
FROM (
    (SELECT 'head' AS report_end, * FROM ({SCORE_DELTA}) ORDER BY fan_id, week LIMIT 10)
    UNION ALL (SELECT 'tail', * FROM ({SCORE_DELTA}) ORDER BY fan_id DESC, week DESC LIMIT 10)
)
"""

PERIOD_LABELS = """
SELECT s.week, printf('week_%02d', s.week) AS week_label, strftime(week_start_date, '%Y-%m-%d') AS iso_date,
       strftime(week_start_date, '%Y%m%d') AS compact_date, count(*) AS n_rows
FROM stored_snapshots s LEFT JOIN season_weeks w ON w.week = s.week GROUP BY s.week, week_start_date
"""

TIER_TRANSITIONS = f"""
SELECT week, from_tier, tier AS to_tier, count(*) AS n_fans,
       count(*) / sum(count(*)) OVER (PARTITION BY week, from_tier) AS from_share
FROM {_build_tier_transitions_sql("stored_snapshots")} GROUP BY week, from_tier, tier
"""

TIER_MIX_FORECAST = f"""
WITH RECURSIVE start AS (
    SELECT plan_tier, wanted AS tier, (count(*) FILTER (tier = wanted))::DOUBLE AS expected_fans
    FROM (SELECT *, unnest({_TIERS}) AS wanted FROM {KNOWN_FAN_SNAPSHOTS} WHERE week = {LAST_WEEK} AND tier IN {_TIERS})
    GROUP BY plan_tier, wanted
), shares AS (
    SELECT g.plan_tier, g.tier AS from_tier, to_tier,
           coalesce(count(m.week) / nullif(sum(count(m.week)) OVER (PARTITION BY g.plan_tier, g.tier), 0),
                    (g.tier = to_tier)::DOUBLE) AS share
    FROM (SELECT *, unnest({_TIERS}) AS to_tier FROM start) g LEFT JOIN {_build_tier_transitions_sql(KNOWN_FAN_SNAPSHOTS)} m
      ON m.plan_tier IS NOT DISTINCT FROM g.plan_tier AND m.from_tier = g.tier AND m.tier = to_tier
    GROUP BY g.plan_tier, g.tier, to_tier
), forecast AS (
    SELECT plan_tier, 0 AS weeks_ahead, tier, expected_fans FROM start
    UNION ALL
    SELECT f.plan_tier, weeks_ahead + 1, to_tier, sum(expected_fans * share)
    FROM forecast f JOIN shares s ON s.plan_tier IS NOT DISTINCT FROM f.plan_tier AND s.from_tier = f.tier
    WHERE weeks_ahead < 18 GROUP BY f.plan_tier, weeks_ahead, to_tier
)
SELECT * FROM forecast
"""

TAG_COHORT = f"SELECT s.* EXCLUDE (arrived_at), {COHORT_EXPR} AS cohort FROM fan_signals s LEFT JOIN fans USING (fan_id)"

COHORT_SIGNAL_TREND = f"""
SELECT week, cohort, count(*) AS n_rows,
       avg(attendance_signal) FILTER (isfinite(attendance_signal)) AS attendance_mean,
       avg(digital_signal) FILTER (isfinite(digital_signal)) AS digital_mean,
       avg(purchase_signal) FILTER (isfinite(purchase_signal)) AS purchase_mean
FROM ({TAG_COHORT}) WHERE week IS NOT NULL GROUP BY week, cohort
"""

SEASON_SANITY_REPORT = f"""
SELECT week, count(*) FILTER (planted) AS planted_rows, count(*) FILTER (NOT planted) AS other_rows,
       avg(attendance_signal) FILTER (planted AND isfinite(attendance_signal)) AS planted_attendance,
       avg(attendance_signal) FILTER (NOT planted AND isfinite(attendance_signal)) AS other_attendance
FROM (SELECT *, cohort = 'Planted Churn' AS planted FROM ({TAG_COHORT})) WHERE week IS NOT NULL GROUP BY week
"""
