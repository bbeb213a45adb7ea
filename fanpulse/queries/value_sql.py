"""SQL equivalents of the customer lifetime value (CLV) queries."""

from fanpulse.queries.common_sql import KNOWN_FAN_SNAPSHOTS, LAST_WEEK
from fanpulse.queries.scoring_sql import SEASON_SNAPSHOTS

_CLV_EXPR = """(
    CASE plan_tier WHEN 'standard' THEN 2000 WHEN 'premium' THEN 6000 WHEN 'club' THEN 15000 END
    * CASE tier WHEN 'Super Fan' THEN 8 WHEN 'Engaged' THEN 5 WHEN 'Cooling' THEN 2 WHEN 'Dormant' THEN 0.5 END
    * CASE WHEN flagged THEN 0.5 ELSE 1 END
)::DOUBLE"""
_SNAPSHOTS_WITH_CLV = f"(SELECT *, {_CLV_EXPR} AS clv FROM {KNOWN_FAN_SNAPSHOTS})"

ESTIMATE_CLV = f"SELECT fan_id, week, plan_tier, tier, flagged AS at_risk, clv FROM {_SNAPSHOTS_WITH_CLV}"

CLV_TOTALS = f"""
SELECT week, coalesce(sum(clv), 0) AS total_clv, coalesce(sum(clv) FILTER (flagged), 0) AS at_risk_clv,
       count(clv) AS n_valued, count(*) - count(clv) AS n_unvalued
FROM {_SNAPSHOTS_WITH_CLV} GROUP BY ROLLUP (week)
"""

AT_RISK_VALUE_LIST = f"""
SELECT fan_id, plan_tier, tier, score AS engagement_score, clv, row_number() OVER calls AS list_position,
       sum(coalesce(clv, 0)) OVER calls AS cumulative_clv,
       cumulative_clv / nullif(sum(clv) OVER (), 0) AS cumulative_share
FROM {_SNAPSHOTS_WITH_CLV} WHERE flagged AND week = {LAST_WEEK}
WINDOW calls AS (ORDER BY clv DESC NULLS LAST, score NULLS LAST, fan_id)
"""

CLV_WEEKLY_BRIDGE = f"""
WITH pairs AS (
    SELECT week, p.clv AS earlier, c.clv AS later
    FROM {_SNAPSHOTS_WITH_CLV} c FULL JOIN (SELECT fan_id, week + 1 AS week, clv FROM {_SNAPSHOTS_WITH_CLV}) p USING (fan_id, week)
)
SELECT week, coalesce(sum(earlier), 0) AS opening_clv, coalesce(sum(later) FILTER (earlier IS NULL), 0) AS entered_clv,
       coalesce(sum(earlier) FILTER (later IS NULL), 0) AS left_clv,
       coalesce(sum(later - earlier) FILTER (later > earlier), 0) AS gained_clv,
       coalesce(sum(earlier - later) FILTER (later < earlier), 0) AS lost_clv, coalesce(sum(later), 0) AS closing_clv
FROM (SELECT week FROM stored_snapshots INTERSECT SELECT week + 1 FROM stored_snapshots) LEFT JOIN pairs USING (week)
GROUP BY week
"""

SEASON_VALUE_FROM_SIGNALS = f"""
SELECT fan_id, week, engagement_score, at_risk, {_CLV_EXPR} AS clv
FROM (SELECT *, at_risk AS flagged FROM ({SEASON_SNAPSHOTS})) LEFT JOIN fans USING (fan_id)
"""

_CLEANED_RENEWALS = """(
    SELECT *, coalesce(at_risk <> 0, false) AS flagged, if(isfinite(price_paid), price_paid, 0) AS paid
    FROM renewals
)"""

CLV_BACKTEST = f"""
SELECT season, plan_tier, tier, flagged AS at_risk, (SELECT max(season) FROM renewals) - season AS seasons_observed,
       count(*) AS n_fans, avg(renewed::INT) AS renewal_rate, clv AS assumed_clv, avg(n_later) AS realised_years,
       avg(paid_later) AS realised_value, avg(paid_later) / clv AS realised_share
FROM (SELECT *, {_CLV_EXPR} AS clv FROM {_CLEANED_RENEWALS}) r, LATERAL (
    SELECT count(*) AS n_later, coalesce(sum(l.paid), 0) AS paid_later FROM {_CLEANED_RENEWALS} l
    WHERE l.fan_id = r.fan_id AND l.season > r.season
)
WHERE clv IS NOT NULL GROUP BY season, plan_tier, tier, flagged, clv
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT fan_id, season AS first_season, plan_tier AS first_plan FROM renewals
    QUALIFY season = min(season) OVER (PARTITION BY fan_id)
), followed AS (
    SELECT m.*, s.season, count(r.season) AS n_held, coalesce(sum(paid), 0) AS paid_so_far,
           max(paid) FILTER (r.season = s.season) AS paid_now
    FROM members m JOIN (SELECT DISTINCT season FROM renewals) s ON s.season >= first_season
    JOIN {_CLEANED_RENEWALS} r ON r.fan_id = m.fan_id AND r.season <= s.season GROUP BY ALL
)
SELECT first_season, first_plan, season, count(*) AS n_joined, count(paid_now) AS n_active,
       count(*) FILTER (n_held = season - first_season + 1) AS n_unbroken, n_unbroken / n_joined AS retention,
       coalesce(sum(paid_now), 0) AS revenue, avg(paid_so_far) AS value_per_fan
FROM followed GROUP BY first_season, first_plan, season
"""
