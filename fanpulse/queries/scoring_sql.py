"""SQL implementations of the scoring queries."""

from fanpulse.queries.common_sql import (
    LAST_WEEK,
    STORED_SNAPSHOTS,
    TIER_EXPR,
    build_churn_rule_sql,
)
from fanpulse.queries.storage_sql import UPSERT_FANS

SEASON_WEEK_RANGE = "(SELECT range::INT AS week FROM range(1, 19))"


def _format_per_signal(template: str) -> str:
    return ", ".join(
        template.format(s=signal) for signal in ("attendance", "digital", "purchase")
    )


def build_trailing_means_sql(
    weeks_sql: str = SEASON_WEEK_RANGE, window: int = 6, visible: str = "true"
) -> str:
    """Build SQL for each fan's recency-weighted trailing means for each week in ``weeks_sql``.

    The ``visible`` predicate filters signal rows (alias ``r``) and may reference the target week (alias ``t``).
    """
    avg_exprs = _format_per_signal(
        """CASE WHEN bool_and(coalesce(isfinite({s}_signal), false))
           THEN sum(weight * round({s}_signal * 1e6)) / (sum(weight) * 1e6) END AS {s}_avg"""
    )
    return f"""(
        SELECT fan_id, target AS week, count(*) AS n_rows, {avg_exprs}
        FROM (
            SELECT r.*, t.week::INT AS target, r.week - greatest(1, t.week - {window} + 1) + 1 AS weight
            FROM fan_signals r JOIN {weeks_sql} t ON r.week BETWEEN greatest(1, t.week - {window} + 1) AND t.week
            WHERE fan_id IS NOT NULL AND {visible}
        )
        GROUP BY fan_id, target
    )"""


def build_scores_sql(trailing_means_sql: str) -> str:
    """Build SQL for percentile ranks and the composite ``score``, using a common denominator to preserve ties."""
    rank_exprs = _format_per_signal(
        """CASE WHEN {s}_avg IS NOT NULL THEN 2 * rank() OVER (PARTITION BY week ORDER BY {s}_avg NULLS LAST)
                + count(*) OVER (PARTITION BY week, {s}_avg) - 1 END::HUGEINT AS {s}_rank,
           count({s}_avg) OVER (PARTITION BY week)::HUGEINT AS {s}_n"""
    )
    return f"""(
        SELECT fan_id, week, {_format_per_signal("50 * {s}_rank / {s}_n AS {s}_pct")},
               (20 * attendance_rank * digital_n * purchase_n + 15 * digital_rank * attendance_n * purchase_n
                + 15 * purchase_rank * attendance_n * digital_n) / (attendance_n * digital_n * purchase_n) AS score
        FROM (SELECT fan_id, week, {rank_exprs} FROM {trailing_means_sql})
    )"""


def snapshots(scores_sql: str) -> str:
    return f"SELECT fan_id, week, score AS engagement_score, {TIER_EXPR} AS tier, at_risk FROM {build_churn_rule_sql(scores_sql)}"


PERIOD_SLICE = (
    "SELECT * EXCLUDE (arrived_at) FROM fan_signals WHERE week BETWEEN 13 AND 18"
)

RECENCY_WEIGHTED_AVERAGE = f"SELECT * FROM {build_trailing_means_sql()}"

PERCENTILE_RANK = (
    f"SELECT * EXCLUDE (score) FROM {build_scores_sql(build_trailing_means_sql())}"
)

COMPOSITE_SCORE = f"""
SELECT fan_id, week, 0.4 * attendance_pct AS attendance_points, 0.3 * digital_pct AS digital_points,
       0.3 * purchase_pct AS purchase_points, score AS engagement_score
FROM {build_scores_sql(build_trailing_means_sql())}
"""

ENGAGEMENT_SCORES = f"SELECT fan_id, week, score AS engagement_score, {TIER_EXPR} AS tier FROM {build_scores_sql(build_trailing_means_sql())}"

ASSIGN_TIER = f"SELECT fan_id, week, s.tier AS stored_tier, {TIER_EXPR} AS tier FROM {STORED_SNAPSHOTS} s"

SEASON_SNAPSHOTS = snapshots(build_scores_sql(build_trailing_means_sql()))

PUBLISH_SCORED_SEASON = f"""
SELECT week, plan_tier, count(*) AS n_fans, avg(engagement_score) AS avg_engagement_score,
       count(*) FILTER (at_risk) AS at_risk_count, count(*) FILTER (at_risk AND is_planted_churn <> 0) AS true_positives
FROM ({SEASON_SNAPSHOTS}) JOIN fans USING (fan_id) GROUP BY week, plan_tier
"""

AT_RISK_FROM_SIGNALS = f"""
SELECT fan_id, engagement_score, tier, row_number() OVER (ORDER BY engagement_score, fan_id) AS list_position
FROM ({SEASON_SNAPSHOTS}) WHERE week = 18 AND at_risk
"""

_NEXT_WEEK = f"(SELECT coalesce({LAST_WEEK}, 0) + 1 AS week)"
_STORED_AND_NEXT_SCORES = f"""(
    SELECT fan_id, week, score FROM {STORED_SNAPSHOTS} UNION ALL SELECT fan_id, week, score FROM {build_scores_sql(build_trailing_means_sql(_NEXT_WEEK))}
)"""
ADVANCE_WEEK = (
    f"SELECT * FROM ({snapshots(_STORED_AND_NEXT_SCORES)}) WHERE week = {_NEXT_WEEK}"
)

REFRESH_MART_WEEK = f"""
SELECT week, plan_tier, count(*) AS n_fans, avg(score) AS avg_engagement_score,
       count(*) FILTER (flagged) AS at_risk_count
FROM (
    SELECT fan_id, week, score, flagged FROM {STORED_SNAPSHOTS}
    UNION ALL SELECT fan_id, week, engagement_score, at_risk FROM ({ADVANCE_WEEK})
) JOIN ({UPSERT_FANS}) USING (fan_id)
GROUP BY week, plan_tier
"""

IN_SEASON_SNAPSHOTS = snapshots(
    build_scores_sql(
        build_trailing_means_sql("season_weeks", visible="r.arrived_at <= t.closes_at")
    )
)

_SNAPSHOTS_AS_OF_LAST_CLOSE = snapshots(
    build_scores_sql(
        build_trailing_means_sql(
            visible="r.arrived_at <= (SELECT max(closes_at) FROM season_weeks)"
        )
    )
)
RESTATE_LATE_SIGNALS = f"""
SELECT fan_id, week, o.engagement_score AS old_score, n.engagement_score AS new_score,
       o.tier AS old_tier, n.tier AS new_tier, o.at_risk AS old_at_risk, n.at_risk AS new_at_risk
FROM ({SEASON_SNAPSHOTS}) n LEFT JOIN ({_SNAPSHOTS_AS_OF_LAST_CLOSE}) o USING (fan_id, week)
WHERE o.tier IS DISTINCT FROM n.tier OR o.at_risk IS DISTINCT FROM n.at_risk
"""
