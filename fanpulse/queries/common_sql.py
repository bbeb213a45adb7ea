"""SQL fragments shared by the reference queries."""

# Stored snapshots with a finite or null ``score`` and a boolean ``flagged``.
STORED_SNAPSHOTS = """(
    SELECT fan_id, week, tier, coalesce(at_risk <> 0, false) AS flagged,
           CASE WHEN isfinite(engagement_score) THEN engagement_score END AS score
    FROM stored_snapshots
)"""

# Snapshots inner-joined to fans, with the plan tier and both ground-truth labels (static and onset-aware).
KNOWN_FAN_SNAPSHOTS = f"""(
    SELECT s.*, plan_tier, coalesce(is_planted_churn <> 0, false) AS labelled,
           coalesce(is_planted_churn <> 0 AND decline_start_week <= week, false) AS positive
    FROM {STORED_SNAPSHOTS} s JOIN fans USING (fan_id)
)"""

LAST_WEEK = "(SELECT max(week) FROM stored_snapshots)"

COHORT_EXPR = (
    "CASE WHEN is_planted_churn <> 0 THEN 'Planted Churn' ELSE 'Everyone Else' END"
)

TIER_EXPR = """CASE WHEN score <= 25 THEN 'Dormant' WHEN score <= 50 THEN 'Cooling'
    WHEN score <= 75 THEN 'Engaged' WHEN score > 75 THEN 'Super Fan' END"""


def build_churn_rule_sql(
    scores_sql: str, decline_weeks: int = 3, quantile: float = 0.25
) -> str:
    """Build a subquery that adds ``is_declining``, ``is_low`` and ``at_risk`` to ``scores_sql``.

    The input relation must have ``fan_id``, ``week`` and ``score`` columns.
    """
    decline_conditions = [
        f"lag(score, {offset}) OVER history < lag(score, {offset + 1}) OVER history"
        for offset in range(decline_weeks)
    ]
    streak_condition = " AND ".join(
        [
            f"lag(week, {decline_weeks}) OVER history = week - {decline_weeks}",
            *decline_conditions,
        ]
    )
    return f"""(
        SELECT *, is_declining AND is_low AS at_risk FROM (
            SELECT *, coalesce({streak_condition}, false) AS is_declining,
                   coalesce(rank() OVER (PARTITION BY week ORDER BY score NULLS LAST) - 1
                            <= (count(score) OVER (PARTITION BY week) - 1) * {quantile}, false) AS is_low
            FROM {scores_sql}
            WINDOW history AS (PARTITION BY fan_id ORDER BY week)
        )
    )"""
