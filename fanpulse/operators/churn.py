"""Rule-based churn detection: flag fans whose score has declined consecutively and is among the week's lowest.

Score histories have at most one row per fan and week, so per-fan window partitions are bounded by the number of weeks.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lit, when

from fanpulse.config import DEFAULT_RULE, ChurnRule
from fanpulse.functions.cleaning import to_boolean
from fanpulse.functions.engagement import finite_score
from fanpulse.operators.joins import join_lookup
from fanpulse.operators.ranking import (
    TableStats,
    compute_table_stats,
    compute_exact_percentiles,
    materialize_with_stats,
)
from fanpulse.operators.scoring import in_weeks
from fanpulse.workspace import materialize


def with_streaks(
    scores: DataFrame, rule: ChurnRule = DEFAULT_RULE, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``streak_weeks`` (consecutive declines ending in each week), ``points_lost`` and ``is_declining``.

    A missing week, a missing score, an unchanged score or an increase resets the streak.
    """
    window = Window.partitionBy("fan_id", *by).orderBy("week")
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    score, week = finite_score(), col("week")
    score_dropped = to_boolean(
        (lag(week).over(window) + 1 == week) & (score < lag(score).over(window))
    )
    peak_week = F.max(when(~col("_dropped"), week)).over(cumulative)
    peak_score = last(when(~col("_dropped"), score), ignorenulls=True).over(cumulative)
    points_lost = when(col("_dropped"), peak_score - score).otherwise(0.0)
    return (
        scores.withColumn("_dropped", score_dropped)
        .select(
            *scores.columns,
            (week - peak_week).alias("streak_weeks"),
            points_lost.alias("points_lost")
        )
        .withColumn("is_declining", col("streak_weeks") >= rule.decline_weeks)
    )


def score_percentiles(
    scores: DataFrame,
    percentiles: Sequence[float],
    by: Sequence[str] = (),
    stats: TableStats | None = None,
) -> DataFrame:
    """Apply ``compute_exact_percentiles`` to each week's finite scores."""
    finite_scores = scores.select(*by, "week", finite_score().alias("score"))
    return compute_exact_percentiles(
        finite_scores, "score", [*by, "week"], percentiles, stats
    )


def risk_thresholds(scores: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Return each week's exact low-score threshold, total score count and count at or below the threshold."""
    thresholds = score_percentiles(scores, [rule.risk_percentile])
    weeks = scores.select("week").distinct()
    return weeks.join(thresholds, "week", "left").select(
        "week",
        coalesce("population", lit(0)).alias("n_scored"),
        col("interpolated").alias("risk_threshold"),
        coalesce("n_at_or_under", lit(0)).alias("n_low"),
    )


def with_low_score_flag(
    scores: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    by: Sequence[str] = (),
    stats: TableStats | None = None,
) -> DataFrame:
    """Add ``is_low``, which is true when the score is at or below its week's risk percentile.

    The comparison uses the highest observed score at or below the percentile, which selects the same rows and
    avoids interpolation error.
    """
    group_cols = [*by, "week"]
    stats = stats or compute_table_stats(scores, group_cols)
    thresholds = score_percentiles(scores, [rule.risk_percentile], by, stats).select(
        *group_cols, "floor_value"
    )
    joined = join_lookup(
        scores, materialize(thresholds), group_cols, "left", most_rows=stats.n_groups
    )
    return joined.select(
        *scores.columns,
        to_boolean(finite_score() <= col("floor_value")).alias("is_low")
    )


def _with_risk_flag(
    streaks: DataFrame,
    rule: ChurnRule,
    by: Sequence[str],
    stats: TableStats | None = None,
) -> DataFrame:
    return with_low_score_flag(streaks, rule, by, stats).withColumn(
        "at_risk", col("is_declining") & col("is_low")
    )


def flag_history(scores: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Apply the churn rule to a stored score history, adding non-null ``is_declining``, ``is_low`` and ``at_risk``."""
    return _with_risk_flag(
        with_streaks(scores, rule).drop("streak_weeks", "points_lost"), rule, ()
    )


def flag_scores(
    scores: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    weeks: Collection[int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``at_risk`` to scores that are expensive to compute, evaluating them only once.

    If ``weeks`` is given, only those weeks are returned and the rest are used only as history.
    """
    return score_and_flag(scores.sparkSession, lambda: scores, rule, weeks, by)


def score_and_flag(
    spark: SparkSession,
    compute_scores: Callable[[], DataFrame],
    rule: ChurnRule = DEFAULT_RULE,
    weeks: Collection[int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Flag the result of ``compute_scores`` as in ``flag_scores``, releasing the scratch tables used for scoring."""

    def compute_streaks() -> DataFrame:
        scores = compute_scores()
        streaks = with_streaks(scores, rule, by).select(*scores.columns, "is_declining")
        return streaks if weeks is None else streaks.filter(in_weeks(weeks))

    materialized_streaks, stats = materialize_with_stats(
        spark, compute_streaks, [*by, "week"]
    )
    return _with_risk_flag(materialized_streaks, rule, by, stats).drop(
        "is_declining", "is_low"
    )


def sustained_flags(scores: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> DataFrame:
    """Keep a fan flagged for as long as the score stays low after the rule fires.

    The base rule stops flagging a fan whose score has reached its minimum and can't decline any further.
    """
    window = Window.partitionBy("fan_id").orderBy("week")
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    week, is_low = col("week"), col("is_low")
    stays_low = to_boolean(
        is_low & lag(is_low).over(window) & (lag(week).over(window) + 1 == week)
    )
    low_streak_window = Window.partitionBy("fan_id", "spell_start").orderBy("week")
    return (
        flag_history(scores, rule)
        .select(
            "fan_id",
            "week",
            col("at_risk").alias("rule_fired"),
            stays_low.alias("stays_low"),
        )
        .withColumn(
            "spell_start", F.max(when(~col("stays_low"), week)).over(cumulative)
        )
        .withColumn(
            "flagged_since",
            F.min(when(col("rule_fired"), week)).over(low_streak_window),
        )
        .select(
            "fan_id",
            "week",
            "rule_fired",
            col("flagged_since").isNotNull().alias("at_risk"),
            "flagged_since",
        )
    )
