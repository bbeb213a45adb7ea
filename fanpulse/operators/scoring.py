"""Compute population-relative engagement scores from raw weekly signals.

Any set of weeks is scored in one pass by grouping on the week column instead of looping. Hot keys are
pre-aggregated to one row per week before the shuffle, so even an account with a third of all rows causes no skew
downstream.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from fanpulse.config import DEFAULT_MODEL, SIGNALS, ScoringModel
from fanpulse.functions.cleaning import MILLION, finite_or_null, to_millionths
from fanpulse.functions.engagement import (
    blended_score,
    signal_percentile,
    score_to_tier,
)
from fanpulse.functions.periods import window_start
from fanpulse.operators.joins import find_hot_key_hashes
from fanpulse.operators.ranking import (
    TableStats,
    materialize_with_stats,
    with_average_ranks,
)


def in_weeks(weeks: Collection[int], column: str = "week") -> Column:
    """Build a week filter that supports predicate pushdown and partition pruning."""
    if weeks and len(set(weeks)) == max(weeks) - min(weeks) + 1:
        return col(column).between(min(weeks), max(weeks))
    return col(column).isin(sorted(weeks))


def add_lookback_weeks(weeks: Collection[int], lookback: int) -> set[int]:
    """Return ``weeks`` plus the ``lookback`` weeks preceding each, excluding anything before week 1."""
    return {
        earlier
        for week in weeks
        for earlier in range(max(1, week - lookback), week + 1)
    }


def _is_scorable() -> Column:
    return col("fan_id").isNotNull() & (col("week") >= 1)


def aggregate_weekly_totals(
    signals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per fan and week with ``n_rows`` and each signal's total in millionths.

    Totals from separate batches can be unioned. A total is NaN if any of its input values is missing.
    """
    return (
        signals.filter(_is_scorable())
        .groupBy("fan_id", "week", *group_cols)
        .agg(
            count("*").alias("n_rows"),
            *[
                F.sum(to_millionths(f"{signal}_signal")).alias(f"{signal}_total")
                for signal in SIGNALS
            ],
        )
    )


def preaggregate_hot_keys(signals: DataFrame) -> DataFrame:
    """Build weekly totals for immediate scoring, aggregating only the hot keys.

    Other fans have about one row per week, so their rows pass through as partial totals, which saves a shuffle.
    """
    is_hot = xxhash64("fan_id").isin(find_hot_key_hashes(signals, ["fan_id"]))
    row_totals = [
        to_millionths(f"{signal}_signal").alias(f"{signal}_total") for signal in SIGNALS
    ]
    non_hot = signals.filter(_is_scorable() & ~is_hot).select(
        "fan_id", "week", lit(1).alias("n_rows"), *row_totals
    )
    return non_hot.unionByName(aggregate_weekly_totals(signals.filter(is_hot)))


def explode_trailing_windows(
    totals: DataFrame, weeks: Collection[int], window_sizes: Sequence[int]
) -> DataFrame:
    """Explode each weekly total into one row per week in ``weeks`` whose trailing window contains it.

    ``week`` becomes the scoring week, and ``weight`` increases by one per week from the start of its window. Unlike
    a window frame, exploding forward also scores fans who have no signals in the scoring week itself.
    """
    lookback_totals = totals.filter(
        in_weeks(add_lookback_weeks(weeks, max(window_sizes) - 1))
    )
    window_size = col("window_weeks")
    # Repartition by fan first so the explode and the subsequent aggregation run in a single stage.
    return (
        lookback_totals.repartition("fan_id")
        .withColumnRenamed("week", "signal_week")
        .withColumn("window_weeks", explode(lit(list(window_sizes))))
        .withColumn(
            "week",
            explode(sequence("signal_week", col("signal_week") + window_size - 1)),
        )
        .filter(in_weeks(weeks))
        .withColumn(
            "weight", col("signal_week") - window_start("week", window_size) + 1
        )
    )


def build_weighted_mean_exprs() -> list[Column]:
    """Build aggregates for ``n_rows`` and each weighted ``<signal>_avg``. Missing weeks are skipped, not zeroed."""
    weight = col("weight")
    total_weight = F.sum(weight * col("n_rows")) * MILLION
    means = [
        finite_or_null(F.sum(weight * col(f"{s}_total")) / total_weight).alias(
            f"{s}_avg"
        )
        for s in SIGNALS
    ]
    return [F.sum("n_rows").alias("n_rows"), *means]


def compute_weighted_means(
    contributions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of ``explode_trailing_windows`` into weighted means per fan and week."""
    return contributions.groupBy("fan_id", *group_cols, "week").agg(
        *build_weighted_mean_exprs()
    )


def compute_trailing_means(
    totals: DataFrame,
    model: ScoringModel = DEFAULT_MODEL,
    weeks: Collection[int] | None = None,
) -> DataFrame:
    """Compute recency-weighted means from ``aggregate_weekly_totals`` for ``weeks`` (default: the whole season)."""
    return compute_weighted_means(
        explode_trailing_windows(
            totals, model.weeks if weeks is None else weeks, [model.window]
        )
    )


def rank_signals(means: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank each signal's mean within its week, returning ``<signal>_doubled_rank`` and ``<signal>_population``.

    All three signals are ranked in one shuffle. The result is partitioned by fan for downstream window functions.
    """
    keys = ["fan_id", *group_cols, "week"]
    avg_cols = [f"{signal}_avg" for signal in SIGNALS]
    stored, stats = materialize_with_stats(
        means.sparkSession,
        lambda: means.select(*keys, *avg_cols),
        [*group_cols, "week"],
    )
    unpivoted = stored.select(
        *keys, posexplode(array(*avg_cols)).alias("signal_no", "mean")
    )
    stats = TableStats(*(len(SIGNALS) * size for size in stats))
    ranked = with_average_ranks(
        unpivoted, "mean", [*group_cols, "week", "signal_no"], "fan_id", stats
    )
    pivot_exprs = [
        F.max(when(col("signal_no") == signal_no, col(metric))).alias(
            f"{signal}_{metric}"
        )
        for signal_no, signal in enumerate(SIGNALS)
        for metric in ("doubled_rank", "population")
    ]
    return ranked.repartition("fan_id").groupBy(*keys).agg(*pivot_exprs)


def compute_signal_percentiles(means: DataFrame) -> DataFrame:
    """Compute ``<signal>_pct`` (0 to 100) per fan and week, using the average rank for ties."""
    return rank_signals(means).select(
        "fan_id", "week", *[signal_percentile(s).alias(f"{s}_pct") for s in SIGNALS]
    )


def score_means(
    means: DataFrame,
    model: ScoringModel = DEFAULT_MODEL,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Blend the ranks of trailing means into ``engagement_score`` and ``tier``; null if a mean is missing."""
    return (
        rank_signals(means, group_cols)
        .select(
            "fan_id",
            *group_cols,
            "week",
            blended_score(model.weights).alias("engagement_score"),
        )
        .withColumn("tier", score_to_tier("engagement_score", model))
    )


def score_signals(
    signals: DataFrame,
    model: ScoringModel = DEFAULT_MODEL,
    weeks: Collection[int] | None = None,
) -> DataFrame:
    """Score and tier every fan with signals in a week's trailing window. Later weeks never affect earlier ones."""
    if weeks is not None:
        signals = signals.filter(in_weeks(add_lookback_weeks(weeks, model.window - 1)))
    return score_means(
        compute_trailing_means(preaggregate_hot_keys(signals), model, weeks), model
    )
