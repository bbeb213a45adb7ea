"""Retention analysis: survival curves and per-plan Markov chains of weekly tier transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    product,
    transform,
    try_divide,
    when,
)

from fanpulse.config import TIERS
from fanpulse.functions.columns import total
from fanpulse.functions.engagement import is_flagged
from fanpulse.functions.probability import expected_steps
from fanpulse.operators.history import with_previous_tier
from fanpulse.operators.joins import join_fan_dimension, last_week


def unflagged_survival(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Compute each plan's Kaplan-Meier curve: the fraction of fans not yet flagged after each number of weeks."""
    observation_periods = snapshots.groupBy("fan_id").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.min(when(is_flagged(), col("week"))).alias("first_flag"),
    )
    duration = coalesce("first_flag", "last_week") - col("first_week") + 1
    event_counts = (
        join_fan_dimension(observation_periods, fans, "plan_tier")
        .groupBy("plan_tier", duration.alias("duration_weeks"))
        .agg(
            F.count("first_flag").alias("n_flagged"),
            count_if(col("first_flag").isNull()).alias("n_censored"),
        )
    )
    plan_window = Window.partitionBy("plan_tier")
    n_exposed = F.sum(col("n_flagged") + col("n_censored")).over(
        plan_window.orderBy(desc("duration_weeks"))
    )
    survival = product(1 - col("n_flagged") / col("n_exposed")).over(
        plan_window.orderBy("duration_weeks")
    )
    return event_counts.withColumn("n_exposed", n_exposed).select(
        "plan_tier",
        "duration_weeks",
        "n_exposed",
        "n_flagged",
        "n_censored",
        survival.alias("survival"),
    )


def build_transition_matrices(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Return each plan's transition count matrix (``moves[from][to]``) and latest tier counts (``current``).

    Both are indexed in the order of ``TIERS``.
    """
    counts = (
        join_fan_dimension(with_previous_tier(snapshots), fans, "plan_tier")
        .withColumn("is_current", col("week") == last_week(snapshots))
        .groupBy("plan_tier", "from_tier", "tier", "is_current")
        .count()
    )

    def sum_by_tier(condition: Column) -> Column:
        return array(
            *[total("count", where=condition & (col("tier") == tier)) for tier in TIERS]
        )

    return counts.groupBy("plan_tier").agg(
        array(*[sum_by_tier(col("from_tier") == tier) for tier in TIERS]).alias(
            "moves"
        ),
        sum_by_tier(col("is_current")).alias("current"),
    )


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def tier_mix_forecast(
    snapshots: DataFrame, fans: DataFrame, horizon: int = 18
) -> DataFrame:
    """Forecast fans per plan and tier over ``horizon`` weeks, assuming constant transition probabilities."""
    states = range(len(TIERS))

    def to_probabilities(counts: Column, source: Column) -> Column:
        # Treat a tier with no observed outgoing transitions as an absorbing state.
        return transform(
            counts,
            lambda n, target: coalesce(
                try_divide(n, _array_sum(counts)), (source == target).cast("double")
            ),
        )

    def append_next_week(forecasts: Column, _week: Column) -> Column:
        latest = element_at(forecasts, -1)
        counts = [
            sum(latest[source] * col("shares")[source][target] for source in states)
            for target in states
        ]
        return array_append(forecasts, array(*counts))

    initial = array("current").cast("array<array<double>>")
    return (
        build_transition_matrices(snapshots, fans)
        .filter(_array_sum(col("current")) > 0)
        .withColumn("shares", transform("moves", to_probabilities))
        .select(
            "plan_tier",
            posexplode(
                aggregate(array_repeat(lit(0), horizon), initial, append_next_week)
            ).alias("weeks_ahead", "mix"),
        )
        .select(
            "plan_tier",
            "weeks_ahead",
            explode(map_from_arrays(lit(list(TIERS)), "mix")).alias(
                "tier", "expected_fans"
            ),
        )
    )


def estimate_weeks_until_dormant(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Estimate the expected weeks to reach the lowest tier per plan and tier; null if it may never be reached."""
    chains = build_transition_matrices(snapshots, fans).filter(
        _array_sum(flatten("moves")) > 0
    )
    by_tier = chains.select(
        "plan_tier",
        "moves",
        posexplode_outer(expected_steps("moves")).alias("state", "weeks"),
    )
    return by_tier.select(
        "plan_tier",
        lit(list(TIERS))[col("state")].alias("tier"),
        _array_sum(col("moves")[col("state")]).alias("n_moves"),
        col("weeks").alias("expected_weeks"),
    )
