"""Ranked lists, summary metrics and distributions for dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from fanpulse.config import OTHER_COHORT, PLANTED_COHORT, SIGNALS, TIERS
from fanpulse.functions.cleaning import to_boolean, finite_or_null
from fanpulse.functions.columns import total
from fanpulse.functions.engagement import (
    cohort,
    is_flagged,
    is_known_churner,
    finite_score,
)
from fanpulse.functions.ratios import ratio_or_null
from fanpulse.operators.joins import (
    join_fan_dimension,
    join_lookup,
    last_week,
    filter_latest_week,
)
from fanpulse.operators.ranking import with_global_row_number


def with_season_total(weekly: DataFrame) -> DataFrame:
    """Append a grand total row with a null ``week``. Empty input yields a single row with zero totals."""
    totals = [total(name).alias(name) for name in weekly.columns if name != "week"]
    return weekly.unionByName(weekly.agg(*totals), allowMissingColumns=True)


def at_risk_list(snapshot: DataFrame) -> DataFrame:
    """Rank the flagged fans in a single week's snapshot by ascending score, nulls last."""
    flagged = snapshot.filter(is_flagged()).select(
        "fan_id", finite_score().alias("engagement_score"), "tier"
    )
    return with_global_row_number(
        flagged, [asc_nulls_last("engagement_score"), asc("fan_id"), asc("tier")]
    )


def score_by_plan(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Compute the mean score and snapshot count per week and ticket plan."""
    return (
        join_fan_dimension(snapshots, fans, "plan_tier")
        .groupBy("week", "plan_tier")
        .agg(
            avg(finite_score()).alias("avg_engagement_score"),
            count("*").alias("n_fans"),
        )
    )


def plan_dashboard(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Compute the snapshot count, mean score, at-risk count and true positives per week and ticket plan."""
    return (
        join_fan_dimension(snapshots, fans, "plan_tier", "is_planted_churn")
        .groupBy("week", "plan_tier")
        .agg(
            count("*").alias("n_fans"),
            avg(finite_score()).alias("avg_engagement_score"),
            count_if(is_flagged()).alias("at_risk_count"),
            count_if(is_flagged() & is_known_churner()).alias("true_positives"),
        )
    )


def count_by_tier(
    snapshots: DataFrame, group_cols: Sequence[str] = ("week",)
) -> DataFrame:
    """Count snapshots per group, with one column per tier plus columns for unrecognised tiers and at-risk rows."""
    tier = col("tier")
    return snapshots.groupBy(*group_cols).agg(
        *[
            count_if(tier == name).alias(f"{name.lower().replace(' ', '_')}_count")
            for name in reversed(TIERS)
        ],
        count_if(~to_boolean(tier.isin(*TIERS))).alias("other_count"),
        count_if(is_flagged()).alias("at_risk_count"),
    )


def compute_tier_distribution(snapshots: DataFrame) -> DataFrame:
    """Count rows per tier in the latest week and rank the tiers by descending count."""
    tiered = filter_latest_week(snapshots).filter(col("tier").isNotNull())
    counts = tiered.groupBy("week", "tier").agg(count("*").alias("n_rows"))
    ranked = with_global_row_number(counts, [desc("n_rows"), asc("tier")])
    return ranked.withColumn("list_position", col("list_position").cast("int"))


def score_histogram(snapshots: DataFrame, bins: int = 20) -> DataFrame:
    """Build an equal-width histogram over the latest week's score range, including empty bins."""
    scores = (
        filter_latest_week(snapshots)
        .select("week", finite_score().alias("score"))
        .dropna()
    )
    padding = when(F.min("score") == F.max("score"), 0.5).otherwise(0.0)
    # Only one week remains, so this is a single row and safe to broadcast.
    bounds = scores.groupBy("week").agg(
        (F.min("score") - padding).alias("lo"), (F.max("score") + padding).alias("hi")
    )

    lo = col("lo")
    span = col("hi") - col("lo")
    bin_no = col("bin_no")
    score_bin = least(
        floor(try_divide(bins * (col("score") - lo), span)) + 1, lit(bins)
    ).cast("int")
    binned = scores.join(broadcast(bounds), "week").select(
        "lo", "hi", score_bin.alias("bin_no"), "score"
    )
    all_bins = bounds.select(
        "lo", "hi", explode(sequence(lit(1), lit(bins))).alias("bin_no")
    )
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("lo", "hi", "bin_no")
        .agg(count("score").alias("n_fans"))
        .select(
            "bin_no",
            (lo + (bin_no - 1) * span / bins).alias("bin_lower"),
            (lo + bin_no * span / bins).alias("bin_upper"),
            "n_fans",
        )
    )


def tag_cohort(signals: DataFrame, fans: DataFrame) -> DataFrame:
    """Add ``cohort`` to raw signal rows. Rows with an unmatched or null ``fan_id`` get ``OTHER_COHORT``."""
    churners = fans.filter(is_known_churner()).select("fan_id", "is_planted_churn")
    return join_lookup(signals, churners, ["fan_id"], "left").select(
        *signals.columns, cohort().alias("cohort")
    )


def compute_cohort_signal_trend(
    signals: DataFrame, fans: DataFrame, names: Sequence[str] = SIGNALS
) -> DataFrame:
    """Compute the row count and unweighted mean of each named signal per week and cohort.

    Rows are pre-aggregated per fan and week before the dimension join, so a hot key can't skew it.
    """
    signal_cols = {name: finite_or_null(f"{name}_signal") for name in names}
    per_fan = (
        signals.filter(col("week").isNotNull())
        .groupBy("fan_id", "week")
        .agg(
            count("*").alias("n_rows"),
            *[
                F.sum(column).alias(f"{name}_sum")
                for name, column in signal_cols.items()
            ],
            *[
                count(column).alias(f"{name}_count")
                for name, column in signal_cols.items()
            ],
        )
    )
    return (
        join_fan_dimension(
            per_fan, fans.filter(is_known_churner()), "is_planted_churn", how="left"
        )
        .groupBy("week", cohort().alias("cohort"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                ratio_or_null(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                    f"{name}_mean"
                )
                for name in names
            ],
        )
    )


def compute_attendance_by_cohort(signals: DataFrame, fans: DataFrame) -> DataFrame:
    """Compute weekly row counts and mean attendance, pivoted into columns for the planted and other cohorts."""
    cohorts = {
        "planted": col("cohort") == PLANTED_COHORT,
        "other": col("cohort") == OTHER_COHORT,
    }
    counts = [
        total("n_rows", where=cond).alias(f"{name}_rows")
        for name, cond in cohorts.items()
    ]
    means = [
        F.max(when(cond, col("attendance_mean"))).alias(f"{name}_attendance")
        for name, cond in cohorts.items()
    ]
    return (
        compute_cohort_signal_trend(signals, fans, ["attendance"])
        .groupBy("week")
        .agg(*counts, *means)
    )


def input_sizes(signals: DataFrame, fans: DataFrame) -> DataFrame:
    """Return one row with the counts of fans, labelled fans and signal rows."""
    counts = fans.agg(
        count("*").alias("n_fans"), count_if(is_known_churner()).alias("n_labelled")
    )
    return counts.withColumn("n_signal_rows", signals.select(count("*")).scalar())


def population_summary(
    signals: DataFrame, fans: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return one row of summary counts, including the number of fans with and without signals."""
    signal_counts = signals.groupBy("fan_id").agg(count("*").alias("n_rows"))
    fan_labels = fans.select("fan_id", is_known_churner().alias("labelled"))
    has_signals = col("n_rows").isNotNull()
    counts = fan_labels.join(signal_counts, "fan_id", "full").agg(
        count("labelled").alias("n_fans"),
        count_if("labelled").alias("n_labelled"),
        total("n_rows").alias("n_signal_rows"),
        count_if(has_signals & col("fan_id").isNotNull()).alias("n_signal_fans"),
        count_if(~has_signals).alias("n_silent_fans"),
    )
    return counts.withColumns(
        {
            "n_snapshot_rows": snapshots.select(count("*")).scalar(),
            "last_week": last_week(snapshots),
        }
    )
