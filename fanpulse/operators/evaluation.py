"""Evaluation of churn flags against ground-truth labels.

There are two definitions of ground truth. Evaluation treats a labelled fan as positive only from the week the decline
began, so an earlier flag is a false positive. The dashboard uses the label regardless of onset. Both are kept because
they answer different questions, and they agree once every decline has begun.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    grouping,
    lit,
    when,
)

from fanpulse.config import DEFAULT_RULE, ChurnRule
from fanpulse.functions.cleaning import to_boolean, finite_or_null
from fanpulse.functions.columns import total
from fanpulse.functions.engagement import (
    cohort,
    is_flagged,
    is_known_churner,
    is_positive,
    finite_score,
)
from fanpulse.functions.ratios import ratio_or_null, ratio_or_zero
from fanpulse.operators.churn import flag_history
from fanpulse.operators.history import compute_engagement_trend
from fanpulse.operators.joins import join_fan_dimension, last_week, filter_latest_week
from fanpulse.operators.ranking import compute_cumulative_counts
from fanpulse.operators.reports import with_season_total

OUTCOMES = ("true_positives", "false_positives", "false_negatives")


def with_labels(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Join each fan's churn label and decline start week to the snapshots, dropping unknown fans."""
    return join_fan_dimension(snapshots, fans, "is_planted_churn", "decline_start_week")


def outcome_counts(predicted: Column, actual: Column) -> list[Column]:
    """Return aggregate expressions that count the three confusion matrix ``OUTCOMES``."""
    conditions = (predicted & actual, predicted & ~actual, ~predicted & actual)
    return [
        count_if(condition).alias(name) for name, condition in zip(OUTCOMES, conditions)
    ]


def with_detection_rates(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to outcome counts; each is 0 where it is undefined."""
    tp, fp, fn = map(col, OUTCOMES)
    return counts.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def detection_metrics(
    snapshots: DataFrame, fans: DataFrame, by: Sequence[str] = ("week",)
) -> DataFrame:
    """Compute flag and outcome counts, precision, recall and F1 per group, evaluating each snapshot as of its week."""
    grouped = with_labels(snapshots, fans).groupBy(*by)
    counts = grouped.agg(
        count_if(is_flagged()).alias("n_flagged"),
        *outcome_counts(is_flagged(), is_positive()),
    )
    return with_detection_rates(counts)


def evaluate_latest_week(raw_snapshots: DataFrame, raw_fans: DataFrame) -> DataFrame:
    """Return one row of detection metrics for the latest week of data that may contain duplicate fan IDs.

    Every matching pair of rows counts. Both sides are pre-aggregated per fan and the counts multiplied, so duplicate
    join keys cause no fan-out.
    """
    flag_counts = (
        filter_latest_week(raw_snapshots)
        .groupBy("fan_id")
        .agg(
            count_if(is_flagged()).alias("flagged"),
            count_if(~is_flagged()).alias("unflagged"),
        )
    )
    label_counts = (
        raw_fans.withColumn("week", last_week(raw_snapshots))
        .groupBy("fan_id")
        .agg(
            count_if(is_positive()).alias("positive"),
            count_if(~is_positive()).alias("negative"),
        )
    )
    counts = flag_counts.join(label_counts, "fan_id", "left").agg(
        total("flagged").alias("n_listed"),
        total(col("flagged") * col("positive")).alias("true_positives"),
        total(col("flagged") * col("negative")).alias("false_positives"),
        total(col("unflagged") * col("positive")).alias("false_negatives"),
    )
    return with_detection_rates(
        counts.select(last_week(raw_snapshots).alias("week"), "*")
    )


def dashboard_confusion(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Count outcomes for every grouping set of week, plan and tier, ignoring onset. Pre-aggregates before the cube."""
    cube_dims = {"week": "all_weeks", "plan_tier": "all_plans", "tier": "all_tiers"}
    grouped = join_fan_dimension(
        snapshots, fans, "plan_tier", "is_planted_churn"
    ).groupBy(*cube_dims)
    return (
        grouped.agg(*outcome_counts(is_flagged(), is_known_churner()))
        .cube(*cube_dims)
        .agg(
            *[
                (grouping(dimension) == 1).alias(flag_col)
                for dimension, flag_col in cube_dims.items()
            ],
            *[F.sum(name).alias(name) for name in OUTCOMES],
        )
        .select(*cube_dims.values(), *cube_dims, *OUTCOMES)
    )


def dashboard_rates(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Compute weekly and season-total at-risk counts and detection rates, ignoring onset. Undefined rates are null."""
    labels = fans.select("fan_id", is_known_churner().alias("label"))
    # Fans missing from the dimension have a null label, so their flags count toward at_risk_count but no outcome.
    weekly_counts = (
        join_fan_dimension(snapshots, labels, "label", how="left")
        .groupBy("week")
        .agg(
            count_if(is_flagged()).alias("at_risk_count"),
            *outcome_counts(is_flagged(), col("label")),
        )
    )
    tp, fp, fn = map(col, OUTCOMES)
    precision = ratio_or_null(tp, tp + fp)
    recall = ratio_or_null(tp, tp + fn)
    return with_season_total(weekly_counts).select(
        "week",
        "at_risk_count",
        precision.alias("precision"),
        recall.alias("recall"),
        ratio_or_null(2 * precision * recall, precision + recall).alias("f1_score"),
    )


def gate_decomposition(
    snapshots: DataFrame, fans: DataFrame, rule: ChurnRule = DEFAULT_RULE
) -> DataFrame:
    """Count the fans per week and cohort that meet the decline condition, the low-score condition and both."""
    flags = flag_history(snapshots.select("fan_id", "week", "engagement_score"), rule)
    return (
        join_fan_dimension(flags, fans, "is_planted_churn")
        .groupBy("week", cohort().alias("cohort"))
        .agg(
            count("*").alias("n_fans"),
            count_if("is_declining").alias("n_declining"),
            count_if("is_low").alias("n_low"),
            count_if("at_risk").alias("n_both"),
        )
    )


def cohort_score_change(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Compute the mean score change and the number of fans whose score fell, per week and cohort."""
    return (
        join_fan_dimension(
            compute_engagement_trend(snapshots), fans, "is_planted_churn"
        )
        .groupBy("week", cohort().alias("cohort"))
        .agg(
            count("*").alias("n_fans"),
            count("score_delta").alias("n_compared"),
            count_if(col("score_delta") < 0).alias("n_fallers"),
            avg("score_delta").alias("mean_change"),
        )
    )


def detection_delay(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Compute the detection delay and the pre- and post-onset flag counts for each known churner with an onset week."""
    onset = col("decline_start_week")
    week = col("week")
    churners = fans.filter(
        is_known_churner() & finite_or_null(onset).isNotNull()
    ).select("fan_id", onset)
    flags = snapshots.filter(is_flagged()).select(
        "fan_id", "week", (week == last_week(snapshots)).alias("is_current")
    )
    first_flag_week = F.min(when(week >= onset, week))
    return (
        churners.join(flags, "fan_id", "left")
        .groupBy("fan_id", onset)
        .agg(
            first_flag_week.alias("first_flag_week"),
            (first_flag_week - onset).alias("delay_weeks"),
            count_if(week < onset).alias("flags_before"),
            count_if(week >= onset).alias("flags_after"),
            bool_or(to_boolean("is_current")).alias("flagged_now"),
        )
    )


def precision_recall_curve(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Compute weekly precision and recall with each distinct score as the cutoff, selecting fans at or below it."""
    labelled = with_labels(snapshots, fans).withColumn("cutoff", finite_score())
    curve = compute_cumulative_counts(
        labelled, "cutoff", ["week"], {"selected": lit(True), "positive": is_positive()}
    )
    return curve.select(
        "week",
        "cutoff",
        col("selected_through").alias("n_selected"),
        col("positive_through").alias("true_positives"),
        ratio_or_zero("positive_through", "selected_through").alias("precision"),
        ratio_or_zero("positive_through", "positive_total").alias("recall"),
    )
