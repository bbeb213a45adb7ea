"""Queries for churn detection metrics, significance tests and parameter tuning."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.functions.engagement import is_positive
from fanpulse.functions.ratios import ratio_or_null
from fanpulse.operators import evaluation, significance, tuning
from fanpulse.operators.joins import filter_latest_week
from fanpulse.plans import reviews
from fanpulse.queries.storage import scan_fans_csv, scan_snapshot_csv
from fanpulse.sources.inputs import (
    read_input,
    read_recent_snapshots_and_fans,
    read_snapshots_and_fans,
)
from fanpulse.workspace import scratch_folder


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the static and onset-aware churn labels for every snapshot of a known fan."""
    labelled = evaluation.with_labels(*read_snapshots_and_fans(spark, data_dir))
    return labelled.select(
        "fan_id", "week", "is_planted_churn", is_positive().alias("is_positive")
    )


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly precision, recall and F1 for the stored flags."""
    return evaluation.detection_metrics(*read_snapshots_and_fans(spark, data_dir))


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision by week and tier with both zero-division defaults: 0 for evaluation, null for dashboards."""
    metrics = evaluation.detection_metrics(
        *read_snapshots_and_fans(spark, data_dir), by=["week", "tier"]
    )
    precision_or_null = ratio_or_null("true_positives", "n_flagged").alias(
        "precision_or_blank"
    )
    return metrics.select(
        "week", "tier", "n_flagged", "true_positives", "precision", precision_or_null
    )


def dashboard_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's true positive, false positive and false negative counts, cubed by week, plan and tier."""
    return evaluation.dashboard_confusion(*read_snapshots_and_fans(spark, data_dir))


def dashboard_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's at-risk count, precision, recall and F1, per week and pooled over the season."""
    return evaluation.dashboard_rates(*read_snapshots_and_fans(spark, data_dir))


def gate_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fans meeting each churn rule condition by week and cohort, to show which one limits detection."""
    return evaluation.gate_decomposition(*read_snapshots_and_fans(spark, data_dir))


def cohort_score_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize week-over-week score changes by cohort, to show whether a decline has levelled off."""
    return evaluation.cohort_score_change(*read_snapshots_and_fans(spark, data_dir))


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known churner's detection delay, including fans who were missed or are no longer flagged."""
    return evaluation.detection_delay(*read_snapshots_and_fans(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall at every score threshold for the latest week."""
    snapshots, fans = read_recent_snapshots_and_fans(spark, data_dir)
    return evaluation.precision_recall_curve(filter_latest_week(snapshots), fans).drop(
        "week"
    )


def churn_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest week's detection metrics using only the office CSV exports."""
    snapshots = scan_snapshot_csv(spark, data_dir)
    fans = scan_fans_csv(spark, data_dir)
    return reviews.churn_review(snapshots, fans, scratch_folder(spark, "review"))


def cohort_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether known churners score lower than other fans each week, overall and within each plan."""
    return significance.cohort_rank_test(*read_snapshots_and_fans(spark, data_dir))


def detection_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% and 99% Wilson confidence intervals for each week's precision and recall."""
    return significance.compute_detection_intervals(
        *read_snapshots_and_fans(spark, data_dir)
    )


def enrichment_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a hypergeometric test of whether each week's flags identify more churners than expected by chance."""
    return significance.run_enrichment_test(*read_snapshots_and_fans(spark, data_dir))


def detection_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's lift: precision divided by the churn base rate."""
    return enrichment_test(spark, data_dir).select(
        "week",
        ratio_or_null("observed_true_positives", "n_flagged").alias("precision"),
        ratio_or_null("n_labelled", "population_size").alias("base_rate"),
        "lift",
    )


def statistical_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's rank test, confidence intervals and enrichment test in one row."""
    return significance.validate_latest_week(
        *read_recent_snapshots_and_fans(spark, data_dir)
    )


def bootstrap_season_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for season-wide precision, recall and F1, resampling at the fan level."""
    return significance.bootstrap_season_intervals(
        *read_snapshots_and_fans(spark, data_dir)
    )


def churn_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season-wide detection metrics for a grid search over streak length and risk percentile."""
    return tuning.sweep_churn_rule(*read_snapshots_and_fans(spark, data_dir))


def score_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly F1 for trailing scoring windows of four, six and eight weeks."""
    return tuning.sweep_score_window(
        read_input(spark, data_dir, "fan_signals"), read_input(spark, data_dir, "fans")
    )
