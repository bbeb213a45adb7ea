"""Data quality checks and analyst reports for raw signals, standalone exports and scored seasons."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fanpulse.config import DEFAULT_MODEL, ScoringModel
from fanpulse.operators import evaluation, history, quality, reports, significance
from fanpulse.operators.joins import filter_latest_week
from fanpulse.plans.mart import Mart
from fanpulse.sources.deliveries import Delivery, publish_parquet
from fanpulse.sources.exports import stage_csv
from fanpulse.sources.tables import FANS, SNAPSHOTS
from fanpulse.workspace import run_concurrently, scratch_scope


def write_report(output: str, **sections: DataFrame) -> None:
    """Write each report section as CSV to its own directory in ``output``. If any write fails, none is committed."""
    spark = next(iter(sections.values())).sparkSession
    with Delivery(spark, output) as delivery:
        run_concurrently(
            spark,
            *[partial(stage_csv, delivery, df, name) for name, df in sections.items()]
        )


def screen_signals(
    signals: DataFrame,
    fans: DataFrame,
    output: str,
    model: ScoringModel = DEFAULT_MODEL,
) -> DataFrame:
    """Validate and partition raw signals in one pass, and return row counts by week and validation status.

    Under ``output/signals``, valid rows are written unchanged to ``status=accepted`` and all others to
    ``status=quarantined``, subpartitioned by ``verdict``.
    """
    status = when(col("verdict") == quality.ACCEPTED, "accepted").otherwise(
        "quarantined"
    )
    validated = quality.with_validation_status(signals, fans, model).withColumn(
        "status", status
    )
    return quality.count_by_validation_status(
        publish_parquet(validated, output, "signals", ["status", "verdict"])
    )


def season_sanity_report(signals: DataFrame, fans: DataFrame, output: str) -> DataFrame:
    """Return attendance by week and cohort, and write fan, labelled fan and row counts to ``output/input_sizes``."""
    write_report(output, input_sizes=reports.input_sizes(signals, fans))
    return reports.compute_attendance_by_cohort(signals, fans)


def engagement_report(snapshots: DataFrame, output: str) -> DataFrame:
    """Return the latest week's tier distribution, and write its histogram and five sample histories to ``output``."""
    write_report(
        output,
        score_histogram=reports.score_histogram(snapshots).orderBy("bin_no"),
        sample_histories=history.sample_histories(snapshots).sortWithinPartitions(
            "fan_id", "week"
        ),
    )
    return reports.compute_tier_distribution(snapshots)


def churn_review(snapshots: DataFrame, fans: DataFrame, output: str) -> DataFrame:
    """Return the latest week's detection metrics, counting duplicates, and write its at-risk list to ``output``."""
    write_report(
        output,
        at_risk_list=reports.at_risk_list(filter_latest_week(snapshots)).orderBy(
            "list_position"
        ),
    )
    return evaluation.evaluate_latest_week(snapshots, fans)


def review_season(mart: Mart, output: str) -> DataFrame:
    """Publish the mart's stored season without rescoring it, and return dashboard metrics by plan.

    Writes the statistical validation and the histories of currently at-risk fans to ``output``.
    """
    mart.create_tables()
    mart.define_views()
    snapshots = mart.view(SNAPSHOTS.name)
    fans = mart.view(FANS.name)
    with scratch_scope(mart.spark):
        write_report(
            output,
            statistical_validation=significance.validate_latest_week(snapshots, fans),
            fan_drilldown=history.get_fan_history(snapshots, fans).sortWithinPartitions(
                "fan_id", "week"
            ),
        )
    return reports.plan_dashboard(snapshots, fans)
