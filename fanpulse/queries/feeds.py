"""Queries for external market interest feeds and the weekly metric log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fanpulse.functions import periods
from fanpulse.operators import feeds, market
from fanpulse.plans import feed_loading
from fanpulse.queries.scratch import scratch_log
from fanpulse.queries.storage import scan_metric_log
from fanpulse.sources.inputs import read_input
from fanpulse.sources.metric_log import read_base_log, recover_base_log
from fanpulse.sources.office_files import METRIC_FILES, load_files
from fanpulse.sources.payloads import DEMAND, PAGEVIEWS, SEARCH
from fanpulse.workspace import scratch_folder


def _rollup_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return feeds.metric_rows(
        feeds.summarize_payloads(
            read_input(spark, data_dir, "feed_payloads"), (source,)
        )
    )


def extract_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse demand and pageview payloads into one typed record per event or day."""
    return feed_loading.extract_records(
        read_input(spark, data_dir, "feed_payloads"), scratch_folder(spark, "feeds")
    )


def event_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticket demand payload to its mean event score and popularity."""
    return _rollup_source(spark, data_dir, DEMAND)


def search_interest_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each payload's hourly search interest to a weekly score."""
    return _rollup_source(spark, data_dir, SEARCH)


def pageview_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each payload's daily page views to a weekly total."""
    return _rollup_source(spark, data_dir, PAGEVIEWS)


def ingest_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last completed week and return each source's status: pulled, skipped or failed."""
    return feed_loading.run_week(spark, data_dir, scratch_folder(spark, "feeds"))


def backfill_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the metric log from all raw payloads and return it."""
    return feed_loading.backfill(
        scratch_log(spark, data_dir), read_input(spark, data_dir, "feed_payloads")
    )


def append_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append historical rows from the office log exports to the metric log and return it."""
    log = scratch_log(spark, data_dir)
    log.append(scan_metric_log(spark, data_dir).withColumn("payload_id", lit(None)))
    return log.read().drop("payload_id")


def continue_csv_metric_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed a CSV metric log in ``output`` from the stored and exported logs, then backfill it from all payloads.

    Invalid export rows and files are quarantined in ``output`` with their rejection reasons.
    """
    output = output or scratch_folder(spark, "feeds")
    exported_metrics = load_files(
        read_input(spark, data_dir, "export_files"), METRIC_FILES, output
    )
    seed_metrics = read_base_log(spark, data_dir).unionByName(exported_metrics)
    return feed_loading.continue_csv_log(
        seed_metrics, read_input(spark, data_dir, "feed_payloads"), output
    )


def loaded_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (subject, week, source) keys in the log. Corrupt files are treated as empty, as in the weekly run."""
    metrics, _ = recover_base_log(spark, data_dir)
    return feeds.loaded_sources(metrics)


def pending_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending loads with the date range each request must cover."""
    return feeds.pending_sources(
        read_input(spark, data_dir, "feed_payloads"), read_base_log(spark, data_dir)
    )


def feed_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pulled, skipped and failed requests by week and source, given that each key is loaded at most once."""
    return feeds.count_attempt_outcomes(
        read_input(spark, data_dir, "feed_payloads"), read_base_log(spark, data_dir)
    )


def completed_week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last completed week as of each request's fetch time, and whether the request targeted that week."""
    week_start = periods.completed_week_start("fetched_at")
    return read_input(spark, data_dir, "feed_payloads").select(
        "payload_id",
        week_start.alias("completed_week_start"),
        periods.week_end(week_start).alias("completed_week_end"),
        (col("week_start_date") == week_start).alias("is_on_schedule"),
    )


def iso_week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live readings by subject, source and ISO week (Monday to Sunday)."""
    week_start = periods.iso_week_start("observed_at").alias("week_start_date")
    readings = read_input(spark, data_dir, "feed_readings")
    return readings.groupBy("subject_id", "source", week_start).agg(
        count("*").alias("n_readings")
    )


def metric_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's ranges of consecutive missing weeks in the metric log."""
    return market.find_log_gaps(read_base_log(spark, data_dir))


def weekly_metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the log to one row per subject and week, with week-over-week page view growth."""
    return market.pivot_metrics(read_base_log(spark, data_dir))


def normalize_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate the log to one value per subject, week, source and metric.

    Any metric name is accepted, and the result can be appended to another log.
    """
    return market.normalize_metric_log(read_base_log(spark, data_dir))


def engagement_market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each external metric and fan attendance over the season."""
    signals = read_input(spark, data_dir, "fan_signals")
    calendar = read_input(spark, data_dir, "season_weeks")
    return market.compute_attendance_correlation(
        read_base_log(spark, data_dir), signals, calendar
    )
