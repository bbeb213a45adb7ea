"""Load raw feed payloads into the metric log.

Payloads are deduplicated against the log itself, and all rows of a load are written to one file. Reruns and
interrupted runs therefore produce neither duplicates nor partial loads.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, inline, lit, when

from fanpulse.functions.periods import completed_week_start
from fanpulse.operators.feeds import (
    FETCH_ORDER,
    select_new_loads,
    explode_sources,
    metric_rows,
    summarize_payloads,
    typed_records,
)
from fanpulse.schemas import STRING, schema_of
from fanpulse.sources.exports import has_export, write_csv
from fanpulse.sources.deliveries import publish_parquet
from fanpulse.sources.folders import ParquetFolder
from fanpulse.sources.inputs import create_literal_df, read_input
from fanpulse.sources.metric_log import CsvMetricLog, MetricLog, SalvagedLog
from fanpulse.sources.payloads import DEMAND, PAGEVIEWS, parse_payloads
from fanpulse.workspace import materialize, scratch_scope


def load_payloads(
    log: ParquetFolder,
    payloads: DataFrame,
    existing_metrics: DataFrame,
    order_by: Sequence[str] = FETCH_ORDER,
) -> DataFrame:
    """Append the first valid payload for each key missing from ``existing_metrics``, the relevant subset of the log.

    Returns the result of ``select_new_loads``. It is materialized before the append, because re-evaluating the
    plan against the updated log would find nothing to load.
    """
    new_loads = materialize(
        select_new_loads(summarize_payloads(payloads), existing_metrics, order_by)
    )
    log.append(metric_rows(new_loads))
    return new_loads


def backfill(log: MetricLog, payloads: DataFrame) -> DataFrame:
    """Backfill the log from all payloads and return it, with ``is_new`` marking rows loaded from a payload."""
    with scratch_scope(log.spark):
        load_payloads(log, payloads, log.read())
    return (
        log.read()
        .withColumn("is_new", col("payload_id").isNotNull())
        .drop("payload_id")
    )


def ingest_week(
    log: MetricLog, payloads: DataFrame, week: date | None = None
) -> DataFrame:
    """Load one week (default: the last completed week as of the latest fetch) and return each source's status.

    The status is ``skipped`` if the source is already loaded or has no payloads, otherwise ``pulled`` or ``failed``.
    """
    if week is None:
        week = payloads.agg(completed_week_start(F.max("fetched_at"))).first()[0]
    week_payloads = payloads.filter(col("week_start_date") == week)
    new_loads = load_payloads(
        log, week_payloads, log.read_weeks([week] if week else [])
    )
    any_succeeded = col("any_succeeded")
    return (
        explode_sources(payloads.select("subject_id").distinct())
        .join(new_loads, ["subject_id", "source"], "left")
        .select(
            "subject_id",
            lit(week).cast("date").alias("week_start_date"),
            "source",
            when(any_succeeded, "pulled")
            .when(~any_succeeded, "failed")
            .otherwise("skipped")
            .alias("status"),
            coalesce(array_size("metrics"), lit(0)).alias("rows_appended"),
        )
    )


def run_week(
    spark: SparkSession, data_dir: str, output: str, week: date | None = None
) -> DataFrame:
    """Run ``ingest_week`` on the log in ``output``, which extends the base log in ``data_dir``.

    Log files confirmed not to be valid Parquet are treated as empty and listed in ``output/damaged_log_files``.
    """
    log = SalvagedLog.after(spark, data_dir, output)
    report = ingest_week(log, read_input(spark, data_dir, "feed_payloads"), week)
    if log.damaged_files or has_export(spark, output, "damaged_log_files"):
        corrupt_files = create_literal_df(
            spark,
            [(name,) for name in sorted(log.damaged_files)],
            schema_of(file=STRING),
        )
        write_csv(corrupt_files, output, "damaged_log_files")
    return report


def continue_csv_log(
    seed_metrics: DataFrame, payloads: DataFrame, output: str
) -> DataFrame:
    """Seed the CSV log in ``output`` with ``seed_metrics``, backfill it from all payloads and return its rows."""
    log = CsvMetricLog(payloads.sparkSession, output)
    log.seed(seed_metrics)
    with scratch_scope(log.spark):
        load_payloads(log, payloads, log.read())
    return log.read()


def extract_records(payloads: DataFrame, output: str) -> DataFrame:
    """Parse demand and pageview payloads into ``output/payload_records`` and return one row per record.

    Unparseable payloads are quarantined with their raw text in that table's ``status=rejected`` partition.
    """
    is_readable = col("is_readable")
    parsed = parse_payloads(payloads, (DEMAND, PAGEVIEWS)).select(
        "payload_id",
        "source",
        "http_status",
        typed_records().alias("records"),
        when(~is_readable, col("payload")).alias("raw_text"),
        when(is_readable, "accepted").otherwise("rejected").alias("status"),
    )
    accepted = publish_parquet(parsed, output, "payload_records", ["status"]).filter(
        col("status") == "accepted"
    )
    records = accepted.select("payload_id", "source", inline("records"))
    return records.select(
        "payload_id", "record_no", "source", "score", "popularity", "views"
    )
