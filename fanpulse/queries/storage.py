"""Queries that read, write and validate tables and files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fanpulse.config import SIGNALS
from fanpulse.operators import quality
from fanpulse.operators.feeds import LOAD_KEY
from fanpulse.operators.joins import last_week, filter_latest_week
from fanpulse.plans import audit, fan_dimension, reviews
from fanpulse.plans.mart import export_season, publish
from fanpulse.queries.scratch import scratch_mart
from fanpulse.sources.inputs import read_raw_input, read_input, read_snapshots_and_fans
from fanpulse.sources.office_files import (
    FAN_FILES,
    METRIC_FILES,
    SNAPSHOT_FILES,
    FileKind,
    load_files,
)
from fanpulse.workspace import scratch_folder

# For each table with an unenforced key: the key columns and the value columns that distinguish row versions.
INTENDED_KEYS = {
    "fan_signals": (["fan_id", "week"], [f"{signal}_signal" for signal in SIGNALS]),
    "fan_batches": (["fan_id"], fan_dimension.ATTRIBUTE_COLUMNS),
    "metric_log": ([*LOAD_KEY, "metric_name"], ["value"]),
}


def _load_exports(spark: SparkSession, data_dir: str, kind: FileKind) -> DataFrame:
    return load_files(
        read_input(spark, data_dir, "export_files"),
        kind,
        scratch_folder(spark, "exports"),
    )


def scan_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all exported weekly snapshot files into one typed DataFrame."""
    return _load_exports(spark, data_dir, SNAPSHOT_FILES)


def scan_fans_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all exported fan dimension files into one typed DataFrame."""
    return _load_exports(spark, data_dir, FAN_FILES)


def scan_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all exported metric logs, skipping malformed files and rows."""
    return _load_exports(spark, data_dir, METRIC_FILES)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored snapshots with their declared schema, casting ``at_risk`` to boolean."""
    return read_input(spark, data_dir, "stored_snapshots")


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fan dimension, casting its 0/1 churn label to a non-null boolean."""
    return read_input(spark, data_dir, "fans")


def union_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and exported snapshots by column name, tagging each row with its origin."""
    stored_snapshots = scan_table(spark, data_dir).withColumn("origin", lit("stored"))
    return stored_snapshots.unionByName(
        scan_snapshot_csv(spark, data_dir).withColumn("origin", lit("exported"))
    )


def write_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored snapshots as CSV partitioned by week and read them back."""
    snapshots, fans = read_snapshots_and_fans(spark, data_dir)
    return export_season(fans, snapshots, scratch_folder(spark, "csv"))


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the fan and snapshot tables, enforcing schemas and primary keys, and return their row counts."""
    (snapshots, fans), mart = read_snapshots_and_fans(spark, data_dir), scratch_mart(
        spark
    )
    mart.create_tables()
    mart.fans.append(fans)
    mart.snapshots.append(snapshots)
    return mart.table_sizes()


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest week to a table of earlier snapshots, enforcing the primary key, and return the table."""
    snapshots = scan_table(spark, data_dir)
    table = scratch_mart(spark).snapshots
    table.seed(snapshots.filter(col("week") < last_week(snapshots)))
    table.append(filter_latest_week(snapshots))
    return table.read()


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the fan table from the sign-up batches, overwrite it with the ``fans`` input, and return it."""
    table = scratch_mart(spark).fans
    fans = read_input(spark, data_dir, "fans")
    table.replace(
        fan_dimension.merge_fans(
            fans.limit(0), read_input(spark, data_dir, "fan_batches")
        )
    )
    table.replace(fans)
    return spark.table(table.name)


def publish_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart's two tables and three views and return their row counts."""
    snapshots, fans = read_snapshots_and_fans(spark, data_dir)
    return publish(scratch_mart(spark), fans, snapshots)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart and query its views for currently at-risk fans and their latest score deltas."""
    (snapshots, fans), mart = read_snapshots_and_fans(spark, data_dir), scratch_mart(
        spark
    )
    publish(mart, fans, snapshots)
    score_deltas = filter_latest_week(mart.view("v_engagement_trend")).select(
        "fan_id", "week", "score_delta"
    )
    return mart.view("v_at_risk_current").join(score_deltas, "fan_id")


def append_fan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch to the fan table on an all-or-nothing basis and return the outcome per batch."""
    fans = read_input(spark, data_dir, "fans")
    batches = read_input(spark, data_dir, "fan_batches")
    return fan_dimension.append_batches(fans, batches, scratch_folder(spark, "fans"))


def upsert_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sign-ups and updates into the fan table, keeping the latest row per fan, and return the table."""
    fans = read_input(spark, data_dir, "fans")
    batches = read_input(spark, data_dir, "fan_batches")
    return fan_dimension.upsert_fans(fans, batches, scratch_folder(spark, "fans"))


def validate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw signals into accepted and quarantined rows and return counts by week and validation result."""
    signals = read_input(spark, data_dir, "fan_signals")
    fans = read_input(spark, data_dir, "fans")
    return reviews.screen_signals(signals, fans, scratch_folder(spark, "screened"))


def audit_season_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report rejected files, lines and feed responses with reasons, writing them and the input counts to ``output``."""
    inputs = [
        read_input(spark, data_dir, name)
        for name in ("export_files", "feed_payloads", "fans", "fan_signals")
    ]
    return audit.audit_inputs(*inputs, output or scratch_folder(spark, "audit"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in tables that don't enforce uniqueness, distinguishing exact duplicates from conflicts."""
    duplicate_reports = []
    for table_name, (key_columns, value_columns) in INTENDED_KEYS.items():
        duplicates = quality.duplicate_keys(
            read_raw_input(spark, data_dir, table_name), key_columns, value_columns
        )
        duplicate_reports.append(
            duplicates.select(lit(table_name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, duplicate_reports)


def orphan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored snapshots that have no match in the fan dimension and so are dropped from joined reports."""
    return quality.find_orphan_snapshots(*read_snapshots_and_fans(spark, data_dir))


def reconcile_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the exported and stored at-risk lists row by row."""
    return quality.reconcile_at_risk(
        scan_snapshot_csv(spark, data_dir), scan_table(spark, data_dir)
    )
