"""Streaming queries that each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.queries.scratch import scratch_log
from fanpulse.sources.files import generate_unique_name
from fanpulse.sources.inputs import read_input, stream_input
from fanpulse.streaming.feeds import (
    FeedIngestStream,
    SettledMetricStream,
    WeeklyMetricStream,
)
from fanpulse.streaming.signals import (
    CompletenessStream,
    SignalAverageStream,
    SnapshotStream,
)
from fanpulse.streaming.snapshots import DashboardStream, DeclineAlertStream
from fanpulse.workspace import scratch_folder


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the snapshot table from the signal stream, restating it for late-arriving data."""
    job = SnapshotStream(spark, scratch_folder(spark, "stream"))
    job.catch_up(stream_input(spark, data_dir, "fan_signals"))
    return job.close_season()


def stream_signal_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each fan's latest recency-weighted means from the signal stream."""
    job = SignalAverageStream(
        spark,
        scratch_folder(spark, "stream"),
        namespace=generate_unique_name("fanpulse"),
    )
    return job.catch_up(stream_input(spark, data_dir, "fan_signals"))


def stream_week_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each week's completeness at close and its late-arrival counts from the signal stream."""
    job = CompletenessStream(
        spark,
        scratch_folder(spark, "stream"),
        read_input(spark, data_dir, "season_weeks"),
    )
    return job.catch_up(stream_input(spark, data_dir, "fan_signals"))


def stream_decline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert from the snapshot stream whenever a fan's score declines for three consecutive weeks."""
    job = DeclineAlertStream(spark, scratch_folder(spark, "stream"))
    return job.catch_up(stream_input(spark, data_dir, "stored_snapshots"))


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dashboard's aggregates by week and plan from the snapshot stream."""
    job = DashboardStream(
        spark, scratch_folder(spark, "stream"), read_input(spark, data_dir, "fans")
    )
    return job.catch_up(stream_input(spark, data_dir, "stored_snapshots"))


def stream_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming readings into search and pageview metrics for each completed week."""
    job = WeeklyMetricStream(
        spark, scratch_folder(spark, "stream"), generate_unique_name("fanpulse")
    )
    return job.catch_up(stream_input(spark, data_dir, "feed_readings"))


def stream_settled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append finalized search and pageview metrics for weeks that ended at least four weeks ago in event time."""
    job = SettledMetricStream(spark, scratch_folder(spark, "stream"))
    return job.catch_up(stream_input(spark, data_dir, "feed_readings"))


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streaming feed responses into the metric log exactly once per load key and return the appended rows."""
    return FeedIngestStream(scratch_log(spark, data_dir)).catch_up(
        stream_input(spark, data_dir, "feed_payloads")
    )
