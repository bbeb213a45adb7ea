"""Streaming jobs for external feeds."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from fanpulse.functions.columns import integer_divide
from fanpulse.functions.periods import iso_week_start
from fanpulse.operators.feeds import LOAD_KEY
from fanpulse.operators.joins import semi_join
from fanpulse.operators.lookups import lookup_by_keys
from fanpulse.plans.feed_loading import load_payloads
from fanpulse.schemas import DATE, LONG, METRICS, STRING, TIMESTAMP, schema_of
from fanpulse.sources.folders import ParquetFolder, TableSpec
from fanpulse.sources.metric_log import MetricLog
from fanpulse.sources.payloads import PAGEVIEWS, SEARCH
from fanpulse.streaming.ledger import Ledger
from fanpulse.streaming.published import DEFAULT_NAMESPACE, PublishedTable
from fanpulse.streaming.runtime import PublishedStreamJob, StreamJob
from fanpulse.workspace import materialize

READINGS_SCHEMA = schema_of(
    subject_id=LONG,
    source=STRING,
    observed_at=TIMESTAMP,
    reading=LONG,
    week_start_date=DATE,
)
READING_METRICS_SCHEMA = schema_of(METRICS, n_readings=LONG)


def _weekly_table_spec(
    name: str, schema: StructType, key: Sequence[str] = ()
) -> TableSpec:
    return TableSpec(name, schema, tuple(key), partition_by=("week_start_date",))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep search and pageview readings with no nulls in required columns, and add ``week_start_date``."""
    dated_df = readings.withColumn(
        "week_start_date", iso_week_start("observed_at")
    ).select(*READINGS_SCHEMA.names, "arrived_at")
    return dated_df.filter(col("source").isin(SEARCH, PAGEVIEWS)).dropna(
        subset=READINGS_SCHEMA.names
    )


def weekly_aggregates() -> list[Column]:
    """Return the per-source aggregate expressions: a truncated mean for search interest and a sum for pageviews."""
    is_search = col("source") == SEARCH
    total = F.sum(col("reading").cast("decimal(28,0)"))
    return [
        when(is_search, "search_interest_score")
        .otherwise("pageview_count")
        .alias("metric_name"),
        when(is_search, integer_divide(total, count("*")))
        .otherwise(total)
        .cast("double")
        .alias("value"),
        count("*").alias("n_readings"),
    ]


def _aggregate_weekly(readings: DataFrame) -> DataFrame:
    return readings.distinct().groupBy(*LOAD_KEY).agg(*weekly_aggregates())


class FeedIngestStream(StreamJob):
    """Loads feed payloads into the metric log as they arrive. The log itself tracks what has already been loaded.

    Each batch reads only the log rows that match its weeks, subjects and sources.
    """

    table: MetricLog

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_keys = materialize(batch.select(*LOAD_KEY).dropna().distinct())
        weeks = [
            week
            for (week,) in batch_keys.select("week_start_date").distinct().collect()
        ]
        load_payloads(
            self.table,
            batch,
            semi_join(self.table.read_weeks(weeks), batch_keys, LOAD_KEY),
            ["payload_id"],
        )

    def result(self) -> DataFrame:
        """Return the log rows that were loaded from feed payloads."""
        return super().result().filter(col("payload_id").isNotNull())


class WeeklyMetricStream(PublishedStreamJob):
    """Aggregates readings into Monday-to-Sunday metrics, published as ``namespace.weekly_metrics``.

    A week is published once a later week has a reading. After that, a late reading publishes a new version of only the
    affected subject's metric. Readings delivered more than once are deduplicated.
    """

    def __init__(
        self, spark: SparkSession, output: str, namespace: str = DEFAULT_NAMESPACE
    ):
        spec = _weekly_table_spec("weekly_metrics", READING_METRICS_SCHEMA, LOAD_KEY)
        table = PublishedTable(
            spark, output, spec, namespace, READING_METRICS_SCHEMA.names
        )
        self.readings = Ledger(
            spark, output, _weekly_table_spec("weekly_metrics_ledger", READINGS_SCHEMA)
        )
        super().__init__(table, [table, self.readings])

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_readings(stream).drop("arrived_at")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self.readings.land(batch.distinct(), batch_id)
        if not partitions.touched:
            return
        # The latest week is never published, so the previous latest week may now be ready to publish.
        prev_latest_week = max(partitions.earlier, default=date.min)
        *closed_weeks, _latest_week = sorted(partitions.touched | partitions.earlier)
        ready_df = self.readings.entries(
            [week for week in closed_weeks if week >= prev_latest_week]
        )
        if late_weeks := [
            week for week in partitions.touched if week < prev_latest_week
        ]:
            late_df = self.readings.entries(late_weeks, of=batch_id)
            ready_df = ready_df.union(
                lookup_by_keys(self.readings.entries(late_weeks), late_df, LOAD_KEY)
            )
        self.table.update(_aggregate_weekly(ready_df), batch_id)


class SettledMetricStream(StreamJob):
    """Writes final weekly metrics for consumers that can't handle updates: each week is written once and never revised.

    A week is settled once the stream sees a reading observed ``grace_days`` after the week's end. Readings dated after
    their own arrival don't advance the watermark, and readings for an already settled week are too late. Both are
    excluded from the metrics and available from ``set_aside``.
    """

    def __init__(self, spark: SparkSession, output: str, grace_days: int = 28):
        self.wait = timedelta(days=7 + grace_days)
        self.readings = Ledger(
            spark, output, _weekly_table_spec("settled_metrics_ledger", READINGS_SCHEMA)
        )
        rejected_schema = schema_of(
            READINGS_SCHEMA, arrived_at=TIMESTAMP, reason=STRING
        )
        self.refused = Ledger(
            spark,
            output,
            _weekly_table_spec("settled_metrics_set_aside", rejected_schema),
        )
        progress_schema = schema_of(newest_day=DATE, week_start_date=DATE)
        self.progress = Ledger(
            spark,
            output,
            _weekly_table_spec("settled_metrics_progress", progress_schema),
        )
        table = ParquetFolder(
            spark,
            output,
            _weekly_table_spec("settled_metrics", READING_METRICS_SCHEMA, LOAD_KEY),
        )
        super().__init__(table, [self.readings, self.refused, self.progress])

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_readings(stream)

    def _watermark(self, before: int) -> date | None:
        """Return the watermark from batches with IDs below ``before``. Weeks starting on or before it are settled."""
        (max_event_date,) = (
            self.progress.entries(before=before).agg(F.max("newest_day")).first()
        )
        return max_event_date and max_event_date - self.wait

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        prev_watermark = self._watermark(before=batch_id)
        reason = when(col("observed_at") > col("arrived_at"), "dated after its arrival")
        checked_df = batch.withColumn(
            "reason",
            reason.when(col("week_start_date") <= lit(prev_watermark), "too late"),
        )
        self.refused.land(checked_df.filter(col("reason").isNotNull()), batch_id)

        valid_df = checked_df.filter(col("reason").isNull()).select(
            *READINGS_SCHEMA.names
        )
        partitions = self.readings.land(valid_df.distinct(), batch_id)
        if not partitions.touched:
            return
        progress_exprs = F.max("observed_at").alias("newest_day"), F.max(
            "week_start_date"
        ).alias("week_start_date")
        self.progress.land(valid_df.agg(*progress_exprs), batch_id)
        watermark = self._watermark(before=batch_id + 1)
        if ready_weeks := [
            week
            for week in partitions.touched | partitions.earlier
            if (prev_watermark or date.min) < week <= watermark
        ]:
            self.table.replace_partitions(
                _aggregate_weekly(self.readings.entries(ready_weeks))
            )

    def set_aside(self) -> DataFrame:
        """Return the rejected readings, each with its rejection ``reason``."""
        return self.refused.entries()
