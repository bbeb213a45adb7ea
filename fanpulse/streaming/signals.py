"""Streaming jobs for raw signals."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from fanpulse.config import (
    DEFAULT_MODEL,
    DEFAULT_RULE,
    SIGNALS,
    ChurnRule,
    ScoringModel,
)
from fanpulse.functions.periods import seconds_between, window_start
from fanpulse.operators.joins import join_lookup
from fanpulse.operators.lookups import lookup_by_keys
from fanpulse.operators.scoring import (
    in_weeks,
    build_weighted_mean_exprs,
    aggregate_weekly_totals,
)
from fanpulse.plans.season import affected_weeks, score_weeks
from fanpulse.schemas import DOUBLE, INT, LONG, schema_of
from fanpulse.sources.folders import ParquetFolder, TableSpec
from fanpulse.sources.tables import SNAPSHOTS
from fanpulse.streaming.ledger import Ledger
from fanpulse.streaming.published import DEFAULT_NAMESPACE, PublishedTable
from fanpulse.streaming.runtime import PublishedStreamJob, StreamJob
from fanpulse.workspace import materialize

# These determine which partition holds a fan's state, so they must not change for an existing output.
FAN_RANGE_BITS, N_FAN_RANGES = 12, 64

WEEK_TOTALS_SCHEMA = schema_of(
    week=INT, n_rows=LONG, **{f"{signal}_total": DOUBLE for signal in SIGNALS}
)
AVERAGES_SCHEMA = schema_of(
    fan_id=LONG,
    last_week=INT,
    n_rows=LONG,
    **{f"{signal}_avg": DOUBLE for signal in SIGNALS},
)
COMPLETENESS = TableSpec(
    "week_completeness",
    schema_of(
        week=INT,
        n_rows=LONG,
        n_late_rows=LONG,
        n_fans=LONG,
        n_fans_only_late=LONG,
        max_late_seconds=LONG,
    ),
    key=("week",),
    partition_by=("week",),
)


class SnapshotStream(StreamJob):
    """Incrementally maintains the snapshot table so that it matches a batch run over all signals received so far.

    Ranking needs the whole week's population, so per-fan state isn't enough. Each batch instead adds its weekly totals
    to a ledger, and only the weeks it could have affected are rescored.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: ScoringModel = DEFAULT_MODEL,
        rule: ChurnRule = DEFAULT_RULE,
    ):
        self.model, self.rule = model, rule
        ledger_spec = TableSpec(
            "weekly_snapshots_ledger",
            schema_of(WEEK_TOTALS_SCHEMA, fan_id=LONG),
            partition_by=("week",),
        )
        self.ledger = Ledger(spark, output, ledger_spec)
        super().__init__(ParquetFolder(spark, output, SNAPSHOTS), [self.ledger])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(in_weeks(self.model.weeks)).drop("arrived_at")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self.ledger.land(aggregate_weekly_totals(batch), batch_id)
        if not partitions.touched:
            return
        # A week is written once signals have arrived for it or for a later week.
        latest_week = max(partitions.touched | partitions.earlier)
        new_weeks = range(max(partitions.earlier, default=0) + 1, latest_week + 1)
        weeks = {
            week
            for week in affected_weeks(partitions.touched, self.model, self.rule)
            if week <= latest_week
        }
        self._store(weeks.union(new_weeks))

    def close_season(self) -> DataFrame:
        """Score any trailing season weeks that had no signals. Call this once no more signals will arrive."""
        self.ledger.finish_rewrites()
        latest_week = self.ledger.entries().agg(F.max("week")).first()[0]
        if latest_week is not None and latest_week < self.model.season_weeks:
            self._store(self.model.weeks[latest_week:])
        return self.result()

    def _store(self, weeks: Collection[int]) -> None:
        scored_df = score_weeks(
            self.table.read(), self.ledger.entries(), weeks, self.model, self.rule
        )
        self.table.replace_partitions(scored_df)


def _fan_id_bucket() -> Column:
    """Assign contiguous fan ID ranges round-robin to a fixed number of buckets, so sparse IDs don't add partitions."""
    return (
        pmod(shiftright("fan_id", FAN_RANGE_BITS), lit(N_FAN_RANGES))
        .cast("int")
        .alias("fan_range")
    )


class SignalAverageStream(PublishedStreamJob):
    """Maintains ``namespace.signal_averages``: one row per fan, with recency-weighted means as of the fan's latest week.

    Each row version includes the weekly totals for its window, which is the only state the next batch needs. A batch
    reads only the buckets that contain its fans and upserts those fans' rows. Buckets are compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: ScoringModel = DEFAULT_MODEL,
        namespace: str = DEFAULT_NAMESPACE,
    ):
        self.model = model
        schema = schema_of(
            AVERAGES_SCHEMA, window_totals=ArrayType(WEEK_TOTALS_SCHEMA), fan_range=INT
        )
        spec = TableSpec(
            "signal_averages", schema, ("fan_id",), partition_by=("fan_range",)
        )
        table = PublishedTable(spark, output, spec, namespace, AVERAGES_SCHEMA.names)
        super().__init__(table, [table])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(in_weeks(self.model.weeks)).drop("arrived_at")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(aggregate_weekly_totals(batch))
        buckets = [
            bucket
            for (bucket,) in batch_totals.select(_fan_id_bucket()).distinct().collect()
        ]
        stored_totals = self.table.current(
            batch_totals, buckets, before=batch_id
        ).select("fan_id", inline("window_totals"))
        # Clustering samples the rows before writing, so materialize them to avoid reading and merging the state twice.
        self.table.update(
            materialize(self._averages(stored_totals.unionByName(batch_totals))).select(
                "*", _fan_id_bucket()
            ),
            batch_id,
        )

    def _averages(self, totals: DataFrame) -> DataFrame:
        sum_columns = [name for name in WEEK_TOTALS_SCHEMA.names if name != "week"]
        return (
            totals.repartition("fan_id")
            .groupBy("fan_id", "week")
            .agg(*[F.sum(name).alias(name) for name in sum_columns])
            .withColumn("last_week", F.max("week").over(Window.partitionBy("fan_id")))
            .withColumn(
                "weight", col("week") - window_start("last_week", self.model.window) + 1
            )
            .filter(col("weight") > 0)
            .groupBy("fan_id", "last_week")
            .agg(
                *build_weighted_mean_exprs(),
                collect_list(struct(*WEEK_TOTALS_SCHEMA.names)).alias("window_totals"),
            )
        )


def _completeness_aggregates(*count_columns: str) -> list[Column]:
    return [
        *[F.sum(name).alias(name) for name in count_columns],
        F.max("max_late_seconds").alias("max_late_seconds"),
    ]


class CompletenessStream(StreamJob):
    """Maintains one row per season week, showing how much data arrived before the week closed and how much was late.

    Each batch looks up only its own fans to compute deltas to the distinct fan counts. A week's row is the sum of its
    deltas.
    """

    def __init__(self, spark: SparkSession, output: str, calendar: DataFrame):
        self.closings = calendar.select("week", "closes_at")
        arrivals_schema = schema_of(
            fan_id=LONG, week=INT, n_rows=LONG, n_late_rows=LONG, max_late_seconds=LONG
        )
        self.arrivals = Ledger(
            spark,
            output,
            TableSpec(
                "week_completeness_ledger", arrivals_schema, partition_by=("week",)
            ),
        )
        self.changes = Ledger(
            spark,
            output,
            replace(COMPLETENESS, name="week_completeness_changes"),
            self._totals,
        )
        super().__init__(
            ParquetFolder(spark, output, COMPLETENESS), [self.arrivals, self.changes]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("fan_id", "week", "arrived_at")

    @staticmethod
    def _totals(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("week").agg(
            *_completeness_aggregates(
                "n_rows", "n_late_rows", "n_fans", "n_fans_only_late"
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        arrivals = join_lookup(batch, self.closings, ["week"]).groupBy("week", "fan_id")
        arrivals = arrivals.agg(
            count("*").alias("n_rows"),
            count_if(col("arrived_at") > col("closes_at")).alias("n_late_rows"),
            greatest(F.max(seconds_between("closes_at", "arrived_at")), lit(0)).alias(
                "max_late_seconds"
            ),
        )
        weeks = self.arrivals.land(arrivals, batch_id).touched
        join_keys = ["fan_id", "week"]

        batch_arrivals = self.arrivals.entries(weeks, of=batch_id)
        all_late = col("n_late_rows") == col("n_rows")
        prev_arrivals = lookup_by_keys(
            self.arrivals.entries(weeks, before=batch_id), batch_arrivals, join_keys
        )
        prev_status = prev_arrivals.groupBy(*join_keys).agg(
            bool_and(all_late).alias("was_only_late")
        )
        is_new = col("fan_id").isNotNull() & col("was_only_late").isNull()
        only_late_delta = (
            when(is_new & all_late, 1)
            .when(col("was_only_late") & ~all_late, -1)
            .otherwise(0)
        )
        delta_columns = {
            "n_fans": is_new.cast("int"),
            "n_fans_only_late": only_late_delta,
        }
        deltas = batch_arrivals.join(prev_status, join_keys, "left").withColumns(
            delta_columns
        )
        self.changes.land(self._totals(deltas), batch_id)
        self.table.replace_partitions(self._totals(self.changes.entries(weeks)))
