"""Streaming state on shared storage for jobs that can't drop late rows, partitioned so cost scales with batch size."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from fanpulse import schemas
from fanpulse.operators.lookups import lookup_by_keys
from fanpulse.sources import files
from fanpulse.sources.folders import ParquetFolder, TableSpec, get_page_limited_writer

COMPACTION_SETTING = "spark.fanpulse.ledger.maxBatches"
DEFAULT_MAX_BATCHES = 64


@dataclass(frozen=True)
class BatchPartitions:
    """The week partitions written by the current batch and by earlier batches."""

    touched: set
    earlier: set


class Ledger(ParquetFolder):
    """Stores entries partitioned by week (the only partition column of ``spec``) and then by batch ID.

    A replayed batch overwrites its own entries, and reading a week scans only its partition. When a week accumulates
    too many batches, their entries are passed through ``merge`` and compacted into a single batch. Each file is sorted
    by its first column to speed up :func:`lookup_by_keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        (self._week,) = spec.partition_by
        self._sorted_by = next(name for name in spec.schema.names if name != self._week)
        self._merge = merge or (lambda df: df)
        entry_schema = schemas.schema_of(spec.schema, batch_id=schemas.LONG)
        super().__init__(
            spark,
            folder,
            replace(spec, schema=entry_schema, partition_by=(self._week, "batch_id")),
        )

    def land(self, entries: DataFrame, batch_id: int) -> BatchPartitions:
        """Write one batch's entries. The returned partitions come from directory names, without a data scan."""
        self.replace_partitions(entries.withColumn("batch_id", lit(batch_id)))
        existing_weeks = {
            week
            for week, n_batches in self._batches_beside(batch_id).items()
            if n_batches
        }
        return BatchPartitions(
            {week for week in self._weeks() if self._has_batch(week, batch_id)},
            existing_weeks,
        )

    def entries(
        self,
        weeks: Collection | None = None,
        of: int | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read entries for ``weeks`` (default: all), optionally only from batch ``of`` or batch IDs below ``before``."""
        entries = self.read() if weeks is None else self.read_partitions(weeks)
        if of is not None:
            entries = entries.filter(col("batch_id") == of)
        if before is not None:
            entries = entries.filter(col("batch_id") < before)
        return entries.drop("batch_id")

    def compact(self, batch_id: int) -> None:
        """Compact partitions that hold too many batches.

        Call this before a batch reads or writes anything. Earlier batches are committed by then and safe to merge.
        """
        self.finish_rewrites()
        max_batches = int(
            self.spark.conf.get(COMPACTION_SETTING, str(DEFAULT_MAX_BATCHES))
        )
        if weeks_to_compact := [
            week
            for week, n_batches in self._batches_beside(batch_id).items()
            if n_batches > max_batches
        ]:
            merged_df = self._merge(self.entries(weeks_to_compact, before=batch_id))
            self.rewrite(merged_df.withColumn("batch_id", lit(batch_id - 1)))

    def _weeks(self) -> list:
        prefix = f"{self.path}/{self._week}="
        parse = (
            date.fromisoformat
            if self.spec.schema[self._week].dataType == schemas.DATE
            else int
        )
        folders = [
            folder
            for folder in files.list_children(self.spark, self.path)
            if folder.startswith(prefix)
        ]
        return [parse(folder.removeprefix(prefix)) for folder in folders]

    def _has_batch(self, week: object, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self._partition(week)}/batch_id={batch_id}")

    def _batches_beside(self, batch_id: int) -> dict:
        """Count the batches in each week, excluding ``batch_id`` so that the counts are stable across replays."""
        return {
            week: files.count_children(self.spark, self._partition(week))
            - self._has_batch(week, batch_id)
            for week in self._weeks()
        }

    def _clustered(self, df: DataFrame) -> DataFrame:
        return (
            super()
            ._clustered(df)
            .sortWithinPartitions(*self.spec.partition_by, self._sorted_by)
        )

    def _apply_rewrite(self, df: DataFrame) -> None:
        for (week,) in df.select(self._week).distinct().collect():
            entries = df.filter(col(self._week) == week).drop(self._week)
            writer = get_page_limited_writer(
                entries.sortWithinPartitions("batch_id", self._sorted_by)
            ).partitionBy("batch_id")
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                self._rewritten_partition(week)
            )

    def _rewritten_partition(self, week: object) -> str:
        return self._partition(week)


class VersionedTable(Ledger):
    """A keyed table where each batch upserts by appending new versions of only the changed rows."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        versioned_spec = replace(
            spec, schema=schemas.schema_of(spec.schema, version=schemas.LONG)
        )
        super().__init__(spark, folder, versioned_spec, self._newest)

    def update(self, df: DataFrame, batch_id: int) -> None:
        self.replace_partitions(
            df.withColumns({"version": lit(batch_id), "batch_id": lit(batch_id)})
        )

    def current(
        self,
        keys: DataFrame,
        partitions: Collection | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Return the latest row for each of ``keys``, optionally limited to ``partitions`` and batch IDs below ``before``."""
        return self._newest(
            lookup_by_keys(self.entries(partitions, before=before), keys, self.spec.key)
        ).drop("version")

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*versions.columns), "version").alias("newest")
        return versions.groupBy(*self.spec.key).agg(latest_row).select("newest.*")
