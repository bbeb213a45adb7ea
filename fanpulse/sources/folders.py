"""The base class for stored tables, and a plain Parquet implementation that logs and streams append to in place.

Each table supports one writer at a time.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fanpulse.sources import files
from fanpulse.sources.inputs import read_folders, cast_flags_to_boolean

# Parquet stores min/max statistics per page, so small pages let lookups on sorted ids skip most of the data.
PAGE_ROWS_SETTING = "parquet.page.row.count.limit"
PAGE_ROWS = 1000


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and file layout. The first ``key`` column is an integer id.

    Within a partition, rows with the same ``cluster_by`` values (the key by default) are written to the same file.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()


def get_page_limited_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option(
        PAGE_ROWS_SETTING, df.sparkSession.conf.get(PAGE_ROWS_SETTING, str(PAGE_ROWS))
    )


class StoredTable(ABC):
    """A table stored as ``spec.name`` under ``folder``. Incoming columns are matched to its schema by name."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = files.qualify_path(spark, folder)
        self.path = f"{self.folder}/{spec.name}"

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has ever been written to."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table doesn't exist."""

    @abstractmethod
    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the rows whose first partition column is in ``values``, without listing other partitions' files."""

    @abstractmethod
    def _add(self, df: DataFrame, in_order: bool = False) -> None:
        """Append rows that are known to be new, clustering them unless ``in_order`` is set."""

    def append_missing(
        self, df: DataFrame, existing_df: DataFrame | None = None
    ) -> None:
        """Idempotently append the rows of ``df`` that aren't already in the table.

        To avoid a full table scan, pass the stored rows that ``df`` could duplicate as ``existing_df``.
        """
        self._add(self._missing(df, existing_df))

    def is_seeded(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_SEEDED")

    def seed(self, df: DataFrame, is_complete: bool = True) -> None:
        """Seed the table from ``df``, preserving row order and avoiding a shuffle unless the table is bucketed.

        If the load is interrupted or its input is incomplete, the next call resumes it. Once seeded, this is a no-op.
        """
        if not self.is_seeded():
            self._add(self._missing(df), in_order=True)
            if is_complete:
                files.touch(self.spark, f"{self.path}/_SEEDED")

    def _missing(
        self, df: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        if not self.exists():
            return df
        existing_df = self.read() if existing_df is None else existing_df
        if self.spec.key:
            return df.join(existing_df, list(self.spec.key), "left_anti")
        return self._conform(df).exceptAll(self._conform(existing_df))

    def _conform(self, df: DataFrame) -> DataFrame:
        return cast_flags_to_boolean(df).select(
            *[col(field.name).cast(field.dataType) for field in self.spec.schema]
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        # Range partitioning spreads a large week evenly across tasks and keeps a small one in a single file.
        cluster_columns = self.spec.cluster_by or self.spec.key or df.columns
        return df.repartitionByRange(
            *dict.fromkeys([*self.spec.partition_by, *cluster_columns])
        )


class ParquetFolder(StoredTable):
    """A partitioned folder that any Parquet reader can open. Spark stages writes, so a failed task changes nothing."""

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._load([self.path] if self.exists() else [])

    def read_partitions(self, values: Collection) -> DataFrame:
        return self._load(
            [
                path
                for path in map(self._partition, sorted(values))
                if files.exists(self.spark, path)
            ]
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the folder if needed. If ``df`` is empty, nothing is written or created."""
        if not df.isEmpty():
            self._add(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
        if not self.spec.partition_by:
            raise ValueError(
                f"{self.spec.name} has no partitions, so Spark would empty it before writing"
            )
        writer = get_page_limited_writer(
            self._clustered(self._conform(df))
        ).partitionBy(*self.spec.partition_by)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions like ``replace_partitions``, for a ``df`` derived from this table.

        The new rows are staged in full before anything is overwritten. If the job fails after staging,
        ``finish_rewrites`` completes the change, so a job that rewrites must call it before reading.
        """
        staging_dir = files.ManagedFolder(self.spark, f"{self.path}_staged", "rewrite")
        self._conform(df).write.parquet(f"{staging_dir.path}/rows")
        staging_dir.seal()
        self._apply_staged(f"{staging_dir.path}/rows")
        staging_dir.discard()

    def finish_rewrites(self) -> None:
        """Complete a ``rewrite`` that an earlier run staged but may not have applied."""
        for staging_path in files.list_children(self.spark, f"{self.path}_staged"):
            child_paths = files.list_children(self.spark, staging_path)
            if (
                f"{staging_path}/{files.ManagedFolder.SEAL}" in child_paths
                and f"{staging_path}/_APPLIED" not in child_paths
            ):
                self._apply_staged(f"{staging_path}/rows")
                files.touch(self.spark, f"{staging_path}/_APPLIED")

    def _apply_staged(self, staging_path: str) -> None:
        self._apply_rewrite(
            self.spark.read.schema(self.spec.schema).parquet(staging_path)
        )

    def _apply_rewrite(self, df: DataFrame) -> None:
        self.replace_partitions(df)

    def _partition(self, value: object) -> str:
        return f"{self.path}/{self.spec.partition_by[0]}={value}"

    def _load(self, paths: list[str]) -> DataFrame:
        return read_folders(self.spark, self.path, paths, self.spec.schema)

    def _add(self, df: DataFrame, in_order: bool = False) -> None:
        df = self._conform(df) if in_order else self._clustered(self._conform(df))
        df.write.partitionBy(*self.spec.partition_by).mode("append").parquet(self.path)
