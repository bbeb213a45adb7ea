"""Tables with primary key enforcement and atomic writes.

New rows are staged in a new folder and validated before the catalog and the release are switched to it. A failed
write therefore leaves existing data intact, and in-flight queries finish on the previous version. Each output folder
supports one writer at a time.
"""

import math
import re
from collections.abc import Callable, Collection
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    when,
)

from fanpulse import schemas
from fanpulse.operators.lookups import lookup_by_keys
from fanpulse.sources import catalog, files
from fanpulse.sources.folders import StoredTable, TableSpec, get_page_limited_writer
from fanpulse.sources.inputs import read_folders
from fanpulse.sources.releases import (
    UNPARTITIONED,
    TableManifest,
    Release,
    partition_number,
)
from fanpulse.workspace import scratch_scope

FANS = TableSpec("fans", schemas.FANS, key=("fan_id",))
SNAPSHOTS = TableSpec(
    "weekly_snapshots",
    schemas.SNAPSHOTS,
    key=("fan_id", "week"),
    partition_by=("week",),
)

BUCKETS_SETTING = "spark.fanpulse.tables.buckets"
# If unset, the bucket count is derived from distinct ids or cluster cores, whichever gives more buckets.
IDS_PER_BUCKET, CORES_PER_BUCKET = 5_000_000, 4
LOAD = "load"


class KeyViolation(ValueError):
    """Raised when a write would introduce a duplicate or null primary key."""


class Table(StoredTable):
    """A table with a primary key, partitioned by at most one integer key column.

    Each write runs in its own :class:`Publication`. New rows may be derived from the table itself.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        if (
            not spec.key
            or len(spec.partition_by) > 1
            or not set(spec.partition_by) <= set(spec.key)
        ):
            raise ValueError(
                f"{spec.name} needs a key, and can be partitioned only by one column of it"
            )
        super().__init__(spark, folder, spec)
        self.name = spec.name

    def exists(self) -> bool:
        return self.spec.name in Release.current(self.spark, self.folder).tables

    def read(self) -> DataFrame:
        return self._load(self._content().all_folders())

    def read_partitions(self, values: Collection) -> DataFrame:
        manifest = self._content()
        return self._load(
            manifest.folders_of(
                name for name in manifest.folders if partition_number(name) in values
            )
        )

    def newest_partition(self) -> int | None:
        """Return the highest non-empty partition value without opening or listing any data files."""
        latest = self._content().newest_partition()
        return latest and partition_number(latest)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        with Publication(self) as transaction:
            transaction.replace(self, df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        with Publication(self) as transaction:
            transaction.replace_partitions(self, df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` atomically. No rows are added if any would violate the primary key."""
        with Publication(self) as transaction:
            transaction.append(self, df)

    def superseded_folders(self) -> list[str]:
        """List folders the table no longer references. They are safe to delete once no query or write is running."""
        in_use = {f"{self.folder}/{folder}" for folder in self._content().all_folders()}
        folders = [
            path
            for path in files.list_children(self.spark, self.path)
            if path.startswith(f"{self.path}/{LOAD}_")
        ]
        partly_used = {folder.rpartition("/")[0] for folder in in_use}.intersection(
            folders
        )
        folders += [
            folder
            for load_path in partly_used
            for folder in self._partitions_in(load_path).values()
        ]
        return sorted(set(folders) - in_use - partly_used)

    def _add(self, df: DataFrame, in_order: bool = False) -> None:
        with Publication(self) as transaction:
            transaction.append(self, df, are_new=True, in_order=in_order)

    def _content(self) -> TableManifest:
        return Release.current(self.spark, self.folder).content(self.spec.name)

    def _columns(self) -> dict[str, str]:
        return {
            column.name: column.dataType.simpleString() for column in self.spec.schema
        }

    def _load(self, folders: Collection[str]) -> DataFrame:
        return read_folders(
            self.spark,
            self.path,
            [f"{self.folder}/{folder}" for folder in folders],
            self.spec.schema,
        )

    def _partitions_in(self, load_path: str) -> dict[str, str]:
        if not self.spec.partition_by:
            return {UNPARTITIONED: load_path}
        children = {
            path.rpartition("/")[2]: path
            for path in files.list_children(self.spark, load_path)
        }
        return {
            name: path
            for name, path in children.items()
            if name.startswith(f"{self.spec.partition_by[0]}=")
        }

    def _write(
        self, df: DataFrame, load_path: str, n_buckets: int, in_order: bool
    ) -> None:
        """Write ``df`` sorted by id, using a single shuffle for both file layout and primary key validation."""
        df = self._conform(df)
        id_column = self.spec.key[0]
        error_prefix = f"{self.spec.name}: a key is repeated or null, such as "
        if n_buckets:
            df = self._refusing_bad_keys(
                self._bucketed(df, n_buckets), error_prefix, "_task"
            ).drop("_task")
        elif not in_order:
            df = self._refusing_bad_keys(self._clustered(df), error_prefix)
        writer = (
            get_page_limited_writer(df)
            .format("parquet")
            .partitionBy(*self.spec.partition_by)
            .option("path", load_path)
        )
        try:
            if n_buckets:
                # Bucketed writes require saveAsTable. The staging table is external, so dropping it keeps the files.
                staging_table = files.generate_unique_name(f"{self.name}_staged")
                writer.bucketBy(n_buckets, id_column).sortBy(id_column).saveAsTable(
                    staging_table
                )
                self.spark.sql(f"DROP TABLE {staging_table}")
            else:
                writer.mode("append").save()
        except (PySparkException, Py4JJavaError) as error:
            if match := re.search(re.escape(error_prefix) + r"\{.*?\}", str(error)):
                raise KeyViolation(match[0]) from None
            raise

    def _bucketed(self, df: DataFrame, n_buckets: int) -> DataFrame:
        """Repartition by ``_task`` to spread output files, one per partition and bucket, evenly across tasks."""
        n_tasks = max(
            n_buckets,
            self.spark.sparkContext.defaultParallelism if self.spec.partition_by else 1,
        )
        partition = sum(
            coalesce(name, lit(0)).cast("long") for name in self.spec.partition_by
        )
        file_index = partition * n_buckets + pmod(
            F.hash(self.spec.key[0]), lit(n_buckets)
        )
        return df.withColumn(
            "_task", pmod(file_index, lit(n_tasks)).cast("int")
        ).repartitionById(n_tasks, "_task")

    def _refusing_bad_keys(
        self, df: DataFrame, error_prefix: str, *shuffle_cols: str
    ) -> DataFrame:
        key = self.spec.key
        key_window = Window.partitionBy(
            *dict.fromkeys([*self.spec.partition_by, *key, *shuffle_cols])
        ).orderBy(key[0])
        is_invalid = greatest(col("_copy") > 1, *[col(name).isNull() for name in key])
        key_check = when(
            is_invalid,
            raise_error(concat(lit(error_prefix), struct(*key).cast("string"))),
        )
        return (
            df.withColumn("_copy", row_number().over(key_window))
            .filter(key_check.isNull())
            .drop("_copy")
        )

    def _refuse_stored_keys(self, pending_appends: dict[str, str]) -> None:
        """Raise if a staged key already exists in its partition, reading only Parquet pages near the staged ids."""
        with scratch_scope(self.spark):
            existing_df = self._searchable(pending_appends.keys()).select(
                *self.spec.key
            )
            key = self.spec.key
            if (
                duplicate := lookup_by_keys(
                    existing_df, self._load(pending_appends.values()), key
                )
                .orderBy(*key)
                .first()
            ):
                raise KeyViolation(
                    f"{self.spec.name}: a key is stored already, first {duplicate.asDict()}"
                )

    def _searchable(self, partitions: Collection[str]) -> DataFrame:
        return self._load(self._content().folders_of(partitions))

    def _first_buckets(self, df: DataFrame) -> int:
        """Return the bucket count to use if ``df`` is the first write to the output folder."""
        return 0

    def _show(self, release: Release) -> None:
        """Hook for exposing the table's state in ``release`` to external readers."""


class CatalogTable(Table):
    """A table registered in the catalog as ``namespace.name``, bucketed and sorted by its first key column.

    All tables in a folder share a fixed bucket count, so joins and windows on that column avoid a shuffle.
    ``on_switch`` is called with the table's manifest whenever the catalog entry is updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        namespace: str,
        on_switch: Callable[[TableManifest], None] | None = None,
    ):
        super().__init__(spark, folder, spec)
        self.namespace = namespace
        self.name = catalog.qualified_name(namespace, spec.name)
        self._on_switch = on_switch

    def register(self) -> None:
        """Sync the catalog with the current release, creating the table and namespace if needed. Writes no rows."""
        release = Release.current(self.spark, self.folder).settle(
            self.spark, self.folder
        )
        self._show(
            release
            if release.number
            else Release(n_buckets=self._first_buckets(self.read()))
        )

    def _write(
        self, df: DataFrame, load_path: str, n_buckets: int, in_order: bool
    ) -> None:
        catalog.create_namespace(self.spark, self.namespace, self.folder)
        super()._write(df, load_path, n_buckets, in_order)

    def _searchable(self, partitions: Collection[str]) -> DataFrame:
        # Read through the catalog to enable bucket pruning for point lookups.
        self.register()
        return self.spark.table(self.name).filter(" OR ".join(partitions) or "true")

    def _first_buckets(self, df: DataFrame) -> int:
        if configured_buckets := self.spark.conf.get(BUCKETS_SETTING, None):
            return int(configured_buckets)
        (n_ids,) = df.agg(approx_count_distinct(self.spec.key[0])).first()
        target_buckets = max(
            n_ids / IDS_PER_BUCKET,
            self.spark.sparkContext.defaultParallelism / CORES_PER_BUCKET,
        )
        return min(
            math.ceil(target_buckets),
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )

    def _show(self, release: Release) -> None:
        manifest = release.content(self.spec.name)
        partitions = {
            partition: f"{self.folder}/{folder}"
            for partition, folder in manifest.folders.items()
        }
        location = (
            self.path
            if self.spec.partition_by
            else partitions.pop(UNPARTITIONED, f"{self.path}/empty")
        )
        columns = manifest.columns or self._columns()
        bucket_by = self.spec.key[:1] if release.n_buckets else ()
        layout = self.spec.partition_by, partitions, bucket_by, release.n_buckets
        catalog.create_namespace(self.spark, self.namespace, self.folder)
        catalog.ExternalTable(columns, location, *layout).put(self.spark, self.name)
        if self._on_switch:
            self._on_switch(manifest)


class Publication:
    """A transaction over tables in one folder, committed atomically when the ``with`` block exits without error.

    Each method stages its rows and raises ``KeyViolation`` if they would violate the primary key. Overwrites return
    the staged data for reuse without recomputation. The release is written last, so a job killed before then has
    committed nothing, and the next job to register the tables repairs the catalog.
    """

    def __init__(self, *tables: Table):
        ((self._spark, self._folder),) = {
            (table.spark, table.folder) for table in tables
        }
        current = Release.current(self._spark, self._folder).settle(
            self._spark, self._folder
        )
        self._tables = tables
        self._release = replace(current, number=current.number + 1)
        self._loads: list[files.ManagedFolder] = []

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        staged = self._stage(table, df)
        self._record(table, TableManifest(), staged)
        return table._load(staged.values())

    def replace_partitions(self, table: Table, df: DataFrame) -> DataFrame:
        staged = self._stage(table, df)
        self._record(table, self._release.content(table.spec.name), staged)
        return table._load(staged.values())

    def append(
        self, table: Table, df: DataFrame, are_new: bool = False, in_order: bool = False
    ) -> None:
        """Stage an append, checking for conflicts with stored keys only in partitions that already exist.

        Appended files become visible once the release references them, and are only then moved into those partitions.
        If the job stops mid-move, table reads still include them all, and the next job completes the move for
        catalog readers.
        """
        manifest = self._release.content(table.spec.name)
        staged = self._stage(table, df, in_order)
        pending_appends = {
            partition: staged.pop(partition)
            for partition in staged.keys() & manifest.folders.keys()
        }
        if pending_appends and not are_new:
            table._refuse_stored_keys(pending_appends)
        self._record(table, replace(manifest, arrivals=pending_appends), staged)

    def _stage(
        self, table: Table, df: DataFrame, in_order: bool = False
    ) -> dict[str, str]:
        if table not in self._tables or any(
            load_dir.path.startswith(f"{table.path}/") for load_dir in self._loads
        ):
            raise ValueError(
                f"{table.name} isn't part of this publication, or has been changed in it already"
            )
        if not self._release.tables:
            self._release = replace(self._release, n_buckets=table._first_buckets(df))
        load_dir = files.ManagedFolder(self._spark, table.path, LOAD)
        self._loads.append(load_dir)
        table._write(df, load_dir.path, self._release.n_buckets, in_order)
        partitions = table._partitions_in(load_dir.path)
        return {
            partition: path.removeprefix(f"{self._folder}/")
            for partition, path in partitions.items()
        }

    def _record(
        self, table: Table, base: TableManifest, staged: dict[str, str]
    ) -> None:
        manifest = replace(
            base, columns=base.columns | table._columns(), folders=base.folders | staged
        )
        self._release = replace(
            self._release, tables=self._release.tables | {table.spec.name: manifest}
        )

    def __enter__(self) -> "Publication":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self._commit()
        self._discard_unused()

    def _commit(self) -> None:
        try:
            self._show(self._release)
            self._release.write(self._spark, self._folder)
        except Exception:
            # If the rollback also fails, keep the staged folders because the catalog may still reference them.
            self._show(Release.current(self._spark, self._folder))
            self._discard_unused()
            raise
        final_release = self._release.settle(self._spark, self._folder)
        if final_release != self._release:
            self._show(final_release)

    def _show(self, release: Release) -> None:
        for table in self._tables:
            table._show(release)

    def _discard_unused(self) -> None:
        manifests = Release.current(self._spark, self._folder).tables.values()
        in_use = [
            f"{self._folder}/{folder}"
            for manifest in manifests
            for folder in manifest.all_folders()
        ]
        for load_dir in self._loads:
            if not any(folder.startswith(load_dir.path) for folder in in_use):
                load_dir.discard()
