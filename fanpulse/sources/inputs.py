"""Readers for the input tables, stored in one data folder as ``<name>.parquet`` files or folders."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fanpulse import schemas
from fanpulse.functions.cleaning import to_boolean
from fanpulse.sources import files
from fanpulse.sources.releases import Release

FLAG_COLUMNS = ("is_planted_churn", "at_risk")

# Maps the two report inputs to their table name and schema in a scored season's output folder.
SEASON_TABLES = {
    "fans": ("fans", schemas.FANS),
    "stored_snapshots": ("weekly_snapshots", schemas.SNAPSHOTS),
}


def read_folders(
    spark: SparkSession, base_path: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet folders under ``base_path``, inferring partition values from their paths."""
    if not folders:
        return create_empty_df(spark, schema)
    # A table's partitions may have different parent folders, one per write.
    reader = spark.read.schema(schema).options(
        basePath=base_path, ignoreInvalidPartitionPaths=True
    )
    return reader.parquet(*folders).select(*schema.names)


def _read_season_table(
    spark: SparkSession, tables_dir: str, name: str, newest_only: bool
) -> DataFrame:
    table, schema = SEASON_TABLES[name]
    metadata = Release.current(spark, tables_dir).tables.get(table)
    if metadata is None:
        raise FileNotFoundError(f"no table {table} has been published in {tables_dir}")
    partitions = (
        [metadata.newest_partition()]
        if newest_only and metadata.folders
        else metadata.folders
    )
    folders = [f"{tables_dir}/{folder}" for folder in metadata.folders_of(partitions)]
    return read_folders(spark, f"{tables_dir}/{table}", folders, schema)


def read_raw_input(
    spark: SparkSession, data_dir: str, name: str, newest_only: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, leaving the stored values unchanged.

    For fans and snapshots, ``data_dir`` may also be a scored season's output folder. In that case, ``newest_only``
    uses the release metadata to read only the latest week's partition.
    """
    path = f"{data_dir}/{name}.parquet"
    if (
        name in SEASON_TABLES
        and not files.exists(spark, path)
        and files.exists(spark, f"{data_dir}/tables")
    ):
        return _read_season_table(spark, f"{data_dir}/tables", name, newest_only)
    return spark.read.schema(schemas.INPUTS[name]).parquet(path)


def read_recent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the latest week's snapshots if release metadata is available, otherwise all weeks."""
    return cast_flags_to_boolean(
        read_raw_input(spark, data_dir, "stored_snapshots", newest_only=True)
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and cast its 0/1 flags to booleans."""
    return cast_flags_to_boolean(read_raw_input(spark, data_dir, name))


def read_snapshots_and_fans(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored snapshots and the fan dimension, the inputs to most reports."""
    return read_input(spark, data_dir, "stored_snapshots"), read_input(
        spark, data_dir, "fans"
    )


def read_recent_snapshots_and_fans(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the recent snapshots and the fan dimension, for reports on the latest week."""
    return read_recent_snapshots(spark, data_dir), read_input(spark, data_dir, "fans")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a folder or a glob but not a file; a single-alternative glob matches both layouts.
    return cast_flags_to_boolean(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))


def cast_flags_to_boolean(df: DataFrame) -> DataFrame:
    """Cast the churn flag and churn label to non-null booleans, regardless of their stored type."""
    flag_exprs = {name: to_boolean(name) for name in df.columns if name in FLAG_COLUMNS}
    return df.withColumns(flag_exprs) if flag_exprs else df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer knows is empty, so joins against it are eliminated."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model coefficients, that is read without a Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], names=schema.names), schema
    )


def repartition_for_parsing(df: DataFrame, key: str) -> DataFrame:
    """Repartition newly read text across all cores if it has too few partitions to keep the cluster busy.

    Text compresses so well that a small file can take minutes to parse. Larger inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, key)
