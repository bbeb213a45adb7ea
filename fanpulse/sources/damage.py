"""Distributed detection of truncated or non-Parquet files in a Parquet folder."""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, substring

from fanpulse.schemas import STRING, schema_of
from fanpulse.sources import files
from fanpulse.sources.inputs import create_literal_df

# Files up to this size are read in full to check their magic bytes. For larger files, only the footer is read.
SMALL_FILE_BYTES = 1 << 20
URI = "_metadata.file_path"
SIZE = "_metadata.file_size"


def _get_permissive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)


def damaged_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the URIs of the data files at or under ``paths`` that are confirmed to lack a Parquet footer.

    One Spark job identifies the valid files. Only the remaining files are opened on the driver, so that a
    transient read failure is never reported as corruption.
    """
    if not paths:
        return []
    files_df = _get_permissive_reader(spark).format("binaryFile").load(paths)
    small_files = files_df.filter(
        col(SIZE).between(files.SMALLEST_PARQUET, SMALL_FILE_BYTES)
    )
    large_file_rows = (
        _get_permissive_reader(spark)
        .schema("_unread int")
        .parquet(*paths)
        .filter(col(SIZE) > SMALL_FILE_BYTES)
    )
    valid_small_files = small_files.filter(
        substring("content", -4, 4).isin(*files.PARQUET_MARKS)
    )
    valid_uris = valid_small_files.select(URI).union(
        large_file_rows.filter(col("_metadata.row_index") == 0).select(URI)
    )

    # Scans skip zero-byte files, so those only appear in the file listing.
    if valid_uris.count() == files.count_input_files(files_df):
        return []
    all_uris = create_literal_df(
        spark,
        [(uri,) for uri in files.list_input_files(files_df)],
        schema_of(uri=STRING),
    )
    unverified_uris = all_uris.subtract(valid_uris).collect()
    return sorted(
        uri
        for (uri,) in unverified_uris
        if not files.has_parquet_footer(spark, unquote(uri))
    )


def exclude_files(df: DataFrame, uris: Collection[str]) -> DataFrame:
    """Prune the given files from a scan so that Spark doesn't open them."""
    return df.filter(~col(URI).isin(*uris)) if uris else df
