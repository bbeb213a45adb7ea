"""Append-only log of weekly external metrics.

Reads are all-or-nothing: a corrupt file or any other read failure raises an error. Only the weekly run may skip a
file, and only after confirming that it is not valid Parquet.
"""

import logging
from collections.abc import Collection
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fanpulse import schemas
from fanpulse.functions.periods import iso_week_start
from fanpulse.operators.feeds import LOAD_KEY
from fanpulse.sources import files
from fanpulse.sources.damage import damaged_files, exclude_files
from fanpulse.sources.exports import append_csv, normalize_missing_values, read_csv
from fanpulse.sources.folders import ParquetFolder, TableSpec
from fanpulse.sources.inputs import create_empty_df

# ``payload_id`` identifies the response a row was loaded from. It is null for rows seeded from an older log.
# Rows from the same load share a subject and source, so clustering puts them in a single file.
METRIC_LOG = TableSpec(
    "metric_log",
    schemas.schema_of(schemas.METRICS, payload_id=schemas.LONG, monday=schemas.DATE),
    partition_by=("monday",),
    cluster_by=("subject_id", "source"),
)
CSV_METRIC_LOG = TableSpec("metric_log_csv", schemas.METRICS)

logger = logging.getLogger(__name__)


def _skip_corrupt_files(df: DataFrame, paths: list[str]) -> tuple[DataFrame, list[str]]:
    """Exclude corrupt files from a scan of ``paths``, returning the filtered scan and the corrupt file paths."""
    corrupt_files = damaged_files(df.sparkSession, paths)
    for uri in corrupt_files:
        logger.warning(
            "%s is not a whole Parquet file; going on without its rows", unquote(uri)
        )
    return exclude_files(df, corrupt_files), [unquote(uri) for uri in corrupt_files]


def _scan_base_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    path = f"{data_dir}/metric_log.parquet"
    if not files.exists(spark, path):
        return create_empty_df(spark, schemas.METRICS), []
    return spark.read.schema(schemas.METRICS).parquet(path), [path]


def read_base_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the base log in ``data_dir``, or return an empty DataFrame if there is none."""
    df, paths = _scan_base_log(spark, data_dir)
    # Spark fails on most corrupt files, but silently skips zero-byte files.
    if corrupt_files := damaged_files(spark, paths):
        raise ValueError(f"{unquote(corrupt_files[0])} is not a whole Parquet file")
    return df


def recover_base_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the rows from the base log's valid files and the paths of its corrupt files."""
    return _skip_corrupt_files(*_scan_base_log(spark, data_dir))


class MetricLog(ParquetFolder):
    """The log that the feed jobs append to, partitioned by week."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, METRIC_LOG)

    @classmethod
    def continuing(cls, seed_df: DataFrame, folder: str, is_whole: bool = True):
        """Open the log in ``folder``, seeding it with rows from an older log on first use."""
        log = cls(seed_df.sparkSession, folder)
        if not seed_df.isEmpty():
            log.seed(seed_df.withColumn("payload_id", lit(None)), is_whole)
        return log

    @classmethod
    def after(cls, spark: SparkSession, data_dir: str, folder: str):
        """Open the log in ``folder``, seeded from the base log. The base log isn't read once seeding is complete."""
        log = cls(spark, folder)
        return log if log.is_seeded() else cls._taking_over(spark, data_dir, folder)

    @classmethod
    def _taking_over(cls, spark: SparkSession, data_dir: str, folder: str):
        return cls.continuing(read_base_log(spark, data_dir), folder)

    def read_weeks(self, days: Collection[date]) -> DataFrame:
        """Read the weekly partitions containing ``days``, without listing files in other partitions."""
        return self.read_partitions(
            {day - timedelta(days=day.weekday()) for day in days}
        )

    def _load(self, paths: list[str]) -> DataFrame:
        return super()._load(paths).drop("monday")

    def _conform(self, df: DataFrame) -> DataFrame:
        return super()._conform(
            df.withColumn("monday", iso_week_start("week_start_date"))
        )


class SalvagedLog(MetricLog):
    """Metric log for the weekly run. Corrupt files are skipped, recorded in ``damaged_files`` and left in place."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.damaged_files: set[str] = set()

    @classmethod
    def _taking_over(
        cls, spark: SparkSession, data_dir: str, folder: str
    ) -> "SalvagedLog":
        """Seed from the base log's valid files. Seeding stays incomplete while any of its files are corrupt."""
        df, corrupt_files = recover_base_log(spark, data_dir)
        log = cls.continuing(df, folder, is_whole=not corrupt_files)
        log.damaged_files.update(corrupt_files)
        return log

    def _load(self, paths: list[str]) -> DataFrame:
        df, corrupt_files = _skip_corrupt_files(super()._load(paths), paths)
        self.damaged_files.update(corrupt_files)
        return df


class CsvMetricLog(ParquetFolder):
    """Metric log for tools that read CSV. Every append adds new files, each with one header."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, CSV_METRIC_LOG)

    def _load(self, paths: list[str]) -> DataFrame:
        return (
            read_csv(self.spark, self.folder, self.spec.name, self.spec.schema)
            if paths
            else super()._load(paths)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return normalize_missing_values(super()._conform(df).replace("nan", None))

    def _add(self, df: DataFrame, in_order: bool = False) -> None:
        # An interrupted copy resumes at row level. A load doesn't, so its rows must not be split across files.
        append_csv(
            self._conform(df),
            self.folder,
            self.spec.name,
            keep_together=() if in_order else LOAD_KEY,
        )
