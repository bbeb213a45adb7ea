"""CSV exports for downstream tools, with headers, RFC 4180 quoting and lossless round trips.

Quoted fields may contain line breaks, so the files are not splittable. They are therefore kept small, and a large
export is read with one task per file.

Exports use a :class:`Delivery`, so a failure leaves the previous export intact, and new rows may be derived from it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from fanpulse import schemas
from fanpulse.functions.cleaning import nan_to_null
from fanpulse.functions.periods import week_label
from fanpulse.sources import files
from fanpulse.sources.deliveries import Delivery
from fanpulse.sources.inputs import cast_flags_to_boolean

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's setting is unlimited by default. The fallback limit gives snapshot files of about 10 MB.
FILE_ROWS_SETTING = "spark.sql.files.maxRecordsPerFile"
FILE_ROWS = 250_000


def _get_csv_writer(rows: DataFrame) -> DataFrameWriter:
    max_records = int(rows.sparkSession.conf.get(FILE_ROWS_SETTING)) or FILE_ROWS
    return rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=max_records)


def normalize_missing_values(rows: DataFrame) -> DataFrame:
    """Convert NaNs and empty strings to null so they are written as empty fields, and cast flags to booleans."""
    double_exprs = {
        name: nan_to_null(name) for name, dtype in rows.dtypes if dtype == "double"
    }
    string_exprs = {
        name: nullif(col(name), lit(""))
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    return cast_flags_to_boolean(rows).withColumns(double_exprs | string_exprs)


def stage_csv(delivery: Delivery, rows: DataFrame, name: str) -> None:
    """Stage ``rows`` as CSV in the delivery's ``name`` folder, preserving row order."""
    _get_csv_writer(normalize_missing_values(rows)).csv(delivery.folder(name))


def write_csv(rows: DataFrame, output: str, name: str) -> None:
    """Write ``rows`` to the folder ``output/name``, overwriting any existing export of that name."""
    with Delivery(rows.sparkSession, output) as delivery:
        stage_csv(delivery, rows, name)


def append_csv(
    rows: DataFrame, output: str, name: str, keep_together: Sequence[str] = ()
) -> None:
    """Append ``rows`` to the folder ``output/name`` as new files, leaving existing files unchanged.

    Each small group of rows sharing the ``keep_together`` key stays in one file, sized like a shuffle partition.
    """
    if keep_together:
        writer = _get_csv_writer(
            normalize_missing_values(rows).repartition(*keep_together)
        ).option("maxRecordsPerFile", 0)
    else:
        writer = _get_csv_writer(normalize_missing_values(rows))
    writer.mode("append").csv(f"{output}/{name}")


def read_csv(
    spark: SparkSession, output: str, name: str, schema: StructType
) -> DataFrame:
    """Read an export. This module wrote it, so malformed records are unexpected and fail the read."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(f"{output}/{name}")


def has_export(spark: SparkSession, output: str, name: str) -> bool:
    """Return whether ``output/name`` contains an export written by this module."""
    folder = f"{output}/{name}"
    return any(
        path.startswith((f"{folder}/part-", f"{folder}/week_label="))
        for path in files.list_children(spark, folder)
    )


def read_columns(
    spark: SparkSession, output: str, name: str, schema: StructType
) -> DataFrame:
    """Read and cast the columns in ``schema`` from an export, ignoring any others."""
    raw_df = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(f"{output}/{name}")
    return raw_df.select(*[col(field.name).cast(field.dataType) for field in schema])


def stage_weekly_csv(
    delivery: Delivery, snapshots: DataFrame, keep_other_weeks: bool = False
) -> None:
    """Stage snapshots as CSV partitioned by week, under ``snapshots/week_label=week_NN``.

    Stored snapshots are already partitioned by week, so no shuffle is needed.
    """
    labelled_df = normalize_missing_values(snapshots).withColumn(
        "week_label", week_label("week")
    )
    _get_csv_writer(labelled_df).partitionBy("week_label").csv(
        delivery.folder("snapshots", keep_other_weeks)
    )


def write_weekly_csv(
    snapshots: DataFrame, output: str, keep_other_weeks: bool = False
) -> None:
    """Export snapshots to ``output``, overwriting all weeks, or only the matching ones if ``keep_other_weeks``."""
    with Delivery(snapshots.sparkSession, output) as delivery:
        stage_weekly_csv(delivery, snapshots, keep_other_weeks)


def read_weekly_csv(
    spark: SparkSession, output: str, schema: StructType = schemas.SNAPSHOTS
) -> DataFrame:
    """Read all exported weeks, including the ``week_label`` partition column."""
    return read_csv(
        spark, output, "snapshots", schemas.schema_of(schema, week_label=schemas.STRING)
    )
