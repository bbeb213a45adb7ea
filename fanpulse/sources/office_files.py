"""Parse and validate the CSV files exported by ticket offices.

Spark's CSV reader matches columns by position and accepts one format per type. These files vary in column order,
format booleans and integers in several ways, and are sometimes truncated or corrupt. Each file's header is therefore
parsed separately, and every line is validated against the declared schema. Nothing is dropped silently: invalid
input is stored with a rejection reason.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    floor,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, StructType

from fanpulse import schemas
from fanpulse.operators.joins import join_lookup
from fanpulse.sources import files
from fanpulse.sources.deliveries import publish_parquet
from fanpulse.sources.exports import has_export, read_columns
from fanpulse.sources.inputs import create_empty_df
from fanpulse.workspace import materialize, scratch_scope

NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,4})? *\z"
DIGITS_PATTERN = r"\A[0-9]+\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Strings that represent null in the exports.
NULL_TOKENS = ("", "nan")

UNREADABLE = "unreadable file"
WRONG_WIDTH = "wrong number of fields"
LINE_COLUMNS = ("width", "places", "is_readable", "line_index", "line")
LINES_PER_REJECT = 10_000


@dataclass(frozen=True)
class FileKind:
    """Declares the ``schema`` of files whose name fully matches ``name_pattern``."""

    name: str
    name_pattern: str
    schema: StructType

    def matches(self, file_name: Column) -> Column:
        return file_name.rlike(rf"(?s)\A{self.name_pattern}\z")


SNAPSHOT_FILES = FileKind("snapshots", r"week_.*\.csv", schemas.SNAPSHOTS)
FAN_FILES = FileKind(
    "fans",
    r"fans\.csv",
    schemas.schema_of(schemas.FANS, decline_start_week=schemas.INT),
)
METRIC_FILES = FileKind("metric_log", r"metric_log\.csv", schemas.METRICS)


def _try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to its declared type, returning null if it is invalid."""
    if data_type == schemas.STRING:
        return text
    if data_type == schemas.BOOLEAN:
        return when(lower(text).isin("true", "1"), True).when(
            lower(text).isin("false", "0"), False
        )
    if data_type == schemas.DATE:
        return when(text.rlike(ISO_DATE_PATTERN), text.try_cast(data_type))
    if data_type == schemas.DOUBLE:
        return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))
    # Use a decimal to distinguish 6.0 from 6.5 without losing precision on large ids.
    decimal_value = text.try_cast("decimal(38,19)")
    integer_value = when(text.rlike(DIGITS_PATTERN), text.try_cast(data_type))
    return integer_value.when(
        text.rlike(NUMBER_PATTERN) & (decimal_value % 1 == 0),
        decimal_value.try_cast(data_type),
    )


def _with_header_layout(df: DataFrame, first_line: Column, spec: FileKind) -> DataFrame:
    """Parse the header into ``width`` (field count), ``places`` (schema column positions) and ``is_readable``."""
    header = col("header")
    positions = array(
        *[array_position(header, name).cast("int") - 1 for name in spec.schema.names]
    )
    return (
        df.withColumn("header", split(regexp_replace(first_line, r"\r\z", ""), ","))
        .select(*df.columns, size(header).alias("width"), positions.alias("places"))
        .withColumn("is_readable", coalesce(array_min("places") >= 0, lit(False)))
    )


def _split_file_lines(files_df: DataFrame, spec: FileKind) -> DataFrame:
    text = col("file_text")
    layouts_df = _with_header_layout(
        files_df.filter(spec.matches(col("file_name"))),
        substring_index(text, "\n", 1),
        spec,
    )
    lines = when(col("is_readable"), split(text, r"\r?\n")).otherwise(array(text))
    # Rebalance before the expensive parsing step to avoid skew from one very large file.
    return (
        layouts_df.select("*", posexplode(lines).alias("line_index", "line"))
        .drop("file_text")
        .hint("rebalance")
    )


def _read_folder_lines(spark: SparkSession, folder: str, spec: FileKind) -> DataFrame:
    """Read ``folder`` recursively into the format of ``_split_file_lines``, splitting large files across tasks."""
    if not files.exists(spark, folder):
        return _split_file_lines(
            create_empty_df(spark, schemas.INPUTS["export_files"]).drop("file_id"), spec
        )
    raw_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    raw_df = raw_df.filter(spec.matches(col("_metadata.file_name")))
    # Generated ids are consecutive within a task but depend on the file splits, so materialize them.
    metadata_cols = [
        col(f"_metadata.{name}")
        for name in ("file_path", "file_name", "file_size", "file_block_start")
    ]
    lines_df = materialize(
        raw_df.select(
            *metadata_cols, monotonically_increasing_id().alias("serial"), "value"
        )
    )

    split_keys = ["file_path", "file_block_start"]
    file_window = Window.partitionBy("file_path")
    cumulative_window = file_window.orderBy("file_block_start")
    n_lines = count("*")
    splits_df = lines_df.groupBy(*split_keys).agg(
        (F.sum(n_lines).over(cumulative_window) - n_lines - F.min("serial")).alias(
            "shift"
        ),
        first(min_by("value", "serial")).over(cumulative_window).alias("first_line"),
        (
            F.max("file_size") - F.sum(F.sum(octet_length("value"))).over(file_window)
        ).alias("n_line_ends"),
    )
    layouts_df = materialize(
        _with_header_layout(splits_df, col("first_line"), spec).drop("first_line")
    )
    indexed_df = join_lookup(lines_df, layouts_df, split_keys).withColumns(
        {
            "folder": regexp_replace("file_path", r"/[^/]*\z", ""),
            "line_index": col("serial") + col("shift"),
        }
    )

    readable_df = indexed_df.filter("is_readable").withColumn(
        "line", regexp_replace("value", r"\r\z", "")
    )
    # Reassemble each unreadable file into one row, or into several chunks if it is very long.
    raw_line = concat(
        "value", when(col("line_index") < col("n_line_ends"), "\n").otherwise("")
    )
    sorted_lines = sort_array(
        collect_list(struct("line_index", raw_line.alias("text")))
    )
    chunk_id = floor(col("line_index") / LINES_PER_REJECT)
    unreadable_df = indexed_df.filter("NOT is_readable").groupBy(
        "folder", "file_name", "width", "places", "is_readable", chunk_id
    )
    chunk_text = array_join(sorted_lines["text"], "")
    unreadable_df = unreadable_df.agg(
        F.min("line_index").alias("line_index"), chunk_text.alias("line")
    )
    columns = ["folder", "file_name", *LINE_COLUMNS]
    return readable_df.select(*columns).union(unreadable_df.select(*columns))


def _validate_lines(lines_df: DataFrame, spec: FileKind) -> DataFrame:
    names = spec.schema.names
    metadata_cols = lines_df.drop(*LINE_COLUMNS).columns
    is_readable = col("is_readable")
    line = col("line")
    fields = col("fields")
    is_data = (col("line_index") > 0) & (line != "")
    lines_df = lines_df.filter(~is_readable | is_data).withColumn(
        "fields", split(line, ",")
    )

    raw_fields = {
        name: get(fields, col("places")[index]) for index, name in enumerate(names)
    }
    parsed_df = lines_df.withColumns(
        {
            f"{name}_text": when(~field.isin(*NULL_TOKENS), field)
            for name, field in raw_fields.items()
        }
    ).withColumns(
        {
            column.name: _try_cast_field(col(f"{column.name}_text"), column.dataType)
            for column in spec.schema
        }
    )

    reject_reason = when(~is_readable, UNREADABLE).when(
        size(fields) != col("width"), WRONG_WIDTH
    )
    for name in names:
        reject_reason = reject_reason.when(
            col(f"{name}_text").isNotNull() & col(name).isNull(), f"malformed {name}"
        )
    return parsed_df.withColumn("problem", reject_reason).select(
        *names,
        "problem",
        *metadata_cols,
        (col("line_index") + 1).cast("long").alias("line_no"),
        when(col("problem").isNotNull(), line).alias("raw_text"),
    )


def parse_files(files_df: DataFrame, spec: FileKind) -> DataFrame:
    """Parse the files matching ``spec`` into one row per data line and one per unreadable file.

    Valid rows populate the schema's columns. Invalid rows have a ``problem``, the ``raw_text`` and its source location.
    """
    return _validate_lines(_split_file_lines(files_df, spec), spec)


def _persist_and_get_accepted(
    parsed_df: DataFrame, spec: FileKind, output_dir: str
) -> DataFrame:
    parsed_df = parsed_df.withColumn(
        "status", when(col("problem").isNull(), "accepted").otherwise("rejected")
    )
    stored_df = publish_parquet(parsed_df, output_dir, f"{spec.name}_lines", ["status"])
    return stored_df.filter(col("status") == "accepted").select(*spec.schema.names)


def read_rejected_lines(
    spark: SparkSession, spec: FileKind, output_dir: str
) -> DataFrame:
    """Read the lines rejected by the latest load into ``output_dir``."""
    schema = "folder string, file_name string, line_no long, problem string, raw_text string, status string"
    return (
        spark.read.schema(schema)
        .parquet(f"{output_dir}/{spec.name}_lines")
        .filter("status = 'rejected'")
        .drop("status")
    )


def load_files(files_df: DataFrame, spec: FileKind, output_dir: str) -> DataFrame:
    """Parse the files matching ``spec`` once into ``<output_dir>/<spec.name>_lines`` and return the valid rows.

    Invalid lines and unreadable files are quarantined in that table's ``status=rejected`` partition.
    """
    return _persist_and_get_accepted(parse_files(files_df, spec), spec, output_dir)


def load_folder(
    spark: SparkSession, folder: str, spec: FileKind, output_dir: str
) -> DataFrame:
    """Load a folder of ticket office files as ``load_files`` does, or read an export written by this package."""
    if has_export(spark, folder, spec.name):
        return read_columns(
            spark, folder, spec.name, schemas.FANS if spec is FAN_FILES else spec.schema
        )
    with scratch_scope(spark):
        return _persist_and_get_accepted(
            _validate_lines(_read_folder_lines(spark, folder, spec), spec),
            spec,
            output_dir,
        )
