"""Audit the data quality of a season's inputs before they are processed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from fanpulse.operators.reports import input_sizes
from fanpulse.schemas import LONG, STRING, schema_of
from fanpulse.sources import office_files
from fanpulse.sources.deliveries import Delivery
from fanpulse.sources.exports import stage_csv
from fanpulse.sources.payloads import parse_payloads, request_succeeded

REJECTS_SCHEMA = schema_of(
    origin=STRING, item_id=LONG, line_no=LONG, reason=STRING, raw_text=STRING
)


def _get_rejected_lines(
    export_files: DataFrame, spec: office_files.FileKind
) -> DataFrame:
    problem = col("problem")
    is_unreadable = problem == office_files.UNREADABLE
    reason = when(is_unreadable, "unreadable_file").when(
        problem == office_files.WRONG_WIDTH, "field_count"
    )
    return (
        office_files.parse_files(export_files, spec)
        .filter(problem.isNotNull())
        .select(
            lit("export_files"),
            "file_id",
            when(is_unreadable, 0).otherwise(col("line_no")),
            reason.otherwise("bad_value"),
            "raw_text",
        )
    )


def _get_rejected_payloads(payloads: DataFrame) -> DataFrame:
    reason = when(request_succeeded(), "not_json").otherwise("request_failed")
    rejected = parse_payloads(payloads).filter(~col("is_object"))
    return rejected.select(
        lit("feed_payloads"), "payload_id", lit(0), reason, "payload"
    )


def audit_inputs(
    export_files: DataFrame,
    payloads: DataFrame,
    fans: DataFrame,
    signals: DataFrame,
    output_path: str,
) -> DataFrame:
    """Return every file, line and feed response the jobs would reject, with the rejection reason and raw text.

    Writes the rejects as Parquet to ``output_path/rejects`` and the counts of fans, labelled fans and signal rows as
    CSV to ``output_path/input_sizes``, overwriting any previous audit. Whole files and responses have line number 0.
    """
    specs = (
        office_files.FAN_FILES,
        office_files.SNAPSHOT_FILES,
        office_files.METRIC_FILES,
    )
    rejects = [
        *(_get_rejected_lines(export_files, spec) for spec in specs),
        _get_rejected_payloads(payloads),
    ]
    with Delivery(fans.sparkSession, output_path) as delivery:
        reduce(DataFrame.union, rejects).toDF(*REJECTS_SCHEMA.names).to(
            REJECTS_SCHEMA
        ).write.parquet(delivery.folder("rejects"))
        stage_csv(delivery, input_sizes(signals, fans), "input_sizes")
    return fans.sparkSession.read.schema(REJECTS_SCHEMA).parquet(
        f"{output_path}/rejects"
    )
