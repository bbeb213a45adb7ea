"""Parse JSON responses from the external feeds. Malformed responses and fields never raise an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    left,
    lit,
    schema_of_variant,
    struct,
    transform,
    when,
)

from fanpulse.functions.cleaning import to_boolean
from fanpulse.functions.columns import evaluate_once
from fanpulse.sources.files import generate_unique_name
from fanpulse.sources.inputs import repartition_for_parsing
from fanpulse.sources.unusual_json import parse_json_fallback

DEMAND = "event_demand"
SEARCH = "search_interest"
PAGEVIEWS = "pageviews"

# The array that holds each source's records.
RECORD_ARRAYS = {DEMAND: "events", SEARCH: "points", PAGEVIEWS: "items"}
SOURCES = tuple(RECORD_ARRAYS)

# Metric fields are declared as variants to distinguish JSON numbers from numeric strings.
RECORDS_SCHEMA = "array<struct<score: variant, popularity: variant, interest: variant, views: variant>>"
# A random sentinel key, so a response cannot spoof the envelope that wraps it during parsing.
SEAL = generate_unique_name("seal")
ENVELOPE_SCHEMA = f"""
    {SEAL} array<struct<events: {RECORDS_SCHEMA}, points: {RECORDS_SCHEMA}, items: {RECORDS_SCHEMA}, {SEAL}: boolean>>,
    _corrupt_record string
"""
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_WHITESPACE = " \t\r\n"


def request_succeeded() -> Column:
    return to_boolean(col("http_status") < 400)


def _variant_to_double(value: Column) -> Column:
    variant_type = schema_of_variant(value)
    return when(
        left(variant_type, lit(7)).isin("BIGINT", "DOUBLE", "DECIMAL"),
        value.try_cast("double"),
    )


def _cast_record(record: Column) -> Column:
    interest = record["interest"]
    views = record["views"]
    return struct(
        *[
            _variant_to_double(record[name]).alias(name)
            for name in ("score", "popularity", "interest", "views")
        ],
        (interest.isNotNull() & ~is_variant_null(interest)).alias("has_interest"),
        when(schema_of_variant(views) == "BIGINT", views.try_cast("long")).alias(
            "whole_views"
        ),
    )


def parse_payloads(
    payloads_df: DataFrame, sources: tuple[str, ...] = SOURCES
) -> DataFrame:
    """Parse the payloads from ``sources``, adding ``is_object``, ``is_readable`` and ``records``.

    A payload is an object if its request succeeded and its text is exactly one JSON object. It is readable if, in
    addition, the source's records field is an array, null or missing. ``records`` is empty unless that field is an
    array. In each record, ``score``, ``popularity``, ``interest`` and ``views`` are null unless they are JSON numbers,
    ``whole_views`` is null unless ``views`` is an integer, and ``has_interest`` flags a non-null interest of any type.
    """
    # The parser stops after the first value. Wrap the payload in an envelope so trailing content is an error too.
    envelope = concat(lit(f'{{"{SEAL}":['), "payload", lit(f',{{"{SEAL}":true}}]}}'))
    parsed = from_json(
        when(request_succeeded(), envelope), ENVELOPE_SCHEMA, STRICT_JSON
    )
    elements = col("parsed")[SEAL]
    response = get(elements, 0)
    has_sentinel = get(elements, 1)[SEAL]
    is_parsed = (
        col("parsed._corrupt_record").isNull() & response.isNotNull() & has_sentinel
    )

    array_name = coalesce(
        *[when(col("source") == source, RECORD_ARRAYS[source]) for source in sources]
    )
    records = coalesce(
        *[when(array_name == name, response[name]) for name in RECORD_ARRAYS.values()]
    )
    native_result = struct(
        lit(True).alias("is_readable"),
        transform(records, _cast_record).alias("records"),
    )

    # Fall back to the Python UDF only for object-like text that didn't match the schema or exceeded parser limits.
    trimmed = btrim("payload", lit(JSON_WHITESPACE))
    needs_fallback = (
        col("plain").isNull()
        & request_succeeded()
        & trimmed.startswith("{")
        & trimmed.endswith("}")
    )
    return (
        repartition_for_parsing(
            payloads_df.filter(col("source").isin(*sources)), "payload_id"
        )
        .withColumn("parsed", evaluate_once(parsed))
        .withColumn("plain", evaluate_once(when(is_parsed, native_result)))
        .withColumn(
            "response",
            coalesce(
                "plain", parse_json_fallback(when(needs_fallback, trimmed), array_name)
            ),
        )
        .select(
            *payloads_df.columns,
            col("response").isNotNull().alias("is_object"),
            to_boolean("response.is_readable").alias("is_readable"),
            coalesce("response.records", array()).alias("records"),
        )
    )
