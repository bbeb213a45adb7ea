"""Maintain the fan dimension by appending or upserting batches from ticket offices."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from fanpulse import schemas
from fanpulse.functions.cleaning import to_boolean, nan_to_null
from fanpulse.operators.joins import join_lookup
from fanpulse.sources.inputs import cast_flags_to_boolean
from fanpulse.sources.tables import FANS, Table
from fanpulse.workspace import materialize

ATTRIBUTE_COLUMNS = [name for name in FANS.schema.names if name not in FANS.key]

# ``batch_id`` identifies the batch that inserted a fan. It is null for seed rows.
APPENDED_FANS = replace(
    FANS, schema=schemas.schema_of(FANS.schema, batch_id=schemas.LONG)
)

# ``sent_at`` and ``row_id`` identify the batch row that supplied a fan's attributes, and are null if there is none.
SEQUENCE_COLUMNS = ("sent_at", "row_id")
MERGED_FANS = replace(
    FANS,
    schema=schemas.schema_of(
        FANS.schema,
        change_kind=schemas.STRING,
        sent_at=schemas.TIMESTAMP,
        row_id=schemas.LONG,
    ),
)


def validate_batches(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each batch's ``n_rows`` and ``outcome``: the first primary key check it fails, or ``appended``.

    A stored fan doesn't conflict with the batch that inserted it, so reruns produce the same outcomes.
    """
    batch_id = col("batch_id")
    key_history = materialize(
        batches.select("fan_id", "batch_id", lit(False).alias("is_stored"))
        .dropna(subset="fan_id")
        .unionByName(stored.select("fan_id", "batch_id", lit(True).alias("is_stored")))
        .groupBy("fan_id")
        .agg(
            F.min(batch_id).alias("first_batch"),
            bool_or("is_stored").alias("is_stored"),
            F.max(when(col("is_stored"), batch_id)).alias("stored_by"),
        )
    )
    has_key_conflict = col("is_stored") & ~to_boolean(col("stored_by") <= batch_id)
    outcome = (
        when(bool_or(col("fan_id").isNull()), "null_id")
        .when(F.max("count") > 1, "repeated_in_batch")
        .when(bool_or(has_key_conflict), "already_stored")
        .when(F.min("first_batch") < batch_id, "sent_before")
        .otherwise("appended")
    )
    batch_keys = join_lookup(
        batches.groupBy("batch_id", "fan_id").count(), key_history, ["fan_id"], "left"
    )
    return batch_keys.groupBy("batch_id").agg(
        outcome.alias("outcome"), F.sum("count").alias("n_rows")
    )


def append_batches(fans: DataFrame, batches: DataFrame, output_path: str) -> DataFrame:
    """Append each batch, all or nothing, to the fan table at ``output_path``, which is seeded from ``fans``.

    Returns each batch's outcome and the number of its rows now in the table.
    """
    table = Table(fans.sparkSession, output_path, APPENDED_FANS)
    table.seed(fans.withColumn("batch_id", lit(None)))
    outcomes = materialize(validate_batches(batches, table.read()))
    accepted = outcomes.filter(col("outcome") == "appended").select("batch_id")
    table.append_missing(join_lookup(batches, accepted, ["batch_id"]))
    appended_counts = (
        table.read().groupBy("batch_id").agg(count("*").alias("n_appended"))
    )
    return outcomes.join(appended_counts, "batch_id", "left").fillna(0, "n_appended")


def merge_fans(fans: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each fan's latest batch row (nulls included), falling back to ``fans``, and add ``change_kind``."""
    sequence_key = struct(*SEQUENCE_COLUMNS)
    latest_updates = (
        cast_flags_to_boolean(batches)
        .dropna(subset="fan_id")
        .groupBy("fan_id")
        .agg(
            max_by(struct(*ATTRIBUTE_COLUMNS), sequence_key).alias("sent"),
            F.max(sequence_key).alias("sending"),
        )
    )
    existing = cast_flags_to_boolean(fans).select(
        "fan_id", struct(*ATTRIBUTE_COLUMNS).alias("held")
    )
    change = (
        when(col("held").isNull(), "inserted")
        .when(col("sent").isNull(), "kept")
        .otherwise("replaced")
    )
    return (
        existing.join(latest_updates, "fan_id", "full")
        .select(
            "fan_id",
            coalesce("sent", "held").alias("winner"),
            change.alias("change_kind"),
            "sending",
        )
        .select("fan_id", "winner.*", "change_kind", "sending.*")
        .withColumns(
            {
                name: nan_to_null(name)
                for name in ("baseline_engagement", "decline_start_week")
            }
        )
    )


def upsert_fans(fans: DataFrame, batches: DataFrame, output_path: str) -> DataFrame:
    """Upsert the batches into the fan table at ``output_path``, seeded from ``fans``, and return the table.

    Previously applied batch rows are merged again, so the result doesn't depend on how batches are split across runs.
    """
    table = Table(fans.sparkSession, output_path, MERGED_FANS)
    stored = table.read()
    columns = [*FANS.schema.names, *SEQUENCE_COLUMNS]
    updates = (
        cast_flags_to_boolean(batches)
        .select(*columns)
        .union(stored.filter(col("sent_at").isNotNull()).select(*columns))
    )
    stored_only = stored.filter(col("sent_at").isNull()).join(
        fans, "fan_id", "left_anti"
    )
    existing = (
        cast_flags_to_boolean(fans)
        .select(*FANS.schema.names)
        .union(stored_only.select(*FANS.schema.names))
    )
    table.replace(merge_fans(existing, updates))
    return table.read().drop(*SEQUENCE_COLUMNS)
