"""Data quality checks for key and range constraints that file-based tables don't enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from fanpulse.config import DEFAULT_MODEL, SIGNALS, ScoringModel
from fanpulse.functions.cleaning import nan_to_null
from fanpulse.functions.engagement import is_flagged
from fanpulse.operators.joins import join_lookup, filter_latest_week

ACCEPTED = "accepted"


def duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Find duplicate keys, ignoring keys with nulls. ``n_versions`` is 1 for exact duplicates, higher for conflicts."""
    versions = df.dropna(subset=list(key_cols)).groupBy(*key_cols, *value_cols).count()
    return (
        versions.groupBy(*key_cols)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .filter(col("n_rows") > 1)
        .select(concat_ws("|", *key_cols).alias("key_text"), "n_rows", "n_versions")
    )


def find_orphan_snapshots(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Return the snapshots whose ``fan_id`` is missing from the fan dimension."""
    return snapshots.join(fans.select("fan_id"), "fan_id", "left_anti")


def with_validation_status(
    signals: DataFrame, fans: DataFrame, model: ScoringModel = DEFAULT_MODEL
) -> DataFrame:
    """Add ``verdict`` to every raw signal row: the first validation check it fails, or ``accepted``."""
    known_fans = fans.select("fan_id", lit(True).alias("is_known"))
    signal_cols = [col(f"{signal}_signal") for signal in SIGNALS]
    status = (
        when(col("fan_id").isNull() | col("week").isNull(), "missing_key")
        .when(~col("week").between(1, model.season_weeks), "week_out_of_season")
        .when(col("is_known").isNull(), "unknown_fan")
        .when(
            greatest(*[nan_to_null(column).isNull() for column in signal_cols]),
            "missing_signal",
        )
        .when(
            (least(*signal_cols) < 0) | (greatest(*signal_cols) > 1),
            "signal_out_of_range",
        )
        .otherwise(ACCEPTED)
    )
    return join_lookup(signals, known_fans, ["fan_id"], "left").select(
        *signals.columns, status.alias("verdict")
    )


def count_by_validation_status(validated_signals: DataFrame) -> DataFrame:
    """Count rows and distinct fans per week and validation status."""
    return validated_signals.groupBy("week", "verdict").agg(
        count("*").alias("n_rows"), count_distinct("fan_id").alias("n_fans")
    )


def reconcile_at_risk(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the current at-risk lists of two snapshot tables row by row, including duplicate counts."""
    compare_cols = ["fan_id", "engagement_score", "tier"]

    def select_current_at_risk(snapshots: DataFrame, is_export: bool) -> DataFrame:
        current = filter_latest_week(snapshots).filter(is_flagged())
        current = current.withColumn(
            "engagement_score", nan_to_null("engagement_score")
        )
        return current.select(*compare_cols, lit(is_export).alias("is_export"))

    status = (
        when(col("n_stored") == 0, "only_exported")
        .when(col("n_exported") == 0, "only_stored")
        .when(col("n_exported") == col("n_stored"), "match")
        .otherwise("count_differs")
    )
    return (
        select_current_at_risk(exported, True)
        .unionByName(select_current_at_risk(stored, False))
        .groupBy(*compare_cols)
        .agg(
            count_if("is_export").alias("n_exported"),
            count_if(~col("is_export")).alias("n_stored"),
        )
        .withColumn("verdict", status)
    )
