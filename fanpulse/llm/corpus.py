"""Helpers for reading corpus tables, assigning row ids and sampling training examples."""

import math
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from fanpulse.operators.joins import join_lookup
from fanpulse.sources.files import generate_unique_name
from fanpulse.workspace import materialize

MIN_SURROGATE_ID = 1 << 62
SAMPLE_SALT_BUCKETS = 250


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_digest() -> Column:
    return unhex(sha2(text_or_empty("text"), 256)).alias("digest")


def join_by_text_digest(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, a materialized table keyed by text ``digest``, overwriting columns of the same name."""
    key = generate_unique_name("digest")
    payload = generate_unique_name("found")
    names = results.drop("digest").columns
    lookup = results.select(col("digest").alias(key), struct(*names).alias(payload))
    joined = join_lookup(docs.withColumn(key, text_digest()), lookup, [key], "left")
    return joined.withColumns({name: col(payload)[name] for name in names}).drop(
        key, payload
    )


def split_by_size(
    df: DataFrame, key: Column, size: Column, max_size: int
) -> list[DataFrame]:
    """Hash-partition a materialized table into shards by its unique ``key``.

    Each shard's total ``size``, excluding its largest row, is at most ``max_size``.
    """
    n_shards = 1
    while True:
        shard = pmod(xxhash64(key), lit(n_shards))
        shard_sizes = df.groupBy(shard).agg((F.sum(size) - F.max(size)).alias("load"))
        largest_size = shard_sizes.agg(F.max("load")).first()[0] or 0
        if largest_size <= max_size:
            return [df.filter(shard == shard_id) for shard_id in range(n_shards)]
        n_shards = math.ceil(n_shards * largest_size / max_size)


def id_or_surrogate(id_column: str, *content_columns: str) -> Column:
    """Return the row's id or, if it is null, a surrogate id of at least 2**62 hashed from ``content_columns``."""
    surrogate_id = shiftrightunsigned(xxhash64(*content_columns), 2) + MIN_SURROGATE_ID
    return coalesce(col(id_column).cast("long"), surrogate_id)


def transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that filters rows or edits ``text``, and return exactly the columns of ``docs``.

    All columns except ``doc_id`` and ``text`` are temporarily aliased, so columns it adds cannot overwrite them.
    """
    prefix = generate_unique_name("column")
    aliases = [
        name if name in ("doc_id", "text") else f"{prefix}_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` equals ``fold``. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def sample_per_label(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Return ``(doc_id, label, text)`` for a deterministic sample of at most ``per_label`` documents of each label.

    Sampling uses only the ids. Each label is salted into buckets with their own quota, to avoid sorting a whole label
    in one task. Rows with a null id or label are never sampled.
    """
    n_buckets = min(SAMPLE_SALT_BUCKETS, per_label)
    id_hash = xxhash64("doc_id")
    window = Window.partitionBy("label", pmod(id_hash, lit(n_buckets))).orderBy(id_hash)
    eligible = labels.select("doc_id", "label").dropna().distinct()
    sampled = eligible.withColumn("place", row_number().over(window)).filter(
        col("place") <= per_label // n_buckets
    )
    examples = join_lookup(
        docs.select("doc_id", "text"), materialize(sampled.drop("place")), ["doc_id"]
    )
    return examples.groupBy("doc_id", "label").agg(
        F.max(text_or_empty("text")).alias("text")
    )
