"""Joins between fact tables and dimension or lookup tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    count,
    desc,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from fanpulse.functions.columns import quoted_col
from fanpulse.functions.sizes import size_in_bytes
from fanpulse.sources.files import generate_unique_name
from fanpulse.workspace import materialize

BROADCAST_ROWS_SETTING = "spark.fanpulse.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES_SETTING = "spark.fanpulse.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# The Bloom filter uses Spark's native bitmaps of 2**15 bits each. Each key sets three bits in a single bitmap.
BITMAP_ADDRESS_BITS = 15
BLOOM_NUM_HASHES = 3
BLOOM_BITS_PER_KEY = 16

# A key is hot if it exceeds this fraction of the fact rows, so there can be at most 2,000 hot keys.
HOT_KEY_MIN_FRACTION = 0.0005
HOT_KEY_SAMPLE_SIZE = 100_000
NUM_SALT_BUCKETS = 1024
EXACT_TYPES = (
    "boolean",
    "int",
    "bigint",
    "string",
    "date",
    "timestamp",
    "timestamp_ntz",
)

# Temporary columns get unique names to avoid collisions with the caller's columns.
_SALT = generate_unique_name("salt")
_OTHER = generate_unique_name("lookup")


def join_fan_dimension(
    snapshots: DataFrame, fans: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add fan dimension columns to a table with at most one row per fan and week.

    The join key cannot be skewed at this grain, so Spark is left to choose the strategy by the dimension's size.
    """
    return snapshots.join(fans.select("fan_id", *columns), "fan_id", how)


def last_week(df: DataFrame) -> Column:
    """Return the table's latest week as a scalar subquery that Spark can use to prune scans."""
    return df.select(F.max("week")).scalar()


def filter_latest_week(df: DataFrame) -> DataFrame:
    """Filter to the latest week of the whole table, which is not the same as each fan's latest row."""
    return df.filter(col("week") == last_week(df))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def can_broadcast(lookup: DataFrame, most_rows: int | None = None) -> bool:
    """Return whether the table is within the broadcast row and byte limits.

    This scans the table unless ``most_rows`` gives an upper bound on the row count and the schema bounds the row size.
    """
    spark = lookup.sparkSession
    row_limit = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))
    if most_rows is not None and most_rows > row_limit:
        return False
    row_bytes = sum(
        size_in_bytes(quoted_col(field.name), field.dataType) for field in lookup.schema
    )
    if isinstance(row_bytes, Column):
        n_rows, n_bytes = lookup.agg(count("*"), F.sum(row_bytes)).first()
    else:
        n_rows = lookup.count() if most_rows is None else most_rows
        n_bytes = n_rows * row_bytes
    return n_rows <= row_limit and (n_bytes or 0) <= get_broadcast_threshold(spark)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    most_rows: int | None = None,
) -> DataFrame:
    """Inner or left join a fact table with potentially skewed keys to a lookup table.

    :func:`can_broadcast` may scan the lookup first, so it should be a stored or materialized table. A small lookup
    is broadcast to avoid shuffling the facts. Otherwise the hot keys are salted to spread each one across many
    tasks.
    """
    return _broadcast_or_salted_join(
        facts, lookup, join_keys, how, can_broadcast(lookup, most_rows)
    )


def _broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    use_broadcast: bool,
) -> DataFrame:
    right = lookup.withColumnsRenamed({key: f"{_OTHER}{key}" for key in join_keys})
    if use_broadcast:
        right = broadcast(right)
    else:
        hot_key_hashes = find_hot_key_hashes(facts, join_keys)
        # Hash the column values to spread a key's rows, and the partition id to spread exact duplicates. The salt
        # must be deterministic across task retries, so exclude doubles, which can vary with summation order.
        column_names = [name.lower() for name in facts.columns]
        hash_cols = [
            quoted_col(name)
            for name, dtype in facts.dtypes
            if dtype in EXACT_TYPES and column_names.count(name.lower()) == 1
        ]
        salt = pmod(
            xxhash64(spark_partition_id(), *hash_cols), lit(NUM_SALT_BUCKETS)
        ).cast("int")
        facts = facts.withColumn(
            _SALT, when(xxhash64(*join_keys).isin(hot_key_hashes), salt).otherwise(0)
        )
        right_hash = xxhash64(
            *[
                col(f"{_OTHER}{key}").try_cast(facts.schema[key].dataType)
                for key in join_keys
            ]
        )
        max_salt = when(
            right_hash.isin(hot_key_hashes), NUM_SALT_BUCKETS - 1
        ).otherwise(0)
        right = right.withColumn(
            f"{_OTHER}{_SALT}", explode(sequence(lit(0), max_salt))
        )
        join_keys = [*join_keys, _SALT]

    join_conditions = [col(key) == col(f"{_OTHER}{key}") for key in join_keys]
    return facts.join(right, join_conditions, how).drop(
        _SALT, *[f"{_OTHER}{key}" for key in join_keys]
    )


def _bloom_positions(
    keys: Sequence[Column], n_bitmaps: int
) -> tuple[Column, list[Column]]:
    key_hash = xxhash64(*keys)
    bit_mask = (1 << BITMAP_ADDRESS_BITS) - 1
    bit_positions = [
        shiftright(key_hash, i * BITMAP_ADDRESS_BITS).bitwiseAND(bit_mask)
        for i in range(BLOOM_NUM_HASHES)
    ]
    return pmod(xxhash64(key_hash), lit(n_bitmaps)), bit_positions


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], n_lookup_rows: int
) -> DataFrame:
    """Keep the rows whose keys occur in ``lookup``, plus some false positives, without shuffling ``df``.

    Uses a broadcast Bloom filter sized for ``n_lookup_rows`` keys, with a false positive rate of about 0.5%. Its size
    is capped at the broadcast threshold, so the rate rises beyond 30 million keys, to about 8% at 100 million.
    """
    max_bits = min(
        n_lookup_rows * BLOOM_BITS_PER_KEY, 8 * get_broadcast_threshold(df.sparkSession)
    )
    n_bitmaps = max(math.ceil(max_bits / (1 << BITMAP_ADDRESS_BITS)), 1)
    bitmap_index, bit_positions = _bloom_positions(
        [col(key).try_cast(df.schema[key].dataType) for key in join_keys], n_bitmaps
    )
    bits_to_set = lookup.select(
        bitmap_index.alias("number"), explode(array(*bit_positions)).alias("bit")
    ).repartition("number")
    bloom_filter = materialize(
        bits_to_set.groupBy("number").agg(bitmap_construct_agg("bit").alias("bitmap"))
    )

    def is_bit_set(bit: Column) -> Column:
        byte = substring(bloom_filter["bitmap"], shiftright(bit, 3).cast("int") + 1, 1)
        return (
            getbit(conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(7).cast("int"))
            == 1
        )

    bitmap_index, bit_positions = _bloom_positions(
        [df[key] for key in join_keys], n_bitmaps
    )
    return df.join(
        broadcast(bloom_filter),
        [bitmap_index == bloom_filter["number"], *map(is_bit_set, bit_positions)],
        "left_semi",
    )


def semi_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    n_lookup_rows: int | None = None,
) -> DataFrame:
    """Keep the rows whose keys occur in ``lookup``, a stored table that is counted unless ``n_lookup_rows`` is given.

    A small lookup is broadcast. Otherwise only the rows of ``df`` that pass :func:`apply_bloom_filter` are shuffled.
    """
    keys_df = lookup.select(*join_keys)
    n_lookup_rows = lookup.count() if n_lookup_rows is None else n_lookup_rows
    use_broadcast = can_broadcast(keys_df, n_lookup_rows)
    return _broadcast_or_salted_join(
        (
            df
            if use_broadcast
            else apply_bloom_filter(df, keys_df, join_keys, n_lookup_rows)
        ),
        keys_df.distinct(),
        join_keys,
        "inner",
        use_broadcast,
    )


def find_hot_key_hashes(facts: DataFrame, join_keys: Sequence[str]) -> list[int]:
    """Return hashes of the hot keys found in a sample. They affect only partitioning, never the join result."""
    n_rows = max(facts.count(), 1)
    sample_size = min(n_rows, HOT_KEY_SAMPLE_SIZE)
    key_counts = (
        facts.select(xxhash64(*join_keys).alias("key"))
        .sample(sample_size / n_rows, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = key_counts.filter(
        col("count") > max(sample_size * HOT_KEY_MIN_FRACTION, 1)
    )
    return [
        row.key
        for row in hot_keys.orderBy(desc("count"))
        .limit(int(1 / HOT_KEY_MIN_FRACTION))
        .collect()
    ]
