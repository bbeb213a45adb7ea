"""Exact ranks, percentiles and running totals for groups too large to sort in one task.

A window partitioned by week would process a whole population on one core. Instead, values are split into range
buckets of roughly equal size. Each bucket is sorted independently, and a small table of counts gives the number of
values in the preceding buckets. The split points affect only partitioning, never the results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    when,
)

from fanpulse.functions.columns import total
from fanpulse.operators.joins import join_lookup
from fanpulse.workspace import materialize, materialize_result

ROWS_PER_BUCKET = 50_000
MIN_SPLITS = 64
MAX_SPLITS = 4096
SAMPLES_PER_SPLIT = 32
# monotonically_increasing_id() starts each partition's ids at a multiple of this value.
ROWS_PER_TASK_ID = 1 << 33


def _get_num_splits(n_rows: int) -> int:
    return min(max(n_rows // ROWS_PER_BUCKET, MIN_SPLITS), MAX_SPLITS)


class TableStats(NamedTuple):
    """A table's row count and an upper bound on its number of groups."""

    n_rows: int
    n_groups: int


def compute_table_stats(df: DataFrame, group_cols: Sequence[str]) -> TableStats:
    return TableStats(
        *df.groupBy(*group_cols).count().agg(total("count"), count("*")).first()
    )


def materialize_with_stats(
    spark: SparkSession, build_df: Callable[[], DataFrame], group_cols: Sequence[str]
) -> tuple[DataFrame, TableStats]:
    """Run ``materialize_result`` and collect table stats for the integer ``group_cols`` during the write."""
    observation = Observation()
    spans = [
        (F.max(name).cast("long") - F.min(name)).alias(name) for name in group_cols
    ]
    df = materialize_result(
        spark,
        lambda: build_df().observe(observation, count("*").alias("n_rows"), *spans),
    )
    metrics = observation.get
    return df, TableStats(
        metrics["n_rows"] or 0,
        math.prod((metrics[name] or 0) + 2 for name in group_cols),
    )


def with_range_buckets(
    df: DataFrame, value_col: str, n_rows: int | None = None
) -> DataFrame:
    """Add ``_slice``, a bucket index that is non-decreasing in the finite double ``value_col``, or -1 for nulls.

    Each split point gets its own bucket. Frequent values become split points, so the buckets that
    need sorting stay small regardless of ties.
    """
    n_rows = max(df.count() if n_rows is None else n_rows, 1)
    n_splits = _get_num_splits(n_rows)
    # Add zero to normalize -0.0 to 0.0, because Bucketizer treats them as different values.
    df = df.withColumn(value_col, col(value_col) + 0.0)
    sample_df = df.select(value_col).sample(
        min(1.0, n_splits * SAMPLES_PER_SPLIT / n_rows), seed=0
    )
    probabilities = ", ".join(f"{i / n_splits}D" for i in range(n_splits + 1))
    quantiles = (
        sample_df.selectExpr(
            f"approx_percentile(`{value_col}`, array({probabilities}), {4 * n_splits})"
        ).first()[0]
        or []
    )
    splits = sorted(
        {
            -math.inf,
            0.0,
            math.inf,
            *quantiles,
            *[math.nextafter(quantile, math.inf) for quantile in quantiles],
        }
    )
    bucketed = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="_slice"
    ).transform(df)
    return bucketed.withColumn("_slice", coalesce(col("_slice").cast("int"), lit(-1)))


def _compute_bucket_stats(
    bucketed: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the size, all-tied flag, count of preceding values and group total for each group and bucket."""
    group_window = Window.partitionBy(*group_cols)
    bucket_stats = bucketed.groupBy(*group_cols, "_slice").agg(
        count(value_col).alias("_size"),
        (F.min(value_col) == F.max(value_col)).alias("_all_tied"),
    )
    return bucket_stats.withColumns(
        {
            "_below": F.sum("_size").over(group_window.orderBy("_slice"))
            - col("_size"),
            "population": F.sum("_size").over(group_window),
        }
    )


def with_average_ranks(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    member: str,
    table_stats: TableStats | None = None,
) -> DataFrame:
    """Rank ``value_col`` within each group, assigning tied values their average rank.

    Adds ``doubled_rank`` (twice the average rank, so always an integer) and ``population`` (the group's non-null
    count). Null values are not ranked. ``member`` is the column that uniquely identifies a row within its group.
    """
    n_rows, n_groups = table_stats or compute_table_stats(df, group_cols)
    bucketed = with_range_buckets(df, value_col, n_rows)
    # Counts alone determine the rank in an all-tied bucket, so its rows are ranked individually in any task.
    all_tied = col("_all_tied")
    tie_adjustment = when(all_tied, col("_size") - 1).when(~all_tied, 0)
    bucket_stats = _compute_bucket_stats(bucketed, value_col, group_cols).withColumn(
        "_offset", 2 * col("_below") + tie_adjustment
    )
    tie_salt = when(~all_tied, None).otherwise(col(member))
    # The offset already identifies the bucket within its group, which saves shuffling the bucket column.
    bucket_window = Window.partitionBy("_offset", *group_cols, tie_salt).orderBy(
        value_col
    )
    doubled_rank = (
        col("_offset") + rank().over(bucket_window) + count("*").over(bucket_window)
    )
    max_buckets = min(n_groups * 2 * (_get_num_splits(n_rows) + 3), n_rows)
    joined = join_lookup(
        bucketed, bucket_stats, [*group_cols, "_slice"], "left", most_rows=max_buckets
    )
    return joined.select(*df.columns, doubled_rank.alias("doubled_rank"), "population")


def compute_exact_percentiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    percentiles: Sequence[float],
    table_stats: TableStats | None = None,
) -> DataFrame:
    """Compute linearly interpolated percentiles (0 to 100) for each group with a non-null ``value_col``.

    Returns one row per group and ``percentile`` with ``population``, ``interpolated`` (the percentile value),
    ``floor_value`` (the largest value at or below it) and ``n_at_or_under``. Only the one or two buckets that
    contain the percentile are shuffled.
    """
    n_rows, n_groups = table_stats or compute_table_stats(df, group_cols)
    bucketed = with_range_buckets(df.select(*group_cols, value_col), value_col, n_rows)
    percentile_array = array(
        *[lit(Decimal(str(percentile))) for percentile in sorted(set(percentiles))]
    )
    bucket_stats = _compute_bucket_stats(bucketed, value_col, group_cols).withColumn(
        "percentile", explode(percentile_array)
    )
    # Use decimal arithmetic, since floating-point error could put an integer position just below its true value.
    position = (col("population") - 1) * col("percentile") * lit(Decimal("0.01"))
    index = col("_index")
    bucket_size = col("_size")
    n_below = col("_below")
    target_buckets = (
        bucket_stats.withColumns(
            {
                "_index": floor(position).cast("long"),
                "_fraction": (position % 1).cast("double"),
            }
        )
        .filter(
            (bucket_size > 0) & (n_below <= index + 1) & (index < n_below + bucket_size)
        )
        .select(
            *group_cols,
            "_slice",
            col("percentile").cast("double"),
            "population",
            "_below",
            "_index",
            "_fraction",
        )
    )

    candidates = join_lookup(
        bucketed,
        target_buckets,
        [*group_cols, "_slice"],
        most_rows=2 * n_groups * len(percentiles),
    )
    value_counts = candidates.groupBy(*target_buckets.columns, value_col).count()
    cumulative_count = n_below + F.sum("count").over(
        Window.partitionBy(*group_cols, "percentile", "_slice").orderBy(value_col)
    )
    reaches_index = col("_through") > index
    lower = F.min(when(reaches_index, col(value_col)))
    upper = coalesce(F.min(when(col("_through") > index + 1, col(value_col))), lower)
    return (
        value_counts.withColumn("_through", cumulative_count)
        .groupBy(*group_cols, "percentile", "population")
        .agg(
            (lower + (upper - lower) * F.max("_fraction")).alias("interpolated"),
            lower.alias("floor_value"),
            F.min(when(reaches_index, col("_through"))).alias("n_at_or_under"),
        )
    )


def compute_cumulative_counts(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the rows matching each named condition, per group and distinct non-null value of ``value_col``.

    Each condition ``x`` yields ``x`` (count at this value), ``x_through`` (count at or below it) and ``x_total``.
    """
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(*count_exprs)
    )
    bucketed = with_range_buckets(materialize(value_counts), value_col)

    group_window = Window.partitionBy(*group_cols)
    bucket_totals = bucketed.groupBy(*group_cols, "_slice").agg(
        *[F.sum(name).alias(name) for name in conditions]
    )
    # To avoid a join, prepend a null-valued row to each bucket that carries its offsets and the group totals.
    offset_rows = bucket_totals.select(
        *group_cols,
        "_slice",
        *[
            (F.sum(name).over(group_window.orderBy("_slice")) - col(name)).alias(name)
            for name in conditions
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in conditions],
    )
    bucket_window = Window.partitionBy("_slice", *group_cols).orderBy(
        asc_nulls_first(value_col)
    )
    cumulative_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        bucketed.unionByName(offset_rows, allowMissingColumns=True)
        .select(
            *value_counts.columns,
            *[
                F.sum(name).over(cumulative_window).alias(f"{name}_through")
                for name in conditions
            ],
            *[
                first(f"{name}_total").over(cumulative_window).alias(f"{name}_total")
                for name in conditions
            ],
        )
        .filter(col(value_col).isNotNull())
    )


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[Column], amount: Column | None = None
) -> DataFrame:
    """Add ``list_position``, a 1-based global row number. Only identical rows may tie on ``order_cols``.

    If ``amount`` is given, also add ``running_amount`` (its cumulative sum) and ``total_amount``.
    """
    # Using the source partition id as the last range key lets a large group of duplicates span several partitions.
    partitioned = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_cols, "_origin")
        .drop("_origin")
    )
    index_in_partition = monotonically_increasing_id() % ROWS_PER_TASK_ID
    partitioned = partitioned.sortWithinPartitions(*order_cols)
    partitioned = partitioned.withColumns(
        {"_range": spark_partition_id(), "list_position": index_in_partition + 1}
    )
    increments = {"list_position": lit(1)}
    if amount is not None:
        increments["running_amount"] = coalesce(amount, lit(0.0))
        cumulative_window = Window.partitionBy("_range").orderBy("list_position")
        partitioned = partitioned.withColumn(
            "running_amount",
            F.sum(increments["running_amount"]).over(cumulative_window),
        )
    # Range boundaries are nondeterministic, so materialize the partitions before counting them.
    partitioned = materialize(partitioned)
    # Collects one row per shuffle partition to the driver.
    partition_totals = (
        partitioned.groupBy("_range")
        .agg(*[F.sum(increment).alias(name) for name, increment in increments.items()])
        .collect()
    )

    global_cols = {}
    for name in increments:
        totals_by_id = {row["_range"]: row[name] for row in partition_totals}
        ordered_totals = [
            totals_by_id.get(partition_id, 0)
            for partition_id in range(max(totals_by_id, default=0) + 1)
        ]
        partition_offsets = lit(list(accumulate(ordered_totals, initial=0)))
        global_cols[name] = partition_offsets[col("_range")] + col(name)
    if amount is not None:
        global_cols["total_amount"] = lit(
            float(sum(row.running_amount for row in partition_totals))
        )
    return partitioned.withColumns(global_cols).drop("_range")
