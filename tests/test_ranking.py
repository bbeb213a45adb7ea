import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    exp,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from fanpulse.operators import joins, ranking
from tests import brute_force
from tests.support import assert_rows

SCHEMA = "id long, week int, x double"


@pytest.fixture(scope="module")
def rows():
    """Return rows for one large week with many ties, a tight cluster and outliers, plus a few tiny weeks."""
    rng = random.Random(3)
    values = (
        [0.3137] * 500
        + [0.5 + n * 1e-15 for n in range(400)]
        + [rng.gauss(0, 1e6) for _ in range(500)]
    )
    values += [None, None, 0.0, -0.0, 1e300, -1e300]
    records = [(1, value) for value in values] + [
        (2, 7.0),
        (3, None),
        (4, 1.0),
        (4, 2.0),
        (4, 2.0),
        (4, 3.0),
    ]
    rng.shuffle(records)
    return [(row_id, *row) for row_id, row in enumerate(records)]


def values_for_week(rows, week):
    return [x for _, row_week, x in rows if row_week == week and x is not None]


def test_average_ranks_are_exact(frame, rows):
    by_week = {week: values_for_week(rows, week) for week in (1, 2, 3, 4)}
    expected = [
        (
            row_id,
            week,
            x,
            None if x is None else int(2 * brute_force.mid_rank(x, by_week[week])),
            len(by_week[week]),
        )
        for row_id, week, x in rows
    ]
    assert_rows(
        ranking.with_average_ranks(frame(SCHEMA, rows), "x", ["week"], member="id"),
        expected,
    )


def test_percentiles_are_exact(frame, rows):
    percentiles = [0, 10, 25, 33.3, 50, 100]
    expected = []
    for week in (1, 2, 4):
        values = values_for_week(rows, week)
        for percent in percentiles:
            threshold = brute_force.percentile(values, percent)
            at_or_below = [value for value in values if value <= threshold]
            expected.append(
                (
                    week,
                    float(percent),
                    len(values),
                    float(threshold),
                    max(at_or_below),
                    len(at_or_below),
                )
            )
    assert_rows(
        ranking.compute_exact_percentiles(
            frame(SCHEMA, rows), "x", ["week"], percentiles
        ),
        expected,
    )


def test_cumulative_counts_are_exact_and_preserve_null_group(frame, rows):
    rows = [(row_id, None if week == 4 else week, x) for row_id, week, x in rows]
    expected = []
    for week in (1, 2, None):
        even_counts = Counter(
            x
            for row_id, row_week, x in rows
            if row_week == week and x is not None and row_id % 2 == 0
        )
        values = sorted(set(values_for_week(rows, week)))
        cumulative = list(accumulate(even_counts[value] for value in values))
        expected += [
            (week, value, even_counts[value], count, cumulative[-1])
            for value, count in zip(values, cumulative)
        ]
    counts = ranking.compute_cumulative_counts(
        frame(SCHEMA, rows), "x", ["week"], {"even": col("id") % 2 == 0}
    )
    assert_rows(counts, expected)


def test_global_row_numbers_and_running_totals_span_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(1000).withColumn("worth", (col("id") % 3).cast("double"))
    numbered_df = ranking.with_global_row_number(
        df, [desc("worth"), asc("id")], amount=col("worth")
    )
    sorted_ids = sorted(range(1000), key=lambda row_id: (-(row_id % 3), row_id))
    running_totals = accumulate(float(row_id % 3) for row_id in sorted_ids)
    expected = [
        (n, float(n % 3), i + 1, total, 999.0)
        for i, (n, total) in enumerate(zip(sorted_ids, running_totals))
    ]
    assert_rows(numbered_df, expected)


def test_duplicate_rows_get_consecutive_row_numbers(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(0, 900, numPartitions=6).select(
        greatest("id", lit(799)).alias("id")
    )
    numbered_df = ranking.with_global_row_number(df, [asc("id")])
    assert_rows(numbered_df, [(max(i, 799), i + 1) for i in range(900)])


def test_range_buckets_that_need_sorting_stay_small(spark):
    row_id = col("id")
    skewed = (
        when(row_id % 3 == 0, 0.3137)
        .when(row_id % 3 == 1, 5 + row_id * 1e-12)
        .otherwise(exp(row_id / 1e4))
    )
    bucketed_df = ranking.with_range_buckets(
        spark.range(300_000).select(skewed.alias("x")), "x"
    )
    bucket_sizes = bucketed_df.groupBy("_slice").agg(
        F.count("*").alias("n"), (F.min("x") < F.max("x")).alias("mixed")
    )
    assert bucket_sizes.filter("mixed").agg(F.max("n")).first()[0] < 300_000 * 0.04


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_matches_plain_join(spark, setting, how):
    row_id = col("id")
    join_key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id.cast("int"))
    facts = spark.range(6000).select("id", join_key.alias("key"))
    lookup = spark.range(0, 3000).select(
        row_id.alias("key"), (row_id * 2).alias("twice")
    )
    expected = facts.join(lookup, "key", how).select("id", "key", "twice").collect()

    setting(joins.BROADCAST_ROWS_SETTING, 10)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined = joins.join_lookup(facts, lookup, ["key"], how)
    assert_rows(joined, expected)
    hot_key_counts = Counter(
        row.task
        for row in joined.withColumn("task", spark_partition_id()).collect()
        if row.key == 7
    )
    assert max(hot_key_counts.values()) < 2000 * 0.25


@pytest.mark.parametrize(
    ("weeks", "n_groups"), [([], 0), ([3, 3, None, 5], 3), ([-(2**31), 2**31 - 1], 2)]
)
def test_stats_collected_on_write_give_upper_bound_on_group_count(
    spark, frame, weeks, n_groups
):
    df = frame("week int", [(week,) for week in weeks])
    materialized_df, stats = ranking.materialize_with_stats(
        spark, lambda: df.repartition("week"), ["week"]
    )
    assert ranking.compute_table_stats(materialized_df, ["week"]) == (
        len(weeks),
        n_groups,
    )
    assert stats.n_rows == len(weeks) and stats.n_groups >= n_groups
