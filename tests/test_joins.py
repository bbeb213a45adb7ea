import pytest
from pyspark.sql.functions import col, count, count_if, expr

from fanpulse.operators import joins
from tests.support import assert_rows, force_evaluation


@pytest.fixture
def no_broadcasts(setting):
    setting(joins.BROADCAST_ROWS_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("most_rows", ["0", "10"])
def test_joins_handle_special_and_ambiguous_column_names(frame, setting, most_rows):
    setting(joins.BROADCAST_ROWS_SETTING, most_rows)
    columns = ["id", "meta.url", "a`b", "twice", "TWICE", "number", "bitmap"]
    facts = frame(
        "a long, b string, c int, d int, e int, f int, g int",
        [(1, "x", 2, 3, 4, 5, 6), (2,)],
    ).toDF(*columns)
    lookup = frame("id int, found string", [(1, "yes")])

    assert_rows(
        joins.join_lookup(facts, lookup, ["id"]), [(1, "x", 2, 3, 4, 5, 6, "yes")]
    )
    matched = joins.semi_join(facts, lookup, ["id"])
    assert matched.columns == columns
    assert_rows(matched, [(1, "x", 2, 3, 4, 5, 6)])


@pytest.mark.parametrize(
    "wide",
    [
        "repeat('x', 2000)",
        "sequence(1, 300)",
        "struct(array(repeat('x', 2000)))",
        "map(1, repeat('x', 2000))",
    ],
)
def test_can_broadcast_enforces_byte_limit_for_wide_rows(spark, setting, wide):
    setting(joins.BROADCAST_BYTES_SETTING, "10000")
    assert joins.can_broadcast(spark.range(1000)) and not joins.can_broadcast(
        spark.range(2000)
    )
    assert joins.can_broadcast(
        spark.range(3).withColumn("wide", expr(wide)), most_rows=3
    )
    assert not joins.can_broadcast(
        spark.range(10).withColumn("wide", expr(wide)), most_rows=10
    )


@pytest.mark.parametrize(
    ("most_bytes", "most_strangers"), [(1 << 20, 1000), (4096, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, setting, most_bytes, most_strangers
):
    setting(joins.BROADCAST_BYTES_SETTING, str(most_bytes))
    candidates = joins.apply_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"], 10_000
    )
    n_matches, n_candidates = candidates.agg(
        count_if(col("id") % 10 == 0), count("*")
    ).first()
    assert n_matches == 10_000 and n_candidates - n_matches < most_strangers


def test_non_broadcast_semi_join_filters_unmatched_rows_before_shuffle(
    spark, no_broadcasts, work_of
):
    matched = joins.semi_join(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
    )
    assert work_of(lambda: force_evaluation(matched)).n_shuffled < 5000
    assert_rows(matched, spark.range(0, 100_000, 100))
