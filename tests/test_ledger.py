from pyspark.sql.functions import col, lit

from fanpulse.operators.lookups import NUM_ID_BUCKETS, MAX_RANGES, lookup_by_keys
from fanpulse.schemas import INT, LONG, schema_of
from fanpulse.sources.folders import TableSpec
from fanpulse.streaming.ledger import COMPACTION_SETTING, VersionedTable
from tests.support import assert_rows

VISITS = TableSpec(
    "visits",
    schema_of(fan_id=LONG, n_visits=LONG, week=INT),
    ("fan_id",),
    partition_by=("week",),
)
N_FANS = 100_003


def test_point_lookup_avoids_full_scan(spark, frame, tmp_path, setting, work_of):
    setting("parquet.page.row.count.limit", "500")
    setting(COMPACTION_SETTING, "1")
    table = VersionedTable(spark, str(tmp_path), VISITS)
    unsorted_fans = spark.range(N_FANS).select(
        (col("id") * 7919 % N_FANS).alias("fan_id")
    )
    table.update(unsorted_fans.withColumns({"n_visits": lit(1), "week": lit(0)}), 0)
    table.update(frame(VISITS.schema, [(17, 2, 0)]), 1)
    lookup_keys = frame("fan_id long", [(17,), (17,), (None,), (-5,), (99_000,)])

    def count_rows_read():
        return work_of(
            lambda: assert_rows(
                table.current(lookup_keys), [(17, 2, 0), (99_000, 1, 0)]
            )
        ).n_read

    assert count_rows_read() < N_FANS / 50
    table.compact(2)
    assert count_rows_read() < N_FANS / 50


def test_lookup_handles_any_number_of_keys(spark):
    for n_keys in (0, MAX_RANGES, MAX_RANGES + 50, NUM_ID_BUCKETS + 50):
        lookup_keys = spark.range(0, 2 * n_keys, 2)
        assert_rows(
            lookup_by_keys(spark.range(10_000), lookup_keys, ["id"]), lookup_keys
        )


def test_lookup_handles_min_and_max_long_ids(spark, frame):
    boundary_ids = frame("id long", [(-(2**63),), (-1,), (2**63 - 1,)])
    for lookup_keys in (boundary_ids, boundary_ids.union(spark.range(NUM_ID_BUCKETS))):
        assert_rows(
            lookup_by_keys(
                boundary_ids.union(spark.range(2 * NUM_ID_BUCKETS)), lookup_keys, ["id"]
            ),
            lookup_keys,
        )


def test_lookup_of_contiguous_key_ranges_avoids_full_scan(spark, tmp_path, work_of):
    table = VersionedTable(spark, str(tmp_path), VISITS)
    fans = spark.range(N_FANS).toDF("fan_id")
    table.update(fans.withColumns({"n_visits": lit(1), "week": lit(0)}), 0)
    matched = table.current(
        spark.range(3000).union(spark.range(90_000, 93_000)).toDF("fan_id")
    )
    assert work_of(matched.collect).n_read < N_FANS / 5 and matched.count() == 6000
