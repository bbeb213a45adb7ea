"""Tests that mart updates are atomic and that their cost scales with the size of the update."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, raise_error, to_timestamp_ntz, when

from fanpulse import schemas
from fanpulse.cli import QUERIES
from fanpulse.config import DEFAULT_VALUES, ChurnRule
from fanpulse.plans import refresh
from fanpulse.plans.mart import VIEWS, Mart, publish
from fanpulse.sources import files
from fanpulse.sources.catalog import ExternalTable
from fanpulse.sources.files import generate_unique_name
from fanpulse.sources.inputs import read_input
from fanpulse.sources.releases import Release
from fanpulse.sources.tables import (
    BUCKETS_SETTING,
    FANS,
    SNAPSHOTS,
    KeyViolation,
    Publication,
    Table,
)
from tests.support import assert_rows, force_evaluation, data_files

FAN_ROWS = [(1, 3, "standard", 0.4, True, 6.0), (2, 7, "premium", 0.8, False, None)]
WEEK_1 = [(1, 1, 95.0, "Super Fan", True), (2, 1, 80.0, "Super Fan", False)]
WEEK_2 = [(1, 2, 70.0, "Engaged", False), (2, 2, 10.0, "Dormant", True)]
RULE = ChurnRule(decline_weeks=1)


class SimulatedCrash(BaseException):
    """Simulates a process crash, after which no cleanup runs."""


@pytest.fixture
def fans(frame):
    return frame(schemas.FANS, FAN_ROWS)


@pytest.fixture
def snapshots(frame):
    return lambda rows: frame(schemas.SNAPSHOTS, rows)


@pytest.fixture
def mart(spark, tmp_path, setting, fans, snapshots):
    setting(BUCKETS_SETTING, "4")
    mart = Mart(spark, str(tmp_path), generate_unique_name("test"))
    publish(mart, fans, snapshots(WEEK_1 + WEEK_2))
    return mart


@pytest.fixture
def changes(frame):
    """Return fan upserts (fan 1 moves to the club plan, fan 3 is new) and week 3 signals where fan 1 ranks last."""
    batches = frame(schemas.INPUTS["fan_batches"], [(1, 3, "club"), (3, 1, "club")])
    signals = frame(
        schemas.SIGNALS, [(fan_id, 3, *[fan_id / 10] * 3) for fan_id in (1, 3)]
    )
    return (
        batches.withColumns(
            {"sent_at": to_timestamp_ntz(lit("2025-09-01")), "row_id": lit(1)}
        ),
        signals,
    )


def inject_task_failure(df, column="fan_id"):
    """Return the DataFrame with an expression that fails the task processing fan 1."""
    failing_expr = when(col("fan_id") == 1, raise_error("a task failed")).otherwise(
        col(column)
    )
    return df.repartition(2).withColumn(column, failing_expr)


def read_published_state(mart):
    """Collect every published table and view from a new session, plus both tables read directly from storage."""
    reader_session = mart.spark.newSession()
    catalog_dfs = [
        reader_session.table(f"{mart.namespace}.{name}")
        for name in (FANS.name, SNAPSHOTS.name, *VIEWS)
    ]
    return [
        sorted(df.collect(), key=str)
        for df in (*catalog_dfs, mart.fans.read(), mart.snapshots.read())
    ]


def corrupt_partitions(base_dir: Path, *weeks: int) -> None:
    """Overwrite the given weeks' data files with zeros so that any attempt to read them fails."""
    partition_files = [
        file
        for file in data_files(base_dir)
        if file.parent.name in [f"week={week}" for week in weeks]
    ]
    assert partition_files
    for file in partition_files:
        file.write_bytes(bytes(file.stat().st_size))


@pytest.mark.parametrize(
    ("spec", "rows"), [(FANS, FAN_ROWS), (SNAPSHOTS, WEEK_1 + WEEK_2)]
)
def test_failed_replace_preserves_rows_and_leaves_no_orphan_files(
    spark, frame, tmp_path, spec, rows
):
    table = Table(spark, str(tmp_path), spec)
    table.replace(frame(spec.schema, rows))
    with pytest.raises(Exception, match="a task failed"):
        table.replace(inject_task_failure(table.read()))
    assert_rows(table.read(), rows)
    assert not any(
        data_files(Path(folder.removeprefix("file:")))
        for folder in table.superseded_folders()
    )


def test_replacing_table_from_itself_preserves_in_flight_queries(spark, mart):
    in_flight_df = mart.fans.read()
    mart.fans.replace(spark.table(mart.fans.name).filter("fan_id = 2"))
    assert_rows(spark.table(mart.fans.name), FAN_ROWS[1:])
    assert_rows(in_flight_df, FAN_ROWS)
    mart.fans.replace(in_flight_df.limit(0))
    assert (
        spark.table(mart.fans.name).isEmpty()
        and len(mart.fans.superseded_folders()) == 2
    )


def test_failed_write_of_either_table_leaves_mart_unchanged(mart, fans, snapshots):
    before = read_published_state(mart)
    one_fan = fans.filter("fan_id = 1")
    for tables in (inject_task_failure(one_fan), snapshots(WEEK_1)), (
        one_fan,
        inject_task_failure(snapshots(WEEK_1)),
    ):
        with pytest.raises(Exception, match="a task failed"):
            publish(mart, *tables)
        assert read_published_state(mart) == before


def test_catalog_failure_between_table_updates_rolls_back(
    mart, fans, snapshots, monkeypatch
):
    before = read_published_state(mart)
    failures = [ConnectionError()]

    def put_or_fail(table, spark, name, original_put=ExternalTable.put):
        if name == mart.snapshots.name and failures:
            raise failures.pop()
        original_put(table, spark, name)

    monkeypatch.setattr(ExternalTable, "put", put_or_fail)
    with pytest.raises(ConnectionError), mart.publication() as publication:
        publication.replace(mart.fans, fans.limit(1))
        publication.append(mart.snapshots, snapshots([(7, 2), (7, 3)]))
    assert read_published_state(mart) == before


def test_tables_and_views_exist_throughout_publication(
    spark, tmp_path, mart, fans, snapshots, monkeypatch
):
    names = {f"{mart.namespace}.{name}" for name in (FANS.name, SNAPSHOTS.name, *VIEWS)}
    clv_mart = Mart(spark, str(tmp_path), mart.namespace, DEFAULT_VALUES)
    original_sql = spark.sql

    def run_and_check_catalog(statement):
        assert "OR REPLACE" not in statement
        result = original_sql(statement)
        assert all(map(spark.catalog.tableExists, names)), statement
        return result

    monkeypatch.setattr(spark, "sql", run_and_check_catalog)
    publish(clv_mart, fans, clv_mart.priced(snapshots(WEEK_1), fans))
    assert_rows(mart.view("v_at_risk_current"), [(1, 95.0, "Super Fan", 8000.0)])


def test_catalog_entry_can_be_repointed_to_table_with_fewer_columns_and_different_bucket_count(
    spark, tmp_path, setting, mart, fans, snapshots
):
    before = read_published_state(mart)
    setting(BUCKETS_SETTING, "3")
    other_mart = Mart(spark, str(tmp_path / "other"), mart.namespace, DEFAULT_VALUES)
    publish(other_mart, fans.limit(1), other_mart.priced(snapshots(WEEK_1), fans))
    assert "clv" in mart.view("v_at_risk_current").columns
    mart.create_tables()
    assert (
        read_published_state(mart) == before
        and len(spark.catalog.listTables(mart.namespace)) == 5
    )


def test_concurrent_writes_reject_second_commit(spark, mart, fans):
    with pytest.raises(FileExistsError), Publication(mart.fans) as slow_writer:
        slow_writer.replace(mart.fans, fans.filter("fan_id = 1"))
        mart.fans.replace(fans.filter("fan_id = 2"))
    assert_rows(spark.table(mart.fans.name), FAN_ROWS[1:])


def test_append_skips_earlier_partitions_and_rejects_duplicate_keys(
    mart, snapshots, tmp_path
):
    corrupt_partitions(tmp_path, 1, 2)
    mart.snapshots.append(snapshots([(1, 3, 5.0, "Dormant", True)]))
    mart.snapshots.append(snapshots([(2, 3, 6.0, "Dormant", True)]))
    with pytest.raises(KeyViolation, match="'fan_id': 2, 'week': 3"):
        mart.snapshots.append(snapshots([(2, 3), (2, 4)]))
    assert_rows(
        mart.view("v_at_risk_current"), [(1, 5.0, "Dormant"), (2, 6.0, "Dormant")]
    )


LATE_ROWS = [
    (fan_id, week, 1.0, "Dormant", False) for fan_id in range(3, 20) for week in (1, 2)
]


def test_append_crash_before_commit_adds_no_rows(mart, snapshots, monkeypatch):
    before = read_published_state(mart)

    def crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Release, "write", crash)
        mart.snapshots.append(snapshots(LATE_ROWS))
    assert read_published_state(mart) == before
    mart.snapshots.append(snapshots(LATE_ROWS))
    assert_rows(mart.snapshots.read(), WEEK_1 + WEEK_2 + LATE_ROWS)


@pytest.mark.parametrize("next_job", ["registers", "appends"])
def test_append_crash_while_moving_files_still_adds_all_rows(
    spark, mart, snapshots, tmp_path, monkeypatch, next_job
):
    moved_paths = []
    expected = WEEK_1 + WEEK_2 + LATE_ROWS

    def move_one_data_file(spark, path, new_path, original_move=files.move):
        if any(file.endswith(".parquet") for file in moved_paths):
            raise SimulatedCrash
        original_move(spark, path, new_path)
        moved_paths.append(path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", move_one_data_file)
        mart.snapshots.append(snapshots(LATE_ROWS))
    assert_rows(mart.snapshots.read(), expected)
    assert_rows(read_input(spark, str(tmp_path), "stored_snapshots"), expected)
    assert mart.snapshots.superseded_folders() == []

    if next_job == "registers":
        mart.create_tables()
    else:
        with pytest.raises(KeyViolation):
            mart.snapshots.append(snapshots(LATE_ROWS[-1:]))
    assert_rows(mart.view(SNAPSHOTS.name).select(*schemas.SNAPSHOTS.names), expected)
    assert_rows(mart.snapshots.read(), expected)


def test_small_append_key_check_reads_few_pages_of_target_partition(
    spark, mart, snapshots, work_of
):
    placeholder_cols = (
        "0.0 AS engagement_score",
        "'Dormant' AS tier",
        "false AS at_risk",
    )
    mart.snapshots.replace(
        spark.range(0, 400_000, 2).selectExpr(
            "id AS fan_id", "1 AS week", *placeholder_cols
        )
    )
    for fan_ids in [777], range(50_001, 52_001, 2):
        df = snapshots([(fan_id, 1) for fan_id in fan_ids])
        metrics = work_of(lambda df=df: mart.snapshots.append(df))
        assert metrics.n_read < 1100 + 12 * len(
            fan_ids
        ) and metrics.n_shuffled < 10 + 4 * len(fan_ids)
    assert mart.view(SNAPSHOTS.name).count() == 201_001
    assert mart.view(SNAPSHOTS.name).filter("fan_id = 777").count() == 1


def test_validated_write_shuffles_once_and_writes_one_file_per_week_and_bucket(
    spark, mart, snapshots, work_of
):
    df = snapshots([(fan_id, week) for fan_id in range(100) for week in (-1, 0, 5)])
    assert work_of(lambda: mart.snapshots.replace(df)).n_shuffled == 300
    assert len(mart.snapshots.read().inputFiles()) == 3 * 4


def test_views_do_not_shuffle_snapshots_with_broadcast_disabled(
    spark, mart, snapshots, setting, work_of
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    fan_ids = spark.range(3000).toDF("fan_id")
    scores = fan_ids.select(
        "fan_id", explode(lit([1, 2])).alias("week"), lit(1.0).alias("engagement_score")
    )
    mart.replace_tables(
        fan_ids.unionByName(mart.fans.read().limit(0), allowMissingColumns=True),
        scores.unionByName(snapshots([]), allowMissingColumns=True),
    )
    mart.snapshots.append(snapshots([(5, 3, 4.0), (5000, 2, 1.0), (5000, 3, 3.0)]))

    assert (
        work_of(lambda: force_evaluation(mart.view("v_engagement_trend"))).n_shuffled
        == 0
    )
    # Only partial aggregates are shuffled: one per bucket and week.
    assert (
        work_of(lambda: force_evaluation(mart.view("v_tier_by_plan"))).n_shuffled
        <= 4 * 3
    )
    assert_rows(
        mart.view("v_engagement_trend").filter("week = 3"),
        [(5, 3, 4.0, 3.0), (5000, 3, 3.0, 2.0)],
    )
    assert_rows(
        mart.view("v_tier_by_plan").select("week", "n_fans"),
        [(1, 3000), (2, 3000), (3, 1)],
    )


def test_refresh_is_idempotent_reads_only_streak_window_and_rewrites_no_partitions(
    spark, mart, changes, tmp_path
):
    corrupt_partitions(tmp_path, 1)
    files_before = data_files(tmp_path / "tables/weekly_snapshots")
    expected = [
        (2, "club", 1, 70.0, 0),
        (2, "premium", 1, 10.0, 1),
        (3, "club", 2, 75.0, 1),
    ]
    for week in (None, 3):
        assert_rows(
            refresh.refresh_week(mart, *changes, week, rule=RULE).filter("week > 1"),
            expected,
        )
    assert {
        file.parent.name
        for file in data_files(tmp_path / "tables/weekly_snapshots") ^ files_before
    } == {"week=3"}
    assert_rows(mart.view("v_at_risk_current"), [(1, 50.0, "Cooling")])


def test_failed_or_crashed_refresh_publishes_nothing_and_can_be_retried(
    spark, mart, changes, tmp_path, monkeypatch
):
    before, (batches, signals) = read_published_state(mart), changes
    with pytest.raises(Exception, match="a task failed"):
        refresh.refresh_week(
            mart, batches, inject_task_failure(signals, "digital_signal"), rule=RULE
        )
    assert read_published_state(mart) == before

    def crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Release, "write", crash)
        refresh.refresh_week(mart, *changes, rule=RULE)
    restarted = Mart(spark, str(tmp_path), mart.namespace)
    refresh.open_mart(restarted, "a folder that isn't needed")
    assert read_published_state(restarted) == before
    assert (
        refresh.refresh_week(restarted, *changes, rule=RULE)
        .agg(F.max("week"))
        .first()[0]
        == 3
    )
