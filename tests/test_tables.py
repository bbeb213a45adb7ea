from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from fanpulse import schemas, workspace
from fanpulse.plans.mart import Mart, export_season, publish
from fanpulse.sources.exports import (
    FILE_ROWS,
    read_csv,
    read_weekly_csv,
    write_weekly_csv,
)
from fanpulse.sources.files import generate_unique_name
from fanpulse.sources.folders import ParquetFolder
from fanpulse.sources.tables import FANS, SNAPSHOTS, CatalogTable, KeyViolation, Table
from tests.support import assert_rows, data_files

FAN_ROWS = [(1, 3, "standard", 0.4, True, 6.0), (2, 7, "premium", 0.8, False, None)]
WEEK_1 = [(1, 1, 55.0, "Engaged", True), (2, 1, 80.0, "Super Fan", False)]
WEEK_2 = [(1, 2, 20.0, "Dormant", True), (2, 2, 10.0, "Dormant", True)]


@pytest.fixture
def snapshots(frame):
    return lambda rows: frame(schemas.SNAPSHOTS, rows)


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, str(tmp_path / "the club's mart"), generate_unique_name("test"))


def test_append_matches_columns_by_name_and_writes_nothing_on_key_violation(
    spark, mart, snapshots
):
    mart.create_tables()
    table = mart.snapshots
    assert spark.table(table.name).isEmpty()
    table.append(snapshots(WEEK_1))
    table.append(snapshots(WEEK_2).select(*reversed(schemas.SNAPSHOTS.names)))
    for invalid_rows in (
        [WEEK_1[0], (9, 9, 1.0, "Dormant", False)],
        [(9, 9, 1.0, "Dormant", False)] * 2,
        [(None, 3)],
    ):
        with pytest.raises(KeyViolation):
            table.append(snapshots(invalid_rows))
    mart.create_tables()
    assert_rows(
        spark.table(table.name).select(*schemas.SNAPSHOTS.names), WEEK_1 + WEEK_2
    )


def test_republish_overwrites_tables_backing_views(frame, mart, snapshots):
    fans_df = frame(schemas.FANS, FAN_ROWS)
    publish(mart, fans_df, snapshots([*WEEK_1, *WEEK_2, (1, 3, 5.0, "Dormant", True)]))
    inventory_df = publish(mart, fans_df, snapshots(WEEK_1 + WEEK_2))
    with pytest.raises(KeyViolation):
        publish(mart, fans_df.union(fans_df), snapshots(WEEK_1))
    for invalid_rows in (WEEK_1 * 2, [(None, 1)], [(1, None)]):
        with pytest.raises(KeyViolation, match="weekly_snapshots"):
            publish(mart, fans_df.limit(1), snapshots(invalid_rows))

    assert sorted(row.n_rows for row in inventory_df.collect()) == [2, 2, 4, 4, 4]
    assert mart.view("v_at_risk_current").collect() == [
        (2, 10.0, "Dormant"),
        (1, 20.0, "Dormant"),
    ]
    assert_rows(
        mart.view("v_engagement_trend").filter("fan_id = 1"),
        [(1, 1, 55.0, None), (1, 2, 20.0, -35.0)],
    )
    assert_rows(
        mart.view("v_tier_by_plan").filter("week = 1"),
        [(1, "standard", 55.0, 1), (1, "premium", 80.0, 1)],
    )


def test_register_does_not_drop_managed_table(spark, mart):
    spark.sql(f"CREATE DATABASE {mart.namespace}")
    spark.range(3).write.saveAsTable(mart.fans.name)
    with pytest.raises(ValueError, match="belong to the catalog"):
        mart.fans.register()
    assert spark.table(mart.fans.name).count() == 3


def test_rejects_sql_injection_in_namespace(spark, tmp_path):
    with pytest.raises(ValueError):
        CatalogTable(spark, str(tmp_path), FANS, "x; DROP TABLE y")


def test_seed_completes_partial_load_and_skips_seeded_table(spark, snapshots, tmp_path):
    table = Table(spark, str(tmp_path), SNAPSHOTS)
    table.replace(snapshots(WEEK_1[:1]))
    table.seed(snapshots(WEEK_1))
    table.seed(snapshots(WEEK_2))
    assert_rows(table.read(), WEEK_1)


def test_seed_avoids_shuffle_and_validated_replace_shuffles_once(
    spark, snapshots, tmp_path, work_of
):
    table = Table(spark, str(tmp_path), SNAPSHOTS)
    df = snapshots(WEEK_1 + WEEK_2)
    assert work_of(lambda: table.seed(df)).n_shuffled == 0
    assert work_of(lambda: table.replace(df)).n_shuffled == 4


def test_interrupted_rewrite_is_completed_on_next_run(
    spark, snapshots, tmp_path, monkeypatch
):
    table = ParquetFolder(spark, str(tmp_path), SNAPSHOTS)
    table.append(snapshots(WEEK_1))

    def fail_after_partial_overwrite(df, overwrite=table.replace_partitions):
        overwrite(snapshots(WEEK_1[:1]))
        raise ConnectionError

    monkeypatch.setattr(table, "replace_partitions", fail_after_partial_overwrite)
    with pytest.raises(ConnectionError):
        table.rewrite(table.read().withColumn("tier", lit("first")))

    reopened_table = ParquetFolder(spark, str(tmp_path), SNAPSHOTS)
    reopened_table.finish_rewrites()
    assert_rows(
        reopened_table.read().select("fan_id", "tier"), [(1, "first"), (2, "first")]
    )
    reopened_table.rewrite(reopened_table.read().withColumn("tier", lit("second")))
    reopened_table.finish_rewrites()
    assert_rows(
        reopened_table.read().select("fan_id", "tier"), [(1, "second"), (2, "second")]
    )


def test_csv_export_round_trips_and_overwrites_previous_export(
    spark, frame, snapshots, tmp_path
):
    texts = ["nan", " a ", 'say "hi", then', "back\\slash\\", "é😀"]
    texts += ["a\nb", "a\r\nb", "a\rb", '"', '""', "#", "null", "\t"]
    scores = [0.1 + 0.2, 1e-300, float("inf"), float("-inf"), None]
    rows = [
        (2**62 + n, 1 + n % 2, scores[n % 5], text, n % 2 == 0)
        for n, text in enumerate(texts)
    ]
    fans_df = frame(schemas.FANS, FAN_ROWS)
    (tmp_path / "notes.txt").write_text("not part of the export")

    export_season(fans_df, snapshots([(1, 30, 1.0, "stale", False)]), str(tmp_path))
    exported_df = export_season(
        fans_df, snapshots([*rows, (5, 1, float("nan"), "", None)]), str(tmp_path)
    )

    assert set(exported_df.collect()) == {
        (*row, f"week_0{row[1]}") for row in [*rows, (5, 1, None, None, False)]
    }
    assert_rows(read_csv(spark, str(tmp_path), "fans", schemas.FANS), FAN_ROWS)
    assert all(file.read_text().startswith("fan_id,") for file in data_files(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_large_weekly_export_is_read_by_multiple_tasks(spark, tmp_path, work_of):
    column_exprs = (
        "id AS fan_id",
        "1 AS week",
        "id / 8 AS engagement_score",
        "'two\nlines' AS tier",
        "true AS at_risk",
    )
    week_df = spark.range(2 * FILE_ROWS + 1, numPartitions=1).selectExpr(*column_exprs)
    write_weekly_csv(week_df, str(tmp_path))
    agg_exprs = count("*"), bit_xor(xxhash64(*week_df.columns))
    expected = week_df.agg(*agg_exprs).collect()
    metrics = work_of(
        lambda: assert_rows(
            read_weekly_csv(spark, str(tmp_path)).agg(*agg_exprs), expected
        )
    )
    assert metrics.most_read_by_a_task <= FILE_ROWS + 1


def test_scratch_scope_uses_shared_dir_and_removes_only_its_own_tables(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = workspace.materialize(spark.range(2))
    with workspace.scratch_scope(spark):
        staged_files = [
            Path(uri.removeprefix("file:"))
            for uri in workspace.materialize(spark.range(3)).inputFiles()
        ]
        assert staged_files and all(
            shared_dir in file.parents and file.exists() for file in staged_files
        )
    assert not any(file.exists() for file in staged_files)
    assert outer_df.count() == 2


@pytest.mark.parametrize("folder", [None, "/var/scratch", "file:///var/scratch"])
def test_cluster_requires_shared_dir(spark, folder):
    mock_context = SimpleNamespace(
        applicationId="on-a-cluster", master="yarn", getCheckpointDir=lambda: None
    )
    conf = {"spark.checkpoint.dir": folder}
    mock_session = SimpleNamespace(
        sparkContext=mock_context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    if folder is None:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.scratch_folder(mock_session, "stage")
    else:
        assert workspace._get_shared_folder(mock_session) == folder


def test_cluster_writes_scratch_tables_to_shared_mount(spark, cluster_mount):
    materialized_df = workspace.materialize(spark.range(3))
    assert_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        cluster_mount in Path(uri.removeprefix("file:")).parents
        for uri in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("arriving", ["false", "id > 0"])
def test_always_rejects_dir_not_mounted_on_all_executors(
    spark, cluster_mount, monkeypatch, arriving
):
    # Simulate executors writing to local disk: their rows never reach the shared directory.
    original_store = workspace._store
    monkeypatch.setattr(
        workspace, "_store", lambda df, path: original_store(df.filter(arriving), path)
    )
    for _ in range(2):
        with pytest.raises(RuntimeError, match="rows written .* spark.checkpoint.dir"):
            workspace.scratch_folder(spark, "stage")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_falls_back_to_warehouse(
    spark, cluster_warehouse, monkeypatch, master
):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    materialized_df = workspace.materialize(spark.range(3))
    assert_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        cluster_warehouse in Path(uri.removeprefix("file:")).parents
        for uri in materialized_df.inputFiles()
    )


def test_rejects_warehouse_not_mounted_on_all_executors(
    spark, cluster_warehouse, monkeypatch
):
    original_store = workspace._store
    monkeypatch.setattr(
        workspace, "_store", lambda df, path: original_store(df.filter("id > 0"), path)
    )
    with pytest.raises(RuntimeError, match="rows written .* spark.checkpoint.dir"):
        workspace.scratch_folder(spark, "stage")


def test_scratch_cleanup_preserves_warehouse_tables(spark, cluster_warehouse):
    spark.range(3).write.parquet(f"{cluster_warehouse}/kept")
    with workspace.scratch_scope(spark):
        files_before = data_files(cluster_warehouse)
        workspace.materialize(spark.range(3))
        assert data_files(cluster_warehouse) > files_before
    assert data_files(cluster_warehouse) == files_before


def test_materialized_result_is_readable_after_scratch_cleanup(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(workspace.materialize(spark.range(3)))
        return intermediate_dfs[0]

    assert workspace.materialize_result(spark, build_result).count() == 3
    assert not any(
        Path(uri.removeprefix("file:")).exists()
        for uri in intermediate_dfs[0].inputFiles()
    )
