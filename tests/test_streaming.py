"""Tests that each stream matches its reference SQL after incremental input and a mid-batch failure."""

import os
import random
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fanpulse import schemas
from fanpulse.config import ChurnRule, ScoringModel
from fanpulse.queries import streams_sql
from fanpulse.sources.files import generate_unique_name
from fanpulse.sources.inputs import read_input, stream_input
from fanpulse.sources.metric_log import MetricLog, read_base_log
from fanpulse.streaming.feeds import (
    FeedIngestStream,
    SettledMetricStream,
    WeeklyMetricStream,
)
from fanpulse.streaming.ledger import COMPACTION_SETTING, Ledger
from fanpulse.streaming.signals import (
    CompletenessStream,
    SignalAverageStream,
    SnapshotStream,
)
from fanpulse.streaming.snapshots import DashboardStream, DeclineAlertStream
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows, data_files

# Stream name -> (input table, column that approximates arrival order, job factory).
JOBS = {
    "signal_averages": (
        "fan_signals",
        "week",
        lambda spark, output_dir, _: SignalAverageStream(spark, output_dir),
    ),
    "week_completeness": (
        "fan_signals",
        "week",
        lambda spark, output_dir, data_dir: CompletenessStream(
            spark, output_dir, read_input(spark, data_dir, "season_weeks")
        ),
    ),
    "decline_alerts": (
        "stored_snapshots",
        "week",
        lambda spark, output_dir, _: DeclineAlertStream(spark, output_dir),
    ),
    "dashboard": (
        "stored_snapshots",
        "week",
        lambda spark, output_dir, data_dir: DashboardStream(
            spark, output_dir, read_input(spark, data_dir, "fans")
        ),
    ),
    "weekly_metrics": (
        "feed_readings",
        "observed_at",
        lambda spark, output_dir, _: WeeklyMetricStream(spark, output_dir),
    ),
    "settled_metrics": (
        "feed_readings",
        "observed_at",
        lambda spark, output_dir, _: SettledMetricStream(spark, output_dir),
    ),
    "feed_ingest": (
        "feed_payloads",
        "payload_id",
        lambda spark, output_dir, data_dir: FeedIngestStream(
            MetricLog.continuing(read_base_log(spark, data_dir), output_dir)
        ),
    ),
}


def land(input_dir: Path, table: str, rows: pa.Table) -> None:
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    existing_mtimes = [file.stat().st_mtime for file in table_dir.iterdir()]
    file = table_dir / f"{len(existing_mtimes)}.parquet"
    pq.write_table(rows, file)
    # The file source orders files by modification time, which can tie when they are written in quick succession.
    mtime = max(file.stat().st_mtime, max(existing_mtimes, default=0) + 0.01)
    os.utime(file, (mtime, mtime))


def fail_before_commit(job, stream_df) -> None:
    """Fail the job after it writes a batch but before it commits, so the batch is replayed on restart."""
    original_write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        raise ConnectionError("stopped by the test")

    job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up(stream_df)


@pytest.mark.parametrize("name", JOBS)
def test_stream_output_is_exactly_once_across_restart(
    spark, awkward_dir, tmp_path, name
):
    table, order_col, create_job = JOBS[name]
    rows = pq.read_table(Path(awkward_dir, f"{table}.parquet")).sort_by(order_col)
    # Every fifth row in the first half arrives late, except for the two streams whose results depend on arrival order.
    in_order = name in ("feed_ingest", "settled_metrics")
    in_first_batch = pa.array(
        [n < len(rows) // 2 and (n % 5 > 0 or in_order) for n in range(len(rows))]
    )
    job_args = spark, str(tmp_path / "output"), awkward_dir

    land(tmp_path, table, rows.filter(in_first_batch))
    fail_before_commit(create_job(*job_args), stream_input(spark, str(tmp_path), table))
    land(tmp_path, table, rows.filter(pc.invert(in_first_batch)))
    result = create_job(*job_args).catch_up(stream_input(spark, str(tmp_path), table))

    assert_matches_sql(
        result, getattr(streams_sql, f"STREAM_{name.upper()}"), awkward_dir
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name != "dashboard"])
def test_small_batch_does_not_shuffle_or_rewrite_unaffected_keys(
    spark, medium_dir, tmp_path, work_of, name
):
    table, order_col, create_job = JOBS[name]
    rows = pq.read_table(Path(medium_dir, f"{table}.parquet")).sort_by(order_col)

    def run_batch(batch_rows):
        land(tmp_path, table, batch_rows)
        job = create_job(spark, str(tmp_path / "output"), medium_dir)
        return work_of(
            lambda: job.start(
                stream_input(spark, str(tmp_path), table)
            ).awaitTermination()
        )

    full_load_metrics = run_batch(rows)
    late_batch_metrics = run_batch(rows.drop_null().slice(len(rows) // 3, 2))
    # A subject has up to 168 readings per week, and each is shuffled for deduplication.
    max_shuffled_rows = 800 if name == "weekly_metrics" else 60
    assert (
        late_batch_metrics.n_shuffled
        <= max_shuffled_rows
        < full_load_metrics.n_shuffled / 10
    )
    assert late_batch_metrics.n_written <= 10


@pytest.mark.parametrize(
    "name", ["signal_averages", "week_completeness", "weekly_metrics"]
)
def test_compaction_bounds_directory_count_and_recovers_from_failure(
    spark, awkward_dir, tmp_path, setting, monkeypatch, name
):
    table, _, create_job = JOBS[name]
    rows = pq.read_table(Path(awkward_dir, f"{table}.parquet"))
    output_dir = tmp_path / "output"
    # Two weeks are enough, and every file contains rows from both.
    week = (
        pc.field("week")
        if table == "fan_signals"
        else pc.iso_week(pc.field("observed_at")) - 42
    )
    rows = rows.filter(week.isin([2, 3]))
    for start in range(4):
        land(tmp_path, table, rows.take(list(range(start, len(rows), 4))))
    for other_table in schemas.INPUTS.keys() - {table}:
        (tmp_path / f"{other_table}.parquet").symlink_to(
            Path(awkward_dir, f"{other_table}.parquet")
        )
    setting(COMPACTION_SETTING, "1")

    def catch_up():
        stream_df = stream_input(spark, str(tmp_path), table, files_per_batch=1)
        return create_job(spark, str(output_dir), awkward_dir).catch_up(stream_df)

    def fail_after_partial_rewrite(
        ledger, merged_df, original_apply=Ledger._apply_rewrite
    ):
        original_apply(ledger, merged_df.limit(1))
        raise ConnectionError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Ledger, "_apply_rewrite", fail_after_partial_rewrite)
        catch_up()
    result = catch_up()
    assert_matches_sql(
        result, getattr(streams_sql, f"STREAM_{name.upper()}"), str(tmp_path)
    )
    # A published table also retains the `side` partition that was active before its last compaction.
    inactive_dirs = set(output_dir.rglob("side=*/batch_id=*")) - {
        Path(urlparse(uri).path).parent for uri in result.inputFiles()
    }
    assert {
        path.name for path in set(output_dir.rglob("batch_id=*")) - inactive_dirs
    } == {"batch_id=2", "batch_id=3"}
    assert {path.name for path in inactive_dirs} == (
        {"batch_id=1", "batch_id=2"} if name in PUBLISHED_JOBS else set()
    )


def test_snapshots_are_written_incrementally_and_recomputed_for_late_signals(
    spark, frame, tmp_path
):
    model = ScoringModel(season_weeks=8, window=2)
    rule = ChurnRule(decline_weeks=1, risk_percentile=50)
    rng = random.Random(2)
    first_batch = brute_force.generate_signals_with_ties(
        rng, fans=20, weeks=range(1, 6)
    )
    # Weeks 6 and 8 never receive data, and week 1 receives late rows.
    second_batch = brute_force.generate_signals_with_ties(rng, fans=20, weeks=[1, 7])

    def create_job():
        return SnapshotStream(spark, str(tmp_path / "output"), model, rule)

    land(tmp_path, "fan_signals", frame(schemas.SIGNALS, first_batch).toArrow())
    fail_before_commit(create_job(), stream_input(spark, str(tmp_path), "fan_signals"))
    assert_rows(
        create_job().result(),
        [row for row in brute_force.season(first_batch, model, rule) if row[1] <= 5],
    )

    land(tmp_path, "fan_signals", frame(schemas.SIGNALS, second_batch).toArrow())
    full_season = brute_force.season(first_batch + second_batch, model, rule)
    result = create_job().catch_up(stream_input(spark, str(tmp_path), "fan_signals"))
    assert_rows(result, [row for row in full_season if row[1] <= 7])
    assert_rows(create_job().close_season(), full_season)


def test_alert_is_emitted_exactly_once_after_all_streak_weeks_arrive(
    spark, frame, tmp_path
):
    def run_batch(weeks):
        rows = [(1, week, 100.0 - 10 * week) for week in weeks]
        land(
            tmp_path,
            "stored_snapshots",
            frame(schemas.INPUTS["stored_snapshots"], rows).toArrow(),
        )
        job = DeclineAlertStream(spark, str(tmp_path / "output"))
        return job.catch_up(stream_input(spark, str(tmp_path), "stored_snapshots"))

    assert_rows(run_batch([5, 4, 3, 2]), [(1, 5, 50.0, 30.0)])
    assert_rows(run_batch([1, 3]), [(1, 5, 50.0, 30.0), (1, 4, 60.0, 30.0)])


def test_week_is_finalized_once_after_grace_period_and_never_updated(
    spark, frame, tmp_path
):
    job = SettledMetricStream(spark, str(tmp_path / "output"), grace_days=2)

    def run_batch(*readings):
        rows = [
            (1, "pageviews", observed_at, views, False, datetime(2025, 11, 6))
            for observed_at, views in readings
        ]
        land(
            tmp_path,
            "feed_readings",
            frame(schemas.INPUTS["feed_readings"], rows).toArrow(),
        )
        return job.catch_up(stream_input(spark, str(tmp_path), "feed_readings")).select(
            "week_start_date", "value"
        )

    sunday_night = (datetime(2025, 11, 2, 23), 10)
    monday = (datetime(2025, 11, 3), 200)
    assert_rows(run_batch(sunday_night, monday, (datetime(2035, 1, 1), 9)), [])
    finalized_rows = [(date(2025, 10, 27), 15.0)]
    assert_rows(
        run_batch(
            sunday_night, (datetime(2025, 10, 27), 5), (datetime(2025, 11, 5), 1)
        ),
        finalized_rows,
    )
    assert_rows(run_batch((datetime(2025, 10, 28), 7)), finalized_rows)
    assert_rows(
        job.set_aside().select("reading", "reason"),
        [(9, "dated after its arrival"), (7, "too late")],
    )


PUBLISHED_JOBS = {
    "signal_averages": (
        "fan_signals",
        lambda spark, *args: SignalAverageStream(spark, args[0], namespace=args[1]),
    ),
    "weekly_metrics": ("feed_readings", WeeklyMetricStream),
}


def make_signal_row(fan_id, value):
    return fan_id, 1, value, value, value


def views(subject_id, day, value):
    return (
        subject_id,
        "pageviews",
        datetime(2025, 11, day),
        value,
        False,
        datetime(2025, 12, 1),
    )


@pytest.mark.parametrize(
    ("name", "columns", "deliveries", "after_two", "after_three"),
    [
        (
            "signal_averages",
            "fan_id, attendance_avg",
            [
                [
                    make_signal_row(1, 0.2),
                    make_signal_row(2, 0.5),
                    make_signal_row(10**12, 1.0),
                ],
                [make_signal_row(1, 0.4)],
                [make_signal_row(1, 0.9)],
            ],
            [(1, 0.3), (2, 0.5), (10**12, 1.0)],
            [(1, 0.5), (2, 0.5), (10**12, 1.0)],
        ),
        (
            "weekly_metrics",
            "subject_id, value",
            [
                [views(1, 3, 10), views(2, 3, 7), views(3, 10, 1), views(4, 17, 1)],
                [views(1, 4, 5)],
                [views(1, 5, 1)],
            ],
            [(1, 15.0), (2, 7.0), (3, 1.0)],
            [(1, 16.0), (2, 7.0), (3, 1.0)],
        ),
    ],
)
def test_published_view_has_one_row_per_key_after_late_batch_failure_and_compaction(
    spark,
    frame,
    tmp_path,
    setting,
    monkeypatch,
    name,
    columns,
    deliveries,
    after_two,
    after_three,
):
    (table, create_job), namespace, reader_session = (
        PUBLISHED_JOBS[name],
        generate_unique_name("test"),
        spark.newSession(),
    )
    setting(COMPACTION_SETTING, "1")

    def run_batch(rows=None):
        if rows is not None:
            land(tmp_path, table, frame(schemas.INPUTS[table], rows).toArrow())
        create_job(spark, str(tmp_path / "the club's"), namespace).catch_up(
            stream_input(spark, str(tmp_path), table)
        )

    def read_published_view():
        return reader_session.sql(f"SELECT {columns} FROM {namespace}.{name}")

    def fail_after_partial_rewrite(
        ledger, merged_df, original_apply=Ledger._apply_rewrite
    ):
        original_apply(ledger, merged_df.limit(1))
        raise ConnectionError("stopped by the test")

    run_batch([])
    assert_rows(read_published_view(), [])
    run_batch(deliveries[0])
    run_batch(deliveries[1])
    assert_rows(read_published_view(), after_two)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Ledger, "_apply_rewrite", fail_after_partial_rewrite)
        run_batch(deliveries[2])
    assert_rows(read_published_view(), after_two)
    run_batch()
    assert_rows(read_published_view(), after_three)

    # Drop the view to simulate an in-memory catalog, which is empty after a restart.
    spark.sql(f"DROP VIEW {namespace}.{name}")
    run_batch()
    assert_rows(read_published_view(), after_three)


def test_batch_of_contiguous_fan_ids_reads_and_compacts_only_its_range_partition(
    spark, frame, tmp_path, setting, work_of
):
    output_dir = tmp_path / "output"
    setting(COMPACTION_SETTING, "1")

    def run_batch(fan_ids):
        land(
            tmp_path,
            "fan_signals",
            frame(
                schemas.SIGNALS, [make_signal_row(fan_id, 0.5) for fan_id in fan_ids]
            ).toArrow(),
        )
        SignalAverageStream(spark, str(output_dir)).catch_up(
            stream_input(spark, str(tmp_path), "fan_signals")
        )

    run_batch(range(60_000))
    files_before = data_files(output_dir)
    assert work_of(lambda: run_batch(range(9000, 10_000))).n_read < 12_000
    run_batch(range(9000, 10_000))
    assert {file.parents[2].name for file in data_files(output_dir) ^ files_before} == {
        "fan_range=2"
    }
