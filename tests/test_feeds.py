"""Tests for feed ingestion. All responses are synthetic, and some are deliberately malformed."""

import json
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from fanpulse import schemas
from fanpulse.cli import QUERIES
from fanpulse.operators import feeds
from fanpulse.plans import feed_loading
from fanpulse.sources import damage, files, unusual_json
from fanpulse.sources.metric_log import (
    CsvMetricLog,
    MetricLog,
    SalvagedLog,
    read_base_log,
    recover_base_log,
)
from tests.support import assert_rows, data_files

WEEK = date(2026, 8, 10)
DEMAND_PAYLOAD = json.dumps(
    {"events": [{"score": 0.6, "popularity": 0.8}, {"score": 0.8, "popularity": 0.9}]}
)
SEARCH_PAYLOAD = json.dumps(
    {
        "points": [
            {"interest": 42},
            {"interest": 43},
            {"interest": 43, "isPartial": True},
        ]
    }
)
PAGEVIEWS_PAYLOAD = json.dumps(
    {"items": [{"views": 1000}, {"views": 1200}, {"views": 900}]}
)


@pytest.fixture
def payloads(frame):
    """Return a factory that builds one week's payloads from (subject, source, text) tuples in fetch order."""

    def build(rows):
        payload_rows = [
            (i, subject, WEEK, source, datetime(2026, 8, 17, 9, i), 200, text)
            for i, (subject, source, text) in enumerate(rows)
        ]
        return frame(schemas.INPUTS["feed_payloads"], payload_rows)

    return build


def test_metrics_and_empty_payload_handling_are_source_specific(payloads):
    populated = [
        (1, "event_demand", DEMAND_PAYLOAD),
        (1, "search_interest", SEARCH_PAYLOAD),
        (1, "pageviews", PAGEVIEWS_PAYLOAD),
    ]
    summaries = feeds.summarize_payloads(
        payloads(populated + [(2, source, "{}") for _, source, _ in populated])
    )
    assert_rows(
        feeds.metric_rows(summaries).select("subject_id", "metric_name", "value"),
        [
            (1, "avg_event_score", 0.7),
            (1, "avg_event_popularity", 0.85),
            (1, "search_interest_score", 42.0),
            (1, "pageview_count", 3100.0),
            (2, "pageview_count", 0.0),
        ],
    )
    assert_rows(
        summaries.filter("NOT succeeded").select("subject_id", "source"),
        [(2, "search_interest")],
    )


def test_normalize_metrics_unpivots_to_doubles_in_name_order(frame):
    wide_df = frame("source string, price double, count int", [("s", 142.5, 87)])
    long_df = feeds.normalize_metrics(wide_df, ["price", "count"])
    assert [tuple(row) for row in long_df.collect()] == [
        ("s", "count", 87.0),
        ("s", "price", 142.5),
    ]


def test_ingest_week_isolates_source_failures_and_is_idempotent(
    spark, payloads, tmp_path
):
    payloads_df = payloads(
        [
            (1, "event_demand", DEMAND_PAYLOAD[:-5]),
            (1, "pageviews", "<html>"),
            (1, "pageviews", PAGEVIEWS_PAYLOAD),
            (1, "pageviews", "{}"),
            (2, "event_demand", "{}"),
        ]
    )
    log = MetricLog(spark, str(tmp_path))

    def run():
        report = feed_loading.ingest_week(log, payloads_df).collect()
        assert len(report) == 6 and {row.week_start_date for row in report} == {WEEK}
        attempted = [row for row in report if row.status != "skipped"]
        return {
            (row.subject_id, row.source, row.status, row.rows_appended)
            for row in attempted
        }

    pending = {(1, "event_demand", "failed", 0), (2, "event_demand", "pulled", 0)}
    assert run() == pending | {(1, "pageviews", "pulled", 1)}
    assert run() == pending
    assert_rows(log.read(), [(1, WEEK, "pageviews", "pageview_count", 3100.0, 2)])


def test_no_log_is_created_without_rows(spark, payloads, tmp_path):
    log = MetricLog.continuing(
        read_base_log(spark, str(tmp_path / "nowhere")), str(tmp_path)
    )
    report = feed_loading.ingest_week(
        log, payloads([(1, "pageviews", PAGEVIEWS_PAYLOAD)]), week=date(2026, 8, 3)
    )
    assert {row.status for row in report.collect()} == {"skipped"}
    assert not list(tmp_path.iterdir())


@pytest.fixture
def damaged_source(frame, payloads, tmp_path):
    """Write log files for subjects 1 and 2, truncate the second, and return (data dir, that file, its original bytes)."""
    source = tmp_path / "the source"
    payloads_df = payloads(
        [(subject, "pageviews", PAGEVIEWS_PAYLOAD) for subject in (1, 2)]
    )
    payloads_df.write.parquet(f"{source}/feed_payloads.parquet")
    (source / "metric_log.parquet").mkdir()
    for subject in (1, 2):
        file = source / f"metric_log.parquet/{subject}.parquet"
        pq.write_table(
            frame(
                schemas.METRICS, [(subject, WEEK, "pageviews", "pageview_count", 5.0)]
            ).toArrow(),
            file,
        )
    original_bytes = file.read_bytes()
    file.write_bytes(original_bytes[:-30])
    return str(source), file, original_bytes


@pytest.mark.parametrize(
    "name",
    [
        "weekly_metrics_wide",
        "metric_log_gaps",
        "normalize_metrics",
        "pending_sources",
        "backfill_metric_log",
    ],
)
def test_corrupt_log_file_raises(spark, damaged_source, name):
    with pytest.raises(Exception, match="2.parquet"):
        QUERIES[name](spark, damaged_source[0]).collect()


def test_zero_byte_log_file_raises(spark, damaged_source):
    source, file, _ = damaged_source
    file.write_bytes(b"")
    with pytest.raises(ValueError, match="2.parquet"):
        read_base_log(spark, source)


def test_run_week_skips_and_reports_corrupt_file_then_loads_it_after_repair(
    spark, damaged_source, tmp_path
):
    (source, file, original_bytes), output = damaged_source, tmp_path / "output"

    def run():
        report = (
            feed_loading.run_week(spark, source, str(output))
            .filter("status != 'skipped'")
            .collect()
        )
        parts = data_files(output / "damaged_log_files")
        corrupt_paths = [
            line for part in parts for line in part.read_text().splitlines()[1:]
        ]
        return [(row.subject_id, row.status) for row in report], [
            path.rpartition("/")[2] for path in corrupt_paths
        ]

    assert run() == ([(2, "pulled")], ["2.parquet"])
    assert_rows(QUERIES["loaded_sources"](spark, source), [(1, WEEK, "pageviews")])
    file.write_bytes(original_bytes)
    assert run() == ([], [])
    assert_rows(
        MetricLog(spark, str(output)).read().select("subject_id", "value"),
        [(1, 5.0), (2, 5.0), (2, 3100.0)],
    )

    (output / f"metric_log/monday={WEEK}/part-cut.parquet").write_bytes(
        b"PAR1 cut short"
    )
    assert run() == ([], ["part-cut.parquet"])


@pytest.mark.parametrize("small_file_bytes", [damage.SMALL_FILE_BYTES, 100])
def test_driver_opens_only_corrupt_files(
    spark, damaged_source, monkeypatch, small_file_bytes
):
    (source, file, original_bytes), resolved_names = damaged_source, []
    for i in range(60):
        file.with_name(f"sound {i}%.parquet").write_bytes(original_bytes)
    file.with_name("100% é+empty.parquet").write_bytes(b"")
    monkeypatch.setattr(damage, "SMALL_FILE_BYTES", small_file_bytes)

    def resolve_spy(spark, path, resolve=files._resolve):
        resolved_names.append(path.rpartition("/")[2])
        return resolve(spark, path)

    monkeypatch.setattr(files, "_resolve", resolve_spy)
    recovered, corrupt_paths = recover_base_log(spark, source)
    assert (
        corrupt_paths
        == [f"file:{file.with_name('100% é+empty.parquet')}", f"file:{file}"]
        and recovered.count() == 61
    )
    assert sorted(resolved_names) == [
        "100% é+empty.parquet",
        "2.parquet",
        "metric_log.parquet",
    ]


def test_fully_imported_base_log_is_not_reread(
    spark, damaged_source, tmp_path, work_of
):
    source, file, original_bytes = damaged_source
    file.write_bytes(original_bytes)
    assert SalvagedLog.after(spark, source, str(tmp_path)).read().count() == 2
    for log_class in (MetricLog, SalvagedLog):
        assert not work_of(partial(log_class.after, spark, source, str(tmp_path))).tasks


def test_weekly_run_treats_non_parquet_log_as_empty(spark, payloads, tmp_path):
    (tmp_path / "metric_log.parquet").write_bytes(b"\x00 not parquet")
    log = SalvagedLog.after(spark, str(tmp_path), str(tmp_path))
    feed_loading.ingest_week(log, payloads([(1, "pageviews", PAGEVIEWS_PAYLOAD)]))
    assert_rows(log.read(), [(1, WEEK, "pageviews", "pageview_count", 3100.0, 0)])


def test_transient_read_error_fails_run_without_appending_duplicates(
    spark, payloads, tmp_path
):
    log = SalvagedLog(spark, str(tmp_path))
    payloads_df = payloads([(1, "pageviews", PAGEVIEWS_PAYLOAD)])
    feed_loading.ingest_week(log, payloads_df)
    (file,) = data_files(tmp_path)
    original_bytes = file.read_bytes()
    # Simulate a transient error: the file keeps its Parquet trailer but is unreadable.
    file.write_bytes(bytes(len(original_bytes) - 8) + original_bytes[-8:])
    with pytest.raises(Exception, match=file.name):
        feed_loading.ingest_week(log, payloads_df)
    file.write_bytes(original_bytes)
    feed_loading.ingest_week(log, payloads_df)
    assert log.read().count() == 1


@pytest.mark.parametrize(
    ("source", "array", "fields", "figures"),
    [
        ("pageviews", "items", '"views":{0}', [7.0]),
        ("search_interest", "points", '"interest":{0}', [3.0]),
        ("event_demand", "events", '"score":{0},"popularity":1', [1.0, 3.5]),
    ],
)
def test_only_invalid_json_is_rejected_regardless_of_unused_fields(
    payloads, source, array, fields, figures
):
    def build_response(unused_fields):
        return f'{{"{array}":[{{{unused_fields},{fields.format(3)}}},{{{fields.format(4)}}}]}}'

    def build_nested_field(depth, content=""):
        return f'"a":{"[" * depth}{content}{"]" * depth}'

    valid = [
        '"a":"a","a":"b"',
        f'"a":"{"x" * 21_000_000}"',
        build_nested_field(1100),
        build_nested_field(50_000),
        f'"a":{"9" * 1200}',
    ]
    baseline = build_response('"a":1')
    invalid = [
        f'{baseline}],"x":[',
        f'{baseline}],"x":[{{}}',
        f"{baseline},{{}}",
        f"{baseline}]}}",
        build_response('"a":NaN'),
    ]
    invalid += [
        build_response(build_nested_field(1100, "oops")),
        build_response(build_nested_field(1100, "[")),
    ]
    summaries = feeds.summarize_payloads(
        payloads(
            [(1, source, text) for text in [*map(build_response, valid), *invalid]]
        )
    )
    expected = [
        (i, figures if i < len(valid) else None) for i in range(len(valid + invalid))
    ]
    assert_rows(summaries.select("payload_id", "metrics.value"), expected)


def test_typical_payloads_skip_python_fallback(payloads, monkeypatch):
    monkeypatch.setattr(unusual_json, "_response", divmod)
    payloads_df = payloads(
        [
            (1, "pageviews", text)
            for text in (
                PAGEVIEWS_PAYLOAD,
                "<html>",
                PAGEVIEWS_PAYLOAD[:20],
                '{"a":1,"a":2}',
                None,
            )
        ]
    )
    assert_rows(
        feeds.metric_rows(feeds.summarize_payloads(payloads_df)).select("value"),
        [(3100.0,), (0.0,)],
    )


def test_continue_csv_log_is_append_only_and_idempotent(
    spark, frame, payloads, tmp_path
):
    base_rows = [(1, WEEK, "pageviews", 'a "b",\nc', 0.1 + 0.2)] * 2 + [
        (None, None, "nan", "", float("nan"))
    ]
    imported_rows = [*base_rows[:2], (None,) * 5]
    payload_rows = [
        (1, "pageviews", PAGEVIEWS_PAYLOAD),
        (2, "pageviews", "{"),
        (2, "pageviews", PAGEVIEWS_PAYLOAD),
        (2, "search_interest", SEARCH_PAYLOAD),
    ]
    appended_rows = [(2, WEEK, "pageviews", "pageview_count", 3100.0)]
    appended_rows.append((2, WEEK, "search_interest", "search_interest_score", 42.0))

    def run(n_payloads):
        return feed_loading.continue_csv_log(
            frame(schemas.METRICS, base_rows),
            payloads(payload_rows[:n_payloads]),
            str(tmp_path),
        )

    # Simulate an earlier run that was interrupted after copying one row.
    CsvMetricLog(spark, str(tmp_path)).append(frame(schemas.METRICS, base_rows[:1]))
    assert_rows(run(3), imported_rows + appended_rows[:1])
    files_before = data_files(tmp_path)
    assert_rows(run(4), imported_rows + appended_rows)
    assert_rows(run(4), imported_rows + appended_rows)
    assert files_before < data_files(tmp_path)
    assert all(
        file.read_text().count("subject_id,") == 1 for file in data_files(tmp_path)
    )


def test_backfill_does_not_rewrite_log(frame, payloads, tmp_path):
    base_rows = [(1, WEEK, "pageviews", None, None)] * 2
    payloads_df = payloads(
        [(1, "pageviews", PAGEVIEWS_PAYLOAD), (1, "search_interest", SEARCH_PAYLOAD)]
    )
    feed_loading.backfill(
        MetricLog.continuing(frame(schemas.METRICS, base_rows), str(tmp_path)),
        payloads_df,
    )
    files_before = data_files(tmp_path)
    log = feed_loading.backfill(
        MetricLog.continuing(frame(schemas.METRICS, base_rows), str(tmp_path)),
        payloads_df,
    )
    assert data_files(tmp_path) == files_before
    appended_row = (1, WEEK, "search_interest", "search_interest_score", 42.0, True)
    assert_rows(log, [*[(*row, False) for row in base_rows], appended_row])


def test_malformed_payloads_are_quarantined_with_raw_text(spark, payloads, tmp_path):
    payloads_df = payloads(
        [
            (1, "pageviews", '{"items":[{"views":"many"},{"views":4}]}'),
            (1, "pageviews", PAGEVIEWS_PAYLOAD[:20]),
        ]
    )
    records = feed_loading.extract_records(payloads_df, str(tmp_path))
    assert_rows(
        records,
        [(0, 1, "pageviews", None, None, None), (0, 2, "pageviews", None, None, 4)],
    )
    rejected = spark.read.parquet(str(tmp_path / "payload_records/status=rejected"))
    assert_rows(
        rejected.select("payload_id", "raw_text"), [(1, PAGEVIEWS_PAYLOAD[:20])]
    )
