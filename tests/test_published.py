"""Tests that a stream's published view stays readable throughout compaction."""

from datetime import date

import pytest

from fanpulse.schemas import DATE, LONG, schema_of
from fanpulse.sources import files
from fanpulse.sources.folders import TableSpec
from fanpulse.streaming.ledger import COMPACTION_SETTING
from fanpulse.streaming.published import PublishedTable
from tests.support import assert_rows, data_files

VIEWS = TableSpec(
    "views",
    schema_of(subject_id=LONG, monday=DATE, n_views=LONG),
    ("subject_id", "monday"),
    ("monday",),
)
FIRST = date(2025, 11, 3)
SECOND = date(2025, 11, 10)
THIRD = date(2025, 11, 17)
AFTER_TWO_BATCHES = [(1, FIRST, 11), (2, FIRST, 20), (1, SECOND, 30)]


@pytest.fixture
def reopen(spark, tmp_path):
    namespace = files.generate_unique_name("test")

    def open_published_table():
        table = PublishedTable(
            spark, str(tmp_path), VIEWS, namespace, VIEWS.schema.names
        )
        table.publish()
        return table

    return open_published_table


@pytest.fixture
def table(reopen, frame, setting):
    """Return a table with two batches written, leaving the first week due for compaction."""
    setting(COMPACTION_SETTING, "1")
    table = reopen()
    table.update(frame(VIEWS.schema, [(1, FIRST, 10), *AFTER_TWO_BATCHES[1:]]), 0)
    table.update(frame(VIEWS.schema, AFTER_TWO_BATCHES[:1]), 1)
    return table


def test_compaction_preserves_in_flight_queries_and_bounds_directory_count(
    spark, frame, table, tmp_path
):
    reader_session = spark.newSession()
    expected = AFTER_TWO_BATCHES
    for batch_id in range(2, 5):
        in_flight_df = reader_session.table(table.name)
        assert in_flight_df.inputFiles()
        table.compact(batch_id)
        table.update(frame(VIEWS.schema, [(1, FIRST, batch_id)]), batch_id)
        assert_rows(in_flight_df, expected)
        expected = [(1, FIRST, batch_id), *expected[1:]]
        assert_rows(reader_session.table(table.name), expected)
    assert len({file.parent for file in data_files(tmp_path)}) == 5


@pytest.mark.parametrize(
    ("owner", "step"), [(files, "create_text"), (PublishedTable, "_show")]
)
def test_failure_before_or_after_compaction_cutover_preserves_rows(
    frame, table, reopen, monkeypatch, owner, step
):
    def fail(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, step, fail)
        table.compact(2)
    assert_rows(table.rows(), AFTER_TWO_BATCHES)

    restarted = reopen()
    new_rows = [(3, FIRST, 1), (3, THIRD, 2)]
    restarted.compact(2)
    restarted.update(frame(VIEWS.schema, new_rows), 2)
    assert_rows(restarted.rows(), AFTER_TWO_BATCHES + new_rows)


def test_batch_replay_preserves_published_rows(table, reopen):
    reopen().compact(1)
    assert_rows(table.rows(), AFTER_TWO_BATCHES)


def test_view_prunes_inactive_side_and_unselected_week_partitions(table, work_of):
    table.compact(2)
    assert work_of(table.rows().collect).n_read == 3
    assert work_of(table.rows().filter(f"monday = DATE '{SECOND}'").collect).n_read == 1
