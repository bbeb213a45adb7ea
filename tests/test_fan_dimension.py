from datetime import datetime

import pytest

from fanpulse import schemas
from fanpulse.plans import fan_dimension
from fanpulse.sources.tables import Table
from tests.support import assert_rows


@pytest.fixture
def fans(frame):
    return frame(
        schemas.INPUTS["fans"],
        [(1, 5, "club", 0.5, 1, 6.0), (2, 5, "club", 0.5, None, float("nan"))],
    )


@pytest.fixture
def batches(frame):
    """Return a factory that builds batches from (batch, fan, plan, day sent) tuples with sequential row IDs."""

    def build(rows):
        batch_rows = [
            (fan, 1, plan, 0.1, 0, None, row_id, batch, datetime(2025, 9, day))
            for row_id, (batch, fan, plan, day) in enumerate(rows)
        ]
        return frame(schemas.INPUTS["fan_batches"], batch_rows)

    return build


def deliveries(fans_by_batch):
    return [
        (batch, fan, "standard", 1)
        for batch, fans in fans_by_batch.items()
        for fan in fans
    ]


def test_append_batches_is_all_or_nothing_and_idempotent(
    spark, fans, batches, tmp_path
):
    incoming = batches(
        deliveries(
            {
                1: [10, 11],
                2: [12, None],
                3: [13, 13],
                4: [14, 1],
                5: [15, 12],
                6: [16, 10],
            }
        )
    )
    table = Table(spark, str(tmp_path), fan_dimension.APPENDED_FANS)
    # Simulate an earlier run that was interrupted after writing half of batch 1.
    table.replace(incoming.filter("batch_id = 1 AND fan_id = 10"))

    for _ in range(2):
        assert_rows(
            fan_dimension.append_batches(fans, incoming, str(tmp_path)),
            [
                (1, "appended", 2, 2),
                (2, "null_id", 2, 0),
                (3, "repeated_in_batch", 2, 0),
                (4, "already_stored", 2, 0),
                (5, "sent_before", 2, 0),
                (6, "sent_before", 2, 0),
            ],
        )
    report = fan_dimension.append_batches(
        fans, batches(deliveries({0: [11, 20], 7: [21]})), str(tmp_path)
    )
    assert_rows(report, [(0, "already_stored", 2, 0), (7, "appended", 1, 1)])
    assert sorted(row.fan_id for row in table.read().collect()) == [1, 2, 10, 11, 21]


def test_upsert_keeps_latest_record_across_runs(fans, batches, tmp_path):
    incoming = batches(
        [
            (1, 1, "first", 9),
            (2, 1, None, 9),
            (3, 1, "older", 8),
            (3, 7, "new", 8),
            (3, None, "x", 8),
        ]
    )
    attributes = [
        (1, 1, None, 0.1, False, None),
        (2, 5, "club", 0.5, False, None),
        (7, 1, "new", 0.1, False, None),
    ]
    expected = [
        (*row, action)
        for row, action in zip(attributes, ("replaced", "kept", "inserted"))
    ]
    for updates in (
        incoming,
        incoming,
        batches([]),
        batches([(4, 1, "stale", 2), (4, 7, "stale", 2)]),
    ):
        assert_rows(fan_dimension.upsert_fans(fans, updates, str(tmp_path)), expected)
    updated = fan_dimension.upsert_fans(
        fans, batches([(5, 7, "newer", 20)]), str(tmp_path)
    )
    assert_rows(updated, [*expected[:2], (7, 1, "newer", 0.1, False, None, "inserted")])
