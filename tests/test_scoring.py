import random

import pytest

from fanpulse import schemas
from fanpulse.config import ScoringModel
from fanpulse.operators import scoring
from tests.support import assert_rows


def level(fan_id, week, value):
    return fan_id, week, value, value, value


@pytest.fixture
def attendance_means(frame):
    def compute_means(rows, **model_params):
        means = scoring.compute_trailing_means(
            scoring.aggregate_weekly_totals(frame(schemas.SIGNALS, rows)),
            ScoringModel(**model_params),
        )
        return {(row.fan_id, row.week): row.attendance_avg for row in means.collect()}

    return compute_means


def test_trailing_means_handle_partial_windows_missing_weeks_and_inactivity(
    attendance_means,
):
    rising = [level(1, 1, 0.0), level(1, 2, 0.0), level(1, 3, 1.0)]
    means = attendance_means(
        [*rising, level(2, 5, 1.0), level(2, 10, 0.0), level(3, 5, 0.4)],
        season_weeks=12,
    )
    assert means[1, 3] == 0.5, "early weeks weigh 1, 2, 3 rather than 4, 5, 6"
    assert means[2, 10] == 1 / 7, "a missing week is not a zero"
    assert sorted(week for fan_id, week in means if fan_id == 3) == [5, 6, 7, 8, 9, 10]


def test_rows_before_window_have_no_effect(attendance_means):
    rows = (
        [level(1, week, 1.0) for week in (1, 2, 3)]
        + [level(1, 7, None)]
        + [level(1, w, 0.0) for w in (8, 9, 10)]
    )
    means = attendance_means(rows, season_weeks=10, window=3)
    assert means[1, 9] is None
    assert means[1, 10] == 0


def test_equal_means_tie_despite_floating_point_error(frame):
    # In double precision, 0.1 + 0.2 != 2 * 0.15.
    rows = [
        level(1, 1, 0.1),
        level(2, 1, 0.1),
        level(2, 1, 0.2),
        level(3, 1, 0.15),
        level(4, 1, 0.3),
    ]
    means = scoring.compute_trailing_means(
        scoring.aggregate_weekly_totals(frame(schemas.SIGNALS, rows)), weeks=[1]
    )
    percentiles = scoring.compute_signal_percentiles(means).select(
        "fan_id", "digital_pct"
    )
    assert_rows(percentiles, [(1, 25.0), (2, 62.5), (3, 62.5), (4, 100.0)])


def test_attendance_has_highest_weight(frame):
    signals = frame(schemas.SIGNALS, [(1, 1, 0.9, 0.1, 0.1), (2, 1, 0.1, 0.9, 0.9)])
    assert_rows(
        scoring.score_signals(signals, weeks=[1]),
        [(1, 1, 70.0, "Engaged"), (2, 1, 80.0, "Super Fan")],
    )
