import pytest

from fanpulse.config import ChurnRule
from fanpulse.operators import churn
from tests.support import assert_rows

SCORES_SCHEMA = "fan_id long, week int, engagement_score double"


def path(fan_id, scores, weeks=None):
    return [
        (fan_id, week, score)
        for week, score in zip(weeks or range(1, len(scores) + 1), scores)
    ]


@pytest.fixture
def flagged(frame):
    def get_flagged_keys(rows, rule):
        flags = churn.flag_history(frame(SCORES_SCHEMA, rows), rule)
        return {(row.fan_id, row.week) for row in flags.collect() if row.at_risk}

    return get_flagged_keys


def test_flags_only_strict_declines_over_consecutive_weeks(flagged):
    rows = [
        *path(1, [80.0, 60.0, 40.0, 20.0]),
        *path(2, [50.0, 45.0], weeks=[3, 4]),
        *path(3, [80.0, 60.0, 60.0, 20.0]),
        *path(4, [80.0, 60.0, 40.0, 20.0], weeks=[1, 2, 4, 5]),
        *path(5, [float("nan"), 60.0, 40.0, 20.0]),
    ]
    assert flagged(rows, ChurnRule(risk_percentile=100)) == {(1, 4)}


def test_decline_must_end_within_risk_percentile(flagged):
    rows = [
        row
        for end in (10, 30, 70, 90)
        for row in path(end, [end + 30.0, end + 20.0, end + 10.0, end + 0.0])
    ]
    assert flagged(rows, ChurnRule(risk_percentile=50)) == {(10, 4), (30, 4)}


def test_zero_decline_weeks_flags_by_percentile_only_including_ties(flagged):
    rows = [
        (fan_id, 1, score)
        for fan_id, score in enumerate([5.0, 9.0, 9.0, 9.0, 70.0, None])
    ]
    assert flagged(rows, ChurnRule(decline_weeks=0)) == {(0, 1), (1, 1), (2, 1), (3, 1)}


def test_thresholds_are_interpolated_and_null_for_weeks_without_scores(frame):
    rows = [(fan_id, 1, float(fan_id)) for fan_id in (10, 30, 70, 90)] + [(1, 2, None)]
    assert_rows(
        churn.risk_thresholds(frame(SCORES_SCHEMA, rows)),
        [(1, 4, 25.0, 1), (2, 0, None, 0)],
    )


def test_unchanged_score_resets_streak(frame):
    streaks = churn.with_streaks(
        frame(SCORES_SCHEMA, path(1, [80.0, 60.0, 60.0, 20.0]))
    )
    expected = [(1, 0, 0.0), (2, 1, 20.0), (3, 0, 0.0), (4, 1, 40.0)]
    assert_rows(streaks.select("week", "streak_weeks", "points_lost"), expected)


def test_sustained_flag_persists_after_decline_and_resets_after_missing_week(frame):
    scores = frame(
        SCORES_SCHEMA, path(1, [9.0, 8.0, 8.0, 8.5, 8.5], weeks=[1, 2, 3, 4, 6])
    )
    flags = churn.sustained_flags(scores, ChurnRule(decline_weeks=1)).select(
        "week", "rule_fired", "flagged_since"
    )
    assert_rows(
        flags,
        [
            (1, False, None),
            (2, True, 2),
            (3, False, 2),
            (4, False, 2),
            (6, False, None),
        ],
    )
