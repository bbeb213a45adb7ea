import math
import random

import pytest

from fanpulse import schemas
from fanpulse.config import TIERS, ScoringModel
from fanpulse.operators import sketches
from fanpulse.queries import estimates, scoring_sql
from fanpulse.queries.common_sql import STORED_SNAPSHOTS
from tests import brute_force
from tests.support import fetch


def is_near_quantile(estimate, sorted_values, quantile, rank_error):
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_scores_within_half_a_point(approx_df, exact_rows):
    exact_scores = {(fan_id, week): score for fan_id, week, score, *_ in exact_rows}
    rows = approx_df.collect()
    assert len(rows) == len(exact_scores)
    for fan_id, week, score, tier in rows:
        if exact_scores[fan_id, week] is None:
            assert score is None and tier is None
        else:
            assert abs(score - exact_scores[fan_id, week]) <= 0.5 and 0 <= score <= 100
            assert tier == TIERS[(score > 25) + (score > 50) + (score > 75)]


def test_approx_scores_are_within_error_bound(spark, medium_dir):
    exact_rows = fetch(scoring_sql.ENGAGEMENT_SCORES, medium_dir)
    assert_scores_within_half_a_point(
        estimates.approx_engagement_scores(spark, medium_dir), exact_rows
    )


def test_error_bound_holds_for_small_groups_and_many_ties(frame):
    rng = random.Random(4)
    model = ScoringModel(season_weeks=6, window=1)
    week_sizes = enumerate((1, 2, 3, 7, 130, 400), start=1)
    rows = [
        row
        for week, n_fans in week_sizes
        for row in brute_force.generate_signals_with_ties(rng, n_fans, [week])
    ]
    approx_df = sketches.approx_scores(frame(schemas.SIGNALS, rows), model)
    assert_scores_within_half_a_point(approx_df, brute_force.season(rows, model))


def test_approx_thresholds_are_within_tolerance_with_exact_counts(spark, medium_dir):
    sql = f"SELECT week, list(score ORDER BY score) FROM {STORED_SNAPSHOTS} WHERE score NOTNULL GROUP BY week"
    scores_by_week = dict(fetch(sql, medium_dir))
    rows = estimates.approx_risk_threshold(spark, medium_dir).collect()
    assert len(rows) == len(scores_by_week)
    for week, n_scored, threshold, n_low in rows:
        assert is_near_quantile(threshold, scores_by_week[week], 0.25, 0.001)
        assert (n_scored, n_low) == (
            len(scores_by_week[week]),
            sum(score <= threshold for score in scores_by_week[week]),
        )


def test_approx_quartiles_are_within_tolerance(spark, awkward_dir):
    groups = {}
    for signal in ("attendance", "digital", "purchase"):
        sql = f"""SELECT week, plan_tier, list({signal}_signal) FROM fan_signals JOIN fans USING (fan_id)
                  WHERE week BETWEEN 1 AND 18 AND isfinite({signal}_signal) GROUP BY ALL"""
        groups |= {
            (week, plan, signal): sorted(values)
            for week, plan, values in fetch(sql, awkward_dir)
        }
    rows = estimates.approx_signal_quantiles(spark, awkward_dir).collect()
    assert {row[:3]: row.n_values for row in rows} == {
        group: len(values) for group, values in groups.items()
    }
    for row in rows:
        for percent in (25, 50, 75):
            assert is_near_quantile(
                row[f"p{percent}"], groups[row[:3]], percent / 100, 0.005
            )


def test_approx_active_fan_counts_are_within_tolerance(spark, medium_dir):
    signals = fetch(
        "FROM fan_signals WHERE fan_id NOTNULL AND week BETWEEN 1 AND 18", medium_dir
    )
    active = [
        (fan_id, week)
        for fan_id, week, *values, _ in signals
        if any(value is not None and 0 < value < math.inf for value in values)
    ]
    rows = estimates.approx_active_fans(spark, medium_dir).collect()
    assert len(rows) == 18
    for week, n_rows, *counts in rows:
        assert n_rows == sum(row_week == week for _, row_week in active)
        exact = [
            len(
                {fan_id for fan_id, row_week in active if 0 <= week - row_week < window}
            )
            for window in (1, 6, 18)
        ]
        assert counts == pytest.approx(exact, rel=0.03)
