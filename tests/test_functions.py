import math
import random
from datetime import date, datetime
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from fanpulse.config import ChurnRule, ScoringModel, ValueModel
from fanpulse.functions import periods
from fanpulse.functions.cleaning import to_boolean, to_millionths
from fanpulse.functions.engagement import lifetime_value, score_to_tier
from fanpulse.functions.probability import (
    hypergeometric_tail,
    rank_sum_tail,
    expected_hitting_times,
)
from fanpulse.functions.ratios import exact_fraction_sum, wilson_bounds


@pytest.fixture
def evaluate(frame):
    def run(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [row[0] for row in frame(schema, rows).select(expression).collect()]

    return run


def test_to_boolean_treats_nonzero_as_true(evaluate):
    assert evaluate(to_boolean("x"), "x int", [1, 2, -1, 0, None]) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_to_millionths_rounds_half_away_from_zero(evaluate):
    values = [0.1234564, 0.1234565, -0.0000005, 0.0000025, 0.9999996]
    assert evaluate(to_millionths("x"), "x double", values) == [
        123456,
        123457,
        -1,
        3,
        1_000_000,
    ]
    assert all(
        map(
            math.isnan,
            evaluate(
                to_millionths("x"), "x double", [None, math.nan, math.inf, -math.inf]
            ),
        )
    )


def test_boundary_score_maps_to_lower_tier(evaluate):
    tiers = evaluate(
        score_to_tier("x"),
        "x double",
        [25.0, 25.0001, 50.0, 75.0, 100.0, None, math.nan],
    )
    assert tiers == [
        "Dormant",
        "Cooling",
        "Cooling",
        "Engaged",
        "Super Fan",
        None,
        None,
    ]


def test_exact_fraction_sum_rounds_correctly_for_large_denominators(evaluate):
    rng = random.Random(1)
    rows = [(40 * 6, 600, 30 * 58, 600, 30 * 434, 600)]
    for digits in range(1, 13):
        for _ in range(100):
            sizes = [rng.randint(1, 10**digits) for _ in range(3)]
            rows.append(
                tuple(
                    part for size in sizes for part in (rng.randint(0, 33 * size), size)
                )
            )
    total = exact_fraction_sum(
        (col(numerator), col(denominator))
        for numerator, denominator in ("ab", "cd", "ef")
    )
    sums = evaluate(total, "a long, b long, c long, d long, e long, f long", rows)
    assert sums[0] == 25.0
    assert sums == [
        float(Fraction(a, b) + Fraction(c, d) + Fraction(e, f))
        for a, b, c, d, e, f in rows
    ]


def test_wilson_bounds(evaluate):
    bounds = array(*wilson_bounds(col("x"), col("n")))
    actual = evaluate(
        bounds, "x long, n long", [(8, 13), (8, 25), (80, 250), (0, 0), (0, 9)]
    )
    assert actual[0] == pytest.approx([0.355229, 0.822903], abs=1e-6)
    assert actual[1] == pytest.approx([0.172052, 0.515897], abs=1e-6)
    assert actual[1][0] < actual[2][0] < 0.32 < actual[2][1] < actual[1][1]
    assert actual[3] == [0, 0] and actual[4][0] == 0
    with pytest.raises(ValueError):
        wilson_bounds(col("x"), col("n"), 90)


def test_iso_week_starts_on_monday_across_year_boundary(evaluate):
    days = [date(2026, 8, 10), date(2026, 8, 12), date(2026, 8, 16), date(2027, 1, 1)]
    assert evaluate(periods.iso_week_start("d"), "d date", days) == [
        date(2026, 8, 10)
    ] * 3 + [date(2026, 12, 28)]


def test_completed_week_bounds_and_labels(evaluate):
    start = periods.completed_week_start("t")
    labels = array(
        periods.iso_date(start),
        periods.compact_date(periods.week_end(start)),
        periods.week_label("week"),
    )
    rows = [(datetime(2026, 8, 17), 7)]
    assert evaluate(labels, "t timestamp_ntz, week int", rows) == [
        ["2026-08-10", "20260816", "week_07"]
    ]


def test_seconds_between_ignores_daylight_saving(evaluate):
    rows = [(datetime(2025, 11, 1), datetime(2025, 11, 3, 0, 0, 1, 999_999))]
    assert evaluate(
        periods.seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", rows
    ) == [2 * 86_400 + 1]


def test_lifetime_value_with_default_and_custom_models(evaluate):
    schema = "plan_tier string, tier string, at_risk int"
    rows = [
        ("club", "Super Fan", 0),
        ("standard", "Dormant", 1),
        ("premium", "Cooling", None),
        ("Club", "Engaged", 0),
    ]
    assert evaluate(lifetime_value(), schema, rows) == [120_000, 500, 12_000, None]
    custom_model = ValueModel({"standard": 10}, {"Dormant": 3}, at_risk_discount=0.1)
    assert evaluate(lifetime_value(custom_model), schema, rows) == [None, 3, None, None]


@pytest.mark.parametrize(
    "small, large", [(1, 1), (1, 6), (2, 9), (5, 5), (4, 11), (8, 9)]
)
def test_exact_rank_sum_tail_matches_full_enumeration(small, large):
    n = small + large
    statistics = [
        sum(ranks) - small * (small - 1) // 2 for ranks in combinations(range(n), small)
    ]
    for u in range(small * large + 1):
        expected = sum(statistic <= u for statistic in statistics) / len(statistics)
        assert (
            rank_sum_tail(u, small, large, n, 0)
            == rank_sum_tail(u, large, small, n, 0)
            == expected
        )


def test_exact_rank_sum_tail_handles_very_large_second_cohort():
    large = 10**10
    assert rank_sum_tail(0, 8, large, large + 8, 0) == 1 / math.comb(large + 8, 8)
    # U divided by the large cohort's size converges to a sum of eight uniform random variables.
    assert rank_sum_tail(large, 8, large, large + 8, 0) == pytest.approx(
        1 / math.factorial(8)
    )


def test_rank_sum_normal_approximation_applies_tie_and_continuity_corrections():
    # For samples [1, 2, 2] and [2, 3, 4], U is 1 with variance 4.65.
    assert rank_sum_tail(1, 3, 3, 4, 24) == pytest.approx(0.0820799, abs=1e-7)
    assert rank_sum_tail(4.5, 3, 3, 1, 210) == 1
    assert rank_sum_tail(0, 5000, 5000, 10_000, 0) == 0
    assert rank_sum_tail(0, 0, 5, 5, 0) is None


@settings(deadline=None, database=None)
@given(st.data())
def test_hypergeometric_tail_matches_exact_sum(data):
    population = data.draw(st.integers(1, 900))
    successes = data.draw(st.integers(0, population))
    draws = data.draw(st.integers(0, population))
    observed = data.draw(st.integers(0, draws))
    tail_count = sum(
        math.comb(successes, k) * math.comb(population - successes, draws - k)
        for k in range(observed, draws + 1)
    )
    expected = tail_count / math.comb(population, draws)
    assert hypergeometric_tail(population, successes, draws, observed) == pytest.approx(
        expected, rel=1e-11, abs=0
    )


def test_hypergeometric_tail_matches_known_values():
    assert hypergeometric_tail(4, 2, 2, 2) == pytest.approx(1 / 6)
    assert hypergeometric_tail(300, 25, 13, 0) == 1
    assert hypergeometric_tail(300, 25, 13, 8) == pytest.approx(7.196288e-07)
    # Half the population are successes and the sample size is odd, so by symmetry a majority has probability 0.5.
    assert hypergeometric_tail(
        10**10, 5 * 10**9, 10**9 + 1, 5 * 10**8 + 1
    ) == pytest.approx(0.5, rel=1e-9)
    assert hypergeometric_tail(10**10, 10**9, 10**8, 9 * 10**7) == 0


def test_hitting_time_is_none_when_another_absorbing_state_is_reachable():
    assert expected_hitting_times([[0, 9, 0], [1, 1, 0], [0, 1, 3]]) == pytest.approx(
        [0, 2, 6]
    )
    assert expected_hitting_times(
        [[1, 0, 0, 1], [1, 3, 0, 0], [0, 5, 0, 1], [0, 0, 0, 0]]
    ) == [0, 4, None, None]


@pytest.mark.parametrize(
    "build",
    [
        lambda: ScoringModel(window=0),
        lambda: ScoringModel(weights={"attendance": 50, "digital": 30, "purchase": 30}),
        lambda: ScoringModel(tier_edges=(50, 25, 75)),
        lambda: ChurnRule(decline_weeks=-1),
        lambda: ChurnRule(risk_percentile=101),
    ],
)
def test_invalid_parameters_are_rejected(build):
    with pytest.raises(ValueError):
        build()
