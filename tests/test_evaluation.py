import math
from collections import Counter, defaultdict
from statistics import NormalDist, median

import numpy as np
import pytest
from pyspark.sql.functions import col

from fanpulse.config import TIERS
from fanpulse.operators import evaluation, significance
from fanpulse.queries import evaluation as queries
from fanpulse.queries import evaluation_sql, reports
from fanpulse.queries.common_sql import KNOWN_FAN_SNAPSHOTS
from tests import brute_force
from tests.support import assert_rows, fetch

FANS_SCHEMA = "fan_id long, is_planted_churn boolean, decline_start_week double"
FLAGS_SCHEMA = "fan_id long, week int, at_risk boolean"


def reference_mann_whitney(planted, rest):
    """Return both medians, the pairwise U statistic and its p-value (exact for small cohorts without ties)."""
    medians = [median(values) if values else None for values in (planted, rest)]
    if not planted or not rest:
        return *medians, None, None
    u = brute_force.mann_whitney_u(planted, rest)
    ties = Counter(planted + rest).values()
    small, large = sorted((len(planted), len(rest)))
    n = small + large
    if small <= 8 and max(ties) == 1:
        counts = np.zeros((small + 1, small * n))
        counts[0, 0] = 1
        for rank in range(n):
            counts[1:, rank:] += counts[:-1, : small * n - rank].copy()
        return (
            *medians,
            u,
            counts[small, : int(u) + small * (small - 1) // 2 + 1].sum()
            / math.comb(n, small),
        )
    variance = (
        small * large / 12 * (n + 1 - sum(t**3 - t for t in ties) / (n * (n - 1)))
    )
    return (
        *medians,
        u,
        (
            NormalDist(small * large / 2, math.sqrt(variance)).cdf(u + 0.5)
            if variance
            else 1.0
        ),
    )


def reference_wilson_interval(successes, trials, z):
    """Return the estimate and its Wilson bounds, the roots of (p - estimate)^2 = z^2 p (1 - p) / n."""
    if trials == 0:
        return 0.0, 0.0, 0.0
    estimate = successes / trials
    return estimate, *sorted(
        map(
            float,
            np.roots([1 + z * z / trials, -2 * estimate - z * z / trials, estimate**2]),
        )
    )


@pytest.mark.parametrize("kind", ["boolean", "int"])
def test_detection_metrics_accept_boolean_or_integer_flags(frame, kind):
    fans = frame(FANS_SCHEMA, [(fan, fan < 3, 5.0) for fan in range(5)])
    flags = frame(FLAGS_SCHEMA, [(fan, 10, fan in (0, 2, 3)) for fan in range(5)])
    metrics = evaluation.detection_metrics(
        flags.withColumn("at_risk", col("at_risk").cast(kind)),
        fans.withColumn("is_planted_churn", col("is_planted_churn").cast(kind)),
    )
    assert_rows(metrics, [(10, 3, 2, 1, 1, 2 / 3, 2 / 3, 2 / 3)])


def test_flag_before_onset_is_false_positive_in_metrics_but_true_positive_on_dashboard(
    frame,
):
    fans = frame(FANS_SCHEMA, [(1, True, 15.0)])
    flags = frame(
        FLAGS_SCHEMA, [(1, 9, False), (1, 10, True), (1, 15, False), (2, 15, True)]
    )
    assert_rows(
        evaluation.detection_metrics(flags, fans),
        [
            (9, 0, 0, 0, 0, 0.0, 0.0, 0.0),
            (10, 1, 0, 1, 0, 0.0, 0.0, 0.0),
            (15, 0, 0, 0, 1, 0.0, 0.0, 0.0),
        ],
    )
    assert_rows(
        evaluation.dashboard_rates(flags, fans),
        [
            (9, 0, None, 0.0, None),
            (10, 1, 1.0, 1.0, 1.0),
            (15, 1, None, 0.0, None),
            (None, 2, 1.0, 1 / 3, 0.5),
        ],
    )


def test_small_cohorts_without_ties_use_exact_p_values(frame):
    separated = [("apart", n < 5, 10.0 + 2 * n + 50 * (n >= 5)) for n in range(10)]
    interleaved = [("mixed", n % 2 == 0, 48 + n / 2) for n in range(10)]
    df = frame(
        "kind string, planted boolean, x double", separated + interleaved
    ).withColumnRenamed("planted", "label")
    assert_rows(
        significance.compare_cohorts(df, "x", col("label"), ["kind"]),
        [
            ("apart", 5, 5, 14.0, 74.0, 0.0, 1 / 252),
            ("mixed", 5, 5, 50.0, 50.5, 10.0, 87 / 252),
        ],
    )


def test_cohort_rank_test_matches_pairwise_reference(spark, awkward_dir):
    groups = defaultdict(lambda: ([], []))
    for week, plan, label, score in fetch(
        f"SELECT week, plan_tier, labelled, score FROM {KNOWN_FAN_SNAPSHOTS}",
        awkward_dir,
    ):
        for group in ((week, True, None), (week, False, plan)):
            if score is not None:
                groups[group][0 if label else 1].append(score)
    expected = [
        (*group, *map(len, cohorts), *reference_mann_whitney(*cohorts))
        for group, cohorts in groups.items()
    ]
    assert_rows(queries.cohort_rank_test(spark, awkward_dir), expected)


def test_detection_intervals_match_wilson_reference(spark, awkward_dir):
    expected = [
        (
            week,
            metric,
            confidence,
            tp,
            tp + errors,
            *reference_wilson_interval(tp, tp + errors, z),
        )
        for week, _, tp, fp, fn, *_ in fetch(
            evaluation_sql.DETECTION_METRICS, awkward_dir
        )
        for metric, errors in (("precision", fp), ("recall", fn))
        for confidence, z in ((95, 1.959963985), (99, 2.575829304))
    ]
    assert_rows(queries.detection_intervals(spark, awkward_dir), expected)


def test_statistical_validation_combines_rank_test_intervals_and_enrichment(
    spark, awkward_dir
):
    week, *_, expected_tp, enrichment_p, _ = max(
        fetch(evaluation_sql.ENRICHMENT_TEST, awkward_dir)
    )
    _, flagged, tp, _, fn, *_ = max(
        fetch(evaluation_sql.DETECTION_METRICS, awkward_dir)
    )
    scores = fetch(
        f"SELECT labelled, score FROM {KNOWN_FAN_SNAPSHOTS} WHERE week = {week} AND score IS NOT NULL",
        awkward_dir,
    )
    *medians, u, p = reference_mann_whitney(
        *[
            [score for label, score in scores if label == cohort]
            for cohort in (True, False)
        ]
    )
    rates = (
        *reference_wilson_interval(tp, flagged, 1.959963985),
        *reference_wilson_interval(tp, tp + fn, 1.959963985),
    )

    (row,) = queries.statistical_validation(spark, awkward_dir).collect()
    assert_rows([row], [(week, u, p, *medians, *rates, enrichment_p, expected_tp)])
    assert row.chance_p_value == pytest.approx(enrichment_p, rel=1e-9, abs=0)


def test_bootstrap_intervals_match_fan_level_resampling(spark, medium_dir):
    counts_sql = "count(*) FILTER (flagged AND positive), count(*) FILTER (flagged), count(*) FILTER (positive)"
    fans = np.array(
        fetch(
            f"SELECT {counts_sql} FROM {KNOWN_FAN_SNAPSHOTS} GROUP BY fan_id ORDER BY fan_id",
            medium_dir,
        )
    )
    rng = np.random.default_rng(9)
    totals = [fans.sum(axis=0)] + [
        fans[rng.integers(len(fans), size=len(fans))].sum(axis=0) for _ in range(3000)
    ]
    tp, flagged, positive = np.transpose(totals)
    rates = {
        "precision": tp / flagged,
        "recall": tp / positive,
        "f1": 2 * tp / (flagged + positive),
    }

    rows = queries.bootstrap_season_intervals(spark, medium_dir).collect()
    assert {row.metric_name for row in rows} == set(rates)
    for name, estimate, *bounds in rows:
        lower, upper = np.percentile(rates[name][1:], [2.5, 97.5])
        assert estimate == pytest.approx(rates[name][0])
        assert bounds == pytest.approx([lower, upper], abs=(upper - lower) / 10)
    assert sorted(
        queries.bootstrap_season_intervals(spark, medium_dir).collect()
    ) == sorted(rows)


def test_weeks_until_dormant_matches_transition_matrix_power_series(spark, awkward_dir):
    sql = f"""SELECT a.plan_tier, a.tier, b.tier
                FROM {KNOWN_FAN_SNAPSHOTS} a JOIN {KNOWN_FAN_SNAPSHOTS} b ON a.fan_id = b.fan_id AND a.week + 1 = b.week"""
    transitions_by_plan = defaultdict(lambda: np.zeros((4, 4)))
    for plan, from_tier, to_tier in fetch(sql, awkward_dir):
        if from_tier in TIERS and to_tier in TIERS:
            transitions_by_plan[plan][TIERS.index(from_tier), TIERS.index(to_tier)] += 1
    expected = []
    for plan, transition_counts in transitions_by_plan.items():
        row_totals = transition_counts.sum(axis=1)
        transition_matrix = (transition_counts + np.diag(row_totals == 0))[
            1:, 1:
        ] / np.maximum(row_totals, 1)[1:, None]
        weeks = np.ones(3)
        for _ in range(20):
            weeks, transition_matrix = (
                weeks + transition_matrix @ weeks,
                transition_matrix @ transition_matrix,
            )
        hitting_times = [0.0] + [
            float(w) if survival < 1e-9 else None
            for w, survival in zip(weeks, transition_matrix.sum(axis=1))
        ]
        expected += [
            (plan, tier, int(n), hitting_time)
            for tier, n, hitting_time in zip(TIERS, row_totals, hitting_times)
        ]
    assert_rows(reports.weeks_until_dormant(spark, awkward_dir), expected)
