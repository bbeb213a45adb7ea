from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from fanpulse import schemas
from fanpulse.config import SIGNALS, ScoringModel
from fanpulse.models import churn, lifetime, purchases, segments
from fanpulse.models.logistic import fit_logistic
from fanpulse.queries import estimates, scoring_sql
from fanpulse.queries.common_sql import STORED_SNAPSHOTS
from fanpulse.sources.inputs import read_input, read_snapshots_and_fans
from tests.support import assert_rows, fetch

SCORED_SUBQUERY = f"(FROM {STORED_SNAPSHOTS} WHERE score IS NOT NULL)"


def auc(scores, labels):
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    labels = np.asarray(labels, dtype=bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_churn_driver_coefficients_minimise_regularised_loss(spark, awkward_dir):
    sql = f"""
        SELECT coalesce(is_planted_churn <> 0, false), 1, avg(score) / 10, regr_slope(score, week),
               stddev_samp(score) / 10, tenure_years / 10, plan_tier IS NOT DISTINCT FROM 'premium',
               plan_tier IS NOT DISTINCT FROM 'club'
        FROM {SCORED_SUBQUERY} JOIN fans USING (fan_id) WHERE tenure_years IS NOT NULL
        GROUP BY fan_id, is_planted_churn, tenure_years, plan_tier HAVING count(*) > 1
    """
    examples = np.array(fetch(sql, awkward_dir), dtype=float)
    labels, features = examples[:, 0], examples[:, 1:]
    odds = estimates.churn_driver_odds(spark, awkward_dir).toPandas()
    weights = odds.coefficient.to_numpy()
    gradient = (
        features.T @ (1 / (1 + np.exp(-features @ weights)) - labels)
        + np.r_[0, weights[1:]]
    )
    assert list(odds.term) == [
        "intercept",
        "level",
        "trend",
        "volatility",
        "tenure",
        "premium",
        "club",
    ]
    assert np.abs(gradient).max() < 1e-8
    assert np.allclose(odds.odds_ratio, np.exp(weights))


def test_logistic_regression_requires_both_classes_and_handles_separable_data(frame):
    df = frame(
        "x double, y boolean",
        [(-1e4, False), (-1.0, False), (0.0, False), (1.0, True), (1e4, True)],
    )
    assert fit_logistic(df.where("y"), ["x"], "y") is None
    assert 0 < fit_logistic(df, ["x"], "y").weights["x"] < 2


def test_classifier_beats_latest_score_on_holdout_without_label_leakage(
    spark, medium_dir
):
    snapshots, fans = read_snapshots_and_fans(spark, medium_dir)
    result = (
        churn.churn_probabilities(snapshots, fans)
        .toPandas()
        .set_index("fan_id")
        .sort_index()
    )
    holdout = result[result.is_holdout]
    latest_scores = dict(
        fetch(
            f"SELECT fan_id, arg_max(score, week) FROM {SCORED_SUBQUERY} GROUP BY fan_id",
            medium_dir,
        )
    )
    labels = holdout.is_planted_churn
    base_rate = result[~result.is_holdout].is_planted_churn.mean()
    assert auc(holdout.churn_probability, labels) > auc(
        -holdout.index.map(latest_scores), labels
    )
    assert ((holdout.churn_probability - labels) ** 2).mean() < 0.5 * (
        (base_rate - labels) ** 2
    ).mean()

    flipped = fans.withColumn(
        "is_planted_churn", col("is_planted_churn") != churn.is_holdout()
    )
    flipped_result = (
        churn.churn_probabilities(snapshots, flipped)
        .toPandas()
        .set_index("fan_id")
        .sort_index()
    )
    assert np.allclose(flipped_result.churn_probability, result.churn_probability)


def test_purchase_forecast_beats_trailing_mean_on_holdout(spark, medium_dir):
    sql = """
        SELECT fan_id, week, fan_id % 5 = 0, avg(level) OVER (history RANGE 5 PRECEDING),
               CASE WHEN week <= 14 THEN avg(level) OVER (history RANGE BETWEEN 1 FOLLOWING AND 4 FOLLOWING) END
        FROM (SELECT fan_id, week, avg(purchase_signal) AS level FROM fan_signals
              WHERE fan_id NOTNULL AND week BETWEEN 1 AND 18 AND isfinite(purchase_signal) GROUP BY ALL)
        WINDOW history AS (PARTITION BY fan_id ORDER BY week)
    """
    rows = estimates.forward_purchase_score(spark, medium_dir).collect()
    assert_rows([row[:-1] for row in rows], fetch(sql, medium_dir))
    assert np.isfinite([row.predicted_purchase for row in rows]).all()
    trailing, actual, predicted = np.transpose(
        [row[3:] for row in rows if row.is_holdout and row[4] is not None]
    )
    assert np.linalg.norm(predicted - actual) < 0.95 * np.linalg.norm(trailing - actual)


def test_purchase_forecast_does_not_leak_future_signals(spark, small_dir):
    signals = read_input(spark, small_dir, "fan_signals")
    truncated = signals.where(~churn.is_holdout() | (col("week") <= 8))
    forecasts = [
        purchases.forward_purchase_scores(df).where("is_holdout AND week <= 8")
        for df in (signals, truncated)
    ]
    assert_rows(
        *[df.select("fan_id", "week", "predicted_purchase") for df in forecasts]
    )


def test_shift_segments_match_reference_k_means(spark, awkward_dir):
    sql = f"SELECT fan_id, arg_min(score, week), arg_max(score, week) FROM {SCORED_SUBQUERY} GROUP BY 1 HAVING count(*) > 1"
    fans = fetch(sql, awkward_dir)
    points = np.array(fans)[:, 1:]
    centroids = np.array(list(segments.SHIFT_CENTROIDS.values()))
    for _ in range(20):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for segment in set(assignments):
            centroids[segment] = points[assignments == segment].mean(axis=0)
    names = list(segments.SHIFT_CENTROIDS)
    expected = [
        (*fan, names[segment], *centroids[segment].tolist())
        for fan, segment in zip(fans, assignments)
    ]
    assert_rows(estimates.fandom_shift_segments(spark, awkward_dir), expected)


def test_behaviour_clusters_have_lower_inertia_than_activity_quartiles(
    spark, medium_dir
):
    result = estimates.behaviour_clusters(spark, medium_dir).toPandas()
    points = result[[f"{signal}_mean" for signal in SIGNALS]].to_numpy()
    clusters = result.cluster_no.to_numpy()
    groups = [points[clusters == cluster_no] for cluster_no in (1, 2, 3, 4)]
    centroids = np.array([group.mean(axis=0) for group in groups])

    def compute_inertia(point_groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in point_groups)

    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1 == clusters
    ).mean() > 0.97
    assert compute_inertia(groups) < 0.9 * compute_inertia(
        np.array_split(points[points.sum(axis=1).argsort()], 4)
    )


def test_learned_weights_match_best_grid_search_auc(spark, medium_dir):
    sql = f"""SELECT coalesce(is_planted_churn <> 0, false), attendance_pct, digital_pct, purchase_pct
              FROM ({scoring_sql.PERCENTILE_RANK}) JOIN fans USING (fan_id)
              WHERE week = 18 AND attendance_pct + digital_pct + purchase_pct IS NOT NULL"""
    fans = np.array(fetch(sql, medium_dir), dtype=float)

    def evaluate_weights(*weights):
        return auc(-(fans[:, 1:] @ weights).round(11), fans[:, 0])

    best_auc = max(
        evaluate_weights(a / 10, d / 10, p / 10)
        for a, d, p in product(range(11), repeat=3)
        if a + d + p == 10
    )
    (row,) = estimates.learn_signal_weights(spark, medium_dir).collect()
    n_fans, n_labelled, default_auc, *weights, learned_auc = row
    assert (n_fans, n_labelled) == (len(fans), fans[:, 0].sum())
    assert default_auc == pytest.approx(evaluate_weights(0.4, 0.3, 0.3))
    assert [learned_auc, evaluate_weights(*weights), sum(weights)] == pytest.approx(
        [best_auc, best_auc, 1]
    )


def test_lapse_requires_minimum_inactive_weeks(frame):
    last_active = {1: 4, 2: 8, 3: 10}
    signals = [
        (fan, week, 0.9 if week <= last else 0.0)
        for fan, last in last_active.items()
        for week in range(1, 11)
    ]
    snapshots = frame(
        schemas.SNAPSHOTS,
        [(fan, 2, 50.0, "Cooling") for fan in last_active] + [(1, 7), (3, 9)],
    )
    observations = lifetime.lapse_observations(
        snapshots, frame(schemas.SIGNALS, signals)
    )
    expected = [(1, 5, True), (2, 8, False), (3, 8, False), (1, 0, True), (3, 1, False)]
    assert_rows(observations.select("fan_id", "age", "lapsed"), expected)


def test_retention_curves_handle_censoring_and_extrapolate_with_mean_hazard(frame):
    outcomes = [(1, True)] * 2 + [(1, False)] * 4 + [(2, True)] + [(2, False)] * 3
    rows = [("Engaged", False, *outcome) for outcome in outcomes]
    observations = frame("tier string, at_risk boolean, age int, lapsed boolean", rows)
    retention = lifetime.RetentionModel(prior_exposure=0, horizon_years=1)
    curves = lifetime.retention_curves(
        observations, retention, ScoringModel(season_weeks=3)
    )
    engaged = curves.where("curve_tier = 'Engaged' AND NOT at_risk").select(
        "age", "survival"
    )
    assert_rows(engaged, [(0, 1.0), (1, 0.8), (2, 0.6), (3, 0.6 * (1 - 3 / 14))])


def test_retention_curves_predict_lapses_on_holdout(spark, medium_dir):
    snapshots = read_input(spark, medium_dir, "stored_snapshots")
    signals = read_input(spark, medium_dir, "fan_signals")
    curves = lifetime.retention_curves(
        lifetime.lapse_observations(snapshots, signals).where(~churn.is_holdout())
    )
    risk = {
        (row.curve_tier, row.at_risk): 1 - row.survival
        for row in curves.where("age = 8").collect()
    }
    # Snapshots up to week 8 have a full eight weeks of follow-up.
    holdout = (
        lifetime.lapse_observations(snapshots.where("week <= 8"), signals)
        .where(churn.is_holdout())
        .collect()
    )
    predicted = np.array(
        [risk.get((row.tier, row.at_risk), risk["Any", row.at_risk]) for row in holdout]
    )
    lapsed = np.array([row.lapsed and row.age <= 8 for row in holdout])
    assert predicted.mean() == pytest.approx(lapsed.mean(), abs=0.02)
    assert auc(predicted, lapsed) > 0.6


def test_fitted_lifetime_value_covers_every_fan(spark, awkward_dir):
    result = estimates.fitted_lifetime_value(spark, awkward_dir).toPandas()
    assert sorted(result.fan_id) == sorted(
        fan for (fan,) in fetch("SELECT fan_id FROM fans", awkward_dir)
    )
    assert (
        result.remaining_years.between(0, 10).all()
        and result.one_year_retention.between(0, 1).all()
    )
    assert np.allclose(result.fitted_clv, result.annual_value * result.remaining_years)
