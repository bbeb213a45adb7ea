"""Queries for sketch-based approximations and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.models import churn, lifetime, purchases, segments, signal_weights
from fanpulse.operators import sketches
from fanpulse.sources.inputs import read_input, read_snapshots_and_fans


def approx_risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's low-score threshold with a quantile sketch."""
    return sketches.approx_risk_thresholds(
        read_input(spark, data_dir, "stored_snapshots")
    )


def approx_engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly scores to within 0.5 points, avoiding the shuffle needed for exact ranks."""
    return sketches.approx_scores(read_input(spark, data_dir, "fan_signals"))


def approx_active_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active fans for each week, its trailing six-week window and the season to date."""
    return sketches.approx_active_fans(read_input(spark, data_dir, "fan_signals"))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate signal quantiles by week and plan, showing the absolute levels that relative scores hide."""
    signals = read_input(spark, data_dir, "fan_signals")
    fans = read_input(spark, data_dir, "fans")
    return sketches.approx_signal_quantiles(signals, fans)


def fandom_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment fans as steady, fading or rising based on their initial and final engagement."""
    return segments.shift_segments(read_input(spark, data_dir, "stored_snapshots"))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fans into four groups by attendance, digital activity and purchases."""
    return segments.behaviour_clusters(read_input(spark, data_dir, "fan_signals"))


def churn_driver_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of score level, trend, volatility, tenure and plan on the odds of churn."""
    return churn.churn_odds(*read_snapshots_and_fans(spark, data_dir))


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fan's churn probability with a model trained on score histories."""
    return churn.churn_probabilities(*read_snapshots_and_fans(spark, data_dir))


def forward_purchase_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fan's purchase activity over the next four weeks."""
    return purchases.forward_purchase_scores(read_input(spark, data_dir, "fan_signals"))


def learn_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the signal rank weights that best separate known churners, and return them with the fixed weights."""
    signals = read_input(spark, data_dir, "fan_signals")
    fans = read_input(spark, data_dir, "fans")
    return signal_weights.learn_signal_weights(signals, fans)


def fitted_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fan's lifetime value from fitted retention curves, alongside the placeholder value."""
    return lifetime.fitted_lifetime_values(
        *read_snapshots_and_fans(spark, data_dir),
        read_input(spark, data_dir, "fan_signals")
    )
