"""Churn models trained on engagement score histories."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    max_by,
    min_by,
    regr_slope,
    stddev_samp,
)

from fanpulse.functions.cleaning import clamp
from fanpulse.functions.engagement import is_known_churner, finite_score
from fanpulse.functions.ratios import ratio_or_zero
from fanpulse.models.logistic import fit_logistic
from fanpulse.operators.joins import join_fan_dimension
from fanpulse.schemas import DOUBLE, STRING, schema_of
from fanpulse.sources.inputs import create_literal_df
from fanpulse.workspace import materialize

HOLDOUT_MODULUS = 5
ODDS_SCHEMA = schema_of(term=STRING, coefficient=DOUBLE, odds_ratio=DOUBLE)


def is_holdout() -> Column:
    """Return whether a fan is in the 20% holdout set, which is scored but excluded from training for evaluation."""
    return col("fan_id") % HOLDOUT_MODULUS == 0


def score_profiles(snapshots: DataFrame) -> DataFrame:
    """Return summary statistics of each fan's finite scores. Trend and volatility require at least two scores."""
    score = col("score")
    return (
        snapshots.select("fan_id", "week", finite_score().alias("score"))
        .dropna()
        .groupBy("fan_id")
        .agg(
            count("*").alias("n_scores"),
            avg(score).alias("level"),
            regr_slope(score, "week").alias("trend"),
            stddev_samp(score).alias("volatility"),
            min_by(score, "week").alias("first_score"),
            max_by(score, "week").alias("last_score"),
            F.min(score).alias("lowest_score"),
            F.max(score).alias("highest_score"),
        )
    )


def churn_odds(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Estimate the odds ratios of being a known churner for level, trend, volatility, tenure and plan.

    Level, volatility and tenure are measured per ten units. Plans other than premium and club are the reference.
    """
    features = {
        "level": col("level") / 10,
        "trend": col("trend"),
        "volatility": col("volatility") / 10,
        "tenure": col("tenure_years") / 10,
        "premium": col("plan_tier").eqNullSafe("premium").cast("double"),
        "club": col("plan_tier").eqNullSafe("club").cast("double"),
    }
    examples = (
        join_fan_dimension(
            score_profiles(snapshots),
            fans,
            "tenure_years",
            "plan_tier",
            "is_planted_churn",
        )
        .filter((col("n_scores") >= 2) & col("tenure_years").isNotNull())
        .select(
            is_known_churner().alias("label"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    model = fit_logistic(materialize(examples), list(features), "label")
    coefficients = {"intercept": model.intercept, **model.weights} if model else {}
    rows = [
        (term, coefficient, math.exp(coefficient))
        for term, coefficient in coefficients.items()
    ]
    return create_literal_df(snapshots.sparkSession, rows, ODDS_SCHEMA)


def churn_probabilities(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Predict each scored fan's churn probability using only score history features.

    The log features capture relative declines, since a low-engagement fan has few points to lose.
    """
    clamped_snapshots = snapshots.withColumn(
        "engagement_score", clamp(finite_score(), 0.0, 100.0)
    )
    features = {
        "level": col("level") / 10,
        "trend": coalesce("trend", lit(0.0)),
        "volatility": coalesce("volatility", lit(0.0)) / 10,
        "first": col("first_score") / 10,
        "last": col("last_score") / 10,
        "log_last": log1p("last_score"),
        "log_lowest": log1p("lowest_score"),
        "log_highest": log1p("highest_score"),
    }
    examples = materialize(
        join_fan_dimension(
            score_profiles(clamped_snapshots), fans, "is_planted_churn"
        ).select(
            "fan_id",
            is_holdout().alias("is_holdout"),
            is_known_churner().alias("is_planted_churn"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    training = examples.filter(~col("is_holdout"))
    model = fit_logistic(training, list(features), "is_planted_churn", tolerance=1e-2)
    base_rate = training.select(
        ratio_or_zero(count_if("is_planted_churn"), count("*"))
    ).scalar()
    probability = model.probability() if model else base_rate
    return examples.select(
        "fan_id",
        "is_holdout",
        "is_planted_churn",
        probability.alias("churn_probability"),
    )
