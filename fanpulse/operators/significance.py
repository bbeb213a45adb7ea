"""Statistical significance: rank tests, confidence intervals and comparison against a random baseline."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    percentile,
    sequence,
    struct,
    when,
)

from fanpulse.functions.engagement import (
    is_flagged,
    is_known_churner,
    is_positive,
    finite_score,
)
from fanpulse.functions.probability import hypergeometric_p_value, rank_sum_p_value
from fanpulse.functions.ratios import ratio_or_null, ratio_or_zero, wilson_bounds
from fanpulse.operators.evaluation import OUTCOMES, detection_metrics, with_labels
from fanpulse.operators.joins import join_fan_dimension, filter_latest_week
from fanpulse.operators.ranking import compute_cumulative_counts


def _median(value_col: str, cohort: str) -> Column:
    """Aggregate ``compute_cumulative_counts`` output into a cohort's interpolated median; null if it is empty."""
    cumulative = col(f"{cohort}_through")
    total = col(f"{cohort}_total")
    lower = F.min(when(2 * cumulative >= total, col(value_col)))
    upper = F.min(when(2 * cumulative > total, col(value_col)))
    return lower / 2 + upper / 2


def compare_cohorts(
    df: DataFrame, value_col: str, is_planted: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Run a one-sided Mann-Whitney U test per group for whether planted rows have lower values than the rest.

    ``statistic`` is U: the number of (planted, rest) pairs where the planted value is higher, with ties counted as
    half. It is computed from cumulative counts over the distinct values, which avoids a cross join.
    """
    counts = compute_cumulative_counts(
        df, value_col, group_cols, {"planted": is_planted, "rest": ~is_planted}
    )
    n_tied = (col("planted") + col("rest")).cast("double")
    summary = counts.groupBy(*group_cols).agg(
        F.sum("planted").alias("n_planted"),
        F.sum("rest").alias("n_rest"),
        _median(value_col, "planted").alias("planted_median"),
        _median(value_col, "rest").alias("rest_median"),
        F.sum(col("planted") * (col("rest_through") - col("rest") / 2)).alias("u"),
        count("*").alias("n_distinct"),
        F.sum(n_tied * n_tied * n_tied - n_tied).alias("tie_term"),
    )
    return summary.withColumns(
        {
            "statistic": when(least("n_planted", "n_rest") > 0, col("u")),
            "p_value": rank_sum_p_value(
                "u", "n_planted", "n_rest", "n_distinct", "tie_term"
            ),
        }
    ).drop("u", "n_distinct", "tie_term")


def cohort_rank_test(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Run ``compare_cohorts`` on each week's scores, both across all plans and within each plan."""
    scores = (
        join_fan_dimension(snapshots, fans, "plan_tier", "is_planted_churn")
        .withColumn("all_plans", explode(lit([True, False])))
        .withColumns(
            {
                "plan_tier": when(~col("all_plans"), col("plan_tier")),
                "score": finite_score(),
            }
        )
    )
    return compare_cohorts(
        scores, "score", is_known_churner(), ["week", "all_plans", "plan_tier"]
    )


def _trial_counts() -> dict[str, Column]:
    true_positives, false_positives, false_negatives = map(col, OUTCOMES)
    return {
        "precision": true_positives + false_positives,
        "recall": true_positives + false_negatives,
    }


def compute_detection_intervals(
    snapshots: DataFrame, fans: DataFrame, confidences: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute Wilson intervals for each week's precision and recall, one row per metric and confidence level."""
    true_positives = col("true_positives")

    def build_interval(metric: str, trials: Column, confidence: int) -> Column:
        lower, upper = wilson_bounds(true_positives, trials, confidence)
        return struct(
            lit(metric).alias("metric_name"),
            lit(confidence).alias("confidence_pct"),
            true_positives.alias("successes"),
            trials.alias("trials"),
            col(metric).alias("point_estimate"),
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
        )

    intervals = [
        build_interval(metric, n, level)
        for metric, n in _trial_counts().items()
        for level in confidences
    ]
    return detection_metrics(snapshots, fans).select("week", inline(array(*intervals)))


def _with_random_baseline(metrics: DataFrame, fans: DataFrame) -> DataFrame:
    """Add the expected true positives and p-value for flagging ``n_flagged`` random fans from the full dimension."""
    with_population = metrics.withColumns(
        {
            "population_size": fans.select(count("*")).scalar(),
            "n_labelled": fans.select(count_if(is_known_churner())).scalar(),
        }
    )
    return with_population.withColumns(
        {
            "expected": ratio_or_zero(
                col("n_flagged").cast("double") * col("n_labelled"), "population_size"
            ),
            "chance_p_value": hypergeometric_p_value(
                "population_size", "n_labelled", "n_flagged", "true_positives"
            ),
        }
    )


def run_enrichment_test(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Compute each week's exact hypergeometric p-value and lift relative to flagging fans at random."""
    return _with_random_baseline(detection_metrics(snapshots, fans), fans).select(
        "week",
        "population_size",
        "n_labelled",
        "n_flagged",
        col("true_positives").alias("observed_true_positives"),
        col("expected").alias("expected_true_positives_by_chance"),
        col("chance_p_value").alias("p_value"),
        ratio_or_null("true_positives", "expected").alias("lift"),
    )


def validate_latest_week(snapshots: DataFrame, fans: DataFrame) -> DataFrame:
    """Return one row with the rank test, 95% confidence intervals and enrichment test for the latest week."""
    latest = filter_latest_week(snapshots)
    scored = join_fan_dimension(latest, fans, "is_planted_churn").withColumn(
        "score", finite_score()
    )
    rank_test = compare_cohorts(scored, "score", is_known_churner(), ["week"])
    max_week = snapshots.agg(F.max("week").alias("week"))
    metrics = detection_metrics(latest, fans)
    metrics = max_week.join(metrics, "week", "left").fillna(
        0, [name for name in metrics.columns if name != "week"]
    )

    rate_cols = []
    for metric, trials in _trial_counts().items():
        lower, upper = wilson_bounds(col("true_positives"), trials)
        rate_cols += [
            metric,
            lower.alias(f"{metric}_lower"),
            upper.alias(f"{metric}_upper"),
        ]
    return (
        _with_random_baseline(metrics, fans)
        .join(rank_test, "week", "left")
        .select(
            "week",
            col("statistic").alias("u_statistic"),
            col("p_value").alias("rank_p_value"),
            "planted_median",
            "rest_median",
            *rate_cols,
            "chance_p_value",
            col("expected").alias("expected_true_positives"),
        )
    )


def _compute_pooled_rates(totals: DataFrame) -> DataFrame:
    rates = totals.select(
        ratio_or_zero("hits", "flagged").alias("precision"),
        ratio_or_zero("hits", "positive").alias("recall"),
        ratio_or_zero(2 * col("hits"), col("flagged") + col("positive")).alias("f1"),
    )
    return rates.unpivot([], None, "metric_name", "rate")


def bootstrap_season_intervals(
    snapshots: DataFrame,
    fans: DataFrame,
    n_shards: int = 8,
    resamples_per_shard: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Compute 95% bootstrap intervals for season-wide precision, recall and F1, resampling at the fan level.

    Fans with the same counts of true positives, flags and positive weeks are interchangeable, so each resample is
    one multinomial draw over those count profiles. The number of profiles depends on the season length, not on
    the number of fans, and the fact table is scanned once regardless of the number of resamples.
    """
    count_cols = ["hits", "flagged", "positive"]
    conditions = (is_flagged() & is_positive(), is_flagged(), is_positive())
    per_fan = with_labels(snapshots, fans).groupBy("fan_id")
    per_fan = per_fan.agg(
        *[
            count_if(condition).alias(name)
            for name, condition in zip(count_cols, conditions)
        ]
    )
    profiles = per_fan.groupBy(*count_cols).agg(count("*").alias("n_fans"))

    def resample(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(count_cols)
        fan_counts = shard["n_fans"].to_numpy()
        rng = np.random.default_rng([seed, int(shard["shard"].iloc[0])])
        samples = rng.multinomial(
            fan_counts.sum(), fan_counts / fan_counts.sum(), size=resamples_per_shard
        )
        return pd.DataFrame(samples @ shard[count_cols].to_numpy(), columns=count_cols)

    sharded = profiles.withColumn("shard", explode(sequence(lit(1), lit(n_shards))))
    resampled = sharded.groupBy("shard").applyInPandas(
        resample, "hits long, flagged long, positive long"
    )
    bound_exprs = [
        percentile("rate", 0.025).alias("lower_bound"),
        percentile("rate", 0.975).alias("upper_bound"),
    ]
    bounds = _compute_pooled_rates(resampled).groupBy("metric_name").agg(*bound_exprs)
    observed = profiles.agg(
        *[F.sum(col(name) * col("n_fans")).alias(name) for name in count_cols]
    )
    estimates = _compute_pooled_rates(observed).withColumnRenamed(
        "rate", "point_estimate"
    )
    return estimates.join(bounds, "metric_name", "left").fillna(0.0)
