"""Grid search for the weighting of the three signal ranks that best separates known churners from other fans."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, floor, lit, struct, when

from fanpulse.config import DEFAULT_MODEL, SIGNALS, ScoringModel
from fanpulse.functions.engagement import blended_score, is_known_churner
from fanpulse.operators.joins import join_fan_dimension
from fanpulse.operators.scoring import (
    rank_signals,
    compute_trailing_means,
    aggregate_weekly_totals,
)
from fanpulse.operators.significance import compare_cohorts
from fanpulse.workspace import materialize

WEIGHT_COLUMNS = [f"{signal}_weight" for signal in SIGNALS]
BINS_PER_POINT = 20

Weighting = tuple[int, ...]


def _score_by_weighting(ranks: DataFrame, weightings: Sequence[Weighting]) -> DataFrame:
    """Compute each fan's ``score`` under every weighting."""
    structs_sql = ", ".join(f"struct{weighting}" for weighting in weightings)
    score = blended_score(
        {signal: col(weight) for signal, weight in zip(SIGNALS, WEIGHT_COLUMNS)}
    )
    return ranks.select(
        "*", expr(f"inline(array({structs_sql}))").alias(*WEIGHT_COLUMNS)
    ).withColumn("score", score)


def _prune_weightings(
    ranks: DataFrame, weightings: Sequence[Weighting]
) -> list[Weighting]:
    """Return the weightings that could have the best AUC, based on their score histograms.

    Only pairs in the same bin have an unknown order, so the histogram gives lower and upper bounds on the AUC.
    A weighting is pruned only if its upper bound is below another's lower bound.
    """
    n_positive = col("labelled")
    n_negative = col("others")
    bounds = (
        _score_by_weighting(ranks, weightings)
        .groupBy(*WEIGHT_COLUMNS, floor(col("score") * BINS_PER_POINT).alias("bin"))
        .agg(
            count_if("label").cast("double").alias("labelled"),
            count_if(~col("label")).alias("others"),
        )
        .withColumn(
            "labelled_through",
            F.sum(n_positive).over(Window.partitionBy(*WEIGHT_COLUMNS).orderBy("bin")),
        )
        .groupBy(*WEIGHT_COLUMNS)
        .agg(
            F.sum(n_negative * (col("labelled_through") - n_positive)).alias(
                "surely_ordered"
            ),
            F.sum(n_negative * col("labelled_through")).alias("possibly_ordered"),
        )
        .collect()
    )
    max_lower = max((row.surely_ordered for row in bounds), default=0)
    return [
        tuple(row[weight] for weight in WEIGHT_COLUMNS)
        for row in bounds
        if row.possibly_ordered >= max_lower
    ]


def learn_signal_weights(
    signals: DataFrame,
    fans: DataFrame,
    model: ScoringModel = DEFAULT_MODEL,
    step_pct: int = 10,
) -> DataFrame:
    """Grid-search the final week and return one row with the best weights, their AUC and the current model's AUC.

    The AUC is the fraction of churner/non-churner pairs in which the churner scores lower, with ties counting as half.
    The result is empty unless both classes are present.
    """
    ranks = rank_signals(
        compute_trailing_means(
            aggregate_weekly_totals(signals), model, [model.season_weeks]
        )
    ).dropna()
    ranks = join_fan_dimension(ranks, fans, "is_planted_churn").withColumn(
        "label", is_known_churner()
    )
    ranks = materialize(ranks.drop("fan_id", "week", "is_planted_churn"))

    grid = [
        weights
        for weights in product(range(0, 101, step_pct), repeat=len(SIGNALS))
        if sum(weights) == 100
    ]
    default_weights = tuple(model.weights[signal] for signal in SIGNALS)
    scored = _score_by_weighting(
        ranks, sorted({default_weights, *_prune_weightings(ranks, grid)})
    )
    test_stats = compare_cohorts(scored, "score", col("label"), WEIGHT_COLUMNS).filter(
        col("statistic").isNotNull()
    )

    auc = 1 - col("statistic") / col("n_planted") / col("n_rest")
    return (
        test_stats.groupBy(col("n_planted").alias("n_labelled"), "n_rest")
        .agg(
            F.max(
                when(array(*WEIGHT_COLUMNS) == lit(list(default_weights)), auc)
            ).alias("default_auc"),
            F.max(struct(auc.alias("auc"), *WEIGHT_COLUMNS)).alias("best"),
        )
        .select(
            (col("n_labelled") + col("n_rest")).alias("n_fans"),
            "n_labelled",
            "default_auc",
            *[(col("best")[weight] / 100).alias(weight) for weight in WEIGHT_COLUMNS],
            col("best.auc").alias("learned_auc"),
        )
    )
