"""Sketch-based approximations with documented error, for populations where exact computation is too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from fanpulse.config import (
    DEFAULT_MODEL,
    DEFAULT_RULE,
    SIGNALS,
    ChurnRule,
    ScoringModel,
)
from fanpulse.functions.cleaning import clamp, finite_or_null
from fanpulse.functions.engagement import score_to_tier, finite_score
from fanpulse.operators.joins import join_lookup
from fanpulse.operators.scoring import (
    in_weeks,
    compute_trailing_means,
    aggregate_weekly_totals,
)
from fanpulse.workspace import materialize

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# Each week's means are summarised by the 127 cut points between 2**7 equal-frequency buckets.
SHARE_BITS = 7


def approx_risk_thresholds(
    snapshots: DataFrame, rule: ChurnRule = DEFAULT_RULE, accuracy: int = 2000
) -> DataFrame:
    """Estimate weekly risk thresholds (rank error <= ``1 / accuracy``), with the exact count at or below each."""
    scores = snapshots.select("week", finite_score().alias("score")).dropna(
        subset="score"
    )
    thresholds = scores.groupBy("week").agg(
        percentile_approx("score", rule.risk_percentile / 100, accuracy).alias(
            "threshold"
        )
    )
    return (
        join_lookup(scores, materialize(thresholds), ["week"])
        .groupBy("week")
        .agg(
            count("*").alias("n_scored"),
            F.max("threshold").alias("risk_threshold"),
            count_if(col("score") <= col("threshold")).alias("n_low"),
        )
    )


def _first_occurrence_indices(values: Column) -> Column:
    """Map each array element to the zero-based index of its first occurrence."""
    return transform(values, lambda value: array_position(values, value) - 1)


def approx_scores(signals: DataFrame, model: ScoringModel = DEFAULT_MODEL) -> DataFrame:
    """Approximate engagement scores to within 0.5 points, avoiding the two shuffles needed for exact ranking.

    Each mean is bucketed by binary search over its week's approximate quantiles. A frequent value that spans
    several cut points gets their midpoint, matching how exact ranks handle ties. The error is bounded by half a
    bucket (0.39 points) plus the sketch's rank error (0.1 points).
    """
    n_buckets = 2**SHARE_BITS
    means = materialize(
        compute_trailing_means(aggregate_weekly_totals(signals), model).drop("n_rows")
    )
    probabilities = lit([cut / n_buckets for cut in range(1, n_buckets)])
    sketches = means.groupBy("week").agg(
        *[
            percentile_approx(f"{signal}_avg", probabilities, 1000).alias(
                f"{signal}_cuts"
            )
            for signal in SIGNALS
        ],
        *[count(f"{signal}_avg").alias(f"{signal}_population") for signal in SIGNALS],
    )
    sketches = sketches.withColumns(
        {
            f"{s}_tie_starts": _first_occurrence_indices(col(f"{s}_cuts"))
            for s in SIGNALS
        }
    )

    # Safe to broadcast: there is only one sketch row per week of the season.
    bucketed = means.join(broadcast(sketches), "week").withColumns(
        {f"{s}_passed": lit(0) for s in SIGNALS}
    )
    for step in (2**bit for bit in reversed(range(SHARE_BITS))):
        search_exprs = {
            f"{s}_passed": f"IF(get({s}_cuts, {s}_passed | {step - 1}) <= {s}_avg, {s}_passed | {step}, {s}_passed)"
            for s in SIGNALS
        }
        bucketed = bucketed.withColumns(
            {name: F.expr(expr) for name, expr in search_exprs.items()}
        )

    score = lit(0.0)
    for signal, weight in model.weights.items():
        bucket, cuts, mean = (
            col(f"{signal}_{suffix}") for suffix in ("passed", "cuts", "avg")
        )
        is_cut_point = get(cuts, bucket - 1) == mean
        n_below = when(is_cut_point, get(f"{signal}_tie_starts", bucket - 1)).when(
            mean.isNotNull(), bucket
        )
        score += (
            (n_below + bucket + 1) / (2 * n_buckets)
            + try_divide(lit(0.5), f"{signal}_population")
        ) * weight
    scores = bucketed.select("fan_id", "week", score.alias("engagement_score"))
    scores = scores.withColumn(
        "engagement_score", clamp("engagement_score", 0.0, 100.0)
    )
    return scores.withColumn("tier", score_to_tier("engagement_score", model))


def approx_active_fans(
    signals: DataFrame, model: ScoringModel = DEFAULT_MODEL
) -> DataFrame:
    """Estimate distinct active fans per week, trailing window and season to date by merging weekly HLL sketches."""
    is_active = (
        greatest(*[finite_or_null(f"{signal}_signal") for signal in SIGNALS]) > 0
    )
    weekly_sketches = (
        signals.filter(col("fan_id").isNotNull() & in_weeks(model.weeks) & is_active)
        .groupBy(col("week").alias("active_week"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("fan_id", SKETCH_BITS).alias("sketch"),
        )
    )
    weeks_ago = col("week") - col("active_week")
    window_sizes = {
        "fans_in_week": 1,
        "fans_in_window": model.window,
        "fans_to_date": model.season_weeks,
    }
    return (
        weekly_sketches.withColumn(
            "week", explode(sequence("active_week", lit(model.season_weeks)))
        )
        .groupBy("week")
        .agg(
            F.sum(when(weeks_ago == 0, col("n_rows"))).alias("n_active_rows"),
            *[
                hll_sketch_estimate(
                    hll_union_agg(when(weeks_ago < window_size, col("sketch")))
                ).alias(name)
                for name, window_size in window_sizes.items()
            ],
        )
        .filter(col("n_active_rows").isNotNull())
    )


def approx_signal_quantiles(
    signals: DataFrame,
    fans: DataFrame,
    model: ScoringModel = DEFAULT_MODEL,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate quartiles of each raw signal per week and plan, with a rank error of at most ``1 / accuracy``."""
    signal_values = signals.filter(
        col("fan_id").isNotNull() & in_weeks(model.weeks)
    ).select(
        "fan_id",
        "week",
        *[finite_or_null(f"{signal}_signal").alias(signal) for signal in SIGNALS],
    )
    summary_exprs = [
        struct(
            count(signal).alias("n_values"),
            percentile_approx(signal, [0.25, 0.5, 0.75], accuracy).alias("quartiles"),
        ).alias(signal)
        for signal in SIGNALS
    ]
    return (
        join_lookup(signal_values, fans.select("fan_id", "plan_tier"), ["fan_id"])
        .groupBy("week", "plan_tier")
        .agg(*summary_exprs)
        .unpivot(["week", "plan_tier"], list(SIGNALS), "signal_name", "summary")
        .filter(col("summary.n_values") > 0)
        .select(
            "week",
            "plan_tier",
            "signal_name",
            "summary.n_values",
            *[
                col("summary.quartiles")[index].alias(name)
                for index, name in enumerate(("p25", "p50", "p75"))
            ],
        )
    )
