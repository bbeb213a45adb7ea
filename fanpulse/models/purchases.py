"""Forecasts of each fan's purchase level over the coming weeks."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from fanpulse.config import DEFAULT_MODEL, SIGNALS, ScoringModel
from fanpulse.functions.cleaning import clamp, finite_or_null
from fanpulse.models.churn import is_holdout
from fanpulse.operators.scoring import in_weeks
from fanpulse.workspace import materialize


def purchase_histories(
    signals: DataFrame, model: ScoringModel = DEFAULT_MODEL, horizon: int = 4
) -> DataFrame:
    """Build point-in-time features and the ``actual_purchase`` target for each fan-week with a purchase level.

    The target is the mean over the next ``horizon`` weeks, or null if the horizon extends past the end of the season.
    """
    weekly_means = (
        signals.filter(col("fan_id").isNotNull() & in_weeks(model.weeks))
        .groupBy("fan_id", "week")
        .agg(
            *[
                avg(finite_or_null(f"{signal}_signal")).alias(signal)
                for signal in SIGNALS
            ]
        )
    )
    window = Window.partitionBy("fan_id").orderBy("week")
    trailing = window.rangeBetween(1 - model.window, 0)
    cumulative = window.rangeBetween(Window.unboundedPreceding, 0)
    future_purchase = avg("purchase").over(window.rangeBetween(1, horizon))
    return weekly_means.select(
        "fan_id",
        "week",
        "purchase",
        *[avg(signal).over(trailing).alias(f"trailing_{signal}") for signal in SIGNALS],
        avg("purchase").over(cumulative).alias("purchase_to_date"),
        count("purchase").over(cumulative).alias("weeks_seen"),
        when(col("week") <= model.season_weeks - horizon, future_purchase).alias(
            "actual_purchase"
        ),
    ).filter(col("purchase").isNotNull())


def forward_purchase_scores(
    signals: DataFrame, model: ScoringModel = DEFAULT_MODEL, horizon: int = 4
) -> DataFrame:
    """Predict each fan-week's future purchase level with a linear regression trained on non-holdout fans.

    The features divided by ``weeks_seen`` let the model give less weight to short histories. Levels are clamped
    to [0, 1] before fitting to limit the influence of outliers.
    """
    features = {
        "x_purchase": clamp("purchase"),
        "x_to_date": clamp("purchase_to_date"),
        **{
            f"x_trailing_{s}": clamp(coalesce(f"trailing_{s}", "trailing_purchase"))
            for s in SIGNALS
        },
        "x_newness": 1 / col("weeks_seen"),
        "x_new_to_date": clamp("purchase_to_date") / col("weeks_seen"),
    }
    examples = materialize(purchase_histories(signals, model, horizon)).withColumns(
        features
    )
    training = examples.filter(~is_holdout() & col("actual_purchase").isNotNull())

    if training.isEmpty():
        prediction = col("trailing_purchase")
    else:
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training)
        regression = LinearRegression(labelCol="target", solver="normal", regParam=1e-6)
        regression_model = regression.fit(
            vectors.withColumn("target", clamp("actual_purchase"))
        )
        terms = (
            col(name) * float(weight)
            for name, weight in zip(features, regression_model.coefficients)
        )
        prediction = sum(terms, lit(regression_model.intercept))
    return examples.select(
        "fan_id",
        "week",
        is_holdout().alias("is_holdout"),
        "trailing_purchase",
        "actual_purchase",
        prediction.alias("predicted_purchase"),
    )
