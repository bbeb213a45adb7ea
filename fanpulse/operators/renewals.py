"""Retention and lifetime value analysis over the renewal records of completed seasons.

There is at most one row per fan and season, so a per-fan window is bounded by the number of seasons.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    first,
    lit,
    row_number,
)

from fanpulse.config import DEFAULT_VALUES, ValueModel
from fanpulse.functions.cleaning import finite_or_null
from fanpulse.functions.columns import total
from fanpulse.functions.engagement import is_flagged, lifetime_value
from fanpulse.functions.ratios import ratio_or_null
from fanpulse.workspace import materialize

COHORT_KEYS = ("first_season", "first_plan")


def _price_paid_or_zero() -> Column:
    return coalesce(finite_or_null("price_paid"), lit(0.0))


def backtest_clv(
    renewals: DataFrame, value_model: ValueModel = DEFAULT_VALUES
) -> DataFrame:
    """Compare assumed lifetime value with realised years and revenue, per season, plan, tier and at-risk flag.

    Realised values cover all of a fan's later seasons, in any plan and even after a lapse. They are right-censored
    at the last recorded season, so ``seasons_observed`` gives the length of each row's observation period.
    """
    future_window = (
        Window.partitionBy("fan_id")
        .orderBy(desc("season"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fan_outcomes = renewals.withColumns(
        {
            "at_risk": is_flagged(),
            "assumed_clv": lifetime_value(value_model),
            "years": count("*").over(future_window),
            "value": coalesce(
                F.sum(_price_paid_or_zero()).over(future_window), lit(0.0)
            ),
        }
    )
    group_cols = ["season", "plan_tier", "tier", "at_risk"]
    outcomes = fan_outcomes.dropna(subset="assumed_clv").groupBy(*group_cols)
    outcomes = outcomes.agg(
        count("*").alias("n_fans"),
        (count_if("renewed") / count("*")).alias("renewal_rate"),
        F.max("assumed_clv").alias("assumed_clv"),
        avg("years").alias("realised_years"),
        avg("value").alias("realised_value"),
    )
    seasons_observed = (
        renewals.select(F.max("season")).scalar() - col("season")
    ).alias("seasons_observed")
    realised_share = ratio_or_null("realised_value", "assumed_clv").alias(
        "realised_share"
    )
    return outcomes.select(
        *group_cols,
        seasons_observed,
        *outcomes.drop(*group_cols).columns,
        realised_share,
    )


def cohort_retention(renewals: DataFrame) -> DataFrame:
    """Compute retention and revenue for each cohort (first season and first plan) in every season since it joined."""
    fan_window = Window.partitionBy("fan_id").orderBy("season")
    cohort_renewals = renewals.withColumns(
        {
            "first_season": first("season").over(fan_window),
            "first_plan": first("plan_tier").over(fan_window),
            "seasons_held": row_number().over(fan_window),
        }
    )
    never_lapsed = col("season").cast("long") - col("first_season") + 1 == col(
        "seasons_held"
    )
    agg_exprs = {
        "n_active": count("*"),
        "n_unbroken": count_if(never_lapsed),
        "revenue": F.sum(_price_paid_or_zero()),
    }
    cohort_activity = materialize(
        cohort_renewals.groupBy(*COHORT_KEYS, "season").agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
    )

    # Add a placeholder row for every cohort and season so that seasons with no active fans still appear.
    cohorts = (
        cohort_activity.select(*COHORT_KEYS)
        .distinct()
        .withColumn("seasons", cohort_activity.select(collect_set("season")).scalar())
    )
    season_spine = cohorts.select(
        *COHORT_KEYS, explode("seasons").alias("season")
    ).filter("season >= first_season")
    by_cohort_season = cohort_activity.unionByName(
        season_spine, allowMissingColumns=True
    ).groupBy(*COHORT_KEYS, "season")
    cohort_window = Window.partitionBy(*COHORT_KEYS).orderBy("season")
    cohort_size = first("n_active").over(cohort_window)
    return by_cohort_season.agg(
        *[total(name).alias(name) for name in agg_exprs]
    ).select(
        *COHORT_KEYS,
        "season",
        cohort_size.alias("n_joined"),
        "n_active",
        "n_unbroken",
        (col("n_unbroken") / cohort_size).alias("retention"),
        "revenue",
        (F.sum("revenue").over(cohort_window) / cohort_size).alias("value_per_fan"),
    )
