"""Customer lifetime value (CLV) metrics based on tiers and at-risk flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    try_add,
    when,
)

from fanpulse.config import DEFAULT_VALUES, ValueModel
from fanpulse.functions.columns import total
from fanpulse.functions.engagement import is_flagged, lifetime_value, finite_score
from fanpulse.functions.ratios import ratio_or_null
from fanpulse.operators.history import (
    repartition_by_fan,
    next_week_value,
    previous_week_value,
)
from fanpulse.operators.joins import join_fan_dimension, filter_latest_week
from fanpulse.operators.ranking import with_global_row_number
from fanpulse.operators.reports import with_season_total


def with_clv(
    snapshots: DataFrame,
    fans: DataFrame,
    model: ValueModel = DEFAULT_VALUES,
    how: str = "inner",
) -> DataFrame:
    """Add ``plan_tier`` and ``clv``. With ``how="left"``, fans missing from the dimension are kept with null CLV."""
    return join_fan_dimension(snapshots, fans, "plan_tier", how=how).withColumn(
        "clv", lifetime_value(model)
    )


def compute_clv_totals(
    snapshots: DataFrame, fans: DataFrame, model: ValueModel = DEFAULT_VALUES
) -> DataFrame:
    """Compute total and at-risk CLV per week and for the season, and count snapshots with and without a CLV."""
    clv = col("clv")
    weekly = with_clv(snapshots, fans, model).groupBy("week")
    return with_season_total(
        weekly.agg(
            total(clv).alias("total_clv"),
            total(clv, where=is_flagged()).alias("at_risk_clv"),
            count(clv).alias("n_valued"),
            count_if(clv.isNull()).alias("n_unvalued"),
        )
    )


def at_risk_value_list(
    snapshots: DataFrame, fans: DataFrame, model: ValueModel = DEFAULT_VALUES
) -> DataFrame:
    """Rank the latest week's at-risk fans by descending CLV, with the cumulative CLV and its share of the total."""
    flagged = with_clv(filter_latest_week(snapshots).filter(is_flagged()), fans, model)
    at_risk = flagged.select(
        "fan_id", "plan_tier", "tier", finite_score().alias("engagement_score"), "clv"
    )
    sort_order = [
        desc_nulls_last("clv"),
        asc_nulls_last("engagement_score"),
        asc("fan_id"),
    ]
    return with_global_row_number(at_risk, sort_order, amount=col("clv")).select(
        *at_risk.columns,
        "list_position",
        col("running_amount").alias("cumulative_clv"),
        ratio_or_null("running_amount", "total_amount").alias("cumulative_share"),
    )


def compute_weekly_clv_bridge(
    snapshots: DataFrame, fans: DataFrame, model: ValueModel = DEFAULT_VALUES
) -> DataFrame:
    """Break down the week-over-week change in total CLV: closing = opening + entered - left + gained - lost."""
    clv = col("clv")
    prev_clv = col("clv_before")
    next_clv = col("clv_after")
    weekly = (
        with_clv(repartition_by_fan(snapshots), fans, model, how="left")
        .withColumns(
            {
                "clv_before": previous_week_value("clv"),
                "clv_after": next_week_value("clv"),
            }
        )
        .groupBy("week")
        .agg(
            total(clv).alias("total"),
            total(clv, where=prev_clv.isNull()).alias("entered"),
            total(clv, where=next_clv.isNull()).alias("leaving"),
            total(clv - prev_clv, where=clv > prev_clv).alias("gained"),
            total(prev_clv - clv, where=clv < prev_clv).alias("lost"),
        )
    )

    def get_metric(name: str, weeks_back: int) -> Column:
        return F.max(when(col("weeks_back") == weeks_back, col(name)))

    # Each week's total is its closing balance and the next week's opening balance. Drop weeks missing either.
    return (
        weekly.withColumn("weeks_back", explode(lit([0, 1])))
        .groupBy(try_add("week", "weeks_back").alias("week"))
        .agg(
            get_metric("total", 1).alias("opening_clv"),
            get_metric("entered", 0).alias("entered_clv"),
            get_metric("leaving", 1).alias("left_clv"),
            get_metric("gained", 0).alias("gained_clv"),
            get_metric("lost", 0).alias("lost_clv"),
            get_metric("total", 0).alias("closing_clv"),
        )
        .filter(col("opening_clv").isNotNull() & col("closing_clv").isNotNull())
    )
