"""Customer lifetime value (CLV) and at-risk CLV queries."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.config import DEFAULT_VALUES, ValueModel
from fanpulse.operators import renewals, value
from fanpulse.plans.season import run_season
from fanpulse.queries.scratch import scratch_mart
from fanpulse.sources.inputs import (
    read_input,
    read_recent_snapshots_and_fans,
    read_snapshots_and_fans,
)


def estimate_clv(
    spark: SparkSession, data_dir: str, values: ValueModel = DEFAULT_VALUES
) -> DataFrame:
    """Estimate CLV per fan and week from the plan tier, engagement tier and churn flag."""
    clv_df = value.with_clv(*read_snapshots_and_fans(spark, data_dir), values)
    return clv_df.select("fan_id", "week", "plan_tier", "tier", "at_risk", "clv")


def clv_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and at-risk CLV, per week and for the season."""
    return value.compute_clv_totals(*read_snapshots_and_fans(spark, data_dir))


def at_risk_value_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest week's at-risk fans by CLV, with the cumulative share of at-risk CLV."""
    return value.at_risk_value_list(
        *read_recent_snapshots_and_fans(spark, data_dir)
    ).orderBy("list_position")


def clv_weekly_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the week-over-week change in total CLV into entering fans, leaving fans, gains and losses."""
    return value.compute_weekly_clv_bridge(*read_snapshots_and_fans(spark, data_dir))


def season_value_from_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a full season from raw signals and return the stored snapshots with each fan's weekly CLV."""
    signals = read_input(spark, data_dir, "fan_signals")
    fans = read_input(spark, data_dir, "fans")
    return run_season(scratch_mart(spark, DEFAULT_VALUES), signals, fans).drop("tier")


def clv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest past seasons' CLV estimates and churn flags against actual renewals and revenue."""
    return renewals.backtest_clv(read_input(spark, data_dir, "renewals"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, revenue and cumulative value per fan for each acquisition cohort and season."""
    return renewals.cohort_retention(read_input(spark, data_dir, "renewals"))
