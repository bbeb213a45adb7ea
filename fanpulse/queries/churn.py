"""Queries that apply the churn rule to stored scores and track outcomes for flagged fans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fanpulse.config import DEFAULT_RULE
from fanpulse.functions.engagement import score_to_tier, finite_score
from fanpulse.operators import churn, history, retention
from fanpulse.operators.joins import last_week
from fanpulse.sources.inputs import read_input


def _read_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = read_input(spark, data_dir, "stored_snapshots")
    return snapshots.select("fan_id", "week", finite_score().alias("engagement_score"))


def risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's exact 25th-percentile score, the churn rule's low-score threshold."""
    return churn.risk_thresholds(_read_stored_scores(spark, data_dir))


def low_score_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored scores in the bottom quartile for their week."""
    return churn.with_low_score_flag(_read_stored_scores(spark, data_dir))


def decline_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decline streak length and points lost for each fan and week."""
    return churn.with_streaks(_read_stored_scores(spark, data_dir)).drop(
        "engagement_score"
    )


def lookup_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's scores with ``is_declining``, which is false when there is insufficient history."""
    scores = _read_stored_scores(spark, data_dir)
    recent = scores.filter(
        col("week") >= last_week(scores) - DEFAULT_RULE.decline_weeks
    )
    return (
        churn.with_streaks(recent)
        .filter(col("week") == last_week(scores))
        .select(*scores.columns, "is_declining")
    )


def churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both churn rule conditions and the resulting ``at_risk`` flag for every stored score."""
    return churn.flag_history(_read_stored_scores(spark, data_dir)).drop(
        "engagement_score"
    )


def assemble_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild snapshots from stored scores using the current tier thresholds and churn rule."""
    flagged = churn.flag_history(_read_stored_scores(spark, data_dir))
    return flagged.select(
        "fan_id",
        "week",
        "engagement_score",
        score_to_tier("engagement_score").alias("tier"),
        "at_risk",
    )


def sustained_low_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn flags that, once triggered, stay set while the score remains low."""
    return churn.sustained_flags(_read_stored_scores(spark, data_dir))


def risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fan's episodes of consecutive at-risk weeks, with duration, minimum score and outcome."""
    return history.risk_episodes(read_input(spark, data_dir, "stored_snapshots"))


def at_risk_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fans who joined, stayed on or left the at-risk list since the previous week."""
    return history.at_risk_list_changes(read_input(spark, data_dir, "stored_snapshots"))


def unflagged_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Kaplan-Meier survival curve of time to first churn flag for each plan."""
    snapshots = read_input(spark, data_dir, "stored_snapshots")
    fans = read_input(spark, data_dir, "fans")
    return retention.unflagged_survival(snapshots, fans)
