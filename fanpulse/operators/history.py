"""Per-fan history over a season: score changes, trends, at-risk episodes and tier transitions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    every,
    lag,
    lead,
    lit,
    md5,
    regr_slope,
    row_number,
    stddev_samp,
    when,
)

from fanpulse.config import TIERS
from fanpulse.functions.engagement import is_flagged, is_known_churner, finite_score
from fanpulse.operators.joins import join_fan_dimension, last_week, filter_latest_week

EPSILON = 1e-9
TASK_ROWS_SETTING = "spark.fanpulse.history.taskRows"
DEFAULT_TASK_ROWS = 500_000


def repartition_by_fan(snapshots: DataFrame) -> DataFrame:
    """Repartition by fan with a target row count per partition, so that more fans mean more tasks, not larger ones.

    This triggers a count, so the input should be a stored table. Later joins and windows by fan reuse this shuffle.
    Spark would size partitions by compressed bytes, but each sort of these narrow rows needs about ten times that.
    """
    spark = snapshots.sparkSession
    n_partitions = math.ceil(
        snapshots.count()
        / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return snapshots.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), "fan_id"
    )


def _fan_history_window():
    return Window.partitionBy("fan_id").orderBy("week")


def previous_week_value(column: Column | str) -> Column:
    """Return the fan's value of ``column`` in the previous week, or null if that week is missing."""
    return when(
        lag("week").over(_fan_history_window()) + 1 == col("week"),
        lag(column).over(_fan_history_window()),
    )


def next_week_value(column: Column | str) -> Column:
    """Return the fan's value of ``column`` in the next week, or null if that week is missing."""
    return when(
        lead("week").over(_fan_history_window()) - 1 == col("week"),
        lead(column).over(_fan_history_window()),
    )


def with_score_delta(snapshots: DataFrame) -> DataFrame:
    """Add ``score_delta``, the score change since the fan's previous row, even across missing weeks."""
    score = finite_score()
    return snapshots.withColumns(
        {
            "engagement_score": score,
            "score_delta": score - lag(score).over(_fan_history_window()),
        }
    )


def compute_engagement_trend(snapshots: DataFrame) -> DataFrame:
    """Return each fan's weekly engagement score and score delta."""
    return with_score_delta(snapshots.select("fan_id", "week", "engagement_score"))


def compute_rolling_score_features(
    snapshots: DataFrame, window_weeks: int = 6
) -> DataFrame:
    """Compute each fan's score mean, least-squares slope and sample stddev over the trailing ``window_weeks`` weeks."""
    rolling_window = (
        Window.partitionBy("fan_id")
        .orderBy(col("week").cast("long"))
        .rangeBetween(1 - window_weeks, 0)
    )
    score = col("score")
    features = snapshots.select("fan_id", "week", finite_score().alias("score")).select(
        "fan_id",
        "week",
        count(score).over(rolling_window).cast("int").alias("n_scores"),
        avg(score).over(rolling_window).alias("mean_score"),
        regr_slope(score, "week").over(rolling_window).alias("trend"),
        stddev_samp(score).over(rolling_window).alias("volatility"),
    )
    return features.withColumns(
        {
            name: when(F.abs(name) < EPSILON, 0.0).otherwise(col(name))
            for name in ("trend", "volatility")
        }
    )


def get_fan_history(
    snapshots: DataFrame, fans: DataFrame, fan_id: int | None = None
) -> DataFrame:
    """Return scores, deltas, risk flags and the churn label for ``fan_id``, or by default all currently at-risk fans."""
    if fan_id is None:
        selected_fans = fans.join(
            filter_latest_week(snapshots).filter(is_flagged()).select("fan_id"),
            "fan_id",
            "left_semi",
        )
    else:
        selected_fans = fans.filter(col("fan_id") == fan_id)
    return with_score_delta(
        join_fan_dimension(snapshots, selected_fans, "is_planted_churn")
    ).select(
        "fan_id",
        "week",
        "engagement_score",
        "score_delta",
        is_flagged().alias("at_risk"),
        is_known_churner().alias("is_planted_churn"),
    )


def sample_fans(snapshots: DataFrame, n: int = 5, seed: int = 1) -> DataFrame:
    """Sample ``n`` distinct fan ids by a seeded hash, so the result is deterministic regardless of row order."""
    fan_hash = md5(concat_ws(":", lit(seed), "fan_id"))
    return (
        snapshots.select("fan_id")
        .dropna()
        .distinct()
        .orderBy(fan_hash, "fan_id")
        .limit(n)
    )


def sample_histories(snapshots: DataFrame, n: int = 5, seed: int = 1) -> DataFrame:
    """Return the full score histories of ``n`` sampled fans."""
    sampled_fans = broadcast(sample_fans(snapshots, n, seed))
    return snapshots.join(sampled_fans, "fan_id", "left_semi").select(
        "fan_id", "week", "engagement_score", "tier"
    )


def _get_head_and_tail(
    report: DataFrame, sort_keys: Sequence[str], n: int
) -> DataFrame:
    head = report.orderBy(*sort_keys).limit(n)
    tail = report.orderBy(*[desc(key) for key in sort_keys]).limit(n)
    return head.withColumn("report_end", lit("head")).unionByName(
        tail.withColumn("report_end", lit("tail"))
    )


def preview_report(
    report: DataFrame, sort_keys: Sequence[str], n: int = 10
) -> DataFrame:
    """Return the first and last ``n`` rows of a report ordered by ``sort_keys``, without a full sort."""
    position = row_number().over(Window.partitionBy("report_end").orderBy(*sort_keys))
    return _get_head_and_tail(report, sort_keys, n).select(
        "report_end", position.alias("list_position"), *report.columns
    )


def preview_engagement_trend(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Apply ``preview_report`` to the engagement trend. The score deltas need only one extra row at each end."""
    sort_keys = ["fan_id", "week"]
    head_and_tail = (
        _get_head_and_tail(
            snapshots.select(*sort_keys, "engagement_score"), sort_keys, n + 1
        )
        .drop("report_end")
        .distinct()
    )
    return preview_report(compute_engagement_trend(head_and_tail), sort_keys, n)


def risk_episodes(snapshots: DataFrame) -> DataFrame:
    """Return one row per fan and run of consecutive at-risk weeks, with its length, lowest score and end status."""
    flagged = (
        repartition_by_fan(snapshots)
        .withColumn("next_week", next_week_value("week"))
        .filter(is_flagged())
    )
    # Gaps and islands: week minus row number is constant across consecutive weeks, so it identifies the run.
    run_id = col("week").cast("long") - row_number().over(_fan_history_window())
    episodes = (
        flagged.withColumn("run", run_id)
        .groupBy("fan_id", "run")
        .agg(
            F.min("week").alias("start_week"),
            F.max("week").alias("end_week"),
            count("*").cast("int").alias("n_weeks"),
            F.min(finite_score()).alias("lowest_score"),
            every(col("next_week").isNotNull()).alias("seen_afterwards"),
        )
    )
    end_status = (
        when(col("end_week") == last_week(snapshots), "open")
        .when(col("seen_afterwards"), "cleared")
        .otherwise("unobserved")
    )
    episode_no = (
        row_number()
        .over(Window.partitionBy("fan_id").orderBy("start_week"))
        .alias("episode_no")
    )
    return episodes.select(
        "fan_id",
        episode_no,
        "start_week",
        "end_week",
        "n_weeks",
        "lowest_score",
        end_status.alias("ending"),
    )


def at_risk_list_changes(snapshots: DataFrame) -> DataFrame:
    """Return the fans who joined, stayed on or left the at-risk list between the table's last two weeks."""
    is_current = col("week") == last_week(snapshots)
    is_listed = col("listed_now")
    was_listed = col("listed_before")
    change_kind = (
        when(is_listed & was_listed, "stayed")
        .when(is_listed, "joined")
        .when(col("seen_now"), "cleared")
        .otherwise("unobserved")
    )
    return (
        snapshots.filter(col("week") >= last_week(snapshots) - 1)
        .withColumn("is_current", is_current)
        .groupBy("fan_id")
        .agg(
            bool_or("is_current").alias("seen_now"),
            bool_or(col("is_current") & is_flagged()).alias("listed_now"),
            bool_or(~col("is_current") & is_flagged()).alias("listed_before"),
            F.max(when(~col("is_current"), finite_score())).alias("previous_score"),
            F.max(when(col("is_current"), finite_score())).alias("current_score"),
        )
        .filter(is_listed | was_listed)
        .select(
            "fan_id",
            change_kind.alias("change_kind"),
            "previous_score",
            "current_score",
        )
    )


def with_previous_tier(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with a known tier and add ``from_tier``, the previous week's tier (null if missing or unknown)."""
    valid_snapshots = repartition_by_fan(snapshots).filter(col("tier").isin(*TIERS))
    return valid_snapshots.withColumn("from_tier", previous_week_value("tier"))


def tier_transitions(snapshots: DataFrame) -> DataFrame:
    """Count fans per week and tier transition, with their share of that week's transitions from the same tier."""
    transitions = with_previous_tier(snapshots).filter(col("from_tier").isNotNull())
    counts = transitions.groupBy("week", "from_tier", col("tier").alias("to_tier")).agg(
        count("*").alias("n_fans")
    )
    from_tier_total = F.sum("n_fans").over(Window.partitionBy("week", "from_tier"))
    return counts.withColumn("from_share", col("n_fans") / from_tier_total)
