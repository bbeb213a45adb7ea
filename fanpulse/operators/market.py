"""Metric log analysis: gap detection, pivoting and correlation with fan attendance.

The log is aggregated to one row per calendar period before any window function runs over a subject.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    lead,
    stddev_pop,
    unix_date,
    when,
)

from fanpulse.functions.cleaning import finite_or_null, stable_mean
from fanpulse.functions.periods import iso_week_start
from fanpulse.functions.ratios import ratio_or_null
from fanpulse.operators.joins import join_lookup
from fanpulse.workspace import materialize

METRIC_NAMES = (
    "avg_event_score",
    "avg_event_popularity",
    "search_interest_score",
    "pageview_count",
)


def find_log_gaps(metric_log: DataFrame) -> DataFrame:
    """Return each range of missing weeks between two loaded weeks, per subject and source."""
    loaded_weeks = (
        metric_log.select(
            "subject_id", "source", iso_week_start("week_start_date").alias("monday")
        )
        .dropna()
        .distinct()
    )
    feed_window = Window.partitionBy("subject_id", "source").orderBy("monday")
    return (
        loaded_weeks.withColumn("next_monday", lead("monday").over(feed_window))
        .select(
            "subject_id",
            "source",
            date_add("monday", 7).alias("first_missing"),
            date_sub("next_monday", 7).alias("last_missing"),
            (datediff("next_monday", "monday") / 7 - 1).cast("int").alias("n_weeks"),
        )
        .filter(col("n_weeks") > 0)
    )


def normalize_metric_log(metric_log: DataFrame) -> DataFrame:
    """Deduplicate to one row per subject, week, source and metric (known or not) by averaging the finite values."""
    key_cols = ["subject_id", "week_start_date", "source", "metric_name"]
    valid_df = metric_log.withColumn("value", finite_or_null("value")).dropna(
        subset=[*key_cols, "value"]
    )
    return valid_df.groupBy(*key_cols).agg(stable_mean(col("value")).alias("value"))


def pivot_metrics(metric_log: DataFrame) -> DataFrame:
    """Pivot to one row per subject and week with a column per metric, plus the week-over-week pageview ratio."""
    value = finite_or_null("value")
    wide_df = (
        metric_log.dropna(subset=["subject_id", "week_start_date"])
        .groupBy("subject_id", "week_start_date")
        .agg(
            count_distinct("source").cast("int").alias("n_sources"),
            *[
                avg(when(col("metric_name") == name, value)).alias(name)
                for name in METRIC_NAMES
            ],
        )
    )
    previous_week_window = (
        Window.partitionBy("subject_id")
        .orderBy(unix_date("week_start_date"))
        .rangeBetween(-7, -7)
    )
    return wide_df.withColumn(
        "pageview_ratio",
        ratio_or_null(
            "pageview_count", F.max("pageview_count").over(previous_week_window)
        ),
    )


def compute_attendance_correlation(
    metric_log: DataFrame, signals: DataFrame, calendar: DataFrame, min_weeks: int = 3
) -> DataFrame:
    """Compute the Pearson correlation between each subject's metrics and mean attendance in the same season weeks."""
    attendance = (
        signals.groupBy("week")
        .agg(stable_mean(finite_or_null("attendance_signal")).alias("attendance"))
        .dropna()
    )
    attendance_by_date = materialize(
        calendar.join(attendance, "week").select("week_start_date", "attendance")
    )

    series_keys = ["subject_id", "source", "metric_name"]
    metrics = (
        metric_log.withColumn("value", finite_or_null("value"))
        .dropna(subset=[*series_keys, "week_start_date", "value"])
        .groupBy(*series_keys, "week_start_date")
        .agg(stable_mean(col("value")).alias("metric"))
    )
    is_defined = (
        (count("*") >= min_weeks)
        & (F.min("metric") < F.max("metric"))
        & (F.min("attendance") < F.max("attendance"))
    )
    pearson = ratio_or_null(
        covar_pop("metric", "attendance"),
        stddev_pop("metric") * stddev_pop("attendance"),
    )
    return (
        join_lookup(metrics, attendance_by_date, ["week_start_date"])
        .groupBy(*series_keys)
        .agg(
            count("*").cast("int").alias("n_weeks"),
            when(is_defined, pearson).alias("correlation"),
        )
    )
