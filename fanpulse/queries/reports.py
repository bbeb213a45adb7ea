"""Dashboard views and descriptive reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fanpulse.functions.periods import compact_date, iso_date, week_label
from fanpulse.operators import history, joins, reports, retention
from fanpulse.plans import reviews
from fanpulse.queries.storage import scan_snapshot_csv
from fanpulse.sources.inputs import (
    read_input,
    read_recent_snapshots,
    read_snapshots_and_fans,
)
from fanpulse.workspace import scratch_folder


def score_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fan's weekly score and its change since that fan's previous snapshot."""
    return history.compute_engagement_trend(
        read_input(spark, data_dir, "stored_snapshots")
    )


def score_trend_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fan's mean score, trend and volatility over a rolling six-week window."""
    return history.compute_rolling_score_features(
        read_input(spark, data_dir, "stored_snapshots")
    )


def score_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score and fan count per week and ticket plan."""
    return reports.score_by_plan(*read_snapshots_and_fans(spark, data_dir))


def latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots for the latest stored week."""
    return joins.filter_latest_week(read_recent_snapshots(spark, data_dir))


def attach_fan_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join snapshots to the fan dimension to add tenure, plan and churn label."""
    return joins.join_fan_dimension(
        *read_snapshots_and_fans(spark, data_dir),
        "tenure_years",
        "plan_tier",
        "is_planted_churn"
    )


def at_risk_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fans flagged as at risk in the latest stored week, lowest score first."""
    return reports.at_risk_list(latest_week(spark, data_dir)).orderBy("list_position")


def fan_drilldown(
    spark: SparkSession, data_dir: str, fan_id: int | None = None
) -> DataFrame:
    """Return weekly scores, deltas, at-risk flags and the churn label for ``fan_id`` or all currently at-risk fans."""
    return history.get_fan_history(*read_snapshots_and_fans(spark, data_dir), fan_id)


def tier_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's weekly tier counts in wide format, with a season total."""
    return reports.with_season_total(
        reports.count_by_tier(read_input(spark, data_dir, "stored_snapshots"))
    )


def at_risk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count at-risk snapshots per week, with a season total."""
    return tier_counts_wide(spark, data_dir).select("week", "at_risk_count")


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fans per tier in the latest stored week, largest tier first."""
    return reports.compute_tier_distribution(
        read_recent_snapshots(spark, data_dir)
    ).orderBy("list_position")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the latest week's scores with 20 equal-width bins."""
    return reports.score_histogram(read_recent_snapshots(spark, data_dir))


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a season's row and fan counts for checking load completeness."""
    snapshots, fans = read_snapshots_and_fans(spark, data_dir)
    return reports.population_summary(
        read_input(spark, data_dir, "fan_signals"), fans, snapshots
    )


def sample_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five fan IDs."""
    return history.sample_fans(read_input(spark, data_dir, "stored_snapshots"))


def sample_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full score histories of five sampled fans for spot checks."""
    return history.sample_histories(read_input(spark, data_dir, "stored_snapshots"))


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten and last ten rows of the trend report, ordered by fan and week."""
    return history.preview_engagement_trend(
        read_input(spark, data_dir, "stored_snapshots")
    )


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored week's export label, start date in ISO and compact formats, and row count."""
    row_counts = (
        read_input(spark, data_dir, "stored_snapshots")
        .groupBy("week")
        .agg(count("*").alias("n_rows"))
    )
    return row_counts.join(
        read_input(spark, data_dir, "season_weeks"), "week", "left"
    ).select(
        "week",
        week_label("week").alias("week_label"),
        iso_date("week_start_date").alias("iso_date"),
        compact_date("week_start_date").alias("compact_date"),
        "n_rows",
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week fan transitions between each pair of tiers."""
    return history.tier_transitions(read_input(spark, data_dir, "stored_snapshots"))


def tier_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each plan's tier distribution over the next season."""
    return retention.tier_mix_forecast(*read_snapshots_and_fans(spark, data_dir))


def weeks_until_dormant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected number of weeks until a fan becomes dormant, by tier and plan."""
    return retention.estimate_weeks_until_dormant(
        *read_snapshots_and_fans(spark, data_dir)
    )


def tag_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw signal row with its fan's cohort."""
    signals = read_input(spark, data_dir, "fan_signals").drop("arrived_at")
    return reports.tag_cohort(signals, read_input(spark, data_dir, "fans"))


def cohort_signal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly mean of each signal for the churn-labelled cohort and for all other fans."""
    return reports.compute_cohort_signal_trend(
        read_input(spark, data_dir, "fan_signals"), read_input(spark, data_dir, "fans")
    )


def season_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly raw attendance between the churn-labelled cohort and all other fans to check for divergence."""
    signals = read_input(spark, data_dir, "fan_signals")
    fans = read_input(spark, data_dir, "fans")
    return reviews.season_sanity_report(signals, fans, scratch_folder(spark, "report"))


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest week's tier distribution using only the office CSV exports, largest tier first."""
    snapshots = scan_snapshot_csv(spark, data_dir)
    return reviews.engagement_report(
        snapshots, scratch_folder(spark, "report")
    ).orderBy("list_position")
