"""SQL for the expected output of each streaming query after all input has been processed."""

from fanpulse.queries.common_sql import (
    KNOWN_FAN_SNAPSHOTS,
    STORED_SNAPSHOTS,
    build_churn_rule_sql,
)
from fanpulse.queries.feeds_sql import build_new_rows_sql
from fanpulse.queries.scoring_sql import SEASON_SNAPSHOTS, build_trailing_means_sql

STREAM_SNAPSHOTS = SEASON_SNAPSHOTS

STREAM_SIGNAL_AVERAGES = f"""
SELECT * RENAME (week AS last_week) FROM {build_trailing_means_sql()} SEMI JOIN (
    SELECT fan_id, max(week) AS week FROM fan_signals WHERE week BETWEEN 1 AND 18 GROUP BY fan_id
) USING (fan_id, week)
"""

STREAM_WEEK_COMPLETENESS = """
SELECT s.week, count(*) AS n_rows, count(*) FILTER (arrived_at > closes_at) AS n_late_rows,
       count(DISTINCT fan_id) AS n_fans,
       count(DISTINCT fan_id) - count(DISTINCT fan_id) FILTER (arrived_at <= closes_at) AS n_fans_only_late,
       greatest(max(epoch_us(arrived_at) - epoch_us(closes_at)) // 1000000, 0) AS max_late_seconds
FROM fan_signals s JOIN season_weeks w ON w.week = s.week GROUP BY s.week
"""

STREAM_DECLINE_ALERTS = f"""
SELECT fan_id, week, score AS engagement_score,
       lag(score, 3) OVER (PARTITION BY fan_id ORDER BY week) - score AS points_lost
FROM {build_churn_rule_sql(STORED_SNAPSHOTS)} QUALIFY is_declining
"""

STREAM_DASHBOARD = f"""
SELECT week, plan_tier, count(*) AS n_fans, avg(score) AS avg_engagement_score,
       count(*) FILTER (flagged) AS at_risk_count, count(*) FILTER (flagged AND labelled) AS true_positives,
       count(*) FILTER (labelled AND NOT flagged) AS false_negatives
FROM {KNOWN_FAN_SNAPSHOTS} GROUP BY week, plan_tier
"""


def _build_weekly_metrics_sql(predicate: str = "true") -> str:
    return f"""
    WITH used AS (
        SELECT DISTINCT subject_id, source, observed_at, reading,
               date_trunc('week', observed_at)::DATE AS week_start_date
        FROM feed_readings
        WHERE source IN ('search_interest', 'pageviews') AND observed_at IS NOT NULL AND reading IS NOT NULL
          AND {predicate}
    )
    SELECT subject_id, week_start_date, source,
           CASE source WHEN 'pageviews' THEN 'pageview_count' ELSE 'search_interest_score' END AS metric_name,
           CASE source WHEN 'pageviews' THEN sum(reading) ELSE trunc(avg(reading)) END::DOUBLE AS value,
           count(*) AS n_readings
    FROM used WHERE week_start_date < (SELECT max(week_start_date) FROM used)
    GROUP BY subject_id, week_start_date, source
    """


STREAM_WEEKLY_METRICS = _build_weekly_metrics_sql()

STREAM_SETTLED_METRICS = f"""
{_build_weekly_metrics_sql("observed_at <= arrived_at")} HAVING week_start_date + 7 + 28 <= (SELECT max(observed_at) FROM used)
"""

STREAM_FEED_INGEST = f"""
SELECT subject_id, week_start_date, source, metric_name, value, payload_id FROM {build_new_rows_sql("payload_id")}
"""
