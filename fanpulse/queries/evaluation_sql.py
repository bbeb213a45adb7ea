"""DuckDB reference SQL for the evaluation queries."""

from fanpulse.queries.common_sql import (
    COHORT_EXPR,
    KNOWN_FAN_SNAPSHOTS,
    LAST_WEEK,
    STORED_SNAPSHOTS,
    build_churn_rule_sql,
)
from fanpulse.queries.reports_sql import SCORE_DELTA
from fanpulse.queries.scoring_sql import (
    SEASON_WEEK_RANGE,
    build_trailing_means_sql,
    build_scores_sql,
)
from fanpulse.queries.storage_sql import SCAN_FANS_CSV, SCAN_SNAPSHOT_CSV

_IS_POSITIVE = (
    "coalesce(is_planted_churn::INT <> 0 AND decline_start_week <= week, false)"
)
_RATES = """
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
    coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1
"""


def _build_confusion_matrix_sql(prediction: str, label: str) -> str:
    return f"""
    count(*) FILTER ({prediction} AND {label}) AS true_positives, count(*) FILTER ({prediction} AND NOT {label}) AS false_positives,
    count(*) FILTER (NOT {prediction} AND {label}) AS false_negatives
    """


GROUND_TRUTH = f"SELECT fan_id, week, labelled AS is_planted_churn, positive AS is_positive FROM {KNOWN_FAN_SNAPSHOTS}"

DETECTION_METRICS = f"""
SELECT *, {_RATES} FROM (
    SELECT week, count(*) FILTER (flagged) AS n_flagged, {_build_confusion_matrix_sql("flagged", "positive")} FROM {KNOWN_FAN_SNAPSHOTS} GROUP BY week
)
"""

SAFE_RATIO = f"""
SELECT week, tier, count(*) FILTER (flagged) AS n_flagged, count(*) FILTER (flagged AND positive) AS true_positives,
       coalesce(avg(positive::INT) FILTER (flagged), 0) AS "precision",
       avg(positive::INT) FILTER (flagged) AS precision_or_blank
FROM {KNOWN_FAN_SNAPSHOTS} GROUP BY week, tier
"""

DASHBOARD_CONFUSION = f"""
SELECT grouping(week) = 1 AS all_weeks, grouping(plan_tier) = 1 AS all_plans, grouping(tier) = 1 AS all_tiers,
       week, plan_tier, tier, {_build_confusion_matrix_sql("flagged", "labelled")}
FROM {KNOWN_FAN_SNAPSHOTS} GROUP BY CUBE (week, plan_tier, tier) HAVING count(*) > 0
"""

DASHBOARD_RATES = f"""
SELECT *, 2 * "precision" * recall / nullif("precision" + recall, 0) AS f1_score FROM (
    SELECT week, count(*) FILTER (s.flagged) AS at_risk_count, avg(labelled::INT) FILTER (k.flagged) AS "precision",
           avg(k.flagged::INT) FILTER (labelled) AS recall
    FROM {STORED_SNAPSHOTS} s LEFT JOIN {KNOWN_FAN_SNAPSHOTS} k USING (fan_id, week) GROUP BY ROLLUP (week)
)
"""

GATE_DECOMPOSITION = f"""
SELECT week, {COHORT_EXPR} AS cohort, count(*) AS n_fans, count(*) FILTER (is_declining) AS n_declining,
       count(*) FILTER (is_low) AS n_low, count(*) FILTER (at_risk) AS n_both
FROM {build_churn_rule_sql(STORED_SNAPSHOTS)} JOIN fans USING (fan_id) GROUP BY week, cohort
"""

COHORT_SCORE_CHANGE = f"""
SELECT week, {COHORT_EXPR} AS cohort, count(*) AS n_fans, count(score_delta) AS n_compared,
       count(*) FILTER (score_delta < 0) AS n_fallers, avg(score_delta) AS mean_change
FROM ({SCORE_DELTA}) JOIN fans USING (fan_id) GROUP BY week, cohort
"""

DETECTION_DELAY = f"""
SELECT f.fan_id, decline_start_week, min(week) FILTER (week >= decline_start_week) AS first_flag_week,
       first_flag_week - decline_start_week AS delay_weeks, count(*) FILTER (week < decline_start_week) AS flags_before,
       count(*) FILTER (week >= decline_start_week) AS flags_after,
       coalesce(max(week) = {LAST_WEEK}, false) AS flagged_now
FROM fans f LEFT JOIN {STORED_SNAPSHOTS} s ON s.fan_id = f.fan_id AND flagged
WHERE is_planted_churn <> 0 AND isfinite(decline_start_week) GROUP BY f.fan_id, decline_start_week
"""

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT score AS cutoff, count(*) OVER up_to AS n_selected,
       count(*) FILTER (positive) OVER up_to AS true_positives, true_positives / n_selected AS "precision",
       coalesce(true_positives / nullif(count(*) FILTER (positive) OVER (), 0), 0) AS recall
FROM {KNOWN_FAN_SNAPSHOTS} WHERE week = {LAST_WEEK} AND score IS NOT NULL
WINDOW up_to AS (ORDER BY score)
"""

CHURN_REVIEW = f"""
WITH final AS (
    SELECT fan_id, week, coalesce(at_risk, false) AS flagged FROM ({SCAN_SNAPSHOT_CSV})
    QUALIFY week = max(week) OVER ()
)
SELECT *, {_RATES} FROM (
    SELECT (SELECT max(week) FROM final) AS week, (SELECT count(*) FROM final WHERE flagged) AS n_listed,
           {_build_confusion_matrix_sql("flagged", "positive")}
    FROM (SELECT flagged, {_IS_POSITIVE} AS positive FROM final JOIN ({SCAN_FANS_CSV}) USING (fan_id))
)
"""


def _log_choose(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


ENRICHMENT_TEST = f"""
WITH draws AS (
    SELECT week, (SELECT count(*) FROM fans) AS population_size,
           (SELECT count(*) FROM fans WHERE is_planted_churn <> 0) AS n_labelled,
           n_flagged, true_positives AS observed_true_positives
    FROM ({DETECTION_METRICS})
), outcomes AS (
    SELECT *, unnest(generate_series(greatest(observed_true_positives, n_flagged + n_labelled - population_size),
                                     least(n_flagged, n_labelled))) AS hits
    FROM draws
)
SELECT week, population_size, n_labelled, n_flagged, observed_true_positives,
       n_flagged * n_labelled / population_size AS expected_true_positives_by_chance,
       CASE WHEN sum(chance) < 1e-300 THEN 0 ELSE least(sum(chance), 1) END AS p_value,
       observed_true_positives / nullif(expected_true_positives_by_chance, 0) AS lift
FROM (
    SELECT *, exp({_log_choose("n_labelled", "hits")}
                  + {_log_choose("population_size - n_labelled", "n_flagged - hits")}
                  - {_log_choose("population_size", "n_flagged")}) AS chance
    FROM outcomes
) GROUP BY week, population_size, n_labelled, n_flagged, observed_true_positives
"""

DETECTION_LIFT = f"""
SELECT *, "precision" / nullif(base_rate, 0) AS lift FROM (
    SELECT week, avg(positive::INT) FILTER (flagged) AS "precision",
           (SELECT count(*) FILTER (is_planted_churn <> 0) / count(*) FROM fans) AS base_rate
    FROM {KNOWN_FAN_SNAPSHOTS} GROUP BY week
)
"""

_RULE_SWEEP_UNION = " UNION ALL ".join(
    f"""SELECT {decline_weeks} AS decline_weeks, {percentile} AS risk_percentile, {_build_confusion_matrix_sql("at_risk", _IS_POSITIVE)}
    FROM {build_churn_rule_sql(STORED_SNAPSHOTS, decline_weeks, percentile / 100)} JOIN fans USING (fan_id)"""
    for decline_weeks in range(6)
    for percentile in (10, 25, 50, 100)
)
CHURN_RULE_SWEEP = f"""
SELECT *, row_number() OVER (ORDER BY f1 DESC, decline_weeks, risk_percentile) = 1 AS is_best
FROM (SELECT *, {_RATES} FROM ({_RULE_SWEEP_UNION}))
"""

_WINDOW_SWEEP_UNION = " UNION ALL ".join(
    f"""SELECT {window} AS window_weeks, week, count(*) FILTER (at_risk) AS n_flagged,
           count(*) FILTER ({_IS_POSITIVE}) AS n_positive, count(*) FILTER (at_risk AND {_IS_POSITIVE}) AS true_positives
    FROM {SEASON_WEEK_RANGE} LEFT JOIN (SELECT * FROM {build_churn_rule_sql(build_scores_sql(build_trailing_means_sql(window=window)))} JOIN fans USING (fan_id))
    USING (week) GROUP BY week""" for window in (4, 6, 8)
)
SCORE_WINDOW_SWEEP = f"""
SELECT *, coalesce(2 * true_positives / nullif(n_flagged + n_positive, 0), 0) AS f1 FROM ({_WINDOW_SWEEP_UNION})
"""
