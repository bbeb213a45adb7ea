"""SQL implementations of the storage queries."""

from fanpulse.queries.common_sql import KNOWN_FAN_SNAPSHOTS, LAST_WEEK, STORED_SNAPSHOTS

_IS_NUMERIC = r"regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
_IS_INTEGER = _IS_NUMERIC + " AND try_cast({0} AS DOUBLE) % 1 = 0"
_PARSERS = {
    "text": "{0}",
    "bigint": f"CASE WHEN {_IS_INTEGER} THEN try_cast(try_cast({{0}} AS DECIMAL(38, 0)) AS BIGINT) END",
    "int": f"CASE WHEN {_IS_INTEGER} THEN try_cast(try_cast({{0}} AS DECIMAL(38, 0)) AS INT) END",
    "number": f"CASE WHEN {_IS_NUMERIC} THEN try_cast({{0}} AS DOUBLE) END",
    "flag": "CASE WHEN lower({0}) IN ('true', 'false', '1', '0') THEN lower({0}) IN ('true', '1') END",
    "date": r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') THEN try_cast({0} AS DATE) END",
}


def _nan_to_null(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"


def _build_csv_scan_sql(file_pattern: str, **schema: str) -> str:
    raw_exprs = ", ".join(
        f"nullif(nullif(fields[list_position(header, '{c}')], ''), 'nan') AS raw_{c}"
        for c in schema
    )
    cast_exprs = ", ".join(
        f"{_PARSERS[dtype].format('raw_' + c)} AS {c}" for c, dtype in schema.items()
    )
    return f"""
    SELECT {", ".join(schema)} FROM (
        SELECT *, {cast_exprs} FROM (
            SELECT {raw_exprs} FROM (
                SELECT string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS fields
                FROM (
                    SELECT string_split(replace(file_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
                    FROM export_files WHERE file_name GLOB '{file_pattern}'
                )
            ) WHERE list_has_all(header, {list(schema)}) AND len(fields) = len(header)
        )
    ) WHERE {" AND ".join(f"(raw_{c} IS NULL OR {c} IS NOT NULL)" for c in schema)}
    """


SCAN_SNAPSHOT_CSV = _build_csv_scan_sql(
    "week_*.csv",
    fan_id="bigint",
    week="int",
    engagement_score="number",
    tier="text",
    at_risk="flag",
)

SCAN_FANS_CSV = _build_csv_scan_sql(
    "fans.csv",
    fan_id="bigint",
    tenure_years="int",
    plan_tier="text",
    baseline_engagement="number",
    is_planted_churn="flag",
    decline_start_week="int",
)

SCAN_METRIC_LOG = _build_csv_scan_sql(
    "metric_log.csv",
    subject_id="bigint",
    week_start_date="date",
    source="text",
    metric_name="text",
    value="number",
)

SCAN_TABLE = (
    "SELECT * REPLACE (coalesce(at_risk <> 0, false) AS at_risk) FROM stored_snapshots"
)

APPEND_TABLE = SCAN_TABLE

COERCE_FLAGS = "SELECT * REPLACE (coalesce(is_planted_churn <> 0, false) AS is_planted_churn) FROM fans"

REPLACE_TABLE = COERCE_FLAGS

UNION_HISTORY = f"""
SELECT *, 'stored' AS origin FROM ({SCAN_TABLE}) UNION ALL SELECT *, 'exported' FROM ({SCAN_SNAPSHOT_CSV})
"""

WRITE_SNAPSHOT_CSV = f"""
SELECT fan_id, week, {_nan_to_null("engagement_score")}, nullif(tier, '') AS tier, at_risk,
       printf('week_%02d', week) AS week_label
FROM ({SCAN_TABLE})
"""

CREATE_TABLES = """
SELECT 'fans' AS object_name, 'table' AS object_kind, count(*) AS n_rows,
       count(*) FILTER (is_planted_churn <> 0) AS n_true FROM fans
UNION ALL SELECT 'weekly_snapshots', 'table', count(*), count(*) FILTER (at_risk <> 0) FROM stored_snapshots
"""

PUBLISH_MART = f"""
{CREATE_TABLES}
UNION ALL SELECT 'v_engagement_trend', 'view', count(*), NULL FROM stored_snapshots
UNION ALL SELECT 'v_tier_by_plan', 'view', count(*), NULL FROM (SELECT DISTINCT week, plan_tier FROM {KNOWN_FAN_SNAPSHOTS})
UNION ALL SELECT 'v_at_risk_current', 'view', count(*), NULL FROM {STORED_SNAPSHOTS} WHERE flagged AND week = {LAST_WEEK}
"""

REGISTER_VIEWS = f"""
SELECT fan_id, engagement_score, s.tier, week,
       score - lag(score) OVER (PARTITION BY fan_id ORDER BY week) AS score_delta
FROM {STORED_SNAPSHOTS} s JOIN stored_snapshots USING (fan_id, week)
QUALIFY flagged AND week = {LAST_WEEK}
"""

APPEND_FAN_BATCHES = """
SELECT *, CASE WHEN outcome = 'appended' THEN n_rows ELSE 0 END AS n_appended FROM (
    SELECT batch_id,
           CASE WHEN count(fan_id) < count(*) THEN 'null_id'
                WHEN count(DISTINCT fan_id) < count(*) THEN 'repeated_in_batch'
                WHEN bool_or(fan_id IN (SELECT fan_id FROM fans)) THEN 'already_stored'
                WHEN min(first_batch) < batch_id THEN 'sent_before'
                ELSE 'appended' END AS outcome,
           count(*) AS n_rows
    FROM (SELECT *, min(batch_id) OVER (PARTITION BY fan_id) AS first_batch FROM fan_batches)
    GROUP BY batch_id
)
"""

UPSERT_FANS = f"""
SELECT fan_id, tenure_years, plan_tier, {_nan_to_null("baseline_engagement")},
       coalesce(is_planted_churn <> 0, false) AS is_planted_churn,
       {_nan_to_null("decline_start_week")},
       CASE WHEN row_id IS NULL THEN 'kept' WHEN fan_id IN (SELECT fan_id FROM fans) THEN 'replaced'
            ELSE 'inserted' END AS change_kind
FROM (SELECT * FROM fans UNION ALL BY NAME SELECT * FROM fan_batches)
WHERE fan_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fan_id ORDER BY sent_at DESC NULLS LAST, row_id DESC) = 1
"""

VALIDATE_SIGNALS = """
SELECT week,
       CASE WHEN fan_id IS NULL OR week IS NULL THEN 'missing_key'
            WHEN week NOT BETWEEN 1 AND 18 THEN 'week_out_of_season'
            WHEN fan_id NOT IN (SELECT fan_id FROM fans) THEN 'unknown_fan'
            WHEN coalesce(isnan(attendance_signal) OR isnan(digital_signal) OR isnan(purchase_signal), true)
                THEN 'missing_signal'
            WHEN attendance_signal NOT BETWEEN 0 AND 1 OR digital_signal NOT BETWEEN 0 AND 1
                OR purchase_signal NOT BETWEEN 0 AND 1 THEN 'signal_out_of_range'
            ELSE 'accepted' END AS verdict,
       count(*) AS n_rows, count(DISTINCT fan_id) AS n_fans
FROM fan_signals GROUP BY week, verdict
"""

DUPLICATE_KEYS = """
SELECT * FROM (
    SELECT 'fan_signals' AS table_name, fan_id || '|' || week AS key_text, count(*) AS n_rows,
           count(DISTINCT (attendance_signal, digital_signal, purchase_signal)) AS n_versions
    FROM fan_signals GROUP BY fan_id, week
    UNION ALL
    SELECT 'fan_batches', fan_id::VARCHAR, count(*),
           count(DISTINCT (tenure_years, plan_tier, baseline_engagement, is_planted_churn, decline_start_week))
    FROM fan_batches GROUP BY fan_id
    UNION ALL
    SELECT 'metric_log', subject_id || '|' || week_start_date || '|' || source || '|' || metric_name, count(*),
           count(DISTINCT [value])
    FROM metric_log GROUP BY subject_id, week_start_date, source, metric_name
) WHERE key_text IS NOT NULL AND n_rows > 1
"""

ORPHAN_SNAPSHOTS = f"{SCAN_TABLE} WHERE fan_id NOT IN (SELECT fan_id FROM fans)"

RECONCILE_AT_RISK = f"""
SELECT *, CASE WHEN n_stored = 0 THEN 'only_exported' WHEN n_exported = 0 THEN 'only_stored'
               WHEN n_stored = n_exported THEN 'match' ELSE 'count_differs' END AS verdict
FROM (
    SELECT fan_id, {_nan_to_null("engagement_score")}, tier,
           count(*) FILTER (origin = 'exported') AS n_exported, count(*) FILTER (origin = 'stored') AS n_stored
    FROM (SELECT * FROM ({UNION_HISTORY}) QUALIFY week = max(week) OVER (PARTITION BY origin))
    WHERE at_risk GROUP BY 1, 2, 3
)
"""
