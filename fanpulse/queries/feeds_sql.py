"""SQL implementations of the feed queries."""

from fanpulse.queries.storage_sql import SCAN_METRIC_LOG

_SOURCES = "['event_demand', 'search_interest', 'pageviews']"
_LOAD_KEY = "subject_id, week_start_date, source"


def _build_json_number_sql(field: str) -> str:
    is_number = f"json_type(record, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(json_extract(record, '$.{field}') AS DOUBLE) END"


# Parseable payloads with their extracted ``records`` array.
_PARSED_PAYLOADS = f"""(
    SELECT *, json_extract(json_extract(body, path), '$[*]') AS records FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body,
               CASE source WHEN 'event_demand' THEN '$.events' WHEN 'pageviews' THEN '$.items'
                           ELSE '$.points' END AS path
        FROM feed_payloads WHERE source IN {_SOURCES} AND http_status < 400
    ) WHERE json_type(body) = 'OBJECT' AND coalesce(json_type(body, path), 'NULL') IN ('ARRAY', 'NULL')
)"""

_RECORDS = f"""(
    SELECT payload_id, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record FROM {_PARSED_PAYLOADS}
)"""

# Payloads that pass validation, with their aggregated metrics.
_SUCCESSFUL_PAYLOADS = f"""(
    SELECT payload_id, {_LOAD_KEY}, fetched_at,
           CASE WHEN source = 'event_demand' THEN avg({_build_json_number_sql("score")}) END AS avg_event_score,
           CASE WHEN source = 'event_demand' THEN avg({_build_json_number_sql("popularity")}) END AS avg_event_popularity,
           CASE WHEN source = 'search_interest' THEN trunc(avg({_build_json_number_sql("interest")})) END AS search_interest_score,
           CASE WHEN source = 'pageviews' THEN coalesce(sum({_build_json_number_sql("views")}), 0) END AS pageview_count
    FROM {_PARSED_PAYLOADS} LEFT JOIN {_RECORDS} USING (payload_id)
    GROUP BY payload_id, {_LOAD_KEY}, fetched_at
    HAVING CASE source
        WHEN 'event_demand' THEN count({_build_json_number_sql("score")} + {_build_json_number_sql("popularity")}) = count(record_no)
        WHEN 'pageviews' THEN count({_build_json_number_sql("views")}) = count(record_no)
        ELSE count({_build_json_number_sql("interest")}) = nullif(count(nullif(json_type(record, '$.interest'), 'NULL')), 0) END
)"""

_METRIC_ROWS = f"""(
    SELECT * FROM {_SUCCESSFUL_PAYLOADS}
    UNPIVOT (value FOR metric_name IN (avg_event_score, avg_event_popularity, search_interest_score, pageview_count))
)"""


def _build_rollup_sql(source: str) -> str:
    return f"SELECT payload_id, {_LOAD_KEY}, metric_name, value FROM {_METRIC_ROWS} WHERE source = '{source}'"


def build_new_rows_sql(order_by: str) -> str:
    """Build SQL for the metric rows of each unlogged load key, from the first payload by ``order_by`` that has any."""
    return f"""(
        SELECT * FROM {_METRIC_ROWS} ANTI JOIN metric_log USING ({_LOAD_KEY})
        QUALIFY rank() OVER (PARTITION BY {_LOAD_KEY} ORDER BY {order_by}) = 1
    )"""


_NEW_ROWS = build_new_rows_sql("fetched_at, payload_id")

EXTRACT_PAYLOAD = f"""
SELECT payload_id, record_no, source,
       CASE WHEN source = 'event_demand' THEN {_build_json_number_sql("score")} END AS score,
       CASE WHEN source = 'event_demand' THEN {_build_json_number_sql("popularity")} END AS popularity,
       CASE WHEN source = 'pageviews' AND json_type(record, '$.views') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(record, '$.views') AS BIGINT) END AS views
FROM {_RECORDS} JOIN feed_payloads USING (payload_id) WHERE source <> 'search_interest'
"""

EVENT_DEMAND_ROLLUP = _build_rollup_sql("event_demand")

SEARCH_INTEREST_ROLLUP = _build_rollup_sql("search_interest")

PAGEVIEW_ROLLUP = _build_rollup_sql("pageviews")

LOADED_SOURCES = f"""
SELECT DISTINCT {_LOAD_KEY} FROM metric_log
WHERE subject_id IS NOT NULL AND week_start_date IS NOT NULL AND source IS NOT NULL
"""


def _build_load_count_sql(relation: str) -> str:
    load_key_condition = "r.subject_id = d.subject_id AND r.week_start_date = d.week_start_date AND r.source = d.source"
    return f"(SELECT count(*) FROM {relation} r WHERE {load_key_condition})"


INGEST_WEEKLY_METRICS = f"""
SELECT *, CASE WHEN {_build_load_count_sql("metric_log")} > 0 OR {_build_load_count_sql("feed_payloads")} = 0 THEN 'skipped'
               WHEN {_build_load_count_sql(_SUCCESSFUL_PAYLOADS)} > 0 THEN 'pulled' ELSE 'failed' END AS status,
       {_build_load_count_sql(_NEW_ROWS)}::INT AS rows_appended
FROM (
    SELECT subject_id, (SELECT date_trunc('week', max(fetched_at))::DATE - 7 FROM feed_payloads) AS week_start_date,
           unnest({_SOURCES}) AS source
    FROM (SELECT DISTINCT subject_id FROM feed_payloads)
) d
"""

BACKFILL_METRIC_LOG = f"""
SELECT *, false AS is_new FROM metric_log UNION ALL SELECT {_LOAD_KEY}, metric_name, value, true FROM {_NEW_ROWS}
"""

APPEND_METRIC_LOG = f"SELECT * FROM metric_log UNION ALL {SCAN_METRIC_LOG}"

PENDING_SOURCES = f"""
SELECT *, {_build_load_count_sql("feed_payloads")} AS n_payloads, strftime(week_start_date, '%Y%m%d') AS range_start,
       strftime(week_start_date + 6, '%Y%m%d') AS range_end
FROM (SELECT *, unnest({_SOURCES}) AS source FROM (SELECT DISTINCT subject_id, week_start_date FROM feed_payloads)) d
WHERE {_build_load_count_sql("metric_log")} = 0
"""

FEED_ATTEMPT_OUTCOMES = f"""
WITH attempts AS (
    SELECT d.*, payload_id IN (SELECT payload_id FROM {_SUCCESSFUL_PAYLOADS}) AS succeeded,
           payload_id IN (SELECT payload_id FROM {_METRIC_ROWS}) AS loads, {_build_load_count_sql("metric_log")} > 0 AS logged
    FROM feed_payloads d WHERE source IN {_SOURCES}
), replayed AS (
    SELECT *, logged OR bool_or(loads) OVER (PARTITION BY {_LOAD_KEY}) AS done,
           logged OR count(*) FILTER (loads) OVER (
               PARTITION BY {_LOAD_KEY} ORDER BY fetched_at, payload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) > 0 AS skipped
    FROM attempts
)
SELECT week_start_date, source, count(*) FILTER (succeeded AND NOT skipped) AS n_pulled,
       count(*) FILTER (skipped) AS n_skipped, count(*) FILTER (NOT succeeded AND NOT skipped) AS n_failed,
       count(DISTINCT subject_id) FILTER (NOT done) AS n_still_pending
FROM replayed GROUP BY week_start_date, source
"""

COMPLETED_WEEK_BOUNDS = """
SELECT payload_id, date_trunc('week', fetched_at)::DATE - 7 AS completed_week_start,
       completed_week_start + 6 AS completed_week_end, week_start_date = completed_week_start AS is_on_schedule
FROM feed_payloads
"""

ISO_WEEK_START = """
SELECT subject_id, source, date_trunc('week', observed_at)::DATE AS week_start_date, count(*) AS n_readings
FROM feed_readings GROUP BY ALL
"""

METRIC_LOG_GAPS = f"""
WITH loaded AS (
    SELECT DISTINCT subject_id, source, date_trunc('week', week_start_date)::DATE AS monday FROM ({LOADED_SOURCES})
)
SELECT a.subject_id, a.source, a.monday + 7 AS first_missing, min(b.monday) - 7 AS last_missing,
       ((min(b.monday) - a.monday) // 7 - 1)::INT AS n_weeks
FROM loaded a JOIN loaded b ON b.subject_id = a.subject_id AND b.source = a.source AND b.monday > a.monday
GROUP BY a.subject_id, a.source, a.monday HAVING n_weeks > 0
"""

_METRICS = (
    "avg_event_score",
    "avg_event_popularity",
    "search_interest_score",
    "pageview_count",
)

WEEKLY_METRICS_WIDE = f"""
WITH wide AS (
    SELECT subject_id, week_start_date, count(DISTINCT source)::INT AS n_sources,
           {", ".join(f"avg(value) FILTER (isfinite(value) AND metric_name = '{name}') AS {name}" for name in _METRICS)}
    FROM metric_log WHERE subject_id IS NOT NULL AND week_start_date IS NOT NULL GROUP BY subject_id, week_start_date
)
SELECT w.*, w.pageview_count / nullif(p.pageview_count, 0) AS pageview_ratio
FROM wide w LEFT JOIN wide p ON p.subject_id = w.subject_id AND p.week_start_date = w.week_start_date - 7
"""

NORMALIZE_METRICS = f"""
SELECT {_LOAD_KEY}, metric_name, avg(value) AS value FROM metric_log
WHERE COLUMNS(*) IS NOT NULL AND isfinite(value) GROUP BY {_LOAD_KEY}, metric_name
"""

CONTINUE_CSV_METRIC_LOG = f"""
WITH kept AS (FROM metric_log UNION ALL BY NAME ({SCAN_METRIC_LOG}))
SELECT subject_id, week_start_date, nullif(nullif(source, ''), 'nan') AS source,
       nullif(nullif(metric_name, ''), 'nan') AS metric_name, CASE WHEN NOT isnan(value) THEN value END AS value
FROM kept
UNION ALL SELECT {_LOAD_KEY}, metric_name, value FROM {_NEW_ROWS} ANTI JOIN kept USING ({_LOAD_KEY})
"""

ENGAGEMENT_MARKET_CORRELATION = """
WITH attendance AS (
    SELECT week, avg(attendance_signal) AS x FROM fan_signals WHERE isfinite(attendance_signal) GROUP BY week
), metrics AS (
    SELECT subject_id, source, metric_name, week_start_date, avg(value) AS y FROM metric_log
    WHERE isfinite(value) AND subject_id IS NOT NULL AND source IS NOT NULL AND metric_name IS NOT NULL GROUP BY ALL
)
SELECT subject_id, source, metric_name, count(*)::INT AS n_weeks,
       CASE WHEN count(*) >= 3 AND max(x) - min(x) > 1e-12 AND max(y) - min(y) > 1e-12
            THEN corr(x, y) END AS correlation
FROM metrics JOIN season_weeks USING (week_start_date) JOIN attendance USING (week)
GROUP BY subject_id, source, metric_name
"""
