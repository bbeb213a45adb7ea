"""Transform raw feed responses into weekly metrics, loading each source once per subject and week.

Responses are deduplicated with an aggregation rather than a window, so a subject with many retries is
partially aggregated before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bool_or,
    col,
    count_distinct,
    count_if,
    create_map,
    exists,
    explode,
    inline,
    lit,
    min_by,
    struct,
    transform,
    try_divide,
    when,
)

from fanpulse.functions.cleaning import to_boolean, truncate
from fanpulse.functions.columns import as_column, evaluate_once
from fanpulse.functions.periods import compact_date, week_end
from fanpulse.operators.joins import join_lookup
from fanpulse.sources.payloads import DEMAND, PAGEVIEWS, SEARCH, SOURCES, parse_payloads
from fanpulse.workspace import materialize

LOAD_KEY = ["subject_id", "week_start_date", "source"]
FETCH_ORDER = ("fetched_at", "payload_id")


def metric_entries(metrics: Mapping[str, Column]) -> Column:
    """Build an array of (``metric_name``, ``value``) structs, sorted by name, to explode into long format."""
    return array(
        *[
            struct(
                lit(name).alias("metric_name"),
                metrics[name].cast("double").alias("value"),
            )
            for name in sorted(metrics)
        ]
    )


def normalize_metrics(wide_df: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Unpivot metric columns into one row per metric, so that adding a metric needs no schema change."""
    id_cols = [name for name in wide_df.columns if name not in metric_names]
    return wide_df.select(
        *id_cols, inline(metric_entries({name: col(name) for name in metric_names}))
    )


def typed_records() -> Column:
    """Extract the numeric fields of parsed demand or pageview records. Only the invalid fields are null."""
    is_demand = col("source") == DEMAND
    is_pageviews = col("source") == PAGEVIEWS
    return transform(
        "records",
        lambda record, index: struct(
            (index + 1).alias("record_no"),
            when(is_demand, record["score"]).alias("score"),
            when(is_demand, record["popularity"]).alias("popularity"),
            when(is_pageviews, record["whole_views"]).alias("views"),
        ),
    )


def _sum(values: Column, finish: Callable[[Column], Column] | None = None) -> Column:
    """Sum a numeric array and apply ``finish`` once to the result. The sum is null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x, finish)


def _mean(values: Column, finish: Callable[[Column], Column] = as_column) -> Column:
    return _sum(values, lambda total: finish(try_divide(total, array_size(values))))


def summarize_payloads(
    payloads: DataFrame, sources: tuple[str, ...] = SOURCES
) -> DataFrame:
    """Return one row per payload with a ``succeeded`` flag and its ``metrics`` (null if there are none).

    One invalid record fails the whole payload, because a partial mean or sum would look like a valid metric.
    Empty payloads are handled per source: demand succeeds with no metrics, page views are 0, and search fails.
    """
    source = col("source")
    records = col("records")
    interests = col("interests")
    demand_metrics = {
        "avg_event_score": _mean(records["score"]),
        "avg_event_popularity": _mean(records["popularity"]),
    }
    metrics = (
        when(
            source == DEMAND,
            when(array_size(records) > 0, metric_entries(demand_metrics)),
        )
        .when(
            source == PAGEVIEWS,
            metric_entries({"pageview_count": _sum(records["views"])}),
        )
        .when(
            source == SEARCH,
            metric_entries({"search_interest_score": _mean(interests, truncate)}),
        )
    )
    succeeded = col("is_readable") & ~to_boolean(
        exists("figures", lambda metric: metric["value"].isNull())
    )
    return (
        parse_payloads(payloads, sources)
        .withColumn(
            "interests",
            F.filter(records, lambda record: record["has_interest"])["interest"],
        )
        .withColumn("figures", evaluate_once(metrics))
        .select(
            "payload_id",
            *LOAD_KEY,
            "fetched_at",
            succeeded.alias("succeeded"),
            when(succeeded, col("figures")).alias("metrics"),
        )
    )


def metric_rows(summaries: DataFrame) -> DataFrame:
    """Explode payload summaries, or the output of ``select_new_loads``, into one row per metric."""
    return summaries.select("payload_id", *LOAD_KEY, inline("metrics"))


def loaded_sources(metric_log: DataFrame) -> DataFrame:
    """Return the distinct non-null (subject, week, source) keys in the metric log."""
    return metric_log.select(*LOAD_KEY).dropna().distinct()


def select_new_loads(
    summaries: DataFrame, metric_log: DataFrame, order_cols: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return one row per subject, week and source that has payloads but is not yet in the metric log.

    ``any_succeeded`` is true if any payload for the key succeeded. ``payload_id``, ``fetched_at`` and ``metrics``
    come from the first payload with metrics, ordered by ``order_cols``, and are null if there is none.
    """
    sort_key = when(col("metrics").isNotNull(), struct(*order_cols))
    return (
        summaries.groupBy(*LOAD_KEY)
        .agg(
            bool_or("succeeded").alias("any_succeeded"),
            min_by(struct("payload_id", "fetched_at", "metrics"), sort_key).alias(
                "first"
            ),
        )
        .select(*LOAD_KEY, "any_succeeded", "first.*")
        .join(loaded_sources(metric_log), LOAD_KEY, "left_anti")
    )


def explode_sources(requests: DataFrame) -> DataFrame:
    return requests.withColumn("source", explode(lit(list(SOURCES))))


def pending_sources(payloads: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Return the pending loads with the number of payloads received and the date range to request."""
    payload_counts = create_map(
        *[
            expr
            for name in SOURCES
            for expr in (lit(name), count_if(col("source") == name))
        ]
    )
    return (
        payloads.groupBy("subject_id", "week_start_date")
        .agg(payload_counts.alias("landed"))
        .select(
            "subject_id",
            "week_start_date",
            explode("landed").alias("source", "n_payloads"),
        )
        .join(loaded_sources(metric_log), LOAD_KEY, "left_anti")
        .withColumns(
            {
                "range_start": compact_date("week_start_date"),
                "range_end": compact_date(week_end("week_start_date")),
            }
        )
    )


def count_attempt_outcomes(payloads: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Replay requests in fetch order and count the pulled, skipped and failed attempts per week and source."""
    summaries = materialize(summarize_payloads(payloads))
    loaded_fetch_key = when(col("payload_id").isNotNull(), struct(*FETCH_ORDER))
    new_loads = select_new_loads(summaries, metric_log).select(
        *LOAD_KEY, lit(True).alias("was_due"), loaded_fetch_key.alias("loader")
    )

    was_due = to_boolean("was_due")
    never_loaded = col("loader").isNull()
    was_attempted = was_due & (never_loaded | (struct(*FETCH_ORDER) <= col("loader")))
    return (
        join_lookup(summaries.drop("metrics"), materialize(new_loads), LOAD_KEY, "left")
        .groupBy("week_start_date", "source")
        .agg(
            count_if(was_attempted & col("succeeded")).alias("n_pulled"),
            count_if(~was_attempted).alias("n_skipped"),
            count_if(was_attempted & ~col("succeeded")).alias("n_failed"),
            count_distinct(when(was_due & never_loaded, col("subject_id"))).alias(
                "n_still_pending"
            ),
        )
    )
