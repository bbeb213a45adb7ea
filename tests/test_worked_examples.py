"""Query tests on small input tables, with hand-calculated expected rows given as literals."""

from datetime import date, datetime
from math import inf, nan, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from fanpulse import schemas
from fanpulse.cli import QUERIES
from tests.support import assert_rows

CHURN, OTHERS = "Planted Churn", "Everyone Else"
JAN_5, JAN_12, JAN_19 = (date(2026, 1, day) for day in (5, 12, 19))


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on tables passed by keyword. Omitted trailing columns default to null."""

    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            schema = schemas.INPUTS[table_name]
            records = [dict(zip(schema.names, row)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(schema)),
                tmp_path / f"{table_name}.parquet",
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def fan(fan_id, plan="club", label=0, onset=None):
    return fan_id, 1, plan, 0.5, label, onset


def make_score_rows(fan_id, scores_by_week):
    return [(fan_id, week, score) for week, score in scores_by_week.items()]


def make_tier_rows(fan_id, tiers_by_week):
    return [(fan_id, week, None, tier) for week, tier in tiers_by_week.items()]


def make_flag_rows(fan_id, flags_by_week):
    return [(fan_id, week, None, None, flag) for week, flag in flags_by_week.items()]


def test_risk_episodes(query):
    weekly_rows = [(1, 9.0, 1), (2, 7.0, 2), (3, 1.0, None), (4, nan, 1), (6, 5.0, 1)]
    assert_rows(
        query(
            "risk_episodes",
            stored_snapshots=[
                (1, week, score, None, flag) for week, score, flag in weekly_rows
            ],
        ),
        [
            (1, 1, 1, 2, 2, 7.0, "cleared"),
            (1, 2, 4, 4, 1, None, "unobserved"),
            (1, 3, 6, 6, 1, 5.0, "open"),
        ],
    )


def test_at_risk_list_changes(query):
    rows = [
        (1, 4, 9.0, 1),
        (1, 5, inf, 1),
        (2, 3, 8.0, 1),
        (2, 5, 7.0, 1),
        (3, 4, 6.0, 1),
        (3, 5, 6.0, None),
    ]
    rows += [(4, 4, 5.0, 1), (5, 5, 4.0, 0)]
    assert_rows(
        query(
            "at_risk_list_changes",
            stored_snapshots=[(*row[:3], None, row[3]) for row in rows],
        ),
        [
            (1, "stayed", 9.0, None),
            (2, "joined", None, 7.0),
            (3, "cleared", 6.0, 6.0),
            (4, "unobserved", 5.0, None),
        ],
    )


def test_unflagged_survival(query):
    snapshot_rows = (
        make_flag_rows(1, {1: 0, 2: 1, 3: 1})
        + make_flag_rows(2, {3: 0, 4: None})
        + make_flag_rows(3, {1: 0, 4: 1})
    )
    snapshot_rows += (
        make_flag_rows(4, {1: 0, 5: 0})
        + make_flag_rows(5, {2: 1})
        + make_flag_rows(99, {1: 1})
    )
    assert_rows(
        query(
            "unflagged_survival",
            stored_snapshots=snapshot_rows,
            fans=[*map(fan, (1, 2, 3, 4, 6)), fan(5, None)],
        ),
        [
            ("club", 2, 4, 1, 1, 0.75),
            ("club", 4, 2, 1, 0, 0.375),
            ("club", 5, 1, 0, 1, 0.375),
            (None, 1, 1, 1, 0, 0.0),
        ],
    )


def test_score_trend_volatility(query):
    assert_rows(
        query(
            "score_trend_volatility",
            stored_snapshots=make_score_rows(
                1, {1: 10.0, 2: nan, 3: 20.0, 7: 20.0, 13: None}
            ),
        ),
        [
            (1, 1, 1, 10.0, None, None),
            (1, 2, 1, 10.0, None, None),
            (1, 3, 2, 15.0, 5.0, sqrt(50)),
            (1, 7, 2, 20.0, 0.0, 0.0),
            (1, 13, 0, None, None, None),
        ],
    )


TIER_TRANSITION_ROWS = [
    *make_tier_rows(1, {1: "Engaged", 2: "Engaged"}),
    *make_tier_rows(2, {1: "Engaged", 2: "Cooling"}),
    *make_tier_rows(3, {0: "Engaged", 2: "Dormant"}),
    *make_tier_rows(4, {1: "Engaged", 2: "dormant"}),
    *make_tier_rows(5, {1: None, 2: "Engaged"}),
]


def test_tier_transitions(query):
    transitions_df = query("tier_transitions", stored_snapshots=TIER_TRANSITION_ROWS)
    assert_rows(
        transitions_df,
        [(2, "Engaged", "Engaged", 1, 0.5), (2, "Engaged", "Cooling", 1, 0.5)],
    )


def test_tier_mix_forecast(query):
    forecast_df = query(
        "tier_mix_forecast",
        stored_snapshots=TIER_TRANSITION_ROWS,
        fans=[fan(fan_id, None) for fan_id in range(1, 6)],
    )
    expected_mixes = {
        0: (1.0, 1.0, 2.0, 0.0),
        1: (1.0, 2.0, 1.0, 0.0),
        2: (1.0, 2.5, 0.5, 0.0),
    }
    tiers = "Dormant", "Cooling", "Engaged", "Super Fan"
    assert forecast_df.count() == 19 * 4
    assert_rows(
        forecast_df.where("weeks_ahead <= 2"),
        [
            (None, horizon, *tier_count)
            for horizon, mix in expected_mixes.items()
            for tier_count in zip(tiers, mix)
        ],
    )


def test_dashboard_confusion(query):
    rows = [
        (1, 1, None, None, 1),
        (1, 2, None, None, None),
        (2, 1, None, "Cooling", 3),
        (99, 1, None, None, 1),
    ]
    cube_df = query(
        "dashboard_confusion",
        stored_snapshots=rows,
        fans=[fan(1, None, 1, 9.0), fan(2, "club", None)],
    )
    assert cube_df.count() == 1 + 2 + 2 + 2 + 3 + 3 + 2 + 3
    assert_rows(
        cube_df.where("all_tiers").drop("all_tiers", "tier"),
        [
            (True, True, None, None, 1, 1, 1),
            (True, False, None, None, 1, 0, 1),
            (True, False, None, "club", 0, 1, 0),
            (False, True, 1, None, 1, 1, 0),
            (False, True, 2, None, 0, 0, 1),
            (False, False, 1, None, 1, 0, 0),
            (False, False, 1, "club", 0, 1, 0),
            (False, False, 2, None, 0, 0, 1),
        ],
    )


# In week 4 the scores are 5, 10, 10, 60 and 90, so the 25th and the 50th percentile are both 10.
DECLINING_SCORES = [
    *make_score_rows(1, {1: 40.0, 2: 30.0, 3: 20.0, 4: 10.0}),
    *make_score_rows(2, {1: 90.0, 2: 80.0, 3: 70.0, 4: 60.0}),
    *make_score_rows(3, {1: 50.0, 3: 30.0, 4: 10.0}),
    *make_score_rows(4, {4: nan}),
    *make_score_rows(98, {4: 90.0}),
    *make_score_rows(99, {4: 5.0}),
]
DECLINING_FANS = [
    fan(1, label=1, onset=4.0),
    fan(2, label=1, onset=nan),
    fan(3, label=None),
    fan(4),
]


def test_gate_decomposition(query):
    gates_df = query(
        "gate_decomposition", stored_snapshots=DECLINING_SCORES, fans=DECLINING_FANS
    ).where("week >= 3")
    expected = [
        (3, CHURN, 2, 0, 1, 0),
        (3, OTHERS, 1, 0, 0, 0),
        (4, CHURN, 2, 2, 1, 1),
        (4, OTHERS, 2, 0, 1, 0),
    ]
    assert_rows(gates_df, expected)


def test_cohort_score_change(query):
    assert_rows(
        query(
            "cohort_score_change",
            stored_snapshots=[*DECLINING_SCORES, (1, 5, 10.0), (2, 5, 65.0)],
            fans=DECLINING_FANS,
        ),
        [
            (1, CHURN, 2, 0, 0, None),
            (1, OTHERS, 1, 0, 0, None),
            *[(week, CHURN, 2, 2, 2, -10.0) for week in (2, 3, 4)],
            (3, OTHERS, 1, 1, 1, -20.0),
            (4, OTHERS, 2, 1, 1, -20.0),
            (5, CHURN, 2, 2, 0, 2.5),
        ],
    )


def test_churn_rule_sweep(query):
    metrics = {
        row[:2]: row[2:]
        for row in query(
            "churn_rule_sweep", stored_snapshots=DECLINING_SCORES, fans=DECLINING_FANS
        ).collect()
    }
    assert len(metrics) == 24
    assert metrics[0, 100] == pytest.approx((1, 10, 0, 1 / 11, 1.0, 1 / 6, False))
    assert metrics[2, 25] == pytest.approx((1, 1, 0, 0.5, 1.0, 2 / 3, False))
    assert metrics[3, 10] == metrics[4, 100] == (0, 0, 1, 0.0, 0.0, 0.0, False)
    assert (metrics[3, 25], metrics[3, 50]) == (
        (1, 0, 0, 1.0, 1.0, 1.0, True),
        (1, 0, 0, 1.0, 1.0, 1.0, False),
    )


def test_precision_recall_curve(query):
    curve_df = query(
        "precision_recall_curve", stored_snapshots=DECLINING_SCORES, fans=DECLINING_FANS
    )
    assert_rows(curve_df, [(10.0, 2, 1, 0.5, 1.0), (60.0, 3, 1, 1 / 3, 1.0)])


def test_detection_delay(query):
    fans = [
        fan(1, label=1, onset=2.5),
        fan(2, label=2, onset=1.0),
        fan(3, label=1, onset=nan),
        fan(4, onset=1.0),
    ]
    fans.append(fan(5, label=1, onset=4.0))
    snapshot_rows = (
        make_flag_rows(1, {2: 1, 3: None, 4: 1, 6: 1})
        + make_flag_rows(5, {4: 1})
        + make_flag_rows(3, {6: 1})
    )
    assert_rows(
        query("detection_delay", stored_snapshots=snapshot_rows, fans=fans),
        [
            (1, 2.5, 4, 1.5, 1, 2, True),
            (2, 1.0, None, None, 0, 0, False),
            (5, 4.0, 4, 0.0, 0, 1, False),
        ],
    )


def test_score_window_sweep(query):
    # Fan 1's rolling means are 1, 1/3, 1/6 and 1/10, so each week it drops below another of the three steady fans.
    levels = [(1, week, 1.0 if week == 1 else 0.0) for week in range(1, 5)] + [
        (2, 1, 0.5),
        (3, 1, 0.2),
        (4, 1, 0.15),
    ]
    signals = [(fan_id, week, level, level, level) for fan_id, week, level in levels]
    sweep_df = query(
        "score_window_sweep",
        fan_signals=signals,
        fans=[fan(1, label=1, onset=4.0), fan(2)],
    )
    expected = [
        (
            window,
            week,
            *((1, 1, 1, 1.0) if week == 4 else (0, int(4 < week < 4 + window), 0, 0.0)),
        )
        for window in (4, 6, 8)
        for week in range(1, 19)
    ]
    assert_rows(sweep_df, expected)


REVENUE_SNAPSHOTS = [
    (1, 1, 80.0, "Super Fan", 0),
    (1, 2, 30.0, "Cooling", 1),
    (2, 1, 10.0, "Dormant", None),
    (2, 2, 30.0, "Cooling", 1),
    (3, 1, 60.0, "Engaged", 0),
    (3, 2, 1.0, "At Risk", 1),
    (4, 2, nan, "Cooling", 1),
    (5, 2, 9.0, "Dormant", 1),
    (99, 2, 1.0, "Engaged", 1),
]
PLAN_HOLDERS = [
    fan(1, "standard"),
    fan(2, "standard"),
    fan(3, "premium"),
    fan(4, "standard"),
    fan(5, "club"),
]


def test_clv_totals(query):
    assert_rows(
        query("clv_totals", stored_snapshots=REVENUE_SNAPSHOTS, fans=PLAN_HOLDERS),
        [
            (1, 47_000.0, 0.0, 3, 0),
            (2, 9750.0, 9750.0, 4, 1),
            (None, 56_750.0, 9750.0, 7, 1),
        ],
    )


def test_at_risk_value_list(query):
    assert_rows(
        query(
            "at_risk_value_list", stored_snapshots=REVENUE_SNAPSHOTS, fans=PLAN_HOLDERS
        ),
        [
            (5, "club", "Dormant", 9.0, 3750.0, 1, 3750.0, 15 / 39),
            (1, "standard", "Cooling", 30.0, 2000.0, 2, 5750.0, 23 / 39),
            (2, "standard", "Cooling", 30.0, 2000.0, 3, 7750.0, 31 / 39),
            (4, "standard", "Cooling", None, 2000.0, 4, 9750.0, 1.0),
            (3, "premium", "At Risk", 1.0, None, 5, 9750.0, 1.0),
        ],
    )


def test_clv_weekly_bridge(query):
    bridge_df = query(
        "clv_weekly_bridge",
        stored_snapshots=[*REVENUE_SNAPSHOTS, (1, 4, 1.0, "Engaged", 0)],
        fans=PLAN_HOLDERS,
    )
    assert_rows(bridge_df, [(2, 47_000.0, 5750.0, 30_000.0, 1000.0, 14_000.0, 9750.0)])


def test_duplicate_keys(query):
    signals = [
        (1, 2, nan),
        (1, 2, nan),
        (1, 2, None),
        (1, 3, 0.5),
        (None, 2, 0.5),
        (None, 2, 0.5),
    ]
    batches = [
        (*fan(7), row_id, row_id, datetime(2025, 9, row_id)) for row_id in (1, 2)
    ]
    metric_rows = [
        (1, JAN_5, "s", "m", 1.0),
        (1, JAN_5, "s", "m", 2.0),
        (1, JAN_5, "S", "m", 1.0),
    ]
    assert_rows(
        query(
            "duplicate_keys",
            fan_signals=signals,
            fan_batches=batches,
            metric_log=metric_rows,
        ),
        [
            ("fan_signals", "1|2", 3, 2),
            ("fan_batches", "7", 2, 1),
            ("metric_log", "1|2026-01-05|s|m", 2, 2),
        ],
    )


def test_orphan_snapshots(query):
    orphans_df = query(
        "orphan_snapshots",
        stored_snapshots=[(1, 1), (2, 1), (2, 3, 5.0, "nan", -1)],
        fans=[(1,)],
    )
    assert_rows(orphans_df, [(2, 1, None, None, False), (2, 3, 5.0, "nan", True)])


def test_reconcile_at_risk(query):
    csv_lines = [
        "fan_id,week,engagement_score,tier,at_risk",
        "1,9,nan,,TRUE",
        "2,9,5,a,1",
        "2,9.0,5.0,a,1",
        "3,9,6,a,1",
    ]
    export_file = (
        1,
        "north",
        "week_09.csv",
        "\n".join([*csv_lines, "4,8,1,a,1", "5,9,1,a,0"]),
    )
    snapshot_rows = [
        (1, 7, nan, None, 1),
        (2, 7, 5.0, "a", 1),
        (3, 7, 6.5, "a", 1),
        (4, 6, 1.0, "a", 1),
    ]
    assert_rows(
        query(
            "reconcile_at_risk",
            export_files=[export_file],
            stored_snapshots=snapshot_rows,
        ),
        [
            (1, None, None, 1, 1, "match"),
            (2, 5.0, "a", 2, 1, "count_differs"),
            (3, 6.0, "a", 1, 0, "only_exported"),
            (3, 6.5, "a", 0, 1, "only_stored"),
        ],
    )


def test_population_summary(query):
    fans = [fan(1, label=2), fan(2, label=None), fan(3)]
    signals = [(1, 1), (1, 1), (None, 1), (99, None)]
    summary_df = query(
        "population_summary", fans=fans, fan_signals=signals, stored_snapshots=[]
    )
    assert_rows(summary_df, [(3, 1, 4, 2, 2, 0, None)])


# Mock feed responses as (subject, source, payload), all with the same fetch timestamp.
FEED_RESPONSES = [
    (1, "pageviews", "{"),
    (1, "pageviews", '{"items": [{"views": 3}]}'),
    (1, "pageviews", "{"),
    (1, "event_demand", "{}"),
    (1, "event_demand", '{"events": []}'),
    (2, "pageviews", "{}"),
    (2, "weather", "{}"),
]
FEED_TABLES = {
    "feed_payloads": [
        (payload_id, subject, JAN_5, source, datetime(2026, 1, 12), 200, payload)
        for payload_id, (subject, source, payload) in enumerate(FEED_RESPONSES)
    ],
    "metric_log": [
        (2, JAN_5, "pageviews", None, None),
        (1, JAN_12, "pageviews", "pageview_count", 1.0),
    ],
}


def test_pending_sources(query):
    pending = [(1, "pageviews", 3), (1, "event_demand", 2), (1, "search_interest", 0)]
    pending += [(2, "event_demand", 0), (2, "search_interest", 0)]
    expected = [
        (subject, JAN_5, source, n_payloads, "20260105", "20260111")
        for subject, source, n_payloads in pending
    ]
    assert_rows(query("pending_sources", **FEED_TABLES), expected)


def test_feed_attempt_outcomes(query):
    outcomes_df = query("feed_attempt_outcomes", **FEED_TABLES)
    assert_rows(
        outcomes_df,
        [(JAN_5, "pageviews", 1, 2, 1, 0), (JAN_5, "event_demand", 2, 0, 0, 1)],
    )


def test_metric_log_gaps(query):
    days = [date(2025, 12, 21), JAN_12, JAN_12, date(2026, 1, 20), None]
    metric_rows = [
        *[(1, day, "s") for day in days],
        (1, JAN_5, "other"),
        (None, JAN_5, "s"),
    ]
    assert_rows(
        query("metric_log_gaps", metric_log=metric_rows),
        [(1, "s", date(2025, 12, 22), JAN_5, 3)],
    )


METRIC_LOG_ROWS = [
    *[
        (1, JAN_5, "pageviews", "pageview_count", value)
        for value in (10.0, 10.0, 40.0, nan)
    ],
    (1, JAN_5, "event_demand", "listing_count", 7.0),
    (1, JAN_12, None, "pageview_count", 30.0),
    (1, date(2026, 1, 26), "pageviews", "pageview_count", 5.0),
    (None, JAN_5, "pageviews", "pageview_count", 1.0),
]


def test_weekly_metrics_wide(query):
    assert_rows(
        query("weekly_metrics_wide", metric_log=METRIC_LOG_ROWS),
        [
            (1, JAN_5, 2, None, None, None, 20.0, None),
            (1, JAN_12, 0, None, None, None, 30.0, 1.5),
            (1, date(2026, 1, 26), 1, None, None, None, 5.0, None),
        ],
    )


def test_normalize_metrics_keeps_every_source_and_metric(query):
    normalized_df = query("normalize_metrics", metric_log=METRIC_LOG_ROWS)
    assert normalized_df.columns == schemas.METRICS.names
    assert_rows(
        normalized_df,
        [
            (1, JAN_5, "pageviews", "pageview_count", 20.0),
            METRIC_LOG_ROWS[4],
            METRIC_LOG_ROWS[6],
        ],
    )


def test_engagement_market_correlation(query):
    week_starts = JAN_5, JAN_12, JAN_19
    series = {
        "mixed": (1.0, 3.0, 2.0),
        "flat": (4.0, 4.0, 4.0),
        "short": (1.0, nan, 2.0),
    }
    assert_rows(
        query(
            "engagement_market_correlation",
            metric_log=[
                (1, day, "s", name, value)
                for name in series
                for day, value in zip(week_starts, series[name])
            ],
            fan_signals=[
                (1, 1, 0.0),
                (None, 1, 0.2),
                (1, 2, 0.2),
                (1, 2, nan),
                (1, 3, 0.3),
            ],
            season_weeks=list(enumerate(week_starts, 1)),
        ),
        [
            (1, "s", "mixed", 3, 0.5),
            (1, "s", "flat", 3, None),
            (1, "s", "short", 2, None),
        ],
    )


# Fan 1 lapses for a year and returns, fan 2 gets a refund, and fan 3 has a null plan and is the only fan in its cohort.
RENEWALS = [
    (1, 2020, "club", 100.0, "Engaged", 0, False),
    (1, 2022, "standard", 40.0, "Dormant", 1, True),
    (1, 2023, "standard", nan, None, None, True),
    (2, 2020, "club", 200.0, "Engaged", None, True),
    (2, 2021, "club", -30.0, "Cooling", 2, False),
    (3, 2021, None, 10.0, "Engaged", 0, False),
]


def test_clv_backtest(query):
    assert_rows(
        query("clv_backtest", renewals=RENEWALS),
        [
            (2020, "club", "Engaged", False, 3, 2, 0.5, 75_000.0, 1.5, 5.0, 5 / 75_000),
            (2021, "club", "Cooling", True, 2, 1, 0.0, 15_000.0, 0.0, 0.0, 0.0),
            (2022, "standard", "Dormant", True, 1, 1, 1.0, 500.0, 1.0, 0.0, 0.0),
        ],
    )


def test_cohort_retention(query):
    assert_rows(
        query("cohort_retention", renewals=RENEWALS),
        [
            (2020, "club", 2020, 2, 2, 2, 1.0, 300.0, 150.0),
            (2020, "club", 2021, 2, 1, 1, 0.5, -30.0, 135.0),
            (2020, "club", 2022, 2, 1, 0, 0.0, 40.0, 155.0),
            (2020, "club", 2023, 2, 1, 0, 0.0, 0.0, 155.0),
            (2021, None, 2021, 1, 1, 1, 1.0, 10.0, 10.0),
            (2021, None, 2022, 1, 0, 0, 0.0, 0.0, 10.0),
            (2021, None, 2023, 1, 0, 0, 0.0, 0.0, 10.0),
        ],
    )
