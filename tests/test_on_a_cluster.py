"""Tests for queries that use scratch tables, run on a cluster with a shared mount and on a bare cluster."""

import json
import random
from datetime import date, datetime, timedelta
from importlib import import_module

import pyarrow.parquet as pq
import pytest

from fanpulse import schemas
from fanpulse.cli import QUERIES
from fanpulse.config import TIERS
from tests.support import assert_matches_sql

FANS = range(60)
WEEKS = range(1, 19)
PLANS = ("standard", "premium", "club")
ARRIVAL_TIME = datetime(2026, 1, 13)


def monday(week):
    return date(2025, 9, 1) + timedelta(weeks=week)


@pytest.fixture(scope="module")
def season_dir(frame, tmp_path_factory):
    rng = random.Random(1)
    fan_weeks = [(fan, week) for week in WEEKS for fan in FANS]
    fans = [
        (fan, 1 + fan % 7, PLANS[fan % 3], 0.5, int(fan % 4 == 0), 6.0) for fan in FANS
    ]
    snapshots = [
        (fan, week, rng.randrange(400) / 4, rng.choice(TIERS), int(fan % 5 == 0))
        for fan, week in fan_weeks
    ]
    log = [
        (1, monday(week), "pageviews", "pageview_count", float(rng.randrange(1000)))
        for week in WEEKS
    ]
    response = json.dumps({"items": [{"timestamp": "2026010500", "views": 310}]})

    def to_csv(name, rows):
        return "\n".join(
            ",".join(map(str, row)) for row in [schemas.INPUTS[name].names, *rows]
        )

    tables = {
        "fans": fans,
        "fan_signals": [
            (*key, *(rng.randrange(100) / 100 for _ in range(3)), ARRIVAL_TIME)
            for key in fan_weeks
        ],
        "stored_snapshots": [row for row in snapshots if row[1] < 18],
        "fan_batches": [
            (100, *fans[0][1:], 1, 1, ARRIVAL_TIME),
            (*fans[0], 2, 2, ARRIVAL_TIME),
        ],
        "export_files": [
            (1, "north", "fans.csv", to_csv("fans", fans)),
            (
                2,
                "north",
                "week_17.csv",
                to_csv("stored_snapshots", [row for row in snapshots if row[1] == 17]),
            ),
            (3, "north", "metric_log.csv", to_csv("metric_log", log[:2])),
            (4, "south", "fans.csv", None),
        ],
        "feed_payloads": [(1, 1, monday(18), "pageviews", ARRIVAL_TIME, 200, response)],
        "feed_readings": [],
        "metric_log": log[2:-1],
        "season_weeks": [(week, monday(week), ARRIVAL_TIME) for week in WEEKS],
        "renewals": [
            (fan, season, "club", 9.5, "Engaged", 0, True)
            for fan in FANS
            for season in (2023, 2024)
        ],
    }
    data_dir = tmp_path_factory.mktemp("season")
    for name, rows in tables.items():
        pq.write_table(
            frame(schemas.INPUTS[name], rows).toArrow(), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "append_metric_log",
        "append_fan_batches",
        "assemble_snapshot",
        "append_table",
        "at_risk_current",
        "at_risk_value_list",
        "backfill_metric_log",
        "churn_review",
        "churn_flags",
        "churn_rule_sweep",
        "cohort_retention",
        "continue_csv_metric_log",
        "create_tables",
        "engagement_market_correlation",
    ],
)
def test_query_matches_sql_with_scratch_on_shared_mount(
    spark, cluster_mount, season_dir, name
):
    query = QUERIES[name]
    sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
    assert_matches_sql(query(spark, season_dir), sql, season_dir)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("approx_engagement_scores", len(FANS) * len(WEEKS)),
        ("approx_risk_threshold", 17),
        ("audit_season_inputs", 1),
        ("behaviour_clusters", len(FANS)),
        ("churn_classifier", len(FANS)),
        ("churn_driver_odds", 7),
        ("cohort_rank_test", 17 * (len(PLANS) + 1)),
    ],
)
def test_query_returns_expected_row_count_with_scratch_on_shared_mount(
    spark, cluster_mount, season_dir, name, n_rows
):
    assert len(QUERIES[name](spark, season_dir).collect()) == n_rows


@pytest.mark.parametrize(
    "name",
    [
        "append_metric_log",
        "append_fan_batches",
        "assemble_snapshot",
        "append_table",
        "at_risk_current",
        "at_risk_value_list",
        "backfill_metric_log",
        "churn_review",
        "churn_flags",
        "churn_rule_sweep",
        "cohort_retention",
        "continue_csv_metric_log",
        "create_tables",
        "engagement_market_correlation",
    ],
)
def test_query_matches_sql_on_bare_cluster(on_a_bare_cluster, season_dir, name):
    query = QUERIES[name]
    sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
    assert_matches_sql(on_a_bare_cluster(query, season_dir), sql, season_dir)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("approx_engagement_scores", len(FANS) * len(WEEKS)),
        ("approx_risk_threshold", 17),
        ("audit_season_inputs", 1),
        ("behaviour_clusters", len(FANS)),
        ("churn_classifier", len(FANS)),
        ("churn_driver_odds", 7),
        ("cohort_rank_test", 17 * (len(PLANS) + 1)),
    ],
)
def test_query_returns_expected_row_count_on_bare_cluster(
    on_a_bare_cluster, season_dir, name, n_rows
):
    assert len(on_a_bare_cluster(QUERIES[name], season_dir).collect()) == n_rows
