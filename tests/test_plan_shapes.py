"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from fanpulse.cli import QUERIES
from fanpulse.config import SIGNALS
from fanpulse.operators import history, scoring, value
from fanpulse.operators.joins import filter_latest_week
from fanpulse.sources.inputs import read_input, read_snapshots_and_fans
from fanpulse.sources.tables import SNAPSHOTS, Table
from tests.support import assert_rows, force_evaluation


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan):
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\),", plan)
    ]


def test_single_week_means_push_down_window_filter_and_aggregate_before_shuffle(
    spark, small_dir, plan_of
):
    totals = scoring.aggregate_weekly_totals(
        read_input(spark, small_dir, "fan_signals")
    )
    plan = plan_of(scoring.compute_trailing_means(totals, weeks=[10]))
    assert "GreaterThanOrEqual(week,5), LessThanOrEqual(week,10)" in plan
    assert "arrived_at" not in plan
    assert shuffle_keys(plan) == ["fan_id, week", "fan_id"]


def test_regular_rows_shuffle_once_and_hot_keys_are_preaggregated(spark, work_of):
    fan_id = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("fan_id")
    signal_cols = [lit(0.5).alias(f"{signal}_signal") for signal in SIGNALS]
    signals = spark.range(30_000).select(fan_id, lit(1).alias("week"), *signal_cols)
    means = scoring.compute_trailing_means(scoring.preaggregate_hot_keys(signals))
    assert (
        20_000
        < work_of(means.write.format("noop").mode("overwrite").save).n_shuffled
        < 20_200
    )
    assert_rows(
        means.filter("fan_id = -1 AND week = 1"), [(-1, 1, 10_000, 0.5, 0.5, 0.5)]
    )


def test_ranking_splits_weeks_and_leaves_scores_partitioned_by_fan(
    spark, small_dir, plan_of
):
    scores = scoring.score_signals(read_input(spark, small_dir, "fan_signals"))
    plan = plan_of(history.with_score_delta(scores))
    assert "Python" not in plan and "SinglePartition" not in plan
    assert [keys.split(",")[0] for keys in shuffle_keys(plan)[-2:]] == [
        "_offset",
        "fan_id",
    ]


def test_latest_week_filter_prunes_partitions(spark, small_dir, plan_of, tmp_path):
    table = Table(spark, str(tmp_path), SNAPSHOTS)
    table.replace(
        read_input(spark, small_dir, "stored_snapshots").filter(col("week") > 15)
    )
    assert re.search(
        r"PartitionFilters: \[.*week#\d+ = Subquery",
        plan_of(filter_latest_week(table.read())),
    )


def test_fan_lookup_pushes_filter_down_to_both_scans(spark, small_dir, plan_of):
    assert (
        plan_of(
            history.get_fan_history(
                *read_snapshots_and_fans(spark, small_dir), fan_id=1000
            )
        ).count("EqualTo(fan_id,1000)")
        == 2
    )


def test_each_payload_is_parsed_once(spark, small_dir, plan_of):
    assert (
        plan_of(QUERIES["pageview_rollup"](spark, small_dir)).count("from_json(") == 1
    )


@pytest.mark.parametrize(
    "name", ["score_delta", "decline_streak", "score_trend_volatility", "risk_episodes"]
)
def test_per_fan_windows_share_one_shuffle(spark, small_dir, plan_of, name):
    assert shuffle_keys(plan_of(QUERIES[name](spark, small_dir))) == ["fan_id"]


@pytest.mark.parametrize("n_fans", [2000, 8000])
def test_week_over_week_task_size_stays_bounded_as_fan_count_grows(
    spark, setting, work_of, n_fans
):
    setting("spark.fanpulse.history.taskRows", "500")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    fans = spark.range(n_fans).selectExpr("id AS fan_id", "'club' AS plan_tier")
    weekly_scores = fans.selectExpr(
        "fan_id", "explode(array(1, 2)) AS week", "50D AS engagement_score"
    )
    snapshots = weekly_scores.selectExpr(
        "*", "if(week = 1, 'Engaged', 'Cooling') AS tier", "week = 2 AS at_risk"
    )

    bridge = value.compute_weekly_clv_bridge(snapshots, fans)
    transitions = history.tier_transitions(snapshots)
    reports = bridge, transitions, history.risk_episodes(snapshots)
    assert (
        work_of(
            lambda: [force_evaluation(report) for report in reports]
        ).most_fetched_by_a_task
        < 1000
    )
    assert_rows(
        bridge,
        [(2, 75_000.0 * n_fans, 0.0, 0.0, 0.0, 60_000.0 * n_fans, 15_000.0 * n_fans)],
    )
    assert_rows(transitions, [(2, "Engaged", "Cooling", n_fans, 1.0)])
