import pytest

from fanpulse import cli, schemas
from fanpulse.config import ChurnRule, ScoringModel
from fanpulse.queries import reports_sql, value_sql
from fanpulse.sources.exports import read_csv
from fanpulse.sources.files import generate_unique_name
from fanpulse.sources.inputs import read_input
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows, data_files, fetch


@pytest.fixture
def command(spark, small_dir):
    def run(*arguments, source=small_dir):
        return cli.execute(
            spark,
            cli.build_parser().parse_args(
                [*map(str, arguments), "--source", str(source)]
            ),
        )

    return run


def test_run_season_and_advance_week_apply_cli_options(
    spark, command, small_dir, tmp_path
):
    namespace = generate_unique_name("test")
    options = ["--output", tmp_path, "--namespace", namespace]
    options += ["--window", 2, "--decline-weeks", 1, "--risk-percentile", 40]
    assert command("run-season", "--season-weeks", 2, *options) == 0
    assert command("advance-week", *options) == 0
    signals = fetch("SELECT * EXCLUDE (arrived_at) FROM fan_signals", small_dir)
    snapshots = spark.sql(
        f"SELECT fan_id, week, engagement_score, tier, at_risk FROM {namespace}.weekly_snapshots"
    )
    assert_rows(
        snapshots, brute_force.season(signals, ScoringModel(3, 2), ChurnRule(1, 40))
    )


def test_scored_season_supports_publishing_drilldown_and_validation(
    spark, command, tmp_path, capsys
):
    scored_dir = tmp_path / "scored"
    namespace = generate_unique_name("test")
    assert (
        command(
            "run-season",
            "--season-weeks",
            9,
            "--output",
            scored_dir,
            "--namespace",
            generate_unique_name("test"),
        )
        == 0
    )
    snapshots = read_input(spark, str(scored_dir), "stored_snapshots").collect()

    assert (
        command(
            "publish-mart",
            "--output",
            scored_dir,
            "--namespace",
            namespace,
            source=scored_dir,
        )
        == 0
    )
    assert_rows(
        spark.table(f"{namespace}.weekly_snapshots").select(*schemas.SNAPSHOTS.names),
        snapshots,
    )

    at_risk_fan = (
        spark.table(f"{namespace}.v_at_risk_current")
        .join(spark.table(f"{namespace}.fans"), "fan_id")
        .first()
    )
    assert command("drilldown", at_risk_fan.fan_id, source=scored_dir) == 0
    assert str(at_risk_fan.engagement_score) in capsys.readouterr().out

    assert (
        command(
            "query",
            "statistical_validation",
            "--save",
            tmp_path / "validation",
            source=scored_dir,
        )
        == 0
    )
    validation = spark.read.parquet(str(tmp_path / "validation"))
    assert validation.first().week == 9

    assert (
        command(
            "review-season",
            "--output",
            tmp_path,
            "--namespace",
            generate_unique_name("test"),
            source=scored_dir,
        )
        == 0
    )
    assert_rows(
        read_csv(spark, str(tmp_path), "statistical_validation", validation.schema),
        validation,
    )
    assert any(
        f"\n{at_risk_fan.fan_id},9," in file.read_text()
        for file in data_files(tmp_path / "fan_drilldown")
    )


def test_seeded_advance_week_stores_computed_clv(spark, command, small_dir, tmp_path):
    options = ["--output", tmp_path, "--namespace", generate_unique_name("test")]
    assert command("advance-week", "--seed", "--with-value", *options) == 0
    snapshots = spark.table(f"{options[-1]}.weekly_snapshots")
    expected = fetch(f"SELECT sum(clv) FROM ({value_sql.ESTIMATE_CLV})", small_dir)
    assert_rows(snapshots.filter("week < 18").groupBy().sum("clv"), expected)
    assert not snapshots.filter("week = 18 AND clv > 0").isEmpty()


def test_continue_csv_log_extends_user_provided_log(spark, command, tmp_path, capsys):
    (tmp_path / "old").mkdir()
    header = "week_start_date,subject_id,source,metric_name,value"
    (tmp_path / "old/metric_log.csv").write_text(
        f"{header}\n2020-01-06,1,pageviews,pageview_count,5\n2020-01-13,1"
    )
    assert (
        command(
            "continue-csv-log",
            "--older",
            tmp_path / "old",
            "--output",
            tmp_path / "new",
        )
        == 0
    )
    assert "wrong number of fields" in capsys.readouterr().out
    log = read_csv(spark, str(tmp_path / "new"), "metric_log_csv", schemas.METRICS)
    assert log.filter("year(week_start_date) = 2020").count() == 1 < log.count()


def test_advance_week_rejects_week_past_season_end(command, tmp_path):
    with pytest.raises(SystemExit, match="outside a season"):
        command("advance-week", "--output", tmp_path, "--week", 19)
    assert not data_files(tmp_path)


def test_ingest_metrics_reports_failure_via_exit_code(command, awkward_dir, tmp_path):
    assert command("ingest-metrics", "--output", tmp_path, source=awkward_dir) == 1
    assert (
        command(
            "ingest-metrics",
            "--output",
            tmp_path,
            "--week",
            "2020-01-06",
            source=awkward_dir,
        )
        == 0
    )


def test_report_commands_read_export_csv_output(spark, command, small_dir, tmp_path):
    export_dir = tmp_path / "export"
    report_dir = tmp_path / "report"
    assert command("export-csv", "--output", export_dir) == 0
    assert command("churn-review", "--output", report_dir, source=export_dir) == 0
    assert command("engagement-report", "--output", report_dir, source=export_dir) == 0
    for name, sql in (
        ("at_risk_list", reports_sql.AT_RISK_CURRENT),
        ("score_histogram", reports_sql.SCORE_HISTOGRAM),
    ):
        assert_matches_sql(
            spark.read.csv(str(report_dir / name), header=True, inferSchema=True),
            sql,
            small_dir,
        )


@pytest.mark.parametrize(
    "arguments, written",
    [
        (["screen-signals"], "signals"),
        (["append-fans"], "fans"),
        (["upsert-fans"], "fans"),
        (["backfill-metrics"], "metric_log"),
        (["audit-inputs"], "rejects"),
        (["sanity-report"], "input_sizes"),
        (["extract-payloads"], "payload_records/status=rejected"),
        (["stream", "dashboard", "--files-per-batch", 1], "plan_dashboard"),
    ],
)
def test_job_writes_table_to_output_directory(command, tmp_path, arguments, written):
    assert command(*arguments, "--output", tmp_path) == 0
    assert data_files(tmp_path / written)


def test_query_saves_result_as_parquet(spark, command, small_dir, tmp_path):
    assert command("query", "score_by_plan", "--save", tmp_path / "plans") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "plans")),
        reports_sql.SCORE_BY_PLAN,
        small_dir,
    )


def test_publish_mart_uses_given_namespace(spark, command, tmp_path, capsys):
    namespace = generate_unique_name("test")
    assert command("publish-mart", "--output", tmp_path, "--namespace", namespace) == 0
    assert len(spark.catalog.listTables(namespace)) == 5
    assert "v_at_risk_current" in capsys.readouterr().out


def test_refreshes_mart_and_lists_superseded_directories(spark, command, tmp_path):
    namespace = generate_unique_name("test")
    mart_dir = tmp_path / "mart"
    assert command("refresh-mart", "--output", mart_dir, "--namespace", namespace) == 0
    assert (
        spark.sql(f"SELECT max(week) FROM {namespace}.v_tier_by_plan").first()[0] == 18
    )
    with pytest.raises(SystemExit, match="week 19 lies outside"):
        command("refresh-mart", "--output", mart_dir, "--namespace", namespace)
    assert command("list-superseded", "--output", tmp_path, source=mart_dir) == 0
    superseded = spark.read.csv(str(tmp_path / "superseded_folders"), header=True)
    assert_rows(superseded.select("table_name"), [("fans",)])
