"""Engagement scoring, churn detection and reporting jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from fanpulse.config import (
    DEFAULT_MODEL,
    DEFAULT_RULE,
    DEFAULT_VALUES,
    ChurnRule,
    ScoringModel,
)
from fanpulse.operators.reports import count_by_tier
from fanpulse.plans import fan_dimension, feed_loading, refresh, reviews, season
from fanpulse.plans.mart import Mart, export_season, publish
from fanpulse.queries import (
    churn,
    estimates,
    evaluation,
    feeds,
    reports,
    scoring,
    storage,
    streams,
    value,
)
from fanpulse.schemas import STRING, schema_of
from fanpulse.session import build_session
from fanpulse.sources.deliveries import list_superseded_outputs
from fanpulse.sources.inputs import (
    create_literal_df,
    read_input,
    read_snapshots_and_fans,
    stream_input,
)
from fanpulse.sources.metric_log import MetricLog
from fanpulse.sources.office_files import (
    FAN_FILES,
    METRIC_FILES,
    SNAPSHOT_FILES,
    FileKind,
    load_folder,
    read_rejected_lines,
)
from fanpulse.sources.tables import FANS, SNAPSHOTS, Table
from fanpulse.streaming.feeds import (
    FeedIngestStream,
    SettledMetricStream,
    WeeklyMetricStream,
)
from fanpulse.streaming.published import DEFAULT_NAMESPACE
from fanpulse.streaming.signals import (
    CompletenessStream,
    SignalAverageStream,
    SnapshotStream,
)
from fanpulse.streaming.snapshots import DashboardStream, DeclineAlertStream
from fanpulse.workspace import scratch_scope

SHOWN_ROWS = 40

QUERIES = {
    name: function
    for module in (
        scoring,
        churn,
        reports,
        evaluation,
        value,
        storage,
        feeds,
        streams,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


class Run:
    """One invocation: its session and options, and the objects that the options describe."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.failed = False

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.options.source, name)

    def exported(self, kind: FileKind) -> DataFrame:
        return load_folder(self.spark, self.options.source, kind, self.options.output)

    def mart(self) -> Mart:
        return Mart(
            self.spark, self.options.output, self.options.namespace, self.options.values
        )

    def metric_log(self) -> MetricLog:
        return MetricLog.after(self.spark, self.options.source, self.options.output)

    def model(self) -> ScoringModel:
        return ScoringModel(self.options.season_weeks, self.options.window)

    def rule(self) -> ChurnRule:
        return ChurnRule(self.options.decline_weeks, self.options.risk_percentile)

    def week(self, mart: Mart) -> int:
        """The week asked for, or else the one after the mart's last."""
        week = (
            season.next_week(mart.snapshots)
            if self.options.week is None
            else self.options.week
        )
        if week not in self.model().weeks:
            raise SystemExit(
                f"week {week} lies outside a season of {self.options.season_weeks} weeks"
            )
        return week


# Each stream's input table, and how to set it up.
STREAMS = {
    "snapshots": (
        "fan_signals",
        lambda run: SnapshotStream(
            run.spark, run.options.output, run.model(), run.rule()
        ),
    ),
    "signal-averages": (
        "fan_signals",
        lambda run: SignalAverageStream(
            run.spark, run.options.output, run.model(), run.options.namespace
        ),
    ),
    "completeness": (
        "fan_signals",
        lambda run: CompletenessStream(
            run.spark, run.options.output, run.input("season_weeks")
        ),
    ),
    "decline-alerts": (
        "stored_snapshots",
        lambda run: DeclineAlertStream(run.spark, run.options.output, run.rule()),
    ),
    "dashboard": (
        "stored_snapshots",
        lambda run: DashboardStream(run.spark, run.options.output, run.input("fans")),
    ),
    "weekly-metrics": (
        "feed_readings",
        lambda run: WeeklyMetricStream(
            run.spark, run.options.output, run.options.namespace
        ),
    ),
    "settled-metrics": (
        "feed_readings",
        lambda run: SettledMetricStream(run.spark, run.options.output),
    ),
    "feed-ingest": ("feed_payloads", lambda run: FeedIngestStream(run.metric_log())),
}


def run_season(run: Run) -> DataFrame:
    """Score a whole season into tables, views and CSV files."""
    snapshots = season.run_season(
        run.mart(), run.input("fan_signals"), run.input("fans"), run.model(), run.rule()
    )
    return count_by_tier(snapshots).orderBy("week")


def advance_week(run: Run) -> DataFrame:
    """Score one more week and add it to the snapshot table."""
    mart = run.mart()
    if run.options.seed:
        mart.fans.seed(run.input("fans"))
        mart.snapshots.seed(mart.priced(run.input("stored_snapshots")))
    return count_by_tier(
        season.advance_week(
            mart, run.input("fan_signals"), run.week(mart), run.model(), run.rule()
        )
    )


def refresh_mart(run: Run) -> DataFrame:
    """Publish the fans' changes and one more scored week to a live mart, together or not at all."""
    mart = run.mart()
    batches = run.input("fan_batches")
    signals = run.input("fan_signals")
    refresh.open_mart(mart, run.options.source)
    figures = refresh.refresh_week(
        mart, batches, signals, run.week(mart), run.model(), run.rule()
    )
    return figures.orderBy(desc("week"), "plan_tier")


def list_superseded(run: Run) -> DataFrame:
    """Deliver the folders that the source's mart, exports and reports no longer use, for a retention job to remove."""
    tables = [
        Table(run.spark, f"{run.options.source}/tables", spec)
        for spec in (FANS, SNAPSHOTS)
    ]
    unused = [
        (table.name, folder)
        for table in tables
        for folder in table.superseded_folders()
    ]
    for output in run.options.source, f"{run.options.source}/csv":
        unused += [
            ("deliveries", folder)
            for folder in list_superseded_outputs(run.spark, output)
        ]
    folders = create_literal_df(
        run.spark, unused, schema_of(table_name=STRING, folder=STRING)
    )
    reviews.write_report(run.options.output, superseded_folders=folders)
    return folders


def restate_season(run: Run) -> DataFrame:
    """Correct the snapshot table for signals that arrived after the season closed."""
    signals = run.input("fan_signals")
    calendar = run.input("season_weeks")
    return season.restate_late_signals(
        run.mart(), signals, calendar, run.model(), run.rule()
    )


def publish_season(run: Run) -> DataFrame:
    """Score a season, then publish, drill into and statistically validate that same store."""
    season.run_season(
        run.mart(), run.input("fan_signals"), run.input("fans"), run.model(), run.rule()
    )
    return reviews.review_season(run.mart(), run.options.output).orderBy(
        "week", "plan_tier"
    )


def review_season(run: Run) -> DataFrame:
    """Publish, drill into and statistically validate a season that was scored into the source folder earlier."""
    mart = Mart(
        run.spark, run.options.source, run.options.namespace, run.options.values
    )
    return reviews.review_season(mart, run.options.output).orderBy("week", "plan_tier")


def publish_mart(run: Run) -> DataFrame:
    """Publish the fans, the snapshots and the reporting views to a namespace."""
    mart, fans = run.mart(), run.input("fans")
    return publish(mart, fans, mart.priced(run.input("stored_snapshots"), fans))


def export_csv(run: Run) -> DataFrame:
    """Export the fans and every stored week as CSV."""
    snapshots, fans = read_snapshots_and_fans(run.spark, run.options.source)
    return (
        export_season(fans, snapshots, run.options.output)
        .groupBy("week_label")
        .count()
        .orderBy("week_label")
    )


def audit_inputs(run: Run) -> DataFrame:
    """Deliver the sizes of a season's inputs and every rejected file, line and feed response."""
    rejects = storage.audit_season_inputs(
        run.spark, run.options.source, run.options.output
    )
    return rejects.groupBy("origin", "reason").count().orderBy("origin", "reason")


def sanity_report(run: Run) -> DataFrame:
    """Show raw attendance by cohort, and deliver the numbers of fans, labelled fans and signal rows."""
    return reviews.season_sanity_report(
        run.input("fan_signals"), run.input("fans"), run.options.output
    ).orderBy("week")


def screen_signals(run: Run) -> DataFrame:
    """Split raw signals into accepted and quarantined rows."""
    counts = reviews.screen_signals(
        run.input("fan_signals"), run.input("fans"), run.options.output, run.model()
    )
    return counts.orderBy("week", "verdict")


def append_fans(run: Run) -> DataFrame:
    """Append delivered batches to the fan table, each whole or not at all."""
    outcomes = fan_dimension.append_batches(
        run.input("fans"), run.input("fan_batches"), run.options.output
    )
    return outcomes.groupBy("outcome").count()


def upsert_fans(run: Run) -> DataFrame:
    """Merge sign-ups and changes into the fan table."""
    merged = fan_dimension.upsert_fans(
        run.input("fans"), run.input("fan_batches"), run.options.output
    )
    return merged.groupBy("change_kind").count()


def ingest_metrics(run: Run) -> DataFrame:
    """Load one week of feed responses into the metric log; exit with 1 if any source failed."""
    report = feed_loading.run_week(
        run.spark, run.options.source, run.options.output, run.options.week
    )
    run.failed = not report.filter("status = 'failed'").isEmpty()
    return (
        report.groupBy("week_start_date", "source", "status")
        .count()
        .orderBy("source", "status")
    )


def backfill_metrics(run: Run) -> DataFrame:
    """Catch the metric log up from all landed feed responses."""
    return (
        feed_loading.backfill(run.metric_log(), run.input("feed_payloads"))
        .groupBy("source", "is_new")
        .count()
    )


def continue_csv_log(run: Run) -> DataFrame:
    """Keep the metric log as CSV, starting from the source's logs, and catch it up from all landed responses."""
    if run.options.older is None:
        log = feeds.continue_csv_metric_log(
            run.spark, run.options.source, run.options.output
        )
    else:
        older = load_folder(
            run.spark, run.options.older, METRIC_FILES, run.options.output
        )
        log = feed_loading.continue_csv_log(
            older, run.input("feed_payloads"), run.options.output
        )
    refused = read_rejected_lines(run.spark, METRIC_FILES, run.options.output).select(
        col("problem").alias("rows")
    )
    return (
        log.select(lit("in the log").alias("rows"))
        .union(refused)
        .groupBy("rows")
        .count()
        .orderBy("rows")
    )


def extract_payloads(run: Run) -> DataFrame:
    """Unpack demand and pageview responses into typed records, and set the unreadable ones aside."""
    return (
        feed_loading.extract_records(run.input("feed_payloads"), run.options.output)
        .groupBy("source")
        .count()
    )


def engagement_report(run: Run) -> DataFrame:
    """Report on engagement from a CSV export, or from a folder of week_*.csv files."""
    return reviews.engagement_report(
        run.exported(SNAPSHOT_FILES), run.options.output
    ).orderBy("list_position")


def churn_review(run: Run) -> DataFrame:
    """Review the churn flags in a CSV export, or in a folder of fans.csv and week_*.csv files."""
    return reviews.churn_review(
        run.exported(SNAPSHOT_FILES), run.exported(FAN_FILES), run.options.output
    )


def drilldown(run: Run) -> DataFrame:
    """Show one fan's season."""
    return reports.fan_drilldown(
        run.spark, run.options.source, run.options.fan_id
    ).orderBy("week")


def stream(run: Run) -> DataFrame:
    """Run a streaming job, resuming from its checkpoint."""
    table, set_up = STREAMS[run.options.name]
    job = set_up(run)
    arrivals = stream_input(
        run.spark, run.options.source, table, run.options.files_per_batch
    )
    job.start(arrivals, run.options.every).awaitTermination()
    return (
        job.close_season()
        if run.options.close_season and isinstance(job, SnapshotStream)
        else job.result()
    )


def query(run: Run) -> DataFrame:
    """Run a ready-made query, and show or save its result."""
    result = QUERIES[run.options.name](run.spark, run.options.source)
    if run.options.save is None:
        return result
    result.write.parquet(run.options.save)
    return run.spark.read.parquet(run.options.save)


def build_parser() -> argparse.ArgumentParser:
    reads = argparse.ArgumentParser(add_help=False)
    reads.add_argument(
        "--source",
        required=True,
        help="folder that holds the input, or a season scored earlier",
    )
    writes = argparse.ArgumentParser(add_help=False)
    writes.add_argument(
        "--output",
        required=True,
        help="folder in which the job keeps its tables and files",
    )
    catalog = argparse.ArgumentParser(add_help=False, parents=[writes])
    catalog.add_argument(
        "--namespace",
        default=DEFAULT_NAMESPACE,
        help="database that the tables are registered in",
    )
    scores = argparse.ArgumentParser(add_help=False)
    scores.add_argument(
        "--season-weeks",
        type=int,
        default=DEFAULT_MODEL.season_weeks,
        help="length of the season",
    )
    scores.add_argument(
        "--window",
        type=int,
        default=DEFAULT_MODEL.window,
        help="weeks of signals behind a score",
    )
    scores.add_argument(
        "--decline-weeks",
        type=int,
        default=DEFAULT_RULE.decline_weeks,
        help="drops in a streak",
    )
    scores.add_argument(
        "--risk-percentile",
        type=float,
        default=DEFAULT_RULE.risk_percentile,
        help="low-score gate",
    )
    one_week = argparse.ArgumentParser(add_help=False, parents=[scores])
    one_week.add_argument(
        "--week",
        type=int,
        help="week to score; by default the one after the table's last",
    )
    prices = argparse.ArgumentParser(add_help=False)
    prices.add_argument(
        "--with-value",
        dest="values",
        action="store_const",
        const=DEFAULT_VALUES,
        help="keep lifetime values too",
    )

    parser = argparse.ArgumentParser(prog="fanpulse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Run], DataFrame], *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        options = commands.add_parser(
            name,
            parents=[reads, *groups],
            help=action.__doc__,
            description=action.__doc__,
        )
        options.set_defaults(action=action)
        return options

    command(run_season, catalog, scores, prices)
    command(refresh_mart, catalog, one_week, prices)
    weekly = command(advance_week, catalog, one_week, prices)
    weekly.add_argument(
        "--seed",
        action="store_true",
        help="start the tables from the source's fans and snapshots",
    )
    command(restate_season, catalog, scores, prices)
    command(publish_season, catalog, scores, prices)
    command(review_season, catalog, prices)
    command(publish_mart, catalog, prices)
    command(screen_signals, writes, scores)
    for action in (
        export_csv,
        append_fans,
        upsert_fans,
        backfill_metrics,
        engagement_report,
        churn_review,
    ):
        command(action, writes)
    for action in (audit_inputs, sanity_report, extract_payloads, list_superseded):
        command(action, writes)
    command(continue_csv_log, writes).add_argument(
        "--older",
        help="folder of metric_log.csv files to start from, in place of the source's logs",
    )
    command(ingest_metrics, writes).add_argument(
        "--week",
        type=date.fromisoformat,
        help="Monday of the week to load; by default the last completed one",
    )
    command(drilldown).add_argument("fan_id", type=int)
    streaming = command(stream, catalog, scores)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--every",
        help='keep running at this interval, such as "1 hour"; by default catch up once',
    )
    streaming.add_argument(
        "--files-per-batch",
        type=int,
        help="most input files in a batch; by default all that wait",
    )
    streaming.add_argument(
        "--close-season",
        action="store_true",
        help="for snapshots: then also score final weeks that got no signals",
    )
    ready_made = command(query)
    ready_made.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    ready_made.add_argument(
        "--save", help="new folder to write the whole result to, as Parquet"
    )
    return parser


def execute(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one command, show the start of its result, and return the exit code."""
    run = Run(spark, options)
    with scratch_scope(spark):
        options.action(run).show(SHOWN_ROWS, truncate=False)
    return int(run.failed)


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    return execute(build_session(), options)
