"""Streaming jobs for scored snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, count_if, lag

from fanpulse.config import DEFAULT_RULE, ChurnRule
from fanpulse.functions.engagement import is_flagged, is_known_churner, finite_score
from fanpulse.operators.churn import with_streaks
from fanpulse.operators.evaluation import outcome_counts
from fanpulse.operators.joins import join_fan_dimension, semi_join
from fanpulse.operators.lookups import lookup_by_keys
from fanpulse.schemas import DOUBLE, INT, LONG, STRING, schema_of
from fanpulse.sources.folders import ParquetFolder, TableSpec
from fanpulse.streaming.ledger import Ledger
from fanpulse.streaming.runtime import StreamJob
from fanpulse.workspace import materialize

SCORES_SCHEMA = schema_of(fan_id=LONG, week=INT, engagement_score=DOUBLE)


class DashboardStream(StreamJob):
    """Maintains one row of dashboard metrics per week and plan tier. The streaming state holds only those few rows."""

    spec = TableSpec(
        "plan_dashboard",
        schema_of(
            week=INT,
            plan_tier=STRING,
            n_fans=LONG,
            avg_engagement_score=DOUBLE,
            at_risk_count=LONG,
            true_positives=LONG,
            false_negatives=LONG,
        ),
        partition_by=("week",),
        cluster_by=("week",),
    )
    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str, fans: DataFrame):
        super().__init__(ParquetFolder(spark, output, self.spec))
        self.fans = fans

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            join_fan_dimension(stream, self.fans, "plan_tier", "is_planted_churn")
            .groupBy("week", "plan_tier")
            .agg(
                count("*").alias("n_fans"),
                avg(finite_score()).alias("avg_engagement_score"),
                count_if(is_flagged()).alias("at_risk_count"),
                *outcome_counts(is_flagged(), is_known_churner()),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.replace_partitions(materialize(batch))


class DeclineAlertStream(StreamJob):
    """Appends an alert in the batch that completes a fan's streak of score declines, even if weeks arrive out of order.

    Any earlier week may still be needed, so scores are stored in a ledger rather than in executor memory. Each batch
    reads only its own fans, for the weeks within one streak length of the weeks it contains.
    """

    spec = TableSpec(
        "decline_alerts",
        schema_of(SCORES_SCHEMA, points_lost=DOUBLE),
        key=("fan_id", "week"),
        partition_by=("week",),
    )

    def __init__(
        self, spark: SparkSession, output: str, rule: ChurnRule = DEFAULT_RULE
    ):
        self.rule = rule
        self.ledger = Ledger(
            spark,
            output,
            TableSpec("decline_alerts_ledger", SCORES_SCHEMA, partition_by=("week",)),
        )
        super().__init__(ParquetFolder(spark, output, self.spec), [self.ledger])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*SCORES_SCHEMA.names).dropna()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        streak_length = self.rule.decline_weeks
        score = col("engagement_score")
        weeks = self.ledger.land(batch, batch_id).touched
        batch_scores = self.ledger.entries(weeks, of=batch_id)
        nearby_weeks = {
            week + offset
            for week in weeks
            for offset in range(-streak_length, streak_length + 1)
        }
        scores = (
            lookup_by_keys(self.ledger.entries(nearby_weeks), batch_scores, ["fan_id"])
            .repartition("fan_id")
            .distinct()
        )
        points_lost = (
            lag(score, streak_length).over(Window.partitionBy("fan_id").orderBy("week"))
            - score
        )
        alerts = (
            with_streaks(scores, self.rule)
            .withColumn("points_lost", points_lost)
            .filter("is_declining")
        )
        self.table.append_missing(
            alerts,
            semi_join(
                self.table.read_partitions(nearby_weeks), batch_scores, ["fan_id"]
            ),
        )
