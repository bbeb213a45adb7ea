"""The reporting mart: two tables and the three views that dashboards read."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from fanpulse import schemas
from fanpulse.config import ValueModel
from fanpulse.operators.value import with_clv
from fanpulse.sources.catalog import define_view
from fanpulse.sources.deliveries import Delivery
from fanpulse.sources.exports import read_weekly_csv, stage_csv, stage_weekly_csv
from fanpulse.sources.releases import TableManifest, partition_number
from fanpulse.sources.tables import FANS, SNAPSHOTS, CatalogTable, Publication
from fanpulse.workspace import run_concurrently

VALUED_SNAPSHOTS = replace(
    SNAPSHOTS, schema=schemas.schema_of(SNAPSHOTS.schema, clv=schemas.DOUBLE)
)

FINITE_SCORE = "IF(abs(engagement_score) < double('inf'), engagement_score, NULL)"
AT_RISK_VIEW = "v_at_risk_current"
VIEWS = {
    "v_engagement_trend": """
        SELECT fan_id, week, score AS engagement_score,
               score - lag(score) OVER (PARTITION BY fan_id ORDER BY week) AS score_delta
        FROM (SELECT fan_id, week, {score} AS score FROM {snapshots})
    """,
    "v_tier_by_plan": """
        SELECT week, plan_tier, avg({score}) AS avg_engagement_score, count(*) AS n_fans
        FROM {snapshots} JOIN {fans} USING (fan_id)
        GROUP BY week, plan_tier
    """,
    # The lower bound prunes older partitions; the subquery keeps the view correct as soon as a later week is added.
    AT_RISK_VIEW: """
        SELECT * EXCEPT (week, at_risk)
        FROM {snapshots}
        WHERE at_risk AND week >= {newest} AND week = (SELECT max(week) FROM {snapshots} WHERE week >= {newest})
        ORDER BY {score} NULLS LAST, fan_id
    """,
}


class Mart:
    """The ``fans`` and ``weekly_snapshots`` tables of one namespace, stored under ``output/tables``.

    Both are bucketed by fan, so the views avoid shuffling snapshots. If ``value_model`` is given, the snapshots also
    include each fan's customer lifetime value (CLV).
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        namespace: str,
        value_model: ValueModel | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.values = value_model
        self.export_folder = f"{output}/csv"
        self.fans = CatalogTable(spark, f"{output}/tables", FANS, namespace)
        snapshot_spec = VALUED_SNAPSHOTS if value_model else SNAPSHOTS
        self.snapshots = CatalogTable(
            spark,
            f"{output}/tables",
            snapshot_spec,
            namespace,
            self._follow_newest_week,
        )

    def priced(self, snapshots: DataFrame, fans: DataFrame | None = None) -> DataFrame:
        """Add ``clv`` if a value model is set, using plan tiers from ``fans`` (default: the mart's fans table)."""
        if self.values is None:
            return snapshots
        return with_clv(
            snapshots, self.fans.read() if fans is None else fans, self.values, "left"
        ).drop("plan_tier")

    def publication(self) -> Publication:
        """Return a transaction that commits changes to both tables atomically."""
        return Publication(self.fans, self.snapshots)

    def create_tables(self) -> None:
        """Create the namespace and register both tables over any existing data, if not already in the catalog."""
        self.fans.register()
        self.snapshots.register()

    def replace_tables(self, fans: DataFrame, snapshots: DataFrame) -> None:
        """Overwrite both tables atomically. The inputs may read from the tables being replaced.

        If either write fails or violates a key constraint, neither table changes.
        """
        with self.publication() as txn:
            txn.replace(self.fans, fans)
            txn.replace(self.snapshots, snapshots)

    def define_views(self) -> None:
        """Create or replace the views. The at-risk view includes ``clv`` if the snapshots do."""
        latest_week = self.snapshots.newest_partition()
        for name in VIEWS:
            self._define_view(name, latest_week)

    def _define_view(self, name: str, latest_week: int | None) -> None:
        tables = {"snapshots": self.snapshots.name, "fans": self.fans.name}
        query = VIEWS[name].format(
            **tables, score=FINITE_SCORE, newest=latest_week or 0
        )
        define_view(self.spark, f"{self.namespace}.{name}", query)

    def _follow_newest_week(self, manifest: TableManifest) -> None:
        if self.spark.catalog.tableExists(f"{self.namespace}.{AT_RISK_VIEW}"):
            latest_partition = manifest.newest_partition()
            self._define_view(
                AT_RISK_VIEW, latest_partition and partition_number(latest_partition)
            )

    def view(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def table_sizes(self) -> DataFrame:
        """Return each catalog table's row count and the number of rows whose label or flag is true."""
        return self._size(FANS.name, "table", "is_planted_churn").union(
            self._size(SNAPSHOTS.name, "table", "at_risk")
        )

    def inventory(self) -> DataFrame:
        """Return ``table_sizes`` plus the row count of each view."""
        return reduce(
            DataFrame.union,
            [self._size(name, "view") for name in VIEWS],
            self.table_sizes(),
        )

    def _size(self, name: str, kind: str, flag_col: str | None = None) -> DataFrame:
        return self.view(name).agg(
            lit(name).alias("object_name"),
            lit(kind).alias("object_kind"),
            count("*").alias("n_rows"),
            (count_if(flag_col) if flag_col else lit(None).cast("long")).alias(
                "n_true"
            ),
        )


def publish(mart: Mart, fans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Overwrite the mart's tables, define its views and return their row counts. This operation is idempotent."""
    mart.replace_tables(fans, snapshots)
    mart.define_views()
    return mart.inventory()


def export_season(fans: DataFrame, snapshots: DataFrame, output: str) -> DataFrame:
    """Export fans and weekly snapshots to CSV, and return the snapshots read back from the export.

    Both datasets are fully staged before any part of a previous export is overwritten.
    """
    spark = snapshots.sparkSession
    with Delivery(spark, output) as delivery:
        run_concurrently(
            spark,
            partial(stage_weekly_csv, delivery, snapshots),
            partial(stage_csv, delivery, fans, "fans"),
        )
    return read_weekly_csv(spark, output, snapshots.schema)
