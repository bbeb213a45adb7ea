"""Publishes a stream's keyed output as a catalog view with one row per key, queryable with plain SQL."""

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fanpulse.functions.columns import quote_identifier
from fanpulse.sources import catalog, files
from fanpulse.sources.folders import TableSpec
from fanpulse.streaming.ledger import VersionedTable
from fanpulse.workspace import materialize

DEFAULT_NAMESPACE = "fanpulse"
SIDE = "side"


class PublishedTable(VersionedTable):
    """A versioned table stored in the internal folder ``name_versions`` and exposed as the view ``namespace.name``.

    The view is merge-on-read: it returns ``columns`` from the latest version of each key, and key filters are pushed
    down to the files. Files are listed on every query, so all sessions see a batch as soon as it is written.

    Each week is double-buffered across two folders (*sides*), only one of which is active. Compaction writes the
    inactive side and then switches to it. A running query's files therefore remain until its week is compacted a second
    time, and an interrupted compaction has no visible effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        namespace: str,
        columns: Sequence[str],
    ):
        super().__init__(spark, folder, replace(spec, name=f"{spec.name}_versions"))
        self.spec = replace(self.spec, partition_by=(self._week, SIDE, "batch_id"))
        self.namespace = namespace
        self.name = catalog.qualified_name(namespace, spec.name)
        self.columns = columns
        self._shown: list[str] = []
        self._recall_sides()

    def publish(self) -> None:
        """Register the view in the catalog, creating its namespace if needed."""
        catalog.create_namespace(self.spark, self.namespace, self.folder)
        self._recall_sides()
        self._show()

    def rows(self) -> DataFrame:
        """Read the current rows through the catalog view, as any other consumer would."""
        return self.spark.table(self.name)

    def read(self) -> DataFrame:
        return self._load(self._live_folders())

    def update(self, df: DataFrame, batch_id: int) -> None:
        super().update(df, batch_id)
        if self._live_folders() != self._shown:
            self._show()

    def rewrite(self, df: DataFrame) -> None:
        """Write each week in ``df`` to its inactive side, then switch all of them atomically."""
        merged_df = materialize(self._conform(df).drop(SIDE))
        self._apply_rewrite(merged_df)
        side_one_weeks = self._turned ^ {
            str(week) for (week,) in merged_df.select(self._week).distinct().collect()
        }
        files.create_text(
            self.spark,
            f"{self.path}/_sides/{self._n_turns + 1:09d}.json",
            json.dumps(sorted(side_one_weeks)),
        )
        self._recall_sides()
        self._show()

    def _recall_sides(self) -> None:
        """Load the latest manifest. Each switch writes a numbered manifest of the weeks whose active side is 1."""
        manifests = [
            path
            for path in files.list_children(self.spark, f"{self.path}/_sides")
            if path.endswith(".json")
        ]
        self._n_turns = (
            int(manifests[-1].rpartition("/")[2].removesuffix(".json"))
            if manifests
            else 0
        )
        self._turned = (
            set(json.loads(files.read_text(self.spark, manifests[-1])))
            if manifests
            else set()
        )

    def _partition(self, value: object) -> str:
        return f"{super()._partition(value)}/{SIDE}={int(str(value) in self._turned)}"

    def _rewritten_partition(self, week: object) -> str:
        return f"{super()._partition(week)}/{SIDE}={int(str(week) not in self._turned)}"

    def _conform(self, df: DataFrame) -> DataFrame:
        return (
            super()
            ._conform(df)
            .withColumn(
                SIDE, col(self._week).cast("string").isin(self._turned).cast("int")
            )
        )

    def _live_folders(self) -> list[str]:
        return [self._partition(week) for week in self._weeks()]

    def _show(self) -> None:
        sql_types = {
            name: self.spec.schema[name].dataType.simpleString()
            for name in [*self.columns, "version"]
        }
        if folders := self._live_folders():
            active_paths = ",".join(
                folder.removeprefix(f"{self.path}/") for folder in folders
            )
            source = f"parquet.{quote_identifier(f'{self.path}/{{{active_paths}}}')} WITH (basePath = {catalog.quote_sql_string(self.path)})"
            cast_columns = ", ".join(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in sql_types.items()
            )
            versions_query = f"SELECT {cast_columns} FROM {source}"
        else:
            null_columns = ", ".join(
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in sql_types.items()
            )
            versions_query = f"SELECT {null_columns} WHERE false"

        select_exprs = [
            name if name in self.spec.key else f"max_by({name}, version) AS {name}"
            for name in self.columns
        ]
        query = f"SELECT {', '.join(select_exprs)} FROM ({versions_query}) GROUP BY {', '.join(self.spec.key)}"
        catalog.define_view(self.spark, self.name, query)
        self._shown = folders
