"""Staged overwrites of the folders that downstream tools read at fixed paths: exports, reports and rejected rows.

Spark empties a folder before overwriting it, so a failed write would lose both the old and the new data. Instead,
all outputs are staged and then renamed into place once every write has finished. The replaced data is archived
under ``_superseded``. File systems without a native rename, such as object stores, copy the files instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fanpulse.sources import files

SUPERSEDED_DIR = "_superseded"


class Delivery:
    """Context manager that stages folders under ``output`` and commits either all or none of them on exit.

    The new data may be derived from the folders being replaced. If the job is killed mid-commit, each folder holds
    its complete old or new version, and at most one is missing. Rerunning the job completes the delivery.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self._staged = files.ManagedFolder(spark, output, "_delivery")
        self._keeps_partitions: dict[str, bool] = {}

    def folder(self, name: str, keep_other_partitions: bool = False) -> str:
        """Return the staging path for ``output/name``, to overwrite the whole folder or only the written partitions."""
        if name in self._keeps_partitions:
            raise ValueError(f"{name} is part of this delivery already")
        self._keeps_partitions[name] = keep_other_partitions
        return f"{self._staged.path}/{name}"

    def __enter__(self) -> "Delivery":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._commit()
        finally:
            self._staged.discard()

    def _replaced_in(self, name: str) -> list[str]:
        if not (
            self._keeps_partitions[name]
            and files.exists(self._spark, f"{self._output}/{name}")
        ):
            return [name]
        staged_names = [
            path.rpartition("/")[2]
            for path in files.list_children(self._spark, f"{self._staged.path}/{name}")
        ]
        return [f"{name}/{partition}" for partition in staged_names if "=" in partition]

    def _commit(self) -> None:
        archive_dir = (
            f"{self._output}/{SUPERSEDED_DIR}/{files.generate_unique_name('delivery')}"
        )
        moves = []
        for name in self._keeps_partitions:
            for relative_path in self._replaced_in(name):
                target_path = f"{self._output}/{relative_path}"
                if files.exists(self._spark, target_path):
                    moves.append((target_path, f"{archive_dir}/{relative_path}"))
                moves.append((f"{self._staged.path}/{relative_path}", target_path))
        files.move_with_rollback(self._spark, moves)
        self._spark.catalog.refreshByPath(self._output)


def publish_parquet(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet folder ``output/name`` with ``df``, and return a DataFrame that reads from it."""
    with Delivery(df.sparkSession, output) as delivery:
        df.write.partitionBy(*partition_by).parquet(delivery.folder(name))
    return df.sparkSession.read.schema(df.schema).parquet(f"{output}/{name}")


def list_superseded_outputs(spark: SparkSession, output: str) -> list[str]:
    """List the archive folders holding data replaced by deliveries to ``output``. No job reads them."""
    return files.list_children(
        spark, f"{files.qualify_path(spark, output)}/{SUPERSEDED_DIR}"
    )
