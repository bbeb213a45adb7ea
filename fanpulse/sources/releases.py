"""Manifests that track the current data folders for a set of tables.

Rows are written to a new folder and become visible only once a *release* references it. A release is one small
manifest file covering all tables in an output folder, so they are updated atomically and can be discovered by a
session with an empty catalog.
"""

import json
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from fanpulse.sources import files

# Placeholder partition name for tables with no partition column.
UNPARTITIONED = ""


@dataclass(frozen=True)
class TableManifest:
    """A table's SQL column types and the folder of each non-empty partition, such as ``week=3``.

    ``arrivals`` tracks folders of appended rows until their files are moved into the partition's main folder.
    """

    columns: dict[str, str] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    arrivals: dict[str, str] = field(default_factory=dict)

    def folders_of(self, partitions: Iterable[str]) -> list[str]:
        """Return all data folders for the given partitions."""
        return [
            paths[name]
            for name in partitions
            for paths in (self.folders, self.arrivals)
            if name in paths
        ]

    def all_folders(self) -> list[str]:
        return self.folders_of(self.folders)

    def newest_partition(self) -> str | None:
        """Return the partition with the highest value, or None if there are no partitions."""
        return max(self.folders, key=partition_number, default=None)


def partition_number(partition: str) -> int:
    return int(partition.partition("=")[2])


@dataclass(frozen=True)
class Release:
    """Versioned table manifests, with paths relative to the tables' root. ``n_buckets`` of 0 means unbucketed."""

    number: int = 0
    n_buckets: int = 0
    tables: dict[str, TableManifest] = field(default_factory=dict)

    @classmethod
    def current(cls, spark: SparkSession, folder: str) -> "Release":
        """Load the latest release in ``folder``, or return an empty release if none has been published."""
        release_paths = [
            path
            for path in files.list_children(spark, f"{folder}/_releases")
            if path.endswith(".json")
        ]
        if not release_paths:
            return cls()
        metadata = json.loads(files.read_text(spark, release_paths[-1]))
        tables = {
            name: TableManifest(**manifest)
            for name, manifest in metadata["tables"].items()
        }
        return cls(metadata["number"], metadata["n_buckets"], tables)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Commit this release. Raises ``FileExistsError`` if another job has already committed the same number."""
        files.create_text(
            spark,
            f"{folder}/_releases/{self.number:09d}.json",
            json.dumps(asdict(self), indent=2),
        )

    def settle(self, spark: SparkSession, folder: str) -> "Release":
        """Move all appended files into their partition folders and return the resulting release.

        Idempotent: any job can finish this for an interrupted one, and steps already completed elsewhere are skipped.
        """
        if not any(manifest.arrivals for manifest in self.tables.values()):
            return self
        for manifest in self.tables.values():
            for partition, append_folder in manifest.arrivals.items():
                _move_files(
                    spark,
                    f"{folder}/{append_folder}",
                    f"{folder}/{manifest.folders[partition]}",
                )
        tables = {
            name: replace(manifest, arrivals={})
            for name, manifest in self.tables.items()
        }
        with suppress(FileExistsError):
            replace(self, number=self.number + 1, tables=tables).write(spark, folder)
        return self.current(spark, folder).settle(spark, folder)

    def content(self, table_name: str) -> TableManifest:
        return self.tables.get(table_name, TableManifest())


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    for file in files.list_children(spark, source):
        if file.endswith(".parquet"):
            with suppress(FileExistsError):
                files.move(spark, file, f"{target}/{file.rpartition('/')[2]}")
