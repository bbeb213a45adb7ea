"""Update catalog tables and views that have concurrent readers. This module never deletes data files."""

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from hashlib import blake2s

from pyspark.sql import SparkSession

from fanpulse.sources.files import generate_unique_name

# Table property storing a hash of each partition's location, which avoids one catalog lookup per partition.
LOCATION_HASHES_PROPERTY = "fanpulse.placed"


def qualified_name(namespace: str, name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", namespace):
        raise ValueError(f"{namespace!r} is not a valid namespace")
    return f"{namespace}.{name}"


def quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_columns_ddl(columns: Iterable[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns)


def _hash_location(location: str) -> str:
    return blake2s(location.encode(), digest_size=5).hexdigest()


def _record_location_hashes(
    spark: SparkSession, name: str, locations: Iterable[str]
) -> None:
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{LOCATION_HASHES_PROPERTY}' = '{' '.join(map(_hash_location, locations))}')"
    )


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {quote_sql_string(location)}"
    )


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create the view or alter it atomically. ``CREATE OR REPLACE`` would drop it first."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


@dataclass(frozen=True)
class ExternalTable:
    """Definition of an external Parquet table, stored at ``location`` or at the locations of its ``partitions``."""

    columns: Mapping[str, str]
    location: str
    partition_by: tuple[str, ...]
    partitions: Mapping[str, str]
    bucket_by: tuple[str, ...]
    n_buckets: int

    def put(self, spark: SparkSession, name: str) -> None:
        """Create table ``name`` from this definition, or alter it in place so that it stays readable throughout.

        For changes Spark can't make in place, such as rebucketing or dropping a column, a new table is swapped in.
        """
        if not spark.catalog.tableExists(name):
            return self._create(spark, name)
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )
        if metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"{name} is taken by a view or by a table whose files belong to the catalog"
            )
        existing_columns = dict(spark.table(name).dtypes)
        if not (
            existing_columns.items() <= self.columns.items()
            and self._is_laid_out_as(metadata)
        ):
            return self._succeed(spark, name)

        if new_columns := [
            column
            for column in self.columns.items()
            if column[0] not in existing_columns
        ]:
            spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({_format_columns_ddl(new_columns)})"
            )
        if metadata.get("location") != self.location:
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION {quote_sql_string(self.location)}"
            )
        if self.partition_by:
            existing_partitions = {
                row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
            }
            self._put_partitions(
                spark,
                name,
                existing_partitions,
                metadata.get("table_properties", {})
                .get(LOCATION_HASHES_PROPERTY, "")
                .split(),
            )
        spark.catalog.refreshTable(name)

    def _is_laid_out_as(self, metadata: dict) -> bool:
        keys = [
            tuple(metadata.get(f"{key_type}_columns", ()))
            for key_type in ("partition", "bucket")
        ]
        layout = (
            metadata.get("provider", "").lower(),
            *keys,
            metadata.get("num_buckets", 0),
        )
        return layout == ("parquet", self.partition_by, self.bucket_by, self.n_buckets)

    def _create(self, spark: SparkSession, name: str) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        bucket_key = ", ".join(self.bucket_by)
        bucket_clause = (
            f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {self.n_buckets} BUCKETS"
            if bucket_key
            else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({_format_columns_ddl(self.columns.items())}) "
            f"USING parquet {partition_clause} {bucket_clause} LOCATION {quote_sql_string(self.location)}"
        )
        self._put_partitions(spark, name, set(), [])

    def _put_partitions(
        self,
        spark: SparkSession,
        name: str,
        existing: set[str],
        location_hashes: list[str],
    ) -> None:
        desired = self.partitions
        unchanged = {
            partition
            for partition in desired.keys() & existing
            if _hash_location(desired[partition]) in location_hashes
        }
        if unchanged == existing == desired.keys():
            return
        if unchanged != existing:
            # Invalidate the hashes of changing partitions first, so a retry can't trust them after a partial update.
            _record_location_hashes(spark, name, map(desired.get, unchanged))
        if add_clauses := [
            f"PARTITION ({partition}) LOCATION {quote_sql_string(desired[partition])}"
            for partition in desired.keys() - existing
        ]:
            spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
        for partition in (desired.keys() & existing) - unchanged:
            spark.sql(
                f"ALTER TABLE {name} PARTITION ({partition}) SET LOCATION {quote_sql_string(desired[partition])}"
            )
        if drop_clauses := [
            f"PARTITION ({partition})" for partition in existing - desired.keys()
        ]:
            spark.sql(f"ALTER TABLE {name} DROP {', '.join(drop_clauses)}")
        _record_location_hashes(spark, name, desired.values())

    def _succeed(self, spark: SparkSession, name: str) -> None:
        new_table = generate_unique_name(f"{name}_next")
        old_table = generate_unique_name(f"{name}_retired")
        self._create(spark, new_table)
        spark.sql(f"ALTER TABLE {name} RENAME TO {old_table}")
        spark.sql(f"ALTER TABLE {new_table} RENAME TO {name}")
        spark.sql(f"DROP TABLE {old_table}")
