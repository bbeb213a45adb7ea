"""Test helpers for comparing results against DuckDB queries or expected rows."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fanpulse import schemas


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is not None, repr(value))
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:8]}"
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(_values_match, a, e))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (actual, expected): {mismatches[:3]}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in schemas.INPUTS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        rows = expected.fetchall()
    assert rows, "an empty result proves nothing"
    assert_rows(actual, rows)


def fetch(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def data_files(directory: Path) -> set[Path]:
    """Return the part files under a directory. Spark uses unique file names, so a rewrite produces new paths."""
    return set(directory.rglob("part-*"))


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row and column by writing to the noop sink."""
    df.write.format("noop").mode("overwrite").save()


@dataclass
class TaskMetrics:
    """Metrics for the tasks run by a Spark action."""

    tasks: list[dict]

    @property
    def n_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self.tasks
        )

    @property
    def bytes_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self.tasks
        )

    @property
    def most_fetched_by_a_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        )

    @property
    def n_written(self) -> int:
        return sum(task["Output Metrics"]["Records Written"] for task in self.tasks)

    @property
    def n_read(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self.tasks)

    @property
    def most_read_by_a_task(self) -> int:
        return max(task["Input Metrics"]["Records Read"] for task in self.tasks)
