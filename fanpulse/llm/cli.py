"""Run a corpus query over a data folder and save its whole result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fanpulse.llm import queries
from fanpulse.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fanpulse.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--source", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument(
        "--save", required=True, help="new folder to write the result to"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](spark or build_session(), args.source).write.parquet(args.save)
