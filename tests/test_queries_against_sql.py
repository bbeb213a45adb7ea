"""Tests that every query with reference SQL matches DuckDB's result on edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from fanpulse.cli import QUERIES
from tests.support import assert_matches_sql


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected comparisons concurrently, since a single small query underutilizes the machine."""

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
