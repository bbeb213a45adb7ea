from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from fanpulse.llm.manifest import TreeShape, build_manifest
from fanpulse.llm.manifest_changes import changed_rows, changed_sources
from tests.support import assert_rows

DOCS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
SMALL_BLOCKS = TreeShape(block_height=2)

OLD_ROWS = [
    (2 * number, "abc"[number % 3], "en", 4, f"text {number}") for number in range(90)
]
OLD_ROWS += [
    (None,) * 5,
    (None, None, "", 0, ""),
    (500, "gone", "en", 1, "x"),
    *[(600, "b", "en", 1, "copy")] * 20,
]
NEW_ROWS = [
    (0, "a", "en", 4, "edited"),
    (2, "a", *OLD_ROWS[1][2:]),
    (7, "b", None, None, "x" * 100_000),
    *OLD_ROWS[2:91],
]
NEW_ROWS += [(700, "new", "en", 1, "x"), *[(600, "b", "en", 1, "copy")] * 31]


def reference_changes(old_rows, new_rows):
    removed, added = (
        Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
        for left, right in ((old_rows, new_rows), (new_rows, old_rows))
    )
    change_types = {
        (True, True): "changed",
        (True, False): "removed",
        (False, True): "added",
    }
    return [
        (key, change_types[key in removed, key in added], removed[key], added[key])
        for key in removed | added
    ]


@pytest.fixture(scope="module")
def releases(frame):
    conflicting_schema = f"{DOCS_SCHEMA}, gain int, change int, block int"
    return [
        build_manifest(frame(conflicting_schema, rows), SMALL_BLOCKS)
        for rows in (OLD_ROWS, NEW_ROWS)
    ]


def test_changed_rows_match_full_diff(releases, either_join):
    assert_rows(changed_rows(*releases), reference_changes(OLD_ROWS, NEW_ROWS))


def test_changed_sources_excludes_unchanged_sources(releases):
    assert_rows(
        changed_sources(*releases),
        [(None, 2, 1), ("a", 30, 31), ("b", 50, 61), ("gone", 1, 0), ("new", 0, 1)],
    )


def test_changed_rows_handles_empty_manifests_and_different_tree_shapes(
    frame, releases
):
    assert changed_rows(
        releases[0], build_manifest(frame(DOCS_SCHEMA, OLD_ROWS), TreeShape(arity=2))
    ).isEmpty()
    assert_rows(
        changed_rows(build_manifest(frame(DOCS_SCHEMA, [])), releases[1]),
        reference_changes([], NEW_ROWS),
    )
    with pytest.raises(ValueError, match="same columns"):
        changed_rows(
            releases[0],
            build_manifest(frame(DOCS_SCHEMA, []), TreeShape(("doc_id", "source"))),
        )


def test_diff_of_large_source_shuffles_only_changed_blocks(spark, work_of):
    def make_manifest(n_rows, text):
        docs = spark.range(n_rows).select(
            col("id").alias("doc_id"), lit("hot").alias("source"), text.alias("text")
        )
        return build_manifest(
            docs, TreeShape(("doc_id", "source", "text"), block_height=5)
        )

    old = make_manifest(30_000, lit(False))
    new = make_manifest(30_001, col("id") == 12_345)
    changes = []
    assert (
        work_of(lambda: changes.extend(changed_rows(old, new).collect())).n_shuffled
        < 1500
    )
    assert_rows(changes, [(12_345, "changed", 1, 1), (30_000, "added", 0, 1)])
