import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from fanpulse.llm.manifest import (
    Manifest,
    TreeShape,
    build_manifest,
    missing_rows,
    proof_digest,
    verify_rows,
)
from fanpulse.llm.veb_layout import Layout
from tests.llm.support import prose
from tests.support import assert_rows

DOCS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and, for each leaf, the sibling hashes on its path to the root."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // span, arity)
            proof += (
                groups[group_index][:position] + groups[group_index][position + 1 :]
            )
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    """Return the expected ``(doc_id, leaf, subroot, root, proof digest)`` for each row."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        reference_merkle_tree(list(map(leaf, by_source[source])), arity)
        for source in sources
    ]
    root, source_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (
            row[0],
            leaf(row),
            subroot,
            root,
            digest(*leaf_proofs[by_source[source].index(row)], *source_proof),
        )
        for source, (subroot, leaf_proofs), source_proof in zip(
            sources, trees, source_proofs
        )
        for row in by_source[source]
    ]


def select_manifest_columns(df):
    return df.select("doc_id", "leaf", "subroot", "root", proof_digest(col("proof")))


def corpus(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = random.Random(4).sample(range(-1000, 1000), len(sources))
    return [
        (doc_id, source, "en", 9, f"é {prose(doc_id, 3)}")
        for doc_id, source in zip(ids, sources)
    ]


def test_four_level_binary_tree_has_van_emde_boas_order():
    addresses = [
        Layout(2, 3, 8).addresses(depth, np.arange(2**depth)).tolist()
        for depth in range(4)
    ]
    assert addresses == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


@pytest.mark.parametrize(("arity", "height"), [(2, 8), (3, 0), (3, 4), (3, 7), (5, 2)])
def test_addresses_match_recursive_definition(arity, height):
    def veb_order(depth, index, levels):
        if levels == 1:
            return [(depth, index)]
        top = levels // 2
        subtrees = [
            veb_order(depth + top, index * arity**top + child, levels - top)
            for child in range(arity**top)
        ]
        return sum(subtrees, veb_order(depth, index, top))

    layout = Layout(arity, height, arity**height)
    nodes = veb_order(0, 0, height + 1)
    assert [
        int(layout.addresses(depth, np.array(index))) for depth, index in nodes
    ] == list(range(len(nodes)))


@pytest.mark.parametrize(
    "shape",
    [TreeShape(), TreeShape(block_height=1), TreeShape(arity=2, block_height=3)],
)
def test_roots_and_proofs_match_reference_regardless_of_block_height(frame, shape):
    sizes = {
        None: 2,
        "": 1,
        "a": 3,
        "B": 4,
        "b": 9,
        "é": 10,
        "\uffff": 27,
        "🙂": 28,
        "z": 82,
        "zz": 1,
    }
    rows = corpus(sizes)
    manifest = build_manifest(frame(DOCS_SCHEMA, rows), shape)
    result = verify_rows(frame(DOCS_SCHEMA, rows), manifest)
    assert_rows(
        select_manifest_columns(result.filter("verified")),
        reference_manifest(rows, shape.arity),
    )
    assert_rows(manifest.sources.select("source", "n_rows"), sizes.items())


def test_saved_manifest_detects_changed_added_and_removed_rows(
    spark, frame, tmp_path, either_join
):
    rows = corpus({"a": 12, "b": 5})
    build_manifest(frame(DOCS_SCHEMA, rows), TreeShape(block_height=2)).save(
        str(tmp_path)
    )
    manifest = Manifest.load(spark, str(tmp_path))
    edited = (*rows[0][:4], "edited")
    moved = (rows[1][0], "b", *rows[1][2:])
    added = (5000, "a", "en", 1, "x")
    updated_df = frame(DOCS_SCHEMA, [edited, moved, added, *rows[3:]])

    result = verify_rows(updated_df, manifest)
    original = {row[0]: row for row in reference_manifest(rows)}
    assert_rows(
        select_manifest_columns(result.filter("verified")),
        [original[row[0]] for row in rows[3:]],
    )
    unmatched_row = (5000, None, None, manifest.root, None)
    assert_rows(
        select_manifest_columns(result.filter("NOT verified")),
        [original[edited[0]], original[moved[0]], unmatched_row],
    )
    assert (
        result.filter(col("doc_id") == edited[0]).first().folded_root
        == reference_manifest([edited, *rows[1:]])[0][3]
    )
    assert_rows(
        missing_rows(updated_df, manifest), [(row[0], leaf(row), 1) for row in rows[:3]]
    )


def test_hot_source_and_duplicate_rows_do_not_cause_task_skew(spark, setting, work_of):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    doc_id = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("doc_id")
    docs = spark.range(8000, numPartitions=8).select(doc_id, lit("hot").alias("source"))

    def verify():
        manifest = build_manifest(docs, TreeShape(("doc_id", "source"), block_height=4))
        assert verify_rows(docs, manifest).filter("verified").count() == 8000

    assert work_of(verify).most_fetched_by_a_task < 2500


def test_handles_edge_case_rows(frame):
    rows = [
        (None,) * 5,
        (None, None, "", 0, ""),
        (1, "a", None, None, "x" * 3_000_000),
        (2, "a", "en", -1, "-"),
    ]
    rows += [
        (3, "a", "en", 1, "one"),
        (3, "a", "en", 1, "two"),
        (3, "a", "en", 1, "two"),
        (3, "b", "en", 1, "two"),
    ]
    docs = frame(
        f"{DOCS_SCHEMA}, digest int, leaf int, tree int, root int, `meta.url` int", rows
    )
    assert_rows(
        select_manifest_columns(
            verify_rows(docs, build_manifest(docs)).filter("verified")
        ),
        reference_manifest(rows),
    )


def test_single_row_root_equals_leaf_and_empty_table_has_no_root(
    spark, frame, tmp_path
):
    (row,), empty_df = corpus({"a": 1}), frame(DOCS_SCHEMA, [])
    single_row_df = frame(DOCS_SCHEMA, [row])
    verified = verify_rows(single_row_df, build_manifest(single_row_df)).filter(
        "verified"
    )
    assert_rows(
        select_manifest_columns(verified), [(row[0], *[leaf(row)] * 3, digest())]
    )

    build_manifest(empty_df).save(str(tmp_path))
    empty_manifest = Manifest.load(spark, str(tmp_path))
    assert (
        empty_manifest.root is None and verify_rows(empty_df, empty_manifest).isEmpty()
    )
    assert_rows(
        verify_rows(single_row_df, empty_manifest).select("doc_id", "root", "verified"),
        [(row[0], None, False)],
    )
