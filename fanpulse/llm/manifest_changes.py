"""Diff two releases of a dataset using only their Merkle manifests.

A block's root digest covers all its leaves, so blocks whose roots match in both releases are skipped and only the
remaining leaves are compared. An update affects one block, as does appending rows after a source's last id. Inserting
or deleting a row shifts the later blocks of its source, which adds work but doesn't change the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from fanpulse.llm.manifest import TOP_TREE, Manifest, block_root
from fanpulse.operators.joins import semi_join
from fanpulse.workspace import materialize


def _leaf_blocks(manifest: Manifest) -> DataFrame:
    leaf_blocks = manifest.blocks.filter((col("tier") == 0) & (col("tree") != TOP_TREE))
    return materialize(leaf_blocks.select("tree", "block", "height", block_root()))


def _leaves_in_unmatched_blocks(
    manifest: Manifest, blocks: DataFrame, other_blocks: DataFrame, sign: int
) -> DataFrame:
    unmatched = materialize(
        blocks.join(other_blocks, ["block", "height", "digest"], "left_anti").select(
            "tree", "block"
        )
    )
    leaves = semi_join(
        manifest.places.withColumn("block", manifest.shape.block()),
        unmatched,
        ["tree", "block"],
    )
    return leaves.select("doc_id", "digest", lit(sign).alias("gain"))


def changed_rows(old: Manifest, new: Manifest) -> DataFrame:
    """Return ``(doc_id, change, n_removed, n_added)`` for each id whose rows differ between the two manifests.

    ``change`` is ``added``, ``removed``, or ``changed`` if the id has both removed and added rows, e.g. after an update
    or a move to another source. Duplicate rows are counted, null ids are grouped as one id, and either manifest may be
    empty. The trees may differ in shape, but must hash the same columns, including ``doc_id`` and ``source``.
    """
    if old.shape.columns != new.shape.columns or not {"doc_id", "source"} <= set(
        new.shape.columns
    ):
        raise ValueError(
            "both manifests must cover the same columns, with doc_id and source among them"
        )
    before = _leaf_blocks(old)
    after = _leaf_blocks(new)
    leaves = _leaves_in_unmatched_blocks(old, before, after, -1).union(
        _leaves_in_unmatched_blocks(new, after, before, 1)
    )
    delta = col("gain")
    net_changes = (
        leaves.groupBy("doc_id", "digest")
        .agg(F.sum(delta).alias("gain"))
        .filter(delta != 0)
    )
    counts = net_changes.groupBy("doc_id").agg(
        F.sum(greatest(-delta, lit(0))).alias("n_removed"),
        F.sum(greatest(delta, lit(0))).alias("n_added"),
    )
    change = (
        when(col("n_removed") == 0, "added")
        .when(col("n_added") == 0, "removed")
        .otherwise("changed")
    )
    return counts.select("doc_id", change.alias("change"), "n_removed", "n_added")


def changed_sources(old: Manifest, new: Manifest) -> DataFrame:
    """Return ``(source, n_rows_before, n_rows_after)`` for each added, removed or changed source, including null."""
    before, after = (
        manifest.sources.select("source", struct("subroot", "n_rows").alias(name))
        for name, manifest in (("before", old), ("after", new))
    )
    by_source = before.unionByName(after, allowMissingColumns=True).groupBy("source")
    paired = by_source.agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    row_counts = [
        coalesce(f"{name}.n_rows", lit(0)).alias(f"n_rows_{name}")
        for name in ("before", "after")
    ]
    return paired.filter(~col("before").eqNullSafe(col("after"))).select(
        "source", *row_counts
    )
