"""Detect near-duplicate embeddings with cross-polytope LSH, verifying candidates by exact cosine similarity."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from fanpulse.llm import candidates
from fanpulse.llm.batches import as_matrix
from fanpulse.llm.components import connected_components, with_component
from fanpulse.llm.corpus import id_or_surrogate
from fanpulse.llm.cross_polytope import (
    CrossPolytope,
    matrices_by_dimension,
    normalize_rows,
)
from fanpulse.llm.crowds import DenseClusterSearch, crowd_vectors
from fanpulse.operators.joins import join_lookup
from fanpulse.workspace import materialize, materialize_result

ROWS_PER_STRIP = 256
ROUNDING_MARGIN = 1e-12

# Takes a tile and the left and right row indices of its pairs; returns a mask of the pairs this tile should count.
PairOwnershipFilter = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def _lsh_buckets(vector: Column, scope: Column, hashing: CrossPolytope) -> Column:
    """Return a vector's primary and probe LSH buckets, namespaced by scope, or null if the vector is invalid."""

    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        buckets = [None] * len(vectors)
        scopes = scopes.to_numpy()
        for rows, values in matrices_by_dimension(vectors):
            is_valid = np.isfinite(values).all(axis=1) & values.any(axis=1)
            if is_valid.any():
                for row, cells in zip(
                    rows[is_valid], hashing.cells(normalize_rows(values[is_valid]))
                ):
                    table_ids = np.arange(len(cells)) // hashing.probes
                    buckets[row] = (cells * hashing.tables + table_ids) ^ scopes[row]
        return pa.array(buckets, pa.list_(pa.int64()))

    return compute_buckets(vector, scope)


def _find_cliques(
    members: DataFrame, vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return ``(node, group)`` for vectors in oversized candidate sets within half the threshold angle of a leader.

    By the triangle inequality, all vectors in a group are linked to each other, so their pairs can be counted without
    being compared. This keeps the cost linear in the number of duplicates of a vector.
    """
    min_cosine = math.sqrt((1 + threshold) / 2) + ROUNDING_MARGIN

    def filter_near_leader(tile: pa.Table) -> pa.Table:
        normed = normalize_rows(as_matrix(tile["vector"]))
        is_leader = pc.equal(tile["node"], tile["leader"]).to_numpy()
        return pa.table({"node": tile["node"], "group": tile["leader"]}).filter(
            normed @ normed[is_leader][0] >= min_cosine
        )

    oversized = join_lookup(
        members,
        candidates.find_oversized_candidate_sets(members, block_size),
        ["leader"],
    )
    tiles = join_lookup(
        vectors.select("node", "vector"),
        candidates.build_leader_tiles(oversized),
        ["node"],
    )
    clique_members = tiles.groupBy(*candidates.TILE_KEY).applyInArrow(
        filter_near_leader, "node long, group long"
    )
    return materialize(
        clique_members.groupBy("node").agg(F.min("group").alias("group"))
    )


def _owns_first_shared_bucket(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, hashing: CrossPolytope
) -> np.ndarray:
    """Flag pairs whose first shared bucket belongs to this candidate set, excluding pairs in the same dense cluster."""
    n_slots = hashing.tables * hashing.probes
    buckets = as_matrix(tile["buckets"]).reshape(
        len(tile), hashing.tables, hashing.probes
    )
    probe_hits = [
        buckets[indexed][:, :, :1] == buckets[query]
        for indexed, query in ((left, right), (right, left))
    ]
    collisions = np.hstack([hits.reshape(len(left), n_slots) for hits in probe_hits])
    first_hit = collisions.argmax(axis=1)
    query = np.where(first_hit < n_slots, right, left)
    same_cluster = (
        pc.equal(tile["crowd"].take(left), tile["crowd"].take(right))
        .fill_null(False)
        .to_numpy()
    )
    return (
        collisions.any(axis=1)
        & (tile["slots"].to_numpy()[query] >> (first_hit % n_slots) & 1 == 1)
        & ~same_cluster
    )


def _is_first_shared_bin(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs in a dense cluster's bin that did not collide in any earlier hash table."""
    unseen_pairs = np.arange(len(left))
    for bins in as_matrix(tile["bins"]).T[: tile["table"][0].as_py()]:
        unseen_pairs = unseen_pairs[
            bins[left[unseen_pairs]] != bins[right[unseen_pairs]]
        ]
    return np.bincount(unseen_pairs, minlength=len(left)) > 0


def _local_component_ids(
    n_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    labels = np.arange(n_rows)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    return labels


def _verify_links(
    tiles: DataFrame, threshold: float, owns_pair: PairOwnershipFilter
) -> DataFrame:
    """Verify pairs by cosine similarity; return each linked vector's degree and smallest reachable node per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, groups, blocks = (
            tile[name].to_numpy() for name in ("node", "group", "block")
        )
        low_block = tile["low_block"][0].as_py()
        high_block = tile["high_block"][0].as_py()
        low_rows = np.flatnonzero(blocks == low_block)
        high_rows = np.flatnonzero(blocks == high_block)
        normed = normalize_rows(as_matrix(tile["vector"]))
        high_vectors = normed[high_rows].T
        n_links = np.zeros(len(tile), np.int64)
        labels = np.arange(len(tile))
        for start in range(0, len(low_rows), ROWS_PER_STRIP):
            strip = low_rows[start : start + ROWS_PER_STRIP]
            is_linked = (normed[strip] @ high_vectors >= threshold) & (
                groups[strip, None] != groups[high_rows]
            )
            if low_block == high_block:
                is_linked &= strip[:, None] < high_rows
            if is_linked.any():
                rows, columns = np.nonzero(is_linked)
                is_owned = owns_pair(tile, strip[rows], high_rows[columns])
                left = strip[rows[is_owned]]
                right = high_rows[columns[is_owned]]
                n_links += np.bincount(
                    np.concatenate([left, right]), minlength=len(tile)
                )
                labels = _local_component_ids(len(tile), labels[left], labels[right])[
                    labels
                ]
        return pa.table(
            {"node": nodes, "n_links": n_links, "reached": nodes[labels]}
        ).filter(n_links > 0)

    return tiles.groupBy(*candidates.TILE_KEY).applyInArrow(
        verify_tile, "node long, n_links long, reached long"
    )


def _build_candidate_set_tiles(
    vectors: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles for the candidate sets. Pairs within the same dense cluster or clique need no comparison here."""
    group_key = struct(
        "crowd", when(col("crowd").isNull(), col("group")).alias("group")
    )
    assignments = candidates.build_cross_group_tiles(
        members.withColumn("party", group_key), block_size, "party"
    )
    return join_lookup(vectors.drop("vec_id"), assignments.drop("party"), ["node"])


def _build_dense_cluster_tiles(clustered: DataFrame, block_size: int) -> DataFrame:
    """Build tiles for the dense clusters, treating each bin as a candidate set."""
    entries = clustered.select(
        "node", "group", "crowd", posexplode("bins").alias("table", "bin")
    )
    bin_key = xxhash64("crowd", "table", "bin").alias("leader")
    members = entries.select(bin_key, "node", "group", "table", lit(1).alias("weight"))
    return join_lookup(
        clustered.drop("group", "crowd"),
        candidates.build_cross_group_tiles(members, block_size),
        ["node"],
    )


def _find_links(
    vectors: DataFrame,
    threshold: float,
    hashing: CrossPolytope,
    block_size: int,
    crowd_search: DenseClusterSearch,
) -> DataFrame:
    entries = vectors.select("node", posexplode("buckets").alias("slot", "bucket"))
    is_primary_bucket = col("slot") % hashing.probes == 0
    slot_mask = bit_or(expr("shiftleft(1L, slot)")).alias("slots")
    members = candidates.build_candidate_sets(
        entries, is_primary_bucket, slot_mask, lit(1).alias("weight")
    )

    cliques = _find_cliques(members, vectors, threshold, block_size)
    degrees = cliques.groupBy("group").agg((count("*") - 1).alias("n_links"))
    n_clique_nodes = cliques.count()
    links = join_lookup(
        cliques, degrees, ["group"], most_rows=n_clique_nodes
    ).withColumnRenamed("group", "reached")

    def with_group(df: DataFrame) -> DataFrame:
        return join_lookup(df, cliques, ["node"], "left", n_clique_nodes).withColumn(
            "group", coalesce("group", "node")
        )

    members = with_group(members)
    clustered = crowd_vectors(
        with_group(vectors), members, threshold, block_size, crowd_search
    )
    if clustered is None:
        members = members.withColumn("crowd", lit(None).cast("long"))
    else:
        members = join_lookup(
            members, clustered.select("node", "crowd"), ["node"], "left"
        )
        tiles = _build_dense_cluster_tiles(clustered, crowd_search.block_size)
        links = links.unionByName(_verify_links(tiles, threshold, _is_first_shared_bin))

    tiles = _build_candidate_set_tiles(vectors, members, block_size)
    owns_pair = partial(_owns_first_shared_bucket, hashing=hashing)
    return materialize(_verify_links(tiles, threshold, owns_pair).unionByName(links))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    hashing: CrossPolytope = CrossPolytope(),
    block_size: int = 256,
    crowd_search: DenseClusterSearch = DenseClusterSearch(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each vector in a ``(vec_id, embedding)`` DataFrame.

    Two vectors are candidates when one probes the other's primary bucket, and linked when their double-precision cosine
    similarity is at least ``threshold``. If ``within`` names a column, they must also share a non-null value in it.
    ``component_id`` is the smallest id in the connected component, and that vector is marked ``kept``.
    ``crowd_search`` generates the candidates in dense clusters, where many unlinked vectors share the same buckets.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links, and vectors of
    different dimensions never link. Rows are deduplicated by id, keeping the greatest vector. A row with a null id is
    processed under a surrogate id of at least 2**62. Other columns are ignored, and empty input returns no rows.
    """

    def build_components() -> DataFrame:
        scope = col(within) if within else lit(0)
        scoped = embeddings.select(
            "vec_id", scope.alias("scope"), col("embedding").alias("vector")
        )
        max_record = F.max(struct("vector", "scope", "vec_id")).alias("version")
        deduplicated = scoped.groupBy(
            id_or_surrogate("vec_id", "scope", "vector").alias("node")
        ).agg(max_record)
        scoped_vector = when(
            col("scope").isNotNull(), col("vector").cast("array<double>")
        )
        buckets = _lsh_buckets(
            scoped_vector, xxhash64("scope", size(scoped_vector)), hashing
        ).alias("buckets")
        vectors = materialize(
            deduplicated.select("node", "version.*").select(
                "vec_id", "node", "vector", buckets
            )
        )

        links = _find_links(vectors, threshold, hashing, block_size, crowd_search)
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = (
            vectors.select("vec_id", "node")
            .join(degrees, "node", "left")
            .fillna(0, "n_links")
        )
        labeled = with_component(
            nodes, connected_components(links.select("node", "reached"))
        )
        is_representative = col("node") == col("component_id")
        return labeled.select(
            "vec_id", "n_links", "component_id", is_representative.alias("kept")
        )

    return materialize_result(embeddings.sparkSession, build_components)
