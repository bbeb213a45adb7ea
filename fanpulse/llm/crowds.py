"""Handle dense regions of an embedding space, where vectors share buckets without being near duplicates.

Vectors on the same topic have similar directions, so they collide in every hash table. Oversized candidate sets that
share members are therefore merged into one *dense cluster* (the ``crowd`` column), whose pairs are searched once. The
residuals from the cluster's centroid point in all directions, so hashing them with further rotations separates them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_sort,
    arrow_udf,
    avg,
    bool_and,
    ceil,
    col,
    collect_list,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
)

from fanpulse.llm.components import connected_components, with_component
from fanpulse.llm.cross_polytope import (
    COARSE_CELLS,
    coarse_cells,
    matrices_by_dimension,
    normalize_rows,
)
from fanpulse.operators.joins import join_lookup
from fanpulse.workspace import materialize

# In multiples of the distance threshold. Two matching vectors this far from a centroid have residuals at most 50
# degrees apart.
CORE_RADIUS = 1.2
BINS_PER_BLOCK = 4


@dataclass(frozen=True)
class DenseClusterSearch:
    """Settings for finding similar pairs within dense clusters.

    A cluster is compared in blocks of ``block_size`` vectors, with each vector replicated to every block. If that would
    take more than ``tables`` copies, the vector is instead hashed to one bin in each of that many tables. The default
    gives at least 99.9% recall, even for pairs at the similarity threshold and at the edge of the core.
    """

    tables: int = 256
    block_size: int = 4096
    seed: int = 1


def _assign_dense_clusters(members: DataFrame, block_size: int) -> DataFrame | None:
    """Return ``(group, crowd, copies)`` for the groups in oversized candidate sets, or None if there are none.

    ``copies`` is the number of vector copies those sets would shuffle for the group.
    """
    groups = materialize(members.groupBy("leader", "group").count())
    n_blocks = ceil((F.sum("count") - F.max("count")) / block_size).alias("n_blocks")
    oversized_sets = materialize(
        groups.groupBy("leader").agg(n_blocks).filter(col("n_blocks") > 1)
    )
    if oversized_sets.isEmpty():
        return None

    memberships = join_lookup(groups, oversized_sets, ["leader"])
    copies = F.sum(col("count") * col("n_blocks"))
    min_leaders = materialize(
        memberships.groupBy("group").agg(
            F.min("leader").alias("node"), copies.alias("copies")
        )
    )
    overlaps = join_lookup(memberships, min_leaders, ["group"]).select("leader", "node")
    merged = with_component(min_leaders, connected_components(overlaps))
    return materialize(
        merged.select("group", col("component_id").alias("crowd"), "copies")
    )


def _plan_cluster_bins(
    vectors: DataFrame, clusters: DataFrame, config: DenseClusterSearch
) -> DataFrame:
    """Return ``(crowd, n_bins)`` for clusters that need fewer vector copies when merged than as separate sets."""
    sizes = (
        vectors.groupBy("crowd")
        .count()
        .join(clusters.groupBy("crowd").agg(F.sum("copies").alias("copies")), "crowd")
    )
    n_blocks = ceil(col("count") / config.block_size)
    hashed_copies = config.tables * ceil(n_blocks / COARSE_CELLS)
    n_bins = when(
        n_blocks > hashed_copies, least(n_blocks * BINS_PER_BLOCK, lit(COARSE_CELLS))
    ).otherwise(1)
    is_cheaper = col("count") * least(n_blocks, hashed_copies) < col("copies")
    return materialize(sizes.filter(is_cheaper).select("crowd", n_bins.alias("n_bins")))


def _compute_centroids(vectors: DataFrame) -> DataFrame:
    """Return ``(crowd, centre)``, where ``centre`` is the mean of the cluster's unit vectors."""
    with_scale = vectors.withColumn(
        "scale", array_max(transform("vector", lambda x: F.abs(x)))
    )
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + (x / col("scale")) ** 2)
    )
    coords = with_scale.withColumn("length", norm).select(
        "*", posexplode("vector").alias("axis", "x")
    )
    means = coords.groupBy("crowd", "axis").agg(
        avg(col("x") / col("scale") / col("length")).alias("mean")
    )
    centroid = array_sort(collect_list(struct("axis", "mean")))["mean"]
    return materialize(means.groupBy("crowd").agg(centroid.alias("centre")))


def _residual_bins(threshold: float, config: DenseClusterSearch) -> Column:
    """Hash each vector's residual from its centroid to one bin per table.

    Returns null within the core radius, where the residuals of matching vectors can point in any direction.
    """
    core_radius = CORE_RADIUS * math.sqrt(2 - 2 * threshold)

    @arrow_udf("array<short>")
    def hash_residuals(
        vectors: pa.Array, centroids: pa.Array, n_bins: pa.Array
    ) -> pa.Array:
        bins = [None] * len(vectors)
        n_bins = n_bins.to_numpy()
        for rows, values in matrices_by_dimension(vectors):
            residuals = normalize_rows(values) - centroids.take(
                rows
            ).flatten().to_numpy().reshape(values.shape)
            non_core = np.linalg.norm(residuals, axis=1) > core_radius
            if non_core.any():
                for row, cells in zip(
                    rows[non_core],
                    coarse_cells(residuals[non_core], config.tables, config.seed),
                ):
                    bins[row] = (cells % n_bins[row]).astype(np.int16)
        return pa.array(bins, pa.list_(pa.int16()))

    return hash_residuals("vector", "centre", "n_bins")


def crowd_vectors(
    vectors: DataFrame,
    members: DataFrame,
    threshold: float,
    block_size: int,
    config: DenseClusterSearch,
) -> DataFrame | None:
    """Return ``(node, group, vector, crowd, bins)`` for vectors in dense clusters, or None if no set is oversized.

    ``vectors`` has the first three of these columns, and ``members`` has the ``leader`` of each candidate set a node
    belongs to. A set is oversized if it has more than ``block_size`` members excluding its largest group. Two vectors
    in a cluster are candidates if their ``bins`` match at any position. A group is included in a cluster entirely or
    not at all. A group with any vector in the core of a hashed cluster falls back to its candidate sets.
    """
    clusters = _assign_dense_clusters(members, block_size)
    if clusters is None:
        return None

    clustered = join_lookup(
        vectors.select("node", "group", "vector"), clusters.drop("copies"), ["group"]
    )
    layouts = _plan_cluster_bins(clustered, clusters, config)
    unhashed = join_lookup(
        clustered, layouts.filter(col("n_bins") == 1).select("crowd"), ["crowd"]
    )
    binned = unhashed.withColumn("bins", array(lit(0).cast("short")))
    large_clusters = layouts.filter(col("n_bins") > 1)
    if large_clusters.isEmpty():
        return materialize(binned)

    vectors_to_hash = join_lookup(clustered, large_clusters, ["crowd"])
    with_centroids = join_lookup(
        vectors_to_hash, _compute_centroids(vectors_to_hash), ["crowd"]
    )
    hashed = materialize(
        with_centroids.select(
            *clustered.columns, _residual_bins(threshold, config).alias("bins")
        )
    )
    group_flags = hashed.groupBy("group").agg(
        bool_and(col("bins").isNotNull()).alias("is_outer")
    )
    non_core_vectors = join_lookup(
        hashed, materialize(group_flags.filter("is_outer").select("group")), ["group"]
    )
    return materialize(binned.unionByName(non_core_vectors))
