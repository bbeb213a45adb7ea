"""Connected components by alternating large-star and small-star.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each edge is stored once, directed
from the higher id (``node``) to the lower (``lower``). Each step is a pre-aggregated minimum and a join, so adjacency
lists are never collected and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from fanpulse.operators.joins import join_lookup
from fanpulse.workspace import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = join_lookup(edges, min_neighbours, ["lower"], "left", most_rows=n_edges)
    return joined.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), ["node"], most_rows=n_edges)
    source_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    return joined.select(
        source_node.alias("node"), col("lowest").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("lower", "node")).alias("is_higher", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_higher").alias("has_lower"), count("*").alias("degree")
    )
    return degrees.filter((col("has_lower") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component_id)`` for every connected node except each component's minimum, which is its id.

    ``pairs`` has two columns of node ids, in either order. Duplicate edges, self-loops and edges with a null endpoint
    are ignored. Each iteration is written to shared storage, so losing an executor costs at most the current iteration.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("lower")
    )
    edges = materialize(edges.filter(col("node") > col("lower")).distinct())
    while not _is_star_forest(edges):
        n_edges = edges.count()
        edges = materialize(_small_star(_large_star(edges, n_edges), n_edges))
    return edges.withColumnRenamed("lower", "component_id")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each row's ``node``, defaulting to the node's own id."""
    joined = join_lookup(df, components, ["node"], "left")
    return joined.withColumn("component_id", coalesce("component_id", "node"))
