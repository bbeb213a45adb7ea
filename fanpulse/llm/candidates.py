"""Group candidates from hash buckets into comparison tasks of bounded size, without materializing pairs as rows.

Near duplicates share many buckets. To compare them once rather than once per bucket, buckets with the same minimum
node, their *leader*, are merged into one *candidate set*. A set too large for one task is split into *blocks*. A *tile*
is either a single block or a pair of blocks that are compared with each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fanpulse.operators.joins import join_lookup
from fanpulse.workspace import materialize

TILE_KEY = ("leader", "low_block", "high_block")


def build_candidate_sets(
    entries: DataFrame, is_leader_eligible: Column, *aggregates: Column
) -> DataFrame:
    """Return ``(leader, node, *aggregates)`` for the ``(bucket, node, ...)`` entries in buckets with multiple nodes.

    Buckets with no entry satisfying ``is_leader_eligible`` are dropped. The aggregates must include the node's
    ``weight``, the amount of block capacity it uses.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min(when(is_leader_eligible, col("node"))).alias("leader"),
        (F.min("node") < F.max("node")).alias("shared"),
    )
    leaders = materialize(
        buckets.filter(col("shared") & col("leader").isNotNull()).drop("shared")
    )
    return materialize(
        join_lookup(entries, leaders, ["bucket"])
        .groupBy("leader", "node")
        .agg(*aggregates)
    )


def find_oversized_candidate_sets(members: DataFrame, block_size: int) -> DataFrame:
    """Return ``(leader, n_blocks)`` for the candidate sets that need more than one block."""
    sizes = members.groupBy("leader").agg(
        ceil(F.sum("weight") / block_size).alias("n_blocks")
    )
    return materialize(sizes.filter(col("n_blocks") > 1))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "node"), n_blocks)


def build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of each candidate set, replicating the leader to every tile.

    A null ``n_blocks`` means one block. The cost is linear in the size of the set, and the tiles are sufficient to
    connect any number of nodes that are similar to the leader.
    """
    n_blocks = coalesce("n_blocks", lit(1))
    is_leader = col("node") == col("leader")
    blocks = when(is_leader, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_assign_block(n_blocks))
    )
    assigned = members.withColumn("block", explode(blocks)).drop("n_blocks", "weight")
    return assigned.withColumns({"low_block": col("block"), "high_block": col("block")})


def filter_multi_group_sets(members: DataFrame) -> DataFrame:
    """Keep the members of candidate sets that contain more than one ``group``."""
    set_flags = members.groupBy("leader").agg(
        (F.min("group") < F.max("group")).alias("divided")
    )
    return materialize(
        join_lookup(
            members,
            materialize(set_flags.filter("divided").select("leader")),
            ["leader"],
        )
    )


def build_cross_group_tiles(
    members: DataFrame, block_size: int, group_column: str = "group"
) -> DataFrame:
    """Build tiles that compare each pair in a candidate set exactly once if their ``group_column`` values differ.

    A pair is compared in a single-block tile, or in a two-block tile if their ``block`` differs. The largest group of
    an oversized set gets dedicated blocks that are never compared with each other, so a million known duplicates plus
    one node from another group cost a million comparisons. A set with only one group produces no tiles.
    """
    groups = members.groupBy("leader", col(group_column).alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    largest_group = F.max(struct("weight", "group")).alias("top")
    sizes = groups.groupBy("leader").agg(F.sum("weight").alias("total"), largest_group)
    main_weight = when(col("total") > block_size, col("top.weight")).otherwise(0)
    layouts = sizes.filter(col("total") > col("top.weight")).select(
        "leader",
        when(main_weight > 0, col("top.group")).alias("main_group"),
        ceil(main_weight / block_size).alias("n_main"),
        ceil((col("total") - main_weight) / block_size).alias("n_mixed"),
    )

    is_main = col(group_column) == col("main_group")
    n_main = col("n_main")
    n_mixed = col("n_mixed")
    n_paired_blocks = when(is_main, n_mixed).otherwise(n_mixed + n_main)
    return (
        join_lookup(members, materialize(layouts), ["leader"])
        .withColumn(
            "block",
            when(is_main, n_mixed + _assign_block(n_main)).otherwise(
                _assign_block(n_mixed)
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("main_group", "n_main", "n_mixed", "partner", "weight")
    )
