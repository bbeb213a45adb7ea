"""Merkle manifest of a dataset: a root digest that covers every row, and a short inclusion proof for each row.

Each source has a tree over its rows in id order, and a top tree combines the per-source roots (*subroots*). Trees are
stored as *blocks*: aligned subtrees of bounded height in van Emde Boas order. The blocks of a *tier* are built in
parallel and their roots become the leaves of the next tier, so no single task has to process an entire source.
"""

from dataclasses import asdict, dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fanpulse.functions.columns import quoted_col, integer_divide
from fanpulse.llm.veb_layout import DIGEST_BYTES, Layout
from fanpulse.operators.joins import join_lookup
from fanpulse.operators.ranking import with_global_row_number
from fanpulse.sources.inputs import create_literal_df
from fanpulse.workspace import materialize

# Id of the tree built over the subroots. Per-source trees are numbered from 0.
TOP_TREE = -1
NODE = ("tree", "tier", "position")
BLOCK = ("tree", "tier", "block")
BLOCK_FIELDS = "tree long, tier int, block long, n_blocks long, height int, n_leaves int, nodes binary"
PROOF_FIELDS = (
    "leaf string, subroot string, proof array<struct<left: string, right: string>>"
)
PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


@dataclass(frozen=True)
class TreeShape:
    """The columns hashed into each leaf and the tree's arity. ``block_height`` limits task size and affects no digest."""

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    block_height: int = 7

    def __post_init__(self):
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "a parent needs room for two children, and a block for one level"
            )

    @property
    def block_leaves(self) -> int:
        return self.arity**self.block_height

    def leaf(self) -> Column:
        """Return the row digest. Each value is encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
        values = [quoted_col(name).cast("string") for name in self.columns]
        fields = [
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        ]
        return unhex(sha2(concat(*fields), 256))

    def block(self) -> Column:
        return integer_divide(col("position"), lit(self.block_leaves))


@dataclass(frozen=True)
class Manifest:
    """A dataset's leaf positions (``places``) and tree nodes (``blocks``). ``root`` is None for an empty dataset."""

    shape: TreeShape
    root: str | None
    sources: DataFrame
    places: DataFrame
    blocks: DataFrame

    TABLES = ("sources", "places", "blocks")

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The header is written last, so a partial write can't be loaded."""
        for name in self.TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        header = asdict(self.shape) | {
            "columns": list(self.shape.columns),
            "root": lit(self.root).cast("string"),
        }
        one_row = self.blocks.sparkSession.range(1, numPartitions=1)
        one_row.select(
            *[lit(value).alias(name) for name, value in header.items()]
        ).write.parquet(f"{path}/header")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        header = spark.read.parquet(f"{path}/header").first()
        shape = TreeShape(tuple(header.columns), header.arity, header.block_height)
        return cls(
            shape,
            header.root,
            *[spark.read.parquet(f"{path}/{name}") for name in cls.TABLES],
        )


def _build_tier(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Build blocks from ``(tree, tier, position, width, digest)``, where ``width`` is the input node count per tree."""

    def build_block(rows: pa.Table) -> pa.Table:
        key = rows.slice(0, 1).select(BLOCK).to_pydict()
        width = rows["width"][0].as_py()
        # A tree's last block has the same height as the others, even if it is nearly empty.
        height = next(
            (h for h in range(shape.block_height) if shape.arity**h >= width),
            shape.block_height,
        )
        packed = Layout(shape.arity, height, len(rows)).build(
            b"".join(rows.sort_by("position")["digest"].to_pylist())
        )
        int32_fields = {
            "tier": key["tier"],
            "height": [height],
            "n_leaves": [len(rows)],
        }
        block = key | {
            name: pa.array(value, pa.int32()) for name, value in int32_fields.items()
        }
        return pa.table(
            block | {"n_blocks": [-(-width // shape.block_leaves)], "nodes": [packed]}
        )

    return materialize(
        nodes.withColumn("block", shape.block())
        .groupBy(*BLOCK)
        .applyInArrow(build_block, BLOCK_FIELDS)
    )


def block_root() -> Column:
    return substring("nodes", 1, DIGEST_BYTES).alias("digest")


def _build_trees(leaves: DataFrame, max_width: int, shape: TreeShape) -> DataFrame:
    """Build all blocks of the trees over ``(tree, position, width, digest)``. Each tree's last tier has one block."""
    nodes, tiers = leaves, []
    for tier in count():
        tiers.append(_build_tier(nodes.withColumn("tier", lit(tier)), shape))
        if max_width <= shape.block_leaves ** (tier + 1):
            return reduce(DataFrame.union, tiers)
        roots = (
            tiers[-1]
            .filter(col("n_blocks") > 1)
            .select("tree", "block", "n_blocks", block_root())
        )
        nodes = roots.toDF("tree", "position", "width", "digest")


def _assign_leaf_positions(
    docs: DataFrame, shape: TreeShape
) -> tuple[DataFrame, DataFrame]:
    """Return ``(source, tree, width)`` for each source and ``(doc_id, digest, tree, position, width)`` for each row."""
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("name")).alias("origin")
    leaves = materialize(
        docs.select(source_key, "doc_id", shape.leaf().alias("digest"))
    )
    numbered = with_global_row_number(
        leaves, [col("origin.name"), col("doc_id"), col("digest")]
    )
    extents = numbered.groupBy("origin").agg(
        F.min("list_position").alias("first"), F.count("*").alias("width")
    )
    sources = with_global_row_number(extents, [col("first")]).withColumnRenamed(
        "list_position", "number"
    )
    tree = (col("number") - 1).alias("tree")
    position = (col("list_position") - col("first")).alias("position")
    leaf_positions = join_lookup(numbered, sources, ["origin"]).select(
        "doc_id", "digest", tree, position, "width"
    )
    return sources.select(
        col("origin.name").alias("source"), tree, "width"
    ), materialize(leaf_positions)


def build_manifest(docs: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
    """Build a manifest from ``doc_id``, ``source`` and the columns listed in ``shape``. Other columns are ignored.

    Each group of ``arity`` consecutive nodes, including a shorter final group, is hashed with SHA-256 into a parent
    until one node remains. A single-row source uses its leaf as its subroot. Sources are sorted in byte order, nulls
    first. ``Manifest.sources`` lists ``(source, n_rows, subroot)``.

    Every row becomes a leaf, including duplicates, and texts are hashed in full. Null and empty values hash differently
    in every column. Null ids sort first and ties on id are broken by digest, so input order never affects the result.
    """
    sources, leaf_positions = _assign_leaf_positions(docs, shape)
    n_sources, max_width = sources.agg(F.count("*"), F.max("width")).first()
    source_blocks = _build_trees(leaf_positions.drop("doc_id"), max_width or 0, shape)
    subroots = source_blocks.filter(col("n_blocks") == 1).select("tree", block_root())
    top_cols = {
        "tree": lit(TOP_TREE).cast("long"),
        "position": col("tree"),
        "width": lit(n_sources).cast("long"),
    }
    top_blocks = _build_trees(subroots.withColumns(top_cols), n_sources, shape)
    root = top_blocks.filter(col("n_blocks") == 1).select(block_root()).first()

    summary_cols = col("width").alias("n_rows"), lower(F.hex("digest")).alias("subroot")
    summary = sources.join(subroots, "tree").select("source", *summary_cols)
    return Manifest(
        shape,
        root and root.digest.hex(),
        summary,
        leaf_positions.drop("width"),
        source_blocks.union(top_blocks),
    )


def _read_proofs(
    block: dict, positions: np.ndarray, shape: TreeShape
) -> dict[str, pa.Array]:
    """Return the digest, subroot and proof (siblings up to the root) for the block's leaves at ``positions``."""
    layout = Layout(shape.arity, block["height"], block["n_leaves"])
    slots = positions % shape.block_leaves
    digests = layout.leaves(block["nodes"], slots)
    block_proof = [tuple(step.values()) for step in block["proof"] or ()]
    subroots = (
        digests
        if (block["tree"], block["tier"]) == (TOP_TREE, 0)
        else [block["subroot"]] * len(slots)
    )
    proofs = pa.array(
        [proof + block_proof for proof in layout.proofs(block["nodes"], slots)],
        PROOF_TYPE,
    )
    return {
        "leaf": pa.array(digests, pa.string()),
        "subroot": pa.array(subroots, pa.string()),
        "proof": proofs,
    }


def _leaf_blocks_with_proofs(manifest: Manifest) -> DataFrame:
    """Return the blocks that contain row leaves, each with its ``subroot`` and the ``proof`` of its own root.

    Proofs are propagated down from the root one tier at a time, with one row per block.
    """
    shape, blocks = manifest.shape, manifest.blocks

    def propagate(rows: pa.Table) -> pa.Table:
        (block,) = rows.to_pylist()
        positions = block["block"] * shape.block_leaves + np.arange(block["n_leaves"])
        key = {
            name: pa.repeat(rows[name][0], len(positions)) for name in ("tree", "tier")
        }
        return pa.table(
            {**key, "position": positions, **_read_proofs(block, positions, shape)}
        )

    is_subroot = col("n_blocks") == 1
    in_top_tree = col("tree") == TOP_TREE
    subroot_key = array(lit(TOP_TREE), lit(0), "tree")
    root_key = when(is_subroot, subroot_key).otherwise(
        array("tree", col("tier") + 1, "block")
    )
    schema = f"tree long, tier int, position long, {PROOF_FIELDS}"
    proofs = create_literal_df(blocks.sparkSession, [], StructType.fromDDL(schema))

    def with_proofs(is_top: bool, tier: int) -> DataFrame:
        tier_blocks = blocks.filter(
            (in_top_tree == is_top) & (col("tier") == tier)
        ).withColumn("node", root_key)
        return tier_blocks.join(
            proofs.select(array(*NODE).alias("node"), "subroot", "proof"),
            "node",
            "left",
        ).drop("node")

    # Safe to collect: there are few tiers, since each is thousands of times narrower than the one below.
    tiers = sorted(
        blocks.select(in_top_tree, "tier").distinct().collect(), reverse=True
    )
    for is_top, tier in tiers[:-1]:
        proofs = proofs.union(
            materialize(
                with_proofs(is_top, tier)
                .groupBy(*BLOCK)
                .applyInArrow(propagate, schema)
            )
        )
    return with_proofs(False, 0)


def _match_rows_to_leaves(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and leaf position: the first match by digest, falling back to id."""
    first_position = F.min(struct("tree", "position"))
    id_key = struct("doc_id").alias("identity")
    by_digest = materialize(
        manifest.places.groupBy("digest").agg(first_position.alias("same_row"))
    )
    by_id = materialize(
        manifest.places.groupBy(id_key).agg(first_position.alias("same_id"))
    )
    doc_id = col("doc_id").cast(manifest.places.schema["doc_id"].dataType)
    hashed = materialize(df.select(doc_id, manifest.shape.leaf().alias("digest")))
    matched = join_lookup(hashed.select("*", id_key), by_digest, ["digest"], "left")
    matched = join_lookup(matched, by_id, ["identity"], "left").withColumn(
        "place", coalesce("same_row", "same_id")
    )
    located = matched.select(
        "doc_id", "digest", "place.*", monotonically_increasing_id().alias("row")
    )
    return materialize(located.withColumn("block", manifest.shape.block()))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf's hex digest and its proof. No other manifest data is needed."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all siblings in a proof, concatenated level by level from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


def verify_rows(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row against a manifest, returning ``(doc_id, leaf, subroot, proof, root, folded_root, verified)``.

    ``leaf``, ``subroot`` and ``proof`` are the values recorded for the row, looked up by id if the row has changed.
    ``folded_root`` is recomputed from the current row and the proof, and ``verified`` is true if it equals ``root``.

    Duplicate rows all get the proof of the first occurrence, and null ids match each other. A row whose id is not in
    the manifest gets ``root``, null proof columns and fails verification. Other columns are ignored, and empty input
    returns no rows.
    """
    shape = manifest.shape
    join_keys = ["tree", "block"]
    located = _match_rows_to_leaves(df, manifest)
    matched = located.dropna(subset="tree")
    # Duplicates of a row all map to the same block, so salt each block in proportion to its row count to avoid skew.
    n_salts = ceil(F.count("*") / shape.block_leaves).alias("n_readers")
    salt_counts = materialize(matched.groupBy(*join_keys).agg(n_salts))
    requests = join_lookup(matched, salt_counts, join_keys).withColumn(
        "reader", pmod(xxhash64("row"), "n_readers")
    )
    salts = explode(sequence(lit(0), col("n_readers") - 1))
    blocks = (
        _leaf_blocks_with_proofs(manifest)
        .join(salt_counts, join_keys)
        .withColumn("reader", salts)
    )

    def attach_proofs(request_rows: pa.Table, block_rows: pa.Table) -> pa.Table:
        proofs = _read_proofs(
            block_rows.to_pylist()[0], request_rows["position"].to_numpy(), shape
        )
        return pa.table(
            {
                "doc_id": request_rows["doc_id"],
                "digest": request_rows["digest"],
                **proofs,
            }
        )

    requests, blocks = (
        side.drop("row", "n_readers").groupBy(*join_keys, "reader")
        for side in (requests, blocks)
    )
    schema = f"{located.select('doc_id', 'digest').schema.toDDL()}, {PROOF_FIELDS}"
    unmatched = located.filter(col("tree").isNull()).select("doc_id", "digest")
    result = (
        requests.cogroup(blocks)
        .applyInArrow(attach_proofs, schema)
        .unionByName(unmatched, allowMissingColumns=True)
    )
    root = lit(manifest.root).cast("string")
    computed_root = compute_root_from_proof(lower(F.hex("digest")), col("proof"))
    result = result.withColumns({"root": root, "folded_root": computed_root}).drop(
        "digest"
    )
    return result.withColumn(
        "verified", coalesce(col("folded_root") == col("root"), lit(False))
    )


def missing_rows(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return ``(doc_id, leaf, n_missing)`` for each leaf with fewer unchanged copies in ``df`` than in the manifest."""
    expected = manifest.places.select("doc_id", "digest", lit(1).alias("n_missing"))
    deltas = expected.union(df.select("doc_id", manifest.shape.leaf(), lit(-1)))
    counts = deltas.groupBy("doc_id", lower(F.hex("digest")).alias("leaf")).agg(
        F.sum("n_missing").alias("n_missing")
    )
    return counts.filter(col("n_missing") > 0)
