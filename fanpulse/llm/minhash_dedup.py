"""Near-duplicate detection with MinHash LSH: banding, signature filtering, exact verification and connected components.

Only band hashes are shuffled for the full corpus. Documents with identical shingle sets are deduplicated before
banding, and texts are compared only for documents that share a band with another.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from fanpulse.llm import candidates
from fanpulse.llm.batches import as_matrix, map_texts
from fanpulse.llm.components import connected_components, with_component
from fanpulse.llm.corpus import id_or_surrogate, transform_preserving_columns
from fanpulse.operators.joins import join_lookup, semi_join
from fanpulse.sources.files import generate_unique_name
from fanpulse.workspace import materialize, materialize_result

# Combines word hashes into a shingle hash. It is the odd integer nearest to 2**64 divided by the golden ratio.
SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLES_PER_BATCH = 512
# A document takes one extra slot in its block per this many shingles, which also bounds a tile's size in bytes.
SHINGLES_PER_SLOT = 4000
# Maximum probability that the signature filter rejects a pair whose similarity is exactly at the threshold.
SIGNATURE_MISS_PROBABILITY = 1e-7


@dataclass(frozen=True)
class MinHash:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words`` words becomes
    a single shingle. With the default bands, the false negative rate is 1 in 20,000 at exactly 80% similarity and 1 in
    two million at 85%. Pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 25
    rows_per_band: int = 5
    block_size: int = 256
    seed: int = 0

    @cached_property
    def _hash_family(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            1 << 64, size=(2, self.n_minima), dtype=np.uint64
        )

    @property
    def n_minima(self) -> int:
        return self.bands * self.rows_per_band

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values required before two documents are compared exactly."""
        n, p = self.n_minima, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(cdf)
            if probability > SIGNATURE_MISS_PROBABILITY
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return the text's distinct shingles as sorted 64-bit hashes."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        n_shingles = len(words) - width + 1
        shingle_hashes = word_hashes[:n_shingles]
        for offset in range(1, width):
            shingle_hashes = (
                shingle_hashes * SHINGLE_MULTIPLIER
                + word_hashes[offset : offset + n_shingles]
            )
        sorted_hashes = np.sort(shingle_hashes)
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the minimum of each multiply-add-shift hash function over all shingles."""
        multipliers, offsets = self._hash_family
        minima = np.full(self.n_minima, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            hashes = np.multiply.outer(
                shingles[start : start + SHINGLES_PER_BATCH] >> 32, multipliers
            )
            hashes += offsets
            np.minimum(minima, hashes.min(axis=0), out=minima)
        return (minima >> 32).astype(np.int32)

    def sketch(self, text: str) -> tuple[int, bytes, list[int]]:
        """Return the size of the text's shingle set, a 128-bit digest of that set, and one LSH bucket per band."""
        shingles = self.shingles(text)
        bands = self.signature(shingles).reshape(self.bands, -1)
        buckets = [
            xxhash.xxh3_64_intdigest(band, band_index) >> 1
            for band_index, band in enumerate(bands)
        ]
        return len(shingles), xxhash.xxh3_128_digest(shingles), buckets

    def _verified_partners(
        self, signature: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        matches = others == signature
        shares_band = (
            matches.reshape(len(others), self.bands, self.rows_per_band)
            .all(axis=2)
            .any(axis=1)
        )
        return shares_band & (matches.sum(axis=1) >= self.least_agreement)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Merge the tile's groups linked by a verified pair, and map each relabeled group to its new minimum id."""
        signatures = as_matrix(tile["signature"])
        blocks = tile["block"].to_numpy()
        is_diagonal = tile["low_block"][0] == tile["high_block"][0]
        shingle_sets = [self.shingles(text) for text in tile["text"].to_pylist()]
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets = np.split(
            shingle_ids,
            np.cumsum([len(shingles) for shingles in shingle_sets[:-1]], dtype=int),
        )
        in_current = np.zeros(len(vocabulary), bool)

        old_groups = tile["group"].to_numpy()
        groups = old_groups.copy()
        for row, current in enumerate(shingle_sets):
            candidate_rows = np.flatnonzero(
                (groups[:row] != groups[row])
                & (is_diagonal | (blocks[:row] != blocks[row]))
            )
            in_current[current] = True
            for other in candidate_rows[
                self._verified_partners(signatures[row], signatures[candidate_rows])
            ].tolist():
                if groups[other] == groups[row]:
                    continue
                n_shared = np.count_nonzero(in_current[shingle_sets[other]])
                if n_shared and 100 * n_shared >= self.percent * (
                    len(current) + len(shingle_sets[other]) - n_shared
                ):
                    low, high = sorted((groups[row], groups[other]))
                    groups[groups == high] = low
            in_current[current] = False

        relabeled, first_indices = np.unique(
            old_groups[groups != old_groups], return_index=True
        )
        return pa.table(
            {
                "node": relabeled,
                "component_id": groups[groups != old_groups][first_indices],
            }
        )


def _verify_links(
    tiles: DataFrame, candidate_docs: DataFrame, minhash: MinHash
) -> DataFrame:
    docs_by_tile = join_lookup(candidate_docs, tiles, ["node"]).groupBy(
        *candidates.TILE_KEY
    )
    return docs_by_tile.applyInArrow(
        lambda tile: minhash.link_tile(tile), "node long, component_id long"
    )


def _get_candidate_docs(
    texts: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the text, shingle count and full signature of each document that shares a band with another."""

    def compute_signature(text: str) -> tuple[int, np.ndarray]:
        shingles = minhash.shingles(text)
        return len(shingles), minhash.signature(shingles)

    candidate_texts = semi_join(texts, members, ["node"])
    deduped = (
        candidate_texts.select("node", make_valid_utf8("text").alias("text"))
        .dropna()
        .distinct()
    )
    return materialize(
        map_texts(
            deduped, "text", "n_shingles long, signature array<int>", compute_signature
        )
    )


def _prune_candidates(candidate_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(node, may_be_smaller)`` for candidates that share enough shingles with the rest to reach the threshold.

    At similarity ``t``, the intersection covers at least ``t`` of the larger set and ``2t / (1 + t)`` of the smaller.
    A shingle that occurs only once can't be shared, so counting those prunes candidates without pairwise comparison.
    """
    texts = candidate_docs.withColumn("owner", xxhash64("node", "text"))
    shingled = map_texts(
        texts,
        "text",
        "shingles array<long>",
        lambda text: (minhash.shingles(text).view(np.int64),),
    )
    by_shingle = shingled.select("owner", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.min("owner").alias("owner"), count("*").alias("n_uses")
    ).filter(col("n_uses") == 1)
    counts = texts.select("node", "owner", "n_shingles").join(
        singletons.groupBy("owner").count(), "owner", "left"
    )

    size = col("n_shingles")
    n_shared = size - coalesce("count", lit(0))
    may_be_smaller = bool_or(
        (100 + minhash.percent) * n_shared >= 2 * minhash.percent * size
    ).alias("may_be_smaller")
    return materialize(
        counts.filter(100 * n_shared >= minhash.percent * size)
        .groupBy("node")
        .agg(may_be_smaller)
    )


def _find_cross_group_links(
    unresolved: DataFrame, candidate_docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find links between groups within oversized candidate sets, comparing every pair that can't be pruned."""
    eligible = _prune_candidates(
        semi_join(candidate_docs, unresolved, ["node"]), minhash
    )
    # Every linked pair has a smaller set. Ungrouped documents that can't be the smaller one (e.g. pages from the same
    # template) therefore don't need comparing with each other, so they share one side, like the members of a group.
    larger_only = ~col("may_be_smaller") & (col("node") == col("group"))
    with_side = join_lookup(unresolved, eligible, ["node"]).withColumn(
        "side", struct(when(~larger_only, col("group")))
    )
    tiles = candidates.build_cross_group_tiles(
        materialize(with_side), minhash.block_size, "side"
    )
    return _verify_links(tiles.drop("side", "may_be_smaller"), candidate_docs, minhash)


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    non_empty = sketches.filter(col("n_shingles") > 0)
    by_digest = non_empty.groupBy("digest").agg(
        F.min("node").alias("original"), F.max("node").alias("last")
    )
    duplicates = materialize(
        by_digest.filter(col("original") < col("last")).drop("last")
    )
    non_empty = join_lookup(non_empty, duplicates, ["digest"], "left").withColumn(
        "original", coalesce("original", "node")
    )

    entries = non_empty.filter(col("node") == col("original"))
    entries = entries.select("node", "n_shingles", explode("buckets").alias("bucket"))
    weight = F.max(1 + floor(col("n_shingles") / SHINGLES_PER_SLOT)).alias("weight")
    members = candidates.build_candidate_sets(entries, lit(True), weight)
    oversized = candidates.find_oversized_candidate_sets(members, minhash.block_size)
    candidate_docs = _get_candidate_docs(texts, members, minhash)

    # This pass resolves every candidate set that fits in one block, and links most of an oversized set to its leader.
    tiles = candidates.build_leader_tiles(
        join_lookup(members, oversized, ["leader"], "left")
    )
    links = _verify_links(
        tiles.withColumn("group", col("node")), candidate_docs, minhash
    )
    components = connected_components(links.union(non_empty.select("node", "original")))
    if oversized.isEmpty():
        return components

    grouped = with_component(
        join_lookup(members, oversized.select("leader"), ["leader"]), components
    )
    unresolved = candidates.filter_multi_group_sets(
        grouped.withColumnRenamed("component_id", "group")
    )
    if unresolved.isEmpty():
        return components
    return connected_components(
        _find_cross_group_links(unresolved, candidate_docs, minhash).union(components)
    )


def _assign_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def build_groups() -> DataFrame:
        texts = docs.select(
            "doc_id",
            id_or_surrogate("doc_id", "text").alias("node"),
            col("text").cast("string"),
        )
        sketched = map_texts(
            texts,
            "text",
            "n_shingles long, digest binary, buckets array<long>",
            minhash.sketch,
        )
        sketches = materialize(sketched.drop("text"))
        return with_component(
            sketches.select("doc_id", "node", "n_shingles"),
            _find_components(texts, sketches, minhash),
        )

    return materialize_result(docs.sparkSession, build_groups).withColumn(
        "kept", col("node") == col("component_id")
    )


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``. Other columns are ignored.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Null or blank
    texts have no shingles and are never linked. Texts are not truncated. Rows with the same id are treated as one
    document: a match on any of its texts links it, and all its rows get the same component. Rows with a null id use a
    surrogate id of at least 2**62. Empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, minhash).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of the documents that :func:`near_duplicate_groups` keeps, with all columns unchanged.

    Rows with the same id and text are deduplicated. The texts are shuffled once.
    """
    node_col = generate_unique_name("node")
    rank_col = generate_unique_name("place")
    dropped = (
        _assign_duplicate_groups(docs, minhash)
        .filter(~col("kept"))
        .select(col("node").alias(node_col))
        .distinct()
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        keyed = df.withColumn(node_col, id_or_surrogate("doc_id", "text"))
        retained = keyed.join(dropped.hint("shuffle_hash"), node_col, "left_anti")
        tiebreaker = to_json(struct(*df.drop("text").columns))
        window = Window.partitionBy(node_col, xxhash64("text")).orderBy(tiebreaker)
        return retained.withColumn(rank_col, row_number().over(window)).filter(
            col(rank_col) == 1
        )

    return transform_preserving_columns(docs, deduplicate)
