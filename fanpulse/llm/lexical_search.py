"""Exact BM25 ranking of a corpus against a set of query items, using tiled dense matrix multiplication.

Items are sent to the document partitions in size-bounded batches, so no documents or postings are shuffled. Each task
multiplies tiles of item weights by tiles of document impacts and keeps only its top-k documents per item. Scores are
integers throughout, so rankings don't depend on tile sizes, partitioning or summation order.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    make_valid_utf8,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from fanpulse.functions.columns import integer_divide
from fanpulse.llm.batches import map_texts
from fanpulse.llm.corpus import split_by_size, text_or_empty
from fanpulse.llm.score_tiles import ItemTile, Postings
from fanpulse.workspace import materialize, materialize_result

# Byte translation table for UTF-8 text: lowercases A-Z and replaces non-alphanumeric ASCII with a space.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
WEIGHT_SCALE, IMPACT_SCALE = 1000, 1_000_000
ITEM_OVERHEAD_BYTES = 64
MERGE_SALT_BUCKETS = 256


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with k1 in tenths and b in percent. Weights are in thousandths, impacts in millionths."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 can't be negative, and b lies between 0 and 100 percent"
            )

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        return floor(WEIGHT_SCALE * log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_percent(self, length: Column, n_docs: int, total_length: int) -> Column:
        scaled_length = integer_divide(
            length.cast("decimal(18,0)") * (self.b_percent * n_docs), lit(total_length)
        )
        return 100 - self.b_percent + scaled_length

    def impacts(
        self, term_freqs: np.ndarray, length_percents: np.ndarray
    ) -> np.ndarray:
        scaled_freqs = 1000 * term_freqs.astype(np.int64)
        return (
            IMPACT_SCALE
            * scaled_freqs
            // (scaled_freqs + self.k1_tenths * length_percents)
        )


@dataclass(frozen=True)
class Tiling:
    """Tile and batch sizes. They limit memory use and never affect results.

    Each multiplication is ``items`` x ``terms`` by ``terms`` x ``documents``. The corpus is scanned once per batch of
    items, and a batch holds at most ``batch_bytes`` of text, excluding its longest item.
    """

    items: int = 256
    terms: int = 2048
    documents: int = 512
    batch_bytes: int = 8 << 20


def split_terms(text: str) -> list[bytes]:
    """Tokenize text into UTF-8 terms: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    return text.encode().translate(NORMALIZATION_TABLE).split()


def _item_batches(items: DataFrame, batch_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into enough batches for each to fit the size limit."""
    deduped = materialize(
        items.select(
            "item_id", make_valid_utf8(text_or_empty("text")).alias("text")
        ).distinct()
    )
    size = octet_length("text").cast("long") + ITEM_OVERHEAD_BYTES
    return (
        batch.toArrow()
        for batch in split_by_size(
            deduped, struct("item_id", "text"), size, batch_bytes
        )
    )


def _count_item_terms(texts: list[str]) -> tuple[dict[bytes, int], Postings]:
    """Return the items' vocabulary (term to zero-based id) and each item's term frequencies."""
    vocabulary: dict[bytes, int] = {}
    entries = (
        (row, vocabulary.setdefault(term, len(vocabulary)), term_freq)
        for row, text in enumerate(texts)
        for term, term_freq in Counter(split_terms(text)).items()
    )
    return vocabulary, Postings(*np.fromiter(entries, (np.int64, 3)).T.copy())


def _count_document_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Return the total ``length``, in-vocabulary ``terms`` and their ``counts`` for each document with any terms."""

    def count_terms(text: str) -> tuple[int, np.ndarray, np.ndarray]:
        terms = split_terms(text)
        term_ids = np.fromiter(
            map(vocabulary.get, terms, repeat(-1)), np.int32, len(terms)
        )
        return len(terms), *np.unique(term_ids[term_ids >= 0], return_counts=True)

    texts = docs.select(col("doc_id").cast("long"), "text")
    doc_terms = map_texts(
        texts, "text", "length long, terms array<int>, counts array<long>", count_terms
    )
    return materialize(doc_terms.drop("text").filter(col("length") > 0))


def _term_weights(
    doc_terms: DataFrame, n_terms: int, n_docs: int, bm25: Bm25
) -> np.ndarray:
    doc_freqs = doc_terms.select(explode("terms").alias("term")).groupBy("term").count()
    # Safe to collect: at most one row per term in the batch.
    idf_table = doc_freqs.select(
        "term", bm25.weight(col("count"), n_docs).alias("weight")
    ).toArrow()
    weights = np.zeros(n_terms, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _top_k_hits(
    hits: DataFrame, top_k: int, *partition_cols: str | Column
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= top_k
    )


def _rank_batch(
    docs: DataFrame,
    batch: pa.Table,
    schema: StructType,
    top_k: int,
    bm25: Bm25,
    tiling: Tiling,
) -> DataFrame:
    vocabulary, tf = _count_item_terms(batch["text"].to_pylist())
    item_ids = batch["item_id"].combine_chunks()
    n_terms = len(vocabulary)
    doc_terms = _count_document_terms(docs, vocabulary)
    n_docs, total_length = doc_terms.agg(count("*"), F.sum("length")).first()
    weights = Postings(
        tf.rows,
        tf.terms,
        tf.values * _term_weights(doc_terms, n_terms, n_docs, bm25)[tf.terms],
    )

    def rank_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items = range(len(item_ids))
        tiles = [
            ItemTile(items[i : i + tiling.items], weights, tiling.terms, top_k)
            for i in items[:: tiling.items]
        ]
        for record_batch in record_batches:
            for start in range(0, len(record_batch), tiling.documents):
                chunk = record_batch.slice(start, tiling.documents)
                rows = pc.list_parent_indices(chunk["terms"]).to_numpy()
                values = bm25.impacts(
                    chunk["counts"].flatten().to_numpy(),
                    chunk["length_percent"].to_numpy()[rows],
                )
                impacts = Postings(rows, chunk["terms"].flatten().to_numpy(), values)
                id_is_null = chunk["doc_id"].is_null().to_numpy(zero_copy_only=False)
                for tile in tiles:
                    tile.meet(
                        impacts,
                        chunk["doc_id"].fill_null(0).to_numpy(),
                        id_is_null,
                        n_terms,
                    )
        for tile in tiles:
            item, score, id_is_null, doc_id = (
                tile.hits[name].copy() for name in tile.hits.dtype.names
            )
            yield pa.record_batch(
                [item_ids.take(item), item, pa.array(doc_id, mask=id_is_null), score],
                schema.names,
            )

    length_percent = bm25.length_percent(
        col("length"), n_docs, total_length or 1
    ).alias("length_percent")
    hits = doc_terms.select("doc_id", "terms", "counts", length_percent).mapInArrow(
        rank_partition, schema
    )
    # Every task emits up to k hits per item, so merge within salt buckets before the final top-k.
    salted = hits.withColumn("lane", spark_partition_id() % MERGE_SALT_BUCKETS)
    return _top_k_hits(
        _top_k_hits(salted, top_k, "item", "lane"), top_k, "item"
    ).select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top_k: int = 20,
    bm25: Bm25 = Bm25(),
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for the ``top_k`` highest-scoring documents per item.

    ``docs`` has columns ``(doc_id, text)`` and ``items`` has ``(item_id, text)``. The score is the sum of weight times
    impact over the item's terms, including repeats, and only positive scores are returned. Ties are broken by
    ascending id, nulls last. Statistics are computed over the full texts, without truncation.

    Texts that are null, empty or have no terms are excluded as documents and match nothing as items. ``docs`` is not
    deduplicated, so a duplicate row counts and can be returned twice. Duplicate items count once, and distinct items
    with the same or a null id are ranked separately. Other columns are ignored. If either input is empty, so is the
    result.
    """
    if min(top_k, tiling.items, tiling.terms, tiling.documents, tiling.batch_bytes) < 1:
        raise ValueError("top_k and all tile sizes must be positive")
    schema = StructType().add("item_id", items.schema["item_id"].dataType)
    schema = schema.add("item", "integer").add("doc_id", "long").add("score", "long")
    rankings = (
        materialize_result(
            docs.sparkSession,
            partial(_rank_batch, docs, batch, schema, top_k, bm25, tiling),
        )
        for batch in _item_batches(items, tiling.batch_bytes)
    )
    return reduce(DataFrame.union, rankings)
