"""Nearest-centroid language identification on character n-gram TF-IDF vectors, with several centroids per language."""

import math
import unicodedata
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, min_by, octet_length, size, struct, when

from fanpulse.llm.batches import map_texts
from fanpulse.llm.corpus import (
    split_by_size,
    transform_preserving_columns,
    sample_per_label,
    text_digest,
    join_by_text_digest,
)
from fanpulse.operators.joins import get_broadcast_threshold
from fanpulse.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
# The odd number nearest to 2**32 divided by the golden ratio, for multiplicative hashing.
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
DOCUMENTS_PER_CENTROID = 50
# Sparse storage takes 8 bytes per non-zero feature. From this count up, tasks use dense storage (4 bytes per dimension).
MIN_DENSE_FEATURES = N_FEATURES // 16
# Known languages score over half the median cosine similarity; other languages in the same script score about a fifth.
TOLERANCE = 0.35


@dataclass(frozen=True)
class LanguageTraining:
    """Training config: cluster up to ``max_documents`` full texts per language into at most ``centroids`` clusters."""

    max_documents: int = 2000
    centroids: int = 4
    iterations: int = 8


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character 1- to 4-grams and their counts, or empty arrays if the text has no letters.

    Letters are lowercased, combining marks are preserved, and separators between words collapse to a single space.
    """
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    if not is_letter.any():
        return np.empty(0, np.int32), np.empty(0, np.int32)
    codes = characters.view("<u4")
    mark_candidates = set(codes[~is_letter & (codes > 0x7F)].tolist())
    marks = [
        code
        for code in mark_candidates
        if unicodedata.category(chr(code)).startswith("M")
    ]
    in_word = is_letter | np.isin(codes, marks) if marks else is_letter
    codes = np.where(in_word, codes, ord(" "))[in_word | np.append(True, in_word[:-1])]

    hashes = [codes * NGRAM_HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + codes[offset:]) * NGRAM_HASH_MULTIPLIER)
    features, counts = np.unique(
        np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True
    )
    return features.astype(np.int32), counts.astype(np.int32)


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF weights with square-root term frequency scaling.

    Unlike log scaling, this keeps the vector's direction independent of the text length.
    """
    return np.sqrt(counts, dtype=np.float32) * idf[features]


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and a materialized table of centroids.

    Each centroid is a sparse unit vector, stored with its language's median cosine similarity and feature count.
    """

    idf: np.ndarray
    centroids: DataFrame


class _Classifier:
    """Task-local classifier for a shard of centroids: dense ones in matrix columns, sparse ones in an inverted index."""

    def __init__(self, idf: np.ndarray, centroids: pa.Table):
        centroids = centroids.sort_by("label")
        self.idf = idf
        self.languages = centroids["label"].to_pylist()
        self.usual_cosines, self.usual_sizes = (
            centroids[name].to_pylist() for name in ("usual_cosine", "usual_size")
        )
        features, weights = (
            pc.list_flatten(centroids[name]).to_numpy()
            for name in ("features", "weights")
        )
        sizes = pc.list_value_length(centroids["features"]).to_numpy()
        centroid_ids = np.arange(len(sizes), dtype=np.int32).repeat(sizes)
        is_dense = (sizes >= MIN_DENSE_FEATURES).repeat(sizes)

        self._dense_owners, columns = np.unique(
            centroid_ids[is_dense], return_inverse=True
        )
        self._dense = np.zeros((N_FEATURES, len(self._dense_owners)), np.float32)
        self._dense[features[is_dense], columns] = weights[is_dense]
        sparse_indices = np.flatnonzero(~is_dense)[
            np.argsort(features[~is_dense], kind="stable")
        ]
        self._owners = centroid_ids[sparse_indices]
        self._weights = weights[sparse_indices]
        self._starts = np.searchsorted(
            features[sparse_indices], np.arange(N_FEATURES + 1)
        )

    def _products(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        dot_products = np.zeros(len(self.languages))
        dot_products[self._dense_owners] = weights @ self._dense.take(features, axis=0)
        if len(self._owners):
            sizes = self._starts[features + 1] - self._starts[features]
            entries = np.arange(sizes.sum()) + np.repeat(
                self._starts[features] - (sizes.cumsum() - sizes), sizes
            )
            terms = self._weights[entries] * weights.repeat(sizes)
            dot_products += np.bincount(self._owners[entries], terms, len(dot_products))
        return dot_products

    def classify(self, text: str, tolerance: float) -> tuple[str, float, bool]:
        features, counts = gram_counts(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        weights = _tf_idf(features, counts, self.idf)
        similarities = self._products(features, weights) / np.linalg.norm(weights)
        nearest = int(similarities.argmax())
        # Short texts cover only some of a language's n-grams, so similarity scales with sqrt(feature count).
        expected = self.usual_cosines[nearest] * math.sqrt(
            min(1, len(features) / self.usual_sizes[nearest])
        )
        similarity = min(float(similarities[nearest]), 1.0)
        return self.languages[nearest], similarity, similarity < tolerance * expected


def _fit_centroids(
    examples: pa.Table, idf: np.ndarray, config: LanguageTraining
) -> pa.Table:
    """Run spherical k-means on one language's sample, using sparse document vectors."""
    examples = examples.sort_by("doc_id")
    sizes = pc.list_value_length(examples["features"]).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    features = pc.list_flatten(examples["features"]).to_numpy()
    weights = _tf_idf(features, pc.list_flatten(examples["counts"]).to_numpy(), idf)
    weights /= np.repeat(np.sqrt(np.add.reduceat(weights**2, offsets)), sizes)

    assignments = np.arange(len(sizes)) % min(
        config.centroids, math.ceil(len(sizes) / DOCUMENTS_PER_CENTROID)
    )
    for _ in range(config.iterations):
        cluster_masks = (
            np.repeat(assignments == cluster, sizes)
            for cluster in np.unique(assignments)
        )
        sums = (
            np.bincount(features[mask], weights[mask], N_FEATURES)
            for mask in cluster_masks
        )
        centroids = [
            (total / np.linalg.norm(total)).astype(np.float32) for total in sums
        ]
        similarities = np.array(
            [
                np.add.reduceat(centroid[features] * weights, offsets)
                for centroid in centroids
            ]
        )
        assignments = similarities.argmax(axis=0)

    medians = {
        "usual_cosine": float(np.median(similarities.max(axis=0))),
        "usual_size": float(np.median(sizes)),
    }
    metadata = {"label": examples["label"][0].as_py(), **medians}
    indices = [np.flatnonzero(centroid).astype(np.int32) for centroid in centroids]
    vectors = {
        "number": np.arange(len(indices)),
        "features": indices,
        "weights": list(map(np.take, centroids, indices)),
    }
    return pa.table(
        {name: [value] * len(indices) for name, value in metadata.items()} | vectors
    )


def fit_languages(
    docs: DataFrame, config: LanguageTraining = LanguageTraining()
) -> LanguageModel:
    """Fit centroids on the ``(doc_id, text, lang)`` rows that have an id, a language and at least one letter.

    Any number of languages is supported. Rows are deduplicated by id, keeping the maximum ``text`` value, and yield one
    example per distinct language for that id. Other columns are ignored, and empty input returns a model with no
    languages.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_per_label(docs, labels, config.max_documents)
    featurized = map_texts(
        sample, "text", "features array<int>, counts array<int>", gram_counts
    )
    examples = materialize(featurized.drop("text").filter(size("features") > 0))

    doc_counts = (
        examples.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    document_frequency = np.bincount(
        doc_counts["feature"].to_numpy(), doc_counts["count"].to_numpy(), N_FEATURES
    )
    idf = (1 + np.log((1 + examples.count()) / (1 + document_frequency))).astype(
        np.float32
    )

    metadata_schema = "label string, usual_cosine double, usual_size double"
    schema = (
        f"{metadata_schema}, number long, features array<int>, weights array<float>"
    )
    centroids = examples.groupBy("label").applyInArrow(
        lambda group: _fit_centroids(group, idf, config), schema
    )
    return LanguageModel(idf, materialize(centroids))


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``lang_pred`` (the nearest centroid's language), ``score`` (its cosine similarity) and ``rejected``.

    A text is rejected when its score is below ``tolerance`` times the expected similarity for that language and feature
    count. Null texts and texts without letters get ``und`` with a score of 0 and are rejected. A model trained on no
    examples predicts ``und`` for every text but does not reject those with letters. Ties are broken by language name.

    Each result depends only on the row's text, which is never truncated, so ids and duplicate rows need no special
    handling. The new columns overwrite existing columns of the same name, other columns pass through, and empty input
    returns no rows.

    If the centroids exceed the broadcast threshold, they are split into shards and the best match across shards is kept.
    """

    def predict_with_shard(shard: DataFrame, texts: DataFrame) -> DataFrame:
        classifier = _Classifier(model.idf, shard.toArrow())
        schema = "lang_pred string, score double, rejected boolean"
        return map_texts(
            texts, "text", schema, lambda text: classifier.classify(text, tolerance)
        )

    n_features = size("features")
    size_bytes = when(n_features >= MIN_DENSE_FEATURES, 4 * N_FEATURES).otherwise(
        8 * n_features
    ) + octet_length("label")
    shards = split_by_size(
        model.centroids,
        struct("label", "number"),
        size_bytes,
        get_broadcast_threshold(docs.sparkSession),
    )
    if len(shards) == 1:
        return predict_with_shard(shards[0], docs)
    texts = docs.select(text_digest(), "text")
    predictions = (
        materialize(predict_with_shard(shard, texts).drop("text"))
        for shard in shards
        if not shard.isEmpty()
    )
    best = min_by(
        struct("lang_pred", "score", "rejected"), struct(-col("score"), "lang_pred")
    ).alias("best")
    best_predictions = (
        reduce(DataFrame.union, predictions)
        .groupBy("digest")
        .agg(best)
        .select("digest", "best.*")
    )
    return join_by_text_digest(docs, materialize(best_predictions))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, tolerance: float = TOLERANCE
) -> DataFrame:
    """Filter out the rows rejected by :func:`identify_languages`, leaving the input columns unchanged."""
    return transform_preserving_columns(
        docs,
        lambda df: identify_languages(df, model, tolerance).filter(~col("rejected")),
    )
