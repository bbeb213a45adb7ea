"""Toxicity scoring with two Kneser-Ney bigram language models, one for toxic text and one for ordinary text.

Each class has an interpolated model with an absolute discount ``D``::

    P(word | context) = max(n(context, word) - D, 0) / n(context) + backoff(context) * P(word)
    P(word)           = max(n(word) - D, 0) / n + backoff * P_shared(word)

Every ``n`` is a continuation count, the number of distinct words preceding the n-gram, so duplicate texts have no
effect. An n-gram keeps class-specific counts only if it is frequent enough, and skewed enough toward one class, to be
discriminative. All other probability mass goes to the backoff distribution, which uses counts pooled across both
classes. A rare word that appears in the minority class by chance therefore carries no signal.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count_if,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from fanpulse.llm.batches import map_texts
from fanpulse.llm.corpus import sample_per_label, text_digest, join_by_text_digest
from fanpulse.llm.decontamination import WORD_REGEX
from fanpulse.operators.joins import get_broadcast_threshold, join_lookup
from fanpulse.workspace import materialize

CLASSES = ("ordinary", "toxic")
LIKELIHOOD_COLUMNS = [f"{name}_log_likelihood" for name in CLASSES]
WORD_PATTERN = regex.compile(WORD_REGEX, regex.VERSION1)
TEXT_START = 0
# An odd multiplier near 2**63 divided by the golden ratio, used to combine two word hashes into one bigram hash.
PAIR_MULTIPLIER = np.int64(0x4F1BBCDCBFA53E0B)


def word_hashes(text: str) -> np.ndarray:
    """Hash each word to 64 bits. A word is any run of letters, marks and digits, or a single Kana or Han character."""
    words = WORD_PATTERN.findall(text.lower(), concurrent=False)
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    ).view(np.int64)


@dataclass(frozen=True)
class ToxicityTraining:
    """Training hyperparameters for the toxicity models.

    At most ``max_documents`` texts per class are sampled, with no truncation or count pruning. An n-gram is
    discriminative when its rate in one class is at least ``min_ratio`` times its rate in the other and the difference
    passes the Bayesian information criterion.
    """

    max_documents: int = 10_000
    discount: float = 0.75
    min_ratio: float = 8.0


@dataclass(frozen=True)
class _Part:
    """One term of both models: a materialized lookup table with one column per class, plus defaults for unseen keys."""

    rows: DataFrame
    keys: tuple[str, ...]
    unseen: tuple[float, float]

    def joined_to(self, df: DataFrame, output_col: str) -> DataFrame:
        lookup = self.rows.select(*self.keys, array(*CLASSES).alias(output_col))
        joined = join_lookup(df, lookup, self.keys, "left")
        return joined.withColumn(
            output_col, coalesce(output_col, lit(list(self.unseen)))
        )


class _SortedLookup:
    """A ``_Part`` collected into sorted key and value arrays for binary search within a task."""

    # Keep the annotation quoted, or it would be serialized to the tasks and force them to import the joins module.
    def __init__(self, part: "_Part"):
        table = part.rows.toArrow()
        keys = self._folded(*[table[name].to_numpy() for name in part.keys])
        order = np.argsort(keys)
        # A maximum-value sentinel key avoids a bounds check in the search. Its row holds the defaults for unseen keys.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._values = np.vstack(
            [
                np.column_stack([table[name].to_numpy() for name in CLASSES])[order],
                part.unseen,
            ]
        )

    @staticmethod
    def _folded(*hashes: np.ndarray) -> np.ndarray:
        return reduce(lambda acc, x: acc * PAIR_MULTIPLIER + x, hashes)

    def __call__(self, *hashes: np.ndarray) -> np.ndarray:
        keys = self._folded(*hashes)
        indices = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class bigram models, where P(word | context) is ``pairs(context, word) + backoffs(context) * words(word)``."""

    pairs: _Part
    backoffs: _Part
    words: _Part
    prior_log_odds: float

    def n_bytes(self) -> int:
        """Return the size in bytes of the three lookup tables when collected as arrays."""
        return sum(
            8 * (1 + len(CLASSES)) * part.rows.count()
            for part in (self.pairs, self.backoffs, self.words)
        )


def _with_word_hashes(docs: DataFrame) -> DataFrame:
    return map_texts(
        docs, "text", "words array<long>", lambda text: (word_hashes(text),)
    ).drop("text")


def _extract_trigrams(tokenized: DataFrame, key_col: str) -> DataFrame:
    """Return one ``(key_col, earlier, context, word)`` row for every word of every text."""
    exploded = tokenized.select(
        key_col, "words", posexplode("words").alias("position", "word")
    )
    context, earlier = (
        coalesce(get("words", F.col("position") - lag), lit(TEXT_START))
        for lag in (1, 2)
    )
    return exploded.select(
        key_col, earlier.alias("earlier"), context.alias("context"), "word"
    )


def _continuation_counts(examples: DataFrame) -> DataFrame:
    """Return ``(context, word, ordinary, toxic)``: the number of distinct words preceding each bigram, per class."""
    counts = [
        count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(CLASSES)
    ]
    return (
        _extract_trigrams(_with_word_hashes(examples), "label")
        .distinct()
        .groupBy("context", "word")
        .agg(*counts)
    )


def _g_statistic(totals: list[Column], min_ratio: float) -> Column:
    """Return an n-gram's G statistic against the class ``totals``, or 0 if its rate ratio is below ``min_ratio``."""
    ordinary, toxic = (F.col(name).cast("double") for name in CLASSES)
    rate = try_divide(ordinary + toxic, totals[0] + totals[1])
    terms = [
        when(n > 0, n * log(n / (rate * total))).otherwise(0)
        for n, total in zip((ordinary, toxic), totals)
    ]
    scaled = ordinary * totals[1], toxic * totals[0]
    return when(
        greatest(*scaled) >= min_ratio * least(*scaled), 2 * (terms[0] + terms[1])
    ).otherwise(0)


def _discounted_probability(
    count: Column, total: Column, config: ToxicityTraining
) -> Column:
    return greatest(count - config.discount, lit(0.0)) / greatest(total, lit(1))


def _build_bigram_tables(
    bigrams: DataFrame, g_threshold: float, config: ToxicityTraining
) -> tuple[_Part, _Part]:
    """Build the table of discounted probabilities for discriminative bigrams and the per-context backoff weights."""
    context_stats = bigrams.groupBy("context").agg(
        *[F.sum(name).alias(f"all_{name}") for name in CLASSES],
        F.max(greatest(*CLASSES)).alias("most"),
    )
    candidates = bigrams.filter(greatest(*CLASSES) > 1)
    with_totals = join_lookup(
        candidates, materialize(context_stats.filter(F.col("most") > 1)), ["context"]
    )
    g_stat = _g_statistic([F.col(f"all_{name}") for name in CLASSES], config.min_ratio)
    probs = [
        _discounted_probability(F.col(name), F.col(f"all_{name}"), config).alias(name)
        for name in CLASSES
    ]
    selected = materialize(
        with_totals.filter(g_stat > g_threshold).select("context", "word", *probs)
    )
    backoffs = materialize(
        selected.groupBy("context").agg(
            *[(1 - _deterministic_sum(F.col(name))).alias(name) for name in CLASSES]
        )
    )
    return _Part(selected, ("context", "word"), (0.0, 0.0)), _Part(
        backoffs, ("context",), (1.0, 1.0)
    )


def _deterministic_sum(shares: Column) -> Column:
    """Sum probabilities as decimals so that the result doesn't depend on row order."""
    return coalesce(F.sum(shares.cast("decimal(38,30)")).cast("double"), lit(0.0))


def _build_unigram_table(
    unigrams: DataFrame, totals: list[int], g_threshold: float, config: ToxicityTraining
) -> _Part:
    is_selected = (
        _g_statistic([lit(total) for total in totals], config.min_ratio) > g_threshold
    )
    total_count = F.col("ordinary") + F.col("toxic")
    class_probs = [
        when(is_selected, _discounted_probability(F.col(c), lit(n), config)).otherwise(
            0.0
        )
        for c, n in zip(CLASSES, totals)
    ]
    pooled_count = when(is_selected, 0).otherwise(total_count)
    aggs = (
        F.count("*"),
        F.sum(pooled_count),
        F.sum(_discounted_probability(pooled_count, lit(1), config)),
        *map(_deterministic_sum, class_probs),
    )
    vocab_size, pooled_total, discounted_total, *class_masses = (
        value or 0 for value in unigrams.agg(*aggs).first()
    )

    # Distribute the mass discounted from the pooled counts uniformly over the seen words and as many unseen ones.
    uniform_prob = (1 - discounted_total / max(pooled_total, 1)) / (2 * vocab_size + 1)
    pooled_prob = (
        _discounted_probability(pooled_count, lit(pooled_total), config) + uniform_prob
    )
    probs = [
        (p + (1 - mass) * pooled_prob).alias(name)
        for name, p, mass in zip(CLASSES, class_probs, class_masses)
    ]
    unseen_probs = tuple((1 - mass) * uniform_prob for mass in class_masses)
    return _Part(materialize(unigrams.select("word", *probs)), ("word",), unseen_probs)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityTraining = ToxicityTraining()
) -> ToxicityModel:
    """Fit both class models on the documents labeled in ``labels``, which has columns ``(doc_id, toxic)``.

    Rows with a null label or id are ignored, and conflicting labels resolve to toxic. If either class has no examples,
    the two models are identical and every text is scored with the smoothed fraction of toxic labels.
    """
    toxic = F.col("toxic").cast("boolean").cast("int")
    doc_labels = materialize(
        labels.groupBy("doc_id").agg(F.max(toxic).alias("label")).dropna()
    )
    n_toxic, n_ordinary = doc_labels.agg(
        count_if(F.col("label") == 1), count_if(F.col("label") == 0)
    ).first()
    bigrams = materialize(
        _continuation_counts(sample_per_label(docs, doc_labels, config.max_documents))
    )
    unigrams = materialize(
        bigrams.groupBy("word").agg(
            *[count_if(F.col(name) > 0).alias(name) for name in CLASSES]
        )
    )
    totals = [total or 0 for total in unigrams.agg(*map(F.sum, CLASSES)).first()]
    g_threshold = math.log(sum(totals) + 1)
    parts = *_build_bigram_tables(bigrams, g_threshold, config), _build_unigram_table(
        unigrams, totals, g_threshold, config
    )
    return ToxicityModel(*parts, math.log((n_toxic + 1) / (n_ordinary + 2)))


def _log_likelihoods_in_tasks(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    bigrams, backoffs, unigrams = map(
        _SortedLookup, (model.pairs, model.backoffs, model.words)
    )

    def compute_log_likelihoods(text: str) -> tuple[float, float]:
        hashes = word_hashes(text)
        if not len(hashes):
            return 0.0, 0.0
        contexts = np.append(TEXT_START, hashes[:-1])
        return tuple(
            np.log(
                bigrams(contexts, hashes) + backoffs(contexts) * unigrams(hashes)
            ).mean(axis=0)
        )

    return map_texts(
        docs,
        "text",
        ", ".join(f"{name} double" for name in LIKELIHOOD_COLUMNS),
        compute_log_likelihoods,
    )


def _log_likelihoods_by_joins(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute mean log-likelihoods by joining against the model tables.

    Only hashes are shuffled, and frequent words are salted. Duplicate texts are aggregated together, which doesn't
    affect the means.
    """
    bigrams = _extract_trigrams(
        materialize(_with_word_hashes(docs.select(text_digest(), "text"))), "digest"
    ).drop("earlier")
    for name, part in {
        "pair": model.pairs,
        "backoff": model.backoffs,
        "alone": model.words,
    }.items():
        bigrams = part.joined_to(bigrams, name)
    log_probs = [
        log(F.col("pair")[i] + F.col("backoff")[i] * F.col("alone")[i])
        for i in range(len(CLASSES))
    ]
    means = bigrams.groupBy("digest").agg(
        *[avg(col).alias(name) for name, col in zip(LIKELIHOOD_COLUMNS, log_probs)]
    )
    with_likelihoods = join_by_text_digest(docs, materialize(means))
    return with_likelihoods.withColumns(
        {name: coalesce(name, lit(0.0)) for name in LIKELIHOOD_COLUMNS}
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, reference_length: int = 200
) -> DataFrame:
    """Add per-word ``ordinary_log_likelihood`` and ``toxic_log_likelihood``, a ``score`` and a 0/1 ``predicted`` label.

    The score is the posterior probability that a text of ``reference_length`` words with the same mean log-likelihoods
    is toxic, so it doesn't grow with length. ``predicted`` is 1 when the score is at least 0.5. Null texts and texts
    with no words get the prior. A result depends only on the row's full, untruncated text, so ids, ties and duplicate
    rows need no special handling. Existing columns with the same names are replaced and other columns pass through.
    Empty input returns no rows.

    A model within the broadcast threshold is sent to the tasks as arrays. A larger one is joined, with the same scores.
    """
    is_small = model.n_bytes() <= get_broadcast_threshold(docs.sparkSession)
    with_likelihoods = (
        _log_likelihoods_in_tasks(docs, model)
        if is_small
        else _log_likelihoods_by_joins(docs, model)
    )
    log_ratio = F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    scored = with_likelihoods.withColumn(
        "score", 1 / (1 + exp(-(reference_length * log_ratio + model.prior_log_odds)))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
