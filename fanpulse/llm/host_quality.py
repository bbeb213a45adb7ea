"""Document quality rules and host-level quality filtering.

If most of a host's documents fail a rule, the rest were probably produced the same way, so all of them are dropped.
Each host's failure rate is first shrunk toward the mean across hosts, using a beta prior fitted to all hosts. Two
failures out of two pages therefore block a host only in a corpus where hosts tend to be all good or all bad.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
    var_samp,
)

from fanpulse.functions.columns import as_column
from fanpulse.llm.batches import map_texts
from fanpulse.llm.corpus import transform_preserving_columns
from fanpulse.operators.joins import join_lookup
from fanpulse.workspace import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Word delimiters, and the characters counted as symbols.
WHITE_SPACE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
WINDOW = 3
# Captures the host from a URL or bare hostname, excluding scheme, user info, "www.", trailing dot, port and path.
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?(?:www\.)?(\[[^\]]*+\]|[^/?#:]*?)\.?(?:[/?#:]|\z)"
# The prior strength (a pseudo-count of documents) is clamped to this range regardless of the variance between hosts.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two (base) rules drop a document; the next three only affect its host's score.

    A host is blocked when the smoothed fraction of its documents failing any rule exceeds ``max_host_failure_rate``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 5
    word_lengths: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the quality metric columns."""
        n_words, (min_length, max_length) = col("n_words"), self.word_lengths
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_lines_per_100_words * n_words,
            "odd_words": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }

    def base_failed(self) -> Column:
        failures = self.failures()
        return failures["too_short"] | failures["repetitive"]


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, parameterized by mean and strength (a pseudo-count of documents)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> "BetaPrior":
        """Fit a beta-binomial model to ``(n_docs, n_failed)`` by the method of moments, weighting all hosts equally."""
        rate = col("n_failed") / col("n_docs")
        moments = avg(rate), var_samp(rate), avg(1 / col("n_docs"))
        # Round so that the result does not depend on floating-point summation order.
        mean, variance, mean_inverse_size = hosts.agg(
            *[F.round(moment, 12) for moment in moments]
        ).first()
        if not variance or mean_inverse_size == 1:
            return cls(mean or 0.0, STRONGEST_PRIOR)
        # The variance not explained by sampling (overdispersion) gives the correlation between a host's documents.
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = 1 / correlation - 1 if correlation > 0 else STRONGEST_PRIOR
        return cls(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host, without "www.", from a URL or bare hostname. Return null if there is no host."""
    return nullif(
        regexp_extract(lower(trim(as_column(url).cast("string"))), HOST_PATTERN, 1),
        lit(""),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    n_ngrams = len(words) - WINDOW + 1
    if n_ngrams < 2:
        return 0
    word_ids = np.fromiter(
        map({}.setdefault, words, count()), np.min_scalar_type(len(words)), len(words)
    )
    ngrams = np.stack(
        [word_ids[offset : offset + n_ngrams] for offset in range(WINDOW)]
    )
    order = np.lexsort(ngrams)
    sorted_ngrams = ngrams[:, order]
    equals_next = (sorted_ngrams[:, :-1] == sorted_ngrams[:, 1:]).all(axis=0)
    starts = np.concatenate([order[:-1][equals_next], order[1:][equals_next]])
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts[:, None] + np.arange(WINDOW)] = True
    return int(is_repeated.sum())


def _compute_text_metrics(text: str) -> tuple[int, int, int, int, int]:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_spaces, n_symbols = (
        len(raw) - len(raw.translate(None, chars)) for chars in (WHITE_SPACE, SYMBOLS)
    )
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the quality metric columns, overwriting any of the same name. All metrics are zero for null text.

    ``n_words`` counts tokens delimited by ASCII whitespace, ``word_chars`` their code points and ``n_symbols`` the
    characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text.
    """
    return map_texts(
        docs,
        "text",
        ", ".join(f"{name} long" for name in QUALITY_METRICS),
        _compute_text_metrics,
    )


def aggregate_host_quality(
    doc_metrics: DataFrame,
    rules: QualityRules = QualityRules(),
    history: DataFrame | None = None,
) -> DataFrame:
    """Aggregate metrics by ``host`` into ``n_docs``, per-rule failure counts, ``failure_rate`` and ``blocked``.

    ``n_failed`` counts the documents that fail any rule, and ``failure_rate`` is their smoothed fraction. Counts are
    partially aggregated before the shuffle, so skewed hosts are safe. Documents with a null host are excluded. Counts
    from ``history``, a previous result for other documents under the same rules, are added before fitting the prior.
    """
    failures = rules.failures()
    counts = [count_if(failed).alias(f"n_{name}") for name, failed in failures.items()]
    hosts = doc_metrics.dropna(subset="host").groupBy("host")
    n_failed = count_if(greatest(*failures.values())).alias("n_failed")
    hosts = hosts.agg(F.count("*").alias("n_docs"), n_failed, *counts)
    if history is not None:
        totals = [F.sum(name).alias(name) for name in hosts.columns[1:]]
        hosts = hosts.union(history.select(*hosts.columns)).groupBy("host").agg(*totals)
    hosts = materialize(hosts)
    rate = BetaPrior.fit(hosts).shrink(col("n_failed"), col("n_docs"))
    return hosts.withColumns(
        {"failure_rate": rate, "blocked": rate > rules.max_host_failure_rate}
    )


def _compute_metrics_with_host(docs: DataFrame, host_col: str) -> DataFrame:
    return with_quality_metrics(
        docs.select("doc_id", "text", extract_host(host_col).alias("host"))
    ).drop("text")


def evaluate_hosts(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_col: str = "source",
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics for raw documents and aggregate them with :func:`aggregate_host_quality`.

    Store the result and pass it as ``history`` for the next crawl to get cumulative results without rereading old text.
    """
    return aggregate_host_quality(
        _compute_metrics_with_host(docs, host_col), rules, history
    )


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_col: str = "source",
    history: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed``, ``kept``, ``host``, host failure rate and blocked flag.

    ``host_col`` names the column of URLs or hostnames. A row is kept unless it fails a base rule or its host is
    blocked; a failure rate equal to the threshold does not block. Null or empty text fails as too short, and text is
    never truncated. Only the base rules apply to rows without a host. Every row is counted and returned, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows. Pass a previous
    :func:`evaluate_hosts` result as ``history`` to include each host's counts from other crawls.
    """
    doc_metrics = materialize(_compute_metrics_with_host(docs, host_col))
    host_stats = aggregate_host_quality(doc_metrics, rules, history).select(
        "host", "failure_rate", "blocked"
    )
    is_blocked = coalesce("blocked", lit(False))
    return join_lookup(doc_metrics, host_stats, ["host"], "left").select(
        "doc_id",
        *QUALITY_METRICS,
        rules.base_failed().alias("base_failed"),
        (~rules.base_failed() & ~is_blocked).alias("kept"),
        "host",
        col("failure_rate").alias("host_failure_rate"),
        is_blocked.alias("host_blocked"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_col: str = "source",
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` would mark as ``kept``, leaving all columns unchanged."""
    blocked_hosts = (
        evaluate_hosts(docs, rules, host_col, history)
        .filter("blocked")
        .select("host", "blocked")
    )

    def filter_by_quality(df: DataFrame) -> DataFrame:
        url_col = df.columns[docs.columns.index(host_col)]
        joined = join_lookup(
            df.withColumn("host", extract_host(url_col)),
            blocked_hosts,
            ["host"],
            "left",
        )
        return with_quality_metrics(joined.filter(col("blocked").isNull())).filter(
            ~rules.base_failed()
        )

    return transform_preserving_columns(docs, filter_by_quality)
