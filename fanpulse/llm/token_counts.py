"""Token counting with a cache keyed by text digest, so each text is encoded only once per tokenizer."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, sha2, unhex

from fanpulse.llm.batches import BatchFunction, map_text_batches
from fanpulse.llm.corpus import text_or_empty
from fanpulse.llm.word_encoder import WordEncoder, encodes_word_by_word, load_tokenizer
from fanpulse.operators.joins import can_broadcast, join_lookup, apply_bloom_filter
from fanpulse.sources.files import exists, generate_unique_name
from fanpulse.workspace import materialize


@dataclass(frozen=True)
class TokenCounter:
    """A token counter backed by a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    No special tokens are added, and there is no padding or truncation. Special tokens that appear in the text get the
    library's default handling.
    """

    content: bytes
    is_sentencepiece: bool
    by_word: bool

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        if not path.endswith((".json", ".model")):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        content = Path(path).read_bytes()
        is_sentencepiece = path.endswith(".model")
        return cls(
            content,
            is_sentencepiece,
            not is_sentencepiece and encodes_word_by_word(content.decode()),
        )

    @property
    def version(self) -> str:
        """A digest of everything that affects token counts: the tokenizer file, the library and its version."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.content
        ).hexdigest()

    def start_task(self) -> BatchFunction:
        if self.is_sentencepiece:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [(len(processor.encode(text)),) for text in texts]
        if self.by_word:
            encoder = WordEncoder(self.content.decode())
            return lambda texts: [(len(ids),) for ids in encoder.encode(texts)]
        tokenizer = load_tokenizer(self.content.decode())
        return lambda texts: [
            (len(tokenizer.encode(text, add_special_tokens=False)),) for text in texts
        ]


@dataclass(frozen=True)
class CountCache:
    """An append-only Parquet table of token counts on shared storage, partitioned by tokenizer version.

    The text digest and tokenizer version determine the count, so retried or partial appends can't corrupt the cache.
    """

    folder: str

    SCHEMA = "digest binary, n_tokens long"

    def _partition(self, version: str) -> str:
        return f"{self.folder}/tokenizer_version={version}"

    def read(self, spark: SparkSession, version: str) -> DataFrame:
        existing_paths = [
            path for path in [self._partition(version)] if exists(spark, path)
        ]
        return spark.read.schema(self.SCHEMA).parquet(*existing_paths)

    def append(self, counts: DataFrame, version: str) -> None:
        counts.select("digest", "n_tokens").write.mode("append").parquet(
            self._partition(version)
        )


def _distinct_uncached_texts(
    texts: DataFrame, misses: DataFrame, n_misses: int
) -> DataFrame:
    """Return the distinct uncached texts, dropping duplicates and cache hits before the only shuffle of the texts."""
    if can_broadcast(misses, n_misses):
        return texts.join(broadcast(misses), "digest", "left_semi").dropDuplicates(
            ["digest"]
        )
    return (
        apply_bloom_filter(texts, misses, ["digest"], n_misses)
        .dropDuplicates(["digest"])
        .join(misses, "digest")
    )


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache: CountCache,
    normalize: Callable[[Column], Column] = make_valid_utf8,
) -> DataFrame:
    """Add ``n_tokens`` and ``cache_hit`` columns. New counts are written to the cache before this returns.

    Texts are hashed and counted after applying ``normalize``, which by default only repairs invalid UTF-8 and doesn't
    affect counts. Null text is treated as empty and has no tokens, and texts are never truncated. A count depends only
    on the row's text, so ids, ties and duplicate rows need no special handling. Existing columns with the same names
    are replaced and other columns pass through. Empty input returns no rows and writes nothing.
    """
    normalized_text = normalize(text_or_empty("text"))
    digest = unhex(sha2(normalized_text, 256))
    texts = docs.select(digest.alias("digest"), normalized_text.alias("text"))
    joined = (
        texts.select("digest")
        .distinct()
        .join(cache.read(docs.sparkSession, counter.version), "digest", "left")
    )
    cache_lookup = materialize(
        joined.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )

    counts = cache_lookup.dropna().withColumn("cache_hit", lit(True))
    misses = cache_lookup.filter(col("n_tokens").isNull()).select("digest")
    if n_misses := misses.count():
        uncached_texts = _distinct_uncached_texts(texts, misses, n_misses)
        with_counts = map_text_batches(
            uncached_texts, "text", "n_tokens long", counter.start_task
        )
        new_counts = materialize(with_counts.drop("text"))
        cache.append(new_counts, counter.version)
        counts = counts.unionByName(new_counts.withColumn("cache_hit", lit(False)))

    join_key = generate_unique_name("digest")
    keyed = docs.drop("n_tokens", "cache_hit").withColumn(join_key, digest)
    return join_lookup(
        keyed, counts.withColumnRenamed("digest", join_key), [join_key], "left"
    ).drop(join_key)
