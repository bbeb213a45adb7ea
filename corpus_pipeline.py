"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the full output of the previous one. All but the last preserve their input columns, including
extra columns of any name. Texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fanpulse.llm.batches import limit_arrow_batch_size
from fanpulse.llm.corpus import read_table
from fanpulse.llm.decontamination import drop_contaminated
from fanpulse.llm.language_id import drop_unidentified, fit_languages
from fanpulse.llm.minhash_dedup import MinHash, drop_near_duplicates
from fanpulse.llm.queries import round_trip
from fanpulse.llm.span_dedup import drop_repeated_spans
from fanpulse.workspace import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages fitted on the ``lang`` labels.

    Rows with a null id or language are excluded from training but still classified. Duplicate rows are each classified.
    """
    limit_arrow_batch_size(spark)
    return drop_unidentified(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the smallest id per cluster (nulls last).

    Null texts and texts without words never match and are kept. Rows with the same id and text are deduplicated.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur earlier in the corpus, drop documents that become empty, and recompute ``n_chars``.

    Texts that were already null or empty are kept. Null ids sort last, and duplicate rows have the same spans removed.
    """
    limit_arrow_batch_size(spark)
    return drop_repeated_spans(docs).withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and digests of the ids and decoded text. Null text has no tokens."""
    limit_arrow_batch_size(spark)
    return round_trip(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage and released once the next one is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
