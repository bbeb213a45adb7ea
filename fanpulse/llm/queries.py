"""Predefined ``(spark, data_dir)`` queries, each applying one operator to a full corpus table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, size

from fanpulse.llm import byte_bpe
from fanpulse.llm.batches import limit_arrow_batch_size
from fanpulse.llm.chat_perspectives import rotate_perspectives
from fanpulse.llm.corpus import in_fold, read_table, text_or_empty, tokenizer_file
from fanpulse.llm.decontamination import flag_contaminated
from fanpulse.llm.embedding_dedup import find_near_duplicate_vectors
from fanpulse.llm.host_quality import evaluate_documents
from fanpulse.llm.html_extraction import extract_main_text, fit_block_classifier
from fanpulse.llm.language_id import fit_languages, identify_languages
from fanpulse.llm.lexical_search import rank_documents
from fanpulse.llm.manifest import build_manifest, verify_rows
from fanpulse.llm.minhash_dedup import MinHash, near_duplicate_groups
from fanpulse.llm.span_dedup import remove_repeated_spans
from fanpulse.llm.token_counts import CountCache, TokenCounter, count_tokens
from fanpulse.llm.toxicity import fit_toxicity, score_toxicity
from fanpulse.workspace import scratch_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
COUNT_CACHE_SETTING = "spark.fanpulse.tokenCounts.cacheDir"


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose texts will be processed in Python, setting the session's Arrow batch size limit if unset."""
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, name)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and component within its label, at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that appear earlier in the corpus from each document, and report what was removed."""
    return remove_repeated_spans(read_texts(spark, data_dir).select("doc_id", "text"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the documents is held out from training for evaluation."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def round_trip(docs: DataFrame) -> DataFrame:
    """Encode and decode each text with the multilingual BPE ranks, and hash both results."""
    vocabulary = byte_bpe.ByteVocabulary.from_ranks(tokenizer_file(MULTILINGUAL_RANKS))
    return byte_bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return round_trip(read_texts(spark, data_dir)).drop("token_ids")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A quarter of the documents is held out from training to measure accuracy."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and list the matching items."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and mask each conversation once per participating role."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate component, at Jaccard similarity >= 85% over three-word shingles."""
    return near_duplicate_groups(
        read_texts(spark, data_dir), MinHash(shingle_words=3, percent=85)
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_texts(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 512-token context window.

    Counts are cached across runs if ``spark.fanpulse.tokenCounts.cacheDir`` points to a shared directory.
    """
    cache = CountCache(
        spark.conf.get(COUNT_CACHE_SETTING, None)
        or scratch_folder(spark, "token_counts")
    )
    counter = TokenCounter.from_file(tokenizer_file(COUNTING_TOKENIZER))
    docs = read_texts(spark, data_dir)
    with_size = docs.select(
        "doc_id",
        "text",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
    )
    counts = count_tokens(with_size, counter, cache)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes both the base rules and the source-level check."""
    return evaluate_documents(read_texts(spark, data_dir))


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item by BM25 score."""
    return rank_documents(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), top_k=20
    )


def inclusion_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Merkle root of the documents and an inclusion proof for each one."""
    docs = read_texts(spark, data_dir)
    return verify_rows(docs, build_manifest(docs))
