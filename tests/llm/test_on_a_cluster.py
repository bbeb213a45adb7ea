"""Tests for corpus jobs that write scratch tables, on clusters with and without a shared mount."""

import random

import pytest

import corpus_pipeline
from fanpulse.llm import queries
from tests.llm.support import prose
from tests.support import assert_rows

IDS = range(24)


@pytest.fixture(scope="module")
def corpus_dir(frame, tmp_path_factory):
    # The texts, pages and chat turns are synthetic test data.
    texts = {n: f"{prose(n, 80)}." for n in IDS}
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            [(n, text, "xx", "site", len(text)) for n, text in texts.items()],
        ),
        "labels": ("doc_id long, quality int, toxic int", [(n, 1, n % 2) for n in IDS]),
        "benchmark": (
            "item_id long, text string",
            [(n, prose(100 + n, 25)) for n in IDS],
        ),
        "embeddings": (
            "vec_id long, embedding array<float>, label int",
            [(n, random.Random(n).choices([-1.0, 1.0], k=64), n % 2) for n in IDS],
        ),
        "pages": (
            "page_id long, url string, html string",
            [
                (n, f"https://example.org/{n}", f"<article><p>{text}</p></article>")
                for n, text in texts.items()
            ],
        ),
        "conversations": (
            "conv_id long, turn int, role string, text string",
            [(n, 0, "user", text) for n, text in texts.items()],
        ),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in tables.items():
        frame(schema, rows).coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "key", "rows_per_key"),
    [
        (corpus_pipeline.run, "doc_id", 1),
        (queries.embedding_dedup, "vec_id", 1),
        (queries.substring_dedup, "doc_id", 1),
        (queries.toxicity, "doc_id", 1),
        (queries.language_id, "doc_id", 1),
        (queries.decontamination, "doc_id", 1),
        (queries.chat_perspectives, "conv_id", 1),
        (queries.minhash_dedup, "doc_id", 1),
        (queries.html_extraction, "page_id", 1),
        (queries.token_counts, "doc_id", 1),
        (queries.host_quality, "doc_id", 1),
        (queries.lexical_search, "item_id", 20),
        (queries.inclusion_proofs, "doc_id", 1),
    ],
)
def test_job_returns_rows_for_every_key_with_scratch_on_shared_mount(
    spark, cluster_mount, corpus_dir, job, key, rows_per_key
):
    assert_rows(job(spark, corpus_dir).select(key), [(n,) for n in IDS] * rows_per_key)


@pytest.mark.parametrize(
    ("job", "key", "rows_per_key"),
    [
        (queries.embedding_dedup, "vec_id", 1),
        (queries.substring_dedup, "doc_id", 1),
        (queries.toxicity, "doc_id", 1),
        (queries.language_id, "doc_id", 1),
        (queries.decontamination, "doc_id", 1),
        (queries.chat_perspectives, "conv_id", 1),
        (queries.minhash_dedup, "doc_id", 1),
        (queries.html_extraction, "page_id", 1),
        (queries.token_counts, "doc_id", 1),
        (queries.host_quality, "doc_id", 1),
        (queries.lexical_search, "item_id", 20),
        (queries.inclusion_proofs, "doc_id", 1),
    ],
)
def test_job_returns_rows_for_every_key_on_bare_cluster(
    on_a_bare_cluster, corpus_dir, job, key, rows_per_key
):
    assert_rows(
        on_a_bare_cluster(job, corpus_dir).select(key),
        [(n,) for n in IDS] * rows_per_key,
    )
