import base64
import hashlib
import random
import struct
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim
from tokenizers import Tokenizer

from fanpulse.llm import word_encoder
from fanpulse.llm.byte_bpe import ByteVocabulary, decode, encode
from fanpulse.llm.corpus import tokenizer_file
from fanpulse.llm.queries import COUNTING_TOKENIZER, MULTILINGUAL_RANKS, round_trip
from fanpulse.llm.token_counts import CountCache, TokenCounter, count_tokens
from tests.llm.support import DOCS_SCHEMA, prose
from tests.support import assert_rows, data_files

# Pre-tokenization regex used with the byte-level BPE rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *" \t\n\r\x00\x1c\x85\xa0 ​﻿'sa1²é́.漢🙂",
    "  ",
    "'ll",
    "the",
    "aaa",
    "<|endoftext|>",
]
TEXTS = [
    None,
    "",
    "It's 12345 o'clock,  isn't it?\n\n  Straße 漢字 🙂🙂 <|endoftext|> ",
    "a" * 3000,
    prose(1, 250_000),
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=30))
        for seed in range(300)
    ),
]


@pytest.fixture(scope="module")
def by_ranks():
    lines = Path(tokenizer_file(MULTILINGUAL_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder():
    return word_encoder.WordEncoder(
        ByteVocabulary.from_ranks(tokenizer_file(MULTILINGUAL_RANKS)).definition
    )


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.from_json(tokenizer_file(COUNTING_TOKENIZER))


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS)
        | st.characters(codec="utf-8", exclude_categories=["Cn"])
    ).map("".join)
)
def test_encoding_matches_tiktoken_for_arbitrary_text(by_ranks, encoder, text):
    assert encoder.encode([text])[0].tolist() == by_ranks(text)


def test_encoding_is_independent_of_batch(by_ranks, encoder):
    texts = ["word", " word", "word word. word,, é.", "", " ", "word ", *TEXTS[5:]]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [
        by_ranks(text) for text in texts
    ]


def test_round_trip_matches_tiktoken_ids_and_original_bytes(frame, by_ranks):
    rows = [*enumerate(TEXTS), (None, "twice"), (None, "twice")]
    expected = []
    for doc_id, text in rows:
        ids = by_ranks(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests, ids))
    assert_rows(
        round_trip(
            frame(f"{DOCS_SCHEMA}, token_ids string", [(*row, "x") for row in rows])
        ),
        expected,
    )
    assert round_trip(frame(DOCS_SCHEMA, [])).isEmpty()


def test_offsets_match_huggingface_including_split_characters(frame, vocabulary):
    tokenizer = Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER))
    docs = frame(
        f"{DOCS_SCHEMA}, token_ends string",
        [(i, text, "x") for i, text in enumerate(TEXTS) if i != 4],
    )
    for row in decode(encode(docs, vocabulary), vocabulary).collect():
        expected = tokenizer.encode(row.text or "")
        assert (row.token_ids, list(zip(row.token_starts, row.token_ends))) == (
            expected.ids,
            expected.offsets,
        )
        assert row.decoded_text == (row.text or "")


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    frame, vocabulary
):
    ids = Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER)).encode("a漢").ids
    assert len(ids) > 2
    df = frame(
        "doc_id long, token_ids array<long>",
        [(1, ids[:-1]), (2, [ids[0], None, -1, 99_999]), (3, None)],
    )
    truncated, unknown, null = decode(df, vocabulary).orderBy("doc_id").collect()
    assert (truncated.decoded_text, unknown.decoded_text, null.decoded_text) == (
        "a�",
        "a���",
        "",
    )
    assert "a漢".encode().startswith(truncated.decoded_bytes)
    assert sorted(decode(df.union(df), vocabulary).collect())[::2] == [
        truncated,
        unknown,
        null,
    ]
    assert decode(df.limit(0), vocabulary).isEmpty()


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary.from_json(tokenizer_file("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="neither"):
        TokenCounter.from_file(tokenizer_file(MULTILINGUAL_RANKS))


def test_counts_match_reference_tokenizers_with_shared_cache(frame, tmp_path):
    rows = [*enumerate(TEXTS), (None, "twice"), (None, "twice")]
    docs = frame(
        f"{DOCS_SCHEMA}, n_tokens string, digest int", [(*row, "x", 7) for row in rows]
    )
    for name in (COUNTING_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"):
        path = tokenizer_file(name)
        texts = [text or "" for _, text in rows]
        if name.endswith(".model"):
            encoded = sentencepiece.SentencePieceProcessor(model_file=path).encode(
                texts
            )
        else:
            encoded = Tokenizer.from_file(path).encode_batch(
                texts, add_special_tokens=False
            )
        token_counts = count_tokens(
            docs, TokenCounter.from_file(path), CountCache(str(tmp_path))
        ).drop("text")
        assert_rows(
            token_counts,
            [(doc_id, 7, len(ids), False) for (doc_id, _), ids in zip(rows, encoded)],
        )


def test_only_distinct_cache_misses_are_counted_and_appended(
    spark, frame, tmp_path, either_join
):
    counter = TokenCounter.from_file(tokenizer_file(COUNTING_TOKENIZER))
    cache = CountCache(str(tmp_path))
    # Seed an impossible token count to prove the result comes from the cache. The entry is deliberately duplicated.
    cache.append(
        frame(CountCache.SCHEMA, [(hashlib.sha256(b"known").digest(), 99)] * 2),
        counter.version,
    )
    docs = frame(
        DOCS_SCHEMA, [(1, "known"), *[(2, "a new text")] * 50, (3, " a new text ")]
    )

    def get_counts():
        return (
            count_tokens(docs, counter, cache, normalize=trim).drop("text").distinct()
        )

    assert_rows(get_counts(), [(1, 99, True), (2, 3, False), (3, 3, False)])
    assert cache.read(spark, counter.version).count() == 3
    cache_files = data_files(tmp_path)
    assert_rows(get_counts(), [(1, 99, True), (2, 3, True), (3, 3, True)])
    assert count_tokens(frame(DOCS_SCHEMA, []), counter, cache).isEmpty()
    assert data_files(tmp_path) == cache_files
