"""Batch encoding for byte-level tokenizers, deduplicating words so that each is tokenized only once."""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORDS_PER_BATCH = 8192

# Byte-level pre-tokenization starts a new match at every space, except possibly one that follows whitespace or
# starts the text. While splitting texts into words, those spaces are masked with a byte that UTF-8 never uses.
AMBIGUOUS_SPACE = re.compile(r" (?<!\S )")
SPACE_PLACEHOLDER = b"\xff"
# An added token ending in one of these can't match inside an alphabetic word or overlap its trailing period or comma.
MARKUP = re.compile(r"[<>|\[\]]")


def byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, the rest to code points from U+0100 on."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON without truncation or padding. Parallelism is disabled as each task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encodes_word_by_word(tokenizer_json: str) -> bool:
    """Return whether words can be encoded independently, meaning no tokenizer stage crosses a word boundary."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    crosses_word_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or " " in token["content"]
        or not MARKUP.fullmatch(token["content"][-1:])
        for token in config.get("added_tokens", ())
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or config["model"].get("dropout")
    )
    return is_byte_level and not (alters_text or crosses_word_boundary)


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


class WordEncoder:
    """Batch encoder that produces the same token IDs as the tokenizer, provided :func:`encodes_word_by_word` holds."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize
        self._characters = byte_characters()

    def _ids(self, piece: bytes) -> list[int]:
        word = piece.replace(SPACE_PLACEHOLDER, b" ").decode()
        if not word.removeprefix(" ").isalpha():
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        # An alphabetic word is a single pre-token, so apply the merges directly at a third of the cost.
        return [
            token.id
            for token in self._merge(
                word.encode().decode("latin-1").translate(self._characters)
            )
        ]

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Return the token IDs of each word.

        A period or comma after a letter is a separate pre-token, so it is split off before deduplication.
        """
        pieces = []
        for word in words:
            pieces += (
                (word[:-1], word[-1:])
                if word[-1:] in b".," and word[-2:-1].isalpha()
                else (word, b"")
            )
        vocab = pa.array(pieces, pa.binary()).dictionary_encode()
        batches = (
            vocab.dictionary.slice(i, WORDS_PER_BATCH)
            for i in range(0, len(vocab.dictionary), WORDS_PER_BATCH)
        )
        ids = [
            pa.array(
                map(self._ids, b.to_numpy(zero_copy_only=False)), pa.list_(pa.int32())
            )
            for b in batches
        ]
        return _concat_lists(
            pa.concat_arrays(ids).take(vocab.indices), np.arange(0, len(pieces) + 1, 2)
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        placeholder = SPACE_PLACEHOLDER.decode(errors="surrogateescape")
        masked_texts = (
            AMBIGUOUS_SPACE.sub(placeholder, text).encode(errors="surrogateescape")
            for text in texts
        )
        split_texts = pc.split_pattern(pa.array(masked_texts, pa.binary()), " ")
        vocab = split_texts.values.dictionary_encode()
        text_offsets = split_texts.offsets.to_numpy()

        # Restore the leading space on every word except the first of each text.
        words = [
            b" " + word for word in vocab.dictionary.to_numpy(zero_copy_only=False)
        ]
        word_indices = vocab.indices.to_numpy().copy()
        word_indices[text_offsets[:-1]] = len(words) + np.arange(len(texts))
        words += split_texts.values.take(text_offsets[:-1]).to_pylist()

        ids = _concat_lists(self._encode_words(words).take(word_indices), text_offsets)
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])
