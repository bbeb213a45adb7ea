"""Byte-level BPE with the tokenizers library: encode text to token ids and character offsets, and decode ids."""

import base64
import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from fanpulse.llm.batches import BatchFunction, map_text_batches
from fanpulse.llm.word_encoder import WordEncoder, byte_characters, encodes_word_by_word

REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
TOKEN_FIELDS = "token_ids array<int>, token_starts array<int>, token_ends array<int>"


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE tokenizer, stored as serialized JSON so that executors don't need access to its file."""

    definition: str

    @classmethod
    def from_json(cls, path: str) -> "ByteVocabulary":
        definition = Path(path).read_text(encoding="utf-8")
        if not encodes_word_by_word(definition):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        return cls(definition)

    @classmethod
    def from_ranks(cls, path: str) -> "ByteVocabulary":
        """Load a vocabulary from a file with one base64 token and its rank per line.

        Uses the standard byte-level pre-tokenizer and no special tokens. Rank-based BPE merges the adjacent pair that
        forms the lowest-ranked token, so every split of a token into two others becomes a merge rule of that rank. A
        pre-token that is already in the vocabulary is emitted without merging.
        """
        characters = byte_characters()
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {
            "".join(characters[byte] for byte in base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        splits = (
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id, by inverting the byte-to-character mapping."""
        config = json.loads(self.definition)
        char_to_byte = {
            character: byte for byte, character in enumerate(byte_characters())
        }
        id_to_bytes = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        for token, token_id in config["model"]["vocab"].items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
        return [
            id_to_bytes.get(token_id, REPLACEMENT)
            for token_id in range(max(id_to_bytes) + 1)
        ]


class _TokenTable:
    """Lookup tables for computing decoded bytes and character offsets from token ids."""

    def __init__(self, vocabulary: ByteVocabulary):
        tokens = [*vocabulary.token_bytes(), REPLACEMENT]
        char_start_flags = [[byte & 0xC0 != 0x80 for byte in token] for token in tokens]
        self._bytes = pa.array(tokens, pa.binary())
        self._n_begun = np.array([sum(flags) for flags in char_start_flags], np.int32)
        self._continues = np.array(
            [flags[:1] == [False] for flags in char_start_flags], np.int32
        )

    def offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_char_starts = self._n_begun.take(ids)
        ends = np.cumsum(n_char_starts, dtype=np.int32)
        return ends - n_char_starts - self._continues.take(ids), ends

    def decoded(self, ids: np.ndarray) -> bytes:
        unknown_id = len(self._bytes) - 1
        tokens = self._bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return (
            tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            if len(ids)
            else b""
        )


def _map_ids(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    fields: str,
    build_row: Callable[[np.ndarray], tuple],
) -> DataFrame:
    def init_task() -> BatchFunction:
        encoder = WordEncoder(vocabulary.definition)
        return lambda texts: map(build_row, encoder.encode(texts))

    return map_text_batches(docs, "text", fields, init_task)


def encode(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and their code point offsets, ``token_starts`` and ``token_ends``.

    A character whose bytes span several tokens is included in each token's range. Null or empty text produces no
    tokens, and text is never truncated. Each row is encoded independently, so ids, ties and duplicate rows need no
    special handling. Output columns overwrite existing columns of the same name, and other columns pass through. Empty
    input returns no rows.
    """
    table = _TokenTable(vocabulary)
    return _map_ids(
        docs, vocabulary, TOKEN_FIELDS, lambda ids: (ids, *table.offsets(ids))
    )


def decode(df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, adding ``decoded_bytes`` and ``decoded_text``.

    A row's bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. Partial
    characters at either end of a truncated sequence decode to U+FFFD, as do null or unknown ids. A null array decodes
    as empty. Each row is decoded independently, at any length, so duplicate rows need no special handling. Output
    columns overwrite existing columns of the same name, and other columns pass through. Empty input returns no rows.
    """
    table = _TokenTable(vocabulary)

    @arrow_udf("binary")
    def to_bytes(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            (table.decoded(ids.values.fill_null(-1).to_numpy()) for ids in id_lists),
            pa.binary(),
        )

    decoded = df.withColumn("decoded_bytes", to_bytes(coalesce("token_ids", array())))
    return decoded.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def encode_and_decode(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Tokenize like :func:`encode`, adding ``decoded_bytes`` in the same pass so callers can verify the round trip.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, the format that training jobs read.
    """
    table = _TokenTable(vocabulary)

    def build_row(ids: np.ndarray) -> tuple:
        return ids, *table.offsets(ids), ids.astype("<u4").tobytes(), table.decoded(ids)

    return _map_ids(
        docs,
        vocabulary,
        f"{TOKEN_FIELDS}, packed_ids binary, decoded_bytes binary",
        build_row,
    )
