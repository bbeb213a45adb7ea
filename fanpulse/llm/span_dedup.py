"""Passage deduplication using sliding sentence spans, plus sliding word windows for passages not aligned to sentences.

Every span is hashed, and a partially aggregated minimum finds the first occurrence of each hash in the corpus, however
frequent the hash is. Each document then gets a removal plan listing which of its spans are first occurrences; all its
other spans are duplicates. The aggregation shuffles only hashes and positions; texts are shuffled to join the plans.

Windows of just over 50 words are deduplicated the same way, but one starts at every word, so they are prefiltered by
winnowing. A window's anchor is the minimum hash of its 20-token shingles. Identical windows have identical anchors, so
a window whose anchor occurs only once in the corpus is unique and can be skipped.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from fanpulse.llm.batches import map_texts
from fanpulse.llm.corpus import id_or_surrogate, transform_preserving_columns
from fanpulse.operators.joins import semi_join
from fanpulse.sources.files import generate_unique_name
from fanpulse.workspace import materialize

# A sentence ends at a newline, at terminal punctuation and any closing quotes before whitespace, or at a CJK terminator.
SENTENCE_END = re.compile(r"""[\n.!?…。！？](?:(?<=[\n。！？])|["'”’»)\]]*+\s)\s*""")
# Kana and Han characters are written without spaces, so two characters count as one word.
CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
CJK_CHARACTER = re.compile(f"[{CJK_RANGES}]")
WORD = re.compile(rf"[{CJK_RANGES}]{{1,2}}[^\w\s]*|[^\s{CJK_RANGES}]+")
# Longer sentences are treated as unpunctuated text and split into clauses of about five words.
LONGEST_SENTENCE, CLAUSE_WORDS = 50, 5
# A token is a word or a single CJK character, since character pairs would depend on where a passage starts.
TOKEN = re.compile(rf"[{CJK_RANGES}][^\w\s]*|[^\s{CJK_RANGES}]+")
WINDOW_WORDS, ANCHOR_TOKENS = 51, 20
# A token sequence is hashed as the sum of its token hashes, each times an odd per-position multiplier, modulo 2**64.
HASH_MULTIPLIERS = (
    np.frombuffer(
        b"".join(xxhash.xxh3_64_digest(b"%d" % i) for i in range(2 * WINDOW_WORDS)),
        "<i8",
    )
    | 1
)
HASH_BYTES = 8
DOCUMENT_KEY = ["node", "version"]


@dataclass(frozen=True)
class SpanRule:
    """Minimum span size: ``sentences`` consecutive sentences and ``min_words`` words, to avoid chance matches.

    Consecutive sentences totaling ``long_words`` words form a span regardless of sentence count. Matching ignores case
    and the type and amount of whitespace.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30

    def spans(self, sentences: list[list[str]]) -> list[tuple[int, int]]:
        """Return the shortest span starting at each sentence and the shortest ending at each, as ranges in text order.

        Every longer span contains and is covered by these minimal spans, so only they need to be hashed.
        """
        word_offsets = np.array([0, *accumulate(map(len, sentences))])
        boundaries = np.arange(len(word_offsets))
        search = word_offsets.searchsorted
        ends = np.maximum(
            boundaries + self.sentences, search(word_offsets + self.min_words)
        )
        ends = np.minimum(ends, search(word_offsets + self.long_words))
        starts = np.minimum(
            boundaries - self.sentences,
            search(word_offsets - self.min_words, "right") - 1,
        )
        starts = np.maximum(starts, search(word_offsets - self.long_words, "right") - 1)
        ranges = [
            (start, end)
            for start, end in enumerate(ends.tolist())
            if end <= len(sentences)
        ]
        ranges += [
            (start, end) for end, start in enumerate(starts.tolist()) if start >= 0
        ]
        return sorted(dict.fromkeys(ranges))


def _contains_cjk(text: str) -> bool:
    # In UTF-8 these characters start with one of seven lead bytes, which are much faster to check than the regex.
    return any(map(text.encode().__contains__, range(0xE3, 0xEA))) and bool(
        CJK_CHARACTER.search(text)
    )


def _clause_ends(text: str, start: int, end: int) -> Iterator[int]:
    """Yield clause end offsets. Splits depend only on the two adjacent words, so copies of a passage split alike."""
    for left_match, right_match in pairwise(WORD.finditer(text, start, end)):
        left = left_match[0].lower()
        right = right_match[0].lower()
        if (
            left == right
            or xxhash.xxh3_64_intdigest(f"{left} {right}".encode()) % CLAUSE_WORDS == 0
        ):
            yield right_match.start()
    yield end


def split_sentences(text: str) -> tuple[list[int], list[list[str]]]:
    """Return the sentence boundaries (each start offset, then the final end) and each sentence's lowercased words.

    Unpunctuated stretches of over 50 words, as in a transcript, are split into clauses that each count as a sentence.
    """
    text_start = len(text) - len(text.lstrip())
    offsets = [
        text_start,
        *(match.end() for match in SENTENCE_END.finditer(text, text_start)),
    ]
    if offsets[-1] < len(text):
        offsets.append(len(text))

    split_words = WORD.findall if _contains_cjk(text) else str.split
    boundaries, sentences = [text_start], []
    for start, end in pairwise(offsets):
        words = split_words(text[start:end].lower())
        if len(words) <= LONGEST_SENTENCE:
            sentences.append(words)
            boundaries.append(end)
            continue
        for clause_end in _clause_ends(text, start, end):
            sentences.append(split_words(text[boundaries[-1] : clause_end].lower()))
            boundaries.append(clause_end)
    return boundaries, sentences


def _span_hashes(text: str, rule: SpanRule) -> np.ndarray:
    _, sentences = split_sentences(text)
    sentence_hashes = b"".join(
        [xxhash.xxh3_64_digest(" ".join(words).encode()) for words in sentences]
    )
    span_bytes = (
        sentence_hashes[start * HASH_BYTES : end * HASH_BYTES]
        for start, end in rule.spans(sentences)
    )
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, span_bytes)), "<i8")


def _token_hashes(tokens: list[str]) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, map(str.encode, tokens))), "<i8"
    )


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding-window minimum or maximum over ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _select_anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given token hashes, return the anchors (one per position, in text order) and each 51-token window's anchor."""
    if len(hashes) < WINDOW_WORDS:
        return hashes[:0], hashes[:0]
    shingle_hashes = np.correlate(hashes, HASH_MULTIPLIERS[:ANCHOR_TOKENS])
    width = WINDOW_WORDS - ANCHOR_TOKENS + 1
    window_mins = _sliding_extreme(np.minimum, shingle_hashes, width)
    padded = np.concatenate(
        [
            window_mins[:1].repeat(width - 1),
            window_mins,
            window_mins[-1:].repeat(width - 1),
        ]
    )
    return (
        shingle_hashes[shingle_hashes == _sliding_extreme(np.maximum, padded, width)],
        window_mins,
    )


def _spans_and_anchors(text: str, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
    tokens = (
        TOKEN.findall(text.lower()) if _contains_cjk(text) else text.lower().split()
    )
    anchors, _ = _select_anchors(_token_hashes(tokens))
    return _span_hashes(text, rule), anchors


def _candidate_windows(
    text: str, unique_anchors: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and hashes of the minimal windows of over 50 words that may have duplicates, in order."""
    has_cjk = _contains_cjk(text)
    tokens = TOKEN.findall(text.lower()) if has_cjk else text.lower().split()
    hashes = _token_hashes(tokens)
    anchors, window_mins = _select_anchors(hashes)
    repeated = np.sort(np.delete(anchors, unique_anchors))
    starts = np.flatnonzero(
        repeated.searchsorted(window_mins) < repeated.searchsorted(window_mins, "right")
    )
    if not len(starts):
        return starts, starts, hashes[:0]
    if not has_cjk:
        return (
            starts,
            starts + WINDOW_WORDS,
            np.correlate(hashes, HASH_MULTIPLIERS[:WINDOW_WORDS])[starts],
        )

    # A CJK character counts as half a word, so extend each 51-token window in each direction until it exceeds 50 words.
    half_words = [
        0,
        *accumulate(1 if CJK_CHARACTER.match(token) else 2 for token in tokens),
    ]
    min_length, extended = 2 * WINDOW_WORDS - 1, set()
    for start in starts.tolist():
        extended.add((start, bisect_left(half_words, half_words[start] + min_length)))
        extended.add(
            (
                bisect_right(half_words, half_words[start + WINDOW_WORDS] - min_length)
                - 1,
                start + WINDOW_WORDS,
            )
        )
    in_bounds = sorted(
        (start, end) for start, end in extended if start >= 0 and end <= len(tokens)
    )
    windows = [
        (start, end, hashes[start:end] @ HASH_MULTIPLIERS[: end - start])
        for start, end in in_bounds
    ]
    return tuple(np.array(windows, np.int64).reshape(-1, 3).T.copy())


def _arrow_to_list(numbers: pa.ListScalar) -> list[int] | None:
    return numbers.values.to_numpy().tolist() if numbers.is_valid else None


def _window_hashes(text: Column, unique_anchors: Column) -> Column:
    @arrow_udf("array<long>")
    def compute(texts: pa.Array, anchors: pa.Array) -> pa.Array:
        windows = (
            _candidate_windows(
                raw.as_py().decode(errors="replace"), _arrow_to_list(indices)
            )
            for raw, indices in zip(texts, anchors)
        )
        return pa.array([hashes for _, _, hashes in windows], pa.list_(pa.int64()))

    return compute.asNondeterministic()(text.cast("binary"), unique_anchors)


def _repeated_windows(
    text: str, unique_anchors: list[int], first_windows: list[int]
) -> list[tuple[int, int]]:
    """Return the code point ranges covered by duplicate windows."""
    starts, ends, _ = _candidate_windows(text, unique_anchors)
    first_indices = [index for index in first_windows if index >= 0]
    starts, ends = np.delete(starts, first_indices), np.maximum.accumulate(
        np.delete(ends, first_indices)
    )
    offsets = [
        *map(re.Match.start, islice(TOKEN.finditer(text), ends[-1] + 1)),
        len(text),
    ]
    gaps = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return [
        (offsets[starts[lo]], offsets[ends[hi - 1]])
        for lo, hi in pairwise([0, *gaps, len(starts)])
    ]


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_repeats(
    text: str,
    rule: SpanRule,
    first_spans: list[int],
    unique_anchors: list[int],
    first_windows: list[int] | None,
) -> tuple[str, int, list[tuple[int, int]]]:
    offsets, sentences = split_sentences(text)
    first_indices = set(first_spans)
    spans = enumerate(rule.spans(sentences))
    removals = _merge_ranges(
        [
            (offsets[start], offsets[end])
            for i, (start, end) in spans
            if i not in first_indices
        ]
    )
    if first_windows is not None and removals != [(offsets[0], offsets[-1])]:
        removals = _merge_ranges(
            removals + _repeated_windows(text, unique_anchors, first_windows)
        )

    segments, position = [], 0
    for start, end in removals:
        segment = text[position:start]
        removed_text = text[start:end]
        # Preserve the line break when the end of a line is removed but its beginning is kept.
        trailing_whitespace = removed_text[len(removed_text.rstrip()) :]
        keep_line_break = (
            "\n" in trailing_whitespace
            and segment.strip()
            and not segment.endswith("\n")
        )
        segments.append(
            segment.rstrip() + trailing_whitespace if keep_line_break else segment
        )
        position = end
    deduped_text = (
        "".join(segments) + text[position:]
        if position < len(text)
        else "".join(segments).rstrip()
    )
    affected = {
        i
        for start, end in removals
        for i in range(bisect_right(offsets, start) - 1, bisect_left(offsets, end))
    }
    return deduped_text, len(affected), removals


def _apply_removal_udf(text: Column, plan: Column, rule: SpanRule) -> Column:
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct(
        {"text": pa.string(), "n_sentences": pa.int64(), "spans": pa.list_(span_type)}
    )

    @arrow_udf(
        "text string, n_sentences long, spans array<struct<start: int, end: int>>"
    )
    def compute(texts: pa.Array, plans: pa.Array) -> pa.Array:
        results = [
            (
                _remove_repeats(
                    raw.as_py().decode(errors="replace"),
                    rule,
                    *map(_arrow_to_list, fields),
                )
                if raw.is_valid
                else None
            )
            for raw, *fields in zip(texts, *plans.flatten())
        ]
        return pa.array(results, result_type)

    return compute.asNondeterministic()(
        when(plan.isNotNull(), text.cast("binary")), plan
    )


def _find_non_repeats(hashed: DataFrame) -> DataFrame:
    """Return ``(node, version, firsts, lone_anchors)``: the indices of first-occurrence runs and of unique anchors.

    A document is omitted if all its ``runs`` are first occurrences and all its ``anchors`` are unique.
    """
    # A per-document sentinel hash is always a first occurrence, so the document survives the aggregation even if all
    # its runs are duplicates. Instead of an index, the sentinel stores the negated hash count.
    exploded = posexplode(
        concat(array(xxhash64(*DOCUMENT_KEY)), "runs", "anchors")
    ).alias("index", "hash")
    with_sizes = hashed.withColumns(
        {"n_runs": size("runs"), "n_anchors": size("anchors")}
    )
    index = col("index")
    n_runs = col("n_runs")
    is_anchor = col("is_anchor")
    occurrences = with_sizes.select(
        *DOCUMENT_KEY, "n_runs", "n_anchors", exploded
    ).withColumn("is_anchor", index > n_runs)
    position = (
        when(is_anchor, index - n_runs)
        .when(index > 0, index)
        .otherwise(-n_runs - col("n_anchors"))
        - 1
    )
    first_occurrence = F.min(struct(*DOCUMENT_KEY, position.alias("number"))).alias(
        "first"
    )
    hash_stats = occurrences.groupBy("hash", "is_anchor").agg(
        first_occurrence, count("*").alias("n_places")
    )
    non_repeats = hash_stats.filter(~is_anchor | (col("n_places") == 1)).select(
        "first.*", "is_anchor"
    )
    indices_by_doc = non_repeats.groupBy(*DOCUMENT_KEY).agg(
        collect_list(when(~is_anchor, col("number"))).alias("firsts"),
        collect_list(when(is_anchor, col("number"))).alias("lone_anchors"),
    )
    return indices_by_doc.filter(
        size("firsts") + size("lone_anchors") != -array_min("firsts")
    )


def _build_removal_plans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return ``(node, version, verdict)`` for documents that may contain duplicates, listing non-duplicate indices."""
    hashed = map_texts(
        texts,
        "text",
        "runs array<long>, anchors array<long>",
        partial(_spans_and_anchors, rule=rule),
    )
    spans = materialize(_find_non_repeats(hashed))
    candidates = semi_join(texts, spans, DOCUMENT_KEY).join(
        spans.hint("shuffle_hash"), DOCUMENT_KEY
    )
    hashes = _window_hashes(col("text").cast("string"), col("lone_anchors"))
    windows = _find_non_repeats(
        candidates.withColumns({"runs": hashes, "anchors": array().cast("array<long>")})
    )
    first_windows = materialize(
        windows.select(*DOCUMENT_KEY, col("firsts").alias("first_windows"))
    )
    plan = struct(
        col("firsts").alias("first_spans"), "lone_anchors", "first_windows"
    ).alias("verdict")
    return spans.join(first_windows.hint("shuffle_hash"), DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY, plan
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from ``text`` every sentence in a span that occurs earlier in the corpus, by ``doc_id`` and position.

    A duplicate passage of over 50 words is removed from its first word to its last, regardless of sentence boundaries.

    Adds ``n_removed_sentences``, the number of fully or partially removed sentences, and ``removed_spans``, the code
    point ranges removed from the original text. Existing columns with these names are replaced; other columns pass
    through. Spans and passages repeated within a single document also count as duplicates.

    Null, empty and duplicate-free texts are returned unchanged, and a fully duplicated text becomes empty. Texts are
    never truncated. Rows with the same id and text are treated as one document and get the same result. Other ties on
    id are broken by a hash of the text, and rows with a null id sort last. Empty input returns no rows.
    """
    id_col, version_col, plan_col, result_col = (
        generate_unique_name(name) for name in ("node", "version", "verdict", "result")
    )
    keyed = docs.withColumns(
        {id_col: id_or_surrogate("doc_id", "text"), version_col: F.hash("text")}
    )
    plans = _build_removal_plans(
        keyed.select(
            col(id_col).alias("node"), col(version_col).alias("version"), "text"
        ),
        rule,
    )
    with_plans = keyed.join(
        plans.toDF(id_col, version_col, plan_col).hint("shuffle_hash"),
        [id_col, version_col],
        "left",
    )
    deduped = with_plans.withColumn(
        result_col, _apply_removal_udf(col("text").cast("string"), col(plan_col), rule)
    )
    return deduped.withColumns(
        {
            "text": coalesce(col(result_col)["text"], col("text")),
            "n_removed_sentences": coalesce(col(result_col)["n_sentences"], lit(0)),
            "removed_spans": coalesce(col(result_col)["spans"], array()),
        }
    ).drop(id_col, version_col, plan_col, result_col)


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Apply :func:`remove_repeated_spans`, keeping the input columns and dropping rows whose text was fully removed."""
    is_fully_removed = (col("n_removed_sentences") > 0) & (col("text") == "")
    return transform_preserving_columns(
        docs, lambda df: remove_repeated_spans(df, rule).filter(~is_fully_removed)
    )
