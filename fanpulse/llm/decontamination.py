"""Detect benchmark contamination in training documents using spaced seeds and only built-in Spark functions.

A seed is the hash of the words that a mask selects at a given position, so a substituted word changes only the seeds
that include it. Matching seeds align a document with a benchmark item, and the alignment is then verified word by word.

Many items can share a seed, as in "which of the following is the most likely". Joining on such a *hot* seed would pair
every document that contains it with all of those items. Hot seeds are therefore extended with the surrounding words,
once per possible overlap pattern, and only the resulting wide seeds are used as join keys.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_sort,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    element_at,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fanpulse.functions.columns import evaluate_once
from fanpulse.llm.corpus import transform_preserving_columns, text_or_empty
from fanpulse.llm.span_dedup import CJK_RANGES
from fanpulse.operators.joins import join_lookup, semi_join
from fanpulse.sources.files import generate_unique_name
from fanpulse.workspace import materialize, materialize_result

WORD_REGEX = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{CJK_RANGES}]]+|[\p{{L}}&&[{CJK_RANGES}]]\p{{M}}*"
)
# The prefilter is a Bloom filter stored as a table of at most 2**19 64-bit rows, regardless of benchmark size.
PREFILTER_ROW_BITS = 19
HOT_SEED_THRESHOLD = 16


@dataclass(frozen=True)
class SeedRule:
    """Matching parameters. An overlap is a span of ``window`` aligned words with at most ``substitutions`` mismatches.

    Words are lowercased runs of letters and digits; each Kana or Han character is a separate word. An item too short
    for such an overlap must appear in full, however few words it has. The default masks are lossless: for any two
    substitutions within 13 words, at least one mask avoids both.

    An item shorter than every mask may be a common phrase, such as "A." or "none of the above". It counts as
    contamination only if it is rare: the number of distinct texts containing it must not exceed its word count times
    the larger of ``rare_texts`` and ``rare_share`` of the row count.
    """

    masks: tuple[str, ...] = ("11110111", "1100111011", "11101001011")
    window: int = 13
    substitutions: int = 2
    rare_share: float = 0.0001
    rare_texts: int = 2

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def n_matches(self) -> int:
        return self.window - self.substitutions

    def wide_masks(self) -> list[list[int]]:
        """Return matching-word offsets, relative to the first match, for every overlap pattern and short item length.

        There are ``window - 1`` choose ``substitutions`` overlap patterns, 66 by default.
        """
        overlaps = [
            [0, *offsets]
            for offsets in combinations(range(1, self.window), self.n_matches - 1)
        ]
        return overlaps + [
            list(range(length)) for length in range(self.shortest_mask, self.n_matches)
        ]


def _content() -> Column:
    return xxhash64(text_or_empty("text"))


def _extract_words() -> Column:
    return regexp_extract_all(lower(text_or_empty("text")), lit(WORD_REGEX), 0)


def _short_lengths(items: DataFrame, rule: SeedRule) -> list[int]:
    """Return the distinct word counts of non-empty items that are shorter than every mask."""
    lengths = items.select(size(_extract_words()).alias("n_words"))
    short_lengths = lengths.filter(col("n_words").between(1, rule.shortest_mask - 1))
    return sorted(row.n_words for row in short_lengths.distinct().collect())


def _generate_seeds(
    texts: DataFrame, rule: SeedRule, short_lengths: list[int], only_whole: bool = False
) -> DataFrame:
    """Return ``(content, n_words, position, seed)`` for every mask at every position where it fits.

    Each of ``short_lengths`` adds a contiguous mask, which must cover the whole text if ``only_whole`` is set.
    """
    n_words = size("words")
    position = col("position")
    masks = [(mask, lit(True)) for mask in rule.masks]
    masks += [
        ("1" * length, n_words == length if only_whole else lit(True))
        for length in short_lengths
    ]
    seeds = [
        when(
            applies & (position + len(mask) <= n_words),
            xxhash64(
                lit(mask_id),
                *[
                    get("words", position + i)
                    for i, bit in enumerate(mask)
                    if bit == "1"
                ],
            ),
        )
        for mask_id, (mask, applies) in enumerate(masks)
    ]
    tokenized = texts.select(
        _content().alias("content"), _extract_words().alias("words")
    )
    exploded = tokenized.withColumn("position", explode(sequence(lit(0), n_words)))
    seeded = exploded.select(
        "content",
        n_words.alias("n_words"),
        "position",
        explode(array(*seeds)).alias("seed"),
    )
    return seeded.filter(col("seed").isNotNull())


def _prefilter_seeds(seeds: DataFrame, target_seeds: DataFrame) -> DataFrame:
    """Filter ``seeds`` with a Bloom filter of ``target_seeds``, dropping nearly all non-matches before any shuffle."""
    row_index = shiftrightunsigned("seed", 64 - PREFILTER_ROW_BITS)
    bits = expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    bloom_filter = target_seeds.groupBy(row_index.alias("sieve_row")).agg(
        bit_or(bits).alias("sieve_bits")
    )
    might_contain = (row_index == col("sieve_row")) & (
        col("sieve_bits").bitwiseAND(bits) == bits
    )
    return seeds.join(broadcast(bloom_filter), might_contain, "left_semi")


def _generate_wide_seeds(
    texts: DataFrame, positions: DataFrame, rule: SeedRule, only_whole: bool = False
) -> DataFrame:
    """Return ``(content, n_words, position, seed)`` for each wide mask that can span a seed at one of ``positions``."""
    min_start = greatest(col("position") - (rule.window - rule.shortest_mask), lit(0))
    starts = positions.select(
        "content", explode(sequence(min_start, "position")).alias("start")
    )
    by_text = materialize(
        starts.groupBy("content").agg(collect_set("start").alias("starts"))
    )
    exploded = (
        _get_candidate_texts(texts, by_text)
        .join(by_text, "content")
        .withColumn("position", explode("starts"))
    )
    window = transform(
        F.slice("words", col("position") + 1, rule.window), lambda word: xxhash64(word)
    )
    windows = exploded.select(
        "content", size("words").alias("n_words"), "position", window.alias("window")
    )
    masked = windows.withColumn(
        "mask", explode(from_json(lit(str(rule.wide_masks())), "array<array<int>>"))
    )
    mask_fits = element_at("mask", -1) < size("window")
    if only_whole:
        mask_fits &= size("mask") == least("n_words", lit(rule.n_matches))
    seed = xxhash64("mask", transform("mask", lambda offset: get("window", offset)))
    return masked.filter(mask_fits).select(
        "content", "n_words", "position", evaluate_once(seed).alias("seed")
    )


def _get_candidate_texts(texts: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    """Return ``(content, words)`` for each distinct text whose ``content`` hash is in ``candidate_keys``."""
    matched = semi_join(
        texts.select(_content().alias("content"), "text"), candidate_keys, ["content"]
    )
    return matched.distinct().select("content", _extract_words().alias("words"))


def _as_index(seeds: DataFrame) -> DataFrame:
    return seeds.toDF("item", "item_length", "item_position", "seed")


def _align_seed_hits(hits: DataFrame, index: DataFrame) -> DataFrame:
    shift = (col("position") - col("item_position")).alias("shift")
    return join_lookup(hits, index, ["seed"]).select(
        "content", "item", "item_length", shift
    )


class _SeedSearch:
    """Match document seeds against a benchmark. Texts are keyed by ``content``, so duplicates are verified once."""

    def __init__(self, docs: DataFrame, benchmark: DataFrame, rule: SeedRule):
        self.rule = rule
        self.texts = docs.select("text")
        self.items = benchmark.select("text").distinct()
        self.names = materialize(
            benchmark.select(_content().alias("item"), "item_id").distinct()
        )
        lengths = _short_lengths(self.items, rule)
        self.index = materialize(
            _as_index(_generate_seeds(self.items, rule, lengths, only_whole=True))
        )
        self.hits = materialize(
            _prefilter_seeds(
                _generate_seeds(self.texts, rule, lengths).drop("n_words"), self.index
            )
        )
        self.common = (
            self._common_phrases() if lengths else self.index.select("seed").limit(0)
        )

    def _common_phrases(self) -> DataFrame:
        """Return the seeds of short items whose document frequency exceeds the rarity threshold."""
        rule = self.rule
        short_seeds = (
            self.index.filter(col("item_length") < rule.shortest_mask)
            .select("seed", "item_length")
            .distinct()
        )
        grouped = join_lookup(self.hits, materialize(short_seeds), ["seed"]).groupBy(
            "seed", "item_length"
        )
        max_texts = col("item_length") * max(
            rule.rare_texts, rule.rare_share * self.texts.count()
        )
        common = grouped.agg(count_distinct("content").alias("n_texts")).filter(
            col("n_texts") > max_texts
        )
        return materialize(common.select("seed"))

    def _alignments(self, every_item: bool) -> DataFrame:
        """Return candidate ``(content, item, item_length, shift)`` alignments; ``shift`` is the item's word offset."""
        masked = self.index.filter(col("item_length") >= self.rule.shortest_mask)
        hot_seeds = materialize(
            masked.groupBy("seed")
            .count()
            .filter(col("count") >= HOT_SEED_THRESHOLD)
            .select("seed")
        )
        filtered_index = materialize(
            self.index.join(hot_seeds.union(self.common), "seed", "left_anti")
        )
        alignments = _align_seed_hits(self.hits, filtered_index)
        if not hot_seeds.isEmpty():
            hot_index, hot_hits = (
                semi_join(seeds, hot_seeds, ["seed"])
                for seeds in (self.index, self.hits)
            )
            positions = hot_index.select("item", "item_position").toDF(
                "content", "position"
            )
            wide_index = _as_index(
                _generate_wide_seeds(self.items, positions, self.rule, only_whole=True)
            )
            # A wide seed match implies an overlap, so one item per seed is enough to flag a text as contaminated.
            wide_index = materialize(
                wide_index if every_item else wide_index.dropDuplicates(["seed"])
            )
            hits = materialize(
                _prefilter_seeds(
                    _generate_wide_seeds(self.texts, hot_hits, self.rule).drop(
                        "n_words"
                    ),
                    wide_index,
                )
            )
            alignments = alignments.union(
                _align_seed_hits(hits, materialize(_prefilter_seeds(wide_index, hits)))
            )
        return materialize(alignments.distinct())

    def overlaps(self, every_item: bool = True) -> DataFrame:
        """Return each text's verified overlaps: all of them if ``every_item``, otherwise at least one if any exist."""
        alignments = self._alignments(every_item)
        return self._named(
            _verify_alignments(
                alignments,
                _get_candidate_texts(self.texts, alignments),
                self.items,
                self.rule,
            )
        )

    def mentions(self) -> DataFrame:
        """Return ``(content, item_id)`` for matches of short items that are too common to count as contamination."""
        common_index = materialize(self.index.join(self.common, "seed"))
        return self._named(
            _align_seed_hits(self.hits, common_index).select("content", "item")
        )

    def _named(self, matches: DataFrame) -> DataFrame:
        return join_lookup(matches, self.names, ["item"]).drop("item")


def _verify_alignments(
    alignments: DataFrame, candidates: DataFrame, items: DataFrame, rule: SeedRule
) -> DataFrame:
    shift = col("shift")
    length = col("item_length")
    text_start = greatest(shift, lit(0))
    item_start = greatest(-shift, lit(0))
    excerpts = alignments.join(candidates, "content").withColumn(
        "words", F.slice("words", text_start + 1, length)
    )
    item_words = materialize(
        items.select(_content().alias("item"), _extract_words().alias("item_words"))
    )
    paired = join_lookup(excerpts, item_words, ["item"])

    match_flags = zip_with(
        "words", F.slice("item_words", item_start + 1, length), lambda x, y: x == y
    )
    matches = array_compact(
        transform(
            match_flags, lambda is_match, offset: when(is_match, text_start + offset)
        )
    )
    min_matches = least(length, lit(rule.window - rule.substitutions))
    spans = zip_with(
        "matches",
        F.slice("matches", min_matches, length),
        lambda first, last: when(last - first < rule.window, array(first, last)),
    )
    bounds = flatten(array_compact(spans))
    overlaps = paired.withColumn("matches", matches).select(
        "content",
        "item",
        "matches",
        array_min(bounds).alias("first_word"),
        array_max(bounds).alias("last_word"),
    )
    in_span = F.filter(
        "matches",
        lambda position: position.between(col("first_word"), col("last_word")),
    )
    return (
        overlaps.filter(col("first_word").isNotNull())
        .withColumn("n_matched_words", size(in_span))
        .drop("matches")
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Return ``(doc_id, item_id, first_word, last_word, n_matched_words)`` for each overlap of a row with an item.

    Word positions in the document are zero-based. Edge cases are handled as in :func:`flag_contaminated`.
    """
    overlaps = materialize_result(
        docs.sparkSession, lambda: _SeedSearch(docs, benchmark, rule).overlaps()
    )
    doc_overlaps = join_lookup(
        docs.select("doc_id", _content().alias("content")), overlaps, ["content"]
    )
    return doc_overlaps.select(
        "doc_id", "item_id", "first_word", "last_word", "n_matched_words"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` that a row overlaps, and its best overlap's ``n_matched_words``.

    ``common_item_ids`` lists matched short items that are too common to count as contamination. These four columns
    overwrite existing columns of the same name; all others pass through. Rows are keyed only by their full text, so
    null or duplicate ids and duplicate rows need no special handling. Null and empty texts never match, on either side.
    Duplicate items count once, and an item with a null id flags a row without being listed. An empty benchmark flags
    no rows, and empty input returns no rows.
    """
    content_col = generate_unique_name("content")
    summary_col = generate_unique_name("summary")

    def summarize_matches() -> DataFrame:
        search = _SeedSearch(docs, benchmark, rule)
        is_overlap = col("n_matched_words").isNotNull()
        matches = search.overlaps().unionByName(
            search.mentions(), allowMissingColumns=True
        )
        item_id = col("item_id")
        ids, common_ids = (
            array_sort(collect_set(when(cond, item_id)))
            for cond in (is_overlap, ~is_overlap)
        )
        stats = struct(
            ids.alias("ids"),
            common_ids.alias("common"),
            F.max("n_matched_words").alias("n_words"),
        )
        return matches.groupBy(col("content").alias(content_col)).agg(
            stats.alias(summary_col)
        )

    summaries = materialize_result(docs.sparkSession, summarize_matches)
    flagged = join_lookup(
        docs.withColumn(content_col, _content()), summaries, [content_col], "left"
    )
    return flagged.withColumns(
        {
            "contaminated": col(summary_col)["n_words"].isNotNull(),
            "item_ids": coalesce(col(summary_col)["ids"], array()),
            "n_matched_words": coalesce(col(summary_col)["n_words"], lit(0)),
            "common_item_ids": coalesce(col(summary_col)["common"], array()),
        }
    ).drop(content_col, summary_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving all columns unchanged.

    Overlapping items are not enumerated, so a passage shared by all items costs no more than one unique to an item.
    """

    def find_contaminated_hashes() -> DataFrame:
        overlaps = _SeedSearch(docs, benchmark, rule).overlaps(every_item=False)
        return overlaps.select("content", lit(True).alias("leaks")).distinct()

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        flagged = materialize_result(docs.sparkSession, find_contaminated_hashes)
        return join_lookup(
            df.withColumn("content", _content()), flagged, ["content"], "left"
        ).filter("leaks IS NULL")

    return transform_preserving_columns(docs, filter_uncontaminated)
