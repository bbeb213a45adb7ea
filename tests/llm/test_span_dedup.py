import random

import pytest

from fanpulse.llm.span_dedup import (
    SpanRule,
    drop_repeated_spans,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.support import DOCS_SCHEMA, prose, words
from tests.support import assert_rows

PASSAGE = " ".join(f"{prose(seed, 8)}." for seed in range(3))


def brute_force_dedup(documents, rule):
    """Deduplicate by checking every qualifying sentence span (not just the shortest) and every 51-word window."""
    seen_spans, seen_windows = set(), set()
    for doc_id, sentences in documents:
        duplicate_sentences = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                n_words = len(" ".join(span).split())
                if n_words >= rule.long_words or (
                    len(span) >= rule.sentences and n_words >= rule.min_words
                ):
                    duplicate_sentences.update(
                        range(start, end) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
        indexed_words = [
            (sentence_idx, word)
            for sentence_idx, text in enumerate(sentences)
            for word in text.split()
        ]
        removed = {
            pos
            for pos, (sentence_idx, _) in enumerate(indexed_words)
            if sentence_idx in duplicate_sentences
        }
        for start in range(len(indexed_words) - 50):
            window = tuple(word for _, word in indexed_words[start : start + 51])
            removed.update(range(start, start + 51) if window in seen_windows else ())
            seen_windows.add(window)
        deduped_text = " ".join(
            word for pos, (_, word) in enumerate(indexed_words) if pos not in removed
        )
        yield doc_id, deduped_text, len({indexed_words[pos][0] for pos in removed})


@pytest.mark.parametrize(
    ("text", "sentences"),
    [
        ("", []),
        (" \n ", []),
        (
            "  One. Two!\nthree\n\nIs 3.5 four?",
            ["One. ", "Two!\n", "three\n\n", "Is 3.5 four?"],
        ),
        ('"Stop." Then... more. ', ['"Stop." ', "Then... ", "more. "]),
        ("一。二！三", ["一。", "二！", "三"]),
    ],
)
def test_split_sentences(text, sentences):
    boundaries, words = split_sentences(text)
    assert [
        text[start:end] for start, end in zip(boundaries, boundaries[1:])
    ] == sentences
    assert words == [sentence.lower().split() for sentence in sentences]


def test_removal_matches_brute_force(frame):
    rng = random.Random(3)
    common = [
        f"{prose(seed, n_words)}."
        for seed, n_words in enumerate([1, 2, 5, 7, 9, 12, 16, 31])
    ]
    unique = (f"{prose(seed, 6)}." for seed in range(100, 10_000))
    documents = [
        (
            doc_id,
            [
                rng.choice(common) if rng.random() < 0.85 else next(unique)
                for _ in range(rng.randrange(14))
            ],
        )
        for doc_id in range(150)
    ]
    docs = frame(
        DOCS_SCHEMA,
        [(doc_id, " ".join(sentences)) for doc_id, sentences in reversed(documents)],
    )
    assert_rows(
        remove_repeated_spans(docs).drop("removed_spans"),
        brute_force_dedup(documents, SpanRule()),
    )


def test_removal_preserves_layout_and_reports_code_point_offsets(frame):
    texts = [
        PASSAGE,
        f"🙂 First.\n{PASSAGE.upper()}\nLast.",
        f"Same line. {PASSAGE}\nNext.",
        "No. No. No. No. No.",
    ]
    deduped = (
        remove_repeated_spans(frame(DOCS_SCHEMA, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduped] == [
        PASSAGE,
        "🙂 First.\nLast.",
        "Same line.\nNext.",
        texts[3],
    ]
    assert deduped[1].removed_spans == [(9, 10 + len(PASSAGE))]


def test_detects_duplicate_passages_without_sentence_punctuation(frame):
    passages = [prose(seed, 51).replace(" ", "- ") + "-" for seed in range(40)]
    contexts = [(prose(100 + i, 1 + i), prose(200 + i, 30)) for i in range(80)]
    texts = [
        f"{prefix} {passage} {suffix}"
        for (prefix, suffix), passage in zip(contexts, passages * 2)
    ]
    deduped = (
        remove_repeated_spans(frame(DOCS_SCHEMA, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.text for row in deduped[:40]] == texts[:40]
    for row, (prefix, suffix) in zip(deduped[40:], contexts[40:]):
        # Only clauses that cross a passage boundary are retained.
        assert (
            row.text.startswith(prefix)
            and row.text.endswith(suffix)
            and row.text.count("-") <= 31
        )
    assert sum(row.text.count("-") for row in deduped[40:]) < 40 * 51 / 4


def test_fully_removes_mid_sentence_duplicates_over_50_words(frame, either_join):
    rows, expected = [], []
    for seed, sentence_words in enumerate([8, 19, 26, 40, 50] * 8):
        source = [
            word + "." * (i % sentence_words == 0)
            for i, word in enumerate(words(seed, 200), 1)
        ]
        passage = " ".join(source[seed + 1 :][: 51 if seed < 30 else 95])
        prefix = f"Own{seed} start{seed} "
        suffix = f"own{seed} end{seed}."
        rows += [
            (seed, " ".join(source)),
            (100 + seed, f"{prefix}{passage.upper()} {suffix}"),
        ]
        span = (len(prefix), len(prefix) + len(passage) + 1)
        expected += [
            (seed, " ".join(source), 0, []),
            (100 + seed, prefix + suffix, passage.count(". ") + 1, [span]),
        ]
    assert remove_repeated_spans(frame(DOCS_SCHEMA, rows)).orderBy(
        "doc_id"
    ).collect() == sorted(expected)


def test_mid_sentence_removal_requires_51_words_within_and_across_documents(frame):
    span_50 = f"{prose(1, 25)}. {prose(2, 25)}"
    span_51 = f"{prose(3, 25)}. {prose(4, 26)}"
    texts = [
        f"A {span_50} b.",
        f"C {span_50} d. ",
        f"E {span_51} f. G {span_51} h.",
        f"İ 字 {span_51} j.",
    ]
    deduped = remove_repeated_spans(frame(DOCS_SCHEMA, list(enumerate(texts)))).select(
        "doc_id", "text"
    )
    assert_rows(deduped, enumerate([*texts[:2], f"E {span_51} f. G h.", "İ 字 j."]))


def test_fully_removes_unspaced_duplicates_at_any_offset(frame):
    passage = "".join(map(chr, range(0x5E00, 0x5E00 + 101)))
    texts = [passage, f"甲{passage}乙", f"丙丁{passage}戊", f"己{passage[:100]}辛"]
    deduped = remove_repeated_spans(
        frame(DOCS_SCHEMA, list(enumerate(texts[:3])))
    ).select("doc_id", "text")
    assert_rows(deduped, enumerate([passage, "甲乙", "丙丁戊"]))
    below_threshold = [(0, passage), (1, texts[3])]
    assert_rows(
        drop_repeated_spans(frame(DOCS_SCHEMA, below_threshold)), below_threshold
    )


def test_removes_repetition_but_preserves_long_unique_sentences(frame):
    texts = [
        "la " * 500,
        prose(7, 5000),
        f"{prose(8, 60)}.",
        f"First. {prose(8, 60)}. Last.",
    ]
    deduped = remove_repeated_spans(frame(DOCS_SCHEMA, list(enumerate(texts)))).select(
        "doc_id", "text"
    )
    assert_rows(deduped, enumerate(["la", texts[1], texts[2], "First. Last."]))


def test_span_length_uses_characters_for_unspaced_scripts(frame):
    passage = "".join(
        "".join(map(chr, range(start, start + 14))) + "。"
        for start in (0x4E00, 0x5E00, 0x6E00)
    )
    texts = [f"是。否。好。{passage}", f"甲。{passage}乙。", "是。否。好。丙。"]
    deduped = remove_repeated_spans(frame(DOCS_SCHEMA, list(enumerate(texts)))).select(
        "doc_id", "text"
    )
    assert_rows(deduped, enumerate([texts[0], "甲。乙。", texts[2]]))


def test_handles_edge_case_rows(frame):
    long_text = " ".join(f"{prose(seed, 10)}." for seed in range(1000, 9000))
    rows = [
        (1, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (None, f"{PASSAGE} Own."),
        (4, PASSAGE),
    ]
    rows.append((5, f"{long_text} {PASSAGE}"))
    docs = frame(
        f"{DOCS_SCHEMA}, removed_spans string, node int",
        [(*row, "x", 7) for row in rows],
    )
    expected = [
        (1, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (None, "Own."),
        (5, long_text),
    ]

    assert_rows(
        remove_repeated_spans(docs).select("doc_id", "text"), [*expected, (4, "")]
    )
    assert_rows(drop_repeated_spans(docs), [(*row, "x", 7) for row in expected])


def test_keeps_passage_once_when_different_texts_share_an_id(frame):
    deduped = remove_repeated_spans(
        frame(DOCS_SCHEMA, [(1, f"One. {PASSAGE}"), (1, f"Two. {PASSAGE}")])
    )
    assert_rows(deduped.select("n_removed_sentences"), [(0,), (3,)])


def test_empty_input_returns_no_rows(frame):
    assert remove_repeated_spans(frame(DOCS_SCHEMA, [])).isEmpty()
