import random
from itertools import combinations

import numpy as np
import pytest

from fanpulse.llm.corpus import MIN_SURROGATE_ID
from fanpulse.llm.minhash_dedup import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import DOCS_SCHEMA, prose, smallest_reachable, replace_words
from tests.support import assert_rows


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_dedup(rows, minhash):
    sets = {doc_id: shingle_set(text, minhash.shingle_words) for doc_id, text in rows}
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= minhash.percent * len(sets[a] | sets[b])
    ]
    components = smallest_reachable(sets, edges)
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    ]


def test_groups_match_brute_force_when_candidates_span_many_blocks(frame, either_join):
    rng = random.Random(2)
    base = prose(1, 120)
    passage = prose(2, 60)
    texts = [base] * 30
    texts += [
        replace_words(base, rng.sample(range(120), rng.randint(1, 7)), variant)
        for variant in range(50)
    ]
    # Each document in this chain is similar only to its neighbours.
    texts += [replace_words(base, range(0, 12 * step, 4)) for step in range(1, 10)]
    texts += [
        f"{passage} {prose(seed, rng.randint(1, 15))}" for seed in range(100, 130)
    ]
    texts += [prose(seed, 40) for seed in range(200, 210)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    minhash = MinHash(shingle_words=3, percent=85, block_size=6)
    assert_rows(
        near_duplicate_groups(frame(DOCS_SCHEMA, rows), minhash),
        brute_force_dedup(rows, minhash),
    )


def test_shuffle_scales_linearly_for_pages_sharing_a_template(frame, work_of):
    template = prose(1, 102)
    minhash = MinHash(shingle_words=3, percent=85, block_size=8)

    def count_shuffled_records(n_pages):
        # Any two pages share 100 of their 120 distinct shingles, just below the Jaccard threshold.
        rows = [
            (page, f"{template} {replace_words(prose(0, 10), range(10), page)}")
            for page in range(n_pages)
        ]
        rows.append((n_pages, f"{rows[7][1]} again"))
        expected = [(page, 110, page, True) for page in range(n_pages)] + [
            (n_pages, 111, 7, False)
        ]
        return work_of(
            lambda: assert_rows(
                near_duplicate_groups(frame(DOCS_SCHEMA, rows), minhash), expected
            )
        ).n_shuffled

    assert count_shuffled_records(1200) < 4.5 * count_shuffled_records(300)


def test_page_at_similarity_threshold_is_grouped_with_its_template(frame):
    template = prose(1, 87)
    minhash = MinHash(shingle_words=3, percent=85, block_size=4)
    rows = [
        (page, f"{template} {replace_words(prose(0, 14 + page % 3), range(16), page)}")
        for page in range(60)
    ]
    rows.append((60, template))
    expected = brute_force_dedup(rows, minhash)
    assert {(1, 100, 0, False), (2, 101, 2, True)} <= set(expected)
    assert_rows(near_duplicate_groups(frame(DOCS_SCHEMA, rows), minhash), expected)


def test_handles_edge_case_rows_and_threshold_boundary(frame):
    numbered_words = [f"w{number}" for number in range(22)]
    long_text = prose(3, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two Words"),
        (5, "two\r\n\x0bwords"),
        (6, "Éclair"),
        (7, "éclair"),
        (8, " ".join(numbered_words)),
        (9, " ".join(numbered_words[:19])),
        (10, " ".join(numbered_words[4:])),
        (11, long_text),
        (12, replace_words(long_text, [5, 59_000])),
        (13, f"{long_text[:100_000]} {prose(4, 30_000)}"),
    ]
    minhash = MinHash(shingle_words=3, percent=85)
    expected = brute_force_dedup(rows, minhash)
    assert {(9, 17, 8, False), (10, 16, 10, True)} <= set(expected)

    extra_rows = [(4, "Two Words"), (None, "two words"), (None, "all on its own")]
    docs = frame(
        f"{DOCS_SCHEMA}, kept string, node int",
        [(*row, "x", 0) for row in rows + extra_rows],
    )
    actual = near_duplicate_groups(docs, minhash).collect()
    (singleton,) = (row for row in actual if row.component_id >= MIN_SURROGATE_ID)
    assert_rows(
        actual,
        [
            *expected,
            (4, 1, 4, True),
            (None, 1, 4, False),
            (None, 2, singleton.component_id, True),
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(frame):
    text = prose(5, 200)
    expected = [
        (1, text, "a"),
        (4, None, None),
        (5, None, "e"),
        (None, prose(6, 50), "f"),
        (1, prose(7, 50), "g"),
    ]
    duplicates = [
        (1, text, "b"),
        (2, replace_words(text, [100]), "c"),
        (None, text, "d"),
        (4, None, None),
    ]
    assert_rows(
        drop_near_duplicates(
            frame(f"{DOCS_SCHEMA}, kept string", expected + duplicates)
        ),
        expected,
    )


def test_empty_input_returns_no_rows(frame):
    assert near_duplicate_groups(frame(DOCS_SCHEMA, [])).isEmpty()


def test_signatures_estimate_jaccard_similarity():
    minhash, errors = MinHash(), []
    for seed in range(40):
        text = prose(seed, 300)
        a = minhash.shingles(text)
        b = minhash.shingles(replace_words(text, range(0, 300, 40)))
        errors.append(
            np.mean(minhash.signature(a) == minhash.signature(b))
            - len(np.intersect1d(a, b)) / len({*a, *b})
        )
    assert np.mean(errors) == pytest.approx(0, abs=0.02)
    assert np.std(errors) < 0.055
