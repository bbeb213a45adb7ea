import random
import re
from itertools import combinations

import pytest

from fanpulse import workspace
from fanpulse.llm.decontamination import (
    SeedRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import DOCS_SCHEMA, physical_plan, prose, replace_words
from tests.support import assert_rows, force_evaluation

ITEMS_SCHEMA = "item_id long, text string"


def overlaps(text, item, rule=SeedRule()):
    doc_words, item_words = text.split(), item.split()
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + shift < len(doc_words) and doc_words[i + shift] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[i : i + rule.window]) >= rule.window - rule.substitutions
            for i in range(len(matches))
        ):
            return True
    return False


def test_seed_masks_are_lossless():
    rule = SeedRule()
    mask_placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in rule.masks
        for start in range(rule.window - len(mask) + 1)
    ]
    for substituted in combinations(range(rule.window), rule.substitutions):
        assert any(positions.isdisjoint(substituted) for positions in mask_placements)


def test_flags_match_brute_force(frame, either_join):
    rng = random.Random(4)
    items = [(item_id, prose(item_id, rng.randint(14, 40))) for item_id in range(6)]
    rows = []
    for doc_id in range(100, 220):
        excerpt = rng.choice(items)[1].split()[rng.randrange(8) :][: rng.randint(9, 30)]
        edited = replace_words(
            " ".join(excerpt), [i for i in range(len(excerpt)) if rng.random() < 0.2]
        )
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, rng.choice([0, 20]))} {edited} {prose(-doc_id, rng.choice([0, 9]))}",
            )
        )
    expected = [
        (doc_id, [item_id for item_id, item in items if overlaps(text, item)])
        for doc_id, text in rows
    ]
    assert 30 < sum(bool(ids) for _, ids in expected) < 90

    flagged = flag_contaminated(
        frame(DOCS_SCHEMA, rows), frame(ITEMS_SCHEMA, items)
    ).select("doc_id", "contaminated", "item_ids")
    assert_rows(flagged, [(doc_id, bool(ids), ids) for doc_id, ids in expected])


def test_overlaps_report_positions_and_ignore_case_and_punctuation(frame):
    item = prose(1, 30)
    edited = replace_words(item, range(5, 30, 6)).upper().replace(" ", ",\n")
    docs = frame(
        DOCS_SCHEMA,
        [
            (1, f"{prose(2, 7)} {edited}"),
            (2, f"{item} and again {item}"),
            (3, prose(3, 90)),
        ],
    )
    result = find_benchmark_overlaps(docs, frame(ITEMS_SCHEMA, [(8, item)]))
    assert_rows(result, [(1, 8, 7, 35, 25), (2, 8, 0, 29, 30), (2, 8, 32, 61, 30)])


def test_items_shorter_than_every_mask_require_full_match(frame, either_join):
    items = [
        (length, " ".join(f"w{length}x{i}" for i in range(length)))
        for length in range(1, 10)
    ]
    rows = [(length, f"{prose(length, 5)} {item.upper()}") for length, item in items]
    rows += [
        (100 + length, f"{replace_words(item, [length - 1])} {prose(length, 5)}")
        for length, item in items
    ]
    result = find_benchmark_overlaps(
        frame(DOCS_SCHEMA, rows), frame(ITEMS_SCHEMA, [*items, (10, "?!")])
    )
    assert_rows(
        result, [(length, length, 5, 4 + length, length) for length, _ in items]
    )


def test_scripts_without_spaces_are_tokenized_by_character(frame):
    # Synthetic data: runs of consecutive Han and Kana code points, one with a substituted character.
    han = "".join(map(chr, range(0x5E00, 0x5E1E)))
    kana = "".join(map(chr, range(0x30A2, 0x30A7)))
    texts = [
        f"甲{han}乙",
        f"甲乙{han[:15]}丙{han[16:]}",
        f"abc{kana}です",
        f"{han[:10]}。{kana[:4]}",
    ]
    result = find_benchmark_overlaps(
        frame(DOCS_SCHEMA, list(enumerate(texts))),
        frame(ITEMS_SCHEMA, [(1, f"{han}。"), (2, kana)]),
    )
    assert_rows(result, [(0, 1, 1, 30, 30), (1, 1, 2, 31, 29), (2, 2, 1, 5, 5)])


def test_distinguishes_items_with_shared_stem_without_missing_overlaps(frame):
    rng = random.Random(6)
    stem = "which of the following is the most likely"

    def pad_with_random_words(stem, max_prefix_words):
        prefix, suffix = (
            rng.choices("abc", k=rng.randint(0, n)) for n in (max_prefix_words, 4)
        )
        return " ".join([*prefix, stem, *suffix])

    items = [(item_id, pad_with_random_words(stem, 3)) for item_id in range(60)]
    items = [(item_id, item) for item_id, item in items if len(item.split()) > 9]
    rows = [
        (doc_id, pad_with_random_words(replace_words(stem, [rng.randrange(16)]), 5))
        for doc_id in range(150)
    ]
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, item in items
                if overlaps(text, item) or item in text
            ],
        )
        for doc_id, text in rows
    ]
    assert 30 < sum(bool(ids) for _, ids in expected) < 140

    assert_rows(
        flag_contaminated(frame(DOCS_SCHEMA, rows), frame(ITEMS_SCHEMA, items)).select(
            "doc_id", "item_ids"
        ),
        expected,
    )
    clean_rows = [row for row, (_, ids) in zip(rows, expected) if not ids]
    assert_rows(
        drop_contaminated(frame(DOCS_SCHEMA, rows), frame(ITEMS_SCHEMA, items)),
        clean_rows,
    )


@pytest.mark.parametrize(
    ("operator", "stem_words"), [(flag_contaminated, 8), (drop_contaminated, 14)]
)
def test_shared_stem_does_not_cause_quadratic_shuffle(
    frame, work_of, operator, stem_words
):
    def count_shuffled_rows(n):
        texts = [
            (i, f"{prose(i, 6)} {prose(-1, stem_words)} {prose(i + 10_000, 6)}")
            for i in range(2, 2 + 2 * n)
        ]
        return work_of(
            lambda: force_evaluation(
                operator(frame(DOCS_SCHEMA, texts[:n]), frame(ITEMS_SCHEMA, texts[n:]))
            )
        ).n_shuffled

    assert count_shuffled_rows(400) < 5 * count_shuffled_rows(100)


def test_common_phrase_is_reported_but_not_flagged_as_contamination(frame):
    rows = [
        (doc_id, f"{prose(doc_id, 9)} a {prose(-doc_id, 9)} a") for doc_id in range(20)
    ] + [(20, "a rare quokka")]
    docs = frame(f"{DOCS_SCHEMA}, `meta.url` string", rows)
    items = frame(ITEMS_SCHEMA, [(1, "A."), (2, "Quokka!")])
    flagged = flag_contaminated(docs, items).select(
        "doc_id", "contaminated", "item_ids", "common_item_ids"
    )
    assert_rows(
        flagged,
        [(doc_id, False, [], [1]) for doc_id in range(20)] + [(20, True, [2], [1])],
    )
    assert_rows(drop_contaminated(docs, items).select("doc_id", "text"), rows[:20])


def test_handles_edge_case_rows(frame):
    item = prose(1, 20)
    short = prose(2, 9)
    tiny = prose(3, 7)
    null_id_item = prose(4, 15)
    items = frame(
        ITEMS_SCHEMA,
        [
            (1, item),
            (1, item),
            (6, item),
            (2, short),
            (3, tiny),
            (4, None),
            (5, ""),
            (None, null_id_item),
        ],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, replace_words(tiny, [3])),
        (4, replace_words(short, [4])),
    ]
    clean_rows.append((5, "same id, other text"))
    contaminated_rows = [
        (5, short),
        (5, short),
        (None, item),
        (6, null_id_item),
        (7, f"{prose(5, 80_000)} {item}"),
        (8, tiny),
    ]
    docs = frame(
        f"{DOCS_SCHEMA}, contaminated string, content int",
        [(*row, "x", 7) for row in clean_rows + contaminated_rows],
    )

    flagged = (
        flag_contaminated(docs, items)
        .where("contaminated")
        .select("doc_id", "item_ids", "n_matched_words")
    )
    assert_rows(
        flagged,
        [
            (5, [2], 9),
            (5, [2], 9),
            (None, [1, 6], 20),
            (6, [], 15),
            (7, [1, 6], 20),
            (8, [3], 7),
        ],
    )
    assert_rows(drop_contaminated(docs, items), [(*row, "x", 7) for row in clean_rows])


def test_handles_empty_tables(frame):
    text = prose(1, 20)
    assert_rows(
        drop_contaminated(frame(DOCS_SCHEMA, [(1, text)]), frame(ITEMS_SCHEMA, [])),
        [(1, text)],
    )
    assert flag_contaminated(
        frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, [(1, text)])
    ).isEmpty()


def test_plans_contain_no_python_udfs_or_cross_joins(frame, monkeypatch):
    plans, original_store = [], workspace._store
    monkeypatch.setattr(
        workspace,
        "_store",
        lambda df, path: plans.append(physical_plan(df)) or original_store(df, path),
    )
    plans.append(
        physical_plan(
            flag_contaminated(
                frame(DOCS_SCHEMA, [(1, prose(1, 20))]),
                frame(ITEMS_SCHEMA, [(1, prose(1, 20))]),
            )
        )
    )
    assert len(plans) > 3
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "\n".join(plans))
