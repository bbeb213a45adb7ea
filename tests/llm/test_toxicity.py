import math
import random
from collections import Counter

import pytest

from fanpulse.llm.toxicity import fit_toxicity, score_toxicity, word_hashes
from fanpulse.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.support import DOCS_SCHEMA, prose, words
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults, plus two words that are toxic only as a bigram.
INSULTS = ["grubnik", "snarvel", "plonkit"]
PHRASE = ["sour", "turnip"]


def make_text_with_inserts(seed, inserts, n_words=80):
    rng = random.Random(seed)
    tokens = words(seed, n_words)
    for insert in inserts:
        tokens.insert(rng.randrange(len(tokens)), insert)
    return " ".join(tokens)


TOXIC_TEXTS = [
    make_text_with_inserts(seed, [*INSULTS[: 1 + seed % 3], " ".join(PHRASE)])
    for seed in range(60)
]
# Duplicate documents must not cause their benign words to be learned as toxic.
TOXIC_TEXTS += [make_text_with_inserts(999, INSULTS)] * 40
NON_TOXIC_TEXTS = [make_text_with_inserts(seed, PHRASE) for seed in range(100, 400)]


class ReferenceKneserNey:
    def __init__(self, *texts_by_class):
        padded = [
            [["", "", *text.split()] for text in texts] for texts in texts_by_class
        ]
        trigrams = [
            {trigram for text in texts for trigram in zip(text, text[1:], text[2:])}
            for texts in padded
        ]
        bigram_counts = [
            Counter(trigram[1:] for trigram in class_trigrams)
            for class_trigrams in trigrams
        ]
        context_counts = [
            Counter(trigram[1] for trigram in class_trigrams)
            for class_trigrams in trigrams
        ]
        unigram_counts = [
            Counter(word for _, word in class_bigrams)
            for class_bigrams in bigram_counts
        ]
        totals = [c.total() for c in unigram_counts]
        pooled = unigram_counts[0] + unigram_counts[1]

        def estimate_class_probs(counts, totals):
            log_ratio = sum(
                n * math.log(n * sum(totals) / (sum(counts) * total))
                for n, total in zip(counts, totals)
                if n
            )
            low, high = sorted([counts[0] * totals[1], counts[1] * totals[0]])
            if high >= 8 * low and 2 * log_ratio > math.log(pooled.total() + 1):
                return [
                    max(n - 0.75, 0) / max(total, 1) for n, total in zip(counts, totals)
                ]

        self.words = {
            word: probs
            for word in pooled
            if (
                probs := estimate_class_probs([c[word] for c in unigram_counts], totals)
            )
        }
        self.pairs = {
            bigram: probs
            for bigram, max_count in (bigram_counts[0] | bigram_counts[1]).items()
            if max_count > 1
            and (
                probs := estimate_class_probs(
                    [c[bigram] for c in bigram_counts],
                    [c[bigram[0]] for c in context_counts],
                )
            )
        }
        shared_counts = Counter(
            {word: n for word, n in pooled.items() if word not in self.words}
        )
        n_shared = shared_counts.total()
        self.shared = {word: (n - 0.75) / n_shared for word, n in shared_counts.items()}
        self.vocabulary, self.spread = list(pooled), (1 - sum(self.shared.values())) / (
            2 * len(pooled) + 1
        )

    def probability(self, label, context, word):
        remaining_mass = 1 - sum(probs[label] for probs in self.words.values())
        unigram_prob = self.words.get(word, (0, 0))[label] + remaining_mass * (
            self.shared.get(word, 0) + self.spread
        )
        backoff = 1 - sum(
            probs[label] for bigram, probs in self.pairs.items() if bigram[0] == context
        )
        return self.pairs.get((context, word), (0, 0))[label] + backoff * unigram_prob

    def log_likelihood(self, label, text):
        bigrams = list(zip(["", *text.split()], text.split()))
        return sum(
            math.log(self.probability(label, *bigram)) for bigram in bigrams
        ) / max(len(bigrams), 1)


@pytest.fixture(scope="module")
def plain():
    return ReferenceKneserNey(NON_TOXIC_TEXTS, TOXIC_TEXTS)


@pytest.fixture(scope="module")
def model(frame):
    texts = TOXIC_TEXTS + NON_TOXIC_TEXTS
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(400)]
    edge_case_labels = [(0, 0), (0, 1), (200, None), (None, 1), (400, 0)]
    return fit_toxicity(
        frame(DOCS_SCHEMA, [*enumerate(texts), (400, None), (None, "x")]),
        frame(LABELS_SCHEMA, labels + edge_case_labels),
    )


def test_classifies_unseen_texts_by_unigrams_and_bigrams(frame, model):
    toxic = [make_text_with_inserts(seed, INSULTS[:2]) for seed in range(500, 520)] + [
        f"{prose(1, 10)} sour turnip"
    ]
    clean = [prose(seed, 80) for seed in range(520, 540)] + [
        prose(999, 80),
        f"turnip {prose(1, 10)} sour",
    ]
    scored = score_toxicity(frame(DOCS_SCHEMA, list(enumerate(toxic + clean))), model)
    assert_rows(
        scored.select("doc_id", "predicted"),
        [(i, int(i < len(toxic))) for i in range(len(toxic + clean))],
    )


@pytest.mark.parametrize("most_bytes", ["10000000", "1000"])
def test_broadcast_and_join_scoring_match_reference_kneser_ney(
    frame, model, plain, setting, most_bytes
):
    setting(BROADCAST_BYTES_SETTING, most_bytes)
    texts = [
        *TOXIC_TEXTS[58:62],
        NON_TOXIC_TEXTS[0],
        prose(700, 2000),
        "sour turnip neverseen sour ba",
        "",
    ]
    scored = score_toxicity(
        frame(f"{DOCS_SCHEMA}, digest int, `meta.url` int", list(enumerate(texts))),
        model,
    )
    expected = [
        (i, plain.log_likelihood(0, text), plain.log_likelihood(1, text))
        for i, text in enumerate(texts)
    ]
    assert_rows(
        scored.select("doc_id", "ordinary_log_likelihood", "toxic_log_likelihood"),
        expected,
    )
    assert model.words.rows.count() == len(plain.vocabulary) and plain.pairs


def test_reference_probabilities_sum_to_one_for_each_context(plain):
    for label, context in [
        (label, context) for label in (0, 1) for context in ("sour", "ba", "neverseen")
    ]:
        vocab_mass = sum(
            plain.probability(label, context, word) for word in plain.vocabulary
        )
        assert vocab_mass + (len(plain.vocabulary) + 1) * plain.probability(
            label, context, "neverseen"
        ) == pytest.approx(1)


def test_word_hashes_preserve_combining_marks_and_long_words_and_split_han_characters():
    assert [
        len(word_hashes(text)) for text in ("हिन्दी भाषा", "这是一句话。", "x" * 500)
    ] == [2, 5, 1]
    assert (
        len(
            {
                *word_hashes("किताब"),
                *word_hashes("कुतुब"),
                *word_hashes("x" * 500),
                *word_hashes("x" * 501),
            }
        )
        == 4
    )


def test_scores_are_length_normalised_and_cover_the_full_text(frame, model):
    toxic_text = make_text_with_inserts(1, INSULTS[:1], 100)
    filler = prose(2, 50_000)
    texts = [
        toxic_text,
        " ".join([toxic_text] * 50),
        filler,
        f"{filler} {' '.join(INSULTS * 1000)}",
    ]
    scored = score_toxicity(frame(DOCS_SCHEMA, list(enumerate(texts))), model)
    single, repeated, clean, toxic_ending = scored.orderBy("doc_id").collect()
    assert repeated.toxic_log_likelihood == pytest.approx(
        single.toxic_log_likelihood, abs=0.05
    )
    assert (clean.predicted, toxic_ending.predicted) == (0, 1)


def test_texts_without_words_fall_back_to_prior_and_preserve_other_columns(
    frame, model
):
    rows = [
        (1, None, "x", 5),
        (1, None, "x", 5),
        (None, "", None, 6),
        (2, "?!", "y", 7),
    ]
    scored = score_toxicity(
        frame(f"{DOCS_SCHEMA}, score string, words int", rows), model
    )
    prior = 101 / (101 + 303)
    assert_rows(
        scored.select("doc_id", "words", "score", "predicted"),
        [(row[0], row[3], prior, 0) for row in rows],
    )
    assert score_toxicity(frame(DOCS_SCHEMA, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "prior"), [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 5)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(frame, labels, prior):
    docs = frame(DOCS_SCHEMA, [(1, prose(1, 300)), (2, prose(2, 300))])
    model = fit_toxicity(docs, frame(LABELS_SCHEMA, labels))
    assert_rows(score_toxicity(docs, model).select("score"), [(prior,), (prior,)])
