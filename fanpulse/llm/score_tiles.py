"""Per-task scoring for ranked search: exact integer matrix products over dense tiles, with a running top-k."""

from dataclasses import dataclass

import numpy as np

# A float64 represents every integer below 2**53 exactly.
EXACT_BITS = 53

HIT_DTYPE = np.dtype(
    [("item", np.int32), ("score", np.int64), ("lacks_id", bool), ("doc_id", np.int64)]
)


def exact_product(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Compute ``weights @ impacts`` exactly as int64, given float64 tiles of non-negative integers.

    BLAS is exact regardless of summation order as long as every partial sum stays below 2**53. Weights too large for
    that bound are split into their high and low bits, which are multiplied separately.
    """
    if weights.sum(axis=1).max() * impacts.max() < 2.0**EXACT_BITS:
        return (weights @ impacts).astype(np.int64)
    low_bits = int(weights.max()).bit_length() // 2
    if not low_bits:
        raise OverflowError(
            "the impacts of one tile add up to more than a double holds"
        )
    high, low = np.divmod(weights, 2.0**low_bits)
    return (exact_product(high, impacts) << low_bits) + exact_product(low, impacts)


@dataclass(frozen=True)
class Postings:
    """A sparse matrix in coordinate (COO) format: ``values[n]`` is the entry at ``(rows[n], terms[n])``."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def dense(self, n_rows: int, term_ids: np.ndarray, n_terms: int) -> np.ndarray:
        """Build a dense tile for ``term_ids`` out of ``n_terms``. Other terms map to a discarded scratch column."""
        term_to_column = np.full(n_terms, len(term_ids), np.int32)
        term_to_column[term_ids] = np.arange(len(term_ids))
        tile = np.zeros((n_rows, len(term_ids) + 1))
        tile[self.rows, term_to_column[self.terms]] = self.values
        return tile[:, :-1]


class ItemTile:
    """A block of consecutive items, restricted to the terms they use, with each item's running top-k documents."""

    def __init__(
        self, items: range, weights: Postings, terms_per_tile: int, top_k: int
    ):
        self.items, self.top_k = items, top_k
        entries = slice(*np.searchsorted(weights.rows, [items.start, items.stop]))
        self.weights = Postings(
            weights.rows[entries] - items.start,
            weights.terms[entries],
            weights.values[entries],
        )
        terms = np.unique(self.weights.terms)
        self.vocabulary = [
            terms[start : start + terms_per_tile]
            for start in range(0, len(terms), terms_per_tile)
        ]
        self.hits = np.empty(0, HIT_DTYPE)
        self._to_beat = np.ones(len(items), np.int64)

    def meet(
        self,
        impacts: Postings,
        doc_ids: np.ndarray,
        is_null_id: np.ndarray,
        n_terms: int,
    ) -> None:
        """Score one tile of documents and update each item's top-k hits."""
        scores = np.zeros((len(self.items), len(doc_ids)), np.int64)
        for terms in self.vocabulary:
            weights = self.weights.dense(len(self.items), terms, n_terms)
            scores += exact_product(
                weights, impacts.dense(len(doc_ids), terms, n_terms).T
            )

        # Keep every document tied with the k-th score as a candidate, so that ties are broken by id alone.
        kth = max(len(doc_ids) - self.top_k, 0)
        thresholds = np.maximum(
            np.partition(scores, kth, axis=1)[:, kth], self._to_beat
        )
        rows, cols = np.nonzero(scores >= thresholds[:, None])
        new_hits = np.rec.fromarrays(
            [
                rows + self.items.start,
                scores[rows, cols],
                is_null_id[cols],
                doc_ids[cols],
            ],
            HIT_DTYPE,
        )
        self._keep_best(np.concatenate([self.hits, new_hits]))

    def _keep_best(self, hits: np.ndarray) -> None:
        hits = hits[
            np.lexsort([hits["doc_id"], hits["lacks_id"], -hits["score"], hits["item"]])
        ]
        ranks = np.arange(len(hits)) - np.searchsorted(hits["item"], hits["item"])
        kth_hits = hits[ranks == self.top_k - 1]
        self._to_beat[kth_hits["item"] - self.items.start] = kth_hits["score"]
        self.hits = hits[ranks < self.top_k]
