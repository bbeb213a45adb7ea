import math
from collections import Counter

import numpy as np
import pytest

from fanpulse.llm import embedding_dedup
from fanpulse.llm.cross_polytope import (
    CrossPolytope,
    coarse_cells,
    hadamard,
    normalize_rows,
)
from fanpulse.llm.crowds import CORE_RADIUS, DenseClusterSearch, crowd_vectors
from fanpulse.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import smallest_reachable
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, unit_vectors, labels):
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    edges = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    degrees = Counter(a for a, _ in edges)
    return [
        (node, degrees[node], root, node == root)
        for node, root in smallest_reachable(ids, edges).items()
    ]


def make_cluster(n_vectors, rng):
    """Return a cluster centre and surrounding vectors with a pairwise cosine similarity of about 0.91."""
    centre = normalize_rows(rng.normal(size=(1, 64)))
    return centre, make_vectors_at_cosine(
        np.tile(centre, (n_vectors, 1)), math.sqrt(0.91), rng
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert hadamard(np.eye(16)) == pytest.approx(matrix)


@pytest.mark.parametrize("dimension", [5, 64, 300])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(dimension):
    rng = np.random.default_rng(dimension)
    lsh = CrossPolytope()
    vectors = normalize_rows(rng.normal(size=(1500, dimension)))
    a, b = (
        lsh.cells(x).reshape(1500, lsh.tables, -1)
        for x in (vectors, make_vectors_at_cosine(vectors, 0.98, rng))
    )

    def collides(a, b):
        return ((a[:, :, :1] == b) | (b[:, :, :1] == a)).any(axis=2)

    assert collides(a, b).any(axis=1).mean() >= 0.999
    assert collides(a, b).mean() > 1.3 * collides(a[:, :, :1], b[:, :, :1]).mean()
    assert collides(a[1:], b[:-1]).any(axis=1).mean() < (
        0.1 if dimension == 5 else 0.005
    )


def test_matches_brute_force_when_candidate_groups_span_many_blocks(frame, either_join):
    rng = np.random.default_rng(1)
    centres = normalize_rows(rng.normal(size=(60, 64)))
    tight_cluster = make_vectors_at_cosine(np.tile(centres[0], (60, 1)), 0.9995, rng)
    loose_cluster = make_vectors_at_cosine(
        np.tile(centres[0], (50, 1)), rng.uniform(0.97, 0.998, (50, 1)), rng
    )
    near_threshold = make_vectors_at_cosine(
        centres[1:], rng.uniform(0.975, 0.985, (59, 1)), rng
    )
    chain = [centres[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.985, rng))
    vectors = np.vstack(
        [
            centres,
            tight_cluster,
            tight_cluster[:5],
            loose_cluster,
            near_threshold,
            *chain,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    expected = brute_force_dedup(ids, vectors, labels)

    rows = zip(
        ids,
        (vectors * rng.uniform(0.1, 9, (len(vectors), 1))).tolist(),
        labels.tolist(),
    )
    assert_rows(
        find_near_duplicate_vectors(
            frame(VECTORS_SCHEMA, list(rows)), within="label", block_size=16
        ),
        expected,
    )


@pytest.mark.parametrize("dimension", [16, 64, 300])
def test_coarse_cells_have_high_worst_case_recall_and_few_false_positives(dimension):
    rng = np.random.default_rng(dimension)
    search = DenseClusterSearch()
    offsets = normalize_rows(rng.normal(size=(4000, dimension)))
    min_cosine = 1 - 0.5 / CORE_RADIUS**2
    a, b = (
        coarse_cells(x, search.tables, search.seed)
        for x in (offsets, make_vectors_at_cosine(offsets, min_cosine, rng))
    )
    assert (a == b).any(axis=1).mean() >= 0.999
    assert (a[1:] == b[:-1]).mean() < 0.002


@pytest.mark.parametrize(
    "search, n_tables",
    [
        (DenseClusterSearch(block_size=300), 1),
        (DenseClusterSearch(40, block_size=20), 40),
    ],
)
def test_dense_cluster_with_duplicates_and_outliers_matches_brute_force(
    frame, monkeypatch, search, n_tables
):
    rng, bin_counts = np.random.default_rng(2), []
    centre, cluster = make_cluster(800, rng)
    neighbours = make_vectors_at_cosine(
        cluster[:60], rng.uniform(0.975, 0.995, (60, 1)), rng
    )
    near_duplicates = make_vectors_at_cosine(np.tile(cluster[60], (30, 1)), 0.9999, rng)
    radially_scaled = [
        normalize_rows(centre + scale * (cluster[61:64] - centre))
        for scale in (0.2, 0.6, 1.5, 2, 2.5, 3)
    ]
    vectors = np.vstack([cluster, neighbours, near_duplicates, *radially_scaled])
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.01).astype(int)

    def record_bin_counts(*args):
        binned_df = crowd_vectors(*args)
        bin_counts.extend(len(row.bins) for row in binned_df.select("bins").collect())
        return binned_df

    monkeypatch.setattr(embedding_dedup, "crowd_vectors", record_bin_counts)
    df = frame(
        VECTORS_SCHEMA,
        list(
            zip(
                ids,
                (vectors * rng.uniform(0.1, 9, (len(vectors), 1))).tolist(),
                labels.tolist(),
            )
        ),
    )
    result = find_near_duplicate_vectors(
        df, within="label", block_size=8, crowd_search=search
    )
    assert_rows(result, brute_force_dedup(ids, vectors, labels))
    assert bin_counts.count(n_tables) > 800


def test_shuffle_bytes_grow_at_most_6x_for_4x_cluster_size(frame, work_of):
    def measure_shuffle_bytes(n_vectors):
        rng = np.random.default_rng(3)
        cluster = make_cluster(n_vectors, rng)[1]
        vectors = np.vstack(
            [cluster, make_vectors_at_cosine(cluster[::20], 0.98001, rng)]
        )
        df = frame(
            VECTORS_SCHEMA,
            [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        )
        expected = brute_force_dedup(
            range(len(vectors)), vectors, np.zeros(len(vectors))
        )
        return work_of(
            lambda: assert_rows(find_near_duplicate_vectors(df), expected)
        ).bytes_shuffled

    assert measure_shuffle_bytes(8000) <= 6 * measure_shuffle_bytes(2000)


def test_invalid_or_incomparable_vectors_have_no_matches(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [3.0, 4.0], None),
        (31, [3.0, 4.0], None),
        (32, [3.0, 4.0], 2),
        (33, [3.0, 4.0, 0.0], 1),
    ]
    duplicates = [
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (2, [3e300, 4e300], 1),
        (None, [3e-300, 4e-300], 1),
    ]
    df = frame(
        f"{VECTORS_SCHEMA}, kept string, node int",
        [(*row, "x", 0) for row in singletons + duplicates],
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 2, 1, False),
        *[(row[0], 0, row[0], True) for row in singletons],
    ]
    assert_rows(find_near_duplicate_vectors(df, within="label"), expected)


def test_empty_table_returns_no_rows(frame):
    assert find_near_duplicate_vectors(frame(VECTORS_SCHEMA, [])).isEmpty()
