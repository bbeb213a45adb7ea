"""Multiprobe cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIN_PADDED_WIDTH = 64
FLIPS_PER_ROTATION = 3
PROBED_VERTICES = 3
VECTORS_PER_BATCH = 1024
COARSE_ROTATIONS = 2
COARSE_CELLS = (2 * MIN_PADDED_WIDTH) ** COARSE_ROTATIONS


def matrices_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(row indices, matrix)`` batches of vectors with the same dimension, skipping null and empty vectors."""
    dimensions = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for dimension in np.unique(dimensions[dimensions > 0]):
        matching_rows = np.flatnonzero(dimensions == dimension)
        for rows in np.array_split(
            matching_rows, math.ceil(len(matching_rows) / VECTORS_PER_BATCH)
        ):
            yield rows, vectors.take(rows).flatten().to_numpy(
                zero_copy_only=False
            ).reshape(len(rows), dimension)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, scaling first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column, whose length must be a power of two."""
    width = len(columns)
    result = np.ascontiguousarray(columns * columns.dtype.type(width**-0.5))
    for level in range(width.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def _padded_columns(vectors: np.ndarray) -> np.ndarray:
    n_vectors, dimension = vectors.shape
    padded = np.zeros(
        (max(MIN_PADDED_WIDTH, 1 << (dimension - 1).bit_length()), n_vectors),
        np.float32,
    )
    padded[:dimension] = vectors.T
    return padded


def _random_signs(seed: int, n_tables: int, n_rotations: int, width: int) -> np.ndarray:
    return np.random.default_rng(seed).choice(
        np.float32([-1, 1]), (n_tables, n_rotations, FLIPS_PER_ROTATION, width, 1)
    )


def _apply_rotation(columns: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    for signs in rotation:
        columns = hadamard(columns * signs)
    return columns


def coarse_cells(vectors: np.ndarray, n_tables: int, seed: int) -> np.ndarray:
    """Hash each vector to one of ``COARSE_CELLS`` cells in each table.

    Only the first ``MIN_PADDED_WIDTH`` axes of each rotation are used, so the collision probability at wide angles
    does not depend on the dimension.
    """
    padded = _padded_columns(vectors)
    cells = np.zeros((len(vectors), n_tables), np.int64)
    for table, rotations in enumerate(
        _random_signs(seed, n_tables, COARSE_ROTATIONS, len(padded))
    ):
        for rotation in rotations:
            coords = _apply_rotation(padded, rotation)[:MIN_PADDED_WIDTH]
            cells[:, table] = cells[:, table] * 2 * MIN_PADDED_WIDTH + np.vstack(
                [coords, -coords]
            ).argmax(axis=0)
    return cells


@dataclass(frozen=True)
class CrossPolytope:
    """LSH in which each table hashes a vector to its nearest signed axis under each of ``rotations`` random rotations.

    A rotation is three rounds of random sign flips and a Hadamard transform. A vector probes ``probes`` cells per
    table: its own and the most likely neighbouring ones. Each extra rotation multiplies the number of cells by twice
    the dimension, so increase ``rotations``, along with ``tables``, when too many unrelated vectors collide.
    """

    tables: int = 12
    rotations: int = 3
    probes: int = 3
    seed: int = 0

    def __post_init__(self):
        if (
            self.tables * self.probes > 64
            or not 1 <= self.probes <= PROBED_VERTICES**self.rotations
        ):
            raise ValueError(
                "there can be 64 probes in all, and 3**rotations in each table"
            )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's primary cell followed by its other probed cells, concatenated across tables."""
        padded = _padded_columns(unit_vectors)
        signs = _random_signs(self.seed, self.tables, self.rotations, len(padded))
        return np.hstack(
            [self._probe_table(padded, table_signs) for table_signs in signs]
        )

    def _probe_table(self, padded: np.ndarray, table_signs: np.ndarray) -> np.ndarray:
        width, n_vectors = padded.shape
        cells = np.zeros((n_vectors, 1), np.int64)
        costs = np.zeros((n_vectors, 1), np.float32)
        for rotation in table_signs:
            rotated = _apply_rotation(padded, rotation)
            axes = np.argsort(-np.abs(rotated.T), axis=1)[:, :PROBED_VERTICES]
            coords = np.take_along_axis(rotated.T, axes, axis=1)
            vertices = 2 * axes + (coords < 0)
            squared_gaps = (np.abs(coords[:, :1]) - np.abs(coords)) ** 2

            # Cells with a smaller sum of squared gaps to the nearest vertices are more likely to contain a neighbour.
            cells = (cells[:, :, None] * 2 * width + vertices[:, None, :]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + squared_gaps[:, None, :]).reshape(
                n_vectors, -1
            )
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            cells = np.take_along_axis(cells, best, axis=1)
            costs = np.take_along_axis(costs, best, axis=1)
        return cells
