"""Inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of codes. Two codebooks of K
codewords partition the space into K * K cells, while assigning a vector takes only 2 * K distances.
"""

from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class MultiIndex:
    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, words: int) -> "MultiIndex":
        """Fit ``words`` codewords per vector half. Sample rows must be in random order."""
        first, second = (
            _fit_k_means(half, words) for half in np.array_split(sample, 2, axis=1)
        )
        return cls((first, second))

    @property
    def words(self) -> int:
        return len(self.codebooks[0])

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` nearest cells for each vector, nearest first.

        Uses multi-sequence traversal: with both codebooks sorted by distance, the visited cells
        form a staircase in the grid, and the next cell is the nearest one on its frontier.
        """
        half_distances = map(
            _squared_distances, np.array_split(vectors, 2, axis=1), self.codebooks
        )
        (rows, row_costs), (columns, column_costs) = (
            _k_nearest(half, n_probes) for half in half_distances
        )
        column_costs = np.pad(column_costs, ((0, 0), (0, 1)), constant_values=np.inf)
        vec_idx = np.arange(len(vectors))
        next_column = np.zeros(rows.shape, np.int64)
        frontier = row_costs + column_costs[:, :1]
        cells = np.empty((len(vectors), min(n_probes, self.words**2)), np.int64)
        for probe in range(cells.shape[1]):
            row = frontier.argmin(axis=1)
            column = next_column[vec_idx, row]
            cells[:, probe] = rows[vec_idx, row] * self.words + columns[vec_idx, column]
            next_column[vec_idx, row] += 1
            frontier[vec_idx, row] = (
                row_costs[vec_idx, row] + column_costs[vec_idx, column + 1]
            )
        return cells

    def recall(self, left: np.ndarray, right: np.ndarray, n_probes: int) -> float:
        """Return the fraction of (left, right) pairs found with ``n_probes`` probes per vector."""
        if not len(left):
            return 1.0
        left_cells = self.nearest_cells(left, n_probes)
        right_cells = self.nearest_cells(right, n_probes)
        left_hits = (left_cells == right_cells[:, :1]) & should_probe(
            left_cells[:, :1], left_cells
        )
        right_hits = (right_cells == left_cells[:, :1]) & should_probe(
            right_cells[:, :1], right_cells
        )
        return float((left_hits | right_hits).any(axis=1).mean())


def should_probe(source_cell: np.ndarray, target_cell: np.ndarray) -> np.ndarray:
    """Return whether vectors assigned to ``source_cell`` should probe ``target_cell``.

    Only one of two distinct cells probes the other, so each pair is compared once. Choosing the
    direction by parity roughly balances each cell's incoming and outgoing probes.
    """
    return (source_cell == target_cell) | (
        (source_cell < target_cell) == ((source_cell + target_cell) % 2 == 0)
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, up to an additive constant per point."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _k_nearest(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def _fit_k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centres = points[:n_clusters].copy()
    chunks = np.array_split(points, 1 + len(points) // 4096)
    for _ in range(_KMEANS_ITERATIONS):
        codes = np.concatenate(
            [_squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centres)
        sizes = np.bincount(codes, minlength=len(centres))[:, None]
        np.add.at(sums, codes, points)
        np.divide(sums, sizes, out=centres, where=sizes > 0)
    return centres
