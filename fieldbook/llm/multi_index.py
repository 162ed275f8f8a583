"""An inverted multi-index for unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook. A *cell* is a pair of centroids, one from each codebook, so
two small codebooks give a fine-grained partition of the space.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

_KMEANS_ROUNDS = 15
_RECALL_TRIALS = 4000


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. All-zero rows are left unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _train_codebook(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit k-means centroids with Lloyd's algorithm. Empty clusters keep their previous centroid."""
    centroids = points[
        rng.choice(len(points), min(n_centroids, len(points)), replace=False)
    ]
    for _ in range(_KMEANS_ROUNDS):
        assignments = _centroid_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> MultiIndex:
        rng = np.random.default_rng(0)
        return cls(
            tuple(
                _train_codebook(half, n_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells in order of increasing distance, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each row of the cell grid. The next
        cell is the nearest on the ``frontier``, which holds one candidate per centroid of the first codebook.
        """
        distances = [
            _centroid_distances(*pair)
            for pair in zip(np.array_split(vectors, 2, axis=1), self.codebooks)
        ]
        rows, columns = (np.argsort(half, axis=1, kind="stable") for half in distances)
        row_dists, col_dists = (np.sort(half, axis=1) for half in distances)
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        vector_idx = np.arange(len(vectors))
        next_col = np.zeros_like(rows)
        frontier = row_dists + col_dists[:, :1]
        for n_visited in range(rows.shape[1] * columns.shape[1]):
            row = frontier[:, : n_visited + 1].argmin(axis=1)
            yield rows[vector_idx, row] * columns.shape[1] + columns[
                vector_idx, next_col[vector_idx, row]
            ]
            next_col[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row]
                + col_dists[vector_idx, next_col[vector_idx, row]]
            )

    def nearest_cells(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        return np.column_stack(list(itertools.islice(self.traverse(vectors), n_cells)))

    def cells_for_recall(
        self, sample: np.ndarray, min_cosine: float, target_recall: float
    ) -> int:
        """Estimate how many cells to probe per vector to reach ``target_recall``.

        A pair is found when either vector probes the other's nearest cell. Trials use worst-case matches: a sample
        vector and a copy rotated to a similarity of exactly ``min_cosine``. Rotations follow the directions in which
        the sample varies, since those are the ones that cross cell boundaries.
        """
        rng = np.random.default_rng(1)
        vectors, sources, targets = sample[
            rng.integers(len(sample), size=(3, _RECALL_TRIALS))
        ]
        directions = targets - sources + 1e-6 * rng.standard_normal(vectors.shape)
        directions = l2_normalize(
            directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
        )
        rotated = l2_normalize(
            min_cosine * vectors + math.sqrt(1 - min_cosine**2) * directions
        )
        vector_cells = next(self.traverse(vectors))
        rotated_cells = next(self.traverse(rotated))
        is_found = np.zeros(_RECALL_TRIALS, bool)
        for n_cells, (vector_probes, rotated_probes) in enumerate(
            zip(self.traverse(vectors), self.traverse(rotated)), 1
        ):
            is_found |= (vector_probes == rotated_cells) | (
                rotated_probes == vector_cells
            )
            if is_found.mean() >= target_recall:
                break
        return n_cells
