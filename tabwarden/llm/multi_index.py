"""An inverted multi-index: one codebook for each half of a vector, and a grid of their codes.

Two codebooks of k centres partition the space into k * k cells, but assigning a vector takes only
2 * k distance computations. The squared distance to a cell is the sum of the squared distances to
its two centres.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabwarden.llm.batches import counts_to_offsets, ranges, segment_sums

_K_MEANS_ITERATIONS = 12
_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Equal-sized codebooks for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centres: int) -> MultiIndex:
        """Run k-means on each half of the sample vectors. Rows must be in random order."""
        subvectors = np.split(sample, [sample.shape[1] // 2], axis=1)
        return cls(*(_k_means(half, n_centres) for half in subvectors))

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells by distance, starting with its own."""
        return np.concatenate(
            [self._traverse(chunk, n_probes) for chunk in _split_into_chunks(vectors)]
        )

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over a batch.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        Each step compares the first unvisited cell of every row and visits the nearest.
        """
        subvectors = np.split(vectors, [self.first.shape[1]], axis=1)
        row_codes, row_distances = _find_nearest_centres(
            subvectors[0], self.first, n_probes
        )
        col_codes, col_distances = _find_nearest_centres(
            subvectors[1], self.second, n_probes
        )
        col_distances = np.pad(col_distances, [(0, 0), (0, 1)], constant_values=np.inf)
        indices = np.arange(len(vectors))
        next_col = np.zeros_like(row_codes)
        cells = np.empty((len(vectors), min(n_probes, self.n_cells)), np.int32)
        for step in range(cells.shape[1]):
            row = (
                row_distances + np.take_along_axis(col_distances, next_col, 1)
            ).argmin(axis=1)
            col = next_col[indices, row]
            cells[:, step] = (
                row_codes[indices, row] * len(self.second) + col_codes[indices, col]
            )
            next_col[indices, row] += 1
        return cells


def unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in float64, then zero-pad or truncate to ``width``."""
    sizes = vectors.value_lengths().to_numpy()
    offsets = counts_to_offsets(sizes)
    values = vectors.flatten().to_numpy().astype(np.float64)
    # Divide by the largest magnitude first to avoid overflow or underflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes)
    values /= np.repeat(np.sqrt(segment_sums(values * values, offsets)), sizes)
    matrix = np.zeros((len(vectors), width))
    clipped_sizes = np.minimum(sizes, width)
    matrix[np.arange(width) < clipped_sizes[:, None]] = values[
        ranges(offsets[:-1], clipped_sizes)
    ]
    return matrix


def _split_into_chunks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(_CHUNK_ROWS, len(vectors), _CHUNK_ROWS))


def _relative_squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to the centres, minus each vector's squared norm."""
    return (centres * centres).sum(axis=1) - 2 * vectors @ centres.T


def _find_nearest_centres(
    vectors: np.ndarray, centres: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _relative_squared_distances(vectors, centres)
    codes = np.argsort(distances, axis=1)[:, :n]
    return codes, np.take_along_axis(distances, codes, 1)


def _k_means(sample: np.ndarray, n_centres: int) -> np.ndarray:
    centres = sample[:n_centres].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        codes = np.concatenate(
            [
                _relative_squared_distances(chunk, centres).argmin(axis=1)
                for chunk in _split_into_chunks(sample)
            ]
        )
        sums = np.zeros_like(centres)
        counts = np.bincount(codes, minlength=len(centres))
        np.add.at(sums, codes, sample)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres
