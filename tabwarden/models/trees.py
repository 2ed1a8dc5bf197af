"""Feature binning and the ensemble model shared by block-based forests and boosted trees."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tabwarden.models.blocks import BlockModel, lists_to_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A bin index is one byte, with the highest value reserved for a threshold that no row exceeds.
MAX_BINS = 255
# Thresholds are computed on a sample of the same size as Spark ML's, then applied to every row.
BIN_SAMPLE_ROWS = 10_000


@dataclass(frozen=True, eq=False)
class TreeEnsemble(BlockModel):
    """Trees stored as concatenated node arrays; tree i occupies ``bounds[i]:bounds[i + 1]``.

    A row moves to child ``left``, or to ``left + 1`` if its feature at index ``entry`` exceeds
    ``threshold``. A leaf is its own left child. ``gain`` is a split's total impurity decrease.
    """

    widths: np.ndarray
    bounds: np.ndarray
    depths: np.ndarray
    entry: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, widths: Sequence[int], trees: Sequence[tuple]) -> TreeEnsemble:
        """Build an ensemble from ``(depth, entry, threshold, left, value, gain)`` tuples."""
        depths, *node_arrays = zip(*trees)
        bounds = np.cumsum([0, *map(len, node_arrays[0])])
        return cls(
            np.array(widths, int),
            bounds,
            np.array(depths),
            *map(np.concatenate, node_arrays),
        )

    def leaf_values(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the value of the leaf that each row reaches."""
        row_offsets = np.arange(len(features)) * features.shape[1]
        for span, depth in zip(self._spans(), self.depths):
            splits = (
                self.entry[span],
                self.threshold[span],
                self.left[span].astype(np.intp),
            )
            yield gather(
                self.value[span], traverse_tree(features, row_offsets, *splits, depth)
            )

    def gains(self, n_features: int) -> np.ndarray:
        """Return the total impurity decrease per tree and feature."""
        spans = self._spans()
        return np.array(
            [
                np.bincount(self.entry[span], self.gain[span], n_features)
                for span in spans
            ]
        )

    def _spans(self) -> list[slice]:
        return [slice(*tree_bounds) for tree_bounds in pairwise(self.bounds)]


def traverse_tree(
    features: np.ndarray,
    row_offsets: np.ndarray,
    split_feature: np.ndarray,
    threshold: np.ndarray,
    left_child: np.ndarray,
    depth: int,
    nodes: np.ndarray | None = None,
) -> np.ndarray:
    """Return the node that each row reaches after ``depth`` steps.

    ``row_offsets`` locates each row in the flattened ``features``. Traversal starts from ``nodes``
    if given, otherwise from the root.
    """
    if nodes is None:
        nodes = np.zeros(1 if depth else len(row_offsets), np.intp)
    for _ in range(depth):
        values = gather(features, row_offsets + gather(split_feature, nodes))
        nodes = gather(left_child, nodes) + (values > gather(threshold, nodes))
    return nodes


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at flat ``indices``, which must be valid as bounds checks are skipped."""
    return values.take(indices, mode="wrap")


def find_bin_thresholds(
    examples: DataFrame,
    n_rows: int,
    class_weights: Sequence[float],
    max_bins: int,
    seed: int,
) -> list[np.ndarray]:
    """Compute each numeric column's thresholds for up to ``max_bins`` equal-weight bins."""
    fraction = min(1.0, max(max_bins**2, BIN_SAMPLE_ROWS) / n_rows)
    numeric_df = examples.selectExpr("features.numbers", "int(label) AS label")
    sample = numeric_df.sample(fraction=fraction, seed=seed).toArrow()
    thresholds = []
    row_weights = np.take(class_weights, sample["label"].to_numpy())
    for column in lists_to_matrix(sample["numbers"].combine_chunks()).T:
        values, inverse_indices = np.unique(column, return_inverse=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > max_bins:
            weights = np.bincount(inverse_indices, row_weights)
            weighted_midranks = np.cumsum(weights) - weights / 2
            quantiles = np.arange(1, max_bins) * weights.sum() / max_bins
            split_indices = np.searchsorted(weighted_midranks[1:], quantiles, "right")
            # When several quantiles fall on one frequent value, use the next available midpoints.
            offsets = np.arange(len(split_indices))
            split_indices = np.maximum.accumulate(split_indices - offsets) + offsets
            midpoints = midpoints[split_indices[split_indices < len(midpoints)]]
        thresholds.append(midpoints)
    return thresholds


def assign_bins(values: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Return each value's bin index: the number of its column's thresholds that it exceeds."""
    bins = np.empty(values.shape, np.uint8)
    for column, column_thresholds in enumerate(thresholds):
        bins[:, column] = np.searchsorted(column_thresholds, values[:, column])
    return bins


def normalize_to_proportions(values: np.ndarray) -> np.ndarray:
    """Scale values to sum to 1 along the last axis, unless they are all 0."""
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)
