"""Gradient-boosted trees for large datasets, following Spark ML's ``GBTClassifier`` semantics.

Boosting makes hundreds of passes, so cached rows are bit-packed: the bins of several raw columns
share one 16-bit word, and one addition per word updates all their histograms. Only the smaller of
two sibling nodes is aggregated; the other's histogram is derived by subtraction from the parent's.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

from tabwarden.models.blocks import (
    build_block_rdd,
    expand_features,
    log_loss,
    logistic,
    settle_worker,
    iter_row_slices,
    sum_task_arrays,
)
from tabwarden.models.trees import (
    MAX_BINS,
    TreeEnsemble,
    assign_bins,
    find_bin_thresholds,
    gather,
    normalize_to_proportions,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Node IDs must fit in one byte.
MAX_DEPTH = 7
# How often the cached margins are updated. In between, each pass applies the pending trees itself.
STAGES_PER_UPDATE = 4
STAGES_PER_CHECKPOINT = 32

_WORD_BITS = 12
# Gradients are quantized to multiples of this so their sums do not depend on summation order.
_GRADIENT_RESOLUTION = 2.0**-24


class BoostedTreesModel(TreeEnsemble):
    """A tree ensemble whose leaf values sum to a margin, which is half the log odds of label 1."""

    @staticmethod
    def takes(estimator: GBTClassifier) -> bool:
        return (
            estimator.getMaxBins() <= MAX_BINS
            and estimator.getMaxDepth() <= MAX_DEPTH
            and estimator.getMaxIter() > 0
            and estimator.getFeatureSubsetStrategy() == "all"
            and not estimator.isSet("weightCol")
        )

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        widths: Sequence[int],
        label_counts: Mapping[int, int],
        class_weights: Sequence[float],
        estimator: GBTClassifier,
    ) -> BoostedTreesModel:
        """Fit the ensemble using the hyperparameters of ``estimator``."""
        n_rows = sum(label_counts.values())
        seed = estimator.getSeed() % 2**63
        bin_edges = find_bin_thresholds(
            examples, n_rows, class_weights, estimator.getMaxBins(), seed
        )
        fields = _allocate_bit_fields([*map(len, bin_edges), *widths])
        booster = _Booster(
            fields=fields,
            splits=_enumerate_splits(bin_edges, widths),
            step=estimator.getStepSize(),
            rate=estimator.getSubsamplingRate(),
            min_leaf=estimator.getMinInstancesPerNode(),
            max_depth=estimator.getMaxDepth(),
            seed=seed,
        )

        def pack(
            numbers: np.ndarray, codes: np.ndarray, labels: np.ndarray, block_id: tuple
        ) -> tuple:
            words = np.zeros(
                (1 + max(field.word for field in fields), len(labels)), np.uint16
            )
            for field, bins in zip(
                fields, [*assign_bins(numbers, bin_edges).T, *np.maximum(codes, 0).T]
            ):
                words[field.word] |= bins.astype(np.uint16) << field.shift
            return words, 2 * labels - 1, np.zeros(len(labels)), block_id

        storage_level = StorageLevel.MEMORY_AND_DISK_DESER
        trees = []
        n_applied = 0
        cached_rdds = [
            build_block_rdd(examples, n_rows, pack, light=True).persist(storage_level)
        ]
        try:
            if booster.rate == 1:
                booster = replace(
                    booster,
                    bin_sizes=booster.tallies(cached_rdds[0], 0, [], [], [0]).real,
                )
            for stage in range(estimator.getMaxIter()):
                if stage - n_applied == STAGES_PER_UPDATE:
                    updated_rdd = cached_rdds[-1].map(
                        partial(booster.updated, trees[n_applied:])
                    )
                    cached_rdds.append(updated_rdd.persist(storage_level))
                    n_applied = stage
                    if stage % STAGES_PER_CHECKPOINT == 0:
                        updated_rdd.checkpoint()
                trees.append(booster.grow(cached_rdds[-1], stage, trees[n_applied:]))
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return cls.of(widths, [booster.finished(tree) for tree in trees])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return logistic(2 * sum(self.leaf_values(features)))

    def importances(self, n_features: int) -> np.ndarray:
        return normalize_to_proportions(self.gains(n_features).sum(axis=0))

    def stage_losses(self, examples: DataFrame) -> list[float]:
        """Return the mean log loss on compact examples after each boosting stage."""

        def sum_losses(
            numbers: np.ndarray, codes: np.ndarray, labels: np.ndarray, _: tuple
        ) -> tuple:
            totals = np.zeros(len(self.depths))
            for rows in iter_row_slices(len(labels)):
                features = expand_features(numbers[rows], codes[rows], self.widths)
                margins = 0
                for stage, values in enumerate(self.leaf_values(features)):
                    margins = margins + values
                    totals[stage] += log_loss(2 * margins, labels[rows]).sum()
            return tuple(totals)

        n_rows = examples.count()
        return (
            sum_task_arrays(build_block_rdd(examples, n_rows, sum_losses).map(np.array))
            / n_rows
        ).tolist()


class _BitField(NamedTuple):
    """The location of a raw column's bin index within a row's packed words."""

    word: int
    shift: int
    bits: int
    n_bins: int


@dataclass(frozen=True)
class _Booster:
    """Grows and applies the tree for each boosting stage.

    A tree is ``(values, node_splits, gains)``. Each node split is ``(node, split)``, and the i-th
    has children 2i + 1 and 2i + 2. Without subsampling, the root's row counts per bin
    (``bin_sizes``) are constant and computed only once.
    """

    fields: Sequence[_BitField]
    splits: np.ndarray
    step: float
    rate: float
    min_leaf: int
    max_depth: int
    seed: int
    bin_sizes: np.ndarray | None = None

    def grow(self, blocks: RDD, stage: int, pending_trees: Sequence[tuple]) -> tuple:
        """Grow a tree in one pass per level. The cached margins exclude ``pending_trees``."""
        compute_histograms = partial(self.tallies, blocks, stage, pending_trees)
        (root_hist,) = compute_histograms([], [0]) + (
            0 if self.bin_sizes is None else self.bin_sizes
        )
        total = root_hist[: self.fields[0].n_bins].sum()
        values = [total.imag / max(total.real, 1)]
        node_splits = []
        gains = []
        level = {0: root_hist}
        for depth in range(1, self.max_depth + 1):
            siblings = []
            for node, hist in level.items():
                if best := self._best(hist):
                    split, gain, left, right = best
                    children = len(values), len(values) + 1
                    siblings.append(
                        (*children[:: 1 if left.real <= right.real else -1], hist)
                    )
                    values += [left.imag / left.real, right.imag / right.real]
                    node_splits.append((node, split))
                    gains.append(gain)
            if not siblings or depth == self.max_depth:
                break
            level = {}
            hists = compute_histograms(
                node_splits, [smaller for smaller, _, _ in siblings]
            )
            for (smaller, larger, parent_hist), hist in zip(siblings, hists):
                level[smaller], level[larger] = hist, parent_hist - hist
        return np.array(values) * (self.step if stage else 1), node_splits, gains

    def tallies(self, blocks: RDD, *args: Any) -> np.ndarray:
        """Run ``tally`` with ``args`` on each partition and sum the histograms in one pass."""
        return sum_task_arrays(blocks.mapPartitions(partial(self.tally, *args)))

    def tally(
        self,
        stage: int,
        pending_trees: Sequence[tuple],
        node_splits: Sequence[tuple],
        target_nodes: Sequence[int],
        blocks: Iterable[tuple],
    ) -> Iterator[np.ndarray]:
        """Yield per-node histograms of row counts (real part) and gradient sums (imaginary)."""
        settle_worker()
        n_words = 1 + max(field.word for field in self.fields)
        n_cells = len(target_nodes) << _WORD_BITS
        needs_counts = bool(node_splits) or self.bin_sizes is None
        word_hists = np.zeros((n_words, 2, n_cells))
        for words, signs, margins, block_id in blocks:
            node_offsets = np.intp(0)
            if node_splits or self.rate < 1:
                nodes, slots = self._nodes(node_splits, words), np.zeros(
                    len(signs), np.uint8
                )
                for slot, node in enumerate(target_nodes, start=1):
                    slots += (nodes == node).view(np.uint8) * slot
                row_mask = slots > 0
                if self.rate < 1:
                    rng = np.random.default_rng([self.seed, stage, *block_id])
                    row_mask &= rng.random(len(signs), np.float32) < self.rate
                rows = np.flatnonzero(row_mask)
                words = words.take(rows, axis=1, mode="wrap")
                signs, margins, slots = (
                    gather(array, rows) for array in (signs, margins, slots)
                )
                node_offsets = (slots - 1).astype(np.intp) << _WORD_BITS
            if stage:
                gradients = _quantized_gradients(
                    signs,
                    self.updated(pending_trees, (words, signs, margins, block_id))[2],
                )
            else:
                gradients = signs / _GRADIENT_RESOLUTION
            cell_indices = np.empty(len(signs), np.intp)
            for (counts, gradient_sums), word in zip(word_hists, words):
                cell_indices[:] = word
                if len(target_nodes) > 1:
                    cell_indices += node_offsets
                gradient_sums += np.bincount(cell_indices, gradients, n_cells)
                if needs_counts:
                    counts += np.bincount(cell_indices, None, n_cells)
        field_hists = []
        for word, shift, bits, n_bins in self.fields:
            joint_hist = word_hists[word].reshape(
                2, len(target_nodes), -1, 1 << bits, 1 << shift
            )
            field_hists.append(np.einsum("abcde->abd", joint_hist)[:, :, :n_bins])
        counts, gradient_sums = np.concatenate(field_hists, axis=2)
        yield counts + 1j * _GRADIENT_RESOLUTION * gradient_sums

    def updated(self, trees: Sequence[tuple], block: tuple) -> tuple:
        """Return the block with the trees' predictions added to its margins."""
        words, signs, margins, block_id = block
        for values, node_splits, _ in trees:
            margins = margins + gather(values, self._nodes(node_splits, words))
        return words, signs, margins, block_id

    def finished(self, tree: tuple) -> tuple:
        """Convert a tree to the format expected by ``TreeEnsemble.of``."""
        values, node_splits, gains = tree
        feature = np.zeros(len(values), np.intp)
        left = np.arange(len(values))
        threshold = np.full(len(values), np.inf)
        gain = np.zeros(len(values))
        for i, (node, split) in enumerate(node_splits):
            feature[node], threshold[node] = self.splits[["entry", "threshold"]][split]
            left[node], gain[node] = 2 * i + 1, gains[i]
        return self.max_depth, feature, threshold, left, values, gain

    def _nodes(self, node_splits: Sequence[tuple], words: np.ndarray) -> np.ndarray:
        nodes = np.zeros(words.shape[1], np.uint8)
        for i, (node, split) in enumerate(node_splits):
            column, low, high, _, _ = self.splits[split].item()
            word, shift, bits, _ = self.fields[column]
            bins = words[word] & (((1 << bits) - 1) << shift)
            goes_right = (
                bins == low << shift if high == low + 1 else bins >= low << shift
            )
            child_offsets = goes_right.view(np.uint8) + (2 * i + 1 - node)
            nodes += (nodes == node).view(np.uint8) * child_offsets
        return nodes

    def _best(self, hist: np.ndarray) -> tuple | None:
        """Return the best split by squared error, its gain and child totals, or None if no gain."""
        prefix_sums = np.concatenate([[0], hist])
        starts = np.cumsum([0, *(field.n_bins for field in self.fields)])
        total = hist[: starts[1]].sum()
        # Subtract the total once per column to keep the prefix sums small enough to be exact.
        prefix_sums[starts[:-1] + 1] -= total
        prefix_sums = prefix_sums.cumsum()
        offsets = starts[self.splits["column"]]
        right = (
            prefix_sums[offsets + self.splits["high"]]
            - prefix_sums[offsets + self.splits["low"]]
        )
        valid_splits = np.flatnonzero(
            np.minimum(right.real, (total - right).real) >= self.min_leaf
        )
        left = total - right[valid_splits]
        right = right[valid_splits]
        mean_diffs = left.imag / left.real - right.imag / right.real
        gains = mean_diffs**2 * (left.real * right.real) / total.real
        if not gains.any():
            return None
        best = gains.argmax()
        return int(valid_splits[best]), float(gains[best]), left[best], right[best]


def _quantized_gradients(signs: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return gradients, 4 sign / (1 + exp(2 sign margin)), in whole ``_GRADIENT_RESOLUTION`` units."""
    factors = (2 * signs).astype(float)
    values = factors * margins
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    factors *= 2 / _GRADIENT_RESOLUTION
    return np.rint(np.divide(factors, values, out=values), out=values)


def _allocate_bit_fields(max_bin_indices: Sequence[int]) -> list[_BitField]:
    """Assign each column a bit field within a word, using first-fit decreasing packing."""
    used_bits, fields = [0] * len(max_bin_indices), {}
    for column, max_bin_index in sorted(
        enumerate(max_bin_indices), key=lambda pair: -pair[1]
    ):
        bits = max_bin_index.bit_length()
        word = next(
            word for word, used in enumerate(used_bits) if used + bits <= _WORD_BITS
        )
        fields[column] = _BitField(word, used_bits[word], bits, max_bin_index + 1)
        used_bits[word] += bits
    return [fields[column] for column in sorted(fields)]


def _enumerate_splits(
    bin_edges: Sequence[np.ndarray], widths: Sequence[int]
) -> np.ndarray:
    """Return all candidate splits. Rows go right if their ``column`` bin is in ``[low, high)``."""
    splits = [
        (column, i + 1, len(thresholds) + 1, column, threshold)
        for column, thresholds in enumerate(bin_edges)
        for i, threshold in enumerate(thresholds)
    ]
    codes = [
        (i, code) for i, width in enumerate(widths) for code in range(1, width + 1)
    ]
    for feature, (i, code) in enumerate(codes, start=len(bin_edges)):
        splits.append((len(bin_edges) + i, code, code + 1, feature, 0.5))
    int_fields = [(name, "i2") for name in ("column", "low", "high", "entry")]
    return np.array(splits, [*int_fields, ("threshold", "f8")])
