"""Random forest training for large datasets, with memory that does not scale as rows x trees.

Rows are cached at one byte per encoded feature. Each tree's bootstrap sample is regenerated from
its seed on every pass instead of being stored. In each pass, tasks build label histograms by open
node, candidate feature and bin, which are then aggregated per tree to select the best splits.
Bitsets are used to traverse the upper levels and count binary features 64 rows at a time.
"""

from __future__ import annotations

import math
import sys
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from tabwarden.models.bitsets import (
    ALL_ROWS_MASK,
    WORD_DTYPE,
    transpose_flags,
    pack_bits,
    unpack_bits,
    weighted_popcounts,
)
from tabwarden.models.blocks import (
    BLOCK_ROWS,
    build_block_rdd,
    expand_features,
    settle_worker,
)
from tabwarden.models.trees import (
    MAX_BINS,
    TreeEnsemble,
    assign_bins,
    traverse_tree,
    find_bin_thresholds,
    gather,
    normalize_to_proportions,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop adding trees to a pass at this many open nodes, to bound the histogram size per task.
MAX_PASS_NODES = 100_000
# Up to this many thresholds in total, tasks precompute a bitset of the rows above each threshold.
MAX_CUT_SETS = 1024
PART_ROWS = 2 * BLOCK_ROWS

_NODE = np.dtype(
    [("entry", "u1"), ("cut", "u1"), ("left", "i4"), ("value", "f8"), ("gain", "f4")]
)
_DRAWS = 2**16
# Deeper levels have too many nodes for one bitset each. A row's path to this depth fits in a byte.
_SET_LEVELS = 8

# A tree under construction: (depth, nodes, open node indices, candidate features per open node).
PartialTree = tuple[int, np.ndarray, np.ndarray, np.ndarray]


class TreeCache:
    """Cache of the trees built so far on one training set.

    Forests that differ only in tree count and maximum depth have identical leading trees, down to
    the smaller depth. Sharing a cache lets them build each tree level only once.
    """

    def __init__(self) -> None:
        self._beds = {}

    @contextmanager
    def bed(self, *params: object) -> Iterator[dict[int, PartialTree]]:
        """Lock and yield the cached trees for these training parameters, keyed by tree ID."""
        key = tuple(np.asarray(param).tobytes() for param in params)
        lock, trees = self._beds.setdefault(key, (threading.Lock(), {}))
        with lock:
            yield trees


class ForestModel(TreeEnsemble):
    """Random forest whose leaves store the weighted fraction of positive labels."""

    @staticmethod
    def takes(estimator: RandomForestClassifier) -> bool:
        return estimator.getMaxBins() <= MAX_BINS

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        widths: Sequence[int],
        label_counts: Mapping[int, int],
        class_weights: Sequence[float],
        estimator: RandomForestClassifier,
        nursery: TreeCache | None = None,
    ) -> ForestModel:
        """Train a random forest using the hyperparameters of ``estimator``."""
        n_rows = sum(label_counts.values())
        seed = estimator.getSeed() % 2**63
        bin_edges = find_bin_thresholds(
            examples, n_rows, class_weights, estimator.getMaxBins(), seed
        )
        thresholds = np.full((len(bin_edges) + sum(widths), MAX_BINS + 1), np.inf)
        for feature, edges in enumerate([*bin_edges, *[[0.5]] * sum(widths)]):
            thresholds[feature, : len(edges)] = edges
        n_bins = np.isfinite(thresholds).sum(axis=1) + 1
        grower = _TreeBuilder(
            n_bins=n_bins,
            flag_of=_assign_flag_indices(n_bins),
            n_candidates=_feature_subset_size(estimator, len(thresholds)),
            copies=_sample_count_quantiles(
                estimator.getSubsamplingRate(), estimator.getBootstrap()
            ),
            class_weights=np.array(class_weights)[:, None],
            entropy=estimator.getImpurity().lower() == "entropy",
            min_leaf=estimator.getMinInstancesPerNode(),
            seed=seed,
        )

        def pack_block(
            numeric: np.ndarray, codes: np.ndarray, labels: np.ndarray, name: tuple
        ) -> tuple:
            return grower.block(
                expand_features(assign_bins(numeric, bin_edges), codes, widths),
                labels,
                name,
            )

        def finalize_tree(tree: PartialTree) -> tuple:
            pruned = _prune_tree(_truncate_tree(tree[1], max_depth))
            splits = (
                pruned["entry"],
                thresholds[pruned["entry"], pruned["cut"]],
                pruned["left"],
            )
            return min(tree[0], max_depth), *splits, pruned["value"], pruned["gain"]

        def can_grow(tree: PartialTree) -> bool:
            return len(tree[2]) > 0 and tree[0] < max(max_depth, 1)

        tree_ids = range(estimator.getNumTrees())
        max_depth = estimator.getMaxDepth()
        with (nursery or TreeCache()).bed(thresholds, *vars(grower).values()) as trees:
            trees.update(
                {
                    tree_id: grower.root(tree_id)
                    for tree_id in tree_ids
                    if tree_id not in trees
                }
            )
            blocks = build_block_rdd(examples, n_rows, pack_block).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            try:
                while growing := {
                    tree_id: trees[tree_id]
                    for tree_id in tree_ids
                    if can_grow(trees[tree_id])
                }:
                    trees.update(_deepen(blocks, grower, growing))
            finally:
                blocks.unpersist()
            fitted_trees = [trees[tree_id] for tree_id in tree_ids]
        return cls.of(widths, list(map(finalize_tree, fitted_trees)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sum(self.leaf_values(features)) / len(self.depths)

    def importances(self, n_features: int) -> np.ndarray:
        return normalize_to_proportions(
            normalize_to_proportions(self.gains(n_features)).sum(axis=0)
        )


class _ColumnarRows(NamedTuple):
    """Concatenated blocks, with one array row per feature, flag word and threshold bitset."""

    bins: np.ndarray
    flags: np.ndarray
    labels: np.ndarray
    over_cut: np.ndarray | None
    block_sizes: Sequence[tuple[tuple, int]]


@dataclass(frozen=True)
class _TreeBuilder:
    """Builds a tree level by level. ``copies`` maps a uniform draw to a row's sample count."""

    n_bins: np.ndarray
    flag_of: np.ndarray
    n_candidates: int
    copies: np.ndarray
    class_weights: np.ndarray
    entropy: bool
    min_leaf: int
    seed: int

    def root(self, no: int) -> PartialTree:
        return (
            0,
            _make_leaves(0, np.zeros(1)),
            np.zeros(1, np.int32),
            self._candidates(no, 0, 1),
        )

    def block(self, bins: np.ndarray, labels: np.ndarray, name: tuple) -> tuple:
        flags = pack_bits(bins[:, self.flag_of >= 0])
        return bins.T.copy(), flags.T.copy(), labels.astype(np.uint8), name

    def joined(self, blocks: Iterable[tuple]) -> Iterator[_ColumnarRows]:
        """Concatenate a task's blocks into batches large enough to amortize the per-tree setup."""
        for part in _group_blocks(blocks):
            *arrays, block_ids = zip(*part)
            bins, flags, labels = (np.concatenate(chunks, axis=-1) for chunks in arrays)
            threshold_bitsets = None
            if (self.n_bins - 1).sum() <= MAX_CUT_SETS:
                split_bins = (
                    np.arange(size - 1, dtype=np.uint8)[:, None] for size in self.n_bins
                )
                threshold_bitsets = np.concatenate(
                    [
                        pack_bits(column > splits)
                        for column, splits in zip(bins, split_bins)
                    ]
                )
            yield _ColumnarRows(
                bins,
                flags,
                labels,
                threshold_bitsets,
                list(zip(block_ids, map(len, arrays[2]))),
            )

    def count(
        self, no: int, tree: PartialTree, parts: Sequence[_ColumnarRows]
    ) -> np.ndarray:
        """Count the sampled rows of tree ``no`` by label, open node, candidate feature and bin.

        Rows are grouped by (node, label). Groups with more candidates that need a full histogram
        sort first, so those with an i-th such candidate form a prefix of the sorted rows.
        """
        depth, nodes, open_nodes, candidates = tree
        sizes = self.n_bins[candidates]
        total_bins, bin_starts = (
            sizes.sum(),
            sizes.cumsum().reshape(sizes.shape) - sizes,
        )
        needs_histogram = (self.flag_of[candidates] < 0) & (sizes > 1)
        order = np.argsort(-needs_histogram.sum(axis=1))
        node_to_group = np.full(len(nodes), 2 * len(open_nodes))
        node_to_group[open_nodes[order]] = 2 * np.arange(len(open_nodes))
        candidate_indices = (
            np.argsort(~needs_histogram[order]).T + order * self.n_candidates
        ).repeat(2, axis=1)
        features, sizes, bin_starts, needs_histogram = (
            gather(array, candidate_indices)
            for array in (
                candidates.astype(np.intp),
                sizes,
                bin_starts,
                needs_histogram,
            )
        )
        bin_starts[:, 1::2] += total_bins
        flags, sizes = self.flag_of[features], sizes * needs_histogram
        offsets = sizes.cumsum(axis=1) - sizes
        prefixes = needs_histogram.sum(axis=1)

        histograms = [np.zeros(size) for size in sizes.sum(axis=1)]
        flag_counts = np.zeros(flags.shape, int)
        totals = np.zeros(flags.shape[1])
        for part in parts:
            rows, sample_counts, bounds = self._grouped(
                no, depth, nodes, node_to_group, len(totals), part
            )
            if not len(rows):
                continue
            lengths = np.diff(bounds)
            weights = sample_counts.astype(float)
            for slot, prefix in enumerate(prefixes[prefixes > 0]):
                flat_indices = (features[slot, :prefix] * len(part.labels)).repeat(
                    lengths[:prefix]
                )
                flat_indices += rows[: len(flat_indices)]
                bin_indices = offsets[slot, :prefix].repeat(lengths[:prefix])
                bin_indices += gather(part.bins, flat_indices)
                histograms[slot] += np.bincount(
                    bin_indices, weights[: len(flat_indices)], len(histograms[slot])
                )
            nonempty = np.flatnonzero(lengths)
            totals[nonempty] += np.add.reduceat(weights, bounds[nonempty])
            if len(part.flags):
                bitsets = transpose_flags(part.flags, rows)
                flag_indices = np.maximum(flags[:, nonempty], 0)
                flag_counts[:, nonempty] += weighted_popcounts(
                    bitsets, flag_indices, bounds[nonempty], sample_counts
                )

        counts = np.zeros(2 * total_bins, np.min_scalar_type(int(totals.max())))
        is_flag = flags >= 0
        counts[bin_starts] = totals - flag_counts * is_flag
        counts[bin_starts[is_flag] + 1] = flag_counts[is_flag]
        output_offsets = (bin_starts + sizes).ravel() - sizes.cumsum()
        counts[output_offsets.repeat(sizes.ravel()) + np.arange(sizes.sum())] = (
            np.concatenate(histograms)
        )
        return counts.reshape(2, -1)

    def split(self, no: int, tree: PartialTree, counts: np.ndarray) -> PartialTree:
        """Split each open node to maximize the impurity decrease, using the aggregated counts."""
        depth, nodes, open_nodes, candidates = tree
        sizes = self.n_bins[candidates].ravel()
        bin_starts = sizes.cumsum() - sizes
        bin_to_candidate = np.arange(len(sizes)).repeat(sizes)
        cumulative = counts.cumsum(axis=1, dtype=np.int64)
        left_counts = cumulative - (
            cumulative[:, bin_starts] - counts[:, bin_starts]
        ).repeat(sizes, axis=1)
        totals = left_counts[:, bin_starts + sizes - 1]
        right_counts = totals.repeat(sizes, axis=1) - left_counts
        gains = (
            self._impurity(totals).repeat(sizes)
            - self._impurity(left_counts)
            - self._impurity(right_counts)
        )
        below_min_leaf = (
            np.minimum(left_counts.sum(axis=0), right_counts.sum(axis=0))
            < self.min_leaf
        )
        gains[
            below_min_leaf
            | (left_counts[0] * right_counts[1] == left_counts[1] * right_counts[0])
        ] = 0

        node_starts = bin_starts[:: self.n_candidates]
        max_gains = np.maximum.reduceat(gains, node_starts)
        tied = np.flatnonzero(gains == max_gains[bin_to_candidate // self.n_candidates])
        should_split = max_gains > 0
        best = tied[np.searchsorted(tied, node_starts)][should_split]
        parents = open_nodes[should_split]
        child_counts = np.stack(
            [left_counts[:, best], right_counts[:, best]], axis=2
        ).reshape(2, -1)

        updated_nodes = np.concatenate(
            [nodes, _make_leaves(len(nodes), self._share(child_counts))]
        )
        updated_nodes["value"][open_nodes] = self._share(
            totals[:, :: self.n_candidates]
        )
        updated_nodes["entry"][parents] = candidates.ravel()[bin_to_candidate[best]]
        updated_nodes["cut"][parents] = best - bin_starts[bin_to_candidate[best]]
        updated_nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
        updated_nodes["gain"][parents] = gains[best]
        impure = np.flatnonzero(child_counts.all(axis=0)).astype(np.int32)
        return (
            depth + 1,
            updated_nodes,
            len(nodes) + impure,
            self._candidates(no, depth + 1, len(impure)),
        )

    def _grouped(
        self,
        no: int,
        depth: int,
        nodes: np.ndarray,
        node_to_group: np.ndarray,
        n_groups: int,
        part: _ColumnarRows,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sampled rows in open nodes sorted by group, with sample counts and group bounds."""
        draws = np.concatenate([self._draws(no, *block) for block in part.block_sizes])
        draw_thresholds = self.copies.searchsorted(
            np.arange(self.copies[-1], dtype="i4"), "right"
        )
        sample_counts = np.zeros(len(draws), np.uint8)
        for threshold in draw_thresholds.tolist():
            sample_counts += (draws >= threshold).view(np.uint8)
        rows = np.flatnonzero(sample_counts > 0)
        shift = (len(draws) - 1).bit_length()
        key_type = np.promote_types(
            np.min_scalar_type((n_groups + 2) << shift), np.uint32
        )
        keys = gather(
            node_to_group.astype(key_type), self._reached(depth, nodes, part, rows)
        )
        keys += gather(part.labels, rows)
        keys <<= shift
        keys |= rows.astype(key_type)
        keys.sort()
        bounds = keys.searchsorted(np.arange(n_groups + 1, dtype=key_type) << shift)
        rows = (keys[: bounds[-1]] & ((1 << shift) - 1)).astype(np.intp)
        return rows, gather(sample_counts, rows), bounds

    def _draws(self, no: int, name: tuple, n_rows: int) -> np.ndarray:
        words = np.random.PCG64([self.seed, 0, no, *name]).random_raw(
            math.ceil(n_rows / 4)
        )
        return words.astype(WORD_DTYPE, copy=False).view("<u2")[:n_rows]

    def _reached(
        self, depth: int, nodes: np.ndarray, part: _ColumnarRows, rows: np.ndarray
    ) -> np.ndarray:
        """Return the node index for each of ``rows`` after traversing ``depth`` levels."""
        features = nodes["entry"].astype(np.intp)
        left = nodes["left"].astype(np.intp)
        split_bins = nodes["cut"].copy()
        splits = features * len(part.labels), split_bins, left
        if part.over_cut is None or not depth:
            return traverse_tree(part.bins, rows, *splits, depth)
        node_to_bitset = ((self.n_bins - 1).cumsum() - self.n_bins + 1)[
            features
        ] + split_bins
        level_nodes = np.zeros(1, int)
        row_masks = np.full((1, part.over_cut.shape[1]), ALL_ROWS_MASK, WORD_DTYPE)
        paths = np.zeros(len(part.labels), np.uint8)
        path_to_node = level_nodes
        is_internal = split_bins < MAX_BINS
        for _ in range(min(depth, _SET_LEVELS)):
            internal = np.flatnonzero(is_internal[level_nodes])
            child_masks = np.empty((2, len(internal), row_masks.shape[1]), WORD_DTYPE)
            row_masks.take(internal, axis=0, out=child_masks[0], mode="wrap")
            part.over_cut.take(
                node_to_bitset[level_nodes[internal]],
                axis=0,
                out=child_masks[1],
                mode="wrap",
            )
            child_masks[1] &= child_masks[0]
            child_masks[0] ^= child_masks[1]
            paths += paths
            paths += unpack_bits(np.bitwise_or.reduce(child_masks[1]), len(paths))
            level_nodes = (left[level_nodes[internal]] + [[0], [1]]).ravel()
            row_masks = child_masks.reshape(len(level_nodes), -1)
            path_to_node = (
                left[path_to_node, None] + is_internal[path_to_node, None] * [0, 1]
            ).ravel()
        current_nodes = gather(path_to_node, gather(paths, rows))
        return traverse_tree(
            part.bins, rows, *splits, max(depth - _SET_LEVELS, 0), current_nodes
        )

    def _candidates(self, no: int, depth: int, n_nodes: int) -> np.ndarray:
        draws = np.random.default_rng([self.seed, 1, no, depth]).random(
            (n_nodes, len(self.n_bins))
        )
        return np.sort(draws.argsort(axis=1)[:, : self.n_candidates]).astype(np.uint8)

    def _share(self, counts: np.ndarray) -> np.ndarray:
        return normalize_to_proportions((counts * self.class_weights).T)[:, 1]

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        """Return the impurity of each column of label counts, scaled by its total weight."""
        weights = counts * self.class_weights
        total = np.maximum(weights.sum(axis=0), sys.float_info.min)
        if self.entropy:
            return -(weights * np.log2(np.where(weights > 0, weights / total, 1))).sum(
                axis=0
            )
        return 2 * weights[0] * weights[1] / total


def _deepen(
    blocks: RDD, grower: _TreeBuilder, growing: Mapping[int, PartialTree]
) -> list[tuple]:
    """Run one pass over the data, adding a level to as many trees as ``MAX_PASS_NODES`` allows."""
    node_offsets = accumulate(
        (len(open_nodes) for _, _, open_nodes, _ in growing.values()), initial=0
    )
    selected_ids = [
        tree_id
        for tree_id, n_nodes in zip(growing, node_offsets)
        if n_nodes < MAX_PASS_NODES
    ]
    broadcast_trees = blocks.context.broadcast(
        {tree_id: growing[tree_id] for tree_id in selected_ids}
    )

    def build_histograms(partition: Iterable[tuple]) -> Iterator[tuple]:
        settle_worker()
        partition = list(grower.joined(partition))
        return (
            (tree_id, grower.count(tree_id, tree, partition))
            for tree_id, tree in broadcast_trees.value.items()
        )

    def aggregate_and_split(histograms: Iterable[tuple]) -> Iterator[tuple]:
        totals = {}
        for tree_id, counts in histograms:
            totals[tree_id] = np.add(totals.get(tree_id, 0), counts, dtype=np.int64)
        return (
            (
                tree_id,
                grower.split(tree_id, broadcast_trees.value[tree_id], totals[tree_id]),
            )
            for tree_id in totals
        )

    try:
        n_reducers = min(len(selected_ids), blocks.getNumPartitions())
        return (
            blocks.mapPartitions(build_histograms)
            .partitionBy(n_reducers)
            .mapPartitions(aggregate_and_split)
            .collect()
        )
    finally:
        broadcast_trees.destroy()


def _group_blocks(blocks: Iterable[tuple]) -> list[list[tuple]]:
    """Group blocks into batches of up to ``PART_ROWS`` rows."""
    parts, remaining_capacity = [], 0
    for block in blocks:
        if len(block[2]) > remaining_capacity:
            parts.append([])
            remaining_capacity = PART_ROWS
        parts[-1].append(block)
        remaining_capacity -= len(block[2])
    return parts


def _assign_flag_indices(n_bins: np.ndarray) -> np.ndarray:
    """Assign a bit index to each binary feature, and -1 to all other features.

    If only a few binary features would overflow into an extra 64-bit word, they also get -1.
    """
    binary_features = np.flatnonzero(n_bins == 2)
    flag_indices = np.full(len(n_bins), -1)
    binary_features = binary_features[: 64 * max((len(binary_features) + 56) // 64, 1)]
    flag_indices[binary_features] = np.arange(len(binary_features))
    return flag_indices


def _make_leaves(start_index: int, values: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(values), _NODE)
    nodes["cut"], nodes["left"], nodes["value"] = (
        MAX_BINS,
        start_index + np.arange(len(values)),
        values,
    )
    return nodes


def _truncate_tree(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Truncate the tree at ``depth``, converting all nodes at that level to leaves."""
    start, end = 0, 1
    for _ in range(depth):
        start, end = end, end + 2 * np.count_nonzero(nodes["cut"][start:end] < MAX_BINS)
    return np.concatenate(
        [nodes[:start], _make_leaves(start, nodes["value"][start:end])]
    )


def _prune_tree(nodes: np.ndarray) -> np.ndarray:
    """Merge sibling leaves that predict the same label, as Spark ML's forests do."""
    nodes, keep_mask, predictions = (
        nodes.copy(),
        np.ones(len(nodes), bool),
        nodes["value"] > 0.5,
    )
    while True:
        is_leaf = nodes["cut"] == MAX_BINS
        parents = np.flatnonzero(~is_leaf)
        left = nodes["left"][parents]
        can_merge = (
            is_leaf[left]
            & is_leaf[left + 1]
            & (predictions[left] == predictions[left + 1])
        )
        if not can_merge.any():
            nodes["left"] = (keep_mask.cumsum() - 1)[nodes["left"]]
            return nodes[keep_mask]
        keep_mask[left[can_merge]] = keep_mask[left[can_merge] + 1] = False
        merged = parents[can_merge]
        nodes["cut"][merged], nodes["left"][merged], nodes["gain"][merged] = (
            MAX_BINS,
            merged,
            0,
        )


def _sample_count_quantiles(rate: float, bootstrap: bool) -> np.ndarray:
    """Return evenly spaced sample count quantiles: Poisson if bootstrapping, else Bernoulli."""
    poisson_pmf = [math.exp(-rate) * rate**k / math.factorial(k) for k in range(16)]
    cdf = np.cumsum(poisson_pmf if bootstrap else [1 - rate, rate])
    return np.searchsorted(cdf, (np.arange(_DRAWS) + 0.5) / _DRAWS).astype(np.int32)


def _feature_subset_size(estimator: RandomForestClassifier, n_features: int) -> int:
    strategy = estimator.getFeatureSubsetStrategy().lower()
    size_by_strategy = {
        "all": n_features,
        "auto": math.sqrt(n_features) if estimator.getNumTrees() > 1 else n_features,
        "sqrt": math.sqrt(n_features),
        "log2": max(math.log2(n_features), 1),
        "onethird": n_features / 3,
    }
    if strategy in size_by_strategy:
        return math.ceil(size_by_strategy[strategy])
    return (
        min(int(strategy), n_features)
        if strategy.isdigit()
        else math.ceil(float(strategy) * n_features)
    )
