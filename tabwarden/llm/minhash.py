"""Word shingles, their MinHash signatures, and the Bayesian test that prunes candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tabwarden.llm.batches import (
    counts_to_offsets,
    find_words,
    hash_spans,
    run_start_mask,
    splitmix64,
    segment_sums,
    get_utf8_buffers,
    hash_word_ngrams,
)

SKETCH_TYPE = "struct<digest: binary, signature: binary>"
VALUE_BYTES = 2

_VALUES_PER_FILTER_STAGE = 32
_PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection with MinHash LSH.

    A pair exactly at the threshold shares no band with probability ``(1 - threshold **
    band_values) ** n_bands`` (three in a million by default), and is incorrectly pruned with
    probability a small multiple of ``tolerance``. Both drop sharply as similarity increases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the tolerance in [0, 1)"
            )
        if not 1 <= self.n_bands <= 64 or min(self.shingle_words, self.band_values) < 1:
            raise ValueError(
                "There must be 1 to 64 bands, and no band or shingle may be empty"
            )

    @property
    def n_values(self) -> int:
        return self.n_bands * self.band_values

    def looks(self) -> list[tuple[int, int]]:
        """Return the cumulative ``(values compared, minimum matches)`` for each filter stage.

        Under a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1) posterior. Its
        mass above the threshold t equals the probability that Binomial(n + 1, t) is at most m.
        """
        stages, t = [], self.threshold
        for n in [
            *range(_VALUES_PER_FILTER_STAGE, self.n_values, _VALUES_PER_FILTER_STAGE),
            self.n_values,
        ]:
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            stages.append((n, sum(cdf < self.tolerance for cdf in accumulate(pmf))))
        return stages


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text. Sets are never empty."""
    data, offsets = get_utf8_buffers(texts)
    starts, ends, word_offsets = find_words(data, offsets)
    shingles, offsets = hash_word_ngrams(
        hash_spans(data, starts, ends), word_offsets, shingle_words
    )
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in pairwise(offsets)
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def majority_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return shingles in more than half the sets. For edited copies, these match the original."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute each text's 128-bit shingle set digest and MinHash signature (16 bits per value)."""
    sets = build_shingle_sets(texts, similarity.shingle_words)
    starts = counts_to_offsets([len(hashes) for hashes in sets])[:-1]
    shingles = np.concatenate(sets).astype(np.uint32) | 1
    factors = (
        splitmix64(np.arange(1, similarity.n_values + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    minhashes = np.stack(
        [np.minimum.reduceat(shingles * factor, starts) for factor in factors], 1
    )
    signatures = [row.tobytes() for row in (minhashes >> 1).astype(np.uint16)]
    digests = [xxh3_128_digest(hashes.tobytes()) for hashes in sets]
    return pa.StructArray.from_arrays([digests, signatures], ["digest", "signature"])


def prefilter_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    stages: Sequence[tuple[int, int]],
) -> np.ndarray:
    """Return a mask of the pairs that pass every filter stage. Failed pairs skip later stages."""
    passed = np.zeros(len(left), bool)
    for batch_start in range(0, len(left), _PAIR_BATCH_SIZE):
        active = np.arange(batch_start, min(batch_start + _PAIR_BATCH_SIZE, len(left)))
        matches = np.zeros(len(active), np.int64)
        offset = 0
        for n_values, required in stages:
            values = signatures[:, offset:n_values]
            matches += (values[left[active]] == values[right[active]]).sum(axis=1)
            active = active[matches >= required]
            matches = matches[matches >= required]
            offset = n_values
        passed[active] = True
    return passed


def jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair. Pairs should be grouped by ``left``."""
    sizes = np.array([len(hashes) for hashes in sets])
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_left = np.zeros(len(vocabulary), bool)
    intersection_sizes = np.zeros(len(left), np.int64)
    for start, stop in pairwise([*np.flatnonzero(run_start_mask(left)), len(left)]):
        left_set, right_indices = encoded_sets[left[start]], right[start:stop]
        in_left[left_set] = True
        matches = in_left[
            np.concatenate([encoded_sets[i] for i in right_indices.tolist()])
        ]
        intersection_sizes[start:stop] = segment_sums(
            matches, counts_to_offsets(sizes[right_indices])
        )
        in_left[left_set] = False
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
