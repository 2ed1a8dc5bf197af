"""Bitsets over a block's rows, with one bit per row so each operation processes 64 rows."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_DTYPE = np.dtype("<u8")
ALL_ROWS_MASK = np.uint64(2**64 - 1)


def pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, setting a bit for each nonzero value."""
    packed = np.packbits(mask, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8)), WORD_DTYPE)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def unpack_bits(words: np.ndarray, n_rows: int) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), count=n_rows, bitorder="little")


def transpose_flags(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Transpose per-row words of 64 flags into one bitset over ``rows`` per flag."""
    padded_rows = np.concatenate([rows, np.zeros(-len(rows) % 64, np.intp)]).reshape(
        -1, 64
    )
    words = flags.take(padded_rows.T, axis=1, mode="wrap")
    # Transpose each 64x64 bit matrix by swapping progressively smaller off-diagonal blocks.
    for size in (32, 16, 8, 4, 2, 1):
        upper, lower = words.reshape(-1, 2, size * len(padded_rows)).swapaxes(0, 1)
        delta = upper >> size
        delta ^= lower
        delta &= ALL_ROWS_MASK // np.uint64(2**size + 1)
        lower ^= delta
        delta <<= size
        upper ^= delta
    return words.reshape(-1, len(padded_rows))


def weighted_popcounts(
    bitsets: np.ndarray, bitset_ids: np.ndarray, starts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of the rows in segment i that are set in each of ``bitset_ids[:, i]``.

    Segments begin at ``starts`` and must be non-empty. ``weights`` holds one byte per row.
    """
    is_boundary = np.zeros(len(weights), bool)
    is_boundary[starts] = is_boundary[::64] = True
    offsets = np.flatnonzero(is_boundary)
    lengths = np.diff(offsets, append=len(weights))
    first_chunks = offsets.searchsorted(starts)
    word_indices = offsets >> 6
    n_chunks = np.diff(first_chunks, append=len(offsets))
    masks = (
        ALL_ROWS_MASK
        >> (64 - lengths).astype(WORD_DTYPE)
        << (offsets & 63).astype(WORD_DTYPE)
    )
    flat_indices = (bitset_ids * bitsets.shape[1]).repeat(
        n_chunks, axis=1
    ) + word_indices
    words = bitsets.take(flat_indices, mode="wrap")
    counts = np.zeros(flat_indices.shape, np.uint16)
    for bit in reversed(range(int(weights.max()).bit_length())):
        counts += counts
        counts += np.bitwise_count(
            words & (pack_bits(weights & (1 << bit))[word_indices] & masks)
        )
    return np.add.reduceat(counts, first_chunks, axis=1, dtype=np.int64)
