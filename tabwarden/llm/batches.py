"""NumPy views of Arrow string arrays, for operators that process a corpus at the byte level.

Segments of a flat array are described by ``offsets``: segment i is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are tens of times larger than the text, so batches are processed in slices.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size for the rest of the session, unless it is already configured.

    Each task holds several off-heap copies of a batch. At Spark's default size, batches of full
    documents consume much of an executor's memory overhead.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that each hold less than ``max_bytes`` of text, excluding their last row."""
    _, offsets = get_utf8_buffers(texts)
    slice_ids = (
        offsets[:-1] + _ROW_OVERHEAD_BYTES * np.arange(len(texts))
    ) // max_bytes
    boundaries = [*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of a text column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_text_slices(batch[column], max_bytes)
        )
        release_memory()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of texts. Texts must not be null."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts, max_bytes)]
        )
        release_memory()
        return results

    return arrow_udf(apply, return_type)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets of the texts."""
    _, offsets_buffer, data = texts.buffers()
    is_large_type = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large_type else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word starts, word ends and per-text word offsets."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    chunks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = splitmix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
    tail_chunks = (
        chunks[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    tail_hashes = splitmix64(splitmix64(tail_chunks) + byte_offsets.view(np.uint64))
    hashes[long_spans] += segment_sums(tail_hashes, counts_to_offsets(tail_counts))
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_word_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, and their offsets.

    A text with fewer than ``n`` words is zero-padded to a single n-gram.
    """
    word_counts = np.diff(offsets)
    padded_offsets = counts_to_offsets(np.maximum(word_counts, n))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], word_counts)] = word_hashes
    ngram_hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for i in range(n):
        ngram_hashes *= 0x9E3779B97F4A7C15
        ngram_hashes += padded[i : i + len(ngram_hashes)]
    ngram_counts = np.maximum(word_counts - n + 1, 1)
    return splitmix64(
        ngram_hashes[ranges(padded_offsets[:-1], ngram_counts)]
    ), counts_to_offsets(ngram_counts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. Booleans are summed as integers."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.int64 if values.dtype == bool else values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)
