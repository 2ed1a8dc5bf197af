"""Pack tokenized documents into training sequences using harmonic bin packing.

A chunk longer than 1/(k + 1) of a sequence and no longer than 1/k is in size class k, and each
sequence of that class holds exactly k chunks. This requires no search or coordination between
workers, so each task packs its own partition in a streaming pass, without a shuffle.

A chunk at the low end of its class would waste much of its slot, so it is split at the maximum
length of the next class and the remainder is reclassified. At the end of a partition, chunks from
incomplete sequences are packed sequentially, leaving one short sequence per task instead of one per
class.

Token IDs are stored as little-endian unsigned 32-bit integers in a binary column, readable with
``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from tabwarden.llm.batches import split_batches
from tabwarden.llm.documents import text_or_empty
from tabwarden.llm.tokenizing import Encoder, Vocabulary

ID_BYTES = 4

# Each distinct word is encoded once per slice, so large slices avoid repeated work.
_SLICE_BYTES = 32 << 20
_IDS_PER_BATCH = 1 << 21
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


@dataclass(frozen=True)
class DocumentChunk:
    """A span of a document's token IDs beginning at token offset ``start``, stored as bytes."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, offset: int, length: int) -> DocumentChunk:
        ids = self.ids[ID_BYTES * offset : ID_BYTES * (offset + length)]
        return replace(self, start=self.start + offset, ids=ids)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = 2048,
    slack: float = 0.02,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each and pack them, returning one row per chunk.

    Each row has ``doc_id``, ``start`` within the document, ``length``, the document's total
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence and ``ids``. Every token is in
    exactly one chunk, and sequences have no gaps. A chunk is not split if the unused fraction of
    its slot is at most ``slack``; with a slack of 1, only documents longer than ``capacity`` are
    split.

    Sequences depend only on the input partition and its row order, so a retried task that reads a
    stored table reproduces them. Sequence IDs are unique but not consecutive.

    Null or empty texts produce only ``eos_id``, and long texts span as many sequences as needed.
    Duplicate rows are packed once per occurrence, and a null ``doc_id`` is preserved. Other columns
    are ignored. Empty input produces empty output.
    """
    if capacity < 1 or not 0 <= slack <= 1:
        raise ValueError("The capacity must be at least 1, and the slack from 0 to 1")
    row_type = pa.struct(
        [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches, max_bytes=_SLICE_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        documents = _tokenize_documents(
            chain([first_batch], batches), Encoder(vocabulary), eos_id
        )
        chunks = (
            chunk for document in documents for chunk in cut(document, capacity, slack)
        )
        sequences = enumerate(
            pack_harmonic(chunks, capacity), first_batch["worker"][0].as_py() << 32
        )
        for batch in batched(sequences, max(_IDS_PER_BATCH // capacity, 1)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(_assign_offsets(batch)), row_type)
            )

    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), spark_partition_id().alias("worker")
    )
    return texts.mapInArrow(
        pack_partition,
        "".join(f"{name} bigint, " for name in _NUMERIC_COLUMNS) + "ids binary",
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and chunk ``lengths``."""
    grouped = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id", padded.alias("ids"), expr("pieces.length AS lengths")
    )


def cut(
    document: DocumentChunk, capacity: int, slack: float
) -> Iterator[DocumentChunk]:
    """Split a document into chunks that each nearly fill a slot of their size class."""
    offset = 0
    while length := len(document) - offset:
        per_sequence = capacity // length
        if per_sequence == 0 or per_sequence * length < (1 - slack) * capacity:
            length = capacity // (per_sequence + 1)
        yield document.part(offset, length)
        offset += length


def pack_harmonic(
    chunks: Iterable[DocumentChunk], capacity: int
) -> Iterator[list[DocumentChunk]]:
    """Yield sequences of k chunks of size class k, then pack the remaining chunks sequentially."""
    open_bins = defaultdict(list)
    for chunk in chunks:
        per_sequence = capacity // len(chunk)
        open_bins[per_sequence].append(chunk)
        if len(open_bins[per_sequence]) == per_sequence:
            yield open_bins.pop(per_sequence)
    yield from _pack_sequentially(chain.from_iterable(open_bins.values()), capacity)


def _pack_sequentially(
    chunks: Iterable[DocumentChunk], capacity: int
) -> Iterator[list[DocumentChunk]]:
    sequence, remaining = [], capacity
    for chunk in chunks:
        if len(chunk) >= remaining:
            yield [*sequence, chunk.part(0, remaining)]
            chunk = chunk.part(remaining, len(chunk) - remaining)
            sequence = []
            remaining = capacity
        if len(chunk):
            sequence.append(chunk)
            remaining -= len(chunk)
    if sequence:
        yield sequence


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[DocumentChunk]:
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield DocumentChunk(
                doc_id, len(ids) + 1, 0, np.asarray(ids, "<u4").tobytes() + eos_bytes
            )


def _assign_offsets(
    sequences: Iterable[tuple[int, list[DocumentChunk]]],
) -> Iterator[tuple]:
    for sequence_id, chunks in sequences:
        offset = 0
        for chunk in chunks:
            yield chunk.doc_id, chunk.start, len(
                chunk
            ), chunk.doc_tokens, sequence_id, offset, chunk.ids
            offset += len(chunk)
