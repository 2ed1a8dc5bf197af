import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwarden.llm import jobs
from tabwarden.llm.packing import (
    DocumentChunk,
    assemble_sequences,
    cut,
    pack_harmonic,
    pack_documents,
)
from tabwarden.llm.tokenizing import Encoder, load_vocabulary
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import get_executed_plan, read_input_records

FRAGMENTS = [
    "a",
    "É",
    "é",
    "́",
    "Σ",
    "'s",
    "7",
    "^",
    "!",
    "語",
    "<|endoftext|>",
    *" \n\xa0\x1c",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark, jobs.TOKENIZER, by_word=True)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(chunks):
    """Assert that each sequence's chunks are contiguous and return the sequence lengths."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        assert [c.offset for c in sequence] == [
            0,
            *accumulate(c.length for c in sequence[:-1]),
        ]
    return [sum(c.length for c in sequence) for sequence in sequences.values()]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        *map(ids_of, texts)
    ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    with pytest.raises(ValueError, match="word by word"):
        load_vocabulary(spark, "byte_bpe_50k.json", by_word=True)
    encoder = Encoder(load_vocabulary(spark, "byte_bpe_50k.json"))
    (ids,) = encoder.encode(pa.array(["Two  words\n"]))
    assert encoder.tokenizer.decode(ids.tolist()) == "Two  words\n"


def test_harmonic_packing_puts_k_chunks_in_class_k_sequence():
    lengths = [60, 40, 30, 26, 34, 33, 100, 45]
    chunks = [
        DocumentChunk(i, length, 0, bytes(4 * length))
        for i, length in enumerate(lengths)
    ]
    packed = [
        [len(chunk) for chunk in sequence] for sequence in pack_harmonic(chunks, 100)
    ]
    assert packed == [[60], [40, 34], [30, 26, 33], [100], [45]]


@pytest.mark.parametrize(("slack", "lengths"), [(1, [100, 60]), (0.02, [100, 50, 10])])
def test_slack_controls_chunk_splitting(slack, lengths):
    assert [
        len(chunk) for chunk in cut(DocumentChunk(0, 160, 0, bytes(640)), 100, slack)
    ] == lengths


def test_packing_preserves_all_tokens_of_edge_case_documents(spark, vocabulary, ids_of):
    rows = [(i, prose(i, 3 * i)) for i in range(1, 60)]
    rows += [
        (100, None),
        (101, ""),
        (None, "No id"),
        (102, prose("long", 30_000)),
        rows[5],
    ]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), vocabulary, 1, 128
    )
    chunks = packed_df.collect()

    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, pos, token)
        for chunk in chunks
        for pos, token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    )
    expected = [(doc_id, [*ids_of(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (d, len(ids), *entry) for d, ids in expected for entry in enumerate(ids)
    )
    assert max(sequence_lengths(chunks)) == 128

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 128, 7).collect()
    }
    assert all(
        sequences[c.sequence_id].ids[4 * c.offset :].startswith(c.ids) for c in chunks
    )
    for row in sequences.values():
        n_tokens = sum(row.lengths)
        assert np.frombuffer(row.ids, "<u4")[n_tokens:].tolist() == [7] * (
            128 - n_tokens
        )


def test_job_packs_efficiently_without_shuffle(spark, small_dir, ids_of):
    ids = {
        row["doc_id"]: [*ids_of(row["text"]), 1]
        for row in read_input_records(small_dir, "documents")
    }
    packed_df = jobs.pack_sequences(spark, small_dir)
    chunks = packed_df.collect()

    assert "Exchange" not in get_executed_plan(packed_df)
    for chunk in chunks:
        expected_ids = np.array(ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    lengths = sequence_lengths(chunks)
    assert 0.98 * 2048 * len(lengths) < sum(lengths) == sum(map(len, ids.values()))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 1).collect() == []
