from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwarden.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    find_words,
    hash_spans,
    limit_arrow_batch_size,
    iter_text_slices,
    get_utf8_buffers,
)
from tabwarden.llm.minhash import build_shingle_sets
from tests import support

TEXTS_STRATEGY = st.lists(
    st.text("ab\0é \n\t\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.sampled_from([pa.string(), pa.large_string()]))
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts, text_type):
    data, offsets = get_utf8_buffers(pa.array(["skipped", *texts], text_type)[1:])
    starts, ends, word_offsets = find_words(data, offsets)
    words = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    assert [words[i:j] for i, j in pairwise(word_offsets)] == [
        t.encode().split() for t in texts
    ]
    hashes = hash_spans(data, starts, ends).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_builds_one_hash_per_distinct_shingle(texts):
    for text, shingles in zip(texts, build_shingle_sets(pa.array(texts), 3)):
        words = text.encode().split()
        starts = range(max(len(words) - 2, 1))
        assert len(shingles) == len({tuple(words[i : i + 3]) for i in starts})


def test_slice_ends_after_oversized_text():
    texts = pa.array(["a", "b" * 5000, "c", "d"])
    assert list(iter_text_slices(texts, 1000)) == [slice(0, 2), slice(2, 4)]
    assert list(iter_text_slices(texts[:0])) == []


def test_limits_arrow_batch_size_unless_already_configured(spark):
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000 + int(id)) AS text"
    )

    def get_max_batch_size():
        sizes_df = texts_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n bigint",
        )
        return max(support.column(sizes_df, "n"))

    with support.settings(spark, {BATCH_BYTES_CONFIG_KEY: "64m"}):
        limit_arrow_batch_size(spark)
        assert get_max_batch_size() == 200
        spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
        limit_arrow_batch_size(spark)
        assert get_max_batch_size() < 50
