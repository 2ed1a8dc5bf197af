import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from tabwarden.llm import jobs, jobs_sql
from tabwarden.llm.exact_dedup import find_exact_duplicates, sha256
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import assert_same_rows

LONG_TEXT = prose("long", 200_000)
ROWS = [
    *enumerate(["a b", "a \t\r\n b", "a\x0bb", " a b", "a b ", "A b", "a\xa0b"]),
    *enumerate(["", None, " ", "\n\n"], start=10),
    (20, LONG_TEXT + " x"),
    (21, LONG_TEXT + "\nx"),
    (22, LONG_TEXT + " y"),
    (30, "twice"),
    (30, "twice"),
    (30, "other"),
    (None, "twice"),
    (None, "nameless"),
    (None, "nameless"),
    *((doc_id, "very common") for doc_id in range(400, 100, -1)),
]


def colliding(content):
    return length(content).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_groups_by_content_regardless_of_hash_collisions(spark, as_if_huge, digest):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        expected.update(
            (doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids)
        )

    actual_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS)), 4, digest
    )
    assert Counter(map(tuple, actual_df.drop("digest").collect())) == expected


def test_job_matches_reference_sql(spark, small_dir, over_documents):
    expected = over_documents(jobs_sql.EXACT_DUPLICATES_SQL)
    assert_same_rows(jobs.find_exact_copies(spark, small_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
