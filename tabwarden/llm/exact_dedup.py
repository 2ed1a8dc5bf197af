"""Exact deduplication using salted aggregation to handle skew.

Texts are equal if they are identical after collapsing each run of whitespace to a single space. An
initial scan counts digests, and any text with a unique digest needs no further work. The rest are
aggregated in three stages, each comparing full texts so that hash collisions cannot merge them:

1. locally, within each batch of rows, before any shuffle;
2. by digest and salt, which spreads a large duplicate group over many tasks;
3. globally, across the per-salt representatives, of which a text has at most ``n_salts``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    count,
    dense_rank,
    expr,
    lit,
    pmod,
    regexp_replace,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from tabwarden.llm.batches import split_batches
from tabwarden.llm.documents import WHITE_SPACE, text_or_empty
from tabwarden.runtime import checkpointed

LOCAL_DEDUP_BYTES = 32 << 20


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces for speed."""
    return regexp_replace(text, rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<!\x20))", " ")


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame, n_salts: int = 64, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and a binary ``digest`` per row.

    Exactly one row is kept per group of equal texts: one with the smallest id, with nulls last.
    Repeated rows count as ordinary duplicates. A null text equals the empty string, and texts are
    compared in full regardless of length. Other columns are ignored. Empty input gives empty output.
    """
    normalized = docs.select(
        col("doc_id").cast("bigint"),
        normalize_whitespace(text_or_empty()).alias("content"),
    )

    def with_digest_and_salt(df: DataFrame, id_column: str) -> DataFrame:
        salt = pmod(xxhash64(id_column), lit(n_salts))
        return df.withColumns({"digest": digest(col("content")), "salt": salt})

    digest_counts = checkpointed(
        with_digest_and_salt(normalized, "doc_id")
        .groupBy("digest", "salt")
        .agg(count("*").alias("n"), F.min("doc_id").alias("doc_id"))
        .withColumn("n", F.sum("n").over(Window.partitionBy("digest")))
    )
    unique = digest_counts.filter("n = 1").selectExpr(
        "doc_id", "doc_id AS keep_id", "n AS group_size", "true AS kept", "digest"
    )
    local_groups = normalized.mapInArrow(
        _combine_locally, "content string, members array<bigint>"
    )
    local_groups = with_digest_and_salt(
        local_groups.withColumn("first_id", array_min("members")), "first_id"
    )
    candidates = local_groups.join(
        digest_counts.filter("n > 1"), ["digest", "salt"], "left_semi"
    )
    merged = checkpointed(_merge_salted(candidates))
    duplicates = (
        merged.join(_merge_across_salts(merged), ["digest", "salt", "variant"])
        .withColumn(
            "first_at", expr("coalesce(array_position(members, first_id) - 1, 0)")
        )
        .selectExpr("*", "posexplode(members) AS (at, doc_id)")
        .withColumn("kept", expr("wins_salt AND wins_all AND at = first_at"))
    )
    return unique.union(duplicates.select(unique.columns))


def _combine_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per distinct text, collecting its document ids."""
    for batch in split_batches(batches, "content", LOCAL_DEDUP_BYTES):
        groups = pa.table(batch).group_by("content", use_threads=False)
        combined = groups.aggregate([("doc_id", "list")]).select(
            ["content", "doc_id_list"]
        )
        yield from combined.rename_columns(["content", "members"]).to_batches()


def _merge_salted(local_groups: DataFrame) -> DataFrame:
    """Rank distinct texts per digest and salt, keeping ``content`` on one representative of each."""
    salt_window = Window.partitionBy("digest", "salt").orderBy("content")
    content_window = Window.partitionBy("digest", "salt", "content")
    merged = local_groups.withColumns(
        {
            "variant": dense_rank().over(salt_window),
            "salt_size": F.sum(size("members")).over(content_window),
            "wins_salt": F.row_number().over(
                content_window.orderBy(asc_nulls_last("first_id"))
            )
            == 1,
        }
    )
    return merged.withColumn("content", when(col("wins_salt"), col("content")))


def _merge_across_salts(merged: DataFrame) -> DataFrame:
    """Compute each text's global ``keep_id`` and ``group_size`` from its per-salt representatives."""
    content_window = Window.partitionBy("digest", "content")
    row_number = F.row_number().over(
        content_window.orderBy(asc_nulls_last("first_id"), "salt")
    )
    return merged.filter("wins_salt").select(
        "digest",
        "salt",
        "variant",
        F.min("first_id").over(content_window).alias("keep_id"),
        F.sum("salt_size").over(content_window).alias("group_size"),
        (row_number == 1).alias("wins_all"),
    )
