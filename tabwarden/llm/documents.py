"""Helpers for the document schema the operators expect: an integer ``doc_id`` and a ``text``.

Both columns are nullable, and ids need not be unique. Other columns are passed through in a single
struct to avoid name collisions with an operator's internal columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, nullif, struct, xxhash64

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a character class.
WHITE_SPACE = r"\x20\x09-\x0D"

KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def document_key() -> Column:
    """Build a key that identifies a document and sorts by id (nulls last), then by text hash.

    The key is never null. Rows with the same id and text have the same key.
    """
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def doc_id_from_key(key_col: str) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return nullif(col(key_col)["id"], lit(_NULL_ID_SENTINEL))


def select_with_row_struct(docs_df: DataFrame, **columns: Column) -> DataFrame:
    """Select the entire input row as the struct ``row``, along with the given columns."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return docs_df.select(struct("*").alias("row"), *aliased_cols)


def assign_fold(n_folds: int) -> Column:
    """Assign a holdout fold: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
