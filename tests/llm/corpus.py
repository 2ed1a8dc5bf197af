"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from types import ModuleType
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwarden.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key head node digest kept size count rate copies target pos lines removed_lines score "
    "verdict features content worker part order host template a.b"
).split()


def words(
    seed: object, count: int, syllables: str = "ka lo mi ne su ta re vo pi du"
) -> list[str]:
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(seed: object, count: int, **options: str) -> str:
    return " ".join(words(seed, count, **options)).capitalize() + "."


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions, padding short rows with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_small_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(3)


@contextmanager
def tile_rows(join: ModuleType) -> Iterator[list[int]]:
    """Record how many rows a similarity join assigns to tiles, as a measure of its cost."""
    original_tiles, row_counts = join._tiles, []

    def spy_on_tiles(*args: object) -> DataFrame:
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    with patch.object(join, "_tiles", spy_on_tiles):
        yield row_counts


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
