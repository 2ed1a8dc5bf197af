"""Deduplicate runs of consecutive lines across a corpus using winnowing.

A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words, so duplicate
paragraphs are removed but duplicate headings are kept. Lines are compared by a 64-bit hash of their
words. Blank lines are not compared and are kept or removed with the preceding line. Occurrences are
ordered by ``doc_id`` and then line number, so the first occurrence of each line is kept and
duplicates within a single document are also detected.

1. A window is the shortest qualifying run that starts or ends at a given line. Its minimum hash is
   its fingerprint. Windows cover every qualifying run, so two occurrences of a run are guaranteed
   to share fingerprints throughout.
2. Positions are joined on fingerprint, and unmatched positions are dropped.
3. The remaining positions are expanded to the full windows that selected them. Identical windows
   are grouped and compared with the group's first occurrence rather than pairwise.
4. Later occurrences, which overlap to form the maximal duplicate runs, are removed.

Boilerplate is often too short to qualify as a run. If ``min_copies`` is set, each short line is
also its own window, which qualifies if the line occurs at least that many times in the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    sort_array,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tabwarden.llm.batches import split_batches
from tabwarden.llm.documents import (
    KEY_TYPE,
    WHITE_SPACE,
    document_key,
    select_with_row_struct,
    text_or_empty,
)
from tabwarden.operators.joins import lookup_join
from tabwarden.runtime import checkpointed

MIN_LINES = 3
MIN_WORDS = 50
MIN_COPIES = 10

# ``near`` holds the line hashes around a fingerprint. Each window is a slice of ``size`` hashes at
# offset ``skip``, covering document lines ``first`` to ``last``. ``short`` marks a single line that
# is too short to qualify as a run.
_FINGERPRINT_SCHEMA = (
    f"key {KEY_TYPE}, fingerprint bigint, near array<bigint>, "
    "windows array<struct<skip: int, size: int, first: int, last: int, short: boolean>>"
)


def repeated_line_report(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_copies: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_lines`` and ``kept`` for each row.

    Line numbers are zero-based. A document is kept unless all its words were removed. Null and
    blank texts are unchanged, and long texts are not truncated. Null ids sort last, and different
    texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result. Other columns are ignored, and empty input produces empty
    output.
    """
    deduplicated = _deduplicate_lines(
        docs.select("doc_id", "text"), min_lines, min_words, min_copies
    )
    return deduplicated.select("row.doc_id", "text", "removed_lines", "kept")


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_copies: int | None = None,
) -> DataFrame:
    """Return the rows kept by ``repeated_line_report``, with deduplicated text and all columns."""
    retained_docs = _deduplicate_lines(docs, min_lines, min_words, min_copies).where(
        "kept"
    )
    return retained_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def winnow(
    hashes: Sequence[int], word_counts: Sequence[int], min_lines: int, min_words: int
) -> dict[int, list[tuple[int, int]]]:
    """Map the index of each fingerprint line to the ``(start, stop)`` windows that selected it."""
    word_offsets = [0, *accumulate(word_counts)]
    windows = set()
    for boundary, offset in enumerate(word_offsets):
        windows.add(
            (
                boundary,
                min(
                    boundary + min_lines, bisect_left(word_offsets, offset + min_words)
                ),
            )
        )
        windows.add(
            (
                max(
                    boundary - min_lines,
                    bisect_right(word_offsets, offset - min_words) - 1,
                ),
                boundary,
            )
        )
    windows_by_line = defaultdict(list)
    for start, stop in sorted(windows):
        if start >= 0 and stop <= len(hashes):
            windows_by_line[min(range(start, stop), key=hashes.__getitem__)].append(
                (start, stop)
            )
    return windows_by_line


def _deduplicate_lines(
    docs: DataFrame, min_lines: int, min_words: int, min_copies: int | None
) -> DataFrame:
    if min(min_lines, min_words) < 1:
        raise ValueError("A run must have at least one line and one word")
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed_lines), at -> lines[at])"
    )
    is_unchanged = col("removed_lines").isNull()
    return (
        select_with_row_struct(docs, key=document_key())
        .join(
            _find_duplicate_lines(docs, min_lines, min_words, min_copies), "key", "left"
        )
        .withColumn("lines", when(~is_unchanged, split("row.text", "\n")))
        .withColumn(
            "text", coalesce(array_join(remaining_lines, "\n"), col("row.text"))
        )
        .withColumn("kept", is_unchanged | col("text").rlike(f"[^{WHITE_SPACE}]"))
        .withColumn("removed_lines", coalesce("removed_lines", array()))
    )


def _find_duplicate_lines(
    docs: DataFrame, min_lines: int, min_words: int, min_copies: int | None
) -> DataFrame:
    """Return ``key`` and ``removed_lines`` for each document that duplicates an earlier run."""
    schema = StructType.fromDDL(_FINGERPRINT_SCHEMA)
    fingerprint_fn = partial(
        _fingerprint_text,
        min_lines=min_lines,
        min_words=min_words,
        short_lines=min_copies is not None,
    )
    batch_fn = partial(
        _fingerprint_batches,
        row_type=to_arrow_type(schema),
        fingerprints=fingerprint_fn,
    )
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    positions = checkpointed(texts.mapInArrow(batch_fn, schema))
    duplicate_fingerprints = checkpointed(
        positions.groupBy("fingerprint").count().where("count > 1")
    )
    candidate_windows = checkpointed(
        lookup_join(positions, duplicate_fingerprints, ["fingerprint"], "left_semi")
        .selectExpr("key", "near", "inline(windows)")
        .selectExpr(
            "slice(near, skip + 1, size) AS run",
            "struct(key, first) AS place",
            "last",
            "short",
        )
    )
    # Duplicate rows are treated as one document, so count only a line's distinct positions.
    occurrence_count = expr("count(DISTINCT if(short, place, NULL)) AS copies")
    first_occurrences = checkpointed(
        candidate_windows.groupBy("run", "short")
        .agg(F.min("place").alias("earliest"), count("*").alias("n"), occurrence_count)
        .where(when(col("short"), col("copies") >= min_copies).otherwise(col("n") > 1))
        .select("run", "earliest")
    )
    return (
        lookup_join(candidate_windows, first_occurrences, ["run"], "inner")
        .where("place > earliest")
        .selectExpr("place.key", "explode(sequence(place.first, last)) AS line")
        .groupBy("key")
        .agg(sort_array(collect_set("line")).alias("removed_lines"))
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], row_type: pa.DataType, fingerprints: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = [
            (key, *position)
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist())
            for position in fingerprints(text)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _fingerprint_text(
    text: bytes, min_lines: int, min_words: int, short_lines: bool
) -> Iterator[tuple]:
    lines = text.split(b"\n")
    line_numbers, hashes, word_counts = [], [], []
    for line_number, line in enumerate(lines):
        if words := line.split():
            line_numbers.append(line_number)
            hashes.append(xxh3_64_intdigest(b" ".join(words)) - 2**63)
            word_counts.append(len(words))
    line_numbers.append(len(lines))
    windows_by_line = winnow(hashes, word_counts, min_lines, min_words)
    for idx, fingerprint in enumerate(hashes):
        windows = dict.fromkeys(windows_by_line.get(idx, ()), False)
        if short_lines:
            windows.setdefault((idx, idx + 1), True)
        if windows:
            min_start, max_stop = min(start for start, _ in windows), max(
                stop for _, stop in windows
            )
            spans = [
                (i - min_start, j - i, line_numbers[i], line_numbers[j] - 1, is_short)
                for (i, j), is_short in windows.items()
            ]
            yield fingerprint, hashes[min_start:max_stop], spans
