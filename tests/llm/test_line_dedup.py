import random

from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tabwarden.llm import jobs
from tabwarden.llm.line_dedup import remove_repeated_lines, repeated_line_report, winnow
from tests.llm.corpus import documents, prose, with_conflicting_columns


def brute_force_duplicate_lines(texts, min_lines, min_words):
    """Return each text's non-blank line numbers in repeated runs that meet either threshold."""
    seen, removed = set(), []
    for text in texts:
        numbered_lines = enumerate(text.split("\n"))
        lines = [(i, tuple(line.split())) for i, line in numbered_lines if line.strip()]
        removed.append(set())
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                line_numbers, run = zip(*lines[start:stop])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_words
                ):
                    removed[-1].update(line_numbers)
                seen.add(run)
    return removed


def test_removes_only_repeated_runs_regardless_of_line_frequency(spark, as_if_huge):
    rng = random.Random(1)
    line_pool = [prose(i, rng.choice([1, 1, 2, 3, 5, 9])) for i in range(14)] + [
        "",
        "Menu.",
    ] * 3
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(150)
    ]
    expected = brute_force_duplicate_lines(texts, 3, 8)
    report = repeated_line_report(
        documents(spark, list(enumerate(texts))), 3, 8
    ).collect()

    assert len(report) == len(texts) and 50 < sum(map(bool, expected)) < 140
    for row in report:
        lines = texts[row.doc_id].split("\n")
        assert {i for i in row.removed_lines if lines[i]} == expected[row.doc_id]
        assert row.text == "\n".join(
            line for i, line in enumerate(lines) if i not in row.removed_lines
        )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(1, 9)), max_size=10))
def test_winnowing_windows_cover_every_qualifying_run(lines):
    hashes = [line_hash for line_hash, _ in lines]
    word_counts = [count for _, count in lines]
    fingerprints = winnow(hashes, word_counts, 4, 10)
    assert all(
        hashes[pos] == min(hashes[i:j])
        for pos in fingerprints
        for i, j in fingerprints[pos]
    )
    for start in range(len(lines)):
        for stop in range(start + 1, len(lines) + 1):
            windows = (window for group in fingerprints.values() for window in group)
            contained = [range(i, j) for i, j in windows if start <= i < j <= stop]
            meets_threshold = stop - start >= 4 or sum(word_counts[start:stop]) >= 10
            assert set().union(*contained) == set(
                range(start, stop) if meets_threshold else ()
            )


def test_deduplicates_short_lines_with_ten_occurrences(spark, tmp_path):
    rows = [(i, f"Heading\nStory {i}\nShare this\nSign up") for i in range(9)]
    rows += [rows[0], (9, "Share  this\nStory 9\nSign up")]
    expected = [rows[0]] * 2 + [(i, f"Heading\nStory {i}") for i in range(1, 9)]
    docs = documents(spark, rows)
    data_dir = str(tmp_path)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pipeline_df = corpus_pipeline.drop_repeated_lines(spark, docs, data_dir)
    for result_df in (jobs.dedup_lines(spark, data_dir), pipeline_df):
        assert sorted(row[:2] for row in result_df.collect()) == [
            *expected,
            (9, "Story 9"),
        ]


def test_handles_edge_cases_and_preserves_other_columns(spark):
    passage = prose("passage", 51)
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    rows = [
        (1, f"Heading\n{passage}"),
        (1, f"Heading\n{passage}"),
        (2, f"Own words\n{passage.replace(' ', '  ')}\r\n\nHeading"),
        (3, passage),
        (None, f"{passage}\nLast"),
        (4, None),
        (5, " \n"),
        (6, long_text),
        (7, f"{long_text}\nNew"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = remove_repeated_lines(docs)
    actual = deduped_df.collect()

    assert deduped_df.columns == docs.columns and {row["lines"] for row in actual} == {
        "lines"
    }
    expected = [
        *rows[:2],
        (2, "Own words\nHeading"),
        (None, "Last"),
        *rows[5:8],
        (7, "New"),
    ]
    assert sorted((row[:2] for row in actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert repeated_line_report(documents(spark, [])).collect() == []
