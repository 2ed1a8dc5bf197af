import math
import random
from collections import Counter

import pytest

from tabwarden.llm import jobs
from tabwarden.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    mix_report,
    named_weights,
)
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import settings, read_input_records

MIX = MixConfig(cyclic_weights([3, 1, 2]))


def reference_mix_targets(sizes):
    """Compute targets by capping sources and redistributing the excess until all caps hold."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def sum_by_source(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return dict(totals)


def test_sampling_rates_maximize_entropy_and_copies_meet_targets(spark):
    rng = random.Random(4)
    sources = ["big"] * 12 + ["B", "a", "é", "z", "z", "z", None, None, None]
    rows = [
        (i, "w\t" * int(rng.lognormvariate(4, 1)), None, rng.choice(sources))
        for i in range(1200)
    ]
    rows += [
        (None, "w " * 20_000, None, "big"),
        (1300, None, None, "void"),
        rows[0],
        rows[0],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    report = mix_report(docs, MIX).collect()
    sizes = sum_by_source(report, lambda row: row.size)
    targets = reference_mix_targets(sizes)

    expected_doc_sizes = Counter((row[0], len((row[1] or "").split())) for row in rows)
    assert Counter((row.doc_id, row.size) for row in report) == expected_doc_sizes
    assert {row.source: row.source_size for row in report} == sizes
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert sum_by_source(report, lambda row: row.size * row.rate) == pytest.approx(
        targets, rel=2e-4
    )
    assert sum_by_source(report, lambda row: row.size * row.copies) == pytest.approx(
        targets, rel=5e-3
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in report
    )
    for source in ("big", "z"):
        tilts = [
            math.log(r.rate) / r.size
            for r in report
            if r.source == source and 0 < r.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    with settings(spark, {"spark.tabwarden.broadcastRows": "0"}):
        rerun_report = mix_report(docs.repartition(5), MIX).collect()
    first, second = (
        Counter((r.doc_id, r.copies) for r in run) for run in (report, rerun_report)
    )
    assert first == second


def test_upsampling_and_downsampling_preserve_columns(spark):
    rows = [
        (i, "one two", None, ("up", "down", "unnamed", None)[i % 4]) for i in range(160)
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (999, " ", None, "up")]))
    mixed_df = mix_documents(
        docs, MixConfig(named_weights({"up": 7, "down": 1}), 0.8, max_repeats=3)
    )
    assert mixed_df.columns == docs.columns
    assert sum_by_source(mixed_df.collect(), lambda row: 1) == pytest.approx(
        {"up": 112, "down": 16}, abs=1
    )


def test_job_approximates_word_count_targets(spark, small_dir):
    sizes = sum_by_source(
        read_input_records(small_dir, "documents"),
        lambda row: len(row["text"].encode().split()),
    )
    report = jobs.mix_sources(spark, small_dir).collect()
    assert {row.source: row.target for row in report} == pytest.approx(
        reference_mix_targets(sizes)
    )
    assert sum_by_source(report, lambda row: row.taken) == pytest.approx(
        reference_mix_targets(sizes), rel=0.1
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_report(documents(spark, []), MIX).collect() == []
