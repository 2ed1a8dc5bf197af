import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabwarden.llm import jobs
from tabwarden.llm.quality import (
    classify_quality,
    fit_weights,
    preference_differences,
    compute_raw_score,
    extract_text_features,
)
from tests.llm.corpus import documents, prose, with_conflicting_columns, words
from tests.support import read_input_records

LABELS = "doc_id bigint, quality int"


def make_document_text(doc_id):
    """Generate document text, corrupting every fourth document in one of three synthetic ways."""
    if doc_id % 4:
        return prose(doc_id, 40 + doc_id)
    tokens = words(doc_id, 40 + doc_id)
    corrupted = [
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join(sorted(tokens[:5] * 12)),
    ]
    return corrupted[doc_id % 3]


def test_held_out_accuracy_without_label_leakage(spark, small_dir, tmp_path):
    data_dir = Path(small_dir).with_name("sf0.01")
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_records(data_dir, "labels")
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped = [
        {"doc_id": i, "quality": label ^ (i in held_out)} for i, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    scored = sorted(jobs.score_quality(spark, str(data_dir)).collect())
    assert scored == sorted(jobs.score_quality(spark, str(tmp_path)).collect())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert {row.doc_id for row in eval_rows} == held_out
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.95


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = fit_weights(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_pairwise_ranking_generalizes_to_unseen_texts(spark, table):
    features = extract_text_features(
        documents(spark, [(i, make_document_text(i)) for i in range(80)])
    )
    pairs = table(
        "winner_id bigint, loser_id bigint", [(i + 1, i) for i in range(0, 40, 4)]
    )
    raw_score = compute_raw_score(fit_weights(preference_differences(features, pairs)))
    lowest_scoring = features.orderBy(raw_score).take(20)
    assert {row.doc_id for row in lowest_scoring} == set(range(0, 80, 4))


def test_scores_edge_cases_and_uses_corpus_wide_quantile(spark, table):
    junk_suffix_text = f"{prose('start', 2000)} {'$$$ ' * 200_000}"
    edge_cases = [
        (200, None),
        (201, ""),
        (202, junk_suffix_text),
        (1, make_document_text(1)),
        (None, make_document_text(1)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(i, make_document_text(i)) for i in range(95)] + edge_cases)
    )
    labels = [(i, int(i % 4 > 0)) for i in range(40)] + [
        (41, None),
        (2, 0),
        (999, 0),
        (None, 1),
    ]
    scored = classify_quality(docs, table(LABELS, labels), reject_share=0.3).collect()
    scores = {row.doc_id: row.score for row in scored}

    assert len(scored) == 100 and sum(row.predicted for row in scored) == 70
    assert (
        scores[200] == scores[201] and scores[1] == scores[None] and scores[202] < 0.3
    )


def test_scores_equal_threshold_without_preference_pairs(spark, table):
    scored_df = classify_quality(
        documents(spark, [(1, "One."), (2, "$$$")]), table(LABELS, [(1, 1)])
    )
    assert [(row.score, row.predicted) for row in scored_df.collect()] == [(0.3, 1)] * 2
    assert classify_quality(documents(spark, []), table(LABELS, [])).collect() == []
