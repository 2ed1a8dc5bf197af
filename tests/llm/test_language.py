import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabwarden.llm import jobs
from tabwarden.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    compute_symbol_bits,
)
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import get_executed_plan, read_input_records

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "schö tz ung er ka"}
TRAINING_ROWS = [
    (i, prose(i, 60, syllables=SYLLABLES[lang]), lang)
    for i in range(12)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(50, None, "aa"), (51, "", "cc"), (52, "no language named", None)]
    return fit_language_model(
        with_conflicting_columns(documents(spark, TRAINING_ROWS + invalid_rows))
    )


def reference_code_length(lang, text, order=3):
    """Compute the PPM code length byte by byte, using escape method C with full exclusion."""

    def iter_events(text):
        padded = b"\xff" * order + text.encode()
        for i in range(order, len(padded)):
            yield [padded[i - depth : i] for depth in range(order, -1, -1)], padded[i]

    tree, bits = defaultdict(Counter), 0.0
    for contexts, symbol in (
        e for _, doc, label in TRAINING_ROWS if label == lang for e in iter_events(doc)
    ):
        for context in contexts:
            tree[context][symbol] += 1
    for contexts, symbol in iter_events(text):
        excluded = set()
        for context in contexts:
            counts = {
                byte: n for byte, n in tree[context].items() if byte not in excluded
            }
            if counts:
                total = sum(counts.values()) + len(counts)
                bits += math.log2(total / counts.get(symbol, len(counts)))
            if symbol in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("chunk", [7, 1000])
def test_code_lengths_match_reference_for_any_chunk_size(model, monkeypatch, chunk):
    monkeypatch.setattr("tabwarden.llm.language._GRAMS_AT_ONCE", chunk)
    texts = [
        "",
        "k",
        prose("new", 30, syllables=SYLLABLES["aa"]),
        "Kaung 語 schöne",
        TRAINING_ROWS[1][1],
    ]
    expected = [
        [reference_code_length(lang, text) for lang in model.trees] for text in texts
    ]
    assert list(model.trees) == ["aa", "bb"]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    tree, _ = fit_language_model(
        documents(spark, TRAINING_ROWS), max_grams=2 * 120
    ).trees.values()
    assert 60 < sum(len(level.grams) for level in tree) <= 120
    for context in (b" ka", b"kal", b"zza", b"zzz"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-compute_symbol_bits(tree, ngrams)).sum() == pytest.approx(1)


def test_prunes_ngrams_only_when_total_exceeds_limit(spark, caplog):
    docs = documents(
        spark, TRAINING_ROWS + [(100 + i, "x", f"stray {i}") for i in range(24)]
    )

    def count_ngrams(**options):
        trees = fit_language_model(docs, **options).trees
        return {
            lang: sum(len(level.grams) for level in tree)
            for lang, tree in trees.items()
        }

    full = count_ngrams()
    total = sum(full.values())
    assert count_ngrams(max_grams=total) == full and "Pruned" not in caplog.text
    pruned = count_ngrams(max_grams=total - 1)
    assert [lang for lang in full if pruned[lang] != full[lang]] == [
        max(full, key=full.get)
    ]
    assert f"Pruned {total - sum(pruned.values())} of {total} grams" in caplog.text


def test_edge_case_texts_are_classified_without_truncation_or_rejected(spark, model):
    bilingual = (
        f"{prose(1, 2000, syllables=SYLLABLES['aa'])} {TRAINING_ROWS[1][1] * 8000}"
    )
    rows = [(1, None), (2, ""), (3, "12 !"), (4, bilingual), (5, "これは何語ですか")]
    rows += [(None, "Kalo mi.")] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = {row.doc_id: row for row in identify_languages(docs, model).collect()}

    assert [predictions[doc_id][1:] for doc_id in (1, 2, 3)] == [("und", 0.0, None)] * 3
    assert (predictions[4].lang_pred, predictions[None].lang_pred) == ("bb", "aa")
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {4: 1, None: 2}
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["bb"]).collect()
    ] == [4]


def test_filter_scores_each_text_once(spark, small_dir, model):
    plan = get_executed_plan(
        filter_by_language(spark.read.parquet(f"{small_dir}/documents.parquet"), model)
    )
    assert plan.count("apply(") == 1 and "Exchange" not in plan


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "Same words.", "zz"), (2, "Same words.", "yy")])
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    assert [row[1:3] for row in predictions] == [("yy", 0.5)] * 2


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_df = documents(spark, [])
    result_df = identify_languages(
        documents(spark, [(1, "Kalo")]), fit_language_model(empty_df)
    )
    assert result_df.first().lang_pred == "und"
    assert identify_languages(empty_df, model).collect() == []


def test_held_out_accuracy_without_label_leakage(spark, small_dir, tmp_path):
    rows = read_input_records(Path(small_dir).with_name("sf0.01"), "documents")
    labels = {
        r["doc_id"]: r["lang"]
        for r in rows
        if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "leak"} if row["doc_id"] in labels else row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")

    predictions = (
        jobs.predict_languages(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == set(labels)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.98
