from collections import Counter

import corpus_pipeline
from tests.llm.corpus import documents, prose, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = prose("passage", 60)
    clean_rows = [(i, prose(i, 120), "aa", f"source {i % 3}") for i in range(45)]
    rows = [
        *clean_rows,
        clean_rows[0],
        (None, prose("no id", 30_000), None, None),
        (100, None, "aa", "source 0"),
        (101, "", "aa", "source 0"),
        (102, "これは何語ですか", None, "source 0"),
        (103, f"{prose(103, 40)}\n{passage}", "aa", "source 0"),
        (104, f"{passage}\n{prose(104, 40)}", "aa", "source 0"),
        (105, clean_rows[1][1], "aa", "source 1"),
        (106, f"Kalo {clean_rows[2][1]}", "aa", "source 2"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    lang_filtered, line_deduped, doc_deduped, mixed = (
        df.collect() for df in stage_dfs[:-1]
    )

    def count_ids(records):
        return Counter(row[0] for row in records)

    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert count_ids(rows) - count_ids(lang_filtered) == {100: 1, 101: 1, 102: 1}
    assert count_ids(lang_filtered) - count_ids(line_deduped) == {105: 1}
    assert [row.text for row in line_deduped if row.doc_id == 104] == [prose(104, 40)]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert count_ids(line_deduped) - count_ids(doc_deduped) == {0: 1, 106: 1}
    assert max(count_ids(mixed).values()) == 2 and set(count_ids(mixed)) <= set(
        count_ids(doc_deduped)
    )
    assert count_ids(chunk for chunk in chunks if chunk.start == 0) == count_ids(mixed)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
