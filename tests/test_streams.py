"""Tests for streaming jobs with out-of-order input across runs, including a failure before commit."""

from datetime import datetime, timedelta
from random import Random
from unittest.mock import patch

import pytest

from tabwarden.operators import joins, metrics, ordered
from tabwarden.plans import ingest, serving, streams, streams_sql
from tabwarden.runtime import checkpointed
from tabwarden.sources.tables import SCHEMAS
from tabwarden.streaming import runner
from tests.made_up import STAFF_COLUMNS, make_export_line
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    run_duckdb_query,
    collect_records,
    settings,
    stopped_at,
    read_input_records,
    unreadable,
)


def append_table_half(source_dir, data_dir, table_name, half):
    rows = read_input_records(source_dir, table_name)
    if table_name == "export_lines":
        append_parquet_file(
            data_dir,
            table_name,
            [row for row in rows if (row["file_name"] < "n") == half],
        )
    else:
        append_parquet_file(data_dir, table_name, rows[half::2])


@pytest.mark.parametrize(
    ("job", "inputs", "output"),
    [
        (streams.stream_load_exports, ["export_lines"], "exports"),
        (streams.stream_quality_daily, ["live_rows"], "daily_quality"),
        (streams.stream_run_metrics, ["predictions"], "run_metrics"),
        (streams.stream_drift_weekly, ["live_rows"], "weekly_drift"),
        (streams.stream_leaderboard, ["run_metrics"], "leaderboard"),
        (streams.stream_label_join, ["live_rows", "outcomes"], "labelled"),
    ],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job, inputs, output
):
    data_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    for static_table in ("staff", "runs"):
        append_parquet_file(
            data_dir, static_table, read_input_records(awkward_dir, static_table)
        )
    for table_name in inputs:
        append_table_half(awkward_dir, data_dir, table_name, half=0)
    initial_rows = collect_records(job(spark, data_dir, output_dir))
    reference_sql = getattr(streams_sql, job.__name__.upper())
    assert_same_rows(initial_rows, run_duckdb_query(data_dir, reference_sql))

    for table_name in inputs:
        append_table_half(awkward_dir, data_dir, table_name, half=1)
    with stopped_at(f"/{output}/"):
        job(spark, data_dir, output_dir)
    assert_same_rows(
        job(spark, data_dir, output_dir), run_duckdb_query(awkward_dir, reference_sql)
    )


def test_csv_files_are_loaded_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The last line of each file is intentionally truncated.
    lines = [",".join(STAFF_COLUMNS), make_export_line(Random(0), STAFF_COLUMNS), "1,2"]
    for n_files, name in enumerate(["a.csv", "b.csv"], start=1):
        (landing_dir / name).write_text("\n".join(lines))
        report_df = streams.stream_load_exports(
            spark, "", f"{tmp_path}/out", csv_path=str(landing_dir)
        )
        assert [row[1:] for row in report_df.collect()] == [(True, 1, 1)] * n_files


def test_streaming_scores_match_batch_scores(
    spark, learnable_dir, model_path, tmp_path
):
    data_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    append_table_half(learnable_dir, data_dir, "live_rows", half=0)
    streams.stream_score_live_rows(spark, data_dir, output_dir, model_path=model_path)
    # Simulate a crash after the first batch is written but before it is committed to the checkpoint.
    for commit_file in (tmp_path / "out/checkpoint/commits").iterdir():
        commit_file.unlink()
    for half in (1, 0):
        append_table_half(learnable_dir, data_dir, "live_rows", half)
    streamed_df = streams.stream_score_live_rows(
        spark, data_dir, output_dir, files_per_batch=1, model_path=model_path
    )
    batch_df = serving.score_live_rows(spark, learnable_dir, model_path=model_path)
    assert_same_rows(streamed_df, collect_records(batch_df))


def test_export_spanning_micro_batches_preserves_all_lines(
    spark, awkward_dir, tmp_path
):
    report_df = streams.stream_load_exports(
        spark, awkward_dir, str(tmp_path), files_per_batch=1
    )
    expected = run_duckdb_query(awkward_dir, streams_sql.STREAM_LOAD_EXPORTS)
    assert_same_rows(report_df, expected)
    rejected_df = ingest.get_staff_export_table(spark, str(tmp_path)).rejected_lines()
    assert rejected_df.count() == sum(row["rejected_lines"] for row in expected)


def test_loading_new_export_does_not_read_earlier_load(spark, table, tmp_path):
    export_table = ingest.get_staff_export_table(spark, str(tmp_path))
    lines = [",".join(STAFF_COLUMNS), make_export_line(Random(0), STAFF_COLUMNS)]

    def load_exports(*file_names):
        rows = [
            (name, *line) for name in file_names for line in enumerate(lines, start=1)
        ]
        export_table.load(table(SCHEMAS["export_lines"], rows))

    load_exports("a")
    load_exports("b")
    with unreadable(tmp_path.glob("exports/version=00000001-*/*/*.parquet")):
        load_exports("a", "c")
    assert sorted(row.file_name for row in export_table.rows().collect()) == [
        "a",
        "b",
        "c",
    ]


def test_metric_update_reranks_only_affected_experiment(spark, tmp_path):
    def log_metrics_and_get_leaders(day_of_month, **f1_by_run):
        common_fields = {
            "metric_name": "f1",
            "logged_at": datetime(2025, 1, day_of_month),
        }
        rows = [
            {"run_id": run, "metric_value": value, **common_fields}
            for run, value in f1_by_run.items()
        ]
        append_parquet_file(tmp_path, "run_metrics", rows)
        leaderboard_df = streams.stream_leaderboard(
            spark, str(tmp_path), f"{tmp_path}/out", top_n=1
        )
        return sorted(row.run_id for row in leaderboard_df.collect())

    runs = zip("abc", (1, 2, 2))
    rows = [
        dict(run_id=run, experiment_id=experiment, run_status="FINISHED")
        for run, experiment in runs
    ]
    append_parquet_file(tmp_path, "runs", rows)
    assert log_metrics_and_get_leaders(1, a=0.5, b=0.9, c=0.6) == ["a", "b"]
    with unreadable(tmp_path.glob("out/values/*/experiment_id=1/*.parquet")):
        assert log_metrics_and_get_leaders(2, b=0.1) == ["a", "c"]


def test_late_outcome_reads_only_partitions_in_join_window(spark, tmp_path):
    def process_outcomes(*months):
        outcomes = (
            {"outcome_id": month, "known_at": datetime(2025, month, 20)}
            for month in months
        )
        rows = [
            {"employee_number": 1, "attrition": "Yes", **outcome}
            for outcome in outcomes
        ]
        append_parquet_file(tmp_path, "outcomes", rows)
        dirs = str(tmp_path), f"{tmp_path}/out"
        labelled_df = streams.stream_label_join(spark, *dirs, within_days=15)
        return sorted((row.request_id, row.outcome_id) for row in labelled_df.collect())

    requests = (
        {"request_id": month, "observed_at": datetime(2025, month, 10)}
        for month in range(1, 13)
    )
    append_parquet_file(
        tmp_path,
        "live_rows",
        [{"employee_number": 1, **request} for request in requests],
    )
    assert process_outcomes(5) == [(5, 5)]
    with unreadable(tmp_path.glob("out/requests/month=2025-0[2-9]-01/*.parquet")):
        assert process_outcomes(1, 12) == [(1, 1), (5, 5), (12, 12)]


def day(offset):
    return datetime(2025, 1, 1) + timedelta(days=offset)


def add_requests(data_dir, rows):
    columns = ("request_id", "employee_number", "observed_at")
    append_parquet_file(
        data_dir, "live_rows", [dict(zip(columns, row)) for row in rows]
    )


def add_outcomes(data_dir, rows):
    columns = ("outcome_id", "employee_number", "known_at", "attrition")
    append_parquet_file(data_dir, "outcomes", [dict(zip(columns, row)) for row in rows])


@pytest.mark.parametrize(("listed_people", "spread_rows"), [(200, 62), (1, 262)])
def test_only_hot_keys_need_extra_passes_unless_over_pushdown_limit(
    spark, as_if_huge, tmp_path, monkeypatch, listed_people, spread_rows
):
    def checkpoint_and_count(df):
        df = checkpointed(df)
        row_counts.append(df.count())
        return df

    row_counts = []
    monkeypatch.setattr(ordered, "checkpointed", checkpoint_and_count)
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", listed_people)
    cold_key_rows = [(i, i, day(i)) for i in range(100, 200)]
    hot_key_rows = [(i, 1, day(10 * i)) for i in range(30)]
    duplicates = [(50, 2, day(0))] * 60
    add_requests(tmp_path, cold_key_rows + hot_key_rows + duplicates)
    add_outcomes(
        tmp_path, [(*row, "Yes") for row in cold_key_rows + hot_key_rows + duplicates]
    )
    labelled_df = streams.stream_label_join(spark, str(tmp_path))
    assert_same_rows(
        labelled_df, run_duckdb_query(tmp_path, streams_sql.STREAM_LABEL_JOIN)
    )
    assert row_counts == [spread_rows]


def test_one_label_per_request_with_nulls_duplicates_and_reused_ids(spark, tmp_path):
    def run_label_join():
        return sorted(
            streams.stream_label_join(spark, str(tmp_path), f"{tmp_path}/out").collect()
        )

    duplicates = [(1, 1, day(0))] * 2
    reused_id_rows = [(2, 2, day(0)), (2, 3, day(0))]
    add_requests(
        tmp_path, [*duplicates, *reused_id_rows, (3, None, day(0)), (4, 1, None)]
    )
    valid_outcomes = [(1, 1, day(5), "Yes"), (2, 2, day(6), "Yes"), (3, 3, day(7), "")]
    invalid_outcomes = [
        (4, None, day(8), "No"),
        (5, 1, None, "No"),
        (6, 1, day(9), None),
    ]
    add_outcomes(tmp_path, valid_outcomes * 2 + invalid_outcomes)
    assert run_label_join() == [(1, 1, 1, 1), (2, 3, 3, 0)]

    add_requests(tmp_path, [])
    add_outcomes(
        tmp_path, [*valid_outcomes, (7, 1, day(120), "No"), (8, 1, day(121), "Yes")]
    )
    assert run_label_join() == [(1, 1, 7, 0), (2, 3, 3, 0)]


def add_predictions(data_dir, rows):
    columns = ("prediction_id", "run_id", "y_true", "y_pred")
    append_parquet_file(
        data_dir, "predictions", [dict(zip(columns, row)) for row in rows]
    )


def test_predictions_are_sorted_by_run_and_class_before_shuffle(spark, tmp_path):
    rows = [(i, f"run {i % 5}", i % 2, int(i % 3 == 0)) for i in range(60)]
    add_predictions(tmp_path, rows * 2)
    with patch.object(
        metrics, "confusion_counts", wraps=metrics.confusion_counts
    ) as counts_spy:
        streams.stream_run_metrics(spark, str(tmp_path))
    stream_df = counts_spy.call_args.args[0]
    received_rows = []
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        runner.for_each_batch(
            stream_df,
            lambda batch_df: received_rows.extend(batch_df.collect()),
            str(tmp_path),
        )
    assert received_rows == sorted(rows, key=lambda row: row[1:])


def test_counts_first_valid_row_for_duplicate_or_null_id(spark, tmp_path):
    def compute_confusion_counts():
        metrics_df = streams.stream_run_metrics(spark, str(tmp_path), f"{tmp_path}/out")
        return {
            row.run_id: (row.tp, row.fp, row.fn, row.tn) for row in metrics_df.collect()
        }

    reused_id_rows = [(1, "b", 1, 1), (1, "a", 0, 0), (2, "b", None, 1), (2, "b", 0, 1)]
    edge_cases = [(None, "", 1, 0), (None, "", 0, 0), (3, None, 0, 0), (4, "c", 2, 1)]
    expected = {"b": (1, 1, 0, 0), "": (0, 0, 1, 0), None: (0, 0, 0, 1)}
    for batch in (
        reused_id_rows + edge_cases,
        [],
        edge_cases[::-1] + reused_id_rows[::-1],
    ):
        add_predictions(tmp_path, batch)
        assert compute_confusion_counts() == expected
