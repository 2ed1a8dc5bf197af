import pytest

from tabwarden.plans import history, history_sql
from tabwarden.sources.tables import read_table
from tabwarden.streaming.scoreboards import current_metrics_table
from tabwarden.tracking.requests import RequestLog
from tests.made_up import START
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    run_duckdb_query,
    column,
    stopped_at,
)


def request(submission_id, config_json, data_path="raw/staff.csv", notes=None):
    return {
        "submission_id": submission_id,
        "experiment_id": submission_id % 2,
        "submitted_at": START,
        "data_path": data_path,
        "config_json": config_json,
        "sidecar": notes
        and [note and {"file_name": note[0], "md5": note[1]} for note in notes],
    }


def test_requests_are_logged_once_with_their_data_version(spark, tmp_path):
    # The checksums are dummy values, and the third request's JSON is intentionally truncated.
    sidecar = [None, ("Staff.csv", "aa"), ("staff.csv", ""), ("staff.csv", None)]
    requests = [
        request(
            1,
            '{"m": {"f1": 0.30}, "data_version": "x"}',
            notes=[*sidecar, ("staff.csv", "bb")],
        ),
        request(2, "{}", "staff.csv", sidecar),
        request(3, '{"cut": '),
    ]
    output_dir = f"{tmp_path}/out"
    append_parquet_file(tmp_path, "run_requests", requests * 2)
    history.log_run_requests(spark, str(tmp_path), output_dir)
    append_parquet_file(
        tmp_path, "run_requests", [request(4, '{"C": [1]}', "a/"), request(5, None)]
    )
    assert sorted(
        history.log_run_requests(spark, str(tmp_path), output_dir).collect()
    ) == [
        (1, 1, "data_version", "bb"),
        (1, 1, "data_version_source", "dvc_md5"),
        (1, 1, "m.f1", "0.30"),
        (2, 0, "data_version", "staff.csv"),
        (2, 0, "data_version_source", "file_name"),
        (4, 0, "C", "[1]"),
        (4, 0, "data_version", ""),
        (4, 0, "data_version_source", "file_name"),
    ]
    unreadable_df = RequestLog(spark, f"{output_dir}/request_log").unreadable()
    assert sorted(column(unreadable_df, "submission_id")) == [3, 5]


def test_upsert_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_dir, tmp_path
):
    metrics_df = read_table(spark, awkward_dir, "run_metrics")
    table = current_metrics_table(spark, f"{tmp_path}/current")
    for minute in (1, 2, 0, 1):
        table.merge(metrics_df.filter(f"minute(logged_at) = {minute}"))
    with stopped_at("/current/"):
        table.merge(metrics_df.withColumn("metric_value", metrics_df.metric_value + 1))
    assert_same_rows(
        table.read(), run_duckdb_query(awkward_dir, history_sql.UPSERT_RUN_METRICS)
    )


def test_analyze_single_experiment_with_custom_metric(spark, awkward_dir):
    report_df = history.analyze_experiments(
        spark, awkward_dir, "Busy", "accuracy", top_n=2
    )
    assert set(column(report_df, "experiment_name")) == {"Busy"}
    assert report_df.filter("report_section = 'top' AND best_accuracy > 0").count() == 2


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"top_n": 0}, "at least 1"),
        ({"experiment_name": "BUSY"}, "Available: 'Busy', 'busy'"),
        ({"experiment_name": "never finished"}, "no finished run"),
        ({"experiment_name": "no f1"}, "none of its finished runs logged"),
        ({"experiment_name": "only NaN"}, "only as null or NaN"),
    ],
)
def test_analyze_experiments_raises_descriptive_errors(
    spark, awkward_dir, options, message
):
    with pytest.raises(ValueError, match=message):
        history.analyze_experiments(spark, awkward_dir, **options)
