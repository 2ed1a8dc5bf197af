import pytest

from tabwarden.operators import quality
from tabwarden.plans import profiling, profiling_sql
from tabwarden.sources.published import read_published
from tabwarden.spec import DatasetSpec
from tests.made_up import NAN
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    run_duckdb_query,
    column,
    settings,
    read_input_records,
)

SPEC = DatasetSpec(
    "people",
    "left",
    ("age",),
    (),
    expected_columns=("age", "left"),
    target_values=("Yes", "No"),
    ranges={"age": (18, 60)},
)


def test_validate_reports_first_failed_check(table):
    empty_df = table("a int", [])
    for required, target, message in [
        (["a", "b", "c"], "t", "columns: b, c"),
        (["a"], "t", "target column t"),
        (["a"], "a", "no rows"),
    ]:
        with pytest.raises(ValueError, match=message):
            quality.validate(empty_df, required, target)


@pytest.mark.parametrize(
    ("columns", "rows", "failed"),
    [
        ("age double, left string", [(18.0, "Yes"), (60.0, "No"), (NAN, None)], []),
        ("age double, left string", [(18.0, "No")], ["allowed_values"]),
        ("age double, left string", [(60.5, "No"), (20.0, "Yes")], ["range"]),
        ("left string", ["Yes", "No", "no"], ["allowed_values", "present", "range"]),
    ],
)
def test_acceptance_checks(table, columns, rows, failed):
    checks = quality.run_acceptance_checks(table(columns, rows), SPEC).collect()
    assert sorted(check.check_name for check in checks if not check.passed) == failed
    assert {check.accepted for check in checks} == {not failed}


def test_fingerprint_changes_with_content(table):
    first = ("a", "b", 1.0, None)
    second = ("c", None, 2.0, 3.0)
    datasets = [
        [first, second],
        [first],
        [first, second, second],
        [first, second, second, second],
        [("b", "a", 1.0, None), second],
        [("a", "b", None, 1.0), second],
        [("a", "b", 2.0, None), ("c", None, 1.0, 3.0)],
        [("ab", "", 1.0, None), second],
        [first, (None, "c", 2.0, 3.0)],
        [first, ("c", "", 2.0, 3.0)],
        [first, ("C", None, 2.0, 3.0)],
        [],
    ]
    schema = "a string, b string, x double, y double"
    versions = {
        quality.fingerprint(table(schema, rows)).first().data_version
        for rows in datasets
    }
    assert len(versions) == len(datasets)


def test_fingerprint_ignores_row_order_and_file_layout(spark, awkward_dir, tmp_path):
    rows = read_input_records(awkward_dir, "staff")
    append_parquet_file(tmp_path, "staff", rows[::-1])
    fingerprint = profiling.table_fingerprint(spark, awkward_dir).first()
    assert fingerprint == profiling.table_fingerprint(spark, str(tmp_path)).first()
    assert (fingerprint.n_rows, fingerprint.n_columns) == (len(rows), 35)


@pytest.mark.parametrize("limit", ["100", "5"], ids=["by list", "by join"])
def test_quarantine_preserves_all_rows(spark, awkward_dir, as_if_huge, tmp_path, limit):
    expected = run_duckdb_query(awkward_dir, profiling_sql.QUARANTINE_LIVE_ROWS)
    with settings(spark, {"spark.tabwarden.listedCategories": limit}):
        violations_df = profiling.quarantine_live_rows(
            spark, awkward_dir, str(tmp_path)
        )
    assert_same_rows(violations_df, expected)

    output_df = read_published(spark, f"{tmp_path}/rows")
    quarantined_ids = set(
        column(output_df.filter("status = 'quarantined'"), "request_id")
    )
    assert quarantined_ids == {row["request_id"] for row in expected}
    assert output_df.count() == len(read_input_records(awkward_dir, "live_rows"))


@pytest.mark.parametrize("ignored", [(), ("age",)])
def test_quality_scan_data_version_matches_fingerprint(spark, awkward_dir, ignored):
    df = spark.read.parquet(f"{awkward_dir}/staff.parquet")
    result = quality.compute_quality_and_version(df, ignored).first()
    assert result.data_version == quality.fingerprint(df).first().data_version
