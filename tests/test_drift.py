import json
import math
from collections import Counter
from datetime import datetime

import pytest

from tabwarden.attrition import SIMULATED_SHIFTS, STAFF
from tabwarden.drift import categorical, numeric, report
from tabwarden.drift.shifts import AddNoise, Multiply, Overwrite, apply_shifts
from tabwarden.plans import monitoring, monitoring_sql
from tests.support import append_parquet_file, run_duckdb_query, read_input_records


def test_numeric_metrics_on_shifted_sample(table):
    samples = table("x int", [1, 2, 3, 4]), table("x double", [3.0, 4.0, 5.0, 6.0])
    assert numeric.kolmogorov_smirnov(*samples, ["x"]).first().statistic == 0.5
    assert numeric.wasserstein(*samples, ["x"]).first().distance == 2.0


def test_categorical_metrics_on_disjoint_values(table):
    samples = table("x string", ["a"] * 4), table("x string", ["b"] * 6)
    assert categorical.chi_square(*samples, ["x"]).first().statistic == pytest.approx(
        10
    )
    distance = categorical.jensen_shannon(*samples, ["x"]).first().distance
    assert distance == pytest.approx(math.sqrt(math.log(2)))


def test_no_drift_between_identical_tables(spark):
    df = spark.range(60).selectExpr(*(f"id % 7 AS {test}" for test in report.TESTS))
    results = report.drift_report(
        df, df, {test: test for test in report.TESTS}
    ).collect()
    assert [(row.statistic, row.drifted) for row in results] == [(0.0, False)] * len(
        report.TESTS
    )


@pytest.mark.parametrize(("drifted", "exit_code"), [(3, 0), (4, 1)])
def test_gate_fails_only_above_max_drift_share(spark, drifted, exit_code):
    report_df = spark.range(20).selectExpr(f"id < {drifted} AS drifted")
    assert report.with_drift_gate(report_df, 0.15).first().exit_code == exit_code


@pytest.mark.parametrize(
    ("is_numeric", "n_distinct", "n_reference", "test"),
    [
        (True, 6, 1000, "ks"),
        (True, 6, 1001, "wasserstein"),
        (True, 5, 1000, "chi_square"),
        (False, 50, 1000, "chi_square"),
        (False, 2, 1000, "z_test"),
        (False, 2, 1001, "jensen_shannon"),
    ],
)
def test_drift_test_selection(is_numeric, n_distinct, n_reference, test):
    assert report.choose_test(is_numeric, n_distinct, n_reference) == test


def test_auto_method_report_matches_individual_tests(spark, learnable_dir):
    results = monitoring.drift_report_auto_method(spark, learnable_dir).collect()
    assert sorted(row.feature for row in results) == sorted(STAFF.features)
    for test, query, metric in [
        ("wasserstein", monitoring_sql.DRIFT_WASSERSTEIN, "normed_distance"),
        ("jensen_shannon", monitoring_sql.DRIFT_JENSEN_SHANNON, "distance"),
    ]:
        expected = {
            row["feature"]: row[metric]
            for row in run_duckdb_query(learnable_dir, query)
        }
        actual = {
            row.feature: row.statistic for row in results if row.test_name == test
        }
        assert len(actual) > 10
        assert actual == pytest.approx(
            {feature: expected[feature] for feature in actual}
        )


def test_shifts_are_exact_bounded_and_deterministic(spark):
    nullable_km_expr = "if(id = 0, NULL, 1D) AS km"
    df = spark.range(1001).selectExpr("id", "100D AS pay", nullable_km_expr, "0 AS age")
    shifts = {
        "pay": Multiply(1.15, 1.45),
        "km": AddNoise(mean=0, deviation=2, at_least=1),
        "age": Overwrite(0.2, range(45, 61)),
        "absent": Multiply(1, 2),
    }
    shifted = sorted(apply_shifts(df, shifts, ["id"], seed=3).collect())
    assert (
        sorted(apply_shifts(df.repartition(5), shifts, ["id"], seed=3).collect())
        == shifted
    )
    _, pay, km, age = zip(*shifted)
    assert (min(pay), max(pay)) == pytest.approx((115, 145), abs=0.3)
    assert km[0] is None and min(km[1:]) == 1 and max(km[1:]) > 5
    assert age.count(0) == 801 and set(age) == {0, *range(45, 61)}


def test_simulated_batch_differs_only_in_shifted_columns(spark, awkward_dir):
    rows = read_input_records(awkward_dir, "staff")
    originals = {row["employee_number"]: row for row in rows}
    batch = monitoring.simulate_production_batch(spark, awkward_dir).collect()
    change_counts = Counter(
        name
        for row in batch
        for name, value in originals[row.employee_number].items()
        if value is not None and value == value and value != row[name]
    )
    assert len(batch) == math.ceil(len(rows) / 5)
    assert set(change_counts) == set(SIMULATED_SHIFTS)
    assert change_counts["age"] <= len(batch) // 5


def test_holdout_monitoring_detects_shifts_and_writes_report(
    spark, learnable_dir, tmp_path
):
    staff_df = spark.read.parquet(f"{learnable_dir}/staff.parquet")
    replicated_df = staff_df.selectExpr("*", "explode(sequence(1, 10)) AS copy").drop(
        "copy"
    )
    replicated_df.write.parquet(f"{tmp_path}/staff.parquet")
    results = monitoring.monitor_holdout_drift(
        spark, str(tmp_path), f"{tmp_path}/report", spec=STAFF.without(["gender"])
    ).collect()

    drifted = {row.feature for row in results if row.drifted}
    assert drifted >= set(SIMULATED_SHIFTS) and len(drifted) <= 8
    assert len(results) == 32
    summary = {
        (r.reference_rows, r.production_rows, r.drift_share, r.exit_code)
        for r in results
    }
    assert summary == {(8168, 2042, len(drifted) / 32, 1)}

    top_rows = json.loads((tmp_path / "report/report.json").read_text())[: len(drifted)]
    assert {row["feature"] for row in top_rows} == drifted
    assert [row["p_value"] for row in top_rows] == sorted(
        row["p_value"] for row in top_rows
    )
    assert "Drift gate failed" in (tmp_path / "report/report.html").read_text()


@pytest.mark.parametrize("kind", [STAFF.numeric, STAFF.categorical])
def test_supports_numeric_only_and_categorical_only_datasets(spark, awkward_dir, kind):
    report_df = monitoring.monitor_live_drift(
        spark, awkward_dir, spec=STAFF.without(kind)
    )
    assert report_df.count() == len(STAFF.features) - len(kind)


def test_rejects_input_with_missing_feature_column(spark, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/staff.parquet").drop("age").write.parquet(
        f"{tmp_path}/rows"
    )
    with pytest.raises(ValueError, match="lacks the columns: age"):
        monitoring.monitor_live_drift(
            spark, awkward_dir, production_path=f"{tmp_path}/rows"
        )


def test_min_effect_ignores_small_but_significant_shifts(spark):
    reference = spark.range(100_000).selectExpr("id AS x", "id % 2 AS c")
    production = reference.selectExpr(
        "*", "explode(array(2, 30)) AS percent"
    ).selectExpr(
        "percent", "x + 1000 * percent AS x", "if(x % 100 < percent, 0, c) AS c"
    )

    def get_drift_counts(min_effect):
        tests = {"x": "ks", "c": "chi_square"}
        samples = reference, production
        gate_df = report.gate_by_group(
            *samples, tests, ["percent"], min_effect=min_effect
        )
        return dict(gate_df.select("percent", "drift_count").collect())

    assert (get_drift_counts(0.0), get_drift_counts(0.1)) == (
        {2: 2, 30: 2},
        {2: 0, 30: 2},
    )


def test_external_reports_yield_ranked_checks_and_consecutive_drift(spark, tmp_path):
    def make_snapshot(day, **scores):
        checks = [
            dict(check_type="value_drift", feature=f, score=s)
            for f, s in scores.items()
        ]
        return dict(
            snapshot_id=day, run_id="r", taken_at=datetime(2025, 1, day), checks=checks
        )

    reports = [
        make_snapshot(1, age=0.2, pay=0.01),
        make_snapshot(2, age=0.01, pay=0.01),
        make_snapshot(3, age=0.02, pay=math.nan),
        make_snapshot(4, age=0.05, pay=0.03, rate=0.051),
    ]
    append_parquet_file(tmp_path, "drift_snapshots", reports + reports[-1:])
    drifted_df = monitoring.list_drifted_checks(spark, str(tmp_path)).filter(
        "snapshot_id = 4"
    )
    assert sorted(
        drifted_df.select("place", "feature", "score", "threshold").collect()
    ) == [
        (1, "pay", 0.03, 0.05),
        (2, "age", 0.05, 0.05),
    ]
    assert monitoring.persistent_drift(spark, str(tmp_path)).collect() == [
        ("r", "age", 3, 2)
    ]
