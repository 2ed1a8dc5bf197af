"""Test that approximate jobs stay within their error bounds, even on tied or clustered values."""

import numpy as np
import pytest

from tabwarden.attrition import STAFF
from tabwarden.drift.numeric import approximate_kolmogorov_smirnov
from tabwarden.plans import cleaning, evaluation, evaluation_sql, monitoring, profiling
from tests.support import run_duckdb_query, settings, read_input_records


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def present(rows, name):
    values = np.array([row[name] for row in rows], float)
    return np.sort(values[~np.isnan(values)])


def assert_near_quantile(estimate, values, p):
    assert values[0] <= estimate <= values[-1]
    assert (values < estimate).sum() <= (p + cleaning.RANK_ERROR) * len(values) + 1
    assert (values <= estimate).sum() >= (p - cleaning.RANK_ERROR) * len(values) - 1


def test_approx_numeric_profile(spark, data_dir):
    rows = read_input_records(data_dir, "live_rows")
    profile = profiling.approx_numeric_profile(spark, data_dir).collect()
    assert [stats.feature for stats in profile] == STAFF.numeric
    for stats in profile:
        values = present(rows, stats.feature)
        assert (stats.n_values, stats.n_missing) == (
            len(values),
            len(rows) - len(values),
        )
        assert stats.n_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)
        if not len(values):
            assert {
                stats.min_value,
                stats.q1,
                stats.median_value,
                stats.q3,
                stats.max_value,
            } == {None}
            continue
        assert (stats.min_value, stats.max_value) == (values[0], values[-1])
        for estimate, p in [
            (stats.q1, 0.25),
            (stats.median_value, 0.5),
            (stats.q3, 0.75),
        ]:
            assert_near_quantile(estimate, values, p)


def test_approx_fill_median(spark, data_dir):
    rows = sorted(
        read_input_records(data_dir, "staff"), key=lambda row: row["employee_number"]
    )
    filled = (
        cleaning.approx_fill_median(spark, data_dir)
        .orderBy("employee_number")
        .collect()
    )
    before, after = (
        np.array([[row[name] for name in STAFF.numeric] for row in table], float)
        for table in (rows, filled)
    )
    is_missing = np.isnan(before)
    assert (before[~is_missing] == after[~is_missing]).all()
    assert [row.n_filled for row in filled] == list(is_missing.sum(axis=1))
    for i, name in enumerate(STAFF.numeric):
        if is_missing[:, i].any() and not is_missing[:, i].all():
            (fill_value,) = set(after[is_missing[:, i], i])
            assert_near_quantile(fill_value, present(rows, name), 0.5)


def test_approx_remove_outliers(spark, data_dir):
    values = present(read_input_records(data_dir, "live_rows"), "monthly_income")
    result = cleaning.approx_remove_outliers(spark, data_dir).collect()
    ((q1, q3),) = {(row.q1, row.q3) for row in result}
    assert_near_quantile(q1, values, 0.25)
    assert_near_quantile(q3, values, 0.75)
    inliers = [
        value
        for value in values
        if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
    ]
    assert sorted(row.monthly_income for row in result) == inliers


@pytest.mark.parametrize("broadcast_limit", ["10000", "0"])
def test_approx_auc_by_run(spark, data_dir, broadcast_limit):
    exact = {
        row["run_id"]: row
        for row in run_duckdb_query(data_dir, evaluation_sql.AUC_BY_RUN)
    }
    with settings(spark, {"spark.tabwarden.broadcastRows": broadcast_limit}):
        estimates = evaluation.approx_auc_by_run(spark, data_dir).collect()
    assert sorted(row.run_id for row in estimates) == sorted(exact)
    for run_id, n_positive, n_negative, auc in estimates:
        expected = exact[run_id]
        assert (n_positive, n_negative) == (
            expected["n_positive"],
            expected["n_negative"],
        )
        assert auc == pytest.approx(expected["auc_exact"], abs=0.005)


def test_approx_ks_detects_shift_within_single_bucket(spark):
    reference = spark.range(100).selectExpr("1e6 + 1 + id / 100 AS x")
    production = spark.range(100).selectExpr("1e6 + 1.5 + id / 100 AS x")
    estimate = approximate_kolmogorov_smirnov(
        reference, production, ["x"], (), tolerance=0.005
    )
    assert estimate.first().statistic == pytest.approx(0.5, abs=0.005)


def test_approx_drift_ks(spark, data_dir):
    staff = read_input_records(data_dir, "staff")
    rows_by_month = {}
    for row in read_input_records(data_dir, "live_rows"):
        if row["observed_at"]:
            rows_by_month.setdefault(
                row["observed_at"].date().replace(day=1), []
            ).append(row)
    estimates = monitoring.approx_drift_ks(spark, data_dir).collect()
    assert len(estimates) == len(rows_by_month) * len(STAFF.numeric)
    for month_start, feature, *sizes, statistic in estimates:
        samples = present(staff, feature), present(rows_by_month[month_start], feature)
        assert sizes == [len(sample) for sample in samples]
        if all(sizes):
            ref_cdf, prod_cdf = (
                np.searchsorted(s, np.hstack(samples), "right") / len(s)
                for s in samples
            )
            assert statistic == pytest.approx(
                np.abs(ref_cdf - prod_cdf).max(), abs=0.005
            )
        else:
            assert statistic is None
