from dataclasses import replace
from datetime import date

import pytest

from tabwarden.attrition import STAFF, SUITE
from tabwarden.models.retraining import TimeSplit
from tabwarden.models.upkeep import RetrainingPolicy, train_initial_model
from tabwarden.plans import serving
from tabwarden.sources.published import VersionedFolder
from tabwarden.sources.tables import read_dataset
from tests.support import (
    pairwise_roc_auc,
    column,
    get_executed_plan,
    read_input_records,
    make_suite_with_min_accuracy,
)


@pytest.fixture(scope="module")
def scores(spark, learnable_dir, model_path):
    scored_rows = serving.score_live_rows(
        spark, learnable_dir, model_path=model_path
    ).collect()
    assert sorted(row.request_id for row in scored_rows) == list(range(1600))
    return {row.request_id: row for row in scored_rows}


def test_monthly_quality_matches_reference_calculation(
    spark, learnable_dir, model_path, scores
):
    outcomes = {
        row["outcome_id"]: row["attrition"]
        for row in read_input_records(learnable_dir, "outcomes")
    }
    requests_by_month = {}
    for row in read_input_records(learnable_dir, "live_rows"):
        if row["observed_at"] and outcomes[row["request_id"]]:
            requests_by_month.setdefault(row["observed_at"].month, set()).add(
                row["request_id"]
            )

    monthly_metrics = serving.live_model_quality(
        spark, learnable_dir, model_path
    ).collect()
    assert len(monthly_metrics) == len(requests_by_month)
    for month in monthly_metrics:
        requests = requests_by_month[month.month_start.month]
        labels = [int(outcomes[request] == "Yes") for request in requests]
        n_correct = sum(
            scores[request].prediction == label
            for request, label in zip(requests, labels)
        )
        expected_auc = pairwise_roc_auc(
            labels, [scores[request].probability for request in requests]
        )
        assert (month.n_labelled, month.n_positive) == (len(labels), sum(labels))
        assert month.accuracy == pytest.approx(n_correct / len(labels), abs=5.1e-5)
        assert month.auc_roc == pytest.approx(expected_auc, abs=5.1e-5)
    assert min(monthly_metrics).auc_roc > 0.85


def test_scores_drift_only_when_model_features_shift(
    spark, learnable_dir, model_path, tmp_path
):
    staff_df = spark.read.parquet(f"{learnable_dir}/staff.parquet")
    staff_df.write.parquet(f"{tmp_path}/staff.parquet")
    live_df = staff_df.selectExpr("*", "explode(array(1, 2)) AS month").selectExpr(
        "* EXCEPT (over_time, gender)",
        "make_timestamp_ntz(2025, month, 1, 0, 0, 0) AS observed_at",
        "if(month = 1, 'new', gender) AS gender",
        "if(month = 2, 'Yes', over_time) AS over_time",
    )
    live_df.write.parquet(f"{tmp_path}/live_rows.parquet")
    drift_results = sorted(
        serving.score_drift_by_month(spark, str(tmp_path), model_path).collect()
    )
    assert [(row.statistic > 0, row.drifted) for row in drift_results] == [
        (False, False),
        (True, True),
    ]


def test_drift_impact_reflects_model_feature_effects(
    spark, learnable_dir, model_path, scores
):
    impact_df = serving.drift_impact_on_scores(
        spark, learnable_dir, model_path=model_path
    )
    scenarios = {row.shifted: row for row in impact_df.collect()}
    baseline_mean = sum(row.probability for row in scores.values()) / len(scores)
    assert (scenarios["none"].mean_probability, scenarios["none"].n_flipped) == (
        pytest.approx(baseline_mean),
        0,
    )
    assert (
        scenarios["age"].mean_probability
        < baseline_mean
        < scenarios["over_time"].mean_probability
    )
    assert scenarios["over_time"].n_flipped > scenarios["department"].n_flipped
    assert {row.n_rows for row in scenarios.values()} == {len(scores)}


def test_time_split_has_no_key_leakage_between_train_and_test(table):
    employee_months = [(1, 1), (2, 1), (3, 2), (2, 3), (4, 5)]
    rows = [(employee, date(2025, month, 1)) for employee, month in employee_months]
    split = TimeSplit.of(table("employee_number int, month_start date", rows), STAFF, 3)
    assert sorted(column(split.test, "employee_number")) == [2, 4]
    assert sorted(column(split.earlier, "employee_number")) == [1, 3]


def test_retraining_improves_auc_after_drift(spark, learnable_dir):
    current, retrained = serving.retrain_and_compare(spark, learnable_dir).collect()
    assert (
        current.train_size
        == len(read_input_records(learnable_dir, "staff"))
        < retrained.train_size
    )
    assert current.test_size == retrained.test_size
    assert retrained.auc_roc > current.auc_roc + 0.05


@pytest.mark.parametrize(
    ("months", "trigger"),
    [
        ([(50, True, 50, True)] * 2, None),
        ([(50, True, 50, True)] * 3 + [(50, False, 50, True)], None),
        ([(50, True, 50, True)] * 3 + [(1, False, 0, None)], "persistent_drift"),
        ([(50, False, 50, False)] * 3 + [(50, False, 0, None)], "falling_quality"),
    ],
)
def test_retraining_triggers_only_on_persistent_signal(table, months, trigger):
    monitoring_df = table(
        "n_rows int, breached boolean, n_labelled int, passed boolean", months
    )
    assert RetrainingPolicy().trigger(monitoring_df.collect()) == trigger


def test_better_challenger_is_promoted_without_refitting(
    spark, learnable_dir, tmp_path
):
    def run_retraining(suite, **policy):
        job = serving.retrain_on_persistent_drift
        return job(spark, learnable_dir, str(tmp_path), suite=suite, **policy).collect()

    def count_logged_models():
        return len(list((tmp_path / "run_log/models").iterdir()))

    below_margin = run_retraining(make_suite_with_min_accuracy(0.7), allowed_loss=-0.5)
    assert (
        len(below_margin) == 8
        and not below_margin[0].replaced
        and count_logged_models() == 2
    )

    failed_gate = run_retraining(SUITE)
    assert failed_gate[0].trigger == "falling_quality" and count_logged_models() == 3
    assert (
        failed_gate[0].challenger_score > failed_gate[0].served_score
        and not failed_gate[0].replaced
    )
    assert not (tmp_path / "training_rows").exists()

    assert (
        run_retraining(make_suite_with_min_accuracy(0.7))[0].replaced
        and count_logged_models() == 3
    )
    after_promotion = run_retraining(make_suite_with_min_accuracy(0.7), min_rows=10**6)
    assert [month.month_start.month for month in after_promotion] == [6, 7, 8]
    assert (
        after_promotion[-1].f1 > failed_gate[-1].f1 and not after_promotion[0].replaced
    )
    assert failed_gate[0].drift_counts and not after_promotion[0].drift_counts
    assert len(VersionedFolder(spark, f"{tmp_path}/model").versions()) == 2


def test_initial_model_failing_quality_gate_is_not_served(
    spark, learnable_dir, tmp_path
):
    (trial,) = make_suite_with_min_accuracy(1.0).trials("release")
    staff_df = read_dataset(spark, learnable_dir, STAFF)
    assert [
        train_initial_model(trial, staff_df, str(tmp_path))[1] for _ in range(2)
    ] == [False, False]
    assert VersionedFolder(spark, f"{tmp_path}/model").is_empty()
    assert len(list((tmp_path / "run_log/models").iterdir())) == 1


def test_scores_include_configured_dataset_key(
    spark, learnable_dir, model_path, tmp_path
):
    live_df = spark.read.parquet(f"{learnable_dir}/live_rows.parquet")
    renamed_df = live_df.withColumnRenamed("employee_number", "badge")
    renamed_df.write.parquet(f"{tmp_path}/live_rows.parquet")
    suite = replace(SUITE, dataset={**SUITE.dataset, "key": ["badge"]})
    scored_df = serving.score_live_rows(
        spark, str(tmp_path), model_path=model_path, suite=suite
    )
    assert scored_df.columns == ["request_id", "badge", "probability", "prediction"]


def test_extended_training_set_does_not_recompute_join(table):
    rows = [(1, date(2025, 1, 1)), (2, date(2025, 1, 1)), (2, date(2025, 5, 1))]
    split = TimeSplit.of(table("employee_number int, month_start date", rows), STAFF, 3)
    extended_df = split.extend(table("employee_number int", [7]))
    assert "Join" not in get_executed_plan(extended_df)
    assert sorted(column(extended_df, "employee_number")) == [1, 7]
