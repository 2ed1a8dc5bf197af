"""Tests for physical plan properties that affect scalability but are not visible in job output."""

import re

import pytest

from tabwarden.plans import cleaning, evaluation, features, history, profiling
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "job",
    [
        cleaning.fill_median_and_mode,
        cleaning.scale_z_score,
        cleaning.fill_trim_scale,
        features.balanced_class_weights,
    ],
)
def test_cleaning_does_not_shuffle(spark, awkward_dir, job):
    assert "Exchange" not in get_executed_plan(job(spark, awkward_dir))


def test_outlier_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_executed_plan(cleaning.remove_outliers_iqr(spark, awkward_dir))
    assert "GreaterThanOrEqual(monthly_income" in plan


def test_unused_columns_are_pruned(spark, awkward_dir):
    plan = get_executed_plan(evaluation.calibration_bins(spark, awkward_dir))
    assert "ReadSchema: struct<run_id:string,y_true:int,y_prob:double>" in plan


def test_top_runs_are_pruned_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(history.top_runs_with_metrics(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "job", [profiling.feed_health_by_month, profiling.category_profile]
)
def test_exploded_values_are_aggregated_before_shuffle(
    spark, awkward_dir, as_if_huge, job
):
    plan = get_executed_plan(job(spark, awkward_dir))
    nodes = re.findall(r"Exchange|HashAggregate|Generate posexplode\(array", plan)
    consumers = {
        parent
        for parent, child in zip(nodes, nodes[1:])
        if child.startswith("Generate")
    }
    assert consumers == {"HashAggregate"}
