import math
from dataclasses import replace
from unittest.mock import PropertyMock, patch

import numpy as np
import pytest
from pyspark import SparkContext

from tabwarden.attrition import STAFF, SUITE
from tabwarden.models.estimators import resolve_settings, build_estimator
from tabwarden.models.training import (
    TrainingData,
    count_unexpected_targets,
    validate_and_complete_spec,
    split_for_training,
)
from tabwarden.sources.tables import read_dataset
from tabwarden.spec import DatasetSpec
from tests.support import column, get_executed_plan, settings


def minimise_objective(x, y, c, l1):
    """Minimise by Newton steps, each solved by coordinate descent. Column 0 is the intercept."""
    weights = np.zeros(x.shape[1])
    penalty_mask = np.arange(x.shape[1]) > 0
    x = x - x.mean(axis=0) * penalty_mask
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = c * (x.T * p * (1 - p)) @ x
        newton_rhs = hessian @ weights - c * x.T @ (p - y)
        for j in list(range(x.shape[1])) * 30:
            partial_residual = (
                newton_rhs[j] - hessian[j] @ weights + hessian[j, j] * weights[j]
            )
            soft_thresholded = np.sign(partial_residual) * max(
                abs(partial_residual) - l1 * penalty_mask[j], 0
            )
            weights[j] = soft_thresholded / (
                hessian[j, j] + (1 - l1) * penalty_mask[j] + 1e-12
            )
    return objective(x, y, c, l1, weights)


def objective(x, y, c, l1, weights):
    loss = np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
    return c * loss + (
        np.abs(weights[1:]).sum() if l1 else weights[1:] @ weights[1:] / 2
    )


def test_statistics_from_train_excludes_test_rows(spark):
    df = spark.range(40).selectExpr("id", "id % 2 AS y", "id * id AS x", "id AS badge")
    spec = DatasetSpec("rows", "y", ("x",), ("badge",), positive_value=1, key=("id",))
    data = split_for_training(df, spec, statistics_from_train=True)
    train_ids = sorted(column(data.train, "id"))
    assert data.preparation.vocabulary.listed["badge"] == list(map(str, train_ids))
    assert data.preparation.medians["x"] == np.median(np.square(train_ids))


def test_undeclared_columns_are_inferred_as_features_by_type(table):
    df = table(
        "id int, y string, x int, extra double, note string", [(1, "Yes", 1, 1.0, "a")]
    )
    spec = validate_and_complete_spec(
        df, DatasetSpec("rows", "y", (), ("x",), features_to_drop=("id",))
    )
    assert (spec.numeric, spec.categorical) == (["extra"], ["x", "note"])


def test_rejects_feature_colliding_with_label_column(table):
    df = table("y string, label string", [("Yes", "premium")])
    with pytest.raises(ValueError, match="Rename label"):
        validate_and_complete_spec(df, DatasetSpec("rows", "y", (), ()))


def test_estimator_uses_only_settings_for_its_model_type(spark):
    model_settings = {
        **SUITE.trial("RF", "deep_trees").settings,
        "C": 4.0,
        "solver": "any",
    }
    forest = build_estimator(model_settings, n_rows=10)
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        100,
        16,
        75,
    )
    assert (
        build_estimator({**model_settings, "model_type": "LR"}, n_rows=10).getRegParam()
        == 0.025
    )
    with pytest.raises(ValueError, match="Unknown model type 'SVM'"):
        build_estimator({"model_type": "SVM"}, n_rows=10)


def test_unlimited_max_depth_resolves_to_effective_limit():
    assert resolve_settings({"model_type": "GB", "max_depth": None})["max_depth"] == 30
    assert "max_depth" not in resolve_settings({"model_type": "LR"})


def test_random_forest_is_deterministic_across_core_counts(spark):
    columns = "id", "hash(id) % 3 = 0 AS y", "id % 97 AS x", "id % 5 AS c"
    df = spark.range(6000).selectExpr(*columns)
    spec = DatasetSpec("rows", "y", ("x",), ("c",), positive_value=True, key=("id",))

    def fit_and_score(num_cores):
        with (
            patch.object(
                SparkContext, "defaultParallelism", PropertyMock(return_value=num_cores)
            ),
            settings(spark, {"spark.sql.shuffle.partitions": str(num_cores)}),
        ):
            data = split_for_training(df.repartition(num_cores), spec)
            forest = data.fit(
                dict(model_type="RF", n_estimators=3, max_depth=4, random_state=1)
            )
            return sorted(forest.score_examples(data.test).collect())

    expected = fit_and_score(2)
    assert fit_and_score(8) == expected
    shuffle_join_conf = {
        "spark.tabwarden.listedCategories": "0",
        "spark.tabwarden.broadcastRows": "0",
    }
    with settings(spark, shuffle_join_conf):
        assert fit_and_score(3) == expected


def test_training_split_shuffles_once_before_encoding(spark, learnable_dir):
    with patch.object(TrainingData, "encode") as mock_encode:
        split_for_training(read_dataset(spark, learnable_dir, STAFF), STAFF)
    assert get_executed_plan(mock_encode.call_args.args[0]).count("Exchange") == 1


def test_unexpected_target_values_are_counted_or_rejected(table):
    df = table("y string", ["Yes", "No", "No", "No", "yes", "yes", "N", None])
    spec = DatasetSpec("rows", "y", (), ())
    assert count_unexpected_targets(df, spec) == 3
    assert (
        count_unexpected_targets(df, replace(spec, target_values=("Yes", "No", "N")))
        == 2
    )
    with pytest.raises(ValueError, match="3 rows have an unexpected y, such as 'N'"):
        count_unexpected_targets(df, replace(spec, strict_target=True))
