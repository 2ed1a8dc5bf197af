"""The three supported model types and the mapping from run settings to Spark ML parameters.

Settings that do not apply to a model type are ignored, so one configuration can cover a whole run.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model, classification

from tabwarden.models.blocks import BlockModel
from tabwarden.models.boosting import BoostedTreesModel
from tabwarden.models.forest import ForestModel
from tabwarden.models.regression import LogisticModel
from tabwarden.operators.columns import require_choice

# Spark's maximum supported tree depth, used when ``max_depth`` is None.
UNLIMITED_DEPTH = 30
# Caching node IDs (one per row per tree) speeds up a forest by about 30%, if they fit in memory.
MAX_CACHED_NODE_IDS = 100_000_000

_TREE_SETTINGS = {
    "max_depth": "maxDepth",
    "max_bins": "maxBins",
    "max_features": "featureSubsetStrategy",
    "min_samples_leaf": "minInstancesPerNode",
    "random_state": "seed",
}


@dataclass(frozen=True)
class ModelType:
    """A model type's Spark ML classes, setting-to-parameter mapping and default parameters.

    ``min_task_rows`` is the minimum row count that justifies a separate task in a training pass.
    Tree models leave it unset: they sample per partition, so their partitioning must not change.
    ``block_model`` is the equivalent implementation for the compact examples of a large table.
    """

    estimator: type[Estimator]
    model: type[Model]
    parameter_of: Mapping[str, str]
    defaults: Mapping[str, Any]
    block_model: type[BlockModel]
    min_task_rows: int | None = None


MODEL_TYPES = {
    "RF": ModelType(
        classification.RandomForestClassifier,
        classification.RandomForestClassificationModel,
        parameter_of={
            **_TREE_SETTINGS,
            "n_estimators": "numTrees",
            "criterion": "impurity",
            "bootstrap": "bootstrap",
            "max_samples": "subsamplingRate",
        },
        defaults={
            "featureSubsetStrategy": "sqrt",
            "numTrees": 100,
            "maxDepth": UNLIMITED_DEPTH,
        },
        block_model=ForestModel,
    ),
    "LR": ModelType(
        classification.LogisticRegression,
        classification.LogisticRegressionModel,
        parameter_of={
            "l1_ratio": "elasticNetParam",
            "max_iter": "maxIter",
            "tol": "tol",
            "fit_intercept": "fitIntercept",
        },
        defaults={"standardization": False, "family": "binomial"},
        block_model=LogisticModel,
        min_task_rows=25_000,
    ),
    "GB": ModelType(
        classification.GBTClassifier,
        classification.GBTClassificationModel,
        parameter_of={
            **_TREE_SETTINGS,
            "n_estimators": "maxIter",
            "learning_rate": "stepSize",
            "subsample": "subsamplingRate",
        },
        defaults={"maxIter": 100, "maxDepth": 3},
        block_model=BoostedTreesModel,
    ),
}


def get_model_type(name: str) -> ModelType:
    require_choice("model type", name, MODEL_TYPES)
    return MODEL_TYPES[name]


def resolve_settings(settings: Mapping[str, Any]) -> dict[str, Any]:
    """Return a copy of the settings with the effective ``max_depth`` filled in for tree models."""
    model_type = get_model_type(settings["model_type"])
    if "max_depth" not in model_type.parameter_of:
        return dict(settings)
    depth = settings.get("max_depth", model_type.defaults["maxDepth"])
    return {**settings, "max_depth": UNLIMITED_DEPTH if depth is None else depth}


def build_estimator(settings: Mapping[str, Any], n_rows: int) -> Estimator:
    """Build the Spark ML estimator for ``settings`` and a training set of ``n_rows`` rows.

    The row count is needed to convert ``C``, the inverse regularization strength for the summed
    loss, to Spark's ``regParam``, which is relative to the mean loss.
    """
    model_type = get_model_type(settings["model_type"])
    settings = resolve_settings(settings)
    parameters = dict(model_type.defaults)
    for setting, parameter in model_type.parameter_of.items():
        if settings.get(setting) is not None:
            parameters[parameter] = settings[setting]
    if "featureSubsetStrategy" in parameters:
        parameters["featureSubsetStrategy"] = str(parameters["featureSubsetStrategy"])
    if settings["model_type"] == "LR":
        parameters["regParam"] = 1 / (settings.get("C", 1.0) * n_rows)
    if settings["model_type"] == "RF":
        parameters["cacheNodeIds"] = (
            n_rows * parameters["numTrees"] <= MAX_CACHED_NODE_IDS
        )
    if is_balanced(settings):
        parameters["weightCol"] = "class_weight"
    return model_type.estimator(**parameters)


def is_balanced(settings: Mapping[str, Any]) -> bool:
    """Return whether the settings request balanced class weights."""
    class_weight = settings.get("class_weight")
    if class_weight is not None:
        require_choice("class weight", class_weight, ["balanced"])
    return class_weight is not None
