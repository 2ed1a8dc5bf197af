"""Test block-based training on compact examples, with Spark ML vectors as the reference format."""

import gc
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tabwarden.attrition import STAFF
from tabwarden.models import blocks, forest, trees
from tabwarden.models.classifier import Classifier
from tabwarden.models.training import split_for_training
from tabwarden.plans import history
from tabwarden.sources.tables import read_dataset
from tabwarden.spec import DatasetSpec
from tests.support import SMALL_SUITE, pairwise_roc_auc, column, settings

BLOCK_FIT_CONF = {"spark.tabwarden.vectorFitRows": "0"}


@pytest.fixture(scope="module")
def both(spark):
    """Return the same two-partition training data in compact and vector formats."""
    df = spark.range(3000).selectExpr(
        "id",
        "pmod(hash(id, 1), 1000) / 7 AS x",
        "pmod(hash(id, 2), 9) AS z",
        "8 AS hours",
        "'same' AS site",
        "pmod(hash(id, 3), 5) AS c",
        "pmod(hash(id, 4), 3) AS d",
    )
    positive_pct_expr = "x / 3 + z * int(d = 1) * 4 + int(c = 2) * 25"
    df = df.selectExpr("*", f"pmod(hash(id, 5), 100) < {positive_pct_expr} AS y")
    features = ("x", "z", "hours"), ("site", "c", "d")
    spec = DatasetSpec("rows", "y", *features, positive_value=True, key=("id",))
    with settings(spark, BLOCK_FIT_CONF):
        compact = split_for_training(df, spec)
    return compact, split_for_training(df, spec)


def scores(classifier, data):
    return dict(
        classifier.score_examples(data.train).select("id", "probability").collect()
    )


def assert_generalises_and_round_trips(spark, job, data_dir, output_dir):
    with settings(spark, BLOCK_FIT_CONF):
        scored = job(spark, data_dir, str(output_dir), suite=SMALL_SUITE).collect()
    test_scores = [(row.label, row.probability) for row in scored if row.side == "test"]
    assert pairwise_roc_auc(*zip(*test_scores)) > 0.85
    loaded = Classifier.load(spark, f"{output_dir}/model")
    rescored_df = loaded.score(read_dataset(spark, data_dir, STAFF))
    assert loaded.in_blocks
    assert dict(
        rescored_df.select("employee_number", "probability").collect()
    ) == pytest.approx({row.employee_number: row.probability for row in scored})


def test_compact_examples_match_vector_examples(both):
    compact, vectors = (data.without(["z", "c"]) for data in both)
    converted = compact.preparation.with_vectors(compact.examples)
    dense = vector_to_array("features")
    actual, expected = (
        df.withColumn("features", dense) for df in (converted, vectors.examples)
    )
    assert actual.collect() == expected.collect()


def test_first_and_unknown_categories_set_no_indicator():
    codes = np.array([[0, 1, 0], [0, -1, 1], [-1, 2, -1]])
    widths = [0, 2, 1]
    indicators = [[1, 0, 0], [0, 0, 1], [0, 1, 0]]
    assert (
        blocks.expand_features(np.empty((3, 0)), codes, widths).tolist() == indicators
    )
    with_numeric = blocks.expand_features(np.full((3, 1), 7.0), codes, widths)
    assert with_numeric.tolist() == [[7, *row] for row in indicators]


def test_forest_is_independent_of_task_partitioning(both):
    data = both[0]
    params = dict(model_type="RF", n_estimators=3, max_depth=3, random_state=1)
    expected = scores(data.fit(params), data)
    with patch.object(blocks, "MIN_TASK_ROWS", 1), patch.object(
        forest, "MAX_PASS_NODES", 3
    ):
        assert scores(data.fit(params), data) == expected
    assert scores(data.fit({**params, "random_state": 2}), data) != expected


def test_bootstrap_samples_each_row_once_on_average():
    sample_counts = forest._sample_count_quantiles(1.0, bootstrap=True)
    actual = sample_counts.mean(), sample_counts.var(), (sample_counts == 0).mean()
    assert actual == pytest.approx((1, 1, np.exp(-1)), abs=1e-3)


def test_rejects_invalid_hyperparameters(both):
    with pytest.raises(Exception, match="impurity"):
        both[0].fit(dict(model_type="RF", criterion="chance"))


@pytest.mark.parametrize("model_type", ["RF", "GB", "LR"])
def test_model_trained_on_single_class_predicts_that_class(both, model_type):
    negative_df = both[0].examples.filter("label = 0")
    n_negative = both[0].train_counts[0]
    data = replace(both[0], examples=negative_df, train_counts={0: n_negative})
    classifier = data.fit(dict(model_type=model_type, n_estimators=2, max_depth=2))
    (probability,) = set(scores(classifier, data).values())
    assert 0 <= probability < 0.5


def get_model_arrays(classifier):
    return {name: values.tolist() for name, values in vars(classifier.model).items()}


def test_tree_cache_builds_each_level_once_without_changing_models(both):
    uncached = both[0]
    cached = replace(both[0], nursery=forest.TreeCache())
    base = dict(
        model_type="RF", n_estimators=2, max_depth=3, max_features="5", random_state=1
    )
    overrides = [{}, {"max_depth": 1}, {"max_depth": 4}, {"n_estimators": 3}]
    overrides += [
        {"max_depth": 2, "class_weight": "balanced"},
        {"max_depth": 1, "random_state": 2},
    ]
    with patch.object(forest, "_deepen", wraps=forest._deepen) as deepen_spy:
        actual = [
            get_model_arrays(cached.fit(base | override)) for override in overrides
        ]
    assert (
        sum(len(call.args[2]) for call in deepen_spy.call_args_list)
        == 6 + 0 + 2 + 3 + 4 + 2
    )
    assert actual == [
        get_model_arrays(uncached.fit(base | override)) for override in overrides
    ]


@pytest.mark.parametrize(
    "n_bins",
    [[2] * 5, [9, 1, 32], [32, 1, 7, *[2] * 68], [5, *[2] * 150], [*[255] * 5, 2]],
    ids=["flags", "bins", "spare_flags", "three_words", "too_many_cuts"],
)
def test_batched_histograms_match_row_by_row_counts(n_bins):
    rng, n_bins = np.random.default_rng(0), np.array(n_bins)
    sample_counts = forest._sample_count_quantiles(1.0, bootstrap=True)
    flag_indices = forest._assign_flag_indices(n_bins)
    builder = forest._TreeBuilder(
        n_bins, flag_indices, 3, sample_counts, np.ones((2, 1)), False, 1, seed=7
    )
    block_sizes = {(0, 0): 1, (1, 0): 1501, (1, 1): 640, (2, 0): 1999}
    bins_by_block = {
        block_id: rng.integers(n_bins, size=(n, len(n_bins)))
        for block_id, n in block_sizes.items()
    }
    raw_blocks = [
        (bins.astype("u1"), rng.integers(2, size=len(bins)), block_id)
        for block_id, bins in bins_by_block.items()
    ]
    with patch.object(forest, "PART_ROWS", 2200):
        parts = list(builder.joined(builder.block(*block) for block in raw_blocks))
    tree_state = builder.root(0)
    while len(tree_state[2]) and tree_state[0] < 12:
        depth, nodes, open_nodes, candidates = tree_state
        expected = np.zeros((2, len(nodes), 3, n_bins.max()), int)
        node_features = np.zeros((len(nodes), 3), int)
        node_features[open_nodes] = candidates
        for bins, labels, block_id in raw_blocks:
            draws = np.random.default_rng([7, 0, 0, *block_id]).integers(
                2**16, None, len(bins), "u2"
            )
            row_offsets = np.arange(len(bins)) * len(n_bins)
            node_ids = trees.traverse_tree(
                bins, row_offsets, nodes["entry"], nodes["cut"], nodes["left"], depth
            )
            for slot, values in enumerate(
                np.take_along_axis(bins, node_features[node_ids], axis=1).T
            ):
                np.add.at(
                    expected, (labels, node_ids, slot, values), sample_counts[draws]
                )
        expected = expected[:, open_nodes][
            :, np.arange(n_bins.max()) < n_bins[candidates, None]
        ]
        assert np.array_equal(builder.count(0, tree_state, parts), expected)
        tree_state = builder.split(0, tree_state, expected)
    assert tree_state[0] >= 5


def test_worker_setup_excludes_modules_from_garbage_collection(spark):
    init_worker = blocks.settle_worker

    def count_gc_objects(_):
        init_worker()
        return len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([0], 1).map(count_gc_objects).first()
        <= blocks._MANY_OBJECTS
    )


@pytest.mark.parametrize("more", [{}, {"subsample": 0.8}])
def test_boosting_is_independent_of_task_partitioning(both, more):
    params = dict(model_type="GB", n_estimators=3, random_state=1, **more)
    expected = get_model_arrays(both[0].fit(params))
    with patch.object(blocks, "MIN_TASK_ROWS", 1):
        assert get_model_arrays(both[0].fit(params)) == expected
