import math
import re
from random import Random

import pytest

from tabwarden.operators import metrics
from tabwarden.plans import evaluation
from tests.support import (
    LARGE_SCALE_CONF,
    append_parquet_file,
    pairwise_roc_auc,
    get_executed_plan,
    settings,
    stopped_at,
)

SCORED_SCHEMA = "label int, prediction int, probability double"
ROWS = [
    (1, 1, 0.9),
    (1, 0, 0.4),
    (1, 0, 0.2),
    (0, 1, 0.9),
    (0, 0, 0.2),
    (0, 0, 0.1),
    (0, 0, 0.1),
]


def test_only_requested_metrics_are_reported_and_enforced(table):
    thresholds = {"recall": 0.5, "precision": None, "f1": 0.4, "auc_roc": 0.9}
    result = metrics.evaluate(table(SCORED_SCHEMA, ROWS), thresholds).first()
    assert "accuracy" not in result
    assert (result.precision, result.recall, result.f1) == (0.5, 0.3333, 0.4)
    assert result.auc_roc == pairwise_roc_auc(
        [row[0] for row in ROWS], [row[2] for row in ROWS]
    )
    assert result.failure_text == "recall=0.3333 < 0.5000, auc_roc=0.7500 < 0.9000"
    assert not result.passed


def test_threshold_is_compared_with_rounded_metric(table):
    df = table(SCORED_SCHEMA, [(1, 1, 0.9), (1, 1, 0.9), (1, 0, 0.1)])
    assert metrics.evaluate(df, {"accuracy": 0.6667}).first().passed


def test_ratios_are_zero_and_auc_is_null_without_positives(table):
    result = metrics.evaluate(
        table(SCORED_SCHEMA, [(0, 0, 0.1)]), dict.fromkeys(metrics.METRICS)
    ).first()
    assert [result[name] for name in metrics.METRICS] == [1.0, 0.0, 0.0, 0.0, None]


def test_evaluate_rejects_unknown_metric_and_auc_without_probability(table):
    df = table(SCORED_SCHEMA, ROWS)
    with pytest.raises(ValueError, match="Unknown metric 'lift'"):
        metrics.evaluate(df, {"lift": None})
    with pytest.raises(ValueError, match="needs scored rows with a probability"):
        metrics.evaluate(df.drop("probability"), {"auc_roc": None})


def test_metrics_json_is_overwritten_only_by_successful_run(
    spark, awkward_dir, tmp_path
):
    evaluation.evaluate_and_gate_runs(spark, awkward_dir, str(tmp_path))
    evaluation.evaluate_and_gate_runs(spark, awkward_dir, str(tmp_path), {"f1": 2.0})
    with stopped_at("/metrics/"):
        evaluation.evaluate_and_gate_runs(spark, awkward_dir, str(tmp_path))
    metrics_df = spark.read.json(f"{tmp_path}/metrics")
    assert "accuracy" not in metrics_df.columns
    assert metrics_df.filter("NOT passed").count() == metrics_df.count() == 6


def test_cutoff_is_exclusive_and_ties_resolve_to_lowest_cutoff(spark, tmp_path):
    predictions = [(1, 0.9), (1, 0.5), (0, 0.3), (0, 0.1), (None, 0.8), (1, None)]
    rows = [
        {"run_id": "r", "y_true": label, "y_prob": prob} for label, prob in predictions
    ]
    append_parquet_file(tmp_path, "predictions", rows)
    sweep_df = evaluation.cutoff_sweep(spark, str(tmp_path), [20, 30, 40, 50])
    assert sorted(
        sweep_df.select("cutoff_percent", "tp", "fp", "f1", "is_best").collect()
    ) == [
        (20, 2, 1, 0.8, False),
        (30, 2, 0, 1.0, True),
        (40, 2, 0, 1.0, False),
        (50, 1, 0, 0.6667, False),
    ]


def get_shuffle_keys(df):
    """Return the partition keys of each hash shuffle in the plan, in execution order."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_executed_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in reversed(matches)]


@pytest.mark.parametrize("n_runs", [2, 500])
def test_distinct_probabilities_are_shuffled_once(spark, as_if_huge, n_runs):
    scored_df = spark.range(1000).selectExpr(
        f"id % {n_runs} AS run", "int(id % 3 = 0) AS label", "id / 1000 AS probability"
    )
    # The second shuffle moves one row per shard.
    assert get_shuffle_keys(metrics.area_under_roc(scored_df, ["run"])) == [
        "run, _shard",
        "run",
    ]


@pytest.mark.parametrize("by", [["run"], []])
def test_range_sharded_auc_matches_per_value_auc(spark, table, by):
    rng = Random(0)
    runs = ["hot", "hot", None, "", "one class"]
    edge_cases = [0.5, 0.5, 0.5, 0.0, -0.0, -3.0, math.inf, math.nan, None]
    rows = [("one row", 1, 0.5), ("unusable", 1, None)]
    for _ in range(2000):
        run, score = rng.choice(runs), rng.random()
        label = 0 if run == "one class" else rng.choice([0, 0, 0, 1, 1, 2, None])
        probability = rng.choice(
            [score, score, score, round(score, 2), rng.choice(edge_cases)]
        )
        rows.append((run, label, probability))
    scored_df = table("run string, label int, probability double", rows + rows[:100])
    expected = metrics.area_under_roc(scored_df, by).collect()
    with settings(spark, LARGE_SCALE_CONF):
        sharded_auc_df = metrics.area_under_roc(scored_df, by)
        assert "_lead" in get_executed_plan(sharded_auc_df)
        assert sorted(sharded_auc_df.collect(), key=repr) == sorted(expected, key=repr)


def test_auc_is_undefined_for_large_table_without_valid_rows(table, as_if_huge):
    scored_df = table(
        "run string, label int, probability double", [("r", 1, None)] * 100
    )
    assert metrics.area_under_roc(scored_df, ["run"]).collect() == []
    assert metrics.area_under_roc(scored_df).collect() == [(0, 0, None, None)]
