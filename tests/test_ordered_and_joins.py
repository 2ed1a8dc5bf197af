from random import Random

import pytest

from tabwarden.operators import ordered
from tabwarden.operators.joins import as_of_join, find_hot_keys, lookup_join
from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    collect_records,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.mark.parametrize("max_cuts", [3, ordered.MAX_CUTS])
def test_window_aggregates_are_independent_of_shard_boundaries(
    table, monkeypatch, max_cuts
):
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    rng = Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, f"rare {i % 40}"]), i, rng.randint(-5, 90))
        for i in range(900)
    ]
    aggregates = {
        "before": ordered.sum_before("n"),
        "record": ordered.max_before("n"),
        "total": ordered.group_sum("n"),
    }
    df = table("g string, at int, n int", rows)
    expected = []
    for group, i, value in rows:
        preceding = [row[2] for row in rows[:i] if row[0] == group]
        total = sum(row[2] for row in rows if row[0] == group)
        window_values = {
            "before": sum(preceding),
            "record": max(preceding, default=None),
            "total": total,
        }
        expected.append({"g": group, "at": i, "n": value, **window_values})
    assert_same_rows(
        ordered.with_window_aggregates(df, ["g"], ["at"], aggregates), expected
    )


def test_row_number_distributes_single_group_across_partitions(spark):
    ranked_df = ordered.with_row_number(
        spark.range(4000).selectExpr("0 AS g", "id"), ["g"], ["-id"]
    )
    assert max_partition_fraction(ranked_df.filter("place > 0")) < 0.3
    assert ranked_df.filter("place = 4000 - id AND group_size = 4000").count() == 4000


@pytest.mark.parametrize("pruned_up_to", ["1000", "1"])
def test_top_n_per_group(spark, pruned_up_to):
    df = spark.range(200).selectExpr("id % 2 AS g", "id")
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": pruned_up_to}
    ):
        top_rows = sorted(ordered.top_n_per_group(df, ["g"], ["-id"], 2).collect())
    assert top_rows == [(0, 196, 2), (0, 198, 1), (1, 197, 2), (1, 199, 1)]


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 3 > 0 THEN 6 WHEN id % 30 > 0 THEN int(id) END AS key"
    return spark.range(0, 3000, numPartitions=24).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS found")
    expected = collect_records(skewed.join(lookup_df, ["key"], how))
    assert_same_rows(lookup_join(skewed, lookup_df, ["key"], how), expected)


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(3000).selectExpr("id AS key")
    assert len(find_hot_keys(skewed, ["key"])) == 1
    assert max_partition_fraction(skewed.join(lookup_df, "key")) > 0.6
    assert (
        max_partition_fraction(lookup_join(skewed, lookup_df, ["key"], "inner")) < 0.35
    )


def test_as_of_join_matches_latest_event_at_or_before_row_time(table):
    df = table(
        "id int, who string, t int",
        [(1, "a", 4), (2, "a", 5), (3, "a", 9), (4, "b", 9)],
    )
    events_df = table(
        "who string, at int, no int", [("a", 5, 1), ("a", 5, 2), ("a", 7, 0)]
    )
    joined_df = as_of_join(df, events_df, "who", "id", "t", ["at", "no"])
    assert dict(joined_df.select("id", "event").collect()) == {
        1: None,
        2: (5, 2),
        3: (7, 0),
        4: None,
    }


def test_as_of_join_distributes_hot_key_in_small_single_key_table(spark):
    df = spark.range(4000).selectExpr("id", "0 AS who", "id AS t")
    events_df = spark.range(0, 4000, 10).selectExpr("0 AS who", "id AS at")
    with settings(spark, {"spark.tabwarden.shardRows": "5000"}):
        joined_df = as_of_join(df, events_df, "who", "id", "t", ["at"]).filter(
            "event.at = t - t % 10"
        )
    assert joined_df.count() == 4000
    assert max_partition_fraction(joined_df) < 0.35


def test_repartition_by_shard_distributes_group_and_separates_frequent_ties(spark):
    df = spark.range(1500).selectExpr("0 AS g", "if(id % 3 = 0, 600, id) AS n")
    with settings(spark, {"spark.tabwarden.shardRows": "1000"}):
        sharded_df, ties_df = ordered.repartition_by_shard(df, ["g"], ["n"])
    assert ties_df.collect() == [(0, 600)] * 500
    assert sharded_df.count() == 1000
    assert max_partition_fraction(sharded_df) < 0.3


def test_repartition_by_shard_defers_to_preaggregation_when_most_rows_tie(spark):
    assert (
        ordered.repartition_by_shard(
            spark.range(1000).selectExpr("id % 100 AS n"), [], ["n"]
        )
        is None
    )
