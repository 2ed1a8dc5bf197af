import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwarden.operators import sampling
from tabwarden.operators.sampling import apportion, sample_exact, split
from tabwarden.plans import features
from tests.support import (
    append_parquet_file,
    max_partition_fraction,
    read_input_records,
)


@given(st.lists(st.integers(1, 10**12), min_size=1), st.fractions(0, 1))
def test_quotas_sum_to_total_and_are_within_one_of_proportional_share(sizes, share):
    total = math.ceil(sum(sizes) * share)
    quotas = apportion(sizes, total)
    assert sum(quotas) == total
    assert all(
        abs(q * sum(sizes) - size * total) < sum(sizes)
        for q, size in zip(quotas, sizes)
    )


def test_split_size_is_exact_overall_and_per_stratum(spark, awkward_dir, as_if_huge):
    rows = [
        (row["employee_number"], row["attrition"])
        for row in read_input_records(awkward_dir, "staff")
    ]
    split_rows = features.split_train_test(spark, awkward_dir).collect()
    assert Counter(row[:2] for row in split_rows) == Counter(rows)

    test_counts = Counter(row.attrition for row in split_rows if row.side == "test")
    assert test_counts.total() == math.ceil(len(rows) / 5)
    for stratum, size in Counter(attrition for _, attrition in rows).items():
        assert abs(test_counts[stratum] - test_counts.total() * size / len(rows)) < 1

    duplicate_splits = [row.side for row in split_rows if row.employee_number == 0]
    assert duplicate_splits.count("test") == pytest.approx(
        len(duplicate_splits) / 5, abs=1.5 * math.sqrt(len(duplicate_splits))
    )


@pytest.mark.parametrize(
    ("job", "source"),
    [(features.split_train_test, "staff"), (features.pick_exact_fraction, "live_rows")],
)
def test_sampling_depends_on_seed_but_not_input_order(
    spark, awkward_dir, tmp_path, job, source
):
    append_parquet_file(tmp_path, source, read_input_records(awkward_dir, source)[::-1])
    baseline = Counter(job(spark, awkward_dir).collect())
    assert Counter(job(spark, str(tmp_path)).collect()) == baseline
    assert Counter(job(spark, awkward_dir, seed=76).collect()) != baseline


def test_sample_is_exact_unbiased_and_without_replacement(
    spark, awkward_dir, as_if_huge
):
    input_counts = Counter(
        row["request_id"] for row in read_input_records(awkward_dir, "live_rows")
    )
    sample_counts = Counter(
        row[0] for row in features.pick_exact_fraction(spark, awkward_dir).collect()
    )
    assert sample_counts.total() == 3 * input_counts.total() // 10
    assert sample_counts <= input_counts
    assert sample_counts[0] == pytest.approx(
        0.3 * input_counts[0], abs=1.5 * math.sqrt(input_counts[0])
    )


def test_sample_is_uniform_across_key_range(spark):
    sample_df = sample_exact(spark.range(200_000), ["id"], 0.3, seed=1)
    decile_counts = dict(
        sample_df.selectExpr("id div 20000 AS tenth").groupBy("tenth").count().collect()
    )
    assert sum(decile_counts.values()) == 60_000
    assert list(decile_counts.values()) == pytest.approx([6000] * 10, abs=260)


def test_split_is_exact_with_high_cardinality_strata(spark, as_if_huge):
    df = spark.range(6001).selectExpr("id", "if(id % 3 = 0, NULL, id % 700) AS stratum")
    split_df = split(df, ["id"], "stratum", 0.2, seed=1)
    assert split_df.columns == ["id", "stratum", "side"]
    counts = Counter(row[1:] for row in split_df.collect())
    assert sum(count for (_, side), count in counts.items() if side == "test") == 1201
    for stratum in [None, *range(700)]:
        n_test = counts[stratum, "test"]
        n_train = counts[stratum, "train"]
        assert abs(n_test - 1201 * (n_test + n_train) / 6001) < 1


def test_split_is_identical_for_listed_and_ranked_strata(spark, monkeypatch):
    df = spark.range(5003).selectExpr(
        "id % 4900 AS key", "nullif(id % 4900 % 257, 9) AS stratum"
    )
    ranked_result = Counter(split(df, ["key"], "stratum", 0.2, seed=1).collect())
    monkeypatch.setattr(sampling, "MAX_LISTED_STRATA", 257)
    assert (
        Counter(split(df, ["key"], "stratum", 0.2, seed=1).collect()) == ranked_result
    )


@pytest.mark.parametrize("key", ["if(id % 2 = 0, 0, id)", "id % 200"])
def test_sampled_duplicates_are_distributed_across_partitions(spark, key):
    sample_df = sample_exact(
        spark.range(200_000).selectExpr(f"{key} AS key"), ["key"], 0.5, seed=1
    )
    assert sample_df.count() == 100_000
    assert max_partition_fraction(sample_df) < 0.25


def test_small_strata_are_not_rounded_up_independently(spark):
    df = spark.range(6).selectExpr("id", "id % 2 AS class")
    assert split(df, ["id"], "class", 0.5, seed=1).filter("side = 'test'").count() == 3


@pytest.mark.parametrize(("size", "picked"), [(0, 0), (1, 1), (3, 1), (10, 3)])
def test_sample_has_at_least_one_row_unless_input_is_empty(spark, size, picked):
    assert sample_exact(spark.range(size), ["id"], 0.3, seed=1).count() == picked


@pytest.mark.parametrize("fraction", [0, 1, -0.2])
def test_split_rejects_out_of_range_fraction(spark, fraction):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split(spark.range(5), ["id"], None, fraction, seed=1)
