import json
import math

import pytest

from tabwarden.functions.distributions import chi_square_tail, kolmogorov_tail
from tabwarden.functions.hashing import seeded_normal, seeded_uniform
from tabwarden.functions.rounding import round_to_significant_bits, rounded_ratio
from tabwarden.functions.sql import literal, quote
from tests.made_up import TEXTS
from tests.support import column


def evaluate_expressions(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_sql_literals_round_trip(spark):
    values = [
        *TEXTS,
        "line\nbreak",
        "') OR true --",
        0.1,
        -1e-300,
        math.inf,
        -7,
        True,
        None,
    ]
    assert evaluate_expressions(spark, *map(literal, values)) == values


def test_quotes_column_names_with_special_characters(spark):
    name = "a.b `c` & d"
    assert spark.range(1).toDF(name).selectExpr(quote(name)).columns == [name]


def test_rounded_ratio_uses_exact_half_up_rounding(spark):
    half = rounded_ratio("1", "32")
    below_half = rounded_ratio(f"{10**17 - 1}", f"{32 * 10**17}")
    assert evaluate_expressions(spark, half, below_half, rounded_ratio("1", "0")) == [
        0.0313,
        0.0312,
        None,
    ]


def test_significant_bit_rounding_preserves_order_and_small_integers(table):
    values = [
        -1e300,
        -1025.0,
        -1.0,
        -1e-300,
        0.0,
        0.1,
        0.10001,
        1023.0,
        1024.0,
        1024.5,
        1e300,
    ]
    rounded = table("x double", values).selectExpr(
        f"{round_to_significant_bits('x', 10)} AS bucket"
    )
    buckets = column(rounded, "bucket")
    assert buckets == sorted(buckets)
    assert buckets[7:10] == [1023.0, 1024.0, 1024.0]


def test_chi_square_tail_matches_closed_form(table):
    def exact_tail(statistic, dof):
        x, odd = statistic / 2, dof % 2
        powers = [odd / 2 + k for k in range(dof // 2)]
        series_sum = sum(
            math.exp(s * math.log(x) - x - math.lgamma(s + 1)) for s in powers
        )
        return series_sum + odd * math.erfc(math.sqrt(x))

    cases = [
        (d * factor, d)
        for d in (1, 2, 3, 10, 51, 4000)
        for factor in (0.01, 0.98, 1.1, 9.0)
    ]
    tails = table("x double, d int", cases).selectExpr(
        f"{chi_square_tail('x', 'd')} AS p"
    )
    assert column(tails, "p") == pytest.approx(
        [exact_tail(*case) for case in cases], rel=1e-9, abs=0
    )


def test_kolmogorov_tail_matches_known_critical_values(spark):
    tails = evaluate_expressions(
        spark, *map(kolmogorov_tail, ["id", "0.82757D", "1.35810D", "1.62762D"])
    )
    assert tails == pytest.approx([1.0, 0.5, 0.05, 0.01], rel=1e-4)


def test_seeded_samples_have_expected_moments_and_are_uncorrelated(spark):
    df = spark.range(100_000).selectExpr(
        f"{seeded_uniform('a', ['id'])} AS a",
        f"{seeded_uniform('b', ['id'])} AS b",
        f"{seeded_normal('a', ['id'])} AS z",
    )
    moments = df.selectExpr(
        "avg(a)", "variance(a)", "corr(a, b)", "avg(z)", "stddev(z)"
    ).first()
    assert list(moments) == pytest.approx([0.5, 1 / 12, 0, 0, 1], abs=0.01)
