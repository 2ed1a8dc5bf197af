import numpy as np
import pytest

from tabwarden.operators.summary import Summary, observed, summarize
from tests.made_up import NAN

PROBABILITIES = (0.0, 0.1, 0.25, 0.5, 0.999, 1.0)


@pytest.fixture(scope="module")
def samples():
    rng, size = np.random.default_rng(0), 30_001
    return {
        "spread": rng.standard_cauchy(size) * 1e6,
        "tied": rng.choice([-1.0, 0.0, 0.0, 7.5], size),
        "crowded": 1e9 + rng.random(size) ** 8,
        "one_third_equal": np.where(np.arange(size) % 3, rng.random(size), 0.5),
    }


@pytest.fixture(scope="module")
def rows(spark, samples):
    values = np.vstack(
        [np.column_stack(list(samples.values())), np.full((5, len(samples)), NAN)]
    )
    return spark.createDataFrame(values.tolist(), list(samples)).cache()


@pytest.mark.parametrize("probabilities", [(), PROBABILITIES])
def test_summary_statistics_match_numpy(rows, samples, probabilities):
    for name, summary in summarize(rows, list(samples), probabilities).items():
        values = samples[name]
        assert (summary.count, summary.missing) == (len(values), 5)
        assert (summary.minimum, summary.maximum) == (values.min(), values.max())
        assert summary.mean == pytest.approx(values.mean(), rel=1e-9)
        assert summary.std == pytest.approx(values.std(ddof=1), rel=1e-6)
        expected = {p: np.quantile(values, p) for p in probabilities}
        assert summary.quantiles == pytest.approx(expected, rel=1e-14)


def test_discrete_quantiles_match_numpy_inverted_cdf(rows, samples):
    summary = summarize(rows, ["spread"], PROBABILITIES, position=observed)["spread"]
    expected = np.quantile(samples["spread"], PROBABILITIES, method="inverted_cdf")
    assert list(summary.quantiles.values()) == list(expected)


def test_approximate_quantiles_are_within_rank_error(rows, samples):
    for name, summary in summarize(
        rows, list(samples), PROBABILITIES, rank_error=0.01
    ).items():
        for p, estimate in summary.quantiles.items():
            assert (samples[name] < estimate).mean() <= p + 0.01
            assert (samples[name] <= estimate).mean() >= p - 0.01


def test_statistics_are_undefined_with_too_few_values(table):
    df = table("none double, one int", [(NAN, 4), (None, None)])
    assert summarize(df, ["none", "one"], [0.5]) == {
        "none": Summary(missing=2),
        "one": Summary(1, 1, 4.0, 4.0, 4.0, None, {0.5: 4.0}),
    }
