import pytest

from tabwarden.operators import outliers
from tabwarden.operators.columns import drop_columns
from tabwarden.operators.missing import (
    fill_with_median_and_mode,
    fill_by_type,
    handle_missing,
)
from tabwarden.operators.scaling import scale
from tabwarden.plans import cleaning
from tabwarden.sources.published import read_published
from tests.made_up import NAN
from tests.support import column

VALUES_WITHOUT_OUTLIER = [10.0, 11.0, 15.0, 16.0, 18.0]
VALUES_WITH_OUTLIER = [10.0, 11.0, 15.0, 16.0, 98.0]


@pytest.mark.parametrize(
    ("values", "options", "fill"),
    [
        (VALUES_WITH_OUTLIER, ["median"], 15.0),
        (VALUES_WITH_OUTLIER, ["mean"], 30.0),
        (VALUES_WITH_OUTLIER, ["mean_median"], 15.0),
        (VALUES_WITHOUT_OUTLIER, ["mean_median"], 14.0),
        (VALUES_WITH_OUTLIER, ["mean_median", "zscore", 1.5], 15.0),
        (VALUES_WITH_OUTLIER, ["mean_median", "zscore", 3.0], 30.0),
    ],
)
def test_fill_strategies(table, values, options, fill):
    filled_df = handle_missing(table("x double", [*values, None, NAN]), ["x"], *options)
    assert column(filled_df, "x") == [*values, fill, fill]


def test_integer_column_accepts_fractional_fill_value(table):
    filled_df = handle_missing(table("`odd. name` int", [1, 2, None]), ["odd. name"])
    assert column(filled_df, "odd. name") == [1.0, 2.0, 1.5]


def test_drop_strategy_checks_only_listed_columns(table):
    df = table(
        "x double, y string, z int", [(1.0, "", None), (NAN, "a", 1), (2.0, None, 1)]
    )
    assert handle_missing(df, ["x", "y"], "drop").collect() == [(1.0, "", None)]


def test_integer_code_imputed_with_mode_as_categorical_and_median_by_type(table):
    df = table("code int, blank string", [(10, None), (2, None), (None, None)])
    mode_filled_df = fill_with_median_and_mode(
        df, ["absent"], ["code", "blank", "also absent"]
    )
    assert mode_filled_df.collect()[-1] == (2, None)
    assert fill_by_type(df, ["code", "blank"]).collect()[-1] == (6.0, "Unknown")


@pytest.mark.parametrize(
    ("method", "values", "scaled"),
    [
        ("min-max", [4.0, 6.0, 12.0, NAN], [0.0, 0.25, 1.0, None]),
        ("z-score", [4.0, 6.0, 8.0, None], [-1.0, 0.0, 1.0, None]),
        ("min-max", [0.1, None], [0.0, 0.0]),
        ("z-score", [0.1, 0.1, 0.1, None], [0.0] * 4),
        ("z-score", [0.1, None], [None, None]),
    ],
)
def test_scaling(table, method, values, scaled):
    assert column(scale(table("x double", values), ["x"], method), "x") == scaled


@pytest.mark.parametrize("method", outliers.METHODS)
def test_outliers_are_detected_and_removed_along_with_missing_values(table, method):
    df = table("x double", [*VALUES_WITH_OUTLIER, None, NAN])
    assert outliers.has_outliers(df, "x", method)
    assert not outliers.has_outliers(
        table("x double", VALUES_WITHOUT_OUTLIER), "x", method
    )
    assert (
        column(outliers.remove_outliers(df, "x", method), "x")
        == VALUES_WITH_OUTLIER[:-1]
    )


@pytest.mark.parametrize(
    ("method", "values", "kept"),
    [
        ("iqr", [-1.0, 2.0, 3.0, 4.0, 7.0], 5),
        ("zscore", [0.1] * 3, 3),
        ("zscore", [0.1], 0),
    ],
    ids=["on the fences", "constant", "single"],
)
def test_edge_case_columns_have_no_outliers(table, method, values, kept):
    df = table("x double", values)
    assert not outliers.has_outliers(df, "x", method)
    assert outliers.remove_outliers(df, "x", method).count() == kept


def test_outlier_trimming_writes_remaining_rows(spark, awkward_dir, tmp_path):
    last_pass = max(
        cleaning.trim_outliers_until_stable(spark, awkward_dir, str(tmp_path)).collect()
    )
    remaining_df = read_published(spark, f"{tmp_path}/remaining")
    assert remaining_df.count() == last_pass.rows_before
    assert not outliers.has_outliers(remaining_df, "monthly_income")


@pytest.mark.parametrize(
    ("operator", "arguments", "message"),
    [
        (handle_missing, (["X", "y"],), "lacks the columns: X, y"),
        (handle_missing, (["x"], "guess"), "Unknown strategy"),
        (handle_missing, (["x"], "mean_median", "guess"), "Unknown outlier method"),
        (scale, (["y"],), "lacks"),
        (scale, (["text"],), "not numeric"),
        (scale, (["x"], "log"), "Unknown scaling method"),
        (outliers.has_outliers, ("y",), "lacks"),
        (outliers.remove_outliers, ("x", "guess"), "Unknown outlier method"),
        (outliers.screen_outliers, (["x"], ["guess"]), "Unknown outlier method"),
        (drop_columns, (["y"],), "lacks"),
    ],
)
def test_rejects_invalid_arguments(table, operator, arguments, message):
    with pytest.raises(ValueError, match=message):
        operator(table("x double, text string", [(1.0, "a")]), *arguments)
