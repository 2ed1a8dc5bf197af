import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tabwarden.attrition import STAFF
from tabwarden.models.preparation import Preprocessor
from tabwarden.operators.encoding import encode_binary, one_hot, with_bins
from tabwarden.plans import features, features_sql
from tabwarden.sources.published import read_published
from tests.made_up import NAN
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    run_duckdb_query,
    column,
    settings,
    read_input_records,
)


def test_binary_encoding_is_case_sensitive_and_never_null(table):
    df = table("x string", ["Yes", "yes", None])
    assert column(encode_binary(df, {"x": "Yes"}), "x") == [1, 0, 0]


def test_binary_encoding_rejects_third_value_and_reports_count(table):
    with pytest.raises(ValueError, match="x has 3"):
        encode_binary(table("x string", ["a", "b", "c", None]), {"x": "a"})


def test_bins_include_only_their_left_edge(table):
    binned = with_bins(
        table("x double", [-1.0, 0.0, 5.0, 9.0, NAN]), "x", [0, 5, 9], ["lo", "hi"]
    )
    assert column(binned, "x_bin") == [None, "lo", "hi", None, None]


@pytest.mark.parametrize(
    ("edges", "labels"), [([0, 1], ["a", "b"]), ([0, 2, 1], ["a", "b"])]
)
def test_rejects_invalid_bins(table, edges, labels):
    with pytest.raises(ValueError, match="edges"):
        with_bins(table("x double", [1.0]), "x", edges, labels)


def test_one_hot_sorts_codes_numerically_and_is_case_sensitive(table):
    df = table(
        "code double, id int, team string",
        [(10.0, 1, "Sales"), (2.0, 2, "sales"), (3.0, 3, "R&D"), (NAN, 4, None)],
    )
    encoded = one_hot(df, ["code", "team"])
    assert encoded.columns == ["id", "code_3", "code_10", "team_Sales", "team_sales_2"]
    assert encoded.collect() == [
        (1, 0, 1, 1, 0),
        (2, 0, 0, 0, 1),
        (3, 1, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ]


def test_wide_output_matches_returned_indicators(spark, awkward_dir, tmp_path):
    result = features.one_hot_encode(spark, awkward_dir, str(tmp_path))
    indicators_by_employee = dict(
        result.select("employee_number", "set_indicators").collect()
    )
    indicators = read_published(spark, f"{tmp_path}/indicators").collect()
    indicators.sort(key=lambda ind: (STAFF.categorical.index(ind.feature), ind.code))
    wide_df = read_published(spark, f"{tmp_path}/encoded")
    assert wide_df.columns[:18] == ["employee_number", "attrition", *STAFF.numeric]
    for row in wide_df.collect():
        names = [
            ind.name for ind, is_set in zip(indicators, row[18:], strict=True) if is_set
        ]
        assert names == indicators_by_employee[row.employee_number]


def test_writes_sparse_layout_when_requested(spark, awkward_dir, tmp_path):
    expected = run_duckdb_query(awkward_dir, features_sql.ONE_HOT_ENCODE)
    with settings(spark, {"spark.tabwarden.listedCategories": "2"}):
        result = features.one_hot_encode(spark, awkward_dir, str(tmp_path), "sparse")
    assert_same_rows(result, expected)
    assert spark.read.parquet(f"{tmp_path}/encoded").columns[18:] == ["set_indicators"]
    names = column(read_published(spark, f"{tmp_path}/indicators"), "name")
    assert sorted(names) == sorted(
        {name for row in expected for name in row["set_indicators"]}
    )


def test_layout_is_independent_of_indicator_count(spark, tmp_path):
    append_parquet_file(
        tmp_path, "staff", [{"employee_number": i, "job_level": i} for i in range(1101)]
    )
    features.one_hot_encode(spark, str(tmp_path), f"{tmp_path}/out")
    last_row_df = spark.read.parquet(f"{tmp_path}/out/encoded").where(
        "employee_number = 1100"
    )
    assert last_row_df.columns[18:] == [f"job_level_{i}" for i in range(1, 1101)]
    assert last_row_df.select("job_level_1099", "job_level_1100").collect() == [(0, 1)]


def test_join_based_encoding_matches_inline_encoding(spark, awkward_dir, as_if_huge):
    df = spark.read.parquet(f"{awkward_dir}/staff.parquet")
    spec = STAFF.without(set(STAFF.categorical) - {"job_role", "job_level"})

    def encode_features():
        preprocessor = Preprocessor.fit(df, spec)
        dense = expr(preprocessor.features(df, 0.0))
        rows = (
            preprocessor.with_codes(df).select(dense, preprocessor.vector(df)).collect()
        )
        assert all(values == vector.toArray().tolist() for values, vector in rows)
        return sorted(values for values, _ in rows)

    expected = encode_features()
    with settings(spark, {"spark.tabwarden.listedCategories": "0"}):
        assert encode_features() == expected


def test_training_table_matches_pandas_preprocessing(
    spark, awkward_dir, as_if_huge, tmp_path
):
    result = features.prepare_training_table(
        spark, awkward_dir, str(tmp_path), drop=["gender"]
    )
    raw_pdf = pd.DataFrame(read_input_records(awkward_dir, "staff"))
    numeric_pdf = raw_pdf[STAFF.numeric].astype(float)
    parts = [numeric_pdf.fillna(numeric_pdf.median())] + [
        pd.get_dummies(raw_pdf[name].fillna(raw_pdf[name].mode()[0]), drop_first=True)
        for name in STAFF.categorical
        if name != "gender" and raw_pdf[name].notna().any()
    ]
    expected = dict(
        zip(raw_pdf.employee_number, pd.concat(parts, axis=1).to_numpy(float))
    )
    positive_ids = set(raw_pdf.employee_number[raw_pdf.attrition == "Yes"])

    examples = result.collect()
    assert sorted(row.employee_number for row in examples) == sorted(
        raw_pdf.employee_number
    )
    assert sum(row.side == "test" for row in examples) == -(-len(raw_pdf) // 5)
    for row in examples:
        assert row.label == (row.employee_number in positive_ids)
        np.testing.assert_allclose(
            np.array(row.features, float), expected[row.employee_number]
        )

    examples_dir = tmp_path / "examples"
    feature_names_df = spark.read.parquet(f"{examples_dir}/_preparation/feature_names")
    assert sorted(column(feature_names_df, "position")) == list(
        range(len(examples[0].features))
    )
    assert json.loads((examples_dir / "_quality.json").read_text())[
        "total_rows"
    ] == len(raw_pdf)
    assert (examples_dir / "side=train").is_dir() and (
        examples_dir / "side=test"
    ).is_dir()


def test_training_table_rejects_unknown_drop_columns_and_empty_input(
    spark, awkward_dir, empty_dir
):
    with pytest.raises(ValueError, match="shoe_size"):
        features.prepare_training_table(spark, awkward_dir, drop=["shoe_size"])
    with pytest.raises(ValueError, match="no rows"):
        features.prepare_training_table(spark, empty_dir)


def test_training_table_rejects_non_binary_target(spark, tmp_path):
    rows = [{"attrition": value} for value in ("Yes", "No", "yes")]
    append_parquet_file(tmp_path, "staff", rows)
    with pytest.raises(ValueError, match="attrition has 3"):
        features.prepare_training_table(spark, str(tmp_path))
