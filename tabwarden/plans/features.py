"""Feature engineering jobs that encode, split and sample model input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwarden.attrition import STAFF
from tabwarden.functions.sql import quote
from tabwarden.models.preparation import Preprocessor
from tabwarden.models.training import (
    count_unexpected_targets,
    validate_and_complete_spec,
    select_stratified_test_rows,
    log_data_quality,
)
from tabwarden.operators import encoding, sampling
from tabwarden.operators.columns import select_columns, nan_to_null, require_choice
from tabwarden.operators.labels import with_balanced_weights, with_label
from tabwarden.runtime import run_concurrently, resolve_output_folder
from tabwarden.sources.files import HadoopFileSystem
from tabwarden.sources.published import publish, read_published, replacing
from tabwarden.sources.tables import read_dataset, read_live_rows
from tabwarden.spec import DatasetSpec

# Maps each binary column of the staff table to the value that is encoded as 1.
POSITIVE_VALUES = {"attrition": "Yes", "over_time": "Yes", "over18": "Y"}


def encode_binary_columns(
    spark: SparkSession,
    data_dir: str,
    positives: Mapping[str, str] = POSITIVE_VALUES,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Encode binary columns as 0 and 1. Fails if a column has more than two distinct values."""
    df = select_columns(read_dataset(spark, data_dir, spec), [*spec.key, *positives])
    return encoding.encode_binary(df, positives)


def bin_income(
    spark: SparkSession,
    data_dir: str,
    column: str = "monthly_income",
    edges: Sequence[float] = (0, 3000, 7000, 15000),
    labels: Sequence[str] = ("low", "mid", "high"),
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Assign each value to a labelled bin (left edge inclusive, right edge exclusive)."""
    df = select_columns(read_dataset(spark, data_dir, spec), [*spec.key, column])
    return encoding.with_bins(nan_to_null(df), column, edges, labels)


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: str = "wide",
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """One-hot encode the categorical features and return each row's active indicators.

    Writes the 'encoded' table and the list of its 'indicators'. The 'wide' layout has a 0/1 column
    per indicator. For many thousands of categories use 'sparse', which lists only the active ones.
    """
    require_choice("layout", layout, ("wide", "sparse"))
    df = read_dataset(spark, data_dir, spec)
    encoder = encoding.OneHotEncoding.fit(df, spec.categorical)
    sparse_df = encoder.sparse(df)
    folder = resolve_output_folder(spark, output_dir, "one-hot")
    encoded_df = encoder.wide(df) if layout == "wide" else sparse_df
    run_concurrently(
        spark,
        [
            lambda: publish(encoded_df, f"{folder}/encoded"),
            lambda: publish(encoder.indicators(), f"{folder}/indicators"),
        ],
    )
    return sparse_df.selectExpr(
        *map(quote, spec.key),
        "set_indicators",
        f"{encoder.n_indicators} AS n_indicators",
    )


def balanced_class_weights(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = STAFF
) -> DataFrame:
    """Assign each row a class weight so that both classes have the same total weight."""
    weighted_df = with_balanced_weights(
        with_label(read_dataset(spark, data_dir, spec), spec)
    )
    return select_columns(weighted_df, [*spec.key, "label", "class_weight"])


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    stratum: str | None = None,
    fraction: float | None = None,
    seed: int | None = None,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Create a deterministic, stratified train/test split with exact sizes.

    stratum, fraction and seed default to the dataset's target, test size and random state.
    """
    df = read_dataset(spark, data_dir, spec)
    key_columns = spec.key or df.columns
    stratum = stratum or spec.target
    return sampling.split(
        select_columns(df, dict.fromkeys([*key_columns, stratum])),
        key_columns,
        stratum,
        spec.test_size if fraction is None else fraction,
        spec.random_state if seed is None else seed,
    )


def pick_exact_fraction(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.3,
    seed: int = STAFF.random_state,
    columns: Sequence[str] = ("employee_number", "site_code", "department"),
) -> DataFrame:
    """Randomly sample an exact fraction of production rows, reproducibly, without replacement."""
    df = select_columns(read_live_rows(spark, data_dir), ["request_id", *columns])
    return sampling.sample_exact(df, ["request_id"], fraction, seed)


def prepare_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop: Sequence[str] = (),
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Validate, impute, encode and split the raw table into model-ready examples.

    Writes 'examples', partitioned into side=train and side=test. In the same folder, _preparation
    holds the imputation values, categories and feature names, and _quality.json holds the data
    quality metrics of the raw table.
    """
    df = read_dataset(spark, data_dir, spec)
    spec = validate_and_complete_spec(df, spec.without(drop))
    *_, quality_metrics, preprocessor, test_selection = run_concurrently(
        spark,
        [
            lambda: encoding.require_binary(df, [spec.target]),
            lambda: count_unexpected_targets(df, spec),
            lambda: log_data_quality(df, spec, versioned=False),
            lambda: Preprocessor.fit(df, spec),
            lambda: select_stratified_test_rows(df, spec),
        ],
    )
    indexed_df = preprocessor.with_codes(test_selection.with_side(with_label(df, spec)))
    # The partitioned write needs a sort by side, which is cheaper before the features are encoded.
    examples_df = indexed_df.sortWithinPartitions("side").selectExpr(
        *map(quote, spec.key),
        "label",
        f"{preprocessor.features(df)} AS features",
        "side",
    )
    path = f"{resolve_output_folder(spark, output_dir, 'training-table')}/examples"
    with replacing(spark, path) as staging_path:
        write_tasks = [
            lambda: examples_df.write.mode("append")
            .partitionBy("side")
            .parquet(staging_path),
            lambda: preprocessor.save(spark, f"{staging_path}/_preparation"),
            lambda: preprocessor.entries().write.parquet(
                f"{staging_path}/_preparation/feature_names"
            ),
            lambda: HadoopFileSystem(spark).write_json(
                f"{staging_path}/_quality.json", quality_metrics.asDict()
            ),
        ]
        run_concurrently(spark, write_tasks)
    return read_published(spark, path, examples_df.schema)


def prepare_live_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preparation_path: str | None = None,
    spec: DatasetSpec = STAFF,
) -> DataFrame:
    """Encode each production request with the training data's imputation values and categories.

    Loads the preprocessor from preparation_path. If no path is given, first fits one and saves it
    as 'preparation'.
    """
    if preparation_path is None:
        preparation_path = (
            f"{resolve_output_folder(spark, output_dir, 'preparation')}/preparation"
        )
        with replacing(spark, preparation_path) as staging_path:
            Preprocessor.fit(read_dataset(spark, data_dir, spec), spec).save(
                spark, staging_path
            )
    preprocessor = Preprocessor.load(spark, preparation_path)
    production_df = select_columns(
        read_live_rows(spark, data_dir), ["request_id", *preprocessor.columns]
    )
    return preprocessor.with_codes(production_df.distinct()).selectExpr(
        "request_id",
        f"{preprocessor.features(production_df)} AS features",
        f"{preprocessor.missing_count(production_df)} AS n_missing",
        f"{preprocessor.unseen_count(production_df)} AS n_unseen",
    )
