"""Convert a raw labelled table into encoded examples for model training and evaluation."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tabwarden.functions.sql import as_category, is_numeric, quote
from tabwarden.models.classifier import Classifier
from tabwarden.models.forest import TreeCache
from tabwarden.models.preparation import Preprocessor, is_compact
from tabwarden.models.suite import Settings
from tabwarden.operators import sampling
from tabwarden.operators.columns import get_fields
from tabwarden.operators.labels import label_counts, with_label
from tabwarden.operators.quality import compute_quality_and_version, validate
from tabwarden.runtime import checkpointed, run_concurrently, get_max_vector_fit_rows
from tabwarden.spec import DatasetSpec

logger = logging.getLogger(__name__)

# Training makes hundreds of passes, each with a fixed per-task overhead. The partition count
# therefore doubles only when the row count quadruples, until partitions get too large to cache.
ONE_PARTITION_ROWS = 600
MAX_PARTITION_ROWS = 500_000
# Blocks are dense, so examples with more entries than this always use sparse vectors.
MAX_BLOCK_ENTRIES = 256

_ADDED_COLUMNS = ("label", "side")


def validate_and_complete_spec(rows: DataFrame, spec: DatasetSpec) -> DatasetSpec:
    """Validate the training data and add undeclared columns to the spec based on their type.

    Every column is a feature unless it is the target, part of the key or dropped.
    """
    get_fields(rows, [*spec.features_to_drop, *spec.key])
    validate(rows, spec.features, spec.target)
    declared = {spec.target, *spec.key, *spec.features_to_drop, *spec.features}
    undeclared_fields = [field for field in rows.schema if field.name not in declared]
    numeric_columns = tuple(
        field.name for field in undeclared_fields if is_numeric(field)
    )
    categorical_columns = tuple(
        field.name for field in undeclared_fields if not is_numeric(field)
    )
    full_spec = replace(
        spec,
        numeric_columns=spec.numeric_columns + numeric_columns,
        categorical_columns=spec.categorical_columns + categorical_columns,
    )
    conflicts = [
        name
        for name in (*spec.key, *full_spec.features)
        if name.lower() in _ADDED_COLUMNS
    ]
    if conflicts:
        raise ValueError(
            f"Rename {', '.join(conflicts)}: training adds a column of that name"
        )
    return full_spec


def log_data_quality(rows: DataFrame, spec: DatasetSpec, versioned: bool = True) -> Row:
    """Log missing value and duplicate counts for the training columns, before any cleaning.

    If ``versioned``, also compute the full table's ``data_version`` in the same scan.
    """
    quality_df = compute_quality_and_version(rows, spec.features_to_drop)
    quality = (quality_df if versioned else quality_df.drop("data_version")).first()
    logger.info(
        "Training data: %d rows, %d missing cells (%s%%), %d duplicate rows",
        quality.total_rows,
        quality.total_nulls,
        quality.null_percentage,
        quality.duplicate_rows,
    )
    return quality


def count_unexpected_targets(rows: DataFrame, spec: DatasetSpec) -> int:
    """Count rows with an unexpected target value that would silently be labelled negative.

    An example is 'yes' in a 'Yes'/'No' column. The expected values are those declared in the spec,
    defaulting to the positive value and the most frequent other value.
    """
    value_expr = f"{as_category(*get_fields(rows, [spec.target]))} AS value"
    declared_values = [str(value) for value in spec.target_values]
    negatives_df = (
        with_label(rows, spec).filter("label = 0").selectExpr(value_expr).dropna()
    )
    counts_df = (
        negatives_df.filter(~col("value").isin(declared_values))
        .groupBy("value")
        .count()
    )
    total, max_count, rarest_value = counts_df.selectExpr(
        "nvl(sum(count), 0)",
        "nvl(max(count), 0)",
        "min_by(value, struct(count, value))",
    ).first()
    if n_unexpected := total if declared_values else total - max_count:
        message = f"{n_unexpected} rows have an unexpected {spec.target}, such as {rarest_value!r}"
        if spec.strict_target:
            raise ValueError(message)
        logger.warning("%s; they count as negative", message)
    return n_unexpected


def select_stratified_test_rows(
    rows: DataFrame, spec: DatasetSpec
) -> sampling.SampleSelection:
    """Select the test rows, stratified by the ``label`` column that ``with_label`` adds."""
    key = spec.key or rows.columns
    seed = spec.random_state
    return sampling.select_test_rows(
        with_label(rows, spec), key, "label", spec.test_size, seed
    )


@dataclass(frozen=True)
class TrainingData:
    """Encoded examples (key, ``label``, ``side`` and ``features``), reusable across trials.

    The examples are checkpointed, so training does not ship the query plan on every pass, and
    losing an executor only requires re-reading its partitions rather than recomputing the split.
    ``features`` uses the compact format for large tables and vectors for small or very wide ones.
    """

    examples: DataFrame
    preparation: Preprocessor
    train_counts: Mapping[int, int]
    odd_targets: int
    nursery: TreeCache | None = None

    @classmethod
    def encode(
        cls,
        split_df: DataFrame,
        key: Sequence[str],
        preparation: Preprocessor,
        n_unexpected_targets: int,
        n_rows: int,
    ) -> TrainingData:
        """Encode rows that have category codes, ``label`` and ``side``, preserving partitioning."""
        use_blocks = _should_fit_on_blocks(split_df.sparkSession, preparation, n_rows)
        features = (
            preparation.compact(split_df)
            if use_blocks
            else preparation.vector(split_df)
        )
        examples = split_df.select(*map(quote, key), "label", "side", features)
        return cls.of(examples, preparation, n_unexpected_targets)

    @classmethod
    def of(
        cls, examples: DataFrame, preparation: Preprocessor, n_unexpected_targets: int
    ) -> TrainingData:
        """Checkpoint already encoded examples and count the training rows per label."""
        examples = checkpointed(examples)
        train_counts = label_counts(examples.filter(sampling.IS_TRAIN))
        return cls(examples, preparation, train_counts, n_unexpected_targets)

    @property
    def train(self) -> DataFrame:
        return self.examples.filter(sampling.IS_TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.examples.filter(sampling.IS_TEST)

    @property
    def train_size(self) -> int:
        return sum(self.train_counts.values())

    def without(self, columns: Sequence[str]) -> TrainingData:
        """Return the same examples without the features derived from the given raw columns."""
        spans = self.preparation.spans
        if not any(name in spans for name in columns):
            return self
        preparation = self.preparation.without(columns)
        if is_compact(self.examples):
            pruned_df = self.examples.withColumn(
                "features", self.preparation.compact_without(columns)
            )
            return replace(
                self, examples=pruned_df, preparation=preparation, nursery=None
            )
        selected_indices = [
            i for name, span in spans.items() if name not in columns for i in span
        ]
        slicer = VectorSlicer(
            inputCol="_all", outputCol="features", indices=selected_indices
        )
        sliced_df = slicer.transform(
            self.examples.withColumnRenamed("features", "_all")
        ).drop("_all")
        return replace(self, examples=sliced_df, preparation=preparation)

    def fit(self, settings: Settings) -> Classifier:
        """Fit a model on the training set."""
        return Classifier.fit(
            self.train, self.train_counts, self.preparation, settings, self.nursery
        )


def split_for_training(
    rows: DataFrame, spec: DatasetSpec, statistics_from_train: bool = False
) -> TrainingData:
    """Hold out a stratified test set.

    By default, imputation values and categories are computed from all rows, which causes slight
    data leakage from the test set. Set ``statistics_from_train`` to prevent this.

    A single shuffle both numbers the rows for the split and partitions them for training.
    Partitioning and row order depend only on the data, so a seeded fit is reproducible on any
    cluster. Compact examples are cheaper to shuffle and sort than raw rows, so rows are encoded
    before the shuffle where possible.
    """
    spec = validate_and_complete_spec(rows, spec)
    selection, n_unexpected_targets, preparation = run_concurrently(
        rows.sparkSession,
        [
            lambda: select_stratified_test_rows(rows, spec),
            lambda: count_unexpected_targets(rows, spec),
            lambda: None if statistics_from_train else Preprocessor.fit(rows, spec),
        ],
    )
    labelled_df = with_label(rows, spec)
    n_partitions = get_fit_partition_count(selection.n_rows)
    has_unskewed_key = spec.key and selection.most_copies <= sampling.COPIES_PER_BLOCK
    if (
        has_unskewed_key
        and preparation
        and _should_fit_on_blocks(rows.sparkSession, preparation, selection.n_rows)
    ):
        key = list(map(quote, spec.key))
        indexed_df = preparation.with_codes(sampling.with_content_hash(labelled_df))
        encoded_df = indexed_df.select(
            *key, "label", sampling.CONTENT, preparation.compact(indexed_df)
        )
        examples = selection.with_side(encoded_df, n_partitions).select(
            *key, "label", "side", "features"
        )
        return TrainingData.of(examples, preparation, n_unexpected_targets)
    split_df = selection.with_side(labelled_df, n_partitions)
    if statistics_from_train:
        split_df = checkpointed(split_df)
        preparation = Preprocessor.fit(split_df.filter(sampling.IS_TRAIN), spec)
    indexed_df = _encode_preserving_partitions(
        split_df, selection.key, selection.n_rows, selection.most_copies, preparation
    )
    return TrainingData.encode(
        indexed_df, spec.key, preparation, n_unexpected_targets, selection.n_rows
    )


def all_for_training(rows: DataFrame, spec: DatasetSpec) -> TrainingData:
    """Assign every row to the training set, for a model that is evaluated on separate data."""
    spec = validate_and_complete_spec(rows, spec)
    key = spec.key or rows.columns
    (n_rows, max_copies), n_unexpected_targets, preparation = run_concurrently(
        rows.sparkSession,
        [
            lambda: sampling.count_rows_and_max_copies(rows, key),
            lambda: count_unexpected_targets(rows, spec),
            lambda: Preprocessor.fit(rows, spec),
        ],
    )
    labelled_df = with_label(rows, spec)
    partitioned_df = sampling.with_copy_index(
        labelled_df, key, max_copies, get_fit_partition_count(n_rows), "label"
    )
    train_df = partitioned_df.selectExpr("*", "'train' AS side")
    indexed_df = _encode_preserving_partitions(
        train_df, key, n_rows, max_copies, preparation
    )
    return TrainingData.encode(
        indexed_df, spec.key, preparation, n_unexpected_targets, n_rows
    )


def get_fit_partition_count(n_rows: int) -> int:
    """Return the number of partitions to train on.

    This must not depend on the cluster, because tree models sample per partition.
    """
    doublings = (max(n_rows // ONE_PARTITION_ROWS, 1).bit_length() - 1) // 2
    return max(2**doublings, math.ceil(n_rows / MAX_PARTITION_ROWS))


def _should_fit_on_blocks(
    spark: SparkSession, preparation: Preprocessor, n_rows: int
) -> bool:
    return (
        n_rows > get_max_vector_fit_rows(spark)
        and 0 < preparation.n_entries <= MAX_BLOCK_ENTRIES
    )


def _encode_preserving_partitions(
    partitioned_df: DataFrame,
    key: Sequence[str],
    n_rows: int,
    max_copies: int,
    preparation: Preprocessor,
) -> DataFrame:
    """Add category codes, restoring the partitioning if a non-broadcast join shuffled the rows."""
    indexed_df = preparation.with_codes(partitioned_df)
    if preparation.vocabulary.is_broadcast:
        return indexed_df
    return sampling.restore_partitioning(
        indexed_df, key, max_copies, get_fit_partition_count(n_rows), "label"
    )
