"""A fitted model bundled with its preprocessor, for scoring raw rows."""

from __future__ import annotations

import io
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabwarden.functions.sql import quote
from tabwarden.models.blocks import BlockModel
from tabwarden.models.estimators import build_estimator, is_balanced, get_model_type
from tabwarden.models.forest import ForestModel, TreeCache
from tabwarden.models.preparation import Preprocessor, is_compact
from tabwarden.models.suite import Settings
from tabwarden.operators.labels import balanced_weights, with_balanced_weights
from tabwarden.runtime import run_concurrently
from tabwarden.sources.files import HadoopFileSystem
from tabwarden.sources.published import VersionedFolder

DECISION_THRESHOLD = 0.5

# Tells Spark ML that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Classifier:
    """A fitted ``model`` with its training ``settings`` and feature preprocessor."""

    settings: Settings
    preparation: Preprocessor
    model: Model | BlockModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_counts: Mapping[int, int],
        preprocessor: Preprocessor,
        settings: Settings,
        tree_cache: TreeCache | None = None,
    ) -> Classifier:
        """Fit on encoded ``features`` and a ``label``. ``label_counts`` gives rows per label."""
        n_rows = sum(label_counts.values())
        if not n_rows:
            raise ValueError("No rows are left to train on")
        model_type = get_model_type(settings["model_type"])
        estimator = build_estimator(settings, n_rows)
        if (
            is_compact(examples)
            and preprocessor.n_entries
            and model_type.block_model.takes(estimator)
        ):
            # Creating a writer makes Spark ML validate parameter ranges.
            estimator.write()
            weights = balanced_weights(label_counts) if is_balanced(settings) else {}
            class_weights = [weights.get(label, 1.0) for label in (0, 1)]
            widths = preprocessor.widths
            inputs = examples, widths, label_counts, class_weights, estimator
            extra_args = [tree_cache] if model_type.block_model is ForestModel else []
            return cls(
                settings, preprocessor, model_type.block_model.fit(*inputs, *extra_args)
            )
        label = (
            col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        inputs = preprocessor.with_vectors(examples).select("features", label)
        if min_task_rows := model_type.min_task_rows:
            inputs = inputs.coalesce(math.ceil(n_rows / min_task_rows))
        if is_balanced(settings):
            inputs = with_balanced_weights(inputs, label_counts)
        return cls(settings, preprocessor, estimator.fit(inputs))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the latest model version saved at ``path``."""
        store = VersionedFolder(spark, path)
        folder = store.current()
        settings = store.files.read_json(f"{folder}/settings.json")
        model_type = get_model_type(settings["model_type"])
        if store.files.exists(f"{folder}/model.npz"):
            model = model_type.block_model(
                **np.load(io.BytesIO(store.files.read(f"{folder}/model.npz")))
            )
        else:
            model = model_type.model.load(f"{folder}/model")
        return cls(settings, Preprocessor.load(spark, f"{folder}/preparation"), model)

    @property
    def in_blocks(self) -> bool:
        """Whether the model was fitted on blocks and therefore expects compact features."""
        return isinstance(self.model, BlockModel)

    def save(self, spark: SparkSession, path: str) -> None:
        """Replace the model at ``path``. Readers see the old version until the write completes."""
        store = VersionedFolder(spark, path)
        with store.new_version() as folder:
            save_tasks = [
                lambda: self._save_model(store.files, folder),
                lambda: self.preparation.save(spark, f"{folder}/preparation"),
            ]
            run_concurrently(spark, save_tasks)
            store.files.write_json(f"{folder}/settings.json", self.settings)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (of label 1) and ``prediction`` to raw batch or streaming rows."""
        indexed_df = self.preparation.with_codes(df)
        encode = self.preparation.compact if self.in_blocks else self.preparation.vector
        return self._scored(indexed_df, encode(df), df.columns)

    def score_examples(self, examples: DataFrame) -> DataFrame:
        """Like ``score``, for rows with ``features`` encoded by this model's preprocessor."""
        return self._scored(
            examples, col("features"), examples.drop("features").columns
        )

    def _save_model(self, fs: HadoopFileSystem, folder: str) -> None:
        if self.in_blocks:
            buffer = io.BytesIO()
            np.savez_compressed(buffer, **vars(self.model))
            fs.write(f"{folder}/model.npz", buffer.getvalue())
        else:
            self.model.save(f"{folder}/model")

    def _scored(
        self, df: DataFrame, features: Column, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        # Nest the passthrough columns in a struct to avoid name collisions with Spark ML's columns.
        quoted_cols = (
            quote(name)
            for name in passthrough_cols
            if name.lower() not in ("probability", "prediction")
        )
        input_df = df.select(expr(f"struct({', '.join(quoted_cols)}) AS own"), features)
        if self.in_blocks:
            probability = self.model.column(self.model.probabilities)
        else:
            input_df = self.model.transform(self.preparation.with_vectors(input_df))
            probability = vector_to_array("probability")[1]
        scored_df = input_df.select("own.*", probability.alias("probability"))
        return scored_df.selectExpr(
            "*", f"int(probability > {DECISION_THRESHOLD}) AS prediction"
        )
