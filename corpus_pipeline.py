"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the
last preserve the input columns. See the operators' docstrings for how null, empty and duplicate
rows are handled; empty input produces empty output. Stages that process text in Python reduce the
session's Arrow batch size, which bounds memory usage without affecting results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabwarden.llm.batches import limit_arrow_batch_size
from tabwarden.llm.jaccard_join import deduplicate_by_jaccard
from tabwarden.llm.jobs import END_ID, SOURCE_WEIGHTS, TOKENIZER
from tabwarden.llm.language import fit_language_model, filter_by_language
from tabwarden.llm.line_dedup import MIN_COPIES, remove_repeated_lines
from tabwarden.llm.mixing import MixConfig, cyclic_weights, mix_documents
from tabwarden.llm.packing import pack_documents
from tabwarden.llm.tokenizing import load_vocabulary
from tabwarden.runtime import resolve_output_folder
from tabwarden.sources.tables import get_table_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labeled documents and drop those that clearly match no language.

    Documents whose text is null or has no letters are dropped. A null ``lang`` alone does not drop
    a document, but if no document is labeled, no language can be identified and all are dropped.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line runs and frequent lines, drop emptied documents, and update ``n_chars``."""
    limit_arrow_batch_size(spark)
    deduplicated_df = remove_repeated_lines(docs, min_copies=MIN_COPIES)
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    limit_arrow_batch_size(spark)
    return deduplicate_by_jaccard(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids."""
    return mix_documents(docs, MixConfig(cyclic_weights(SOURCE_WEIGHTS)))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return the segments of 2048-token sequences."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs, load_vocabulary(spark, TOKENIZER, by_word=True), END_ID)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each result is written as Parquet under the stage's name and read back, so losing an executor
    recomputes only part of one stage. Output goes to ``output_dir``, which must not contain a
    previous run, or by default to a new directory under ``spark.checkpoint.dir``.
    """
    run_dir = resolve_output_folder(spark, output_dir, "corpus")
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{run_dir}/{name}")
    return docs
