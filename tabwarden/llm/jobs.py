"""Corpus processing jobs. Each takes a SparkSession and a data directory and reads full tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, length, lower

from tabwarden.llm.chat import render_per_speaker
from tabwarden.llm.documents import assign_fold
from tabwarden.llm.embedding_dedup import SearchConfig, cluster_embeddings
from tabwarden.llm.exact_dedup import find_exact_duplicates
from tabwarden.llm.html_extraction import extract_main_text
from tabwarden.llm.jaccard_join import cluster_by_jaccard
from tabwarden.llm.language import fit_language_model, identify_languages
from tabwarden.llm.line_dedup import (
    MIN_COPIES,
    MIN_LINES,
    MIN_WORDS,
    repeated_line_report,
)
from tabwarden.llm.minhash import SimilarityConfig
from tabwarden.llm.mixing import MixConfig, cyclic_weights, mix_report
from tabwarden.llm.packing import pack_documents
from tabwarden.llm.quality import classify_quality
from tabwarden.llm.tokenizing import load_vocabulary
from tabwarden.sources.tables import get_table_path

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def score_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality with a classifier trained on four of five folds.

    Labels in the ``held_out`` fold are excluded from training so they can be used for evaluation.
    """
    is_held_out = assign_fold(5).eqNullSafe(0)
    train_labels = _read_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = classify_quality(
        _read_table(spark, data_dir, "documents"), train_labels, threshold
    )
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "strength"
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    volume: float = 1.5,
    max_repeats: int = 2,
) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of sources.

    Weights are assigned to the sources in order, cycling as needed.
    """
    config = MixConfig(cyclic_weights(weights), volume, max_repeats)
    report = mix_report(_read_table(spark, data_dir, "documents"), config)
    sampled_words = expr("size * copies AS taken")
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def dedup_lines(
    spark: SparkSession,
    data_dir: str,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Deduplicate line runs and frequent lines across the corpus, keeping first occurrences."""
    docs = _read_table(spark, data_dir, "documents")
    return repeated_line_report(docs, min_lines, min_words, min_copies)


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, along with the training target spans."""
    return render_per_speaker(_read_table(spark, data_dir, "conversations"))


def find_near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    docs = _read_table(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, SimilarityConfig(shingle_words, threshold))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document with the same whitespace-normalized text."""
    groups = find_exact_duplicates(_read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def find_near_vectors(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Assign each embedding to a connected component of near-duplicates with the same label."""
    return cluster_embeddings(
        _read_table(spark, data_dir, "embeddings"), SearchConfig(threshold)
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER, capacity: int = 2048
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum.

    The tokenizer must discard whitespace.
    """
    vocabulary = load_vocabulary(spark, tokenizer, by_word=True)
    chunks = pack_documents(
        _read_table(spark, data_dir, "documents"), vocabulary, END_ID, capacity
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    articles = extract_main_text(_read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds.

    Labels in the ``held_out`` fold are excluded from training so they can be used for evaluation.
    """
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(4).eqNullSafe(2)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))
