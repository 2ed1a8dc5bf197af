"""Language identification using prediction by partial matching (PPM).

Each language is modeled as a tree of byte contexts with next-byte counts. A byte is encoded in the
longest context in which it was observed. Each longer context adds an escape cost (method C) and
excludes its own bytes from the shorter contexts (full exclusion). The model is static, so a text's
code length in bits is exactly what an ideal arithmetic coder would produce. The predicted language
is the one with the shortest code length.

An n-gram is packed into an integer, with the symbol in the lowest byte and its context above it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lit, struct, when

from tabwarden.llm.batches import (
    sliding_uint64_view,
    make_text_udf,
    run_start_mask,
    segment_sums,
    split_batches,
    get_utf8_buffers,
)
from tabwarden.llm.documents import text_or_empty
from tabwarden.operators.joins import small_lookup_join
from tabwarden.runtime import checkpointed

logger = logging.getLogger(__name__)

UNDETERMINED = "und"

# Pad the start of each text with a byte that never occurs in UTF-8.
_SEPARATOR_BYTE = 0xFF
_SLICE_BYTES = 3 << 20
_GRAMS_AT_ONCE = 4 << 20
_PREDICTION_TYPE = "struct<lang_pred: string, score: double, bits_per_byte: double>"


@dataclass(frozen=True)
class ContextLevel:
    """The sorted contexts of a given length and the sorted n-grams observed in them.

    A context's ``mass`` is the sum of its counts plus its ``escapes``, one per distinct symbol.
    ``mass_left`` and ``escapes_left`` hold the same statistics for the next shorter context after
    excluding this context's symbols.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    mass: np.ndarray
    escapes: np.ndarray
    mass_left: np.ndarray
    escapes_left: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, stored as levels from the empty context up to ``order``."""

    order: int
    trees: Mapping[str, Sequence[ContextLevel]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = np.asarray(encoded.indices, np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits = np.where(
                    unique_ngrams & 0xFF == _SEPARATOR_BYTE,
                    0.0,
                    compute_symbol_bits(tree, unique_ngrams),
                )
                lengths[:, lang_idx] += segment_sums(bits[indices], offsets)
        return lengths


def fit_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 1 << 20
) -> LanguageModel:
    """Fit a PPM model with contexts of up to ``order`` bytes on rows with a non-null ``lang``.

    All n-grams are kept unless the total across languages exceeds ``max_grams``. In that case the
    largest languages evenly split the budget left by the others, their rarest n-grams are pruned,
    and a warning logs the number pruned. Pruned symbols back off to shorter contexts. Texts are
    not truncated, and duplicate rows are counted each time.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"The order must be 0 to 6 bytes, not {order}")
    texts = docs.filter("lang IS NOT NULL AND text != ''").selectExpr(
        "string(lang) AS lang", "text"
    )
    counts = checkpointed(
        texts.mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram bigint, n bigint"
        )
        .withColumn("depth", explode(lit(list(range(order + 1)))))
        .groupBy(
            "lang", "depth", expr("gram & (shiftleft(256L, 8 * depth) - 1) AS gram")
        )
        .agg(F.sum("n").alias("n"))
        .withColumn("tier", expr("floor(8 * log2(n))"))
    )
    # An n-gram is never more frequent than its suffix, so pruning whole tiers keeps the tree valid.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("tier"))
    )
    tiers = checkpointed(
        counts.groupBy("lang", "tier").count().withColumn("count", cumulative_count)
    )
    sizes = [size for _, size in tiers.groupBy("lang").max("count").collect()]
    tiers = tiers.filter(col("count") <= _max_ngrams_per_language(sizes, max_grams))
    top_ngrams = (
        small_lookup_join(counts, tiers, ["lang", "tier"], "left_semi")
        .toArrow()
        .sort_by("gram")
    )
    if n_pruned := sum(sizes) - len(top_ngrams):
        logger.warning(
            "Pruned %d of %d grams to fit max_grams=%d", n_pruned, sum(sizes), max_grams
        )
    languages = sorted(top_ngrams["lang"].unique().to_pylist())
    trees = {
        lang: _build_context_tree(top_ngrams.filter(pc.field("lang") == lang))
        for lang in languages
    }
    return LanguageModel(order, trees)


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for the untruncated text.

    The score is the language's posterior probability under a uniform prior. Ties are broken by
    language name in ascending order. Texts that are null or contain no letters return ``und`` with
    a score of 0 and null ``bits_per_byte``, as do all texts if the model has no languages.
    """
    undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(_PREDICTION_TYPE)
    if not model.trees:
        return undetermined
    predict_udf = make_text_udf(
        partial(_predict_batch, model=model), _PREDICTION_TYPE, _SLICE_BYTES
    )
    return when(text.rlike(r"\p{L}"), predict_udf(coalesce(text, lit("")))).otherwise(
        undetermined
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``detect_language`` fields for each row, ignoring other columns."""
    prediction = detect_language(text_or_empty(), model)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    max_bits_per_byte: float = 6.0,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows confidently classified as one of ``languages`` (default: all model languages).

    All columns are preserved. Texts are dropped if they contain no letters, are ambiguous between
    languages, or compress poorly even under the best model, which indicates an unknown language
    or script.
    """
    prediction = detect_language(text_or_empty(), model)
    allowed_languages = list(model.trees if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def compute_symbol_bits(tree: Sequence[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's symbol given its context."""
    bits, mass, escapes = np.zeros((3, len(ngrams)))
    pending = np.ones(len(ngrams), bool)
    escaped = np.zeros(len(ngrams), bool)
    for depth, level in reversed(list(enumerate(tree))):
        rows = np.flatnonzero(pending)
        suffixes = ngrams[rows] & ((256 << 8 * depth) - 1)
        context_idx, has_context = _search_sorted(level.contexts, suffixes >> 8)
        rows = rows[has_context]
        suffixes = suffixes[has_context]
        context_idx = context_idx[has_context]
        total = np.where(escaped[rows], mass[rows], level.mass[context_idx])
        escape_count = np.where(
            escaped[rows], escapes[rows], level.escapes[context_idx]
        )
        ngram_idx, has_ngram = _search_sorted(level.grams, suffixes)
        # If every symbol is excluded, both counts are 0 and the escape costs zero bits.
        bits[rows] += np.log2(
            total.clip(1)
            / np.where(has_ngram, level.counts[ngram_idx], escape_count.clip(1))
        )
        mass[rows], escapes[rows] = (
            level.mass_left[context_idx],
            level.escapes_left[context_idx],
        )
        pending[rows], escaped[rows] = ~has_ngram, True
    return bits + pending * np.log2(256 - len(tree[0].grams))


def _max_ngrams_per_language(sizes: Sequence[int], budget: int) -> int:
    """Return the per-language n-gram limit under a max-min fair allocation of ``budget``."""
    for n_allocated, size in enumerate(sorted(sizes)):
        if size > (fair_share := budget // (len(sizes) - n_allocated)):
            return fair_share
        budget -= size
    return max(sizes, default=0)


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values


def _build_context_tree(ngram_counts: pa.Table) -> list[ContextLevel]:
    """Build one language's context tree from ``(depth, gram, n)`` rows sorted by ``gram``."""
    depths = ngram_counts["depth"].to_numpy()
    levels = []
    for depth in range(depths.max() + 1):
        ngrams, counts = (
            ngram_counts[name].to_numpy()[depths == depth] for name in ("gram", "n")
        )
        offsets = np.append(np.flatnonzero(run_start_mask(ngrams >> 8)), len(ngrams))
        contexts = ngrams[offsets[:-1]] >> 8
        escapes = np.diff(offsets)
        mass_left = escapes_left = np.zeros_like(escapes)
        if levels:
            parent_level = levels[-1]
            suffixes = ngrams & ((1 << 8 * depth) - 1)
            parents = np.searchsorted(
                parent_level.contexts, suffixes[offsets[:-1]] >> 8
            )
            excluded_counts = parent_level.counts[
                np.searchsorted(parent_level.grams, suffixes)
            ]
            mass_left = (
                parent_level.mass[parents]
                - segment_sums(excluded_counts, offsets)
                - escapes
            )
            escapes_left = parent_level.escapes[parents] - escapes
        mass = segment_sums(counts, offsets) + escapes
        levels.append(
            ContextLevel(
                ngrams, counts, contexts, mass, escapes, mass_left, escapes_left
            )
        )
    return levels


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of all texts in bounded chunks, with the text offsets within each chunk.

    N-grams whose symbol is the separator byte are padding between texts, not part of any text.
    """
    data, offsets = get_utf8_buffers(texts)
    padded = np.insert(data, np.repeat(offsets, order), _SEPARATOR_BYTE)
    windows = sliding_uint64_view(padded, ">")[: len(padded) - order]
    offsets = offsets + order * np.arange(len(offsets))
    for start in range(0, len(windows), _GRAMS_AT_ONCE):
        ngrams = windows[start : start + _GRAMS_AT_ONCE] >> 8 * (7 - order)
        yield ngrams.view(np.int64), (offsets - start).clip(0, len(ngrams))


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, max_bytes=4 * _SLICE_BYTES):
        for lang in batch["lang"].unique():
            for ngrams, _ in _iter_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                ngram_counts = pc.value_counts(ngrams[ngrams & 0xFF != _SEPARATOR_BYTE])
                columns = [pa.repeat(lang, len(ngram_counts)), *ngram_counts.flatten()]
                yield pa.record_batch(columns, ["lang", "gram", "n"])


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    lengths = model.code_lengths(texts)
    min_lengths = lengths.min(axis=1)
    columns = {
        "lang_pred": pa.array(list(model.trees)).take(lengths.argmin(axis=1)),
        "score": 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1),
        "bits_per_byte": min_lengths / np.diff(get_utf8_buffers(texts)[1]).clip(1),
    }
    return pa.record_batch(columns).to_struct_array()
