"""A text quality classifier based on Bradley-Terry ranking.

Each text has a raw score (``strength``) that is linear in its surface features. The probability of
preferring one text to another is the logistic function of their score difference. Weights are
fitted to preference pairs. Pairs only determine a ranking, so the decision boundary is set at a
quantile of the raw scores over the whole corpus.

The corpus is scanned once, by ``extract_text_features``; all other steps use its narrow output.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, exp, expr, floor

from tabwarden.functions.hashing import seeded_uniform
from tabwarden.functions.sql import literal
from tabwarden.llm.batches import (
    matrix_to_list_array,
    list_array_to_matrix,
    find_words,
    hash_spans,
    make_text_udf,
    run_start_mask,
    segment_sums,
    get_utf8_buffers,
    hash_word_ngrams,
)
from tabwarden.llm.documents import text_or_empty
from tabwarden.operators.joins import lookup_join
from tabwarden.operators.summary import summarize
from tabwarden.runtime import checkpointed

MAX_PAIRS = 50_000
N_FEATURES = 26

_L2_PENALTY = 1e-4
_NEWTON_STEPS = 50
_STRENGTH_BINS = 16_384

_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = range(6)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1], ``predicted`` and the raw ``strength`` for each row.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). At most ``max_pairs`` pairs
    are sampled from them and collected for training. The lowest-ranked ``reject_share`` of the
    corpus scores below ``threshold`` and is predicted 0; it defaults to the fraction that
    misclassifies the fewest labels.

    Scores depend only on the full text, so ties and duplicate rows get the same score. Null texts
    are treated as empty. Labels that are null, tied or have no matching document are ignored.
    Unless both classes are labelled, every text scores ``threshold``. Other columns are ignored.
    Empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"The threshold must lie between 0 and 1, not {threshold}")
    features = checkpointed(extract_text_features(docs))
    votes = (
        labels.groupBy("doc_id").agg(avg("quality").alias("vote")).filter("vote != 0.5")
    )
    majority_labels = votes.selectExpr("doc_id", "vote > 0.5 AS good")
    labelled = checkpointed(lookup_join(features, majority_labels, ["doc_id"], "inner"))
    raw_score = compute_raw_score(
        fit_weights(_differences_by_label(labelled, max_pairs))
    )
    scored = features.select("doc_id", raw_score.alias("strength"))
    if reject_share is None:
        reject_share = _find_best_reject_fraction(
            scored, labelled.select("good", raw_score.alias("strength"))
        )
    cutoff = summarize(scored, ["strength"], [reject_share])["strength"].quantiles.get(
        reject_share, 0
    )
    score = threshold / (threshold + (1 - threshold) * exp(cutoff - F.col("strength")))
    predicted = (score >= threshold).cast("int")
    return scored.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "strength"
    )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features``: character, word, line and repetition stats in [0, 1]."""
    features = make_text_udf(_extract_batch_features, "array<float>")(text_or_empty())
    return docs.select("doc_id", features.alias("features"))


def preference_differences(
    features: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Return feature differences for up to ``max_pairs`` ``(winner_id, loser_id)`` pairs.

    The result is the input to ``fit_weights``.
    """
    doc_features = features.groupBy("doc_id").agg(F.min("features"))
    pairs = _sample_rows(
        preferences, ["winner_id", "loser_id"], preferences.count(), max_pairs
    )
    for side in ("winner", "loser"):
        pairs = pairs.join(doc_features.toDF(f"{side}_id", side), f"{side}_id")
    pairs = pairs.toArrow().sort_by(
        [("winner_id", "ascending"), ("loser_id", "ascending")]
    )
    if not len(pairs):
        return np.zeros((0, N_FEATURES))
    return list_array_to_matrix(pairs["winner"]).astype(
        np.float64
    ) - list_array_to_matrix(pairs["loser"])


def fit_weights(differences: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised logistic loss on winner-minus-loser feature differences."""
    weights = np.zeros(differences.shape[1])
    if not len(differences):
        return weights
    scale = np.sqrt((differences**2).mean(axis=0)).clip(min=0.05)
    scaled = differences / scale

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -scaled @ weights).mean()
            + _L2_PENALTY / 2 * weights @ weights
        )

    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = _L2_PENALTY * weights - error_prob @ scaled / len(scaled)
        hessian = (scaled.T * (error_prob * (1 - error_prob))) @ scaled / len(scaled)
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights / scale


def compute_raw_score(weights: np.ndarray) -> Column:
    """Return the dot product of ``weights`` and the features from ``extract_text_features``."""
    terms = (
        f"features[{i}] * {literal(weight)}"
        for i, weight in enumerate(weights.tolist())
    )
    return expr(" + ".join(terms))


def _sample_rows(
    df: DataFrame, columns: list[str], n_rows: int, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` of ``n_rows`` rows in a deterministic pseudorandom order."""
    with_draws = df.selectExpr(
        *columns, f"{seeded_uniform('quality', columns)} AS draw"
    )
    candidates = with_draws.filter(F.col("draw") * n_rows <= 2 * sample_size + 100)
    return candidates.orderBy("draw").limit(sample_size).drop("draw")


def _differences_by_label(labelled: DataFrame, max_pairs: int) -> np.ndarray:
    """Return good-minus-bad feature differences for pairs sampled after deduplication."""
    labelled = checkpointed(labelled.select("good", "features").distinct())
    counts = dict(labelled.groupBy("good").count().collect())
    if len(counts) < 2:
        return np.zeros((0, N_FEATURES))
    rng, matrices = np.random.default_rng(0), []
    for label in (True, False):
        examples = labelled.filter(F.col("good") == label)
        sample = _sample_rows(
            examples, ["features"], counts[label], max_pairs
        ).toArrow()
        matrices.append(
            list_array_to_matrix(sample["features"])[
                rng.permutation(max_pairs) % len(sample)
            ]
        )
    return matrices[0].astype(np.float64) - matrices[1]


def _find_best_reject_fraction(scored: DataFrame, labelled: DataFrame) -> float:
    """Find the fraction of the corpus to reject that misclassifies the fewest labels."""
    low, high = scored.agg(F.min("strength"), F.max("strength")).first()
    if low == high:
        return 0.0
    histogram = (
        scored.unionByName(labelled, allowMissingColumns=True)
        .groupBy(
            floor((F.col("strength") - low) / (high - low) * _STRENGTH_BINS).alias(
                "bin"
            )
        )
        .agg(
            *(
                count_if(expr(condition))
                for condition in ("good IS NULL", "good", "NOT good")
            )
        )
        .toArrow()
        .sort_by("bin")
    )
    n_rejected, n_good, n_bad = (
        np.append(0, np.cumsum(col)) for col in histogram.columns[1:]
    )
    best_bins = np.flatnonzero(n_good - n_bad == (n_good - n_bad).min())
    # This fraction's quantile lies halfway between the last rejected and the first accepted text.
    return float(
        np.clip(
            (n_rejected[best_bins[len(best_bins) // 2]] - 0.5) / (n_rejected[-1] - 1),
            0,
            1,
        )
    )


def _build_byte_class_table() -> np.ndarray:
    """Map each byte value to a character class. Non-ASCII bytes count as lowercase letters."""
    byte_classes = np.where(np.arange(256) < 128, _SYMBOL, _LETTER).astype(np.uint8)
    for byte_class, characters in (
        (_LETTER, string.ascii_lowercase),
        (_CAPITAL, string.ascii_uppercase),
        (_DIGIT, string.digits),
        (_PUNCTUATION, ".,;:?!'\"()-"),
        (_SPACE, string.whitespace),
    ):
        byte_classes[list(characters.encode())] = byte_class
    return byte_classes


def _extract_batch_features(texts: pa.Array) -> pa.Array:
    data, offsets = get_utf8_buffers(texts)
    byte_classes = _build_byte_class_table().take(data)
    starts, ends, word_offsets = find_words(data, offsets)
    word_hashes = hash_spans(data, starts, ends)
    lengths = ends - starts
    n_words = np.diff(word_offsets).clip(min=1)
    n_word_bytes = segment_sums(lengths, word_offsets).clip(min=1)
    starts_with_letter = byte_classes[starts] <= _CAPITAL
    repeats_previous = ~run_start_mask(word_hashes)
    repeats_previous[word_offsets[word_offsets < len(word_hashes)]] = False

    def char_fraction(byte_class: int) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(np.flatnonzero(byte_classes == byte_class), offsets)
            )
            / n_word_bytes
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, word_offsets) / n_words

    features = [
        *map(char_fraction, (_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL)),
        word_fraction(~starts_with_letter),
        word_fraction(starts_with_letter & (lengths <= 3)),
        word_fraction(byte_classes[ends - 1] == _PUNCTUATION),
        word_fraction(repeats_previous),
        _duplicate_fraction(*hash_word_ngrams(word_hashes, word_offsets, 1)),
        _duplicate_fraction(*hash_word_ngrams(word_hashes, word_offsets, 3)),
        np.diff(np.searchsorted(np.flatnonzero(data == ord("\n")), offsets)) / n_words,
        n_word_bytes / n_words / 20,
        np.log(n_words) / 12,
    ]
    features = np.stack(features, axis=1).clip(0, 1).astype(np.float32)
    # Square-root terms let the linear model peak at an intermediate feature value.
    return matrix_to_list_array(np.hstack([features, np.sqrt(features)]))


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of hashes in each segment that duplicate an earlier one."""
    sizes = np.diff(offsets)
    segment_ids = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    return (
        1
        - segment_sums(
            run_start_mask(np.sort(segment_ids << 48 | hashes >> 16)), offsets
        )
        / sizes
    )
