import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tabwarden.llm import jaccard_join, jobs, jobs_sql
from tabwarden.llm.jaccard_join import cluster_by_jaccard, deduplicate_by_jaccard
from tabwarden.llm.minhash import SimilarityConfig, prefilter_pairs, sketch
from tests.llm.corpus import (
    documents,
    prose,
    tile_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def make_near_duplicate_texts():
    """Generate a large near-threshold cluster, an edit chain, duplicates and unrelated texts."""
    rng = random.Random(2)
    texts = [prose(i, 60) for i in range(30)]

    def replace_words(tokens, n_edits):
        positions = rng.sample(range(len(tokens)), n_edits)
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(tokens)
        ]

    texts += [
        " ".join(replace_words(words("family", 150), rng.randint(0, 3)))
        for _ in range(90)
    ]
    chain_words = words("chain", 150)
    for _ in range(25):
        chain_words = replace_words(chain_words, 2)
        texts.append(" ".join(chain_words))
    texts += [texts[0]] * 50
    return rng.sample(texts, len(texts))


def brute_force_clusters(texts):
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    adjacency = np.array(
        [[5 * len(a & b) >= 4 * len(a | b) for b in shingles] for a in shingles]
    )
    reachable = adjacency
    for _ in range(len(texts).bit_length()):
        reachable = reachable @ reachable
    return [
        (i, row.argmax(), adjacency[i].sum() - 1, row.sum(), row.argmax() == i)
        for i, row in enumerate(reachable)
    ]


def test_tiling_counts_each_link_once(spark):
    texts = make_near_duplicate_texts()
    clusters_df = cluster_by_jaccard(
        documents(spark, list(enumerate(texts))), block_texts=16
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts)


def make_templated_texts(n_texts, n_fields, seed):
    """Yield copies of a template, each with ``n_fields`` words replaced at random."""
    rng = random.Random(seed)
    template = words("form", 150)
    for _ in range(n_texts):
        replacements = {i: f"x{rng.random()}" for i in rng.sample(range(150), n_fields)}
        yield " ".join(replacements.get(i, word) for i, word in enumerate(template))


@pytest.mark.parametrize("n_loose", [0, 12])
def test_dense_cluster_keeps_all_links_at_linear_cost(spark, as_if_huge, n_loose):
    texts = [
        *make_templated_texts(400, 1, "tight"),
        *make_templated_texts(n_loose, 3, "loose"),
    ]
    texts += [*texts[:30], prose("other", 150)]
    with tile_rows(jaccard_join) as row_counts:
        clusters_df = cluster_by_jaccard(
            documents(spark, list(enumerate(texts))), block_texts=16
        )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts)
    # Comparing all pairs of blocks would replicate every text to 25 tiles.
    assert row_counts[0] < 4 * len(texts)


def test_empty_blocks_do_not_drop_links(spark):
    texts = [
        f"{prose(cluster, 80)} x{variant}"
        for cluster in range(12)
        for variant in range(3)
    ]
    clusters_df = cluster_by_jaccard(
        documents(spark, list(enumerate(texts))), block_texts=1
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts)


def test_job_matches_sql(spark, small_dir, over_documents):
    expected = over_documents(jobs_sql.NEAR_DUPLICATE_CLUSTERS_SQL)
    assert_same_rows(jobs.find_near_copies(spark, small_dir), expected)


def test_deduplication_keeps_one_row_per_cluster_with_edge_cases(spark):
    prefix, first_suffix, second_suffix = (prose(seed, 40_000) for seed in range(3))
    rows = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h"),
        (3, "a b c d e f"),
        (4, None),
        (5, " "),
        (6, "too short"),
        (6, "too short"),
        (6, "same id"),
        (7, "too\nshort"),
        (None, "too short"),
        (None, "no id"),
        (8, f"{prefix} {first_suffix}"),
        (9, f"{prefix} {second_suffix}"),
        (10, f"New {prefix} {first_suffix}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = deduplicate_by_jaccard(docs)
    assert deduped_df.columns == docs.columns
    expected = [rows[i] for i in (0, 2, 3, 5, 7, 10, 11, 12)]
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_pruning_cutoffs_match_posterior_tolerance():
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches, n):
        density = grid**matches * (1 - grid) ** (n - matches)
        return density[grid >= 0.8].sum() / density.sum()

    for n, cutoff in SimilarityConfig().looks():
        assert (
            posterior(cutoff - 1, n)
            < SimilarityConfig().tolerance
            <= posterior(cutoff, n)
        )
        assert (
            sum(math.comb(n, m) * 0.8**m * 0.2 ** (n - m) for m in range(cutoff)) < 1e-6
        )


@pytest.mark.parametrize(("shared", "survivors"), [(160, 300), (60, 0)])
def test_signatures_estimate_similarity_and_prune_only_dissimilar_pairs(
    shared, survivors
):
    n_unique = (200 - shared) // 2
    spans = (range(shared + n_unique), range(n_unique, 200))
    texts = [
        " ".join(f"w{pair}x{i}" for i in span) for pair in range(300) for span in spans
    ]
    config = SimilarityConfig(shingle_words=1)
    signature_bytes = sketch(pa.array(texts), config).field("signature").to_pylist()
    signatures = np.stack(
        [np.frombuffer(buffer, np.uint16) for buffer in signature_bytes]
    )
    left = np.arange(0, 600, 2)
    right = np.arange(1, 600, 2)

    estimates = (signatures[left] == signatures[right]).mean(axis=1)
    jaccard = shared / 200
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.std() == pytest.approx(
        math.sqrt(jaccard * (1 - jaccard) / 160), rel=0.15
    )
    assert prefilter_pairs(signatures, left, right, config.looks()).sum() == survivors


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []
