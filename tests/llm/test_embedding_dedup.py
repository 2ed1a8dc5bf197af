import math

import numpy as np
import pytest

from tabwarden.llm import embedding_dedup
from tabwarden.llm.embedding_dedup import SearchConfig, cluster_embeddings
from tabwarden.llm.multi_index import MultiIndex
from tests.llm.corpus import tile_rows, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_near_duplicate_vectors():
    """Return embedding rows and their brute-force adjacency matrix.

    Includes random vectors, near-duplicates close to the similarity threshold, and a dense cluster.
    """
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(500, 32))
    near_duplicates = base_vectors[:250] + 0.19 * rng.normal(size=(250, 32))
    dense_cluster = base_vectors[-1] + 0.12 * rng.normal(size=(300, 32))
    vectors = np.concatenate(
        [base_vectors, near_duplicates, dense_cluster, dense_cluster[:40]]
    )
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), adjacency


def test_nearest_cells_are_ordered_by_distance():
    vectors = np.random.default_rng(0).normal(size=(200, 9))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    assert (index.nearest_cells(vectors, 100) == expected).all()
    assert (index.nearest_cells(vectors, 4) == expected[:, :4]).all()


def test_high_recall_against_brute_force_without_duplicate_or_false_links(table):
    rows, adjacency = make_near_duplicate_vectors()
    config = SearchConfig(cell_rows=8, block_rows=50)
    actual = sorted(
        cluster_embeddings(table(VECTORS_SCHEMA, rows).repartition(3), config).collect()
    )
    link_counts = np.array([row.n_links for row in actual])
    expected_counts = adjacency.sum(axis=1) - 1

    assert (link_counts <= expected_counts).all()
    assert link_counts.sum() >= 0.99 * expected_counts.sum() > 10_000
    assert link_counts[:250].sum() >= 0.98 * expected_counts[:250].sum() > 100
    assert actual[0].measured_recall >= config.target_recall
    reachability = adjacency.astype(np.float32)
    for _ in range(6):
        reachability = np.minimum(reachability @ reachability, 1)
    assert all(reachability[row.vec_id, row.component_id] for row in actual)
    assert (
        np.mean(
            [row.component_id == reachability[row.vec_id].argmax() for row in actual]
        )
        > 0.99
    )


@pytest.mark.parametrize(("n_loose", "cell_rows"), [(0, 64), (16, 8), (16, 10_000)])
def test_dense_cluster_preserves_all_links_at_linear_cost(table, n_loose, cell_rows):
    rng = np.random.default_rng(4)
    noise_scales = np.array([0.03] * 1600 + [0.2] * n_loose)
    vectors = 1 + noise_scales[:, None] * rng.normal(size=(len(noise_scales), 32))
    vectors = np.concatenate([vectors, vectors[:50]])
    labels = np.arange(len(vectors)) % 2
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    config = SearchConfig(target_recall=1, cell_rows=cell_rows, block_rows=10)
    with tile_rows(embedding_dedup) as tile_row_counts:
        actual = sorted(
            cluster_embeddings(
                table(VECTORS_SCHEMA, rows).repartition(3), config
            ).collect()
        )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    assert [row.n_links for row in actual] == list(adjacency.sum(axis=1) - 1)
    assert [row.component_id for row in actual[:1600]] == list(labels[:1600])
    # An all-pairs grid would replicate every vector to 159 tiles within its own cell alone.
    assert tile_row_counts[0] <= n_loose * len(rows)


def test_recall_is_null_without_similar_pairs(table):
    rows = [(i, vector, 0) for i, vector in enumerate(np.eye(8).tolist())]
    actual = cluster_embeddings(table(VECTORS_SCHEMA, rows)).collect()
    assert [row.measured_recall for row in actual] == [None] * 8


def test_recall_queries_scale_with_table_size_in_bounded_batches(table, monkeypatch):
    original_neighbours = embedding_dedup._neighbours
    query_batches = []

    def spy_on_neighbours(nodes, index, dense_clusters, depth, queries, search):
        query_batches.append(queries["node"].to_pylist())
        return original_neighbours(nodes, index, dense_clusters, depth, queries, search)

    monkeypatch.setattr(embedding_dedup, "_neighbours", spy_on_neighbours)
    vectors = np.random.default_rng(5).normal(size=(4800, 32)).tolist()
    rows = [(i, vector, 0) for i, vector in enumerate(vectors)]
    cluster_embeddings(table(VECTORS_SCHEMA, rows), SearchConfig(recall_queries=16))
    queried_nodes = [node for batch in query_batches for node in batch]
    assert (
        len(queried_nodes) == len(set(queried_nodes)) >= 48
        and max(map(len, query_batches)) <= 32
    )


def test_invalid_or_mismatched_vectors_are_not_linked(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e300, 1e298], 0),
        (None, [1e-300, 0.0], 0),
        (3, [1.0, 0.0], 1),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0, 0.0], 0),
        (7, [-1.0, 0.0], 0),
        *((10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)),
    ]
    actual = cluster_embeddings(
        with_conflicting_columns(table(VECTORS_SCHEMA, rows))
    ).collect()
    expected = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (None, 3, 1, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows[4:]]
    assert sorted((row[:4] for row in actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(table):
    assert cluster_embeddings(table(VECTORS_SCHEMA, [])).collect() == []
