"""Near-duplicate detection for embeddings using an inverted multi-index.

Identical vectors are collapsed into one node. Each node is assigned to one index cell and probes
its nearest cells, where it is compared exactly with the assigned nodes that share its label. The
probe depth is the smallest that reaches the target recall for synthetic neighbours at the
threshold. It is then increased until it also does so for a sample's true neighbours, which are
found by brute force over all nodes.

Large cells are split into tiles of bounded size, so no cell is truncated and pairs are never
shuffled. Angles obey the triangle inequality, so a tight cluster detected in the sample is a
clique, whose members need no pairwise comparison. A clique counts as one node when fitting the
codebooks, and its internal links are excluded from recall because they would mask other misses.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    col,
    explode,
    expr,
    first,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from tabwarden.llm.batches import matrix_to_list_array, list_array_to_matrix
from tabwarden.llm.links import (
    CLIQUE_MARGIN,
    NO_CLIQUE,
    LINK_COUNTS_SCHEMA,
    blocks_to_compare,
    classes,
    count_clique_links,
    in_same_clique,
    numbered,
    assign_block,
    tally,
)
from tabwarden.llm.multi_index import MultiIndex, unit_vectors
from tabwarden.operators.joins import lookup_join
from tabwarden.runtime import (
    checkpointed,
    get_shuffle_partitions,
    create_small_dataframe,
)

logger = logging.getLogger(__name__)

_USABLE = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
)
_CELL = ("label", "size", "cell")
_SAMPLE_PER_CENTRE = 32
_SAMPLE_PER_CLIQUE = 4


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, target recall and the size limits that bound memory use.

    The codebooks target ``cell_rows`` nodes per cell for the largest label, and are fitted on at
    most ``max_sample`` nodes. Recall is measured on ``recall_queries`` of those, and on one in
    ``recall_every`` of the remaining nodes, in blocks of about ``recall_queries``. Each block
    requires a full scan of the nodes.
    """

    threshold: float = 0.98
    target_recall: float = 0.995
    cell_rows: int = 64
    max_sample: int = 65_536
    recall_queries: int = 1024
    block_rows: int = 1024
    recall_every: int = 100

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError("The threshold and the target recall must lie in (0, 1]")
        if self.recall_every < 1:
            raise ValueError("recall_every must be at least 1")


@dataclass(frozen=True)
class CliqueCentres:
    """The ``centres`` of near-duplicate clusters and their ``kinds`` (label and vector length).

    Any two nodes with a cosine similarity of at least ``reach`` to the same centre are linked.
    """

    centres: np.ndarray
    kinds: np.ndarray
    reach: float

    @classmethod
    def find(cls, sample: pa.RecordBatch, threshold: float) -> CliqueCentres:
        """Greedily select centres from the sample's densest neighbourhoods."""
        vectors = _full_width_unit_vectors(sample)
        kinds = sample["kind"].to_numpy()
        adjacency = (vectors @ vectors.T >= threshold) & (kinds[:, None] == kinds)
        seeds, sums = [], np.zeros_like(vectors)
        while (degrees := adjacency.sum(axis=1)).max() >= _SAMPLE_PER_CLIQUE:
            seeds.append(degrees.argmax())
            members = np.flatnonzero(adjacency[seeds[-1]])
            sums[seeds[-1]], adjacency[:, members] = vectors[members].sum(axis=0), False
        centres = sums[seeds] / np.linalg.norm(sums[seeds], axis=1, keepdims=True)
        return cls(
            centres, kinds[seeds], math.cos(math.acos(threshold) / 2) + CLIQUE_MARGIN
        )

    def cliques(self, vectors: pa.Array, kinds: pa.Array) -> np.ndarray:
        """Return the index of the first centre in range of each node, or ``NO_CLIQUE``."""
        if not len(self.centres):
            return np.full(len(vectors), NO_CLIQUE)
        in_range = (
            unit_vectors(vectors, self.centres.shape[1]) @ self.centres.T >= self.reach
        )
        in_range &= kinds.to_numpy()[:, None] == self.kinds
        return np.where(in_range.any(axis=1), in_range.argmax(axis=1), NO_CLIQUE)


def cluster_embeddings(
    vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster rows of ``vec_id``, ``embedding`` and ``label`` into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component), ``kept``
    (whether the row has that id) and the index's ``measured_recall`` for each input row. Two rows
    are linked only if their labels and lengths match and their double-precision cosine similarity
    is at least the threshold. Recall is null if brute force found no pairs to measure it on.

    A row has no links if its label or vector is null, or the vector is empty, zero or has a null or
    non-finite element. Duplicate rows are linked and get the same result. A component id is null
    only if all ids in the component are. Other columns are ignored. Empty input gives empty output.
    """
    digest_expr = "array(xxhash64(label, embedding), xxhash64(embedding, label, 1))"
    hashed = vectors.selectExpr(
        "vec_id", "label", "embedding", f"if({_USABLE}, {digest_expr}, NULL) AS digest"
    )
    nodes = numbered(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest", "label")
        .agg(
            *map(expr, ["count(*) AS copies", "min(vec_id) AS first"]),
            first("embedding"),
        )
        .toDF("digest", "label", "copies", "first", "embedding")
        .withColumn("kind", xxhash64("label", size("embedding")))
    )
    link_counts, recall = _find_links(nodes, search)
    ids = checkpointed(hashed.select("vec_id", "digest"))
    clustered = lookup_join(
        ids.filter("digest IS NOT NULL"), classes(nodes, link_counts), ["digest"]
    )
    return clustered.unionByName(
        ids.filter("digest IS NULL"), allowMissingColumns=True
    ).select(
        "vec_id",
        expr("coalesce(n_links, 0) AS n_links"),
        expr("coalesce(head, vec_id) AS component_id"),
        expr("coalesce(head, vec_id) <=> vec_id AS kept"),
        lit(recall).alias("measured_recall"),
    )


def _find_links(
    nodes: DataFrame, search: SearchConfig
) -> tuple[DataFrame, float | None]:
    """Return the tile and clique link counts, and the recall measured against brute force."""
    total, max_kind_size = (
        nodes.groupBy("kind").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total:
        return create_small_dataframe(nodes.sparkSession, [], LINK_COUNTS_SCHEMA), None
    n_centres = math.ceil(
        min(
            math.sqrt(max_kind_size / search.cell_rows),
            search.max_sample / _SAMPLE_PER_CENTRE,
        )
    )
    sample_size = min(
        max(_SAMPLE_PER_CENTRE * n_centres, search.recall_queries), search.max_sample
    )
    sample = _sample_nodes(nodes, total, sample_size)
    width = int(np.bincount(sample["embedding"].value_lengths().to_numpy()).argmax())
    clique_centres = CliqueCentres.find(
        sample[: search.recall_queries], search.threshold
    )
    sample = _deduplicate_by_clique(sample, clique_centres)
    index = MultiIndex.fit(unit_vectors(sample["embedding"], width), n_centres)

    queries = sample[: search.recall_queries]
    depth = _estimate_probe_depth(
        index, unit_vectors(queries["embedding"], width), search
    )
    while True:
        blocks = _iter_query_blocks(nodes, total, queries, clique_centres, search)
        counts = [
            _neighbours(nodes, index, clique_centres, depth, block, search)
            for block in blocks
        ]
        n_true, n_found = map(sum, zip(*counts))
        recall = n_found / n_true if n_true else None
        if recall is None or recall >= search.target_recall:
            break
        depth *= 2
    logger.info(
        "Visiting %d of %d cells finds %d of %d pairs",
        depth,
        index.n_cells,
        n_found,
        n_true,
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, search.threshold)

    routed = checkpointed(_assign_probe_cells(nodes, index, clique_centres, depth))
    # Repartition explicitly, or Spark reuses the join's partitioning and runs a whole cell in one task.
    tile_keys = [*_CELL, "tile"]
    tiled = _tiles(routed, search.block_rows).repartition(
        get_shuffle_partitions(nodes.sparkSession), *tile_keys
    )
    link_counts = tiled.groupBy(tile_keys).applyInArrow(link_tile, LINK_COUNTS_SCHEMA)
    return link_counts.union(count_clique_links(routed)), recall


def _sample_nodes(nodes: DataFrame, total: int, sample_size: int) -> pa.RecordBatch:
    """Draw a deterministic pseudo-random sample by taking the nodes with the smallest digests."""
    prefilter = col("digest")[0] / 2.0**64 + 0.5 <= (2 * sample_size + 100) / total
    sample = nodes.filter(prefilter).orderBy("digest").limit(sample_size)
    return (
        sample.select("node", "kind", "embedding")
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )


def _deduplicate_by_clique(
    sample: pa.RecordBatch, crowds: CliqueCentres
) -> pa.RecordBatch:
    cliques = crowds.cliques(sample["embedding"], sample["kind"])
    keep_mask = cliques == NO_CLIQUE
    keep_mask[np.unique(cliques, return_index=True)[1]] = True
    return sample.filter(keep_mask)


def _full_width_unit_vectors(nodes: pa.RecordBatch) -> np.ndarray:
    width = int(nodes["embedding"].value_lengths().to_numpy().max())
    return unit_vectors(nodes["embedding"], width)


def _estimate_probe_depth(
    index: MultiIndex, queries: np.ndarray, search: SearchConfig
) -> int:
    """Estimate how many cells to probe, using random synthetic neighbours at the threshold."""
    queries = np.repeat(queries, 4, axis=0)
    noise = np.random.default_rng(0).normal(size=queries.shape)
    noise -= (noise * queries).sum(axis=1, keepdims=True) * queries
    noise /= np.linalg.norm(noise, axis=1, keepdims=True).clip(min=1e-12)
    neighbours = search.threshold * queries + math.sqrt(1 - search.threshold**2) * noise
    assigned_cells = index.nearest_cells(neighbours, 1)
    depth = 16
    while True:
        recalls = (index.nearest_cells(queries, depth) == assigned_cells).sum(
            axis=0
        ).cumsum() / len(queries)
        if recalls[-1] >= search.target_recall:
            return int(np.argmax(recalls >= search.target_recall)) + 1
        depth *= 4


def _iter_query_blocks(
    nodes: DataFrame,
    total: int,
    first_block: pa.RecordBatch,
    crowds: CliqueCentres,
    search: SearchConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield ``first_block``, then one in ``recall_every`` of the other nodes, a block at a time."""
    yield first_block
    n_blocks = math.ceil(total / search.recall_every / search.recall_queries)
    remaining = nodes.filter(~col("node").isin(first_block["node"].to_pylist()))
    bucket = pmod(col("digest")[1], lit(n_blocks * search.recall_every))
    for block_id in range(n_blocks):
        block = (
            remaining.filter(bucket == block_id)
            .orderBy("digest")
            .select(first_block.column_names)
            .toArrow()
        )
        if len(block):
            yield _deduplicate_by_clique(block.combine_chunks().to_batches()[0], crowds)


def _neighbours(
    nodes: DataFrame,
    index: MultiIndex,
    crowds: CliqueCentres,
    depth: int,
    queries: pa.RecordBatch,
    search: SearchConfig,
) -> tuple[int, int]:
    """Count the queries' true neighbours outside their cliques, and how many the index finds."""
    query_vectors = _full_width_unit_vectors(queries)
    width = query_vectors.shape[1]
    query_cliques = crowds.cliques(queries["embedding"], queries["kind"])
    query_nodes = queries["node"].to_numpy()
    query_kinds = queries["kind"].to_numpy()
    probe_cells = index.nearest_cells(
        unit_vectors(queries["embedding"], index.width), depth
    )

    def count_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_true = n_found = 0
        for batch in batches:
            for block in pa.table(batch).to_batches(search.block_rows):
                is_match = (
                    query_vectors @ unit_vectors(block["embedding"], width).T
                    >= search.threshold
                )
                is_match &= query_kinds[:, None] == block["kind"].to_numpy()
                is_match &= query_nodes[:, None] != block["node"].to_numpy()
                cliques = crowds.cliques(block["embedding"], block["kind"])
                is_match &= ~in_same_clique(query_cliques[:, None], cliques)
                query_idx, neighbour_idx = np.nonzero(is_match)
                assigned_cells = index.nearest_cells(
                    unit_vectors(block["embedding"], index.width), 1
                )
                n_true += len(query_idx)
                n_found += int(
                    _is_cell_probed(
                        probe_cells, query_idx, assigned_cells[neighbour_idx, 0]
                    ).sum()
                )
        yield pa.record_batch({"true": [n_true], "found": [n_found]})

    counts = nodes.select(queries.column_names).mapInArrow(
        count_neighbours, "true bigint, found bigint"
    )
    n_true, n_found = counts.groupBy().sum().first()
    return n_true, n_found


def _is_cell_probed(
    probe_cells: np.ndarray, query_idx: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Return whether ``cells[i]`` is in ``probe_cells[query_idx[i]]``, for each ``i``."""
    is_probed = np.zeros(len(query_idx), bool)
    for probe in probe_cells.T:
        is_probed |= probe[query_idx] == cells
    return is_probed


def _assign_probe_cells(
    nodes: DataFrame, index: MultiIndex, crowds: CliqueCentres, depth: int
) -> DataFrame:
    """Add each node's ``clique`` and ``route`` (the cells to probe, its assigned cell first)."""

    @arrow_udf("array<int>")
    def route_udf(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            index.nearest_cells(unit_vectors(vectors, index.width), depth)
        )

    @arrow_udf("bigint")
    def clique_udf(vectors: pa.Array, kinds: pa.Array) -> pa.Array:
        return pa.array(crowds.cliques(vectors, kinds))

    routed = nodes.withColumns(
        {"route": route_udf("embedding"), "clique": clique_udf("embedding", "kind")}
    )
    return routed.select("node", "copies", "label", "embedding", "route", "clique")


def _tiles(routed: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each node to the tiles where it is a candidate (``lives``) or query (``visits``).

    A cell's tiles form a grid: rows are blocks of its assigned nodes, and columns are blocks of the
    nodes that probe it. Tiles that would compare the core clique with itself are skipped.
    """
    probes = routed.selectExpr(
        "*", "size(embedding) AS size", "posexplode(route) AS (step, cell)"
    )
    row = assign_block("rest_rows", "core_rows")
    column = assign_block("rest_columns", "core_columns")
    grid_width = expr("rest_columns + core_columns")
    query_tiles = transform(
        blocks_to_compare("rest_rows", "core_rows"), lambda i: i * grid_width + column
    )
    candidate_tiles = transform(
        blocks_to_compare("rest_columns", "core_columns"),
        lambda j: col("row") * grid_width + j,
    )
    is_assigned_cell = col("step") == 0
    tiles = when(is_assigned_cell, array_union(query_tiles, candidate_tiles)).otherwise(
        query_tiles
    )
    return (
        lookup_join(
            probes, checkpointed(_plan_cell_blocks(probes, block_rows)), _CELL, "inner"
        )
        .withColumn("in_core", expr("clique <=> core"))
        .withColumn("row", when(is_assigned_cell, row))
        .withColumn("tile", explode(tiles))
        .withColumn("lives", expr("tile DIV (rest_columns + core_columns) <=> row"))
        .withColumn("visits", col("tile") % grid_width == column)
        .select(
            *_CELL,
            "tile",
            "lives",
            "visits",
            "node",
            "copies",
            "clique",
            "embedding",
            "route",
        )
    )


def _plan_cell_blocks(probes: DataFrame, block_rows: int) -> DataFrame:
    """Compute core and non-core block counts for each cell that has candidate pairs.

    A cell's ``core`` is the clique with the most probes into it, if they exceed ``block_rows``.
    """
    core_expr = (
        "max(struct(visitors, residents, clique)) "
        f"FILTER (WHERE clique != {NO_CLIQUE} AND visitors > {block_rows}) AS core"
    )
    return (
        probes.groupBy(*_CELL, "clique")
        .agg(expr("count_if(step = 0) AS residents"), expr("count(*) AS visitors"))
        .groupBy(*_CELL)
        .agg(
            *(F.sum(name).alias(name) for name in ("residents", "visitors")),
            expr(core_expr),
        )
        .filter("residents > 0 AND visitors > 1")
        .selectExpr(
            *_CELL,
            "core.clique AS core",
            f"ceil(nvl(core.residents, 0) / {block_rows}) AS core_rows",
            f"ceil(nvl(core.visitors, 0) / {block_rows}) AS core_columns",
            f"ceil((residents - nvl(core.residents, 0)) / {block_rows}) AS rest_rows",
            f"ceil((visitors - nvl(core.visitors, 0)) / {block_rows}) AS rest_columns",
        )
    )


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    (tile,) = tile.sort_by("node").combine_chunks().to_batches()
    vectors = unit_vectors(tile["embedding"], tile["size"][0].as_py())
    query_idx, candidate_idx = (
        np.flatnonzero(tile[role]) for role in ("visits", "lives")
    )
    left, right = np.nonzero(vectors[query_idx] @ vectors[candidate_idx].T >= threshold)
    left = query_idx[left]
    right = candidate_idx[right]
    probe_cells = list_array_to_matrix(tile["route"])
    # Nodes that probe each other's cells match twice, so count only the probe from the smaller id.
    keep_mask = (left < right) | ~_is_cell_probed(
        probe_cells, right, probe_cells[left, 0]
    )
    cliques = tile["clique"].to_numpy()
    keep_mask &= ~in_same_clique(cliques[left], cliques[right])
    return tally(
        tile["node"].to_numpy(),
        tile["copies"].to_numpy(),
        left[keep_mask],
        right[keep_mask],
    )
