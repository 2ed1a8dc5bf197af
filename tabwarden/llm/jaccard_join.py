"""Self-join a corpus on the Jaccard similarity of word shingles, with Bayesian pruning.

1. All documents with the same shingle set are collapsed into a single node.
2. Nodes that match on a band of MinHash values share an LSH bucket and become candidate pairs.
3. Near-duplicates share most of their buckets, so buckets are grouped into cells and each text is
   shuffled once per cell rather than once per band. A pair is assigned to the cell of its first
   matching band.
4. Cells are split into tiles of bounded size. Within a tile, candidates' MinHash values are
   compared incrementally, pairs unlikely to reach the threshold are pruned, and the rest are
   verified against their full shingle sets.

Pairs are only materialized within a tile, and bucket sizes are not capped. Jaccard distance is a
metric, so the texts close to a large cell's centroid form a clique and need one comparison each
instead of one per pair. Only the cell's remaining members are compared with all the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
)

from tabwarden.llm.batches import hash_spans, make_text_udf, get_utf8_buffers
from tabwarden.llm.documents import (
    document_key,
    select_with_row_struct,
    doc_id_from_key,
    text_or_empty,
)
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
from tabwarden.llm.minhash import (
    SKETCH_TYPE,
    VALUE_BYTES,
    SimilarityConfig,
    majority_shingles,
    jaccard,
    prefilter_pairs,
    build_shingle_sets,
    sketch,
)
from tabwarden.operators.joins import lookup_join, small_lookup_join
from tabwarden.runtime import checkpointed, create_small_dataframe

# A tile is a pair of blocks. Each block holds about BLOCK_TEXTS texts, or fewer if their total size
# would exceed BLOCK_BYTES.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 4 << 20

_CLIQUE_COLUMNS = "node bigint, copies bigint, clique bigint"


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``class_size`` and ``kept`` for each row.

    ``n_links`` counts the other rows at or above the similarity threshold. Each cluster is a
    connected component, and ``class_id`` is the id of its retained document: the one with the
    smallest id (nulls last), with ties broken by the smallest text hash.

    Words are split on ASCII whitespace and compared exactly. Long texts are not truncated. A text
    shorter than the shingle size forms a single shingle, so null and blank texts are duplicates of
    each other. Rows with the same id and text are linked and get the same result. Other columns
    are ignored, and empty input produces empty output.
    """
    return _assign_clusters(docs, similarity, block_texts).select(
        doc_id_from_key("key").alias("doc_id"),
        doc_id_from_key("head").alias("class_id"),
        "n_links",
        "class_size",
        expr("key = head AS kept"),
    )


def deduplicate_by_jaccard(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per ``cluster_by_jaccard`` cluster, preserving all columns."""
    representatives = _assign_clusters(docs, similarity, BLOCK_TEXTS).filter(
        "key = head"
    )
    retained_docs = select_with_row_struct(docs, key=document_key()).join(
        representatives, "key", "left_semi"
    )
    return retained_docs.dropDuplicates(["key"]).select("row.*")


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    sketch_udf = make_text_udf(partial(sketch, similarity=similarity), SKETCH_TYPE)
    sketches = texts.withColumns(
        {"sketch": sketch_udf("text"), "n_bytes": octet_length("text")}
    )
    sketches = checkpointed(sketches.select("key", "n_bytes", "sketch.*"))
    nodes = numbered(
        sketches.groupBy("digest")
        .agg(
            count("*").alias("copies"),
            expr("min(struct(key, n_bytes, signature)) AS one"),
        )
        .selectExpr(
            "digest", "copies", "one.key AS first", "one.n_bytes", "one.signature"
        )
    )
    pruning_schedule = similarity.looks()

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, similarity, pruning_schedule)

    load_expr = (
        f"least(greatest(n_bytes, {BLOCK_BYTES // block_texts}), {BLOCK_BYTES}) AS load"
    )
    members = checkpointed(
        _assign_cells(nodes, similarity)
        .join(nodes, "node")
        .selectExpr(
            "cell", "node", "first AS key", "copies", "bands", "signature", load_expr
        )
    )
    cliques = _find_cliques(members, texts, similarity)
    tiles = _tiles(members, cliques, texts).groupBy("cell", "low", "high")
    link_counts = tiles.applyInArrow(find_links, LINK_COUNTS_SCHEMA).union(
        count_clique_links(cliques)
    )
    return lookup_join(
        sketches.select("key", "digest"), classes(nodes, link_counts), ["digest"]
    )


def _assign_cells(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(cell, node, bands)``, where ``bands`` is a bitmask of the node's bands in the cell.

    A bucket's anchor is its smallest node, and its cell is the smallest anchor that shares a bucket
    with that anchor. Two hops are enough to group near-duplicates without transitively chaining
    separate groups together.
    """
    band_bytes = VALUE_BYTES * similarity.band_values
    node_bands = nodes.withColumn("band", explode(lit(list(range(similarity.n_bands)))))
    node_buckets = node_bands.selectExpr(
        "node",
        "band",
        f"xxhash64(band, substr(signature, 1 + band * {band_bytes}, {band_bytes})) AS bucket",
    )
    anchors = checkpointed(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), count("*").alias("n"))
        .filter("n > 1")
    )
    node_anchors = checkpointed(
        lookup_join(node_buckets, anchors, ["bucket"], "inner")
        .groupBy("node", "anchor")
        .agg(expr("bit_or(shiftleft(1L, band)) AS bands"))
    )
    cells = node_anchors.groupBy("node").agg(F.min("anchor")).toDF("anchor", "cell")
    node_cells = lookup_join(node_anchors, checkpointed(cells), ["anchor"])
    return node_cells.groupBy("cell", "node").agg(bit_or("bands").alias("bands"))


def _find_cliques(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find nodes near the centroid of their largest cell, and use that cell as their ``clique``.

    The centroid is the set of majority shingles in one block. The choice of centroid affects only
    performance, not which links are found.
    """
    cell_sizes = members.groupBy("cell").agg(
        _required_block_count(F.sum("load")).alias("n_blocks")
    )
    large_cells = checkpointed(cell_sizes.filter("n_blocks > 1"))
    if not (n_large_cells := large_cells.count()):
        return create_small_dataframe(members.sparkSession, [], _CLIQUE_COLUMNS)
    primary_cells = checkpointed(
        small_lookup_join(members, large_cells, ["cell"], "inner", n_large_cells)
        .groupBy("key", "node", "copies")
        .agg(expr("max(struct(n_blocks, cell)) AS home"))
    )
    blocks = checkpointed(
        small_lookup_join(texts, primary_cells, ["key"], "inner")
        .dropDuplicates(["key"])
        .select("home.*", "node", "copies", "text")
        .withColumn("block", expr("pmod(xxhash64(node), n_blocks)"))
    )

    def compute_centroid(block: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(
            block["text"].combine_chunks(), similarity.shingle_words
        )
        centroid = pa.array([majority_shingles(shingle_sets).tobytes()])
        return block.select(["cell", "n_blocks"])[:1].append_column("centre", centroid)

    def select_clique_members(block: pa.Table, centroid: pa.Table) -> pa.Table:
        clique = block.filter(_is_near_centre(block, centroid, similarity))
        return pa.table(
            {
                "node": clique["node"],
                "copies": clique["copies"],
                "clique": clique["cell"],
            }
        )

    centroids = (
        blocks.filter("block = 0")
        .groupBy("cell")
        .applyInArrow(compute_centroid, "cell bigint, n_blocks bigint, centre binary")
        .withColumn("block", expr("explode(sequence(0, n_blocks - 1))"))
    )
    cogrouped = blocks.groupBy("cell", "block").cogroup(
        centroids.groupBy("cell", "block")
    )
    return checkpointed(cogrouped.applyInArrow(select_clique_members, _CLIQUE_COLUMNS))


def _is_near_centre(
    block: pa.Table, centroid: pa.Table, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a mask of texts within half the distance threshold of the centroid, if one exists."""
    if not (len(block) and len(centroid)):
        return np.zeros(len(block), bool)
    shingle_sets = build_shingle_sets(
        block["text"].combine_chunks(), similarity.shingle_words
    )
    shingle_sets.append(np.frombuffer(centroid["centre"][0].as_py(), np.uint64))
    scores = jaccard(
        shingle_sets, np.full(len(block), len(block)), np.arange(len(block))
    )
    return scores >= (1 + similarity.threshold) / 2 + CLIQUE_MARGIN


def _tiles(members: DataFrame, cliques: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each cell member, with its text, to every ``(low, high)`` tile of its block."""
    members = members.join(cliques.drop("copies"), "node", "left").fillna(
        {"clique": NO_CLIQUE}
    )
    is_large_clique = f"clique != {NO_CLIQUE} AND load > {BLOCK_BYTES}"
    core_load = coalesce("core.load", lit(0))
    cell_sizes = checkpointed(
        members.groupBy("cell", "clique")
        .agg(F.sum("load").alias("load"))
        .groupBy("cell")
        .agg(
            F.sum("load").alias("load"),
            expr(f"max(struct(load, clique)) FILTER (WHERE {is_large_clique}) AS core"),
        )
        .select(
            "cell",
            col("core.clique").alias("core"),
            _required_block_count(core_load).alias("n_core"),
            _required_block_count(col("load") - core_load).alias("n_rest"),
        )
    )
    member_columns = ["block", "node", "copies", "clique", "bands", "signature", "text"]
    return (
        lookup_join(members, cell_sizes.filter("n_rest > 0"), ["cell"], "inner")
        .join(texts, "key")
        .dropDuplicates(["key", "cell"])
        .withColumn("in_core", expr("clique <=> core"))
        .withColumn("block", assign_block("n_rest", "n_core"))
        .withColumn("other", explode(blocks_to_compare("n_rest", "n_core")))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("cell", "low", "high", *member_columns)
    )


def _required_block_count(load: Column) -> Column:
    return ceil(load / BLOCK_BYTES)


def _find_tile_links(
    tile: pa.Table,
    similarity: SimilarityConfig,
    pruning_schedule: Sequence[tuple[int, int]],
) -> pa.Table:
    (tile,) = tile.sort_by("node").combine_chunks().to_batches()
    signatures = (
        get_utf8_buffers(tile["signature"])[0].view(np.uint16).reshape(len(tile), -1)
    )
    left, right = _candidates(tile, similarity)
    passes_prefilter = prefilter_pairs(signatures, left, right, pruning_schedule)
    left = left[passes_prefilter]
    right = right[passes_prefilter]
    if len(left):
        unique_rows, inverse_indices = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        shingle_sets = build_shingle_sets(
            tile["text"].take(unique_rows), similarity.shingle_words
        )
        is_similar = (
            jaccard(shingle_sets, *np.split(inverse_indices, 2)) >= similarity.threshold
        )
        left, right = left[is_similar], right[is_similar]
    return tally(tile["node"].to_numpy(), tile["copies"].to_numpy(), left, right)


def _candidates(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs across a tile's two blocks whose first shared bucket is in the tile's cell."""
    data = get_utf8_buffers(tile["signature"])[0]
    band_bytes = VALUE_BYTES * similarity.band_values
    starts = np.arange(0, len(data), band_bytes)
    buckets = hash_spans(data, starts, starts + band_bytes).reshape(len(tile), -1)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    blocks = tile["block"].to_numpy()
    rows = np.flatnonzero(blocks == low)
    columns = np.flatnonzero(blocks == high)
    band_matches = buckets[rows, None] == buckets[columns]
    cell_bands = tile["bands"].to_numpy()[rows, None]
    is_candidate = band_matches.any(axis=2) & (
        cell_bands >> band_matches.argmax(axis=2) & 1 == 1
    )
    cliques = tile["clique"].to_numpy()
    is_candidate &= ~in_same_clique(cliques[rows, None], cliques[columns])
    left, right = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    return rows[left], columns[right]
