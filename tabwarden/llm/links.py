"""Compute link counts and clusters of similar items without materializing the full edge list.

A node represents all exact duplicates of an item. Links are found in tiles of bounded size. Each
tile emits one row per linked node, regardless of how many links it found: the number of copies
linked to the node and the smallest node reachable from it, both within that tile. These rows have
the same connected components as the full edge list.

Nodes within half the distance threshold of a centre form a clique: by the triangle inequality,
every pair is linked. These links are counted without pairwise comparisons. The largest clique in a
dense cell is its core. Core blocks are compared with non-core blocks, but never with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from tabwarden.operators.joins import lookup_join
from tabwarden.runtime import checkpointed

LINK_COUNTS_SCHEMA = "node bigint, root bigint, links bigint"
NO_CLIQUE = -1
# Safety margin on the clique radius, so that rounding errors cannot create false links.
CLIQUE_MARGIN = 1e-9


def numbered(nodes: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID. Checkpointing keeps the IDs stable across task retries."""
    return checkpointed(nodes.withColumn("node", monotonically_increasing_id()))


def tally(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return the component root and link count of each linked node in a tile.

    ``nodes`` must be sorted ascending. ``left`` and ``right`` index the endpoints of each link.
    """
    link_counts = np.bincount(left, copies[right], len(nodes))
    link_counts += np.bincount(right, copies[left], len(nodes))
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    result = pa.table(
        {"node": nodes, "root": nodes[roots], "links": link_counts.astype(np.int64)}
    )
    return result.filter(pa.array(link_counts > 0))


def count_clique_links(nodes: DataFrame) -> DataFrame:
    """Count intra-clique links from ``node, copies, clique``, in the same schema as ``tally``."""
    members = nodes.filter(col("clique") != NO_CLIQUE).select(
        "node", "copies", "clique"
    )
    totals = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    joined = lookup_join(members, checkpointed(totals), ["clique"])
    return joined.selectExpr("node", "root", "n - copies AS links")


def in_same_clique(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Flag pairs that share a clique ID. Tiles must skip these; see ``count_clique_links``."""
    return (left == right) & (left != NO_CLIQUE)


def assign_block(n_non_core: str, n_core: str) -> Column:
    """Hash ``node`` to a core or non-core block by ``in_core``. Core blocks are numbered last."""
    bucket_sql = "pmod(xxhash64(node), {})".format
    return expr(
        f"if(in_core, {n_non_core} + {bucket_sql(n_core)}, {bucket_sql(n_non_core)})"
    )


def blocks_to_compare(n_non_core: str, n_core: str) -> Column:
    """Return the blocks to compare a node with: non-core blocks if ``in_core``, otherwise all."""
    n_blocks = f"int({n_non_core} + if(in_core, 0, {n_core}))"
    return expr(f"slice(sequence(0L, {n_blocks}), 1, {n_blocks})")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``edges`` are ``(node, root)`` pairs with ``root <= node``. Uses pointer jumping: each iteration
    links a node to its grandparent and transfers its other edges to its parent (its smallest
    neighbour). This halves path lengths and never increases the edge count.
    """
    edges = checkpointed(edges.filter("node != root").select("node", "root").distinct())
    converged = edges.isEmpty()
    while not converged:
        parents = checkpointed(edges.groupBy("node").agg(F.min("root").alias("parent")))
        root_parents = parents.selectExpr("node AS root", "parent AS above")
        updated_edges = (
            lookup_join(edges.select("node", "root"), root_parents, ["root"])
            .join(parents, "node")
            .selectExpr(
                "if(root = parent, node, parent) AS one",
                "coalesce(above, root) AS other",
                "root != parent OR above IS NOT NULL AS moved",
            )
        )
        edges = checkpointed(
            updated_edges.filter("one != other")
            .groupBy(
                expr("greatest(one, other) AS node"), expr("least(one, other) AS root")
            )
            .agg(F.max("moved").alias("moved"))
        )
        converged = edges.filter("moved").count() == 0
    return edges.select("node", "root")


def classes(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return each node's ``digest`` and ``n_links``, and its cluster's ``head`` and ``class_size``.

    ``nodes`` has ``node``, ``digest``, ``copies`` and ``first`` (the minimum over its copies).
    ``head`` is the minimum ``first`` in the cluster. Counts include every copy, and copies of the
    same node count as linked to each other.
    """
    link_counts = checkpointed(link_counts)
    clustered = checkpointed(
        nodes.join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(link_counts), "node", "left")
        .selectExpr(
            "digest",
            "copies",
            "first",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    linked = clustered.filter("n_links >= copies").groupBy("root")
    heads = checkpointed(
        linked.agg(F.min("first").alias("head"), F.sum("copies").alias("size"))
    )
    return lookup_join(clustered, heads, ["root"]).selectExpr(
        "digest",
        "n_links",
        "coalesce(head, first) AS head",
        "coalesce(size, copies) AS class_size",
    )
