"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.frames import shuffle_hash_join
from trackloom.session import CheckpointFn

# Duplicate clusters have a small diameter and quickly contract to their smallest id. After these passes, nodes
# are ranked by hash, because a long chain of ascending ids would otherwise shrink by only one node per pass.
_PASSES_BY_ID = 3


def connected_components(input_edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return `(node, component)` for each endpoint of the edges `(a, b)`, labelling components by their smallest node.

    Each pass relabels every node with the minimum-rank node among itself and its neighbours, then drops self-loops
    (local contraction: Łącki, Mirrokni and Włodarczyk, 2018). High-degree nodes are aggregated map-side
    and split across tasks in the joins. The edges are materialised with `checkpoint` after each pass.
    """
    edges = checkpoint(_normalise_edges(input_edges))
    label_maps = []
    while not label_maps or not edges.isEmpty():
        adjacency = edges.union(edges.select("b", "a"))
        min_ranked = F.least(
            _ranked("a", len(label_maps)), _ranked("b", len(label_maps))
        )
        label_maps.append(
            adjacency.groupBy(F.col("a").alias("node")).agg(
                F.min(min_ranked)["id"].alias("component")
            )
        )
        edges = checkpoint(
            _normalise_edges(
                relabel(relabel(edges, label_maps[-1], "a"), label_maps[-1], "b")
            )
        )

    labels = label_maps[-1]
    for label_map in reversed(label_maps[:-1]):
        labels = relabel(label_map, labels, "component")
    labels = checkpoint(labels)
    if len(label_maps) <= _PASSES_BY_ID:
        return labels
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return checkpoint(relabel(labels, min_nodes, "component"))


def relabel(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Replace the node ids in `column` with their component ids. Nodes missing from `components` are unchanged."""
    joined = shuffle_hash_join(
        df,
        components.selectExpr(f"node AS {column}", "component AS _label"),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _ranked(node_col: str, pass_idx: int) -> Column:
    rank = F.col(node_col) if pass_idx < _PASSES_BY_ID else F.xxhash64(node_col)
    return F.struct(rank.alias("rank"), F.col(node_col).alias("id"))
