"""Connected components of many independent graphs, any of which may be very large."""

from __future__ import annotations

from typing import AnyStr

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.operators.joins import join_lookup
from surveywaves.session import materialize, shipped

MAX_EDGES_PER_TASK = 200_000


@shipped
def _union_find(edges: pa.Table) -> pa.Table:
    high_nodes = edges["high"].to_pylist()
    low_nodes = edges["low"].to_pylist()
    parents = {node: node for node in high_nodes + low_nodes}

    def find(node: AnyStr) -> AnyStr:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in zip(high_nodes, low_nodes):
        smaller_root, larger_root = sorted(map(find, edge))
        parents[larger_root] = smaller_root
    nodes = list(parents)
    return pa.table(
        {
            "graph": pa.repeat(edges["graph"][0], len(nodes)),
            "node": nodes,
            "root": list(map(find, nodes)),
        }
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        "graph",
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    min_nodes = neighbours.groupBy("graph", "node").agg(
        F.least(F.min("neighbour"), F.col("node")).alias("low")
    )
    larger_neighbours = neighbours.filter(F.col("neighbour") > F.col("node"))
    return join_lookup(larger_neighbours, min_nodes, ["graph", "node"]).select(
        "graph", F.col("neighbour").alias("high"), "low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_nodes = edges.groupBy("graph", "high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = join_lookup(edges, min_nodes, ["graph", "high"])
    return edges_with_min.select(
        "graph", new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    unconverged = (F.min("neighbour") < F.col("node")) & (F.count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("graph", "node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Run the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014)."""
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges).distinct()))
    roots = edges.select("graph", F.col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("graph", "node", "root")


def connected_components(
    links: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return `graph`, `node` and `root`, the minimum node in each node's connected component.

    `links` is an edge list (`graph` bigint; `a`, `b` string or binary). Nodes with only self-loops are
    excluded. Graphs with up to `max_edges_per_task` edges use union-find in a single task. Larger graphs
    are contracted to stars with joins, in about log(n) iterations even for a path graph.
    """
    endpoints = [F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")]
    edges = materialize(
        links.filter(F.col("a") != F.col("b")).select("graph", *endpoints).distinct()
    )
    large_graphs = (
        edges.groupBy("graph")
        .count()
        .filter(F.col("count") > max_edges_per_task)
        .select("graph")
    )

    def apply_union_find(small_graph_edges: DataFrame) -> DataFrame:
        return small_graph_edges.groupBy("graph").applyInArrow(
            _union_find, edges.toDF("graph", "node", "root").schema
        )

    if large_graphs.isEmpty():
        return apply_union_find(edges)
    stars = _contract_to_stars(join_lookup(edges, large_graphs, ["graph"], "left_semi"))
    return apply_union_find(
        join_lookup(edges, large_graphs, ["graph"], "left_anti")
    ).unionByName(stars)
