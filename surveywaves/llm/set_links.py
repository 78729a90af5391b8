"""Verify candidate clusters by exact Jaccard similarity, keeping task size bounded regardless of cluster size.

Each cluster is hash-partitioned into tiles, and each task compares two tiles. A task emits only enough links to
connect its similar sets, so the full list of pairs is never materialized. Small clusters compare all tile pairs.
Larger ones are first split by prefix filtering on their rarest shingles, which separates sets that only share
boilerplate. A cluster that remains large is a family of near-duplicates: one pass against its first tile connects most
of its sets, and only the remainder is compared with every tile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from surveywaves.llm.arrays import flat, iter_list_rows, sizes
from surveywaves.llm.frames import stored
from surveywaves.operators.components import connected_components
from surveywaves.operators.joins import join_lookup

TILE_SHINGLES = 2**18
FEW_TILES = 4

# When sizing tiles, each set counts as at least this many shingles, which also bounds the number of sets per tile.
_MIN_WEIGHT = 256
_SET_COLUMNS = ["graph", "node", "n_shingles", "shingles"]


def find_connected_components(groups: DataFrame) -> DataFrame:
    """Merge groups that share a node, mapping (`graph`, `node`, `leader`) rows to (`graph`, `node`, `root`).

    A leader must be a member of its own group. Union-find runs only on the leaders, so the members of a very large
    group are never shuffled into a single task.
    """
    leaders = F.sort_array(F.collect_set("leader")).alias("leaders")
    nodes = stored(groups.groupBy("graph", "node").agg(leaders), "leaders").withColumn(
        "a", F.col("leaders")[0]
    )
    roots = connected_components(
        nodes.select("graph", "a", F.explode("leaders").alias("b"))
    )
    with_roots = join_lookup(
        nodes, roots.select(F.col("node").alias("a"), "root"), ["a"], "left"
    )
    return with_roots.select("graph", "node", F.coalesce("root", "a").alias("root"))


def cluster_by_bucket(members: DataFrame) -> DataFrame:
    """Cluster nodes that share a `bucket` within a `graph`. Return `node` and its new `graph`, omitting singletons."""
    bucket_keys = ["graph", "bucket"]
    leaders = (
        members.groupBy(bucket_keys)
        .agg(F.min("node").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return find_connected_components(join_lookup(members, leaders, bucket_keys)).select(
        "node", F.xxhash64("root").alias("graph")
    )


def _build_shingle_bitsets(sets: pa.Table) -> np.ndarray:
    """Encode each set as a bitset, with one bit per shingle that occurs in at least two sets."""
    _, shingle_ids, counts = np.unique(
        flat(sets["shingles"]), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    bit_positions = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    set_indices = np.repeat(np.arange(len(sets)), sizes(sets["shingles"]))[is_shared]
    bitsets = np.zeros((len(sets), bit_positions.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (set_indices, bit_positions // 64),
        np.uint64(1) << (bit_positions % 64).astype(np.uint64),
    )
    return bitsets


def _link_similar_sets(sets: pa.Table, percent: int) -> pa.Table:
    """Link a task's sets that meet the Jaccard threshold, skipping pairs already in the same component."""
    bitsets = _build_shingle_bitsets(sets)
    n_shingles = sets["n_shingles"].to_numpy()
    candidates = np.flatnonzero(
        100 * np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)
        >= percent * n_shingles
    )
    roots = np.arange(len(sets))
    for i, current in enumerate(candidates[:-1]):
        remaining = candidates[i + 1 :]
        unmerged = remaining[roots[remaining] != roots[current]]
        intersection_sizes = np.bitwise_count(bitsets[unmerged] & bitsets[current]).sum(
            axis=1, dtype=np.int64
        )
        matches = unmerged[
            100 * intersection_sizes
            >= percent
            * (n_shingles[current] + n_shingles[unmerged] - intersection_sizes)
        ]
        if len(matches):
            roots[np.isin(roots, roots[matches])] = roots[current]
    linked = np.flatnonzero(np.bincount(roots)[roots] > 1)
    return (
        sets.select(["graph", "node"])
        .take(linked)
        .append_column("leader", sets["node"].take(roots[linked]))
    )


def _select_prefix_shingles(sets: pa.Table, percent: int) -> pa.Table:
    """Select a prefix of each set's rarest shingles, long enough that the prefixes of similar sets must overlap.

    This holds for any shingle ordering that is consistent across the cluster. Here it is by frequency in the first tile.
    """
    sample = np.sort(flat(sets.filter(pc.field("tile") == 0)["shingles"]))
    task_sets = sets.filter(pc.field("tile") == pc.field("task"))
    prefixes = []
    for shingles in iter_list_rows(task_sets["shingles"]):
        counts = np.searchsorted(sample, shingles, "right") - np.searchsorted(
            sample, shingles
        )
        prefixes.append(
            shingles[
                np.lexsort((shingles, counts))[
                    : len(shingles) * (100 - percent) // 100 + 1
                ]
            ]
        )
    return task_sets.select(["graph", "node"]).append_column(
        "rarest", pa.array(prefixes, pa.list_(pa.int64()))
    )


def _assign_tiles(
    sets: DataFrame, tile_shingles: int, group_keys: Sequence[str] = ("graph",)
) -> DataFrame:
    n_tiles = F.least(
        F.ceil(F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))) / tile_shingles),
        F.count("*"),
    )
    multi_tile_groups = (
        sets.groupBy(*group_keys).agg(n_tiles.alias("n_tiles")).filter("n_tiles > 1")
    )
    with_tile_counts = sets.join(
        stored(multi_tile_groups, "tile-counts"), list(group_keys), "left"
    ).fillna({"n_tiles": 1})
    return with_tile_counts.withColumn(
        "tile", F.pmod(F.xxhash64("node"), F.col("n_tiles"))
    )


def _index_sequence(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def _pair_with_first_tile(tiled: DataFrame) -> GroupedData:
    task_ids = F.when(F.col("tile") == 0, _index_sequence("n_tiles")).otherwise(
        F.array("tile")
    )
    return tiled.withColumn("task", F.explode(task_ids)).groupBy("graph", "task")


def _pair_tiles(tiled: DataFrame, n_partners: str) -> GroupedData:
    """Group rows by tile pair, pairing each tile with the first `n_partners` tiles of its cluster.

    A tile is paired with itself only if it is the cluster's only tile.
    """
    with_partners = tiled.withColumn(
        "partner", F.explode(_index_sequence(n_partners))
    ).filter("partner != tile OR n_tiles = 1")
    pair_keys = {
        "low": F.least("tile", "partner"),
        "high": F.greatest("tile", "partner"),
    }
    return with_partners.withColumns(pair_keys).groupBy("graph", *pair_keys)


def _compare_tiles(tile_pairs: GroupedData, percent: int) -> DataFrame:
    return tile_pairs.applyInArrow(
        lambda sets: _link_similar_sets(sets, percent),
        "graph long, node binary, leader binary",
    )


def _split_clusters(tiled: DataFrame, percent: int) -> DataFrame:
    prefixes = _pair_with_first_tile(tiled).applyInArrow(
        lambda sets: _select_prefix_shingles(sets, percent),
        "graph long, node binary, rarest array<long>",
    )
    members = stored(prefixes, "rare-shingles").select(
        "graph", "node", F.explode("rarest").alias("bucket")
    )
    return stored(
        tiled.drop("graph")
        .join(cluster_by_bucket(members), "node")
        .select(_SET_COLUMNS),
        "split-sets",
    )


def _family_links(tiled: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    first_pass_links = stored(
        _compare_tiles(_pair_with_first_tile(tiled), percent), "family-links"
    )
    roots = stored(find_connected_components(first_pass_links), "family-roots")
    largest_component = F.max_by("root", F.struct("count", "root")).alias("root")
    core_roots = (
        roots.groupBy("graph", "root")
        .count()
        .groupBy("graph")
        .agg(largest_component)
        .select("root")
    )
    core_nodes = join_lookup(roots, core_roots, ["root"], "left_semi").select(
        "node", F.lit(True).alias("core")
    )
    with_core_flag = (
        tiled.select(_SET_COLUMNS)
        .join(core_nodes, "node", "left")
        .fillna({"core": False})
    )

    # The core is a cluster's largest component. Non-core tiles are numbered first and compared with all tiles,
    # while core tiles are compared only with non-core tiles.
    retiled = _assign_tiles(
        stored(with_core_flag, "family-sets"), tile_shingles, ["graph", "core"]
    )
    n_non_core = F.expr("max(IF(core, 0, n_tiles))")
    n_core = F.expr("max(IF(core, n_tiles, 0))")
    tile_counts = retiled.groupBy("graph").agg(
        n_non_core.alias("n_straggling"), (n_non_core + n_core).alias("n_tiles")
    )
    renumbered = join_lookup(
        retiled.drop("n_tiles"), tile_counts.filter("n_straggling > 0"), ["graph"]
    ).withColumns(
        {
            "tile": F.col("tile")
            + F.when(F.col("core"), F.col("n_straggling")).otherwise(0),
            "n_partners": F.when(F.col("core"), F.col("n_straggling")).otherwise(
                F.col("n_tiles")
            ),
        }
    )
    return first_pass_links.unionByName(
        _compare_tiles(_pair_tiles(renumbered, "n_partners"), percent)
    )


def find_verified_links(
    sets: DataFrame, percent: int, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return node-to-leader links that connect sets with a Jaccard similarity of at least `percent` percent.

    Passing the links to `find_connected_components` yields the same components as an all-pairs comparison.
    `sets` must be a materialized table with columns `graph` (the cluster id), `node`, `n_shingles` and `shingles`.
    """
    tiled = _assign_tiles(sets, tile_shingles)
    links = None
    max_tiles = math.inf
    while True:
        small_cluster_links = _compare_tiles(
            _pair_tiles(tiled.filter(F.col("n_tiles") <= FEW_TILES), "n_tiles"), percent
        )
        links = (
            small_cluster_links
            if links is None
            else links.unionByName(small_cluster_links)
        )
        tiled = tiled.filter(F.col("n_tiles") > FEW_TILES)
        prev_max_tiles = max_tiles
        max_tiles = tiled.agg(F.max("n_tiles")).first()[0]
        if max_tiles is None:
            return links
        if max_tiles * FEW_TILES > prev_max_tiles:
            return links.unionByName(_family_links(tiled, percent, tile_shingles))
        tiled = _assign_tiles(_split_clusters(tiled, percent), tile_shingles)
