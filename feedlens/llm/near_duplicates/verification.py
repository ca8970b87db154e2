"""Exact Jaccard verification of each candidate group (the ``circle`` column), in tiles of bounded size.

Each tile is compared with one matrix product and emits a spanning forest, so pairs are never materialized as rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.arrays import group_indices, run_start_mask
from feedlens.llm.near_duplicates.components import find_component_roots
from feedlens.workspace import (
    materialize,
    materialize_with_count,
    materialize_measuring,
)

# Added to each document's token count to bound the dimensions of a tile's matrix, even for very short texts.
_ROW_OVERHEAD_TOKENS = 500
_MAX_CELLS_PER_BATCH = 1 << 22


def verify_candidate_groups(
    groups: DataFrame, tokens: DataFrame, threshold: float, tile_tokens: int
) -> DataFrame:
    """Return the connected components (``doc_id``, ``root``) of all within-group pairs that meet ``threshold``.

    ``tokens`` holds each document's token set in ``tokens`` and its ``size``. A group too large for one tile is
    hash-partitioned into tiles with two different salts, which links large clusters of near duplicates in linear
    time. Documents still outside the group's largest component are then compared with every member of the group.
    """
    members = groups.join(tokens.select("doc_id", "size"), "doc_id")
    partition_counts = members.groupBy("circle").agg(
        _required_partitions(tile_tokens).alias("parts")
    )
    partition_counts, metrics = materialize_measuring(
        partition_counts, parts=F.max("parts")
    )
    members = members.join(partition_counts, "circle")

    salted = members.withColumn(
        "way", F.explode(F.sequence(F.lit(1), F.least("parts", F.lit(2))))
    )
    tiles = salted.select(
        "doc_id",
        F.xxhash64("circle", "way", _hash_partition_id("parts", "way")).alias("tile"),
    )
    components = find_component_roots(_find_spanning_links(tiles, tokens, threshold))
    if (metrics["parts"] or 0) <= 1:
        return components

    tiles, row_count = materialize_with_count(
        _build_outlier_tiles(members.filter("parts > 1"), components, tile_tokens)
    )
    return (
        find_component_roots(
            components.union(_find_spanning_links(tiles, tokens, threshold))
        )
        if row_count
        else components
    )


def _required_partitions(tile_tokens: int) -> Column:
    return F.ceil(F.sum(F.col("size") + _ROW_OVERHEAD_TOKENS) / tile_tokens)


def _hash_partition_id(num_partitions_col: str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", *salt_cols), num_partitions_col)


def _build_outlier_tiles(
    members: DataFrame, components: DataFrame, tile_tokens: int
) -> DataFrame:
    members = materialize(
        members.join(components, "doc_id", "left").withColumn(
            "root", F.coalesce("root", "doc_id")
        )
    )
    component_sizes = members.groupBy("circle", "root").count()
    largest = component_sizes.groupBy("circle").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    outliers = (
        members.join(materialize(largest), "circle")
        .filter("root <> largest")
        .drop("largest")
    )
    partition_counts = materialize(
        outliers.groupBy("circle").agg(
            _required_partitions(tile_tokens).alias("outer_parts")
        )
    )

    def replicate(df: DataFrame, partition_col: str, replica_col: str) -> DataFrame:
        partitioned = df.join(partition_counts, "circle").withColumn(
            partition_col, _hash_partition_id(partition_col)
        )
        return partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )

    replicated = replicate(outliers, "outer_parts", "parts").unionByName(
        replicate(members, "parts", "outer_parts")
    )
    return replicated.select(
        "doc_id", F.xxhash64("circle", "outer_parts", "parts").alias("tile")
    ).distinct()


def _find_spanning_links(
    tiles: DataFrame, tokens: DataFrame, threshold: float
) -> DataFrame:
    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        token_sets = tile["tokens"].combine_chunks()
        sizes = token_sets.value_lengths().to_numpy()
        intersections = _intersection_sizes(token_sets.flatten().to_numpy(), sizes)
        roots = _find_min_reachable_ids(
            intersections / (sizes[:, None] + sizes - intersections) >= threshold, ids
        )
        return pa.table({"doc_id": ids[roots < ids], "root": roots[roots < ids]})

    # Pin the partition count, because a tile takes far more compute than its data size suggests.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tiles.join(tokens.select("doc_id", "tokens"), "doc_id").repartition(
        num_partitions, "tile"
    )
    return partitioned.groupBy("tile").applyInArrow(
        build_spanning_forest, "doc_id long, root long"
    )


def _intersection_sizes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Only off-diagonal entries are meaningful."""
    order = np.argsort(tokens)
    is_run_start = run_start_mask(tokens[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row_idx = group_indices(sizes)[order[is_shared]]
    col_idx = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    batch_width = max(_MAX_CELLS_PER_BATCH // len(sizes), 1)
    split_points = np.flatnonzero(run_start_mask(col_idx // batch_width))[1:]
    for rows, columns in zip(
        np.split(row_idx, split_points), np.split(col_idx % batch_width, split_points)
    ):
        incidence = np.zeros((len(sizes), columns.max(initial=0) + 1), np.float32)
        incidence[rows, columns] = 1
        intersections += incidence @ incidence.T
    return intersections


def _find_min_reachable_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for source in np.argsort(ids):
        frontier = [source] if unvisited[source] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[source], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
