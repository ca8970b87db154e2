"""Connected components of the retweet graph using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.graph.contraction import (
    assign_group_ids,
    relabel_arcs,
    resolve_final_labels,
)
from feedlens.operators.joins import RepeatedJoin
from feedlens.workspace import materialize, materialize_with_count, release

_MAX_HOPS = 4


def find_connected_components(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Return the component id (its lowest user id) and component size for each ``user_id`` in ``users``.

    Each iteration merges every node into the node with the minimum hash within a few hops. Even a long path
    contracts in a logarithmic number of iterations, and the loop runs until no edges remain.
    """
    arcs, arc_count = _symmetrize_with_self_loops(
        edges.selectExpr("retweeter_id AS node", "author_id AS neighbour")
    )
    levels: list[DataFrame] = []
    while arc_count:
        levels.append(_label_by_min_hash(arcs, seed=f"step {len(levels)}"))
        previous_arcs = arcs
        arcs, arc_count = _symmetrize_with_self_loops(
            relabel_arcs(previous_arcs.filter("node < neighbour"), levels[-1])
        )
        release(previous_arcs)
    singletons = (
        users.selectExpr("user_id AS node")
        .distinct()
        .withColumn("label", F.col("node"))
    )
    members = resolve_final_labels([singletons, *levels]).withColumnRenamed(
        "node", "user_id"
    )
    return assign_group_ids(materialize(members), "component")


def _symmetrize_with_self_loops(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct arcs and their count: both directions of each non-loop edge, plus a self-loop per endpoint."""
    endpoint_pairs = (
        "node, neighbour, neighbour, node, node, node, neighbour, neighbour"
    )
    arcs = edges.filter("node <> neighbour").selectExpr(
        f"stack(4, {endpoint_pairs}) AS (node, neighbour)"
    )
    return materialize_with_count(arcs.distinct())


def _label_by_min_hash(arcs: DataFrame, seed: str) -> DataFrame:
    arc_join = RepeatedJoin(arcs, "neighbour")
    min_hash_label = F.min_by("label", F.xxhash64("label", F.lit(seed))).alias("label")
    labels = (
        arcs.withColumnRenamed("neighbour", "label").groupBy("node").agg(min_hash_label)
    )
    for _ in range(_MAX_HOPS - 1):
        labels = (
            arc_join.join(labels.withColumnRenamed("node", "neighbour"))
            .groupBy("node")
            .agg(min_hash_label)
        )
    return materialize(labels)
