"""Shortest hop distances from a set of source users to every reachable user in the retweet graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.joins import RepeatedJoin, lookup_join
from feedlens.workspace import materialize, materialize_with_count, release

_FRONTIERS_PER_TABLE = 8


def compute_hop_distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable user's minimum author-to-retweeter ``hops`` and nearest source (lowest id on ties).

    ``sources`` must contain distinct ``user_id`` values. Runs a breadth-first search until the frontier is empty.
    """
    arcs = materialize(edges.selectExpr("author_id AS user_id", "retweeter_id"))
    arc_join = RepeatedJoin(arcs, "user_id")
    frontier, frontier_size = materialize_with_count(
        sources.selectExpr("user_id", "0 AS hops", "user_id AS source_user_id")
    )
    visited, checkpoints = frontier, []
    for hops in count(1):
        if not frontier_size:
            return visited
        neighbours = (
            arc_join.join(frontier)
            .groupBy(F.col("retweeter_id").alias("user_id"))
            .agg(
                F.lit(hops).alias("hops"),
                F.min("source_user_id").alias("source_user_id"),
            )
        )
        unvisited = lookup_join(
            neighbours, visited.select("user_id"), "user_id", "left_anti", costly=True
        )
        checkpoints.append(frontier)
        frontier, frontier_size = materialize_with_count(unvisited)
        visited = visited.union(frontier)
        if hops % _FRONTIERS_PER_TABLE == 0:
            visited = materialize(visited)
            release(*checkpoints)
            checkpoints = [visited]
