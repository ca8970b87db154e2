"""Community detection on the retweet graph using a parallel Louvain method (Blondel et al., 2008)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.graph.contraction import (
    assign_group_ids,
    relabel_arcs,
    resolve_final_labels,
)
from feedlens.operators.joins import can_broadcast, with_shuffle_hash_hint
from feedlens.workspace import materialize, materialize_measuring, release

# Moving all nodes at once makes neighbours oscillate, so a hash selects which nodes may move in each sweep.
_MOVE_PERCENT = 70
# Number of salt buckets per node, which spreads the arcs of high-degree nodes across tasks to avoid skew.
_SALT_BUCKETS_SQL = "int(least(degree div 4096 + 1, 4096))"


def find_communities(edges: DataFrame, *, min_gain: float = 0.03) -> DataFrame:
    """Return ``weighted_degree``, ``community_id`` and ``community_size`` for each user in ``weighted_edges``.

    At each level, sweeps move nodes to the neighbouring community with the highest modularity gain, then each
    community is contracted into one node. Sweeps and levels both stop once the gain is at most ``min_gain``.
    The result is deterministic because weights are integers and sampling and tie-breaking are hash-based.
    """
    both_directions = "stack(2, retweeter_id, author_id, author_id, retweeter_id) AS (node, neighbour)"
    arcs = _sum_arc_weights(edges.selectExpr(both_directions, "weight"))
    users, modularity, total_weight = _init_singleton_communities(arcs)
    nodes, levels = users, [users]
    while total_weight:
        labels = _move_nodes(arcs, nodes, total_weight, min_gain, seed=len(levels))
        previous_arcs = arcs
        arcs = _sum_arc_weights(relabel_arcs(arcs, labels))
        release(previous_arcs)
        nodes, new_modularity, _ = _init_singleton_communities(arcs)
        if new_modularity > modularity:
            levels.append(labels)
        if new_modularity <= modularity + min_gain:
            break
        modularity = new_modularity
    members = resolve_final_labels(levels).selectExpr(
        "node AS user_id", "degree AS weighted_degree", "label"
    )
    return assign_group_ids(materialize(members), "community")


def _sum_arc_weights(arcs: DataFrame) -> DataFrame:
    return materialize(
        arcs.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    )


def _init_singleton_communities(arcs: DataFrame) -> tuple[DataFrame, float, int]:
    """Assign each node its own community and return the nodes, the modularity and the total arc weight."""
    self_loop_weight = F.expr("sum(if(node = neighbour, weight, 0)) AS inside")
    nodes, metrics = materialize_measuring(
        arcs.groupBy("node").agg(F.sum("weight").alias("degree"), self_loop_weight),
        modularity=F.expr(
            "sum(inside) / sum(degree) - sum(pow(degree, 2)) / pow(sum(degree), 2)"
        ),
        total_weight=F.sum("degree"),
    )
    return (
        nodes.selectExpr("node", "degree", "node AS label"),
        metrics["modularity"],
        metrics["total_weight"],
    )


def _build_salted_adjacency(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect incoming ``arcs`` into one row per ``neighbour`` and salt bucket (``piece``), for each sweep to join."""
    outgoing_arcs = arcs.filter("node <> neighbour").join(
        with_shuffle_hash_hint(nodes.select("node", "degree")), "node"
    )
    # A zero-weight self-loop ensures that each node's current community is a candidate.
    self_loops = nodes.selectExpr("node", "node AS neighbour", "0L AS weight", "degree")
    return materialize(
        outgoing_arcs.unionByName(self_loops)
        .join(
            with_shuffle_hash_hint(
                nodes.selectExpr("node AS neighbour", f"{_SALT_BUCKETS_SQL} AS pieces")
            ),
            "neighbour",
        )
        .selectExpr(
            "neighbour",
            "int(pmod(xxhash64(node), pieces)) AS piece",
            "node",
            "degree",
            "weight",
        )
        .repartition("neighbour", "piece")
        .groupBy("neighbour", "piece")
        .agg(F.expr("collect_list(struct(node, degree, weight)) AS arcs"))
    )


def _get_candidate_communities(adjacency: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's own and adjacent communities (``label``), with their ``volume`` and the ``weight`` to them."""
    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    neighbours = nodes.join(with_shuffle_hash_hint(volumes), "label").selectExpr(
        "node AS neighbour",
        "label",
        "volume",
        f"explode(sequence(0, {_SALT_BUCKETS_SQL} - 1)) AS piece",
    )
    # Repartition by node so one shuffle of the arcs serves both aggregating the candidates and selecting the best.
    return (
        adjacency.join(
            neighbours if can_broadcast(nodes) else with_shuffle_hash_hint(neighbours),
            ["neighbour", "piece"],
        )
        .selectExpr("neighbour", "label", "volume", "inline(arcs)")
        .selectExpr(
            "*",
            "node = neighbour AS is_own",
            f"pmod(xxhash64(label), {_SALT_BUCKETS_SQL}) AS piece",
        )
        .drop("neighbour")
        .repartition("node", "piece")
        .groupBy("node", "piece", "degree", "label", "volume")
        .agg(F.sum("weight").alias("weight"), F.bool_or("is_own").alias("is_own"))
    )


def _move_nodes(
    arcs: DataFrame, nodes: DataFrame, total_weight: int, min_gain: float, seed: int
) -> DataFrame:
    adjacency = _build_salted_adjacency(arcs, nodes)
    modularity = float("-inf")
    gain = f"weight - degree * ((volume - if(is_own, degree, 0)) / {total_weight})"
    for sweep in count():
        candidates = _get_candidate_communities(adjacency, nodes)
        can_move = (
            f"pmod(xxhash64('sweep {seed}.{sweep}', node), 100) < {_MOVE_PERCENT}"
        )
        best_label = f"max_by(label, struct({gain}, is_own, xxhash64(label))) AS label"
        # Compute each node's contribution to the pre-sweep modularity here to avoid a separate pass.
        modularity_term = f"sum(weight - degree * (volume / {total_weight})) FILTER (WHERE is_own) / {total_weight} AS term"
        updated_nodes = (
            candidates.filter(f"is_own OR {can_move}")
            .groupBy("node", "degree")
            .agg(F.expr(best_label), F.expr(modularity_term))
        )
        previous_nodes, (nodes, metrics) = nodes, materialize_measuring(
            updated_nodes, modularity=F.sum("term")
        )
        release(previous_nodes)
        if metrics["modularity"] <= modularity + min_gain:
            release(adjacency)
            return nodes.select("node", "label")
        modularity = metrics["modularity"]
