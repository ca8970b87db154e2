"""Graph contraction: merge nodes that share a label and map the original nodes to their final labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.joins import RepeatedJoin, can_broadcast, lookup_join
from feedlens.workspace import materialize


def relabel_arcs(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace ``node`` and ``neighbour`` in the materialized ``arcs`` with their respective ``label`` values."""
    node_labels = labels.selectExpr("node", "label AS new_node")
    neighbour_labels = labels.selectExpr("node AS neighbour", "label AS new_neighbour")
    joined = lookup_join(
        lookup_join(arcs, node_labels, "node", "inner"),
        neighbour_labels,
        "neighbour",
        "inner",
        costly=True,
    )
    return joined.drop("node", "neighbour").withColumnsRenamed(
        {"new_node": "node", "new_neighbour": "neighbour"}
    )


def resolve_final_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the first level's rows with their final ``label``. Each level remaps the previous level's labels.

    Later levels are smaller, so they are joined first. A label with no match in the next level is final.
    """
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        label_mapping = resolved if can_broadcast(level) else materialize(resolved)
        joined = RepeatedJoin(level, "label").join(
            label_mapping.selectExpr("node AS label", "label AS final"), "left"
        )
        resolved = joined.withColumn("label", F.coalesce("final", "label")).select(
            *level.columns
        )
    return resolved


def assign_group_ids(members: DataFrame, prefix: str) -> DataFrame:
    """Replace ``label`` with ``<prefix>_id`` (the group's lowest ``user_id``) and ``<prefix>_size``."""
    groups = members.groupBy("label").agg(
        F.min("user_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return lookup_join(members, groups, "label", "inner").drop("label")
