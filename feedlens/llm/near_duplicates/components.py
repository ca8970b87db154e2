"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.workspace import materialize, release


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``root``, the minimum id in its connected component.

    Each row of ``edges`` has a ``doc_id`` and a smaller ``root``. No iterations run if the input is already a star
    forest. High-degree nodes are aggregated before each shuffle, and adaptive execution can split skewed joins.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        symmetric_edges = edges.selectExpr(
            "stack(2, doc_id, root, root, doc_id) AS (doc_id, root)"
        )
        min_neighbors = materialize(
            symmetric_edges.groupBy("root").agg(
                F.least(F.min("doc_id"), "root").alias("least")
            )
        )
        large_star = materialize(
            edges.join(min_neighbors, "root")
            .selectExpr("doc_id", "least AS root")
            .distinct()
        )
        min_roots = large_star.groupBy("doc_id").agg(F.min("root").alias("least"))
        small_star = large_star.join(min_roots, "doc_id").selectExpr(
            "if(root = least, doc_id, root) AS doc_id", "least AS root"
        )
        previous_edges = edges
        edges = materialize(small_star.distinct())
        release(previous_edges, min_neighbors, large_star)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, doc_id, true, root, false) AS (node, is_leaf)"
    ).groupBy("node")
    return (
        endpoints.agg(F.expr("bool_or(is_leaf) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
