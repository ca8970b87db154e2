from feedlens.graph.communities import (
    _build_salted_adjacency,
    _get_candidate_communities,
    _init_singleton_communities,
)
from tests.builders import get_final_plan, rows


def test_iteration_salts_hub_edges_and_avoids_sort_merge_join(spark, at_scale):
    edges_df = spark.range(1, 10_001).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (node, neighbour)", "1L AS weight"
    )
    nodes_df = _init_singleton_communities(edges_df)[0].selectExpr(
        "node", "degree", "node % 2 AS label"
    )
    adjacency_df = _build_salted_adjacency(edges_df, nodes_df)
    bucket_sizes = [
        size for (size,) in rows(adjacency_df.filter("neighbour = 0"), "size(arcs)")
    ]
    assert sum(bucket_sizes) == 10_001 and max(bucket_sizes) < 4096
    candidates_df = _get_candidate_communities(adjacency_df, nodes_df)
    assert rows(
        candidates_df.filter("node < 2"), "node", "label", "volume", "weight", "is_own"
    ) == [
        (0, 0, 15_000, 5000, True),
        (0, 1, 5000, 5000, False),
        (1, 0, 15_000, 1, False),
        (1, 1, 5000, 0, True),
    ]
    assert "SortMergeJoin" not in get_final_plan(candidates_df)
