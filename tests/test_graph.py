import itertools
import random
from collections import Counter

import pytest

from feedlens.graph.communities import find_communities
from feedlens.graph.components import find_connected_components
from feedlens.graph.distances import compute_hop_distances
from feedlens.graph.influence import influence_scores
from feedlens.plans.network import retweet_communities, retweet_graph_edges
from tests.builders import make_df, rows

EDGES_SCHEMA = {"retweeter_id": "bigint", "author_id": "bigint", "weight": "bigint"}


def users(spark, ids):
    return make_df(spark, {"user_id": "bigint"}, [(user_id,) for user_id in ids])


def test_influence_matches_reference_pagerank_on_skewed_graph(spark, at_scale):
    rng = random.Random(0)
    pairs = {
        (rng.choice((0, rng.randrange(60))), rng.randrange(40, 80)) for _ in range(200)
    } | {(50, 0)}
    edges = [(src, dst, rng.randint(1, 5)) for src, dst in pairs if src != dst]
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = {
        node: sum(weight for src, _, weight in edges if src == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        base_score = (
            0.15 + 0.85 * sum(scores[node] for node in nodes if not out_weights[node])
        ) / len(nodes)
        next_scores = dict.fromkeys(nodes, base_score)
        for src, dst, weight in edges:
            next_scores[dst] += 0.85 * scores[src] * weight / out_weights[src]
        scores = next_scores
    result_df = influence_scores(make_df(spark, EDGES_SCHEMA, edges), iterations=6)
    assert dict(rows(result_df, "user_id", "score")) == pytest.approx(scores, rel=1e-12)


def test_long_chain_forms_single_connected_component(spark):
    chain = [(node, node + 1, 1) for node in range(1000, 3000)]
    star = [(node, 7, 1) for node in range(3, 50)]
    components_df = find_connected_components(
        make_df(spark, EDGES_SCHEMA, chain + star),
        users(spark, [-1, *range(3, 50), *range(1000, 3001)]),
    )
    assert Counter(rows(components_df, "component_id", "component_size")) == {
        (-1, 1): 1,
        (3, 47): 47,
        (1000, 2001): 2001,
    }


def test_hop_distances_go_from_author_to_retweeter_and_break_ties_by_lowest_source_id(
    spark,
):
    chain = [(node + 1, node, 1) for node in range(10, 20)]
    edges = [
        *chain,
        (10, 2, 1),
        (10, 1, 1),
        (1, 20, 1),
        (2, 1, 1),
        (30, 2, 1),
        (2, 40, 1),
    ]
    distances_df = compute_hop_distances(
        users(spark, [1, 2, 3]), make_df(spark, EDGES_SCHEMA, edges)
    )
    chain_distances = [(10 + step, step + 1, 1) for step in range(11)]
    assert rows(distances_df) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        *chain_distances,
        (30, 1, 2),
    ]


def test_loosely_connected_cliques_form_communities_regardless_of_row_order(spark):
    cliques = [
        (src, dst, 3)
        for first_id in (10, 20, 30)
        for src, dst in itertools.combinations(range(first_id, first_id + 6), 2)
    ]
    edges = [*cliques, (10, 20, 1), (21, 31, 1)]
    for ordered_edges in (edges, edges[::-1]):
        actual = rows(
            find_communities(make_df(spark, EDGES_SCHEMA, ordered_edges)),
            "user_id",
            "community_id",
            "community_size",
        )
        assert actual == [
            (first_id + offset, first_id, 6)
            for first_id in (10, 20, 30)
            for offset in range(6)
        ]


def test_retweet_communities_have_high_modularity(spark, medium_data):
    edges = rows(
        retweet_graph_edges(spark, medium_data), "retweeter_id", "author_id", "retweets"
    )
    members = rows(
        retweet_communities(spark, medium_data),
        "user_id",
        "weighted_degree",
        "community_id",
    )
    community_by_user = {user_id: community_id for user_id, _, community_id in members}
    degrees, volumes = Counter(), Counter()
    for *endpoints, weight in edges:
        for node in endpoints:
            degrees[node] += weight
            volumes[community_by_user[node]] += weight
    internal_degree = sum(
        2 * weight
        for src, dst, weight in edges
        if community_by_user[src] == community_by_user[dst]
    )
    total_degree = degrees.total()
    assert {user_id: degree for user_id, degree, _ in members} == degrees
    assert (
        internal_degree / total_degree
        - sum((volume / total_degree) ** 2 for volume in volumes.values())
        > 0.5
    )
