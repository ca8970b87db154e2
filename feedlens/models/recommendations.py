"""Recommend authors to a user based on the retweets of the user's community."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.graph.communities import find_communities
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import with_row_numbers, top_per_group
from feedlens.workspace import (
    materialize,
    materialize_with_count,
    materialize_measuring,
)

# Communities are detected from the same edges that are counted here, so community scores alone overrate local authors.
# This fraction of each score comes from global popularity instead.
GLOBAL_WEIGHT = 0.5
# Rankings are joined to users in pages of this many authors, so that most users need only one row per ranking.
_PAGE_SIZE = 32


def recommend_authors(edges: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top authors that each retweeter in ``weighted_edges`` has not retweeted yet."""
    edges = materialize(edges)
    return recommend_by_community(edges, find_communities(edges), limit)


def recommend_by_community(
    edges: DataFrame, communities: DataFrame, limit: int
) -> DataFrame:
    """Rank authors by ``score``: a weighted mean of their share of edges globally and in the user's ``community_id``.

    The results are exact without scoring every author for every user. A user who has retweeted n authors excludes
    at most n + 1, so their top authors are within the first n + 1 + ``limit`` of the community ranking or, for
    authors the community has never retweeted, of the global ranking.
    """
    members = communities.select("user_id", "community_id")
    retweeted = edges.selectExpr("retweeter_id AS user_id", "author_id")
    interactions, edge_count = materialize_with_count(
        lookup_join(retweeted, members, "user_id", "inner")
    )
    priors = interactions.groupBy("author_id").agg(
        (F.count("*") * GLOBAL_WEIGHT / max(edge_count, 1)).alias("support")
    )
    rank_order = [F.desc("support"), "author_id"]
    global_ranking = materialize(
        with_row_numbers(priors, [], rank_order).drop("group_size")
    )
    community_totals = materialize(
        interactions.groupBy("community_id").agg(F.count("*").alias("size"))
    )
    local_ranking = (
        lookup_join(interactions, community_totals, "community_id", "inner")
        .groupBy("community_id", "size", "author_id")
        .count()
    )
    local_ranking = lookup_join(
        local_ranking, global_ranking, "author_id", "inner", costly=True
    )
    local_ranking = local_ranking.selectExpr(
        "community_id",
        "author_id",
        f"count * {1 - GLOBAL_WEIGHT}D / size + support AS support",
    )
    local_ranking = materialize(
        with_row_numbers(local_ranking, "community_id", rank_order).drop("group_size")
    )

    user_pages, metrics = materialize_measuring(
        _get_candidate_pages(interactions, limit), depth=F.max("depth")
    )
    within_depth = F.col("position") <= (metrics["depth"] or 0)
    raw_candidates = (
        lookup_join(
            user_pages,
            _paginate_ranking(local_ranking.filter(within_depth), "community_id"),
            ["community_id", "page"],
            "inner",
        )
        .unionByName(
            lookup_join(
                user_pages,
                _paginate_ranking(global_ranking.filter(within_depth)),
                "page",
                "inner",
            )
        )
        .selectExpr(
            "user_id",
            f"inline(slice(authors, 1, least(depth - page * {_PAGE_SIZE}, {_PAGE_SIZE})))",
        )
        .filter("user_id <> author_id")
        .select("user_id", "author_id", "support")
    )
    # Union in already retweeted authors with null support, so one shuffle can deduplicate, filter and rank candidates.
    candidates = (
        raw_candidates.unionByName(
            interactions.select("user_id", "author_id"), allowMissingColumns=True
        )
        .repartition("user_id")
        .groupBy("user_id", "author_id")
        .agg(
            F.max("support").alias("score"),
            F.expr("bool_and(support IS NOT NULL) AS is_new"),
        )
        .filter("is_new")
    )
    top_authors = top_per_group(
        candidates, "user_id", [F.desc("score"), "author_id"], limit
    )
    return top_authors.select("user_id", "rank", "author_id", "score")


def _get_candidate_pages(interactions: DataFrame, limit: int) -> DataFrame:
    """Return one row per user and ``page``, up to a ``depth`` of their retweeted author count + ``limit`` + 1."""
    depths = interactions.groupBy("user_id", "community_id").agg(
        (F.count("*") + limit + 1).alias("depth")
    )
    return depths.selectExpr(
        "*", f"explode(sequence(0L, (depth - 1) div {_PAGE_SIZE})) AS page"
    )


def _paginate_ranking(ranking: DataFrame, *group_cols: str) -> DataFrame:
    """Group a ranking into one row per zero-based ``page``, with its ``authors`` in rank order."""
    pages = ranking.groupBy(
        *group_cols, F.expr(f"(position - 1) div {_PAGE_SIZE}").alias("page")
    )
    return materialize(
        pages.agg(
            F.expr(
                "sort_array(collect_list(struct(position, author_id, support))) AS authors"
            )
        )
    )
