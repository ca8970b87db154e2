"""Queries on the user retweet graph."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.graph.communities import find_communities
from feedlens.graph.components import find_connected_components
from feedlens.graph.distances import compute_hop_distances
from feedlens.graph.edges import (
    select_authorship,
    compute_edge_stats,
    retweet_links,
    weighted_edges,
)
from feedlens.graph.influence import influence_scores
from feedlens.operators.discovery import get_top_users
from feedlens.sources.dataset import read_table


def _read_retweet_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return retweet_links(select_authorship(read_table(spark, data_dir, "tweets")))


def retweet_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weighted edge per (retweeter, author) pair, excluding self-retweets."""
    return compute_edge_stats(_read_retweet_links(spark, data_dir))


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the retweet graph to measure user influence by retweets rather than follower count."""
    return influence_scores(weighted_edges(_read_retweet_links(spark, data_dir)))


def retweet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the retweet graph's connected components, separating isolated groups of authors from the main one."""
    authorship = select_authorship(read_table(spark, data_dir, "tweets"))
    return find_connected_components(retweet_links(authorship), authorship)


def retweet_hops_from_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's nearest source and hop distance, using the ten most followed users as sources."""
    sources = get_top_users(read_table(spark, data_dir, "users"), ["followers_count"])
    return compute_hop_distances(
        sources, weighted_edges(_read_retweet_links(spark, data_dir))
    )


def retweet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly retweet one another."""
    return find_communities(weighted_edges(_read_retweet_links(spark, data_dir)))
