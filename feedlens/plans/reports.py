"""Ranking, summary and drill-down queries over the full store."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.activity import daily_metrics, retweet_reach, user_activity
from feedlens.operators.discovery import get_top_tweets, get_top_users
from feedlens.operators.display import with_avatars
from feedlens.operators.drilldown import (
    rank_posts,
    rank_retweets,
    get_other_posts_for_hits,
    build_panels_for_originals,
)
from feedlens.operators.hashtags import get_cooccurring_hashtags, get_trending_hashtags
from feedlens.operators.search import SearchSpec
from feedlens.sources.dataset import read_table, read_tables


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users for each metric: followers, favourites and friends."""
    return get_top_users(read_table(spark, data_dir, "users"))


def top_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten original tweets by retweet count and by reply count."""
    return get_top_tweets(*read_tables(spark, data_dir, "tweets", "users"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags by day-over-day increase in distinct authors."""
    return get_trending_hashtags(read_table(spark, data_dir, "tweets"))


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-occurring hashtags for each hashtag, for related-search suggestions."""
    return get_cooccurring_hashtags(read_table(spark, data_dir, "tweets"))


def daily_store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tweet, author and engagement counts by day and language, with daily and grand totals."""
    return daily_metrics(*read_tables(spark, data_dir, "tweets", "users"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of activity metrics per user."""
    return user_activity(*read_tables(spark, data_dir, "tweets", "users"))


def retweet_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retweet delay and reach metrics for each original tweet."""
    return retweet_reach(*read_tables(spark, data_dir, "tweets", "users"))


def retweet_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per retweet, ranked newest first for each original tweet."""
    return rank_retweets(*read_tables(spark, data_dir, "tweets", "users"))


def recent_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest retweets of each stored original tweet, for display in search results."""
    return build_panels_for_originals(*read_tables(spark, data_dir, "tweets", "users"))


def author_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post, ranked newest first for each author."""
    return rank_posts(read_table(spark, data_dir, "tweets"))


def hit_other_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search hit, return the author's five latest other posts, whether or not they match the search."""
    spec = SearchSpec()
    return get_other_posts_for_hits(
        read_table(spark, data_dir, "tweets"), spec.in_period() & spec.has_keyword()
    )


def resolve_avatars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile picture if its latest URL check succeeded, otherwise the default avatar."""
    users, url_status = read_tables(spark, data_dir, "users", "url_status")
    return with_avatars(users.select("user_id", "profile_picture"), url_status).drop(
        "profile_picture"
    )
