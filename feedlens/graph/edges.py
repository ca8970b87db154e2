"""Build user-to-user graph edges from retweets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.joins import lookup_join
from feedlens.operators.versions import select_current_columns, filter_retweets


def select_authorship(tweets: DataFrame) -> DataFrame:
    """Select the author, creation time and retweeted tweet id from the current version of each tweet."""
    return select_current_columns(tweets, ["user_id", "created_at", "retweet_id"])


def retweet_links(authorship: DataFrame) -> DataFrame:
    """Return one row per retweet of another user's stored tweet, given the output of :func:`select_authorship`."""
    authors = authorship.selectExpr("tweet_id AS retweet_id", "user_id AS author_id")
    retweets = filter_retweets(authorship).selectExpr(
        "user_id AS retweeter_id", "retweet_id", "created_at"
    )
    return lookup_join(retweets, authors, "retweet_id", "inner").filter(
        "retweeter_id <> author_id"
    )


def weighted_edges(links: DataFrame) -> DataFrame:
    """Return one edge per ``retweeter_id`` and ``author_id``, with the retweet count as its ``weight``."""
    return links.groupBy("retweeter_id", "author_id").agg(F.count("*").alias("weight"))


def compute_edge_stats(links: DataFrame) -> DataFrame:
    """Compute each edge's retweet count, distinct original count, first and last timestamps, and ``mutual`` flag."""
    edges = links.groupBy("retweeter_id", "author_id").agg(
        F.count("*").alias("retweets"),
        F.count_distinct("retweet_id").alias("originals"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    user_pair_window = Window.partitionBy(
        F.least("retweeter_id", "author_id"), F.greatest("retweeter_id", "author_id")
    )
    return edges.withColumn("mutual", F.count("*").over(user_pair_window) == 2)
