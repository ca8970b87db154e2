"""Deduplicate tables with multiple row versions to one current row per tweet or user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import get_last_per_key
from feedlens.schemas import TWEETS, USERS
from feedlens.workspace import materialize, materialize_measuring

# Counters only increase, so the row with the most retweets is treated as the latest. Other columns break ties.
_PRECEDENCE_COLUMNS = [
    "retweet_count",
    *(name for name in TWEETS if name not in ("tweet_id", "retweet_count")),
]


def _deduplicate_by_precedence(tweets: DataFrame, *extra_aggs: Column) -> DataFrame:
    # Joins on the id imply this filter. Applying it explicitly lets all uses in a query reuse a single shuffle.
    tweets = tweets.filter("tweet_id IS NOT NULL")
    latest = tweets.groupBy("tweet_id").agg(
        F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("row"), *extra_aggs
    )
    return latest.select("*", "row.*").select(*TWEETS, *latest.columns[2:])


def current_tweets(tweets: DataFrame) -> DataFrame:
    """Keep the row with the highest ``retweet_count`` per ``tweet_id``.

    Ties are broken by the remaining columns in order, with nulls lowest.
    """
    return _deduplicate_by_precedence(tweets)


def get_candidate_copies(candidates: DataFrame, tweets: DataFrame) -> DataFrame:
    """Return all rows of ``tweets`` with a candidate's ``tweet_id``. A few candidates need a scan but no shuffle."""
    return lookup_join(
        tweets,
        materialize(candidates.select("tweet_id").distinct()),
        "tweet_id",
        "left_semi",
    )


def select_current_columns(tweets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize ``tweet_id`` and ``columns`` of :func:`current_tweets` without shuffling the other columns.

    The other columns matter only when duplicates tie on ``retweet_count`` but differ in the selected columns.
    Full rows are read only for those tweets, and usually there are none.
    """
    selected = F.struct(*columns).alias("wanted")
    retweet_count = F.col("retweet_count")
    max_among_ties = F.max(F.struct(retweet_count, selected))["wanted"]
    min_among_ties = F.min(
        F.struct(retweet_count.isNull(), F.bitwise_not(retweet_count), selected)
    )["wanted"]
    deduplicated, stats = materialize_measuring(
        tweets.groupBy("tweet_id")
        .agg(
            max_among_ties.alias("wanted"),
            (max_among_ties != min_among_ties).alias("undecided"),
        )
        .select("tweet_id", "wanted.*", "undecided"),
        undecided=F.count_if("undecided"),
    )
    if not stats["undecided"]:
        return deduplicated.drop("undecided")
    full_rows = get_candidate_copies(deduplicated.filter("undecided"), tweets)
    resolved_ties = materialize(current_tweets(full_rows).select("tweet_id", *columns))
    return (
        deduplicated.filter("NOT undecided")
        .drop("undecided")
        .unionByName(resolved_ties)
    )


def originals(tweets: DataFrame) -> DataFrame:
    """Return the tweets that are not retweets."""
    return tweets.filter(F.col("retweet_id").isNull())


def filter_retweets(tweets: DataFrame) -> DataFrame:
    """Return the tweets that reference an original through ``retweet_id``."""
    return tweets.filter(F.col("retweet_id").isNotNull())


def compacted_tweets(tweets: DataFrame) -> DataFrame:
    """Return :func:`current_tweets` with each tweet's row count (``copies``) and distinct row count (``versions``)."""
    distinct_rows = tweets.groupBy(*TWEETS).count()
    return _deduplicate_by_precedence(
        distinct_rows, F.sum("count").alias("copies"), F.count("*").alias("versions")
    )


def select_tweets_to_append(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Select every top-level tweet and the latest copy of each new embedded original from ``extract_tweets`` output."""
    top_level = incoming.filter("origin = 'line'")
    embedded = get_last_per_key(
        incoming.filter("origin = 'embedded'"), "tweet_id", "arrival"
    )
    known_ids = (
        existing.select("tweet_id").union(top_level.select("tweet_id")).distinct()
    )
    return top_level.unionByName(embedded.join(known_ids, "tweet_id", "left_anti"))


def with_upsert_outcome(after: DataFrame, before: DataFrame) -> DataFrame:
    """Label each user in ``after`` with its upsert ``outcome``: ``inserted``, ``updated`` or ``unchanged``."""
    profile = F.struct(*USERS)
    previous_profiles = before.select("user_id", profile.alias("earlier"))
    outcome = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == profile, "unchanged")
        .otherwise("updated")
    )
    return after.join(previous_profiles, "user_id", "left").select(
        *USERS, outcome.alias("outcome")
    )
