"""Hashtag, author and mention searches, top-N rankings, and aggregations of search hits."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import extract_client_name, hashtags, mentions
from feedlens.functions.times import HOUR, period_number, utc_day
from feedlens.operators.drilldown import with_author_names
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import get_top_n
from feedlens.operators.search import SearchSpec, find_authors, find_hits
from feedlens.operators.versions import get_candidate_copies, current_tweets, originals
from feedlens.schemas import AUTHOR_METRICS, TWEET_METRICS
from feedlens.workspace import materialize

TOP_LIST_SIZE = 10
_CANDIDATE_POOL_FACTOR = 50


def tweets_by_author(
    tweets: DataFrame, users: DataFrame, spec: SearchSpec
) -> DataFrame:
    """Return the period's tweets by users matching ``spec.author``, with their profiles, regardless of text."""
    # Materializing the matching users gives Spark an accurate size estimate, so it can avoid shuffling the tweets.
    return lookup_join(
        tweets.filter(spec.in_period()),
        materialize(find_authors(users, spec)),
        "user_id",
        "inner",
    )


def filter_tweets_by_hashtag(tweets: DataFrame, tag: str) -> DataFrame:
    """Return rows containing the exact hashtag, ignoring case. For example, ``flu`` does not match ``#fluent``."""
    normalized_tag = F.lower(F.lit(tag.removeprefix("#")))
    return tweets.filter(
        F.col("text").contains("#") & F.array_contains(hashtags("text"), normalized_tag)
    )


def find_tweets_mentioning_users(
    tweets: DataFrame, target_users: DataFrame
) -> DataFrame:
    """Return one row per target user and current tweet that mentions their handle, ignoring case.

    Current versions are resolved only for tweets with a matching mention in at least one copy.
    """
    handles = materialize(
        target_users.selectExpr(
            "user_id AS mentioned_user_id",
            "screen_name",
            "lower(screen_name) AS handle",
        )
    )

    def match_mentions(df: DataFrame) -> DataFrame:
        exploded = df.filter(F.col("text").contains("@")).withColumn(
            "handle", F.explode(mentions("text"))
        )
        return lookup_join(exploded, handles, "handle", "inner")

    tweets = materialize(
        get_candidate_copies(match_mentions(tweets.select("tweet_id", "text")), tweets)
    )
    return match_mentions(current_tweets(tweets)).select(
        "mentioned_user_id",
        "tweet_id",
        "screen_name",
        "user_id",
        "created_at",
        "text",
        F.col("retweet_id").isNotNull().alias("is_retweet"),
    )


def _get_top_n_per_metric(
    df: DataFrame, cols: Sequence[str], metrics: Sequence[str], limit: int
) -> DataFrame:
    """Return ``cols`` for the top ``limit`` rows per metric, using the first column to break ties."""

    def rank_by_metric(metric: str) -> DataFrame:
        values = df.select(*cols, F.col(metric).alias("metric_value")).filter(
            "metric_value IS NOT NULL"
        )
        return get_top_n(values, [F.desc("metric_value"), cols[0]], limit).select(
            F.lit(metric).alias("metric"), "*"
        )

    return reduce(DataFrame.union, map(rank_by_metric, metrics))


def get_top_users(
    users: DataFrame,
    metrics: Sequence[str] = AUTHOR_METRICS,
    limit: int = TOP_LIST_SIZE,
) -> DataFrame:
    """Return the top ``limit`` users for each metric."""
    return _get_top_n_per_metric(
        users, ["user_id", "name", "screen_name", "verified"], metrics, limit
    )


def get_top_tweets(
    tweets: DataFrame,
    users: DataFrame,
    metrics: Sequence[str] = TWEET_METRICS,
    limit: int = TOP_LIST_SIZE,
) -> DataFrame:
    """Return the top ``limit`` current original tweets for each metric, with author names."""
    tweets = _get_top_tweet_candidates(tweets, metrics, limit)
    cols = ["tweet_id", "user_id", "created_at", "text"]
    top = _get_top_n_per_metric(originals(current_tweets(tweets)), cols, metrics, limit)
    return with_author_names(top, users, costly=True).select(
        *top.columns[:-1], "name", "screen_name", "metric_value"
    )


def _get_top_tweet_candidates(
    tweets: DataFrame, metrics: Sequence[str], limit: int
) -> DataFrame:
    """Return all copies of tweets that could rank in the top N, to avoid shuffling the rest.

    A metric's candidate pool is sufficient if at least ``limit`` of its rows are current, since all other rows
    rank lower. If duplicates leave any pool with too few current rows, fall back to the full table.
    """
    candidates = materialize(
        _get_top_n_per_metric(
            originals(tweets), ["tweet_id"], metrics, limit * _CANDIDATE_POOL_FACTOR
        )
    )
    copies = materialize(get_candidate_copies(candidates, tweets))
    values = originals(current_tweets(copies)).unpivot(
        "tweet_id", list(metrics), "metric", "metric_value"
    )
    current_counts = (
        values.join(candidates, values.columns, "left_semi").groupBy("metric").count()
    )
    return (
        copies
        if current_counts.filter(F.col("count") >= limit).count() == len(metrics)
        else tweets
    )


def count_hits_by_facet(
    tweets: DataFrame, users: DataFrame, spec: SearchSpec
) -> DataFrame:
    """Count search hits and distinct authors by day, language, client, tweet kind and verified status."""
    hits = find_hits(tweets, spec).select(
        "user_id",
        utc_day("created_at").cast("string").alias("day"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce(extract_client_name("source"), F.lit("")).alias("client"),
        F.when(F.col("retweet_id").isNull(), "original")
        .otherwise("retweet")
        .alias("kind"),
    )
    verified_users = users.filter("verified").select(
        "user_id", F.lit("true").alias("verified")
    )
    return (
        lookup_join(hits, verified_users, "user_id", costly=True)
        .fillna({"verified": "false"})
        .unpivot(
            "user_id",
            ["day", "lang", "client", "kind", "verified"],
            "facet",
            "facet_value",
        )
        .groupBy("facet", "facet_value")
        .agg(F.count("*").alias("hits"), F.count_distinct("user_id").alias("authors"))
    )


def count_hits_by_hour(tweets: DataFrame, spec: SearchSpec) -> DataFrame:
    """Count distinct hits and tweets for every clock hour in the period, with a rolling 24-hour hit total."""
    first_hour, last_hour = (int(bound.timestamp()) // HOUR for bound in spec.bounds())
    hourly = (
        tweets.filter(spec.in_period())
        .groupBy(period_number("created_at", HOUR).alias("hour"), "tweet_id")
        .agg(F.bool_or(spec.has_keyword()).alias("is_hit"))
        .groupBy("hour")
        .agg(F.count_if("is_hit").alias("hits"), F.count("*").alias("all_tweets"))
    )
    # Replicate each hour's hits into the next 23 hours to compute the rolling sum without a global sort.
    exploded = hourly.selectExpr("*", "explode(sequence(0, 23)) AS age").selectExpr(
        "hour + age AS hour",
        "if(age = 0, hits, 0) AS hits",
        "if(age = 0, all_tweets, 0) AS all_tweets",
        "hits AS hits_24h",
    )
    all_hours = tweets.sparkSession.range(
        first_hour, last_hour + 1 if spec.start <= spec.end else first_hour
    )
    totals = (
        all_hours.selectExpr(
            "id AS hour", "0 AS hits", "0 AS all_tweets", "0 AS hits_24h"
        )
        .unionByName(exploded.filter(F.col("hour") <= last_hour))
        .groupBy("hour")
        .agg(*(F.sum(name).alias(name) for name in ("hits", "all_tweets", "hits_24h")))
    )
    return totals.select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "hits",
        "all_tweets",
        F.try_divide("hits", "all_tweets").alias("share"),
        "hits_24h",
    )
