"""Activity and engagement reports by day, by user and by original tweet. Each tweet is counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import HOUR, seconds_between, utc_day
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import with_row_numbers
from feedlens.operators.versions import (
    select_current_columns,
    originals,
    filter_retweets,
)


def daily_metrics(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Roll up tweet, author and engagement counts at each ``level``: ``lang`` within a day, ``day`` and ``all``."""
    current = select_current_columns(
        tweets,
        [
            "user_id",
            "created_at",
            "reply_count",
            "favorite_count",
            "lang",
            "retweet_id",
        ],
    )
    per_author = current.groupBy(
        "user_id",
        utc_day("created_at").alias("day"),
        F.coalesce("lang", F.lit("und")).alias("lang"),
    ).agg(
        F.count("*").alias("tweet_count"),
        F.count("retweet_id").alias("retweets"),
        F.expr("sum(favorite_count) FILTER (WHERE retweet_id IS NULL) AS likes"),
        F.expr("sum(reply_count) FILTER (WHERE retweet_id IS NULL) AS replies"),
    )
    additive_cols = ("tweet_count", "retweets", "likes", "replies")
    sums = {
        name: F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in additive_cols
    }
    # Distinct author counts are not additive across levels, so first aggregate to one row per author at each level.
    author_rollup = (
        per_author.join(
            users.filter("verified").select("user_id", "verified"), "user_id", "left"
        )
        .groupingSets(
            [["user_id", "day", "lang"], ["user_id", "day"], ["user_id"]],
            "user_id",
            "day",
            "lang",
        )
        .agg(*sums.values(), F.max("verified").alias("verified"))
    )
    # An all-null row does not affect the aggregates, but ensures a grand total row when the input is empty.
    null_row = tweets.sparkSession.range(1, numPartitions=1).select()
    return (
        author_rollup.unionByName(null_row, allowMissingColumns=True)
        .groupBy("day", "lang")
        .agg(
            sums["tweet_count"],
            sums["retweets"],
            F.count("user_id").alias("authors"),
            F.count("verified").alias("verified_authors"),
            sums["likes"],
            sums["replies"],
        )
        .selectExpr(
            "CASE WHEN day IS NULL THEN 'all' WHEN lang IS NULL THEN 'day' ELSE 'lang' END AS level",
            "*",
        )
    )


def user_activity(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Summarise tweet counts, engagement received, active period and main language for every user in either table."""
    current = select_current_columns(
        tweets, ["user_id", "created_at", "favorite_count", "lang", "retweet_id"]
    )
    retweet_counts = (
        filter_retweets(current)
        .groupBy(F.col("retweet_id").alias("tweet_id"))
        .agg(F.count("*").alias("received"))
    )
    user_stats = (
        current.join(retweet_counts, "tweet_id", "left")
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("retweet_id").isNull()).alias("originals"),
            F.count("retweet_id").alias("retweets_made"),
            F.sum("received").alias("retweets_received"),
            F.expr("sum(favorite_count) FILTER (WHERE retweet_id IS NULL) AS likes"),
            F.count_distinct(utc_day("created_at")).alias("active_days"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    main_languages = (
        current.filter("lang IS NOT NULL")
        .groupBy("user_id", "lang")
        .count()
        .groupBy("user_id")
        .agg(F.expr("min_by(lang, struct(-count, lang)) AS main_lang"))
    )
    profiles = users.select("user_id", F.lit(True).alias("has_profile"), "name")
    count_cols = (
        "originals",
        "retweets_made",
        "retweets_received",
        "likes",
        "active_days",
    )
    summary = profiles.join(
        user_stats.join(main_languages, "user_id", "left"), "user_id", "full"
    )
    return summary.fillna({"has_profile": False, **dict.fromkeys(count_cols, 0)})


def retweet_reach(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Return the number of retweeters, their total followers and the retweet delays for each retweeted original."""
    current = select_current_columns(
        tweets, ["user_id", "created_at", "retweet_count", "retweet_id"]
    )
    post_times = originals(current).selectExpr(
        "tweet_id AS retweet_id", "created_at AS posted_at"
    )
    retweets = filter_retweets(current).select("retweet_id", "user_id", "created_at")
    ranked_retweets = with_row_numbers(retweets, "retweet_id", ["created_at"])
    median_times = ranked_retweets.filter(
        "position = (group_size + 1) div 2"
    ).selectExpr("retweet_id", "created_at AS half_at")

    delay = seconds_between("posted_at", "created_at")
    per_retweeter = (
        lookup_join(retweets, post_times, "retweet_id", "inner")
        .groupBy("retweet_id", "user_id")
        .agg(
            F.count("*").alias("retweets"),
            F.min(delay).alias("delay"),
            F.count_if(delay <= HOUR).alias("early"),
        )
    )
    reach = (
        lookup_join(
            per_retweeter,
            users.select("user_id", "followers_count"),
            "user_id",
            costly=True,
        )
        .groupBy("retweet_id")
        .agg(
            F.sum("retweets").alias("stored_retweets"),
            F.count("*").alias("retweeters"),
            F.coalesce(F.sum("followers_count"), F.lit(0)).alias("audience"),
            F.min("delay").alias("first_delay_s"),
            F.sum("early").alias("first_hour"),
        )
    )
    retweet_stats = reach.join(median_times, "retweet_id").withColumnRenamed(
        "retweet_id", "tweet_id"
    )
    return (
        originals(current)
        .join(retweet_stats, "tweet_id")
        .select(
            "tweet_id",
            "user_id",
            "retweet_count",
            "stored_retweets",
            "retweeters",
            "audience",
            "first_delay_s",
            seconds_between("created_at", "half_at").alias("half_delay_s"),
            "first_hour",
        )
    )
