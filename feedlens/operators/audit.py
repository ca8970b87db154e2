"""Data quality checks for a store, which has no key constraints or transactions, and for the format of a feed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.json_text import is_json_object
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import get_last_per_key
from feedlens.operators.records import extract_statuses
from feedlens.operators.versions import filter_retweets
from feedlens.schemas import TWEETS
from feedlens.workspace import materialize, session_settings

_OBJECT_PATHS = ("", "user", "retweeted_status", "retweeted_status.user")


def check_referential_integrity(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per ``problem`` and ``id``, with the number of affected tweet rows.

    The problems are ``missing_author``, ``user_without_tweets``, ``missing_original``, ``repeated_tweet`` (exact
    duplicates) and ``conflicting_tweet`` (different rows with the same id).
    """

    def count_by_key(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("id")).agg(F.count("*").alias("row_count"))

    unmatched_users = (
        count_by_key(tweets, "user_id")
        .join(users.selectExpr("user_id AS id", "true AS known"), "id", "full")
        .filter("known IS NULL OR row_count IS NULL")
        .selectExpr(
            "if(known, 'user_without_tweets', 'missing_author') AS problem",
            "id",
            "row_count",
        )
        .fillna({"row_count": 0})
    )
    missing_originals = (
        count_by_key(filter_retweets(tweets), "retweet_id")
        .join(count_by_key(tweets, "tweet_id"), "id", "left_anti")
        .withColumn("problem", F.lit("missing_original"))
    )
    duplicates = (
        tweets.groupBy(*TWEETS)
        .count()
        .groupBy(F.col("tweet_id").alias("id"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
        .selectExpr(
            "if(versions > 1, 'conflicting_tweet', 'repeated_tweet') AS problem",
            "id",
            "row_count",
        )
    )
    return reduce(
        DataFrame.unionByName, [unmatched_users, missing_originals, duplicates]
    )


def find_missing_originals(tweets: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return ids referenced by stored retweets but missing from the store, each with its latest feed record, if any."""
    missing_originals = (
        filter_retweets(tweets)
        .groupBy("retweet_id")
        .agg(F.count_distinct("tweet_id").alias("stored_retweets"))
        .withColumnRenamed("retweet_id", "tweet_id")
        .join(tweets.select("tweet_id").distinct(), "tweet_id", "left_anti")
    )
    statuses = extract_statuses(parsed, include_originals=True).withColumn(
        "tweet_id", F.col("tweet.tweet_id")
    )
    return missing_originals.join(
        get_last_per_key(statuses, "tweet_id", "arrival"), "tweet_id", "left"
    )


def count_feed_keys(lines: DataFrame) -> DataFrame:
    """Count the lines in which each JSON key is present, null or absent, per file and ``parent`` object."""
    # Duplicate keys should resolve to the last value, which Spark supports only through a session config.
    with session_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        counts = materialize(_explode_json_members(lines))
    object_counts = counts.filter("key_name IS NULL").selectExpr(
        "file_name", "parent", "present AS objects"
    )
    key_counts = lookup_join(
        counts.filter("key_name IS NOT NULL"),
        object_counts,
        ["file_name", "parent"],
        "inner",
    )
    return key_counts.selectExpr(*counts.columns, "objects - present AS absent")


def _explode_json_members(lines: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{path}', try_variant_get(document, '{f'$.{path}'.rstrip('.')}', 'map<string, variant>')"
        for path in _OBJECT_PATHS
    )
    # Append a null sentinel entry to each object, so the count for the null key is the number of objects.
    return (
        lines.filter(is_json_object("raw_line"))
        .select("file_name", F.try_parse_json("raw_line").alias("document"))
        .selectExpr(
            "file_name",
            f"stack({len(_OBJECT_PATHS)}, {stack_args}) AS (parent, members)",
        )
        .selectExpr(
            "file_name", "parent", "inline(concat(map_entries(members), array(NULL)))"
        )
        .groupBy("file_name", "parent", F.col("key").alias("key_name"))
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.is_variant_null("value")).alias("null_values"),
        )
    )
