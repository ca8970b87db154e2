"""Reconstruct the history of profiles and engagement counts from the feed, since the tables overwrite them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.times import HOUR, period_start
from feedlens.operators.ordering import (
    get_last_per_key,
    with_row_numbers,
    partition_by_range,
    with_preceding_max,
)
from feedlens.operators.records import extract_profiles, get_retweet_lines
from feedlens.workspace import materialize

VERSIONED_FIELDS = (
    "name",
    "screen_name",
    "location",
    "description",
    "verified",
    "profile_picture",
)
_ENGAGEMENT_COLUMNS = ("quote_count", "reply_count", "retweet_count", "favorite_count")


def build_profile_history(parsed: DataFrame, users: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 profile history from the stored profile onward, with line IDs as validity bounds.

    Only a change in :data:`VERSIONED_FIELDS` creates a new ``version``; counters change too often to track.
    """
    profile = F.struct(*VERSIONED_FIELDS).alias("profile")
    incoming = extract_profiles(parsed).select("user_id", "arrival", profile, "line_id")
    # A stored profile has a null arrival, so it sorts before the user's feed records.
    snapshots = materialize(
        incoming.unionByName(users.select("user_id", profile), allowMissingColumns=True)
    )
    order = ["user_id", "arrival"]
    partitioned = materialize(partition_by_range(snapshots, order)).withColumn(
        "entry", F.struct(*order, "profile")
    )
    # The struct starts with the sort keys, so the maximum over preceding rows is equivalent to lag().
    lagged = with_preceding_max(partitioned, order, "entry", "previous")
    changes = lagged.filter(
        "NOT (previous.user_id <=> user_id AND previous.profile <=> profile)"
    )

    versions = with_row_numbers(
        changes.select(*snapshots.columns), "user_id", ["arrival"]
    )
    version_ends = versions.selectExpr(
        "user_id", "position - 1 AS position", "line_id AS to_line_id"
    )
    return versions.join(version_ends, ["user_id", "position"], "left").selectExpr(
        "user_id",
        "CAST(position AS int) AS version",
        "line_id AS from_line_id",
        "to_line_id",
        "profile.*",
    )


def compute_hourly_engagement(parsed: DataFrame) -> DataFrame:
    """Return hourly engagement counts for each original tweet, taken from its latest retweet in each hour."""
    snapshots = get_retweet_lines(parsed).select(
        "original.tweet_id",
        period_start("tweet.created_at", HOUR).alias("hour_start"),
        *(f"original.{name}" for name in _ENGAGEMENT_COLUMNS),
        F.struct("tweet.created_at", "arrival").alias("taken"),
    )
    hourly = get_last_per_key(
        snapshots, ["tweet_id", "hour_start"], "taken", F.count("*").alias("snapshots")
    )
    gain = F.col("retweet_count") - F.lag("retweet_count").over(
        Window.partitionBy("tweet_id").orderBy("hour_start")
    )
    return hourly.select(
        "tweet_id",
        "hour_start",
        "snapshots",
        *_ENGAGEMENT_COLUMNS,
        gain.alias("retweet_gain"),
    )
