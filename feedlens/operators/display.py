"""Prepare search results for display: fill nulls, add flags and resolve avatar URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.drilldown import coalesce_to_empty_array, remove_current_post
from feedlens.operators.joins import lookup_join

DEFAULT_AVATAR = "https://img.example.com/default.png"

CARD_COLUMNS = (
    "rank",
    "tweet_id",
    "created_at",
    "text",
    "source",
    "retweet_count",
    "favorite_count",
    "name",
    "screen_name",
    "description",
    "location",
    "verified",
    "followers_count",
    "friends_count",
    "favourites_count",
    "avatar",
    "has_retweets",
    "retweets",
    "other_posts",
)


def with_defaults(df: DataFrame) -> DataFrame:
    """Replace nulls with '', 0, false or an empty array, depending on the column type."""
    defaults = {"string": F.lit(""), "bigint": F.lit(0), "boolean": F.lit(False)}
    scalar_cols = {
        name: F.coalesce(name, defaults[dtype])
        for name, dtype in df.dtypes
        if dtype in defaults
    }
    array_cols = {
        name: coalesce_to_empty_array(name)
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    return df.withColumns(scalar_cols | array_cols)


def with_flags(results: DataFrame) -> DataFrame:
    """Set the ``verified`` and ``has_retweets`` flags on each search result."""
    return results.withColumns(
        {
            "verified": F.coalesce("verified", F.lit(False)),
            "has_retweets": F.col("stored_retweets") > 0,
        }
    )


def with_avatars(
    df: DataFrame,
    url_status: DataFrame,
    default: str = DEFAULT_AVATAR,
    *,
    costly: bool = False
) -> DataFrame:
    """Classify each ``profile_picture`` by its latest check in ``url_status``, without fetching any URLs.

    Adds ``checked_at``, a ``state`` of ``none``, ``unchecked``, ``ok`` or ``broken``, and the ``avatar`` to show.
    """
    is_ok = F.col("status").eqNullSafe(200).alias("answered")
    latest = F.max(F.struct("checked_at", is_ok)).alias("check")
    checks = (
        url_status.filter(F.col("url") != "")
        .groupBy(F.col("url").alias("profile_picture"))
        .agg(latest)
    )
    state = (
        F.when(F.coalesce("profile_picture", F.lit("")) == "", "none")
        .when(F.col("check").isNull(), "unchecked")
        .when(F.col("check.answered"), "ok")
        .otherwise("broken")
    )
    avatar = F.when(F.col("check.answered"), F.col("profile_picture")).otherwise(
        default
    )
    joined = lookup_join(df, checks, "profile_picture", costly=costly)
    return joined.select(
        *df.columns, state.alias("state"), avatar.alias("avatar"), "check.checked_at"
    )


def build_result_cards(results: DataFrame, url_status: DataFrame) -> DataFrame:
    """Convert ``search`` results into cards with all the fields needed for rendering."""
    cards = with_flags(with_avatars(results, url_status, costly=True))
    return with_defaults(
        cards.withColumn("other_posts", remove_current_post("posts")).select(
            *CARD_COLUMNS
        )
    )
