"""Drill-downs for a tweet: its retweets and its author's other posts.

Each list is an array of structs rather than one array per field, so a null name cannot misalign the entries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.times import floor_divide
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import descending, with_row_numbers, top_per_group
from feedlens.operators.versions import current_tweets, originals, filter_retweets
from feedlens.workspace import materialize

PANEL_SIZE = 5
RETWEET_ENTRY_COLUMNS = ("created_at", "tweet_id", "name", "text")
POST_ENTRY_COLUMNS = (
    "created_at",
    "tweet_id",
    "favorite_count",
    "reply_count",
    "retweet_count",
    "text",
)


def collect_newest_first(entry_cols: Sequence[str]) -> Column:
    """Collect ``entry_cols`` into an array of structs, sorted descending by each field in order."""
    return F.sort_array(F.collect_list(F.struct(*entry_cols)), asc=False)


def coalesce_to_empty_array(array_col: str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array_col, F.array())


def remove_current_post(posts_col: str) -> Column:
    """Remove the row's own tweet from an array of posts by ID, keeping other posts with the same text."""
    return F.filter(posts_col, lambda post: post["tweet_id"] != F.col("tweet_id"))


def with_author_names(
    tweets: DataFrame, users: DataFrame, *, costly: bool = False
) -> DataFrame:
    """Add each author's ``name`` and ``screen_name``; null if the author is unknown."""
    names = users.select("user_id", "name", "screen_name")
    return lookup_join(tweets, names, "user_id", costly=costly).select(
        *tweets.columns, "name", "screen_name"
    )


def build_retweet_panels(
    tweets: DataFrame, users: DataFrame, limit: int = PANEL_SIZE
) -> DataFrame:
    """Return the ``stored_retweets`` count and the latest ``retweets`` for each retweeted ``tweet_id``."""
    df = filter_retweets(tweets).select(
        "retweet_id", "created_at", "tweet_id", "user_id", "text"
    )
    # Pre-filter per input partition so duplicates stay distributed. Keep ties, which are broken by name later.
    local_window = Window.partitionBy("retweet_id", "part").orderBy(
        *descending(["created_at", "tweet_id"])
    )
    ranked = df.withColumn("part", F.spark_partition_id()).withColumn(
        "place", F.rank().over(local_window)
    )
    candidates = with_author_names(
        ranked.filter(F.col("place") <= limit).select(*df.columns), users, costly=True
    )
    latest = top_per_group(
        candidates, "retweet_id", descending(RETWEET_ENTRY_COLUMNS), limit
    )
    retweet_lists = latest.groupBy("retweet_id").agg(
        collect_newest_first(RETWEET_ENTRY_COLUMNS).alias("retweets")
    )
    counts = df.groupBy("retweet_id").agg(F.count("*").alias("stored_retweets"))
    return counts.join(retweet_lists, "retweet_id", "left").withColumnRenamed(
        "retweet_id", "tweet_id"
    )


def build_panels_for_originals(
    tweets: DataFrame, users: DataFrame, limit: int = PANEL_SIZE
) -> DataFrame:
    """Deduplicate tweets and build a retweet panel for every stored original, including those with no retweets."""
    current = materialize(
        current_tweets(tweets).selectExpr(
            "tweet_id",
            "user_id",
            "created_at",
            "retweet_id",
            "if(retweet_id IS NULL, NULL, text) AS text",
        )
    )
    panels = (
        originals(current)
        .select("tweet_id")
        .join(build_retweet_panels(current, users, limit), "tweet_id", "left")
    )
    return panels.select(
        "tweet_id",
        F.col("stored_retweets").isNotNull().alias("has_retweets"),
        F.coalesce("stored_retweets", F.lit(0)).alias("stored_retweets"),
        coalesce_to_empty_array("retweets").alias("retweets"),
    )


def rank_retweets(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Rank each original's retweets newest first, adding retweeter names, ``position`` and ``list_size``."""
    order = ["created_at", "tweet_id", "user_id", "text"]
    enriched = with_author_names(
        filter_retweets(tweets).select(
            "retweet_id", "tweet_id", "user_id", "created_at", "text"
        ),
        users,
    )
    numbered = with_row_numbers(enriched, "retweet_id", descending(order))
    return numbered.select(
        "retweet_id",
        "position",
        *enriched.columns[1:],
        F.col("group_size").alias("list_size")
    )


def get_distinct_posts(tweets: DataFrame) -> DataFrame:
    """Return posts with exact duplicates removed. Versions of a tweet with different counts remain separate rows."""
    return tweets.select("user_id", *POST_ENTRY_COLUMNS).distinct()


def collect_posts_by_user(tweets: DataFrame, limit: int | None = None) -> DataFrame:
    """Collect distinct ``posts`` per ``user_id``, newest first, optionally capped at ``limit``."""
    posts = get_distinct_posts(tweets)
    if limit is not None:
        posts = top_per_group(posts, "user_id", descending(POST_ENTRY_COLUMNS), limit)
    return posts.groupBy("user_id").agg(
        collect_newest_first(POST_ENTRY_COLUMNS).alias("posts")
    )


def rank_posts(tweets: DataFrame) -> DataFrame:
    """Rank each author's distinct posts newest first, adding ``position`` and ``post_count``."""
    numbered = with_row_numbers(
        get_distinct_posts(tweets), "user_id", descending(POST_ENTRY_COLUMNS)
    )
    return numbered.select(
        "user_id",
        "position",
        *POST_ENTRY_COLUMNS,
        F.col("group_size").alias("post_count")
    )


def collect_into_pages(
    numbered: DataFrame, key: str, entry_cols: Sequence[str], page_size: int = 1000
) -> DataFrame:
    """Collect numbered rows into one ``entries`` array per key and ``page_no`` to bound the array size."""
    page_no = (floor_divide(F.col("position") - 1, page_size) + 1).alias("page_no")
    return numbered.groupBy(key, page_no).agg(
        collect_newest_first(entry_cols).alias("entries")
    )


def paginate_by_key(
    df: DataFrame, key: str, entry_cols: Sequence[str], page_size: int
) -> DataFrame:
    """Paginate each key's rows newest first, returning ``page_no``, the total ``list_size`` and ``entries``."""
    numbered = with_row_numbers(
        df.select(key, *entry_cols), key, descending(entry_cols)
    )
    page_no = (floor_divide(F.col("position") - 1, page_size) + 1).alias("page_no")
    pages = numbered.groupBy(key, page_no, F.col("group_size").alias("list_size"))
    return pages.agg(collect_newest_first(entry_cols).alias("entries"))


def get_page(
    df: DataFrame, key: str, entry_cols: Sequence[str], page_size: int, page_no: int
) -> DataFrame:
    """Return one page of :func:`paginate_by_key` for a single key's rows. The result is empty past the last page."""
    if page_no < 1:
        raise ValueError("Pages are numbered from 1")
    return paginate_by_key(df, key, entry_cols, page_size).filter(
        F.col("page_no") == page_no
    )


def get_other_posts_for_hits(
    tweets: DataFrame, is_hit: Column, limit: int = PANEL_SIZE
) -> DataFrame:
    """For each current tweet matching ``is_hit``, count its author's other tweets and return the latest ``limit``."""
    posts = materialize(
        current_tweets(tweets).select(
            "user_id", *POST_ENTRY_COLUMNS, is_hit.alias("is_hit")
        )
    )
    # Keep one extra row because the hit itself may be among its author's latest posts.
    latest = top_per_group(posts, "user_id", descending(POST_ENTRY_COLUMNS), limit + 1)
    post_lists = latest.groupBy("user_id").agg(
        collect_newest_first(POST_ENTRY_COLUMNS).alias("posts")
    )
    counts = posts.groupBy("user_id").agg(
        (F.count("*") - 1).alias("other_count"), F.bool_or("is_hit").alias("has_hit")
    )
    authors = materialize(counts.filter("has_hit").join(post_lists, "user_id"))
    hits = lookup_join(
        posts.filter("is_hit").select("tweet_id", "user_id"),
        authors,
        "user_id",
        "inner",
    )
    other_posts = F.slice(remove_current_post("posts"), 1, limit)
    return hits.select(
        "tweet_id", "user_id", "other_count", other_posts.alias("other_posts")
    )
