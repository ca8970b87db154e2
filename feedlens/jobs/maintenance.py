"""Store maintenance: deduplicate tweets and backfill missing originals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.audit import find_missing_originals
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import get_last_per_key
from feedlens.operators.parsing import parse_lines
from feedlens.operators.versions import compacted_tweets
from feedlens.schemas import TWEETS
from feedlens.sources.store import Store
from feedlens.sources.tables import Table
from feedlens.workspace import materialize

COMPACTED_TWEETS_SCHEMA = TWEETS | {"copies": "bigint", "versions": "bigint"}


def compact_tweets(tweets: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with one row per tweet and return its new contents.

    ``path`` may be the source of ``tweets``: the old rows stay readable until the write completes.
    """
    table = Table(tweets.sparkSession, path, COMPACTED_TWEETS_SCHEMA)
    table.replace(compacted_tweets(tweets))
    return table.read()


def backfill_originals(lines: DataFrame, store: Store) -> DataFrame:
    """Backfill missing originals and their new authors from feed lines, and report on each missing original.

    Existing rows are never modified. Authors are written first, so a run interrupted between the two writes is
    safe to retry.
    """
    missing = materialize(
        find_missing_originals(store.read_tweets(), parse_lines(lines))
    )
    recovered = missing.filter("tweet IS NOT NULL")
    authors = get_last_per_key(
        recovered.select("author.*", "file_name", "line_id", "arrival"),
        "user_id",
        "arrival",
    )
    new_authors = lookup_join(
        authors, store.read_users().select("user_id"), "user_id", "left_anti"
    )
    store.users.upsert(new_authors.withColumn("lines_seen", F.lit(0)))
    store.tweets.append(recovered.select("tweet.*", "origin", "file_name", "line_id"))
    return missing.select(
        "tweet_id",
        "stored_retweets",
        F.col("tweet").isNotNull().alias("recovered"),
        "line_id",
        "tweet.user_id",
        "tweet.created_at",
        "tweet.text",
        "tweet.retweet_count",
        "author.name",
    )
