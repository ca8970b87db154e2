"""Lookup tables that serve as database indexes.

Each table is sorted by its keys, so lookups can skip most of the data using Parquet min/max statistics.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.drilldown import (
    PANEL_SIZE,
    RETWEET_ENTRY_COLUMNS,
    get_page,
    paginate_by_key,
    with_author_names,
)
from feedlens.operators.estimates import (
    build_hashtag_author_sketches,
    estimate_distinct_authors,
)
from feedlens.operators.indexes import (
    LONGEST_PREFIX,
    build_entity_index_entries,
    build_name_prefix_index,
    build_posting_blocks,
)
from feedlens.operators.search import SearchSpec
from feedlens.operators.versions import current_tweets, filter_retweets
from feedlens.schemas import DAY_COLUMN, TWEETS
from feedlens.sources.day_table import DayPartitionedTable
from feedlens.sources.tables import KeyedTable, Table


def range_partition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` so that the files of a sorted table have non-overlapping key ranges."""
    return df.repartitionByRange(*keys)


class EntityIndex:
    """Inverted index from hashtags, mentions and URLs to tweets. ``added`` flags entries inserted after the build."""

    _KEYS = ("kind", "value", "tweet_id")

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {
            "tweet_id": "bigint",
            "kind": "string",
            "value": "string",
            "first_at": "timestamp",
            "last_at": "timestamp",
            "added": "boolean",
        }
        aggregations = {
            "first_at": F.min("first_at"),
            "last_at": F.max("last_at"),
            "added": F.bool_and("added"),
        }
        self.table = KeyedTable(spark, path, schema, self._KEYS, combine=aggregations)

    def build(self, tweets: DataFrame) -> None:
        """Rebuild the index from ``tweets``."""
        self.table.replace(self._entries(tweets, added=False))

    def add(self, tweets: DataFrame, load: str | None = None) -> None:
        """Index tweets incrementally, without reading earlier ones. Already indexed tweets have no effect."""
        self.table.upsert(self._entries(tweets, added=True), load)

    def lookup(self, kind: str, value: str) -> DataFrame:
        """Return the ids of tweets with the given ``hashtag`` or ``mention`` (case-insensitive) or exact ``url``."""
        lookup_key = (
            F.lit(value) if kind == "url" else F.lower(F.lit(value.lstrip("#@")))
        )
        return (
            self.table.read()
            .filter((F.col("kind") == kind) & (F.col("value") == lookup_key))
            .select("tweet_id")
        )

    def summary(self) -> DataFrame:
        """Return each entity's tweet count, count of tweets added since the build, and first and last occurrence."""
        return (
            self.table.read()
            .groupBy("kind", "value")
            .agg(
                F.count("*").alias("tweet_count"),
                F.count_if("added").alias("added"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
            )
        )

    def _entries(self, tweets: DataFrame, *, added: bool) -> DataFrame:
        return range_partition_by_keys(
            build_entity_index_entries(tweets), *self._KEYS
        ).withColumn("added", F.lit(added))


class WordIndex:
    """Inverted index from words to tweets, grouped by day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_schema = {"word": "string", "day": "date", "block_no": "int"}
        schema = key_schema | {"occurrences": "bigint", "tweet_ids": "array<bigint>"}
        self.table = Table(
            spark, path, schema, sort_by=list(key_schema), compression="zstd"
        )

    def build(self, tweets: DataFrame, *, is_current: bool = False) -> None:
        """Rebuild the index from ``tweets``. Set ``is_current`` if they are already deduplicated by id."""
        self.table.replace(
            build_posting_blocks(tweets if is_current else current_tweets(tweets))
        )

    def lookup(self, word: str, first_day: date, last_day: date) -> DataFrame:
        """Return the ids of tweets in the inclusive date range that contain ``word`` (case-insensitive)."""
        predicate = (F.col("word") == F.lower(F.lit(word))) & F.col("day").between(
            first_day, last_day
        )
        blocks = self.table.read().filter(predicate)
        return blocks.select(F.explode("tweet_ids").alias("tweet_id"))


class NameIndex:
    """Prefix index for user name autocomplete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {
            "prefix": "string",
            "user_count": "bigint",
            "top_user_ids": "array<bigint>",
        }
        self.table = Table(spark, path, schema, sort_by=["prefix"])

    def build(self, users: DataFrame) -> None:
        """Rebuild the index from ``users``."""
        self.table.replace(
            range_partition_by_keys(build_name_prefix_index(users), "prefix")
        )

    def lookup(self, prefix: str) -> DataFrame:
        """Return the index row for ``prefix`` (case-insensitive), or no rows if no name starts with it."""
        if len(prefix) > LONGEST_PREFIX:
            raise ValueError(
                f"The index ends at {LONGEST_PREFIX} letters; search by author for more"
            )
        return self.table.read().filter(F.col("prefix") == F.lower(F.lit(prefix)))


class TweetsByDay:
    """A copy of tweets partitioned by UTC day, so that time-range searches can prune partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DayPartitionedTable(spark, path, TWEETS)

    def build(self, tweets: DataFrame, load: str = "first") -> None:
        """Append tweets to their daily partitions. Repeating a load is a no-op."""
        self.table.append(tweets, load)

    def read_period(self, spec: SearchSpec) -> DataFrame:
        """Return the rows within the search's time range."""
        first_day, last_day = (bound.date() for bound in spec.bounds())
        return self.table.read().filter(
            F.col(DAY_COLUMN).between(first_day, last_day) & spec.in_period()
        )


class RetweetLookup:
    """Retweets sorted by original tweet id. Author names are joined at query time so that they stay current."""

    def __init__(
        self, spark: SparkSession, path: str, page_size: int = PANEL_SIZE
    ) -> None:
        schema = {
            name: TWEETS[name]
            for name in ("retweet_id", "created_at", "tweet_id", "user_id", "text")
        }
        self.table = Table(
            spark,
            path,
            schema,
            sort_by=["retweet_id", "created_at", "tweet_id"],
            merge_every=8,
        )
        self.page_size = page_size

    def build(self, tweets: DataFrame) -> None:
        """Rebuild the lookup table from ``tweets``."""
        self.table.replace(
            range_partition_by_keys(filter_retweets(tweets), *self.table.sort_by)
        )

    def add(self, tweets: DataFrame, load: str | None = None) -> None:
        """Append the retweets in ``tweets`` without reading existing rows. Duplicates are kept."""
        self.table.append(filter_retweets(tweets), load)

    def pages(self, users: DataFrame) -> DataFrame:
        """Return all pages of each original's ``retweets``, newest first, with the total in ``list_size``."""
        return self._as_retweets(
            paginate_by_key(with_author_names(self.table.read(), users), *self._paging)
        )

    def page(self, users: DataFrame, tweet_id: int, page_no: int) -> DataFrame:
        """Return one row of :meth:`pages`, or no rows past the last page. Reads only this tweet's retweets."""
        retweets = with_author_names(
            self.table.read().filter(F.col("retweet_id") == tweet_id),
            users,
            costly=True,
        )
        return self._as_retweets(get_page(retweets, *self._paging, page_no))

    @property
    def _paging(self) -> tuple[str, tuple[str, ...], int]:
        return "retweet_id", RETWEET_ENTRY_COLUMNS, self.page_size

    @staticmethod
    def _as_retweets(pages: DataFrame) -> DataFrame:
        return pages.withColumnRenamed("entries", "retweets")


class HashtagAuthors:
    """Daily sketches of each hashtag's distinct authors, which can be merged over any date range."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {
            "hashtag": "string",
            "day": "date",
            "row_count": "bigint",
            "authors": "binary",
        }
        self.table = Table(spark, path, schema)

    def build(self, tweets: DataFrame) -> None:
        """Rebuild the sketches from ``tweets``."""
        self.table.replace(
            build_hashtag_author_sketches(tweets).sortWithinPartitions("day", "hashtag")
        )

    def between(self, first_day: date, last_day: date) -> DataFrame:
        """Estimate the number of distinct ``authors`` per hashtag in the inclusive date range."""
        sketches = self.table.read().filter(F.col("day").between(first_day, last_day))
        return sketches.groupBy("hashtag").agg(
            estimate_distinct_authors().alias("authors")
        )
