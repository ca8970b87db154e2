"""Consumers that maintain ranked lists: the top tweets, and the latest retweets of each original tweet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.discovery import TOP_LIST_SIZE
from feedlens.operators.drilldown import (
    PANEL_SIZE,
    RETWEET_ENTRY_COLUMNS,
    collect_newest_first,
)
from feedlens.operators.ordering import (
    descending,
    get_last_per_key,
    top_per_group,
    get_top_n,
)
from feedlens.operators.records import get_valid_lines
from feedlens.operators.versions import filter_retweets
from feedlens.sources.tables import KeyedTable, Table
from feedlens.streaming.state import SeenTweets
from feedlens.workspace import cached

_TWEET_COLUMNS = ("tweet_id", "user_id", "text", "retweet_count")


class RetweetPanels:
    """Maintains the distinct retweet count and the latest ``size`` retweets of each original tweet."""

    _PANEL = {
        "retweet_id": "bigint",
        "stored_retweets": "bigint",
        "retweets": "array<struct<created_at: timestamp, tweet_id: bigint, name: string, text: string>>",
    }

    def __init__(
        self, spark: SparkSession, output_dir: str, size: int = PANEL_SIZE
    ) -> None:
        self.size = size
        latest_retweets = F.slice(
            F.sort_array(F.flatten(F.collect_list("retweets")), asc=False), 1, size
        )
        agg_exprs = {
            "stored_retweets": F.sum("stored_retweets"),
            "retweets": latest_retweets,
        }
        self._panels = KeyedTable(
            spark,
            f"{output_dir}/panels",
            self._PANEL,
            ["retweet_id"],
            combine=agg_exprs,
        )
        self._seen = SeenTweets(spark, f"{output_dir}/seen")

    def read(self) -> DataFrame:
        """Return the current panel for each original tweet that has been retweeted."""
        return self._panels.read()

    def process(self, parsed: DataFrame, load_name: str) -> None:
        columns = ("tweet.retweet_id", "tweet.created_at", "tweet.text", "author.name")
        with self._seen.first_lines(parsed, load_name, *columns) as tweets:
            latest = top_per_group(
                filter_retweets(tweets),
                "retweet_id",
                descending(RETWEET_ENTRY_COLUMNS),
                self.size,
            )
            retweet_lists = latest.groupBy("retweet_id").agg(
                collect_newest_first(RETWEET_ENTRY_COLUMNS).alias("retweets")
            )
            retweet_counts = (
                filter_retweets(tweets)
                .groupBy("retweet_id")
                .agg(F.count("*").alias("stored_retweets"))
            )
            self._panels.upsert(
                retweet_counts.join(retweet_lists, "retweet_id"), load_name
            )


class TopTweets:
    """Maintains a leaderboard of the top ``size`` original tweets by the latest retweet count seen in the feed.

    The leaderboard is stored with ``reserve`` extra rows. Each batch ranks only the stored rows and its own top
    tweets. A full recompute is needed only when enough retweet counts have decreased to exhaust the reserve.
    """

    _SIGHTING = {
        "tweet_id": "bigint",
        "user_id": "bigint",
        "name": "string",
        "text": "string",
        "retweet_count": "bigint",
        "last_line_id": "bigint",
        "sightings": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        size: int = TOP_LIST_SIZE,
        reserve: int = 100,
    ) -> None:
        self.size = size
        self.reserve = reserve
        agg_exprs = {"sightings": F.sum("sightings")}
        self._originals = KeyedTable(
            spark,
            f"{output_dir}/originals",
            self._SIGHTING,
            ["tweet_id"],
            combine=agg_exprs,
        )
        self._board = Table(
            spark, f"{output_dir}/board", {"rank": "int", **self._SIGHTING}
        )

    def read(self) -> DataFrame:
        """Return the most recently committed leaderboard."""
        return self._board.read().filter(F.col("rank") <= self.size)

    def process(self, parsed: DataFrame, load_name: str) -> None:
        originals = get_valid_lines(parsed).selectExpr(
            "if(tweet.retweet_id IS NULL, tweet, original) AS shown",
            "if(tweet.retweet_id IS NULL, author.name, original_author.name) AS name",
            "line_id AS last_line_id",
            "arrival",
        )
        snapshots = originals.select(
            *(f"shown.{name}" for name in _TWEET_COLUMNS),
            "name",
            "last_line_id",
            "arrival",
        )
        with cached(
            get_last_per_key(
                snapshots, "tweet_id", "arrival", F.count("*").alias("sightings")
            )
        ) as latest:
            self._originals.upsert(latest, load_name)
            if not self._update_board(latest, load_name):
                self._board.replace(self._ranked(self._originals.read()), load_name)

    def _update_board(self, latest: DataFrame, load_name: str) -> bool:
        leaderboard = self._board.read()
        cutoff = (
            leaderboard.select("rank", "retweet_count", "tweet_id")
            .orderBy(F.desc("rank"))
            .first()
        )
        if cutoff is None:
            return False
        # Each side has at most size + reserve ids. Collect them to push a filter down to the sorted originals table.
        candidates = (
            leaderboard.select("tweet_id")
            .union(self._ranked(latest).select("tweet_id"))
            .collect()
        )
        # Below the previous leaderboard's last row, a candidate could be outranked by a tweet in neither list.
        count = F.col("retweet_count")
        meets_cutoff = (count > cutoff.retweet_count) | (
            (count == cutoff.retweet_count) & (F.col("tweet_id") <= cutoff.tweet_id)
        )
        candidate_tweets = self._originals.read().filter(
            F.col("tweet_id").isin([row.tweet_id for row in candidates])
        )
        with cached(self._ranked(candidate_tweets.filter(meets_cutoff))) as ranked:
            if ranked.count() < self.size:
                return False
            self._board.replace(ranked, load_name)
            return True

    def _ranked(self, originals: DataFrame) -> DataFrame:
        tweets_with_counts = originals.filter("retweet_count IS NOT NULL")
        return get_top_n(
            tweets_with_counts,
            [F.desc("retweet_count"), "tweet_id"],
            self.size + self.reserve,
        )
