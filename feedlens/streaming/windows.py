"""Consumers that aggregate tweets by event time: sliding windows per hashtag and sessions per author."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.text import hashtags
from feedlens.functions.times import HOUR, MINUTE, period_number
from feedlens.sources.tables import KeyedTable, Table
from feedlens.streaming.state import SeenTweets, stored_rows_for, get_min_max_literals
from feedlens.workspace import cached


class HashtagWindows:
    """Counts tweets and distinct authors per hashtag in windows of ``length`` seconds, sliding by ``step`` seconds."""

    _WINDOW = {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "hashtag": "string",
    }

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        *,
        length: int = HOUR,
        step: int = 15 * MINUTE,
    ) -> None:
        self.length = length
        self.step = step
        count_fields = {"tweet_count": "bigint", "authors": "bigint"}
        agg_exprs = {name: F.sum(name) for name in count_fields}
        self._counts = KeyedTable(
            spark,
            f"{output_dir}/counts",
            self._WINDOW | count_fields,
            list(self._WINDOW),
            combine=agg_exprs,
        )
        author_fields = self._WINDOW | {"user_id": "bigint"}
        self._authors = Table(
            spark,
            f"{output_dir}/authors",
            author_fields,
            sort_by=["window_start"],
            merge_every=8,
        )
        self._seen = SeenTweets(spark, f"{output_dir}/seen")

    def read(self) -> DataFrame:
        """Return the current counts for each window and hashtag with at least one tweet."""
        return self._counts.read()

    def process(self, parsed: DataFrame, load_name: str) -> None:
        key_columns = list(self._authors.fields)
        columns = (
            "tweet.user_id",
            "tweet.created_at",
            hashtags("tweet.text").alias("hashtags"),
        )
        with self._seen.first_lines(parsed, load_name, *columns) as tweets:
            author_counts = (
                tweets.select(
                    "user_id", "created_at", F.explode("hashtags").alias("hashtag")
                )
                .select(
                    F.window(
                        "created_at", f"{self.length} seconds", f"{self.step} seconds"
                    ),
                    "hashtag",
                    "user_id",
                )
                .selectExpr(
                    "window.start AS window_start",
                    "window.end AS window_end",
                    "hashtag",
                    "user_id",
                )
                .groupBy(*key_columns)
                .count()
            )
            with stored_rows_for(
                author_counts, self._authors.read(), key_columns
            ) as stored:
                self._count(
                    author_counts.join(
                        stored.withColumn("known", F.lit(True)), key_columns, "left"
                    ),
                    load_name,
                )

    def _count(self, author_counts: DataFrame, load_name: str) -> None:
        is_new = F.col("known").isNull()
        increments = [
            F.sum("count").alias("tweet_count"),
            F.count_if(is_new).alias("authors"),
        ]
        with cached(author_counts):
            self._counts.upsert(
                author_counts.groupBy(*self._WINDOW).agg(*increments), load_name
            )
            self._authors.append(author_counts.filter(is_new), load_name)


class AuthorSessions:
    """Groups each author's tweets into sessions separated by more than ``gap`` seconds of inactivity.

    Each batch merges its tweets with nearby stored sessions. It writes the merged sessions and retracts the ones
    they replace using negative counts, so a late tweet can merge two sessions into one.
    """

    _SPAN = {"user_id": "bigint", "first_at": "timestamp", "last_at": "timestamp"}
    _COUNTS = {"tweet_count": "bigint", "retweets": "bigint"}

    def __init__(
        self, spark: SparkSession, output_dir: str, gap: int = 30 * MINUTE
    ) -> None:
        self.gap = gap
        self._sums = {name: F.sum(name).alias(name) for name in self._COUNTS}
        self._sessions = KeyedTable(
            spark,
            f"{output_dir}/sessions",
            self._SPAN | self._COUNTS,
            list(self._SPAN),
            combine=self._sums,
            keep="tweet_count <> 0",
        )
        self._seen = SeenTweets(spark, f"{output_dir}/seen")

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self._sessions.read()

    def process(self, parsed: DataFrame, load_name: str) -> None:
        with self._seen.first_lines(
            parsed, load_name, "tweet.user_id", "tweet.created_at", "tweet.retweet_id"
        ) as tweets:
            # Tweets in one gap-sized bucket share a session, so any burst reduces to one row per author and bucket.
            partial_sessions = tweets.groupBy(
                "user_id", period_number("created_at", self.gap)
            ).agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                F.count("*").alias("tweet_count"),
                F.count("retweet_id").alias("retweets"),
            )
            nearby_sessions = self._stored_near(tweets)
            retractions = nearby_sessions.withColumns(
                {name: -F.col(name) for name in self._COUNTS}
            )
            merged = self._merge(
                partial_sessions.select(*nearby_sessions.columns).union(nearby_sessions)
            )
            changes = (
                merged.unionByName(retractions)
                .groupBy(*self._SPAN)
                .agg(*self._sums.values())
            )
            self._sessions.upsert(changes.filter("tweet_count <> 0"), load_name)

    def _stored_near(self, tweets: DataFrame) -> DataFrame:
        earliest, latest = get_min_max_literals(tweets, "created_at")
        gap = F.make_dt_interval(secs=F.lit(self.gap))
        within_gap = (F.col("last_at") >= earliest - gap) & (
            F.col("first_at") <= latest + gap
        )
        return (
            self._sessions.read()
            .filter(within_gap)
            .join(tweets.select("user_id").distinct(), "user_id", "left_semi")
        )

    def _merge(self, sessions: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("first_at", "last_at")
        prev_max_end = F.max("last_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "after_pause",
                F.col("first_at") - prev_max_end
                > F.make_dt_interval(secs=F.lit(self.gap)),
            )
            .withColumn("session", F.count_if("after_pause").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                *self._sums.values(),
            )
            .drop("session")
        )
