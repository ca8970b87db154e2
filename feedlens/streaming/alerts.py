"""Consumers that append each alert exactly once, in the batch that triggers it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.patterns import matches, prepare_pattern
from feedlens.functions.times import HOUR, seconds_between
from feedlens.jobs.searching import report_malformed
from feedlens.operators.ordering import get_first_per_key, top_per_group
from feedlens.operators.records import get_retweet_lines
from feedlens.operators.requests import get_distinct_searches, match_searches
from feedlens.sources.tables import Table
from feedlens.streaming.state import SeenTweets, stored_rows_for
from feedlens.workspace import cached, materialize


class SavedSearchAlerter:
    """Emits an alert for every saved search that a new tweet matches.

    Here ``username`` acts as a filter: if it is non-empty, the author name on the tweet's feed line must match it.
    """

    _ALERT = {
        "search_id": "bigint",
        "tweet_id": "bigint",
        "line_id": "bigint",
        "user_id": "bigint",
        "name": "string",
        "created_at": "timestamp",
    }

    def __init__(
        self, spark: SparkSession, output_dir: str, requests: DataFrame
    ) -> None:
        report_malformed(requests, f"{output_dir}/refused")
        author_pattern = F.when(
            F.col("username") != "", prepare_pattern(F.col("username"))
        )
        self._searches = materialize(
            get_distinct_searches(requests).withColumn("author", author_pattern)
        )
        self._seen = SeenTweets(spark, f"{output_dir}/seen")
        self._alerts = Table(spark, f"{output_dir}/alerts", self._ALERT, merge_every=8)

    def read(self) -> DataFrame:
        """Return all alerts so far, one per search and matching tweet."""
        return self._alerts.read()

    def process(self, parsed: DataFrame, load_name: str) -> None:
        columns = (
            "line_id",
            "tweet.user_id",
            "tweet.created_at",
            "tweet.text",
            "author.name",
        )
        with self._seen.first_lines(parsed, load_name, *columns) as tweets:
            author_filter = F.col("author").isNull() | matches(
                F.col("name"), F.col("author")
            )
            self._alerts.append(
                match_searches(tweets, self._searches).filter(author_filter), load_name
            )


class RisingTweetAlerter:
    """Emits an alert when ``retweeters`` distinct users retweet a tweet at most ``within`` seconds after its creation.

    State is bounded to that many retweeters per original tweet, however viral it gets.
    """

    _ALERT = {
        "tweet_id": "bigint",
        "user_id": "bigint",
        "created_at": "timestamp",
        "text": "string",
        "alert_line_id": "bigint",
        "alert_at": "timestamp",
    }

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        *,
        retweeters: int = 3,
        within: int = HOUR,
    ) -> None:
        self.retweeters = retweeters
        self.within = within
        self._alerts = Table(spark, f"{output_dir}/alerts", self._ALERT, merge_every=8)
        state_fields = {"tweet_id": "bigint", "retweeter_id": "bigint"}
        self._counted = Table(
            spark,
            f"{output_dir}/counted",
            state_fields,
            sort_by=["tweet_id"],
            merge_every=8,
        )

    def read(self) -> DataFrame:
        """Return all alerts so far, each with the triggering line's id, timestamp and embedded original tweet."""
        return self._alerts.read()

    def process(self, parsed: DataFrame, load_name: str) -> None:
        early_retweets = (
            get_retweet_lines(parsed)
            .filter(
                seconds_between("original.created_at", "tweet.created_at").between(
                    0, self.within
                )
            )
            .selectExpr(
                "original.tweet_id",
                "original.user_id",
                "original.created_at",
                "original.text",
                "tweet.user_id AS retweeter_id",
                "line_id AS alert_line_id",
                "tweet.created_at AS alert_at",
                "arrival",
            )
        )
        # For a threshold of N, the batch's first N retweeters suffice: any that are not new were already counted.
        deduplicated = get_first_per_key(
            early_retweets, ["tweet_id", "retweeter_id"], "arrival"
        )
        first_retweeters = top_per_group(
            deduplicated, "tweet_id", ["arrival"], self.retweeters
        ).drop("rank")
        with stored_rows_for(
            first_retweeters, self._counted.read(), "tweet_id"
        ) as stored:
            known_retweeters = stored.groupBy("tweet_id").agg(
                F.collect_list("retweeter_id").alias("known")
            )
            new_retweeters = (
                first_retweeters.join(known_retweeters, "tweet_id", "left")
                .withColumn("known", F.coalesce("known", F.array()))
                .filter("NOT array_contains(known, retweeter_id)")
                .transform(top_per_group, "tweet_id", ["arrival"], self.retweeters)
                .withColumn("reached", F.size("known") + F.col("rank"))
            )
            with cached(new_retweeters):
                self._alerts.append(
                    new_retweeters.filter(F.col("reached") == self.retweeters),
                    load_name,
                )
                self._counted.append(
                    new_retweeters.filter(F.col("reached") <= self.retweeters),
                    load_name,
                )
