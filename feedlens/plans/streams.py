"""Queries that stream the feed in several batches, restart after each one, and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans.sandbox import Sandbox
from feedlens.schemas import USERS
from feedlens.streaming.alerts import RisingTweetAlerter, SavedSearchAlerter
from feedlens.streaming.boards import RetweetPanels, TopTweets
from feedlens.streaming.loading import (
    LateLineRouter,
    RejectWriter,
    TweetWriter,
    UserWriter,
)
from feedlens.streaming.windows import AuthorSessions, HashtagWindows


def stream_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed tweet table, deduplicated to the first valid line for each tweet."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.stream(RejectWriter(sandbox.store), TweetWriter(sandbox.store))
    return sandbox.store.read_tweets()


def stream_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table after streaming upserts, with each user's last line ID and line count."""
    sandbox = Sandbox(spark, data_dir, users=True)
    sandbox.stream(UserWriter(sandbox.store), stamped=True)
    return sandbox.store.users.read().selectExpr(
        *USERS, "line_id AS last_line_id", "lines_seen"
    )


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines excluded from the tweet table for arriving more than six hours late."""
    sandbox = Sandbox(spark, data_dir)
    router = LateLineRouter(sandbox.store, sandbox.path("lateness"))
    sandbox.stream(router, stamped=True)
    return router.read().select(
        "line_id",
        "file_name",
        "tweet_id",
        "created_at",
        "newest_seen",
        "seconds_behind",
    )


def stream_standing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per match between a saved search and an incoming tweet."""
    sandbox = Sandbox(spark, data_dir)
    alerter = SavedSearchAlerter(
        spark, sandbox.path("searches"), sandbox.read("search_requests")
    )
    sandbox.stream(alerter, stamped=True)
    return alerter.read().withColumnRenamed("search_id", "request_id")


def stream_rising_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each original tweet retweeted by three distinct users within its first hour."""
    sandbox = Sandbox(spark, data_dir)
    alerter = RisingTweetAlerter(spark, sandbox.path("rising"))
    sandbox.stream(alerter, stamped=True)
    return alerter.read()


def stream_recent_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running retweet count and five latest retweets for each original tweet."""
    sandbox = Sandbox(spark, data_dir)
    panels = RetweetPanels(spark, sandbox.path("panels"))
    sandbox.stream(panels)
    return panels.read()


def stream_top_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten original tweets, ranked by their latest retweet count."""
    sandbox = Sandbox(spark, data_dir)
    leaderboard = TopTweets(spark, sandbox.path("top"))
    sandbox.stream(leaderboard, stamped=True)
    return leaderboard.read()


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets and distinct authors per hashtag in one-hour windows that slide every 15 minutes."""
    sandbox = Sandbox(spark, data_dir)
    windows = HashtagWindows(spark, sandbox.path("windows"))
    sandbox.stream(windows)
    return windows.read()


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's tweets, starting a new session after a gap of more than 30 minutes."""
    sandbox = Sandbox(spark, data_dir)
    sessions = AuthorSessions(spark, sandbox.path("sessions"))
    sandbox.stream(sessions)
    return sessions.read()
