"""Consumers that incrementally load feed data into a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import HOUR, seconds_between
from feedlens.operators.ordering import partition_by_range, with_preceding_max
from feedlens.operators.records import (
    get_latest_profiles,
    get_rejected_lines,
    extract_tweets,
)
from feedlens.sources.store import STORED_TWEETS, STORED_USERS, Store
from feedlens.sources.tables import KeyedTable, Table
from feedlens.streaming.state import stored_rows_for, unseen_lines
from feedlens.workspace import cached

_SNAPSHOT_COLUMNS = [name for name in STORED_USERS if name != "lines_seen"]


class RejectWriter:
    """Appends invalid lines to the store's rejects table."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def process(self, parsed: DataFrame, load_name: str) -> None:
        self.store.rejects.append(get_rejected_lines(parsed), load_name)


class TweetWriter:
    """Appends the first valid occurrence of each tweet, however late it arrives, and drops duplicates."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def process(self, parsed: DataFrame, load_name: str) -> None:
        with unseen_lines(
            parsed, self.store.tweets.read(), "tweet", "file_name", "line_id"
        ) as unseen:
            self.store.tweets.append(
                unseen.selectExpr(
                    "tweet.*", "'line' AS origin", "file_name", "line_id"
                ),
                load_name,
            )


class UserWriter:
    """Upserts the latest profile of each author from all valid lines, including replays.

    A Parquet user table stores each profile's ``line_id``, so a stamped line that arrives out of order is counted
    but does not overwrite a newer profile. Plain feeds and document collections use load order instead.
    """

    def __init__(self, store: Store) -> None:
        self.store = store

    def process(self, parsed: DataFrame, load_name: str) -> None:
        users = self.store.users
        profiles = get_latest_profiles(parsed)
        if not isinstance(users, KeyedTable):
            users.upsert(profiles, load_name)
            return
        with stored_rows_for(
            profiles, users.read(_SNAPSHOT_COLUMNS), "user_id"
        ) as stored:
            users.upsert(_replace_stale_profiles(profiles, stored), load_name)


def _replace_stale_profiles(profiles: DataFrame, stored: DataFrame) -> DataFrame:
    """Use the stored profile wherever it has a later ``line_id``, keeping the batch's ``lines_seen`` for each user."""
    incoming = profiles.select(
        "user_id", "lines_seen", F.struct(*_SNAPSHOT_COLUMNS).alias("offered")
    )
    joined = incoming.join(
        stored.select("user_id", F.struct(*_SNAPSHOT_COLUMNS).alias("stored")),
        "user_id",
        "left",
    )
    latest_profile = F.expr("if(stored.line_id > offered.line_id, stored, offered)")
    return joined.withColumn("later", latest_profile).select("later.*", "lines_seen")


class LateLineRouter:
    """Appends on-time tweets to the store and routes late tweets to a separate table.

    A line is late if its event time is more than ``allowed_delay`` seconds behind the maximum event time of all
    preceding lines. Unlike a watermark, which advances once per batch, this is independent of batch size.
    """

    def __init__(
        self, store: Store, output_dir: str, allowed_delay: int = 6 * HOUR
    ) -> None:
        self.store = store
        self.allowed_delay = allowed_delay
        lateness_fields = {"newest_seen": "timestamp", "seconds_behind": "bigint"}
        self._late = Table(
            store.spark,
            f"{output_dir}/late",
            STORED_TWEETS | lateness_fields,
            merge_every=8,
        )
        self._clock = Table(
            store.spark, f"{output_dir}/clock", {"created_at": "timestamp"}
        )

    def read(self) -> DataFrame:
        """Return late tweets with their source line, max event time (``newest_seen``) and lag (``seconds_behind``)."""
        return self._late.read()

    def process(self, parsed: DataFrame, load_name: str) -> None:
        previous_max = self._clock.read()
        max_event_time = F.max("created_at").alias("created_at")
        with cached(extract_tweets(parsed)) as tweets, cached(
            partition_by_range(tweets, ["arrival"])
        ) as partitioned:
            with_lateness = (
                with_preceding_max(
                    partitioned, ["arrival"], "created_at", "newest_seen"
                )
                .withColumn(
                    "newest_seen", F.greatest("newest_seen", previous_max.scalar())
                )
                .withColumn(
                    "seconds_behind", seconds_between("created_at", "newest_seen")
                )
            )
            is_late = F.coalesce(
                F.col("seconds_behind") > self.allowed_delay, F.lit(False)
            )
            with cached(with_lateness):
                self.store.tweets.append(with_lateness.filter(~is_late), load_name)
                self._late.append(with_lateness.filter(is_late), load_name)
            self._clock.replace(
                tweets.select("created_at").union(previous_max).agg(max_event_time),
                load_name,
            )
