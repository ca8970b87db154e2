"""An isolated copy of a dataset's store and feed, for queries that write data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.parsing import parse_lines
from feedlens.sources.dataset import read_table
from feedlens.sources.feed import (
    Feed,
    get_delivery_folder,
    replay_feed,
    write_feed,
    write_feed_by_file,
)
from feedlens.sources.store import Store
from feedlens.streaming.runner import Consumer, start_feed_stream
from feedlens.workspace import new_scratch_path, repartition_if_small

_NUM_DELIVERIES = 3


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's feed lines, repartitioning small inputs to parallelize parsing."""
    return repartition_if_small(read_table(spark, data_dir, "feed_lines"))


def parse_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the dataset's feed lines."""
    return parse_lines(read_archived_lines(spark, data_dir))


class Sandbox:
    """A scratch directory with a store that starts empty or is seeded with the dataset's ``tweets`` and ``users``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        tweets: bool = False,
        users: bool = False,
        by_day: bool = False,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_scratch_path(spark)
        self.store = Store.in_folder(spark, self.path("store"), by_day=by_day)
        if tweets:
            self.store.add_tweets(self.read("tweets"))
        if users:
            self.store.add_users(self.read("users"))

    def path(self, name: str) -> str:
        """Return the path to ``name`` inside the sandbox."""
        return f"{self.folder}/{name}"

    def read(self, table_name: str) -> DataFrame:
        """Read a table from the source dataset."""
        return read_table(self.spark, self.data_dir, table_name)

    def feed(self) -> Feed:
        """Write the archived lines as plain feed files and return the feed."""
        return write_feed(self.read("feed_lines"), Feed(self.path("feed")))

    def feed_by_file(self) -> Feed:
        """Write the archived lines with their line IDs, grouped by source file, and return the feed."""
        return write_feed_by_file(self.read("feed_lines"), self.path("feed"))

    def loads(self) -> Iterator[Feed]:
        """Split the archived lines into two plain feeds, to be imported as sequential batches."""
        feed = Feed(self.path("feed"))
        return (
            Feed(get_delivery_folder(feed, batch_id))
            for batch_id in replay_feed(self.read("feed_lines"), feed, 2)
        )

    def deliveries(self, *, stamped: bool = False) -> Iterator[Feed]:
        """Replay the archived lines into the feed directory in batches, yielding the feed after each batch."""
        feed = Feed(self.path("feed"), stamped)
        return (
            feed for _ in replay_feed(self.read("feed_lines"), feed, _NUM_DELIVERIES)
        )

    def stream(self, *consumers: Consumer, stamped: bool = False) -> None:
        """Stream the archived lines to the consumers, restarting the query from its checkpoint between batches."""
        for feed in self.deliveries(stamped=stamped):
            start_feed_stream(
                self.spark, feed, consumers, self.path("checkpoint")
            ).awaitTermination()
