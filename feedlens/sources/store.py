"""Storage for feed ingestion and search: tweets, users and rejected lines."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import DAY_COLUMN, TWEETS, USERS
from feedlens.sources.database import DatabaseTable
from feedlens.sources.day_table import DayPartitionedTable
from feedlens.sources.documents import ConnectorUserTable, JsonUserTable
from feedlens.sources.tables import KeyedTable, Table, TweetTable

# Lineage columns record the source line of rows loaded from a feed. ``lines_seen`` counts all lines a user authored.
STORED_TWEETS = TWEETS | {
    "origin": "string",
    "file_name": "string",
    "line_id": "bigint",
}
STORED_USERS = USERS | {
    "file_name": "string",
    "line_id": "bigint",
    "lines_seen": "bigint",
}
REJECTS = {
    "line_id": "bigint",
    "file_name": "string",
    "reason": "string",
    "raw_line": "string",
}


def open_tweet_table(
    spark: SparkSession, location: str, by_day: bool = False
) -> TweetTable | DayPartitionedTable | DatabaseTable:
    """Open the tweet table at a path or JDBC URL. ``by_day`` is only needed to create a table partitioned by day."""
    if location.startswith("jdbc:"):
        return DatabaseTable(spark, location)
    partitioned = DayPartitionedTable(spark, location, STORED_TWEETS)
    unpartitioned = TweetTable(spark, location, STORED_TWEETS)
    if by_day and unpartitioned.last_load() is not None and not partitioned.exists():
        raise ValueError(f"{location} already holds tweets that are not divided by day")
    return partitioned if by_day or partitioned.exists() else unpartitioned


def open_user_table(
    spark: SparkSession, location: str, format: str
) -> KeyedTable | JsonUserTable | ConnectorUserTable:
    """Open the user table as a ``parquet`` table, a folder of ``json`` documents, or a connector-backed collection."""
    if format == "parquet":
        return KeyedTable(
            spark,
            location,
            STORED_USERS,
            ["user_id"],
            combine={"lines_seen": F.sum("lines_seen")},
        )
    return (
        JsonUserTable(spark, location)
        if format == "json"
        else ConnectorUserTable(spark, location, format)
    )


@dataclass(frozen=True)
class Store:
    """The tweet, user and rejected-line tables of one deployment."""

    tweets: TweetTable | DayPartitionedTable | DatabaseTable
    users: KeyedTable | JsonUserTable | ConnectorUserTable
    rejects: Table

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        tweets: str,
        users: str,
        rejects: str | None = None,
        *,
        by_day: bool = False,
        user_format: str = "parquet",
    ) -> "Store":
        """Open a store from its table locations. Rejected lines default to a path next to the user table."""
        rejects_table = Table(
            spark,
            rejects or f"{users.rstrip('/')}-rejected-lines",
            REJECTS,
            merge_every=8,
        )
        return cls(
            open_tweet_table(spark, tweets, by_day),
            open_user_table(spark, users, user_format),
            rejects_table,
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, **options) -> "Store":
        """Open a store that keeps all its tables in one folder. ``options`` are passed to :meth:`at`."""
        return cls.at(
            spark, f"{folder}/tweets", f"{folder}/users", f"{folder}/rejects", **options
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""
        return self.users.spark

    def read_tweets(self) -> DataFrame:
        """Read the tweets without their lineage columns."""
        return self.tweets.read().select(*TWEETS)

    def read_period(self, start: datetime, end: datetime) -> DataFrame:
        """Read the tweets in a UTC time range. The result may also include rows outside the range.

        Database tables use predicate pushdown and day-partitioned tables use partition pruning. Other tables are
        read in full.
        """
        if isinstance(self.tweets, DatabaseTable):
            return self.tweets.read((start, end))
        if isinstance(self.tweets, DayPartitionedTable):
            return (
                self.tweets.read()
                .filter(F.col(DAY_COLUMN).between(start.date(), end.date()))
                .select(*TWEETS)
            )
        return self.read_tweets()

    def read_users(self) -> DataFrame:
        """Read the users without their lineage columns."""
        return self.users.read(list(USERS))

    def version(self) -> str:
        """Return a version string that changes whenever the tweet or user table changes."""
        return f"{self.tweets.version()} and {self.users.version()}"

    def add_tweets(self, tweets_df: DataFrame, load_name: str | None = None) -> None:
        """Append tweets that come from another table rather than from a feed."""
        self.tweets.append(
            tweets_df.selectExpr(
                "*", "'store' AS origin", "NULL AS file_name", "NULL AS line_id"
            ),
            load_name,
        )

    def add_users(self, users_df: DataFrame, load_name: str | None = None) -> None:
        """Upsert users that come from another table rather than from a feed."""
        self.users.upsert(
            users_df.selectExpr(
                "*", "NULL AS file_name", "NULL AS line_id", "0 AS lines_seen"
            ),
            load_name,
        )
