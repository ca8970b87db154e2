"""Queries that ingest the feed or transfer tables between stores, then read back the result."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.importing import (
    FolderImport,
    StrictFolderImport,
    import_feed,
    import_users,
    load_parsed,
    merge_feed,
)
from feedlens.jobs.maintenance import backfill_originals, compact_tweets
from feedlens.operators.audit import count_feed_keys, check_referential_integrity
from feedlens.operators.history import compute_hourly_engagement, build_profile_history
from feedlens.operators.indexes import to_tweet_documents
from feedlens.operators.parsing import parse_quoted_lines
from feedlens.operators.records import get_rejected_lines, get_valid_lines
from feedlens.operators.search import SearchSpec, prepare_users_for_join
from feedlens.operators.versions import with_upsert_outcome
from feedlens.plans.sandbox import Sandbox, read_archived_lines, parse_archive
from feedlens.schemas import DAY_COLUMN
from feedlens.settings import Settings
from feedlens.sources.database import DatabaseTable, create_embedded_database_url
from feedlens.sources.dataset import read_table, read_tables
from feedlens.sources.documents import TweetDocuments, UserDocuments
from feedlens.workspace import materialize, new_scratch_path


def import_feed_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the feed and return the tweet table: the existing rows plus one per valid line."""
    sandbox = Sandbox(spark, data_dir, tweets=True, users=True)
    import_feed(sandbox.feed(), sandbox.store)
    return sandbox.store.read_tweets()


def import_feed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each author's profile from their last valid feed line and return the user table."""
    sandbox = Sandbox(spark, data_dir, users=True)
    import_users(sandbox.feed(), sandbox.store)
    return sandbox.store.read_users()


def merge_feed_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge in the feed and its embedded originals, and return one row per tweet with its ``origin``."""
    sandbox = Sandbox(spark, data_dir, tweets=True)
    merge_feed(sandbox.feed(), sandbox.store)
    return sandbox.store.tweets.read().drop("file_name", "line_id")


def merge_feed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the authors of feed tweets and embedded originals, and return each user with their ``outcome``."""
    sandbox = Sandbox(spark, data_dir, users=True)
    previous_users = sandbox.store.read_users()
    import_users(sandbox.feed(), sandbox.store, include_originals=True)
    return with_upsert_outcome(sandbox.store.read_users(), previous_users)


def import_feed_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a folder import between its tweet and user writes, resume it, and return the per-file report."""
    sandbox = Sandbox(spark, data_dir, tweets=True, users=True)
    feed = sandbox.feed_by_file()
    journal_path = sandbox.path("journal")
    for completed_step in FolderImport(
        feed, sandbox.store, journal_path, files_per_load=1
    ).steps():
        if completed_step == "tweets":
            break
    resumed_job = FolderImport(feed, sandbox.store, journal_path)
    resumed_job.run()
    return resumed_job.report()


def import_feed_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only feed files with no invalid lines, and report each file's status and first invalid line."""
    sandbox = Sandbox(spark, data_dir)
    job = StrictFolderImport(
        sandbox.feed_by_file(), sandbox.store, sandbox.path("journal")
    )
    job.run()
    return job.loaded_files()


def import_feed_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the feed into a date-partitioned store in two batches, and count rows and search hits per day."""
    sandbox = Sandbox(spark, data_dir, tweets=True, users=True, by_day=True)
    spec = SearchSpec()
    for feed in sandbox.loads():
        import_feed(feed, sandbox.store)
    return (
        sandbox.store.tweets.read()
        .groupBy(DAY_COLUMN)
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.col("origin") == "line").alias("added_rows"),
            F.count_distinct("tweet_id").alias("distinct_tweets"),
            F.count_if(spec.in_period() & spec.has_keyword()).alias("hits"),
        )
    )


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines for later repair, and return each raw line with its rejection reason."""
    rejects_table = Sandbox(spark, data_dir).store.rejects
    rejects_table.append(get_rejected_lines(parse_archive(spark, data_dir)))
    return rejects_table.read()


def import_feed_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the feed with quoted literals normalized, and return the valid lines with a ``repaired`` flag."""
    parsed = materialize(
        parse_quoted_lines(read_archived_lines(spark, data_dir)).drop(
            "original", "original_author"
        )
    )
    load_parsed(parsed, Sandbox(spark, data_dir).store)
    tweet_cols = (
        "tweet_id",
        "user_id",
        "created_at",
        "text",
        "lang",
        "retweet_count",
        "retweet_id",
    )
    author_cols = (
        "name",
        "location",
        "description",
        "followers_count",
        "verified",
        "geo_enabled",
    )
    return get_valid_lines(parsed).select(
        "line_id",
        *(f"tweet.{name}" for name in tweet_cols),
        *(f"author.{name}" for name in author_cols),
        "repaired",
    )


def get_dataset_key(data_dir: str) -> str:
    """Return a short, stable hash of the dataset path, so reruns reuse loads and tables instead of adding more."""
    return sha256(data_dir.rstrip("/").encode()).hexdigest()[:8]


def open_tweet_database(spark: SparkSession, name: str = "tweet") -> DatabaseTable:
    """Open a table at ``FEEDLENS_JDBC_URL``. If unset, use an embedded database (single-process sessions only)."""
    return DatabaseTable(
        spark,
        Settings.from_environment().jdbc_url or create_embedded_database_url(spark),
        name,
    )


def tweet_database_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the tweets to a JDBC table in two batches, older tweets first, and read back the full table."""
    tweets = read_table(spark, data_dir, "tweets")
    table = open_tweet_database(spark)
    is_older = F.expr("created_at < TIMESTAMP '2020-04-15 00:00:00Z'")
    table.append(tweets.filter(is_older), f"older-{get_dataset_key(data_dir)}")
    table.append(tweets.filter(~is_older), f"newer-{get_dataset_key(data_dir)}")
    return table.read()


def user_documents_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write users to the document store and read them back as typed rows, ready to join to tweets."""
    settings = Settings.from_environment()
    location = settings.documents_location or f"{new_scratch_path(spark)}/users"
    collection = UserDocuments(location, settings.documents_format)
    collection.write(read_table(spark, data_dir, "users"))
    return prepare_users_for_join(collection.read(spark))


def build_tweet_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tweet as a denormalized document with its author and entities, and read the documents back."""
    settings = Settings.from_environment()
    location = settings.tweet_documents_location or f"{new_scratch_path(spark)}/tweets"
    collection = TweetDocuments(location, settings.documents_format)
    collection.write(
        to_tweet_documents(*read_tables(spark, data_dir, "tweets", "users"))
    )
    return collection.read(spark)


def compact_tweet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tweet table and return one row per tweet with its copy and version counts."""
    return compact_tweets(
        read_table(spark, data_dir, "tweets"), f"{new_scratch_path(spark)}/tweets"
    )


def backfill_missing_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing originals of stored retweets from the feed, and report whether each was recovered."""
    return backfill_originals(
        read_archived_lines(spark, data_dir),
        Sandbox(spark, data_dir, tweets=True, users=True).store,
    )


def audit_store_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the tweet and user tables, and report duplicate tweets."""
    return check_referential_integrity(*read_tables(spark, data_dir, "tweets", "users"))


def profile_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys in each feed file to detect schema drift before it breaks an import."""
    return count_feed_keys(read_archived_lines(spark, data_dir))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user profile, including those an upsert would overwrite."""
    return build_profile_history(
        parse_archive(spark, data_dir), read_table(spark, data_dir, "users")
    )


def original_engagement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly engagement counts per original tweet, from the snapshots embedded in its retweets."""
    return compute_hourly_engagement(parse_archive(spark, data_dir))
