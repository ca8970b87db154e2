"""Queries that build an index or lookup table, then read it back or search it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.importing import load_parsed
from feedlens.jobs.indexed_search import EntitySearch, RankedSearch, WordSearch
from feedlens.jobs.indexing import (
    EntityIndex,
    NameIndex,
    RetweetLookup,
    TweetsByDay,
    WordIndex,
)
from feedlens.jobs.searching import report_malformed
from feedlens.operators.parsing import parse_lines
from feedlens.operators.records import extract_tweets
from feedlens.operators.search import SearchSpec
from feedlens.plans.sandbox import Sandbox, read_archived_lines
from feedlens.sources.dataset import read_table, read_tables
from feedlens.workspace import cached, new_scratch_path, repartition_if_small


def _create_entity_index(spark: SparkSession, data_dir: str) -> EntityIndex:
    index = EntityIndex(spark, new_scratch_path(spark))
    index.build(repartition_if_small(read_table(spark, data_dir, "tweets")))
    return index


def build_entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of each tweet's hashtags, mentions and URLs."""
    return (
        _create_entity_index(spark, data_dir)
        .table.read()
        .select("tweet_id", "kind", "value")
    )


def update_entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored tweets, add feed tweets in two batches, and summarize each hashtag, mention and URL."""
    index = _create_entity_index(spark, data_dir)
    median_id = (
        read_table(spark, data_dir, "feed_lines")
        .agg(F.percentile_approx("line_id", 0.5, 100))
        .first()[0]
    )
    for batch_filter in (F.col("line_id") <= median_id, F.col("line_id") > median_id):
        index.add(
            extract_tweets(
                parse_lines(read_archived_lines(spark, data_dir).filter(batch_filter))
            )
        )
    return index.summary()


def build_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index by word and day, with posting lists split into blocks of 1,000 tweet IDs."""
    index = WordIndex(spark, new_scratch_path(spark))
    index.build(read_table(spark, data_dir, "tweets"))
    return index.table.read()


def build_username_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user autocomplete index: the top ten users by follower count for each name prefix."""
    index = NameIndex(spark, new_scratch_path(spark))
    index.build(read_table(spark, data_dir, "users"))
    return index.table.read()


def partition_tweets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tweets partitioned by day, and read back about a week using partition pruning."""
    tweets_by_day = TweetsByDay(spark, new_scratch_path(spark))
    tweets_by_day.build(read_table(spark, data_dir, "tweets"))
    return tweets_by_day.read_period(SearchSpec(start="2020-04-18 06:30:00"))


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "search_requests")
    report_malformed(requests, f"{new_scratch_path(spark)}/refused")
    return requests


def search_through_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the word index to find tweets containing all query terms, for each requested keyword and time range."""
    index = WordSearch(spark, new_scratch_path(spark))
    index.build(read_table(spark, data_dir, "tweets"))
    return index.search(_read_validated_requests(spark, data_dir))


def search_through_entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the entity index to find the tweet rows containing each requested hashtag, mention and URL."""
    tweets, users = read_tables(spark, data_dir, "tweets", "users")
    index = EntitySearch(spark, new_scratch_path(spark))
    index.build(tweets)
    return index.search(_read_validated_requests(spark, data_dir), users)


def search_by_own_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use stored indexes to find the 100 most relevant originals for each request's terms, author and time range."""
    index = RankedSearch(spark, new_scratch_path(spark))
    index.build(*read_tables(spark, data_dir, "tweets", "users"))
    return index.search(_read_validated_requests(spark, data_dir))


def update_retweet_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index retweets by original tweet, add feed retweets in two batches, and return them all in pages of five."""
    sandbox = Sandbox(spark, data_dir, users=True)
    lookup = RetweetLookup(spark, sandbox.path("retweets"))
    lookup.build(sandbox.read("tweets"))
    for feed in sandbox.loads():
        with cached(parse_lines(feed.read(spark))) as parsed:
            load_parsed(parsed, sandbox.store)
            lookup.add(extract_tweets(parsed))
    return lookup.pages(sandbox.store.read_users())
