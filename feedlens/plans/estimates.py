"""Approximate queries that trade a small, documented error for bounded memory usage."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.graph.edges import select_authorship, retweet_links
from feedlens.jobs.indexing import HashtagAuthors
from feedlens.operators.estimates import (
    estimate_audience_overlap,
    estimate_frequent_entities,
    count_hits_per_request,
    estimate_metric_quantiles,
    estimate_rolling_authors,
)
from feedlens.sources.dataset import read_table, read_tables
from feedlens.workspace import new_scratch_path, repartition_if_small


def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hit count per search request, for an "about N results" label."""
    return count_hits_per_request(
        *read_tables(spark, data_dir, "search_requests", "tweets")
    )


def approx_hashtag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct authors per hashtag from stored daily sketches."""
    sketches = HashtagAuthors(spark, new_scratch_path(spark))
    sketches.build(read_table(spark, data_dir, "tweets"))
    return estimate_rolling_authors(sketches.table.read(), days=7).withColumnRenamed(
        "authors_trailing", "authors_week"
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the five sort metrics, for use as tweet and user popularity thresholds."""
    return estimate_metric_quantiles(*read_tables(spark, data_dir, "tweets", "users"))


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags, mentions and URLs that account for at least 0.5% of their entity type's occurrences."""
    return estimate_frequent_entities(
        repartition_if_small(read_table(spark, data_dir, "tweets"))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared retweeters for each pair of the 50 most retweeted authors."""
    return estimate_audience_overlap(
        retweet_links(select_authorship(read_table(spark, data_dir, "tweets")))
    )
