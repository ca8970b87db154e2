"""Run single, session-based or batch searches against a store."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.importing import import_feed
from feedlens.operators.requests import run_search_requests, get_invalid_requests
from feedlens.operators.search import SearchSpec, search, search_with_counts
from feedlens.schemas import SEARCH_FORM, SEARCH_REQUESTS
from feedlens.settings import Settings
from feedlens.sources.feed import Feed
from feedlens.sources.store import Store
from feedlens.sources.tables import Table
from feedlens.workspace import cached, repartition_if_small

log = logging.getLogger(__name__)


def get_configured_store(
    spark: SparkSession, tweets_path: str | None = None, users_path: str | None = None
) -> Store:
    """Return the store configured in the environment, falling back to ``tweets_path`` and ``users_path``."""
    settings = Settings.from_environment()
    tweets_path = settings.tweet_store or tweets_path
    users_path = settings.user_store or users_path
    if not tweets_path or not users_path:
        raise ValueError(
            "Set FEEDLENS_TWEET_STORE and FEEDLENS_USER_STORE to the locations of the two tables"
        )
    return Store.at(
        spark,
        tweets_path,
        users_path,
        user_format=settings.user_format if settings.user_store else "parquet",
    )


def search_store(
    store: Store, spec: SearchSpec = SearchSpec(), **options: Any
) -> DataFrame:
    """Run one search against the store's current data. ``options`` are passed to ``operators.search.search``."""
    return search(
        store.read_tweets(),
        store.read_users(),
        spec,
        of_period=store.read_period(*spec.bounds()),
        **options,
    )


@contextmanager
def cached_tables(store: Store) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Cache and yield the tweet and user tables for repeated searches. Later imports are not visible."""
    with cached(store.read_tweets()) as tweets, cached(store.read_users()) as users:
        yield tweets, users


def import_and_search(
    feed: Feed, store: Store, spec: SearchSpec = SearchSpec()
) -> DataFrame:
    """Import a feed, then search the updated store. Drill-downs are returned as counts."""
    import_feed(feed, store)
    return search_with_counts(store.read_tweets(), store.read_users(), spec)


def spec_to_request(spark: SparkSession, spec: SearchSpec) -> DataFrame:
    """Convert a search spec to a single-row request DataFrame whose ``request_id`` is a hash of the form fields."""
    if not spec.wildcards or spec.only_author:
        raise ValueError(
            "Only the six fields of the search form can be part of a request"
        )
    form_values = (
        spec.start,
        spec.end,
        spec.keyword,
        spec.author,
        spec.metric,
        spec.order,
    )
    request = (
        spark.range(1, numPartitions=1)
        .select(*map(F.lit, form_values))
        .toDF(*SEARCH_FORM)
    )
    return request.select(F.xxhash64(*SEARCH_FORM).alias("request_id"), "*")


def report_malformed(requests: DataFrame, table_path: str | None = None) -> None:
    """Append each invalid request and its ``problem`` to the table at ``table_path``, or log it if no path is given."""
    invalid_requests = get_invalid_requests(requests)
    if table_path is None:
        for request_id, problem in invalid_requests.select(
            "request_id", "problem"
        ).toLocalIterator():
            log.warning("Skipping request %d: %s", request_id, problem)
    elif count := invalid_requests.count():
        Table(
            requests.sparkSession,
            table_path,
            SEARCH_REQUESTS | {"problem": "string"},
            merge_every=8,
        ).append(invalid_requests)
        log.warning(
            "Skipping %d malformed requests, which are listed in %s", count, table_path
        )


def search_batch(
    store: Store, requests: DataFrame, refused: str | None = None
) -> DataFrame:
    """Run a batch of requests. Malformed ones are skipped and either written to the table at ``refused`` or logged."""
    report_malformed(requests, refused)
    return run_search_requests(
        requests, repartition_if_small(store.read_tweets()), store.read_users()
    )
