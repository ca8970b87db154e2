"""Helpers for looking up stored state by key and deduplicating tweets across batches."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.joins import Keys, can_broadcast, to_key_list
from feedlens.operators.ordering import get_first_per_key
from feedlens.operators.pruning import build_key_range_filter
from feedlens.operators.records import get_valid_lines
from feedlens.sources.tables import Table
from feedlens.workspace import cached


def get_min_max_literals(df: DataFrame, column_name: str) -> tuple[Column, Column]:
    """Return the min and max of a bigint or timestamp column as literals suitable for predicate pushdown."""
    if dict(df.dtypes)[column_name] == "timestamp":
        min_value, max_value = get_min_max_literals(
            df.select(F.unix_micros(column_name).alias(column_name)), column_name
        )
        return F.timestamp_micros(min_value), F.timestamp_micros(max_value)
    min_value, max_value = df.agg(F.min(column_name), F.max(column_name)).first()
    return F.lit(min_value).cast("bigint"), F.lit(max_value).cast("bigint")


@contextmanager
def stored_rows_for(
    batch: DataFrame, stored: DataFrame, keys: Keys
) -> Iterator[DataFrame]:
    """Yield the rows of ``stored`` that match the batch's join keys, or all rows if it is small enough to broadcast.

    The files of ``stored`` should be sorted by the first key, so that only Parquet pages near the batch's keys are
    read. The cost of a batch with a few old replayed tweets then stays constant however long the stream has run.
    """
    if can_broadcast(stored):
        yield stored
        return
    keys = to_key_list(keys)
    with cached(batch):
        pruned = stored.filter(build_key_range_filter(batch, keys[0]))
        yield pruned.join(batch.select(*keys), keys, "left_semi")


@contextmanager
def unseen_lines(
    parsed: DataFrame, stored: DataFrame, *columns: Column | str
) -> Iterator[DataFrame]:
    """Yield ``tweet_id`` and ``columns`` from the first valid line of each tweet that is not in ``stored``."""
    lines = get_valid_lines(parsed).select("tweet.tweet_id", "arrival", *columns)
    deduplicated = get_first_per_key(lines, "tweet_id", "arrival").drop("arrival")
    with stored_rows_for(
        deduplicated, stored.select("tweet_id"), "tweet_id"
    ) as seen_ids:
        yield deduplicated.join(seen_ids, "tweet_id", "left_anti")


class SeenTweets:
    """Tracks the tweet ids that a consumer has already processed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(
            spark, path, {"tweet_id": "bigint"}, sort_by=["tweet_id"], merge_every=8
        )

    @contextmanager
    def first_lines(
        self, parsed: DataFrame, load_name: str, *columns: Column | str
    ) -> Iterator[DataFrame]:
        """Yield the batch's :func:`unseen_lines` and mark them as seen if the ``with`` block succeeds."""
        with unseen_lines(parsed, self._table.read(), *columns) as unseen, cached(
            unseen
        ):
            yield unseen
            self._table.append(unseen.select("tweet_id"), load_name)
