"""Load feeds into a store.

Every job parses its lines once and then writes each table in one commit. Pass a ``load`` name to make retries
idempotent: tables that have already committed the load skip it, and the remaining tables are written.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import get_last_per_key
from feedlens.operators.parsing import parse_lines, parse_quoted_lines
from feedlens.operators.records import (
    get_latest_profiles,
    count_lines_per_file,
    get_rejected_lines,
    extract_tweets,
)
from feedlens.operators.versions import select_tweets_to_append, current_tweets
from feedlens.sources.feed import Feed
from feedlens.sources.store import Store
from feedlens.sources.tables import Table, TweetTable, resolve_load_name
from feedlens.workspace import cached, materialize, materialize_with_count

log = logging.getLogger(__name__)


class InvalidFeedError(ValueError):
    """Raised when a feed contains an invalid line and ``fail_on_invalid`` is set."""


def load_parsed(
    parsed: DataFrame,
    store: Store,
    load: str | None = None,
    *,
    include_originals: bool = False,
) -> None:
    """Quarantine rejected lines, append all tweets and upsert their authors. ``parsed`` is read three times."""
    for _ in _write_tables(parsed, store, load, include_originals):
        pass


def _write_tables(
    parsed: DataFrame, store: Store, load: str | None, include_originals: bool
) -> Iterator[str]:
    store.rejects.append(get_rejected_lines(parsed), load)
    yield "rejects"
    tweets = extract_tweets(parsed, include_originals=include_originals)
    store.tweets.append(
        (
            select_tweets_to_append(tweets, store.read_tweets())
            if include_originals
            else tweets
        ),
        load,
    )
    yield "tweets"
    store.users.upsert(
        get_latest_profiles(parsed, include_originals=include_originals), load
    )
    yield "users"


def import_feed(
    feed: Feed,
    store: Store,
    load: str | None = None,
    *,
    include_originals: bool = False,
    quoted_literals: bool = False,
    fail_on_invalid: bool = False,
) -> None:
    """Append one tweet per valid line, including duplicates, and upsert each user's profile from their last line.

    * ``include_originals`` also stores each original embedded in a retweet once, unless its id is already stored.
    * ``quoted_literals`` repairs feeds that write "null", "true" and "false" in quotes.
    * ``fail_on_invalid`` raises before anything is written, instead of quarantining invalid lines.
    """
    parse = parse_quoted_lines if quoted_literals else parse_lines
    with cached(parse(feed.read(store.spark))) as parsed:
        if fail_on_invalid and (invalid := get_rejected_lines(parsed).first()):
            raise InvalidFeedError(
                f"{invalid.file_name} has an invalid line ({invalid.reason}); nothing was loaded"
            )
        load_parsed(parsed, store, load, include_originals=include_originals)


def import_users(
    feed: Feed,
    store: Store,
    load: str | None = None,
    *,
    include_originals: bool = False,
) -> None:
    """Upsert user profiles from a feed without modifying the tweet table."""
    with cached(parse_lines(feed.read(store.spark))) as parsed:
        store.rejects.append(get_rejected_lines(parsed), load)
        store.users.upsert(
            get_latest_profiles(parsed, include_originals=include_originals), load
        )


def merge_feed(feed: Feed, store: Store, load: str | None = None) -> None:
    """Upsert a feed's tweets and embedded originals, leaving one row per tweet.

    A tweet's last occurrence in the feed replaces its stored rows. Merging is idempotent, and a merge that follows
    another writes only the feed's tweets.
    """
    if not isinstance(store.tweets, TweetTable):
        raise ValueError(
            "Only an undivided Parquet tweet table can be merged into; use the plain import instead"
        )
    with cached(parse_lines(feed.read(store.spark))) as parsed:
        store.rejects.append(get_rejected_lines(parsed), load)
        updates = get_last_per_key(
            extract_tweets(parsed, include_originals=True), "tweet_id", "arrival"
        )
        store.tweets.merge(
            updates,
            lambda stored: current_tweets(stored).withColumn("origin", F.lit("store")),
            load,
        )
        store.users.upsert(get_latest_profiles(parsed, include_originals=True), load)


def import_clean_files(feed: Feed, store: Store, load: str | None = None) -> DataFrame:
    """Import files with no invalid lines, reject the others entirely, and return a per-file report."""
    with cached(parse_lines(feed.read(store.spark))) as parsed:
        return materialize(_load_clean_files(parsed, store, load))


def _load_clean_files(parsed: DataFrame, store: Store, load: str | None) -> DataFrame:
    store.rejects.append(get_rejected_lines(parsed), load)
    invalid_files = (
        parsed.filter("reason IS NOT NULL")
        .groupBy("file_name")
        .agg(
            F.min("arrival").alias("first_bad"),
            F.min("line_id").alias("first_bad_line_id"),
        )
    )
    invalid_files, invalid_file_count = materialize_with_count(invalid_files)
    if invalid_file_count:
        log.warning("Refused %d files that have invalid lines", invalid_file_count)
    flagged_lines = lookup_join(parsed, invalid_files, "file_name")
    clean_lines = flagged_lines.filter("first_bad IS NULL")
    store.tweets.append(extract_tweets(clean_lines), load)
    store.users.upsert(get_latest_profiles(clean_lines), load)
    return flagged_lines.groupBy("file_name").agg(
        F.expr("bool_and(first_bad IS NULL) AS loaded"),
        F.expr("min(first_bad_line_id) AS first_bad_line_id"),
        F.expr("nullif(count_if(arrival <= first_bad), 0) AS first_bad_line_no"),
        F.expr("count_if(valid AND first_bad IS NULL) AS tweets_written"),
        F.expr(
            "count(DISTINCT if(valid AND first_bad IS NULL, tweet.user_id, NULL)) AS users_written"
        ),
    )


class FolderImport:
    """Incrementally import a folder, loading each file exactly once across restarts.

    Files are processed in name order. Each load records its files in a journal before writing any data, so a
    restart replays the same load and tables that have already committed it skip it.
    """

    _PER_FILE = dict.fromkeys(
        ("total_lines", "blank_lines", "rejected_lines"), "bigint"
    )

    def __init__(
        self, feed: Feed, store: Store, journal: str, *, files_per_load: int = 10_000
    ) -> None:
        self.feed = feed
        self.store = store
        self.files_per_load = files_per_load
        file_stats_schema = {"file_name": "string", **self._PER_FILE}
        self._begun = Table(
            store.spark,
            f"{journal}/begun",
            {"load": "string", "path": "string"},
            merge_every=16,
        )
        self._finished = Table(
            store.spark, f"{journal}/finished", file_stats_schema, merge_every=16
        )

    def run(self) -> None:
        """Load every file that is not in the store yet."""
        for _ in self.steps():
            pass

    def steps(self) -> Iterator[str]:
        """Run the import one write at a time, yielding each written table's name. The caller may stop at any point."""
        while (next_load := self._unfinished_load() or self._begin_load()) is not None:
            load, paths = next_load
            log.info("Loading %d files as %s", len(paths), load)
            with cached(parse_lines(self.feed.read(self.store.spark, paths))) as parsed:
                yield from self._load(parsed, load)

    def loaded_files(self) -> DataFrame:
        """Return the total, blank and rejected line counts for each loaded file."""
        counts = self._finished.read()
        return counts.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in counts.columns[1:])
        )

    def report(self) -> DataFrame:
        """Return :meth:`loaded_files` with per-file counts of tweets and current profiles. Requires a Parquet store."""
        tweets = (
            self.store.tweets.read()
            .groupBy("file_name")
            .agg(F.count("*").alias("tweets_appended"))
        )
        profiles = (
            self.store.users.read()
            .groupBy("file_name")
            .agg(F.count("*").alias("profiles_current"))
        )
        return (
            self.loaded_files()
            .join(tweets, "file_name", "left")
            .join(profiles, "file_name", "left")
            .fillna(0)
        )

    def _load(self, parsed: DataFrame, load: str) -> Iterator[str]:
        yield from _write_tables(parsed, self.store, load, include_originals=False)
        self._finished.append(count_lines_per_file(parsed), load)

    def _unfinished_load(self) -> tuple[str, list[str]] | None:
        load = self._begun.last_load()
        if load is None or self._finished.has_load(load):
            return None
        return load, [
            row.path
            for row in self._begun.read().filter(F.col("load") == load).collect()
        ]

    def _begin_load(self) -> tuple[str, list[str]] | None:
        pending_files = self.feed.files(self.store.spark).join(
            self._begun.read(), "path", "left_anti"
        )
        paths = [
            row.path for row in pending_files.orderBy("path").take(self.files_per_load)
        ]
        if not paths:
            return None
        load = resolve_load_name(None)
        self._begun.append(
            pending_files.filter(F.col("path") <= paths[-1]).withColumn(
                "load", F.lit(load)
            ),
            load,
        )
        return load, paths


class StrictFolderImport(FolderImport):
    """A :class:`FolderImport` that loads or rejects each file in full, independently of the others.

    The journal records every file's outcome, so a rejected file is retried only if it is renamed.
    """

    _PER_FILE = {"loaded": "boolean"} | dict.fromkeys(
        ("first_bad_line_id", "first_bad_line_no", "tweets_written", "users_written"),
        "bigint",
    )

    def loaded_files(self) -> DataFrame:
        """Return the load status, first invalid line and written row counts for each processed file."""
        return self._finished.read()

    def _load(self, parsed: DataFrame, load: str) -> Iterator[str]:
        file_report = _load_clean_files(parsed, self.store, load)
        yield "users"
        self._finished.append(file_report, load)
