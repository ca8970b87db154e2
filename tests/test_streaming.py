"""Streaming results must be the same regardless of micro-batch boundaries or where a run fails."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from feedlens.operators.parsing import parse_lines
from feedlens.operators.pruning import build_key_range_filter
from feedlens.sources.database import create_embedded_database_url
from feedlens.sources.feed import Feed
from feedlens.sources.store import Store
from feedlens.sources.tables import Table
from feedlens.streaming.alerts import RisingTweetAlerter, SavedSearchAlerter
from feedlens.streaming.boards import RetweetPanels, TopTweets
from feedlens.streaming.loading import (
    LateLineRouter,
    RejectWriter,
    TweetWriter,
    UserWriter,
)
from feedlens.streaming.runner import start_feed_stream
from feedlens.streaming.windows import AuthorSessions, HashtagWindows
from feedlens.workspace import materialize
from tests.builders import (
    to_json_line,
    at,
    make_feed_lines_df,
    make_search_request,
    make_requests_df,
    rows,
    count_scanned_rows,
    make_status,
    make_user,
    make_users_df,
    values,
    write_lines,
)

SECONDS_PER_HOUR = 3600


class SimulatedFailure(Exception):
    """A failure injected by a test."""


@pytest.fixture
def feed_with_crashes(spark, monkeypatch):
    """Return a helper that feeds batches to a consumer, failing after each commit and retrying the batch."""
    original_commit = Table._commit

    def commit_then_crash(table, *args, **kwargs):
        previous_version = table.version()
        original_commit(table, *args, **kwargs)
        if table.version() != previous_version:
            raise SimulatedFailure

    def process_batches(consumer, *batches):
        parsed_df = materialize(
            parse_lines(
                make_feed_lines_df(spark, [line for batch in batches for line in batch])
            )
        )
        offset = 0
        for batch in batches:
            batch_df = parsed_df.filter(
                f"line_id BETWEEN {offset + 1} AND {offset + len(batch)}"
            )
            offset += len(batch)
            while True:
                try:
                    consumer.process(batch_df, f"up-to-{offset}")
                    break
                except SimulatedFailure:
                    continue

    monkeypatch.setattr(Table, "_commit", commit_then_crash)
    return process_batches


def test_stream_resumes_after_failure_between_writes(spark, tmp_path):
    class FailsOnSecondBatch:
        def process(self, parsed_df, load_id):
            if load_id.endswith(".1"):
                raise SimulatedFailure

    store = Store.in_folder(spark, str(tmp_path / "store"))
    feed = Feed(str(tmp_path / "feed"))

    def run_stream(*extra_consumers):
        consumers = [
            RejectWriter(store),
            TweetWriter(store),
            *extra_consumers,
            UserWriter(store),
        ]
        start_feed_stream(
            spark, feed, consumers, str(tmp_path / "checkpoint")
        ).awaitTermination()

    write_lines(
        tmp_path / "feed" / "1.jsonl",
        [make_status(1, text="first"), make_status(1, text="replay")],
    )
    run_stream(FailsOnSecondBatch())
    late_status = make_status(
        2, text="late", seconds=-99 * SECONDS_PER_HOUR, author={"name": "Bea"}
    )
    write_lines(
        tmp_path / "feed" / "2.jsonl",
        ["{made-up damage", make_status(1, text="replay"), late_status],
    )
    with pytest.raises(StreamingQueryException):
        run_stream(FailsOnSecondBatch())
    run_stream()
    assert rows(store.read_tweets(), "tweet_id", "text") == [(1, "first"), (2, "late")]
    assert rows(store.users.read(), "name", "lines_seen") == [("Bea", 4)]
    assert store.rejects.read().count() == 1


def test_late_line_is_counted_without_overwriting_newer_profile(
    spark, tmp_path, at_scale
):
    store = Store.in_folder(spark, str(tmp_path / "store"))
    store.add_users(
        make_users_df(spark, [make_user(2, "stored"), make_user(4, "untouched")])
    )
    authors = [
        (1, "outdated"),
        (2, "updated"),
        (3, "new"),
        (1, None),
        (5, "first"),
        (5, "second"),
    ]
    lines = [
        make_status(tweet_id, user_id, author={"name": name})
        for tweet_id, (user_id, name) in enumerate(authors)
    ]
    parsed_df = materialize(parse_lines(make_feed_lines_df(spark, lines)))
    for load_id, line_ids in (("prompt", [4, 5]), ("delayed", [1, 2, 3, 6])):
        UserWriter(store).process(
            parsed_df.filter(parsed_df["line_id"].isin(line_ids)), load_id
        )
    assert rows(store.users.read(), "user_id", "name", "line_id", "lines_seen") == [
        (1, None, 4, 2),
        (2, "updated", 2, 1),
        (3, "new", 3, 1),
        (4, "untouched", None, 0),
        (5, "second", 6, 2),
    ]


def test_lateness_is_measured_against_all_earlier_lines(
    spark, tmp_path, feed_with_crashes
):
    store = Store.in_folder(spark, str(tmp_path / "store"))
    router = LateLineRouter(store, str(tmp_path / "late"))
    first_batch = [
        make_status(1, seconds=-9 * SECONDS_PER_HOUR),
        make_status(2),
        make_status(3, seconds=-6 * SECONDS_PER_HOUR - 1),
    ]
    feed_with_crashes(
        router,
        first_batch,
        [""],
        [
            make_status(4, seconds=-6 * SECONDS_PER_HOUR),
            make_status(5, seconds=-7 * SECONDS_PER_HOUR),
        ],
    )
    assert values(store.read_tweets(), "tweet_id") == [1, 2, 4]
    assert rows(router.read(), "tweet_id", "seconds_behind") == [
        (3, 6 * SECONDS_PER_HOUR + 1),
        (5, 7 * SECONDS_PER_HOUR),
    ]


def test_saved_search_alerts_once_and_only_on_first_occurrence_of_tweet(
    spark, tmp_path, feed_with_crashes
):
    requests_df = make_requests_df(
        spark,
        [
            make_search_request(1, "flu"),
            make_search_request(2, "flu"),
            make_search_request(3, "flu", "B_b"),
        ],
    )
    alerter = SavedSearchAlerter(spark, str(tmp_path), requests_df)
    bob_status = make_status(1, text="flu", author={"name": "Bob"})
    null_name_status = make_status(3, text="flu", author={"name": None})
    feed_with_crashes(
        alerter,
        [bob_status, make_status(2)],
        [bob_status, make_status(2, text="flu"), null_name_status],
    )
    assert rows(alerter.read(), "search_id", "tweet_id", "line_id") == [
        (1, 1, 1),
        (1, 3, 5),
        (3, 1, 1),
    ]


def test_rising_tweet_alert_fires_on_third_distinct_early_retweeter(
    spark, tmp_path, at_scale, feed_with_crashes
):
    def make_retweet(user_id, seconds):
        return make_status(100 + user_id, user_id, seconds=seconds, of=make_status(1))

    alerter = RisingTweetAlerter(spark, str(tmp_path))
    first_batch = [
        make_retweet(1, 0),
        make_retweet(1, 5),
        make_retweet(8, -1),
        make_retweet(9, SECONDS_PER_HOUR + 1),
    ]
    second_batch = [
        make_retweet(1, 0),
        make_retweet(2, 9),
        make_retweet(3, SECONDS_PER_HOUR),
        make_retweet(4, 1),
    ]
    feed_with_crashes(
        alerter,
        first_batch,
        second_batch,
        [make_retweet(5, 2), make_retweet(6, 2), make_retweet(7, 2)],
    )
    assert rows(alerter.read(), "tweet_id", "alert_line_id", "alert_at") == [
        (1, 7, at(SECONDS_PER_HOUR))
    ]


def test_panel_ranks_late_retweets_by_event_time(spark, tmp_path, feed_with_crashes):
    def make_retweet(tweet_id):
        return make_status(tweet_id, seconds=tweet_id, of=make_status(1))

    panels = RetweetPanels(spark, str(tmp_path), size=2)
    feed_with_crashes(
        panels,
        [make_retweet(20), make_retweet(40)],
        [make_retweet(40), make_retweet(30), make_retweet(10)],
    )
    assert rows(
        panels.read(), "retweet_id", "stored_retweets", "retweets.tweet_id"
    ) == [(1, 4, [40, 30])]


@pytest.mark.parametrize("reserve", [0, 1])
def test_leaderboard_promotes_unranked_tweet_when_retweet_count_drops(
    spark, tmp_path, feed_with_crashes, reserve
):
    leaderboard = TopTweets(spark, str(tmp_path), size=2, reserve=reserve)
    first_batch = [
        make_status(tweet_id, retweet_count=10 * tweet_id) for tweet_id in range(1, 6)
    ]
    second_batch = [make_status(9, of=make_status(5, retweet_count=1))]
    feed_with_crashes(
        leaderboard,
        first_batch,
        second_batch,
        [make_status(4, retweet_count=None), make_status(3, retweet_count=15)],
    )
    assert rows(
        leaderboard.read(), "rank", "tweet_id", "retweet_count", "sightings"
    ) == [(1, 2, 20, 1), (2, 3, 15, 2)]


def test_author_is_counted_once_per_window(
    spark, tmp_path, at_scale, feed_with_crashes
):
    windows = HashtagWindows(spark, str(tmp_path))
    first_status = make_status(1, 1, "#Flu #flu")
    feed_with_crashes(
        windows,
        [first_status],
        [first_status, make_status(2, 1, "#flu", 900), make_status(3, 2, "#FLU", 900)],
    )
    counts_by_offset = {-45: (1, 1), -30: (3, 2), -15: (3, 2), 0: (3, 2), 15: (2, 2)}
    expected = [
        (at() + timedelta(minutes=minutes), *counts)
        for minutes, counts in counts_by_offset.items()
    ]
    assert rows(windows.read(), "window_start", "tweet_count", "authors") == expected


def test_late_tweet_merges_two_sessions(spark, tmp_path, feed_with_crashes):
    sessions = AuthorSessions(spark, str(tmp_path))
    first_batch = [
        make_status(1),
        make_status(2, seconds=SECONDS_PER_HOUR, of=make_status(9, 5)),
        make_status(3, seconds=SECONDS_PER_HOUR + 1801),
    ]
    feed_with_crashes(
        sessions,
        first_batch,
        [
            make_status(4, seconds=1800),
            make_status(1),
            make_status(5, seconds=SECONDS_PER_HOUR + 1801),
        ],
        [""],
    )
    assert rows(sessions.read()) == [
        (1, at(0), at(SECONDS_PER_HOUR), 3, 1),
        (1, at(SECONDS_PER_HOUR + 1801), at(SECONDS_PER_HOUR + 1801), 2, 0),
    ]


@pytest.mark.parametrize(
    "stamped, files_per_batch",
    [(False, 1), (False, 2), (False, None), (True, 1), (True, 2)],
)
def test_consumers_receive_lines_in_feed_order_regardless_of_file_mtime(
    spark, tmp_path, stamped, files_per_batch
):
    class Recorder(list):
        def process(self, parsed_df, load_id):
            self.append(
                [
                    int(row[0])
                    for row in parsed_df.orderBy("arrival")
                    .select("tweet.text")
                    .collect()
                ]
            )

    # Stamped files may have overlapping line_id ranges, and file name order need not match line order.
    line_ids_per_file = (
        [[4, 5], [0, 3], [1, 2]] if stamped else [[0, 1], [2, 3], [4, 5]]
    )
    for file_index, line_ids in enumerate(line_ids_per_file):
        lines = [
            make_status(1, text=str(line_id), author={"name": str(line_id)})
            for line_id in line_ids
        ]
        stamped_lines = [
            {"line_id": line_id, "file_name": "a", "raw_line": to_json_line(line)}
            for line_id, line in zip(line_ids, lines)
        ]
        write_lines(
            path := tmp_path / "feed" / f"{file_index} [50%].jsonl",
            stamped_lines if stamped else lines,
        )
        os.utime(path, (0, 10**9 - 100 * file_index))
    store = Store.in_folder(spark, str(tmp_path / "store"))
    batches = Recorder()
    feed = Feed(str(tmp_path / "feed"), stamped)
    consumers = [batches, TweetWriter(store), UserWriter(store)]
    stream = start_feed_stream(
        spark,
        feed,
        consumers,
        str(tmp_path / "checkpoint"),
        files_per_batch=files_per_batch,
    )
    stream.awaitTermination()
    assert (sum(batches, []), len(batches)) == (
        list(range(6)),
        {1: 3, 2: 2, None: 1}[files_per_batch],
    )
    assert (
        values(store.read_tweets(), "text"),
        values(store.read_users(), "name"),
    ) == (["0"], ["5"])


def test_stream_starts_on_new_database_and_document_collection(spark, tmp_path):
    store = Store.at(
        spark,
        create_embedded_database_url(spark),
        str(tmp_path / "users"),
        user_format="json",
    )
    write_lines(tmp_path / "feed" / "1.jsonl", [make_status(1), make_status(1)])
    consumers = [TweetWriter(store), UserWriter(store)]
    start_feed_stream(
        spark, Feed(str(tmp_path / "feed")), consumers, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert (
        values(store.read_tweets(), "tweet_id"),
        values(store.read_users(), "name"),
    ) == ([1], ["Ann"])


def test_scan_for_batch_with_old_duplicates_stays_bounded_as_table_grows(
    spark, tmp_path
):
    seen_ids_table = Table(
        spark, str(tmp_path), {"id": "bigint"}, sort_by=["id"], merge_every=8
    )
    for batch_count in range(1, 51):
        seen_ids_table.append(
            spark.range(5000 * (batch_count - 1), 5000 * batch_count, numPartitions=1)
        )
        if batch_count in (5, 50):
            batch_df = spark.range(
                5000 * batch_count - 10, 5000 * batch_count + 5000
            ).union(spark.range(7, 20_000, 9000))
            pruned_df = seen_ids_table.read().filter(
                build_key_range_filter(batch_df, "id")
            )
            assert (
                pruned_df.join(batch_df, "id").count() == 13
                and count_scanned_rows(pruned_df) <= 5 * 1024
            )
