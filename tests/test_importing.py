"""The malformed lines in this module are synthetic test data."""

import itertools

import pytest

from feedlens.jobs.importing import (
    FolderImport,
    InvalidFeedError,
    StrictFolderImport,
    import_clean_files,
    import_feed,
    merge_feed,
)
from feedlens.jobs.maintenance import backfill_originals, compact_tweets
from feedlens.operators.versions import select_current_columns, current_tweets
from feedlens.schemas import FEED_LINES
from feedlens.sources.database import create_embedded_database_url
from feedlens.sources.feed import Feed, write_feed_by_file
from feedlens.sources.store import Store
from tests.builders import (
    ABSENT,
    to_json_line,
    at,
    make_df,
    make_feed_lines_df,
    rows,
    count_scanned_rows,
    make_status,
    tweet,
    make_tweets_df,
    make_user,
    make_users_df,
    values,
    write_lines,
)

LINES = [
    make_status(1, 10, retweet_count=7, author={"followers_count": 5}),
    "",
    make_status(2, 20, of=make_status(1, 10, retweet_count=8)),
    make_status(
        3, 10, "null", seconds=-3600, author={"followers_count": 4, "location": None}
    ),
    make_status(
        4, 30, author={"name": None, "location": ABSENT}, of=make_status(99, 40)
    ),
    make_status(
        3, 10, "null", seconds=-3600, author={"followers_count": 4, "location": None}
    ),
    make_status(5, 20, of=make_status(98, 50, lang=ABSENT)),
    "   ",
    "{bad",
    '{"notice": 1}',
]
EXPECTED_PROFILES = [(10, 4, None), (20, 1, "Oslo"), (30, 1, "")]


@pytest.fixture
def store(spark, tmp_path):
    return Store.in_folder(spark, str(tmp_path / "store"))


@pytest.fixture
def feed(tmp_path):
    write_lines(tmp_path / "feed" / "a [1].jsonl", LINES[:3])
    write_lines(tmp_path / "feed" / "b 50%.jsonl", LINES[3:])
    return Feed(str(tmp_path / "feed"))


def read_profiles(store):
    return rows(store.read_users(), "user_id", "followers_count", "location")


def assert_feed_ingested_once(store):
    expected = [(1, None), (2, 1), (3, None), (3, None), (4, 99), (5, None)]
    assert rows(store.read_tweets(), "tweet_id", "retweet_id") == expected
    assert read_profiles(store) == EXPECTED_PROFILES
    assert values(store.users.read(), "lines_seen") == [1, 2, 3]
    assert rows(store.rejects.read(), "reason", "raw_line") == [
        ("missing_key", LINES[-1]),
        ("not_object", "{bad"),
    ]


def test_import_is_idempotent_per_load(feed, store):
    import_feed(feed, store, "monday")
    import_feed(feed, store, "monday")
    assert_feed_ingested_once(store)
    import_feed(feed, store)
    assert (store.read_tweets().count(), read_profiles(store)) == (
        12,
        EXPECTED_PROFILES,
    )


def test_fail_on_invalid_raises_before_writing(feed, store, tmp_path):
    with pytest.raises(InvalidFeedError, match="b%2050%25.jsonl has an invalid line"):
        import_feed(feed, store, fail_on_invalid=True)
    assert not (tmp_path / "store").exists()


def test_import_writes_to_database(spark, feed, tmp_path):
    store = Store.at(
        spark, create_embedded_database_url(spark), str(tmp_path / "users")
    )
    import_feed(feed, store)
    assert_feed_ingested_once(store)


def test_merge_deduplicates_tweets_and_is_idempotent(spark, feed, store):
    store.add_tweets(
        make_tweets_df(
            spark, [tweet(1, retweet_count=50), tweet(6, retweet_count=2), tweet(6)]
        )
    )
    for _ in range(2):
        merge_feed(feed, store)
        assert rows(store.tweets.read(), "tweet_id", "retweet_count", "origin") == [
            (1, 8, "embedded"),
            *((tweet_id, 0, "line") for tweet_id in (2, 3, 4, 5)),
            (6, 2, "store"),
            (99, 0, "embedded"),
        ]
        assert read_profiles(store) == [*EXPECTED_PROFILES, (40, 1, "Oslo")]


def test_top_level_author_takes_precedence_over_embedded_author(tmp_path, store):
    write_lines(
        tmp_path / "self.jsonl",
        [
            make_status(
                2, author={"name": "new"}, of=make_status(1, author={"name": "old"})
            )
        ],
    )
    import_feed(Feed(str(tmp_path / "self.jsonl")), store, include_originals=True)
    assert values(store.read_users(), "name") == ["new"]


def test_strict_import_skips_files_with_invalid_lines(feed, store):
    report_df = import_clean_files(feed, store)
    columns = ("loaded", "first_bad_line_no", "tweets_written", "users_written")
    assert rows(report_df, *columns) == [(False, 6, 0, 0), (True, None, 2, 2)]
    assert values(store.read_tweets(), "tweet_id") == [1, 2]
    assert read_profiles(store) == [(10, 5, "Oslo"), (20, 1, "Oslo")]


@pytest.mark.parametrize("writes_before_stop", [1, 2, 3, 5])
def test_resumed_folder_import_ingests_exactly_once(
    feed, store, tmp_path, writes_before_stop
):
    journal_path = str(tmp_path / "journal")
    steps = FolderImport(feed, store, journal_path, files_per_load=1).steps()
    assert len(list(itertools.islice(steps, writes_before_stop))) == writes_before_stop
    steps.close()
    FolderImport(feed, store, journal_path).run()
    assert list(FolderImport(feed, store, journal_path).steps()) == []
    assert_feed_ingested_once(store)


def test_store_can_be_compacted_in_place(spark, store):
    store.add_tweets(
        make_tweets_df(
            spark, [tweet(1), tweet(1), tweet(1, text=None, retweet_count=2), tweet(2)]
        )
    )
    before_df = store.read_tweets()
    compacted_df = compact_tweets(before_df, store.tweets.path)
    assert rows(compacted_df, "tweet_id", "text", "copies", "versions") == [
        (1, None, 3, 2),
        (2, "hello", 1, 1),
    ]
    assert (store.read_tweets().count(), before_df.count()) == (2, 4)


def test_backfill_inserts_each_original_once_and_preserves_existing_rows(spark, store):
    store.add_tweets(
        make_tweets_df(
            spark,
            [tweet(1, retweet_id=7), tweet(2, retweet_id=8), tweet(3, retweet_id=9)],
        )
    )
    store.add_users(make_users_df(spark, [make_user(5, "stored")]))
    lines_df = make_feed_lines_df(
        spark,
        [
            make_status(7, 5, "old"),
            make_status(20, of=make_status(7, 5, "new")),
            make_status(8, 6),
        ],
    )
    assert rows(backfill_originals(lines_df, store), "tweet_id", "text") == [
        (7, "new"),
        (8, "hello"),
        (9, None),
    ]
    assert rows(backfill_originals(lines_df, store), "tweet_id", "recovered") == [
        (9, False)
    ]
    assert values(store.read_tweets(), "tweet_id") == [1, 2, 3, 7, 8]
    assert rows(store.read_users(), "user_id", "name") == [(5, "stored"), (6, "Ann")]


def test_select_current_columns_matches_full_row_deduplication(spark):
    versions = list(itertools.product((None, 0, 1), (None, "a", "b"), (None, 5, 6)))
    tweets_df = make_tweets_df(
        spark,
        [
            tweet(tweet_id, text=text, retweet_count=count, retweet_id=original_id)
            for tweet_id, pair in enumerate(itertools.combinations(versions, 2))
            for count, text, original_id in pair
        ],
    )
    assert rows(select_current_columns(tweets_df, ["retweet_id"])) == rows(
        current_tweets(tweets_df), "tweet_id", "retweet_id"
    )


def test_import_deduplicates_embedded_originals(tmp_path, store):
    for day in (1, 2):
        write_lines(
            tmp_path / f"{day}.jsonl",
            [
                make_status(10 * day + n, of=make_status(1, retweet_count=n))
                for n in range(5)
            ],
        )
        import_feed(Feed(str(tmp_path / f"{day}.jsonl")), store, include_originals=True)
    assert rows(
        store.read_tweets().filter("retweet_id IS NULL"), "tweet_id", "retweet_count"
    ) == [(1, 4)]


def test_incremental_merge_writes_only_incoming_tweets(spark, feed, store, tmp_path):
    store.add_tweets(
        make_tweets_df(spark, [tweet(tweet_id) for tweet_id in range(100, 200)])
    )
    merge_feed(feed, store)
    write_lines(tmp_path / "later.jsonl", [make_status(100, text="edited")])
    merge_feed(Feed(str(tmp_path / "later.jsonl")), store, "later")
    assert spark.read.parquet(f"{store.tweets.path}/*-later").count() == 1
    assert store.read_tweets().count() == 106
    assert values(store.read_tweets().filter("tweet_id = 100"), "text") == ["edited"]


def test_import_preserves_date_partitioned_parquet_layout_and_other_partitions(
    spark, tmp_path
):
    table_path = tmp_path / "store" / "tweets"
    existing_df = make_tweets_df(spark, [tweet(1), tweet(2, seconds=-86400)])
    existing_df.selectExpr("*", "date(created_at) AS created_date").write.partitionBy(
        "created_date"
    ).parquet(str(table_path))
    store = Store.in_folder(spark, str(table_path.parent))
    other_partition_files = sorted(table_path.glob("*-24/*"))
    write_lines(
        tmp_path / "late.jsonl",
        [make_status(3), make_status(4, created_at="Tue Apr 21 01:00:00 +0530 2020")],
    )
    for _ in range(2):
        import_feed(Feed(str(tmp_path / "late.jsonl")), store, "monday")
    tweet_days = rows(
        spark.read.parquet(str(table_path)), "tweet_id", "day(created_date)"
    )
    assert tweet_days == [(1, 25), (2, 24), (3, 25), (4, 20)]
    assert sorted(table_path.glob("*-24/*")) == other_partition_files
    assert count_scanned_rows(store.read_period(at(), at())) == 2


def test_import_rejects_unsupported_partitioning_without_modifying_table(
    spark, feed, store
):
    make_tweets_df(spark, [tweet(1)]).write.partitionBy("lang").parquet(
        store.tweets.path
    )
    with pytest.raises(ValueError, match="partitioned"):
        import_feed(feed, store)
    assert values(spark.read.parquet(store.tweets.path), "tweet_id") == [1]


def test_journal_records_each_archive_file(spark, store, tmp_path, at_scale):
    lines = [
        (line_id, f"part {line_id // 20}.jsonl", to_json_line(make_status(line_id)))
        for line_id in range(59)
    ]
    feed = write_feed_by_file(
        make_df(spark, FEED_LINES, [*lines, (59, "part 2.jsonl", "{bad")]),
        str(tmp_path / "feed"),
    )
    file_names = [f"part {i}.jsonl" for i in range(3)]
    assert [
        path.rpartition("=")[2] for path in values(feed.files(spark), "path")
    ] == file_names
    job = StrictFolderImport(feed, store, str(tmp_path / "journal"), files_per_load=2)
    job.run()
    assert rows(job.loaded_files(), "file_name", "tweets_written") == list(
        zip(file_names, [20, 20, 0])
    )
    assert list(job.steps()) == []
