"""Tests for the built-in queries on a small dataset with hand-computed expected results."""

from datetime import date

import pytest

from feedlens.plans import importing, reports, steps
from feedlens.sources.database import create_embedded_database_url
from tests.builders import to_json_line, at, rows, make_status, tweet, make_user, values
from tests.odd_data import write_data_folder

SECONDS_PER_DAY = 86400


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tweets = [
        tweet(1, 1, "Modi", retweet_count=1, favorite_count=99),
        tweet(1, 1, "Modi", retweet_count=2, favorite_count=5, reply_count=3),
        tweet(2, 1, "other", -20 * SECONDS_PER_DAY, lang=None, favorite_count=None),
        tweet(3, 2, "RT Modi", 60, retweet_id=1, favorite_count=7),
        tweet(4, 1, "RT", 120, retweet_id=1, lang="de"),
    ]
    statuses = [
        make_status(
            10 + retweet_count, 5, of=make_status(9, 6, retweet_count=retweet_count)
        )
        for retweet_count in (3, 1, 2)
    ]
    lines = [
        (line_id, "a.jsonl", to_json_line(status))
        for line_id, status in enumerate(statuses)
    ]
    users = [make_user(1, verified=True), make_user(3, "Idle")]
    return write_data_folder(
        tmp_path_factory.mktemp("worked"), tweets=tweets, users=users, feed_lines=lines
    )


def test_ingest_keeps_last_seen_version_of_retweeted_original(spark, folder):
    assert rows(steps.ingest(spark, folder), "tweet_id", "retweet_count") == [
        (9, 2),
        (11, 0),
        (12, 0),
        (13, 0),
    ]


def test_author_posts_include_only_search_matches(spark, folder):
    assert rows(steps.join_author_posts(spark, folder), "user_id", "tweet_id") == [
        (1, 1),
        (1, 1),
        (2, 3),
    ]


def test_daily_metrics_use_current_rows_and_count_distinct_authors_per_level(
    spark, folder
):
    first_day = date(2020, 4, 5)
    last_day = date(2020, 4, 25)
    assert rows(reports.daily_store_metrics(spark, folder)) == [
        ("all", None, None, 4, 2, 2, 1, 5, 3),
        ("day", first_day, None, 1, 0, 1, 1, 0, 0),
        ("day", last_day, None, 3, 2, 2, 1, 5, 3),
        ("lang", first_day, "und", 1, 0, 1, 1, 0, 0),
        ("lang", last_day, "de", 1, 1, 1, 1, 0, 0),
        ("lang", last_day, "en", 2, 1, 2, 1, 5, 3),
    ]


def test_activity_summary_includes_users_from_either_table(spark, folder):
    assert rows(reports.user_activity_summary(spark, folder)) == [
        (1, True, "Ann", 2, 1, 2, 5, 2, at(-20 * SECONDS_PER_DAY), at(120), "de"),
        (2, False, None, 0, 1, 0, 0, 1, at(60), at(60), "en"),
        (3, True, "Idle", 0, 0, 0, 0, 0, None, None, None),
    ]


def test_database_transfer_is_idempotent(spark, folder, monkeypatch):
    monkeypatch.setenv("FEEDLENS_JDBC_URL", create_embedded_database_url(spark))
    for _ in range(2):
        assert values(importing.tweet_database_transfer(spark, folder), "tweet_id") == [
            1,
            1,
            2,
            3,
            4,
        ]
