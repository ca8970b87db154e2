"""Generate a small dataset with common data quality issues. All records, including malformed ones, are synthetic.

Covers nulls in every nullable column, ties, exact and conflicting duplicates, skewed author and tweet keys,
chained and orphaned retweets, and feed files with interleaved, non-contiguous line IDs.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from feedlens.sources.dataset import TABLES, get_table_path
from tests.builders import (
    ABSENT,
    BIG_ID,
    make_arrow_table,
    to_json_line,
    at,
    make_search_request,
    make_status,
    tweet,
    make_user,
)

_TEXT_FRAGMENTS = (
    *(
        "Modi",
        "Modivar",
        "modivar",
        "velka",
        "orun",
        "50%",
        "a_b",
        "a\\b",
        "line\nbreak",
        "😷",
        "null",
        "तीडे",
    ),
    *(
        "#velka",
        "#VELKA!",
        "#velkara",
        "x#velka",
        "#été",
        "#a#b",
        "##c",
        "𝐀#d",
        "#तीडे",
        "#e",
        "#f",
        "#g",
    ),
    *(
        "@user1",
        "@USER2:",
        "@user33",
        "ann@user1",
        "https://example.com/A?b#c",
        "http://",
    ),
)
_NAMES = ("Tal", "Talia Berg", "tal", "Ann", "Émile", "100%", "", "null", None)
_USER_IDS = (-5, 0, BIG_ID, *range(1, 40))
_SECONDS_PER_DAY = 86400


def _generate_text(rng: random.Random) -> str | None:
    return (
        None
        if rng.random() < 0.05
        else " ".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(8)))
    )


def _count(rng: random.Random) -> int | None:
    return rng.choice((None, 0, 0, 1, 3, 3, 70))


def _sample_author_id(rng: random.Random) -> int:
    return 1 if rng.random() < 0.33 else rng.choice(_USER_IDS)


def _tweets(rng: random.Random) -> list[dict]:
    def generate_tweet(tweet_id: int) -> dict:
        return tweet(
            tweet_id,
            _sample_author_id(rng),
            _generate_text(rng),
            rng.choice(
                (
                    -4000 * _SECONDS_PER_DAY,
                    -12 * _SECONDS_PER_DAY,
                    -7 * _SECONDS_PER_DAY,
                    -_SECONDS_PER_DAY,
                    0,
                    17315,
                )
            )
            + rng.choice((0, 0, 0.5, 1, 3600)),
            source=rng.choice(
                (None, "", '<a href="https://example.com">Web</a>', "a < b")
            ),
            lang=rng.choice((None, "en", "en", "und", "EN")),
            retweet_id=rng.choice(
                (None, None, None, BIG_ID, BIG_ID + rng.randrange(330))
            ),
            **{
                name: _count(rng)
                for name in (
                    "quote_count",
                    "reply_count",
                    "retweet_count",
                    "favorite_count",
                )
            },
        )

    unique_tweets = [
        generate_tweet(BIG_ID) | {"retweet_id": None},
        *(generate_tweet(BIG_ID + i) for i in range(1, 300)),
    ]
    conflicting_duplicates = [
        generate_tweet(row["tweet_id"]) | {"retweet_count": row["retweet_count"]}
        for row in rng.sample(unique_tweets, 30)
    ]
    count_updates = [
        row | {"retweet_count": _count(rng), "reply_count": _count(rng)}
        for row in rng.sample(unique_tweets, 30)
    ]
    return (
        unique_tweets
        + conflicting_duplicates
        + count_updates
        + rng.choices(unique_tweets, k=30)
        + [unique_tweets[7]] * 20
    )


def _generate_users(rng: random.Random) -> list[dict]:
    return [
        make_user(
            user_id,
            rng.choice(_NAMES),
            screen_name=rng.choice((f"user{user_id}", "User1", "user2", None)),
            location=rng.choice((None, "", "Oslo")),
            verified=rng.choice((None, True, False)),
            profile_picture=rng.choice(
                (None, "", *(f"https://img.example.com/{n}.png" for n in range(6)))
            ),
            **{
                name: _count(rng)
                for name in ("followers_count", "friends_count", "favourites_count")
            },
        )
        for user_id in (*_USER_IDS[:-6], 900, 901)
    ]


def feed_lines(rng: random.Random) -> list[tuple]:
    """Generate rows for the ``feed_lines`` archive table, ordered by ``line_id``."""

    def generate_status(tweet_id: int, seconds: int, original=ABSENT) -> dict:
        profile = {
            "name": rng.choice(_NAMES),
            "location": rng.choice((ABSENT, None, "Oslo", "Oslo")),
        }
        profile |= {
            "followers_count": _count(rng),
            "verified": rng.choice((False,) * 20 + ("true", None)),
        }
        invalid_fields = rng.choice(
            ({},) * 30
            + ({"lang": ABSENT}, {"id": None}, {"created_at": "2020"}, {"text": 5})
        )
        record = make_status(
            tweet_id,
            _sample_author_id(rng),
            _generate_text(rng),
            seconds,
            author=profile,
            of=original,
        )
        return {
            key: value
            for key, value in (record | invalid_fields).items()
            if value is not ABSENT
        }

    lines, line_id = [], -40
    for i in range(400):
        seconds = i // 4 * 300 - rng.choice(
            (0, 0, 0, 0, 1800, 3600, 6 * 3600, 7 * 3600)
        )
        original = generate_status(
            BIG_ID + rng.choice((0, rng.randrange(290, 330))),
            seconds - rng.choice((-1, 0, 3600, 3601)),
        )
        original["retweet_count"] = _count(rng)
        embedded = rng.choice((ABSENT, None, original, original, original))
        record = generate_status(BIG_ID + rng.randrange(250, 600), seconds, embedded)
        line = rng.choice(
            (to_json_line(record),) * 40
            + ("", " \t", "[]", '{"limit": {}}', to_json_line(record)[:90])
        )
        line_id += rng.choice((1, 1, 7, 10**10))
        lines.append(
            (line_id, rng.choice(("b.jsonl", "a b/c%.jsonl", f"{i // 3}.jsonl")), line)
        )
    return lines


def _make_search_requests() -> list[dict]:
    return [
        make_search_request(9, "Modi"),
        make_search_request(3, "Modi"),
        make_search_request(4, "modi"),
        make_search_request(5, "", "Tal", "followers_count", "Ascending"),
        make_search_request(6, "a_b", "T_l", "friends_count", "ascending"),
        make_search_request(7, "a\\_b", "100\\%", "reply_count", "Ascending"),
        make_search_request(8, "Modi%😷", "", "favourites_count"),
        make_search_request(10, "a\\"),
        make_search_request(11, "line_break"),
        make_search_request(12, "nothing has this"),
        make_search_request(
            13,
            time_period_start="2020-04-25 14:48:35",
            time_period_end="2020-04-25 14:48:35",
        ),
        make_search_request(
            14,
            time_period_start="0001-01-01 00:00:00",
            time_period_end="9999-12-31 23:59:59",
        ),
        make_search_request(
            15,
            time_period_start="2020-04-26 00:00:00",
            time_period_end="2020-04-01 00:00:00",
        ),
        make_search_request(16, time_period_end="2020-04-31 00:00:00"),
        make_search_request(17, time_period_start="2020-4-1 00:00:00"),
        make_search_request(18, metric="favorite_count"),
    ]


def write_data_folder(folder: Path, **tables) -> str:
    """Write every dataset table as Parquet, using an empty table for any not provided."""
    for name, fields in TABLES.items():
        pq.write_table(
            make_arrow_table(fields, tables.get(name, [])),
            get_table_path(str(folder), name),
        )
    return str(folder)


def write_edge_case_data(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    urls = ("", *(f"https://img.example.com/{i}.png" for i in range(1, 8)))
    url_checks = [
        (rng.choice(urls), rng.choice((200, 204, 404, None)), at(rng.randrange(2)))
        for _ in range(30)
    ]
    lines = feed_lines(rng)
    return write_data_folder(
        folder,
        tweets=_tweets(rng),
        users=_generate_users(rng),
        feed_lines=rng.sample(lines, len(lines)),
        url_status=url_checks,
        search_requests=_make_search_requests(),
    )
