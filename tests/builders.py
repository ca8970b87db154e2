"""Builders for test rows and feed lines. All names, texts and addresses are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.schemas import FEED_LINES, SEARCH_REQUESTS, TWEETS, USERS

START = datetime(2020, 4, 25, 10, tzinfo=timezone.utc)
BIG_ID = 2**53 + 1
ABSENT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def at(seconds: float = 0) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(fields, records) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()})
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(fields, row)) for row in records],
        schema,
    )


def make_df(spark, fields, records) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(fields, records))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    collected = [
        tuple(row.values())
        for row in collect_records(df.selectExpr(*columns) if columns else df)
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows decoded by file scans after Parquet data skipping. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def tweet(tweet_id, user_id=1, text="hello", seconds=0, **overrides) -> dict:
    counters = dict.fromkeys(
        ("quote_count", "reply_count", "retweet_count", "favorite_count"), 0
    )
    row = {
        "tweet_id": tweet_id,
        "user_id": user_id,
        "created_at": at(seconds),
        "text": text,
        "source": "web",
    }
    return (
        row
        | counters
        | {"filter_level": "low", "lang": "en", "retweet_id": None}
        | overrides
    )


def make_user(user_id, name="Ann", **overrides) -> dict:
    row = {
        "user_id": user_id,
        "name": name,
        "screen_name": f"user{user_id}",
        "location": "Oslo",
        "description": "hi",
    }
    row |= {
        "verified": False,
        "profile_picture": f"https://img.example.com/{user_id}.png",
    }
    row |= {name: 1 for name in USERS if name.endswith("_count")}
    return row | {"created_at": at(-86400), "geo_enabled": True} | overrides


def make_search_request(
    request_id,
    keyword="",
    username="",
    metric="retweet_count",
    order="Descending",
    **overrides,
) -> dict:
    time_range = {
        "time_period_start": "2010-01-01 00:00:00",
        "time_period_end": "2030-01-01 00:00:00",
    }
    search_params = {
        "keyword": keyword,
        "username": username,
        "param_name": metric,
        "sort_order": order,
    }
    return {"request_id": request_id} | time_range | search_params | overrides


def make_tweets_df(spark, tweets) -> DataFrame:
    return make_df(spark, TWEETS, tweets)


def make_users_df(spark, users) -> DataFrame:
    return make_df(spark, USERS, users)


def make_requests_df(spark, requests) -> DataFrame:
    return make_df(spark, SEARCH_REQUESTS, requests)


def _format_feed_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%a %b %d %H:%M:%S %z %Y")


def _drop_absent_keys(record: dict) -> dict:
    return {key: value for key, value in record.items() if value is not ABSENT}


def make_status(
    tweet_id, user_id=1, text="hello", seconds=0, *, author=None, of=ABSENT, **overrides
) -> dict:
    """Build a feed record. ``author`` overrides user fields, ``of`` is the retweeted status, ``ABSENT`` drops a key."""
    profile = make_user(user_id)
    profile |= {"id": user_id, "profile_image_url_https": profile["profile_picture"]}
    profile |= {
        "created_at": _format_feed_timestamp(profile["created_at"]),
        "user_id": ABSENT,
        "profile_picture": ABSENT,
    }
    record = tweet(ABSENT, ABSENT, text, retweet_id=ABSENT) | {
        "id": tweet_id,
        "created_at": _format_feed_timestamp(at(seconds)),
    }
    return _drop_absent_keys(
        record
        | {"user": _drop_absent_keys(profile | (author or {})), "retweeted_status": of}
        | overrides
    )


def to_json_line(line) -> str:
    return line if isinstance(line, str) else json.dumps(line)


def make_feed_lines_df(spark, lines) -> DataFrame:
    return make_df(
        spark,
        FEED_LINES,
        [
            (line_number, "feed.jsonl", to_json_line(line))
            for line_number, line in enumerate(lines, 1)
        ],
    )


def write_lines(path: Path, lines) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(to_json_line(line) + "\n" for line in lines), encoding="utf-8"
    )
