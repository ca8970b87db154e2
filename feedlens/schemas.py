"""Table and feed schemas, declared as ordered mappings from field name to Spark SQL type."""

from collections.abc import Mapping

Fields = Mapping[str, str]


def to_schema_ddl(fields: Fields) -> str:
    """Format the fields as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def to_struct_ddl(fields: Fields) -> str:
    """Format the fields as a DDL struct type for a nested column."""
    return f"struct<{to_schema_ddl(fields)}>"


# The tweet table has no primary key. For a retweet, retweet_id is the tweet_id of the original.
TWEETS = {
    "tweet_id": "bigint",
    "user_id": "bigint",
    "created_at": "timestamp",
    "text": "string",
    "source": "string",
    "quote_count": "bigint",
    "reply_count": "bigint",
    "retweet_count": "bigint",
    "favorite_count": "bigint",
    "filter_level": "string",
    "lang": "string",
    "retweet_id": "bigint",
}

# The user table has one current profile per user_id.
USERS = {
    "user_id": "bigint",
    "name": "string",
    "screen_name": "string",
    "location": "string",
    "description": "string",
    "verified": "boolean",
    "profile_picture": "string",
    "followers_count": "bigint",
    "friends_count": "bigint",
    "listed_count": "bigint",
    "favourites_count": "bigint",
    "statuses_count": "bigint",
    "created_at": "timestamp",
    "geo_enabled": "boolean",
}

# A feed line holds one *status*: a JSON object with the FEED_TWEET keys, plus the FEED_USER keys under "user".
# A retweet embeds its original as a nested status under "retweeted_status". Other keys are ignored.
FEED_TWEET = {
    "id": "bigint",
    "created_at": "string",
    "text": "string",
    "source": "string",
    "quote_count": "bigint",
    "reply_count": "bigint",
    "retweet_count": "bigint",
    "favorite_count": "bigint",
    "filter_level": "string",
    "lang": "string",
}

FEED_USER = {
    "id": "bigint",
    "name": "string",
    "screen_name": "string",
    "location": "string",
    "description": "string",
    "verified": "boolean",
    "profile_image_url_https": "string",
    "followers_count": "bigint",
    "friends_count": "bigint",
    "listed_count": "bigint",
    "favourites_count": "bigint",
    "statuses_count": "bigint",
    "created_at": "string",
    "geo_enabled": "boolean",
}

FEED_TEXT_KEYS = tuple(
    key for key, data_type in (FEED_TWEET | FEED_USER).items() if data_type == "string"
)

# Partition column for large tweet tables: the UTC date of ``created_at``.
DAY_COLUMN = "created_date"

DOCUMENT_AUTHOR = {
    name: USERS[name]
    for name in ("name", "screen_name", "followers_count", "description")
}
TWEET_DOCUMENTS = (
    TWEETS
    | {"author": to_struct_ddl(DOCUMENT_AUTHOR)}
    | dict.fromkeys(("hashtags", "mentions", "urls"), "array<string>")
)

FEED_LINES = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}

URL_STATUS = {"url": "string", "status": "int", "checked_at": "timestamp"}

SEARCH_FORM = {
    "time_period_start": "string",
    "time_period_end": "string",
    "keyword": "string",
    "username": "string",
    "param_name": "string",
    "sort_order": "string",
}
SEARCH_REQUESTS = {"request_id": "bigint"} | SEARCH_FORM

# The columns that a search can sort by.
TWEET_METRICS = ("retweet_count", "reply_count")
AUTHOR_METRICS = ("followers_count", "favourites_count", "friends_count")
METRICS = TWEET_METRICS + AUTHOR_METRICS
