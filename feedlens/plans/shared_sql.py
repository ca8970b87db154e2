"""DuckDB SQL fragments shared by the ``_sql`` modules. Each table is exposed as a view of the same name."""

from feedlens.schemas import TWEETS, USERS

TWEET_COLUMNS = ", ".join(TWEETS)
USER_COLUMNS = ", ".join(USERS)

IN_PERIOD = "created_at BETWEEN TIMESTAMPTZ '2010-03-22 11:49:18+00' AND TIMESTAMPTZ '2020-04-25 14:48:35+00'"
IS_HIT = f"contains(text, 'Modi') AND {IN_PERIOD}"
DAY = "CAST(created_at AT TIME ZONE 'UTC' AS DATE)"

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}_"


def tokenize_sql(text: str) -> str:
    """Build an expression that tokenizes ``text`` into a list of lowercase words."""
    return f"[lower(found) FOR found IN regexp_extract_all({text}, '[{_WORD_CHARACTERS}]+')]"


def _prefixed_tokens_sql(prefix: str, char_class: str) -> str:
    pattern = f"(?:^|[^{_WORD_CHARACTERS}]){prefix}([{char_class}]+)"
    return f"list_distinct([lower(found) FOR found IN regexp_extract_all(text, '{pattern}', 1)])"


HASHTAGS = _prefixed_tokens_sql("#", _WORD_CHARACTERS)
MENTIONS = _prefixed_tokens_sql("@", "A-Za-z0-9_")
URLS = r"list_distinct(regexp_extract_all(text, 'https?://[^ \t\n\v\f\r]+'))"


def explode_entities_sql(table: str) -> str:
    """Build a subquery that explodes ``table`` into one row per entity (``kind``, ``value``) in each row's text."""
    entity_exprs = {"hashtag": HASHTAGS, "mention": MENTIONS, "url": URLS}
    selects = (
        f"SELECT *, '{kind}' AS kind, unnest({expr}) AS value FROM {table}"
        for kind, expr in entity_exprs.items()
    )
    return f"({' UNION ALL '.join(selects)})"


def descending_sql(columns: str) -> str:
    """Build a descending, nulls-last ORDER BY list from comma-separated columns."""
    return ", ".join(
        f"{column.strip()} DESC NULLS LAST" for column in columns.split(",")
    )


def ascending_sql(columns: str) -> str:
    """Build an ascending, nulls-first ORDER BY list from comma-separated columns."""
    return ", ".join(f"{column.strip()} NULLS FIRST" for column in columns.split(","))


def collect_newest_first_sql(fields: str) -> str:
    """Build an aggregate that collects ``fields`` into a list of structs, sorted descending by those fields."""
    return f"list(struct_pack({fields}) ORDER BY {descending_sql(fields)})"


RETWEET_FIELDS = "created_at, tweet_id, name, text"
POST_FIELDS = "created_at, tweet_id, favorite_count, reply_count, retweet_count, text"

CURRENT_TWEETS = f"""
current_tweets AS (
    SELECT * FROM tweets
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY {descending_sql("retweet_count, " + TWEET_COLUMNS)}) = 1
)"""

RETWEET_LINKS = f"""{CURRENT_TWEETS},
links AS (
    SELECT made.user_id AS retweeter_id, original.user_id AS author_id, made.retweet_id, made.created_at
    FROM current_tweets made JOIN current_tweets original ON made.retweet_id = original.tweet_id
    WHERE made.user_id <> original.user_id
)"""


def parse_feed_time_sql(text: str) -> str:
    """Build an expression that parses a feed timestamp string, yielding null if it is invalid."""
    pattern = r"[A-Za-z]{3} [A-Z][a-z]{2} \d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d\d[0-5]\d \d{4}"
    return f"if(regexp_full_match({text}, '{pattern}'), try_strptime(substr({text}, 5), '%b %d %H:%M:%S %z %Y'), NULL)"


_PATH_OVERRIDES = {
    "tweet_id": "id",
    "user_id": "user.id",
    "profile_picture": "user.profile_image_url_https",
}
_TWEET_PATHS = {
    name: _PATH_OVERRIDES.get(name, name) for name in TWEETS if name != "retweet_id"
}
_USER_PATHS = {name: _PATH_OVERRIDES.get(name, f"user.{name}") for name in USERS}
_FIELD_TYPES = {
    path: (TWEETS | USERS)[name]
    for name, path in [*_TWEET_PATHS.items(), *_USER_PATHS.items()]
}
_OPTIONAL_PATHS = ("user.location", "user.description")


def _element_at_path_sql(list_column: str, path: str) -> str:
    return f"{list_column}[{list(_FIELD_TYPES).index(path) + 1}]"


def _typed_value_sql(path: str) -> str:
    text = _element_at_path_sql("texts", path)
    if path in _OPTIONAL_PATHS:
        return f"if({_element_at_path_sql('types', path)} IS NULL, '', {text})"
    return (
        parse_feed_time_sql(text)
        if _FIELD_TYPES[path] == "timestamp"
        else f"TRY_CAST({text} AS {_FIELD_TYPES[path]})"
    )


def _has_valid_type_sql(path: str) -> str:
    allowed_types = {
        "bigint": "'BIGINT', 'UBIGINT'",
        "string": "'VARCHAR'",
        "boolean": "'BOOLEAN'",
    }[_FIELD_TYPES[path]]
    json_type = f"coalesce({_element_at_path_sql('types', path)}, 'NULL')"
    has_value = (
        f"({json_type} IN ({allowed_types}) AND {_typed_value_sql(path)} IS NOT NULL)"
    )
    return (
        has_value
        if path in ("id", "user.id")
        else f"({has_value} OR {json_type} = 'NULL')"
    )


def parsed_feed_ctes(lines_table: str = "feed_lines") -> str:
    """Build the CTEs ``checked`` (all lines), ``valid_lines`` and ``offers`` (their top-level and embedded statuses)."""
    tweet_fields = ", ".join(
        f"{name} := {_typed_value_sql(path)}" for name, path in _TWEET_PATHS.items()
    )
    author_fields = ", ".join(
        f"{name} := {_typed_value_sql(path)}" for name, path in _USER_PATHS.items()
    )
    has_required_keys = " AND ".join(
        f"{_element_at_path_sql('types', path)} IS NOT NULL"
        for path in _FIELD_TYPES
        if path not in _OPTIONAL_PATHS
    )
    has_valid_types = " AND ".join(
        _has_valid_type_sql(path)
        for path in _FIELD_TYPES
        if _FIELD_TYPES[path] != "timestamp"
    )
    paths = [f"$.{path}" for path in _FIELD_TYPES]
    return f"""
documents AS MATERIALIZED (SELECT *, if(json_valid(raw_line), raw_line, 'null') AS document FROM {lines_table}),
members AS MATERIALIZED (
    SELECT line_id, file_name, raw_line, origin, json_type(status) AS kind,
           json_type(status, {paths}) AS types, json_extract_string(status, {paths}) AS texts
    FROM (SELECT *, 'line' AS origin, CAST(document AS JSON) AS status FROM documents
          UNION ALL SELECT *, 'embedded', json_extract(document, '$.retweeted_status') FROM documents)
),
statuses AS MATERIALIZED (
    SELECT line_id, file_name, raw_line, origin, struct_pack({tweet_fields}) AS tweet, struct_pack({author_fields}) AS author,
           CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN NOT ({has_required_keys}) THEN 'missing_key'
                WHEN {_typed_value_sql("created_at")} IS NULL OR {_typed_value_sql("user.created_at")} IS NULL THEN 'bad_time'
                WHEN NOT ({has_valid_types}) THEN 'bad_value' END AS reason
    FROM members
),
checked AS (
    SELECT *, trim(raw_line, ' ' || chr(9)) = '' AS blank, reason IS NOT NULL AND NOT blank AS rejected
    FROM statuses WHERE origin = 'line'
),
valid_lines AS (
    SELECT own.line_id, own.file_name, own.author,
           struct_insert(own.tweet, retweet_id := inside.tweet.tweet_id) AS tweet,
           struct_insert(inside.tweet, retweet_id := CAST(NULL AS BIGINT)) AS original,
           inside.author AS original_author
    FROM checked own
    LEFT JOIN (FROM statuses WHERE origin = 'embedded' AND reason IS NULL) inside USING (line_id)
    WHERE own.reason IS NULL
),
offers AS (
    SELECT line_id, 'line' AS origin, tweet, author FROM valid_lines
    UNION ALL SELECT line_id, 'embedded', original, original_author FROM valid_lines WHERE tweet.retweet_id IS NOT NULL
)"""


PARSED_FEED = parsed_feed_ctes()

IMPORTED_TABLES = f"""{PARSED_FEED},
feed_tweets AS (SELECT tweet.* FROM valid_lines),
last_lines AS (
    SELECT *, count(*) OVER (PARTITION BY author.user_id) AS lines_seen FROM valid_lines
    QUALIFY row_number() OVER (PARTITION BY author.user_id ORDER BY line_id DESC) = 1
),
feed_users AS (SELECT author.* FROM last_lines),
new_tweets AS (FROM tweets UNION ALL FROM feed_tweets),
new_users AS (FROM feed_users UNION ALL FROM users ANTI JOIN feed_users USING (user_id))"""


def matches(text: str, pattern: str) -> str:
    """Build a LIKE predicate that matches a search pattern anywhere in ``text``."""
    escaped_pattern = rf"if(regexp_full_match({pattern}, '(?s)(\\.|[^\\])*'), {pattern}, {pattern} || '\')"
    return rf"({text} LIKE '%' || {escaped_pattern} || '%' ESCAPE '\')"


def _parse_bound_sql(text: str) -> str:
    timestamp = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"if(strftime({timestamp}, '%Y-%m-%d %H:%M:%S') = {text}, {timestamp} AT TIME ZONE 'UTC', NULL)"


SEARCHES = f"""
requests AS (
    SELECT *, min(request_id) OVER (
               PARTITION BY time_period_start, time_period_end, keyword, username, param_name, sort_order) AS search_id
    FROM (SELECT *, {_parse_bound_sql("time_period_start")} AS since, {_parse_bound_sql("time_period_end")} AS until FROM search_requests)
    WHERE since IS NOT NULL AND until IS NOT NULL
      AND param_name IN ('retweet_count', 'reply_count', 'followers_count', 'favourites_count', 'friends_count')
),
searches AS (FROM requests WHERE request_id = search_id)"""

AVATARS = """
picture_checks AS (
    SELECT url, checked_at, bool_or(status = 200) AS answered
    FROM (FROM url_status QUALIFY checked_at = max(checked_at) OVER (PARTITION BY url))
    WHERE url <> '' GROUP BY ALL
),
avatars AS (
    SELECT user_id,
           CASE WHEN coalesce(profile_picture, '') = '' THEN 'none' WHEN url IS NULL THEN 'unchecked'
                WHEN answered THEN 'ok' ELSE 'broken' END AS state,
           if(answered, profile_picture, 'https://img.example.com/default.png') AS avatar,
           checked_at
    FROM users LEFT JOIN picture_checks ON url = profile_picture
)"""
