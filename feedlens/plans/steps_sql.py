"""DuckDB SQL equivalents of the queries in ``steps``."""

from feedlens.plans.importing_sql import UNQUOTED_LINES, USER_DOCUMENTS_TRANSFER
from feedlens.plans.searching_sql import (
    AUTHOR_COLUMNS,
    RESULT_COLUMNS,
    SEARCH_REQUEST_BATCH,
    ranked_hits_cte,
    results_cte,
)
from feedlens.plans.shared_sql import (
    DAY,
    IMPORTED_TABLES,
    IN_PERIOD,
    IS_HIT,
    PARSED_FEED,
    POST_FIELDS,
    RETWEET_FIELDS,
    TWEET_COLUMNS,
    descending_sql,
    explode_entities_sql,
    parse_feed_time_sql,
    collect_newest_first_sql,
)
from feedlens.schemas import METRICS

_RESULTS = f"WITH {ranked_hits_cte()}, {results_cte()}"
_TIME_TEXTS = """(
    SELECT line_id, if(json_valid(raw_line), raw_line, 'null') ->> '$.created_at' AS written FROM feed_lines
)"""

SCAN_JSONL = f"WITH {PARSED_FEED} SELECT tweet, author FROM valid_lines"

VALIDATE_RECORDS = f"""
WITH {PARSED_FEED} SELECT line_id, if(blank, 'blank', coalesce(reason, 'valid')) AS outcome FROM checked"""

PARSE_FEED_TIMES = f"SELECT line_id, written AS created_at, {parse_feed_time_sql('written')} AS instant FROM {_TIME_TEXTS}"

NORMALIZE_LITERALS = f"SELECT * FROM {UNQUOTED_LINES}"

PROJECT_TWEETS = f"WITH {PARSED_FEED} SELECT line_id, tweet.* FROM valid_lines"

PROJECT_USERS = f"WITH {PARSED_FEED} SELECT line_id, author.* FROM valid_lines"

LINK_RETWEETS = f"WITH {PARSED_FEED} SELECT line_id, tweet.tweet_id, tweet.retweet_id FROM valid_lines"

EXTRACT_ORIGINALS = f"WITH {PARSED_FEED} SELECT line_id, tweet, author FROM offers WHERE origin = 'embedded'"

LATEST_USER = f"WITH {IMPORTED_TABLES} SELECT * FROM feed_users"

SINK_USERS_UPSERT = f"""
WITH {IMPORTED_TABLES}
SELECT new_users.*, line_id FROM new_users LEFT JOIN last_lines ON author.user_id = new_users.user_id"""

SINK_TWEETS_JDBC = f"WITH {IMPORTED_TABLES} SELECT * FROM feed_tweets"

SCAN_TWEETS_JDBC = f"SELECT * FROM tweets WHERE {IS_HIT}"

SCAN_USERS = "SELECT * FROM users"

INGEST = f"""
WITH {PARSED_FEED}
SELECT tweet.*, first(author.name) OVER latest AS name, first(author.screen_name) OVER latest AS screen_name
FROM offers WINDOW latest AS (PARTITION BY author.user_id ORDER BY line_id DESC, origin DESC)
QUALIFY row_number() OVER (PARTITION BY tweet.tweet_id ORDER BY line_id DESC, origin DESC) = 1"""

PARTITION_BY_DAY = (
    f"SELECT {DAY} AS created_date, count(*) AS row_count FROM tweets GROUP BY ALL"
)

EXTRACT_ENTITIES = f"SELECT tweet_id, kind, value FROM {explode_entities_sql('tweets')}"

RENAME_USER_COLUMNS = USER_DOCUMENTS_TRANSFER

FILTER_KEYWORD = "SELECT * FROM tweets WHERE contains(text, 'Modi')"

FILTER_TIME_RANGE = f"SELECT * FROM tweets WHERE {IN_PERIOD}"

COERCE_SEARCH_TIMES = f"SELECT line_id, {parse_feed_time_sql('written')} AS created_at FROM {_TIME_TEXTS} WHERE {IN_PERIOD}"

FILTER_AUTHOR_NAME = (
    f"SELECT user_id, {AUTHOR_COLUMNS} FROM users WHERE contains(name, 'Tal')"
)

JOIN_HIT_AUTHORS = f"SELECT * FROM tweets LEFT JOIN ({FILTER_AUTHOR_NAME}) USING (user_id) WHERE {IS_HIT}"

PROJECT_RESULT = f"WITH {ranked_hits_cte()} SELECT {RESULT_COLUMNS} FROM hits"

FILL_DEFAULTS = f"""
SELECT tweet_id, user_id, created_at, coalesce(COLUMNS(['text', 'source']), ''),
       coalesce(COLUMNS(['reply_count', 'retweet_count', 'favorite_count']), 0),
       coalesce(COLUMNS(['name', 'screen_name', 'profile_picture', 'description']), ''),
       coalesce(verified, false) AS verified,
       coalesce(COLUMNS(['followers_count', 'friends_count', 'favourites_count']), 0),
       coalesce(location, '') AS location
FROM ({PROJECT_RESULT})"""

SORT_BY_METRIC = f"WITH {ranked_hits_cte()} SELECT CAST(rank AS BIGINT) AS position, tweet_id, retweet_count FROM hits"

TOP_K = f"WITH {ranked_hits_cte()} SELECT rank, {TWEET_COLUMNS}, {AUTHOR_COLUMNS} FROM hits WHERE rank <= 100"

RESULT_PAGE = f"{TOP_K} AND rank <= 15"

JOIN_RETWEETERS = """
SELECT tweet_id, user_id, retweet_id, tweets.created_at, text, name, screen_name
FROM tweets LEFT JOIN users USING (user_id)"""

AGG_RETWEETS = f"""
SELECT retweet_id, (position + 999) // 1000 AS page_no, {collect_newest_first_sql(RETWEET_FIELDS)} AS entries
FROM (
    SELECT *, row_number() OVER (PARTITION BY retweet_id ORDER BY {descending_sql("created_at, tweet_id, user_id, text")})
                  AS position
    FROM ({JOIN_RETWEETERS}) WHERE retweet_id IS NOT NULL
)
GROUP BY ALL"""

JOIN_RETWEET_LISTS = f"""{_RESULTS}
SELECT tweet_id, stored AS stored_retweets, retweets FROM hits LEFT JOIN panels USING (tweet_id)"""

DISTINCT_POSTS = f"SELECT DISTINCT user_id, {POST_FIELDS} FROM tweets"

JOIN_AUTHOR_POSTS = f"SELECT user_id, {POST_FIELDS} FROM tweets WHERE {IS_HIT}"

SORT_POSTS_BY_TIME = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY {descending_sql(POST_FIELDS)}) AS position,
       {POST_FIELDS}, count(*) OVER (PARTITION BY user_id) AS post_count
FROM ({DISTINCT_POSTS} WHERE {IS_HIT})"""

AGG_AUTHOR_POSTS = f"""
SELECT user_id, (position + 999) // 1000 AS page_no, {collect_newest_first_sql(POST_FIELDS)} AS entries
FROM ({SORT_POSTS_BY_TIME}) GROUP BY ALL"""

JOIN_POST_LISTS = f"""
SELECT rank, tweet_id, user_id, page_no, entries FROM ({TOP_K}) JOIN ({AGG_AUTHOR_POSTS}) USING (user_id)"""

EXCLUDE_CURRENT_POST = f"""
SELECT * REPLACE ([post FOR post IN entries IF post.tweet_id <> shown.tweet_id] AS entries)
FROM ({JOIN_POST_LISTS}) shown"""

RESULT_FLAGS = f"""{_RESULTS}
SELECT rank, tweet_id, coalesce(verified, false) AS verified, stored_retweets > 0 AS has_retweets FROM results"""

SEARCH_ONE_AUTHOR = f"""
WITH sought AS (FROM users WHERE contains(name, 'Tal')),
{ranked_hits_cte("followers_count DESC NULLS LAST", users="sought", join="JOIN")}, {results_cte(posts_from="tweets")}
SELECT * REPLACE (posts[:5] AS posts) FROM results"""

CACHE_TABLES = " UNION ALL ".join(
    f"""(WITH {ranked_hits_cte(f"{metric} DESC NULLS LAST")}
         SELECT '{metric}' AS metric, rank, tweet_id, {metric} AS metric_value FROM hits WHERE rank <= 15)"""
    for metric in METRICS
)

SAVED_SEARCH = SEARCH_REQUEST_BATCH
