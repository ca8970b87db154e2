"""DuckDB batch queries that compute the same final results as the queries in ``streams``."""

from feedlens.plans.shared_sql import (
    HASHTAGS,
    IMPORTED_TABLES,
    PARSED_FEED,
    RETWEET_FIELDS,
    SEARCHES,
    matches,
    collect_newest_first_sql,
)

_FIRST_LINES = f"""{PARSED_FEED},
first_lines AS (
    SELECT tweet.*, line_id, author.name FROM valid_lines
    QUALIFY row_number() OVER (PARTITION BY tweet.tweet_id ORDER BY line_id) = 1
)"""

STREAM_TWEETS = f"WITH {_FIRST_LINES} SELECT * EXCLUDE (line_id, name) FROM first_lines"

STREAM_USERS = f"""
WITH {IMPORTED_TABLES}
SELECT new_users.*, line_id AS last_line_id, coalesce(lines_seen, 0) AS lines_seen
FROM new_users LEFT JOIN last_lines ON author.user_id = new_users.user_id"""

STREAM_LATE_LINES = f"""
WITH {PARSED_FEED}
SELECT *, CAST(epoch(newest_seen) - epoch(created_at) AS BIGINT) AS seconds_behind
FROM (
    SELECT line_id, file_name, tweet.tweet_id, tweet.created_at,
           max(tweet.created_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM valid_lines
)
WHERE seconds_behind > 6 * 3600"""

STREAM_STANDING_SEARCHES = f"""
WITH {_FIRST_LINES}, {SEARCHES}
SELECT request_id, tweet_id, line_id, user_id, name, created_at
FROM searches JOIN first_lines ON created_at BETWEEN since AND until
WHERE {matches("text", "keyword")} AND (username = '' OR {matches("name", "username")})"""

STREAM_RISING_TWEETS = f"""
WITH {PARSED_FEED},
newcomers AS (
    FROM valid_lines
    WHERE tweet.retweet_id IS NOT NULL AND epoch(tweet.created_at) - epoch(original.created_at) BETWEEN 0 AND 3600
    QUALIFY row_number() OVER (PARTITION BY tweet.retweet_id, tweet.user_id ORDER BY line_id) = 1
)
SELECT original.tweet_id, original.user_id, original.created_at, original.text,
       line_id AS alert_line_id, tweet.created_at AS alert_at
FROM newcomers QUALIFY row_number() OVER (PARTITION BY tweet.retweet_id ORDER BY line_id) = 3"""

STREAM_RECENT_RETWEETS = f"""
WITH {_FIRST_LINES}
SELECT retweet_id, count(*) AS stored_retweets, ({collect_newest_first_sql(RETWEET_FIELDS)})[:5] AS retweets
FROM first_lines WHERE retweet_id IS NOT NULL GROUP BY retweet_id"""

STREAM_TOP_TWEETS = f"""
WITH {PARSED_FEED},
shown AS (
    SELECT tweet.*, author.name, line_id FROM valid_lines WHERE tweet.retweet_id IS NULL
    UNION ALL SELECT original.*, original_author.name, line_id FROM valid_lines WHERE tweet.retweet_id IS NOT NULL
),
latest AS (
    SELECT tweet_id, user_id, name, text, retweet_count, line_id AS last_line_id,
           count(*) OVER (PARTITION BY tweet_id) AS sightings
    FROM shown QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY line_id DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY retweet_count DESC, tweet_id) AS INTEGER) AS rank, *
FROM latest WHERE retweet_count IS NOT NULL QUALIFY rank <= 10"""

STREAM_HASHTAG_WINDOWS = f"""
WITH {_FIRST_LINES},
tagged AS (SELECT user_id, created_at, unnest({HASHTAGS}) AS hashtag FROM first_lines)
SELECT to_timestamp(opens) AS window_start, to_timestamp(opens + 3600) AS window_end, hashtag,
       count(*) AS tweet_count, count(DISTINCT user_id) AS authors
FROM (SELECT *, (floor(epoch(created_at) / 900) - unnest([0, 1, 2, 3])) * 900 AS opens FROM tagged)
GROUP BY opens, hashtag"""

STREAM_AUTHOR_SESSIONS = f"""
WITH {_FIRST_LINES},
paused AS (
    SELECT *, epoch(created_at) - epoch(lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)) AS pause
    FROM first_lines
)
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) AS tweet_count, count(retweet_id) AS retweets
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY created_at) AS burst FROM paused)
GROUP BY user_id, burst"""
