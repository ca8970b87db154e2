"""DuckDB reference SQL for the ``importing`` queries."""

from feedlens.plans.shared_sql import (
    CURRENT_TWEETS,
    DAY,
    HASHTAGS,
    IMPORTED_TABLES,
    IS_HIT,
    MENTIONS,
    PARSED_FEED,
    URLS,
    USER_COLUMNS,
    parsed_feed_ctes,
)
from feedlens.schemas import FEED_TEXT_KEYS

IMPORT_FEED_TWEETS = f"WITH {IMPORTED_TABLES} SELECT * FROM new_tweets"

IMPORT_FEED_USERS = f"WITH {IMPORTED_TABLES} SELECT * FROM new_users"

MERGE_FEED_TWEETS = f"""
WITH {PARSED_FEED}, {CURRENT_TWEETS},
accepted AS (
    SELECT tweet.*, origin FROM offers
    QUALIFY row_number() OVER (PARTITION BY tweet.tweet_id ORDER BY line_id DESC, origin DESC) = 1
)
SELECT * FROM accepted
UNION ALL SELECT *, 'store' FROM current_tweets ANTI JOIN accepted USING (tweet_id)"""

MERGE_FEED_USERS = f"""
WITH {PARSED_FEED},
accepted AS (
    SELECT author.* FROM offers
    QUALIFY row_number() OVER (PARTITION BY author.user_id ORDER BY line_id DESC, origin DESC) = 1
),
changed AS (FROM accepted EXCEPT FROM users)
SELECT *, if(user_id IN (SELECT user_id FROM users), 'updated', 'inserted') AS outcome FROM changed
UNION ALL SELECT *, 'unchanged' FROM users ANTI JOIN changed USING (user_id)"""

IMPORT_FEED_RESUME = f"""
WITH {IMPORTED_TABLES}
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (rejected) AS rejected_lines,
       count(*) FILTER (reason IS NULL) AS tweets_appended,
       count(*) FILTER (line_id IN (SELECT line_id FROM last_lines)) AS profiles_current
FROM checked GROUP BY file_name"""

IMPORT_FEED_STRICT = f"""
WITH {PARSED_FEED}
SELECT file_name, NOT bool_or(rejected) AS loaded,
       min(line_id) FILTER (rejected) AS first_bad_line_id,
       min(line_no) FILTER (rejected) AS first_bad_line_no,
       if(loaded, count(*) FILTER (reason IS NULL), 0) AS tweets_written,
       if(loaded, count(DISTINCT tweet.user_id), 0) AS users_written
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no FROM checked)
GROUP BY file_name"""

QUARANTINE_FEED_LINES = f"WITH {PARSED_FEED} SELECT line_id, file_name, reason, raw_line FROM checked WHERE rejected"

# Match every JSON string, trying in order: a text field set to "true" or "false", a key, a quoted literal, any other.
_STRING = r'"(?:[^"\\]|\\.)*"'
_TEXT_MEMBER = rf'"(?:{"|".join(FEED_TEXT_KEYS)})"\s*:\s*"(?:true|false)"'
UNQUOTED_LINES = rf"""(
    SELECT * REPLACE (if(
        json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{{'),
        regexp_replace(raw_line, '({_TEXT_MEMBER}|{_STRING}\s*:)|"(null|true|false)"|({_STRING})', '\1\2\3', 'g'),
        raw_line) AS raw_line)
    FROM feed_lines
)"""

IMPORT_FEED_NORMALIZED = f"""
WITH valid_as_received AS (WITH {PARSED_FEED} SELECT line_id FROM valid_lines), {parsed_feed_ctes(UNQUOTED_LINES)}
SELECT line_id, tweet.tweet_id, tweet.user_id, tweet.created_at, tweet.text, tweet.lang, tweet.retweet_count,
       tweet.retweet_id, author.name, author.location, author.description, author.followers_count, author.verified,
       author.geo_enabled, line_id NOT IN (FROM valid_as_received) AS repaired
FROM valid_lines"""

TWEET_DATABASE_TRANSFER = "SELECT * FROM tweets"

USER_DOCUMENTS_TRANSFER = f"SELECT {USER_COLUMNS.replace('created_at', 'created_at AS user_created_at')} FROM users"

COMPACT_TWEET_TABLE = f"""
WITH {CURRENT_TWEETS}
SELECT * FROM current_tweets
JOIN (SELECT tweet_id, count(*) AS copies, count(DISTINCT tweets) AS versions FROM tweets GROUP BY ALL)
USING (tweet_id)"""

BACKFILL_MISSING_ORIGINALS = f"""
WITH {PARSED_FEED},
wanted AS (
    SELECT retweet_id AS wanted_id, count(DISTINCT tweet_id) AS stored_retweets FROM tweets
    WHERE retweet_id NOT IN (SELECT tweet_id FROM tweets) GROUP BY ALL
),
copies AS (FROM offers QUALIFY row_number() OVER (PARTITION BY tweet.tweet_id ORDER BY line_id DESC, origin DESC) = 1)
SELECT wanted_id AS tweet_id, stored_retweets, line_id IS NOT NULL AS recovered, line_id,
       tweet.user_id, tweet.created_at, tweet.text, tweet.retweet_count, author.name
FROM wanted LEFT JOIN copies ON tweet.tweet_id = wanted_id"""

AUDIT_STORE_LINKS = """
SELECT 'missing_author' AS problem, user_id AS id, count(*) AS row_count
FROM tweets ANTI JOIN users USING (user_id) GROUP BY ALL
UNION ALL SELECT 'missing_original', retweet_id, count(*) FROM tweets
WHERE retweet_id NOT IN (SELECT tweet_id FROM tweets) GROUP BY ALL
UNION ALL SELECT if(count(DISTINCT tweets) > 1, 'conflicting_tweet', 'repeated_tweet'), tweet_id, count(*)
FROM tweets GROUP BY tweet_id HAVING count(*) > 1
UNION ALL SELECT 'user_without_tweets', user_id, 0 FROM users ANTI JOIN tweets USING (user_id)"""

PROFILE_FEED_KEYS = """
WITH objects AS MATERIALIZED (
    SELECT file_name, parent, json_extract(raw_line, rtrim('$.' || parent, '.')) AS found
    FROM (SELECT file_name, if(json_valid(raw_line), raw_line, 'null') AS raw_line,
                 unnest(['', 'user', 'retweeted_status', 'retweeted_status.user']) AS parent FROM feed_lines)
    WHERE json_type(found) = 'OBJECT'
),
totals AS (SELECT file_name, parent, count(*) AS total FROM objects GROUP BY ALL)
SELECT file_name, parent, key_name, count(*) AS present,
       count(*) FILTER (json_type(found, '/' || key_name) = 'NULL') AS null_values,
       any_value(total) - count(*) AS absent
FROM (SELECT *, unnest(list_distinct(json_keys(found))) AS key_name FROM objects) JOIN totals USING (file_name, parent)
GROUP BY file_name, parent, key_name"""

USER_PROFILE_HISTORY = f"""
WITH {PARSED_FEED},
entries AS (
    SELECT user_id, line_id, struct_pack(name, screen_name, location, description, verified, profile_picture) AS profile
    FROM (SELECT author.*, line_id FROM valid_lines UNION ALL SELECT *, NULL FROM users)
),
changes AS (
    FROM entries QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY line_id NULLS FIRST)
)
SELECT user_id, CAST(row_number() OVER in_order AS INTEGER) AS version, line_id AS from_line_id,
       lead(line_id) OVER in_order AS to_line_id, profile.*
FROM changes WINDOW in_order AS (PARTITION BY user_id ORDER BY line_id NULLS FIRST)"""

ORIGINAL_ENGAGEMENT_HISTORY = f"""
WITH {PARSED_FEED},
snapshots AS (
    SELECT original.*, tweet.created_at AS taken_at, line_id,
           to_timestamp(floor(epoch(tweet.created_at) / 3600) * 3600) AS hour_start
    FROM valid_lines WHERE tweet.retweet_id IS NOT NULL
),
hourly AS (
    SELECT tweet_id, hour_start, count(*) OVER (PARTITION BY tweet_id, hour_start) AS snapshots,
           quote_count, reply_count, retweet_count, favorite_count
    FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY tweet_id, hour_start ORDER BY taken_at DESC, line_id DESC) = 1
)
SELECT *, retweet_count - lag(retweet_count) OVER (PARTITION BY tweet_id ORDER BY hour_start) AS retweet_gain
FROM hourly"""

IMPORT_FEED_BY_DAY = f"""
WITH {IMPORTED_TABLES}
SELECT {DAY} AS created_date, count(*) AS total_rows, count(*) FILTER (is_new) AS added_rows,
       count(DISTINCT tweet_id) AS distinct_tweets, count(*) FILTER ({IS_HIT}) AS hits
FROM (SELECT *, false AS is_new FROM tweets UNION ALL SELECT *, true FROM feed_tweets) GROUP BY ALL"""

BUILD_TWEET_DOCUMENTS = f"""
WITH {CURRENT_TWEETS}
SELECT current_tweets.*, author, coalesce(list_sort({HASHTAGS}), []) AS hashtags,
       coalesce(list_sort({MENTIONS}), []) AS mentions, coalesce(list_sort({URLS}), []) AS urls
FROM current_tweets
LEFT JOIN (SELECT user_id, struct_pack(name, screen_name, followers_count, description) AS author FROM users)
USING (user_id)"""
