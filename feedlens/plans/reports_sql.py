"""DuckDB reference SQL for the ``reports`` queries."""

from feedlens.plans.shared_sql import (
    AVATARS,
    CURRENT_TWEETS,
    DAY,
    HASHTAGS,
    IS_HIT,
    POST_FIELDS,
    RETWEET_FIELDS,
    descending_sql,
    collect_newest_first_sql,
)

TOP_USERS = """
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, user_id) AS INTEGER) AS rank,
       user_id, name, screen_name, verified, metric_value
FROM users UNPIVOT (metric_value FOR metric IN (followers_count, favourites_count, friends_count))
QUALIFY rank <= 10"""

TOP_TWEETS = f"""
WITH {CURRENT_TWEETS}
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, tweet_id) AS INTEGER) AS rank,
       tweet_id, user_id, t.created_at, text, name, screen_name, metric_value
FROM (FROM current_tweets UNPIVOT (metric_value FOR metric IN (retweet_count, reply_count))) t
LEFT JOIN users USING (user_id)
WHERE retweet_id IS NULL QUALIFY rank <= 10"""

TRENDING_HASHTAGS = f"""
WITH daily AS (
    SELECT day, hashtag, count(DISTINCT user_id) AS authors
    FROM (SELECT {DAY} AS day, unnest({HASHTAGS}) AS hashtag, user_id FROM tweets) GROUP BY ALL
),
rises AS (
    SELECT today.*, coalesce(earlier.authors, 0) AS previous_authors, today.authors - previous_authors AS rise
    FROM daily today LEFT JOIN daily earlier ON earlier.hashtag = today.hashtag AND earlier.day = today.day - 1
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, hashtag) AS INTEGER) AS rank,
       hashtag, authors, previous_authors, rise
FROM rises WHERE rise > 0 QUALIFY rank <= 10"""

RELATED_HASHTAGS = f"""
WITH {CURRENT_TWEETS},
tagged AS (
    SELECT *, count(*) OVER (PARTITION BY hashtag) AS uses
    FROM (SELECT tweet_id, unnest({HASHTAGS}) AS hashtag FROM current_tweets WHERE retweet_id IS NULL)
),
pairs AS (
    SELECT one.hashtag, one.uses, other.hashtag AS related, count(*) AS together
    FROM tagged one JOIN tagged other USING (tweet_id) WHERE one.hashtag <> other.hashtag GROUP BY ALL
)
SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY together DESC, related) AS INTEGER) AS rank,
       related, together, together / uses AS share
FROM pairs QUALIFY rank <= 5"""

DAILY_STORE_METRICS = f"""
WITH {CURRENT_TWEETS}
SELECT CASE grouping(day, lang) WHEN 0 THEN 'lang' WHEN 1 THEN 'day' ELSE 'all' END AS level, day, lang,
       count(*) AS tweet_count, count(retweet_id) AS retweets, count(DISTINCT user_id) AS authors,
       count(DISTINCT user_id) FILTER (verified) AS verified_authors,
       CAST(coalesce(sum(favorite_count) FILTER (retweet_id IS NULL), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(reply_count) FILTER (retweet_id IS NULL), 0) AS BIGINT) AS replies
FROM (SELECT * REPLACE (coalesce(lang, 'und') AS lang), {DAY} AS day FROM current_tweets)
LEFT JOIN (SELECT user_id, verified FROM users) USING (user_id)
GROUP BY ROLLUP (day, lang)"""

USER_ACTIVITY_SUMMARY = f"""
WITH {CURRENT_TWEETS},
posted AS (
    SELECT user_id, count(*) - count(retweet_id) AS originals, count(retweet_id) AS retweets_made,
           sum(favorite_count) FILTER (retweet_id IS NULL) AS likes, count(DISTINCT {DAY}) AS active_days,
           min(created_at) AS first_at, max(created_at) AS last_at
    FROM current_tweets GROUP BY user_id
),
received AS (
    SELECT original.user_id, count(*) AS retweets_received
    FROM current_tweets made JOIN current_tweets original ON made.retweet_id = original.tweet_id GROUP BY ALL
),
languages AS (
    SELECT user_id, lang AS main_lang FROM current_tweets WHERE lang IS NOT NULL GROUP BY user_id, lang
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, lang) = 1
)
SELECT user_id, users.user_id IS NOT NULL AS has_profile, name, coalesce(originals, 0) AS originals,
       coalesce(retweets_made, 0) AS retweets_made, coalesce(retweets_received, 0) AS retweets_received,
       CAST(coalesce(likes, 0) AS BIGINT) AS likes, coalesce(active_days, 0) AS active_days,
       first_at, last_at, main_lang
FROM users
FULL JOIN (FROM posted LEFT JOIN received USING (user_id) LEFT JOIN languages USING (user_id)) USING (user_id)"""

RETWEET_SPREAD = f"""
WITH {CURRENT_TWEETS},
delays AS (
    SELECT original.tweet_id, original.user_id, original.retweet_count, followers_count,
           row_number() OVER (PARTITION BY original.tweet_id, made.user_id) = 1 AS is_first,
           CAST(floor((epoch_us(made.created_at) - epoch_us(original.created_at)) / 1e6) AS BIGINT) AS delay
    FROM current_tweets original JOIN current_tweets made ON made.retweet_id = original.tweet_id
    LEFT JOIN users ON users.user_id = made.user_id
    WHERE original.retweet_id IS NULL
)
SELECT tweet_id, user_id, retweet_count, count(*) AS stored_retweets, count(*) FILTER (is_first) AS retweeters,
       CAST(coalesce(sum(followers_count) FILTER (is_first), 0) AS BIGINT) AS audience, min(delay) AS first_delay_s,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS half_delay_s, count(*) FILTER (delay <= 3600) AS first_hour
FROM delays GROUP BY tweet_id, user_id, retweet_count"""

RETWEET_LISTS = f"""
SELECT retweet_id,
       row_number() OVER (PARTITION BY retweet_id ORDER BY {descending_sql("t.created_at, tweet_id, user_id, text")})
           AS position,
       tweet_id, user_id, t.created_at, text, name, screen_name, count(*) OVER (PARTITION BY retweet_id) AS list_size
FROM tweets t LEFT JOIN users USING (user_id) WHERE retweet_id IS NOT NULL"""

RECENT_RETWEETS = f"""
WITH {CURRENT_TWEETS},
panels AS (
    SELECT retweet_id AS tweet_id, count(*) AS stored, ({collect_newest_first_sql(RETWEET_FIELDS)})[:5] AS newest
    FROM current_tweets LEFT JOIN (SELECT user_id, name FROM users) USING (user_id) GROUP BY retweet_id
)
SELECT tweet_id, stored IS NOT NULL AS has_retweets, coalesce(stored, 0) AS stored_retweets,
       coalesce(newest, []) AS retweets
FROM current_tweets LEFT JOIN panels USING (tweet_id) WHERE retweet_id IS NULL"""

AUTHOR_TIMELINES = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY {descending_sql(POST_FIELDS)}) AS position,
       {POST_FIELDS}, count(*) OVER (PARTITION BY user_id) AS post_count
FROM (SELECT DISTINCT user_id, {POST_FIELDS} FROM tweets)"""

HIT_OTHER_POSTS = f"""
WITH {CURRENT_TWEETS},
authors AS (
    SELECT user_id, count(*) - 1 AS other_count, ({collect_newest_first_sql(POST_FIELDS)})[:6] AS posts
    FROM current_tweets GROUP BY user_id
)
SELECT tweet_id, user_id, other_count, ([post FOR post IN posts IF post.tweet_id <> hit.tweet_id])[:5] AS other_posts
FROM current_tweets hit JOIN authors USING (user_id) WHERE {IS_HIT}"""

RESOLVE_AVATARS = f"WITH {AVATARS} SELECT * FROM avatars"
