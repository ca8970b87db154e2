"""DuckDB reference SQL for the exact values that ``estimates`` approximates. Results match on small tables."""

from feedlens.plans.shared_sql import (
    DAY,
    HASHTAGS,
    RETWEET_LINKS,
    SEARCHES,
    explode_entities_sql,
    matches,
)

EXACT_HIT_COUNTS = f"""
WITH {SEARCHES}
SELECT request_id, keyword, count(tweet_id) AS hits_estimate
FROM requests LEFT JOIN tweets ON created_at BETWEEN since AND until AND {matches("text", "keyword")} GROUP BY ALL"""

EXACT_HASHTAG_AUTHORS = f"""
WITH uses AS (SELECT unnest({HASHTAGS}) AS hashtag, {DAY} AS day, user_id FROM tweets)
SELECT *, (SELECT count(DISTINCT user_id) FROM uses
           WHERE hashtag = daily.hashtag AND day BETWEEN daily.day - 6 AND daily.day) AS authors_week
FROM (
    SELECT hashtag, day, count(*) AS row_count, count(DISTINCT user_id) AS authors_day FROM uses GROUP BY ALL
) daily"""

EXACT_METRIC_QUANTILES = """
WITH measured AS (
    SELECT metric, value FROM tweets UNPIVOT INCLUDE NULLS (value FOR metric IN (retweet_count, reply_count))
    WHERE retweet_id IS NULL
    UNION ALL SELECT metric, value
    FROM users UNPIVOT INCLUDE NULLS (value FOR metric IN (followers_count, favourites_count, friends_count))
),
sorted AS (SELECT metric, count(value) AS value_count, list_sort(list(value)) AS in_order FROM measured GROUP BY ALL)
SELECT metric, permille, value_count, in_order[(value_count * permille + 999) // 1000] AS estimate
FROM (SELECT *, unnest([250, 500, 750, 900, 990, 999]) AS permille FROM sorted)"""

EXACT_FREQUENT_ENTITIES = f"""
SELECT kind, value, count(*) AS uses_estimate, CAST(sum(count(*)) OVER (PARTITION BY kind) AS BIGINT) AS kind_total
FROM {explode_entities_sql("tweets")} GROUP BY kind, value QUALIFY uses_estimate * 200 >= kind_total"""

EXACT_AUDIENCE_OVERLAP = f"""
WITH {RETWEET_LINKS},
leaders AS (
    SELECT author_id, list(DISTINCT retweeter_id) AS audience FROM links
    GROUP BY author_id ORDER BY count(*) DESC, author_id LIMIT 50
)
SELECT a.author_id AS author_a, b.author_id AS author_b, len(a.audience) AS audience_a, len(b.audience) AS audience_b,
       len(list_intersect(a.audience, b.audience)) AS shared
FROM leaders a JOIN leaders b ON a.author_id < b.author_id"""
