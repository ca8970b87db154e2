"""DuckDB reference SQL for the ``indexing`` queries."""

from feedlens.plans.shared_sql import (
    CURRENT_TWEETS,
    DAY,
    IMPORTED_TABLES,
    RETWEET_FIELDS,
    SEARCHES,
    descending_sql,
    explode_entities_sql,
    collect_newest_first_sql,
    tokenize_sql,
)

BUILD_ENTITY_INDEX = (
    f"SELECT DISTINCT tweet_id, kind, value FROM {explode_entities_sql('tweets')}"
)

UPDATE_ENTITY_INDEX = f"""
WITH {IMPORTED_TABLES},
indexed AS (SELECT *, true AS was_stored FROM tweets UNION ALL SELECT *, false FROM feed_tweets)
SELECT kind, value, count(DISTINCT tweet_id) AS tweet_count,
       tweet_count - count(DISTINCT tweet_id) FILTER (was_stored) AS added,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM {explode_entities_sql("indexed")} GROUP BY kind, value"""

BUILD_WORD_INDEX = f"""
WITH {CURRENT_TWEETS},
postings AS (
    SELECT word, day, tweet_id, count(*) AS uses, row_number() OVER (PARTITION BY word, day ORDER BY tweet_id) AS place
    FROM (SELECT tweet_id, {DAY} AS day, unnest({tokenize_sql("text")}) AS word FROM current_tweets)
    GROUP BY word, day, tweet_id
)
SELECT word, day, CAST((place + 999) // 1000 AS INTEGER) AS block_no, CAST(sum(uses) AS BIGINT) AS occurrences,
       list_sort(list(tweet_id)) AS tweet_ids
FROM postings GROUP BY ALL"""

BUILD_USERNAME_INDEX = f"""
WITH terms AS (
    SELECT user_id, followers_count, unnest({tokenize_sql("name")}) AS term FROM users
    UNION ALL SELECT user_id, followers_count, unnest({tokenize_sql("screen_name")}) FROM users
),
prefixes AS (SELECT DISTINCT user_id, followers_count, left(term, unnest([1, 2, 3, 4])) AS prefix FROM terms)
SELECT prefix, count(*) AS user_count,
       list(user_id ORDER BY followers_count DESC NULLS LAST, user_id)[:10] AS top_user_ids
FROM prefixes GROUP BY prefix"""

PARTITION_TWEETS_BY_DAY = f"""
SELECT *, {DAY} AS created_date FROM tweets
WHERE created_at BETWEEN TIMESTAMPTZ '2020-04-18 06:30:00+00' AND TIMESTAMPTZ '2020-04-25 14:48:35+00'"""

_KEYWORDS = f"""{SEARCHES},
keywords AS (SELECT min(request_id) AS request_id, keyword AS text, since, until FROM requests GROUP BY ALL)"""

SEARCH_THROUGH_WORD_INDEX = f"""
WITH {CURRENT_TWEETS}, {_KEYWORDS}
SELECT request_id, tweet_id, user_id, created_at, text, retweet_count, retweet_id
FROM (SELECT request_id, since, until, {tokenize_sql("text")} AS terms FROM keywords)
JOIN (SELECT *, {tokenize_sql("text")} AS words FROM current_tweets) ON created_at BETWEEN since AND until
WHERE len(terms) > 0 AND list_has_all(words, terms)"""

SEARCH_THROUGH_ENTITY_INDEX = f"""
WITH {_KEYWORDS}
SELECT request_id, kind, value, tweet_id, user_id, held.created_at, held.text, retweet_count, name, screen_name
FROM {explode_entities_sql("keywords")} JOIN {explode_entities_sql("tweets")} held USING (kind, value) LEFT JOIN users USING (user_id)
WHERE held.created_at BETWEEN since AND until"""

SEARCH_BY_OWN_TERMS = f"""
WITH {CURRENT_TWEETS}, {SEARCHES},
corpus AS (SELECT *, {tokenize_sql("text")} AS words FROM current_tweets WHERE retweet_id IS NULL AND len(words) > 0),
postings AS (
    SELECT tweet_id, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT tweet_id, unnest(words) AS word FROM corpus) GROUP BY tweet_id, word
),
names AS (
    SELECT user_id, ' ' || array_to_string({tokenize_sql("concat_ws(' ', name, screen_name)")}, ' ') AS known_as FROM users
),
terms AS (
    SELECT *, {tokenize_sql("username")} AS typed, unnest(list_distinct({tokenize_sql("keyword")})) AS word FROM requests
),
scored AS (
    SELECT request_id, tweet_id, user_id, created_at, text,
           sum(ln(1 + (size - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))) AS score
    FROM terms JOIN postings USING (word) JOIN corpus USING (tweet_id) LEFT JOIN names USING (user_id),
         (SELECT count(*) AS size, avg(len(words)) AS mean FROM corpus)
    WHERE created_at BETWEEN since AND until
      AND len([part FOR part IN typed IF contains(known_as, ' ' || part)]) = len(typed)
    GROUP BY ALL
)
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, tweet_id) AS INTEGER) AS rank,
       * EXCLUDE (request_id)
FROM scored QUALIFY rank <= 100"""

UPDATE_RETWEET_PAGES = f"""
WITH {IMPORTED_TABLES}
SELECT retweet_id, page_no, list_size, {collect_newest_first_sql(RETWEET_FIELDS)} AS retweets
FROM (
    SELECT *, (row_number() OVER (PARTITION BY retweet_id ORDER BY {descending_sql(RETWEET_FIELDS)}) + 4) // 5 AS page_no,
           count(*) OVER (PARTITION BY retweet_id) AS list_size
    FROM new_tweets LEFT JOIN (SELECT user_id, name FROM new_users) USING (user_id) WHERE retweet_id IS NOT NULL
)
GROUP BY retweet_id, page_no, list_size"""
