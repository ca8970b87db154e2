"""DuckDB SQL equivalents of the queries in ``searching``."""

from feedlens.plans.shared_sql import (
    AVATARS,
    CURRENT_TWEETS,
    DAY,
    HASHTAGS,
    IMPORTED_TABLES,
    IN_PERIOD,
    IS_HIT,
    MENTIONS,
    POST_FIELDS,
    RETWEET_FIELDS,
    SEARCHES,
    TWEET_COLUMNS,
    ascending_sql,
    descending_sql,
    matches,
    collect_newest_first_sql,
    tokenize_sql,
)


def ranked_hits_cte(
    order: str = "retweet_count DESC NULLS LAST",
    tweets: str = "tweets",
    users: str = "users",
    join: str = "LEFT JOIN",
) -> str:
    """Build the ``hits`` CTE: all hits joined to their authors and ranked by ``order``."""
    return f"""
hits AS (
    SELECT CAST(row_number() OVER (ORDER BY {order}, {ascending_sql(TWEET_COLUMNS)}) AS INTEGER) AS rank, *
    FROM {tweets} {join} (SELECT * EXCLUDE (created_at) FROM {users} WHERE name IS NOT NULL) USING (user_id)
    WHERE {IS_HIT}
)"""


AUTHOR_COLUMNS = """name, screen_name, profile_picture, description, verified,
    followers_count, friends_count, favourites_count, location"""
RESULT_COLUMNS = f"""tweet_id, user_id, created_at, text, source, reply_count, retweet_count, favorite_count,
    {AUTHOR_COLUMNS}"""


def results_cte(posts_from: str = "hits") -> str:
    """Build the ``results`` CTE: the top 100 ``hits`` with their retweet and author drill-downs."""
    return f"""
panels AS (
    SELECT retweet_id AS tweet_id, count(*) AS stored, ({collect_newest_first_sql(RETWEET_FIELDS)})[:5] AS retweets
    FROM tweets LEFT JOIN (SELECT user_id, name FROM users) USING (user_id) GROUP BY retweet_id
),
post_lists AS (
    SELECT user_id, {collect_newest_first_sql(POST_FIELDS)} AS posts
    FROM (SELECT DISTINCT user_id, {POST_FIELDS} FROM {posts_from}) GROUP BY user_id
),
results AS (
    SELECT rank, {RESULT_COLUMNS}, coalesce(stored, 0) AS stored_retweets, retweets, posts
    FROM (FROM hits WHERE rank <= 100) LEFT JOIN panels USING (tweet_id) LEFT JOIN post_lists USING (user_id)
)"""


def _search_results_sql(tweets: str = "tweets", users: str = "users") -> str:
    return f"""(
    SELECT search_id, CAST(row_number() OVER (
               PARTITION BY search_id
               ORDER BY if(sort_order = 'Ascending', metric_value, NULL) NULLS FIRST,
                        if(sort_order = 'Ascending', NULL, metric_value) DESC NULLS LAST, tweet_id, user_id
           ) AS INTEGER) AS rank, tweet_id, user_id, shown_name AS name, metric_value
    FROM (
        SELECT search_id, sort_order, tweet_id, user_id, if({matches("name", "username")}, name, NULL) AS shown_name,
               CASE WHEN param_name = 'retweet_count' THEN retweet_count
                    WHEN param_name = 'reply_count' THEN reply_count
                    WHEN shown_name IS NULL THEN NULL WHEN param_name = 'followers_count' THEN followers_count
                    WHEN param_name = 'favourites_count' THEN favourites_count ELSE friends_count END AS metric_value
        FROM searches JOIN {tweets} t ON t.created_at BETWEEN since AND until AND {matches("text", "keyword")}
        LEFT JOIN {users} USING (user_id)
    )
    QUALIFY rank <= 100
)"""


SEARCH_TWEETS = f"WITH {ranked_hits_cte()}, {results_cte()} SELECT * FROM results"

SEARCH_RESULT_CARDS = f"""
WITH {ranked_hits_cte()}, {results_cte()}, {AVATARS}
SELECT rank, tweet_id, created_at, text, coalesce(source, '') AS source,
       coalesce(retweet_count, 0) AS retweet_count, coalesce(favorite_count, 0) AS favorite_count,
       coalesce(name, '') AS name, coalesce(screen_name, '') AS screen_name, coalesce(description, '') AS description,
       coalesce(location, '') AS location, coalesce(verified, false) AS verified,
       coalesce(followers_count, 0) AS followers_count, coalesce(friends_count, 0) AS friends_count,
       coalesce(favourites_count, 0) AS favourites_count,
       if(results.name IS NULL, 'https://img.example.com/default.png', avatar) AS avatar,
       stored_retweets > 0 AS has_retweets, coalesce(retweets, []) AS retweets,
       [post FOR post IN posts IF post.tweet_id <> results.tweet_id] AS other_posts
FROM results LEFT JOIN avatars USING (user_id) WHERE rank <= 15"""

SEARCH_REQUEST_BATCH = f"""
WITH {SEARCHES}
SELECT request_id, rank, tweet_id, user_id, name, metric_value FROM requests JOIN {_search_results_sql()} USING (search_id)"""

SAVED_SEARCH_REPLAY = f"""
WITH {SEARCHES}
SELECT request_id, search_id AS computed_by, search_id <> request_id AS reused,
       CAST(count(rank) AS INTEGER) AS saved_rows,
       coalesce(list(tweet_id ORDER BY rank) FILTER (rank <= 15), []) AS page
FROM requests LEFT JOIN {_search_results_sql()} USING (search_id) GROUP BY request_id, search_id"""

SAVED_SEARCH_REFRESH = f"""
WITH {SEARCHES}, {IMPORTED_TABLES}
SELECT search_id AS request_id, tweet_id, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS movement
FROM (SELECT search_id, tweet_id, min(rank) AS old_rank FROM {_search_results_sql()} GROUP BY ALL)
FULL JOIN (SELECT search_id, tweet_id, min(rank) AS new_rank FROM {_search_results_sql("new_tweets", "new_users")} GROUP BY ALL)
USING (search_id, tweet_id)
WHERE old_rank IS DISTINCT FROM new_rank"""

IMPORT_THEN_SEARCH = f"""
WITH {IMPORTED_TABLES}, {ranked_hits_cte("followers_count DESC NULLS LAST", "feed_tweets", "feed_users")}
SELECT rank, tweet_id, user_id, created_at, text, retweet_count, retweet_id, name, screen_name, followers_count,
       (SELECT count(*) FROM feed_tweets WHERE feed_tweets.retweet_id = shown.tweet_id) AS stored_retweets,
       (SELECT count(DISTINCT tweet_id) FROM hits WHERE hits.user_id = shown.user_id) AS author_hits
FROM hits shown WHERE rank <= 100"""

SEARCH_ALL_PAGES = f"""
WITH {ranked_hits_cte("friends_count NULLS FIRST")}
SELECT CAST(rank AS BIGINT) AS position, CAST((rank + 14) // 15 AS BIGINT) AS page_no,
       tweet_id, user_id, created_at, text, name, friends_count, count(*) OVER () AS total_hits
FROM hits"""

SEARCH_BY_AUTHOR = f"""
SELECT tweet_id, user_id, t.created_at, text, retweet_count, retweet_id, name, screen_name, followers_count
FROM (FROM tweets WHERE {IN_PERIOD}) t JOIN users USING (user_id) WHERE contains(name, 'Tal')"""

SEARCH_BY_HASHTAG = f"""
SELECT tweet_id, user_id, t.created_at, text, retweet_count, name, screen_name
FROM (FROM tweets WHERE {IN_PERIOD} AND list_contains({HASHTAGS}, 'velka')) t LEFT JOIN users USING (user_id)"""

SEARCH_BY_MENTION = f"""
WITH {CURRENT_TWEETS}
SELECT users.user_id AS mentioned_user_id, tweet_id, screen_name, t.user_id, t.created_at, text,
       retweet_id IS NOT NULL AS is_retweet
FROM (SELECT *, unnest({MENTIONS}) AS handle FROM current_tweets) t JOIN users ON handle = lower(screen_name)
WHERE contains(name, 'Tal')"""

_WORD_USES = f"""{CURRENT_TWEETS},
corpus AS (SELECT *, {tokenize_sql("text")} AS words FROM current_tweets WHERE retweet_id IS NULL AND len(words) > 0),
uses AS (
    SELECT tweet_id, length, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n,
           (SELECT count(*) FROM corpus) AS size
    FROM (SELECT tweet_id, len(words) AS length, unnest(words) AS word FROM corpus) GROUP BY tweet_id, length, word
)"""

SEARCH_BY_RELEVANCE = f"""
WITH {_WORD_USES},
scores AS (
    SELECT tweet_id, sum(ln(1 + (size - n + 0.5) / (n + 0.5)) * 2.2 * f
                         / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM corpus)))) AS score
    FROM uses WHERE word IN ('modivar', 'velka', 'orun') GROUP BY tweet_id
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, tweet_id) AS INTEGER) AS rank,
       tweet_id, user_id, text, score
FROM scores JOIN corpus USING (tweet_id) QUALIFY rank <= 100"""

RELATED_TWEETS = f"""
WITH {_WORD_USES},
page AS (FROM corpus WHERE contains(text, 'Modi') ORDER BY retweet_count DESC NULLS LAST, tweet_id LIMIT 15),
units AS (
    SELECT tweet_id, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY tweet_id)) AS unit
    FROM (SELECT *, f * ln(size / n) AS weight FROM uses WHERE n < size)
),
pairs AS (
    SELECT shown.tweet_id, other.tweet_id AS related_id, sum(shown.unit * other.unit) AS similarity
    FROM (FROM units SEMI JOIN page USING (tweet_id)) shown JOIN units other USING (word)
    WHERE shown.tweet_id <> other.tweet_id GROUP BY ALL
)
SELECT pairs.tweet_id,
       CAST(row_number() OVER (PARTITION BY pairs.tweet_id ORDER BY round(similarity, 6) DESC, related_id) AS INTEGER)
           AS rank,
       related_id, text AS related_text, similarity
FROM pairs JOIN corpus ON corpus.tweet_id = related_id QUALIFY rank <= 5"""

SEARCH_FACETS = f"""
SELECT facet, facet_value, count(*) AS hits, count(DISTINCT user_id) AS authors
FROM (
    SELECT user_id, unnest(['day', 'lang', 'client', 'kind', 'verified']) AS facet,
           unnest([CAST({DAY} AS VARCHAR), coalesce(lang, ''), regexp_replace(coalesce(source, ''), '<[^>]*>', '', 'g'),
                   if(retweet_id IS NULL, 'original', 'retweet'), if(verified, 'true', 'false')]) AS facet_value
    FROM tweets LEFT JOIN (SELECT user_id, verified FROM users) USING (user_id) WHERE {IS_HIT}
)
GROUP BY ALL"""

SEARCH_HIT_TIMELINE = """
WITH hourly AS (
    SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start,
           count(DISTINCT tweet_id) FILTER (contains(text, 'Modi')) AS matching, count(DISTINCT tweet_id) AS posted
    FROM tweets WHERE created_at BETWEEN TIMESTAMPTZ '2020-04-01 00:00:00+00' AND TIMESTAMPTZ '2020-04-25 14:48:35+00'
    GROUP BY ALL
)
SELECT hour_start, coalesce(matching, 0) AS hits, coalesce(posted, 0) AS all_tweets, matching / posted AS share,
       CAST(sum(coalesce(matching, 0)) OVER (ORDER BY hour_start ROWS 23 PRECEDING) AS BIGINT) AS hits_24h
FROM generate_series(TIMESTAMPTZ '2020-04-01 00:00:00+00', TIMESTAMPTZ '2020-04-25 14:00:00+00', INTERVAL 1 HOUR)
     AS every_hour(hour_start)
LEFT JOIN hourly USING (hour_start)"""

IMPORT_SEARCH_USER_DOCUMENTS = f"""
WITH {IMPORTED_TABLES},
{ranked_hits_cte(tweets="new_tweets", users="(SELECT *, created_at AS user_created_at FROM new_users)")}
SELECT rank, tweet_id, user_id, created_at, text, source, favorite_count, retweet_count, {AUTHOR_COLUMNS},
       user_created_at
FROM hits WHERE rank <= 100"""

AUTHOR_TIMELINE_PAGE = f"""
SELECT user_id, page_no, (post_count + 14) // 15 AS page_count, post_count, {collect_newest_first_sql(POST_FIELDS)} AS posts
FROM (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY {descending_sql(POST_FIELDS)}) + 14) // 15 AS page_no,
           count(*) OVER (PARTITION BY user_id) AS post_count
    FROM (SELECT DISTINCT user_id, {POST_FIELDS} FROM tweets WHERE {IS_HIT})
)
GROUP BY user_id, page_no, post_count"""

SAVED_SEARCH_FULL_RESULTS = f"""
WITH {SEARCHES},
hits AS (
    SELECT search_id, sort_order, t.*, {AUTHOR_COLUMNS},
           CASE param_name WHEN 'retweet_count' THEN retweet_count WHEN 'reply_count' THEN reply_count
                WHEN 'followers_count' THEN followers_count WHEN 'favourites_count' THEN favourites_count
                ELSE friends_count END AS metric_value
    FROM searches JOIN tweets t ON t.created_at BETWEEN since AND until AND {matches("text", "keyword")}
    LEFT JOIN (SELECT search_id, users.* FROM searches JOIN users ON {matches("name", "username")})
    USING (search_id, user_id)
),
shown AS (
    SELECT *, CAST(row_number() OVER (
               PARTITION BY search_id
               ORDER BY if(sort_order = 'Ascending', metric_value, NULL) NULLS FIRST,
                        if(sort_order = 'Ascending', NULL, metric_value) DESC NULLS LAST, {ascending_sql(TWEET_COLUMNS)}
           ) AS INTEGER) AS rank
    FROM hits QUALIFY rank <= 100
),
panels AS (
    SELECT retweet_id AS tweet_id, ({collect_newest_first_sql(RETWEET_FIELDS)})[:5] AS retweets
    FROM tweets LEFT JOIN (SELECT user_id, name FROM users) USING (user_id) GROUP BY retweet_id
),
post_lists AS (
    SELECT search_id, user_id, {collect_newest_first_sql(POST_FIELDS)} AS posts
    FROM (SELECT DISTINCT search_id, user_id, {POST_FIELDS} FROM hits) GROUP BY search_id, user_id
)
SELECT search_id AS request_id, rank, {RESULT_COLUMNS}, retweets, posts
FROM shown LEFT JOIN panels USING (tweet_id) LEFT JOIN post_lists USING (search_id, user_id)"""
