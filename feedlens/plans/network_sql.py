"""DuckDB reference SQL for the ``network`` queries, except community detection, which has no unique solution."""

from feedlens.plans.shared_sql import RETWEET_LINKS

_EDGES = f"""{RETWEET_LINKS},
edges AS MATERIALIZED (SELECT retweeter_id, author_id, count(*) AS weight FROM links GROUP BY ALL)"""

RETWEET_GRAPH_EDGES = f"""
WITH {_EDGES}
SELECT made.*, back.weight IS NOT NULL AS mutual
FROM (
    SELECT retweeter_id, author_id, count(*) AS retweets, count(DISTINCT retweet_id) AS originals,
           min(created_at) AS first_at, max(created_at) AS last_at
    FROM links GROUP BY ALL
) made
LEFT JOIN edges back ON back.retweeter_id = made.author_id AND back.author_id = made.retweeter_id"""


def _pagerank_iteration_sql(number: int) -> str:
    return f"""
scores_{number} AS MATERIALIZED (
    SELECT user_id, given, retweeters, size,
           0.15 / size + 0.85 * (coalesce(inflow, 0) + sum(if(given = 0, score, 0)) OVER () / size) AS score
    FROM scores_{number - 1}
    LEFT JOIN (
        SELECT author_id AS user_id, sum(score * weight / given) AS inflow
        FROM edges JOIN scores_{number - 1} ON user_id = retweeter_id GROUP BY author_id
    ) USING (user_id)
)"""


USER_INFLUENCE_RANK = f"""
WITH {_EDGES},
scores_0 AS MATERIALIZED (
    SELECT user_id, sum(given) AS given, count(*) FILTER (given = 0) AS retweeters,
           count(*) OVER () AS size, 1 / size AS score
    FROM (SELECT retweeter_id AS user_id, weight AS given FROM edges UNION ALL SELECT author_id, 0 FROM edges)
    GROUP BY user_id
),
{",".join(map(_pagerank_iteration_sql, range(1, 21)))}
SELECT user_id, score, retweeters FROM scores_20"""

RETWEET_COMPONENTS = f"""
WITH RECURSIVE {_EDGES},
arcs(node, neighbour) AS (SELECT retweeter_id, author_id FROM edges UNION SELECT author_id, retweeter_id FROM edges),
labels(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM current_tweets
    UNION ALL (
        SELECT neighbour, min(changed.component_id)
        FROM labels changed JOIN arcs ON node = changed.user_id JOIN recurring.labels known ON known.user_id = neighbour
        WHERE changed.component_id < known.component_id GROUP BY neighbour
    )
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""

RETWEET_HOPS_FROM_TOP_USERS = f"""
WITH RECURSIVE {_EDGES},
sources AS (FROM users WHERE followers_count IS NOT NULL ORDER BY followers_count DESC, user_id LIMIT 10),
reached(user_id, hops, source_user_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM sources
    UNION ALL (
        SELECT retweeter_id, min(hops) + 1, min(source_user_id) FROM reached JOIN edges ON author_id = user_id
        WHERE retweeter_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY retweeter_id
    )
)
SELECT * FROM reached"""
