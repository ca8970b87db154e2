"""Run a batch of searches from a table of search form requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.patterns import matches, prepare_pattern
from feedlens.functions.times import parse_form_time
from feedlens.operators.drilldown import (
    POST_ENTRY_COLUMNS,
    collect_newest_first,
    build_retweet_panels,
)
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import top_per_group
from feedlens.operators.search import (
    RESULT_AUTHOR_COLUMNS,
    RESULT_LIMIT,
    RESULT_TWEET_COLUMNS,
)
from feedlens.operators.versions import get_candidate_copies
from feedlens.schemas import AUTHOR_METRICS, METRICS, SEARCH_FORM, TWEET_METRICS, TWEETS
from feedlens.workspace import materialize

# The finest time bucket is 2^16 seconds (18 hours); each coarser level is 2^6 times as wide as the previous one.
_TIME_BUCKET_BITS = (16, 22, 28, 34)


def _get_validation_error() -> Column:
    return (
        F.when(parse_form_time("time_period_start").isNull(), "bad_start")
        .when(parse_form_time("time_period_end").isNull(), "bad_end")
        .when(~F.col("param_name").isin(*METRICS), "unknown_metric")
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with valid time bounds and a known metric."""
    return requests.filter(_get_validation_error().isNull())


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return invalid requests with their first ``problem``: ``bad_start``, ``bad_end`` or ``unknown_metric``."""
    return requests.withColumn("problem", _get_validation_error()).filter(
        "problem IS NOT NULL"
    )


def get_distinct_searches(requests: DataFrame) -> DataFrame:
    """Deduplicate valid requests on the six form fields, using the lowest request id as the ``search_id``."""
    return (
        get_valid_requests(requests)
        .groupBy(*SEARCH_FORM)
        .agg(F.min("request_id").alias("search_id"))
    )


def match_searches(tweets: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each tweet to every search whose keyword and time range it matches.

    The result has the columns of both inputs, except the keyword and time bounds. Each search is exploded into the
    time buckets its range overlaps, at a width that yields at most 65. This makes the range join an equi-join, and a
    tweet's text is only tested against searches in the same bucket. Each tweet is replicated once per width in use.
    """
    start, end = (
        parse_form_time(name) for name in ("time_period_start", "time_period_end")
    )
    bucket_width_cases = " ".join(
        f"WHEN unix_seconds(_end) - unix_seconds(_start) < {2**next_bits} THEN {bits}"
        for bits, next_bits in zip(_TIME_BUCKET_BITS, _TIME_BUCKET_BITS[1:])
    )
    buckets_sql = "sequence(shiftright(unix_seconds(_start), _bits), shiftright(unix_seconds(_end), _bits))"
    bucketed_searches = (
        searches.withColumns(
            {
                "_start": start,
                "_end": end,
                "_keyword": prepare_pattern(F.col("keyword")),
            }
        )
        .drop("time_period_start", "time_period_end", "keyword")
        .filter("_start <= _end")
        .selectExpr(
            "*", f"CASE {bucket_width_cases} ELSE {_TIME_BUCKET_BITS[-1]} END AS _bits"
        )
        .selectExpr("*", f"explode({buckets_sql}) AS _slot")
    )
    bucketed_tweets = (
        tweets.withColumn(
            "_bits", bucketed_searches.agg(F.collect_set("_bits")).scalar()
        )
        .withColumn("_bits", F.explode_outer("_bits"))
        .selectExpr("*", "shiftright(unix_seconds(created_at), _bits) AS _slot")
    )
    return (
        lookup_join(bucketed_tweets, bucketed_searches, ["_bits", "_slot"], "inner")
        .filter(
            F.expr("created_at BETWEEN _start AND _end")
            & matches(F.col("text"), F.col("_keyword"))
        )
        .drop("_bits", "_slot", "_start", "_end", "_keyword")
    )


def run_searches(
    searches: DataFrame, tweets: DataFrame, users: DataFrame, limit: int = RESULT_LIMIT
) -> DataFrame:
    """Return the top hits of each search, with ``rank``, the author's ``name`` and ``metric_value``.

    ``searches`` is the output of :func:`get_distinct_searches`. As in a single search, an author whose name does
    not match ``username`` is treated as unknown.
    """
    hits = _ranked(
        searches,
        tweets,
        users.select("user_id", "name", *AUTHOR_METRICS),
        ["tweet_id", "user_id"],
        limit,
    )
    return hits.select(
        "search_id", "rank", "tweet_id", "user_id", "name", "metric_value"
    )


def _ranked(
    searches: DataFrame,
    tweets: DataFrame,
    profiles: DataFrame,
    tweet_cols: list[str],
    limit: int,
) -> DataFrame:
    """Return the top hits with ``tweet_cols``, which also break ties, and the author's profile if it matches.

    Searches that sort by a tweet metric are truncated to ``limit`` before the author lookup.
    """
    prepared_searches = searches.withColumn(
        "username", prepare_pattern(F.col("username"))
    )
    author_cols = profiles.columns[1:]
    search_cols = ["search_id", "username", "param_name", "sort_order"]

    def find_hits(metrics: tuple[str, ...]) -> DataFrame:
        return match_searches(
            tweets, prepared_searches.filter(F.col("param_name").isin(*metrics))
        )

    def with_authors(df: DataFrame) -> DataFrame:
        is_author = matches(F.col("name"), F.col("username"))
        joined = lookup_join(df, profiles, "user_id", costly=True)
        return joined.withColumns(
            {name: F.when(is_author, F.col(name)) for name in author_cols}
        )

    def rank_hits(df: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
        metric_value = F.expr(
            "CASE param_name "
            + " ".join(f"WHEN '{name}' THEN {name}" for name in metrics)
            + " END"
        )
        order = [
            F.expr("if(sort_order = 'Ascending', metric_value, NULL)").asc(),
            F.expr("if(sort_order = 'Ascending', NULL, metric_value)").desc(),
            *tweet_cols,
        ]
        return top_per_group(
            df.withColumn("metric_value", metric_value), "search_id", order, limit
        )

    by_tweet_metric = rank_hits(find_hits(TWEET_METRICS), TWEET_METRICS).select(
        *search_cols, *tweet_cols, "metric_value", "rank"
    )
    by_author_metric = rank_hits(
        with_authors(find_hits(AUTHOR_METRICS).select(*search_cols, *tweet_cols)),
        AUTHOR_METRICS,
    )
    return with_authors(by_tweet_metric).unionByName(by_author_metric)


def build_full_results(
    searches: DataFrame, tweets: DataFrame, users: DataFrame, limit: int = RESULT_LIMIT
) -> DataFrame:
    """Build the full result rows of each search, with the author, ``retweets`` and ``posts``.

    ``searches`` is the output of :func:`get_distinct_searches`. The top hits are first selected using only ids and
    metrics. Only their full rows are then re-ranked to break the remaining ties.
    """
    candidates = materialize(
        get_candidate_copies(run_searches(searches, tweets, users, limit), tweets)
    )
    profiles = users.select("user_id", *RESULT_AUTHOR_COLUMNS)
    top_hits = materialize(_ranked(searches, candidates, profiles, [*TWEETS], limit))
    retweets = lookup_join(
        tweets,
        top_hits.selectExpr("tweet_id AS retweet_id").distinct(),
        "retweet_id",
        "left_semi",
    )
    # Each author's tweets are tested only against the searches whose results include that author.
    author_searches = (
        top_hits.select("search_id", "user_id")
        .distinct()
        .join(searches, "search_id")
        .select(
            "search_id",
            "user_id",
            prepare_pattern(F.col("keyword")).alias("keyword"),
            parse_form_time("time_period_start").alias("since"),
            parse_form_time("time_period_end").alias("until"),
        )
    )
    author_posts = lookup_join(
        tweets.select("user_id", *POST_ENTRY_COLUMNS),
        materialize(author_searches),
        "user_id",
        "inner",
    )
    posts = author_posts.filter(
        F.expr("created_at BETWEEN since AND until")
        & matches(F.col("text"), F.col("keyword"))
    )
    posts = (
        posts.select("search_id", "user_id", *POST_ENTRY_COLUMNS)
        .distinct()
        .groupBy("search_id", "user_id")
    )
    return (
        top_hits.join(build_retweet_panels(retweets, users), "tweet_id", "left")
        .join(
            posts.agg(collect_newest_first(POST_ENTRY_COLUMNS).alias("posts")),
            ["search_id", "user_id"],
            "left",
        )
        .select(
            "search_id",
            "rank",
            *RESULT_TWEET_COLUMNS,
            *RESULT_AUTHOR_COLUMNS,
            "retweets",
            "posts",
        )
    )


def run_search_requests(
    requests: DataFrame, tweets: DataFrame, users: DataFrame, limit: int = RESULT_LIMIT
) -> DataFrame:
    """Return the top hits of every valid request. Duplicate requests share a single search."""
    searches = get_distinct_searches(requests)
    results = run_searches(searches, tweets, users, limit)
    request_mapping = lookup_join(
        requests, searches, list(SEARCH_FORM), "inner"
    ).select("request_id", "search_id")
    return request_mapping.join(results, "search_id").drop("search_id")
