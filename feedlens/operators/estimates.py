"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.hashtags import explode_daily_hashtags
from feedlens.operators.indexes import explode_entities
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import get_top_n
from feedlens.operators.requests import match_searches, get_valid_requests
from feedlens.operators.sketches import estimate_frequent_values, get_merge_group_key
from feedlens.operators.versions import originals
from feedlens.schemas import AUTHOR_METRICS, METRICS, TWEET_METRICS
from feedlens.workspace import materialize

PERMILLES = (250, 500, 750, 900, 990, 999)

# A theta sketch keeps the 2^14 smallest hashes (at most 128 KB): exact up to that count, then within 0.8% (one sigma).
_THETA_LG_NOM_ENTRIES = 14
# A KLL sketch with this k is about 400 KB, with rank error within 0.02% at 99% confidence.
_KLL_K = 16_384


def count_hits_per_request(requests: DataFrame, tweets: DataFrame) -> DataFrame:
    """Count the hits for each valid request as ``hits_estimate``, in a single pass over two columns.

    Sampling would scan the same columns, so every row is counted and the result is exact.
    """
    keys = ["keyword", "time_period_start", "time_period_end"]
    valid_requests = get_valid_requests(requests)
    searches = valid_requests.groupBy(*keys).agg(F.min("request_id").alias("search_id"))
    counts = (
        match_searches(tweets.select("created_at", "text"), searches)
        .groupBy("search_id")
        .count()
    )
    counts = searches.join(counts, "search_id", "left")
    return valid_requests.join(counts, keys).selectExpr(
        "request_id", "keyword", "coalesce(count, 0) AS hits_estimate"
    )


def build_hashtag_author_sketches(tweets: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and a mergeable theta sketch of ``authors`` per ``hashtag`` and ``day``."""
    per_author = (
        explode_daily_hashtags(tweets).groupBy("hashtag", "day", "user_id").count()
    )
    return per_author.groupBy("hashtag", "day").agg(
        F.sum("count").alias("row_count"),
        F.theta_sketch_agg("user_id", _THETA_LG_NOM_ENTRIES).alias("authors"),
    )


def estimate_distinct_authors() -> Column:
    """Merge sketches from :func:`build_hashtag_author_sketches` and estimate the distinct author count."""
    return F.theta_sketch_estimate(F.theta_union_agg("authors", _THETA_LG_NOM_ENTRIES))


def estimate_rolling_authors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct authors for each day a hashtag was used and for the ``days``-day window ending that day."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("hashtag", F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("row_count"))).alias("row_count"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("authors"))).alias(
                "authors_day"
            ),
            estimate_distinct_authors().alias("authors_trailing"),
        )
        .filter("row_count IS NOT NULL")
    )


def estimate_metric_quantiles(
    tweets: DataFrame, users: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate quantiles of the sort metrics for original tweets and users. Each ``estimate`` is an observed value."""
    tweet_values = originals(tweets).unpivot([], list(TWEET_METRICS), "metric", "value")
    values = tweet_values.unionByName(
        users.unpivot([], list(AUTHOR_METRICS), "metric", "value")
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch", _KLL_K),
        F.lit([permille / 1000 for permille in permilles]),
    )
    estimates = (
        values.filter("value IS NOT NULL")
        .select("metric", "value", get_merge_group_key())
        .groupBy("metric", "merge_group")
        .agg(
            F.count("*").alias("value_count"),
            F.kll_sketch_agg_bigint("value", _KLL_K).alias("sketch"),
        )
        .groupBy("metric")
        .agg(F.sum("value_count").alias("value_count"), quantiles.alias("estimates"))
    )
    all_metrics = tweets.sparkSession.range(1).select(
        F.explode(F.lit(list(METRICS))).alias("metric")
    )
    return (
        all_metrics.join(estimates, "metric", "left")
        .select("*", F.posexplode(F.lit(list(permilles))).alias("place", "permille"))
        .selectExpr(
            "metric",
            "permille",
            "coalesce(value_count, 0) AS value_count",
            "estimates[place] AS estimate",
        )
    )


def estimate_frequent_entities(
    tweets: DataFrame, min_fraction: float = 0.005
) -> DataFrame:
    """Find every hashtag, mention and URL with at least ``min_fraction`` of its kind's occurrences, in one pass.

    Counts are overestimated by at most 0.025% of the kind's total, so values within that margin below the
    threshold may also be returned.
    """
    return estimate_frequent_values(
        explode_entities(tweets), "kind", min_fraction
    ).toDF("kind", "value", "uses_estimate", "kind_total")


def estimate_audience_overlap(links: DataFrame, authors: int = 50) -> DataFrame:
    """Estimate retweeter counts and overlap for each pair of the most retweeted ``authors`` in ``retweet_links``.

    The self-join is on per-author sketches, never on individual retweeters.
    """
    links = materialize(links.select("author_id", "retweeter_id"))
    top_authors = get_top_n(
        links.groupBy("author_id").count(), [F.desc("count"), "author_id"], authors
    )
    audiences = materialize(
        lookup_join(links, top_authors, "author_id", "inner")
        .select("*", get_merge_group_key())
        .groupBy("rank", "author_id", "merge_group")
        .agg(F.theta_sketch_agg("retweeter_id", _THETA_LG_NOM_ENTRIES).alias("sketch"))
        .groupBy("rank", "author_id")
        .agg(F.theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES).alias("sketch"))
    )

    def build_select_exprs(suffix: str) -> list[str]:
        size_expr = f"theta_sketch_estimate(sketch) AS audience_{suffix}"
        return [
            f"author_id AS author_{suffix}",
            size_expr,
            f"sketch AS sketch_{suffix}",
        ]

    overlap = "least(theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)), audience_a, audience_b) AS shared"
    return (
        audiences.selectExpr(
            *build_select_exprs("a"), f"explode(sequence(1, {authors})) AS rank"
        )
        .join(audiences.selectExpr(*build_select_exprs("b"), "rank"), "rank")
        .filter("author_a < author_b")
        .selectExpr("author_a", "author_b", "audience_a", "audience_b", overlap)
    )
