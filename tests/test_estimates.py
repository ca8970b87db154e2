"""Compare estimates with exact results, using inputs large enough to make the sketches lossy."""

from collections import defaultdict
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from feedlens.operators.estimates import (
    estimate_audience_overlap,
    estimate_frequent_entities,
    build_hashtag_author_sketches,
    count_hits_per_request,
    estimate_metric_quantiles,
    estimate_rolling_authors,
)
from feedlens.plans import estimates, estimates_sql
from tests.builders import (
    BIG_ID,
    make_search_request,
    make_requests_df,
    rows,
    make_user,
    make_users_df,
)
from tests.comparison import assert_matches_sql

NOON = "TIMESTAMP '2020-04-25 12:00:00Z'"


def test_hit_counts_are_exact_on_large_table(spark):
    text_expr = "CASE WHEN id < 10000 THEN 'rare common' WHEN id % 2 = 0 THEN 'common' END AS text"
    tweets_df = spark.range(1_000_000).selectExpr(text_expr, f"{NOON} AS created_at")
    requests = [
        make_search_request(1, "rare"),
        make_search_request(2, "rare", "Ann"),
        make_search_request(3, "common"),
        make_search_request(4, "absent"),
    ]
    requests += [
        make_search_request(5, time_period_end="2000-01-01 00:00:00"),
        make_search_request(6, metric="likes"),
    ]
    hit_counts = dict(
        rows(
            count_hits_per_request(make_requests_df(spark, requests), tweets_df),
            "request_id",
            "hits_estimate",
        )
    )
    assert hit_counts == {1: 10_000, 2: 10_000, 3: 505_000, 4: 0, 5: 0}


EXACT_SQL_BY_QUERY = {
    estimates.approx_hit_counts: estimates_sql.EXACT_HIT_COUNTS,
    estimates.approx_hashtag_authors: estimates_sql.EXACT_HASHTAG_AUTHORS,
    estimates.approx_metric_quantiles: estimates_sql.EXACT_METRIC_QUANTILES,
    estimates.approx_frequent_entities: estimates_sql.EXACT_FREQUENT_ENTITIES,
    estimates.approx_audience_overlap: estimates_sql.EXACT_AUDIENCE_OVERLAP,
}


@pytest.mark.parametrize("query", EXACT_SQL_BY_QUERY)
def test_estimates_are_exact_on_small_edge_case_dataset(spark, odd_data, query):
    assert_matches_sql(query(spark, odd_data), EXACT_SQL_BY_QUERY[query], odd_data)


def test_hashtag_author_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    tweets_df = spark.range(120_000).selectExpr(
        "'#flu' AS text",
        "id % 90000 AS user_id",
        f"{NOON} + make_dt_interval(int(id div 60000)) AS created_at",
    )
    baseline, with_duplicates = (
        rows(
            estimate_rolling_authors(build_hashtag_author_sketches(df)),
            "authors_trailing",
            "authors_day",
        )
        for df in (tweets_df, tweets_df.union(tweets_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert [*baseline[0], *baseline[1]] == pytest.approx(
        [60_000, 60_000, 90_000, 60_000], rel=0.04
    )


def test_quantiles_are_input_values_within_rank_error_bound(spark):
    num_rows = 300_000
    metric_exprs = (
        f"{BIG_ID} + 2 * (id * 7919 % {num_rows}) AS retweet_count",
        "CAST(NULL AS bigint) AS reply_count",
    )
    tweets_df = spark.range(num_rows + 500).selectExpr(
        *metric_exprs, f"if(id < {num_rows}, NULL, 1) AS retweet_id"
    )
    quantiles_by_metric = defaultdict(list)
    for metric, *rest in rows(
        estimate_metric_quantiles(
            tweets_df, make_users_df(spark, [make_user(1, followers_count=7)])
        )
    ):
        quantiles_by_metric[metric].append(rest)
    assert [len(quantiles) for quantiles in quantiles_by_metric.values()] == [6] * 5
    assert {
        (count, estimate) for _, count, estimate in quantiles_by_metric["reply_count"]
    } == {(0, None)}
    assert {
        (count, estimate)
        for _, count, estimate in quantiles_by_metric["followers_count"]
    } == {(1, 7)}
    for permille, count, estimate in quantiles_by_metric["retweet_count"]:
        position, remainder = divmod(estimate - BIG_ID, 2)
        assert (count, remainder) == (num_rows, 0)
        assert abs(position + 1 - num_rows * permille / 1000) <= 0.0005 * num_rows + 1


def test_finds_frequent_entities_in_long_tailed_distribution(spark):
    tag_expr = "CASE WHEN id < 1000 THEN 'just' WHEN id < 1799 THEN 'short' WHEN id >= 150000 THEN 'hot' ELSE string(id) END"
    tweets_df = spark.range(200_000, numPartitions=5).selectExpr(
        f"'#' || {tag_expr} || if(id = 0, ' @Ann @ann', '') AS text"
    )
    actual = rows(estimate_frequent_entities(tweets_df))
    assert [(kind, value, total) for kind, value, _, total in actual] == [
        ("hashtag", "hot", 200_000),
        ("hashtag", "just", 200_000),
        ("mention", "ann", 1),
    ]
    assert [estimate for _, _, estimate, _ in actual] == pytest.approx(
        [50_000, 1000, 1], abs=200
    )


def test_audience_overlap_of_the_most_retweeted_authors(spark):
    audience_ranges = {
        1: (0, 100_000),
        2: (60_000, 120_000),
        3: (500_000, 500_010),
        4: (0, 5),
    }
    edge_dfs = (
        spark.range(*id_range).selectExpr(
            f"{author_id}L AS author_id", "id AS retweeter_id"
        )
        for author_id, id_range in audience_ranges.items()
    )
    largest_pair, *other_pairs = rows(
        estimate_audience_overlap(reduce(DataFrame.union, edge_dfs), authors=3)
    )
    assert largest_pair == pytest.approx((1, 2, 100_000, 60_000, 40_000), rel=0.05)
    assert other_pairs == [
        (1, 3, largest_pair[2], 10, 0),
        (2, 3, largest_pair[3], 10, 0),
    ]
