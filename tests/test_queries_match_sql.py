"""Compare each deterministic built-in query with its DuckDB reference SQL."""

import pytest

from feedlens.plans import (
    importing_sql,
    indexing_sql,
    network_sql,
    reports_sql,
    searching_sql,
    steps_sql,
    streams_sql,
)
from feedlens.plans.catalog import discover_queries
from tests.comparison import assert_matches_sql
from tests.odd_data import write_data_folder

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for module in (
        searching_sql,
        importing_sql,
        reports_sql,
        indexing_sql,
        streams_sql,
        network_sql,
        steps_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_edge_cases(spark, odd_data, name):
    assert_matches_sql(QUERIES[name](spark, odd_data), SQL_BY_QUERY[name], odd_data)


@pytest.mark.parametrize(
    "name",
    [
        "search_result_cards",
        "search_request_batch",
        "search_by_mention",
        "top_tweets",
        "related_tweets",
        "retweet_lists",
        "retweet_spread",
        "user_profile_history",
        "import_feed_strict",
        "retweet_components",
    ],
)
def test_matches_sql_with_large_table_plans(spark, small_data, at_scale, name):
    assert_matches_sql(QUERIES[name](spark, small_data), SQL_BY_QUERY[name], small_data)


@pytest.mark.parametrize(
    "name",
    [
        "search_tweets",
        "search_by_relevance",
        "search_hit_timeline",
        "daily_store_metrics",
        "import_then_search",
        "import_feed_resume",
        "stream_top_tweets",
        "retweet_components",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    empty_data_dir = write_data_folder(tmp_path)
    assert_matches_sql(
        QUERIES[name](spark, empty_data_dir), SQL_BY_QUERY[name], empty_data_dir
    )
