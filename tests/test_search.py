import logging
import re

import pytest

from feedlens.jobs.saved_searches import SavedResults, SavedSearches
from feedlens.jobs.searching import (
    cached_tables,
    get_configured_store,
    report_malformed,
    search_batch,
)
from feedlens.operators import joins
from feedlens.operators.discovery import get_top_tweets, tweets_by_author
from feedlens.operators.display import DEFAULT_AVATAR, build_result_cards
from feedlens.operators.requests import run_search_requests
from feedlens.operators.search import (
    SearchSpec,
    find_hits,
    search,
    get_timeline_page,
    paginate_timelines,
    get_top_hits,
)
from feedlens.schemas import METRICS, URL_STATUS
from feedlens.sources.dataset import read_tables, get_table_path
from feedlens.sources.store import Store
from feedlens.workspace import session_settings
from tests.builders import (
    at,
    get_final_plan,
    make_df,
    collect_records,
    make_search_request,
    make_requests_df,
    rows,
    tweet,
    make_tweets_df,
    make_user,
    make_users_df,
    values,
)

HELLO_SPEC = SearchSpec(keyword="hello")


def find_hit_ids(spark, tweets, **spec_kwargs):
    return values(
        find_hits(make_tweets_df(spark, tweets), SearchSpec(**spec_kwargs)), "tweet_id"
    )


@pytest.mark.parametrize(
    "change",
    [
        {"start": "2020-04-01"},
        {"end": "2020-04-31 00:00:00"},
        {"end": "2020-4-1 0:0:0"},
        {"metric": "likes"},
    ],
)
def test_rejects_malformed_search_spec(change):
    with pytest.raises(ValueError):
        SearchSpec(**change)


def test_keywords_are_case_sensitive_and_never_match_null(spark):
    tweets = [
        tweet(1, text="Flu"),
        tweet(2, text="flu"),
        tweet(3, text=None),
        tweet(4, text=""),
    ]
    assert find_hit_ids(spark, tweets, keyword="Flu") == [1]
    assert find_hit_ids(spark, tweets, keyword="") == [1, 2, 4]


def test_wildcards_can_be_escaped_or_disabled(spark):
    tweets = [tweet(1, text="a_b"), tweet(2, text="a😷b")]
    assert find_hit_ids(spark, tweets, keyword="a_b") == [1, 2]
    assert find_hit_ids(spark, tweets, keyword="a\\_b") == [1]
    assert find_hit_ids(spark, tweets, keyword="a_b", wildcards=False) == [1]


def test_time_range_bounds_are_inclusive(spark):
    tweets = [
        tweet(i, seconds=seconds) for i, seconds in enumerate((-1, 0, 60, 60.001))
    ]
    assert find_hit_ids(
        spark,
        tweets,
        keyword="",
        start="2020-04-25 10:00:00",
        end="2020-04-25 10:01:00",
    ) == [1, 2]
    assert (
        find_hit_ids(
            spark,
            tweets,
            keyword="",
            start="2020-04-25 10:01:00",
            end="2020-04-25 10:00:00",
        )
        == []
    )


@pytest.mark.parametrize(
    "time", ["'Sat Apr 25 15:30:00 +0530 2020'", "TIMESTAMP_NTZ '2020-04-25 10:00:00'"]
)
def test_created_at_accepts_string_and_timestamp_ntz(spark, time):
    tweets_df = spark.sql(f"SELECT 'Modi' AS text, {time} AS created_at")
    spec = SearchSpec("2020-04-25 10:00:00", "2020-04-25 10:00:00")
    assert values(find_hits(tweets_df, spec), "created_at") == [at()]


def test_author_filter_nulls_or_drops_unmatched_authors(spark):
    tables = make_tweets_df(
        spark, [tweet(1, 1), tweet(2, 2), tweet(3, 3)]
    ), make_users_df(spark, [make_user(1), make_user(2, "Bob")])

    def get_hit_authors(**spec_kwargs):
        return rows(
            get_top_hits(*tables, SearchSpec(keyword="", **spec_kwargs)),
            "tweet_id",
            "name",
        )

    assert get_hit_authors(author="An") == [(1, "Ann"), (2, None), (3, None)]
    assert get_hit_authors(author="An", only_author=True) == [(1, "Ann")]
    assert get_hit_authors(only_author=True) == [(1, "Ann"), (2, "Bob"), (3, None)]


def test_ties_break_by_id_and_pages_are_contiguous(spark):
    tables = make_tweets_df(
        spark, [tweet(i) for i in range(120, 0, -1)]
    ), make_users_df(spark, [])
    assert rows(get_top_hits(*tables, HELLO_SPEC), "rank", "tweet_id") == [
        (i, i) for i in range(1, 101)
    ]
    assert values(
        get_top_hits(*tables, HELLO_SPEC, limit=15, offset=15), "tweet_id"
    ) == list(range(16, 31))


def test_retweets_ignore_search_filters_and_preserve_null_names(spark):
    retweets = [tweet(10 + i, 2, "RT", seconds=i, retweet_id=1) for i in range(6)]
    tweets = [
        tweet(1),
        tweet(2),
        *retweets,
        tweet(20, 3, None, seconds=10**6, retweet_id=1),
    ]
    result_df = search(
        make_tweets_df(spark, tweets),
        make_users_df(spark, [make_user(2, "Bob")]),
        HELLO_SPEC,
    )
    first, second = collect_records(result_df.orderBy("rank"))
    assert first["stored_retweets"] == 7
    assert first["retweets"][0] == {
        "created_at": at(10**6),
        "tweet_id": 20,
        "name": None,
        "text": None,
    }
    assert [
        (retweet["tweet_id"], retweet["name"]) for retweet in first["retweets"][1:]
    ] == [(tweet_id, "Bob") for tweet_id in (15, 14, 13, 12)]
    assert (second["stored_retweets"], second["retweets"]) == (0, None)


def test_author_posts_come_from_all_hits_or_full_table(spark):
    tweets = [
        tweet(1),
        tweet(1),
        tweet(2, seconds=1),
        tweet(3, text="other", seconds=2),
    ]
    tables = make_tweets_df(spark, tweets), make_users_df(spark, [])
    assert values(search(*tables, HELLO_SPEC, limit=1), "posts.tweet_id") == [[2, 1]]
    assert values(
        search(*tables, HELLO_SPEC, limit=1, all_posts=True, max_posts=2),
        "posts.tweet_id",
    ) == [[3, 2]]


def test_result_card_has_no_nulls_and_excludes_only_itself_from_other_posts(spark):
    result_df = search(
        make_tweets_df(spark, [tweet(1, source=None), tweet(2)]),
        make_users_df(spark, []),
        HELLO_SPEC,
    )
    cards = collect_records(
        build_result_cards(result_df, make_df(spark, URL_STATUS, []))
    )
    assert all(value is not None for card in cards for value in card.values())
    assert {
        card["tweet_id"]: [post["tweet_id"] for post in card["other_posts"]]
        for card in cards
    } == {1: [2], 2: [1]}
    assert {card["avatar"] for card in cards} == {DEFAULT_AVATAR}


def test_batch_results_match_individual_searches(spark, small_data):
    tweets_df, users_df = read_tables(spark, small_data, "tweets", "users")
    search_params = [
        ("or_n", "a", metric, order)
        for metric in METRICS
        for order in ("Ascending", "Descending")
    ]
    requests = [
        make_search_request(i, *params) for i, params in enumerate(search_params)
    ]
    expected = [
        (request["request_id"], *hit)
        for request in requests
        for hit in rows(
            get_top_hits(tweets_df, users_df, SearchSpec(*list(request.values())[1:])),
            "rank",
            "tweet_id",
            "name",
        )
    ]
    result_df = run_search_requests(
        make_requests_df(spark, requests), tweets_df, users_df
    )
    assert (
        expected
        and rows(result_df, "request_id", "rank", "tweet_id", "name") == expected
    )
    assert not re.search("Cartesian|NestedLoop|Python", get_final_plan(result_df))


def test_top_hits_pushes_down_filters_and_avoids_global_sort(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            get_top_hits(
                *read_tables(spark, small_data, "tweets", "users"), SearchSpec()
            )
        )
    assert (
        "StringContains(text,Modi)" in plan and "GreaterThanOrEqual(created_at" in plan
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_store_is_configured_from_env_and_malformed_requests_are_logged(
    spark, small_data, monkeypatch, caplog
):
    with pytest.raises(ValueError, match="FEEDLENS_TWEET_STORE"):
        get_configured_store(spark)
    monkeypatch.setenv("FEEDLENS_TWEET_STORE", get_table_path(small_data, "tweets"))
    monkeypatch.setenv("FEEDLENS_USER_STORE", get_table_path(small_data, "users"))
    with caplog.at_level(logging.WARNING):
        result_df = search_batch(
            get_configured_store(spark),
            make_requests_df(
                spark, [make_search_request(1, metric="likes"), make_search_request(2)]
            ),
        )
    assert set(values(result_df, "request_id")) == {2}
    assert "request 1: unknown_metric" in caplog.text


def test_saved_searches_persist_across_restarts_and_are_invalidated_by_imports(
    spark, tmp_path
):
    store = Store.in_folder(spark, str(tmp_path / "store"))
    store.add_tweets(
        make_tweets_df(spark, [tweet(1, text="Flu"), tweet(2, text="flu")])
    )

    def serve_requests(*requests):
        saved_searches = SavedSearches(store, str(tmp_path / "saved"))
        result_df = saved_searches.serve(make_requests_df(spark, requests))
        return (
            rows(result_df, "request_id", "search_id", "answer.tweet_id"),
            saved_searches.table.version(),
        )

    results, version = serve_requests(
        make_search_request(1, "Flu"),
        make_search_request(2, "flu"),
        make_search_request(3, "none"),
    )
    assert results == [(1, 1, [1]), (2, 2, [2]), (3, 3, [])]
    assert serve_requests(
        make_search_request(4, "Flu"), make_search_request(5, "none")
    ) == ([(4, 1, [1]), (5, 3, [])], version)
    store.add_tweets(make_tweets_df(spark, [tweet(3, text="Flu", retweet_count=9)]))
    assert serve_requests(make_search_request(6, "Flu"))[0] == [(6, 1, [3, 1])]


@pytest.mark.parametrize("copies", [1, 600])
def test_stale_versions_do_not_displace_top_tweets(spark, at_scale, copies):
    tweet_versions = [tweet(1, reply_count=999)] * copies + [tweet(1, retweet_count=1)]
    tweets_df = make_tweets_df(
        spark, tweet_versions + [tweet(i, reply_count=i) for i in range(2, 30)]
    )
    top_tweets_df = get_top_tweets(tweets_df, make_users_df(spark, []), ["reply_count"])
    assert values(top_tweets_df, "tweet_id") == list(range(20, 30))


def test_new_partition_file_invalidates_saved_searches(spark, tmp_path):
    store = Store.in_folder(spark, str(tmp_path / "store"))
    results = []
    for tweet_id in (1, 2):
        make_tweets_df(spark, [tweet(tweet_id)]).drop("lang").write.parquet(
            f"{store.tweets.path}/lang=en", "append"
        )
        result_df = SavedSearches(store, str(tmp_path / "saved")).serve(
            make_requests_df(spark, [make_search_request(1)])
        )
        results += values(result_df, "answer.tweet_id")
    assert results == [[1], [1, 2]]


def test_repeated_search_returns_full_results_without_reading_store(
    spark, tmp_path, monkeypatch
):
    store = Store.in_folder(spark, str(tmp_path / "store"))
    store.add_tweets(make_tweets_df(spark, [tweet(1), tweet(2, 2, "RT", retweet_id=1)]))
    saved_results = SavedResults(store, str(tmp_path / "saved"))
    no_match_spec = SearchSpec(keyword="none")
    initial_results = collect_records(
        saved_results.search(HELLO_SPEC)
    ), collect_records(saved_results.search(no_match_spec))
    assert initial_results == (
        collect_records(
            search(store.read_tweets(), store.read_users(), HELLO_SPEC).drop(
                "stored_retweets"
            )
        ),
        [],
    )
    monkeypatch.delattr(Store, "read_tweets")
    assert (
        collect_records(saved_results.search(HELLO_SPEC)),
        collect_records(saved_results.search(no_match_spec)),
    ) == initial_results


def test_every_malformed_request_is_recorded(spark, tmp_path):
    report_malformed(
        make_requests_df(
            spark, [make_search_request(i, metric="likes") for i in range(70)]
        ),
        str(tmp_path),
    )
    assert values(spark.read.parquet(f"{tmp_path}/*"), "request_id") == list(range(70))


def test_hits_sorted_by_tweet_metric_are_limited_before_author_join(
    spark, small_data, monkeypatch
):
    join_row_counts = []

    def lookup_join_spy(facts, lookup, keys, *args, **kwargs):
        join_row_counts.append(facts.count() if keys == "user_id" else 0)
        return joins.lookup_join(facts, lookup, keys, *args, **kwargs)

    monkeypatch.setattr("feedlens.operators.requests.lookup_join", lookup_join_spy)
    run_search_requests(
        make_requests_df(spark, [make_search_request(1)]),
        *read_tables(spark, small_data, "tweets", "users"),
    )
    assert sum(join_row_counts) == 100


def test_author_search_does_not_shuffle_tweets(spark, medium_data):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        result_df = tweets_by_author(
            *read_tables(spark, medium_data, "tweets", "users"),
            SearchSpec(author="Tal"),
        )
        assert "hashpartitioning" not in get_final_plan(result_df)


def test_search_spans_multiple_partitions_and_rejects_excessive_limit(spark, at_scale):
    tables = make_tweets_df(spark, [tweet(i, i) for i in range(50)]), make_users_df(
        spark, []
    )
    assert len(set(values(search(*tables, HELLO_SPEC), "spark_partition_id()"))) > 1
    with pytest.raises(ValueError, match="10000"):
        search(*tables, limit=10**6)


def test_search_on_cached_tables_uses_in_memory_scans(spark, small_data):
    with cached_tables(
        Store.at(
            spark,
            get_table_path(small_data, "tweets"),
            get_table_path(small_data, "users"),
        )
    ) as tables:
        assert (
            get_final_plan(
                get_top_hits(*tables, SearchSpec(metric="followers_count"))
            ).count("InMemoryTableScan")
            == 2
        )


def test_single_timeline_page_matches_full_pagination(spark):
    tweets_df = make_tweets_df(
        spark, [tweet(i, i % 2, seconds=i) for i in range(10)] * 2
    )
    second_page_df = get_timeline_page(tweets_df, HELLO_SPEC, 1, 2, page_size=3)
    assert rows(second_page_df, "page_count", "post_count", "posts.tweet_id") == [
        (2, 5, [3, 1])
    ]
    assert collect_records(second_page_df) == collect_records(
        paginate_timelines(tweets_df, HELLO_SPEC, 3).filter(
            "user_id = 1 AND page_no = 2"
        )
    )
    assert rows(get_timeline_page(tweets_df, HELLO_SPEC, 1, 3, page_size=3)) == []
