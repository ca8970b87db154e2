"""All tweet texts and users are synthetic test data."""

import pytest

from feedlens.jobs.indexed_search import RankedSearch
from feedlens.operators.relevance import rank_by_relevance
from tests.builders import (
    get_final_plan,
    make_search_request,
    make_requests_df,
    rows,
    tweet,
    make_tweets_df,
    make_user,
    make_users_df,
)


def test_postings_shuffle_once_and_scores_match_full_scan(
    spark, at_scale, tmp_path, monkeypatch
):
    tweets_df = make_tweets_df(
        spark,
        [
            tweet(tweet_id, text="Flu " * (tweet_id % 4) + f"w{tweet_id % 5}")
            for tweet_id in range(40)
        ],
    )
    index = RankedSearch(spark, str(tmp_path))
    plans = []
    original_replace = index.postings.replace

    def capture_plan_and_replace(postings_df):
        plans.append(get_final_plan(postings_df))
        original_replace(postings_df)

    monkeypatch.setattr(index.postings, "replace", capture_plan_and_replace)
    index.build(tweets_df, make_users_df(spark, [make_user(1)]))
    assert [(plan.count("Exchange"), "Join" in plan) for plan in plans] == [(1, False)]
    results_df = RankedSearch(spark, str(tmp_path)).search(
        make_requests_df(spark, [make_search_request(1, "flu w3 unheard")])
    )
    expected_scores = dict(
        rows(rank_by_relevance(tweets_df, "flu w3 unheard"), "tweet_id", "score")
    )
    assert dict(rows(results_df, "tweet_id", "score")) == pytest.approx(
        expected_scores, rel=1e-12
    )
