"""Tests for building posting blocks. All tweet texts are synthetic."""

from feedlens.operators import indexes
from feedlens.workspace import session_settings
from tests.builders import get_final_plan, rows, tweet, make_tweets_df


def test_partial_posting_lists_are_merged_into_blocks_in_one_shuffle(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(indexes, "_RUN_USES", 5)
    tweets = [tweet(tweet_id, text="Go go") for tweet_id in range(50, 0, -1)] + [
        tweet(51, text=None),
        tweet(52, text=""),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        blocks_df = indexes.build_posting_blocks(
            make_tweets_df(spark, tweets), block_size=30
        )
        actual = rows(blocks_df, "block_no", "occurrences", "tweet_ids")
        plan = get_final_plan(blocks_df)
    assert actual == [(1, 60, list(range(1, 31))), (2, 40, list(range(31, 51)))]
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
