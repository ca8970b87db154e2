"""All texts are synthetic."""

import re

from pyspark.sql import functions as F

from feedlens.functions.text import words
from feedlens.operators import relevance
from tests.builders import get_final_plan, rows, tweet, make_tweets_df


def test_counts_words_per_row_without_shuffle(spark):
    tweets_df = make_tweets_df(
        spark, [tweet(i, text=text) for i, text in enumerate(["b A c a B b", "", None])]
    )
    word_counts_df = relevance.explode_word_counts(
        tweets_df.select("tweet_id", words("text").alias("words"))
    )
    assert rows(word_counts_df) == [(0, "a", 2), (0, "b", 3), (0, "c", 1)]
    assert "Exchange" not in get_final_plan(word_counts_df)


def test_partition_count_scales_with_tweet_count(spark, at_scale, monkeypatch):
    monkeypatch.setattr(relevance, "_TWEETS_PER_TASK", 5)
    tweets_df = make_tweets_df(
        spark, [tweet(i, text=f"pair{i // 2} own{i}") for i in range(60)]
    )
    similar_df = relevance.find_similar_tweets(tweets_df, F.col("tweet_id") == 6)
    assert rows(similar_df, "tweet_id", "related_id") == [(6, 7)]
    assert re.search(
        r"hashpartitioning\(tweet_id#\d+L, 13\)", get_final_plan(similar_df)
    )
    assert "Sort [word" not in get_final_plan(similar_df)
