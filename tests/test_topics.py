"""Tests for topic modeling. All tweet texts are synthetic."""

import random
from collections import Counter

from feedlens.models import topics
from feedlens.workspace import materialize_measuring
from tests.builders import get_final_plan, rows, tweet, make_tweets_df


def test_topics_are_fitted_without_joining_model_to_word_occurrences(
    spark, at_scale, monkeypatch
):
    plans = []

    def record_plan_and_materialize(counts_df, **metrics):
        plans.append(get_final_plan(counts_df))
        return materialize_measuring(counts_df, **metrics)

    monkeypatch.setattr(topics, "materialize_measuring", record_plan_and_materialize)
    rng = random.Random(0)
    texts = sorted({" ".join(sorted(rng.sample("abcdefghijkl", 3))) for _ in range(60)})
    tweets_df = make_tweets_df(
        spark, [tweet(tweet_id, text=text) for tweet_id, text in enumerate(texts)]
    )
    assignments = rows(topics.assign_topics(tweets_df, topics=3, iterations=2))
    assert [(plan.count("Exchange"), "Join" in plan) for plan in plans] == [
        (1, False)
    ] * 2
    corpus_counts = Counter(" ".join(texts).split())
    for _, topic, top_words in assignments:
        topic_counts = Counter(
            word
            for tweet_id, assigned_topic, _ in assignments
            if assigned_topic == topic
            for word in texts[tweet_id].split()
        )
        assert (
            top_words
            == sorted(
                topic_counts,
                key=lambda word: (
                    -topic_counts[word]
                    * (topic_counts[word] / corpus_counts[word]) ** 2,
                    word,
                ),
            )[:5]
        )
