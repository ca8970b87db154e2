import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from feedlens.functions.text import hashtags, words
from feedlens.models.popularity import (
    build_popularity_features,
    score_popularity,
    train_popularity,
)
from feedlens.models.recommendations import recommend_by_community
from feedlens.models.topics import assign_topics
from feedlens.sources.dataset import read_table
from tests.builders import (
    make_df,
    rows,
    tweet,
    make_tweets_df,
    make_user,
    make_users_df,
    values,
)


def test_single_class_model_scores_edge_cases_and_ignores_engagement_counts(
    spark, tmp_path
):
    users_df = make_users_df(spark, [make_user(1, followers_count=-5, verified=None)])
    train_df = build_popularity_features(
        make_tweets_df(spark, [tweet(1)]), users_df
    ).selectExpr("*", "false AS popular")
    train_popularity(train_df, str(tmp_path / "model"))
    unseen_tweets = [
        tweet(2),
        tweet(3, retweet_count=99, favorite_count=99),
        tweet(4, 9, None, source=None, lang=None),
    ]
    scored_df = score_popularity(
        build_popularity_features(make_tweets_df(spark, unseen_tweets), users_df),
        str(tmp_path / "model"),
    )
    baseline_score, high_engagement_score, null_features_score = (
        probability for _, probability in rows(scored_df, "tweet_id", "probability")
    )
    assert (
        baseline_score == high_engagement_score
        and 0 <= baseline_score < 0.5
        and 0 <= null_features_score <= 1
    )


def _compute_pairwise_precision(groups) -> float:
    pair_count = sum(len(group) * (len(group) - 1) for group in groups)
    return (
        sum(
            count * (count - 1) for group in groups for count in Counter(group).values()
        )
        / pair_count
    )


def test_assign_topics_separates_vocabularies_and_handles_edge_case_texts(spark):
    rng = random.Random(0)
    vocabularies = [[f"{prefix}{i}" for i in range(15)] for prefix in "ab"]
    texts = [
        " ".join(rng.sample(vocabulary, 5)) + " #same"
        for vocabulary in vocabularies
        for _ in range(100)
    ]
    texts += [
        "",
        "😷",
        "#same",
        "unheard",
        "https://example.com/a0",
        texts[0].upper() + " word" * 4000,
    ]
    tweets_df = make_tweets_df(
        spark, [tweet(tweet_id, text=text) for tweet_id, text in enumerate(texts)]
    )
    _, topics, top_terms = zip(*rows(assign_topics(tweets_df, topics=2, iterations=3)))
    assert topics[:200] == (topics[0],) * 100 + (1 - topics[0],) * 100
    assert (
        len(topics) == len(texts) and set(topics) == {0, 1} and topics[-1] == topics[0]
    )
    assert set(top_terms[0]) < set(vocabularies[0]) and set(top_terms[100]) < set(
        vocabularies[1]
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(0)
    pairs = {(rng.randrange(30), rng.randrange(25)) for _ in range(150)} | {
        (0, author) for author in range(21)
    }
    pairs = {(retweeter, author) for retweeter, author in pairs if retweeter != author}
    global_counts = Counter(author for _, author in pairs)
    expected = []
    for user_id in {retweeter for retweeter, _ in pairs}:
        community_counts = Counter(
            author for retweeter, author in pairs if retweeter % 3 == user_id % 3
        )
        scores = {
            author: community_counts[author] * 0.5 / community_counts.total()
            + count * 0.5 / len(pairs)
            for author, count in global_counts.items()
        }
        candidates = [
            author
            for author in global_counts
            if author != user_id and (user_id, author) not in pairs
        ]
        top_authors = sorted(candidates, key=lambda author: (-scores[author], author))[
            :10
        ]
        expected += [
            (user_id, rank, author) for rank, author in enumerate(top_authors, 1)
        ]
    edges_df = make_df(spark, {"retweeter_id": "bigint", "author_id": "bigint"}, pairs)
    communities_df = spark.range(30).selectExpr(
        "id AS user_id", "id % 3 AS community_id"
    )
    assert rows(
        recommend_by_community(edges_df, communities_df, 10),
        "user_id",
        "rank",
        "author_id",
    ) == sorted(expected)
