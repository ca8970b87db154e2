"""The insults in this module are invented words, made up for the tests."""

import math
from random import Random

import pytest

from feedlens.llm.toxicity import score_toxicity, train_toxicity
from tests.builders import get_final_plan, make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

INSULTS = "grumphwit", "zxqvöldy", "fjordhugg"
LABELS_SCHEMA = {"doc_id": "bigint", "label": "int"}


def make_labeled_corpus(spark, seed):
    rng = Random(seed)
    texts = [generate_text(rng, rng.randrange(5, 100)) for _ in range(300)]
    texts[::4] = [
        f"{text} {rng.choice(INSULTS)} {generate_text(rng, 5)}" for text in texts[::4]
    ]
    return documents(spark, texts), [
        (doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark):
    documents_df, labels = make_labeled_corpus(spark, 0)
    return train_toxicity(
        documents_df, make_df(spark, LABELS_SCHEMA, [*labels, (7, None), (999, 1)])
    )


def scores(spark, model, texts):
    return [
        score
        for _, score in rows(
            score_toxicity(documents(spark, texts), model), "doc_id", "score"
        )
    ]


def test_classifies_unseen_texts_without_shuffle(spark, model):
    documents_df, labels = make_labeled_corpus(spark, 1)
    scored_df = score_toxicity(
        add_conflicting_columns(documents_df, "score", "label"), model
    )
    assert rows(scored_df, "doc_id", "int(score >= 0.7)") == labels
    assert "Exchange" not in get_final_plan(scored_df)


def test_detects_insult_when_inflected_or_at_end_of_long_text(spark, model):
    long_text = generate_text(Random(2), 20_000)
    clean_score, *toxic_scores = scores(
        spark, model, [long_text, f"{long_text} grumphwit", "you GRUMPHWITS!"]
    )
    assert clean_score < 0.3 and min(toxic_scores) > 0.7


def test_edge_case_texts_score_as_non_toxic(spark, model):
    assert (
        len(set(scores(spark, model, EDGE_CASE_TEXTS))) == 1
        and 0 < scores(spark, model, [None])[0] < 0.3
    )


def test_features_are_scaled_by_their_log_count_ratio(spark):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 3)) for doc_id in range(8)]
    )
    model = train_toxicity(
        documents(spark, ["x"] * 3 + ["y y"] * 5), labels_df, min_evidence=1
    )
    assert sorted(model.ratios) == pytest.approx(
        [math.log((1 / 5) / (6 / 7)), math.log((4 / 5) / (1 / 7))]
    )
