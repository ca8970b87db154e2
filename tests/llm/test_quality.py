"""Tests for quality filtering and scoring. The low-quality texts are synthetic."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from feedlens.llm.common.training import SampleLimit, sample_labelled_documents
from feedlens.llm.quality.classifier import score_quality, train_quality
from feedlens.llm.quality.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from feedlens.llm.quality.factorization import FactorizationMachine, SparseRows
from feedlens.llm.quality.rules import (
    drop_low_quality,
    apply_quality_rules,
    learn_quality_rules,
)
from tests.builders import get_final_plan, make_df, rows, values
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = {"doc_id": "bigint", "label": "int"}
COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


@pytest.fixture
def labelled(spark):
    """Return 300 documents and labels for the first 200. Every third is low quality (uppercase or pipe-separated)."""
    rng = Random(0)
    texts = [generate_text(rng, rng.randrange(20, 200)) for _ in range(300)]
    texts[::6] = [text.upper() for text in texts[::6]]
    texts[3::6] = [text.replace(" ", " | ") for text in texts[3::6]]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)] + [
        (250, None),
        (999, 1),
        (None, 0),
        (1, 1),
    ]
    return documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)


def test_word_stats_match_reference_without_shuffle(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "a\t", "b\n", "\n", "\r", "ab ", "<é> "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)),
    ]
    result_df = apply_quality_rules(
        add_conflicting_columns(documents(spark, texts), "n_words", "kept", "words"),
        DecisionList(),
    )
    expected = [
        (doc_id, *plain.compute_word_stats(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows(result_df, "doc_id", *COUNT_COLUMNS, "kept") == [
        (*row, row[1] >= max(10, 5 * row[5])) for row in expected
    ]
    assert not re.search("Exchange|Python|Arrow", get_final_plan(result_df))


def test_decision_list_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.02)
    decision_list = learn_decision_list(
        {name: column[:4000] for name, column in features.items()},
        noisy_labels[:4000],
        0.9,
        20,
    )
    assert (
        np.any([rule.covers(features) for rule in decision_list.rules], axis=0)
        == true_labels
    )[4000:].mean() > 0.985
    assert sum(len(rule.conditions) for rule in decision_list.rules) <= 7


def test_reports_first_matching_rule(spark):
    over_30_words, over_15_words = (
        Rule((Condition("n_words", True, threshold),)) for threshold in (30, 15)
    )
    result_df = apply_quality_rules(
        documents(spark, [generate_text(Random(0), n) for n in (15, 16, 31)]),
        DecisionList((over_30_words, over_15_words)),
    )
    assert rows(result_df, "doc_id", "rule") == [
        (0, None),
        (1, "n_words > 15"),
        (2, "n_words > 30"),
    ]


def test_learned_rules_drop_unseen_low_quality_documents_and_preserve_columns(labelled):
    corpus_df, labels_df = labelled
    filtered_df = drop_low_quality(
        add_conflicting_columns(corpus_df, "kept", "row"),
        learn_quality_rules(corpus_df, labels_df),
    )
    assert rows(filtered_df, "doc_id", "kept", "row") == [
        (doc_id, "extra", "extra") for doc_id in range(300) if doc_id % 3
    ]


def test_sample_respects_limits_and_represents_minority_class(labelled):
    corpus_df, labels_df = labelled
    imbalanced_labels_df = labels_df.filter("label = 1 OR doc_id < 30")
    sampled_labels = values(
        sample_labelled_documents(
            corpus_df, imbalanced_labels_df, SampleLimit(rows=30, text_bytes=10**6)
        ),
        "label",
    )
    assert len(sampled_labels) == 30 and sampled_labels.count(0) >= 8
    assert (
        3000
        < sum(
            values(
                sample_labelled_documents(
                    corpus_df, labels_df, SampleLimit(1000, 5000)
                ),
                "octet_length(text)",
            )
        )
        <= 5000
    )


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.5, rng.normal(size=9), rng.normal(size=(9, 4)))
    feature_indices = np.array([1, 4, 5, 8])
    feature_values = rng.normal(size=4)
    pairwise_sum = sum(
        left @ right
        for left, right in combinations(
            model.factors[feature_indices] * feature_values[:, None], 2
        )
    )
    margins = model.margins(
        SparseRows(feature_indices, feature_values, np.array([0, 4, 0]))
    )
    assert margins == pytest.approx(
        [0.5, 0.5 + model.weights[feature_indices] @ feature_values + pairwise_sum, 0.5]
    )


def test_classifier_scores_unseen_and_edge_case_documents(spark, labelled):
    corpus_df, labels_df = labelled
    model = train_quality(corpus_df, labels_df)
    high_quality_df = score_quality(
        add_conflicting_columns(corpus_df, "score"), model
    ).filter("doc_id >= 200 AND score >= 0.7")
    assert values(high_quality_df, "doc_id") == [
        doc_id for doc_id in range(200, 300) if doc_id % 3
    ]
    scores = [
        score
        for _, score in rows(
            score_quality(documents(spark, EDGE_CASE_TEXTS), model), "doc_id", "score"
        )
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_classifier_learns_interaction_between_words_and_metadata(spark):
    rng = Random(0)
    input_rows = [
        (doc_id, rng.choice(("code", "poem")), rng.choice(("forge", None)))
        for doc_id in range(400)
    ]
    corpus_df = make_df(
        spark, {"doc_id": "bigint", "text": "string", "site": "string"}, input_rows
    )
    labels = [
        (doc_id, int((text == "code") == (site == "forge")))
        for doc_id, text, site in input_rows
    ]
    model = train_quality(
        corpus_df, make_df(spark, LABELS_SCHEMA, labels[:300]), metadata=["site"]
    )
    assert (
        rows(score_quality(corpus_df, model), "doc_id", "int(score >= 0.7)") == labels
    )
