"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from random import Random

import numpy as np
import pytest

from feedlens.llm.pii.boosting import (
    Calibration,
    fit_trees,
    margin_sql,
    predict_margins,
    select_threshold,
)
from feedlens.llm.pii.detection import find_pii, redact_pii, train_pii
from feedlens.llm.pii.examples import generate_synthetic_examples
from tests.builders import get_final_plan, make_df, collect_records, rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns


@pytest.fixture(scope="module")
def model(spark):
    return train_pii(generate_synthetic_examples(spark))


def extract_spans(spans, only_certain=False):
    return [
        (span["kind"], span["start"], span["end"])
        for span in spans
        if not only_certain or span["certain"]
    ]


def test_certain_spans_match_reference_patterns(spark, model):
    rng = Random(0)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😷",
        "1",
        "25",
        "256",
        "007",
        "b.c",
        "1.2.3",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000000001.2.3.4",
        "+4111 1111 1117",
        "0" * 12,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "1" * 50_000,
        "1 " * 20_000,
        "a@" + "b." * 20_000,
        "a" * 50_000 + "@",
        "é a@b.c " * 700,
    ]
    for row in collect_records(find_pii(documents(spark, texts), model)):
        expected = (
            plain.find_strict_pii_spans(row["text"])
            if len(row["text"] or "") < 30_000
            else []
        )
        expected = (
            [("email", 0, 40_001)]
            if (row["text"] or "").startswith("a@b.b.")
            else expected
        )
        assert extract_spans(row["spans"], only_certain=True) == expected, row["text"][
            :80
        ]


def test_model_detects_unseen_pii_with_few_false_positives(spark, model):
    unseen_df = generate_synthetic_examples(spark, 1000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    predictions = collect_records(find_pii(unseen_df, model))
    positives = [row for row in predictions if row["truth"]]
    negatives = [row for row in predictions if not row["truth"]]
    assert (
        np.mean(
            [
                row["truth"][0]["kind"] in {span["kind"] for span in row["spans"]}
                for row in positives
            ]
        )
        > 0.95
    )
    assert (
        np.mean(
            [any(not span["certain"] for span in row["spans"]) for row in negatives]
        )
        < 0.03
    )


def test_redacts_based_on_format_and_context(spark, model):
    digest = "2c8ba23e1529b2de52654cb5a51fb5655bd4ec6f"
    expected = {
        "😷 mail ann@example.com﻿ now": "😷 mail [EMAIL]﻿ now",
        "write to ann [at] example [dot] com today": "write to [EMAIL] today",
        "please call 212-555-0147.": "please call [PHONE].",
        f'the token = "{digest}" here': 'the token = "[SECRET]" here',
        "both 4111111111111111 5500005555555559 work": "both [CARD] [CARD] work",
        "root@10.0.0.1 and 10.0.0.2": "[EMAIL] and [IP]",
    }
    non_pii_texts = [
        f"see commit {digest}",
        "order 4111111111111112",
        "Version 2.0. of 2020-04-25",
        "",
        None,
    ]
    expected |= dict(zip(non_pii_texts, non_pii_texts))
    input_df = add_conflicting_columns(
        documents(spark, [*enumerate(expected), (None, "")]), "spans", "row"
    )
    redacted_df = redact_pii(input_df, model)
    assert rows(redacted_df) == [
        (*row, "extra", "extra") for row in [(None, ""), *enumerate(expected.values())]
    ]
    assert not re.search("Exchange|Python|Arrow", get_final_plan(redacted_df))


def test_untrained_model_finds_only_certain_spans(spark):
    untrained_model = train_pii(generate_synthetic_examples(spark, 0))
    predictions = collect_records(
        find_pii(
            documents(spark, [(1, "a@b.c or call 212-555-0147")] * 2), untrained_model
        )
    )
    assert [extract_spans(row["spans"]) for row in predictions] == [
        [("email", 0, 5)]
    ] * 2


def test_trees_learn_feature_interaction_and_sql_margins_match_numpy(spark):
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[:1500], labels[:1500], count=15, depth=3)
    margins = predict_margins(trees, features[1500:])
    assert ((margins > 0) == labels[1500:]).mean() > 0.95
    features_df = make_df(
        spark,
        {"number": "bigint", "x": "array<double>"},
        list(enumerate(features[1500:].tolist())),
    )
    assert [
        margin for _, margin in rows(features_df, "number", margin_sql(trees, "x"))
    ] == pytest.approx(margins)


def test_calibration_recovers_log_odds_and_threshold_depends_on_cost():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(1 - margins / 2))
    calibration = Calibration.fit(margins, labels)
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (0.5, -1), abs=0.06
    )
    thresholds = [
        select_threshold(calibration.of_array(margins), labels, cost)
        for cost in (4, 1, 0.25)
    ]
    assert thresholds == pytest.approx([0.2, 0.5, 0.8], abs=0.11)
