from itertools import product
from random import Random

import numpy as np
import pytest

from feedlens.llm.language.chain import forward_backward
from feedlens.llm.language.identification import (
    identify_languages,
    train_language_model,
)
from tests.builders import make_df, collect_records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

SYLLABLES = {
    "aa": "th in er on an re ing la",
    "bb": "sch ung ei ge an re üb la",
    "cc": "да не по ст ов ра",
}
LABELS_SCHEMA = {"doc_id": "bigint", "label": "string"}


@pytest.fixture(scope="module")
def model(spark):
    rng, languages = Random(0), list(SYLLABLES) * 20
    corpus_df = documents(
        spark,
        [
            *(generate_text(rng, 80, SYLLABLES[lang]) for lang in languages),
            None,
            "unlabelled",
        ],
    )
    return train_language_model(
        corpus_df,
        make_df(spark, LABELS_SCHEMA, [*enumerate(languages), (60, "aa"), (61, None)]),
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 4])
    emissions = 3 * rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    label_marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for positions in np.split(np.arange(11), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        weights = np.exp(
            [
                emissions[positions, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            label_marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, transitions, lengths)
    assert actual.labels == pytest.approx(
        label_marginals
    ) and actual.transitions == pytest.approx(transition_counts)
    assert actual.log_partition == pytest.approx(log_partition)


def test_identifies_language_of_unseen_texts(spark, model):
    rng, languages = Random(1), list(SYLLABLES) * 30
    unseen_df = documents(
        spark, [generate_text(rng, 8, SYLLABLES[lang]).title() for lang in languages]
    )
    result_df = identify_languages(
        add_conflicting_columns(unseen_df, "score", "lang_pred"), model
    )
    assert rows(result_df.filter("score > 0.8"), "doc_id", "lang_pred") == list(
        enumerate(languages)
    )


def test_locates_language_switches_and_resolves_ambiguous_words_from_context(
    spark, model
):
    parts = ["thing inon la erth oning thin", "дане пост", "Schung eige la übge"]
    (row,) = collect_records(
        identify_languages(documents(spark, ["😷 " + ", ".join(parts) + "!"]), model)
    )
    actual = [
        (row["text"][segment["start"] : segment["end"]], segment["lang"])
        for segment in row["segments"]
    ]
    assert actual == list(zip(parts, ["aa", "cc", "bb"]))
    assert (row["lang_pred"], row["score"]) == ("aa", pytest.approx(0.5, abs=0.05))


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́", "Ⅷ ²"]
    for row in collect_records(identify_languages(documents(spark, texts), model)):
        assert (
            (row["lang_pred"] == "und")
            == (row["score"] == 0)
            == (not any(map(str.isalpha, row["text"] or "")))
        )
        assert 0 <= row["score"] <= 1
    assert rows(
        identify_languages(documents(spark, [None]), model), "lang_pred", "segments"
    ) == [("und", [])]
