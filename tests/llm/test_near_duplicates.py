from random import Random

import numpy as np
import pytest

from feedlens.llm.near_duplicates.classes import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from feedlens.llm.near_duplicates.components import find_component_roots
from feedlens.llm.near_duplicates.darts import WeightedSets, compute_dart_signatures
from tests.builders import make_df, rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 3, 2000])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(2**63, size=size, dtype=np.uint64)
    weights = rng.exponential(2, (2, size))
    signatures = compute_dart_signatures(
        WeightedSets(np.tile(elements, 2), weights.ravel(), np.array([size, size])),
        4096,
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.03
    )
    assert (
        compute_dart_signatures(
            WeightedSets(elements, weights[1], np.array([size])), 4096
        )
        == signatures[1]
    ).all()


def test_clusters_match_brute_force_for_edge_cases_chains_and_exact_threshold(spark):
    rng = Random(0)
    words = generate_text(rng, 104).split()
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    texts = [
        " ".join(words),
        at_threshold,
        below_threshold,
        *rng.sample(chain, 13),
        chain[3].upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    input_rows = [*enumerate(texts), (1, at_threshold), (None, chain[0])]
    expected = plain.find_duplicate_clusters(input_rows)
    assert (
        expected[1],
        expected[2],
        {expected[doc_id] for doc_id in range(3, 17)},
    ) == (0, 2, {3})
    result_df = find_duplicate_classes(
        add_conflicting_columns(documents(spark, input_rows), "root", "digest", "size")
    )
    assert sorted(rows(result_df), key=repr) == sorted(
        ((row[0], expected[row[0]]) for row in input_rows), key=repr
    )


def test_skewed_buckets_and_tiling_preserve_clusters(spark, at_scale):
    rng = Random(1)
    original = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 70)
    texts = [
        apply_random_edits(rng, original, rng.choice((1, 1, 2, 2, 3)))
        for _ in range(90)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(5, 20))}" for _ in range(60)
    ]
    expected = plain.find_duplicate_clusters(list(enumerate(texts)))
    assert 10 < len(set(expected.values())) < 100
    assert (
        dict(
            rows(
                find_duplicate_classes(
                    documents(spark, texts),
                    SimilarityConfig(crowd=20, tile_tokens=9000),
                )
            )
        )
        == expected
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    input_df = add_conflicting_columns(
        documents(spark, ["a b", "A  b", "c", None, None]), "root"
    )
    assert rows(drop_near_duplicates(input_df)) == [
        row for row in rows(input_df) if row[0] != 1
    ]


def test_long_chain_forms_one_connected_component(spark):
    nodes = Random(0).sample(range(30), 30)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(41, 40)]
    roots_df = find_component_roots(
        make_df(spark, {"doc_id": "bigint", "root": "bigint"}, edges)
    )
    assert rows(roots_df) == [*((doc_id, 0) for doc_id in range(1, 30)), (41, 40)]
