from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm.repeats.anchors import find_anchor_runs
from feedlens.llm.repeats.records import pack_integers, integers
from feedlens.llm.repeats.removal import remove_repeats
from feedlens.llm.repeats.suffix_array import multikey_quicksort, sort_suffixes
from tests.builders import collect_records
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def assert_equals_brute_force(spark, rows, min_bytes, **options):
    result_df = remove_repeats(
        add_conflicting_columns(documents(spark, rows), "digest", "spans", "kept"),
        min_bytes,
        **options,
    )
    actual = [
        (row["doc_id"], *(tuple(span.values()) for span in row["removed"]), row["kept"])
        for row in collect_records(result_df)
    ]
    expected = [
        (row[0], *spans, remaining_text)
        for row, (spans, remaining_text) in zip(
            rows, plain.remove_repeated_substrings(rows, min_bytes)
        )
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_multikey_quicksort_orders_records_with_long_shared_prefixes(count):
    suffixes = np.random.default_rng(0).choice(
        np.array([0, 255], np.uint8), (count, 24), p=[0.93, 0.07]
    )
    assert [bytes(row) for row in suffixes[multikey_quicksort(suffixes)]] == sorted(
        map(bytes, suffixes)
    )


def test_anchor_runs_cover_each_window_once_with_consistent_offsets():
    rng = Random(0)
    texts = ["".join(rng.choices("ab", k=size)) for size in (0, 11, 12, 13, 3000, 3000)]
    runs = find_anchor_runs(pa.array(texts), 12)
    offsets = {}
    window_count = 0
    for anchor, first, last in zip(runs.anchor, runs.first, runs.last):
        for start in range(first, last + 1):
            window_count += 1
            assert (
                offsets.setdefault(bytes(runs.data[start : start + 12]), anchor - start)
                == anchor - start
            )
    assert window_count == sum(max(len(text) - 11, 0) for text in texts)


def test_sort_suffixes_splits_skewed_key_across_buckets(spark):
    def generate_suffixes(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield pack_integers(np.where(ids % 3, 500, ids % 1000), ids)

    suffix_array = sort_suffixes(
        spark.range(30_000),
        generate_suffixes,
        width=16,
        key_width=8,
        bucket_bytes=48_000,
    )
    buckets = [
        suffix_array.blocks.unpack([block])
        for block in suffix_array.buckets.toArrow().sort_by("bucket")["records"]
    ]
    assert len(buckets) == 10 and max(map(len, buckets)) < 4500
    expected = sorted([500 if i % 3 else i % 1000, i] for i in range(30_000))
    assert integers(np.concatenate(buckets)).T.tolist() == expected


def test_removes_only_repeats_of_at_least_fifty_bytes(spark):
    passage = generate_text(Random(0), 30)
    rows = [
        (5, passage),
        (6, f"<{passage[:49]}>"),
        (7, f"({passage[3:53]})"),
        (8, passage[:30]),
        (9, passage[30:60]),
    ]
    actual = {
        row["doc_id"]: row["kept"].decode()
        for row in collect_records(remove_repeats(documents(spark, rows)))
    }
    assert actual == dict(rows) | {7: "()"}


def test_handles_edge_cases_and_frequent_passage_across_many_buckets(spark):
    rng = Random(1)
    passage = generate_text(rng, 40) + " é😷" * 9
    texts = [
        generate_text(rng, 5) + passage[rng.randrange(60) :][: rng.randrange(400)]
        for _ in range(120)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                passage * 3,
                "\x00" * 60,
                "\x00" * 50,
            ],
            -7,
        )
    )
    other_passage = generate_text(rng, 30)
    rows += [
        rows[0],
        rows[9],
        (3, other_passage),
        (3, other_passage + "!"),
        (None, passage),
        (2**62, other_passage),
    ]
    assert_equals_brute_force(spark, rows, 50, bucket_bytes=1 << 19)


def test_handles_overlapping_matches_in_small_alphabet(spark):
    rng = Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in range(80)
    ]
    assert_equals_brute_force(spark, rows, 14, bucket_bytes=6000)


def test_accepts_empty_input_and_rejects_invalid_min_bytes(spark):
    assert collect_records(remove_repeats(documents(spark, []))) == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(documents(spark, []), 7)
