from collections import Counter
from random import Random

import pytest

from feedlens.llm.decontamination.index import PositionalIndex, drop_contaminated
from feedlens.llm.decontamination.postings import Phrases, Segment
from tests.builders import make_df, rows, values
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return make_df(spark, {"item_id": "bigint", "text": "string"}, items)


def test_contamination_matches_full_scan(spark):
    rng = Random(0)
    long_item_words = generate_text(rng, 30).split()
    short_item = generate_text(rng, 12)
    items = [
        (9, " ".join(long_item_words)),
        (10, " ".join(long_item_words[15:])),
        (3, "Ab, AB"),
        (4, ""),
        (5, None),
        (6, "?!"),
        (7, "É"),
    ]
    items += [(9, short_item), (9, short_item), (None, "123"), (8, "é😷𒀀")]
    texts = [
        " ".join(long_item_words[:9]),
        " ".join(long_item_words[9:]),
        "-".join(long_item_words[:10]).upper(),
        f"{short_item} x {short_item}",
        "é",
        "É",
    ]
    texts += [*EDGE_CASE_TEXTS, *(generate_text(rng, 50) for _ in range(20))]
    input_rows = [*enumerate(texts), (1, texts[1]), (1, "clean"), (None, short_item)]
    index = PositionalIndex.build(
        add_conflicting_columns(documents(spark, input_rows), "segment", "row"),
        segment_bytes=2000,
    )
    actual = rows(index.contamination(make_benchmark_df(spark, items), block_bytes=200))
    expected = [
        (row[0], *hits)
        for row, hits in zip(
            input_rows, plain.contamination([row[1] for row in input_rows], items)
        )
    ]
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))
    assert (1, 21, 21, ["10", "9"]) in actual and (0, 9, 0, []) in actual


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_search_matches_brute_force(slop):
    rng = Random(slop)
    texts = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(40)) for _ in range(40)
    ]
    phrases = [rng.choices("abcdef", k=rng.randint(1, 4)) for _ in range(40)]
    expected = []
    for phrase_index, phrase in enumerate(phrases):
        for doc_index, words in enumerate(texts):
            for start in (
                position for position, word in enumerate(words) if word == phrase[0]
            ):
                window_iter = enumerate(
                    words[start : start + len(phrase) + slop], start + 1
                )
                ends = [
                    next((end for end, word in window_iter if word == term), None)
                    for term in phrase
                ]
                expected += [[phrase_index, doc_index, start, ends[-1]]] * all(ends)
    segment = Segment.of([" ".join(words).encode() for words in texts])
    restored = Segment.restored(**segment.stored(), lengths=segment.lengths)
    actual = restored.search(
        Phrases.windows_of([" ".join(phrase).encode() for phrase in phrases], 4), slop
    )
    assert expected and sorted(actual.tolist()) == expected


def test_saved_index_is_searchable_without_source_texts(spark, tmp_path):
    PositionalIndex.build(
        documents(spark, ["one two three", "one and two, three"]),
        str(tmp_path / "index"),
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    benchmark_df = make_benchmark_df(spark, [(7, "One two three")])
    assert rows(index.matches(benchmark_df), "doc_id", "item_id", "start", "end") == [
        (0, "7", 0, 3)
    ]
    assert rows(index.matches(benchmark_df, slop=1), "doc_id", "end") == [
        (0, 3),
        (1, 4),
    ]


def test_only_contaminated_rows_are_dropped(spark):
    input_df = add_conflicting_columns(
        documents(spark, ["a leak", "clean", None]), "item_id"
    )
    clean_df = drop_contaminated(input_df, make_benchmark_df(spark, [(1, "leak")]))
    assert rows(clean_df) == [(1, "clean", "extra"), (2, None, "extra")]
    assert values(
        drop_contaminated(input_df, make_benchmark_df(spark, [])), "doc_id"
    ) == [0, 1, 2]
    assert values(
        drop_contaminated(
            input_df.filter("text IS NULL"), make_benchmark_df(spark, [(1, "leak")])
        ),
        "doc_id",
    ) == [2]
