import itertools
import random
import re
from datetime import date, datetime, timezone

import pytest
import regex
from pyspark.sql import functions as F

from feedlens.functions import text, times
from feedlens.functions.patterns import matches, prepare_pattern
from tests.builders import make_df, collect_records, rows


def apply(spark, function, inputs, data_type="string"):
    result_df = make_df(
        spark, {"value": data_type}, [(value,) for value in inputs]
    ).select(function("value").alias("result"))
    return [row["result"] for row in collect_records(result_df)]


def check(spark, function, expected, data_type="string"):
    assert dict(zip(expected, apply(spark, function, expected, data_type))) == expected


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_words_tokenizes_unicode_text(spark):
    expected = {
        "Don't #Stop_2": ["don", "t", "stop_2"],
        "तीडे😷É É": ["तीडे", "é", "é"],
        "ΟΔΟΣ.Α": ["οδος", "α"],
    }
    check(spark, text.words, expected | {"!?": [], None: None})


def test_hashtags_are_distinct_lowercase_whole_tokens(spark):
    expected = {
        "#Flu (#flu) #fluent": ["flu", "fluent"],
        "x#flu 𝐀#flu": [],
        "#a#b": ["a"],
        "😷#a ##b #": ["a", "b"],
    }
    check(spark, text.hashtags, expected)


def test_extracts_mentions_and_urls(spark):
    check(
        spark,
        text.mentions,
        {"RT @Ann_1: @ann_1 @José": ["ann_1", "jos"], "ann@example.com é@b @": []},
    )
    check(
        spark,
        text.urls,
        {"(https://example.com/A#b)\thttp:// x": ["https://example.com/A#b)"]},
    )


def test_entity_extraction_matches_reference_regex_engine(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("##@@ aB_1é́𝐀😷Σ.\n", k=12)) for _ in range(3000)]
    word_char = r"[\p{L}\p{M}\p{N}_]"
    for function, pattern in (
        (text.hashtags, f"#({word_char}+)"),
        (text.mentions, "@([A-Za-z0-9_]+)"),
    ):
        expected = [
            list(
                dict.fromkeys(
                    map(
                        str.lower,
                        regex.findall(f"(?<!{word_char}){pattern}", input_text),
                    )
                )
            )
            for input_text in texts
        ]
        assert apply(spark, function, texts) == expected


def test_only_hashtags_are_removed(spark):
    expected = {
        "see https://a.b @José #tag": ["see", "https", "a", "b", "josé"],
        "x#y": ["x", "y"],
    }
    check(spark, lambda col_name: text.words(text.remove_hashtags(col_name)), expected)


def test_parse_feed_time_applies_offset_and_requires_exact_format(spark):
    valid_cases = {
        "Sat Apr 25 15:30:00 +0530 2020": utc(2020, 4, 25, 10),
        "Mon Feb 29 23:59:59 -0030 2020": utc(2020, 3, 1, 0, 29, 59),
    }
    invalid_inputs = (
        "Sat Apr 31 10:00:00 +0000 2020",
        "Sat Apr 5 10:00:00 +0000 2020",
        "Sat Apr 25 24:00:00 +0000 2020",
        "Sat Apr 25 10:00:00 +05:30 2020",
        "Sat apr 25 10:00:00 +0000 2020",
        "Sat Apr 25 10:00:00 +0000 2020\n",
        "2020-04-25T10:00:00Z",
        "",
        None,
    )
    check(spark, times.parse_feed_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_form_time_assumes_utc_and_requires_exact_format(spark):
    invalid_inputs = (
        "2020-04-31 00:00:00",
        "2020-04-01",
        "2020-4-1 00:00:00",
        "2020-04-01T00:00:00",
        " 2020-04-01 00:00:00",
    )
    check(
        spark,
        times.parse_form_time,
        {"2020-03-08 02:30:00": utc(2020, 3, 8, 2, 30)} | dict.fromkeys(invalid_inputs),
    )


def test_truncates_to_utc_day_and_hour_before_and_after_epoch(spark):
    post_epoch = utc(2020, 4, 25, 23, 59, 59, 999999)
    pre_epoch = utc(1969, 12, 31, 23, 59, 59, 500000)
    check(
        spark,
        times.utc_day,
        {post_epoch: date(2020, 4, 25), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    expected_hours = {
        post_epoch: utc(2020, 4, 25, 23),
        pre_epoch: utc(1969, 12, 31, 23),
    }
    check(
        spark,
        lambda col_name: times.period_start(col_name, times.HOUR),
        expected_hours,
        "timestamp",
    )


def _reference_match(pattern, subject):
    wildcards = {"%": ".*", "_": "."}
    regex_parts = [
        wildcards.get(token) or re.escape(token[-1])
        for token in re.findall(r"\\.|.", pattern, re.S)
    ]
    return re.search("".join(regex_parts), subject, re.S) is not None


def test_pattern_matching_agrees_with_reference_implementation(spark):
    rng = random.Random(0)
    alphabet = "aQE%_\\.$(\n😷"
    patterns = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    pairs = [
        (pattern, "".join(rng.choices(alphabet + pattern * 4, k=n)))
        for pattern in patterns
        for n in (0, 2, 5, 9)
    ]
    result_df = make_df(
        spark, {"pattern": "string", "subject": "string"}, pairs
    ).withColumn("found", matches(F.col("subject"), prepare_pattern(F.col("pattern"))))
    assert [
        case for case in rows(result_df) if case[2] != _reference_match(*case[:2])
    ] == []


@pytest.mark.parametrize(
    "pattern, found",
    [("a%" * 40 + "b", False), ("a" * 9000 + "_", True)],
    ids=["runs", "long"],
)
def test_pathological_patterns_terminate_on_long_texts(spark, pattern, found):
    assert apply(
        spark,
        lambda col_name: matches(F.col(col_name), prepare_pattern(F.lit(pattern))),
        ["a" * 20_000],
    ) == [found]
