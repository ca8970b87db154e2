"""The malformed lines in this module are synthetic test data."""

import json
import random
import re
from datetime import datetime
from operator import itemgetter

from feedlens.operators.audit import count_feed_keys
from feedlens.operators.parsing import parse_lines, parse_quoted_lines, unquoted_line
from feedlens.operators.records import extract_tweets
from feedlens.schemas import FEED_TWEET, FEED_USER
from feedlens.sources.dataset import read_table
from tests.builders import (
    ABSENT,
    BIG_ID,
    to_json_line,
    get_final_plan,
    make_feed_lines_df,
    collect_records,
    rows,
    make_status,
    tweet,
    make_user,
)

VALID_LINE = to_json_line(make_status(1))
TIME_FORMAT = "%b %d %H:%M:%S %z %Y"


def parse_and_collect(spark, lines, parser=parse_lines):
    return sorted(
        collect_records(parser(make_feed_lines_df(spark, lines))),
        key=lambda row: row["line_id"],
    )


def with_member(member: str) -> str:
    return f"{VALID_LINE[:-1]}, {member}}}"


def test_parses_line_into_tweet_and_user_records(spark):
    text = 'quote " backslash \\ line\nbreak 😷 '
    line = make_status(
        BIG_ID,
        2,
        text,
        created_at="Sat Apr 25 15:30:00 +0530 2020",
        of=make_status(7, 3),
        place={"id": 1},
    )
    (row,) = parse_and_collect(spark, [line])
    assert (row["tweet"], row["author"]) == (
        tweet(BIG_ID, 2, text, retweet_id=7),
        make_user(2),
    )
    assert (row["original"], row["original_author"]) == (tweet(7, 3), make_user(3))


def test_rejected_lines_report_first_matching_reason(spark):
    lines_by_reason = {
        "not_object": [
            *(
                "{bad",
                "[]",
                f"[{VALID_LINE}]",
                "null",
                "7",
                '"text"',
                "\r",
                VALID_LINE[:-1],
                "\ufeff" + VALID_LINE,
            ),
            *(
                VALID_LINE + suffix
                for suffix in (
                    " x",
                    VALID_LINE,
                    "," + VALID_LINE,
                    "]",
                    "]}",
                    ',{"_feedlens_seal":0}]',
                )
            ),
            *map(
                with_member,
                (
                    "'a': 1",
                    '"a": NaN',
                    '"a": 01',
                    '"a": "\t"',
                    '"retweeted_status": {"id": tru}',
                    "",
                ),
            ),
        ],
        "missing_key": [
            *(
                "{}",
                '{"limit": {"track": 5}}',
                make_status(1, lang=ABSENT),
                make_status(1, author={"verified": ABSENT}),
            ),
            *(make_status(1, user=value) for value in (None, "null", 5, [])),
            make_status(None, created_at="never", source=ABSENT),
        ],
        "bad_time": [
            *(
                make_status(1, created_at=value)
                for value in (None, "", 1587808800, {"a": 1})
            ),
            make_status(None, author={"created_at": "2020-04-25T10:00:00Z"}),
        ],
        "bad_value": [
            *(make_status(value) for value in (None, "1", 1.0, 2**63, True)),
            *(
                make_status(1, text=value)
                for value in (5, -1.5e300, True, [], {"a": "b"})
            ),
            *(make_status(1, retweet_count=value) for value in ("3", "", 0.5, [1])),
            *(
                make_status(1, author=overrides)
                for overrides in ({"id": None}, {"verified": "true"}, {"verified": 1})
            ),
            make_status(1, author={"location": 5}),
        ],
    }
    expected = [
        (to_json_line(line), reason, False)
        for reason, lines in lines_by_reason.items()
        for line in lines
    ]
    parsed = parse_and_collect(spark, [line for line, _, _ in expected])
    assert [
        (row["raw_line"], row["reason"], row["valid"]) for row in parsed
    ] == expected


def test_accepts_valid_edge_cases(spark):
    texts = ("null", "true", "5", "-1e3", "[1]", '{"a": 1}', "", None)
    lines = [
        *(make_status(1, text=text) for text in texts),
        make_status(
            -(2**63),
            2**63 - 1,
            retweet_count=None,
            author={"verified": None, "name": None},
        ),
        f" \t{VALID_LINE} \r",
        with_member('"error": 1, "place": {"a": 1, "a": 2}'),
        with_member('"text": "the last one counts"'),
    ]
    parsed = parse_and_collect(spark, lines)
    assert [row["valid"] for row in parsed] == [True] * len(lines)
    assert [row["tweet"]["text"] for row in parsed] == [
        *texts,
        "hello",
        "hello",
        "hello",
        "the last one counts",
    ]


def test_blank_lines_are_neither_valid_nor_rejected(spark):
    assert {
        (row["valid"], row["reason"]) for row in parse_and_collect(spark, ["", " \t "])
    } == {(False, None)}


def test_optional_user_fields_default_to_empty_and_preserve_nulls(spark):
    lines = [
        make_status(1, author={"location": value, "description": value})
        for value in (ABSENT, None, "null")
    ]
    authors = [row["author"] for row in parse_and_collect(spark, lines)]
    assert [(author["location"], author["description"]) for author in authors] == [
        ("", ""),
        (None, None),
        ("null", "null"),
    ]


def test_retweet_with_invalid_original_is_parsed_as_regular_tweet(spark):
    invalid_originals = [
        None,
        "null",
        5,
        [],
        {},
        make_status(None),
        make_status(2, lang=ABSENT),
        make_status(2, text=5),
    ]
    invalid_originals += [
        make_status(2, created_at=""),
        make_status(2, author={"verified": "true"}),
        make_status(2, user=[{"id": 1}]),
    ]
    # Put retweeted_status first so the other top-level keys are parsed after the error.
    parsed = parse_and_collect(
        spark,
        [
            {"retweeted_status": original} | make_status(1)
            for original in invalid_originals
        ],
    )
    assert [(row["valid"], row["tweet"], row["author"]) for row in parsed] == [
        (True, tweet(1), make_user(1))
    ] * len(invalid_originals)


def _is_complete(record) -> bool:
    """Return whether a status is valid, using a pure Python reference implementation."""
    if not isinstance(record, dict) or not isinstance(record.get("user"), dict):
        return False
    python_types = {"bigint": int, "string": str, "boolean": bool}
    for fields, schema in (
        (record, FEED_TWEET),
        ({"location": "", "description": ""} | record["user"], FEED_USER),
    ):
        if any(
            type(fields.get(key, ABSENT)) not in (python_types[dtype], type(None))
            for key, dtype in schema.items()
        ):
            return False
        try:
            timestamp = re.fullmatch("[A-Za-z]{3} (.*)", fields["created_at"])[1]
            if (
                fields["id"] is None
                or datetime.strptime(timestamp, TIME_FORMAT).strftime(TIME_FORMAT)
                != timestamp
            ):
                return False
        except (TypeError, ValueError):
            return False
    return True


def test_parser_matches_python_reference_on_fuzzed_lines(spark):
    rng = random.Random(0)
    timestamp_fields = {"created_at": "Sat Apr 25 15:30:00 +0530 2020"}
    base_line = to_json_line(
        make_status(
            12,
            1,
            'a "b" é',
            author=timestamp_fields,
            of=make_status(34, author=timestamp_fields, **timestamp_fields),
            other=[1],
            **timestamp_fields,
        )
    )
    insertions = [*'"{}[],:\\ -.5ex\t', "", "null", "true", '"a":', '""', "{}", "[]"]
    expected = {}
    for _ in range(6000):
        offset = rng.randrange(len(base_line) + 1)
        line = (
            base_line[:offset]
            + rng.choice(insertions)
            + base_line[offset + rng.choice((0, 1, 1, 2, 4, 5, 7, 30)) :]
        )
        try:
            record = json.loads(line)
        except ValueError:
            record = None
        expected[line] = isinstance(record, dict), None
        if _is_complete(record):
            original = record.get("retweeted_status")
            expected[line] = True, (
                record["id"],
                record["text"],
                original["id"] if _is_complete(original) else None,
            )
    for line, row in zip(
        expected, parse_and_collect(spark, list(expected)), strict=True
    ):
        parsed_fields = (
            itemgetter("tweet_id", "text", "retweet_id")(row["tweet"])
            if row["valid"]
            else None
        )
        assert (row["reason"] != "not_object", parsed_fields) == expected[line], line


def test_quoted_literals_are_repaired_at_any_depth(spark):
    quoted_fields = {
        "verified": "true",
        "geo_enabled": "false",
        "followers_count": "null",
    }
    lines = [
        make_status(1, text="true", author=quoted_fields),
        make_status(2, text="null", of=make_status(9, author=quoted_fields)),
        make_status(
            3, text='said: "null"', author={"name": "NULL", "location": " null"}
        ),
        to_json_line(make_status(4, author=quoted_fields)).replace(
            '"true"', '"\\u0074rue"'
        ),
        make_status(5, author={"verified": "TRUE", "location": "null"}),
        VALID_LINE.replace('"hello"', '"x:"null"y"'),
    ]
    parsed = parse_and_collect(spark, lines, parse_quoted_lines)
    assert [row["repaired"] for row in parsed] == [
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert parsed[0]["author"] == make_user(
        1, verified=True, geo_enabled=False, followers_count=None
    )
    assert [row["tweet"]["text"] for row in parsed[:3]] == [
        "true",
        None,
        'said: "null"',
    ]
    assert parsed[1]["tweet"]["retweet_id"] == 9
    assert parsed[2]["author"] == make_user(1, "NULL", location=" null")
    assert [(row["reason"], row["raw_line"]) for row in parsed[4:]] == [
        ("bad_value", to_json_line(lines[4])),
        ("not_object", lines[5]),
    ]


def test_key_counts_distinguish_null_from_missing_and_use_last_duplicate(spark):
    lines = [
        '{"a": 1, "\\u0061": null, "user": {"b": "null"}}',
        '{"A": 1, "user": "{}"}',
        '{"user": {}}',
        "{} x",
        "[]",
    ]
    assert rows(
        count_feed_keys(make_feed_lines_df(spark, lines)).drop("file_name")
    ) == [
        ("", "A", 1, 0, 2),
        ("", "a", 1, 1, 2),
        ("", "user", 3, 0, 0),
        ("user", "b", 1, 0, 1),
    ]


def test_filters_do_not_duplicate_json_parsing(spark, small_data):
    lines_df = read_table(spark, small_data, "feed_lines")
    filtered_df = extract_tweets(parse_lines(lines_df)).filter(
        "lang = 'en' AND retweet_count > 0"
    )
    assert get_final_plan(filtered_df).count("from_json") == get_final_plan(
        parse_lines(lines_df)
    ).count("from_json")


def test_unquotes_literals_in_arrays_and_unknown_fields(spark):
    unchanged_fields = {
        "text": "true",
        "null": 'say "null", "true"]',
        "note": "x,",
        "lang": "false",
    }
    line = unchanged_fields | {
        "truncated": "false",
        "tags": ["null", "true", ["false"], {"deep": "true"}],
        "source": "null",
    }
    (repaired,) = collect_records(
        make_feed_lines_df(spark, [line]).select(
            unquoted_line("raw_line").alias("line")
        )
    )
    unquoted_fields = {
        "truncated": False,
        "tags": [None, True, [False], {"deep": True}],
        "source": None,
    }
    assert json.loads(repaired["line"]) == unchanged_fields | unquoted_fields


def test_count_feed_keys_leaves_session_config_unchanged(spark):
    assert rows(
        count_feed_keys(make_feed_lines_df(spark, ['{"a": 1, "a": null}'])),
        "key_name",
        "null_values",
    ) == [("a", 1)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
