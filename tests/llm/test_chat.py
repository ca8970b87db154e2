"""Tests for chat template rendering. All chat turns are synthetic."""

import re
from collections import defaultdict
from random import Random

from feedlens.llm.chat import ChatTemplate, render_perspectives
from tests.builders import get_final_plan, make_df, collect_records, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def get_masked_texts(row):
    return [row["text"][span["start"] : span["end"]] for span in row["mask"]]


def test_renders_each_participant_as_assistant(spark):
    turns = [
        (1, 3, "Ann", "bye"),
        (1, 0, "system", "be kind"),
        (1, 1, "Ann", "hi 😷"),
        (1, 2, "Bo Li", "<yo>"),
    ]
    result_df = render_perspectives(
        make_df(spark, TURNS_SCHEMA, turns), template=ChatTemplate("<", ">")
    )
    assert {
        row["perspective"]: (row["text"], get_masked_texts(row))
        for row in collect_records(result_df)
    } == {
        "Ann": (
            "<system\nbe kind>\n<assistant\nhi 😷>\n<user name=Bo_Li\n<yo>>\n<assistant\nbye>\n",
            ["hi 😷>", "bye>"],
        ),
        "Bo Li": (
            "<system\nbe kind>\n<user name=Ann\nhi 😷>\n<assistant\n<yo>>\n<user name=Ann\nbye>\n",
            ["<yo>>"],
        ),
    }
    assert not re.search("Python|Arrow|Cartesian", get_final_plan(result_df))


def test_parts_reassemble_long_and_edge_case_conversations(spark, at_scale):
    rng, texts = Random(0), EDGE_CASE_TEXTS[:10]
    turns = [
        (
            rng.choice((None, 1, 1, index % 40)),
            rng.choice((None, *range(50))),
            role,
            rng.choice(texts),
        )
        for index, role in enumerate(
            rng.choices(["a", "b", "c", "system", None], k=1500)
        )
    ]
    turns += [
        *turns[:20],
        (77, 0, "system", "alone"),
        (78, 0, "a", EDGE_CASE_TEXTS[-1]),
    ]
    conversations, expected = defaultdict(list), {}
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is None, turn or 0, role or "unknown", text or "")
        )
    for conv_id, messages in conversations.items():
        messages = [turn[2:] for turn in sorted(messages)]
        for perspective in {role for role, _ in messages} - {"system"}:
            headers = {role: f"user name={role}" for role, _ in messages} | {
                perspective: "assistant",
                "system": "system",
            }
            blocks = (
                f"<|im_start|>{headers[role]}\n{text}<|im_end|>\n"
                for role, text in messages
            )
            expected[conv_id, perspective] = [
                "".join(blocks),
                [f"{text}<|im_end|>" for role, text in messages if role == perspective],
            ]

    input_df = add_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, turns), "part", "mask", "count", "conversation"
    )
    reassembled = defaultdict(lambda: ["", []])
    for row in sorted(
        collect_records(render_perspectives(input_df, part_turns=300)),
        key=lambda row: row["part"],
    ):
        assert row["n_turns"] <= 300
        reassembled[row["conv_id"], row["perspective"]][0] += row["text"]
        reassembled[row["conv_id"], row["perspective"]][1] += get_masked_texts(row)
    assert reassembled == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(render_perspectives(make_df(spark, TURNS_SCHEMA, []))) == []
