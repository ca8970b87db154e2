"""Small test corpora. All texts, including the PII in them, are synthetic."""

import os
from random import Random

from tests.builders import make_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
TOKENIZER_PATH = os.path.join(
    os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "123 !?",
    "é😷𒀀 İ ǅ ß́",
    "﻿a b c\x85d",
    "▁ ▁▁a <s> </s> <unk> <0x41>  two  spaces ",
    "ab " * 20_000,
    "a" * 30_000,
]


def generate_text(
    rng: Random,
    num_words: int,
    syllables: str = "ba be bi ko ku la le mi mo nu ra ri sa so ta te",
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, texts):
    """Build a documents DataFrame from texts (assigned ids from 0) or from (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))
