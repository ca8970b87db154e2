from importlib.resources import files
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from feedlens.llm.pieces.encoding import decode_pieces, encode_pieces
from feedlens.llm.pieces.model import PieceModel
from tests.builders import get_final_plan, collect_records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_PATH,
    documents,
    generate_text,
    add_conflicting_columns,
)

ALPHABET = [
    *"ab  \t\n\r.▁",
    "é",
    "́",
    "ﬁ",
    "㍿",
    "ｶﾞ",
    "ｶ",
    "　",
    "​",
    "\x01",
    "´",
    "Å",
    "😷",
    "𒀀",
]


def make_model_with_character_map(
    name: str, remove_extra_whitespaces: bool
) -> PieceModel:
    """Build a model with the test vocabulary and one of the precompiled character maps bundled with sentencepiece."""

    def encode_proto_field(tag: int, value: bytes) -> bytes:
        return (
            bytes(
                [
                    tag,
                    len(value) & 0x7F | 0x80,
                    len(value) >> 7 & 0x7F | 0x80,
                    len(value) >> 14,
                ]
            )
            + value
        )

    compiled_map = (
        files("sentencepiece") / "package_data" / f"{name}.bin"
    ).read_bytes()
    normalizer = encode_proto_field(
        0x1A,
        encode_proto_field(0x12, compiled_map)
        + bytes([0x20, remove_extra_whitespaces]),
    )
    return PieceModel(PieceModel.read(TOKENIZER_PATH).proto + normalizer)


@pytest.mark.parametrize(
    "character_map", [None, ("nmt_nfkc_cf", True), ("nfkc", False)]
)
def test_ids_offsets_and_decoded_text_match_sentencepiece(spark, character_map):
    model = (
        make_model_with_character_map(*character_map)
        if character_map
        else PieceModel.read(TOKENIZER_PATH)
    )
    rng = Random(0)
    processor = SentencePieceProcessor(model_proto=model.proto)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 500),
        *("".join(rng.choices(ALPHABET, k=n % 12)) for n in range(600)),
    ]
    for row in collect_records(
        decode_pieces(encode_pieces(documents(spark, texts), model), model)
    ):
        expected = processor.encode_as_offset_mapping((row["text"] or "").encode())
        assert row["ids"] == expected["ids"], repr(row["text"])
        assert list(zip(row["starts"], row["ends"])) == expected["offsets"], repr(
            row["text"]
        )
        assert row["decoded"] == processor.decode(expected["ids"])


def test_single_pass_decode_matches_separate_decode(spark):
    input_df = documents(spark, EDGE_CASE_TEXTS)
    model = PieceModel.read(TOKENIZER_PATH)
    assert rows(encode_pieces(input_df, model, decode=True)) == rows(
        decode_pieces(encode_pieces(input_df, model), model)
    )


def test_offsets_refer_to_unnormalized_text(spark):
    (row,) = collect_records(
        encode_pieces(
            documents(spark, ["  ﬁne   ＤＡＹ "]),
            make_model_with_character_map("nmt_nfkc_cf", True),
        )
    )
    spans = [
        row["text"].encode()[start:end].decode()
        for start, end in zip(row["starts"], row["ends"])
    ]
    assert spans == ["ﬁne", "   ＤＡＹ"]


def test_preserves_duplicate_rows_and_extra_columns_without_shuffle(spark):
    input_df = add_conflicting_columns(
        documents(spark, [(None, "a"), (None, "a")]), "ids", "source"
    )
    encoded_df = encode_pieces(input_df, PieceModel.read(TOKENIZER_PATH))
    assert rows(encoded_df) == [(None, "a", "extra", [264], [0], [1])] * 2
    assert "Exchange" not in get_final_plan(encoded_df)
    assert rows(encode_pieces(input_df.limit(0), PieceModel.read(TOKENIZER_PATH))) == []


def test_decode_handles_null_arrays_null_ids_and_invalid_utf8(spark):
    ids_df = spark.sql(
        "VALUES (1, NULL), (2, array(1, NULL, 264, 2)), (3, array(243, 264)) AS rows(number, ids)"
    )
    assert rows(
        decode_pieces(ids_df, PieceModel.read(TOKENIZER_PATH)), "number", "decoded"
    ) == [(1, ""), (2, "a"), (3, "� a")]


def test_rejects_model_without_byte_fallback():
    without_byte_fallback = bytes([0x12, 3, 0x98, 0x02, 0])
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel(PieceModel.read(TOKENIZER_PATH).proto + without_byte_fallback)
