"""Encode texts as piece ids with source spans, and decode ids back to text."""

import re
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from feedlens.llm.common.arrays import list_array, group_offsets, struct_array
from feedlens.llm.common.batches import as_strings, with_computed_columns
from feedlens.llm.pieces.model import PieceModel
from feedlens.llm.pieces.normalizer import SPACE_MARK

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
_DECODED_SCHEMA = "decoded string"
_WORD = re.compile(rb" *[^ ]+| +")
_MAX_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_OVERHEAD = 160


def encode_pieces(
    documents: DataFrame, model: PieceModel, *, decode: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full, adding its piece ``ids`` and their source spans as ``starts`` and ``ends``.

    The ids match the sentencepiece library's, without BOS and EOS. Spans are end-exclusive UTF-8 byte offsets into
    the original text. When one character produces several pieces, the last gets its span and the others get empty
    spans. Null or empty text yields three empty lists. ``decode`` also adds the output of :func:`decode_pieces`,
    without needing a second Python worker per task.

    Rows are encoded independently, without a shuffle. Existing columns are kept unless an output column replaces them.
    """
    codec = _PieceCodec(documents.sparkSession.sparkContext.broadcast(model.proto))
    if decode:
        return with_computed_columns(
            documents,
            codec.encode_and_decode,
            f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
            "text",
        )
    return with_computed_columns(documents, codec.encode, _ENCODED_SCHEMA, "text")


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Null and empty lists decode to an empty string.

    Null ids are skipped; an out-of-vocabulary id raises an error.
    """
    codec = _PieceCodec(df.sparkSession.sparkContext.broadcast(model.proto))
    return with_computed_columns(
        df, codec.decode, _DECODED_SCHEMA, "ids", sizes=_list_lengths
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


class _WordPieceCache:
    """Lazily populated cache of BPE ids, keyed by normalized word with space markers replaced by plain spaces."""

    def __init__(self, model: PieceModel) -> None:
        self._merger = SentencePieceProcessor(model_proto=model.for_normalized_text())
        self._known: dict[bytes, bytes] = {}
        self._held = 0
        vocab_ids = list(range(len(self._merger)))
        pieces = [piece.encode() for piece in self._merger.id_to_piece(vocab_ids)]
        self.widths = np.where(
            self._merger.is_byte(vocab_ids), 1, list(map(len, pieces))
        )
        self._crosses_words = any(
            b" " in piece.replace(SPACE_MARK, b" ").lstrip(b" ") for piece in pieces
        )

    def of_texts(self, normalized: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's ids. Encodes word by word when no piece, and hence no merge, crosses a word boundary."""
        unescaped = (text.replace(SPACE_MARK, b" ") for text in normalized)
        word_lists = [
            [text] if self._crosses_words else _WORD.findall(text) for text in unescaped
        ]
        if self._held > _MAX_CACHE_BYTES:
            self._known, self._held = {}, 0
        if cache_misses := list(
            set(chain.from_iterable(word_lists)).difference(self._known)
        ):
            encoded = [
                array("i", ids).tobytes()
                for ids in self._merger.encode(cache_misses, num_threads=1)
            ]
            self._known.update(zip(cache_misses, encoded))
            self._held += sum(
                map(len, chain(cache_misses, encoded))
            ) + _CACHE_ENTRY_OVERHEAD * len(cache_misses)
        return [
            np.frombuffer(b"".join(map(self._known.get, words)), np.int32)
            for words in word_lists
        ]


class _PieceCodec:
    """Per-task encoder and decoder, each lazily initialized from the broadcast model."""

    def __init__(self, broadcast_proto) -> None:
        self._proto = broadcast_proto

    @cached_property
    def _encoder(self):
        model = PieceModel(self._proto.value)
        return model.normalizer(), _WordPieceCache(model)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto.value)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        normalizer, cache = self._encoder
        normalized, source_offsets = zip(
            *(normalizer.normalize(text.encode()) for text in as_strings(texts))
        )
        ids = cache.of_texts(normalized)
        bounds = [
            offsets[group_offsets(cache.widths[row_ids])]
            for offsets, row_ids in zip(source_offsets, ids)
        ]
        columns = {
            "ids": ids,
            "starts": [row[:-1] for row in bounds],
            "ends": [row[1:] for row in bounds],
        }
        counts = [len(row_ids) for row_ids in ids]
        return struct_array(
            **{
                name: list_array(np.concatenate(arrays, dtype=np.int32), counts)
                for name, arrays in columns.items()
            }
        )

    def decode(self, ids: pa.Array) -> pa.StructArray:
        rows = (
            row.values.drop_null().to_numpy() if row.is_valid else [] for row in ids
        )
        return struct_array(
            decoded=pa.array([self._decoder.decode(row) for row in rows], pa.string())
        )

    def encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        ids, starts, ends = self.encode(texts).flatten()
        return struct_array(
            ids=ids, starts=starts, ends=ends, decoded=self.decode(ids).field("decoded")
        )
