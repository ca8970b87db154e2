"""Quality classifier that models interactions between a document's word, structure and metadata features."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from xxhash import xxh3_64_intdigest

from feedlens.llm.common.arrays import (
    list_array,
    group_indices,
    run_start_mask,
    struct_array,
)
from feedlens.llm.common.batches import as_bytes, byte_lengths, with_computed_columns
from feedlens.llm.common.training import SampleLimit, sample_labelled_documents, sigmoid
from feedlens.llm.quality.factorization import FactorizationMachine, SparseRows

_CHARACTER_CLASSES = [
    chars.encode() for chars in (ascii_uppercase, digits, "#*$%&|<>", "!?", ".,;:")
]
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_NUM_LEVELS = 9

# Feature indices span three ranges: hashed words, hashed metadata, then the quantisation levels of each statistic.
_WORD_SLOTS = 1 << 16
_METADATA_SLOTS = 1 << 12
_NUM_FEATURES = _WORD_SLOTS + _METADATA_SLOTS + _NUM_STATISTICS * _NUM_LEVELS
_BYTES_PER_ROW = 256


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the ``metadata`` columns it uses in addition to the text."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_limit: SampleLimit = SampleLimit(rows=10_000, text_bytes=16 << 20),
    rank: int = 8,
    epochs: int = 6,
) -> QualityModel:
    """Fit a factorisation machine on a sample capped by ``sample_limit``.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for good). Numeric ``metadata`` columns are bucketed by order
    of magnitude, other columns are treated as categorical, and null is its own category.
    If there are no labels, every document scores 0.5.
    """

    def featurize_batch(texts: pa.Array, slots: pa.Array) -> pa.StructArray:
        rows = _extract_features(texts, slots)
        return struct_array(
            features=list_array(rows.features, rows.sizes),
            values=list_array(rows.values, rows.sizes),
        )

    inputs = documents.select(
        "doc_id", "text", _hash_metadata(documents, metadata).alias("slots")
    )
    sample = sample_labelled_documents(inputs, labels, sample_limit, "slots")
    sample = with_computed_columns(
        sample,
        featurize_batch,
        "features array<long>, values array<double>",
        "text",
        "slots",
    )
    table = sample.drop("text", "slots").toArrow().sort_by("doc_id")
    features = table["features"].combine_chunks()
    values = table["values"].combine_chunks()
    rows = SparseRows(
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
        features.value_lengths().to_numpy(),
    )
    targets = (table["label"].to_numpy() == 1).astype(float)
    return QualityModel(
        FactorizationMachine.fit(rows, targets, _NUM_FEATURES, rank, epochs),
        tuple(metadata),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is good quality. Null is treated as empty.

    Rows are scored independently, without a shuffle. An existing ``score`` is replaced; other columns are preserved.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(vars(model.machine))

    def score_batch(texts: pa.Array, slots: pa.Array) -> pa.StructArray:
        return struct_array(
            score=sigmoid(
                FactorizationMachine(**broadcast.value).margins(
                    _extract_features(texts, slots)
                )
            )
        )

    def row_sizes(texts: pa.Array) -> np.ndarray:
        return byte_lengths(texts) + _BYTES_PER_ROW

    slots = _hash_metadata(documents, model.metadata)
    return with_computed_columns(
        documents,
        score_batch,
        "score double",
        "text",
        slots,
        sizes=row_sizes,
        limit=1 << 19,
    )


def _hash_metadata(documents: DataFrame, column_names: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        is_numeric = isinstance(documents.schema[name].dataType, NumericType)
        value = (
            F.floor(F.asinh(documents[name]))
            if is_numeric
            else documents[name].cast("string")
        )
        return _WORD_SLOTS + F.pmod(
            F.xxhash64(F.lit(name), value), F.lit(_METADATA_SLOTS)
        )

    return F.array(*map(hash_column, column_names)).cast("array<long>")


def _extract_features(text_column: pa.Array, slots: pa.ListArray) -> SparseRows:
    """Build sparse features from L2-normalised word frequencies, hashed metadata and text statistics.

    Each statistic is linearly interpolated between its two nearest quantisation levels.
    """
    texts = as_bytes(text_column)
    word_hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        for text in texts
    ]
    n_words = np.array([len(words) for words in word_hashes])
    word_slots = np.concatenate(word_hashes).view(np.int64) & (_WORD_SLOTS - 1)
    keys, counts = np.unique(
        group_indices(n_words) << 32 | word_slots, return_counts=True
    )

    levels = _compute_text_statistics(texts, word_hashes).clip(0, 1) * (_NUM_LEVELS - 1)
    lower = np.minimum(levels.astype(np.int64), _NUM_LEVELS - 2)
    level_keys = np.arange(len(texts))[:, None] << 32 | (
        _NUM_FEATURES - _NUM_LEVELS * np.arange(1, _NUM_STATISTICS + 1) + lower
    )
    metadata_keys = (
        group_indices(slots.value_lengths().to_numpy()) << 32
        | slots.flatten().to_numpy()
    )

    values = [
        np.sqrt(counts / n_words[keys >> 32]),
        np.ones(len(metadata_keys)),
        1 - levels + lower,
        levels - lower,
    ]
    keys = np.concatenate([keys, metadata_keys, level_keys, level_keys + 1], axis=None)
    order = np.argsort(keys, kind="stable")
    return SparseRows(
        keys[order] & 0xFFFFFFFF,
        np.concatenate(values, axis=None)[order],
        np.bincount(keys >> 32),
    )


def _compute_text_statistics(
    texts: Sequence[bytes], word_hashes: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one row of statistics per text, each scaled to roughly [0, 1]."""
    rows = []
    for text, words in zip(texts, word_hashes):
        n_bytes, n_words, lines = (
            max(len(text), 1),
            max(len(words), 1),
            text.split(b"\n"),
        )
        trigrams = np.sort(words[:-2] + 3 * words[1:-1] + 9 * words[2:])
        rows.append(
            [
                *(
                    ((len(text) - len(text.translate(None, chars))) / n_bytes) ** 0.5
                    for chars in _CHARACTER_CLASSES
                ),
                n_words.bit_length() / 16,
                n_bytes / n_words / 16,
                (n_words // len(lines)).bit_length() / 8,
                1 - len(set(lines)) / len(lines),
                np.count_nonzero(words[1:] == words[:-1]) / n_words,
                np.count_nonzero(run_start_mask(np.sort(words))) / n_words,
                np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
            ]
        )
    return np.array(rows)
