"""Tokenization and word-level feature extraction for language identification."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlens.llm.common.arrays import group_sums, group_offsets
from feedlens.llm.common.words import Words, character_ngrams, code_points

HASHED_FEATURES = 1 << 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4


@dataclass(frozen=True)
class Tokens:
    """Lowercased runs of Unicode letters and marks, with start and end offsets and a per-text ``has_letter`` flag."""

    words: Words
    starts: np.ndarray
    ends: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        """Tokenize ``texts``. Offsets are in code points, relative to the start of each text."""
        sizes = np.array([len(text) + 1 for text in texts], np.int64)
        chars = code_points("".join([f"{text} " for text in texts]))
        char_counts = np.bincount(chars, minlength=1)
        fold_table = np.full(len(char_counts), ord(" "), np.uint32)
        is_letter = np.zeros(len(char_counts), bool)
        for code_point in np.flatnonzero(char_counts).tolist():
            if (category := unicodedata.category(chr(code_point))[0]) in "LM":
                fold_table[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    category == "L",
                )
        normalized = fold_table.take(chars)
        boundaries = np.flatnonzero(np.diff(normalized != ord(" "), prepend=False))
        starts = boundaries[::2]
        ends = boundaries[1::2]
        text_offsets = group_offsets(sizes)
        counts = np.diff(np.searchsorted(starts, text_offsets))
        joined = pa.array([normalized.tobytes().decode("utf-32-le").strip(" ")])
        encoded = (
            pc.ascii_split_whitespace(joined)
            .flatten()[: len(starts)]
            .dictionary_encode()
        )
        words = Words(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )
        base_offsets = np.repeat(text_offsets[:-1], counts)
        return cls(
            words,
            starts - base_offsets,
            ends - base_offsets,
            group_sums(is_letter.take(chars), sizes),
        )


def build_lexicons(
    words: Words, labels: np.ndarray, n_langs: int, min_count: int = 3
) -> list[pa.Array]:
    """Build one lexicon per language.

    A word is included if it occurs at least ``min_count`` times in the language and its relative frequency there is
    at least a fifth of its highest relative frequency in any language.
    """
    counts = np.bincount(
        words.codes * n_langs + labels, minlength=len(words.vocabulary) * n_langs
    )
    counts = counts.reshape(-1, n_langs)
    relative_freqs = counts / np.maximum(counts.sum(axis=0), 1)
    in_lexicon = (counts >= min_count) & (
        5 * relative_freqs >= relative_freqs.max(axis=1, keepdims=True)
    )
    return [words.vocabulary.filter(mask) for mask in in_lexicon.T]


def extract_word_features(
    words: Words, lexicons: Sequence[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary's sparse features as parallel arrays of word ids and feature ids.

    Hashed features cover n-grams of up to three characters, and prefixes and suffixes of up to four. They are
    followed by one membership feature per lexicon.
    """
    word_ids, feature_ids = [], []
    for ngrams in character_ngrams(words.strings(), range(1, _MAX_AFFIX_LENGTH + 2)):
        selector = slice(None) if ngrams.length <= _MAX_NGRAM_LENGTH else ngrams.at_edge
        word_ids.append(ngrams.word[selector])
        feature_ids.append(
            ngrams.hashes[selector].view(np.int64) & (HASHED_FEATURES - 1)
        )
    for index, lexicon in enumerate(lexicons):
        word_ids.append(np.flatnonzero(pc.is_in(words.vocabulary, value_set=lexicon)))
        feature_ids.append(np.full(len(word_ids[-1]), HASHED_FEATURES + index))
    return np.concatenate(word_ids), np.concatenate(feature_ids)
