"""Dictionary-encoded words and their character n-grams. Each distinct word in a batch is processed once."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlens.llm.common.arrays import GOLDEN_GAMMA, mix64, group_indices, concat_ranges


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order: ``codes`` index into ``vocabulary``; ``counts`` gives words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Iterable[Sequence[str | bytes]],
        value_type: pa.DataType = pa.string(),
    ) -> "Words":
        """Dictionary-encode texts that are already tokenized."""
        word_lists = pa.array(texts, pa.list_(value_type))
        encoded = word_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )

    def strings(self) -> np.ndarray:
        """Return the vocabulary as an array of Python objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Ngrams:
    """N-grams of a single length, each with its ``word`` index, its hash, and whether it is a prefix or suffix."""

    length: int
    word: np.ndarray
    hashes: np.ndarray
    at_edge: np.ndarray


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def character_ngrams(words: Sequence[str], lengths: Sequence[int]) -> Iterator[Ngrams]:
    """Yield hashed character n-grams for each of ``lengths``, padding every word with a space on both sides."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    chars = code_points(f" {'  '.join(words)} ")[: sizes.sum()].astype(np.uint64)
    word_ids = group_indices(sizes)
    offsets = concat_ranges(0, sizes)
    remaining = sizes[word_ids] - offsets
    hashes = np.ones(len(chars), np.uint64)
    for length in range(1, max(lengths) + 1):
        last_chars = chars[length - 1 :]
        hashes *= GOLDEN_GAMMA
        hashes[: len(last_chars)] += last_chars
        if length in lengths:
            idx = np.flatnonzero(remaining >= length)
            yield Ngrams(
                length,
                word_ids[idx],
                mix64(hashes[idx]),
                (offsets[idx] == 0) | (remaining[idx] == length),
            )
