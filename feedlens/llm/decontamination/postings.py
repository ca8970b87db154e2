"""Posting lists and phrase search for a single index segment."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from feedlens.llm.common.arrays import (
    group_offsets,
    group_indices,
    concat_ranges,
    sorted_distinct,
)
from feedlens.llm.common.batches import slice_by_size
from feedlens.llm.common.words import Words

_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_POSITION_MASK = 0xFFFFFFFF
_CANDIDATE_BATCH_SIZE = 1 << 20


def split_terms(texts: Sequence[bytes]) -> Words:
    """Tokenize texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A to Z."""
    return Words.of(
        [text.translate(_CASE_FOLD_TABLE).split() for text in texts], pa.binary()
    )


@dataclass(frozen=True)
class Phrases:
    """Phrase queries, each with a source ``item`` index, a ``length`` and a row of vocabulary codes in ``terms``."""

    vocabulary: pa.Array
    terms: np.ndarray
    length: np.ndarray
    item: np.ndarray

    @classmethod
    def windows_of(cls, texts: Sequence[bytes], window: int) -> "Phrases":
        """Build a phrase for each sliding window of ``window`` terms. Shorter texts yield one if they have any term."""
        words = split_terms(texts)
        counts = np.where(words.counts > 0, np.maximum(words.counts - window + 1, 1), 0)
        item_idx = group_indices(counts)
        starts = concat_ranges(group_offsets(words.counts)[:-1], counts)
        lengths = np.minimum(words.counts, window)[item_idx]
        terms = words.codes.astype(np.int32).take(
            starts[:, None] + np.arange(lengths.max(initial=1)), mode="clip"
        )
        return cls(words.vocabulary, terms, lengths, item_idx)


@dataclass(frozen=True)
class Segment:
    """A positional inverted index over a batch of complete documents. Positions are term offsets within the segment.

    ``postings`` is a sorted array of ``term << 32 | position``, so each term's posting list is contiguous.
    """

    vocabulary: pa.Array
    postings: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Segment":
        """Build an index segment from ``texts``."""
        words = split_terms(texts)
        return cls(
            words.vocabulary,
            np.sort(words.codes << 32 | np.arange(len(words.codes))),
            words.counts,
        )

    def stored(self) -> dict[str, bytes]:
        """Serialize the terms, term frequencies and delta-encoded positions as separate compressed blobs."""
        return {
            "terms": zstandard.compress(
                b" ".join(self.vocabulary.to_numpy(zero_copy_only=False)), 1
            ),
            "frequencies": _compress_ints(np.bincount(self.postings >> 32)),
            "gaps": _compress_ints(
                np.diff(self.postings & _POSITION_MASK, prepend=0)
                % max(len(self.postings), 1)
            ),
        }

    @classmethod
    def restored(
        cls, terms: bytes, frequencies: bytes, gaps: bytes, lengths: Sequence[int]
    ) -> "Segment":
        """Deserialize a segment from the output of :meth:`stored` and the document ``lengths``."""
        positions = np.cumsum(_decompress_ints(gaps))
        postings = group_indices(_decompress_ints(frequencies)) << 32 | positions % max(
            len(positions), 1
        )
        return cls(
            pa.array(zstandard.decompress(terms).split(), pa.binary()),
            postings,
            np.array(lengths, np.int64),
        )

    def search(self, phrases: Phrases, slop: int) -> np.ndarray:
        """Return a (phrase index, document index, start, end) row for each position where a phrase match starts.

        Terms must appear in order within a single document, with at most ``slop`` intervening terms in total.
        Candidate start positions come from each phrase's rarest term and are pruned against the remaining posting
        lists in order of increasing frequency.
        """
        segment_codes = pc.index_in(
            phrases.vocabulary, value_set=self.vocabulary
        ).fill_null(len(self.vocabulary))
        terms = segment_codes.to_numpy().astype(np.int64)[phrases.terms]
        frequencies = np.bincount(
            self.postings >> 32, minlength=len(self.vocabulary) + 1
        )
        term_freqs = np.where(
            np.arange(terms.shape[1]) < phrases.length[:, None],
            frequencies[terms],
            _POSITION_MASK,
        )
        candidates = np.flatnonzero(term_freqs.min(axis=1) > 0)
        term_order = np.argsort(term_freqs[candidates], axis=1)
        min_freqs = term_freqs[candidates].min(axis=1)
        list_starts = group_offsets(frequencies)
        matches = [np.empty((0, 4), np.int64)]
        for batch in slice_by_size(min_freqs * (slop + 1), _CANDIDATE_BATCH_SIZE):
            row = group_indices(min_freqs[batch]) + batch.start
            rarest = self.postings[
                concat_ranges(
                    list_starts[terms[candidates[batch], term_order[batch, 0]]],
                    min_freqs[batch],
                )
            ]
            starts = ((rarest & _POSITION_MASK) - term_order[row, 0])[
                :, None
            ] - np.arange(slop + 1)
            row, start = np.divmod(
                sorted_distinct((row[:, None] << 32 | starts)[starts >= 0]), 1 << 32
            )
            for rank in range(1, terms.shape[1]):
                offset = term_order[row, rank]
                in_range = (
                    self._next_position(terms[candidates[row], offset], start + offset)
                    <= start + offset + slop
                )
                is_valid = in_range | (offset >= phrases.length[candidates[row]])
                row, start = row[is_valid], start[is_valid]
            matches.append(
                self._in_order(candidates[row], start, terms, phrases.length, slop)
            )
        return np.concatenate(matches)

    def _next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or an out-of-range sentinel if none."""
        keys = terms << 32 | positions
        found = self.postings.take(np.searchsorted(self.postings, keys), mode="clip")
        return np.where(
            (found >= keys) & (found >> 32 == terms), found & _POSITION_MASK, 1 << 31
        )

    def _in_order(
        self,
        phrase_idx: np.ndarray,
        start: np.ndarray,
        terms: np.ndarray,
        lengths: np.ndarray,
        slop: int,
    ):
        """Return the candidate matches whose terms appear in order, within ``slop`` and in a single document."""
        end = start
        for offset in range(terms.shape[1]):
            end = np.where(
                offset < lengths[phrase_idx],
                self._next_position(terms[phrase_idx, offset], end) + 1,
                end,
            )
        doc_offsets = group_offsets(self.lengths)
        doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
        is_match = end <= np.minimum(
            start + lengths[phrase_idx] + slop, doc_offsets[doc_idx + 1]
        )
        is_match &= self._next_position(terms[phrase_idx, 0], start) == start
        return np.stack(
            [
                phrase_idx,
                doc_idx,
                start - doc_offsets[doc_idx],
                end - doc_offsets[doc_idx],
            ],
            axis=1,
        )[is_match]


def _compress_ints(values: np.ndarray) -> bytes:
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(blob: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(byte_planes.T).view("<u4").ravel().astype(np.int64)
