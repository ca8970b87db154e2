"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

from feedlens.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max
_LEVEL_STEP = mix64(np.array([GOLDEN_GAMMA]))[0] | np.uint64(1)
# Lookup table for the inverse CDF of a Poisson distribution with mean 1, sampled at 2^16 points.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)


@dataclass(frozen=True)
class WeightedSets:
    """A flattened batch of sets: 64-bit ``elements``, their positive ``weights``, and the size of each set."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Sequence[bytes], shingle_size: int) -> "WeightedSets":
        """Build each text's set of ``shingle_size``-word shingles, weighted by frequency.

        A shorter text yields one shingle. Words are split on ASCII whitespace, and only A to Z are lowercased.
        """
        tokenized = [text.lower().split() for text in texts]
        padded = [words + [b""] * (shingle_size - len(words)) for words in tokenized]
        hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(padded)), np.uint64
        )
        shingles = np.zeros(len(hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            shingles = mix64(shingles) + hashes[offset : offset + len(shingles)]
        bounds = group_offsets([len(words) for words in padded])
        sets = [
            np.unique(shingles[start : end - shingle_size + 1], return_counts=True)
            for start, end in zip(bounds, bounds[1:])
        ]
        elements, weights = zip(*sets)
        return cls(
            np.concatenate(elements),
            np.concatenate(weights),
            np.array([len(values) for values in elements]),
        )

    def strips(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split weights into unit-width strips; return each one's set index, hash and remaining weight at its start.

        For integer weights, the Jaccard similarity of the strips equals the weighted Jaccard similarity of the sets.
        """
        counts = np.ceil(self.weights).astype(np.int64)
        element_idx = group_indices(counts)
        strip_offsets = concat_ranges(0, counts)
        hashes = mix64(
            self.elements[element_idx] + strip_offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        return (
            group_indices(self.sizes)[element_idx],
            hashes,
            self.weights[element_idx] - strip_offsets,
        )


def compute_dart_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Compute a DartMinHash signature with ``length`` slots for each set.

    The probability that two sets collide in a slot equals their weighted Jaccard similarity.

    Each element's weight-rank plane is divided into unit regions. A region's hash determines its dart count and each
    dart's position and slot. For each slot, a set keeps the minimum rank among the darts that fall within its weights.
    Rank levels are scanned in order until every slot is filled, which takes about ``length * log(length)`` darts, or
    one per unit of weight, instead of ``length`` hashes per element.
    """
    set_idx, strip_hashes, remaining_weights = sets.strips()
    total_weights = np.bincount(
        set_idx, np.minimum(remaining_weights, 1), len(sets.sizes)
    )
    signatures = np.full((len(total_weights), length), _EMPTY_SLOT)
    next_level = np.zeros(len(total_weights), np.int64)
    target_darts = length * max(math.log(length), 1)
    while (
        incomplete := (signatures == _EMPTY_SLOT).any(axis=1) & (total_weights > 0)
    ).any():
        level_counts = np.zeros(len(total_weights), np.int64)
        level_counts[incomplete] = np.ceil(target_darts / total_weights[incomplete])
        active = np.flatnonzero(incomplete[set_idx])
        region_strips = np.repeat(active, level_counts[set_idx[active]])
        region_levels = concat_ranges(
            next_level[set_idx[active]], level_counts[set_idx[active]]
        ).view(np.uint64)
        region_hashes = mix64(strip_hashes[region_strips] + region_levels * _LEVEL_STEP)
        dart_counts = _POISSON_DART_COUNTS[(region_hashes >> 48).view(np.int64)]
        for dart_number in range(1, dart_counts.max() + 1):
            region_idx = np.flatnonzero(dart_counts >= dart_number)
            darts = mix64(region_hashes[region_idx] + np.uint64(dart_number))
            dart_strips = region_strips[region_idx]
            # Dart bit layout: 32 bits for the rank within its level, 16 for the slot, 16 for the position in its strip.
            ranks = region_levels[region_idx] << 32 | darts >> 32
            ranks[
                (darts & 0xFFFF).view(np.int64)
                >= remaining_weights[dart_strips] * 0x10000
            ] = _EMPTY_SLOT
            slots = ((darts >> 16 & 0xFFFF) * length >> 16).view(np.int64)
            np.minimum.at(
                signatures.ravel(), set_idx[dart_strips] * length + slots, ranks
            )
        next_level = next_level + level_counts
        target_darts = length
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band to a key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys * GOLDEN_GAMMA + values)
    return keys.view(np.int64)
