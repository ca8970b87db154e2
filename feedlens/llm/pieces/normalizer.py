"""Text normalization that tracks the source offset of every output byte."""

from dataclasses import dataclass

import numpy as np

from feedlens.llm.common.arrays import group_offsets, concat_ranges

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie of source strings, then null-terminated replacements.

    Each 32-bit trie unit stores a label in its low byte, an end-of-rule flag in bit 8, and its child offset in bits
    10 and up, scaled by 256 if bit 9 is set. A unit with bit 31 set stores the address of a replacement.
    """

    def __init__(self, compiled_map: bytes) -> None:
        trie_size = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        self._labels = units & (1 << 31 | 0xFF)
        self._ends_rule = (units & 1 << 8) > 0
        self._children = np.arange(len(units)) ^ (
            units >> 10 << ((units & 1 << 9) >> 6)
        )
        self._addresses = units & ~(1 << 31)
        self._replacements = np.frombuffer(compiled_map, np.uint8, offset=4 + trie_size)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the longest matching rule at each character, left to right.

        Return the output bytes, their source offsets, and the length of the source prefix that maps to plain spaces.
        """
        match_lengths, addresses = self._longest_rules(data, starts)
        char_widths = np.diff(starts, append=len(data))
        unconsumed = np.ones(len(starts), bool)
        for index in np.flatnonzero(match_lengths > char_widths):
            if unconsumed[index]:
                unconsumed[
                    index
                    + 1 : np.searchsorted(starts, starts[index] + match_lengths[index])
                ] = False
        starts = starts[unconsumed]
        sizes = char_widths[unconsumed]
        is_replaced = match_lengths[unconsumed] > 0
        addresses = addresses[unconsumed][is_replaced]
        sizes[is_replaced] = (
            self._terminators[np.searchsorted(self._terminators, addresses)] - addresses
        )
        output = np.empty(sizes.sum(), np.uint8)
        replacement_mask = np.repeat(is_replaced, sizes)
        output[replacement_mask] = self._replacements[
            concat_ranges(addresses, sizes[is_replaced])
        ]
        output[~replacement_mask] = data[
            concat_ranges(starts[~is_replaced], sizes[~is_replaced])
        ]
        is_space = (sizes == 1) & (
            np.append(output, 0)[group_offsets(sizes)[:-1]] == _SPACE
        )
        return (
            output,
            np.repeat(starts, sizes),
            starts[~is_space].min(initial=len(data)),
        )

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest trie match at all ``starts`` in one vectorized traversal. Length zero means no match."""
        lengths, addresses = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        padded = np.append(data, np.uint8(0))
        while len(active):
            next_bytes = padded[starts[active] + depth]
            nodes = nodes ^ next_bytes
            has_transition = (self._labels[nodes] == next_bytes) & (next_bytes > 0)
            active = active[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            nodes = self._children[nodes]
            lengths[active[is_terminal]] = depth
            addresses[active[is_terminal]] = self._addresses[nodes[is_terminal]]
        return lengths, addresses


@dataclass(frozen=True)
class Normalizer:
    """Applies a character map, optionally removes extra spaces, and escapes the remaining ones as ``SPACE_MARK``."""

    character_map: CharacterMap | None
    add_prefix: bool
    squeeze_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the source offset of each output byte, plus a final end offset.

        All bytes produced by one character or rule match share its start offset.
        """
        data = np.frombuffer(text, np.uint8)
        is_char_start = (data & 0xC0) != 0x80
        if self.character_map:
            data, offsets, content_start = self.character_map.rewrite(
                data, np.flatnonzero(is_char_start)
            )
        else:
            offsets = np.maximum.accumulate(
                np.arange(len(data), dtype=np.int32) * is_char_start
            )
            content_start = len(text) - len(text.lstrip(b" "))
        if self.squeeze_spaces:
            is_space = data == _SPACE
            keep_mask = ~(is_space & np.append(True, is_space)[:-1])
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        offsets = np.append(
            np.repeat(offsets, np.where(data == _SPACE, len(SPACE_MARK), 1)), len(text)
        )
        escaped = data.tobytes().replace(b" ", SPACE_MARK)
        if self.add_prefix and text:
            start = content_start if self.squeeze_spaces else 0
            escaped = SPACE_MARK + escaped
            offsets = np.append([start] * len(SPACE_MARK), offsets)
        if self.squeeze_spaces:
            escaped = escaped.decode().rstrip(SPACE_MARK.decode()).encode()
        return escaped, offsets[: len(escaped) + 1]
