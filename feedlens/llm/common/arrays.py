"""Vectorized index arithmetic and hashing for NumPy arrays."""

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def group_offsets(sizes) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def group_indices(sizes) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts, sizes) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values or matrix rows."""
    differs = values[1:] != values[:-1]
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = differs.any(axis=1) if differs.ndim > 1 else differs
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def group_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each contiguous group of rows. Empty groups sum to zero."""
    sums = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(values, group_offsets(sizes)[:-1][non_empty])
    return sums


def list_array(values, sizes) -> pa.ListArray:
    """Build an Arrow list array with one list per contiguous group."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(sizes), pa.int32()), values)


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
