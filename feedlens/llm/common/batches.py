"""Helpers for running vectorized code over texts in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.arrays import group_offsets, run_start_mask

SLICE_BYTES = 1 << 20


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or zero for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert each text to a Python string, treating nulls as empty."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices with a total size of about ``limit``. A single row is never split, even if oversized."""
    starts = np.flatnonzero(run_start_mask(group_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` that each hold about ``limit`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), limit):
            yield batch[row_slice]


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of ``struct`` into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name()
    struct_df = df.select("*", struct.alias(temp_col))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., pa.StructArray],
    schema: str,
    *inputs: Column | str,
    sizes: Callable[[pa.Array], np.ndarray] = byte_lengths,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``schema`` by applying ``compute`` to slices of ``inputs``.

    Slices are sized by applying ``sizes`` to the first input. Non-input columns stay in the JVM; there is no shuffle.
    """

    @F.arrow_udf(f"struct<{schema}>")
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(sizes(batch.field(0)), limit):
                yield compute(*batch[row_slice].flatten())

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream filter on its result.
    return with_struct_fields(df, compute_udf.asNondeterministic()(F.struct(*inputs)))
