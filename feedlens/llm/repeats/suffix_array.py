"""A range-partitioned suffix array: sampled splitters assign suffixes to buckets, and multikey quicksort sorts each.

A suffix is a record (see :mod:`records`) whose leading bytes are its key. The remaining bytes encode its location.
They are part of the sort order, so splitters can also split a skewed key, such as one shared by a third of the corpus.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.arrays import group_offsets, concat_ranges
from feedlens.llm.repeats.records import (
    BUCKETED_BLOCK_SCHEMA,
    BlockCodec,
    partition_by_bucket,
    coalesce_records,
)
from feedlens.workspace import materialize, materialize_measuring, release

_SAMPLES_PER_BUCKET = 256

Batches = Iterator[pa.RecordBatch]


def multikey_quicksort(records: np.ndarray) -> np.ndarray:
    """Return the indices that sort records whose width is a multiple of eight (Bentley and Sedgewick, 1997).

    Each partition is split three ways on one eight-byte symbol; only records equal to the pivot advance to the next
    symbol, so a shared prefix is read once. All partitions at the same recursion level are split together.
    """
    symbols = np.ascontiguousarray(records).view(">u8").astype(np.uint64)
    num_records, num_symbols = symbols.shape
    order = np.arange(num_records)
    rng = np.random.default_rng(0)
    start, size, depth = np.array([[0], [num_records], [0]])
    while (unsorted := (size > 1) & (depth < num_symbols)).any():
        start = start[unsorted]
        size = size[unsorted]
        depth = depth[unsorted]
        record_idx = order[concat_ranges(start, size)]
        offsets = group_offsets(size)[:-1]
        values = symbols.ravel()[record_idx * num_symbols + np.repeat(depth, size)]
        pivots = np.repeat(
            np.sort(values[offsets + rng.integers(size, size=(3, len(size)))], axis=0)[
                1
            ],
            size,
        )
        partitions = []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(start, counts)] = record_idx[np.flatnonzero(mask)]
            partitions.append((start, counts, depth + depth_step))
            start = start + counts
        start, size, depth = (
            np.stack(column, axis=1).ravel() for column in zip(*partitions)
        )
    return order


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix buckets in a scratch table, plus the neighbouring suffixes across each bucket's boundaries."""

    buckets: DataFrame
    neighbours: Broadcast
    blocks: BlockCodec

    def scan(
        self, compare: Callable[[np.ndarray, slice], Iterable]
    ) -> Callable[[Batches], Iterator]:
        """Return a function over batches of :attr:`buckets` that calls ``compare(suffixes, bucket_slice)`` per bucket.

        ``suffixes[bucket_slice]`` is the bucket itself. It is preceded by the first suffix, in any bucket, that has
        the previous bucket's last key, and followed by the first suffix of the next bucket.
        """
        neighbours, codec = self.neighbours, self.blocks

        def scan_buckets(batches: Batches) -> Iterator:
            for batch in batches:
                for bucket, block in zip(batch["bucket"].to_pylist(), batch["records"]):
                    before, after = (
                        np.frombuffer(neighbour, np.uint8).reshape(-1, codec.width)
                        for neighbour in neighbours.value[bucket]
                    )
                    suffixes = np.concatenate([before, codec.unpack([block]), after])
                    yield from compare(
                        suffixes, slice(len(before), len(suffixes) - len(after))
                    )

        return scan_buckets


def sort_suffixes(
    source: DataFrame,
    extract_suffixes: Callable[[Batches], Iterator[np.ndarray]],
    width: int,
    key_width: int,
    bucket_bytes: int,
) -> SuffixArray:
    """Sort the records that ``extract_suffixes`` yields for each partition of ``source`` into similarly sized buckets.

    Three records per bucket are collected to the driver: its splitter and its two boundary records. If ``source`` is
    a scratch table, it is released before the shuffle begins.
    """
    sc = source.sparkSession.sparkContext
    codec = BlockCodec(width)
    sample_fraction = _SAMPLES_PER_BUCKET * width / bucket_bytes

    def pack_and_sample(batches: Batches) -> Batches:
        for records in coalesce_records(extract_suffixes(batches)):
            sample = records[
                np.random.default_rng(len(records)).random(len(records))
                < sample_fraction
            ]
            row = {
                "records": codec.pack(records),
                "size": records.nbytes,
                "sample": list(map(bytes, sample)),
            }
            types = {
                "records": pa.binary(),
                "size": pa.int64(),
                "sample": pa.list_(pa.binary()),
            }
            yield pa.RecordBatch.from_pylist([row], pa.schema(types))

    packed = source.mapInArrow(
        pack_and_sample, "records binary, size long, sample array<binary>"
    )
    unsorted, metrics = materialize_measuring(packed, size=F.sum("size"))
    release(source)
    splitters = sc.broadcast(
        np.array(
            _select_splitters(unsorted, -(-(metrics["size"] or 0) // bucket_bytes)),
            f"S{width}",
        )
    )

    def assign_buckets(batches: Batches) -> Batches:
        for records in coalesce_records(
            codec.unpack([block]) for batch in batches for block in batch["records"]
        ):
            yield codec.deal(
                records,
                np.searchsorted(
                    splitters.value, records.view(f"S{width}").ravel(), "right"
                ),
            )

    def sort_bucket(bucket_table: pa.Table) -> pa.Table:
        records = codec.unpack(bucket_table["records"])
        records = records.take(multikey_quicksort(records), axis=0)
        last_key = records[
            (records[:, :key_width] == records[-1, :key_width]).all(axis=1).argmax()
        ]
        boundaries = {"first": [records[0].tobytes()], "last_key": [last_key.tobytes()]}
        return pa.table(
            {
                "bucket": bucket_table["bucket"][:1],
                "records": [codec.pack(records)],
                **boundaries,
            }
        )

    shuffled = partition_by_bucket(
        unsorted.select("records").mapInArrow(assign_buckets, BUCKETED_BLOCK_SCHEMA),
        len(splitters.value) + 1,
    )
    buckets = materialize(
        shuffled.applyInArrow(
            sort_bucket, f"{BUCKETED_BLOCK_SCHEMA}, first binary, last_key binary"
        )
    )
    release(unsorted)
    boundaries = sorted(buckets.select("bucket", "first", "last_key").collect())
    return SuffixArray(
        buckets, sc.broadcast(_find_boundary_neighbours(boundaries, key_width)), codec
    )


def _select_splitters(unsorted: DataFrame, num_buckets: int) -> list[bytes]:
    """Return evenly spaced records of the sorted sample, without collecting the sample to the driver."""
    if num_buckets < 2:
        return []
    partitioned_sample = unsorted.select(
        F.explode("sample").alias("record")
    ).repartitionByRange(num_buckets, "record")
    lower_bounds = (
        partitioned_sample.withColumn("slice", F.spark_partition_id())
        .groupBy("slice")
        .agg(F.min("record").alias("record"))
    )
    return sorted(bytes(row.record) for row in lower_bounds.collect())[1:]


def _find_boundary_neighbours(
    boundaries: list, key_width: int
) -> dict[int, tuple[bytes, bytes]]:
    neighbours, before = {}, b""
    for (bucket, _, last_key), after in zip(
        boundaries, [*(row.first for row in boundaries[1:]), b""]
    ):
        neighbours[bucket] = before, bytes(after)
        if last_key[:key_width] != before[:key_width]:
            before = bytes(last_key)
    return neighbours
