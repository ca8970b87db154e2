"""Fixed-width binary records, shuffled as compressed blocks instead of one Spark row per record.

A batch of records is a byte matrix with one row per record. Integers are encoded to sort bytewise in numeric order.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.group import GroupedData

from feedlens.llm.common.arrays import list_array, mix64, run_start_mask

BUCKETED_BLOCK_SCHEMA = "bucket int, records binary"
_SIGN_BIT = np.int64(-(1 << 63))
_COALESCE_BYTES = 16 << 20


def pack_integers(*columns: np.ndarray) -> np.ndarray:
    """Encode integer columns as records with eight bytes per column."""
    return (
        (np.stack(columns, axis=1, dtype=np.int64, casting="unsafe") ^ _SIGN_BIT)
        .astype(">i8")
        .view(np.uint8)
    )


def integers(records: np.ndarray) -> np.ndarray:
    """Decode records produced by :func:`pack_integers` back into integer columns."""
    return (np.ascontiguousarray(records).view(">i8") ^ _SIGN_BIT).T


@dataclass(frozen=True)
class BlockCodec:
    """Compression codec for records of a fixed ``width``. Numbers compress best ``by_column``, and text by row."""

    width: int
    by_column: bool = False

    def pack(self, records: np.ndarray) -> bytes:
        """Compress ``records`` into a single block."""
        return zstandard.compress(
            (records.T if self.by_column else records).tobytes(), 1
        )

    def unpack(self, blocks: Iterable[pa.Scalar]) -> np.ndarray:
        """Decompress ``blocks`` and concatenate their records in order."""
        parts = [
            np.frombuffer(zstandard.decompress(block.as_buffer()), np.uint8)
            for block in blocks
        ]
        return np.concatenate(
            [
                part.reshape(-1, self.width, order="F" if self.by_column else "C")
                for part in parts
            ]
        )

    def deal(self, records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Partition and compress ``records`` into one :data:`BUCKETED_BLOCK_SCHEMA` row per non-empty bucket."""
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))),
            kind="stable",
        )
        starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
        blocks = pa.array(
            [
                self.pack(records.take(part, axis=0))
                for part in np.split(order, starts)[1:]
            ],
            pa.binary(),
        )
        return pa.record_batch(
            {
                "bucket": pa.array(bucket_ids[order[starts]], pa.int32()),
                "records": blocks,
            }
        )


def coalesce_records(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce small record batches into ones large enough to bucket efficiently. Never yields an empty batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _COALESCE_BYTES:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer)


def partition_by_bucket(bucketed: DataFrame, n_buckets: int) -> GroupedData:
    """Repartition blocks into one partition per bucket and group them by bucket."""
    return bucketed.repartitionById(n_buckets, "bucket").groupBy("bucket")


@dataclass(frozen=True)
class DocumentAggregator:
    """Aggregates integers from all tasks into one row per document, shuffling blocks to avoid a row per value.

    ``keys`` lists the columns that identify a document, starting with its ID. ``name`` is the output array column.
    """

    keys: tuple[str, ...]
    name: str
    buckets: int

    def deal(self, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack the key columns and one value column into :data:`BUCKETED_BLOCK_SCHEMA` rows, bucketed by document."""
        return self._blocks().deal(
            pack_integers(*columns), mix64(columns[0].astype(np.uint64)) % self.buckets
        )

    def lists(self, bucketed: DataFrame) -> DataFrame:
        """Collect each document's values into an array, in no particular order."""

        def aggregate_bucket(blocks: pa.Table) -> pa.Table:
            *keys, values = integers(self._blocks().unpack(blocks["records"]))
            order = np.lexsort(keys)
            starts = np.flatnonzero(run_start_mask(np.stack(keys, axis=1)[order]))
            value_lists = list_array(values[order], np.diff(starts, append=len(order)))
            return pa.table(
                [*(key[order[starts]] for key in keys), value_lists],
                [*self.keys, self.name],
            )

        schema = ", ".join(
            [*(f"{key} long" for key in self.keys), f"{self.name} array<long>"]
        )
        return partition_by_bucket(bucketed, self.buckets).applyInArrow(
            aggregate_bucket, schema
        )

    def _blocks(self) -> BlockCodec:
        return BlockCodec(8 * len(self.keys) + 8, by_column=True)
