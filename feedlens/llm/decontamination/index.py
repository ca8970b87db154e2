"""Build and query a positional inverted index of a corpus, stored as a Parquet table.

The index is partitioned by document: each row is a segment holding the posting lists for a few megabytes of complete
texts. Postings for even the most frequent term are therefore spread across all tasks, and no postings are shuffled
during indexing or search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.common.arrays import list_array
from feedlens.llm.common.batches import as_bytes, slice_text_batches
from feedlens.llm.decontamination.postings import Phrases, Segment
from feedlens.workspace import materialize, new_scratch_path, scratch_scope

_SEGMENT_SCHEMA = "doc_ids array<long>, lengths array<long>, terms binary, frequencies binary, gaps binary"
_MATCH_SCHEMA = (
    "segment long, row long, doc_id long, item_id string, start long, end long"
)
# Each row is megabytes in size and already compressed.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted, segmented index that is built once and can be queried for any number of benchmarks."""

    segments: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str | None = None, segment_bytes: int = 4 << 20
    ) -> "PositionalIndex":
        """Index all terms in ``text`` and write a new table to ``path``, or to a scratch location by default.

        Each row is indexed as a separate document regardless of its ``doc_id``. Null texts have no terms, and other
        columns are ignored.
        """

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, segment_bytes):
                segment = Segment.of(as_bytes(batch["text"]))
                list_columns = {"doc_ids": batch["doc_id"], "lengths": segment.lengths}
                yield pa.record_batch(
                    {
                        name: list_array(values, [len(batch)])
                        for name, values in list_columns.items()
                    }
                    | {name: [blob] for name, blob in segment.stored().items()}
                )

        path = path or new_scratch_path(documents.sparkSession)
        segments = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            build_segments, _SEGMENT_SCHEMA
        )
        segments.withColumn("segment", F.monotonically_increasing_id()).write.options(
            **_LARGE_ROW_WRITE_OPTIONS
        ).parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an index that :meth:`build` wrote to ``path``."""
        return cls(spark.read.schema(f"{_SEGMENT_SCHEMA}, segment long").parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed row, keyed by ``segment`` and ``row``."""
        exploded = self.segments.select(
            "segment", F.posexplode(F.arrays_zip("doc_ids", "lengths"))
        )
        return exploded.selectExpr(
            "segment",
            "bigint(pos) AS row",
            "col.doc_ids AS doc_id",
            "col.lengths AS n_words",
        )

    def matches(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``start`` and ``end`` for each match of ``window`` consecutive item terms.

        ``items`` must have ``item_id`` and ``text`` columns. An item shorter than ``window`` is matched as a single
        phrase, and an item with no terms never matches. ``slop`` is the maximum total number of intervening terms in
        a match. Positions are term offsets within the document, and ``end`` is exclusive. Items are broadcast in
        blocks of about ``block_bytes``, with one index scan per block, so any number of items is supported.
        """
        results = [
            materialize(self._search(ids, texts, window, slop))
            for ids, texts in _blocks(items, block_bytes)
        ]
        return reduce(DataFrame.union, results)

    def contamination(self, items: DataFrame, **search_options) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` and the sorted matching ``item_ids`` for every indexed row.

        ``n_hit`` is the number of terms covered by any match. ``search_options`` are passed to :meth:`matches`. Item
        ids are deduplicated; items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
        """
        hits = self.matches(items, **search_options).groupBy("segment", "row")
        hits = hits.agg(
            _count_covered_positions(
                F.sort_array(F.collect_set(F.struct("start", "end")))
            ).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        joined = self.documents().join(hits, ["segment", "row"], "left")
        return joined.selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )

    def _search(
        self, item_ids: list[str], texts: list[bytes], window: int, slop: int
    ) -> DataFrame:
        items_bc = self.segments.sparkSession.sparkContext.broadcast((item_ids, texts))

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids = pa.array(items_bc.value[0], pa.string())
            phrases = Phrases.windows_of(items_bc.value[1], window)
            for row in (row for batch in batches for row in batch.to_pylist()):
                segment = Segment.restored(
                    row["terms"], row["frequencies"], row["gaps"], row["lengths"]
                )
                phrase_idx, doc_idx, start, end = segment.search(phrases, slop).T
                doc_ids = pa.array(row["doc_ids"], pa.int64()).take(doc_idx)
                columns = (
                    np.full_like(start, row["segment"]),
                    doc_idx,
                    doc_ids,
                    ids.take(phrases.item[phrase_idx]),
                )
                yield pa.record_batch(
                    [*columns, start, end],
                    ["segment", "row", "doc_id", "item_id", "start", "end"],
                )

        return self.segments.mapInArrow(search_segments, _MATCH_SCHEMA)


def drop_contaminated(
    documents: DataFrame, items: DataFrame, **search_options
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a match for any benchmark item. Rows with a null id are kept."""
    with scratch_scope(documents.sparkSession) as retain:
        leaked = retain(
            PositionalIndex.build(documents)
            .matches(items, **search_options)
            .select("doc_id")
            .distinct()
        )
    return documents.join(leaked, documents["doc_id"] == leaked["doc_id"], "left_anti")


def _blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[list[str], list[bytes]]]:
    """Collect items to the driver one block at a time. Always yields at least one block."""
    valid_items = items.selectExpr(
        "string(item_id) AS item_id", "binary(text) AS text"
    ).filter("text IS NOT NULL")
    n_blocks = (
        valid_items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    for index in range(n_blocks):
        block = (
            valid_items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == index
            )
            .distinct()
            .collect()
        )
        yield [row.item_id for row in block], [bytes(row.text) for row in block]


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions in the union of ``spans``, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            (acc["size"] + end - F.greatest(acc["end"], span["start"])).alias("size"),
            end.alias("end"),
        )

    return F.aggregate(
        spans, F.expr("named_struct('size', 0L, 'end', 0L)"), merge_span
    )["size"]
