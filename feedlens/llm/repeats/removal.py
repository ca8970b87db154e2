"""Exact substring deduplication: remove sufficiently long byte sequences that also occur in an earlier document.

Sorting all suffixes with their keys would shuffle fifty times the corpus size, so the suffix array is built sparsely
first and densely only where needed:

1. Sparse pass: sort one suffix per repeated anchor, keyed by its whole anchor run (see :mod:`anchors`). If it
   matches a suffix of an earlier document, so do all its windows.
2. Dense pass: where adjacent suffixes share an anchor but their runs differ, only some windows may match. The earliest
   occurrences of each distinct run are expanded to one suffix per window, and those are sorted the same way.

Both passes compare the raw bytes, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.arrays import (
    list_array,
    group_indices,
    concat_ranges,
    run_start_mask,
    struct_array,
)
from feedlens.llm.common.batches import (
    as_bytes,
    slice_by_size,
    slice_text_batches,
    with_computed_columns,
)
from feedlens.llm.repeats.anchors import (
    SLICE_BYTES,
    estimate_anchor_buckets,
    anchor_length,
    find_anchor_runs,
    find_repeated_anchors,
)
from feedlens.llm.repeats.records import (
    BUCKETED_BLOCK_SCHEMA,
    DocumentAggregator,
    pack_integers,
    integers,
)
from feedlens.llm.repeats.suffix_array import Batches, SuffixArray, sort_suffixes
from feedlens.workspace import materialize, release, scratch_scope, session_settings

# Keep Arrow batches small: blocks are large rows, and each unpacks to several times its size.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_RECORD_BATCH_SIZE = 1 << 16


def remove_repeats(
    documents: DataFrame, min_bytes: int = 50, bucket_bytes: int = 24 << 20
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns, for every input row, ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and exclusive
    ``end``, and the ``kept`` bytes, which may end mid-character. Texts are treated as UTF-8 bytes, and null as empty.
    Rows that share an id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Other columns are ignored. Each sort task holds about ``bucket_bytes`` of suffixes; raise it on large executors.
    """
    if not 8 <= min_bytes <= 512:
        raise ValueError("min_bytes must lie between 8 and 512.")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    # The digest distinguishes different texts that share a doc_id.
    hashed_texts = texts.withColumn("digest", F.hash("text").cast("long"))
    with scratch_scope(documents.sparkSession) as keep, session_settings(
        documents.sparkSession, _SMALL_BATCH_CONF
    ):
        spans = keep(
            _find_repeated_spans(
                hashed_texts.filter("doc_id IS NOT NULL"), min_bytes, bucket_bytes
            )
        )
    output_schema = (
        "n_bytes long, removed array<struct<start long, end long>>, kept binary"
    )
    deduplicated = with_computed_columns(
        hashed_texts.join(spans, ["doc_id", "digest"], "left"),
        _remove_spans,
        output_schema,
        "text",
        "spans",
    )
    return deduplicated.select("doc_id", "n_bytes", "removed", "kept")


def _find_repeated_spans(
    documents: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    num_buckets = estimate_anchor_buckets(documents, window, bucket_bytes)
    sparse_layout = _SuffixRecordLayout(window, window - anchor_length(window))
    dense_layout = _SuffixRecordLayout(window, 0)
    aggregator = DocumentAggregator(("doc_id", "digest"), "spans", num_buckets)

    def extract_spans(
        suffix_array: SuffixArray, layout: _SuffixRecordLayout
    ) -> DataFrame:
        scan_fn = suffix_array.scan(
            lambda suffixes, bucket_slice: [
                aggregator.deal(*layout.repeated_spans(suffixes, bucket_slice))
            ]
        )
        return materialize(
            suffix_array.buckets.mapInArrow(scan_fn, BUCKETED_BLOCK_SCHEMA)
        )

    anchors = materialize(
        find_repeated_anchors(documents.select("doc_id", "text"), window, num_buckets)
    )
    sparse_array = sort_suffixes(
        documents.join(anchors, "doc_id"),
        sparse_layout.at_anchors,
        *sparse_layout.widths,
        bucket_bytes
    )
    sparse_spans = extract_spans(sparse_array, sparse_layout)
    dense_array = sort_suffixes(
        sparse_array.buckets,
        sparse_array.scan(sparse_layout.undecided_windows),
        *dense_layout.widths,
        bucket_bytes
    )
    dense_spans = extract_spans(dense_array, dense_layout)
    release(anchors, dense_array.buckets)
    return aggregator.lists(sparse_spans.union(dense_spans))


@dataclass(frozen=True)
class _SuffixRecordLayout:
    """Binary layout of a fixed-width suffix record.

    The key holds up to ``window`` bytes from the start of the suffix, up to ``context`` preceding bytes, and the
    padding length of each. It is followed by the document id and the suffix's *location*: ``digest << 32 | offset``.
    """

    window: int
    context: int

    @property
    def key_width(self) -> int:
        return (self.window + self.context + 2 + 7) // 8 * 8

    @property
    def widths(self) -> tuple[int, int]:
        return self.key_width + 16, self.key_width

    def at_anchors(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield suffix records for the listed ``anchors`` of each text, each keyed by the bytes of its anchor run."""
        for batch in slice_text_batches(batches, SLICE_BYTES):
            runs = find_anchor_runs(batch["text"], self.window)
            anchor_lists = batch["anchors"]
            anchor_mask = np.zeros(len(runs.data), bool)
            anchor_mask[
                np.repeat(runs.offsets[:-1], anchor_lists.value_lengths())
                + anchor_lists.flatten().to_numpy()
            ] = True
            selected_runs = np.flatnonzero(anchor_mask[runs.anchor])
            windows = sliding_window_view(
                np.pad(runs.data, (self.context, 0)), self.context + self.window
            )
            for chunk in np.array_split(
                selected_runs, len(selected_runs) // _RECORD_BATCH_SIZE + 1
            ):
                text_idx = runs.text[chunk]
                anchor_pos = runs.anchor[chunk]
                locations = batch["digest"].to_numpy()[text_idx] << 32 | (
                    anchor_pos - runs.offsets[text_idx]
                )
                padding = (
                    self.context - (anchor_pos - runs.first[chunk]),
                    anchor_pos - runs.last[chunk],
                )
                yield self._records(
                    windows[anchor_pos],
                    np.stack(padding, axis=1),
                    batch["doc_id"].to_numpy()[text_idx],
                    locations,
                )

    def repeated_spans(
        self, suffixes: np.ndarray, bucket_slice: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the id, digest and ``start << 32 | end`` of each suffix whose key occurs in an earlier document."""
        duplicates = suffixes[bucket_slice][
            self._in_earlier_document(suffixes)[bucket_slice]
        ]
        doc_ids, locations = integers(duplicates[:, self.key_width :])
        digests = locations >> 32
        offsets = locations & 0xFFFFFFFF
        left_pad, right_pad = self._unused(duplicates)
        return (
            doc_ids,
            digests,
            (offsets - self.context + left_pad) << 32
            | (offsets + self.window - right_pad),
        )

    def undecided_windows(
        self, suffixes: np.ndarray, bucket_slice: slice
    ) -> Iterator[np.ndarray]:
        """Yield one suffix per window for runs that match no earlier document but share an anchor with another run."""
        is_new_key = self._starts_run(suffixes, self.key_width)
        is_new_anchor = self._starts_run(
            suffixes[is_new_key], anchor_length(self.window)
        )
        # The first and last keys may extend into other buckets, so their outer neighbours are unknown.
        has_unique_anchor = np.append(False, is_new_anchor[1:]) & np.append(
            is_new_anchor[1:], False
        )
        runs = suffixes[bucket_slice][
            ~(
                has_unique_anchor[np.cumsum(is_new_key) - 1]
                | self._in_earlier_document(suffixes)
            )[bucket_slice]
        ]
        left_pad, right_pad = self._unused(runs)
        window_counts = self.context - left_pad - right_pad + 1
        for chunk in slice_by_size(window_counts, _RECORD_BATCH_SIZE):
            run_idx = group_indices(window_counts[chunk])
            shift = concat_ranges(left_pad[chunk], window_counts[chunk])
            in_text_order = np.roll(
                runs[chunk, : self.window + self.context], self.context, axis=1
            )
            doc_ids, locations = integers(runs[chunk, self.key_width :])[:, run_idx]
            windows = sliding_window_view(in_text_order, self.window, axis=1)[
                run_idx, shift
            ]
            padding = np.zeros((len(windows), 2), np.int64)
            yield _SuffixRecordLayout(self.window, 0)._records(
                windows, padding, doc_ids, locations - self.context + shift
            )

    def _records(
        self,
        windows: np.ndarray,
        padding: np.ndarray,
        doc_ids: np.ndarray,
        locations: np.ndarray,
    ) -> np.ndarray:
        length = self.context + self.window
        columns = np.arange(length, dtype=np.int16)
        padding = padding.astype(np.int16)
        masked_windows = windows * (
            (columns >= padding[:, :1]) & (columns < length - padding[:, 1:])
        )
        records = np.zeros((len(windows), self.widths[0]), np.uint8)
        records[:, :length] = np.roll(masked_windows, -self.context, axis=1)
        records[:, length : length + 2] = padding
        records[:, self.key_width :] = pack_integers(doc_ids, locations)
        return records

    def _unused(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes[:, self.context + self.window :][:, :2].astype(np.int64).T

    def _in_earlier_document(self, suffixes: np.ndarray) -> np.ndarray:
        doc_ids = integers(suffixes[:, self.key_width : self.key_width + 8])[0]
        is_new_key = self._starts_run(suffixes, self.key_width)
        return doc_ids > doc_ids[is_new_key][np.cumsum(is_new_key) - 1]

    @staticmethod
    def _starts_run(suffixes: np.ndarray, prefix_bytes: int) -> np.ndarray:
        return run_start_mask(suffixes.view(np.uint64)[:, : prefix_bytes // 8])


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    text_bytes = list(as_bytes(texts))
    merged_spans = [np.empty((0, 2), np.int64)] * len(texts)
    sizes = [len(text) for text in text_bytes]
    for row in np.flatnonzero(spans.is_valid()):
        sorted_spans = np.sort(spans[row].values.to_numpy())
        starts = sorted_spans >> 32
        ends = np.maximum.accumulate(sorted_spans & 0xFFFFFFFF)
        has_gap = starts[1:] > ends[:-1]
        merged_spans[row] = np.stack(
            [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]], axis=1
        )
        boundaries = [0, *merged_spans[row].ravel().tolist(), sizes[row]]
        text_bytes[row] = b"".join(
            [
                text_bytes[row][start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            ]
        )
    starts, ends = np.concatenate(merged_spans).T
    removed = list_array(
        struct_array(start=starts, end=ends),
        [len(row_spans) for row_spans in merged_spans],
    )
    return struct_array(
        n_bytes=pa.array(sizes, pa.int64()),
        removed=removed,
        kept=pa.array(text_bytes, pa.binary()),
    )
