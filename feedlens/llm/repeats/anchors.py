"""Minimizer-based prefilter that selects candidate suffixes for sorting, with no false negatives.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the shorter substring within it
whose prefix has the smallest hash, so equal windows have equal anchors at equal offsets. Consecutive windows with the
same anchor form a *run*. If an anchor occurs in only one document, no other document contains a window from its run.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    group_offsets,
    concat_ranges,
    run_start_mask,
)
from feedlens.llm.common.batches import as_bytes, byte_lengths, slice_text_batches
from feedlens.llm.repeats.records import (
    BUCKETED_BLOCK_SCHEMA,
    BlockCodec,
    DocumentAggregator,
    partition_by_bucket,
    coalesce_records,
    pack_integers,
    integers,
)

SLICE_BYTES = 1 << 17

_OCCURRENCE_CODEC = BlockCodec(width=24, by_column=True)
_KNOWN_SHARED_FLAG = 1 << 32


@dataclass(frozen=True)
class AnchorRuns:
    """Anchor runs for a batch of texts.

    ``anchor``, ``first`` and ``last`` are the offsets of each run's anchor, first window and last window in the
    concatenated ``data``.
    """

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray


def anchor_length(window_size: int) -> int:
    """Return the anchor length, about two thirds of the window size.

    This is a trade-off: shorter anchors match by chance more often, while longer ones are selected more densely.
    """
    return max(8, window_size * 2 // 3 // 8 * 8)


def find_anchor_runs(texts: pa.Array, window_size: int) -> AnchorRuns:
    """Group consecutive windows by anchor, excluding windows that cross a text boundary."""
    lengths = byte_lengths(texts)
    offsets = group_offsets(lengths)
    data = np.frombuffer(b"".join([*as_bytes(texts), bytes(2 * window_size)]), np.uint8)
    min_hashes = _sliding_uint64_view(data) * GOLDEN_GAMMA
    min_hashes &= np.uint64(0xFFFFFFFF << 32)
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = window_size - anchor_length(window_size) + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    anchors = min_hashes[: offsets[-1]].astype(np.int32)
    tail_lengths = np.minimum(lengths, window_size - 1)
    anchors[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1
    first = np.flatnonzero(run_start_mask(anchors))
    valid_runs = np.flatnonzero(anchors[first] >= 0)
    first, last = first[valid_runs], first[valid_runs + 1] - 1
    return AnchorRuns(
        data,
        offsets,
        np.searchsorted(offsets, first, "right") - 1,
        anchors[first],
        first,
        last,
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def estimate_anchor_buckets(
    documents: DataFrame, window_size: int, bucket_bytes: int
) -> int:
    """Estimate the number of buckets needed to hold one occurrence record per anchor in the corpus."""
    corpus_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_anchors = 2 * corpus_bytes // (window_size - anchor_length(window_size) + 2)
    return max(
        documents.sparkSession.sparkContext.defaultParallelism,
        n_anchors * _OCCURRENCE_CODEC.width // bucket_bytes,
    )


def find_repeated_anchors(
    documents: DataFrame, window_size: int, n_buckets: int
) -> DataFrame:
    """Return, per ``doc_id``, the offsets of the ``anchors`` whose fingerprint also occurs in another document.

    Documents with no such anchors are omitted. A fingerprint collision only adds an unnecessary candidate suffix.
    """
    aggregator = DocumentAggregator(("doc_id",), "anchors", n_buckets)

    def extract_occurrences(batch: pa.RecordBatch) -> np.ndarray:
        runs = find_anchor_runs(batch["text"], window_size)
        fingerprints = np.zeros(len(runs.anchor), np.uint64)
        for offset in range(0, anchor_length(window_size), 8):
            fingerprints = mix64(
                fingerprints + _sliding_uint64_view(runs.data)[runs.anchor + offset]
            )
        doc_ids = batch["doc_id"].to_numpy()[runs.text]
        return np.stack(
            [
                fingerprints.view(np.int64),
                doc_ids,
                runs.anchor - runs.offsets[runs.text],
            ],
            axis=1,
        )

    def bucket_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in coalesce_records(
            map(extract_occurrences, slice_text_batches(batches, SLICE_BYTES))
        ):
            fingerprints, doc_ids, offsets = rows.T
            order, is_shared = _find_shared_fingerprints(fingerprints, doc_ids)
            # Occurrences known to be shared within this task are partitioned by document. Only one representative
            # per fingerprint is also sent to the anchor's bucket.
            known_shared = order[is_shared]
            representatives = order[is_shared & run_start_mask(fingerprints[order])]
            offsets[known_shared] |= _KNOWN_SHARED_FLAG
            shuffle_keys = np.append(fingerprints, fingerprints[representatives])
            shuffle_keys[known_shared] = mix64(
                doc_ids[known_shared].astype(np.uint64)
            ).view(np.int64)
            yield _OCCURRENCE_CODEC.deal(
                pack_integers(*np.vstack([rows, rows[representatives]]).T),
                shuffle_keys % n_buckets,
            )

    def keep_repeated(blocks: pa.Table) -> pa.Table:
        fingerprints, doc_ids, offsets = integers(
            _OCCURRENCE_CODEC.unpack(blocks["records"])
        )
        order, is_shared = _find_shared_fingerprints(
            fingerprints, doc_ids, known=offsets >= _KNOWN_SHARED_FLAG
        )
        repeated = order[is_shared]
        return pa.table(
            aggregator.deal(doc_ids[repeated], offsets[repeated] % _KNOWN_SHARED_FLAG)
        )

    # An anchor's bucket depends on the other rows in its batch, so sort the input to keep task retries deterministic.
    bucketed = documents.sortWithinPartitions("doc_id", "text").mapInArrow(
        bucket_occurrences, BUCKETED_BLOCK_SCHEMA
    )
    return aggregator.lists(
        partition_by_bucket(bucketed, n_buckets).applyInArrow(
            keep_repeated, BUCKETED_BLOCK_SCHEMA
        )
    )


def _find_shared_fingerprints(
    fingerprints: np.ndarray, doc_ids: np.ndarray, known: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``fingerprints`` and a mask, in sorted order, of the shared ones.

    A fingerprint is shared if it occurs in multiple documents or any of its occurrences is flagged in ``known``.
    """
    order = np.argsort(fingerprints)
    is_group_start = run_start_mask(fingerprints[order])
    group_ids = np.cumsum(is_group_start) - 1
    doc_changed = run_start_mask(doc_ids[order]) & ~is_group_start
    is_shared = np.zeros(len(order), bool)
    is_shared[
        group_ids[doc_changed if known is None else doc_changed | known[order]]
    ] = True
    return order, is_shared[group_ids]
