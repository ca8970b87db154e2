"""Group near duplicates into classes, using DartMinHash LSH to generate candidates and exact similarity to verify."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.arrays import list_array, struct_array
from feedlens.llm.common.batches import as_bytes, byte_lengths, with_computed_columns
from feedlens.llm.near_duplicates.candidates import (
    OVERFLOW_GROUP_ID,
    build_candidate_groups,
    split_overflow_group,
)
from feedlens.llm.near_duplicates.darts import (
    WeightedSets,
    compute_band_keys,
    compute_dart_signatures,
)
from feedlens.llm.near_duplicates.verification import verify_candidate_groups
from feedlens.workspace import materialize, materialize_measuring, scratch_scope

_SIGNATURE_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Near duplicates have a weighted Jaccard similarity of at least ``threshold`` over shingles of ``words`` words.
    With ``bands`` bands of ``rows`` values, LSH misses a pair of similarity ``s`` with probability
    ``(1 - s^rows)^bands``: three in a million at the threshold with the default settings.

    ``crowd`` and ``tile_tokens`` are performance settings only: buckets with more than ``crowd`` texts are split by
    exact prefix filtering, and each task compares about ``tile_tokens`` shingles at a time.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    crowd: int = 256
    tile_tokens: int = 600_000


def find_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component of near duplicates.

    Texts with no words are duplicates of each other, while a null text forms a singleton class. Rows with a null id
    are excluded from matching and get a null class. Rows that share an id share a class, determined by the text with
    the smallest digest. Other columns are ignored.
    """
    with scratch_scope(documents.sparkSession) as retain:
        duplicates = retain(_find_non_root_duplicates(documents, config))
    classes = documents.select(F.col("doc_id").cast("long")).join(
        duplicates, "doc_id", "left"
    )
    return classes.select("doc_id", F.coalesce("root", "doc_id").alias("class_id"))


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate by keeping rows whose ``doc_id`` is null or the minimum of its class. The schema is unchanged."""
    with scratch_scope(documents.sparkSession) as retain:
        duplicates = retain(
            _find_non_root_duplicates(documents, config).select("doc_id")
        )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _find_non_root_duplicates(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``doc_id`` and class ``root`` of every document that is not itself a root."""
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna()
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))
    doc_bands = materialize(_with_bands(texts, config).drop("text"))
    doc_digests = doc_bands.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    # Collapse exact duplicates to their minimum id, so any number of copies costs only one row downstream.
    representatives = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    representatives = materialize(representatives)
    unique_docs = representatives.select("doc_id", "digest")

    buckets = doc_bands.join(unique_docs, ["doc_id", "digest"], "left_semi").select(
        "doc_id", F.explode("bands").alias("key")
    )
    groups, metrics = materialize_measuring(
        build_candidate_groups(buckets, config.crowd), least=F.min("circle")
    )
    candidates = texts.join(
        unique_docs.join(groups, "doc_id", "left_semi"),
        ["doc_id", "digest"],
        "left_semi",
    )
    tokens = materialize(
        _with_tokens(candidates.dropDuplicates(["doc_id", "digest"]), config.words)
    )
    if metrics["least"] == OVERFLOW_GROUP_ID:
        overflow = tokens.join(
            groups.filter(F.col("circle") == OVERFLOW_GROUP_ID), "doc_id", "left_semi"
        )
        split_groups = materialize(
            split_overflow_group(overflow, config.threshold, config.tile_tokens)
        )
        groups = groups.filter(F.col("circle") != OVERFLOW_GROUP_ID).unionByName(
            split_groups
        )

    classes = verify_candidate_groups(
        groups, tokens, config.threshold, config.tile_tokens
    )
    digest_roots = representatives.filter("copies > 1").join(classes, "doc_id", "left")
    digest_roots = digest_roots.select(
        "digest",
        F.col("doc_id").alias("first"),
        F.coalesce("root", "doc_id").alias("root"),
    )
    return classes.union(
        doc_digests.join(digest_roots, "digest")
        .filter("doc_id <> first")
        .select("doc_id", "root")
    )


def _with_bands(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    signature_length = config.bands * config.rows

    def compute_bands(column: pa.Array) -> pa.StructArray:
        signatures = compute_dart_signatures(
            WeightedSets.of_shingles(as_bytes(column), config.words), signature_length
        )
        keys = compute_band_keys(signatures, config.bands)
        return struct_array(
            bands=list_array(keys.ravel(), np.full(len(keys), config.bands))
        )

    def estimate_cost(column: pa.Array) -> np.ndarray:
        """Estimate the hashing cost per text. Even an empty text needs a few darts per signature value."""
        return byte_lengths(column) + 4 * signature_length

    return with_computed_columns(
        texts,
        compute_bands,
        "bands array<long>",
        "text",
        sizes=estimate_cost,
        limit=_SIGNATURE_BATCH_BYTES,
    )


def _with_tokens(texts: DataFrame, shingle_size: int) -> DataFrame:
    def tokenize(column: pa.Array) -> pa.StructArray:
        doc_idx, hashes, _ = WeightedSets.of_shingles(
            as_bytes(column), shingle_size
        ).strips()
        sizes = np.bincount(doc_idx)
        return struct_array(tokens=list_array(hashes.view(np.int64), sizes), size=sizes)

    return with_computed_columns(
        texts, tokenize, "tokens array<long>, size long", "text"
    ).select("doc_id", "tokens", "size")
