"""Predefined queries that run each text operator over the full tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``conversations``, each as ``NAME.parquet``. Large
outputs are reduced to SHA-256 digests so that runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.chat import render_perspectives
from feedlens.llm.decontamination.index import PositionalIndex
from feedlens.llm.language.identification import (
    identify_languages,
    train_language_model,
)
from feedlens.llm.near_duplicates.classes import find_duplicate_classes
from feedlens.llm.pieces.encoding import encode_pieces
from feedlens.llm.pieces.model import PieceModel
from feedlens.llm.pii.detection import find_pii, train_pii
from feedlens.llm.pii.examples import generate_synthetic_examples
from feedlens.llm.quality.classifier import score_quality, train_quality
from feedlens.llm.quality.rules import apply_quality_rules, learn_quality_rules
from feedlens.llm.repeats.removal import remove_repeats
from feedlens.llm.toxicity import score_toxicity, train_toxicity
from feedlens.sources.dataset import get_table_path
from feedlens.workspace import repartition_if_small

DECISION_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column`` from the labels table, aliasing ``column`` as ``label``."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def default_piece_model() -> PieceModel:
    """Load the 32,000-piece BPE model from the directory in the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.read(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def _in_fold(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into subword tokens and decode it back to text."""
    return encode_pieces(
        _documents(spark, data_dir), default_piece_model(), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.expr("bigint(coalesce(array_max(ends) - array_min(starts), 0))").alias(
            "n_aligned_bytes"
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing substrings of at least 50 bytes that occur in an earlier document."""
    return remove_repeats(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII spans flagged ``certain`` by kind, and list all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_pii(
        _documents(spark, data_dir), train_pii(generate_synthetic_examples(spark))
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        _list_digest(format_spans(certain_spans)).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with a loss mask over that participant's turns."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document ID."""
    return find_duplicate_classes(_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the rules learned from the quality labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(documents, read_labels(spark, data_dir, "quality"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(repartition_if_small(documents), rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarise the matching items."""
    index = PositionalIndex.build(_documents(spark, data_dir))
    return index.contamination(read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its words, training on three quarters of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = train_language_model(
        documents, documents.filter(~held_out).selectExpr("doc_id", "lang AS label")
    )
    return identify_languages(repartition_if_small(documents), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("segments").alias("n_segments"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    model = train_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(repartition_if_small(documents), model), held_out
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good quality, training on three quarters of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = train_quality(
        documents,
        read_labels(spark, data_dir, "quality").filter(~held_out),
        metadata=["n_chars"],
    )
    return _select_predictions(
        score_quality(repartition_if_small(documents), model), held_out
    )
