"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve their input columns, so a stage can be rerun independently from the previous stage's table. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.decontamination.index import drop_contaminated
from feedlens.llm.near_duplicates.classes import drop_near_duplicates
from feedlens.llm.pieces.encoding import encode_pieces
from feedlens.llm.pii.detection import redact_pii, train_pii
from feedlens.llm.pii.examples import generate_synthetic_examples
from feedlens.llm.quality.rules import drop_low_quality, learn_quality_rules
from feedlens.llm.queries import default_piece_model, read_corpus_table, read_labels
from feedlens.workspace import release, scratch_scope, repartition_if_small


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that fail rules learned from the labels in ``sf_dir``."""
    rules = learn_quality_rules(
        read_corpus_table(spark, sf_dir, "documents"),
        read_labels(spark, sf_dir, "quality"),
    )
    return drop_low_quality(repartition_if_small(docs), rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. All rows with that id are kept."""
    return drop_near_duplicates(repartition_if_small(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No rows are dropped."""
    return redact_pii(
        repartition_if_small(docs), train_pii(generate_synthetic_examples(spark))
    ).withColumn("n_chars", F.length("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ``ids``, their byte spans and ``n_tokens``. Null text produces no tokens."""
    return encode_pieces(repartition_if_small(docs), default_piece_model()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as retain:
            previous_docs, docs = docs, retain(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
