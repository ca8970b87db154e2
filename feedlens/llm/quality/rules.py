"""Quality filtering with interpretable rules, learned from labelled documents and run as native Spark SQL."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.training import SampleLimit, sample_labelled_documents
from feedlens.llm.quality.decision_list import DecisionList, learn_decision_list
from feedlens.llm.quality.statistics import FEATURES, with_statistics

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(rows=20_000, text_bytes=32 << 20),
    min_precision: float = 0.9,
    min_recall: float = 0.01,
) -> DecisionList:
    """Learn rejection rules from a sample capped by ``sample_limit``.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for good, 0 for bad). Each rule must cover at least a
    ``min_recall`` fraction of the bad examples, and no fewer than two. The list is empty if either class is missing.
    """
    sample = with_statistics(sample_labelled_documents(documents, labels, sample_limit))
    rows = sorted(sample.select("doc_id", "label", *FEATURES).collect())
    matrix = np.array([row[1:] for row in rows], float).reshape(-1, len(FEATURES) + 1)
    is_bad = matrix[:, 0] == 0
    examples = dict(zip(FEATURES, matrix[:, 1:].T))
    return learn_decision_list(
        examples,
        is_bad,
        min_precision,
        min_support=max(2, round(min_recall * is_bad.sum())),
    )


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add columns for the ``text`` statistics, ``base_failed``, the first matching learned ``rule``, and ``kept``.

    Regardless of the learned rules, a text fails if it has fewer than 10 words (including null and empty texts) or
    if more than 20% of its words are in repeated 5-grams. Rows are evaluated independently. Input columns are
    preserved unless an output column has the same name.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    evaluated = with_statistics(documents).withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
            "rule": rules.first_match(),
        }
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, preserving the input schema."""
    return (
        apply_quality_rules(documents.select(F.struct("*").alias("row"), "text"), rules)
        .filter("kept")
        .select("row.*")
    )
