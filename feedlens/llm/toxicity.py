"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012). N-gram features are binary, so one insult has the same weight in a long text as in a
short one. N-grams are extracted within lower-cased words, which are split on whitespace and padded with a space.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.arrays import (
    list_array,
    group_offsets,
    group_indices,
    concat_ranges,
    sorted_distinct,
    struct_array,
)
from feedlens.llm.common.batches import (
    as_strings,
    slice_text_batches,
    with_computed_columns,
)
from feedlens.llm.common.training import (
    SampleLimit,
    sample_labelled_documents,
    logistic_loss,
    minimize,
    sigmoid,
)
from feedlens.llm.common.words import Words, character_ngrams
from feedlens.workspace import materialize_measuring, release

NGRAM_LENGTHS = (3, 4, 5, 6, 8)

_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected ``ngrams``, the log-count ``ratios`` that scale them, and their weights."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_idx, ngram_idx, _ = _extract_ngram_pairs(texts, self.ngrams)
        return sigmoid(
            self.bias
            + np.bincount(text_idx, (self.ratios * self.weights)[ngram_idx], len(texts))
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(rows=20_000, text_bytes=32 << 20),
    max_ngrams: int = 4096,
    min_evidence: float = 20.0,
    regularization: float = 1.0,
) -> ToxicityModel:
    """Fit the classifier on a sample capped by ``sample_limit``. ``labels`` has ``doc_id`` and ``label``, 1 for toxic.

    Spark counts the n-grams by class and selects the top ``max_ngrams`` by G statistic, among those that reach
    ``min_evidence``. If none qualify, e.g. with no labels, every text scores the smoothed fraction of toxic examples.
    """
    label = F.col("label")
    sample, class_counts = materialize_measuring(
        sample_labelled_documents(documents, labels, sample_limit),
        toxic=F.count_if(label == 1),
        clean=F.count_if(label != 1),
    )
    ngrams, ratios = _select_informative_ngrams(
        sample, class_counts["toxic"], class_counts["clean"], max_ngrams, min_evidence
    )

    def extract_features(texts: pa.Array) -> pa.StructArray:
        text_idx, ngram_idx, _ = _extract_ngram_pairs(texts, ngrams)
        return struct_array(
            present=list_array(
                ngram_idx.astype(np.int32), np.bincount(text_idx, minlength=len(texts))
            )
        )

    examples = (
        with_computed_columns(sample, extract_features, "present array<int>", "text")
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    release(sample)
    ngram_lists = examples["present"].combine_chunks()
    is_toxic = examples["label"].to_numpy() == 1
    text_idx = group_indices(ngram_lists.value_lengths().to_numpy())
    ngram_idx = ngram_lists.flatten().to_numpy()

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        margins = parameters[-1] + np.bincount(
            text_idx, (ratios * parameters[:-1])[ngram_idx], len(is_toxic)
        )
        loss, errors = logistic_loss(margins, is_toxic)
        gradient = np.append(
            ratios * np.bincount(ngram_idx, errors[text_idx], len(ratios)), errors.sum()
        )
        return (
            loss + regularization * parameters @ parameters / 2,
            gradient + regularization * parameters,
        )

    parameters = minimize(objective, np.zeros(len(ngrams) + 1))
    return ToxicityModel(ngrams, ratios, parameters[:-1], float(parameters[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic. Null and empty texts use only the model's bias.

    Rows are scored independently, without a shuffle. Other columns are preserved; an existing ``score`` is replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return struct_array(score=ToxicityModel(**broadcast_model.value).scores(texts))

    return with_computed_columns(
        documents, score_batch, "score double", "text", limit=4 << 20
    )


def _select_informative_ngrams(
    sample: DataFrame, n_toxic: int, n_clean: int, limit: int, min_evidence: float
):
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            text_idx, ngram_idx, hashes = _extract_ngram_pairs(batch["text"])
            is_toxic = (batch["label"].to_numpy() == 1)[text_idx]
            counts = [
                np.bincount(ngram_idx[mask], minlength=len(hashes))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([hashes, *counts], ["ngram", "toxic", "clean"])

    counts = sample.mapInArrow(
        count_ngrams, "ngram long, toxic long, clean long"
    ).groupBy("ngram")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic, clean = F.col("toxic"), F.col("clean")
    scored = counts.select(
        "ngram",
        F.log((toxic + 1) / (n_toxic + 2) / ((clean + 1) / (n_clean + 2))).alias(
            "ratio"
        ),
        _g_statistic(toxic, clean, F.lit(n_toxic), F.lit(n_clean)).alias("evidence"),
    )
    top_ngrams = (
        scored.filter(F.col("evidence") >= min_evidence)
        .orderBy(F.desc("evidence"), "ngram")
        .limit(limit)
    )
    selected = top_ngrams.toArrow().sort_by("ngram")
    return selected["ngram"].to_numpy(), selected["ratio"].to_numpy()


def _g_statistic(
    toxic: Column, clean: Column, n_toxic: Column, n_clean: Column
) -> Column:
    def entropy(*counts: Column) -> Column:
        terms = [
            count * F.log(F.greatest(count, F.lit(1)))
            for count in (*counts, sum(counts))
        ]
        return terms[-1] - sum(terms[:-1])

    return 2 * (
        entropy(n_toxic, n_clean)
        - entropy(toxic, clean)
        - entropy(n_toxic - toxic, n_clean - clean)
    )


def _extract_ngram_pairs(
    texts: pa.Array, ngram_vocab: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text, n-gram) index pairs and the n-gram hashes, restricted to ``ngram_vocab`` if given."""
    words = Words.of([text.lower().split() for text in as_strings(texts)])
    extracted = [
        (ngrams.word, ngrams.hashes.view(np.int64))
        for ngrams in character_ngrams(words.strings(), NGRAM_LENGTHS)
    ]
    word_idx, hashes = map(np.concatenate, zip(*extracted))
    if ngram_vocab is None:
        ngram_vocab = sorted_distinct(hashes)
    else:
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        low_bits_mask = (1 << _FILTER_BITS) - 1
        prefilter[ngram_vocab & low_bits_mask] = True
        candidates = np.flatnonzero(prefilter[hashes & low_bits_mask])
        word_idx = word_idx[candidates]
        hashes = hashes[candidates]
    ngram_idx = (
        pc.index_in(hashes, value_set=pa.array(ngram_vocab, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    word_ngram_pairs = sorted_distinct((word_idx << 32 | ngram_idx)[ngram_idx >= 0])
    ngrams_per_word = np.bincount(
        word_ngram_pairs >> 32, minlength=len(words.vocabulary)
    )
    text_word_pairs = sorted_distinct(
        (group_indices(words.counts) << 32 | words.codes)[
            ngrams_per_word[words.codes] > 0
        ]
    )
    word_idx = text_word_pairs & 0xFFFFFFFF
    ngram_idx = (
        word_ngram_pairs[
            concat_ranges(
                group_offsets(ngrams_per_word)[word_idx], ngrams_per_word[word_idx]
            )
        ]
        & 0xFFFFFFFF
    )
    text_ngram_pairs = sorted_distinct(
        np.repeat(text_word_pairs - word_idx, ngrams_per_word[word_idx]) | ngram_idx
    )
    return text_ngram_pairs >> 32, text_ngram_pairs & 0xFFFFFFFF, ngram_vocab
