"""Word-level language identification using a linear-chain conditional random field (CRF)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.common.arrays import (
    group_sums,
    list_array,
    group_indices,
    concat_ranges,
    run_start_mask,
    struct_array,
)
from feedlens.llm.common.batches import as_strings, with_computed_columns
from feedlens.llm.common.training import (
    SampleLimit,
    sample_labelled_documents,
    minimize,
)
from feedlens.llm.language.chain import forward_backward
from feedlens.llm.language.features import (
    HASHED_FEATURES,
    Tokens,
    build_lexicons,
    extract_word_features,
)

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<start long, end long, lang string>>"
_SEQUENCE_WORDS = 128


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF: ``languages``, their lexicons, feature weights per language, and language transition weights."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output columns of :func:`identify_languages` for a batch of texts."""
        tokens = Tokens.of(as_strings(texts))
        words = tokens.words
        langs = pa.array([*self.languages, UNDETERMINED], pa.string())
        word_ids, feature_ids = extract_word_features(words, self.lexicons)
        scores = _sparse_product(
            word_ids, feature_ids, self.weights, len(words.vocabulary)
        )
        word_probs = forward_backward(
            scores.take(words.codes, axis=0), self.transitions, words.counts
        ).labels

        mean_probs = (
            group_sums(word_probs, words.counts) / np.maximum(words.counts, 1)[:, None]
        )
        text_idx = group_indices(words.counts)
        predicted = word_probs.argmax(axis=1)
        first = np.flatnonzero(run_start_mask(text_idx) | run_start_mask(predicted))
        last = np.append(first, len(text_idx))[1:] - 1
        segments = struct_array(
            start=tokens.starts[first],
            end=tokens.ends[last],
            lang=langs.take(predicted[first]),
        )
        return struct_array(
            lang_pred=langs.take(
                np.where(
                    tokens.has_letter, mean_probs.argmax(axis=1), len(self.languages)
                )
            ),
            score=mean_probs.max(axis=1).clip(0, 1)
            * (tokens.has_letter & (self.languages != [UNDETERMINED])),
            segments=list_array(
                segments, np.bincount(text_idx[first], minlength=len(texts))
            ),
        )


def train_language_model(
    documents: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(rows=2_000, text_bytes=1 << 20),
    mean_run_length: int = 20,
    regularization: float = 1.0,
    iterations: int = 40,
) -> LanguageModel:
    """Fit the CRF by maximum likelihood on a sample capped by ``limit``. ``labels`` maps ``doc_id`` to a language.

    Labelled documents are assumed to be monolingual. To learn transitions, their words are split into runs averaging
    ``mean_run_length`` words, which are shuffled into synthetic code-switched sequences. If there are no labels, the
    model predicts ``und`` for every text.
    """
    sample = sample_labelled_documents(documents, labels, limit).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    doc_labels = [str(label) for label in sample["label"].to_pylist()]
    languages = sorted(set(doc_labels)) or [UNDETERMINED]
    n_langs = len(languages)
    words = Tokens.of(as_strings(sample["text"].combine_chunks())).words
    y = np.repeat(
        np.array([languages.index(label) for label in doc_labels], np.int64),
        words.counts,
    )
    lexicons = build_lexicons(words, y, n_langs)
    word_ids, feature_ids = extract_word_features(words, lexicons)
    active_features, feature_ids = np.unique(feature_ids, return_inverse=True)

    order = _shuffled_runs(len(y), mean_run_length)
    codes, y, positions = words.codes[order], y[order], np.arange(len(order))
    lengths = np.bincount(positions // _SEQUENCE_WORDS)
    next_idx = np.flatnonzero(positions % _SEQUENCE_WORDS)
    transition_counts = np.bincount(
        y[next_idx - 1] * n_langs + y[next_idx], minlength=n_langs * n_langs
    ).reshape(n_langs, n_langs)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.split(
            parameters.reshape(-1, n_langs), [len(active_features)]
        )
        emissions = _sparse_product(
            word_ids, feature_ids, weights, len(words.vocabulary)
        ).take(codes, axis=0)
        marginals = forward_backward(emissions, transitions, lengths)
        loss = (
            marginals.log_partition
            - emissions[positions, y].sum()
            - (transitions * transition_counts).sum()
        )
        marginals.labels[positions, y] -= 1
        word_grad = _sparse_product(
            codes, positions, marginals.labels, len(words.vocabulary)
        )
        gradient = np.vstack(
            [
                _sparse_product(feature_ids, word_ids, word_grad, len(active_features)),
                marginals.transitions - transition_counts,
            ]
        )
        return (
            loss + regularization * parameters @ parameters / 2,
            gradient.ravel() + regularization * parameters,
        )

    fitted = minimize(
        objective, np.zeros((len(active_features) + n_langs) * n_langs), iterations
    ).reshape(-1, n_langs)
    weights = np.zeros((HASHED_FEATURES + n_langs, n_langs))
    weights[active_features] = fitted[: len(active_features)]
    return LanguageModel(languages, lexicons, weights, fitted[len(active_features) :])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in the full ``text`` and add ``lang_pred``, ``score`` and ``segments``.

    ``lang_pred`` is the language with the highest expected fraction of words, with ties broken alphabetically, and
    ``score`` is that fraction. ``segments`` lists the monolingual spans as end-exclusive code point offsets. Texts
    that are null or contain no letters get ``und`` with a score of 0. Rows are labelled independently, without a
    shuffle. Existing columns are preserved unless they share a name with an output column.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.StructArray:
        return LanguageModel(**model_bc.value).label(texts)

    return with_computed_columns(
        documents, predict, _PREDICTION_SCHEMA, "text", limit=2 << 20
    )


def _sparse_product(
    rows: np.ndarray, columns: np.ndarray, matrix: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute ``A @ matrix``, where ``A`` is the sparse COO matrix with ones at (``rows``, ``columns``)."""
    return np.stack(
        [np.bincount(rows, vector.take(columns), n_rows) for vector in matrix.T.copy()],
        axis=1,
        dtype=float,
    )


def _shuffled_runs(size: int, mean_run_length: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    starts = np.flatnonzero(
        (rng.random(size) * mean_run_length < 1) | (np.arange(size) == 0)
    )
    order = rng.permutation(len(starts))
    return concat_ranges(starts[order], np.diff(starts, append=size)[order])
