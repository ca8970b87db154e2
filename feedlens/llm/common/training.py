"""Shared classifier training utilities: bounded sampling of labelled documents and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.workspace import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text size of a training sample, regardless of corpus size."""

    rows: int
    text_bytes: int


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit, *columns: str
) -> DataFrame:
    """Sample labelled documents up to ``limit``, returning ``doc_id``, the full ``text``, ``label`` and ``columns``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Null labels are ignored, and a document with several labels
    gets the maximum. Classes are interleaved to balance the sample, so the limit truncates common classes before rare
    ones. The sampling order is based on hashed ids and is independent of partitioning. Selection shuffles only ids
    and sizes, not text.
    """
    doc_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sizes = documents.groupBy("doc_id").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")
    )
    candidates = materialize(
        doc_labels.join(sizes.filter(F.col("size") <= limit.text_bytes // 2), "doc_id")
    )
    class_counts = candidates.groupBy("label").count()
    sort_key = (
        F.shiftrightunsigned(F.xxhash64("doc_id"), 32).cast("double") * F.col("count")
    ).alias("turn")
    ranked = candidates.join(class_counts, "label").select(
        "doc_id", "label", "size", sort_key
    )
    ranked = ranked.orderBy("turn", "doc_id").limit(limit.rows)
    cumulative_sizes = ranked.withColumn(
        "size", F.sum("size").over(Window.orderBy("turn", "doc_id"))
    )
    sampled_labels = cumulative_sizes.filter(F.col("size") <= limit.text_bytes).select(
        "doc_id", "label"
    )
    # Safe to broadcast: there are at most limit.rows ids.
    sample = documents.select("doc_id", "text", *columns).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sample.repartition(documents.sparkSession.sparkContext.defaultParallelism)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def logistic_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total log loss for 0/1 labels and its gradient with respect to the margins."""
    return (
        float((np.logaddexp(0, margins) - labels * margins).sum()),
        sigmoid(margins) - labels,
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    iterations: int = 100,
) -> np.ndarray:
    """Minimise a smooth ``objective`` that returns (value, gradient), using L-BFGS with backtracking line search."""
    x, history = x0, deque(maxlen=6)
    value, gradient = objective(x)
    for _ in range(iterations):
        direction = -_lbfgs_direction(gradient, history)
        step = 1.0
        slope = gradient @ direction
        if slope > -1e-7 * max(abs(value), 1):
            break
        while (trial := objective(x + step * direction))[
            0
        ] > value + 1e-4 * step * slope and step > 1e-10:
            step /= 2
        delta_x = step * direction
        delta_grad = trial[1] - gradient
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad, 1 / (delta_x @ delta_grad)))
        x, (value, gradient) = x + delta_x, trial
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for delta_x, delta_grad, rho in reversed(history):
        alphas.append(rho * (delta_x @ direction))
        direction -= alphas[-1] * delta_grad
    _, delta_grad, rho = history[-1]
    direction /= rho * (delta_grad @ delta_grad)
    for delta_x, delta_grad, rho in history:
        direction += (alphas.pop() - rho * (delta_grad @ direction)) * delta_x
    return direction
