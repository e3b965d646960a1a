"""Shared model training utilities: bounded sampling of training data and an optimiser."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.columns import digest, text_or_empty
from cabstand.storage.scratch import checkpoint_to_parquet


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert a probability to log-odds."""
    return np.log(probability / (1 - probability))


def deduplicate_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    return (
        labels.select(
            "doc_id", F.col(label_column).cast("boolean").cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct labelled texts, totalling at most ``max_bytes``.

    ``labels`` come from :func:`deduplicate_labels`. Texts are never truncated. Sampling is
    hash-based, so it is independent of partitioning; sort by ``ticket`` for a deterministic order.
    """
    sampled_labels = (
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sampled_texts = checkpoint_to_parquet(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(text_or_empty().alias("text"))
        .agg(F.max("label").alias("label"))
        .withColumns({"ticket": digest(F.col("text")), "bytes": F.octet_length("text")})
        .where(F.col("bytes") <= max_bytes)
    )
    within_budget = (
        sampled_texts.select("ticket", "bytes")
        .orderBy("ticket")
        .limit(max_rows)
        .withColumn("spent", F.sum("bytes").over(Window.orderBy("ticket")))
        .where(F.col("spent") <= max_bytes)
    )
    return sampled_texts.join(F.broadcast(within_budget), "ticket", "left_semi").drop(
        "bytes"
    )


def minibatches(
    num_examples: int,
    batch_size: int,
    epochs: int,
    min_steps: int,
    rng: np.random.Generator,
) -> Iterator[np.ndarray]:
    """Yield batches of shuffled indices, adding epochs if needed to reach about ``min_steps``."""
    starts = range(0, num_examples, batch_size)
    for _ in range(max(epochs, min_steps // len(starts)) if num_examples else 0):
        indices = rng.permutation(num_examples)
        yield from (indices[start : start + batch_size] for start in starts)


class Adagrad:
    """Adagrad optimiser that updates one weight array in place with per-weight learning rates."""

    def __init__(
        self, weights: np.ndarray, learning_rate: float, damping: float = 1e-3
    ) -> None:
        self.weights, self.rate = weights, learning_rate
        self.squares = np.full_like(weights, damping)

    def step(self, gradient: np.ndarray) -> None:
        """Apply a dense gradient update to all weights."""
        self.squares += gradient * gradient
        self.weights -= self.rate * gradient / np.sqrt(self.squares)

    def step_rows(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply a sparse update to the given rows, summing the gradients of duplicate rows."""
        width = self.weights.shape[1]
        row_codes, rows = pd.factorize(rows)
        flat_indices = row_codes[:, None] * width + np.arange(width)
        summed = (
            np.bincount(flat_indices.ravel(), gradients.ravel())
            .astype(np.float32)
            .reshape(-1, width)
        )
        self.squares[rows] = squares = self.squares[rows] + summed * summed
        self.weights[rows] -= self.rate * summed / np.sqrt(squares)
