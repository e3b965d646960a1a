"""A quality classifier built on word vectors from random indexing (Kanerva et al. 2000).

Every word has a sparse random signature, and its vector is the sum of the signatures of its
neighbours throughout the corpus. This takes one unsupervised pass, with partial sums combined
across tasks. The vectors are pooled per document and scored by a two-layer network, whose
probabilities are calibrated with temperature scaling (Guo et al. 2017).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabstand.llm.arrays import hash_strings, mix64
from cabstand.llm.batches import (
    lists_to_matrix,
    matrix_to_lists,
    sum_matrices,
    with_arrow_columns,
)
from cabstand.llm.columns import text_or_empty
from cabstand.llm.learning import (
    Adagrad,
    deduplicate_labels,
    sample_labelled_texts,
    minibatches,
    sigmoid,
)
from cabstand.llm.words import PUNCTUATION_ATTACHED, split_words

# Words are hashed to slots, so the table has the same size for any corpus.
WORD_SLOTS, DIMENSIONS = 2**15, 48
_FEATURES = 2 * DIMENSIONS + 1
_CONTEXT_WORDS = 2
_WORDS_PER_BLOCK = 4096

_HIDDEN_UNITS = 32
_BATCH_SIZE, _EPOCHS, _MIN_STEPS = 64, 20, 1000
_RATE, _WEIGHT_DECAY = 0.05, 1e-3
_CALIBRATION_SHARE = 0.15
_TEMPERATURES = np.geomspace(0.25, 16, 121)


class QualityModel(NamedTuple):
    """Word vectors and the network trained on them."""

    vectors: np.ndarray
    network: "TwoLayerNetwork"


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 256 * 2**20,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all documents, and a ``labels.quality`` classifier on a sample.

    The sample is capped at ``max_rows`` texts and ``max_bytes`` in total; only the pooled vectors
    are collected to the driver. Null ids and labels are ignored, duplicates count once, and an id
    with conflicting labels is treated as positive. Without any labels every score is 0.5.
    """
    vectors = train_word_vectors(docs)
    sample = sample_labelled_texts(
        docs, deduplicate_labels(labels, "quality"), max_rows, max_bytes
    )

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [matrix_to_lists(_pool_features(texts, vectors))]

    pooled = with_arrow_columns(
        sample, extract_features, "features array<float>", text_or_empty()
    )
    examples = pooled.drop("text").toArrow().sort_by("ticket")
    inputs = lists_to_matrix(examples["features"], _FEATURES)
    targets = examples["label"].to_numpy()

    holdout_size = int(_CALIBRATION_SHARE * len(targets))
    network = TwoLayerNetwork(_FEATURES, seed)
    network.fit(inputs[holdout_size:], targets[holdout_size:])
    network.calibrate(inputs[:holdout_size], targets[:holdout_size])
    return QualityModel(vectors, network)


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based only on its full text.

    Null and empty texts are scored as having zero words.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.network.probability(_pool_features(texts, model.vectors))]

    return with_arrow_columns(docs, score_batch, "score double", text_or_empty())


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return one unit vector per slot, or a zero vector if none of its words has a neighbour.

    All words co-occur with the most frequent words, so their common component is projected out.
    """
    sums = sum_matrices(docs, _context_sums, (WORD_SLOTS, DIMENSIONS))
    common_direction = _l2_normalise(sums.sum(axis=0))
    return _l2_normalise(sums - np.outer(sums @ common_direction, common_direction))


def word_slots(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word to a row of the vector table. Sensitive to case and punctuation."""
    return (hash_strings(vocabulary) % WORD_SLOTS).astype(np.int64)


def ternary_signatures(vocabulary: pa.Array) -> list[tuple[np.ndarray, int]]:
    """Return the non-zero entries of each word's ternary signature as (dimensions, sign) pairs.

    Two come from the word and two from its shape: its suffix pattern and whether it is uppercase.
    Shape features give similar vectors to words near uppercase words or symbols, even rare ones.
    """
    suffix_shape = pc.replace_substring_regex(
        pc.utf8_slice_codeunits(vocabulary, -2), r"[\pL\pN]+", "x"
    )
    is_upper = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
    return [
        (((mix64(hashes) >> shift) % DIMENSIONS).astype(np.int64), sign)
        for hashes in (hash_strings(vocabulary), hash_strings(suffix_shape) + is_upper)
        for shift, sign in ((0, 1), (32, -1))
    ]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True).clip(1e-3)


def _context_sums(parts: Iterator[pa.Array]) -> np.ndarray:
    sums = np.zeros(WORD_SLOTS * DIMENSIONS, np.int64)
    for texts in parts:
        words = split_words(texts, PUNCTUATION_ATTACHED)
        row_offsets = word_slots(words.vocabulary) * DIMENSIONS
        signatures = ternary_signatures(words.vocabulary)
        text_indices = words.owners()
        ids = words.ids.astype(np.int64)
        for distance in range(1, _CONTEXT_WORDS + 1):
            same_text = text_indices[:-distance] == text_indices[distance:]
            left = ids[:-distance][same_text]
            right = ids[distance:][same_text]
            for dimensions, sign in signatures:
                np.add.at(sums, row_offsets[left] + dimensions[right], sign)
                np.add.at(sums, row_offsets[right] + dimensions[left], sign)
    return sums.reshape(WORD_SLOTS, DIMENSIONS)


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature row per text.

    The features are the mean vector, the mean absolute difference between consecutive vectors,
    and the log word count.
    """
    words = split_words(texts, PUNCTUATION_ATTACHED)
    vector_sums, diff_sums = np.zeros((2, len(texts), DIMENSIONS), np.float32)
    for text_index, slots in enumerate(
        words.per_text(word_slots(words.vocabulary)[words.ids])
    ):
        for start in range(0, len(slots), _WORDS_PER_BLOCK):
            block = vectors.take(slots[start : start + _WORDS_PER_BLOCK + 1], axis=0)
            vector_sums[text_index] += block[:_WORDS_PER_BLOCK].sum(axis=0)
            diff_sums[text_index] += np.abs(block[1:] - block[:-1]).sum(axis=0)
    counts = words.counts()[:, None].astype(np.float32)
    return np.hstack(
        [
            vector_sums / counts.clip(1),
            diff_sums / (counts - 1).clip(1),
            np.log1p(counts),
        ]
    )


class TwoLayerNetwork:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    def __init__(self, num_features: int, seed: int) -> None:
        self.random = np.random.default_rng(seed)
        self.centre = np.zeros(num_features)
        self.spread = np.ones(num_features)
        self.hidden = self.random.normal(
            0, num_features**-0.5, (num_features, _HIDDEN_UNITS)
        )
        self.hidden_bias = np.zeros(_HIDDEN_UNITS)
        self.output = np.zeros(_HIDDEN_UNITS)
        self.output_bias = np.zeros(1)
        self.temperature = 1.0

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self._forward(inputs)[2] / self.temperature)

    def fit(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Minimise cross-entropy with weight decay."""
        if len(labels):
            self.centre, self.spread = (
                inputs.mean(axis=0, dtype=float),
                inputs.std(axis=0) + 0.01,
            )
        hidden_opt, hidden_bias_opt, output_opt, output_bias_opt = (
            Adagrad(weights, _RATE)
            for weights in (
                self.hidden,
                self.hidden_bias,
                self.output,
                self.output_bias,
            )
        )
        for batch in minibatches(
            len(labels), _BATCH_SIZE, _EPOCHS, _MIN_STEPS, self.random
        ):
            standardised, activations, log_odds = self._forward(inputs[batch])
            output_grad = (sigmoid(log_odds) - labels[batch]) / len(batch)
            hidden_grad = output_grad[:, None] * self.output * (activations > 0)
            hidden_opt.step(standardised.T @ hidden_grad + _WEIGHT_DECAY * self.hidden)
            hidden_bias_opt.step(hidden_grad.sum(axis=0))
            output_opt.step(output_grad @ activations + _WEIGHT_DECAY * self.output)
            output_bias_opt.step(output_grad.sum())

    def calibrate(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Select the temperature that minimises cross-entropy on held-out rows.

        Targets are Laplace-smoothed with one pseudo-count per class. Otherwise a small, perfectly
        classified holdout set would push the probabilities to 0 or 1.
        """
        if len(labels):
            positives = labels.sum()
            targets = np.where(
                labels,
                (positives + 1) / (positives + 2),
                1 / (len(labels) - positives + 2),
            )
            scaled_log_odds = self._forward(inputs)[2] / _TEMPERATURES[:, None]
            losses = (np.logaddexp(0, scaled_log_odds) - targets * scaled_log_odds).sum(
                axis=1
            )
            self.temperature = float(_TEMPERATURES[losses.argmin()])

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        standardised = (inputs - self.centre) / self.spread
        activations = (standardised @ self.hidden + self.hidden_bias).clip(0)
        return standardised, activations, activations @ self.output + self.output_bias
