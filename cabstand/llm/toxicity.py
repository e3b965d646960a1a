"""A convolutional toxicity classifier (Kim 2014) with per-language thresholds.

A word's embedding is the sum of several hashed rows of one table, so no vocabulary is stored and
full collisions are rare. Convolutional filters of several widths are applied to the embeddings,
followed by global max pooling and a logistic output layer.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import hash_strings, mix64
from cabstand.llm.batches import iter_chunk_slices, with_arrow_columns
from cabstand.llm.columns import (
    unique_column_name,
    filter_preserving_columns,
    text_or_empty,
)
from cabstand.llm.learning import (
    Adagrad,
    deduplicate_labels,
    sample_labelled_texts,
    logit,
    minibatches,
    sigmoid,
)
from cabstand.llm.words import PUNCTUATION_DROPPED, Words, split_words
from cabstand.operators.joins import broadcast_if_small, fits_broadcast
from cabstand.storage.scratch import checkpoint

DEFAULT_THRESHOLD = 0.5

_TABLE_ROWS, _DIMENSIONS = 2**19, 8
_FILTER_WIDTHS, _FILTERS_PER_WIDTH = (1, 2, 3), 8
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
# Each word hashes to two rows, plus one row per stem (prefix) that it shares with its inflections.
_OWN_ROWS, _STEM_LENGTHS = 2, (4, 5)
# A non-zero slope keeps gradients flowing when a filter's activation is negative.
_LEAKY_RELU_SLOPE = np.float32(0.3)
# Larger matrix products trigger BLAS multithreading, which is much slower on a busy machine.
_WORDS_PER_BLOCK = 400
_OTHER_MARKS = r"[^\x00-\x7F\pL\pN\pM]"

_BATCH_SIZE, _EPOCHS, _MIN_STEPS = 32, 3, 200
_TABLE_RATE, _LAYER_RATE = 0.05, 0.1
# Pseudo-count of average-toxicity documents used to smooth each embedding row's initial weight.
_SMOOTHING_DOCUMENTS = 4

_THRESHOLD_STEPS = 100
# Penalty, in classification errors, per unit of distance from the default threshold.
_THRESHOLD_SHIFT_PENALTY = 4


def train_toxicity_network(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> "ToxicityNetwork":
    """Fit the network to ``labels.toxic`` on a sample of at most ``max_rows`` and ``max_bytes``.

    Null ids and labels are ignored, duplicates count once, and conflicting labels resolve to toxic.
    With no toxic examples, every text gets a low score.
    """
    sample = sample_labelled_texts(
        docs, deduplicate_labels(labels, "toxic"), max_rows, max_bytes
    )
    examples = sample.toArrow().sort_by("ticket")
    network = ToxicityNetwork(seed)
    network.fit(examples["text"].combine_chunks(), examples["label"].to_numpy())
    return network


def with_toxicity_score(docs: DataFrame, network: "ToxicityNetwork") -> DataFrame:
    """Add a ``score`` from 0 to 1, computed from each row's full text alone.

    A text that is null or has no words gets the baseline score, as if no filter had activated.
    """
    return with_arrow_columns(
        docs, lambda texts: [network.score(texts)], "score double", text_or_empty()
    )


def language_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` for each ``lang`` that minimises errors on all its labelled rows.

    Distance from the default is penalised, which breaks ties and keeps languages with few labels
    near the default. A null language is calibrated like any other.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    is_error = (F.col("step") >= F.col("cut")) != (F.col("label") == 1)
    threshold = F.col("cut") / _THRESHOLD_STEPS
    cost = F.col("errors") + _THRESHOLD_SHIFT_PENALTY * F.abs(
        threshold - DEFAULT_THRESHOLD
    )
    return checkpoint(
        scored.select("doc_id", "lang", score_bin)
        .join(deduplicate_labels(labels, "toxic"), "doc_id")
        .groupBy("lang", "step", "label")
        .count()
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1))))
        .groupBy("lang", "cut")
        .agg(F.sum(F.when(is_error, F.col("count")).otherwise(0)).alias("errors"))
        .groupBy("lang")
        .agg(F.min_by(threshold, F.struct(cost, "cut")).alias("threshold"))
    )


def with_toxicity_verdict(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold``, falling back to the default, and a ``rejected`` flag."""
    join_key = unique_column_name(scored, "language")
    lookup = broadcast_if_small(
        thresholds.select(F.col("lang").alias(join_key), "threshold")
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return (
        scored.drop("threshold")
        .join(lookup, F.col("lang").eqNullSafe(F.col(join_key)), "left")
        .withColumns({"threshold": threshold, "rejected": F.col("score") >= threshold})
        .drop(join_key)
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train the network, calibrate thresholds and return the non-toxic rows unchanged.

    Labelled texts are scored twice, for calibration and for filtering, so that the corpus is
    never materialised or shuffled.
    """
    network = train_toxicity_network(docs, labels)
    examples = with_toxicity_score(_prefilter_labelled_docs(docs, labels), network)
    thresholds = language_thresholds(examples, labels)

    def keep_non_toxic(df: DataFrame) -> DataFrame:
        classified = with_toxicity_verdict(with_toxicity_score(df, network), thresholds)
        return classified.filter(~F.col("rejected"))

    return filter_preserving_columns(docs, keep_non_toxic, "doc_id", "text", "lang")


def _prefilter_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop unlabelled rows only if the label ids can be broadcast, to avoid shuffling the texts."""
    ids = labels.select("doc_id")
    return (
        docs.join(F.broadcast(ids), "doc_id", "left_semi")
        if fits_broadcast(ids)
        else docs
    )


def _hashed_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the tokenised texts and the embedding row indices of each vocabulary word."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_MARKS, " ")
    words = split_words(normalised, PUNCTUATION_DROPPED)
    hashes = [hash_strings(words.vocabulary)] * _OWN_ROWS
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        hashes.append(hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    rows = (
        mix64(np.stack(hashes, axis=1) + np.arange(len(hashes), dtype=np.uint64))
        % _TABLE_ROWS
    )
    return words, rows.astype(np.int32)


class ToxicityNetwork:
    """A text CNN. All filters share one weight matrix, with narrower filters zero-padded."""

    def __init__(self, seed: int) -> None:
        self.random = np.random.default_rng(seed)
        widths = np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        self.in_width = (
            np.arange(_MAX_FILTER_WIDTH * _DIMENSIONS) < widths[:, None] * _DIMENSIONS
        )
        self.table = np.zeros((_TABLE_ROWS, _DIMENSIONS), np.float32)
        self.filters = 0.1 * self.random.standard_normal(
            self.in_width.shape, np.float32
        )
        self.filters *= self.in_width
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = np.full(len(widths), 0.1, np.float32)
        self.output_bias = np.zeros(1, np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words, rows = _hashed_words(texts)
        embeddings = self._embed(rows)
        pooled = [
            self._pool(embeddings.take(ids, axis=0))[0]
            for ids in words.per_text(words.ids)
        ]
        return self._probability(np.array(pooled))

    def fit(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Minimise cross-entropy. Gradients flow only through each filter's max-pooled window."""
        examples = []
        for chunk in iter_chunk_slices(texts):
            words, rows = _hashed_words(texts[chunk])
            examples += [(rows, ids) for ids in words.per_text(words.ids)]
        self._start_from_counts(examples, labels)

        table_opt = Adagrad(self.table, _TABLE_RATE)
        filters_opt, filter_bias_opt, output_opt, output_bias_opt = (
            Adagrad(weights, _LAYER_RATE)
            for weights in (
                self.filters,
                self.filter_bias,
                self.output,
                self.output_bias,
            )
        )
        for batch in minibatches(
            len(labels), _BATCH_SIZE, _EPOCHS, _MIN_STEPS, self.random
        ):
            traces = [self._trace(*examples[index]) for index in batch]
            pooled, windows, rows = map(np.array, zip(*traces, strict=True))
            error = (self._probability(pooled) - labels[batch]).astype(np.float32)
            conv_grad = (
                error[:, None]
                * self.output
                * np.where(pooled > 0, 1, _LEAKY_RELU_SLOPE)
            )
            word_grad = (conv_grad[:, :, None] * self.filters).reshape(-1, _DIMENSIONS)
            rows = rows.reshape(len(word_grad), -1)
            mask = (rows[:, 0] >= 0) & word_grad.any(axis=1)

            table_opt.step_rows(
                rows[mask].ravel(), word_grad[mask].repeat(rows.shape[1], axis=0)
            )
            filters_opt.step(
                np.einsum("bf,bfw->fw", conv_grad, windows) * self.in_width
            )
            filter_bias_opt.step(conv_grad.sum(axis=0))
            output_opt.step(error @ pooled)
            output_bias_opt.step(error.sum())

    def _start_from_counts(self, examples: list[tuple], labels: np.ndarray) -> None:
        """Initialise one embedding dimension to log-odds ratios, and upweight it in the filters.

        With random initialisation, max pooling rarely selects the few informative words of a long
        text and overfits to others (Li et al. 2017). Each row's first toxic document is ignored.
        """
        counts = np.zeros((2, _TABLE_ROWS), np.float32)
        for (rows, ids), label in zip(examples, labels, strict=True):
            counts[label, rows[ids]] += 1
        toxic_prior = (labels.sum() + 0.1) / (len(labels) + 1)
        toxic_counts = (counts[1] - 1).clip(0)
        toxic_rates = (toxic_counts + _SMOOTHING_DOCUMENTS * toxic_prior) / (
            toxic_counts + counts[0] + _SMOOTHING_DOCUMENTS
        )
        rows_per_word = _OWN_ROWS + len(_STEM_LENGTHS)
        self.table[:, 0] = (logit(toxic_rates) - logit(toxic_prior)).clip(
            0
        ) / rows_per_word
        self.filters[:, 0] += 1
        self.filter_bias -= 1
        self.output_bias += logit(toxic_prior)

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return self.table.take(rows.T, axis=0).sum(axis=0)

    def _pool(self, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation and the start index of that window.

        The last window is all padding, so even a text without words has one.
        """
        pooled = np.full_like(self.filter_bias, -np.inf)
        starts = np.zeros(len(pooled), np.int64)
        padded = np.concatenate(
            [embeddings, np.zeros((_MAX_FILTER_WIDTH, _DIMENSIONS), np.float32)]
        )
        windows = sliding_window_view(padded.ravel(), _MAX_FILTER_WIDTH * _DIMENSIONS)[
            ::_DIMENSIONS
        ]
        for offset in range(0, len(windows), _WORDS_PER_BLOCK):
            responses = (
                self.filters @ windows[offset : offset + _WORDS_PER_BLOCK].copy().T
            )
            block_argmax = responses.argmax(axis=1)
            block_max = responses[np.arange(len(block_argmax)), block_argmax]
            starts = np.where(block_max > pooled, offset + block_argmax, starts)
            pooled = np.maximum(block_max, pooled)
        pooled += self.filter_bias
        return np.maximum(pooled, _LEAKY_RELU_SLOPE * pooled), starts

    def _trace(self, vocabulary_rows: np.ndarray, ids: np.ndarray) -> tuple:
        """Return pooled activations and their windows' embeddings and rows (-1 for padding)."""
        rows = vocabulary_rows.take(ids, axis=0)
        pooled, starts = self._pool(self._embed(rows))
        padded = np.concatenate(
            [rows, np.full((_MAX_FILTER_WIDTH, rows.shape[1]), -1, rows.dtype)]
        )
        window_rows = padded[(starts[:, None] + np.arange(_MAX_FILTER_WIDTH)).ravel()]
        return (
            pooled,
            (self._embed(window_rows) * (window_rows[:, :1] >= 0)).reshape(
                self.filters.shape
            ),
            window_rows,
        )

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(
            (pooled.astype(np.float64) * self.output).sum(axis=1) + self.output_bias
        )
