"""Score documents by masked pseudo-likelihood (Salazar et al. 2020).

A small network predicts each token from its left and right context. The sum of these conditional
log-probabilities measures how closely a document resembles the training corpus: gibberish scores
low, and repetitive text abnormally high. The output layer is a hierarchical softmax over a Huffman
tree of the vocabulary, so an exactly normalised probability takes about ten binary decisions
(Mikolov et al. 2013). Out-of-vocabulary tokens share one leaf, whose probability is split by token
count. The count table grows with the corpus, so it stays in Spark and is joined.

Training covers every document. In each round, every task trains a local copy of the weights on its
partition of the corpus, and Spark averages the updates.
"""

import heapq
import math
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import lengths_to_offsets, hash_strings, concat_ranges
from cabstand.llm.batches import (
    list_array,
    sum_matrices,
    summarise_partitions,
    with_arrow_columns,
)
from cabstand.llm.columns import text_or_empty
from cabstand.llm.learning import Adagrad, sigmoid
from cabstand.llm.words import PUNCTUATION_SEPARATE, Words, split_words
from cabstand.storage.scratch import checkpoint_to_parquet

# Reserved ids: 0 for out-of-vocabulary tokens and 1 for padding at text boundaries.
RARE, EDGE = 0, 1

_EMBEDDING_DIM = 24
_CONTEXT_OFFSETS = np.array([-2, -1, 1, 2])
_TRAINING_BATCH, _SCORING_BATCH = 256, 1024
_RATE, _DAMPING = 0.1, 0.1
_TOKENS_PER_FLUSH = 2**20


class Predictor(NamedTuple):
    """A network and its weights. ``known`` holds the vocabulary hashes, whose ids start at 2."""

    known: pd.Index
    network: "WindowNetwork"
    weights: np.ndarray

    def sequence(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the tokens, their ids with padding around each text, and each token's position."""
        tokens = _tokenize(texts)
        vocab_indices = self.known.get_indexer(_hash_vocabulary(tokens))
        padding = _CONTEXT_OFFSETS.max()
        positions = np.arange(len(tokens.ids)) + padding * (tokens.owners() + 1)
        ids = np.full(len(positions) + padding * (len(texts) + 1), EDGE)
        ids[positions] = np.where(vocab_indices < 0, RARE, vocab_indices + 2)[
            tokens.ids
        ]
        return tokens, ids, positions


class MaskedModel(NamedTuple):
    """The predictor sent to tasks, and the ``count`` of every ``token`` in the corpus.

    ``rare_total`` is the total count of rare tokens after add-one smoothing, including one extra
    count for unseen tokens.
    """

    predictor: Predictor
    counts: DataFrame
    rare_total: int


def train_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 2**14,
    mask_rate: float = 0.15,
    rounds: int = 3,
    seed: int = 0,
) -> MaskedModel:
    """Count all tokens, then train on a ``mask_rate`` fraction of each document's positions.

    Tokens are lower-cased words and runs of punctuation. The most frequent form the vocabulary,
    with ties broken by hash. Each document is assigned to one round, and rows are not
    deduplicated. The weights are deterministic for a given input partitioning. An empty corpus
    produces a model that scores all tokens equally.
    """
    partial_counts = summarise_partitions(docs, _count_tokens, "token long, count long")
    counts = checkpoint_to_parquet(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    distinct_count, total_count = counts.agg(F.count("*"), F.sum("count")).first()
    top_tokens = (
        counts.orderBy(F.desc("count"), "token").limit(vocabulary_size).toArrow()
    )
    frequencies = top_tokens["count"].to_pylist()

    rare_count = (total_count or 0) - sum(frequencies) + 1
    network = WindowNetwork([rare_count, 1, *frequencies])
    vocabulary = pd.Index(top_tokens["token"].to_numpy())
    predictor = Predictor(vocabulary, network, network.first_weights(seed))
    assigned_round = F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds))
    for round_index in range(rounds):
        delta = _average_weight_updates(
            docs.where(assigned_round == round_index), predictor, mask_rate, seed
        )
        predictor = predictor._replace(weights=predictor.weights + delta)
    return MaskedModel(predictor, counts, rare_count + distinct_count - len(vocabulary))


def pseudo_likelihoods(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute the pseudo-log-likelihood and pseudo-perplexity of each document.

    Returns ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``; other
    columns are dropped. Every token is scored, without truncation. A null or empty text has no
    tokens, a log-likelihood of 0 and a null perplexity. Identical texts get the same score, and
    duplicate rows and null ids are preserved.
    """
    predictor = model.predictor

    def score(texts: pa.Array) -> list:
        tokens, ids, positions = predictor.sequence(texts)
        log_probs = np.zeros(len(positions))
        for start in range(0, len(positions), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            log_probs[batch] = predictor.network.log_probabilities(
                predictor.weights, ids, positions[batch]
            )
        is_rare = ids[positions] == RARE
        rare_hashes = list_array(
            _hash_vocabulary(tokens)[tokens.ids[is_rare]], tokens.totals(is_rare)
        )
        return [
            tokens.counts(),
            np.bincount(tokens.owners(), log_probs, len(texts)).astype(float),
            rare_hashes,
        ]

    indexed = docs.select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row")
    )
    schema = "n_tokens long, predicted double, rare array<long>"
    scored = checkpoint_to_parquet(
        with_arrow_columns(indexed, score, schema, text_or_empty()).drop("text")
    )
    rare_prob = (F.coalesce("count", F.lit(0)) + 1) / model.rare_total
    rare_log_probs = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token", "left")
        .groupBy("row")
        .agg(F.sum(F.log(rare_prob)).alias("among_rare"))
    )
    log_likelihood = F.col("predicted") + F.coalesce("among_rare", F.lit(0.0))
    return scored.join(rare_log_probs, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        F.exp(-F.try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _hash_vocabulary(tokens: Words) -> np.ndarray:
    return hash_strings(tokens.vocabulary).view(np.int64)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), PUNCTUATION_SEPARATE)


def _count_tokens(parts: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    def merge_counts(batch_counts: list[pd.Series]) -> tuple[np.ndarray, np.ndarray]:
        totals = pd.concat(batch_counts).groupby(level=0, sort=False).sum()
        return totals.index.to_numpy(), totals.to_numpy()

    batch_counts = []
    for batch in parts:
        tokens = _tokenize(batch["text"])
        batch_counts.append(
            pd.Series(np.bincount(tokens.ids), _hash_vocabulary(tokens))
        )
        if sum(map(len, batch_counts)) > _TOKENS_PER_FLUSH:
            yield merge_counts(batch_counts)
            batch_counts = []
    if batch_counts:
        yield merge_counts(batch_counts)


def _average_weight_updates(
    docs: DataFrame, model: Predictor, mask_rate: float, seed: int
) -> np.ndarray:
    """Average each row's update over the tasks that changed it, weighted by example count.

    The example counts are accumulated in an extra trailing column.
    """

    def train(parts: Iterator[pa.Array]) -> np.ndarray:
        optimiser = Adagrad(model.weights.copy(), _RATE, _DAMPING)
        example_count = 0
        for texts in parts:
            _, ids, positions = model.sequence(texts)
            rng = np.random.default_rng([seed, zlib.crc32(ids)])
            masked = rng.permutation(positions[rng.random(len(positions)) < mask_rate])
            for start in range(0, len(masked), _TRAINING_BATCH):
                batch = masked[start : start + _TRAINING_BATCH]
                optimiser.step_rows(
                    *model.network.gradients(optimiser.weights, ids, batch)
                )
            example_count += len(masked)
        delta = optimiser.weights - model.weights
        return np.column_stack([delta, delta.any(axis=1)]) * np.float32(example_count)

    sums = sum_matrices(docs, train, (len(model.weights), _EMBEDDING_DIM + 1))
    return sums[:, :-1] / sums[:, -1:].clip(1)


class WindowNetwork:
    """A network with context embeddings, one tanh hidden layer and a hierarchical softmax output.

    All weights are stored as rows of one matrix: the embeddings, the hidden layer, its bias, and
    the internal tree nodes. The last hidden unit is fixed at 1, so a node's last weight is its bias.
    """

    def __init__(self, frequencies: list[int]) -> None:
        self.layer = slice(
            len(frequencies), len(frequencies) + len(_CONTEXT_OFFSETS) * _EMBEDDING_DIM
        )
        self.bias_row = self.layer.stop
        self.fork_odds, paths = _build_huffman_tree(frequencies)
        self.depths = np.array([len(path) for path in paths])
        self.path_starts = lengths_to_offsets(self.depths)[:-1]
        nodes, signs = np.array([step for path in paths for step in path]).T
        self.fork_rows = nodes + self.bias_row + 1
        self.turns = signs.astype(np.float32)

    def first_weights(self, seed: int) -> np.ndarray:
        """Return initial weights that ignore the context and predict the unigram distribution."""
        weights = np.zeros(
            (self.bias_row + 1 + len(self.fork_odds), _EMBEDDING_DIM), np.float32
        )
        rng = np.random.default_rng(seed)
        weights[: self.bias_row] = rng.normal(0, 0.1, (self.bias_row, _EMBEDDING_DIM))
        weights[self.bias_row + 1 :, -1] = self.fork_odds
        return weights

    def log_probabilities(
        self, weights: np.ndarray, ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the token at each of ``positions``, given its context."""
        _, _, hidden = self._encode(weights, ids, positions)
        depths, node_rows, signs = self._paths(ids[positions])
        logits = np.einsum(
            "ij,ij->i", weights.take(node_rows, axis=0), hidden.repeat(depths, axis=0)
        )
        losses = np.log1p(np.exp(-np.abs(logits))) + np.maximum(-signs * logits, 0)
        return -np.add.reduceat(losses, lengths_to_offsets(depths)[:-1])

    def gradients(
        self, weights: np.ndarray, ids: np.ndarray, positions: np.ndarray
    ) -> tuple:
        """Return the sparse gradient of the negative log-likelihood as row indices and values."""
        context, inputs, hidden = self._encode(weights, ids, positions)
        depths, node_rows, signs = self._paths(ids[positions])
        node_weights = weights.take(node_rows, axis=0)
        repeated_hidden = hidden.repeat(depths, axis=0)
        grad_logits = -signs * sigmoid(
            -signs * np.einsum("ij,ij->i", node_weights, repeated_hidden)
        )
        grad_hidden = np.add.reduceat(
            grad_logits[:, None] * node_weights, lengths_to_offsets(depths)[:-1]
        )
        grad_hidden *= 1 - hidden * hidden
        grads = [
            (grad_hidden @ weights[self.layer].T).reshape(-1, _EMBEDDING_DIM),
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0, keepdims=True),
            grad_logits[:, None] * repeated_hidden,
        ]
        layer_and_bias = np.arange(self.layer.start, self.bias_row + 1)
        return np.concatenate(
            [context.ravel(), layer_and_bias, node_rows]
        ), np.concatenate(grads)

    def _encode(
        self, weights: np.ndarray, ids: np.ndarray, positions: np.ndarray
    ) -> tuple:
        context = ids[positions[:, None] + _CONTEXT_OFFSETS]
        inputs = weights.take(context, axis=0).reshape(len(positions), -1)
        hidden = np.tanh(inputs @ weights[self.layer] + weights[self.bias_row])
        hidden[:, -1] = 1
        return context, inputs, hidden

    def _paths(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        depths = self.depths[targets]
        steps = concat_ranges(self.path_starts[targets], depths)
        return depths, self.fork_rows[steps], self.turns[steps]


def _build_huffman_tree(
    frequencies: list[int],
) -> tuple[list[float], list[list[tuple[int, int]]]]:
    """Return the log-odds of the right branch at each internal node, and each token id's path.

    A path is a list of (node, sign) pairs, where the sign is 1 for right and -1 for left.
    """
    heap = [(count, leaf, [leaf]) for leaf, count in enumerate(frequencies)]
    heapq.heapify(heap)
    log_odds: list[float] = []
    paths: list[list[tuple[int, int]]] = [[] for _ in frequencies]
    while len(heap) > 1:
        (left_count, tiebreaker, left), (right_count, _, right) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        for leaves, sign in ((left, -1), (right, 1)):
            for leaf in leaves:
                paths[leaf].append((len(log_odds), sign))
        log_odds.append(math.log(right_count / left_count))
        heapq.heappush(heap, (left_count + right_count, tiebreaker, left + right))
    return log_odds, paths
