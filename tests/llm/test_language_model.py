import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabstand.llm import queries
from cabstand.llm.language_model import (
    EDGE,
    WindowNetwork,
    pseudo_likelihoods,
    train_masked_model,
)
from tests.llm.corpora import collect_by_id, make_documents_df

# In this synthetic language, the middle word of each phrase is determined by the next word.
PHRASES = ("the red apple", "the blue sky", "the green leaf", "the white snow")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(PHRASES, k=100)) for _ in range(300)]
    return train_masked_model(
        make_documents_df(spark, [*texts, "two rarities"]), vocabulary_size=9
    )


@pytest.fixture
def network():
    return WindowNetwork([3, 1, 40, 20, 9, 9, 2])


def random_weights(network):
    return np.random.default_rng(1).normal(0, 0.3, network.first_weights(0).shape)


def test_probabilities_sum_to_one(network):
    ids = np.array([[2, 3, target, 4, EDGE] for target in range(7)]).ravel()
    log_probs = network.log_probabilities(
        random_weights(network), ids, np.arange(2, 35, 5)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)
    initial_log_probs = network.log_probabilities(
        network.first_weights(0), ids, np.arange(2, 35, 5)
    )
    assert np.exp(initial_log_probs) * 84 == pytest.approx(
        [3, 1, 40, 20, 9, 9, 2], rel=1e-5
    )


def test_gradients_match_finite_differences(network):
    weights = random_weights(network)
    ids = np.array([1, 1, 2, 5, 2, 0, 6, 1, 1])
    positions = np.arange(2, 7)
    direction = np.random.default_rng(2).normal(size=weights.shape)
    row_indices, gradients = network.gradients(weights, ids, positions)
    low, high = (
        network.log_probabilities(weights + eps * direction, ids, positions)
        for eps in (-1e-6, 1e-6)
    )
    assert (gradients * direction[row_indices]).sum() == pytest.approx(
        (low - high).sum() / 2e-6, rel=1e-5
    )


def test_prediction_uses_right_context(model):
    _, network, weights = model.predictor
    texts = pa.array(["sky the red apple the", "sky the red snow the"])
    _, ids, positions = model.predictor.sequence(texts)
    match_prob, mismatch_prob = np.exp(
        network.log_probabilities(weights, ids, positions[[2, 7]])
    )
    assert match_prob > 0.9 and mismatch_prob < 0.05


def test_pseudo_log_likelihood_sums_over_all_tokens(spark, model):
    texts = [
        "The blue sky, two unseen " * 700,
        "the blue sky " * 50,
        "sky blue the " * 50,
    ]
    scores = collect_by_id(pseudo_likelihoods(make_documents_df(spark, texts), model))
    _, network, weights = model.predictor
    _, ids, positions = model.predictor.sequence(pa.array(texts[:1]))
    token_log_probs = [
        network.log_probabilities(weights, ids, position)
        for position in positions[:, None]
    ]
    oov_log_prob = 700 * math.log(1 / 5 * 2 / 5 * 1 / 5)
    assert scores[0].n_tokens == 4200
    assert scores[0].pseudo_log_likelihood == pytest.approx(
        np.sum(token_log_probs) + oov_log_prob, rel=1e-5
    )
    assert scores[1].pseudo_perplexity < 1.2 < 10 < scores[2].pseudo_perplexity


def test_training_improves_held_out_likelihood(spark, medium):
    docs = medium.read("documents")
    trained_model = train_masked_model(
        docs.filter(~queries.is_held_out()).repartition(2)
    )
    untrained_predictor = trained_model.predictor._replace(
        weights=trained_model.predictor.network.first_weights(0)
    )
    unigram_baseline = trained_model._replace(predictor=untrained_predictor)

    def log_likelihood_per_token(model):
        scored_df = pseudo_likelihoods(docs.filter(queries.is_held_out()), model)
        return scored_df.agg(
            F.sum("pseudo_log_likelihood") / F.sum("n_tokens")
        ).first()[0]

    assert (
        log_likelihood_per_token(trained_model)
        > log_likelihood_per_token(unigram_baseline) + 0.2
    )


def test_scores_edge_case_rows(spark, odd_corpus_dir):
    rows = queries.pseudo_likelihoods(spark, odd_corpus_dir).collect()
    scores = {row.doc_id: row[1:] for row in rows}
    assert len(rows) == 13 and scores[1] == scores[2] == scores[3] == (0, 0.0, None)
    assert scores[8][0] == 220_000
    assert all(row.pseudo_perplexity > 1 for row in rows if row.n_tokens)


def test_handles_conflicting_columns_and_scores_duplicates_equally(clashing):
    scores = collect_by_id(
        pseudo_likelihoods(clashing, train_masked_model(clashing, rounds=1))
    )
    assert scores[0].pseudo_log_likelihood == pytest.approx(
        scores[1].pseudo_log_likelihood
    )
    assert scores[0].n_tokens == 88
