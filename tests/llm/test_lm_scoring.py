"""Test the masked language model's normalisation, bidirectional context and held-out scoring."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpora import DOCS_SCHEMA, documents, with_conflicting_columns
from tripwake.llm import queries
from tripwake.llm.lm_scoring import score_documents, train_masked_model
from tripwake.llm.window_network import NetworkShape, WindowNetwork
from tripwake.session import BROADCAST_ROWS


def generate_markov_text(seed: int, n_words: int) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, words = random.Random(seed), [seed % 40]
    for _ in range(n_words - 1):
        words.append((words[-1] + rng.choice((1, 7))) % 40)
    return " ".join(f"w{word}" for word in words)


@pytest.fixture
def network() -> WindowNetwork:
    rng = np.random.default_rng(1)
    network = WindowNetwork(NetworkShape(), rng.integers(1, 50, 70))
    network.weights += rng.normal(0, 0.3, len(network.weights)).astype(np.float32)
    return network


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        documents(spark, [generate_markov_text(seed, 2000) for seed in range(400)])
    )


def test_masked_token_probabilities_sum_to_one_and_use_bidirectional_context(network):
    def predict_probs(left: int, right: int) -> np.ndarray:
        tokens = np.array([[left, 4, token, 5, right] for token in range(70)]).ravel()
        return np.exp(network.log_probabilities(tokens, 2 + 5 * np.arange(70)))

    assert predict_probs(1, 2).sum() == pytest.approx(1, abs=1e-5)
    assert not np.allclose(predict_probs(1, 2), predict_probs(9, 2))
    assert not np.allclose(predict_probs(1, 2), predict_probs(1, 9))


def test_gradients_match_finite_differences(network):
    tokens = np.array([70, 70, 3, 45, 69, 3, 70, 70])
    positions = np.arange(2, 6)
    sparse, dense = network.gradients(tokens, positions)
    params = [
        network.embeddings,
        network.gates,
        network.mixing,
        network.bias,
        network.output,
    ]
    gradients = [np.zeros_like(param) for param in params[:2]] + dense
    for gradient, (rows, values) in zip(gradients, sparse):
        np.add.at(gradient, rows.ravel(), values.reshape(rows.size, -1))
    for param, gradient in zip(params, gradients):
        step = np.random.default_rng(2).normal(0, 1e-3, param.shape).astype(np.float32)
        param += step
        log_prob_plus = network.log_probabilities(tokens, positions).sum()
        param -= 2 * step
        log_prob_minus = network.log_probabilities(tokens, positions).sum()
        param += step
        assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02, abs=1e-5
        )


def test_counts_all_tokens_and_ranks_held_out_text_above_shuffled_text(spark, model):
    assert len(model.vocabulary) == 40 and model.counts.sum() == 400 * 2000 + 1
    fluent = generate_markov_text(1000, 500)
    shuffled = " ".join(random.Random(1).sample(fluent.split(), 500))
    scored = score_documents(documents(spark, [fluent, shuffled, "never seen"]), model)
    fluent, shuffled, unseen = scored.orderBy("doc_id").collect()
    assert (
        fluent.perplexity < 5
        and 40 < shuffled.perplexity < unseen.perplexity < math.inf
    )
    assert fluent.perplexity == pytest.approx(math.exp(-fluent.log_likelihood / 500))


@pytest.mark.parametrize("broadcast_rows", [2, 1000])
def test_out_of_vocabulary_tokens_are_scored_by_frequency(
    spark, set_limit, broadcast_rows
):
    set_limit(BROADCAST_ROWS, broadcast_rows)
    corpus = documents(spark, [f"w{n} " * n for n in range(1, 21)])
    model = train_masked_model(corpus, vocabulary_size=5)
    texts = ["unseen", *(f"w{n}" for n in range(1, 21)), "w7"]
    scored = score_documents(documents(spark, texts), model).orderBy("doc_id").collect()
    *probs, duplicate_prob = np.exp([row.log_likelihood for row in scored])
    assert probs[:16] / probs[1] == pytest.approx([0.5, *range(1, 16)], rel=1e-4)
    assert sum(probs) == pytest.approx(1, abs=1e-5) and duplicate_prob == probs[7]

    unigram = replace(model, weights=None)
    repeated = score_documents(documents(spark, ["w3 w20 w3 w9"]), unigram).first()
    oov_scale = 121 / 211 / 120.5
    assert repeated.log_likelihood == pytest.approx(
        math.log(3 * 3 * 9 * oov_scale**3 * 20 / 211)
    )


def test_out_of_vocabulary_tokens_provide_context(spark):
    texts = [f"w{n % 8} {'ab'[n % 2]}" for n in range(100_000)]
    model = train_masked_model(documents(spark, texts), vocabulary_size=2, steps=())
    scored = score_documents(documents(spark, ["w0 a", "w1 a", "w1 b", "w0 b"]), model)
    scores = [row.log_likelihood for row in scored.orderBy("doc_id").collect()]
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1


def test_handles_edge_case_rows_without_leaking_context_across_documents(spark, model):
    rows = [
        (1, None),
        (2, " "),
        (3, "W1, w2"),
        (None, generate_markov_text(1, 200_000)),
        (3, "w1 , w2"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA)).coalesce(
        1
    )
    scored = score_documents(docs, model)
    assert scored.columns == [*docs.columns, "n_tokens", "log_likelihood", "perplexity"]
    null, blank, short, long, short_variant = (row[-3:] for row in scored.collect())
    assert null == blank == (0, 0.0, None) and (short[0], long[0]) == (3, 200_000)
    assert short == pytest.approx(short_variant, rel=1e-4)


def test_model_trained_on_empty_corpus_returns_zero_log_likelihood(spark):
    docs = documents(spark, ["some words"])
    untrained = train_masked_model(docs.limit(0))
    assert score_documents(docs, untrained).first().log_likelihood == 0
    assert score_documents(docs.limit(0), untrained).collect() == []


def test_log_likelihoods_are_finite_and_negative_on_sample_data(spark, sample_dir):
    rows = queries.pseudo_likelihoods(spark, sample_dir).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 1000
    assert all(-math.inf < row.log_likelihood < 0 for row in rows)
