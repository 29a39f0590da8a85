"""Tests for the GRU against reference equations and finite differences, and for scoring against token counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablecraft.llm.gru import END, Architecture, Network
from tablecraft.llm.language_model import fit_language_model, score_documents
from tests.helpers import collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text, tokenize_words


@pytest.fixture
def network():
    architecture = Architecture(3, np.array([0, 1, 4, 9]))
    return Network(
        architecture,
        np.random.default_rng(0).normal(
            size=len(architecture.initial_weights(np.ones(9), 0))
        ),
    )


def reference_log_probabilities(network, stream):
    """Compute log probabilities one symbol at a time using the standard GRU equations."""
    weights = network.architecture.views(network.flat.astype(float))
    class_bounds = network.architecture.class_borders
    log_probs, previous = [], END
    for symbol in stream:
        if previous == END:
            state = np.zeros(network.architecture.hidden)
        input_proj = np.split(
            weights.input @ weights.embedding[previous] + weights.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(weights.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(class_bounds, symbol, "right") - 1
        class_scores = np.exp(weights.classes @ state + weights.class_bias[:, 0])
        symbol_scores = np.exp(weights.symbols @ state + weights.symbol_bias[:, 0])
        in_class_prob = (
            symbol_scores[symbol]
            / symbol_scores[class_bounds[class_id] : class_bounds[class_id + 1]].sum()
        )
        log_probs.append(
            math.log(class_scores[class_id] / class_scores.sum() * in_class_prob)
        )
        previous = symbol
    return np.array(log_probs)


def counting(seed):
    """Generate a synthetic text in which each word is determined by the previous word."""
    start = random.Random(seed).randrange(30)
    return " ".join(f"w{(start + step) % 30}" for step in range(40))


def test_windowing_and_batching_preserve_log_probabilities(network):
    rng = np.random.default_rng(1)
    stream = np.concatenate(
        [rng.integers(0, 9, 3000), rng.integers(1, 9, 17_000), [END, END]]
    )
    assert network.log_probabilities(stream) == pytest.approx(
        reference_log_probabilities(network, stream)
    )


def test_factored_softmax_sums_to_one(network):
    next_log_probs = [
        network.log_probabilities(np.array([3, 5, symbol, END]))[2]
        for symbol in range(9)
    ]
    assert np.exp(next_log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    batch = np.array([[END, 2, 7, 3, END, 4, 8], [END, 1, 1, 5, 6, 2, END]])
    gradient, _ = network.gradient(batch.T[:-1], batch.T[1:], network.blank_state(2))

    def compute_loss(delta):
        perturbed = Network(network.architecture, network.flat + delta)
        return -np.mean(
            [reference_log_probabilities(perturbed, sequence[1:]) for sequence in batch]
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in np.eye(len(gradient)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_scores_match_token_counts_and_reference_forward_pass():
    training_texts = [
        *EDGE_CASE_TEXTS,
        "y" * 100,
        *(random_text(60, seed, "abc") for seed in range(40)),
    ]
    texts = [*training_texts, training_texts[-1], random_text(20_000, 99, "abcd")]
    model = fit_language_model(
        documents(*training_texts), network_words=10, listed_words=40, averagings=2
    )
    counts = Counter(
        token for text in training_texts for token in (*tokenize_words(text), None)
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert 10 < len(model.lexicon.listed) <= 40

    docs = documents(*texts).selectExpr(
        "*", "'old' AS score", "7 AS count", "7 AS word"
    )
    network = Network(model.architecture, model.weights)
    for text, row in zip(
        texts, sorted(score_documents(docs, model).collect()), strict=True
    ):
        token_counts = np.array(
            [counts[token] for token in (*tokenize_words(text), None)]
        )
        words = pa.array(tokenize_words(text), pa.string()).dictionary_encode()
        stream = np.append(
            model.lexicon.look_up(words.dictionary)[0][words.indices.to_numpy()], END
        )
        log_probs = reference_log_probabilities(network, stream) + np.log(
            (token_counts + 1) / model.lexicon.masses[stream]
        )
        assert (row.word, row.n_tokens, row.n_known) == (
            7,
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 1) / (counts.total() + len(counts) + 1)).sum()
        )
        assert row.score == pytest.approx(log_probs.sum() / math.log(10), rel=1e-5)

    vocabulary = [word for word in counts if word]
    masses = np.bincount(
        model.lexicon.look_up(pa.array(vocabulary))[0],
        [counts[word] + 1 for word in vocabulary],
    )
    assert set((model.lexicon.masses - masses)[1:]) == {0, 1}


def test_model_learns_word_order():
    model = fit_language_model(documents(*map(counting, range(600))))
    ordered_text = counting(1000)
    docs = documents(ordered_text, " ".join(reversed(ordered_text.split())))
    (*_, base_score, score), (*_, reversed_base_score, reversed_score) = collect_sorted(
        score_documents(docs, model)
    )
    assert (
        base_score == pytest.approx(reversed_base_score)
        and reversed_score < base_score < 4 * score < 0
    )


def test_handles_empty_input():
    model = fit_language_model(documents(), averagings=1)
    [row] = score_documents(documents("a b"), model).collect()
    assert (model.n_tokens, row.n_tokens, row.n_known, row.base_score) == (
        0,
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert score_documents(documents(), model).count() == 0
