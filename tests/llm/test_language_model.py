import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludolake.llm import gru
from ludolake.llm.language_model import NetworkSettings, fit_language_model
from ludolake.llm.training import Adam
from ludolake.llm.words import TokenizedTexts, sizes_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    edge_case_documents,
    random_text,
    spaced_words,
)

SIDE, HIDDEN = 3, 4
SMALL_SETTINGS = NetworkSettings(classes=4, hidden=8, stages=1)


def random_network() -> gru.Gru:
    n_weights = len(gru.init_weights(np.ones(SIDE * SIDE), HIDDEN))
    return gru.Gru(np.random.default_rng(1).normal(0, 0.7, n_weights), SIDE, HIDDEN)


def reference_log_likelihood(network: gru.Gru, symbols) -> float:
    """Compute a document's log-likelihood token by token using the standard GRU equations."""

    def log_softmax(base2_logits):
        return (base2_logits - np.logaddexp2.reduce(base2_logits)) * math.log(2)

    dim = network.hidden
    w_update, w_reset, w_hidden, w_input = np.split(network.cell, 4)
    state = np.zeros(dim)
    previous = gru.END
    total = 0.0
    for symbol in symbols:
        embedded = np.append(network.embedding[previous], 1)
        gate_input = np.append(state, embedded)
        update, reset = (
            1 / (1 + np.exp(-matrix @ gate_input)) for matrix in (w_update, w_reset)
        )
        candidate = np.tanh(
            w_input[:, dim:] @ embedded + reset * (w_hidden[:, :dim] @ state)
        )
        state = update * state + (1 - update) * candidate
        (class_id, member), output = divmod(int(symbol), network.side), np.append(
            state, 1
        )
        total += log_softmax(network.to_class @ output)[class_id]
        total = total + log_softmax(network.to_member[class_id] @ output)[member]
        previous = symbol
    return total


def test_hidden_state_persists_across_windows_and_resets_between_documents(monkeypatch):
    monkeypatch.setattr(gru, "_MOST_LANES", 3)
    monkeypatch.setattr(gru, "_TOKENS_PER_SCORED_WINDOW", 7)
    network = random_network()
    rng = np.random.default_rng(2)
    texts = [
        [*rng.integers(1, SIDE * SIDE, length), gru.END]
        for length in (0, 40, 3, 3, 11, 1)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), sizes_to_offsets(list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, text) for text in texts]
    )


def test_backpropagation_matches_finite_differences():
    network = random_network()
    texts = [[3, 8, 1, 0], [5, 0], [2, 2, 7, 4, 0]]
    targets = np.array([texts[0] + texts[1], [*texts[2], network.padding]]).T
    inputs = np.vstack([[gru.END, gru.END], targets[:-1]])
    gradient, _ = network.gradient(inputs, targets, network.blank_state(2))

    def loss(weights):
        return (
            -sum(
                reference_log_likelihood(gru.Gru(weights, SIDE, HIDDEN), text)
                for text in texts
            )
            / 11
        )

    deltas = 1e-6 * np.eye(len(gradient))
    numerical_grad = [
        (loss(network.weights + d) - loss(network.weights - d)) / 2e-6 for d in deltas
    ]
    assert gradient == pytest.approx(numerical_grad, abs=1e-7)


def test_network_learns_dependencies_beyond_previous_symbol():
    markers = np.random.default_rng(3).integers(1, 3, 2000)
    stream = np.concatenate([[marker, 5, 5, marker + 2, gru.END] for marker in markers])
    weights = gru.init_weights(np.bincount(stream, minlength=9) + 0.5, 8)
    network = gru.Gru(weights, SIDE, 8)
    optimizer = Adam(weights, 0.03)
    for _ in range(3):
        network.learn(stream, optimizer, window=10)
    sequences = np.array([1, 5, 5, 3, 0, 1, 5, 5, 4, 0])
    valid_score, invalid_score = network.log_likelihoods(
        sequences, np.array([0, 5, 10])
    )
    assert valid_score > math.log(0.3) and invalid_score < math.log(0.01)


def test_unigram_and_network_scores_match_reference_on_edge_cases(spark):
    train_texts = {1: random_text(7, 400), 2: "one a b c one", 3: None}
    model = fit_language_model(
        documents(spark, train_texts), SMALL_SETTINGS, common_words=20
    )
    scores = by_id(model.score(edge_case_documents(spark)))
    assert scores.keys() == EDGE_CASE_TEXTS.keys()

    def encode(text):
        return model.symbols.of_texts(TokenizedTexts(pa.array([text], pa.string())))

    counts = Counter(
        word for text in train_texts.values() for word in [*spaced_words(text), ""]
    )
    symbol_totals = Counter(dict.fromkeys(range(1, model.symbols.first_word), 0.5))
    for word, count in counts.items():
        symbol_totals[encode(word)[0]] += count + 0.5
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in EDGE_CASE_TEXTS.items():
        freqs = np.array([counts[word] for word in [*spaced_words(text), ""]])
        emission_score = np.log10(
            (freqs + 0.5) / [symbol_totals[symbol] for symbol in encode(text)]
        ).sum()
        network_score = reference_log_likelihood(
            model.network, encode(text)
        ) / math.log(10)
        assert (scores[doc_id].n_tokens, scores[doc_id].n_known) == (
            len(freqs),
            np.count_nonzero(freqs),
        )
        assert scores[doc_id].base_score == pytest.approx(
            np.log10((freqs + 0.5) / total).sum()
        )
        assert scores[doc_id].score == pytest.approx(
            emission_score + network_score, rel=1e-5
        )


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, {}), SMALL_SETTINGS)
    assert model.train_tokens == 0 and model.score(documents(spark, {})).isEmpty()
    (row,) = model.score(documents(spark, {1: "two words"})).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert -20 < row.score < 0


def test_hash_collisions_do_not_merge_rare_word_counts(spark, monkeypatch):
    model = fit_language_model(documents(spark, {1: "a a a b b c"}), common_words=1)
    monkeypatch.setattr(F, "xxhash64", F.length)
    (row,) = model.score(documents(spark, {2: "b c c d"})).collect()
    expected = sum(math.log10((count + 0.5) / 9.5) for count in (2, 1, 1, 0, 1))
    assert (row.n_known, row.base_score) == (4, pytest.approx(expected))
