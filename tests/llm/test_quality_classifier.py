"""Tests for the quality classifier. All labels are synthetic."""

from itertools import combinations

import numpy as np
import pytest

from ludolake.llm.factorisation_machine import SparseRows, gradient, compute_logits
from ludolake.llm.quality_classifier import fit_quality_classifier
from tests.builders import as_multiset, frame
from tests.llm.corpora import DOCUMENTS_SCHEMA, edge_case_documents

LABELS_SCHEMA = "doc_id long, quality int"


def test_factorisation_machine_logits_and_gradient_match_pairwise_reference():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, (4, 6))
    labels = np.array([0, 1, 1, 0, 1])
    dense = (
        rng.normal(size=(5, 6))
        * (rng.random((5, 6)) < 0.6)
        * (np.arange(5) > 0)[:, None]
    )
    sparse = SparseRows(5, *np.nonzero(dense), dense[dense != 0])

    def reference_logits(w):
        pairs = combinations(range(6), 2)
        interactions = w[1:].T @ w[1:]
        return dense @ w[0] + sum(
            interactions[i, j] * dense[:, i] * dense[:, j] for i, j in pairs
        )

    def loss(w):
        return np.logaddexp(0, (1 - 2 * labels) * reference_logits(w)).mean()

    assert compute_logits(weights, sparse) == pytest.approx(reference_logits(weights))
    deltas = 1e-6 * np.eye(24).reshape(24, 4, 6)
    numerical_grad = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6 for delta in deltas
    ]
    assert gradient(weights, sparse, labels).ravel() == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_learns_interactions_between_words_and_metadata(spark):
    rows = [
        (n, ("apple", "lemon")[n % 2], "en", ("a", None)[n // 2 % 2])
        for n in range(200)
    ]
    labels = [(n, (n + n // 2) % 2) for n in range(200)]
    documents_df = frame(spark, DOCUMENTS_SCHEMA, rows).coalesce(2)
    model = fit_quality_classifier(
        documents_df, frame(spark, LABELS_SCHEMA, labels[:150]), ["source"], 100
    )
    assert model.examples == 100
    predictions_df = documents_df.withColumn(
        "good", (model.probability(documents_df) > 0.5).cast("int")
    )
    assert as_multiset(predictions_df, "doc_id", "good") == as_multiset(labels)


def test_handles_edge_case_documents_and_labels(spark):
    edge_case_df = edge_case_documents(spark)
    labels = [(8, 1), (7, 1), (5, 0), (5, 1), (-5, 0), (2, None), (None, 1), (404, 1)]
    model = fit_quality_classifier(
        edge_case_df, frame(spark, LABELS_SCHEMA, labels), ["n_chars", "label"]
    )
    scores = edge_case_df.select("doc_id", model.probability(edge_case_df)).collect()
    assert model.examples == 4 and len(scores) == edge_case_df.count()
    assert all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert scores[8] == scores[9] > 0.9 and scores[-5] == scores[0] and scores[5] < 0.1
    assert edge_case_df.limit(0).select(model.probability(edge_case_df)).isEmpty()


def test_scores_default_to_one_without_labels(spark):
    edge_case_df = edge_case_documents(spark)
    model = fit_quality_classifier(edge_case_df, frame(spark, LABELS_SCHEMA, []))
    assert set(
        as_multiset(edge_case_df.select(model.probability(edge_case_df).alias("score")))
    ) == {(1.0,)}
