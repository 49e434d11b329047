"""Tests for language identification. Each synthetic language is random words over its alphabet."""

import string

import numpy as np
import pytest

from ludolake.llm.language_id import fit_language_identifier
from ludolake.llm.output_codes import generate_codewords, decode, least_distance
from tests.builders import as_multiset, frame
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    by_id,
    documents,
    edge_case_documents,
    random_text,
)

ALPHABETS = {f"l{n}": string.ascii_lowercase[3 * n : 3 * n + 5] for n in range(7)} | {
    "el": "αβγδε"
}


@pytest.mark.parametrize("classes", [4, 6, 7, 40])
def test_decode_corrects_errors_below_half_the_minimum_distance(classes):
    code = generate_codewords(classes)
    n_errors = (least_distance(code) - 1) // 2
    assert n_errors >= 1
    signs = np.where(np.arange(code.shape[1]) < n_errors, -3, 3) * np.ones((classes, 1))
    margins = code * np.random.default_rng(0).permuted(signs, axis=1)
    assert decode(margins, code, np.ones(code.shape)).argmax(axis=1).tolist() == [
        *range(classes)
    ]


def test_decode_downweights_unreliable_bits():
    code = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    assert decode(margins, code, np.ones((2, 2))).argmax() == 1
    assert decode(margins, code, np.array([[9, 1], [9, 1]])).argmax() == 0


def test_classifies_held_out_texts_and_flags_mixed_language_as_ambiguous(spark):
    langs = list(ALPHABETS)
    rows = [
        (n, random_text(n, 30, ALPHABETS[langs[n % 8]]), langs[n % 8])
        for n in range(400)
    ]
    train_df = frame(
        spark, DOCUMENTS_SCHEMA, [*rows[:320], (400, None, "l0"), (401, "abc", None)]
    )
    model = fit_language_identifier(train_df, sample_size=240)
    mixed_text = (
        f"{random_text(1, 15, ALPHABETS['l0'])} {random_text(1, 15, ALPHABETS['l5'])}"
    )
    results = by_id(
        model.predict(frame(spark, DOCUMENTS_SCHEMA, [*rows[320:], (-1, mixed_text)]))
    )
    for doc_id, _, language in rows[320:]:
        assert (results[doc_id].language, results[doc_id].ambiguous) == (
            language,
            False,
        )
        assert results[-1].score < results[doc_id].score <= 1
    assert {results[-1].language, results[-1].runner_up} == {"l0", "l5"} and results[
        -1
    ].ambiguous


@pytest.mark.parametrize(
    ("training", "learned"), [({}, "und"), ({1: "only one"}, "en")]
)
def test_handles_edge_cases_with_zero_or_one_trained_language(spark, training, learned):
    edge_case_df = edge_case_documents(spark)
    model = fit_language_identifier(
        edge_case_df.unionByName(documents(spark, training), True)
    )
    languages = [
        (row.doc_id, learned if any(map(str.isalpha, row.text or "")) else "und")
        for row in edge_case_df.collect()
    ]
    expected = [
        (doc_id, lang, float(lang != "und"), None, lang == "und")
        for doc_id, lang in languages
    ]
    assert as_multiset(model.predict(edge_case_df)) == as_multiset(expected)
    assert model.predict(edge_case_df.limit(0)).isEmpty()
