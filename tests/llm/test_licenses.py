"""Tests for license detection. All copyright holders in the notices are fictional."""

import itertools
import re

import pyarrow as pa
import pytest

from ludolake.llm.license_templates import LICENSE_TEMPLATES
from ludolake.llm.licenses import scan_licenses
from ludolake.llm.template_automaton import TemplateAutomaton
from ludolake.llm.words import NOT_PUNCTUATION, TokenizedTexts
from tests.builders import as_multiset
from tests.llm.corpora import by_id, documents, edge_case_documents, plain_words

OPEN = "<<beginOptional>>"
CLOSE = "<<endOptional>>"


def find(markups: list[str], texts: list[str]) -> set[tuple]:
    matches = TemplateAutomaton(markups).find(
        TokenizedTexts(pa.array(texts), NOT_PUNCTUATION)
    )
    return set(map(tuple, matches.tolist()))


def test_automaton_matches_equivalent_regex():
    patterns = {
        f"a {OPEN} b {OPEN} c c {CLOSE} {CLOSE} a": "a(b(cc)?)?a",
        f'{OPEN} c {CLOSE} a <<var;name="x";words="1,2">> b': "c?a..?b",
        f'b <<var;name="x";words="0,2">> c {OPEN} a {CLOSE}': "b.?.?ca?",
        '<<var;name="x">> c, C!': "cc",
    }
    texts = list(map("".join, itertools.product("abcd", repeat=5)))
    expected = {
        (pattern_index, 5 * row + start, 5 * row + end)
        for pattern_index, pattern in enumerate(patterns.values())
        for row, text in enumerate(texts)
        for start, end in itertools.combinations(range(6), 2)
        if re.fullmatch(pattern, text[start:end])
    }
    assert find(list(patterns), [" ".join(text) for text in texts]) == expected


@pytest.mark.parametrize(
    "markup", [f"a {OPEN} b", f"a {CLOSE}", f"{OPEN}a{CLOSE}", "a <<b>>", ""]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([markup])


@pytest.mark.parametrize(
    "template", LICENSE_TEMPLATES, ids=lambda template: template.label
)
def test_template_requires_all_mandatory_words_but_not_optional_words(template):
    filled_markup = re.sub("<<var.*?>>", "acme", template.markup)
    all_words = plain_words(re.sub("<<.*?>>", " ", filled_markup))
    required_words = plain_words(re.sub(f"(?s){OPEN}.*?{CLOSE}", " ", filled_markup))
    for words in (all_words, required_words):
        assert (0, 0, len(words)) in find([template.markup], [" ".join(words)])
    mutated_texts = [
        " ".join([*required_words[:position], "never", *required_words[position + 1 :]])
        for position, word in enumerate(required_words)
        if word != "acme"
    ]
    assert not find([template.markup], mutated_texts)


def test_matches_report_spans_and_do_not_cross_document_boundaries(spark):
    texts = {
        1: "Our code: released under the MIT-License.",
        2: "Licensed under CC BY-NC 4.0. It ends in Apache",
        3: "license, and mit licenses",
    }
    scans = by_id(scan_licenses(documents(spark, texts).coalesce(1)))
    assert list(map(tuple, scans[1].matches)) == [
        ("mit", "notice", 3, 7),
        ("mit", "name", 5, 7),
    ]
    assert list(map(tuple, scans[2].matches)) == [("cc-by-nc", "notice", 0, 7)]
    assert [scans[doc_id].coverage for doc_id in texts] == [4 / 7, 7 / 11, 0]


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = edge_case_documents(spark)
    expected = [
        (row.doc_id, len(plain_words(row.text)), [], 0)
        for row in edge_case_df.collect()
    ]
    assert as_multiset(scan_licenses(edge_case_df)) == as_multiset(expected)
    assert scan_licenses(edge_case_df.limit(0)).isEmpty()
