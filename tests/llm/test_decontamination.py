"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ludolake.llm import corpus
from ludolake.llm.decontamination import scan_for_contamination
from ludolake.llm.positional_index import PositionalIndex
from tests.builders import as_multiset, frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    edge_case_documents,
    plain_words,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = plain_words(item)
        n = min(len(item), 13)
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1) if item}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(("slack", "anchors"), [(0, 1), (2, 3)])
def test_phrase_and_proximity_search_match_full_scan(
    spark, tmp_path, monkeypatch, slack, anchors
):
    monkeypatch.setattr(corpus, "_MOST_BROADCAST_ROWS", 0)
    rng = random.Random(1)
    texts = {
        doc_id: rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=30) for doc_id in range(20)
    }
    phrases = [rng.choices("abcdefg", k=rng.randint(1, 5)) for _ in range(40)]
    counts = Counter(word for words in texts.values() for word in words)

    expected = set()
    for phrase in phrases:
        rarest = min(range(len(phrase)), key=lambda offset: counts[phrase[offset]])
        for doc_id, words in texts.items():
            for start in (
                i - rarest for i, word in enumerate(words) if word == phrase[rarest]
            ):
                shift = max(
                    min(
                        [
                            99,
                            *(
                                abs(i - start - offset)
                                for i, w in enumerate(words)
                                if w == word
                            ),
                        ]
                    )
                    for offset, word in enumerate(phrase)
                )
                if shift <= slack:
                    expected.add((doc_id, tuple(phrase), start, shift))

    documents_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    index = PositionalIndex(documents_df, str(tmp_path / "index")).build()
    queries_df = frame(
        spark, "words array<string>", [(phrase,) for phrase in [*phrases, [], None]]
    )
    assert as_multiset(index.search(queries_df, slack, anchors)) == as_multiset(
        expected
    )


def test_edge_cases_and_five_percent_contamination_threshold(spark):
    passage = random_text(50, 20, "xyz").split()
    overlap_texts = {
        20: f"{random_text(20, 247)} {'-'.join(passage[:13]).upper()}",
        21: f"{random_text(21, 248)} {' '.join(passage[:13])}",
        22: " ".join([*passage[:10], "inserted", *passage[10:]]),
        23: " ".join(passage + passage[3:18]),
    }
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:])),
        (9, " ".join(passage[5:])),
    ]
    items += [
        (1, "ONE"),
        (2, "École"),
        (3, "école"),
        (4, None),
        (5, "..."),
        (None, "a b c a"),
    ]
    benchmark_df = frame(spark, ITEMS_SCHEMA, items).selectExpr(
        "*", "1 AS words", "2 AS doc_id"
    )
    documents_df = edge_case_documents(spark).unionByName(
        documents(spark, overlap_texts), True
    )

    report_df = scan_for_contamination(documents_df, benchmark_df)
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in (EDGE_CASE_TEXTS | overlap_texts).items()
    ]
    assert as_multiset(report_df.drop("near_items")) == as_multiset(expected)
    results = by_id(report_df)
    assert [results[doc_id].contaminated for doc_id in overlap_texts] == [
        True,
        False,
        False,
        True,
    ]
    assert results[22].near_items == ["10", "9"]


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = scan_for_contamination(
        documents(spark, {1: "a b"}), frame(spark, ITEMS_SCHEMA, [])
    )
    assert as_multiset(report_df) == as_multiset([(1, 2, 0, [], [], False)])


def test_postings_from_one_input_split_are_sorted_in_multiple_tasks(spark, tmp_path):
    single_partition_df = documents(
        spark, {doc_id: random_text(doc_id, 30) for doc_id in range(400)}
    ).coalesce(1)
    single_partition_df.write.parquet(str(tmp_path / "texts"))
    documents_df = spark.read.parquet(str(tmp_path / "texts"))
    index = PositionalIndex(documents_df, str(tmp_path / "index")).build()
    expected_postings = [
        (doc_id, position) for doc_id in range(400) for position in range(30)
    ]
    assert as_multiset(index.postings(), "doc_id", "position") == as_multiset(
        expected_postings
    )
    for segment in (tmp_path / "index").glob("*.parquet"):
        terms = pq.read_table(segment)["term"].to_pylist()
        assert terms == sorted(terms) and len(terms) < len(expected_postings) / 3
