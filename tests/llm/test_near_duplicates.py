import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from ludolake.llm import near_duplicates
from ludolake.llm.hamming_join import SignatureLayout, find_hamming_groups
from ludolake.llm.minhash import compute_minhash_signatures
from ludolake.llm.near_duplicates import SimilarityRule, find_near_duplicate_components
from ludolake.operators import salting
from ludolake.storage.scratch import Scratch
from tests.builders import as_multiset, frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    random_text,
    spaced_words,
)


def brute_force_near_duplicates(
    texts: dict[int, str | None], min_percent: int
) -> list[tuple]:
    shingles = {
        doc_id: {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
        for doc_id, words in zip(texts, map(spaced_words, texts.values()))
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= min_percent * len(
            shingles[a] | shingles[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    ]


@pytest.mark.parametrize(
    "layout", [SignatureLayout(), SignatureLayout(2, 3, 12, chunk_errors=2)]
)
def test_groups_pairs_at_hamming_radius_with_evenly_spread_errors(spark, layout):
    rng = np.random.default_rng(0)
    base_signatures = rng.integers(0, 2**layout.bits, (50, layout.length))
    errors = np.zeros((50, layout.chunks, layout.chunk_length), int)
    errors[:, :, : layout.chunk_errors + 1] = 1
    errors[np.arange(50), rng.integers(0, layout.chunks, 50), 0] = 0
    errors = rng.permuted(errors, axis=2).reshape(50, -1)
    assert (errors.sum(axis=1) == layout.radius).all()

    encoded = layout.encode(
        np.vstack([base_signatures, base_signatures ^ errors])
    ).to_pylist()
    signatures_df = frame(
        spark, "doc_id long, signature binary", list(enumerate(encoded))
    )
    groups = defaultdict(set)
    with Scratch(spark) as scratch:
        for row in find_hamming_groups(signatures_df, layout, scratch).collect():
            groups[row.doc_id].add(row.group)
    assert all(groups[doc_id] & groups[doc_id + 50] for doc_id in range(50))
    assert len(set.union(*groups.values())) > 40


@pytest.mark.parametrize("bits", [1, 16])
def test_signature_distances_are_binomial(bits):
    rng = np.random.default_rng(1)
    unions = rng.integers(0, 2**63, (400, 100)).astype(np.uint64)
    left, right = (
        compute_minhash_signatures(list(s), 128, bits)
        for s in (unions[:, :90], unions[:, 10:])
    )
    distances = (left != right).sum(axis=1)
    p_mismatch = 0.2 * (1 - 2.0**-bits)
    assert distances.mean() == pytest.approx(128 * p_mismatch, rel=0.05)
    assert distances.var() == pytest.approx(
        128 * p_mismatch * (1 - p_mismatch), rel=0.25
    )


def test_large_cluster_near_threshold_preserves_cross_block_edges(spark, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 20)
    rng = random.Random(5)
    base_words = random_text(1, 104).split()
    chain_words = random_text(2, 400).split()

    def make_variant() -> str:
        positions = rng.sample(range(len(base_words)), rng.choice([2, 2, 3]))
        return " ".join(
            f"x{i}" if i in positions else word for i, word in enumerate(base_words)
        )

    variants = [make_variant() for _ in range(150)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 140, 7)]
    at_and_below_threshold = [
        random_text(3, 104),
        random_text(3, 89),
        random_text(4, 104),
        random_text(4, 88),
    ]
    texts = [*variants, *[variants[0].upper()] * 50, *chain, *at_and_below_threshold]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rule = SimilarityRule(min_percent=85, block_shingles=4000)
    components_df = find_near_duplicate_components(documents(spark, texts), rule)
    assert as_multiset(components_df) == as_multiset(
        brute_force_near_duplicates(texts, 85)
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = {
        doc_id: f"{random_text(-1, 120)} {random_text(doc_id + 9, 35)}"
        for doc_id in range(200)
    }
    texts[200] = f"{texts[7]} more"
    original_confirm = near_duplicates._confirm
    tile_row_counts = []

    def confirm_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_confirm(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    components_df = find_near_duplicate_components(
        documents(spark, texts), SimilarityRule(block_shingles=2000)
    )
    assert as_multiset(components_df) == as_multiset(
        brute_force_near_duplicates(texts, 80)
    )
    assert tile_row_counts[0] > 200 and tile_row_counts[1] < 10


def test_edge_cases_match_brute_force(spark):
    assert as_multiset(
        find_near_duplicate_components(edge_case_documents(spark))
    ) == as_multiset(brute_force_near_duplicates(EDGE_CASE_TEXTS, 80))
