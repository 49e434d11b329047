import math
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ludolake.llm import bm25
from ludolake.llm.bm25 import CorpusSearch, compute_corpus_statistics
from ludolake.llm.retrieval_packing import (
    PackingSettings,
    assemble_sequences,
    pack_by_retrieval,
)
from tests.builders import as_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    random_text,
    token_ids,
    tokenizer_path,
    unpack_token_ids,
)


def random_topic_text(topic: int, seed: int, num_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(
            [*random_text(topic, 30).split(), "the"], k=num_words
        )
    )


def test_neighbours_are_ranked_by_bm25(spark):
    texts = [
        random_topic_text(doc_id % 2, doc_id, 5 + 3 * doc_id) for doc_id in range(20)
    ]
    corpus = documents(spark, dict(enumerate(texts)))
    search = CorpusSearch(
        corpus, np.arange(20), compute_corpus_statistics(corpus, 2**20), 2000
    )
    term_counts = [Counter(text.split()) for text in texts]
    avg_length = sum(counts.total() for counts in term_counts) / len(term_counts)

    def bm25_score(row: int) -> float:
        total = 0.0
        for term in term_counts[4]:
            doc_freq = sum(term in counts for counts in term_counts)
            term_freq = term_counts[row][term]
            idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
            total += (
                idf
                * term_freq
                * 2.2
                / (term_freq + 0.3 + 0.9 * term_counts[row].total() / avg_length)
            )
        return total

    allowed = ~np.isin(np.arange(20), [4, 6])
    neighbours = search.neighbours(np.array([4]), allowed, 20)[4]
    expected = sorted(
        filter(None, map(bm25_score, np.flatnonzero(allowed))), reverse=True
    )
    assert list(map(bm25_score, neighbours)) == pytest.approx(expected)


def brute_force_scores(texts: list[str]) -> np.ndarray:
    term_counts = [Counter(text.split()) for text in texts]
    tf = np.array(
        [
            [counts[term] for counts in term_counts]
            for term in sorted(set().union(*term_counts))
        ]
    )
    doc_freqs = (tf > 0).sum(axis=1, keepdims=True)
    doc_lengths = tf.sum(axis=0)
    idf = np.log((len(texts) + 1) / (doc_freqs + 0.5))
    return (tf > 0).T @ (
        idf * tf * 2.2 / (tf + 0.3 + 0.9 * doc_lengths / doc_lengths.mean())
    )


@pytest.mark.parametrize(
    "passes", [{}, {"pass_hits": 4096}], ids=["one pass", "several passes"]
)
def test_seed_gets_top_unused_neighbours_across_shards(spark, passes):
    texts = [
        random_topic_text(doc_id % 40, doc_id, 15 + doc_id % 20)
        for doc_id in range(300)
    ]
    settings = PackingSettings(
        end_id=1, window=200, shard_bytes=8000, term_buckets=2**22, **passes
    )
    pieces = pack_by_retrieval(
        documents(spark, dict(enumerate(texts))), tokenizer_path(), settings
    )
    scores = brute_force_scores(texts)
    remaining_tokens = np.array([len(token_ids(text, 1)) for text in texts])
    seed, num_compared = None, 0
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        best_score = scores[seed, remaining_tokens > 0].max() if piece.offset else 0
        if best_score:
            assert scores[seed, piece.doc_id] == pytest.approx(best_score, rel=1e-3)
            num_compared += 1
        else:
            seed = piece.doc_id
        remaining_tokens[piece.doc_id] -= piece.length
    assert num_compared > 200 and not remaining_tokens.any()


def test_seeds_with_conflicting_hits_retry_search(spark):
    duplicates = documents(
        spark, dict.fromkeys(range(300), "the same") | {300: None, 301: ""}
    )
    settings = PackingSettings(end_id=1, window=256, pass_hits=1024)
    pieces = pack_by_retrieval(duplicates, tokenizer_path(), settings)
    lengths = [
        length
        for _, length in sorted(pieces.groupBy("sequence_id").sum("length").collect())
    ]
    assert (
        set(lengths[:-1]) == {256}
        and sum(lengths) == 300 * len(token_ids("the same", 1)) + 2
    )


def test_edge_case_document_tokens_are_packed_exactly_once(spark):
    settings = PackingSettings(end_id=1, window=64, shard_bytes=30_000)
    pieces = pack_by_retrieval(edge_case_documents(spark), tokenizer_path(), settings)
    rows = pieces.collect()
    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for piece in sorted(rows, key=lambda piece: piece.start):
        assert piece.start == len(
            tokens_by_doc[piece.doc_id]
        ) and 4 * piece.length == len(piece.token_ids)
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.token_ids)
    assert tokens_by_doc == {
        doc_id: token_ids(text, 1) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    for piece in sorted(rows, key=lambda piece: piece.offset):
        assert piece.offset == len(tokens_by_sequence[piece.sequence_id])
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        tokens_by_sequence[piece.sequence_id] += unpack_token_ids(piece.token_ids)
    assert sum(len(ids) != 64 for ids in tokens_by_sequence.values()) <= 4

    assembled = assemble_sequences(pieces, 64, pad_id=7).collect()
    padded = {
        sequence_id: ids + [7] * (64 - len(ids))
        for sequence_id, ids in tokens_by_sequence.items()
    }
    assert {
        row.sequence_id: unpack_token_ids(row.token_ids) for row in assembled
    } == padded
    assert pack_by_retrieval(documents(spark, {}), tokenizer_path(), settings).isEmpty()


def test_packing_groups_by_topic_regardless_of_partitioning(spark):
    corpus = documents(
        spark,
        {doc_id: random_topic_text(doc_id % 4, doc_id, 25) for doc_id in range(120)},
    )
    settings = PackingSettings(end_id=1, window=256)
    pieces = pack_by_retrieval(corpus, tokenizer_path(), settings).collect()
    topic_counts = Counter(
        sequence_id
        for sequence_id, _ in {
            (piece.sequence_id, piece.doc_id % 4) for piece in pieces
        }
    )
    assert (
        len(topic_counts) > 20
        and sum(count > 1 for count in topic_counts.values()) <= 4
    )
    assert as_multiset(
        pack_by_retrieval(corpus.repartition(3), tokenizer_path(), settings)
    ) == as_multiset(pieces)


def test_duplicates_are_distributed_across_shards(spark):
    duplicates = documents(spark, dict.fromkeys(range(600), random_text(1, 20)))
    pieces = pack_by_retrieval(
        duplicates, tokenizer_path(), PackingSettings(1, 10**6, shard_bytes=8000)
    )
    assert max(as_multiset(pieces, "sequence_id").values()) <= 8000 / len(
        random_text(1, 20)
    )
    assert (
        max(
            as_multiset(
                pieces.selectExpr("shiftright(sequence_id, 40) AS run")
            ).values()
        )
        < 60
    )


def test_long_seed_query_uses_all_terms(spark):
    high_weight_text = random_text(1, 70)
    low_weight_text = random_text(2, 5, "ijklmnop")
    texts = [
        f"{high_weight_text} {high_weight_text} {low_weight_text}",
        high_weight_text,
        random_text(3, 5, "qrstuvwx"),
        low_weight_text,
    ]
    corpus = documents(spark, dict(enumerate(texts)))
    pieces = pack_by_retrieval(corpus, tokenizer_path(), PackingSettings(end_id=1))
    assert [piece.doc_id for piece in pieces.orderBy("offset").collect()] == [
        0,
        1,
        3,
        2,
    ]


def test_search_is_exact_and_prunes_most_pairs_before_ranking(spark, monkeypatch):
    texts = [
        random_topic_text(doc_id % 3 and doc_id % 50, doc_id % 1500, 5 + doc_id % 60)
        for doc_id in range(3000)
    ]
    texts[7], texts[8] = None, ""
    corpus = documents(spark, dict(enumerate(texts)))
    rows = np.arange(3000)
    statistics = compute_corpus_statistics(corpus, 2**18)
    search = CorpusSearch(corpus, rows, statistics, 30_000)
    doc_indices, terms, weights = statistics.weigh(pa.array(texts))
    unique_terms, term_indices = np.unique(terms, return_inverse=True)
    term_scores = np.zeros((3000, len(unique_terms)))
    term_scores[doc_indices, term_indices] = statistics.points(weights)
    neighbours = search.neighbours(rows[:300], rows >= 0, 5)
    for seed, scores in enumerate((term_scores[:300] > 0) @ term_scores.T):
        top_rows = np.argsort(-scores, kind="stable")[:5]
        assert neighbours[seed].tolist() == top_rows[scores[top_rows] > 0].tolist()

    _, queries = search._queries(rows[:300])
    ranked_counts = []
    original_keep_best = bm25._keep_best

    def keep_best_spy(top_hits, block, hits, count):
        ranked_counts.append(hits.size)
        original_keep_best(top_hits, block, hits, count)

    monkeypatch.setattr(bm25, "_keep_best", keep_best_spy)
    shards = [
        (shard_rows, pa.array(texts).take(shard_rows))
        for shard_rows in np.split(rows, 30)
    ]
    bm25.search_shards(shards, queries, statistics, 5)
    assert sum(ranked_counts) < 300 * 3000 / 10


def test_null_and_blank_texts_are_packed(spark):
    blank_docs = documents(spark, {1: None, 2: "", 3: " "})
    pieces = pack_by_retrieval(blank_docs, tokenizer_path(), PackingSettings(end_id=1))
    assert as_multiset(pieces, "doc_id", "offset") == as_multiset(
        [(1, 0), (2, 1), (3, 2)]
    )


def test_extra_passes_do_not_rescan_input(spark):
    corpus = documents(
        spark,
        {doc_id: random_topic_text(doc_id % 5, doc_id, 20) for doc_id in range(60)},
    )

    def count_rows_read(pass_hits: int) -> int:
        rows_read = spark.sparkContext.accumulator(0)

        def track_reads(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        settings = PackingSettings(end_id=1, window=200, pass_hits=pass_hits)
        pack_by_retrieval(
            corpus.mapInArrow(track_reads, corpus.schema), tokenizer_path(), settings
        )
        return rows_read.value

    assert count_rows_read(pass_hits=512) == count_rows_read(pass_hits=2**20)


def test_stored_term_weights_give_same_neighbours_as_raw_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS.values(),
        *(random_topic_text(i % 5, i, 5 + i) for i in range(60)),
    ]
    corpus = documents(spark, dict(enumerate(texts)))
    rows = np.arange(len(texts))
    statistics = compute_corpus_statistics(corpus, 2**18)

    def find_neighbours(source) -> dict:
        neighbours = CorpusSearch(source, rows, statistics, 8000).neighbours(
            rows, rows % 7 > 0, 10
        )
        return {seed: hits.tolist() for seed, hits in neighbours.items()}

    stored_weights = bm25.write_term_weights(
        corpus, statistics, str(tmp_path / "terms")
    )
    assert find_neighbours(stored_weights) == find_neighbours(corpus)


def random_language_text(language: int, seed: int, num_words: int) -> str:
    """Generate synthetic text from common language-specific words and rare words shared by all languages."""
    rng = random.Random(seed)
    common_words = [f"common{language}x{rng.randrange(400)}" for _ in range(num_words)]
    return " ".join(
        [
            *common_words,
            *(f"rare{rng.randrange(20_000)}" for _ in range(num_words // 4)),
            "a",
        ]
    )


def test_multilingual_search_is_exact_with_few_scatter_adds(spark, monkeypatch):
    texts = pa.array(
        [None, *(random_language_text(i % 4, i, 7 * i % 600) for i in range(599))]
    )
    corpus = documents(spark, dict(enumerate(texts.to_pylist())))
    rows = np.arange(600)
    statistics = compute_corpus_statistics(corpus, 2**18)
    seeds, queries = CorpusSearch(corpus, rows, statistics, 2**20)._queries(rows[:300])
    doc_indices, terms, weights = statistics.weigh(texts)
    unique_terms, term_indices = np.unique(terms, return_inverse=True)
    term_scores = np.zeros((600, len(unique_terms)), np.float32)
    term_scores[doc_indices, term_indices] = statistics.points(weights)
    scatter_add_counts = []

    def add_at_spy(scores, query_indices, values):
        scatter_add_counts.append(len(query_indices))
        np.add.at(scores, query_indices, values)

    patched_numpy_attrs = vars(np) | {"add": SimpleNamespace(at=add_at_spy)}
    monkeypatch.setattr(bm25, "np", SimpleNamespace(**patched_numpy_attrs))
    monkeypatch.setattr(bm25, "_SCORE_CELLS", 2**13)
    shards = [
        (shard_rows, texts.take(shard_rows))
        for shard_rows in np.split(rows, [0, 1, 300])
    ]
    top_hits = bm25.search_shards(shards, queries, statistics, 600)
    score_matrix = np.zeros((300, 600), np.int64)
    for block, block_hits in top_hits.items():
        query_indices, hit_indices = np.nonzero(block_hits)
        scores, inverted_rows = np.divmod(
            block_hits[query_indices, hit_indices], 2**bm25._ROW_BITS
        )
        score_matrix[
            block * bm25._BLOCK_QUERIES + query_indices, bm25._ROW_MASK - inverted_rows
        ] = scores
    assert np.array_equal(score_matrix, (term_scores[seeds] > 0) @ term_scores.T)
    num_term_matches = np.count_nonzero(term_scores[seeds], axis=0) @ np.count_nonzero(
        term_scores, axis=0
    )
    assert 0 < sum(scatter_add_counts) < num_term_matches / 20


def test_hit_serialization_is_lossless_and_compressed():
    scores, rows = np.random.default_rng(0).integers(2**17, size=(2, 64, 80))
    top_hits = {
        0: scores << bm25._ROW_BITS | (bm25._ROW_MASK - rows),
        3: np.zeros((5, 0), np.int64),
    }
    batches = list(bm25._serialize_hits(top_hits))
    deserialized = {
        block: hits.tolist() for block, hits in bm25._deserialize_hits(batches)
    }
    assert deserialized == {block: hits.tolist() for block, hits in top_hits.items()}
    assert sum(batch.nbytes for batch in batches) < 0.7 * top_hits[0].nbytes
