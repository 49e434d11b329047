"""Test the word splitter and encoder against reference implementations on synthetic texts."""

import string
import tracemalloc
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ludolake.llm import corpus, tokens
from ludolake.llm.words import (
    NOT_PUNCTUATION,
    NOT_SPACE,
    TokenizedTexts,
    compute_slice_bounds,
)
from tests.builders import as_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edge_case_documents,
    plain_words,
    random_text,
    spaced_words,
    token_ids,
    tokenizer_path,
)

PARTS = [*"abAJs'.,7 \n\t\r\x00\x1c ̌éÉΣ🎲", "abcdefgh", "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PARTS)).map("".join), min_size=1, max_size=5
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_reference_splitter_and_hash_uniquely(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    for word_bytes, reference_split in (
        (NOT_SPACE, spaced_words),
        (NOT_PUNCTUATION, plain_words),
    ):
        tokenized = TokenizedTexts(array, word_bytes)
        words = tokenized.spellings().to_pylist()
        hashes = tokenized.hashes().tolist()
        assert words == [word for text in texts for word in reference_split(text)]
        assert tokenized.counts.tolist() == [
            len(reference_split(text)) for text in texts
        ]
        assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * 5000, None, "", "y" * 100, "z" * 9000, "w"])
    bounds = compute_slice_bounds(texts, 2000)
    assert (
        len(bounds) > 1
        and pa.concat_arrays([texts[row_slice] for row_slice in bounds]) == texts
    )
    assert compute_slice_bounds(texts[:0]) == []


def assert_encodes(encoder: tokens.Encoder, texts: list, path: str) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == [token_ids(text, 2, path) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    path = Path(tokenizer_path()).with_name(name)
    encoder = tokens.Encoder(path.read_text("utf-8"), 2)
    assert_encodes(encoder, list(EDGE_CASE_TEXTS.values()), str(path))

    @settings(deadline=None, database=None, max_examples=300)
    @given(TEXTS)
    def assert_matches_tokenizer(texts):
        assert_encodes(encoder, texts, str(path))

    assert_matches_tokenizer()


def test_encoder_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED_BYTES", 500)
    encoder = tokens.Encoder(Path(tokenizer_path()).read_text("utf-8"), 2)
    for seed in (1, 2, 1, 3, 2):
        assert_encodes(encoder, [random_text(seed, 200)], tokenizer_path())


def test_encoder_is_correct_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        lambda tokenized: np.zeros(len(tokenized.starts), np.uint64),
    )
    encoder = tokens.Encoder(Path(tokenizer_path()).read_text("utf-8"), 2)
    monkeypatch.delattr(tokens.Encoder, "_by_text")
    for seed in (1, 2, 1):
        assert_encodes(encoder, [random_text(seed, 200)], tokenizer_path())


def test_splitting_on_punctuation_preserves_token_ids(monkeypatch):
    encoder = tokens.Encoder(Path(tokenizer_path()).read_text("utf-8"), 2)
    monkeypatch.delattr(tokens.Encoder, "_by_text")
    fragments = (
        "it",
        "IT",
        "it's",
        "s",
        "é",
        "7",
        "\u0338",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'",
        "",
    )
    texts = [
        "".join(parts) for parts in product(fragments, string.punctuation, fragments)
    ]
    assert_encodes(encoder, texts, tokenizer_path())


@pytest.mark.parametrize("token", ["STOP", "stop", "end-of-text"])
def test_word_like_special_tokens_keep_their_ids(tmp_path, token):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    path = str(tmp_path / "tokenizer.json")
    tokenizer.add_special_tokens([token])
    tokenizer.save(path)
    texts = [f"Now {token}, {token.swapcase()} and non{token}."]
    assert_encodes(tokens.Encoder(tokenizer.to_str(), 2), texts, path)


def test_deduplicate_by_key_keeps_one_row_per_id_and_preserves_columns(spark):
    docs = edge_case_documents(spark)
    deduplicated = corpus.deduplicate_by_key(docs)
    assert deduplicated.columns == docs.columns
    assert as_multiset(deduplicated, "doc_id", "text") == as_multiset(
        EDGE_CASE_TEXTS.items()
    )
    assert set(as_multiset(deduplicated, "order", "row")) == {("order", "row")}


@pytest.mark.parametrize("limit", [0, 100])
def test_id_filters_match_above_and_below_broadcast_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(corpus, "_MOST_BROADCAST_ROWS", limit)
    df = spark.range(5).toDF("doc_id")
    assert as_multiset(corpus.keep_ids(df, df.filter("doc_id > 2"))) == as_multiset(
        [(3,), (4,)]
    )
    assert as_multiset(corpus.drop_ids(df, df.filter("doc_id > 0"))) == as_multiset(
        [(0,)]
    )


def test_encoder_peak_memory_is_proportional_to_output_size():
    encoder = tokens.Encoder(Path(tokenizer_path()).read_text("utf-8"), 2)
    text = random_text(1, 400)
    expected = token_ids(text, 2)
    texts = pa.array([text] * 4000)
    tracemalloc.start()
    try:
        ids, offsets = encoder.encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(ids, np.tile(expected, 4000))
    assert np.array_equal(offsets, len(expected) * np.arange(4001))
    assert peak_bytes < 3 * ids.nbytes
