"""Encode texts with a ``tokenizers`` vocabulary inside Spark tasks."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from ludolake.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    concat_ranges,
    compute_slice_bounds,
    to_utf8_bytes,
)

SLICE_BYTES = 2**22

# Encoding uses many times the input size in memory, so text is split into chunks of about this size.
_RUN_BYTES = 2**20
_MOST_REMEMBERED_BYTES = 2**24
_WORDS_PER_CALL = 128
_PROBE = " It's 12  words,\tCafé.\r\nAnd\x0b(more) \x0c Ones, too. \n"
# Lookup table by byte value, flagging the ASCII punctuation that ends a word. The excluded
# characters can be part of a contraction or a special token.
_PARTING_MARKS = bytes(
    chr(byte) in set(string.punctuation) - set("'|>]_") for byte in range(256)
)

# The concatenated token ids of a list of words, and the token count of each word.
_Encoded = tuple[np.ndarray, np.ndarray]


def default_tokenizer_path() -> str:
    """Return the path of the end-of-word BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def broadcast_encoder(spark: SparkSession, path: str, end_id: int) -> Broadcast:
    """Broadcast an :class:`Encoder` to the executors. Each worker reuses its copy across tasks."""
    return spark.sparkContext.broadcast(
        Encoder(Path(path).read_text(encoding="utf-8"), end_id)
    )


class Encoder:
    """Encodes full texts as token ids, adding no special tokens except ``end_id`` after each text.

    A tokenizer that discards case and whitespace encodes a word the same way in any context. If
    the probe texts confirm this, each distinct word is encoded once and cached, which is several
    times faster and produces the same ids.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self._ends_word = _word_end_flags(self._tokenizer)
        # Words of only a-z can skip normalisation and pre-tokenization, which take half the time.
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._model_alone.pre_tokenizer = WhitespaceSplit()
        self._memory = _WordCache(self._encode_words)
        probe = _build_probe_texts(self._tokenizer)
        self._wordwise = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def __reduce__(self):
        return type(self), (self._definition, self._end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty texts."""
        chunks = compute_slice_bounds(texts, _RUN_BYTES) or [slice(0, 0)]
        ids, sizes = map(
            np.concatenate, zip(*(self._encode_run(texts[chunk]) for chunk in chunks))
        )
        return ids, sizes_to_offsets(sizes)

    def _encode_run(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = self._by_word(texts) if self._wordwise else self._by_text(texts)
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(
                self._tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), sizes_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(_normalise_spellings(texts), lower=False)
        dictionary_encoded = pc.dictionary_encode(words.spellings())
        ids, sizes = self._memory.encode(dictionary_encoded)
        return ids, sizes_to_offsets(sizes)[words.offsets]

    def _encode_words(self, words: pa.Array) -> _Encoded:
        """Group words by character class and encode each group with the fastest valid method."""
        methods = (self._encode_apart, self._encode_letters, self._encode_ascii_letters)
        categories = np.add(
            pc.utf8_is_alpha(words), pc.ascii_is_alpha(words), dtype=np.int8
        )
        word_array = words.to_numpy(zero_copy_only=False)
        step = _WORDS_PER_CALL
        parts = [(np.zeros(0, "<u4"), np.zeros(0, np.int64))]
        for category, method in enumerate(methods):
            group = word_array[categories == category].tolist()
            parts += [
                method(group[start : start + step])
                for start in range(0, len(group), step)
            ]
        ids, sizes = map(np.concatenate, zip(*parts))
        positions = np.argsort(np.argsort(categories, kind="stable"))
        return (
            ids[concat_ranges(sizes_to_offsets(sizes)[positions], sizes[positions])],
            sizes[positions],
        )

    def _encode_ascii_letters(self, words: list[str]) -> _Encoded:
        return self._encode_joined(self._model_alone, " ".join(words).lower(), words)

    def _encode_letters(self, words: list[str]) -> _Encoded:
        return self._encode_joined(self._tokenizer, " ".join(words), words)

    def _encode_joined(
        self, tokenizer: Tokenizer, text: str, words: list[str]
    ) -> _Encoded:
        # Encoding one joined text is much faster than encoding many. Every alphabetic word has an
        # end-of-word token, so if the counts match, those tokens mark the word boundaries.
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        if len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(words):
            return ids, np.diff(word_ends, prepend=-1)
        return self._encode_apart(words)

    def _encode_apart(self, words: list[str]) -> _Encoded:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return np.array(encoding.ids, "<u4"), sizes


class _WordCache:
    """A size-bounded cache that maps words to their token ids.

    Words are looked up by hash and verified by string comparison, so collisions only cost time.
    """

    def __init__(self, encode_fn: Callable[[pa.Array], _Encoded]):
        self._encode_new = encode_fn
        # The empty word is a sentinel with the maximum hash, so binary searches stay in bounds.
        self._words = pa.array([""])
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(2, np.int64)
        self._sorted_hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    def encode(self, words: pa.DictionaryArray) -> _Encoded:
        if self._words.nbytes > _MOST_REMEMBERED_BYTES:
            self._forget()
        entries = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self._bounds[entries]
        stops = self._bounds[entries + 1]
        sizes = (stops - starts)[codes]
        return self._ids[concat_ranges(starts[codes], sizes)], sizes

    def _look_up(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache entry index of each word, inserting any that are missing."""
        hashes = TokenizedTexts(distinct_words, lower=False).hashes()
        order = np.argsort(hashes)
        hashes = hashes[order]
        words = distinct_words.take(order)
        slots = np.searchsorted(self._sorted_hashes, hashes)
        slot_entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(slot_entries), words))
        slot_entries[misses] = len(self._words) + np.arange(len(misses))
        self._append(words.take(misses))
        self._sorted_hashes = np.insert(
            self._sorted_hashes, slots[misses], hashes[misses]
        )
        self._entries = np.insert(self._entries, slots[misses], slot_entries[misses])
        entries = np.empty_like(order)
        entries[order] = slot_entries
        return entries

    def _append(self, words: pa.Array) -> None:
        ids, sizes = self._encode_new(words)
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + np.cumsum(sizes)])
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        """Evict the newest quarter of the entries, since frequent words tend to be cached early."""
        n_retained = len(self._words) * 3 // 4
        self._words, self._bounds = (
            self._words[:n_retained],
            self._bounds[: n_retained + 1],
        )
        self._ids = self._ids[: self._bounds[-1]]
        is_retained = self._entries < n_retained
        self._sorted_hashes, self._entries = (
            self._sorted_hashes[is_retained],
            self._entries[is_retained],
        )


def _build_probe_texts(tokenizer: Tokenizer) -> pa.Array:
    """Build texts that exercise each assumption behind word-by-word encoding."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    added_text = " ".join(f"{token} a{token}a" for token in added_tokens)
    punctuation_text = " ".join(
        f"no{mark} NO{mark}{mark}one" for mark in string.punctuation
    )
    return pa.array(
        [
            _PROBE,
            string.ascii_letters,
            punctuation_text,
            added_text,
            added_text.swapcase(),
        ]
    )


def _word_end_flags(tokenizer: Tokenizer) -> np.ndarray:
    vocabulary = tokenizer.get_vocab()
    flags = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        flags[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return flags


def _normalise_spellings(texts: pa.Array) -> pa.Array:
    """Lowercase initial capitals and split off trailing punctuation: ``Word,`` becomes ``word ,``.

    This only applies next to ASCII letters, so anything Unicode normalisation could combine is
    left unchanged.
    """
    data, offsets = to_utf8_bytes(texts)
    padded = np.pad(data, 1, constant_values=ord(" "))
    is_space = (padded == ord(" ")) | (padded == ord("\n"))
    is_lower = padded - ord("a") < 26
    is_initial = is_space[:-2] & (data - ord("A") < 26) & is_lower[2:]
    split_points = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_PARTING_MARKS), bool)
    )
    split_points = split_points[
        is_lower[split_points] | (padded[split_points] - ord("A") < 26)
    ]
    normalised = np.insert(
        data + is_initial * np.uint8(ord("a") - ord("A")), split_points, ord(" ")
    )
    new_offsets = (offsets + np.searchsorted(split_points, offsets)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(normalised)
    )
