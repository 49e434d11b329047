"""Tokenize Arrow string arrays and hash the words without creating a Python object per word."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables indexed by byte value: 1 for word bytes, 0 for delimiters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_SLICE_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def estimate_working_bytes(texts: pa.Array) -> np.ndarray:
    """Estimate the working memory for each text as its byte length plus a fixed row overhead."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def compute_slice_bounds(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> list[slice]:
    """Return row slices of roughly ``target_bytes`` each, to bound a task's working memory."""
    offsets = sizes_to_offsets(estimate_working_bytes(texts))
    slice_ids = offsets[:-1] * round(offsets[-1] / target_bytes) // max(offsets[-1], 1)
    boundaries = [*find_run_starts(slice_ids).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bounds in compute_slice_bounds(batch["text"], target_bytes):
            yield batch[bounds]
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS so that idle workers do not retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous items to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum along the last axis between consecutive offsets, which must span the whole axis."""
    nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros((*values.shape[:-1], len(nonempty)), dtype or values.dtype)
    sums[..., nonempty] = np.add.reduceat(
        values, offsets[:-1][nonempty], axis=-1, dtype=dtype
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_sequences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash for each segment of 64-bit values."""
    positions = np.arange(1, len(values) + 1) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return segment_sums(
        mix64(values + positions.view(np.uint64) * _HASH_MULTIPLIER), offsets
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of newline-terminated texts and their offsets. Nulls count as empty."""
    binary_texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = pc.binary_join_element_wise(binary_texts, b"", b"\n").buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class TokenizedTexts:
    """The words of a batch of texts, in order. Text ``i`` starts at word index ``offsets[i]``.

    A word is a run of bytes flagged in ``word_bytes``. ``lower`` lowercases ASCII letters only.
    A null text has no words.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = True
    ):
        self.data, self.byte_offsets = to_utf8_bytes(
            pc.ascii_lower(texts) if lower else texts
        )
        # Pad the buffer so that an 8-byte read is in bounds at any offset.
        self._padded = self.data.tobytes() + b" " * 8
        in_word = np.frombuffer(b"\0" + self._padded.translate(word_bytes), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = self._edges[::2].copy()
        self.sizes = self._edges[1::2] - self.starts
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        edges = pa.py_buffer(np.append(self._edges, len(self._padded)).astype(np.int32))
        segments = pa.StringArray.from_buffers(
            len(self._edges), edges, pa.py_buffer(self._padded)
        )
        return segments.take(np.arange(0, len(self._edges), 2))

    def hashes(self, translation: bytes | None = None) -> np.ndarray:
        """Return a 64-bit hash of each full word, applying the optional ``translation`` first."""
        data = self._padded.translate(translation) if translation else self._padded
        uint64_view = np.ndarray(len(self.data), "<u8", data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(self.sizes, mode="clip")
        )
        long_word_idx = np.flatnonzero(self.sizes > 8)
        chunk_counts = (self.sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, chunk_counts)
        chunk_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        masks = _LOW_BYTE_MASKS.take(self.sizes[word_idx] - chunk_offsets, mode="clip")
        tail_chunks = uint64_view[self.starts[word_idx] + chunk_offsets] & masks
        hashes[long_word_idx] += hash_sequences(
            tail_chunks, sizes_to_offsets(chunk_counts)
        )
        return hashes + self.sizes.view(np.uint64) * _HASH_MULTIPLIER

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram of ``width`` words within a text."""
        count = max(len(hashes) - width + 1, 0)
        combined = np.zeros(count, np.uint64)
        for shift in range(width):
            combined = (combined ^ (combined >> 29)) * _HASH_MULTIPLIER + hashes[
                shift : shift + count
            ]
        window_starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return window_starts, combined[window_starts]

    def bags(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's hashed bag of words as arrays of row indices, hashes and counts.

        Hashes are truncated to ``bits`` bits. Entries are sorted by row, then by hash.
        """
        keys = self.rows() << bits | (self.hashes() >> (64 - bits)).view(np.int64)
        for start, stop in pairwise(self.offsets.tolist()):
            keys[start:stop].sort()
        starts = find_run_starts(keys)
        unique_keys = keys[starts]
        return (
            unique_keys >> bits,
            unique_keys & (2**bits - 1),
            np.diff(starts, append=len(keys)),
        )

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count occurrences of any of ``byte_values`` per text, including its appended newline."""
        flags = np.zeros(256, np.uint8)
        flags[list(byte_values)] = 1
        positions = np.flatnonzero(
            np.frombuffer(self._padded.translate(flags.tobytes()), bool)
        )
        return np.diff(np.searchsorted(positions, self.byte_offsets))
