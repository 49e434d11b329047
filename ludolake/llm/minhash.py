"""Shingling, b-bit MinHash signatures, and in-memory clustering by exact Jaccard similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ludolake.llm.words import (
    TokenizedTexts,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    segment_sums,
    hash_sequences,
)

_MAX_MISS_PROBABILITY = 1e-8


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words, as sorted hashes.

    A non-blank text with fewer words produces a single shingle.
    """
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    starts, all_shingles = words.windows(hashes, shingle_size)
    shingle_sets = []
    for row, shingles in enumerate(
        np.split(all_shingles, np.searchsorted(starts, words.offsets[1:-1]))
    ):
        if 0 < words.counts[row] < shingle_size:
            row_hashes = hashes[words.offsets[row] : words.offsets[row + 1]]
            shingles = hash_sequences(row_hashes, np.array([0, len(row_hashes)]))
        shingles.sort()
        shingle_sets.append(shingles[find_run_starts(shingles)])
    return shingle_sets


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_permutations: int, bits: int
) -> np.ndarray:
    """Compute MinHash signatures with ``bits`` bits per permutation. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    hashes = (mix64(np.concatenate(shingle_sets)) >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minima = np.zeros((num_permutations, len(shingle_sets)), np.uint64)
    minima[:, sizes > 0] = [
        np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers
    ]
    return mix64(minima.T) >> (64 - bits)


def max_signature_distance(num_permutations: int, similarity: float) -> int:
    """Return a high-probability upper bound on signature Hamming distance at this similarity."""
    tail_probability = 0.0
    for distance in range(num_permutations, 0, -1):
        combinations = math.comb(num_permutations, distance)
        tail_probability += (
            combinations
            * (1 - similarity) ** distance
            * similarity ** (num_permutations - distance)
        )
        if tail_probability > _MAX_MISS_PROBABILITY:
            return distance
    return 0


def find_component_roots(
    shingle_sets: list[np.ndarray],
    signatures: np.ndarray,
    max_distance: int,
    min_percent: int,
) -> np.ndarray:
    """Return the smallest index in each set's connected component.

    Two sets share an edge if their Jaccard similarity is at least ``min_percent``. Each set is
    compared only with unvisited sets, first by signature and then exactly, so a cluster of similar
    sets takes one comparison per member.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = sizes_to_offsets(sizes)
    codes = pc.dictionary_encode(
        pa.array(np.concatenate(shingle_sets))
    ).indices.to_numpy()
    marked_by = np.full(len(codes), -1, np.int32)

    def find_neighbours(node: int, others: np.ndarray) -> np.ndarray:
        candidates = others[
            (signatures[others] != signatures[node]).sum(axis=1) <= max_distance
        ]
        if not len(candidates):
            return candidates
        marked_by[codes[offsets[node] : offsets[node + 1]]] = node
        is_shared = (
            marked_by[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
            == node
        )
        n_shared = segment_sums(
            is_shared, sizes_to_offsets(sizes[candidates]), np.int64
        )
        return candidates[
            100 * n_shared >= min_percent * (sizes[node] + sizes[candidates] - n_shared)
        ]

    roots = np.arange(len(shingle_sets))
    unvisited = np.arange(len(shingle_sets))
    while len(unvisited):
        stack, unvisited = [unvisited[0]], unvisited[1:]
        while stack and len(unvisited):
            node = stack.pop()
            neighbours = find_neighbours(node, unvisited)
            roots[neighbours] = roots[node]
            stack += neighbours.tolist()
            unvisited = unvisited[roots[unvisited] == unvisited]
    return roots
