"""Multi-index hashing for signatures within a small Hamming distance (Norouzi et al., 2012).

A signature is split into chunks. If two signatures differ in at most ``radius`` positions, then by
the pigeonhole principle some chunk differs in at most ``chunk_errors``. Each chunk is indexed once
per combination of possible mismatch positions, omitting them, so such a pair always shares a key.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.words import mix64
from ludolake.operators.salting import salted_join
from ludolake.storage.scratch import Scratch


@dataclass(frozen=True)
class SignatureLayout:
    """A layout of ``chunks`` chunks of ``chunk_length`` values, each ``bits`` wide (up to 32)."""

    bits: int = 16
    chunks: int = 16
    chunk_length: int = 8
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def encode(self, values: np.ndarray) -> pa.Array:
        cast_values = values.astype(self._dtype)
        return pa.array([row.tobytes() for row in cast_values], pa.binary())

    def decode(self, signatures: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), self._dtype).reshape(
            -1, self.length
        )

    def keys(self, values: np.ndarray, subsets: Sequence[Sequence[int]]) -> np.ndarray:
        """Return one hash key per signature, chunk and subset of chunk positions."""
        hashes = mix64(values | np.arange(1, self.length + 1, dtype=np.uint64) << 32)
        by_chunk = hashes.reshape(len(values), self.chunks, self.chunk_length)
        return np.hstack(
            [by_chunk[:, :, list(subset)].sum(axis=2) for subset in subsets]
        )

    @property
    def _dtype(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1).newbyteorder("<")


def find_hamming_groups(
    signatures: DataFrame, layout: SignatureLayout, scratch: Scratch
) -> DataFrame:
    """Return ``(group, doc_id)`` rows such that every pair within the radius shares a group.

    This keeps the join output linear in size: a thousand similar signatures form one group rather
    than half a million pairs. Groups may overlap and may contain pairs outside the radius.
    Signatures with no candidate match are omitted.
    """
    positions = range(layout.chunk_length)
    max_errors = layout.chunk_errors
    # A chunk split into max_errors + 1 parts has at least one part without a mismatch. Prefilter on
    # this smaller key set to avoid enumerating mismatch positions for signatures with no match.
    parts = np.array_split(positions, max_errors + 1)
    candidate_ids = (
        _find_shared_buckets(signatures, layout, parts, scratch)
        .select("doc_id")
        .distinct()
    )
    candidates = scratch.keep(signatures.join(candidate_ids, "doc_id"))
    subsets = list(combinations(positions, len(positions) - max_errors))
    members = scratch.keep(
        _find_shared_buckets(candidates, layout, subsets, scratch).distinct()
    )

    # A cluster's buckets overlap heavily, so merge each into the lowest-id one holding its leader.
    leader_groups = members.groupBy(F.col("doc_id").alias("leader")).agg(
        F.min("leader").alias("group")
    )
    merged = salted_join(members, leader_groups, ["leader"], spread_by="doc_id")
    return merged.select("group", "doc_id").distinct()


def _find_shared_buckets(
    signatures: DataFrame,
    layout: SignatureLayout,
    subsets: Sequence[Sequence[int]],
    scratch: Scratch,
) -> DataFrame:
    """Return one row per ``doc_id`` and shared key, with the key's smallest id as ``leader``."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = layout.keys(layout.decode(batch["signature"]), subsets)
            ids = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"key": keys.ravel().view(np.int64), "doc_id": ids})

    postings = signatures.select("doc_id", "signature").mapInArrow(
        build_postings, "key long, doc_id long"
    )
    buckets = postings.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("count")
    )
    shared = scratch.keep(buckets.filter(F.col("count") > 1))
    joined = salted_join(postings, shared, ["key"], spread_by="doc_id", counts=shared)
    return joined.select("leader", "doc_id")
