"""Pack lexically related documents into the same training sequence using BM25 retrieval.

Whether a document is still available depends on all earlier windows, so packing runs in passes.
Each pass queries every shard of the remaining documents with a batch of seeds, then fills windows
from the hits. A seed whose hits were consumed by other seeds is searched again, so it never falls
back to worse matches. The search is distributed; the layout is a single loop over ids and lengths.
The output is independent of input partitioning, so retries and reruns produce the same sequences.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.bm25 import (
    CorpusSearch,
    compute_corpus_statistics,
    write_term_weights,
)
from ludolake.llm.corpus import broadcast_if_small, deduplicate_texts_by_id
from ludolake.llm.tokens import SLICE_BYTES, broadcast_encoder
from ludolake.llm.training import Batches
from ludolake.llm.words import sizes_to_offsets, release_memory, iter_text_slices
from ludolake.storage.scratch import Scratch, materialize

_ENCODED_SCHEMA = "doc_id long, doc_tokens long, token_ids binary"
_PLACEMENT_SCHEMA = (
    "doc_id long, start long, length long, sequence_id long, offset long"
)
# Half the bytes of 32-bit token ids are zero, but Snappy compresses them poorly.
_ID_COMPRESSION = "zstd"
# A sequence id holds its group in the high bits and its index within the group in the low bits.
_SEQUENCE_BITS = 40
# Initial number of hits requested per seed. It grows while too many seeds exhaust their hits.
_INITIAL_TOP_K = 64
# Approximate cap on seed tokens per pass, which bounds the query terms sent to each task.
_TOKENS_PER_PASS = 2**24


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of ``window`` tokens, with ``end_id`` after each document.

    ``shard_bytes`` is roughly how much text a task scores at a time. Sequences are also numbered in
    groups of at most that many bytes of token ids, so it should exceed one window. ``pass_hits`` is
    the hit budget shared by the seeds of a pass. Terms are counted in ``term_buckets`` buckets,
    which are sent to every task.
    """

    end_id: int
    window: int = 2048
    shard_bytes: int = 6 * 2**20
    term_buckets: int = 2**18
    pass_hits: int = 2**20


def pack_by_retrieval(
    documents: DataFrame, tokenizer_path: str, settings: PackingSettings
) -> DataFrame:
    """Pack documents into sequences and return one row per document segment.

    A segment holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. Its ``token_ids`` are little-endian 32-bit
    integers.

    Each window starts with a seed, followed by its best unused neighbours in the whole corpus. The
    document that overflows is split. Its remainder seeds the next window, or returns to the unused
    pool if it must wait for another search. Every token is therefore in exactly one segment, and
    only the last sequence needs padding. Ties are broken by the smaller ``doc_id``. When a seed has
    no neighbours left, the next seed continues in the same window.

    A null or empty text encodes to just the end id, and a long text spans sequences. Rows with a
    null id are dropped, duplicate ids keep the greatest text, and other columns are ignored. Empty
    input produces no segments.
    """
    spark = documents.sparkSession
    texts = deduplicate_texts_by_id(documents)
    statistics = compute_corpus_statistics(texts, settings.term_buckets)
    encoder_broadcast = broadcast_encoder(spark, tokenizer_path, settings.end_id)

    def encode_partition(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            ids, offsets = encoder_broadcast.value.encode(batch["text"])
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "doc_tokens": np.diff(offsets),
                    "token_ids": pa.Array.from_buffers(
                        pa.binary(), len(batch), buffers
                    ),
                }
            )

    with Scratch(spark) as scratch:
        encoded = scratch.keep(
            texts.mapInArrow(encode_partition, _ENCODED_SCHEMA), _ID_COMPRESSION
        )
        doc_sizes = encoded.select("doc_id", "doc_tokens").toArrow().sort_by("doc_id")
        placements_path, placements = f"{scratch.uri}/places", spark.createDataFrame(
            [], _PLACEMENT_SCHEMA
        )
        with Scratch(spark) as terms_scratch:
            term_weights = write_term_weights(texts, statistics, terms_scratch.uri)
            doc_ids = doc_sizes["doc_id"].to_numpy()
            lengths = doc_sizes["doc_tokens"].to_numpy()
            search = CorpusSearch(
                term_weights, doc_ids, statistics, settings.shard_bytes
            )
            for pass_placements in _iter_packing_passes(search, lengths, settings):
                spark.createDataFrame(pass_placements).write.mode("append").parquet(
                    placements_path
                )
        if len(doc_sizes):
            placements = spark.read.schema(_PLACEMENT_SCHEMA).parquet(placements_path)
        segment_tokens = F.col("token_ids").substr(
            4 * F.col("start") + 1, 4 * F.col("length")
        )
        segments = encoded.join(broadcast_if_small(placements), "doc_id").select(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            "token_ids",
        )
        return materialize(
            segments.withColumn("token_ids", segment_tokens), _ID_COMPRESSION
        )


def assemble_sequences(segments: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``token_ids`` and segment ``boundaries``."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = segments.groupBy("sequence_id").agg(sorted_segments.alias("pieces"))
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    boundaries = F.col("pieces.offset").alias("boundaries")
    return sequences.select("sequence_id", padded.alias("token_ids"), boundaries)


def _iter_packing_passes(
    search: CorpusSearch, lengths: np.ndarray, settings: PackingSettings
) -> Iterator[pa.Table]:
    """Yield the segment placements of each pass until every token has been placed."""
    group_tokens = max(settings.shard_bytes // 4, 1)
    window = min(settings.window, group_tokens)
    layout = _SequenceLayout(lengths, window)
    min_top_k = _INITIAL_TOP_K
    while (is_available := layout.left > 0).any():
        is_started = layout.left < lengths
        pending = np.concatenate(
            [np.flatnonzero(is_available & is_started), np.flatnonzero(~is_started)]
        )
        seeds = pending[: max(settings.pass_hits // min_top_k, 1)]
        seeds = seeds[sizes_to_offsets(lengths[seeds])[:-1] < _TOKENS_PER_PASS]
        top_k = max(min_top_k, settings.pass_hits // len(seeds))
        segments = layout.fill(
            seeds, search.neighbours(seeds, is_available, top_k), top_k
        )
        release_memory()
        # A window is always filled by as many hits as it has tokens, which guarantees termination.
        if 2 * np.count_nonzero(layout.left[seeds]) > len(seeds):
            min_top_k = max(min(4 * min_top_k, window), _INITIAL_TOP_K)
        rows, starts, sizes, positions = segments.T
        group, sequence = np.divmod(positions // window, group_tokens // window)
        yield pa.table(
            {
                "doc_id": search.ids[rows],
                "start": starts,
                "length": sizes,
                "sequence_id": (group << _SEQUENCE_BITS) + sequence,
                "offset": positions % window,
            }
        )


class _SequenceLayout:
    """Assigns segments to consecutive windows. ``left`` counts each row's unplaced tokens."""

    def __init__(self, lengths: np.ndarray, window: int):
        self.left = lengths.copy()
        self._lengths = lengths
        self._window = window
        self._position = 0

    def fill(
        self, seeds: np.ndarray, hits: dict[int, np.ndarray], top_k: int
    ) -> np.ndarray:
        """Place seeds and their ``top_k`` hits. Return (row, start, size, position) per segment."""
        segments = array("q")
        for seed in seeds.tolist():
            while self.left[seed]:
                neighbours = self._followers(seed, hits.get(seed), top_k)
                if neighbours is None:
                    break
                for row in (seed, *neighbours):
                    segments.extend(self._place(row))
                seed = row
        return np.array(segments, np.int64).reshape(-1, 4)

    def _followers(
        self, seed: int, hits: np.ndarray | None, top_k: int
    ) -> list[int] | None:
        """Return the rows that share the seed's window, or None if another search is needed."""
        capacity = self._room() - self.left[seed]
        if capacity <= 0:
            return []
        if hits is None:
            return None
        available = hits[(self.left[hits] > 0) & (hits != seed)]
        last = np.searchsorted(np.cumsum(self.left[available]), capacity)
        return (
            None
            if last == len(available) and len(hits) == top_k
            else available[: last + 1].tolist()
        )

    def _place(self, row: int) -> tuple[int, int, int, int]:
        remaining = int(self.left[row])
        position = self._position
        size = min(remaining, self._room())
        self.left[row] -= size
        self._position += size
        return row, int(self._lengths[row]) - remaining, size, position

    def _room(self) -> int:
        return self._window - self._position % self._window
