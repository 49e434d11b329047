"""BM25 term weighting from corpus-wide statistics, and exact top-k search across all shards."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.training import Batches, sum_vectors
from ludolake.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    find_run_starts,
    compute_slice_bounds,
    iter_text_slices,
    estimate_working_bytes,
)

_WEIGHED = "doc_id long, text binary"
_HITS = "block long, queries long, size long, hits binary"
_HIT_COMPRESSION = "zstd"
_TERM_BITS = 40
_TERM_MASK = 2**_TERM_BITS - 1
# Small row groups let a search partition the stored terms evenly, regardless of input file layout.
_ROW_GROUP_BYTES = 2**21
# A hit packs the score in the high bits and the inverted row index in the low bits, so the largest
# hit has the highest score, with ties going to the lowest row index.
_ROW_BITS = 38
_ROW_MASK = 2**_ROW_BITS - 1
# Maximum number of query and text clusters, and how many top terms are used as cluster features.
_GROUPS = 8
_PROFILE_TERMS = 512
# Number of top terms eligible for matrix multiplication, which is faster than long posting lists.
_COMMON_TERMS = 2**13
# Multiplication needs a bitmap, built for terms that occur in at least 1 in N of a group's queries.
_LINE_RARITY = 64
# Cost of adding one posting and of unpacking one bitmap bit, measured in matrix product cells.
_POSTING_CELLS = 160
_FLAG_CELLS = 24
# Maximum number of texts, and of text-query scores, per tile.
_TILE_TEXTS = 384
_TILE_CELLS = 2**22
# Batch size for ranking scores or unpacking bits, and approximate batch size for copying postings.
_SCORE_CELLS = 2**19
_RUN_POSTINGS = 2**18
_BLOCK_QUERIES = 64

# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1 = 1.2
_B = 0.75


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide counts. Document frequencies use hash buckets to keep the table a fixed size."""

    documents: float
    words: float
    frequencies: np.ndarray

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, hash and BM25 weight of each text's distinct terms, ordered by row."""
        tokens = TokenizedTexts(texts)
        rows, terms, tf = tokens.bags(_TERM_BITS)
        idf = self._rarity(terms)
        length_norm = self._damping(tokens)
        return rows, terms, idf * tf * (_K1 + 1) / (tf + length_norm[rows])

    def points(self, weights: np.ndarray) -> np.ndarray:
        """Quantize weights to integer impacts, scaled so that each text's sum is exact in float32.

        This makes scores independent of term order and corpus partitioning.
        """
        avg_doc_length = max(self.words, 1) / self.documents
        max_score = (
            np.log(2 * self.documents + 2) * (_K1 + 1) * avg_doc_length / (_K1 * _B)
        )
        return np.maximum(np.rint(weights * (2**23 / max_score)), 1).astype(np.float32)

    def weighed(self, texts: pa.Array) -> pa.Array:
        """Encode each text as binary, with 64 bits per term: impact (high bits) and hash (low)."""
        rows, terms, weights = self.weigh(texts)
        entries = self.points(weights).astype("<u8") << _TERM_BITS | terms.astype("<u8")
        offsets = entries.itemsize * np.searchsorted(rows, np.arange(len(texts) + 1))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )

    def term_points(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, hash and impact of each distinct term in raw or :meth:`weighed` texts."""
        if texts.type not in (pa.binary(), pa.large_binary()):
            texts = self.weighed(texts)
        entries = np.frombuffer(b"".join(texts.to_numpy(zero_copy_only=False)), "<u8")
        counts = pc.binary_length(texts).to_numpy() // entries.itemsize
        terms = (entries & _TERM_MASK).view(np.int64)
        impacts = (entries >> _TERM_BITS).view(np.int64)
        return (
            np.repeat(np.arange(len(texts)), counts),
            terms,
            impacts.astype(np.float32),
        )

    def _rarity(self, terms: np.ndarray) -> np.ndarray:
        return self._bucket_rarities.take(_bucket_terms(terms, len(self.frequencies)))

    @cached_property
    def _bucket_rarities(self) -> np.ndarray:
        return np.log(
            (self.documents + 1) / (np.minimum(self.frequencies, self.documents) + 0.5)
        )

    def _damping(self, tokens: TokenizedTexts) -> np.ndarray:
        return _K1 * (1 - _B + _B * tokens.counts * self.documents / max(self.words, 1))


def compute_corpus_statistics(
    texts_df: DataFrame, num_buckets: int
) -> CorpusStatistics:
    def count_partition(batches: Batches) -> np.ndarray:
        totals = np.zeros(2)
        doc_freqs = np.zeros(num_buckets, np.int64)
        for batch in iter_text_slices(batches):
            tokens = TokenizedTexts(batch["text"])
            totals += (len(batch), len(tokens.starts))
            np.add.at(
                doc_freqs, _bucket_terms(tokens.bags(_TERM_BITS)[1], num_buckets), 1
            )
        return np.concatenate([totals, doc_freqs])

    sums = sum_vectors(texts_df.select("text"), 2 + num_buckets, count_partition)
    return CorpusStatistics(*sums[:2], sums[2:])


def write_term_weights(
    texts_df: DataFrame, statistics: CorpusStatistics, path: str
) -> DataFrame:
    """Write encoded term weights to a new directory so that searches can skip tokenization."""

    def encode_partition(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            encoded = statistics.weighed(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": encoded})

    writer = texts_df.mapInArrow(encode_partition, _WEIGHED).write
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return texts_df.sparkSession.read.schema(_WEIGHED).parquet(path)


def _bucket_terms(terms: np.ndarray, num_buckets: int) -> np.ndarray:
    return (terms >> (_TERM_BITS - 32)) * num_buckets >> 32


class Postings:
    """Posting lists of query ids with the given ``sizes``, stored as binary for bulk copying."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes.astype(values.dtype)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
            pa.py_buffer(values),
        ]
        self._lists = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)

    def take(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated query ids of the given posting lists."""
        buffer = self._lists.take(list_ids).buffers()[2]
        return np.frombuffer(buffer, self.sizes.dtype, self.sizes[list_ids].sum())

    def add(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        list_ids: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Add each impact to its row's score for every query in its posting list.

        ``rows`` must be sorted in ascending order.
        """
        offsets = np.searchsorted(rows, np.arange(len(scores) + 1))
        sizes = self.sizes[list_ids].astype(np.int64)
        batch_starts = find_run_starts(
            sizes_to_offsets(sizes)[offsets[:-1]] // _RUN_POSTINGS
        )
        for start, stop in pairwise([*batch_starts.tolist(), len(scores)]):
            query_ids = self.take(list_ids[offsets[start] : offsets[stop]])
            for row in range(start, stop):
                row_slice = slice(offsets[row], offsets[row + 1])
                increments = impacts[row_slice].repeat(sizes[row_slice])
                np.add.at(scores[row], query_ids[: len(increments)], increments)
                query_ids = query_ids[len(increments) :]


class QueryIndex:
    """An inverted index over the distinct terms of each query. Query ids follow ``order``.

    Queries of similar language and length are clustered into groups, whose id ranges are given by
    ``bounds``. A term's id is its index in ``vocabulary``, sorted by descending frequency. Frequent
    terms have one posting list per group in ``common``; the rest each have one list in ``rare``.
    """

    def __init__(self, terms: pa.ChunkedArray):
        self.vocabulary, term_ids = _encode_terms_by_frequency(terms)
        release_memory()
        lengths = pc.list_value_length(terms).to_numpy()
        groups, self.centres = _cluster_profiles(
            _build_term_profiles(lengths, term_ids)
        )
        self.order = np.argsort(groups, kind="stable")
        self.bounds = sizes_to_offsets(np.bincount(groups)).tolist()

        stride = len(self.centres)
        group_offsets = np.repeat(groups, lengths) * (term_ids < _COMMON_TERMS)
        term_ids += np.minimum(term_ids, _COMMON_TERMS) * (stride - 1)
        term_ids += group_offsets
        ids = np.argsort(self.order).astype(np.min_scalar_type(len(terms)))
        postings, sizes = _build_postings(
            term_ids, np.repeat(ids, lengths), _COMMON_TERMS * stride
        )
        common_sizes, rare_sizes = np.split(sizes, [_COMMON_TERMS * stride])
        self.common = Postings(postings[: common_sizes.sum()], common_sizes)
        self.rare = Postings(postings[common_sizes.sum() :], rare_sizes)


def _build_postings(
    list_ids: np.ndarray, query_ids: np.ndarray, min_lists: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort query ids in place by posting list; return them with at least ``min_lists`` sizes."""
    keys = list_ids.astype(np.int64)
    sizes = np.bincount(keys, minlength=min_lists).astype(query_ids.dtype)
    keys <<= 32
    keys |= query_ids
    keys.sort()
    query_ids[:] = keys
    return query_ids, sizes


def _encode_terms_by_frequency(terms: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary in descending frequency order, and each input term's index in it."""
    encoded = pc.list_flatten(terms).dictionary_encode().combine_chunks()
    release_memory()
    indices = encoded.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(indices), kind="stable")
    ranks = np.empty(len(by_frequency), np.int32)
    ranks[by_frequency] = np.arange(len(by_frequency))
    return encoded.dictionary.to_numpy()[by_frequency], ranks[indices]


def _build_term_profiles(lengths: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    """Multi-hot encode texts over the top terms. ``lengths`` gives each text's term count."""
    profiles = np.zeros((len(lengths), _PROFILE_TERMS), bool)
    is_top = term_ids < _PROFILE_TERMS
    rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    profiles[rows[is_top], term_ids[is_top]] = True
    return profiles


def _cluster_profiles(profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the profiles and return their group assignments and the group centroids.

    Repeatedly bisects the group with the highest gain along its principal axis. The clustering
    affects only the cost of a search, not its results.
    """
    groups = np.zeros(len(profiles), np.int8)
    splits = [_split_on_principal_axis(profiles)]
    while len(splits) < _GROUPS:
        best_group = int(np.argmax([gain for gain, _ in splits]))
        gain, above_mean = splits[best_group]
        if not gain:
            break
        groups[np.flatnonzero(groups == best_group)[above_mean]] = len(splits)
        splits[best_group] = _split_on_principal_axis(profiles[groups == best_group])
        splits.append(_split_on_principal_axis(profiles[groups == len(splits)]))
    centroids = [
        profiles[groups == i].mean(axis=0, dtype=np.float32) for i in range(len(splits))
    ]
    return groups, np.array(centroids)


def _split_on_principal_axis(profiles: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the scatter along the principal axis and a mask of profiles above the mean on it."""
    centred = profiles.astype(np.float32)
    centred -= centred.mean(axis=0)
    axis = centred[np.einsum("ij,ij->i", centred, centred).argmax()]
    for _ in range(4):
        projected = centred @ (axis / (np.linalg.norm(axis) or 1))
        axis = projected @ centred
    above_mean = projected > 0
    return (
        float(projected @ projected) if 0 < above_mean.sum() < len(above_mean) else 0
    ), above_mean


class Scorer:
    """Scores a task's texts against the query index, one tile of similar texts at a time.

    Terms shared by many text-query pairs of a tile and group are scored by matrix multiplication,
    and the rest from posting lists. Impacts are integers, so both paths give identical sums.
    """

    def __init__(self, queries: QueryIndex, statistics: CorpusStatistics):
        self._queries = queries
        self._statistics = statistics
        self._vocabulary = pd.Index(queries.vocabulary)
        group_sizes = np.diff(queries.bounds)
        self._sizes = queries.common.sizes.reshape(_COMMON_TERMS, -1)
        self._shares = self._sizes / group_sizes
        self._has_line = self._shares * _LINE_RARITY >= 1
        self._lines = np.cumsum(self._has_line, axis=0) - 1
        self._flags = [self._packed_flags(group) for group in range(len(group_sizes))]

    def tiles(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile's text indices and their scores against all terms of every query.

        The score buffer is reused, so each tile overwrites the previous one.
        """
        chunks = (
            self._known_terms(texts[s])
            for s in compute_slice_bounds(texts) or [slice(0, 0)]
        )
        lengths, groups, term_ids, impacts = map(np.concatenate, zip(*chunks))
        offsets = sizes_to_offsets(lengths)
        num_cols = len(self._queries.order)
        scores = np.empty(
            (np.clip(_TILE_CELLS // num_cols, 1, _TILE_TEXTS), num_cols), np.float32
        )
        # Long texts tend to score high, so scoring them first leaves fewer later hits to rank.
        by_length = np.argsort(-lengths, kind="stable")
        for group in pd.unique(groups[by_length]):
            members = by_length[groups[by_length] == group]
            for idx in np.array_split(members, -(-len(members) // len(scores))):
                entries = concat_ranges(offsets[idx], lengths[idx])
                tile = scores[: len(idx)]
                rows = np.repeat(np.arange(len(idx)), lengths[idx])
                self._score(
                    tile, rows, term_ids[entries].astype(np.int64), impacts[entries]
                )
                yield idx, tile

    def _packed_flags(self, group: int) -> np.ndarray:
        start, stop = self._queries.bounds[group : group + 2]
        terms = np.flatnonzero(self._has_line[:, group])
        query_ids = self._queries.common.take(terms * self._sizes.shape[1] + group)
        bits = np.zeros((len(terms), stop - start), bool)
        bits[
            np.repeat(np.arange(len(terms)), self._sizes[terms, group]),
            query_ids - start,
        ] = True
        return np.packbits(bits, axis=1)

    def _known_terms(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each text's indexed term count and nearest group, plus term ids and impacts."""
        rows, terms, impacts = self._statistics.term_points(texts)
        term_ids = self._vocabulary.get_indexer(terms)
        centres = self._queries.centres
        in_vocab = np.flatnonzero(term_ids >= 0)
        lengths = np.diff(np.searchsorted(rows[in_vocab], np.arange(len(texts) + 1)))
        term_ids = term_ids[in_vocab].astype(np.int32)
        similarity = (
            _build_term_profiles(lengths, term_ids) @ centres.T
            - (centres**2).sum(axis=1) / 2
        )
        return lengths, similarity.argmax(axis=1), term_ids, impacts[in_vocab]

    def _score(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        common = np.flatnonzero(terms < _COMMON_TERMS)
        rare = np.flatnonzero(terms >= _COMMON_TERMS)
        common_entries = rows[common], terms[common], impacts[common]
        doc_freqs = np.bincount(terms[common], minlength=_COMMON_TERMS)[:, None]
        postings_cost = doc_freqs * _POSTING_CELLS * self._shares
        use_matmul = self._has_line & (postings_cost > len(scores) + _FLAG_CELLS)
        self._multiply(scores, *common_entries, use_matmul)
        sizes = self._sizes * (~use_matmul & (doc_freqs > 0))
        remaining = Postings(
            self._queries.common.take(np.flatnonzero(sizes)), sizes.sum(axis=1)
        )
        remaining.add(scores, *common_entries)
        self._queries.rare.add(
            scores, rows[rare], terms[rare] - _COMMON_TERMS, impacts[rare]
        )

    def _multiply(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        term_ids: np.ndarray,
        impacts: np.ndarray,
        use_matmul: np.ndarray,
    ) -> None:
        """Set each group's scores to the summed impacts of the terms selected by ``use_matmul``."""
        is_used = use_matmul.any(axis=1)
        # Row 0 is a dummy row for the impacts of terms that no group selected.
        term_rows = np.cumsum(is_used) * is_used
        weights = np.zeros((np.count_nonzero(is_used) + 1, len(scores)), np.float32)
        weights[term_rows[term_ids], rows] = impacts
        for group, (start, stop) in enumerate(pairwise(self._queries.bounds)):
            terms = np.flatnonzero(use_matmul[:, group])
            lhs = weights[term_rows[terms]].T
            packed = self._flags[group][self._lines[terms, group]]
            step = 8 * max(_SCORE_CELLS // 8 // max(len(terms), 1), 1)
            for offset in range(0, stop - start, step):
                out = scores[:, start:stop][:, offset : offset + step]
                bits = np.unpackbits(
                    packed[:, offset // 8 :], axis=1, count=out.shape[1]
                )
                np.matmul(lhs, bits.astype(np.float32), out=out)


class TopKHits:
    """Tracks the top ``count`` hits per query, ranking only those above the current cutoff."""

    def __init__(self, queries: int, count: int):
        self._count = count
        self._best = {}
        self._worst = np.full(queries, _ROW_MASK)
        self._waiting, self._waiting_hits = [], 0

    def add(self, rows: np.ndarray, scores: np.ndarray) -> None:
        """Add candidate rows, each with one score per query."""
        cutoffs = np.maximum(self._worst >> _ROW_BITS, 1).astype(np.float32)
        idx, query_ids = np.divmod(np.flatnonzero(scores >= cutoffs), len(cutoffs))
        hits = scores[idx, query_ids].astype(np.int64) << _ROW_BITS | (
            _ROW_MASK - rows[idx]
        )
        mask = hits > self._worst[query_ids]
        self._waiting.append(
            (query_ids[mask].astype(np.min_scalar_type(len(cutoffs))), hits[mask])
        )
        self._waiting_hits += np.count_nonzero(mask)
        if 2 * self._waiting_hits > self._count * len(cutoffs):
            self.rank()

    def rank(self) -> dict[int, np.ndarray]:
        """Merge buffered candidates and return the zero-padded top hits for each query block."""
        if not self._waiting:
            return self._best
        query_ids, hits = map(np.concatenate, zip(*self._waiting))
        self._waiting, self._waiting_hits = [], 0
        sizes = np.bincount(query_ids, minlength=len(self._worst))
        hits = hits[np.argsort(query_ids, kind="stable")]
        offsets = sizes_to_offsets(sizes)
        for block, start in enumerate(range(0, len(sizes), _BLOCK_QUERIES)):
            block_slice = slice(start, min(start + _BLOCK_QUERIES, len(sizes)))
            has_hit = np.arange(sizes[block_slice].max()) < sizes[block_slice, None]
            padded = np.zeros(has_hit.shape, np.int64)
            padded[has_hit] = hits[
                offsets[block_slice.start] : offsets[block_slice.stop]
            ]
            _keep_best(self._best, block, padded, self._count)
            if self._best[block].shape[1] == self._count:
                self._worst[block_slice] = self._best[block].min(axis=1)
        return self._best


def search_shards(
    shards: Iterable[tuple[np.ndarray, pa.Array]],
    queries: QueryIndex,
    statistics: CorpusStatistics,
    count: int,
) -> dict[int, np.ndarray]:
    """Return the top ``count`` hits per query across the shards, keyed by query block."""
    scorer = Scorer(queries, statistics)
    top_k = TopKHits(len(queries.order), count)
    step = max(_SCORE_CELLS // len(queries.order), 1)
    for rows, texts in shards:
        for indices, scores in scorer.tiles(texts):
            for start in range(0, len(indices), step):
                top_k.add(
                    rows[indices[start : start + step]], scores[start : start + step]
                )
        top_k.rank()
    return top_k.rank()


@dataclass(frozen=True)
class CorpusSearch:
    """Searches ``texts`` using a subset of them as queries. Rows index into the sorted ``ids``.

    The query index is built once and broadcast. Each task scores its texts ``shard_bytes`` at a
    time, and only its top hits are shuffled. For repeated searches, preprocess the texts with
    :func:`write_term_weights`.
    """

    texts: DataFrame
    ids: np.ndarray
    statistics: CorpusStatistics
    shard_bytes: int

    def neighbours(self, seeds: np.ndarray, allowed: np.ndarray, count: int) -> dict:
        """Return each seed's top ``count`` ``allowed`` rows that share a term with it, best first.

        Ties go to the lower row index. An allowed seed also matches itself.
        """
        seeds, queries = self._queries(seeds)
        release_memory()
        sc = self.texts.sparkSession.sparkContext
        broadcast = sc.broadcast((queries, self.ids, allowed))
        statistics = self.statistics
        shard_bytes = self.shard_bytes

        def search_partition(batches: Batches) -> Batches:
            query_index, ids, allowed_mask = broadcast.value
            shards = _iter_shards(batches, ids, allowed_mask, shard_bytes)
            yield from _serialize_hits(
                search_shards(shards, query_index, statistics, count)
            )
            release_memory()

        def merge_hits(batches: Batches) -> Batches:
            best = {}
            for block, hits in _deserialize_hits(batches):
                _keep_best(best, block, hits, count)
            yield from _serialize_hits(best)

        hits_df = self.texts.coalesce(sc.defaultParallelism).mapInArrow(
            search_partition, _HITS
        )
        merged = hits_df.repartition("block").mapInArrow(merge_hits, _HITS).toArrow()
        broadcast.destroy()
        results = {}
        for block, hits in _deserialize_hits(merged.to_batches()):
            for seed, seed_hits in zip(
                seeds[block * _BLOCK_QUERIES :], np.sort(hits)[:, ::-1]
            ):
                results[int(seed)] = _ROW_MASK - (
                    seed_hits[seed_hits > _ROW_MASK] & _ROW_MASK
                )
        return results

    def _queries(self, seeds: np.ndarray) -> tuple[np.ndarray, QueryIndex]:
        """Return the seeds in query id order, and the inverted index of their terms."""
        statistics = self.statistics

        def extract_terms(batches: Batches) -> Batches:
            for batch in iter_text_slices(batches):
                rows, terms, _ = statistics.term_points(batch["text"])
                offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(
                    np.int32
                )
                term_lists = pa.ListArray.from_arrays(offsets, terms)
                yield pa.record_batch({"doc_id": batch["doc_id"], "terms": term_lists})

        seed_ids_df = self.texts.sparkSession.createDataFrame(
            pa.table({"doc_id": self.ids[seeds]})
        )
        seeds_df = self.texts.join(F.broadcast(seed_ids_df), "doc_id", "left_semi")
        seed_terms = seeds_df.mapInArrow(
            extract_terms, "doc_id long, terms array<long>"
        ).toArrow()
        queries = QueryIndex(seed_terms["terms"])
        return (
            np.searchsorted(self.ids, seed_terms["doc_id"].to_numpy())[queries.order],
            queries,
        )


def _iter_shards(
    batches: Batches, ids: np.ndarray, allowed: np.ndarray, shard_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the row indices and texts of allowed documents in shards of about ``shard_bytes``."""
    rows, texts, buffered_bytes = [], [], 0
    for batch in iter_text_slices(batches, max(shard_bytes // 8, 1)):
        batch_rows = np.searchsorted(ids, batch["doc_id"].to_numpy())
        rows.append(batch_rows[allowed[batch_rows]])
        texts.append(batch["text"].filter(allowed[batch_rows]))
        buffered_bytes += estimate_working_bytes(texts[-1]).sum()
        if buffered_bytes >= shard_bytes:
            yield np.concatenate(rows), pa.concat_arrays(texts)
            rows, texts, buffered_bytes = [], [], 0
    if buffered_bytes:
        yield np.concatenate(rows), pa.concat_arrays(texts)


def _keep_best(
    best: dict[int, np.ndarray], block: int, hits: np.ndarray, count: int
) -> None:
    hits = np.hstack([best.get(block, hits[:, :0]), hits])
    if hits.shape[1] > count:
        hits.partition(-count)
    best[block] = hits[:, -count:].copy()


def _serialize_hits(best: dict[int, np.ndarray]) -> Batches:
    """Serialize and compress hits, since shuffle files stay on disk across many searches.

    Splitting the values into byte planes improves the compression ratio.
    """
    for block, hits in best.items():
        planes = hits.reshape(-1, 1).view(np.uint8).T.tobytes()
        compressed = pa.compress(planes, _HIT_COMPRESSION, asbytes=True)
        yield pa.record_batch(
            {
                "block": [block],
                "queries": [len(hits)],
                "size": [len(planes)],
                "hits": [compressed],
            }
        )


def _deserialize_hits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            planes = pa.decompress(
                row["hits"], row["size"], _HIT_COMPRESSION, asbytes=True
            )
            hits = np.frombuffer(planes, np.uint8).reshape(8, -1).T.tobytes()
            yield row["block"], np.frombuffer(hits, np.int64).reshape(
                row["queries"], -1
            )
