"""Score whole documents with a recurrent language model that is trained on the corpus itself.

Tokens are whitespace-delimited, ASCII-lowercased words, plus one end token per document. The
network predicts *symbols*: the end token, one of the most common words, or, for any other word, a
hash bucket of its last two bytes. A bucket's probability is split among its words by corpus count
with add-0.5 smoothing, treating unseen words as one extra word. This keeps the vocabulary open and
distributed in Spark, while the network has a fixed size.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.functions.numbers import sum_or_zero
from ludolake.llm.corpus import deduplicate_texts_by_id
from ludolake.llm.gru import END, Gru, init_weights
from ludolake.llm.training import Adam, Batches, sum_vectors, train_and_average
from ludolake.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    find_run_starts,
    segment_sums,
    iter_text_slices,
)
from ludolake.storage.scratch import materialize

_SMOOTHING = 0.5
_SLICE_BYTES = 2**22
# Number of slices scored together, so that long documents can be batched with each other.
_SLICES_PER_PASS = 12
# Number of small slices pre-aggregated together, to reduce the rows Spark has to sum.
_SLICES_PER_COUNT = 64
# Together with the number of common words, this bounds the lookup table sent to every task.
_MAX_COMMON_WORD_BYTES = 40

_PARTIAL_SCORES = (
    "doc_id long, n_tokens long, n_known long, log_counts double, "
    "rare array<struct<word: string, times: long>>, context_gain double"
)


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for ``classes ** 2`` symbols, with backpropagation over ``window`` tokens.

    Training runs for one epoch, split into ``stages`` disjoint shards. In each stage all partitions
    start from the same weights, and their results are averaged.
    """

    classes: int = 32
    hidden: int = 16
    window: int = 16
    stages: int = 3
    learning_rate: float = 0.02


class _SymbolVocabulary:
    """Assigns symbol ids to the end token, then the suffix buckets, then the most common words."""

    def __init__(self, common_words: pa.Array, count: int):
        self.count = count
        self.first_word = max(count // 4, 2)
        self._shortlist = common_words[: count - self.first_word]

    def of_words(self, words: TokenizedTexts) -> np.ndarray:
        last = words.starts + words.sizes - 1
        suffix = words.data[last] + 31 * words.data[last - (words.sizes > 1)].astype(
            np.int32
        )
        rank = pc.index_in(words.spellings(), self._shortlist).fill_null(-1).to_numpy()
        symbols = np.where(
            rank < 0, 1 + suffix % (self.first_word - 1), self.first_word + rank
        )
        return symbols.astype(np.min_scalar_type(self.count))

    def of_texts(self, words: TokenizedTexts) -> np.ndarray:
        return np.insert(self.of_words(words), words.offsets[1:], END)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` has a ``count`` per ``word``; the empty word is the end token."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    train_documents: int
    common: pa.Table
    symbols: _SymbolVocabulary
    symbol_shares: np.ndarray
    network: Gru

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``score``, the log10 probability of its full text.

        ``base_score`` is the smoothed unigram equivalent, ``n_known`` is how many of the
        ``n_tokens`` were seen in training, and ``perplexity`` is ``10 ** (-score / n_tokens)``.

        A null or empty text counts as one end token. Long texts are processed in windows, carrying
        the hidden state forward. Rows with a null id are dropped, and the rest are deduplicated by
        id, keeping the greatest text. Other columns are ignored. Empty input gives empty output.
        """
        score_fn = partial(
            _score, self.common, self.symbols, self.symbol_shares, self.network
        )
        scores = materialize(
            deduplicate_texts_by_id(documents).mapInArrow(score_fn, _PARTIAL_SCORES)
        )
        rare_totals = _compute_rare_word_totals(
            scores.select("doc_id", F.inline("rare")), self.counts
        )
        log_total = math.log10(
            self.train_tokens + _SMOOTHING * (self.distinct_tokens + 1)
        )
        log_end = math.log10(self.train_documents + _SMOOTHING)
        log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts") + log_end
        n_known = (
            F.col("n_known") + F.zeroifnull("rare_known") + min(self.train_documents, 1)
        )
        base_score = log_counts - F.col("n_tokens") * log_total
        score = base_score + F.col("context_gain")
        return scores.join(rare_totals, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        )


def fit_language_model(
    documents: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    common_words: int = 2**17,
) -> LanguageModel:
    """Fit word counts and the network on all tokens of ``documents``, preprocessed as for scoring.

    Counts for the top ``common_words`` words (ties broken lexicographically) are sent to every
    task; the rest are joined. With empty input, every word is unseen and the network is untrained.
    """
    texts = deduplicate_texts_by_id(documents)
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    end_count = F.when(F.col("word") == "", F.col("count"))
    totals = counts.agg(
        sum_or_zero("count"), F.count("*"), sum_or_zero(end_count)
    ).first()
    common = _get_most_common_words(counts, common_words)

    symbols = _SymbolVocabulary(common["word"].combine_chunks(), settings.classes**2)
    symbol_counts = sum_vectors(counts, symbols.count, partial(_count_symbols, symbols))
    symbol_counts[: symbols.first_word] += _SMOOTHING
    weights = init_weights(symbol_counts, settings.hidden)
    for stage in range(settings.stages):
        shard = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(settings.stages)) == stage
        )
        rate = settings.learning_rate / 2**stage
        weights = train_and_average(
            shard, weights, partial(_train_partition, symbols, settings, rate)
        )
    network = Gru(weights, settings.classes, settings.hidden)
    n_tokens, vocab_size, _ = totals
    symbol_shares = symbol_counts / (n_tokens + _SMOOTHING * (vocab_size + 1))
    return LanguageModel(counts, *totals, common, symbols, symbol_shares, network)


def _compute_rare_word_totals(rare_words: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute per-document corrections for rare words, which the partial scores treat as unseen.

    The join has no hot keys, because common words were already looked up in the tasks. Integers
    sort faster than strings, so the join key is the word's hash; collisions are then excluded.
    """
    join_key = F.xxhash64("word").alias("key")
    keyed_counts = counts.select(join_key, F.col("word").alias("counted_word"), "count")
    term_freq = F.when(F.col("word") == F.col("counted_word"), F.col("times"))
    return (
        rare_words.select("*", join_key)
        .join(keyed_counts, "key")
        .groupBy("doc_id")
        .agg(
            F.sum(term_freq).alias("rare_known"),
            F.sum(term_freq * F.log10(1 + F.col("count") / _SMOOTHING)).alias(
                "rare_log_counts"
            ),
        )
    )


def _get_most_common_words(counts: DataFrame, top_n: int) -> pa.Table:
    """Return the ``top_n`` words by count, pruning the long tail by histogram before sorting."""
    words = counts.filter(F.octet_length("word").between(1, _MAX_COMMON_WORD_BYTES))
    log2_bin = F.floor(F.log2("count"))
    min_bin = 0
    cumulative_size = 0
    for min_bin, bin_size in sorted(
        words.groupBy(log2_bin).count().collect(), reverse=True
    ):
        cumulative_size += bin_size
        if cumulative_size >= top_n:
            break
    top_words = (
        words.filter(log2_bin >= min_bin).orderBy(F.desc("count"), "word").limit(top_n)
    )
    return top_words.toArrow().combine_chunks()


def _count_tokens(batches: Batches) -> Batches:
    slices = (
        (len(rows), TokenizedTexts(rows["text"]).spellings())
        for rows in iter_text_slices(batches)
    )
    while slice_group := list(islice(slices, _SLICES_PER_COUNT)):
        doc_counts, token_arrays = zip(*slice_group)
        word_counts = pc.value_counts(pa.chunked_array(token_arrays))
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])
        yield pa.record_batch({"word": [""], "count": [sum(doc_counts)]})


def _count_symbols(symbols: _SymbolVocabulary, batches: Batches) -> np.ndarray:
    totals = np.zeros(symbols.count)
    for batch in batches:
        words = TokenizedTexts(batch["word"])
        counts = batch["count"].to_numpy()
        is_word = words.counts > 0
        totals += np.bincount(
            symbols.of_words(words), counts[is_word] + _SMOOTHING, symbols.count
        )
        totals[END] += counts[~is_word].sum()
    return totals


def _train_partition(
    symbols: _SymbolVocabulary,
    settings: NetworkSettings,
    rate: float,
    weights: np.ndarray,
    batches: Batches,
) -> int:
    network = Gru(weights, settings.classes, settings.hidden)
    optimizer = Adam(weights, rate)
    n_tokens = 0
    for batch in batches:
        slices = iter_text_slices([batch])
        stream = np.concatenate(
            [symbols.of_texts(TokenizedTexts(rows["text"])) for rows in slices]
        )
        network.learn(stream, optimizer, settings.window)
        n_tokens += len(stream)
    return n_tokens


def _score(
    common: pa.Table,
    symbols: _SymbolVocabulary,
    symbol_shares: np.ndarray,
    network: Gru,
    batches: Batches,
) -> Batches:
    """Yield partial scores. ``context_gain`` is the log10 network-to-unigram likelihood ratio."""
    log_priors = np.log10(np.maximum(symbol_shares, 1e-300))

    def encode_slice(
        rows: pa.RecordBatch,
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        words = TokenizedTexts(rows["text"])
        encoded = pc.dictionary_encode(words.spellings())
        word_symbols = symbols.of_words(TokenizedTexts(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]
        stream = np.insert(word_symbols, words.offsets[1:], END)
        # Copy the ids so that the batch's text buffers can be freed.
        columns = {
            "doc_id": rows["doc_id"].to_numpy().copy(),
            **_look_up(words, encoded, common),
        }
        baseline = segment_sums(log_priors[stream], sizes_to_offsets(words.counts + 1))
        return pa.record_batch(columns), stream, baseline

    slices = map(encode_slice, iter_text_slices(batches, _SLICE_BYTES))
    while slice_group := list(islice(slices, _SLICES_PER_PASS)):
        partial_scores, streams, baselines = zip(*slice_group)
        scores = pa.concat_batches(partial_scores)
        offsets = sizes_to_offsets(scores["n_tokens"].to_numpy())
        log_probs = network.log_likelihoods(
            np.concatenate(streams), offsets
        ) / math.log(10)
        yield scores.append_column(
            "context_gain", pa.array(log_probs - np.concatenate(baselines))
        )


def _look_up(
    words: TokenizedTexts, encoded: pa.DictionaryArray, common: pa.Table
) -> dict:
    """Return each text's common-word totals, and its rare words with their term frequencies."""
    word_ids = encoded.indices.to_numpy()
    common_indices = pc.index_in(encoded.dictionary, common["word"])
    counts = common["count"].take(common_indices).fill_null(0).to_numpy()
    log_counts = np.log10(counts + _SMOOTHING)
    is_common = (counts > 0)[word_ids]
    rare = np.sort(words.rows()[~is_common] << 32 | word_ids[~is_common])
    starts = find_run_starts(rare)
    entries = pa.StructArray.from_arrays(
        [
            encoded.dictionary.take(rare[starts] & (2**32 - 1)),
            np.diff(starts, append=len(rare)),
        ],
        ["word", "times"],
    )
    list_offsets = np.searchsorted(rare[starts] >> 32, np.arange(len(words.offsets)))
    return {
        "n_tokens": words.counts + 1,
        "n_known": segment_sums(is_common, words.offsets, np.int64),
        "log_counts": segment_sums(log_counts[word_ids], words.offsets),
        "rare": pa.ListArray.from_arrays(list_offsets.astype(np.int32), entries),
    }
