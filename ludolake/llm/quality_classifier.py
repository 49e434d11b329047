"""Score document quality with a factorisation machine.

The features are hashed words, structural text statistics, and optional metadata columns. Latent
factors capture feature interactions, such as uppercase letters mattering less in very short texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ludolake.llm.corpus import broadcast_if_small, deduplicate_by_key
from ludolake.llm.factorisation_machine import (
    SparseRows,
    gradient,
    init_weights,
    compute_logits,
)
from ludolake.llm.training import (
    Adam,
    Batches,
    sample_by_hash,
    repartition_for_training,
    iter_epochs,
    iter_minibatches,
    sigmoid,
    train_and_average,
)
from ludolake.llm.words import TokenizedTexts, segment_sums, compute_slice_bounds
from ludolake.storage.scratch import Scratch

# Uppercase letters, digits, ordinary punctuation, emphasis, separators, and other symbols.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"|/\\_",
    b"#$%&*+<=>@^~[]{}",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 8
# Each statistic is encoded as this many consecutive ramps, allowing a piecewise linear effect.
_NUM_RAMPS = 8
_NUM_DENSE_FEATURES = 1 + _NUM_STATISTICS * _NUM_RAMPS

_ROWS_PER_TASK = 4000
_STEPS = 200
_LEARNING_RATES = (0.05, 0.01)
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. ``examples`` is the number of labelled training rows."""

    weights: np.ndarray
    hash_bits: int
    metadata: tuple[str, ...]
    examples: int

    def probability(self, documents: DataFrame) -> Column:
        """Return the probability that a document is high quality, given its full text and metadata.

        The result is a column expression, so it needs no shuffle and preserves all rows and
        columns. Null text is scored as empty, and null metadata is a distinct category. A model
        with no training examples scores every document as 1.
        """
        if not self.examples:
            return F.lit(1.0)
        weights, bits = self.weights, self.hash_bits

        @F.arrow_udf("double")
        def score(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            batches = (
                _extract_features(texts[bounds], metadata_hashes[bounds], bits)
                for bounds in compute_slice_bounds(texts)
            )
            return pa.array(
                sigmoid(
                    np.concatenate(
                        [compute_logits(weights, batch) for batch in batches]
                    )
                )
            )

        return score(
            F.col("text").cast("string"), _hash_metadata(documents, self.metadata)
        )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    sample_size: int = 24_000,
    hash_bits: int = 15,
    rank: int = 4,
) -> QualityClassifier:
    """Fit a classifier on the 0/1 ``quality`` labels of at most ``sample_size`` documents.

    Null labels and labels with no matching document are ignored. If a document has several labels,
    the lowest is used. Documents with a null id are dropped and the rest are deduplicated by id.
    """
    columns = (
        "doc_id",
        F.col("text").cast("string"),
        _hash_metadata(documents, metadata_cols).alias("facts"),
    )
    texts = deduplicate_by_key(documents.select(*columns))
    doc_labels = labels.groupBy("doc_id").agg(
        F.min(F.col("quality").cast("int")).alias("label")
    )
    valid_labels = doc_labels.filter(F.col("label").isin(0, 1)).join(
        texts, "doc_id", "left_semi"
    )
    weights = init_weights(_NUM_DENSE_FEATURES + 2**hash_bits, rank)
    with Scratch(documents.sparkSession) as scratch:
        sampled_labels = scratch.keep(
            sample_by_hash(valid_labels, sample_size, stratum=F.lit("all"))
        )
        n_examples = sampled_labels.count()
        labelled = texts.join(broadcast_if_small(sampled_labels), "doc_id")
        training_data = scratch.keep(
            repartition_for_training(labelled, n_examples, _ROWS_PER_TASK)
        )
        for rate in _LEARNING_RATES:
            weights = train_and_average(
                training_data, weights, partial(_train_partition, hash_bits, rate)
            )
    return QualityClassifier(weights, hash_bits, tuple(metadata_cols), n_examples)


def _hash_metadata(documents: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Return one hash per metadata column, bucketing numeric values by order of magnitude."""

    def hash_column(name: str) -> Column:
        is_numeric = isinstance(documents.schema[name].dataType, NumericType)
        value = F.rint(F.asinh(name)) if is_numeric else F.col(name).cast("string")
        return F.xxhash64(F.lit(name), value)

    return F.array(*map(hash_column, metadata_cols)).cast("array<long>")


def _train_partition(
    bits: int, rate: float, weights: np.ndarray, batches: Batches
) -> int:
    minibatches = [
        (
            _extract_features(batch["text"], batch["facts"], bits),
            batch["label"].to_numpy(),
        )
        for batch in iter_minibatches(batches)
    ]
    optimizer = Adam(weights, rate)
    for features, labels in iter_epochs(minibatches, _STEPS):
        grad = gradient(weights, features, labels)
        optimizer.step(grad + _WEIGHT_DECAY * weights * (grad != 0))
    return sum(len(labels) for _, labels in minibatches)


def _extract_features(
    texts: pa.Array, metadata_hashes: pa.Array, bits: int
) -> SparseRows:
    words = TokenizedTexts(texts, lower=False)
    rows, buckets, counts = words.bags(bits)
    term_frequencies = counts / words.counts[rows]
    ramps = np.clip(
        _NUM_RAMPS * _compute_text_statistics(words, rows, term_frequencies)[:, :, None]
        - np.arange(_NUM_RAMPS),
        0,
        1,
    )
    dense = np.hstack([np.ones((len(texts), 1)), 0.25 * ramps.reshape(len(texts), -1)])
    metadata_buckets = metadata_hashes.flatten().to_numpy() % 2**bits
    metadata_rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(metadata_hashes).to_numpy()
    )
    entries = [
        (*np.nonzero(dense), dense[dense != 0]),
        (rows, _NUM_DENSE_FEATURES + buckets, term_frequencies),
        (
            metadata_rows,
            _NUM_DENSE_FEATURES + metadata_buckets,
            np.full(len(metadata_rows), 0.25),
        ),
    ]
    rows, features, values = map(np.concatenate, zip(*entries))
    return SparseRows(len(texts), rows, features, values.astype(np.float32))


def _compute_text_statistics(
    words: TokenizedTexts, bag_rows: np.ndarray, term_frequencies: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per text, each scaled to roughly [0, 1]."""
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.byte_offsets)
    same_size_as_previous = np.diff(words.sizes, prepend=0) == 0
    same_size_as_previous[words.offsets[:-1][words.counts > 0]] = False
    return np.column_stack(
        [
            *(
                np.sqrt(2 * words.count_bytes(chars) / n_bytes)
                for chars in _CHARACTER_CLASSES
            ),
            np.log2(n_words) / 16,
            np.sqrt(words.count_bytes(b"\n") / n_words),
            segment_sums(words.sizes, words.offsets) / n_words / 16,
            segment_sums(words.sizes <= 3, words.offsets, np.int64) / n_words,
            segment_sums(words.sizes > 20, words.offsets, np.int64) / n_words,
            segment_sums(same_size_as_previous, words.offsets, np.int64) / n_words,
            np.bincount(bag_rows, minlength=n_texts) / n_words,
            np.sqrt(
                np.bincount(bag_rows, term_frequencies * term_frequencies, n_texts)
            ),
        ]
    )
