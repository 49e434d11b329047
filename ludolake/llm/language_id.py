"""Identify languages with error-correcting output codes: one n-gram classifier per codeword bit."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.corpus import keep_ids, deduplicate_by_key
from ludolake.llm.output_codes import generate_codewords, decode
from ludolake.llm.training import (
    Adam,
    Batches,
    sample_by_hash,
    repartition_for_training,
    iter_epochs,
    iter_minibatches,
    sigmoid,
    sum_vectors,
    train_and_average,
)
from ludolake.llm.words import iter_text_slices, to_utf8_bytes
from ludolake.storage.scratch import Scratch

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 3
_ROWS_PER_TASK = 1500
_STEPS = 150
_LEARNING_RATES = (0.05, 0.02)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier. ``code`` has a row per language and ``weights`` a column per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, documents: DataFrame, min_margin: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, most likely ``language`` and its probability as ``score``.

        A row is ``ambiguous`` unless that probability exceeds the ``runner_up``'s by at least
        ``min_margin``. Ties go to the language that sorts first. Null texts and texts without
        letters are labelled ``und`` with score 0, as are all texts if the model has no languages.

        Texts of any length are processed in full, without a shuffle. Each input row produces one
        output row, including duplicates and null ids. Only the text affects the prediction.
        """
        texts = documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        return texts.mapInArrow(
            lambda batches: (
                self._decide(rows, min_margin) for rows in iter_text_slices(batches)
            ),
            "doc_id long, language string, score double, runner_up string, ambiguous boolean",
        )

    def _decide(self, rows: pa.RecordBatch, min_margin: float) -> pa.RecordBatch:
        # The first two labels are fallbacks that rank highest when all probabilities are zero.
        labels = pa.array([UNDETERMINED, None, *self.languages])
        probs = np.zeros((len(rows), len(labels)))
        if self.languages:
            logits = (
                _build_ngram_profiles(rows["text"], len(self.weights)) @ self.weights
            )
            probs[:, 2:] = decode(logits, self.code, self.reliability)
        has_letter = pc.match_substring_regex(rows["text"], _LETTER_PATTERN).fill_null(
            False
        )
        probs *= has_letter.to_numpy(zero_copy_only=False)[:, None]
        ranking = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        top_prob, second_prob = np.take_along_axis(probs, ranking, axis=1).T
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "language": labels.take(ranking[:, 0]),
                "score": top_prob,
                "runner_up": labels.take(
                    pa.array(ranking[:, 1], mask=second_prob == 0)
                ),
                "ambiguous": top_prob - second_prob < min_margin,
            }
        )


def fit_language_identifier(
    documents: DataFrame, sample_size: int = 9000, buckets: int = 2**13
) -> LanguageIdentifier:
    """Train on full texts sampled from each non-null ``lang``, hashing n-grams into ``buckets``.

    The stratified sample has at most ``sample_size`` rows, with an equal quota per language (and at
    least one row each). Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    columns = ("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
    labelled = deduplicate_by_key(
        documents.select(*columns).filter(F.col("lang").isNotNull())
    )
    lang_counts = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(lang_counts)
    quota = max(sample_size // max(len(lang_counts), 1), 1)
    code = generate_codewords(len(languages))
    weights = np.zeros((buckets, code.shape[1]), np.float32)
    iter_examples = partial(
        _iter_training_batches, pa.array(languages, pa.string()), code, buckets
    )

    def train_partition(
        local_weights: np.ndarray, batches: Batches, rate: float
    ) -> int:
        minibatches = list(iter_examples(batches))
        optimizer = Adam(local_weights, rate)
        for profiles, _, bits in iter_epochs(minibatches, _STEPS):
            optimizer.step(
                profiles.T @ (sigmoid(profiles @ local_weights) - bits) / len(bits)
            )
        return sum(len(bits) for _, _, bits in minibatches)

    def count_correct_bits(batches: Batches) -> np.ndarray:
        correct_counts = np.zeros(code.shape)
        for profiles, lang_indices, bits in iter_examples(batches):
            np.add.at(correct_counts, lang_indices, (profiles @ weights > 0) == bits)
        return correct_counts.ravel()

    with Scratch(documents.sparkSession) as scratch:
        ids = labelled.select("doc_id", "lang")
        sampled_ids = scratch.keep(sample_by_hash(ids, quota, F.col("lang")))
        n_rows = sum(min(count, quota) for count in lang_counts.values())
        sample = scratch.keep(
            repartition_for_training(
                keep_ids(labelled, sampled_ids), n_rows, _ROWS_PER_TASK
            )
        )
        sample = sample.filter(F.col("text").rlike(_LETTER_PATTERN))
        for rate in _LEARNING_RATES:
            weights = train_and_average(
                sample, weights, partial(train_partition, rate=rate)
            )
        correct_counts = sum_vectors(sample, code.size, count_correct_bits).reshape(
            code.shape
        )
    return LanguageIdentifier(languages, code, weights, correct_counts + 1)


def _iter_training_batches(
    languages: pa.Array, code: np.ndarray, buckets: int, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield minibatches of n-gram profiles, language indices and target codeword bits."""
    for rows in iter_minibatches(batches):
        lang_indices = pc.index_in(rows["lang"], languages).to_numpy()
        yield _build_ngram_profiles(rows["text"], buckets), lang_indices, code[
            lang_indices
        ] > 0


def _build_ngram_profiles(texts: pa.Array, buckets: int) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed byte n-grams."""
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    counts = np.zeros((len(texts), buckets), np.float32)
    ngrams = np.ones(len(data), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams[: len(data[shift:])] << 8 | data[shift:]
        bucket_ids = ngrams * np.uint32(0x9E3779B1) // np.uint32(-(-(2**32) // buckets))
        for row, start, stop in zip(
            counts, offsets[:-1].tolist(), offsets[1:].tolist()
        ):
            row += np.bincount(
                bucket_ids[start : max(stop - shift, start)], minlength=buckets
            )
    counts /= counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts, out=counts)
