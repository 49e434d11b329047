"""Remove per-host boilerplate lines and reject documents with too little text remaining.

Lines are normalised before comparison: A-Z is lowercased, digits map to 0, and whitespace is
collapsed. Exact and near duplicates count as one document, so their shared lines are not mistaken
for boilerplate before deduplication.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.corpus import drop_ids, keep_ids, deduplicate_by_key
from ludolake.llm.near_duplicates import find_near_duplicate_components
from ludolake.llm.words import (
    TokenizedTexts,
    find_run_starts,
    segment_sums,
    hash_sequences,
    iter_text_slices,
)
from ludolake.operators.salting import salted_join
from ludolake.storage.scratch import Scratch, materialize

_NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(),
    string.ascii_lowercase.encode() + b"0" * 10,
)
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE_SCHEMA = (
    f"doc_id long, host long, {', '.join(f'{name} long' for name in STATISTICS)}, "
    "content long, lines array<struct<number: long, line: long, words: long>>"
)


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than ``max_documents`` of its host's documents,
    regardless of host size. If ``max_host_share`` is set, the line must also appear in more than
    that fraction of them.

    A document with removed lines is depleted if its remaining words fall below ``min_words_left``
    or below ``min_share_left`` of the original count. The base rules apply before line removal: a
    document fails with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of
    its words in repeated trigrams.
    """

    max_documents: int = 3
    max_host_share: float = 0.0
    min_words_left: int = 20
    min_share_left: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_documents(
    documents: DataFrame,
    thresholds: LineThresholds = LineThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the :data:`STATISTICS` and filter results for each ``doc_id``.

    ``removed_lines`` holds the zero-based boilerplate line numbers and ``removed_words`` their
    total word count. A document is ``kept`` unless ``base_failed`` or ``depleted``. A count equal
    to a threshold passes, and a line repeated within a document counts once towards its frequency.

    Texts are never truncated. Null or empty texts have no words and fail the base rules, and null
    hosts are treated as a single host. Rows with a null id are dropped, duplicate ids keep the
    lexicographically greatest text, and other columns are ignored. Empty input gives empty output.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.xxhash64(host_col).alias("host"),
    )
    n_words = F.col("n_words")
    removed_words = F.zeroifnull("removed_words")
    too_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    min_remaining = F.greatest(
        F.lit(thresholds.min_words_left), thresholds.min_share_left * n_words
    )
    depleted = (removed_words > 0) & (n_words - removed_words < min_remaining)
    with Scratch(documents.sparkSession) as scratch:
        texts = deduplicate_by_key(texts)
        profiles = scratch.keep(texts.mapInArrow(_profile_batches, _PROFILE_SCHEMA))
        removals = _find_boilerplate_lines(
            profiles,
            _group_duplicate_documents(texts, profiles, scratch),
            thresholds,
            scratch,
        )
        evaluated = profiles.join(removals, "doc_id", "left").select(
            "doc_id",
            *STATISTICS,
            base_failed.alias("base_failed"),
            (~base_failed & ~depleted).alias("kept"),
            depleted.alias("depleted"),
            removed_words.alias("removed_words"),
            F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        )
        return materialize(evaluated)


def clean_documents(
    documents: DataFrame,
    thresholds: LineThresholds = LineThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_documents`, with boilerplate lines removed.

    All columns are preserved. If present, ``n_chars`` is recomputed for modified texts.
    """
    documents = deduplicate_by_key(documents)
    evaluated = evaluate_documents(documents, thresholds, host_col)
    has_edits = F.size("removed_lines") > 0
    unchanged = drop_ids(documents, evaluated.filter(has_edits | ~F.col("kept")))

    edits = evaluated.filter(has_edits & F.col("kept")).select(
        "doc_id", "removed_lines"
    )
    # Nest the document columns in a struct to avoid name collisions with the edit columns.
    nested = keep_ids(documents, edits).select("doc_id", F.struct("*").alias("row"))
    with_lines = nested.join(edits, "doc_id").withColumn(
        "lines", F.split("row.text", "\n")
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(kept_indices, lambda index: F.get("lines", index)), "\n"
    )
    edited = with_lines.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        edited = edited.withColumn("n_chars", length)
    return unchanged.union(edited)


def _group_duplicate_documents(
    texts: DataFrame, profiles: DataFrame, scratch: Scratch
) -> DataFrame:
    """Map each ``doc_id`` to a ``family`` id shared by near duplicates and texts with equal lines."""
    join_keys = ["host", "content"]
    members = profiles.select("doc_id", *join_keys).join(
        find_near_duplicate_components(texts), "doc_id"
    )
    content_groups = scratch.keep(
        members.groupBy(*join_keys).agg(
            F.min("component_id").alias("family"), F.count("*").alias("count")
        )
    )
    with_family = salted_join(
        profiles, content_groups, join_keys, spread_by="doc_id", counts=content_groups
    )
    return scratch.keep(with_family.select("doc_id", "family"))


def _find_boilerplate_lines(
    profiles: DataFrame,
    duplicate_groups: DataFrame,
    thresholds: LineThresholds,
    scratch: Scratch,
) -> DataFrame:
    join_keys = ["line", "host"]
    lines = profiles.select("doc_id", "host", F.inline("lines"))
    with_family = profiles.join(duplicate_groups, "doc_id")
    family_counts = (
        with_family.select("host", "family", F.inline("lines"))
        .groupBy(*join_keys, "family")
        .count()
    )
    frequencies = family_counts.groupBy(*join_keys).agg(
        F.count("*").alias("documents"), F.sum("count").alias("count")
    )
    frequent_lines = scratch.keep(
        frequencies.filter(F.col("count") > thresholds.max_documents)
    )
    host_counts = with_family.groupBy("host").agg(
        F.count_distinct("family").alias("host_documents")
    )
    max_frequency = F.greatest(
        F.lit(thresholds.max_documents),
        thresholds.max_host_share * F.col("host_documents"),
    )
    with_host_counts = salted_join(
        frequent_lines, host_counts, ["host"], spread_by="line"
    )
    boilerplate = with_host_counts.filter(F.col("documents") > max_frequency).select(
        *join_keys
    )
    matches = salted_join(
        lines, boilerplate, join_keys, spread_by="doc_id", counts=frequent_lines
    )
    return matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("number")).alias("removed_lines"),
        F.sum("words").alias("removed_words"),
    )


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = TokenizedTexts(batch["text"], lower=False)
        word_bytes = segment_sums(words.sizes, words.offsets)
        n_dup_lines, content_hashes, lines = _profile_lines(words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "host": batch["host"],
                "n_words": words.counts,
                "word_chars": word_bytes - words.count_bytes(_CONTINUATION_BYTES),
                "n_symbols": words.count_bytes(_SYMBOLS),
                "n_dup_lines": n_dup_lines,
                "n_repeat_words": _count_repeat_words(words),
                "content": content_hashes,
                "lines": lines,
            }
        )


def _profile_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the duplicate line count, content hash and line records for each text.

    Blank lines are ignored, and the first occurrence of a line is not counted as a duplicate.
    """
    line_bounds = np.concatenate(([0], np.flatnonzero(words.data == ord("\n")) + 1))
    first_words = np.searchsorted(words.starts, line_bounds)
    first_lines = np.searchsorted(line_bounds, words.byte_offsets)
    nonblank = np.flatnonzero(np.diff(first_words))
    offsets = np.searchsorted(nonblank, first_lines)
    text_indices = np.repeat(np.arange(len(words.counts)), np.diff(offsets))

    buffers = (pa.py_buffer(line_bounds.astype(np.int32)), pa.py_buffer(words.data))
    codes = pc.dictionary_encode(
        pa.StringArray.from_buffers(len(line_bounds) - 1, *buffers)
    ).indices
    exact_line_keys = np.sort(text_indices << 32 | codes.to_numpy()[nonblank])
    n_distinct = np.diff(np.searchsorted(find_run_starts(exact_line_keys), offsets))

    hashes = hash_sequences(words.hashes(_NORMALISATION_TABLE), first_words)[nonblank]
    fields = [
        nonblank - first_lines[text_indices],
        hashes.view(np.int64),
        np.diff(first_words)[nonblank],
    ]
    entries = pa.StructArray.from_arrays(fields, ["number", "line", "words"])
    lines = pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
    return (
        np.diff(offsets) - n_distinct,
        hash_sequences(hashes, offsets).view(np.int64),
        lines,
    )


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    row_salted_hashes = words.hashes() + words.rows().view(np.uint64)
    ngram_starts, ngram_hashes = words.windows(row_salted_hashes, _REPEAT_NGRAM_SIZE)
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = ngram_starts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(row_salted_hashes), bool)
    covered[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return segment_sums(covered, words.offsets, np.int64)
