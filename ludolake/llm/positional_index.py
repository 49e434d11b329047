"""A positional inverted index of a corpus, built and searched using only DataFrame functions.

A posting is a hashed ``term``, a ``doc_id`` and a ``position``. Each input split produces a few
segments sorted by term, so the build needs no shuffle and no posting list is concentrated in a
single task.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.frames import union_by_name
from ludolake.llm.corpus import broadcast_if_small, keep_ids, deduplicate_texts_by_id
from ludolake.storage.scratch import Scratch, materialize

# A word is a sequence of ASCII letters, digits, and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIXED_CASE_WORD_PATTERN = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
_POSTINGS_SCHEMA = "term long, doc_id long, position int"
_STARTS_PER_CHECK = 4096
# Sorting postings needs about 20x the text size in memory, and executors retain their peak heap.
# To limit that peak, several tasks read each split and each indexes a subset of its texts.
_SEGMENTS_PER_SPLIT = 4


def split_words(text: Column) -> Column:
    """Split a text into words, lowercasing A-Z. Return null for null input."""
    return F.regexp_extract_all(_fold_case(text), F.lit(_WORD_PATTERN), 0)


def _fold_case(text: Column) -> Column:
    # F.lower is faster, but it also changes non-ASCII letters, so use it only on ASCII text.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


class PositionalIndex:
    """An index of ``documents`` stored at ``path``, built once and reused across searches."""

    def __init__(self, documents: DataFrame, path: str):
        self._texts = deduplicate_texts_by_id(documents)
        self._path = path
        self._spark = documents.sparkSession

    def build(self) -> "PositionalIndex":
        """Write one posting per word occurrence to the index path, which must not exist yet."""
        words = F.regexp_extract_all("text", F.lit(_MIXED_CASE_WORD_PATTERN), 0)
        segment = F.pmod(F.xxhash64("doc_id"), F.lit(_SEGMENTS_PER_SPLIT))
        texts = union_by_name(
            self._texts.filter(segment == i) for i in range(_SEGMENTS_PER_SPLIT)
        )
        exploded = texts.select("doc_id", F.posexplode(words).alias("position", "word"))
        term = F.xxhash64(_fold_case(F.col("word"))).alias("term")
        postings = exploded.select(term, "doc_id", "position")
        postings.sortWithinPartitions("term").write.parquet(self._path)
        return self

    def postings(self) -> DataFrame:
        return self._spark.read.schema(_POSTINGS_SCHEMA).parquet(self._path)

    def lengths(self) -> DataFrame:
        """Return the word count, ``n_words``, for every ``doc_id``."""
        word_counts = self.postings().groupBy("doc_id").count()
        all_documents = self._texts.select("doc_id").join(word_counts, "doc_id", "left")
        return all_documents.select("doc_id", F.zeroifnull("count").alias("n_words"))

    def search(
        self, phrases: DataFrame, max_shift: int = 0, num_anchors: int = 2
    ) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``shift`` for every match of each distinct ``words`` array.

        The phrase is aligned on its rarest word, and every other word may be up to ``max_shift``
        positions from its expected position. ``shift`` is the largest such distance, or 0 for an
        exact match.

        The posting lists of a phrase's ``num_anchors`` rarest words are shifted back by their
        offsets in the phrase and intersected. The candidates are then verified against the text,
        which is cheaper than reading the postings of common words and rules out hash collisions.
        """
        distinct_phrases = (
            phrases.select("words").filter(F.size("words") > 0).distinct()
        )
        with Scratch(self._spark) as scratch:
            phrases = scratch.keep(
                distinct_phrases.withColumn("phrase", F.xxhash64("words"))
            )
            anchors = scratch.keep(self._rarest_terms(phrases, num_anchors, scratch))
            anchor_postings = self._postings_of(anchors).join(
                broadcast_if_small(anchors), "term"
            )
            start = (F.col("position") - F.col("offset")).alias("start")
            aligned = anchor_postings.select("phrase", "doc_id", start, "rank")
            candidates = scratch.keep(
                _intersect_postings(scratch.keep(aligned), num_anchors, max_shift)
            )
            return materialize(self._check(candidates, phrases, max_shift))

    def _postings_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings for ``terms``.

        They can be filtered during the scan, as even large phrase sets have few distinct words.
        """
        distinct_terms = broadcast_if_small(terms.select("term").distinct())
        return self.postings().join(distinct_terms, "term", "left_semi")

    def _rarest_terms(
        self, phrases: DataFrame, num_terms: int, scratch: Scratch
    ) -> DataFrame:
        """Return the ``num_terms`` rarest terms of each phrase with their ``rank``.

        Shorter phrases repeat their last-ranked term. Phrases with an out-of-vocabulary word are
        dropped.
        """
        terms = phrases.select("phrase", F.posexplode("words").alias("offset", "word"))
        terms = terms.withColumn("term", F.xxhash64("word"))
        term_counts = self._postings_of(terms).groupBy("term").count()
        frequencies = broadcast_if_small(scratch.keep(term_counts))
        entry = F.struct(F.zeroifnull("count").alias("count"), "offset", "term")
        ranked = (
            terms.join(frequencies, "term", "left")
            .groupBy("phrase")
            .agg(F.sort_array(F.collect_list(entry)).alias("terms"))
            .filter(F.col("terms")[0]["count"] > 0)
            .withColumn("rank", F.explode(F.lit(list(range(num_terms)))))
        )
        anchor = F.get("terms", F.least("rank", F.size("terms") - 1))
        return ranked.withColumns(
            {name: anchor[name] for name in ("term", "offset")}
        ).drop("terms")

    def _check(
        self, candidates: DataFrame, phrases: DataFrame, max_shift: int
    ) -> DataFrame:
        def compute_distance(word: Column, position: Column) -> Column:
            shifts = sorted(range(-max_shift, max_shift + 1), key=abs)
            matches = (
                F.when(F.get("text", position + shift) == word, abs(shift))
                for shift in shifts
            )
            return F.coalesce(*matches, F.lit(max_shift + 1))

        def add_shift(candidate: Column) -> Column:
            words = candidate["words"]
            start = candidate["start"]
            distances = F.transform(
                words, lambda word, offset: compute_distance(word, start + offset)
            )
            return candidate.withField("shift", F.array_max(distances))

        # Group candidates into bounded batches to avoid copying a long text for each candidate.
        batches = (
            candidates.join(phrases, "phrase")
            .groupBy("doc_id", F.floor(F.col("start") / _STARTS_PER_CHECK))
            .agg(F.collect_list(F.struct("words", "start")).alias("candidates"))
        )
        texts = keep_ids(self._texts, candidates.select("doc_id").distinct())
        tokenized = texts.withColumn("text", split_words(F.col("text")))
        with_shift = F.inline(F.transform("candidates", add_shift))
        return (
            batches.join(tokenized, "doc_id")
            .select("doc_id", with_shift)
            .filter(f"shift <= {max_shift}")
        )


def _intersect_postings(
    aligned: DataFrame, num_anchors: int, max_shift: int
) -> DataFrame:
    """Return starts in each phrase's first posting list that match all others within ``max_shift``."""
    posting_lists = [
        aligned.filter(F.col("rank") == rank).drop("rank")
        for rank in range(num_anchors)
    ]
    nearby_starts = F.explode(
        F.sequence(F.col("start") - max_shift, F.col("start") + max_shift)
    )
    candidates = posting_lists[0]
    for other in posting_lists[1:]:
        expanded = candidates.withColumn("near", nearby_starts)
        other = other.withColumnRenamed("start", "near")
        matched = expanded.join(other, ["phrase", "doc_id", "near"], "left_semi")
        candidates = matched.drop("near").distinct()
    return candidates
