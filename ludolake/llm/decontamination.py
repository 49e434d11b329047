"""Detect and drop training documents that contain benchmark passages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.corpus import drop_ids, deduplicate_by_key
from ludolake.llm.positional_index import PositionalIndex, split_words
from ludolake.storage.scratch import Scratch, materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Flags a document when benchmark n-grams cover at least ``min_percent`` of its words.

    An n-gram is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. Only exact matches count. Near matches, with words shifted by up to ``slack``
    positions, are reported separately.
    """

    window_words: int = 13
    min_percent: int = 5
    slack: int = 2


def find_contamination(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Report ``n_words``, ``n_hit`` (matched words) and ``contaminated`` per indexed ``doc_id``.

    ``items`` lists the ids, as sorted strings, of benchmark items with an exact n-gram match in the
    document. ``near_items`` lists those with only near matches.

    Texts are searched in full regardless of length. Null or empty documents have no words and are
    never flagged; null or empty items produce no n-grams. Duplicate items count once, and items
    with a null id contribute to ``n_hit`` but are not listed. Documents with a null id are dropped,
    duplicate ids keep the maximum text, and other columns are ignored. An empty benchmark flags
    no documents.
    """
    ngrams_df = _extract_ngrams(benchmark_df, rule.window_words)
    matches_df = index.search(ngrams_df, rule.slack)
    is_exact = F.col("shift") == 0

    hit_pos = F.explode(
        F.sequence("start", F.col("start") + F.size("words") - 1)
    ).alias("position")
    positions_df = matches_df.filter(is_exact).select("doc_id", hit_pos)
    hits_df = positions_df.groupBy("doc_id").agg(
        F.count_distinct("position").alias("n_hit")
    )

    exact_ids = F.collect_set(F.when(is_exact, F.col("item_id")))
    near_ids = F.array_except(F.collect_set("item_id"), exact_ids)
    joined_df = matches_df.drop("start").distinct().join(ngrams_df, "words")
    ids_df = joined_df.groupBy("doc_id").agg(
        exact_ids.alias("items"), near_ids.alias("near_items")
    )

    n_hit = F.zeroifnull("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= rule.min_percent * F.col("n_words"))
    report_df = (
        index.lengths().join(hits_df, "doc_id", "left").join(ids_df, "doc_id", "left")
    )
    return report_df.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        *(
            F.sort_array(F.coalesce(col, F.array())).alias(col)
            for col in ("items", "near_items")
        ),
        is_contaminated.alias("contaminated"),
    )


def scan_for_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Build a temporary positional index and run :func:`find_contamination` against it."""
    with Scratch(docs_df.sparkSession) as scratch:
        index = PositionalIndex(docs_df, scratch.uri).build()
        return materialize(find_contamination(index, benchmark_df, rule))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Deduplicate documents by id and drop the contaminated ones, preserving all columns."""
    docs_df = deduplicate_by_key(docs_df)
    report_df = scan_for_contamination(docs_df, benchmark_df, rule)
    return drop_ids(docs_df, report_df.filter("contaminated"))


def _extract_ngrams(df: DataFrame, n: int) -> DataFrame:
    words = split_words(F.col("text").cast("string")).alias("words")
    items_df = df.select(F.col("item_id").cast("string"), words).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("words", start, n))
    return items_df.select("item_id", F.explode(ngrams).alias("words")).distinct()
