"""Shared DataFrame utilities for operators that process document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MOST_BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the maximum ``content`` per key.

    Checks for duplicate keys first to avoid shuffling the text when keys are already unique.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if (
        not rows.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .count()
    ):
        return rows
    sort_key = F.struct(content, F.to_json(F.struct("*")))
    candidates_df = rows.select(
        key, F.struct("*").alias("row"), sort_key.alias("order")
    )
    return (
        candidates_df.groupBy(key)
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )


def deduplicate_texts_by_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` and deduplicate with :func:`deduplicate_by_key`."""
    return deduplicate_by_key(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` using CRC32. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the broadcast threshold.

    Triggers a count. Intended for materialized tables with a few numeric columns.
    """
    return F.broadcast(rows) if rows.count() <= _MOST_BROADCAST_ROWS else rows


def keep_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``ids``, preserving all columns."""
    return _filter_by_ids(documents, ids, "left_semi")


def drop_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is not in ``ids``, preserving all columns."""
    return _filter_by_ids(documents, ids, "left_anti")


def _filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids_df = broadcast_if_small(ids.select("doc_id")).alias("listed")
    return documents.alias("all").join(
        ids_df, F.col("all.doc_id") == F.col("listed.doc_id"), how
    )
