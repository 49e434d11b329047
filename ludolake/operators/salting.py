"""Salted join of skewed data to a lookup table, spreading each hot key across tasks.

Adaptive query execution (AQE) cannot split skewed partitions in a full outer join, or when the
other side is aggregated on the join key. This join does not rely on AQE.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.functions.numbers import ceil_div

ROWS_PER_SALT = 20_000

# Bounds the broadcast size. Any key outside this many most frequent has under 0.01% of the rows.
_MOST_SALTED_KEYS = 10_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    counts: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner, left or full join, salting only hot keys and replicating their lookup rows.

    The salt is derived from a hash of ``spread_by``. By default it comes from the input partition
    ID, which also distributes identical rows and is stable across task retries.
    Pass ``counts``, with an approximate ``count`` per key, to avoid an extra scan of ``rows``.
    ``tasks`` sets the number of partitions, which is otherwise determined by data size.
    """
    key = list(key)
    counts = rows.groupBy(*key).count() if counts is None else counts
    hot_keys = counts.filter(F.col("count") > ROWS_PER_SALT).orderBy(
        F.desc("count"), *key
    )
    # Wrap the key in a struct so that hot null keys are matched too.
    salt_counts = F.broadcast(
        hot_keys.limit(_MOST_SALTED_KEYS).select(
            F.struct(*key).alias("_key"),
            ceil_div(F.col("count"), ROWS_PER_SALT).alias("_salts"),
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        enriched = df.withColumn("_key", F.struct(*key)).join(
            salt_counts, "_key", "left"
        )
        return enriched.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop(
            "_key"
        )

    salt_source = F.xxhash64(spread_by) if spread_by else F.spark_partition_id()
    left = with_salt_count(rows).withColumns(
        {"_salt": F.pmod(salt_source, "_salts"), "_row": F.lit(True)}
    )
    if tasks:
        left = left.repartition(tasks, *key, "_salt")
    # Null join keys never match, so their lookup rows do not need to be replicated.
    key_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
    right = (
        with_salt_count(lookup)
        .withColumn("_salts", F.when(key_not_null, F.col("_salts")).otherwise(1))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    )
    joined = left.drop("_salts").join(right, [*key, "_salt"], how)
    if how == "full":
        # Drop unmatched lookup replicas, since their key matched under another salt.
        joined = joined.filter(F.col("_row") | (F.col("_salts") == 1))
    return joined.drop("_salt", "_salts", "_row")
