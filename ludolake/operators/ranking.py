"""Rankings and running totals over groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    ranked = df.withColumn("place", rank).filter(F.col("place") <= n)
    return ranked.withColumn("place", F.col("place").cast("long"))


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], levels: Sequence[Column], weight: Column
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight`` as ``before`` and its sum as ``total``.

    Rows are ordered by ``levels``: non-null sort keys, from coarse to fine, that together are unique
    within a group. All but the last level partition the group into blocks. Each block is sorted
    independently and offset by the total weight of the preceding blocks, which is computed
    recursively. No task sorts more than the direct children of one block.
    """
    level_cols = [f"_level_{depth}" for depth in range(len(levels))]
    keyed = df.withColumns({**dict(zip(level_cols, levels)), "_weight": weight})
    return _add_prefix_sums(keyed, list(group_cols), level_cols).drop(
        "_weight", *level_cols
    )


def _add_prefix_sums(
    df: DataFrame, group_cols: list[str], level_cols: list[str]
) -> DataFrame:
    *block_cols, order_col = level_cols
    block_window = Window.partitionBy(*group_cols, *block_cols)
    running_window = block_window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sum = F.sum("_weight").over(running_window) - F.col("_weight")
    if not block_cols:
        return df.withColumns(
            {"before": prefix_sum, "total": F.sum("_weight").over(block_window)}
        )
    block_weights = df.groupBy(*group_cols, *block_cols).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = _add_prefix_sums(block_weights, group_cols, block_cols).drop("_weight")
    return df.join(offsets, [*group_cols, *block_cols]).withColumn(
        "before", F.col("before") + prefix_sum
    )
