"""Collect each game's genres or platforms into a small array.

Sets are built map-side, and their size is bounded by the number of distinct labels regardless of
duplicate rows. The result is partitioned by game, so joining it to other per-game results is
one-to-one and needs no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.frames import union_by_name
from ludolake.functions.arrays import collect_sorted_set


def collect_label_sets(
    bridge: DataFrame, label: str, key: Sequence[str] = ("game_id",)
) -> DataFrame:
    """Collect the sorted, distinct values of ``label`` per key as ``<label>s``, ignoring nulls."""
    non_null = bridge.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*key, label))
    )
    return non_null.groupBy(*key).agg(collect_sorted_set(label).alias(f"{label}s"))


def explode_labels(
    games: DataFrame, bridge: DataFrame, label: str, key: Sequence[str] = ("game_id",)
) -> DataFrame:
    """Return one row per game and distinct label. ``games`` must be unique on ``key``."""
    joined = games.join(collect_label_sets(bridge, label, key), list(key))
    return joined.select(*games.columns, F.explode(f"{label}s").alias(label))


def count_shared_games(
    left: DataFrame, left_label: str, right: DataFrame, right_label: str
) -> DataFrame:
    """Count distinct games (``games_count``) per co-occurring label pair of two bridge tables.

    Joining the bridge tables would fan out on duplicate rows. They are unioned and aggregated by
    game instead, so each game contributes each of its label pairs once.
    """
    unioned = union_by_name(
        [left.select("game_id", left_label), right.select("game_id", right_label)]
    )
    labels = (left_label, right_label)
    games = (
        unioned.filter(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(*(F.collect_set(label).alias(label) for label in labels))
    )
    for label in labels:
        games = games.withColumn(label, F.explode(label))
    return games.groupBy(*labels).agg(F.count("*").alias("games_count"))


def sum_by_label_pair(
    games: DataFrame, labels_col: str, /, **measures: Column
) -> DataFrame:
    """Sum ``measures`` over the games that have both ``label_a`` and ``label_b``, for a <= b.

    ``labels_col`` must hold distinct labels in ascending order. A null label is a wildcard, so
    (null, b) is the total for one label and (null, null) is the grand total. Games with identical
    label sets are pre-aggregated before pairs are generated.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    set_totals = games.withColumns(measures).groupBy(labels_col).agg(*sums)
    with_wildcard = set_totals.withColumn(labels_col, F.array_prepend(labels_col, None))
    exploded = with_wildcard.select(
        "*", F.posexplode(labels_col).alias("place", "label_a")
    )
    remaining_labels = F.slice(labels_col, F.col("place") + 1, F.size(labels_col))
    pairs = exploded.withColumn("label_b", F.explode(remaining_labels))
    return pairs.groupBy("label_a", "label_b").agg(*sums)
