"""Approximate aggregations using sketches whose size is independent of the number of games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ludolake.analytics.genres import get_max_added_per_game
from ludolake.frames import get_partition_values
from ludolake.operators.label_sets import explode_labels
from ludolake.schemas import LONG, TableSpec, struct_of
from ludolake.storage.table import Partitions, Table

GENRE_SKETCHES = TableSpec(
    "genre_sketches",
    struct_of(genre_id=LONG, games=BinaryType(), year=LONG),
    partition_by=("year",),
)

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def store_genre_sketches(
    game_genre: DataFrame, sketches: Table, years: Partitions = None
) -> None:
    """Write an HLL sketch of game ids per genre and load year, optionally only for ``years``."""
    sketch = F.hll_sketch_agg("game_id", _HLL_LG_CONFIG_K).alias("games")
    sketches.overwrite(
        game_genre.dropna().groupBy("year", "genre_id").agg(sketch), years
    )


def estimate_distinct_games(sketches: DataFrame) -> DataFrame:
    """Estimate distinct games per genre for every load year range by merging stored sketches."""
    years = F.lit(get_partition_values(sketches)).cast("array<bigint>")
    year_ranges = sketches.withColumn(
        "first_year", F.explode(F.filter(years, lambda year: year <= F.col("year")))
    ).withColumn(
        "last_year", F.explode(F.filter(years, lambda year: year >= F.col("year")))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("games"))
    grouped = year_ranges.groupBy("genre_id", "first_year", "last_year")
    return grouped.agg(estimate.alias("games_estimate"))


def estimate_added_quantiles(games: DataFrame, game_genre: DataFrame) -> DataFrame:
    """Compute each genre's exact game count and approximate p50, p90 and p99 of ``added``."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "added", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        explode_labels(get_max_added_per_game(games), game_genre, "genre_id")
        .groupBy("genre_id")
        .agg(
            F.count("*").alias("games_count"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )
