"""The five dashboard marts, built on the staging views.

Marts group by name, so IDs that share a name are combined. Inner joins drop unmatched rows.
Dimensions have no broadcast hint: Spark broadcasts them automatically when they are small enough.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.frames import Tables
from ludolake.operators.label_sets import count_shared_games
from ludolake.schemas import (
    DATE,
    DOUBLE,
    GAME_GENRE,
    GAME_PLATFORM,
    GAMES,
    GENRES,
    LONG,
    PLATFORMS,
    STRING,
    TableSpec,
    struct_of,
)
from ludolake.scope import MAJOR_PLATFORMS


def games_by_year(games: DataFrame) -> DataFrame:
    """Count rows with a release date per release year, represented as January 1 of that year."""
    release_year = F.trunc("released_date", "year").alias("release_year")
    # Drop the null group after aggregating; filtering first would parse each date twice.
    counts = games.groupBy(release_year).agg(
        F.count("released_date").alias("games_count")
    )
    return counts.filter(F.col("games_count") > 0)


def games_by_genre(game_genre: DataFrame, genres: DataFrame) -> DataFrame:
    joined = game_genre.join(genres, "genre_id")
    return joined.groupBy("genre_name").agg(
        F.count_distinct("game_id").alias("games_count")
    )


def genre_avg_rating(
    game_genre: DataFrame, genres: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute the unweighted mean rating per genre, including unrated games (rating 0)."""
    return _aggregate_by_genre(game_genre, genres, games, "rating").drop("total_rating")


def genre_popularity(
    game_genre: DataFrame, genres: DataFrame, games: DataFrame
) -> DataFrame:
    """Aggregate user ``added`` counts per genre. A game counts fully toward each of its genres."""
    return _aggregate_by_genre(game_genre, genres, games, "added")


def genre_platform_distribution(
    game_genre: DataFrame,
    game_platform: DataFrame,
    genres: DataFrame,
    platforms: DataFrame,
) -> DataFrame:
    """Count distinct games per genre and major platform."""
    major_bridge = game_platform.filter(F.col("platform_id").isin(*MAJOR_PLATFORMS))
    # Null labels are skipped, so wrap names in a struct to keep a null name as its own group.
    counts = count_shared_games(
        game_genre.join(genres, "genre_id").withColumn("genre", F.struct("genre_name")),
        "genre",
        major_bridge.join(platforms, "platform_id").withColumn(
            "platform", F.struct("platform_name")
        ),
        "platform",
    )
    return counts.select("genre.genre_name", "platform.platform_name", "games_count")


def build_weighted_pairs(
    bridge: DataFrame, games: DataFrame, key: list[str], label: str, measure: str
) -> DataFrame:
    """Aggregate the join of ``bridge`` and games with a non-null ``measure`` by ``key`` and label.

    A game with m rows and a bridge pair with n rows would fan out to m * n joined rows. Both sides
    are pre-aggregated to avoid materializing those rows: ``matches`` is their count and ``amount``
    is the sum of their measure.
    """
    pairs = bridge.groupBy(*key, label).agg(F.count("*").alias("pair_rows"))
    grouped_games = games.filter(F.col(measure).isNotNull()).groupBy(*key)
    totals = grouped_games.agg(
        F.count("*").alias("game_rows"), F.sum(measure).alias("game_total")
    )
    return pairs.join(totals, key).select(
        *key,
        label,
        (F.col("pair_rows").cast("double") * F.col("game_rows")).alias("matches"),
        (F.col("pair_rows") * F.col("game_total")).alias("amount"),
    )


def _aggregate_by_genre(
    game_genre: DataFrame, genres: DataFrame, games: DataFrame, measure: str
) -> DataFrame:
    joined = game_genre.join(genres, "genre_id")
    pairs = build_weighted_pairs(joined, games, ["game_id"], "genre_name", measure)
    return pairs.groupBy("genre_name").agg(
        F.count("*").alias("games_count"),
        F.round(F.sum("amount") / F.sum("matches"), 2).alias(f"avg_{measure}"),
        F.sum("amount").alias(f"total_{measure}"),
    )


@dataclass(frozen=True)
class Mart:
    """A materialized aggregate, defined by its table spec, query and input staging tables."""

    spec: TableSpec
    query: Callable[..., DataFrame]
    reads: tuple[TableSpec, ...]

    def rows(self, staged: Tables) -> DataFrame:
        return self.query(*(staged[table.name] for table in self.reads))


GAMES_BY_YEAR = Mart(
    TableSpec(
        "games_by_year",
        struct_of(release_year=DATE, games_count=LONG),
        partition_by=("release_year",),
    ),
    games_by_year,
    (GAMES,),
)
GAMES_BY_GENRE = Mart(
    TableSpec(
        "games_by_genre",
        struct_of(genre_name=STRING, games_count=LONG),
        cluster_by=("genre_name",),
    ),
    games_by_genre,
    (GAME_GENRE, GENRES),
)
GENRE_AVG_RATING = Mart(
    TableSpec(
        "genre_avg_rating",
        struct_of(genre_name=STRING, games_count=LONG, avg_rating=DOUBLE),
        cluster_by=("genre_name",),
    ),
    genre_avg_rating,
    (GAME_GENRE, GENRES, GAMES),
)
GENRE_POPULARITY = Mart(
    TableSpec(
        "genre_popularity",
        struct_of(
            genre_name=STRING, games_count=LONG, avg_added=DOUBLE, total_added=LONG
        ),
        cluster_by=("genre_name",),
    ),
    genre_popularity,
    (GAME_GENRE, GENRES, GAMES),
)
GENRE_PLATFORM_DISTRIBUTION = Mart(
    TableSpec(
        "genre_platform_distribution",
        struct_of(genre_name=STRING, platform_name=STRING, games_count=LONG),
        cluster_by=("genre_name", "platform_name"),
    ),
    genre_platform_distribution,
    (GAME_GENRE, GAME_PLATFORM, GENRES, PLATFORMS),
)

MARTS = (
    GAMES_BY_YEAR,
    GAMES_BY_GENRE,
    GENRE_AVG_RATING,
    GENRE_POPULARITY,
    GENRE_PLATFORM_DISTRIBUTION,
)
