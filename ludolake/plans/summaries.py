"""Tables derived from the warehouse and materialized alongside the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ludolake.frames import Tables, union_by_name
from ludolake.functions.arrays import collect_sorted_set
from ludolake.models.marts import build_weighted_pairs
from ludolake.schemas import DATE, GAMES, LONG, STRING, TableSpec, struct_of
from ludolake.storage.table import Partitions, Table

# Placeholder date that the API assigns to games whose release date is not yet known.
PLACEHOLDER_DAY = "2025-12-31"

GENRE_ENGAGEMENT = TableSpec(
    "genre_engagement",
    struct_of(year=LONG, genre_id=LONG, games_count=LONG, total_added=LONG),
    partition_by=("year",),
)
WIDE_GAMES = TableSpec(
    "wide_games",
    struct_of(
        game_id=LONG,
        released_date=DATE,
        added=LONG,
        genre_names=ArrayType(STRING),
        platform_names=ArrayType(STRING),
    ),
)
KNOWN_GAMES = TableSpec("known_games", struct_of(*GAMES.schema, origin=STRING))


def refresh_genre_engagement(
    tables: Tables, target: Table, years: Partitions = None
) -> None:
    """Write the game count and total ``added`` per load year and genre.

    Each year is aggregated independently. For an incremental refresh, pass the loaded ``years``:
    only their partitions are read and rewritten.
    """
    bridge = tables["game_genre"].dropna(subset="genre_id")
    pairs = build_weighted_pairs(
        bridge, tables["games"], ["year", "game_id"], "genre_id", "added"
    )
    totals = pairs.groupBy("year", "genre_id").agg(
        F.count("*").alias("games_count"), F.sum("amount").alias("total_added")
    )
    target.overwrite(totals, years)


def build_wide_games(staging_views: Tables, target: Table) -> None:
    """Write one denormalized row per game with its genre and platform names, for drill-downs.

    The games and both bridge tables are unioned and aggregated once to avoid two joins.
    """
    combined = union_by_name(
        [
            staging_views["games"].withColumn("is_game", F.lit(True)),
            staging_views["game_genre"].join(staging_views["genres"], "genre_id"),
            staging_views["game_platform"].join(
                staging_views["platforms"], "platform_id"
            ),
        ]
    )
    games = (
        combined.filter(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.max("is_game").alias("is_game"),
            F.max("released_date").alias("released_date"),
            F.max("added").alias("added"),
            collect_sorted_set("genre_name").alias("genre_names"),
            collect_sorted_set("platform_name").alias("platform_names"),
        )
    )
    target.overwrite(games.filter("is_game"))


def publish_placeholder_games(
    stored_games: DataFrame,
    pending_games: DataFrame,
    target: Table,
    day: str = PLACEHOLDER_DAY,
) -> DataFrame:
    """Rebuild the table of stored and pending games, and return a view of those released on ``day``.

    The result is registered as the temporary view ``placeholder_games``.
    """
    games_by_origin = {"stored": stored_games, "batch": pending_games}
    target.overwrite(
        union_by_name(
            df.withColumn("origin", F.lit(origin))
            for origin, df in games_by_origin.items()
        )
    )
    target.read().filter(F.col("released") == day).createOrReplaceTempView(
        "placeholder_games"
    )
    return target.spark.table("placeholder_games")
