"""Staging views that parse dates and rename columns of the warehouse, across all load years."""

from pyspark.sql import DataFrame

from ludolake.frames import Tables
from ludolake.functions.dates import release_date_sql

# Select expressions per view. Views do not deduplicate: a pair loaded in two years appears twice.
STAGED_COLUMNS = {
    "games": (
        "game_id",
        "name",
        f"{release_date_sql('released')} AS released_date",
        "rating",
        "ratings_count",
        "playtime",
        "added",
        "metacritic",
    ),
    "genres": ("genre_id", "name AS genre_name"),
    "platforms": ("platform_id", "name AS platform_name"),
    "game_genre": ("game_id", "genre_id"),
    "game_platform": ("game_id", "platform_id"),
}


def stage_games(games: DataFrame) -> DataFrame:
    return games.selectExpr(*STAGED_COLUMNS["games"])


def stage_genres(genres: DataFrame) -> DataFrame:
    return genres.selectExpr(*STAGED_COLUMNS["genres"])


def stage(warehouse: Tables) -> Tables:
    """Return the staging projection of each warehouse table, keyed by table name."""
    return {
        name: df.selectExpr(*STAGED_COLUMNS[name]) for name, df in warehouse.items()
    }


def publish_views(warehouse: Tables) -> Tables:
    """Run :func:`stage` and register each result as the temporary view ``stg_<name>``."""
    staged = stage(warehouse)
    for name, df in staged.items():
        df.createOrReplaceTempView(f"stg_{name}")
    return staged
