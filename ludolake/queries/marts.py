"""Queries that build staging views, marts and summary tables from a snapshot's warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.frames import create_literal_df, union_by_name
from ludolake.models import marts, staging
from ludolake.plans import build, summaries
from ludolake.queries.sandbox import create_lake
from ludolake.queries.shared_sql import DATED_GAMES, LOADED, rounded_mean_sql
from ludolake.schemas import LONG, STRING, struct_of
from ludolake.sources.snapshot import Snapshot


def _read_staging_view(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    staging.publish_views({name: Snapshot(spark, snapshot_dir)[name]})
    return spark.table(f"stg_{name}")


def _build_and_read_mart(
    spark: SparkSession, snapshot_dir: str, mart: marts.Mart
) -> DataFrame:
    table = create_lake(spark).marts[mart.spec.name]
    table.overwrite(
        mart.rows(staging.stage(Snapshot(spark, snapshot_dir).warehouse(mart.reads)))
    )
    return table.read()


def stg_games(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the games staging view, with safely parsed release dates and no load year."""
    return _read_staging_view(spark, snapshot_dir, "games")


STG_GAMES_SQL = f"""
WITH {DATED_GAMES}
SELECT game_id, name, released_date, rating, ratings_count, playtime, added, metacritic
FROM dated_games
"""


def stg_genres(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the genres staging view, with ``name`` renamed to ``genre_name``."""
    return _read_staging_view(spark, snapshot_dir, "genres")


STG_GENRES_SQL = "SELECT genre_id, name AS genre_name FROM genres"


def stg_platforms(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the platforms staging view, with ``name`` renamed to ``platform_name``."""
    return _read_staging_view(spark, snapshot_dir, "platforms")


STG_PLATFORMS_SQL = "SELECT platform_id, name AS platform_name FROM platforms"


def stg_game_genre(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the staging view of game-genre pairs from all load years, including duplicates."""
    return _read_staging_view(spark, snapshot_dir, "game_genre")


STG_GAME_GENRE_SQL = "SELECT game_id, genre_id FROM game_genre"


def stg_game_platform(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the staging view of game-platform pairs from all load years, including duplicates."""
    return _read_staging_view(spark, snapshot_dir, "game_platform")


STG_GAME_PLATFORM_SQL = "SELECT game_id, platform_id FROM game_platform"


def games_by_year(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the mart of game counts per release year, partitioned by release year."""
    return _build_and_read_mart(spark, snapshot_dir, marts.GAMES_BY_YEAR)


GAMES_BY_YEAR_SQL = f"""
WITH {DATED_GAMES}
SELECT make_date(year(released_date), 1, 1) AS release_year, count(*) AS games_count
FROM dated_games WHERE released_date IS NOT NULL GROUP BY ALL
"""


def games_by_genre(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the mart of distinct game counts per genre name."""
    return _build_and_read_mart(spark, snapshot_dir, marts.GAMES_BY_GENRE)


GAMES_BY_GENRE_SQL = """
SELECT name AS genre_name, count(DISTINCT game_id) AS games_count
FROM game_genre JOIN genres USING (genre_id) GROUP BY ALL
"""


def genre_avg_rating(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the mart of average user rating per genre name."""
    return _build_and_read_mart(spark, snapshot_dir, marts.GENRE_AVG_RATING)


GENRE_AVG_RATING_SQL = f"""
SELECT genres.name AS genre_name, count(DISTINCT game_id) AS games_count,
    {rounded_mean_sql("rating")} AS avg_rating
FROM game_genre JOIN genres USING (genre_id) JOIN games USING (game_id)
WHERE rating IS NOT NULL GROUP BY ALL
"""


def genre_popularity(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the mart of total and average ``added`` counts per genre name."""
    return _build_and_read_mart(spark, snapshot_dir, marts.GENRE_POPULARITY)


GENRE_POPULARITY_SQL = f"""
SELECT genres.name AS genre_name, count(DISTINCT game_id) AS games_count,
    {rounded_mean_sql("added")} AS avg_added, sum(added)::BIGINT AS total_added
FROM game_genre JOIN genres USING (genre_id) JOIN games USING (game_id)
WHERE added IS NOT NULL GROUP BY ALL
"""


def genre_platform_distribution(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the mart of distinct game counts per genre name and major platform name."""
    return _build_and_read_mart(spark, snapshot_dir, marts.GENRE_PLATFORM_DISTRIBUTION)


GENRE_PLATFORM_DISTRIBUTION_SQL = """
SELECT genres.name AS genre_name, platforms.name AS platform_name,
    count(DISTINCT game_id) AS games_count
FROM game_genre JOIN game_platform USING (game_id)
    JOIN genres USING (genre_id) JOIN platforms USING (platform_id)
WHERE platform_id IN (4, 7, 187, 186) GROUP BY ALL
"""


def build_marts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build all five marts, treating data test failures as warnings, and return their union."""
    lake = create_lake(spark)
    build.build_marts(
        Snapshot(spark, snapshot_dir).warehouse(), lake.marts, build.FailurePolicy.WARN
    )
    column_renames = dict.fromkeys(("avg_rating", "avg_added"), "avg_value")
    combined = union_by_name(
        df.withColumnsRenamed(column_renames).withColumn("mart", F.lit(name))
        for name, df in lake.marts.read().items()
    )
    key_cols = ("mart", "release_year", "genre_name", "platform_name")
    return combined.select(*key_cols, "games_count", "avg_value", "total_added")


BUILD_MARTS_SQL = f"""
SELECT mart, release_year, genre_name, platform_name, games_count,
    coalesce(avg_rating, avg_added) AS avg_value, total_added
FROM (
    SELECT 'games_by_year' AS mart, * FROM ({GAMES_BY_YEAR_SQL})
    UNION ALL BY NAME SELECT 'games_by_genre' AS mart, * FROM ({GAMES_BY_GENRE_SQL})
    UNION ALL BY NAME SELECT 'genre_avg_rating' AS mart, * FROM ({GENRE_AVG_RATING_SQL})
    UNION ALL BY NAME SELECT 'genre_popularity' AS mart, * FROM ({GENRE_POPULARITY_SQL})
    UNION ALL BY NAME
    SELECT 'genre_platform_distribution' AS mart, * FROM ({GENRE_PLATFORM_DISTRIBUTION_SQL}))
"""


def build_marts_gated(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build only the marts whose inputs pass their data tests and report each mart's status."""
    warehouse = Snapshot(spark, snapshot_dir).warehouse()
    outcomes = build.build_marts(
        warehouse, create_lake(spark).marts, build.FailurePolicy.SKIP_DEPENDENTS
    )
    report_rows = (
        (
            outcome.mart,
            "built" if outcome.built else "skipped",
            len(outcome.failures),
            sum(failure.violations for failure in outcome.failures),
        )
        for outcome in outcomes
    )
    schema = struct_of(mart=STRING, status=STRING, failed_tests=LONG, violations=LONG)
    return create_literal_df(spark, report_rows, schema)


BUILD_MARTS_GATED_SQL = """
WITH ids(table_name, column_name, id) AS (
    SELECT 'games', 'game_id', game_id FROM games
    UNION ALL SELECT 'genres', 'genre_id', genre_id FROM genres
    UNION ALL SELECT 'platforms', 'platform_id', platform_id FROM platforms
    UNION ALL SELECT 'game_genre', 'game_id', game_id FROM game_genre
    UNION ALL SELECT 'game_genre', 'genre_id', genre_id FROM game_genre
    UNION ALL SELECT 'game_platform', 'game_id', game_id FROM game_platform
    UNION ALL SELECT 'game_platform', 'platform_id', platform_id FROM game_platform),
counted AS (SELECT *, count(*) AS copies FROM ids GROUP BY ALL),
failed AS (
    SELECT table_name, copies AS violations FROM counted WHERE id IS NULL
    UNION ALL
    SELECT table_name, count(*) FROM counted
    WHERE id IS NOT NULL AND copies > 1 AND table_name IN ('games', 'genres', 'platforms')
    GROUP BY ALL),
inputs(mart, reads) AS (VALUES
    ('games_by_year', ['games']),
    ('games_by_genre', ['game_genre', 'genres']),
    ('genre_avg_rating', ['game_genre', 'genres', 'games']),
    ('genre_popularity', ['game_genre', 'genres', 'games']),
    ('genre_platform_distribution', ['game_genre', 'genres', 'game_platform', 'platforms']))
SELECT mart, if(count(violations) = 0, 'built', 'skipped') AS status,
    count(violations) AS failed_tests, coalesce(sum(violations), 0)::BIGINT AS violations
FROM inputs LEFT JOIN failed ON list_contains(reads, table_name) GROUP BY mart
"""


def game_wide_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build a denormalized table with one row per game, including genre and platform names."""
    table = create_lake(spark).table(summaries.WIDE_GAMES)
    summaries.build_wide_games(
        staging.stage(Snapshot(spark, snapshot_dir).warehouse()), table
    )
    return table.read()


GAME_WIDE_TABLE_SQL = f"""
WITH {DATED_GAMES},
per_game AS (
    SELECT game_id, max(released_date) AS released_date, max(added) AS added
    FROM dated_games WHERE game_id IS NOT NULL GROUP BY ALL),
genre_lists AS (
    SELECT game_id, list_sort(list(DISTINCT name)) AS genre_names
    FROM game_genre JOIN genres USING (genre_id) WHERE name IS NOT NULL GROUP BY ALL),
platform_lists AS (
    SELECT game_id, list_sort(list(DISTINCT name)) AS platform_names
    FROM game_platform JOIN platforms USING (platform_id) WHERE name IS NOT NULL GROUP BY ALL)
SELECT per_game.*, coalesce(genre_names, []) AS genre_names,
    coalesce(platform_names, []) AS platform_names
FROM per_game LEFT JOIN genre_lists USING (game_id) LEFT JOIN platform_lists USING (game_id)
"""


def mart_incremental_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the yearly genre engagement summary, then refresh only the years in the batch."""
    snapshot = Snapshot(spark, snapshot_dir)
    summary = create_lake(spark).table(summaries.GENRE_ENGAGEMENT)
    summaries.refresh_genre_engagement(snapshot.warehouse(), summary)
    years = snapshot.batch_years()
    summaries.refresh_genre_engagement(snapshot.batch(), summary, years)
    return summary.read().withColumn("refreshed", F.col("year").isin(years))


MART_INCREMENTAL_REFRESH_SQL = f"""
WITH {LOADED}
SELECT year, genre_id, count(DISTINCT game_id) AS games_count, sum(added)::BIGINT AS total_added,
    year IN (SELECT year FROM batch_games) AS refreshed
FROM loaded_game_genre JOIN loaded_games USING (game_id, year)
WHERE genre_id IS NOT NULL AND added IS NOT NULL GROUP BY year, genre_id
"""


def union_filter_models(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return a view of the warehouse and batch games that have the placeholder release date."""
    snapshot = Snapshot(spark, snapshot_dir)
    table = create_lake(spark).table(summaries.KNOWN_GAMES)
    return summaries.publish_placeholder_games(
        snapshot["games"], snapshot["batch_games"], table
    )


UNION_FILTER_MODELS_SQL = """
SELECT * FROM (SELECT *, 'stored' AS origin FROM games UNION ALL SELECT *, 'batch' FROM batch_games)
WHERE released = '2025-12-31'
"""
