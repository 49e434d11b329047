"""Queries that process a snapshot's raw pages into records and normalized tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.frames import create_literal_df, get_partition_values, union_by_name
from ludolake.functions.numbers import is_fractional
from ludolake.models import normalize
from ludolake.plans import process, raw_zone
from ludolake.queries.sandbox import create_lake
from ludolake.queries.shared_sql import RECORDS, RELEASE_DATE, LABEL_OCCURRENCES
from ludolake.schemas import GENRES, LONG, PLATFORMS, STRING, struct_of
from ludolake.sources.page_json import read_records
from ludolake.sources.snapshot import Snapshot
from ludolake.storage.scratch import materialize

log = logging.getLogger(__name__)


def _read_snapshot_records(
    spark: SparkSession, snapshot_dir: str, *fields: str
) -> DataFrame:
    return read_records(Snapshot(spark, snapshot_dir).pages(), fields)


def sink_raw_pages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write pages to a raw zone with the API key redacted, and return their sizes and hashes."""
    raw_table = create_lake(spark).raw
    raw_zone.store_pages(Snapshot(spark, snapshot_dir).pages(), raw_table)
    return raw_table.read().select(
        "file_path",
        "year",
        F.octet_length("body").cast("long").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


SINK_RAW_PAGES_SQL = r"""
SELECT file_path, year, strlen(stored) AS body_bytes, sha256(stored) AS body_sha256
FROM (
    SELECT *, regexp_replace(body, '([?&]key=)[^&"]*', '\1REDACTED', 'g') AS stored FROM raw_pages)
WHERE ends_with(file_path, '.json')
"""


def source_raw_pages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the snapshot's files into a raw zone and read typed records with input positions."""
    raw_table = create_lake(spark).raw
    raw_table.append(Snapshot(spark, snapshot_dir).pages())
    return normalize.flatten_records(
        read_records(raw_table.read(), normalize.MODEL_FIELDS)
    )


SOURCE_RAW_PAGES_SQL = f"""
WITH {RECORDS}
SELECT file_path, pos, year, game_id, name, released, rating, ratings_count, added, playtime,
    metacritic, [g.id FOR g IN genre_labels] AS genre_ids,
    [p.id FOR p IN platform_labels] AS platform_ids
FROM records
"""


def json_round_trip(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compact the pages into JSON Lines and read back the values that must be preserved."""
    compact_table = create_lake(spark).table(raw_zone.COMPACT_PAGES)
    raw_zone.compact_pages(Snapshot(spark, snapshot_dir).pages(), compact_table)
    # Read the score as a variant to distinguish an explicit JSON null from a missing field.
    pages_df = spark.read.json(
        compact_table.path,
        "file_path string, year bigint, count bigint, next string, "
        "results array<struct<name: string, metacritic: variant>>",
    )
    null_score_count = F.size(F.filter("results.metacritic", F.is_variant_null))
    return pages_df.select(
        "file_path",
        "year",
        F.col("count").alias("total_count"),
        F.col("next").isNotNull().alias("has_next"),
        F.col("results.name").alias("names"),
        null_score_count.cast("long").alias("null_scores"),
    )


JSON_ROUND_TRIP_SQL = f"""
WITH {RECORDS}
SELECT file_path, year, try_cast(doc ->> 'count' AS BIGINT) AS total_count,
    (doc ->> 'next') IS NOT NULL AS has_next,
    [r ->> 'name' FOR r IN objects] AS names,
    len([r FOR r IN objects IF (r ->> 'metacritic') IS NULL]) AS null_scores
FROM (SELECT *, [r FOR r IN results IF json_type(r) = 'OBJECT'] AS objects FROM readable)
"""


def quarantine_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate all records and return the rejected ones with their rejection reasons."""
    validated_table = create_lake(spark).table(raw_zone.VALIDATED_RECORDS)
    raw_zone.validate_records(
        read_records(Snapshot(spark, snapshot_dir).pages()), validated_table
    )
    rejected_df = validated_table.read().filter(F.col("status") == "rejected")
    return rejected_df.select("file_path", "pos", "year", "game_id", "reasons")


QUARANTINE_RECORDS_SQL = f"""
WITH {RECORDS}
SELECT file_path, pos, year, game_id,
    [reason FOR reason IN [
        if(game_id IS NULL, 'null_id', NULL),
        if(released IS NOT NULL AND {RELEASE_DATE} IS NULL, 'bad_date', NULL),
        if(metacritic <> floor(metacritic), 'fractional_score', NULL),
        if(list_bool_or([g.id IS NULL FOR g IN genre_labels]), 'null_genre_id', NULL),
        if(list_bool_or([p.id IS NULL FOR p IN platform_labels]), 'null_platform_id', NULL)
    ] IF reason IS NOT NULL] AS reasons
FROM records WHERE len(reasons) > 0
"""


def build_games(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the games table per year, logging a warning for each year with a fractional score."""
    records_df = _read_snapshot_records(spark, snapshot_dir, *normalize.GAME_FIELDS)
    has_fractional_score = F.bool_or(is_fractional(F.col("metacritic")))
    games_df = materialize(
        normalize.build_games(records_df, fractional=has_fractional_score)
    )
    for year in get_partition_values(games_df.filter("fractional")):
        log.warning("%d has fractional metacritic values, which are read as null", year)
    return games_df.drop("fractional")


BUILD_GAMES_SQL = f"""
WITH {RECORDS}
SELECT game_id, name, released, rating, ratings_count, added, playtime,
    if(metacritic = floor(metacritic), metacritic::BIGINT, NULL) AS metacritic, year
FROM records QUALIFY row_number() OVER (PARTITION BY year, game_id ORDER BY file_path, pos) = 1
"""


def _dimension_sql(table: str, key: str) -> str:
    return f"""
WITH {LABEL_OCCURRENCES}
SELECT year, label_id AS {key}, last(name ORDER BY file_path, pos, element) AS name
FROM sightings WHERE dim_table = '{table}' GROUP BY ALL
"""


def build_genres(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the genre dimension per year, using the name from each id's last occurrence."""
    return normalize.build_dimension(
        _read_snapshot_records(spark, snapshot_dir, "genres"), GENRES
    )


BUILD_GENRES_SQL = _dimension_sql("genres", "genre_id")


def build_platforms(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the platform dimension per year, using the name from each id's last occurrence."""
    return normalize.build_dimension(
        _read_snapshot_records(spark, snapshot_dir, "platforms"), PLATFORMS
    )


BUILD_PLATFORMS_SQL = _dimension_sql("platforms", "platform_id")


def build_dimensions_last(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report which dimension ids are kept or lost if only each record's last label is loaded."""
    return normalize.compute_last_label_coverage(
        _read_snapshot_records(spark, snapshot_dir, "genres", "platforms")
    )


BUILD_DIMENSIONS_LAST_SQL = f"""
WITH {LABEL_OCCURRENCES}
SELECT year, dim_table, label_id, bool_or(element = size - 1) AS registered,
    last(name ORDER BY file_path, pos) FILTER (element = size - 1) AS name
FROM sightings GROUP BY ALL
"""


def build_game_genre(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return distinct game-genre pairs per year from all records, including duplicates."""
    return normalize.build_bridge(
        _read_snapshot_records(spark, snapshot_dir, "id", "genres"), GENRES
    )


BUILD_GAME_GENRE_SQL = f"""
WITH {LABEL_OCCURRENCES}
SELECT DISTINCT game_id, label_id AS genre_id, year FROM sightings WHERE dim_table = 'genres'
"""


def build_game_platform(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return distinct game-platform pairs per year from all records, including duplicates."""
    return normalize.build_bridge(
        _read_snapshot_records(spark, snapshot_dir, "id", "platforms"), PLATFORMS
    )


BUILD_GAME_PLATFORM_SQL = f"""
WITH {LABEL_OCCURRENCES}
SELECT DISTINCT game_id, label_id AS platform_id, year FROM sightings WHERE dim_table = 'platforms'
"""


def process_year(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Process every year of raw pages and return the status and row count per table and year."""
    snapshot = Snapshot(spark, snapshot_dir)
    processed_zone = create_lake(spark).processed
    years = get_partition_values(snapshot["raw_pages"])
    results = process.process_years(snapshot.pages(), processed_zone, years)
    statuses_df = create_literal_df(
        spark,
        [
            (result.year, name, result.status)
            for result in results
            for name in processed_zone.tables
        ],
        struct_of(year=LONG, table_name=STRING, status=STRING),
    )
    written_df = union_by_name(
        df.select("year", F.lit(name).alias("table_name"))
        for name, df in processed_zone.read().items()
    )
    counts_df = written_df.groupBy("year", "table_name").agg(
        F.count("*").alias("row_count")
    )
    return statuses_df.join(counts_df, ["year", "table_name"], "left")


PROCESS_YEAR_SQL = f"""
WITH {LABEL_OCCURRENCES},
sizes(year, table_name, row_count) AS (
    SELECT year, 'games', count(DISTINCT [game_id]) FROM records GROUP BY ALL
    UNION ALL
    SELECT year, dim_table, count(DISTINCT [label_id]) FROM sightings GROUP BY ALL
    UNION ALL
    SELECT year, 'game_' || rtrim(dim_table, 's'), count(DISTINCT [game_id, label_id])
    FROM sightings GROUP BY ALL),
damaged AS (
    SELECT year FROM files
    WHERE ends_with(file_path, '.json')
        AND (json_type(doc) IS DISTINCT FROM 'OBJECT' OR json_type(doc, '$.results') <> 'ARRAY')),
statuses AS (
    SELECT year,
        unnest(['games', 'genres', 'platforms', 'game_genre', 'game_platform']) AS table_name,
        CASE
            WHEN year IN (FROM damaged) THEN 'bad_page'
            WHEN year IN (SELECT year FROM records WHERE metacritic % 1 <> 0) THEN 'bad_score'
            WHEN year IN (SELECT year FROM sizes GROUP BY year HAVING count(*) = 5) THEN 'written'
            ELSE 'empty' END AS status
    FROM (SELECT DISTINCT year FROM raw_pages))
SELECT statuses.*, if(status = 'written', row_count, NULL) AS row_count
FROM statuses LEFT JOIN sizes USING (year, table_name)
"""
