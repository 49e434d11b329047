"""Queries that run an end-to-end flow and return one of the resulting marts."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.frames import create_literal_df
from ludolake.plans import flows
from ludolake.queries.sandbox import create_lake
from ludolake.queries.shared_sql import SCOPE, LABEL_OCCURRENCES, rounded_mean_sql
from ludolake.schemas import STRING, struct_of
from ludolake.scope import TRACKED_YEARS
from ludolake.sources.snapshot import Snapshot
from ludolake.sources.table_catalog import TableCatalog
from ludolake.storage.table import Table

log = logging.getLogger(__name__)


def _run_flow_and_read_mart(flow: Callable[[], None], mart: Table) -> DataFrame:
    """Run ``flow``; return ``mart`` with status ``ok``, or one ``failed`` row if a stage fails."""
    try:
        flow()
    except flows.StageFailed as exc:
        log.error("%s", exc)
        schema = struct_of(*struct_of(status=STRING), *mart.spec.schema)
        return create_literal_df(mart.spark, [("failed",)], schema)
    return mart.read().select(F.lit("ok").alias("status"), "*")


def _extracted_sql(condition: str) -> str:
    """Build CTEs for games matching ``condition``, their labels and each label's latest name."""
    return f"""{SCOPE},
extracted AS (SELECT * FROM tracked WHERE {condition}),
genre_uses AS (
    SELECT year, id AS game_id, unnest([g.id FOR g IN genres]) AS genre_id,
        unnest([g.name FOR g IN genres]) AS name
    FROM extracted),
platform_uses AS (
    SELECT year, id AS game_id, unnest([p.platform.id FOR p IN platforms]) AS platform_id,
        unnest([p.platform.name FOR p IN platforms]) AS name
    FROM extracted),
genre_names AS (SELECT genre_id, last(name ORDER BY year) AS name FROM genre_uses GROUP BY ALL),
platform_names AS (
    SELECT platform_id, last(name ORDER BY year) AS name FROM platform_uses GROUP BY ALL)
"""


def refresh_year(spark: SparkSession, snapshot_dir: str, year: int = 2020) -> DataFrame:
    """Refresh one year of the warehouse from the catalog and return the genre popularity mart."""
    snapshot = Snapshot(spark, snapshot_dir)
    catalog = TableCatalog(snapshot["catalog_games"])
    lake = create_lake(spark, snapshot.warehouse())
    return _run_flow_and_read_mart(
        lambda: flows.refresh_year(catalog, lake, year), lake.marts["genre_popularity"]
    )


REFRESH_YEAR_SQL = f"""
WITH {_extracted_sql("year = 2020")},
new_games AS (
    SELECT game_id, added FROM games WHERE year <> 2020 UNION ALL SELECT id, added FROM extracted),
new_game_genre AS (
    SELECT game_id, genre_id FROM game_genre WHERE year <> 2020
    UNION ALL SELECT DISTINCT game_id, genre_id FROM genre_uses),
new_genres AS (FROM genres ANTI JOIN genre_names USING (genre_id) UNION ALL FROM genre_names),
faults AS (
    SELECT count(*) = 0 AS found FROM genre_uses
    UNION ALL SELECT count(*) > count(DISTINCT game_id) FROM new_games
    UNION ALL SELECT count(*) > count(DISTINCT genre_id) FROM genres
    UNION ALL SELECT count(*) > count(DISTINCT platform_id) FROM platforms
    UNION ALL SELECT game_id IS NULL OR genre_id IS NULL FROM new_game_genre
    UNION ALL SELECT game_id IS NULL OR platform_id IS NULL FROM game_platform WHERE year <> 2020
    UNION ALL SELECT platform_id IS NULL FROM platform_uses)
SELECT 'ok' AS status, name AS genre_name, count(DISTINCT game_id) AS games_count,
    {rounded_mean_sql("added")} AS avg_added, sum(added)::BIGINT AS total_added
FROM new_game_genre JOIN new_genres USING (genre_id) JOIN new_games USING (game_id)
WHERE added IS NOT NULL AND NOT EXISTS (FROM faults WHERE found) GROUP BY name
UNION ALL SELECT 'failed', NULL, NULL, NULL, NULL WHERE EXISTS (FROM faults WHERE found)
"""


def backfill_years(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Backfill the tracked years into an empty warehouse and return the genre-platform mart."""
    catalog = TableCatalog(Snapshot(spark, snapshot_dir)["catalog_games"])
    lake = create_lake(spark)
    return _run_flow_and_read_mart(
        lambda: flows.backfill(catalog, lake, TRACKED_YEARS[0], TRACKED_YEARS[-1]),
        lake.marts["genre_platform_distribution"],
    )


BACKFILL_YEARS_SQL = f"""
WITH {_extracted_sql("true")},
faults AS (
    SELECT count(DISTINCT year) < 6 OR count(*) > count(genre_id) AS found FROM genre_uses
    UNION ALL SELECT platform_id IS NULL FROM platform_uses)
SELECT 'ok' AS status, genre_names.name AS genre_name, platform_names.name AS platform_name,
    count(DISTINCT game_id) AS games_count
FROM genre_uses JOIN platform_uses USING (game_id)
    JOIN genre_names USING (genre_id) JOIN platform_names USING (platform_id)
WHERE platform_id IN (4, 7, 187, 186) AND NOT EXISTS (FROM faults WHERE found)
GROUP BY genre_name, platform_name
UNION ALL SELECT 'failed', NULL, NULL, NULL WHERE EXISTS (FROM faults WHERE found)
"""


def rebuild_from_raw(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild a warehouse from only the raw pages and return the genre popularity mart."""
    lake = create_lake(spark)
    flows.rebuild_from_raw(Snapshot(spark, snapshot_dir).pages(), lake)
    return lake.marts["genre_popularity"].read()


REBUILD_FROM_RAW_SQL = f"""
WITH {LABEL_OCCURRENCES},
firsts AS (
    SELECT game_id, first(added ORDER BY file_path, pos) AS added
    FROM records GROUP BY year, game_id),
uses AS (SELECT * FROM sightings WHERE dim_table = 'genres'),
pairs AS (SELECT DISTINCT year, game_id, label_id FROM uses),
names AS (
    SELECT label_id, last(name ORDER BY year, file_path, pos, element) AS genre_name
    FROM uses GROUP BY ALL)
SELECT genre_name, count(DISTINCT game_id) AS games_count, {rounded_mean_sql("added")} AS avg_added,
    sum(added)::BIGINT AS total_added
FROM pairs JOIN names USING (label_id) JOIN firsts USING (game_id)
WHERE added IS NOT NULL GROUP BY ALL
"""
