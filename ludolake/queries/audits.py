"""Data tests and audits of a snapshot's warehouse, raw pages and fetch log."""

from pyspark.sql import DataFrame, SparkSession

from ludolake.quality import data_tests, fetch_log, raw_zone, warehouse
from ludolake.queries.shared_sql import (
    DATED_GAMES,
    RECORDS,
    SCOPE,
    LABEL_OCCURRENCES,
    TRANSIENT_FAULT,
)
from ludolake.sources.snapshot import Snapshot


def check_year_tables(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check that each year partition and dimension is non-empty and has no duplicate keys."""
    return data_tests.check_years(Snapshot(spark, snapshot_dir).warehouse())


CHECK_YEAR_TABLES_SQL = """
WITH keys(table_name, year, key) AS (
    SELECT 'games', year, [game_id] FROM games
    UNION ALL SELECT 'game_genre', year, [game_id, genre_id] FROM game_genre
    UNION ALL SELECT 'game_platform', year, [game_id, platform_id] FROM game_platform
    UNION ALL SELECT 'genres', NULL, [genre_id] FROM genres
    UNION ALL SELECT 'platforms', NULL, [platform_id] FROM platforms),
checked(table_name, year) AS (
    SELECT unnest(['games', 'game_genre', 'game_platform']), year FROM keys WHERE year IS NOT NULL
    UNION SELECT unnest(['genres', 'platforms']), NULL)
SELECT c.table_name, c.year, count(key) AS row_count,
    count(key) - count(DISTINCT key) AS surplus_rows, row_count > 0 AND surplus_rows = 0 AS passed
FROM checked AS c
    LEFT JOIN keys AS k ON c.table_name = k.table_name AND c.year IS NOT DISTINCT FROM k.year
GROUP BY c.table_name, c.year
"""


def check_not_null(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the rows that fail each of the seven not-null tests."""
    return data_tests.count_null_keys(Snapshot(spark, snapshot_dir).warehouse())


CHECK_NOT_NULL_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) FILTER ({column} IS NULL) AS null_rows, null_rows = 0 AS passed
FROM {table}
""" for table, key in data_tests.KEYS.items() for column in key)


def check_unique(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find duplicate game, genre and platform ids."""
    return data_tests.find_duplicate_keys(
        Snapshot(spark, snapshot_dir).warehouse()
    ).drop("column_name")


CHECK_UNIQUE_SQL = """
SELECT table_name, id_value, count(*) AS row_count, list_sort(list_distinct(list(year))) AS years
FROM (
    SELECT 'games' AS table_name, game_id AS id_value, year FROM games
    UNION ALL SELECT 'genres', genre_id, NULL FROM genres
    UNION ALL SELECT 'platforms', platform_id, NULL FROM platforms)
WHERE id_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def check_orphans(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find bridge table foreign keys with no matching game, genre or platform row."""
    return warehouse.find_orphan_keys(Snapshot(spark, snapshot_dir).warehouse())


CHECK_ORPHANS_SQL = "UNION ALL".join(f"""
SELECT '{bridge}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
    count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
FROM {bridge} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY ALL
""" for bridge, column, parent in warehouse.FOREIGN_KEYS)


def check_release_year(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count rows by release date status to explain why yearly release and load counts differ."""
    return warehouse.check_release_years(Snapshot(spark, snapshot_dir)["games"])


CHECK_RELEASE_YEAR_SQL = f"""
WITH {DATED_GAMES}
SELECT year,
    CASE
        WHEN released IS NULL THEN 'missing'
        WHEN released_date IS NULL THEN 'unreadable'
        WHEN year(released_date) <> year THEN 'other_year'
        ELSE 'ok' END AS verdict,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM dated_games GROUP BY year, verdict
"""


def reload_diff(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report which games the incoming batch would insert, delete or update, and in which fields."""
    snapshot = Snapshot(spark, snapshot_dir)
    return warehouse.reload_diff(snapshot.warehouse(), snapshot.batch())


def _field_values_sql(prefix: str) -> str:
    """Build a query that unpivots a game's nine fields, numbered from 1, into one row per value."""
    return f"""
    SELECT year, game_id, unnest(range(1, 8)) AS field,
        unnest([name, released, rating::VARCHAR, ratings_count::VARCHAR, added::VARCHAR,
            playtime::VARCHAR, metacritic::VARCHAR]) AS value
    FROM {prefix}games
    UNION SELECT year, game_id, 8, genre_id::VARCHAR FROM {prefix}game_genre
    UNION SELECT year, game_id, 9, platform_id::VARCHAR FROM {prefix}game_platform"""


RELOAD_DIFF_SQL = f"""
WITH stored AS ({_field_values_sql("")}), waiting AS ({_field_values_sql("batch_")}),
differing AS (
    SELECT year, game_id, list_sort(list(DISTINCT field)) AS fields
    FROM ((FROM stored EXCEPT FROM waiting) UNION ALL (FROM waiting EXCEPT FROM stored))
    GROUP BY ALL),
judged AS (
    SELECT year, game_id, fields,
        CASE
            WHEN old.game_id IS NULL THEN 'new'
            WHEN new.game_id IS NULL THEN 'gone'
            WHEN fields IS NULL THEN 'same'
            ELSE 'changed' END AS change
    FROM (SELECT DISTINCT year, game_id FROM games) AS old
        FULL JOIN batch_games AS new USING (year, game_id)
        LEFT JOIN differing USING (year, game_id))
SELECT year, game_id, change,
    list_select(['name', 'released', 'rating', 'ratings_count', 'added', 'playtime', 'metacritic',
        'genres', 'platforms'], if(change = 'changed', fields, [])) AS changed_fields
FROM judged WHERE game_id IS NOT NULL AND year IN (SELECT year FROM batch_games)
"""


def warehouse_staleness(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure each load year's staleness against the current catalog."""
    snapshot = Snapshot(spark, snapshot_dir)
    return warehouse.measure_staleness(snapshot["games"], snapshot["catalog_games"])


WAREHOUSE_STALENESS_SQL = f"""
WITH {SCOPE},
stored AS (
    SELECT year, game_id, max(added) AS added FROM games WHERE game_id IS NOT NULL GROUP BY ALL),
due AS (
    SELECT year(released) AS year, id AS game_id, added FROM in_scope WHERE released IS NOT NULL)
SELECT year, count(stored.game_id) AS stored_games,
    count(*) FILTER (game_id NOT IN (SELECT game_id FROM due)) AS gone,
    count(*) FILTER (due.game_id IS NULL AND game_id IN (SELECT game_id FROM due)) AS moved,
    count(*) FILTER (stored.game_id IS NULL) AS missing,
    coalesce(sum(due.added - stored.added), 0)::BIGINT AS added_since
FROM stored FULL JOIN due USING (year, game_id) GROUP BY ALL
"""


def check_page_shape(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate each raw file's structure and flag files that would fail their year's load."""
    return raw_zone.check_page_structure(Snapshot(spark, snapshot_dir).pages())


CHECK_PAGE_SHAPE_SQL = f"""
WITH {RECORDS}
SELECT file_path, year,
    CASE
        WHEN NOT ends_with(file_path, '.json') THEN 'ignored'
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN NOT json_exists(doc, '$.results') THEN 'no_results'
        WHEN json_type(doc, '$.results') <> 'ARRAY' THEN 'not_list'
        ELSE 'ok' END AS verdict,
    CASE verdict WHEN 'ok' THEN json_array_length(doc, '$.results')::BIGINT
        WHEN 'no_results' THEN 0 END AS records,
    verdict IN ('invalid_json', 'not_object', 'not_list') AS fails_year
FROM files
"""


def range_completeness(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check each landed date range for missing pages and skipped or duplicate games."""
    return raw_zone.range_completeness(Snapshot(spark, snapshot_dir).pages())


RANGE_COMPLETENESS_SQL = rf"""
WITH {RECORDS},
numbered AS (
    SELECT *,
        unnest(regexp_extract(file_path, '^(.*)_([0-9]{{3,9}})\.json$', ['range_path', 'page']))
    FROM readable),
ranges AS (
    SELECT range_path, coalesce(max(try_cast(doc ->> 'count' AS BIGINT)), 0) AS expected_records,
        list(page::BIGINT) AS found,
        flatten(list([try_cast(r ->> 'id' AS BIGINT) FOR r IN results])) AS ids
    FROM numbered WHERE page <> '' GROUP BY ALL)
SELECT range_path, expected_records, len(found) AS pages_found,
    [p FOR p IN generate_series(1, (expected_records + 39) // 40) IF NOT list_contains(found, p)]
        AS missing_pages,
    len(ids) AS records, len(list_distinct(ids)) AS distinct_games,
    len(missing_pages) = 0 AND distinct_games = expected_records AS complete
FROM ranges
"""


def raw_schema_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile the fields and JSON types of each year's raw records."""
    return raw_zone.detect_schema_drift(Snapshot(spark, snapshot_dir).pages())


RAW_SCHEMA_DRIFT_SQL = f"""
WITH {RECORDS},
members AS (
    SELECT year, in_year, unnest(json_keys(record)) AS field,
        lower(unnest(json_type(record, '$.*'))) AS kind
    FROM (SELECT year, record, count(*) OVER (PARTITION BY year) AS in_year FROM records))
SELECT year, field,
    CASE WHEN kind = 'varchar' THEN 'string'
        WHEN kind IN ('null', 'boolean', 'array', 'object') THEN kind
        ELSE 'number' END AS json_type,
    count(*) AS records, count(*) / max(in_year) AS share,
    field NOT IN ('id', 'name', 'released', 'rating', 'ratings_count', 'added', 'playtime',
        'metacritic', 'genres', 'platforms') AS unused
FROM members GROUP BY ALL
"""


def repeated_record_conflicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find games duplicated within a year and flag those whose retained record is outdated."""
    return raw_zone.find_record_conflicts(Snapshot(spark, snapshot_dir).pages())


REPEATED_RECORD_CONFLICTS_SQL = f"""
WITH {RECORDS},
versioned AS (
    SELECT *, (name, released, rating, ratings_count, added, playtime, metacritic) AS version
    FROM records WHERE game_id IS NOT NULL)
SELECT year, game_id, count(*) AS copies, count(DISTINCT version) AS versions,
    min(file_path) AS kept_path, last(file_path ORDER BY landed_at, file_path) AS newest_path,
    first(version ORDER BY file_path, pos)
        IS DISTINCT FROM last(version ORDER BY landed_at, file_path, pos) AS kept_is_outdated
FROM versioned GROUP BY ALL HAVING count(*) > 1
"""


def label_spellings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the name variants of each genre and platform id and flag the one its dimension uses."""
    return raw_zone.label_spellings(Snapshot(spark, snapshot_dir).pages())


LABEL_SPELLINGS_SQL = f"""
WITH {LABEL_OCCURRENCES},
placed AS (
    SELECT *, count(*) OVER label AS total,
        row_number() OVER (label ORDER BY file_path, pos, element) AS turn
    FROM sightings WHERE label_id IS NOT NULL
    WINDOW label AS (PARTITION BY year, dim_table, label_id))
SELECT year, dim_table, label_id, name, count(*) AS uses, count(*) / max(total) AS share,
    bool_or(turn = total) AS chosen
FROM placed GROUP BY ALL
"""


def reconcile_landed_pages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile the raw zone with the latest runs, marking pages as current, missing or stale."""
    snapshot = Snapshot(spark, snapshot_dir)
    return fetch_log.reconcile_pages(snapshot["fetch_log"], snapshot["raw_pages"])


RECONCILE_LANDED_PAGES_SQL = """
WITH newest AS (
    SELECT feed, year, last(run_id ORDER BY requested_at, run_id) AS run_id
    FROM fetch_log GROUP BY ALL),
expected AS (
    SELECT DISTINCT printf('year=%d/%s_games_%s_%s_%03d.json', year(range_start), feed,
        strftime(range_start, '%Y%m%d'), strftime(range_end, '%Y%m%d'), page) AS file_path
    FROM fetch_log JOIN newest USING (feed, year, run_id)
    WHERE kind = 'page' AND http_status = 200),
landed AS (SELECT * FROM raw_pages WHERE ends_with(file_path, '.json'))
SELECT file_path,
    CASE WHEN expected.file_path IS NULL THEN 'stale'
        WHEN landed.file_path IS NULL THEN 'missing' ELSE 'current' END AS state,
    landed_at
FROM expected FULL JOIN landed USING (file_path)
"""


def ingest_stats(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count requests, pages, records and ranges per extraction run."""
    return fetch_log.summarize_runs(Snapshot(spark, snapshot_dir)["fetch_log"])


INGEST_STATS_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM fetch_log),
marked AS (
    SELECT *, kind = 'page' AND http_status IN (200, 404) AS answered,
        kind = 'probe' AND http_status = 200 AND total_count > 0 AND NOT EXISTS (
            FROM attempts AS half
            WHERE half.kind = 'probe' AND half.run_id = whole.run_id
                AND half.range_start = whole.range_start AND half.range_end < whole.range_end
        ) AS planned
    FROM attempts AS whole)
SELECT run_id, count(*) FILTER (answered) AS requests,
    count(*) FILTER (answered AND http_status = 200) AS pages,
    coalesce(sum(results_count) FILTER (answered AND http_status = 200), 0)::BIGINT AS records,
    count(DISTINCT (range_start, range_end)) FILTER (answered) AS ranges_visited,
    count(DISTINCT (range_start, range_end)) FILTER (planned) AS ranges_planned
FROM marked GROUP BY ALL
"""


def request_outcomes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each logged request's attempt count, outcome and total backoff time."""
    return fetch_log.summarize_requests(Snapshot(spark, snapshot_dir)["fetch_log"])


REQUEST_OUTCOMES_SQL = f"""
SELECT run_id, kind, range_start, range_end, page, count(*) OVER request AS attempts,
    CASE
        WHEN http_status = 200 THEN 'ok'
        WHEN http_status = 404 AND kind = 'page' THEN 'range_end'
        WHEN {TRANSIENT_FAULT} THEN if(attempt >= 6, 'exhausted', 'open')
        ELSE 'failed' END AS outcome,
    attempt * (attempt - 1) AS waited_seconds, (sum(elapsed_ms) OVER request)::BIGINT AS elapsed_ms
FROM (SELECT DISTINCT * FROM fetch_log)
WINDOW request AS (PARTITION BY run_id, kind, range_start, range_end, page)
QUALIFY row_number() OVER (request ORDER BY attempt DESC, attempt_id DESC) = 1
"""
