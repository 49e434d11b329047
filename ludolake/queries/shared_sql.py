"""Common table expressions (CTEs) and SQL fragments shared by several queries."""

RELEASE_DATE = """CASE
    WHEN regexp_full_match(released, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND released NOT LIKE '0000%'
    THEN try_cast(released AS DATE) END"""

TRANSIENT_FAULT = """(http_status IN (502, 503, 504)
    OR http_status IS NULL AND net_error IN ('timeout', 'connection'))"""

DATED_GAMES = f"dated_games AS (SELECT *, {RELEASE_DATE} AS released_date FROM games)"

# Defines scoped (the catalog with platform and store flags), in_scope, and tracked (2020 to 2025).
SCOPE = """
scoped AS (
    SELECT *,
        coalesce(list_has_any([p.platform.id FOR p IN platforms], [4, 7, 187, 186]), false)
            AS on_platform,
        coalesce(list_has_any([s.store.id FOR s IN stores], [1, 6, 3, 2, 11]), false) AS in_store
    FROM catalog_games),
in_scope AS (SELECT * FROM scoped WHERE on_platform AND in_store),
tracked AS (
    SELECT *, year(released) AS year FROM in_scope WHERE year(released) BETWEEN 2020 AND 2025)
"""

# Requires WITH RECURSIVE. Adds plan (date ranges for two caps) and paged (games paged at cap 9000).
PLAN = f"""{SCOPE},
daily AS (SELECT released, count(*) AS games FROM tracked GROUP BY ALL),
halved AS (
    SELECT unnest([9000, 200])::BIGINT AS cap, make_date(y, 1, 1) AS range_start,
        make_date(y, 12, 31) AS range_end, 0::BIGINT AS depth
    FROM range(2020, 2026) AS years(y)
    UNION ALL
    SELECT cap, unnest([range_start, middle + 1]), unnest([middle, range_end]), depth + 1
    FROM (SELECT *, range_start + ((range_end - range_start) // 2)::INT AS middle FROM halved)
    WHERE range_start < range_end
        AND cap < (SELECT sum(games) FROM daily WHERE released BETWEEN range_start AND range_end)),
plan AS (
    SELECT halved.*, sum(games)::BIGINT AS games_count,
        ceil(sum(games) / 40)::BIGINT AS pages_needed
    FROM halved JOIN daily ON released BETWEEN range_start AND range_end
    GROUP BY ALL HAVING games_count <= cap OR range_start = range_end),
paged AS (
    SELECT plan.*, year, id,
        row_number() OVER (PARTITION BY range_start ORDER BY released DESC, id) AS position,
        (position + 39) // 40 AS page
    FROM plan JOIN tracked ON released BETWEEN range_start AND range_end
    WHERE cap = 9000)
"""

# Defines files (with each body parsed as doc), readable (the valid pages) and records.
RECORDS = """
files AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM raw_pages),
readable AS (
    SELECT file_path, year, landed_at, doc, json_extract(doc, '$.results[*]') AS results
    FROM files
    WHERE ends_with(file_path, '.json') AND json_type(doc, '$.results') = 'ARRAY'),
elements AS (
    SELECT file_path, year, landed_at,
        unnest(range(len(results))) AS pos, unnest(results) AS record
    FROM readable),
records AS (
    SELECT *,
        try_cast(record ->> 'id' AS BIGINT) AS game_id,
        record ->> 'name' AS name,
        record ->> 'released' AS released,
        try_cast(record ->> 'rating' AS DOUBLE) AS rating,
        try_cast(record ->> 'ratings_count' AS BIGINT) AS ratings_count,
        try_cast(record ->> 'added' AS BIGINT) AS added,
        try_cast(record ->> 'playtime' AS BIGINT) AS playtime,
        try_cast(record ->> 'metacritic' AS DOUBLE) AS metacritic,
        [{id: try_cast(g ->> 'id' AS BIGINT), name: g ->> 'name'}
            FOR g IN json_extract(record, '$.genres[*]')] AS genre_labels,
        [{id: try_cast(p ->> '$.platform.id' AS BIGINT), name: p ->> '$.platform.name'}
            FOR p IN json_extract(record, '$.platforms[*]')] AS platform_labels
    FROM elements
    WHERE json_type(record) = 'OBJECT')
"""

# Adds the sightings CTE: one row per genre or platform of each record.
LABEL_OCCURRENCES = f"""{RECORDS},
label_lists AS (
    SELECT *, unnest(['genres', 'platforms']) AS dim_table,
        unnest([genre_labels, platform_labels]) AS items
    FROM records),
sightings AS (
    SELECT year, landed_at, file_path, pos, game_id, dim_table, len(items) AS size,
        unnest(range(len(items))) AS element,
        unnest([item.id FOR item IN items]) AS label_id,
        unnest([item.name FOR item IN items]) AS name
    FROM label_lists)
"""

# Defines genre_pairs and platform_pairs: distinct pairs across all years, excluding null ids.
PAIRS = """
genre_pairs AS (
    SELECT DISTINCT game_id, genre_id FROM game_genre
    WHERE game_id IS NOT NULL AND genre_id IS NOT NULL),
platform_pairs AS (
    SELECT DISTINCT game_id, platform_id FROM game_platform
    WHERE game_id IS NOT NULL AND platform_id IS NOT NULL)
"""

YEARLY_GENRE_PAIRS = """
pairs AS (SELECT DISTINCT * FROM game_genre WHERE game_id IS NOT NULL AND genre_id IS NOT NULL)
"""

# Defines loaded_games, loaded_game_genre and loaded_game_platform: the tables after a load.
LOADED = ",".join(
    f"""
loaded_{name} AS (
    SELECT * FROM {name} WHERE year NOT IN (SELECT year FROM batch_games)
    UNION ALL
    SELECT * FROM batch_{name} WHERE year IN (SELECT year FROM batch_games))"""
    for name in ("games", "game_genre", "game_platform")
)


def yearly_counts_sql(prefix: str = "") -> str:
    """Return SQL that counts rows per year in the games table and both bridge tables."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, year, count(*) AS row_count "
        f"FROM {prefix}{name} GROUP BY ALL"
        for name in ("games", "game_genre", "game_platform")
    )


def rounded_mean_sql(column: str) -> str:
    """Return SQL for the mean to two decimals, using DECIMAL to match Spark's HALF_UP rounding."""
    return f"round(avg({column})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"
