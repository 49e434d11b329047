"""Load, merge and repair queries, each run on a copy of a snapshot's warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.frames import Tables, create_literal_df, run_concurrently, union_by_name
from ludolake.functions.arrays import coalesce_to_empty
from ludolake.operators.label_sets import collect_label_sets
from ludolake.plans import history, load, repair
from ludolake.queries.sandbox import (
    game_aggregates,
    union_dimensions,
    create_lake,
    passing_database,
    summarize_warehouse,
    union_yearly_tables,
)
from ludolake.queries.shared_sql import LOADED, RELEASE_DATE, SCOPE, yearly_counts_sql
from ludolake.schemas import (
    DIMENSIONS,
    GAMES,
    GENRES,
    LONG,
    STRING,
    YEARLY_TABLES,
    struct_of,
)
from ludolake.scope import TRACKED_YEARS, Scope
from ludolake.sources.snapshot import Snapshot
from ludolake.storage import metastore
from ludolake.storage.scratch import materialize


def _row_counts(tables: Tables, count_col: str) -> DataFrame:
    return (
        union_yearly_tables(tables)
        .groupBy("table_name", "year")
        .agg(F.count("*").alias(count_col))
    )


def _pivot_row_counts(*counts: DataFrame) -> DataFrame:
    count_cols = [df.columns[-1] for df in counts]
    totals = (F.sum(count_col).alias(count_col) for count_col in count_cols)
    return (
        union_by_name(counts)
        .groupBy("table_name", "year")
        .agg(*totals)
        .fillna(0, count_cols)
    )


def _merged_labels_sql(years: str) -> str:
    """Build the ``merged_labels`` CTE: both dimensions with the batch's ``years`` upserted."""
    return f"""
stored_labels(dim_table, label_id, name) AS (
    SELECT 'genres', * FROM genres UNION ALL SELECT 'platforms', * FROM platforms),
waiting_labels AS (
    SELECT DISTINCT * FROM batch_labels
    WHERE dim_table IN ('genres', 'platforms') AND year IN ({years})
    QUALIFY label_id IS NULL OR year = max(year) OVER (PARTITION BY dim_table, label_id)),
merged_labels AS (
    SELECT dim_table, label_id, if(w.year IS NULL, s.name, w.name) AS name,
        CASE
            WHEN s.dim_table IS NULL THEN 'inserted'
            WHEN w.year IS NOT NULL AND w.name IS DISTINCT FROM s.name THEN 'updated'
            ELSE 'unchanged' END AS action
    FROM stored_labels AS s FULL JOIN waiting_labels AS w USING (dim_table, label_id))
"""


def load_year(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load every year in the batch and summarize the warehouse by year and by label."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = create_lake(spark, snapshot.warehouse()).warehouse
    load.load_years(snapshot.batch(), warehouse, snapshot.batch_years())
    return summarize_warehouse(warehouse.read())


LOAD_YEAR_SQL = f"""
WITH {LOADED}, {_merged_labels_sql("SELECT year FROM batch_games")}
SELECT table_name, year, NULL::BIGINT AS label_id, NULL::VARCHAR AS name, row_count,
    (SELECT sum(added)::BIGINT FROM loaded_games WHERE table_name = 'games' AND year = counts.year)
        AS total_added
FROM ({yearly_counts_sql("loaded_")}) AS counts
UNION ALL
SELECT dim_table, NULL, label_id, name, count(*), NULL FROM merged_labels GROUP BY ALL
"""


def load_year_restart(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Simulate recovery: stop a load after the games table, restart it, then rerun it."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = create_lake(spark, snapshot.warehouse(YEARLY_TABLES)).warehouse
    batch = snapshot.batch()
    years = snapshot.batch_years()

    def count_rows(count_col: str) -> DataFrame:
        return _row_counts(warehouse.read(YEARLY_TABLES), count_col)

    before = materialize(count_rows("rows_before"))
    warehouse["games"].overwrite(batch["games"], years)
    at_stop = materialize(count_rows("rows_at_stop"))
    load.replace_years(batch, warehouse, years)
    after_restart = materialize(count_rows("rows_after_restart"))
    load.replace_years(batch, warehouse, years)
    return _pivot_row_counts(
        before, at_stop, after_restart, count_rows("rows_after_rerun")
    )


LOAD_YEAR_RESTART_SQL = f"""
WITH {LOADED},
counts AS (
    SELECT table_name, year, coalesce(old.row_count, 0) AS old_rows,
        coalesce(new.row_count, 0) AS new_rows
    FROM ({yearly_counts_sql()}) AS old FULL JOIN ({yearly_counts_sql("loaded_")}) AS new
        USING (table_name, year))
SELECT table_name, year, old_rows AS rows_before,
    if(table_name = 'games', new_rows, old_rows) AS rows_at_stop,
    new_rows AS rows_after_restart, new_rows AS rows_after_rerun
FROM counts
"""


def load_parquet(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the batch games into one metastore table per mode: append, truncate and create."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = create_lake(spark)

    def load_with_mode(mode: str) -> DataFrame:
        table = lake.table(replace(GAMES, name=mode))
        name = f"{database}.games_{mode}"
        if mode != "create":
            table.append(snapshot["games"])
        load.load_parquet(
            snapshot.path("batch_games"), table, truncate=mode == "truncate"
        )
        metastore.register_table(table, name)
        return spark.table(name).withColumn("mode", F.lit(mode))

    with passing_database(spark) as database:
        loaded = run_concurrently(
            spark, load_with_mode, ["append", "truncate", "create"]
        )
        return materialize(
            union_by_name(loaded).groupBy("mode", "year").agg(*game_aggregates())
        )


LOAD_PARQUET_SQL = """
SELECT mode, year, count(*) AS row_count, count(DISTINCT game_id) AS distinct_games,
    sum(added)::BIGINT AS total_added
FROM (
    SELECT *, 'append' AS mode FROM games
    UNION ALL SELECT *, unnest(['append', 'truncate', 'create']) FROM batch_games)
GROUP BY ALL
"""


def delete_year(spark: SparkSession, snapshot_dir: str, year: int = 2020) -> DataFrame:
    """Delete a year from the games and bridge tables, and count rows per year before and after."""
    existing = Snapshot(spark, snapshot_dir).warehouse(YEARLY_TABLES)
    warehouse = create_lake(spark, existing).warehouse
    load.delete_year(warehouse, year)
    after = _row_counts(warehouse.read(YEARLY_TABLES), "rows_after")
    return _pivot_row_counts(_row_counts(existing, "rows_before"), after)


DELETE_YEAR_SQL = f"""
SELECT table_name, year, row_count AS rows_before, if(year = 2020, 0, row_count) AS rows_after
FROM ({yearly_counts_sql()})
"""


def replace_year(
    spark: SparkSession, snapshot_dir: str, also: tuple[int, ...] = (2023,)
) -> DataFrame:
    """Overwrite the batch's year partitions and return the games table.

    Years in ``also`` are overwritten too, even if the batch has no rows for them.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    games = create_lake(spark, snapshot.warehouse([GAMES])).warehouse["games"]
    games.overwrite(snapshot["batch_games"], {*snapshot.batch_years(), *also})
    return games.read()


REPLACE_YEAR_SQL = """
SELECT * FROM games WHERE year <> 2023 AND year NOT IN (SELECT year FROM batch_games)
UNION ALL SELECT * FROM batch_games
"""


def create_dimension(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Create both dimensions from all labels in the batch, as an initial load would."""
    batch = Snapshot(spark, snapshot_dir).batch()
    warehouse = create_lake(spark).warehouse
    names = [spec.name for spec in DIMENSIONS]
    run_concurrently(
        spark, lambda name: load.create_dimension(batch[name], warehouse[name]), names
    )
    return union_dimensions(warehouse.read(DIMENSIONS))


CREATE_DIMENSION_SQL = """
SELECT DISTINCT dim_table, label_id, name FROM batch_labels
WHERE dim_table IN ('genres', 'platforms')
"""


def upsert_dimension(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert batch labels into both dimensions and mark rows as inserted, updated or unchanged."""
    snapshot = Snapshot(spark, snapshot_dir)
    existing = snapshot.warehouse(DIMENSIONS)
    warehouse = create_lake(spark, existing).warehouse
    load.upsert_dimensions(snapshot.batch(), warehouse)

    before = union_dimensions(existing)
    after = union_dimensions(warehouse.read(DIMENSIONS))
    existing_keys = before.groupBy("dim_table", "label_id").agg(
        F.lit("updated").alias("action")
    )
    changed = after.exceptAll(before).join(
        existing_keys, ["dim_table", "label_id"], "left"
    )
    unchanged = after.intersectAll(before).withColumn("action", F.lit("unchanged"))
    return unchanged.unionByName(changed.fillna({"action": "inserted"}))


UPSERT_DIMENSION_SQL = f"""
WITH {_merged_labels_sql("SELECT year FROM batch_labels")} SELECT * FROM merged_labels
"""


def upsert_wide_dimension(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the batch into a genre dimension extended with ``last_year`` and ``games_count``."""
    snapshot = Snapshot(spark, snapshot_dir)
    wide_spec = replace(
        GENRES, schema=struct_of(*GENRES.schema, last_year=LONG, games_count=LONG)
    )
    genres = create_lake(spark).table(wide_spec)
    batch = snapshot.batch()
    genres.append(snapshot["genres"].to(wide_spec.schema))

    join_keys = ["genre_id", "year"]
    pairs = batch["game_genre"].dropna()
    counts = pairs.groupBy(join_keys).agg(
        F.count_distinct("game_id").alias("games_count")
    )
    source = (
        batch["genres"]
        .join(counts, join_keys, "left")
        .withColumn("last_year", F.col("year"))
    )
    load.upsert_dimension(source, genres)
    return genres.read()


UPSERT_WIDE_DIMENSION_SQL = """
WITH waiting AS (
    SELECT DISTINCT label_id AS genre_id, name, year FROM batch_labels WHERE dim_table = 'genres'
    QUALIFY label_id IS NULL OR year = max(year) OVER (PARTITION BY label_id)),
counts AS (
    SELECT genre_id, year, count(DISTINCT game_id) AS games_count
    FROM batch_game_genre WHERE game_id IS NOT NULL GROUP BY ALL),
source AS (SELECT * FROM waiting LEFT JOIN counts USING (genre_id, year))
SELECT genre_id, if(year IS NULL, genres.name, source.name) AS name, year AS last_year, games_count
FROM genres FULL JOIN source USING (genre_id)
"""


def upsert_games(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the batch games by ID and return every game with its merge action."""
    snapshot = Snapshot(spark, snapshot_dir)
    games = create_lake(spark).table(
        replace(GAMES, schema=struct_of(*GAMES.schema, action=STRING))
    )
    games.append(snapshot["games"].withColumn("action", F.lit("kept")))
    load.upsert_games(snapshot["batch_games"], games)
    return games.read()


UPSERT_GAMES_SQL = """
WITH source AS (SELECT * FROM batch_games QUALIFY year = max(year) OVER (PARTITION BY game_id))
SELECT source.*, 'updated' AS action FROM source JOIN games USING (game_id)
UNION ALL SELECT *, 'inserted' FROM source ANTI JOIN games USING (game_id)
UNION ALL SELECT *, 'kept' FROM games ANTI JOIN source USING (game_id)
"""


def resolve_cross_year_games(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate games across years and return each one's latest row, labels and dropped count."""
    existing = Snapshot(spark, snapshot_dir).warehouse()
    warehouse = create_lake(spark).warehouse
    repair.keep_latest_year(existing, warehouse)

    deduplicated = warehouse.read(YEARLY_TABLES)
    drop_counts = (
        existing["games"]
        .groupBy("game_id")
        .agg((F.count("*") - 1).alias("dropped_rows"))
    )
    return (
        deduplicated["games"]
        .select("game_id", "year", "added")
        .join(drop_counts, "game_id")
        .join(
            collect_label_sets(deduplicated["game_genre"], "genre_id"),
            "game_id",
            "left",
        )
        .join(
            collect_label_sets(deduplicated["game_platform"], "platform_id"),
            "game_id",
            "left",
        )
        .withColumns(
            {name: coalesce_to_empty(name) for name in ("genre_ids", "platform_ids")}
        )
    )


RESOLVE_CROSS_YEAR_GAMES_SQL = """
WITH kept AS (
    SELECT game_id, year, added, count(*) OVER (PARTITION BY game_id) - 1 AS dropped_rows
    FROM games WHERE game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY year DESC, added DESC NULLS LAST) = 1),
genre_lists AS (
    SELECT game_id, year, list_sort(list_distinct(list(genre_id))) AS genre_ids
    FROM game_genre GROUP BY ALL),
platform_lists AS (
    SELECT game_id, year, list_sort(list_distinct(list(platform_id))) AS platform_ids
    FROM game_platform GROUP BY ALL)
SELECT kept.*, coalesce(genre_ids, []) AS genre_ids, coalesce(platform_ids, []) AS platform_ids
FROM kept LEFT JOIN genre_lists USING (game_id, year) LEFT JOIN platform_lists USING (game_id, year)
"""


def game_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the SCD Type 2 game history over three loads: warehouse, batch and catalog."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = create_lake(spark, snapshot.warehouse([GAMES]))
    games = lake.warehouse["games"]
    history_table = lake.table(history.GAME_HISTORY)
    history.update_game_history(games.read(), history_table, 1)

    games.overwrite(snapshot["batch_games"], snapshot.batch_years())
    history.update_game_history(games.read(), history_table, 2)

    key_cols = {"game_id": F.col("id"), "year": F.year("released")}
    games.overwrite(
        Scope().select(snapshot["catalog_games"]).withColumns(key_cols), TRACKED_YEARS
    )
    history.update_game_history(games.read(), history_table, 3)
    return history_table.read().drop("ended_by")


GAME_HISTORY_SQL = f"""
WITH {LOADED}, {SCOPE},
loads AS (
    SELECT 1 AS turn, * FROM games
    UNION ALL SELECT 2, * FROM loaded_games
    UNION ALL SELECT 3, * FROM loaded_games WHERE year NOT BETWEEN 2020 AND 2025
    UNION ALL
    SELECT 3, id, name, released::VARCHAR, rating, ratings_count, added, playtime, metacritic, year
    FROM tracked),
states AS (
    SELECT * FROM loads WHERE game_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY turn, game_id
        ORDER BY year DESC, added DESC, ratings_count DESC, rating DESC, playtime DESC,
            metacritic DESC, released DESC, name DESC)),
stretches AS (
    SELECT *, turn - row_number() OVER (PARTITION BY {", ".join(GAMES.schema.names)} ORDER BY turn)
        AS stretch
    FROM states)
SELECT game_id, min(turn)::BIGINT AS valid_from, nullif(max(turn) + 1, 4)::BIGINT AS valid_to,
    {", ".join(GAMES.schema.names[1:])}
FROM stretches GROUP BY stretch, {", ".join(GAMES.schema.names)}
"""


def publish_staging_views(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count rows and nulls in the staging views from another session, before and after a load."""
    snapshot = Snapshot(spark, snapshot_dir)
    reader_session = spark.newSession()
    warehouse = create_lake(spark, snapshot.warehouse()).warehouse

    def profile_view(view: str, phase: str) -> DataFrame:
        df = reader_session.sql(f"SELECT * FROM {database}.{view}")
        total = F.count("*")
        null_counts = ((total - F.count(name)).alias(name) for name in df.columns)
        counts = df.agg(
            F.lit(view).alias("view_name"), total.alias(f"rows_{phase}"), *null_counts
        )
        return counts.unpivot(
            counts.columns[:2], df.columns, "column_name", f"nulls_{phase}"
        )

    def collect_profiles(phase: str) -> DataFrame:
        profiles = union_by_name(
            profile_view(f"stg_{name}", phase) for name in warehouse.tables
        )
        return create_literal_df(spark, profiles.collect(), profiles.schema)

    with passing_database(spark) as database:
        metastore.publish_staging_views(warehouse, database)
        before = collect_profiles("before")
        load.replace_years(snapshot.batch(), warehouse, snapshot.batch_years())
        joined = before.join(collect_profiles("after"), ["view_name", "column_name"])
    count_cols = ("rows_before", "rows_after", "nulls_before", "nulls_after")
    return joined.select("view_name", "column_name", *count_cols)


def _view_profile_sql(table: str, columns: dict[str, str]) -> str:
    after = table if table in ("genres", "platforms") else f"loaded_{table}"
    return " UNION ALL ".join(
        f"""
SELECT 'stg_{table}' AS view_name, '{column}' AS column_name,
    (SELECT count(*) FROM {table}) AS rows_before, (SELECT count(*) FROM {after}) AS rows_after,
    (SELECT count(*) FROM {table} WHERE {expr} IS NULL) AS nulls_before,
    (SELECT count(*) FROM {after} WHERE {expr} IS NULL) AS nulls_after"""
        for column, expr in columns.items()
    )


_VIEW_COLUMNS = {
    "games": {
        **{
            name: name
            for name in GAMES.schema.names
            if name not in ("released", "year")
        },
        "released_date": RELEASE_DATE,
    },
    "genres": {"genre_id": "genre_id", "genre_name": "name"},
    "platforms": {"platform_id": "platform_id", "platform_name": "name"},
    "game_genre": {"game_id": "game_id", "genre_id": "genre_id"},
    "game_platform": {"game_id": "game_id", "platform_id": "platform_id"},
}

PUBLISH_STAGING_VIEWS_SQL = f"""
WITH {LOADED} {" UNION ALL ".join(_view_profile_sql(*view) for view in _VIEW_COLUMNS.items())}
"""
