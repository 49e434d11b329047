"""Queries that run each stream over all of a snapshot's files and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludolake.queries.sandbox import game_aggregates, union_dimensions, create_lake
from ludolake.queries.shared_sql import (
    LOADED,
    RECORDS,
    LABEL_OCCURRENCES,
    TRANSIENT_FAULT,
)
from ludolake.schemas import GAMES
from ludolake.sources.snapshot import Snapshot
from ludolake.storage.lake import Lake
from ludolake.streaming import fetch_log, pages, reload
from ludolake.streaming.runner import StreamRun

StreamStarter = Callable[[DataFrame, Lake, StreamRun], StreamingQuery]


def _run_stream_to_completion(
    start_stream: StreamStarter, source: DataFrame, lake: Lake | None = None
) -> Lake:
    lake = lake or create_lake(source.sparkSession)
    start_stream(source, lake, StreamRun(f"{lake.root}/checkpoint")).awaitTermination()
    return lake


def stream_pages_to_games(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Incrementally update the yearly games table from a stream of pages."""
    lake = _run_stream_to_completion(
        pages.follow_games, Snapshot(spark, snapshot_dir).stream("raw_pages")
    )
    return lake.change_log(pages.LIVE_GAMES).read()


STREAM_PAGES_TO_GAMES_SQL = f"""
WITH {RECORDS}
SELECT year, game_id, file_path, name, released, rating, added, count(*) OVER game AS copies
FROM records WINDOW game AS (PARTITION BY year, game_id)
QUALIFY row_number() OVER (game ORDER BY file_path, pos) = 1
"""


def stream_dimension_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert both dimensions from a stream of pages, keeping the latest name by ``landed_at``."""
    lake = _run_stream_to_completion(
        pages.follow_dimensions, Snapshot(spark, snapshot_dir).stream("raw_pages")
    )
    dimensions = {
        name: lake.table(spec).read() for name, spec in pages.LIVE_DIMENSIONS.items()
    }
    labels_df = union_dimensions(dimensions)
    return labels_df.select(
        "dim_table", "label_id", "name", "first_seen_at", "last_seen_at"
    )


STREAM_DIMENSION_UPSERT_SQL = f"""
WITH {LABEL_OCCURRENCES}
SELECT dim_table, label_id, last(name ORDER BY landed_at, file_path, pos, element) AS name,
    min(landed_at) AS first_seen_at, max(landed_at) AS last_seen_at
FROM sightings WHERE label_id IS NOT NULL GROUP BY ALL
"""


def stream_genre_platform_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count distinct games per genre and major platform from a stream of pages."""
    source = Snapshot(spark, snapshot_dir).stream("raw_pages")
    lake = _run_stream_to_completion(pages.follow_genre_platform_counts, source)
    return lake.table(pages.LIVE_GENRE_PLATFORM_COUNTS).read().drop("batch_id")


STREAM_GENRE_PLATFORM_COUNTS_SQL = f"""
WITH {LABEL_OCCURRENCES},
known AS (SELECT DISTINCT game_id, dim_table, label_id FROM sightings WHERE label_id IS NOT NULL)
SELECT g.label_id AS genre_id, p.label_id AS platform_id, count(*) AS games_count
FROM known AS g JOIN known AS p USING (game_id)
WHERE g.dim_table = 'genres' AND p.dim_table = 'platforms' AND p.label_id IN (4, 7, 187, 186)
GROUP BY ALL
"""


def stream_year_reload(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reload year partitions from a stream of ``batch_games`` and summarize games by year."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = create_lake(spark, snapshot.warehouse([GAMES]))
    _run_stream_to_completion(
        reload.follow_year_reloads, snapshot.stream("batch_games"), lake
    )
    reloaded_years = {
        year for _, year in reload.arrivals_table(lake, "games").partitions()
    }
    totals_df = lake.warehouse["games"].read().groupBy("year").agg(*game_aggregates())
    return totals_df.withColumn("reloaded", F.col("year").isin(reloaded_years))


STREAM_YEAR_RELOAD_SQL = f"""
WITH {LOADED}
SELECT year, count(*) AS row_count, count(DISTINCT game_id) AS distinct_games,
    sum(added)::BIGINT AS total_added, year IN (SELECT year FROM batch_games) AS reloaded
FROM loaded_games GROUP BY year
"""


def stream_fetch_health(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate API errors and latency per feed in five-minute tumbling windows."""
    lake = _run_stream_to_completion(
        fetch_log.follow_health, Snapshot(spark, snapshot_dir).stream("fetch_log")
    )
    return lake.table(fetch_log.FETCH_HEALTH).read().drop("month")


STREAM_FETCH_HEALTH_SQL = f"""
SELECT feed, time_bucket(INTERVAL 5 MINUTE, requested_at) AS window_start, count(*) AS attempts,
    count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (http_status = 200) AS successes,
    count(*) FILTER {TRANSIENT_FAULT} AS transient_faults, avg(elapsed_ms) AS avg_elapsed_ms
FROM (SELECT DISTINCT * FROM fetch_log) GROUP BY ALL
"""


def stream_outage_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sessionize transient API errors into outages per feed, with their start and end times."""
    lake = _run_stream_to_completion(
        fetch_log.follow_outages, Snapshot(spark, snapshot_dir).stream("fetch_log")
    )
    return lake.table(fetch_log.OUTAGES).read().drop("month")


STREAM_OUTAGE_SESSIONS_SQL = f"""
WITH faults AS (SELECT DISTINCT * FROM fetch_log WHERE {TRANSIENT_FAULT}),
spaced AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY feed ORDER BY requested_at) AS gap
    FROM faults),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 60 SECOND) OVER (PARTITION BY feed ORDER BY requested_at)
            AS outage
    FROM spaced)
SELECT feed, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS faults,
    max(attempt) AS max_attempt
FROM numbered GROUP BY feed, outage
"""


def stream_range_progress(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Track pages fetched against pages needed for each run and date range."""
    source = Snapshot(spark, snapshot_dir).stream("fetch_log")
    lake = _run_stream_to_completion(fetch_log.follow_range_progress, source)
    return lake.table(fetch_log.RANGE_PROGRESS).read().drop("year")


STREAM_RANGE_PROGRESS_SQL = """
SELECT run_id, range_start, range_end, count(DISTINCT page) FILTER (ok) AS pages_fetched,
    coalesce(sum(results_count) FILTER (ok), 0)::BIGINT AS records,
    ceil(max(total_count) FILTER (ok) / 40)::BIGINT AS pages_needed,
    CASE WHEN pages_fetched >= pages_needed THEN 'complete'
        WHEN bool_or(http_status = 404) THEN 'cut_short' ELSE 'open' END AS state,
    max(requested_at) AS last_request_at
FROM (SELECT DISTINCT *, http_status = 200 AS ok FROM fetch_log WHERE kind = 'page')
GROUP BY run_id, range_start, range_end
"""
