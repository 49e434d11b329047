"""Queries that plan and run extractions, using a snapshot's catalog table in place of the API."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.frames import get_partition_values
from ludolake.functions.dates import bisect_date_range
from ludolake.functions.numbers import ceil_div, floor_div
from ludolake.operators import date_ranges, paging
from ludolake.operators.date_ranges import RANGE_COLUMNS
from ludolake.plans import extract, raw_zone
from ludolake.quality.raw_zone import build_page_inventory, summarize_versions
from ludolake.queries.sandbox import create_lake
from ludolake.queries.shared_sql import PLAN, RECORDS, SCOPE
from ludolake.scope import PAGE_SIZE, RANGE_CAP, TRACKED_YEARS
from ludolake.sources.page_json import read_records
from ludolake.sources.snapshot import Snapshot
from ludolake.sources.table_catalog import TableCatalog
from ludolake.storage.scratch import materialize

TRACKED_SPANS = date_ranges.calendar_years(TRACKED_YEARS)


def _catalog(spark: SparkSession, snapshot_dir: str) -> TableCatalog:
    return TableCatalog(Snapshot(spark, snapshot_dir)["catalog_games"])


def _plan_tracked_ranges(catalog: TableCatalog) -> DataFrame:
    return catalog.plan(date_ranges.create_ranges_df(catalog.spark, TRACKED_SPANS))


def catalog_filter(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return games from the tracked years that are on a major platform and in a major store."""
    in_tracked_years = F.col("released").between(
        TRACKED_SPANS[0][0], TRACKED_SPANS[-1][1]
    )
    return (
        _catalog(spark, snapshot_dir)
        .games.filter(in_tracked_years)
        .select(
            F.col("id").alias("game_id"),
            "name",
            "released",
            F.col("platforms.platform.id").alias("platform_ids"),
            F.col("stores.store.id").alias("store_ids"),
        )
    )


CATALOG_FILTER_SQL = f"""
WITH {SCOPE}
SELECT id AS game_id, name, released, [p.platform.id FOR p IN platforms] AS platform_ids,
    [s.store.id FOR s IN stores] AS store_ids
FROM tracked
"""


def range_count(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Recount the games in each previously probed date range against the current catalog."""
    probes = Snapshot(spark, snapshot_dir)["fetch_log"].filter(F.col("kind") == "probe")
    game_count = F.col("games_count")
    return (
        _catalog(spark, snapshot_dir)
        .count(probes.select(*RANGE_COLUMNS).distinct())
        .withColumns(
            {
                "pages_needed": ceil_div(game_count, PAGE_SIZE),
                "over_cap": game_count > RANGE_CAP,
            }
        )
    )


RANGE_COUNT_SQL = f"""
WITH {SCOPE},
probed AS (SELECT DISTINCT range_start, range_end FROM fetch_log WHERE kind = 'probe')
SELECT range_start, range_end, count(id) AS games_count,
    ceil(count(id) / 40)::BIGINT AS pages_needed, count(id) > 9000 AS over_cap
FROM probed LEFT JOIN in_scope ON released BETWEEN range_start AND range_end GROUP BY ALL
"""


def split_date_range(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Bisect each date range in the fetch log, flagging ranges that cannot be split."""
    ranges = (
        Snapshot(spark, snapshot_dir)["fetch_log"].select(*RANGE_COLUMNS).distinct()
    )
    start, end = map(F.col, RANGE_COLUMNS)
    left, right = bisect_date_range(start, end)
    return ranges.select(
        *RANGE_COLUMNS,
        F.when(start < end, "split").otherwise("refused").alias("status"),
        F.when(start < end, left.range_end).alias("left_end"),
        F.when(start < end, right.range_start).alias("right_start"),
    )


SPLIT_DATE_RANGE_SQL = """
SELECT DISTINCT range_start, range_end, if(range_start < range_end, 'split', 'refused') AS status,
    if(status = 'split', range_start + ((range_end - range_start) // 2)::INT, NULL) AS left_end,
    left_end + 1 AS right_start
FROM fetch_log
"""


def bounded_date_ranges(
    spark: SparkSession, snapshot_dir: str, caps: tuple[int, ...] = (RANGE_CAP, 200)
) -> DataFrame:
    """Recursively bisect the tracked years into date ranges for each size limit in ``caps``."""
    daily_counts = date_ranges.count_by_day(
        _catalog(spark, snapshot_dir).games, "released"
    )
    tree = date_ranges.build_bisection_tree(
        date_ranges.create_ranges_df(spark, TRACKED_SPANS), daily_counts
    )
    tree_per_cap = tree.withColumn(
        "cap", F.explode(F.lit(list(caps)).cast("array<bigint>"))
    )
    cap = F.col("cap")
    game_count = F.col("games_count")
    plan = materialize(date_ranges.select_ranges_within_cap(tree_per_cap, cap))
    extract.warn_of_oversized_days(plan, cap)
    return plan.select(
        cap,
        *RANGE_COLUMNS,
        "depth",
        game_count,
        ceil_div(game_count, PAGE_SIZE).alias("pages_needed"),
        (game_count > cap).alias("oversized"),
    )


BOUNDED_DATE_RANGES_SQL = f"""
WITH RECURSIVE {PLAN} SELECT *, games_count > cap AS oversized FROM plan
"""


def paginate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the date range, page and position each in-scope game would have in an extraction."""
    catalog = _catalog(spark, snapshot_dir)
    paged = paging.paginate(
        catalog.games, materialize(_plan_tracked_ranges(catalog)), PAGE_SIZE
    )
    return paged.select(
        F.col("id").alias("game_id"), *RANGE_COLUMNS, "page", "position"
    )


PAGINATE_SQL = f"""
WITH RECURSIVE {PLAN} SELECT id AS game_id, range_start, range_end, page, position FROM paged
"""


def page_budget(
    spark: SparkSession,
    snapshot_dir: str,
    limits: tuple[int | None, ...] = (0, 3, 250, None),
) -> DataFrame:
    """Count the pages and records each page limit in ``limits`` allows per tracked date range."""
    catalog = _catalog(spark, snapshot_dir)
    plan = materialize(_plan_tracked_ranges(catalog))
    runs = plan.withColumn(
        "max_pages", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    budget = paging.allocate_page_limit(
        runs, F.col("max_pages"), PAGE_SIZE, ["max_pages", "year"]
    )
    last_position = F.least("games_count", F.col("pages_allowed") * PAGE_SIZE)
    cutoffs = budget.withColumn("position", last_position)
    join_keys = [*RANGE_COLUMNS, "position"]
    games = paging.paginate(catalog.games, plan.select(*RANGE_COLUMNS), PAGE_SIZE)
    return cutoffs.join(
        games.join(cutoffs, join_keys, "left_semi"), join_keys, "left"
    ).select(
        "max_pages",
        *RANGE_COLUMNS,
        "pages_planned",
        F.col("pages_allowed").alias("pages_fetched"),
        F.col("position").alias("records_fetched"),
        F.col("id").alias("last_game_id"),
    )


PAGE_BUDGET_SQL = f"""
WITH RECURSIVE {PLAN},
in_turn AS (
    SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY range_start, page) AS turn FROM paged),
runs AS (SELECT *, unnest([0, 3, 250, NULL])::BIGINT AS max_pages FROM in_turn),
judged AS (SELECT *, coalesce(turn <= max_pages, true) AS fetched FROM runs)
SELECT max_pages, range_start, range_end, pages_needed AS pages_planned,
    count(DISTINCT page) FILTER (fetched) AS pages_fetched,
    count(*) FILTER (fetched) AS records_fetched,
    arg_max(id, position) FILTER (fetched) AS last_game_id
FROM judged GROUP BY ALL
"""


def extract_year(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Extract the tracked years into a raw zone and return an inventory of the stored pages."""
    raw = create_lake(spark).raw
    extract.extract_spans(_catalog(spark, snapshot_dir), raw, TRACKED_SPANS)
    return build_page_inventory(raw.read())


EXTRACT_YEAR_SQL = f"""
WITH RECURSIVE {PLAN}
SELECT year,
    printf('games_%s_%s_%03d.json', strftime(range_start, '%Y%m%d'), strftime(range_end, '%Y%m%d'),
        page) AS page_name,
    games_count AS range_count, page < pages_needed AS has_next,
    list(id ORDER BY position) AS game_ids
FROM paged GROUP BY ALL
"""


def extract_year_restart(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Simulate recovery: stop each year's extraction after half of its pages, then resume it."""
    catalog = _catalog(spark, snapshot_dir)
    raw = create_lake(spark).raw

    def summarize_raw_zone() -> DataFrame:
        records = read_records(raw.read(), ["id"])
        return records.groupBy("year").agg(
            F.count_if(F.col("pos") == 0).alias("pages"),
            F.count("*").alias("records"),
            F.count_distinct("game_id").alias("distinct_games"),
        )

    yearly_pages = F.sum(ceil_div(F.col("games_count"), PAGE_SIZE)).over(
        Window.partitionBy("year")
    )
    extract.extract_spans(
        catalog, raw, TRACKED_SPANS, max_pages=floor_div(yearly_pages, 2)
    )
    totals_at_stop = materialize(summarize_raw_zone().drop("distinct_games")).alias(
        "at_stop"
    )
    extract.extract_spans(catalog, raw, TRACKED_SPANS, rerun=extract.RerunMode.RESUME)

    joined = summarize_raw_zone().alias("at_end").join(totals_at_stop, "year", "left")
    return joined.select(
        "year",
        F.coalesce("at_stop.pages", F.lit(0)).alias("pages_at_stop"),
        F.coalesce("at_stop.records", F.lit(0)).alias("records_at_stop"),
        "at_end.pages",
        "at_end.records",
        "distinct_games",
    )


EXTRACT_YEAR_RESTART_SQL = f"""
WITH RECURSIVE {PLAN},
in_turn AS (
    SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY range_start, page) AS turn FROM paged),
judged AS (SELECT *, turn <= max(turn) OVER (PARTITION BY year) // 2 AS early FROM in_turn)
SELECT year, count(DISTINCT turn) FILTER (early) AS pages_at_stop,
    count(*) FILTER (early) AS records_at_stop, count(DISTINCT turn) AS pages,
    count(*) AS records, count(DISTINCT id) AS distinct_games
FROM judged GROUP BY ALL
"""


def raw_zone_versions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the existing pages and a new extraction as raw zone versions and compare by year."""
    snapshot = Snapshot(spark, snapshot_dir)
    zone = create_lake(spark).raw_versions
    with zone.new_version(get_partition_values(snapshot["raw_pages"])) as raw:
        raw_zone.store_pages(snapshot.pages(), raw)
    with zone.new_version(TRACKED_YEARS) as raw:
        extract.extract_spans(_catalog(spark, snapshot_dir), raw, TRACKED_SPANS)
    return summarize_versions(zone.read_all(), zone.versions())


RAW_ZONE_VERSIONS_SQL = f"""
WITH {RECORDS}, {SCOPE},
listed AS (SELECT year, 1 AS version FROM raw_pages UNION SELECT *, 2 FROM range(2020, 2026)),
versions AS (SELECT *, version = max(version) OVER (PARTITION BY year) AS is_current FROM listed),
landed AS (
    SELECT year, 1 AS version, game_id, count(*) AS copies,
        first(added ORDER BY file_path, pos) FILTER (game_id IS NOT NULL) AS added
    FROM records GROUP BY ALL
    UNION ALL SELECT year, 2, id, 1, added FROM tracked),
judged AS (
    SELECT *, bool_or(is_current) OVER (PARTITION BY year, game_id) AS survives
    FROM versions LEFT JOIN landed USING (year, version))
SELECT year, version::BIGINT AS version, is_current, coalesce(sum(copies), 0)::BIGINT AS records,
    count(game_id) AS games_count, sum(added)::BIGINT AS total_added,
    count(game_id) FILTER (NOT survives) AS dropped_games
FROM judged GROUP BY ALL
"""
