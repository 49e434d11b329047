"""Command-line interface with one subcommand per job."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame

from ludolake.operators.date_ranges import calendar_years
from ludolake.plans import flows, history, load, raw_zone, repair
from ludolake.plans.build import FailurePolicy, build_marts
from ludolake.plans.extract import RerunMode, extract_spans
from ludolake.plans.process import ProcessingError, process_year
from ludolake.quality.data_tests import DataTestError
from ludolake.quality.lake import AUDITS
from ludolake.queries.index import all_queries
from ludolake.schemas import CATALOG_GAMES, WAREHOUSE_TABLES, YEARLY_TABLES
from ludolake.scope import MAJOR_PLATFORMS, MAJOR_STORES, Scope
from ludolake.session import build_session
from ludolake.sources.catalog import Catalog, ServiceError
from ludolake.sources.page_files import read_page_files
from ludolake.sources.processed_files import with_load_year
from ludolake.sources.remote_catalog import RemoteCatalog
from ludolake.sources.table_catalog import TableCatalog
from ludolake.storage.files import Location
from ludolake.storage.lake import Lake
from ludolake.storage.metastore import publish_staging_views, register_zone
from ludolake.storage.table import Table
from ludolake.streaming import fetch_log, overwrites, pages, reload
from ludolake.streaming.runner import StreamRun

log = logging.getLogger(__name__)

# Read the access key from the environment to keep it out of process lists and shell history.
ACCESS_KEY_VARIABLE = "LUDOLAKE_ACCESS_KEY"

# Maps each stream name to its start function and a getter for its source table.
_STREAMS = {
    "games": (pages.follow_games, lambda lake: lake.raw),
    "dimensions": (pages.follow_dimensions, lambda lake: lake.raw),
    "genre-platform-counts": (
        pages.follow_genre_platform_counts,
        lambda lake: lake.raw,
    ),
    "genre-engagement": (overwrites.follow_genre_engagement, lambda lake: lake.raw),
    "health": (fetch_log.follow_health, lambda lake: lake.fetch_log),
    "outages": (fetch_log.follow_outages, lambda lake: lake.fetch_log),
    "range-progress": (fetch_log.follow_range_progress, lambda lake: lake.fetch_log),
}

_JOB_FAILURES = (
    flows.StageFailed,
    ServiceError,
    ProcessingError,
    DataTestError,
    FileNotFoundError,
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a service or data error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ludolake").setLevel(logging.INFO)
    try:
        args.run(args)
    except _JOB_FAILURES as exc:
        log.error("%s", exc)
        return 1
    return 0


def _refresh(args: Arguments) -> None:
    """Extract, process and load one year, then test and rebuild the marts."""
    flows.refresh_year(
        _catalog(args), _open_lake(args), args.year, args.max_pages, args.resume
    )


def _backfill(args: Arguments) -> None:
    """Run the whole flow for a span of years."""
    years = (args.first_year, args.last_year)
    flows.backfill(
        _catalog(args), _open_lake(args), *years, args.max_pages, args.resume
    )


def _extract(args: Arguments) -> None:
    """Land the pages of a year, or of any span of dates, in the raw zone."""
    lake = _open_lake(args)
    date_ranges = [tuple(args.dates)] if args.dates else calendar_years([args.year])
    years = [start.year for start, _ in date_ranges]
    with (
        lake.raw_versions.new_version(years)
        if args.versioned
        else nullcontext(lake.raw)
    ) as raw:
        extract_spans(
            _catalog(args), raw, date_ranges, args.max_pages, RerunMode(args.rerun)
        )


def _import_pages(args: Arguments) -> None:
    """Add a folder of year=Y folders with one JSON file per page to the raw zone."""
    lake = _open_lake(args)
    if not Location(lake.spark, args.source).glob("year=*"):
        raise FileNotFoundError(f"There are no year folders in {args.source}")
    raw_zone.store_pages(read_page_files(lake.spark, args.source), lake.raw)


def _process(args: Arguments) -> None:
    """Turn a year's raw pages into five validated tables."""
    lake = _open_lake(args)
    if args.versioned or args.version is not None:
        raw_df = lake.raw_versions.read(args.year, args.version)
    else:
        raw_df = lake.raw.read([args.year])
    process_year(raw_df, lake.processed, args.year, args.last_label_only)


def _load(args: Arguments) -> None:
    """Load a processed year into the warehouse."""
    lake = _open_lake(args)
    load.load_year(lake.processed, lake.warehouse, args.year)


def _load_parquet(args: Arguments) -> None:
    """Add Parquet files, such as another warehouse's export, to a warehouse table."""
    load.load_parquet(
        args.source, _open_lake(args).warehouse[args.table], args.truncate, args.year
    )


def _import_processed(args: Arguments) -> None:
    """Load processed years that another tool wrote as year=Y/<table>.parquet."""
    load.import_processed(args.source, _open_lake(args).warehouse, args.years)


def _record_history(args: Arguments) -> None:
    """Add the warehouse's games, as they are after a numbered load, to their history."""
    lake = _open_lake(args)
    games = _require_table(lake.warehouse["games"]).read()
    history.update_game_history(games, lake.table(history.GAME_HISTORY), args.load)


def _delete_year(args: Arguments) -> None:
    """Remove a load year from the warehouse's games and bridges."""
    load.delete_year(_open_lake(args).warehouse, args.year)


def _build(args: Arguments) -> None:
    """Test the warehouse and rebuild the marts."""
    lake = _open_lake(args)
    build_marts(lake.warehouse.read(), lake.marts, FailurePolicy(args.on_failure))


def _rebuild(args: Arguments) -> None:
    """Rebuild the warehouse and the marts from the raw zone alone."""
    lake = _open_lake(args)
    flows.rebuild_from_raw(_require_table(lake.raw).read(), lake)


def _repair(args: Arguments) -> None:
    """Keep one row per game in the warehouse, from its latest load year."""
    warehouse = _open_lake(args).warehouse
    repair.keep_latest_year(warehouse.read(), warehouse)


def _register(args: Arguments) -> None:
    """Make the warehouse, its staging views and the marts known to the session's metastore."""
    lake = _open_lake(args)
    for zone in (lake.warehouse, lake.marts):
        register_zone(zone, args.database)
    publish_staging_views(lake.warehouse, args.database)


def _follow(args: Arguments) -> None:
    """Keep a derived table current as pages land or attempts are logged."""
    lake = _open_lake(args)
    start_stream, get_source = _STREAMS[args.stream]
    run = StreamRun(f"{lake.root}/checkpoints/{args.stream}", args.interval)
    start_stream(
        _require_table(get_source(lake)).read_stream(), lake, run
    ).awaitTermination()


def _follow_loads(args: Arguments) -> None:
    """Reload the years of a warehouse table from Parquet files as they arrive in a folder."""
    lake = _open_lake(args)
    reader = lake.spark.readStream.schema(lake.warehouse[args.table].spec.schema)
    run = StreamRun(f"{lake.root}/checkpoints/load-{args.table}", args.interval)
    stream_df = with_load_year(reader.parquet(args.source))
    reload.follow_year_reloads(stream_df, lake, run, args.table).awaitTermination()


def _audit(args: Arguments) -> None:
    """Run one of the audits over the lake."""
    _write_or_show(AUDITS[args.name](_open_lake(args)), args.output)


def _query(args: Arguments) -> None:
    """Run a named query over a snapshot."""
    _write_or_show(
        all_queries()[args.name].run(build_session(), args.snapshot), args.output
    )


def _queries(_args: Arguments) -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.purpose}")


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _require_table(table: Table) -> Table:
    if not table.exists():
        raise FileNotFoundError(f"There is no table at {table.path}")
    return table


def _open_lake(args: Arguments) -> Lake:
    return Lake(build_session(), args.lake)


def _catalog(args: Arguments) -> Catalog:
    lake = _open_lake(args)
    scope = Scope(tuple(args.platforms), tuple(args.stores), feed=args.feed)
    if args.catalog_table:
        reader = lake.spark.read.schema(CATALOG_GAMES.schema)
        return TableCatalog(reader.parquet(args.catalog_table), scope)
    access_key = os.environ.get(ACCESS_KEY_VARIABLE)
    if not access_key:
        raise SystemExit(f"Set {ACCESS_KEY_VARIABLE} to the service's access key")
    return RemoteCatalog(
        lake.spark,
        args.catalog_url,
        access_key,
        scope,
        connections=args.connections,
        fetch_log=lake.fetch_log if args.feed else None,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ludolake", description="Game catalog jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, func: Callable, needs_lake: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=func.__doc__, description=func.__doc__)
        sub.set_defaults(run=func)
        if needs_lake:
            sub.add_argument("--lake", required=True, help="root folder of the lake")
        return sub

    def add_year_command(name: str, func: Callable) -> argparse.ArgumentParser:
        sub = add_command(name, func)
        sub.add_argument("--year", type=int, required=True)
        return sub

    def add_extract_command(name: str, func: Callable) -> argparse.ArgumentParser:
        sub = add_command(name, func)
        source_group = sub.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--catalog-url", help=f"the service; needs {ACCESS_KEY_VARIABLE}"
        )
        source_group.add_argument(
            "--catalog-table", help="a Parquet export of the catalog"
        )
        sub.add_argument(
            "--platforms", type=int, nargs="+", default=MAJOR_PLATFORMS, metavar="ID"
        )
        sub.add_argument(
            "--stores", type=int, nargs="+", default=MAJOR_STORES, metavar="ID"
        )
        sub.add_argument(
            "--feed", help="prefix the pages, and log HTTP attempts, with this name"
        )
        sub.add_argument("--connections", type=int, default=8, help="parallel requests")
        sub.add_argument(
            "--max-pages", type=int, help="page limit per year, for trial runs"
        )
        return sub

    refresh = add_extract_command("refresh", _refresh)
    backfill = add_extract_command("backfill", _backfill)
    refresh.add_argument("--year", type=int, default=2020)
    backfill.add_argument("--first-year", type=int, required=True)
    backfill.add_argument("--last-year", type=int, required=True)
    for sub in (refresh, backfill):
        sub.add_argument(
            "--resume", action="store_true", help="keep what a stopped run landed"
        )

    extract = add_extract_command("extract", _extract)
    extract.add_argument(
        "--rerun", choices=[mode.value for mode in RerunMode], default="overwrite"
    )
    extract.add_argument(
        "--versioned", action="store_true", help="land as a new version"
    )
    range_group = extract.add_mutually_exclusive_group(required=True)
    range_group.add_argument("--year", type=int)
    range_group.add_argument(
        "--dates", type=date.fromisoformat, nargs=2, metavar=("START", "END")
    )

    add_command("import-pages", _import_pages).add_argument("--source", required=True)
    import_processed = add_command("import-processed", _import_processed)
    import_processed.add_argument("--source", required=True)
    import_processed.add_argument(
        "--years", type=int, nargs="+", help="by default, all"
    )
    add_command("record-history", _record_history).add_argument(
        "--load", type=int, required=True
    )

    process = add_year_command("process", _process)
    process.add_argument(
        "--versioned", action="store_true", help="read the current version"
    )
    process.add_argument(
        "--version", type=int, help="read this version of the year's pages"
    )
    process.add_argument(
        "--last-label-only",
        action="store_true",
        help="register only each record's last genre and platform, as legacy loaders did",
    )
    add_year_command("load", _load)
    add_year_command("delete-year", _delete_year)
    add_command("build", _build).add_argument(
        "--on-failure",
        choices=[policy.value for policy in FailurePolicy],
        default="stop",
    )
    add_command("rebuild", _rebuild)
    add_command("repair", _repair)
    add_command("register", _register).add_argument("--database", required=True)

    load_parquet = add_command("load-parquet", _load_parquet)
    load_parquet.add_argument("table", choices=[spec.name for spec in WAREHOUSE_TABLES])
    load_parquet.add_argument("--source", required=True)
    load_parquet.add_argument(
        "--truncate", action="store_true", help="replace all stored rows"
    )
    load_parquet.add_argument(
        "--year", type=int, help="load year of the rows that have none"
    )

    follow = add_command("follow", _follow)
    follow_loads = add_command("follow-loads", _follow_loads)
    follow.add_argument("stream", choices=_STREAMS)
    follow_loads.add_argument("table", choices=[spec.name for spec in YEARLY_TABLES])
    follow_loads.add_argument("--source", required=True)
    for sub in (follow, follow_loads):
        sub.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and stop"
        )

    audit = add_command("audit", _audit)
    query = add_command("query", _query, needs_lake=False)
    audit.add_argument("name", choices=AUDITS)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--snapshot", required=True, help="folder of <table>.parquet")
    for sub in (audit, query):
        sub.add_argument(
            "--output", help="new folder for all rows; without it, show the first"
        )
    add_command("queries", _queries, needs_lake=False)
    return parser
