"""Load processed years into the warehouse.

Every step is an overwrite or a merge, so an interrupted load can be recovered by rerunning it.
"""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.frames import (
    Tables,
    get_partition_values,
    run_concurrently,
    union_by_name,
)
from ludolake.operators.dedup import last_per_key
from ludolake.operators.merge import merge_rows
from ludolake.schemas import DIMENSIONS, GAME_VALUES, YEARLY_TABLES
from ludolake.sources.processed_files import (
    processed_years,
    read_processed_files,
    with_load_year,
)
from ludolake.storage.files import Location
from ludolake.storage.lake import Zone
from ludolake.storage.scratch import Scratch
from ludolake.storage.table import Table

log = logging.getLogger(__name__)


def load_year(processed: Zone, warehouse: Zone, year: int) -> None:
    """Load one year from the processed zone, raising an error if it was never processed."""
    for name, table in processed.tables.items():
        if (year,) not in table.partitions():
            raise FileNotFoundError(f"The processed zone has no {name} for {year}")
    load_years(processed.read(), warehouse, [year])


def load_years(batch: Tables, warehouse: Zone, years: Collection[int]) -> None:
    """Load ``years`` of ``batch`` as if one by one in ascending order, with one write per table."""
    replace_years(batch, warehouse, years)
    year_filter = F.col("year").isin(*years)
    dimension_updates = {
        spec.name: batch[spec.name].filter(year_filter) for spec in DIMENSIONS
    }
    upsert_dimensions(dimension_updates, warehouse)
    log.info("Loaded %s", sorted(years))


def replace_years(batch: Tables, warehouse: Zone, years: Collection[int]) -> None:
    """Overwrite ``years`` in the games and bridge tables, even if the batch has no rows for them."""
    warehouse.overwrite({spec.name: batch[spec.name] for spec in YEARLY_TABLES}, years)


def delete_year(warehouse: Zone, year: int) -> None:
    """Delete a load year from the games and bridge tables, if present."""
    run_concurrently(
        warehouse.spark, lambda spec: warehouse[spec.name].clear([year]), YEARLY_TABLES
    )


def import_processed(
    source_path: str, warehouse: Zone, years: Collection[int] | None = None
) -> None:
    """Load externally written ``year=Y/<table>.parquet`` files, by default for all available years.

    All source files are located before anything is written, and they are not modified.
    """
    source_dir = Location(warehouse.spark, source_path)
    years = processed_years(source_dir) if years is None else years
    if years:
        load_years(read_processed_files(source_dir, years), warehouse, years)


def load_parquet(
    path: str, table: Table, truncate: bool = False, year: int | None = None
) -> None:
    """Append Parquet files to a table, or overwrite the table if ``truncate`` is set.

    A missing load year is filled from the row's ``year=Y`` directory, falling back to ``year``.
    If any row still has no load year, nothing is loaded.
    """
    df = table.spark.read.schema(table.spec.schema).parquet(path)
    if "year" in table.spec.partition_by:
        df = with_load_year(df, year)
        if not df.filter(F.col("year").isNull()).isEmpty():
            raise ValueError(f"Some rows of {path} have no load year")
    if truncate:
        table.overwrite(df)
    else:
        table.append(df)


def upsert_dimensions(batch: Tables, warehouse: Zone) -> None:
    names = [spec.name for spec in DIMENSIONS]
    run_concurrently(
        warehouse.spark,
        lambda name: upsert_dimension(batch[name], warehouse[name]),
        names,
    )


def upsert_dimension(
    updates: DataFrame,
    dimension: Table,
    key: str | None = None,
    value_cols: Sequence[str] = (),
) -> None:
    """Upsert ``updates`` into a dimension, in ascending ``year`` order if that column is present.

    ``key`` and ``value_cols`` default to the dimension's key and its remaining columns. Each year is
    first deduplicated by key. Matched keys are updated, even with nulls, new keys are inserted, and
    nothing is deleted. Null keys never match, so each year that has one inserts it. A missing
    dimension is initialized from the first year's distinct rows, as in :func:`create_dimension`.
    """
    key = key or dimension.spec.key[0]
    value_cols = value_cols or [
        name for name in dimension.spec.schema.names if name != key
    ]
    merge_order = F.col("year") if "year" in updates.columns else F.lit(0)
    updates = updates.select(key, *value_cols, merge_order.alias("_turn"))
    target = dimension.read()
    if not dimension.exists():
        in_first_year = F.col("_turn") == updates.agg(F.min("_turn")).scalar()
        target = union_by_name(
            [target, updates.filter(in_first_year).drop("_turn").distinct()]
        )
        updates = updates.filter(~in_first_year)
    # Later merges overwrite earlier ones, so only each key's latest year has to be applied.
    keyed = updates.withColumn(
        "_null_key_turn", F.when(F.col(key).isNull(), F.col("_turn"))
    )
    source = last_per_key(
        keyed, [key, "_null_key_turn"], ["_turn", *value_cols], value_cols
    )
    dimension.rewrite(merge_rows(target, source, key))


def create_dimension(df: DataFrame, dimension: Table) -> None:
    """Create a dimension from the distinct rows of ``df``; an id with two names keeps both rows."""
    if dimension.exists():
        raise FileExistsError(
            f"{dimension.spec.name} exists already; upsert it instead"
        )
    dimension.append(df.select(*dimension.spec.schema.names).distinct())


def upsert_games(batch: DataFrame, games: Table) -> None:
    """Upsert corrections into the games table, keeping games that are not in ``batch``.

    Each game's latest year in the batch is used, moving the game to that partition if needed.
    Unaffected year partitions are not rewritten. If the table has an ``action`` column, it records
    the merge action for each row in the rewritten partitions.
    """
    with Scratch(games.spark) as scratch:
        source = scratch.keep(
            last_per_key(batch, ["game_id"], ["year"], [*GAME_VALUES, "year"])
        )
        target = games.read().drop("action")
        matched = (
            target.select("game_id", "year")
            .distinct()
            .join(source, "game_id", "left_semi")
        )
        affected_years = get_partition_values(
            matched.select("year").union(source.select("year"))
        )
        if affected_years:
            affected_rows = target.filter(F.col("year").isin(affected_years))
            games.rewrite(
                merge_rows(affected_rows, source, "game_id", salted=True),
                affected_years,
            )
