"""Paginate date ranges and group the pages into units of work."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.functions.arrays import coalesce_to_empty
from ludolake.functions.numbers import ceil_div
from ludolake.operators.date_ranges import RANGE_COLUMNS
from ludolake.operators.ranking import with_running_total


def paginate(games: DataFrame, ranges: DataFrame, page_size: int) -> DataFrame:
    """Join games to their disjoint date ``ranges`` and add a 1-based ``position`` and ``page``.

    Games in a range are ordered by release date descending, then by ``id``, which must be unique.
    ``range_count`` is the number of games in the range. Placeholder dates can cause heavy skew, so
    games are ranked in blocks of adjacent IDs. No task sorts more than the 2**16 games of a
    block, or, where IDs are sparse, the totals of 2**24 blocks per day.
    """
    # Safe to broadcast: disjoint ranges produce at most one row per calendar day.
    days = F.broadcast(
        ranges.withColumn("released", F.explode(F.sequence(*RANGE_COLUMNS)))
    )
    newest_first = F.struct(-F.unix_date("released"), F.shiftright("id", 40))
    levels = [newest_first, F.shiftright("id", 16), F.col("id")]
    ranked = with_running_total(
        games.join(days, "released"), RANGE_COLUMNS, levels, F.lit(1)
    )
    position = F.col("before") + 1
    return ranked.select(
        *games.columns,
        *ranges.columns,
        F.col("total").alias("range_count"),
        position.alias("position"),
        ceil_div(position, page_size).alias("page"),
    )


def allocate_page_limit(
    plan: DataFrame, limit: Column, page_size: int, run_key: Sequence[str] = ("year",)
) -> DataFrame:
    """Add each range's ``pages_planned`` and its share of the run's limit (``pages_allowed``).

    The limit is allocated to the earliest ranges first, and null means unlimited. A run has at
    most one range per day, which bounds the window partition size.
    """
    planned = ceil_div(F.col("games_count"), page_size)
    prior_pages = (
        F.sum(planned).over(Window.partitionBy(*run_key).orderBy("range_start"))
        - planned
    )
    allowed = F.greatest(F.least(planned, limit - prior_pages), F.lit(0))
    return plan.withColumns({"pages_planned": planned, "pages_allowed": allowed})


def split_into_page_blocks(
    ranges: DataFrame, page_count: Column, block_size: int
) -> DataFrame:
    """Explode each range to one row per ``block`` of up to ``block_size`` pages, numbered from 1.

    A block spans ``first_page`` to ``last_page``; page ``p`` is in ``ceil_div(p, block_size)``.
    """
    block_numbers = F.sequence(F.lit(1), ceil_div(page_count, block_size))
    blocks = ranges.filter(page_count > 0).withColumn("block", F.explode(block_numbers))
    end = F.col("block") * block_size
    return blocks.withColumns(
        {"first_page": end - block_size + 1, "last_page": F.least(end, page_count)}
    )


def with_missing_pages(
    blocks: DataFrame, stored_pages: DataFrame, block_size: int
) -> DataFrame:
    """Add ``missing``, a sorted array of each block's pages that are not in ``stored_pages``.

    Both inputs identify their range by ``range_path``. The block is part of the join key, so no
    task has to collect all pages of a range.
    """
    block = ceil_div(F.col("page"), block_size).alias("block")
    stored_by_block = stored_pages.groupBy("range_path", block).agg(
        F.collect_set("page").alias("present")
    )
    missing = F.array_except(
        F.sequence("first_page", "last_page"), coalesce_to_empty("present")
    )
    joined = blocks.join(stored_by_block, ["range_path", "block"], "left")
    return joined.select(*blocks.columns, missing.alias("missing"))
