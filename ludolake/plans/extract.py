"""Extract date spans from a catalog and land every page in the raw zone."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ludolake.frames import create_literal_df, union_by_name
from ludolake.functions.dates import as_utc
from ludolake.functions.numbers import sum_or_zero
from ludolake.functions.pages import feed_path, page_path, range_path, split_page_path
from ludolake.operators.date_ranges import (
    RANGE_COLUMNS,
    Span,
    calendar_years,
    create_ranges_df,
)
from ludolake.operators.paging import with_missing_pages
from ludolake.scope import Scope
from ludolake.sources.catalog import Catalog
from ludolake.storage.scratch import Scratch
from ludolake.storage.table import Table

log = logging.getLogger(__name__)


class RerunMode(Enum):
    """How an extraction handles existing pages for the requested years."""

    OVERWRITE = "overwrite"
    """Fetch every page and overwrite those with the same path, keeping all others."""

    RESUME = "resume"
    """Fetch each block starting from its first missing page."""

    REPLACE = "replace"
    """Fetch every page and delete the feed's other pages, leaving none from older plans."""

    FINISH = "finish"
    """Resume, then delete the feed's pages that are not in the current plan."""


@dataclass(frozen=True)
class ExtractTotals:
    """Extraction metrics for one year. A 404 counts as a request; retries and probes do not."""

    year: int
    ranges_planned: int
    requests: int
    records: int
    pages: int
    ranges_visited: int


def extract_year(
    catalog: Catalog,
    raw: Table,
    year: int,
    max_pages: int | None = None,
    rerun: RerunMode = RerunMode.OVERWRITE,
) -> ExtractTotals:
    """Extract the games released in ``year``, optionally limited to ``max_pages`` pages."""
    (totals,) = extract_spans(catalog, raw, calendar_years([year]), max_pages, rerun)
    return totals


def extract_spans(
    catalog: Catalog,
    raw: Table,
    spans: Iterable[Span],
    max_pages: int | Column | None = None,
    rerun: RerunMode = RerunMode.OVERWRITE,
) -> list[ExtractTotals]:
    """Extract disjoint date spans in one pass, storing each under its start year.

    ``max_pages`` applies per year. Pages are written in batches, so a failed or killed run can
    resume where it stopped. Stale pages are deleted only after all new pages are written.
    """
    spans = list(spans)
    years = sorted({start.year for start, _ in spans})
    ranges_df = catalog.plan(create_ranges_df(catalog.spark, spans))
    # Collect the plan so that every later step sees the same one. It has at most one row per day.
    ranges = ranges_df.collect()
    plan = create_literal_df(catalog.spark, ranges, ranges_df.schema)
    warn_of_oversized_days(plan, F.lit(catalog.scope.range_cap))

    scope = catalog.scope
    pending_blocks = blocks = catalog.blocks(plan, max_pages)
    should_delete_stale = (
        rerun in (RerunMode.REPLACE, RerunMode.FINISH) and raw.exists()
    )
    fetched_paths, range_stats = [], []
    with Scratch(catalog.spark) as scratch:
        if rerun in (RerunMode.RESUME, RerunMode.FINISH):
            pending_blocks = scratch.keep(
                _find_incomplete_blocks(blocks, raw.read(years), scope)
            )
        for responses, error in catalog.fetch(pending_blocks, scratch):
            pages = _responses_to_pages(responses, scope)
            raw.upsert(pages)
            if error:
                raise error
            fetched_paths.append(pages.select("file_path"))
            range_stats += _range_totals(responses).collect()
        if should_delete_stale:
            resumed_paths = _planned_paths(blocks, scope).filter(
                F.lit(rerun is RerunMode.FINISH)
            )
            feed_pages = raw.read(years).filter(
                F.col("file_path").startswith(_feed_path(scope))
            )
            raw.delete(
                feed_pages.join(
                    union_by_name([resumed_paths, *fetched_paths]),
                    "file_path",
                    "left_anti",
                )
            )

    reports = [_year_totals(year, ranges, range_stats) for year in years]
    for report in reports:
        log.info("Extracted %s", report)
    return reports


def warn_of_oversized_days(plan: DataFrame, cap: Column) -> None:
    """Log each day that exceeds the cap, since the API may refuse to paginate all its results."""
    oversized = plan.filter(F.col("games_count") > cap).select(
        "range_start", "games_count", cap
    )
    for day, games_count, limit in sorted(oversized.collect()):
        log.warning(
            "%s alone holds %d games, more than the cap of %d", day, games_count, limit
        )


def _feed_path(scope: Scope) -> Column:
    return feed_path(F.col("year"), F.lit(scope.feed))


def _range_path(scope: Scope) -> Column:
    return range_path(_feed_path(scope), *map(F.col, RANGE_COLUMNS))


def _responses_to_pages(responses: DataFrame, scope: Scope) -> DataFrame:
    return responses.filter(
        (F.col("http_status") == 200) & F.col("error").isNull()
    ).select(
        page_path(_range_path(scope), F.col("page")).alias("file_path"),
        "year",
        as_utc(F.current_timestamp()).alias("landed_at"),
        "body",
    )


def _find_incomplete_blocks(
    blocks: DataFrame, existing_pages: DataFrame, scope: Scope
) -> DataFrame:
    """Return the blocks with missing pages, with ``first_page`` set to the first missing page."""
    with_missing = with_missing_pages(
        blocks.withColumn("range_path", _range_path(scope)),
        existing_pages.select(*split_page_path(F.col("file_path"))),
        scope.block_size,
    )
    resumed_blocks = with_missing.withColumn("first_page", F.array_min("missing"))
    return resumed_blocks.filter(F.col("first_page").isNotNull()).select(
        *blocks.columns
    )


def _planned_paths(blocks: DataFrame, scope: Scope) -> DataFrame:
    pages = blocks.withColumn("page", F.explode(F.sequence("first_page", "last_page")))
    return pages.select(page_path(_range_path(scope), F.col("page")).alias("file_path"))


def _range_totals(responses: DataFrame) -> DataFrame:
    return responses.groupBy("year", "range_start").agg(
        F.count("*").alias("requests"),
        sum_or_zero("records").alias("records"),
        F.count_if(F.col("http_status") == 200).alias("pages"),
    )


def _year_totals(year: int, ranges: list[Row], range_stats: list[Row]) -> ExtractTotals:
    year_stats = [row for row in range_stats if row.year == year]
    return ExtractTotals(
        year,
        ranges_planned=sum(date_range.year == year for date_range in ranges),
        ranges_visited=len({row.range_start for row in year_stats}),
        **{
            metric: sum(row[metric] for row in year_stats)
            for metric in ("requests", "records", "pages")
        },
    )
