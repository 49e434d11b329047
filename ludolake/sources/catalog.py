"""Backend-independent Spark source for the paginated catalog.

The unit of work is a block of consecutive pages from one date range. A range within the cap is one
block. A single day that exceeds the cap is split into several blocks to spread it across tasks.
"""

from abc import ABC, abstractmethod
from collections.abc import Container, Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ludolake.frames import create_literal_df, union_by_name
from ludolake.operators.date_ranges import RANGE_COLUMNS
from ludolake.operators.paging import split_into_page_blocks, allocate_page_limit
from ludolake.schemas import DATE, LONG, struct_of
from ludolake.scope import Scope
from ludolake.sources.client import RESPONSE_ARROW_SCHEMA, PageReader
from ludolake.storage.scratch import Scratch

RESPONSE_SCHEMA = from_arrow_schema(RESPONSE_ARROW_SCHEMA, prefer_timestamp_ntz=True)
BLOCK_COLUMNS = (
    "year",
    *RANGE_COLUMNS,
    "block",
    "first_page",
    "last_page",
    "open_ended",
)


class ServiceError(Exception):
    """A request failed with a non-retryable error or exhausted its retries."""

    def __init__(self, response: Row):
        super().__init__(
            f"{response.range_start} to {response.range_end}, page {response.page}: "
            f"{response.error or f'HTTP {response.http_status}'} on attempt {response.attempts}"
        )
        self.year = response.year


class FetchBatch(NamedTuple):
    """The final responses for a batch of blocks, and the earliest fatal error, if any."""

    answers: DataFrame
    failure: ServiceError | None


class Catalog(ABC):
    """Base class for catalogs that count the games in a date range and serve them page by page.

    Ranges are rows of ``year``, ``range_start`` and ``range_end``.
    """

    def __init__(self, spark: SparkSession, scope: Scope, reader: PageReader):
        self.spark = spark
        self.scope = scope
        self._reader = reader

    @abstractmethod
    def count(self, ranges_df: DataFrame) -> DataFrame:
        """Add a ``games_count`` column with the number of games in each range."""

    @abstractmethod
    def plan(self, ranges_df: DataFrame) -> DataFrame:
        """Bisect disjoint date ranges until each is within the cap or covers a single day.

        Return the non-empty ranges with their ``games_count`` and ``depth``.
        """

    @abstractmethod
    def _written_waves(
        self, blocks_df: DataFrame, completed_ranges: Container[date], scratch: Scratch
    ) -> Iterator[DataFrame]:
        """Fetch blocks in batches, materializing each batch's final responses in ``scratch``.

        A block's batch never precedes that of an earlier block in the same range. Between batches,
        the caller adds the start date of each completed range to ``completed_ranges``.
        """

    def read(self, ranges_df: DataFrame) -> DataFrame:
        """Return the final response per page of disjoint ranges, or raise :class:`ServiceError`."""
        scratch = Scratch(self.spark)
        response_dfs = [create_literal_df(self.spark, [], RESPONSE_SCHEMA)]
        for batch in self.fetch(
            scratch.keep(self.blocks(self.count(ranges_df))), scratch
        ):
            if batch.failure:
                raise batch.failure
            response_dfs.append(batch.answers)
        return union_by_name(response_dfs)

    def blocks(
        self, plan_df: DataFrame, max_pages: int | Column | None = None
    ) -> DataFrame:
        """Split counted ranges into page blocks, limited to ``max_pages`` pages per year.

        The limit may be a column expression over the plan. Without a limit, a range's last block
        is ``open_ended``: it follows ``next`` links to the last page, in case the range has grown
        since it was counted.
        """
        budget_df = allocate_page_limit(
            plan_df, F.lit(max_pages).cast("long"), self.scope.page_size
        )
        blocks_df = split_into_page_blocks(
            budget_df, F.col("pages_allowed"), self.scope.block_size
        )
        open_ended = F.lit(max_pages is None) & (
            F.col("last_page") == F.col("pages_planned")
        )
        return blocks_df.withColumn("open_ended", open_ended).select(*BLOCK_COLUMNS)

    def fetch(self, blocks_df: DataFrame, scratch: Scratch) -> Iterator[FetchBatch]:
        """Fetch blocks in batches. Links in the returned responses never contain the API key.

        Each batch is materialized in ``scratch``, so neither executor loss nor reuse of the batch
        repeats API requests. A 404 or a missing ``next`` link ends its range. Pages and errors
        from later blocks of that range are dropped, since pagination would never reach them.
        """
        completed_ranges: set[date] = set()
        for responses_df in self._written_waves(blocks_df, completed_ranges, scratch):
            # Safe to collect: ranges are disjoint, so there is at most one per calendar day.
            ranges = sorted(_range_outcomes(responses_df).collect())
            completed_ranges.update(row.range_start for row in ranges if row.end_page)
            overfetched = [
                row[:2]
                for row in ranges
                if row.end_page and row.end_page < row.last_page
            ]
            if overfetched:
                limits_df = create_literal_df(
                    self.spark, overfetched, struct_of(start=DATE, end_page=LONG)
                )
                is_past_end = F.expr("range_start = start AND page > end_page")
                responses_df = responses_df.join(limits_df, is_past_end, "left_anti")
            failures = (
                ServiceError(row.failed)
                for row in ranges
                if row.failed and row.failed.page <= (row.end_page or row.last_page)
            )
            yield FetchBatch(responses_df, next(failures, None))


def _range_outcomes(responses_df: DataFrame) -> DataFrame:
    is_ok = F.col("error").isNull()
    failure_details = F.struct(
        "page", "year", *RANGE_COLUMNS, "error", "http_status", "attempts"
    )
    return responses_df.groupBy("range_start").agg(
        F.min(F.when(is_ok & ~F.col("has_next"), F.col("page"))).alias("end_page"),
        F.max("page").alias("last_page"),
        F.min(F.when(~is_ok, failure_details)).alias("failed"),
    )
