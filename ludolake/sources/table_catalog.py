"""Catalog source backed by a table."""

from collections.abc import Callable, Container, Iterator, Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.functions.numbers import ceil_div
from ludolake.operators import date_ranges
from ludolake.operators.date_ranges import RANGE_COLUMNS
from ludolake.operators.paging import paginate
from ludolake.schemas import CATALOG_GAMES
from ludolake.scope import Scope
from ludolake.sources.catalog import RESPONSE_SCHEMA, BLOCK_COLUMNS, Catalog
from ludolake.sources.client import (
    PageReader,
    RetryPolicy,
    InMemoryTransport,
    Transport,
)
from ludolake.storage.scratch import Scratch


class TableCatalog(Catalog):
    """Serve a table of catalog records, such as a bulk export, in the API's paginated format.

    Spark filters, sorts and renders the pages. Each block is then read by the same client as a
    remote block, using a transport that ``transport_factory`` builds from the block's page bodies.
    """

    def __init__(
        self,
        games: DataFrame,
        scope: Scope = Scope(),
        retry: RetryPolicy = RetryPolicy(),
        transport_factory: Callable[[Mapping[int, str]], Transport] = InMemoryTransport,
    ):
        reader = PageReader(
            "https://table.invalid/games", scope.request_parameters(), retry
        )
        super().__init__(games.sparkSession, scope, reader)
        self.games = scope.select(games)
        self._daily = date_ranges.count_by_day(self.games, "released")
        self._serve = transport_factory

    def count(self, ranges: DataFrame) -> DataFrame:
        return date_ranges.count_in_ranges(ranges, self._daily)

    def plan(self, spans: DataFrame) -> DataFrame:
        tree = date_ranges.build_bisection_tree(spans, self._daily)
        return date_ranges.select_ranges_within_cap(tree, F.lit(self.scope.range_cap))

    def render(self, blocks: DataFrame) -> DataFrame:
        """Return one row per block and ``page``, with the page's JSON ``body``."""
        page_bounds = blocks.groupBy(*RANGE_COLUMNS).agg(
            F.min("first_page").alias("from_page"), F.max("last_page").alias("to_page")
        )
        record = F.to_json(
            F.struct(*CATALOG_GAMES.schema.names), {"ignoreNullFields": "false"}
        )
        page = F.col("page")
        pages = (
            paginate(self.games, page_bounds, self.scope.page_size)
            .filter(page.between(F.col("from_page"), F.col("to_page")))
            .withColumns(
                {"block": ceil_div(page, self.scope.block_size), "record": record}
            )
            .repartition(*RANGE_COLUMNS, "block")
            .groupBy("page", *RANGE_COLUMNS, "block", "range_count")
            .agg(
                F.sort_array(F.collect_list(F.struct("position", "record"))).alias(
                    "ordered"
                )
            )
            # Avoid a broadcast: blocks grow with the catalog, but the planner underestimates them.
            .join(blocks.hint("shuffle_hash"), [*RANGE_COLUMNS, "block"])
        )
        has_next = page * self.scope.page_size < F.col("range_count")
        date_bounds = (F.col(bound).cast("string") for bound in RANGE_COLUMNS)
        next_link = F.format_string('"?dates=%s,%s&page=%d"', *date_bounds, page + 1)
        prefix = F.format_string(
            '{"count":%d,"next":%s,"results":[',
            "range_count",
            F.when(has_next, next_link).otherwise("null"),
        )
        body = F.concat(prefix, F.array_join("ordered.record", ","), F.lit("]}"))
        return pages.select(*BLOCK_COLUMNS, "page", body.alias("body"))

    def _written_waves(
        self, blocks: DataFrame, finished_ranges: Container[date], scratch: Scratch
    ) -> Iterator[DataFrame]:
        """Read all blocks in a single wave, since there is no remote service to overload."""
        reader = self._reader
        transport_factory = self._serve

        def read_block(pages: pa.Table) -> pa.Table:
            bodies = dict(zip(pages["page"].to_pylist(), pages["body"].to_pylist()))
            (block,) = pages.drop_columns(["page", "body"]).slice(0, 1).to_pylist()
            return reader.read_block(transport_factory(bodies), block)

        by_block = self.render(blocks).groupBy(*RANGE_COLUMNS, "block")
        yield scratch.keep(by_block.applyInArrow(read_block, RESPONSE_SCHEMA))
