"""Catalog source backed by an HTTP API."""

from collections.abc import Container, Iterator
from dataclasses import replace
from datetime import date
from itertools import islice
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.frames import create_literal_df, union_by_name
from ludolake.functions.pages import redact_access_key
from ludolake.operators.date_ranges import RANGE_COLUMNS, needs_split, split_ranges
from ludolake.scope import Scope
from ludolake.sources.catalog import RESPONSE_SCHEMA, Catalog, ServiceError
from ludolake.sources.client import (
    WEB_SCHEMES,
    HttpTransport,
    PageReader,
    RetryPolicy,
    Transport,
)
from ludolake.storage.scratch import Scratch
from ludolake.storage.table import Table

# Limits how much must be refetched when an executor is lost.
BLOCKS_PER_TASK = 16


class RemoteCatalog(Catalog):
    """Read the catalog from the API at ``url``, using at most ``connections`` concurrent tasks.

    If ``fetch_log`` is given, every HTTP attempt is appended to it under the scope's feed. All
    requests that one instance makes for a given year share a run ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        access_key: str,
        scope: Scope = Scope(),
        retry: RetryPolicy = RetryPolicy(),
        connections: int = 8,
        fetch_log: Table | None = None,
        transport: Transport = HttpTransport(),
    ):
        if urlsplit(url).scheme not in WEB_SCHEMES or not urlsplit(url).hostname:
            raise ValueError(f"Not a web address: {url}")
        if fetch_log and not scope.feed:
            raise ValueError(
                "Attempts are logged by feed, so the scope has to name one"
            )
        reader = PageReader(
            url, {"key": access_key, **scope.request_parameters()}, retry
        )
        super().__init__(spark, scope, reader)
        self._connections = connections
        self._fetch_log = fetch_log
        self._transport = transport
        self._session = uuid4().hex

    def count(self, ranges: DataFrame) -> DataFrame:
        """Request one record per range and read the total count from the response."""
        probe_reader = replace(
            self._reader, parameters={**self._reader.parameters, "page_size": 1}
        )
        first_page = {
            "first_page": F.lit(1),
            "last_page": F.lit(1),
            "open_ended": F.lit(False),
        }
        responses_df = self._request(probe_reader, ranges.withColumns(first_page)).drop(
            "body"
        )
        responses = sorted(
            responses_df.collect(), key=lambda response: response.range_start
        )
        probes = create_literal_df(self.spark, responses, responses_df.schema)
        self._log_attempts(probes, "probe")
        for response in responses:
            if response.error or response.http_status != 200:
                raise ServiceError(response)
        return probes.select(
            "year", *RANGE_COLUMNS, F.col("total_count").alias("games_count")
        )

    def plan(self, spans: DataFrame) -> DataFrame:
        """Bisect oversized ranges, probing one level (at most one range per day) at a time."""
        too_large = needs_split(F.lit(self.scope.range_cap))
        levels = [self.count(spans)]
        while not (oversized := levels[-1].filter(too_large)).isEmpty():
            levels.append(self.count(split_ranges(oversized)))
        ranges = union_by_name(
            level.withColumn("depth", F.lit(depth).cast("long"))
            for depth, level in enumerate(levels)
        )
        return ranges.filter(~too_large & (F.col("games_count") > 0))

    def _written_waves(
        self, blocks: DataFrame, finished_ranges: Container[date], scratch: Scratch
    ) -> Iterator[DataFrame]:
        """Fetch blocks in waves of one short task per connection, skipping finished ranges."""
        sorted_blocks = blocks.orderBy("range_start", "block").toLocalIterator()
        pending = (
            block for block in sorted_blocks if block.range_start not in finished_ranges
        )
        while wave := list(islice(pending, self._connections * BLOCKS_PER_TASK)):
            responses = self._request(
                self._reader, create_literal_df(self.spark, wave, blocks.schema)
            )
            responses = scratch.keep(
                responses.withColumn("body", redact_access_key(F.col("body")))
            )
            self._log_attempts(responses, "page")
            yield responses

    def _request(self, reader: PageReader, blocks: DataFrame) -> DataFrame:
        transport = self._transport

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            stopped_range = None
            for block in (row for batch in batches for row in batch.to_pylist()):
                if (block["range_start"], block["range_end"]) == stopped_range:
                    continue
                responses = reader.read_block(transport, block)
                yield from responses.to_batches()
                failed = responses["error"][-1].is_valid
                # An error in a later block fails the run only if no earlier block ends the range.
                if failed and block.get("block", 1) == 1:
                    return
                if failed or not responses["has_next"][-1].as_py():
                    stopped_range = (block["range_start"], block["range_end"])

        partitioned = blocks.repartition(self._connections)
        sorted_blocks = partitioned.sortWithinPartitions("range_start", "first_page")
        return sorted_blocks.mapInArrow(read_blocks, RESPONSE_SCHEMA)

    def _log_attempts(self, responses: DataFrame, kind: str) -> None:
        if not self._fetch_log:
            return
        attempts = responses.drop("http_status").select("*", F.inline("tries"))
        run_id = F.xxhash64(F.lit(self._session), "year")
        is_success = F.col("http_status") == 200
        log_cols = {
            "attempt_id": F.xxhash64(
                run_id, *RANGE_COLUMNS, "page", "attempt", "requested_at"
            ),
            "run_id": run_id,
            "feed": F.lit(self.scope.feed),
            "kind": F.lit(kind),
            "total_count": F.when(is_success, F.col("total_count")),
            "results_count": F.when(is_success, F.col("records")),
        }
        self._fetch_log.append(attempts.withColumns(log_cols))
