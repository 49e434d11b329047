"""Start streaming queries that update tables in micro-batches.

On restart, Spark replays the last uncommitted micro-batch with the same ID and rows. Every sink
in this package is idempotent, so a replay produces the same table.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludolake.session import runs_locally
from ludolake.storage.scratch import Scratch

# State grows with the data, so use RocksDB to keep it on executor disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, the query processes all available data and stops. A checkpoint is tied
    to the query's output tables: keep or replace them together.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        df: DataFrame,
        sink: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(mode).foreachBatch(sink).trigger(**trigger)
        with _state_store_defaults(df.sparkSession):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def start_updates(
        self, agg_df: DataFrame, sink: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Run ``agg_df`` in update mode, passing each micro-batch's changed groups to ``sink``.

        The updates are materialized first, so reusing them does not recompute the aggregation.
        """

        def write_batch(updates_df: DataFrame, _batch_id: int) -> None:
            with Scratch(agg_df.sparkSession) as scratch:
                sink(scratch.keep(updates_df))

        return self.start(agg_df, write_batch, "update")


def idempotent_sum(column: str, batch_id: int) -> Column:
    """Sum ``column`` over stored and new rows, or keep the stored total if it includes this batch.

    Stored rows have the ``batch_id`` that last wrote them; new rows have a null ``batch_id``.
    """
    applied_total = F.max(F.when(F.col("batch_id") == batch_id, F.col(column)))
    return F.coalesce(applied_total, F.sum(column))


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    defaults = dict(_STATE_SETTINGS)
    if runs_locally(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
