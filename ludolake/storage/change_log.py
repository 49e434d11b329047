"""A merge-on-read table that upserts each micro-batch without rewriting unchanged rows.

Each batch is written to one of a fixed number of slots (partitions). When a tier is full, its
latest rows are compacted into one slot of the next tier and its slots are reused. Each row is
therefore written once per tier, and the partition count grows logarithmically with the number of
batches. Reads return the latest row for each key.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.dedup import last_per_key
from ludolake.schemas import LONG, TableSpec, struct_of
from ludolake.storage.table import Table

SLOTS_PER_TIER = 8


class ChangeLog:
    """A change log for the table defined by ``spec``. Keys are unique; null keys compare equal."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spec = spec
        schema = struct_of(*spec.schema, batch_id=LONG, slot=LONG)
        self._slots = Table(
            spark, root, replace(spec, schema=schema, partition_by=("slot",))
        )
        self.path = self._slots.path

    def read(self) -> DataFrame:
        return self._newest(self._slots.read()).drop("batch_id")

    def look_up(self, lookup_df: DataFrame, as_of_batch: int) -> DataFrame:
        """Return the rows matching ``lookup_df`` on its columns, which must be immutable per key."""
        versions = self._slots.read().filter(F.col("batch_id") <= as_of_batch)
        return self._newest(
            versions.join(lookup_df, lookup_df.columns, "left_semi")
        ).drop("batch_id")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Batch IDs must be consecutive from 0; the last batch may be replayed."""
        df = updates.withColumn("batch_id", F.lit(batch_id))
        first_slot = 0
        sequence = batch_id
        while True:
            tier = range(first_slot, first_slot + SLOTS_PER_TIER)
            sequence, offset = divmod(sequence, SLOTS_PER_TIER)
            self._slots.overwrite(
                df.withColumn("slot", F.lit(tier[offset])), [tier[offset]]
            )
            if offset < SLOTS_PER_TIER - 1:
                return
            df = self._newest(self._slots.read(tier))
            first_slot = tier.stop

    def _newest(self, versions: DataFrame) -> DataFrame:
        columns = [*self.spec.schema.names, "batch_id"]
        value_cols = [name for name in columns if name not in self.spec.key]
        return last_per_key(versions, self.spec.key, ["batch_id"], value_cols).select(
            *columns
        )
