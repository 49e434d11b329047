"""Load processed year partitions into a warehouse table as their files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludolake.schemas import LONG, TableSpec, struct_of
from ludolake.storage.lake import Lake
from ludolake.storage.table import Table
from ludolake.streaming.runner import StreamRun


def arrivals_table(lake: Lake, table_name: str) -> Table:
    """Return the staging table for a warehouse table, partitioned by micro-batch and year."""
    schema = struct_of(*lake.warehouse[table_name].spec.schema, batch_id=LONG)
    return lake.table(
        TableSpec(f"arrived_{table_name}", schema, partition_by=("batch_id", "year"))
    )


def follow_year_reloads(
    rows: DataFrame, lake: Lake, run: StreamRun, table_name: str = "games"
) -> StreamingQuery:
    """Overwrite each year partition with its first micro-batch, then append later ones.

    Every micro-batch is also saved to a staging table. A replayed micro-batch may already be
    partially appended, so its years are rebuilt from the staging table instead.
    """
    target_table = lake.warehouse[table_name]
    staging_table = arrivals_table(lake, table_name)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.filter(F.col("year").isNull()).isEmpty():
            raise ValueError(
                f"Some rows that arrived for {table_name} have no load year"
            )
        prior_partitions = staging_table.partitions()
        is_replay = any(staged_id == batch_id for staged_id, _ in prior_partitions)
        staging_table.overwrite(
            batch_df.withColumn("batch_id", F.lit(batch_id)), [batch_id]
        )

        years = {
            year
            for staged_id, year in staging_table.partitions()
            if staged_id == batch_id
        }
        append_years = (
            set() if is_replay else years & {year for _, year in prior_partitions}
        )
        staged_df = staging_table.read()
        if years - append_years:
            target_table.overwrite(staged_df, years - append_years)
        if append_years:
            append_filter = (F.col("batch_id") == batch_id) & F.col("year").isin(
                append_years
            )
            target_table.append(staged_df.filter(append_filter))

    return run.start(rows, load_batch)
