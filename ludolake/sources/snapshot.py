"""Read a snapshot: a single folder that holds every layer's tables as ``<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.frames import Tables, get_partition_values, ensure_min_parallelism
from ludolake.schemas import (
    CATALOG_GAMES,
    DIMENSIONS,
    FETCH_LOG,
    LONG,
    RAW_PAGES,
    STRING,
    WAREHOUSE_TABLES,
    YEARLY_TABLES,
    TableSpec,
    struct_of,
)
from ludolake.storage.files import Location

SCHEMAS = {
    **{
        spec.name: spec.schema
        for spec in (CATALOG_GAMES, FETCH_LOG, RAW_PAGES, *WAREHOUSE_TABLES)
    },
    **{f"batch_{spec.name}": spec.schema for spec in YEARLY_TABLES},
    "batch_labels": struct_of(label_id=LONG, dim_table=STRING, name=STRING, year=LONG),
}


class Snapshot:
    """Read-only access to a snapshot's tables, each of which is one file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def pages(self) -> DataFrame:
        """Return the raw pages with enough partitions to parse their bodies in parallel."""
        return ensure_min_parallelism(self["raw_pages"], "file_path")

    def warehouse(self, specs: Iterable[TableSpec] = WAREHOUSE_TABLES) -> Tables:
        return {spec.name: self[spec.name] for spec in specs}

    def batch(self) -> Tables:
        """Return the processed tables pending load, keyed by warehouse table name."""
        tables = {spec.name: self[f"batch_{spec.name}"] for spec in YEARLY_TABLES}
        labels = self["batch_labels"]
        for spec in DIMENSIONS:
            dim_df = labels.filter(F.col("dim_table") == spec.name)
            tables[spec.name] = dim_df.select(
                F.col("label_id").alias(*spec.key), "name", "year"
            )
        return tables

    def batch_years(self) -> list[int]:
        return get_partition_values(self["batch_games"])

    def stream(self, name: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read a table as a streaming file source."""
        path = self.path(name)
        if not Location(self.spark, path).is_folder():
            # A streaming file source accepts a single file only through a glob pattern.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.schema(SCHEMAS[name]).parquet(path)
