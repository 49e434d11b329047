"""Raw zone storage: complete pages as JSON Lines, partitioned by year and date range."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.pages import page_part
from ludolake.schemas import LONG, RAW_PAGES, struct_of
from ludolake.storage.table import Partitions, Table

_STORAGE_SPEC = replace(
    RAW_PAGES,
    schema=struct_of(*RAW_PAGES.schema, part=LONG),
    partition_by=("year", "part"),
)


class RawTable(Table):
    """Raw pages with a ``part`` partition column that is hidden from readers and writers.

    ``part`` is derived from the file name, so re-ingesting a page rewrites only its partition.
    """

    def __init__(self, spark: SparkSession, root: str, gzipped: bool = False):
        super().__init__(spark, root, replace(_STORAGE_SPEC, gzipped=gzipped))

    def read(self, partitions: Partitions = None) -> DataFrame:
        return super().read(partitions).drop("part")

    def read_stream(self) -> DataFrame:
        return super().read_stream().drop("part")

    def _conform(self, df: DataFrame) -> DataFrame:
        return super()._conform(df.withColumn("part", page_part(F.col("file_path"))))
