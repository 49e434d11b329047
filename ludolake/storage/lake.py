"""The four zones of the data lake: raw, processed, warehouse and marts."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import SparkSession

from ludolake.frames import Tables, run_concurrently
from ludolake.models.marts import MARTS
from ludolake.schemas import (
    DIMENSIONS,
    FETCH_LOG,
    LONG,
    WAREHOUSE_TABLES,
    YEARLY_TABLES,
    TableSpec,
    struct_of,
)
from ludolake.storage.change_log import ChangeLog
from ludolake.storage.raw_table import RawTable
from ludolake.storage.raw_versions import RawVersions
from ludolake.storage.table import Partitions, Table

# Processed dimensions are partitioned by year; only the warehouse merges them across years.
PROCESSED_TABLES = YEARLY_TABLES + tuple(
    replace(spec, schema=struct_of(*spec.schema, year=LONG), partition_by=("year",))
    for spec in DIMENSIONS
)


class Zone:
    """A group of tables under one folder, keyed by name."""

    def __init__(self, spark: SparkSession, root: str, specs: Iterable[TableSpec]):
        self.spark = spark
        self.tables = {spec.name: Table(spark, root, spec) for spec in specs}

    def __getitem__(self, name: str) -> Table:
        return self.tables[name]

    def read(self, specs: Iterable[TableSpec] | None = None) -> Tables:
        """Read all tables, or only those in ``specs``."""
        names = self.tables if specs is None else (spec.name for spec in specs)
        return {name: self[name].read() for name in names}

    def overwrite(self, tables: Tables, partitions: Partitions = None) -> None:
        """Concurrently overwrite the given tables, or only the given partitions of each."""
        run_concurrently(
            self.spark,
            lambda name: self[name].overwrite(tables[name], partitions),
            tables,
        )


class Lake:
    """All zones under one root, which may be on any file system that Spark can write to.

    The raw zone stores many pages per file, one JSON line each with the page's name and body. One
    file per page would produce billions of small (30 KB) files for a large catalog.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.fetch_log = Table(spark, root, FETCH_LOG)
        self.raw = RawTable(spark, root)
        self.raw_versions = RawVersions(spark, f"{root}/raw_versions")
        self.processed = Zone(spark, f"{root}/processed", PROCESSED_TABLES)
        self.warehouse = Zone(spark, f"{root}/warehouse", WAREHOUSE_TABLES)
        self.marts = Zone(spark, f"{root}/marts", (mart.spec for mart in MARTS))

    def table(self, spec: TableSpec) -> Table:
        """Return a table outside the main pipeline, such as a quarantine, summary or stream sink."""
        return Table(self.spark, f"{self.root}/derived", spec)

    def change_log(self, spec: TableSpec) -> ChangeLog:
        """Return a change log for a streaming table too large to rewrite in every micro-batch."""
        return ChangeLog(self.spark, f"{self.root}/derived", spec)
