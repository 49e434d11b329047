"""Versioned raw zone that stores each finished extraction as a new version of its years."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ludolake.frames import create_literal_df, union_by_name
from ludolake.schemas import LONG, RAW_PAGES, STRING, TableSpec, struct_of
from ludolake.storage.raw_table import RawTable
from ludolake.storage.table import Table

_FINISHED_RUNS = TableSpec(
    "finished_runs", struct_of(version=LONG, folder=STRING, years=ArrayType(LONG))
)


class RawVersions:
    """Store each run in its own folder, visible only once it is committed to ``finished_runs``.

    Runs are numbered from 1 in completion order, and a year's current version is its highest. Every
    run stores a full copy of its pages, so files are gzipped. Uncompressed files are also readable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root
        self._finished = Table(spark, root, _FINISHED_RUNS)

    @contextmanager
    def new_version(self, years: Iterable[int]) -> Iterator[RawTable]:
        """Yield an empty table and, on success, commit it as the current version of ``years``."""
        folder = uuid4().hex
        yield self._pages_of(folder)
        runs = self._runs()
        finished_runs = [*runs, (len(runs) + 1, folder, sorted(years))]
        self._finished.overwrite(
            create_literal_df(self.spark, finished_runs, _FINISHED_RUNS.schema)
        )

    def versions(self) -> DataFrame:
        """List each ``year`` and ``version``, even if empty, with the year's ``current_version``."""
        df = self._finished.read().select(F.explode("years").alias("year"), "version")
        return df.withColumn(
            "current_version", F.expr("max(version) OVER (PARTITION BY year)")
        )

    def read(self, year: int, version: int | None = None) -> DataFrame:
        """Read a year's pages at ``version``, defaulting to the current version."""
        runs = [
            run
            for run in self._runs()
            if year in run.years and version in (None, run.version)
        ]
        if not runs:
            raise FileNotFoundError(f"The raw zone has no such version of {year}")
        return self._pages_of(runs[-1].folder).read([year])

    def read_all(self) -> DataFrame:
        """Read the pages of all versions, adding a ``version`` column."""
        empty_df = create_literal_df(
            self.spark, [], struct_of(*RAW_PAGES.schema, version=LONG)
        )
        version_dfs = (
            self._pages_of(run.folder)
            .read(run.years)
            .withColumn("version", F.lit(run.version))
            for run in self._runs()
        )
        return union_by_name([empty_df, *version_dfs])

    def _runs(self) -> list[Row]:
        return sorted(self._finished.read().collect())

    def _pages_of(self, folder: str) -> RawTable:
        return RawTable(self.spark, f"{self._root}/runs/{folder}", gzipped=True)
