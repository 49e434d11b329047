"""File-based table with a fixed schema that supports idempotent reloads.

Plain Parquet has no ``DELETE`` or ``MERGE``, so both are implemented as partition overwrites.
Concurrent writers are not supported.
"""

import json
import secrets
from collections.abc import Collection

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ludolake.frames import create_literal_df
from ludolake.schemas import TableSpec, struct_of
from ludolake.storage.files import Location
from ludolake.storage.scratch import Scratch

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "mode": "FAILFAST",
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}
# JSON is highly repetitive, so even the fastest level compresses it well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

Partitions = Collection[int] | Collection[tuple[int, ...]] | None


class Table:
    """A table defined by ``spec`` and stored at ``root/<name>``.

    A ``partitions`` argument holds values of the first partition column or tuples of values of the
    leading partition columns; None selects the whole table. Writes create the table if needed.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._folder = Location(spark, self.path)
        self._journal = Location(spark, f"{root}/_journal/{spec.name}")
        self._staging = f"{root}/_staging"
        self._options = _FORMAT_OPTIONS[spec.file_format]

    def exists(self) -> bool:
        return self._folder.exists() or self._unfinished_rewrite() is not None

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read ``partitions`` without listing the others. A missing table reads as empty.

        The result reflects any pending rewrite recorded in the journal.
        """
        existing_df = self._scan(partitions)
        pending_rewrite = self._unfinished_rewrite()
        if pending_rewrite is None:
            return existing_df
        staged_df, replaced_partitions = pending_rewrite
        staged_df = staged_df.where(self._within(partitions))
        return existing_df.where(~self._within(replaced_partitions)).unionByName(
            staged_df
        )

    def read_stream(self) -> DataFrame:
        """Stream the table, reading each file once. Rewritten rows are emitted again."""
        reader = self.spark.readStream.format(self.spec.file_format).options(
            **self._options
        )
        return reader.schema(self.spec.schema).load(self.path)

    def partitions(self) -> list[tuple[int, ...]]:
        """Return the integer partition values parsed from the directory names."""
        columns = self.spec.partition_by
        folders = self._folder.glob("/".join(f"{column}=*" for column in columns))
        paths = (folder.uri.split("/")[-len(columns) :] for folder in folders)
        return sorted(
            tuple(int(part.partition("=")[2]) for part in path) for path in paths
        )

    def append(self, df: DataFrame) -> None:
        self._finish_rewrite()
        # Hadoop commits everything in the attempt directory, including output left by a killed
        # job. A random attempt ID isolates this write in its own directory.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").save(self.path)

    def overwrite(self, df: DataFrame, partitions: Partitions = None) -> None:
        """Overwrite ``partitions`` with the matching rows of ``df``, emptying any that have none.

        Existing rows remain until the new ones are computed. If the job fails during the swap,
        rerun it. Use :meth:`rewrite` for data that cannot be recomputed.
        """
        if self.spec.partition_by:
            self._finish_rewrite()
            self._overwrite(df, partitions)
        else:
            self.rewrite(df)

    def clear(self, partitions: Collection[int]) -> None:
        """Truncate ``partitions``, ignoring a missing table or partition."""
        self._finish_rewrite()
        for folder in self._partition_folders(partitions):
            self._empty(folder)

    def rewrite(self, df: DataFrame, partitions: Partitions = None) -> None:
        """Like :meth:`overwrite`, but safe when ``df`` is derived from this table.

        The data is staged next to the table and recorded in a journal before any existing file is
        modified. If the job fails at any point, readers see either all old rows or all new rows,
        and the next write completes the swap.
        """
        if not self.exists():
            self._overwrite(df, partitions)
            return
        self._finish_rewrite()
        with Scratch(self.spark, self._staging) as staging:
            self._conform(df).where(self._within(partitions)).write.parquet(staging.uri)
            values = None if partitions is None else _as_tuples(partitions)
            entry = {"rows": staging.uri.rpartition("/")[2], "partitions": values}
            self._journal.write_text(json.dumps(entry) + "\n")
            self._finish_rewrite()

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` on the table key, using null-safe equality.

        The key determines the partition, so only partitions present in ``df`` are scanned. Those
        with a matching key are rewritten, and the rest are appended to. ``df`` is evaluated
        multiple times.
        """
        if not self.exists():
            self.append(df)
            return
        df = self._conform(df)
        affected_partitions = self._partitions_of(df)
        existing_df = self.read(affected_partitions)
        matched_partitions = self._partitions_of(
            self._match(existing_df, df, "left_semi")
        )
        if matched_partitions:
            unmatched_df = self._conform(self._match(existing_df, df, "left_anti"))
            self.rewrite(unmatched_df.unionByName(df), matched_partitions)
        if affected_partitions - matched_partitions:
            self.append(
                df.where(self._within(affected_partitions - matched_partitions))
            )

    def delete(self, df: DataFrame) -> None:
        """Delete rows matching the keys in ``df``, rewriting only the affected partitions."""
        if partitions := self._partitions_of(df):
            self.rewrite(
                self._match(self.read(partitions), df, "left_anti"), partitions
            )

    def declare_schema(self) -> None:
        """Write a Parquet summary file so the table can be queried even when it is empty."""
        fields = (
            field
            for field in self.spec.schema
            if field.name not in self.spec.partition_by
        )
        buffer = pa.BufferOutputStream()
        pq.write_metadata(to_arrow_schema(struct_of(*fields)), buffer)
        (self._folder / "_common_metadata").write_bytes(buffer.getvalue().to_pybytes())

    def _match(self, target: DataFrame, source: DataFrame, how: str) -> DataFrame:
        keys_df = source.select(
            *(F.col(name).alias(f"_{name}") for name in self.spec.key)
        )
        return target.join(
            keys_df, [F.expr(f"{name} <=> _{name}") for name in self.spec.key], how
        )

    def _partitions_of(self, df: DataFrame) -> set[tuple[int, ...]]:
        partitions_df = self._conform(df).select(*self.spec.partition_by).distinct()
        return set(map(tuple, partitions_df.collect()))

    def _scan(self, partitions: Partitions) -> DataFrame:
        schema = self.spec.schema
        folders = (
            [self._folder]
            if partitions is None
            else self._partition_folders(partitions)
        )
        if not (folders and self._folder.exists()):
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.format(self.spec.file_format).schema(schema)
        paths = [folder.uri for folder in folders]
        return reader.load(paths, basePath=self.path, **self._options).selectExpr(
            *schema.names
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()})" for f in self.spec.schema
        )
        return df.selectExpr(*casts)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._conform(df)
        if self.spec.cluster_by:
            df = df.orderBy(*self.spec.cluster_by)
        writer = df.write.format(self.spec.file_format).options(**self._options)
        if self.spec.gzipped:
            writer = writer.options(**_GZIP_OPTIONS)
        return writer.partitionBy(*self.spec.partition_by)

    def _within(self, partitions: Partitions) -> Column:
        if partitions is None:
            return F.lit(True)
        values = _as_tuples(partitions)
        if not values:
            return F.lit(False)
        columns = self.spec.partition_by[: len(values[0])]
        if len(columns) == 1:
            return F.col(columns[0]).isin([value for (value,) in values])
        return F.concat_ws("/", *columns).isin(
            ["/".join(map(str, value)) for value in values]
        )

    def _partition_folders(
        self, partitions: Partitions, innermost: bool = False
    ) -> list[Location]:
        """List existing directories for ``partitions``, at the leaf level if ``innermost``."""
        columns = self.spec.partition_by
        wildcards = ("*",) * len(columns) if innermost else ()
        paths = (
            "/".join(
                f"{column}={part}" for column, part in zip(columns, value + wildcards)
            )
            for value in ([("*",)] if partitions is None else _as_tuples(partitions))
        )
        return [folder for path in paths for folder in self._folder.glob(path)]

    def _overwrite(self, df: DataFrame, partitions: Partitions) -> None:
        writer = self._writer(df.where(self._within(partitions))).mode("overwrite")
        if not self.spec.partition_by:
            writer.save(self.path)
            return
        # Dynamic partition overwrite replaces all partitions at job commit, but skips those with
        # no new rows. Detect these stale partitions by checking whether an old file still exists.
        folders = self._partition_folders(partitions, innermost=True)
        old_files = [folder.any_data_file() for folder in folders]
        writer.option("partitionOverwriteMode", "dynamic").save(self.path)
        for folder, old_file in zip(folders, old_files):
            if old_file and old_file.exists():
                self._empty(folder)

    def _empty(self, partition: Location) -> None:
        columns = self.spec.partition_by
        depth = 1 + columns.index(partition.uri.rpartition("/")[2].partition("=")[0])
        empty_df = create_literal_df(self.spark, [], self.spec.schema).drop(
            *columns[:depth]
        )
        writer = empty_df.write.format(self.spec.file_format).mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "static")
        writer.partitionBy(*columns[depth:]).save(partition.uri)

    def _unfinished_rewrite(self) -> tuple[DataFrame, Partitions] | None:
        journal_text = self._journal.read_text() if self._journal.exists() else ""
        # The trailing newline is the commit marker, so a truncated entry has no effect.
        if not journal_text.endswith("\n"):
            return None
        entry = json.loads(journal_text)
        reader = self.spark.read.schema(self.spec.schema)
        return reader.parquet(f"{self._staging}/{entry['rows']}"), entry["partitions"]

    def _finish_rewrite(self) -> None:
        pending_rewrite = self._unfinished_rewrite()
        if pending_rewrite:
            self._overwrite(*pending_rewrite)
            self._journal.write_text("")


def _as_tuples(partitions: Collection) -> list[tuple[int, ...]]:
    return sorted(
        (value,) if isinstance(value, int) else tuple(value) for value in partitions
    )
