"""Read a raw zone that stores one file per page in ``year=Y`` partition directories."""

import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.frames import create_literal_df, get_shuffle_partitions, union_by_name
from ludolake.functions.dates import as_utc
from ludolake.functions.pages import year_partition_path
from ludolake.schemas import STRING, struct_of
from ludolake.storage.files import Location
from ludolake.storage.scratch import Scratch

_LISTING_SCHEMA = "folder string, name string, is_folder boolean, modified_ns long"
_FILES_PER_BATCH = 256


def read_page_files(
    spark: SparkSession, root: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Read each file in the partitions for ``years`` (default: all) as a raw pages row.

    Spark's file sources skip empty files and names that start with ``_`` or ``.``, but an empty
    page must fail its year, and a manually added ``_patch.json`` is a valid page. Instead, tasks
    list directories breadth-first, each directory in a single task, and then read the files in
    parallel. Local listings are streamed; other Arrow file systems load one directory's listing
    into memory at a time.

    Content that is not valid UTF-8 is prefixed with an error marker, making it a corrupt page.
    """
    pattern = "year=*" if years is None else "year={%s}" % ",".join(map(str, years))
    dir_rows = [
        (directory.uri, "") for directory in Location(spark, root).glob(pattern)
    ]
    dirs_df = create_literal_df(spark, dir_rows, struct_of(folder=STRING, name=STRING))

    def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
        if uri.startswith("file:"):
            return fs.LocalFileSystem(), uri.removeprefix("file:")
        return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    def list_entries(uri: str, subdir: str) -> Iterator[tuple[str, bool, int]]:
        filesystem, path = resolve_filesystem(uri)
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(f"{path}/{subdir}") as entries:
                yield from (
                    (item.name, item.is_dir(), item.stat().st_mtime_ns)
                    for item in entries
                )
        else:
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{path}/{subdir}".rstrip("/"))
            )
            yield from (
                (item.base_name, not item.is_file, item.mtime_ns or 0)
                for item in entries
            )

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent in (row for batch in batches for row in batch.to_pylist()):
            uri, subdir = parent["folder"], parent["name"] and f"{parent['name']}/"
            entries = (
                {
                    "folder": uri,
                    "name": subdir + name,
                    "is_folder": is_dir,
                    "modified_ns": mtime_ns,
                }
                for name, is_dir, mtime_ns in list_entries(uri, subdir)
            )
            while chunk := list(islice(entries, _FILES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk)

    def decode_body(data: bytes) -> str:
        try:
            return data.decode()
        except UnicodeDecodeError:
            return f"Invalid UTF-8: {data.decode(errors='backslashreplace')}"

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_cached = cache(resolve_filesystem)
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(_FILES_PER_BATCH):
                bodies = []
                for uri, name in zip(
                    chunk["folder"].to_pylist(), chunk["name"].to_pylist()
                ):
                    filesystem, path = resolve_cached(uri)
                    with filesystem.open_input_stream(
                        f"{path}/{name}", compression=None
                    ) as stream:
                        bodies.append(decode_body(stream.read()))
                yield chunk.append_column("body", pa.array(bodies, pa.string()))

    scratch = Scratch(spark)
    num_partitions = get_shuffle_partitions(spark)
    listing_dfs = []
    while not listing_dfs or not dirs_df.isEmpty():
        partitioned_df = dirs_df.repartition(num_partitions, "folder", "name")
        listing_dfs.append(
            scratch.keep(partitioned_df.mapInArrow(list_directories, _LISTING_SCHEMA))
        )
        dirs_df = listing_dfs[-1].filter("is_folder")
    # The listing is tiny compared to the files, so set the partition count to stop AQE coalescing.
    paths_df = (
        union_by_name(listing_dfs)
        .filter("NOT is_folder")
        .repartition(num_partitions, "name")
    )
    files_df = paths_df.mapInArrow(read_files, f"{_LISTING_SCHEMA}, body string")
    year = F.substring_index("folder", "=", -1).cast("long")
    return files_df.select(
        year_partition_path(year, F.col("name")).alias("file_path"),
        year.alias("year"),
        as_utc(F.timestamp_micros(F.expr("modified_ns DIV 1000"))).alias("landed_at"),
        "body",
    )
