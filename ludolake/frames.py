"""Utilities for creating, combining and running actions on DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

Tables = Mapping[str, DataFrame]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def get_partition_values(df: DataFrame, column: str = "year") -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as the load year."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by its unique ``key`` if it has at most half as many partitions as cores.

    Intended for highly compressed input that is expensive to process. Large scans are unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if df.rdd.getNumPartitions() * 2 <= num_cores
        else df
    )


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache ``frames`` within the block, preserving lineage to recover from executor loss."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently to improve cluster utilization.

    Waits for all actions to finish before raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
