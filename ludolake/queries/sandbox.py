"""Temporary lakes in scratch storage for queries that write data."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.frames import Tables, union_by_name
from ludolake.schemas import DIMENSIONS, YEARLY_TABLES
from ludolake.storage.lake import Lake
from ludolake.storage.scratch import Scratch


def create_lake(spark: SparkSession, warehouse_tables: Tables | None = None) -> Lake:
    """Create a temporary lake, optionally seeding its warehouse with the given tables."""
    lake = Lake(spark, Scratch(spark).uri)
    lake.warehouse.overwrite(warehouse_tables or {})
    return lake


@contextmanager
def passing_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database, yield its name, and drop it from the metastore on exit."""
    name = f"sandbox_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder", {"folder": Scratch(spark).uri}
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def union_yearly_tables(tables: Tables) -> DataFrame:
    """Union the games table and both bridge tables, adding a ``table_name`` column."""
    names = (spec.name for spec in YEARLY_TABLES)
    return union_by_name(
        tables[name].withColumn("table_name", F.lit(name)) for name in names
    )


def union_dimensions(tables: Tables) -> DataFrame:
    """Union both dimension tables, keyed by ``dim_table`` and ``label_id``."""
    return union_by_name(
        tables[spec.name]
        .withColumnRenamed(*spec.key, "label_id")
        .select(F.lit(spec.name).alias("dim_table"), "*")
        for spec in DIMENSIONS
    )


def game_aggregates() -> tuple[Column, ...]:
    """Return aggregate expressions for the row count, distinct games and total ``added``."""
    return (
        F.count("*").alias("row_count"),
        F.count_distinct("game_id").alias("distinct_games"),
        F.sum("added").alias("total_added"),
    )


def summarize_warehouse(tables: Tables) -> DataFrame:
    """Count rows and sum ``added``, by year for games and bridges and by label for dimensions."""
    dimensions_df = union_dimensions(tables).withColumnRenamed(
        "dim_table", "table_name"
    )
    return (
        union_by_name([union_yearly_tables(tables).drop("name"), dimensions_df])
        .groupBy("table_name", "year", "label_id", "name")
        .agg(F.count("*").alias("row_count"), F.sum("added").alias("total_added"))
    )
