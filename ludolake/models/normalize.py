"""Normalize nested records into five tables per year.

Every builder takes all records, including duplicates, with their run's ``year`` and their input
order. A later duplicate of a game therefore contributes its labels, but its values are discarded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.frames import Tables
from ludolake.functions.arrays import coalesce_to_empty
from ludolake.functions.numbers import whole_number
from ludolake.operators.dedup import first_per_key, last_per_key
from ludolake.schemas import (
    DIMENSIONS,
    GAME_VALUES,
    GAMES,
    GENRES,
    PLATFORMS,
    TableSpec,
)
from ludolake.sources.page_json import INPUT_ORDER

GAME_FIELDS = ("id", *GAME_VALUES)
MODEL_FIELDS = (*GAME_FIELDS, "genres", "platforms")

# Field path to each dimension's array of (id, name) labels within a record.
_LABEL_PATHS = {GENRES.name: "genres", PLATFORMS.name: "platforms.platform"}


def normalize(records: DataFrame, last_only: bool = False) -> Tables:
    """Build all five tables, keyed by name. See :func:`build_dimension` for ``last_only``."""
    return {
        "games": build_games(records),
        "game_genre": build_bridge(records, GENRES),
        "game_platform": build_bridge(records, PLATFORMS),
        "genres": build_dimension(records, GENRES, last_only),
        "platforms": build_dimension(records, PLATFORMS, last_only),
    }


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten each record's labels to arrays of IDs, without deduplicating or cleaning."""
    id_lists = (
        coalesce_to_empty(f"{_LABEL_PATHS[spec.name]}.id").alias(f"{spec.key[0]}s")
        for spec in DIMENSIONS
    )
    return records.select(*INPUT_ORDER, "year", "game_id", *GAME_VALUES, *id_lists)


def build_games(records: DataFrame, **aggs: Column) -> DataFrame:
    """Keep the first record per game and year. Non-integer Metacritic scores become null."""
    games = first_per_key(
        records, ["game_id", "year"], INPUT_ORDER, GAME_VALUES, **aggs
    )
    cleaned = games.withColumn("metacritic", whole_number(F.col("metacritic")))
    return cleaned.select(*GAMES.schema.names, *aggs)


def build_bridge(records: DataFrame, dimension: TableSpec) -> DataFrame:
    """Return distinct (game, label) pairs per year. Null IDs are kept for data tests to flag."""
    label_id = F.explode(f"{_LABEL_PATHS[dimension.name]}.id").alias(*dimension.key)
    return records.select("game_id", label_id, "year").distinct()


def build_dimension(
    records: DataFrame, dimension: TableSpec, last_only: bool = False
) -> DataFrame:
    """Return the latest name per label ID and year, even if that name is null.

    ``last_only`` registers only the last label of each record, as legacy loaders did. It can drop
    IDs and exists to reproduce warehouses that were built that way.
    """
    labels = explode_labels(records, (dimension,))
    if last_only:
        labels = labels.filter("is_last")
    # A numeric max needs no sort and leaves only a few rows per page for the sort-based aggregate.
    last_position = F.max(F.shiftleft("pos", 32) + F.col("element")).alias("place")
    per_page = labels.groupBy("year", "label_id", "file_path", "name").agg(
        last_position
    )
    latest_names = last_per_key(
        per_page, ["year", "label_id"], ["file_path", "place"], ["name"]
    )
    return latest_names.withColumnRenamed("label_id", *dimension.key)


def compute_last_label_coverage(records: DataFrame) -> DataFrame:
    """Report whether ``last_only`` registers each label ID per year, and under which name."""
    latest_labels = last_per_key(
        explode_labels(records),
        ["year", "dim_table", "label_id"],
        ["is_last", *INPUT_ORDER, "element"],
        ["is_last", "name"],
    )
    coverage = latest_labels.withColumn("name", F.when(F.col("is_last"), F.col("name")))
    return coverage.withColumnRenamed("is_last", "registered")


def explode_labels(
    records: DataFrame, dimensions: tuple[TableSpec, ...] = DIMENSIONS
) -> DataFrame:
    """Explode records to one row per label, with its ``name`` and array index (``element``)."""
    label_arrays = (
        F.struct(
            F.lit(spec.name).alias("dim_table"),
            F.col(_LABEL_PATHS[spec.name]).alias("labels"),
        )
        for spec in dimensions
    )
    exploded = records.select("*", F.inline(F.array(*label_arrays))).select(
        "*",
        F.size("labels").alias("size"),
        F.posexplode("labels").alias("element", "label"),
    )
    return exploded.select(
        *records.drop("name").columns,
        "dim_table",
        "element",
        (F.col("element") == F.col("size") - 1).alias("is_last"),
        F.col("label.id").alias("label_id"),
        "label.name",
    )
