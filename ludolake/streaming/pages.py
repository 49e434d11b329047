"""Streaming tables built from raw pages, which may arrive out of order."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludolake.frames import (
    get_partition_values,
    run_concurrently,
    union_by_name,
    ensure_min_parallelism,
)
from ludolake.functions.dates import from_utc
from ludolake.models.normalize import explode_labels
from ludolake.operators.dedup import (
    deduplicate_within_batches,
    first_per_key,
    last_per_key,
)
from ludolake.plans.raw_zone import CORRUPT_PAGES, damaged_pages
from ludolake.schemas import (
    DIMENSIONS,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TableSpec,
    struct_of,
)
from ludolake.scope import MAJOR_PLATFORMS
from ludolake.sources.page_json import (
    CORRUPT_VERDICTS,
    INPUT_ORDER,
    flatten_results,
    parse_pages,
    read_records,
)
from ludolake.storage.lake import Lake
from ludolake.storage.scratch import Scratch
from ludolake.streaming.runner import StreamRun, idempotent_sum

_GAME_VALUES = {"name": STRING, "released": STRING, "rating": DOUBLE, "added": LONG}

LIVE_GAMES = TableSpec(
    "live_games",
    struct_of(year=LONG, game_id=LONG, file_path=STRING, **_GAME_VALUES, copies=LONG),
    key=("game_id", "year"),
)
LIVE_GENRE_PLATFORM_COUNTS = TableSpec(
    "live_genre_platform_counts",
    struct_of(genre_id=LONG, platform_id=LONG, games_count=LONG, batch_id=LONG),
    key=("genre_id", "platform_id"),
)

# Store each name's landing time and source position so late pages can be ranked against it.
_OCCURRENCE_SCHEMA = struct_of(
    last_seen_at=TIMESTAMP, file_path=STRING, pos=LONG, element=LONG
)
LIVE_DIMENSIONS = {
    spec.name: replace(
        spec,
        name=f"live_{spec.name}",
        schema=struct_of(*spec.schema, *_OCCURRENCE_SCHEMA, first_seen_at=TIMESTAMP),
    )
    for spec in DIMENSIONS
}


def follow_games(pages: DataFrame, lake: Lake, run: StreamRun) -> StreamingQuery:
    """Deduplicate games to the first record in input order, like the batch job, and count copies.

    A late page takes precedence if it sorts earlier. A new version of a page updates games whose
    position is unchanged and adds to the copy count; redelivery of the same version is ignored.
    Corrupt pages are recorded in a separate table. The selected records are held in keyed state,
    so a micro-batch writes only the games on its pages and reads no others.
    """
    games_log = lake.change_log(LIVE_GAMES)
    corrupt_table = lake.table(CORRUPT_PAGES)
    deduped_df = pages.dropDuplicates(["file_path", "landed_at"])
    df = flatten_results(
        parse_pages(deduped_df, ["id", *_GAME_VALUES]), keep_pages=True
    )
    # A streaming query has a single sink, so each corrupt page passes through as its own group.
    corrupt_path = F.when(F.col("verdict").isin(*CORRUPT_VERDICTS), F.col("file_path"))
    first_records_df = first_per_key(
        df.withColumn("damaged", corrupt_path).filter(
            "pos IS NOT NULL OR damaged IS NOT NULL"
        ),
        [*LIVE_GAMES.key, "damaged"],
        [*INPUT_ORDER, -F.unix_micros(from_utc(F.col("landed_at")))],
        ["file_path", "verdict", *_GAME_VALUES],
        copies=F.count("*"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(lake.spark) as scratch:
            updates_df = scratch.keep(batch_df)
            games_log.upsert(updates_df.filter(F.col("damaged").isNull()), batch_id)
            corrupt_table.upsert(damaged_pages(updates_df))

    return run.start(first_records_df, upsert_batch, "update")


def follow_dimensions(pages: DataFrame, lake: Lake, run: StreamRun) -> StreamingQuery:
    """Maintain the latest name and the first and last seen times of each genre and platform."""

    def get_latest_labels(df: DataFrame, key: list[str]) -> DataFrame:
        order_cols = _OCCURRENCE_SCHEMA.names
        first_seen_at = F.min("first_seen_at")
        return last_per_key(
            df, key, order_cols, ["name", *order_cols], first_seen_at=first_seen_at
        )

    def upsert_dimension(labels_df: DataFrame, name: str) -> None:
        table = lake.table(LIVE_DIMENSIONS[name])
        (key,) = table.spec.key
        updates_df = labels_df.filter(F.col("dim_table") == name).withColumnRenamed(
            "label_id", key
        )
        table.rewrite(
            get_latest_labels(union_by_name([table.read(), updates_df]), [key])
        )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        df = read_records(
            ensure_min_parallelism(batch_df, "file_path"), ["genres", "platforms"]
        )
        timestamp_cols = dict.fromkeys(
            ("first_seen_at", "last_seen_at"), F.col("landed_at")
        )
        occurrences_df = (
            explode_labels(df).dropna(subset="label_id").withColumns(timestamp_cols)
        )
        with Scratch(lake.spark) as scratch:
            labels_df = scratch.keep(
                get_latest_labels(occurrences_df, ["label_id", "dim_table"])
            )
            run_concurrently(
                lake.spark,
                partial(upsert_dimension, labels_df),
                get_partition_values(labels_df, "dim_table"),
            )

    return run.start(pages, merge_batch)


def follow_genre_platform_counts(
    pages: DataFrame, lake: Lake, run: StreamRun
) -> StreamingQuery:
    """Maintain exact distinct game counts per genre and major platform.

    A game's genres and platforms may come from different pages, so its distinct labels are held in
    keyed state. A stream-stream join of new labels emits each of a game's combinations once, when
    the second label arrives, and each micro-batch adds only those combinations to the counts.
    """
    table = lake.table(LIVE_GENRE_PLATFORM_COUNTS)

    def get_distinct_labels(
        field: str, ids_path: str, alias: str, condition: Column
    ) -> DataFrame:
        df = read_records(pages, ["id", field]).select(
            "game_id", F.explode(ids_path).alias(alias)
        )
        return deduplicate_within_batches(
            df.dropna().filter(condition), *df.columns
        ).dropDuplicates()

    def increment_counts(combinations_df: DataFrame, batch_id: int) -> None:
        increments_df = combinations_df.withColumn("games_count", F.lit(1))
        total = idempotent_sum("games_count", batch_id).alias("games_count")
        totals_df = (
            union_by_name([increments_df, table.read()])
            .groupBy(*table.spec.key)
            .agg(total)
        )
        table.rewrite(totals_df.withColumn("batch_id", F.lit(batch_id)))

    is_major = F.col("platform_id").isin(*MAJOR_PLATFORMS)
    genres_df = get_distinct_labels("genres", "genres.id", "genre_id", F.lit(True))
    platforms_df = get_distinct_labels(
        "platforms", "platforms.platform.id", "platform_id", is_major
    )
    return run.start(genres_df.join(platforms_df, "game_id"), increment_counts)
