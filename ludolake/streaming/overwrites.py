"""Streaming yearly genre engagement that stays correct when reruns overwrite raw pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from ludolake.frames import union_by_name, ensure_min_parallelism
from ludolake.functions.numbers import sum_or_zero
from ludolake.functions.pages import is_page
from ludolake.operators.dedup import first_per_key, last_per_key
from ludolake.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, TableSpec, struct_of
from ludolake.sources.page_json import INPUT_ORDER, flatten_results, parse_pages
from ludolake.storage.change_log import ChangeLog
from ludolake.storage.lake import Lake
from ludolake.storage.scratch import Scratch
from ludolake.streaming.runner import StreamRun, idempotent_sum

_TOTALS = {"games_count": LONG, "games_with_added": LONG, "added": LONG}

# A page version with no records still gets a placeholder row to preserve its landing time.
LANDED_RECORDS = TableSpec(
    "landed_records",
    struct_of(
        file_path=STRING,
        landed_at=TIMESTAMP,
        pos=LONG,
        year=LONG,
        game_id=LONG,
        added=LONG,
        genre_ids=ArrayType(LONG),
        live=BOOLEAN,
    ),
    key=("file_path", "landed_at", "pos"),
)
LIVE_GENRE_TOTALS = TableSpec(
    "live_genre_totals",
    struct_of(year=LONG, genre_id=LONG, **_TOTALS, batch_id=LONG),
    key=("year", "genre_id"),
)


def follow_genre_engagement(
    pages: DataFrame, lake: Lake, run: StreamRun
) -> StreamingQuery:
    """Maintain game counts and ``added`` totals per year and genre from the latest page versions.

    A game takes ``added`` from its first record in input order and genres from all its records.
    Each micro-batch updates only the games on new or superseded page versions, retracting their
    old contribution from the totals and adding the new one. Stale and duplicate page versions
    are ignored.
    """
    change_log = lake.change_log(LANDED_RECORDS)
    totals = lake.table(LIVE_GENRE_TOTALS)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(lake.spark) as scratch:
            changes_df = scratch.keep(
                _changed_records(batch_df, change_log, batch_id, scratch)
            )
            change_log.upsert(changes_df, batch_id)
            game_keys_df = scratch.keep(
                changes_df.select("game_id", "year").dropna().distinct()
            )
            retractions = _genre_deltas(
                change_log.look_up(game_keys_df, batch_id - 1), -1
            )
            additions = _genre_deltas(change_log.look_up(game_keys_df, batch_id), 1)
            sums = (idempotent_sum(name, batch_id).alias(name) for name in _TOTALS)
            updated_df = (
                union_by_name([totals.read(), retractions, additions])
                .groupBy(*totals.spec.key)
                .agg(*sums)
            )
            totals.rewrite(updated_df.withColumn("batch_id", F.lit(batch_id)))

    return run.start(pages.filter(is_page(F.col("file_path"))), update_totals)


def genre_engagement(lake: Lake) -> DataFrame:
    """Return the current game count and ``total_added`` for each year and genre that has games."""
    total_added = F.when(F.col("games_with_added") > 0, F.col("added")).alias(
        "total_added"
    )
    totals_df = lake.table(LIVE_GENRE_TOTALS).read().filter(F.col("games_count") > 0)
    return totals_df.select("year", "genre_id", "games_count", total_added)


def _changed_records(
    batch_df: DataFrame, change_log: ChangeLog, batch_id: int, scratch: Scratch
) -> DataFrame:
    """Return records from newer page versions as ``live``, and superseded ones as not ``live``."""
    parsed_df = parse_pages(
        ensure_min_parallelism(batch_df, "file_path"), ["id", "added", "genres"]
    )
    value_cols = ["landed_at", "year", "results"]
    latest_df = scratch.keep(
        last_per_key(parsed_df, ["file_path"], ["landed_at"], value_cols)
    )
    existing_df = scratch.keep(
        change_log.look_up(latest_df.select("file_path"), batch_id - 1).filter("live")
    )
    stored_times_df = existing_df.groupBy("file_path").agg(
        F.max("landed_at").alias("stored_at")
    )
    is_newer = F.col("stored_at").isNull() | (F.col("landed_at") > F.col("stored_at"))
    newer_df = latest_df.join(stored_times_df, "file_path", "left").filter(is_newer)
    incoming_df = flatten_results(newer_df, keep_pages=True).withColumns(
        {"genre_ids": F.col("genres.id"), "live": F.lit(True)}
    )
    stale_df = existing_df.join(newer_df, "file_path", "left_semi").withColumn(
        "live", F.lit(False)
    )
    return stale_df.unionByName(incoming_df.select(*stale_df.columns))


def _genre_deltas(records_df: DataFrame, sign: int) -> DataFrame:
    exploded_df = records_df.filter("live").withColumn(
        "genre_id", F.explode_outer("genre_ids")
    )
    genre_ids = F.collect_set("genre_id")
    games_df = first_per_key(
        exploded_df, ["game_id", "year"], INPUT_ORDER, ["added"], genre_ids=genre_ids
    )
    totals = zip(_TOTALS, (F.count("*"), F.count("added"), sum_or_zero("added")))
    by_genre = games_df.withColumn("genre_id", F.explode("genre_ids")).groupBy(
        "year", "genre_id"
    )
    return by_genre.agg(*((sign * total).alias(name) for name, total in totals))
