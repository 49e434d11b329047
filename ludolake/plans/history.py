"""Maintain an SCD Type 2 history of games, preserving versions that a reload would overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.frames import union_by_name
from ludolake.operators.dedup import last_per_key
from ludolake.schemas import GAMES, LONG, TableSpec, struct_of
from ludolake.storage.table import Table

# Games are deduplicated by keeping the row that sorts last by these columns, in this order.
_TRACKED_COLUMNS = (
    "year",
    "added",
    "ratings_count",
    "rating",
    "playtime",
    "metacritic",
    "released",
    "name",
)

# Rows are partitioned by the load that closed them. This sentinel marks rows that are still open.
_OPEN_VERSION = 0

GAME_HISTORY = TableSpec(
    "game_history",
    struct_of(
        *struct_of(game_id=LONG, valid_from=LONG, valid_to=LONG),
        *GAMES.schema[1:],
        ended_by=LONG,
    ),
    key=("game_id", "valid_from"),
    partition_by=("ended_by",),
)


def update_game_history(games: DataFrame, history: Table, load_id: int) -> None:
    """Update the history from a full snapshot of ``games`` taken after ``load_id`` (1-based).

    ``valid_from`` is the load in which a version first appeared, and ``valid_to`` is the first in
    which the game changed or was absent. Only open rows are read and rewritten, in one step, so
    closed rows never change and reapplying the latest load is idempotent.
    """
    recent = history.read().filter(
        (F.col("ended_by") == _OPEN_VERSION) | (F.col("ended_by") >= load_id)
    )
    if (
        load_id < 1
        or not recent.filter(F.greatest("valid_from", "valid_to") > load_id).isEmpty()
    ):
        raise ValueError(
            f"Loads are recorded in ascending order from 1, so {load_id} cannot follow"
        )

    snapshot = last_per_key(
        games.filter(F.col("game_id").isNotNull()),
        ["game_id"],
        _TRACKED_COLUMNS,
        _TRACKED_COLUMNS,
    )
    source = snapshot.select("game_id", F.struct(*_TRACKED_COLUMNS).alias("new"))
    target = history.read([_OPEN_VERSION]).select(
        "game_id", "valid_from", F.struct(*_TRACKED_COLUMNS).alias("old")
    )
    has_changed = ~F.col("old").eqNullSafe(F.col("new"))
    valid_from = F.col("valid_from")
    open_row = F.col("new").withField(
        "valid_from", F.when(has_changed, load_id).otherwise(valid_from)
    )
    closed_row = F.when(
        has_changed & (valid_from < load_id),
        F.col("old").withField("valid_from", valid_from),
    )
    rows_by_partition = F.create_map(
        F.lit(_OPEN_VERSION), open_row, F.lit(load_id), closed_row
    )
    versions = (
        target.join(source, "game_id", "full")
        .select("game_id", F.explode(rows_by_partition).alias("ended_by", "row"))
        .filter(F.col("row").isNotNull())
        .select(
            "*", "row.*", F.nullif("ended_by", F.lit(_OPEN_VERSION)).alias("valid_to")
        )
    )
    history.rewrite(
        union_by_name([history.read([load_id]), versions.drop("row")]),
        [_OPEN_VERSION, load_id],
    )
