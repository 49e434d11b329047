"""Explicit schemas for every layer. Avoiding inference prevents schema drift between years."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(*fields: StructField, **types: DataType) -> StructType:
    """Build a struct from ``fields`` followed by one nullable field per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout. ``gzipped`` enables compression for JSON files."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    gzipped: bool = False


LABEL = struct_of(id=LONG, name=STRING)
LABEL_ARRAYS = {
    "genres": ArrayType(LABEL),
    "platforms": ArrayType(struct_of(platform=LABEL)),
    "stores": ArrayType(struct_of(store=struct_of(id=LONG))),
}
USER_MEASURES = {
    "rating": DOUBLE,
    "ratings_count": LONG,
    "added": LONG,
    "playtime": LONG,
}
GAME_VALUES = ("name", "released", *USER_MEASURES, "metacritic")

# One element of a page's results array. metacritic is a double because it may arrive as 80.0.
RECORD = struct_of(
    id=LONG,
    name=STRING,
    released=STRING,
    **USER_MEASURES,
    metacritic=DOUBLE,
    **LABEL_ARRAYS
)

CATALOG_GAMES = TableSpec(
    "catalog_games",
    struct_of(
        id=LONG,
        name=STRING,
        released=DATE,
        **USER_MEASURES,
        metacritic=LONG,
        **LABEL_ARRAYS
    ),
    key=("id",),
)
FETCH_LOG = TableSpec(
    "fetch_log",
    struct_of(
        attempt_id=LONG,
        run_id=LONG,
        feed=STRING,
        year=LONG,
        kind=STRING,
        range_start=DATE,
        range_end=DATE,
        page=LONG,
        attempt=LONG,
        requested_at=TIMESTAMP,
        http_status=LONG,
        net_error=STRING,
        elapsed_ms=LONG,
        total_count=LONG,
        results_count=LONG,
    ),
    key=("attempt_id",),
    partition_by=("year",),
)
RAW_PAGES = TableSpec(
    "raw_pages",
    struct_of(file_path=STRING, year=LONG, landed_at=TIMESTAMP, body=STRING),
    key=("year", "file_path"),
    partition_by=("year",),
    file_format="json",
)

GAMES = TableSpec(
    "games",
    struct_of(
        game_id=LONG,
        name=STRING,
        released=STRING,
        **USER_MEASURES,
        metacritic=LONG,
        year=LONG
    ),
    key=("game_id",),
    partition_by=("year",),
)
GAME_GENRE = TableSpec(
    "game_genre",
    struct_of(game_id=LONG, genre_id=LONG, year=LONG),
    key=("game_id", "genre_id"),
    partition_by=("year",),
)
GAME_PLATFORM = TableSpec(
    "game_platform",
    struct_of(game_id=LONG, platform_id=LONG, year=LONG),
    key=("game_id", "platform_id"),
    partition_by=("year",),
)
GENRES = TableSpec("genres", struct_of(genre_id=LONG, name=STRING), key=("genre_id",))
PLATFORMS = TableSpec(
    "platforms", struct_of(platform_id=LONG, name=STRING), key=("platform_id",)
)

BRIDGES = (GAME_GENRE, GAME_PLATFORM)
YEARLY_TABLES = (GAMES, *BRIDGES)
DIMENSIONS = (GENRES, PLATFORMS)
WAREHOUSE_TABLES = (*YEARLY_TABLES, *DIMENSIONS)
