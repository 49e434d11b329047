"""Warehouse audits for issues that the key constraint tests do not catch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.frames import Tables, get_partition_values, union_by_name
from ludolake.functions.arrays import names_where, coalesce_to_empty
from ludolake.functions.dates import release_date
from ludolake.functions.numbers import sum_or_zero
from ludolake.schemas import GAME_VALUES
from ludolake.scope import Scope

# Each entry is (bridge table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("game_genre", "game_id", "games"),
    ("game_genre", "genre_id", "genres"),
    ("game_platform", "game_id", "games"),
    ("game_platform", "platform_id", "platforms"),
)


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Find bridge table foreign keys with no parent row, which the marts would silently drop."""

    def find_orphans(bridge: str, column: str, parent: str) -> DataFrame:
        referenced_keys = (
            tables[bridge]
            .filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(
                F.count("*").alias("row_count"),
                F.min("year").alias("first_year"),
                F.max("year").alias("last_year"),
            )
        )
        orphans = referenced_keys.join(
            tables[parent].select(column).distinct(), column, "left_anti"
        )
        source_columns = (
            F.lit(bridge).alias("table_name"),
            F.lit(column).alias("column_name"),
        )
        return orphans.withColumnRenamed(column, "missing_id").select(
            *source_columns, "*"
        )

    return union_by_name(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def check_release_years(games: DataFrame) -> DataFrame:
    """Count release dates per load year that are missing, unparseable, in another year or valid."""
    date = release_date(F.col("released"))
    verdict = (
        F.when(F.year(date) == F.col("year"), "ok")
        .when(F.col("released").isNull(), "missing")
        .when(date.isNull(), "unreadable")
        .otherwise("other_year")
    )
    counts = games.groupBy("year", verdict.alias("verdict")).agg(
        F.count("*").alias("row_count")
    )
    year_total = F.sum("row_count").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("row_count") / year_total)


def reload_diff(stored: Tables, batch: Tables) -> DataFrame:
    """Return each game's change type and changed fields for the years ``batch`` would reload.

    The batch has one row per game and year, so a field is unchanged if and only if it has a single
    value across the stored and incoming rows. This avoids a join and collecting distinct values.
    """
    reload_filter = (
        F.col("year").isin(get_partition_values(batch["games"]))
        & F.col("game_id").isNotNull()
    )

    def union_stored_and_batch(table_name: str) -> DataFrame:
        sources = {False: stored[table_name], True: batch[table_name]}
        tagged = (
            df.withColumn("waiting", F.lit(is_incoming))
            for is_incoming, df in sources.items()
        )
        return union_by_name(tagged).filter(reload_filter)

    game_changes = (
        union_stored_and_batch("games")
        .groupBy("game_id", "year")
        .agg(
            F.min("waiting").alias("is_new"),
            (~F.max("waiting")).alias("is_gone"),
            names_where(
                {name: _has_multiple_values(name) for name in GAME_VALUES}
            ).alias("values"),
        )
    )
    game_labels = union_by_name(
        union_stored_and_batch(bridge)
        .withColumnRenamed(column, "label")
        .withColumn("field", F.lit(dimension))
        for bridge, column, dimension in FOREIGN_KEYS
        if dimension != "games"
    )
    label_changes = (
        game_labels.groupBy("game_id", "year", "field", "label")
        .agg(_has_multiple_values("waiting").alias("on_both_sides"))
        .filter(~F.col("on_both_sides"))
        .groupBy("game_id", "year")
        .agg(F.sort_array(F.collect_set("field")).alias("labels"))
    )
    is_matched = ~F.col("is_new") & ~F.col("is_gone")
    changed_fields = coalesce_to_empty(
        F.when(is_matched, F.concat("values", coalesce_to_empty("labels")))
    )
    change_type = (
        F.when(F.col("is_new"), "new")
        .when(F.col("is_gone"), "gone")
        .when(F.size(changed_fields) > 0, "changed")
        .otherwise("same")
    )
    return game_changes.join(label_changes, ["game_id", "year"], "left").select(
        "year",
        "game_id",
        change_type.alias("change"),
        changed_fields.alias("changed_fields"),
    )


def measure_staleness(
    games: DataFrame, catalog: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Measure each load year's staleness against the catalog to help prioritize refreshes.

    Of a year's ``stored_games``, ``gone`` counts those now out of scope or without a release date,
    and ``moved`` counts those now in another year, where a refresh would duplicate them.
    ``missing`` counts games that belong to the year but are not stored under it. ``added_since``
    is the growth in adds across all remaining games.
    """
    stored = (
        games.dropna(subset="game_id")
        .groupBy("game_id", "year")
        .agg(F.max("added").alias("stored_added"))
    )
    expected = scope.select(catalog.dropna(subset="released")).select(
        F.col("id").alias("game_id"),
        F.year("released").cast("long").alias("due_year"),
        "added",
    )
    years = F.array_distinct(F.array_compact(F.array("year", "due_year")))
    joined = stored.join(expected, "game_id", "full").withColumn(
        "concerns", F.explode(years)
    )
    is_stored, is_expected = (
        F.col("concerns") == F.col(column) for column in ("year", "due_year")
    )
    expected_count = F.count_distinct(F.when(is_expected, F.col("game_id")))
    added_delta = F.col("added") - F.col("stored_added")
    return joined.groupBy(F.col("concerns").alias("year")).agg(
        F.count_if(is_stored).alias("stored_games"),
        F.count_if(F.col("due_year").isNull()).alias("gone"),
        F.count_if(~is_expected).alias("moved"),
        (expected_count - F.count_if(is_stored & is_expected)).alias("missing"),
        sum_or_zero(F.when(is_stored & is_expected, added_delta)).alias("added_since"),
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    is_partially_null = F.count(column).between(1, F.count("*") - 1)
    return is_partially_null | ~F.min(column).eqNullSafe(F.max(column))
