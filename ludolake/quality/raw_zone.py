"""Audits of the pages landed in the raw zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludolake.functions.arrays import coalesce_to_empty
from ludolake.functions.numbers import ceil_div, sum_or_zero
from ludolake.functions.pages import split_page_path
from ludolake.models.normalize import GAME_FIELDS, MODEL_FIELDS, explode_labels
from ludolake.operators.dedup import first_per_key
from ludolake.operators.paging import split_into_page_blocks, with_missing_pages
from ludolake.schemas import GAME_VALUES
from ludolake.scope import PAGE_SIZE
from ludolake.sources import page_json
from ludolake.storage.scratch import materialize

_PAGES_PER_BLOCK = 1024


def build_page_inventory(pages: DataFrame) -> DataFrame:
    """Return each page's name, range record count, next-page flag and ordered game ids."""
    return page_json.parse_pages(pages, ["id"]).select(
        "year",
        F.substring_index("file_path", "/", -1).alias("page_name"),
        F.col("count").alias("range_count"),
        F.col("next").isNotNull().alias("has_next"),
        F.col("results.id").alias("game_ids"),
    )


def check_page_structure(pages: DataFrame) -> DataFrame:
    """Return each file's parse status, record count, and whether it would fail its year's load."""
    verdict = F.col("verdict")
    record_count = F.when(verdict == "ok", F.size("results")).when(
        verdict == "no_results", 0
    )
    return page_json.parse_pages(pages, ["id"]).select(
        "file_path",
        "year",
        "verdict",
        record_count.cast("long").alias("records"),
        verdict.isin(*page_json.CORRUPT_VERDICTS).alias("fails_year"),
    )


def range_completeness(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Check each landed date range against the record count reported in its pages.

    A range is ``complete`` if no page is missing and its distinct game count matches. Catalog
    changes during pagination shift games between pages, causing skipped or duplicate records.
    """
    valid_pages = page_json.parse_pages(pages, ["id"]).filter(F.col("verdict") == "ok")
    ids = F.col("results.id").alias("ids")
    ids_by_page = valid_pages.select(*split_page_path(F.col("file_path")), "count", ids)
    # Materialize the ids so the three aggregations below don't each re-parse every page.
    found_pages = materialize(ids_by_page.filter(F.col("page").isNotNull()))
    range_stats = found_pages.groupBy("range_path").agg(
        F.coalesce(F.max("count"), F.lit(0)).alias("expected_records"),
        F.count("*").alias("pages_found"),
        F.sum(F.size("ids")).alias("records"),
    )
    game_counts = (
        found_pages.select("range_path", F.explode_outer("ids").alias("id"))
        .groupBy("range_path")
        .agg(F.count_distinct("id").alias("distinct_games"))
    )
    expected_counts = range_stats.withColumn(
        "pages", ceil_div(F.col("expected_records"), page_size)
    )
    missing_pages = coalesce_to_empty("missing_pages")
    is_complete = (F.size(missing_pages) == 0) & (
        F.col("distinct_games") == F.col("expected_records")
    )
    return (
        range_stats.join(game_counts, "range_path")
        .join(_find_missing_pages(expected_counts, found_pages), "range_path", "left")
        .select(
            "range_path",
            "expected_records",
            "pages_found",
            missing_pages.alias("missing_pages"),
            "records",
            "distinct_games",
            is_complete.alias("complete"),
        )
    )


def _find_missing_pages(
    expected_counts: DataFrame, found_pages: DataFrame
) -> DataFrame:
    blocks = split_into_page_blocks(expected_counts, F.col("pages"), _PAGES_PER_BLOCK)
    return (
        with_missing_pages(blocks, found_pages, _PAGES_PER_BLOCK)
        .select("range_path", F.explode("missing").alias("page"))
        .groupBy("range_path")
        .agg(F.sort_array(F.collect_list("page")).alias("missing_pages"))
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Count records by year, field and JSON type.

    This exposes renamed or retyped fields, which the fixed schema silently reads as null.
    A field is ``unused`` if no table is built from it.
    """
    fields = page_json.read_field_types(pages).select(
        "year", F.posexplode_outer("fields").alias("place", "member")
    )
    # Count each record once: at its first field, or at the null row emitted if it has no fields.
    counts = fields.groupBy("year", "member.field", "member.json_type").agg(
        F.count("*").alias("records"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("leading"),
    )
    year_total = F.sum("leading").over(Window.partitionBy("year"))
    return counts.select(
        "year",
        "field",
        "json_type",
        "records",
        (F.col("records") / year_total).alias("share"),
        (~F.col("field").isin(*MODEL_FIELDS)).alias("unused"),
    ).filter(F.col("field").isNotNull())


def find_record_conflicts(pages: DataFrame) -> DataFrame:
    """Find games duplicated within a year and flag those whose retained record is outdated.

    Deduplication keeps the first record in input order, which may come from a stale page.
    """
    records = page_json.read_records(pages, GAME_FIELDS).filter(
        F.col("game_id").isNotNull()
    )
    versions = records.groupBy("game_id", "year", *GAME_VALUES).agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*page_json.INPUT_ORDER)).alias("first"),
        F.max(F.struct("landed_at", *page_json.INPUT_ORDER)).alias("newest"),
    )
    games = versions.groupBy("game_id", "year").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first")["file_path"].alias("kept_path"),
        F.max("newest")["file_path"].alias("newest_path"),
        (F.max_by("first", "newest") != F.min("first")).alias("kept_is_outdated"),
    )
    return games.filter(F.col("copies") > 1).select("year", *games.drop("year").columns)


def label_spellings(pages: DataFrame) -> DataFrame:
    """Count the occurrences of each name variant per year and genre or platform id.

    Dimensions keep the last name in input order, so one bad record can rename a genre on the
    dashboard. This appears as a ``chosen`` name with a small ``share``.
    """
    label_key = ("year", "dim_table", "label_id")
    name_variants = (
        explode_labels(page_json.read_records(pages, ["genres", "platforms"]))
        .filter(F.col("label_id").isNotNull())
        .groupBy("name", *label_key)
        .agg(
            F.count("*").alias("uses"),
            F.max(F.struct(*page_json.INPUT_ORDER, "element")).alias("last_use"),
        )
    )
    label_window = Window.partitionBy(*label_key)
    return name_variants.select(
        *label_key,
        "name",
        "uses",
        (F.col("uses") / F.sum("uses").over(label_window)).alias("share"),
        (F.col("last_use") == F.max("last_use").over(label_window)).alias("chosen"),
    )


def summarize_versions(pages: DataFrame, versions: DataFrame) -> DataFrame:
    """Count records, games, adds and subsequently dropped games per year and version."""
    records = page_json.read_records(pages, ["id", "added"])
    version_key = ["year", "version"]
    order_by = page_json.INPUT_ORDER
    record_count = F.count("*")
    games = first_per_key(
        records, ["game_id", *version_key], order_by, ["added"], copies=record_count
    )
    # After deduplication, each game has one row per version.
    last_seen = F.max("version").over(Window.partitionBy("game_id", "year"))
    counts = (
        games.withColumn("last_seen", last_seen)
        .groupBy(*version_key, "last_seen")
        .agg(
            F.sum("copies").alias("records"),
            F.count("game_id").alias("games"),
            F.sum(F.when(F.col("game_id").isNotNull(), F.col("added"))).alias("added"),
        )
    )
    current_version = F.col("current_version")
    dropped_count = F.when(F.col("last_seen") < current_version, F.col("games"))
    return (
        versions.join(counts, version_key, "left")
        .groupBy(
            *version_key, (F.col("version") == current_version).alias("is_current")
        )
        .agg(
            sum_or_zero("records").alias("records"),
            sum_or_zero("games").alias("games_count"),
            F.sum("added").alias("total_added"),
            sum_or_zero(dropped_count).alias("dropped_games"),
        )
    )
