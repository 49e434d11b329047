"""Raw zone maintenance: import and compact pages, and quarantine bad pages and records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ludolake.functions.arrays import names_where
from ludolake.functions.dates import release_date
from ludolake.functions.numbers import is_fractional
from ludolake.functions.pages import is_page, page_part, redact_access_key
from ludolake.schemas import LONG, RECORD, STRING, TableSpec, struct_of
from ludolake.sources.page_json import CORRUPT_VERDICTS, parse_pages
from ludolake.storage.table import Partitions, Table

CORRUPT_PAGES = TableSpec(
    "damaged_pages",
    struct_of(file_path=STRING, reason=STRING, year=LONG),
    key=("year", "file_path"),
    partition_by=("year",),
)
COMPACT_PAGES = TableSpec(
    "compact_pages",
    struct_of(
        file_path=STRING, count=LONG, next=STRING, results=ArrayType(RECORD), year=LONG
    ),
    partition_by=("year",),
    file_format="json",
)
VALIDATED_RECORDS = TableSpec(
    "screened_records",
    struct_of(
        *struct_of(file_path=STRING, pos=LONG, game_id=LONG),
        *(field for field in RECORD if field.name != "id"),
        reasons=ArrayType(STRING),
        year=LONG,
        status=STRING,
    ),
    partition_by=("year", "status"),
)


def store_pages(files: DataFrame, raw: Table) -> None:
    """Store the pages in ``files``, valid or not, unchanged except for redacting the access key.

    Pages are upserted by path, so importing a year again creates no duplicates.
    """
    # Rebalance by range so that tasks do not each write a small file to every directory.
    page_files = files.filter(is_page(F.col("file_path")))
    pages = page_files.withColumn("part", page_part(F.col("file_path"))).hint(
        "rebalance", "part"
    )
    raw.upsert(pages.withColumn("body", redact_access_key(F.col("body"))))


def compact_pages(pages: DataFrame, target: Table, years: Partitions = None) -> None:
    """Rewrite each readable page as one line of JSON with a fixed schema.

    Missing fields become explicit nulls and unknown fields are dropped. Each line is itself a
    valid page, and compaction is idempotent.
    """
    valid_pages = parse_pages(pages).filter(F.col("verdict") == "ok")
    cleaned_cols = {
        "next": redact_access_key(F.col("next")),
        "results": F.array_compact("results"),
    }
    target.overwrite(valid_pages.withColumns(cleaned_cols), years)


def damaged_pages(parsed: DataFrame) -> DataFrame:
    """Return the path, parse failure ``reason`` and year of each corrupt page."""
    corrupt_pages = parsed.filter(F.col("verdict").isin(*CORRUPT_VERDICTS))
    return corrupt_pages.select("file_path", F.col("verdict").alias("reason"), "year")


def validate_records(
    records: DataFrame, target: Table, years: Partitions = None
) -> None:
    """Write every record to its year's ``status=accepted`` or ``status=rejected`` partition.

    A record is rejected, with its ``reasons``, if it would fail a warehouse key test or lose its
    date or score during conversion. A single write fills both partitions, so each record ends up
    in exactly one.
    """
    released = F.col("released")
    reasons = names_where(
        {
            "null_id": F.col("game_id").isNull(),
            "bad_date": released.isNotNull() & release_date(released).isNull(),
            "fractional_score": is_fractional(F.col("metacritic")),
            "null_genre_id": F.exists("genres.id", F.isnull),
            "null_platform_id": F.exists("platforms.platform.id", F.isnull),
        }
    )
    status = F.when(F.size("reasons") > 0, "rejected").otherwise("accepted")
    target.overwrite(
        records.withColumn("reasons", reasons).withColumn("status", status), years
    )
