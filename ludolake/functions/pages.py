"""Column expressions for the file paths and response bodies of stored pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBERED_PAGE_PATTERN = r"(?s)\A(.*)_([0-9]{3,9})\.json\z"

# About a gigabyte of text.
_PAGES_PER_PART = 2**15


def is_page(file_path: Column) -> Column:
    """Check whether a file is a page, based on its ``.json`` extension (case-sensitive)."""
    return file_path.endswith(".json")


def year_partition_path(year: Column, name: Column) -> Column:
    return F.format_string("year=%d/%s", year, name)


def feed_path(year: Column, feed: Column) -> Column:
    """Build the ``year=Y/FEED_games_`` path prefix for a feed's pages. ``feed`` may be null."""
    return year_partition_path(year, F.concat_ws("_", feed, F.lit("games_")))


def range_path(feed_prefix: Column, start: Column, end: Column) -> Column:
    """Append ``START_END`` to a :func:`feed_path` prefix."""
    bounds = (F.date_format(day, "yyyyMMdd") for day in (start, end))
    return F.format_string("%s%s_%s", feed_prefix, *bounds)


def page_path(range_prefix: Column, page: Column) -> Column:
    """Append ``_NNN.json`` to a :func:`range_path`. The number is zero-padded, never truncated."""
    return F.format_string("%s_%03d.json", range_prefix, page)


def split_page_path(file_path: Column) -> tuple[Column, Column]:
    """Split a path into ``range_path`` and ``page``. The page is null if the path has no number."""
    stem, number = (
        F.regexp_extract(file_path, _NUMBERED_PAGE_PATTERN, group) for group in (1, 2)
    )
    return stem.alias("range_path"), number.try_cast("long").alias("page")


def page_part(file_path: Column) -> Column:
    """Hash a page's feed and date range into a partition key. Very large ranges get several."""
    range_path, page = split_page_path(file_path)
    return F.shiftrightunsigned(
        F.xxhash64(range_path, F.floor(page / _PAGES_PER_PART)), 16
    )


def redact_access_key(body: Column) -> Column:
    """Redact the value of every ``key`` query parameter, leaving all other text unchanged."""
    return F.regexp_replace(body, r'key=(?<=[?&]key=)[^&"]*', "key=REDACTED")
