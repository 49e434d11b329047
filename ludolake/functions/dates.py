"""Column expressions for release dates and inclusive date ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FULL_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def release_date(text: Column) -> Column:
    """Parse ``text`` strictly as a year-month-day date, returning null for anything else.

    A plain cast would also accept ``2020``, ``2020-03`` and ``2020-03-05 soon``.
    """
    return F.when(text.rlike(_FULL_DATE_PATTERN), text.try_cast("date"))


def release_date_sql(column: str) -> str:
    """Return the SQL equivalent of :func:`release_date` for use in metastore views."""
    return f"CASE WHEN {column} RLIKE r'{_FULL_DATE_PATTERN}' THEN try_cast({column} AS DATE) END"


def date_range(start: Column, end: Column) -> Column:
    return F.struct(start.alias("range_start"), end.alias("range_end"))


def bisect_date_range(start: Column, end: Column) -> tuple[Column, Column]:
    """Split a date range in half. If its length is odd, the left half gets the extra day.

    A single-day or reversed range fails the job with an error that includes both bounds.
    """
    bounds = (start.cast("string"), end.cast("string"))
    split_error = F.raise_error(
        F.format_string("Cannot split the range from %s to %s", *bounds)
    )
    days = F.when(start < end, F.datediff(end, start)).otherwise(split_error)
    midpoint = F.date_add(start, F.shiftright(days, 1))
    return date_range(start, midpoint), date_range(F.date_add(midpoint, 1), end)


def as_utc(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def from_utc(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` back to a timestamp; the inverse of :func:`as_utc`."""
    return F.timestamp_seconds((timestamp_ntz - _epoch()).cast("decimal(18, 6)"))


def year_month(timestamp: Column) -> Column:
    """Return the year and month as a sortable integer, such as 202403."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
