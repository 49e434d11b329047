"""Count rows per date range, and bisect ranges until each is within a row cap.

Rows are first aggregated to daily counts, so later steps scale with the number of days rather than
the size of the catalog.
"""

from collections.abc import Iterable
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludolake.frames import create_literal_df
from ludolake.functions.dates import date_range, bisect_date_range
from ludolake.functions.numbers import sum_or_zero
from ludolake.schemas import DATE, LONG, struct_of

RANGE_COLUMNS = ("range_start", "range_end")

Span = tuple[date, date]


def calendar_years(years: Iterable[int]) -> list[Span]:
    return [(date(year, 1, 1), date(year, 12, 31)) for year in years]


def create_ranges_df(spark: SparkSession, spans: Iterable[Span]) -> DataFrame:
    """Create a DataFrame of ranges from disjoint, inclusive spans. ``year`` is the start year."""
    spans = sorted(spans)
    if any(end < start for start, end in spans):
        raise ValueError("A date span ends before it starts")
    if any(start <= end for (_, end), (start, _) in pairwise(spans)):
        raise ValueError("Date spans overlap")
    rows = [(start.year, start, end) for start, end in spans]
    return create_literal_df(
        spark, rows, struct_of(year=LONG, range_start=DATE, range_end=DATE)
    )


def count_by_day(df: DataFrame, date_col: str) -> DataFrame:
    dated = df.filter(F.col(date_col).isNotNull())
    return dated.groupBy(F.col(date_col).alias("day")).agg(
        F.count("*").alias("day_count")
    )


def count_in_ranges(ranges: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Add ``games_count`` to distinct ranges, which may overlap, be empty or be reversed."""
    days = _join_daily_counts(ranges, daily_counts, "left")
    return days.groupBy(*ranges.columns).agg(
        sum_or_zero("day_count").alias("games_count")
    )


def build_bisection_tree(spans: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Return every non-empty range visited when recursively bisecting ``spans`` to single days.

    Each range has its ``depth``, its ``games_count`` and its parent's count (``parent_count``).
    Split points do not depend on the counts, so the ranges containing each day can be listed up
    front and a single aggregation counts all depths.
    """
    days = _join_daily_counts(spans, daily_counts, "inner").withColumn(
        "path", _ranges_containing(F.col("day"))
    )
    exploded = days.select(
        "year", "day_count", "path", F.posexplode("path").alias("depth", "node")
    )
    parent = F.get("path", F.col("depth") - 1).alias("parent")
    nodes = exploded.groupBy("year", "depth", "node", parent).agg(
        F.sum("day_count").alias("games")
    )
    parent_count = F.sum("games").over(Window.partitionBy("year", "parent"))
    return nodes.select(
        "year",
        "node.*",
        F.col("depth").cast("long"),
        F.col("games").alias("games_count"),
        F.when(F.col("depth") > 0, parent_count).alias("parent_count"),
    )


def needs_split(cap: Column) -> Column:
    """Return whether a range has more than ``cap`` games and spans more than one day."""
    return (F.col("games_count") > cap) & (F.col("range_start") < F.col("range_end"))


def select_ranges_within_cap(tree: DataFrame, cap: Column) -> DataFrame:
    """Select the disjoint ranges from :func:`build_bisection_tree` at which bisection stops."""
    is_reachable = F.col("parent_count").isNull() | (F.col("parent_count") > cap)
    return tree.filter(is_reachable & ~needs_split(cap)).drop("parent_count")


def split_ranges(ranges: DataFrame) -> DataFrame:
    """Bisect each range, returning one row per half."""
    return ranges.select(
        "year", F.inline(F.array(*bisect_date_range(*map(F.col, RANGE_COLUMNS))))
    )


def _join_daily_counts(
    ranges: DataFrame, daily_counts: DataFrame, how: str
) -> DataFrame:
    # Use the calendar year as a join key to turn the range join into an equi-join.
    start, end = map(F.col, RANGE_COLUMNS)
    by_year = ranges.withColumn(
        "_year", F.explode(F.sequence(F.year(start), F.year(end)))
    )
    join_condition = (F.year("day") == F.col("_year")) & F.col("day").between(
        start, end
    )
    return by_year.join(daily_counts, join_condition, how)


def _ranges_containing(day: Column) -> Column:
    def descend(path: Column, _level: Column) -> Column:
        node = F.element_at(path, -1)
        left, right = bisect_date_range(node.range_start, node.range_end)
        child = F.when(day <= left.range_end, left).otherwise(right)
        return F.when(
            node.range_start < node.range_end, F.array_append(path, child)
        ).otherwise(path)

    start, end = map(F.col, RANGE_COLUMNS)
    max_depth = F.ceil(F.log2(F.datediff(end, start) + 1))
    return F.aggregate(
        F.sequence(F.lit(0), max_depth), F.array(date_range(start, end)), descend
    )
