"""Array helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_to_empty(col: Column | str) -> Column:
    return F.coalesce(col, F.array())


def collect_sorted_set(col: Column | str) -> Column:
    """Collect distinct non-null values in ascending order; for low-cardinality columns only."""
    return F.sort_array(F.collect_set(col))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
