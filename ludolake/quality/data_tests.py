"""Data quality checks that gate writes: per-year batch checks and warehouse key tests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.frames import Tables, union_by_name
from ludolake.functions.arrays import collect_sorted_set
from ludolake.functions.numbers import sum_or_zero
from ludolake.schemas import WAREHOUSE_TABLES

# No key column may be null. A single-column key must also be unique across all years.
KEYS = {spec.name: spec.key for spec in WAREHOUSE_TABLES}


@dataclass(frozen=True)
class FailedTest:
    table_name: str
    column_name: str
    test: str
    violations: int

    def __str__(self) -> str:
        return f"{self.test}({self.table_name}.{self.column_name}): {self.violations} violations"


class DataTestError(Exception):
    """Raised when the warehouse fails a data test that the job treats as fatal."""

    def __init__(self, failures: list[FailedTest]):
        super().__init__("; ".join(map(str, failures)))
        self.failures = failures


def count_null_keys(tables: Tables) -> DataFrame:
    """Return one row per key column with its table's ``row_count`` and its ``null_rows``."""

    def count_nulls(name: str) -> DataFrame:
        non_null_counts = (F.count(column).alias(column) for column in KEYS[name])
        totals = tables[name].agg(F.count("*").alias("row_count"), *non_null_counts)
        by_column = totals.unpivot(
            "row_count", list(KEYS[name]), "column_name", "filled"
        )
        return by_column.withColumn("table_name", F.lit(name))

    null_rows = F.col("row_count") - F.col("filled")
    return union_by_name(map(count_nulls, tables)).select(
        "table_name",
        "column_name",
        "row_count",
        null_rows.alias("null_rows"),
        (null_rows == 0).alias("passed"),
    )


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Return duplicate non-null ids and their load years, for tables with a single-column key."""

    def select_ids(name: str) -> DataFrame:
        year = (
            F.col("year")
            if "year" in tables[name].columns
            else F.lit(None).cast("long")
        )
        (key_col,) = KEYS[name]
        return tables[name].select(
            F.lit(name).alias("table_name"),
            F.lit(key_col).alias("column_name"),
            F.col(key_col).alias("id_value"),
            year.alias("year"),
        )

    return (
        union_by_name(select_ids(name) for name in tables if len(KEYS[name]) == 1)
        .filter(F.col("id_value").isNotNull())
        .groupBy("table_name", "column_name", "id_value")
        .agg(F.count("*").alias("row_count"), collect_sorted_set("year").alias("years"))
        .filter(F.col("row_count") > 1)
    )


def run_key_tests(tables: Tables) -> list[FailedTest]:
    """Run all not-null and uniqueness tests as one job, and return the failures.

    Violations are the number of null rows (not-null test) or duplicated values (uniqueness test).
    """
    group_cols = ("table_name", "column_name")
    null_counts = count_null_keys(tables).select(
        *group_cols, F.lit("not_null"), "null_rows"
    )
    duplicate_counts = (
        find_duplicate_keys(tables)
        .groupBy(*group_cols)
        .agg(F.lit("unique"), F.count("*"))
    )
    results = (
        FailedTest(*row)
        for row in sorted(null_counts.union(duplicate_counts).collect())
    )
    return [result for result in results if result.violations]


def check_years(tables: Tables) -> DataFrame:
    """Check that each table is non-empty and has unique keys in every year found in any table.

    ``surplus_rows`` counts duplicate rows beyond the first per key, treating nulls as equal. A table
    without a ``year`` column is checked as a whole and reported with a null year.
    """
    yearly_tables = [name for name in tables if "year" in tables[name].columns]

    def count_keys(name: str) -> DataFrame:
        group_cols = ["year"] if name in yearly_tables else []
        key_counts = tables[name].groupBy(*group_cols, *KEYS[name]).count()
        return key_counts.groupBy(*group_cols).agg(
            F.lit(name).alias("table_name"),
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(F.col("count") - 1).alias("surplus_rows"),
        )

    counts = [count_keys(name) for name in tables if name not in yearly_tables]
    if yearly_tables:
        counts.append(
            _fill_missing_years(
                union_by_name(map(count_keys, yearly_tables)), yearly_tables
            )
        )
    passed = (F.col("row_count") > 0) & (F.col("surplus_rows") == 0)
    return union_by_name(counts).select(
        "table_name", "year", "row_count", "surplus_rows", passed.alias("passed")
    )


def _fill_missing_years(counts: DataFrame, table_names: list[str]) -> DataFrame:
    """Add a zero-count row for each missing combination of table and year."""
    metrics = ("row_count", "surplus_rows")
    exploded = counts.withColumnRenamed("table_name", "counted_in").withColumn(
        "table_name", F.explode(F.lit(table_names))
    )
    is_same_table = F.col("counted_in") == F.col("table_name")
    totals = (
        sum_or_zero(F.when(is_same_table, F.col(metric))).alias(metric)
        for metric in metrics
    )
    return exploded.groupBy("table_name", "year").agg(*totals)
