"""Read processed tables from Parquet files in ``year=Y`` partitions, written by any tool."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from ludolake.frames import Tables, union_by_name
from ludolake.schemas import LONG, WAREHOUSE_TABLES, TableSpec
from ludolake.storage.files import Location


def with_load_year(df: DataFrame, default: int | None = None) -> DataFrame:
    """Fill a null ``year`` from the source file's partition path, falling back to ``default``."""
    path_year = F.regexp_extract(
        "_metadata.file_path", r".*/year=([0-9]+)/", 1
    ).try_cast("long")
    return df.withColumn("year", F.coalesce("year", path_year, F.lit(default)))


def processed_years(folder: Location) -> list[int]:
    matches = (
        re.search(r"/year=(-?[0-9]+)\Z", path.uri) for path in folder.glob("year=*")
    )
    return sorted(int(match[1]) for match in matches if match)


def read_processed_files(folder: Location, years: Collection[int]) -> Tables:
    """Read the five tables for ``years``, cast to warehouse types, and add the partition year."""
    return {
        spec.name: union_by_name(_read_file(folder, spec, year) for year in set(years))
        for spec in WAREHOUSE_TABLES
    }


def _read_file(folder: Location, spec: TableSpec, year: int) -> DataFrame:
    file = folder / f"year={year}/{spec.name}.parquet"
    if not file.exists():
        raise FileNotFoundError(f"There is no {file.uri}")
    df = folder.spark.read.parquet(file.uri)

    def cast_column(field: StructField) -> Column:
        value = F.col(field.name)
        # Tools without nullable integers write integer columns as floats, with NaN for null.
        if field.dataType == LONG and isinstance(
            df.schema[field.name].dataType, FractionalType
        ):
            fraction_error = F.raise_error(f"{file.uri} has a fraction in {field.name}")
            value = F.nanvl(value, F.lit(None))
            value = F.when(value % 1 != 0, fraction_error).otherwise(value)
        return value.cast(field.dataType).alias(field.name)

    columns = (cast_column(field) for field in spec.schema if field.name != "year")
    return df.select(*columns, F.lit(year).cast("long").alias("year"))
