"""Register stored tables in the session's metastore for SQL users and dashboards."""

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame

from ludolake.models.staging import STAGED_COLUMNS
from ludolake.storage.files import Location
from ludolake.storage.lake import Zone
from ludolake.storage.table import Table


def register_zone(zone: Zone, database: str) -> None:
    """Register each existing table in ``zone`` as ``database.<name>``."""
    zone.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
    )
    for name, table in zone.tables.items():
        if table.exists():
            register_table(table, f"{database}.{name}")


def publish_staging_views(warehouse: Zone, database: str) -> None:
    """Create or replace a persistent view ``database.stg_<name>`` for each warehouse table.

    The views query the table paths directly, so they reflect later loads, including new years.
    """
    spark = warehouse.spark
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for name, table in warehouse.tables.items():
        if not table.exists():
            raise FileNotFoundError(f"There is no table at {table.path}")
        table.declare_schema()
        quoted_path = _quoted(Location(spark, table.path).qualified())
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quoted(database)}.stg_{name} "
            f"AS SELECT {', '.join(STAGED_COLUMNS[name])} FROM parquet.{quoted_path}"
        )


def register_table(table: Table, name: str) -> None:
    """Register the table's current files as external table ``name``. Rerun after each load."""
    spark, spec = table.spark, table.spec
    location = Location(spark, table.path).qualified()

    def run_sql(statement: str) -> DataFrame:
        return spark.sql(statement, {"name": name, "location": location})

    if spark.catalog.tableExists(name):
        (details,) = run_sql("DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON").first()
        registered_uri = json.loads(details).get("location")
        if (
            not registered_uri
            or Location(spark, unquote(registered_uri)).qualified() != location
        ):
            raise FileExistsError(f"{name} is the name of another table")
    else:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(spec.partition_by)})"
            if spec.partition_by
            else ""
        )
        run_sql(
            f"CREATE TABLE IDENTIFIER(:name) ({spec.schema.toDDL()}) "
            f"USING {spec.file_format} {partition_clause} LOCATION :location"
        )
    if spec.partition_by:
        run_sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def _quoted(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
