"""Spark session setup shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A page is 30 KB of text, so the default of 4096 rows would take 120 MB of heap per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A pipeline uses hundreds of generated classes, so the default of 100 causes recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources are set by ``spark-submit``."""
    builder = SparkSession.builder.appName("ludolake")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")
