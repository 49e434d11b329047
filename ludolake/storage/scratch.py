"""Shared scratch space for intermediate results that must survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ludolake.session import runs_locally
from ludolake.storage.files import Location


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_locally(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ludolake-"))
    return sc.getCheckpointDir()


class Scratch(Location):
    """A new, uniquely named folder under ``parent``, which defaults to the checkpoint folder.

    When used as a context manager, the folder is deleted on success. It is kept on failure
    because it is needed to recover an interrupted table rewrite.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        parent = parent or shared_folder(spark)
        super().__init__(spark, f"{parent.rstrip('/')}/scratch-{uuid4().hex}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self._files.delete(self._path, True)

    def keep(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, to compute once and truncate lineage."""
        folder = f"{self.uri}/{uuid4().hex}"
        rows.write.parquet(folder, compression=compression)
        return self.spark.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch space and return a DataFrame that reads them lazily."""
    return Scratch(rows.sparkSession).keep(rows, compression)
