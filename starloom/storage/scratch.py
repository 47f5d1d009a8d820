"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics for the next join's input.
"""

from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.files import TemporaryFolder

# Parquet compression codec for stored tables and large intermediate tables.
HIGH_COMPRESSION_CODEC = "zstd"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the SQL warehouse folder."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/starloom-scratch"
    )


class ScratchDir:
    """A private scratch directory.

    When used as a context manager, it is deleted on exit from the block. Otherwise it persists
    until the application ends, so DataFrames that read from it can be returned to the caller.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_scratch_root(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the scratch directory."""
        return f"{self._folder}/{name}"

    def materialize(self, df: DataFrame, codec: str | None = None) -> DataFrame:
        """Eagerly write ``df`` to Parquet and return a DataFrame that scans the result."""
        path = self.path(uuid4().hex)
        df.write.parquet(path, compression=codec)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table that persists until the application ends and read it back."""
    return ScratchDir(df.sparkSession).materialize(df)
