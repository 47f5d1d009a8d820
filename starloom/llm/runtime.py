"""Runtime support for the corpus operators: Python worker setup and temporary tables."""

import io
import os
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import starloom
from starloom.session import configure_session
from starloom.storage.files import SharedPath
from starloom.storage.scratch import ScratchDir

WORKER_SETTINGS = {
    # A worker's memory usage is a small multiple of its input batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Apply defaults for unset session configs and distribute this library to the executors."""
    configure_session(spark)
    for name, value in WORKER_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if spark.sparkContext not in _prepared_contexts:
        archive_path = ScratchDir(spark).path(f"starloom-{uuid4().hex}.zip")
        SharedPath(spark, archive_path).create_file(_zip_library())
        spark.sparkContext.addPyFile(archive_path)
        _prepared_contexts.add(spark.sparkContext)
    return spark


def _zip_library() -> bytes:
    package_dir = Path(starloom.__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()


class Workspace(ScratchDir):
    """Scratch space for multi-step jobs in which each step may shuffle the entire corpus.

    A step's shuffle files are cleaned up as soon as its table is written, so peak disk usage
    depends on the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(prepare_workers(spark))

    def materialize(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return super().materialize(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
