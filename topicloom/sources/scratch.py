"""Intermediate tables stored in the shared directory configured by ``spark.checkpoint.dir``.

Materializing a table truncates lineage, protects against executor loss, and gives the planner accurate sizes.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from topicloom.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# IDs use a small character set but rarely repeat, so codecs without entropy coding compress them poorly.
_COMPRESSION = "zstd"

_application_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage. It is deleted when the application exits."""
    sc = spark.sparkContext
    if sc.applicationId not in _application_folders:
        root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            root = tempfile.gettempdir()
        folder = Folder(spark, root).session_child("topicloom").path
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        _application_folders[sc.applicationId] = folder
    return _application_folders[sc.applicationId]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current scratch directory."""
    return f"{_scope.get() or shared_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def _scratch_scope(folder: Folder) -> Iterator[None]:
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block once it succeeds, so long-running jobs don't fill the disk."""
    with Folder(spark, shared_folder(spark)).working_child(
        "scope"
    ) as folder, _scratch_scope(folder):
        yield


def materialize(frame: DataFrame, reader: DataFrameReader | None = None) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back for reuse by multiple consumers or the next iteration."""
    path = scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path, compression=_COMPRESSION)
    return (reader or frame.sparkSession.read.schema(frame.schema)).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and delete its intermediate tables."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        frame = build()
        frame.write.parquet(path, compression=_COMPRESSION)
    return spark.read.schema(frame.schema).parquet(path)


class IterationCheckpointer:
    """Manage loop checkpoints and delete superseded ones. Each iteration may read only the previous checkpoint."""

    def __init__(self, spark: SparkSession) -> None:
        self._parent = Folder(spark, _scope.get() or shared_folder(spark))
        self._previous = ExitStack()

    @contextmanager
    def step(self) -> Iterator[None]:
        """Scope one iteration and delete the previous iteration's materialized tables on success."""
        current = ExitStack()
        with _scratch_scope(current.enter_context(self._parent.working_child("step"))):
            yield
        self._previous.close()
        self._previous = current
