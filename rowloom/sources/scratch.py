"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives the executors that computed it, cuts lineage and gives the optimizer a
true size. The scratch folder of a run is removed when the application exits.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rowloom.sources.files import OwnedFolder

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(
        _get_run_folder(spark, f"file:{tempfile.gettempdir()}").path
    )
    return context.getCheckpointDir()


@functools.cache
def _get_run_folder(spark: SparkSession, parent: str) -> OwnedFolder:
    folder = OwnedFolder(spark, parent, "rowloom")
    folder.remove_at_exit()
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = _scope.get() or _get_run_folder(spark, get_checkpoint_dir(spark))
    return f"{folder.path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    folder = OwnedFolder(spark, get_checkpoint_dir(spark), "rowloom")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(frame: DataFrame, label: str = "table") -> DataFrame:
    """Compute ``frame`` once into a scratch table and return a scan of that table."""
    return _write_and_reload(frame, scratch_path(frame.sparkSession, label))


def materialize_steps(
    spark: SparkSession, run_steps: Callable[[], DataFrame], label: str = "table"
) -> DataFrame:
    """Materialize the result of a multi-step job and clean up its intermediate files.

    Each step's shuffle files are deleted as soon as the step is written, without waiting for
    garbage collection. Intermediate scratch tables are deleted at the end.
    """
    path = scratch_path(spark, label)
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        with scratch_scope(spark):
            return _write_and_reload(run_steps(), path)
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
