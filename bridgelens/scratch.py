"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from bridgelens.session import is_local
from bridgelens.sources.files import locate

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bridgelens-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unique path below the shared folder that `spark.checkpoint.dir` names.

    A local session without that setting gets a temporary folder. A cluster must name one,
    because a folder on one machine is lost with it and invisible to the others.
    """
    app_id = spark.sparkContext.applicationId
    path = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/{app_id}/{prefix}-{uuid.uuid4().hex}"
    )
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the paths allocated by `scratch_path` in this context and delete them on exit.

    DataFrames created in the context may read from these paths, so consume them before it exits.
    """
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            file_system, hadoop_path = locate(spark, path)
            file_system.delete(hadoop_path, True)
