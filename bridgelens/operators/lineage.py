"""Materialize intermediate results so that they survive executor loss."""

from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bridgelens.scratch import scratch_path
from bridgelens.sources.files import locate

# This codec halves the size of hex hashes and addresses; the default barely compresses them.
HEX_CODEC = "zstd"

_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back.

    Writing to Parquet truncates the lineage like a checkpoint, and also lets downstream steps
    prune columns and choose join strategies based on the actual data size.

    Args:
        spark: session used to read the result. Defaults to the input's session.
        codec: Parquet compression codec. Defaults to the session's setting.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path, compression=codec)
    stored = spark.read.schema(rows.schema).parquet(path)
    _checkpoint_folders[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete the checkpoint directory of a `materialize` result, which must no longer be in use."""
    if checkpoint_dir := _checkpoint_folders.pop(stored, None):
        file_system, path = locate(stored.sparkSession, checkpoint_dir)
        file_system.delete(path, True)


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with aggregate metrics collected during the write."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    stored, metrics = materialize_measured(rows, rows=F.count("*"))
    return stored, metrics["rows"]


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Collect aggregate metrics during the DataFrame's next action, avoiding a second pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_exprs), observation
