"""Join n-gram (`run`) occurrences to a lookup table and sum its values per document.

Occurrences far outnumber both documents and lookup rows, so they are shuffled as packed arrays, one
per n-gram bucket, rather than as rows. Buckets with many occurrences are salted like hot join keys.
A document gets a partial sum from every bucket it references, so the partial sums are also shuffled
as packed arrays, one per document shard.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.llm.arrays import batch_by_weight, mix64, find_run_starts
from bridgelens.session import get_shuffle_partitions

PACK_SCHEMA = "bucket bigint, uses bigint, first_id bigint, runs binary, ids binary, lengths binary"

_ARRAY_COLUMNS = ("runs", "ids", "lengths")
_NUMPY_DTYPES = {"bigint": np.int64, "double": np.float64}
_RUNS_PER_BUCKET = 1 << 18
_USES_PER_GROUP = 1 << 21
_OCCURRENCES_PER_BATCH = 1 << 16
_OCCURRENCES_PER_SHARD = 1 << 19
_SUMS_PER_PACK = 1 << 18


def get_bucket_count(spark: SparkSession, run_count: int) -> int:
    """Return the number of buckets for a lookup table with `run_count` rows."""
    return max(get_shuffle_partitions(spark), run_count // _RUNS_PER_BUCKET)


def pack_occurrences(ids: np.ndarray, runs: np.ndarray, buckets: int) -> pa.Table:
    """Pack occurrences into one `PACK_SCHEMA` row per bucket, run-length encoding the `ids`."""
    bucket = runs % buckets
    order = bucket.astype(np.min_scalar_type(buckets)).argsort(kind="stable")
    bucket = bucket[order]
    ids = ids[order]
    runs = runs[order]
    bucket_starts = find_run_starts(bucket)
    is_id_start = np.zeros(len(ids), bool)
    is_id_start[bucket_starts] = is_id_start[find_run_starts(ids)] = True
    id_starts = np.flatnonzero(is_id_start)
    bounds = np.append(bucket_starts, len(ids))
    columns = {
        "bucket": bucket[bucket_starts],
        "uses": np.diff(bounds),
        "first_id": ids[bucket_starts],
        "runs": _split_binary_array(runs, bounds),
        "ids": _split_binary_array(ids[id_starts], id_starts.searchsorted(bounds)),
        "lengths": _split_binary_array(
            np.diff(id_starts, append=len(ids)), id_starts.searchsorted(bounds)
        ),
    }
    return pa.table(columns)


def sum_over_occurrences(packs: DataFrame, table: DataFrame, buckets: int) -> DataFrame:
    """Look up each occurrence in `table` and sum the value columns per `id`.

    `table` must have one row per `run`, and `packs` should already be materialized.
    """
    value_types = {name: dtype for name, dtype in table.dtypes if name != "run"}
    salt_counts = packs.groupBy("bucket").agg(
        F.ceil(F.sum("uses") / _USES_PER_GROUP).alias("salts")
    )
    salted_key = (F.col("salt") * buckets + F.col("bucket")).alias("group")
    salted_packs = (
        packs.join(F.broadcast(salt_counts), "bucket")
        .withColumn("salt", F.pmod(F.xxhash64("first_id"), "salts"))
        .select(salted_key, *_ARRAY_COLUMNS)
    )
    replicated_lookup = (
        table.withColumn("bucket", F.pmod("run", F.lit(buckets)))
        .join(F.broadcast(salt_counts), "bucket")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .select(salted_key, *table.columns)
    )
    n_occurrences = packs.agg(F.sum("uses")).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(packs.sparkSession),
        n_occurrences // _OCCURRENCES_PER_SHARD,
    )
    partial_schema = ", ".join(
        ["shard bigint", *(f"{name} binary" for name in ("id", *value_types))]
    )
    output_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in {"id": "bigint", **value_types}.items()
    )
    return (
        salted_packs.groupBy("group")
        .cogroup(replicated_lookup.groupBy("group"))
        .applyInArrow(
            lambda occurrences, lookup: _compute_shard_sums(
                occurrences, lookup, n_shards
            ),
            partial_schema,
        )
        .groupBy("shard")
        .applyInArrow(
            lambda parts: _merge_partial_sums(parts, value_types), output_schema
        )
    )


def _split_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of `values`, split at `bounds`."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _partial_sums(
    occurrences: pa.Table, lookup: pa.Table, names: list[str]
) -> Iterator[tuple]:
    """Yield ids and their partial sums in batches, to avoid copying all occurrences at once."""
    index = pd.Index(lookup["run"].to_numpy())
    # An n-gram missing from the lookup table gets index -1, which selects the appended zero.
    values = [np.append(lookup[name].to_numpy(), 0) for name in names]
    packs = zip(*(occurrences[name] for name in _ARRAY_COLUMNS), strict=True)
    views = (
        [np.frombuffer(array.as_buffer(), np.int64) for array in pack] for pack in packs
    )
    for batch in batch_by_weight(
        views, _OCCURRENCES_PER_BATCH, lambda pack: len(pack[0])
    ):
        runs, ids, lengths = map(np.concatenate, zip(*batch, strict=True))
        rows, starts = index.get_indexer(runs), lengths.cumsum() - lengths
        yield ids, *(np.add.reduceat(column[rows], starts) for column in values)


def _compute_shard_sums(
    occurrences: pa.Table, lookup: pa.Table, n_shards: int
) -> pa.Table:
    """Pack a salted group's partial sums into arrays per `shard`. `occurrences` may be empty."""
    names = lookup.drop_columns(["group", "run"]).column_names
    schema = pa.schema(
        {"shard": pa.int64(), **dict.fromkeys(["id", *names], pa.binary())}
    )
    partial_sums = _partial_sums(occurrences, lookup, names)
    batches = []
    for chunk in batch_by_weight(
        partial_sums, _SUMS_PER_PACK, lambda sums: len(sums[0])
    ):
        columns = [np.concatenate(parts) for parts in zip(*chunk, strict=True)]
        shard = mix64(columns[0].view(np.uint64)).view(np.int64) % n_shards
        order = shard.astype(np.min_scalar_type(n_shards)).argsort(kind="stable")
        starts = find_run_starts(shard := shard[order])
        arrays = (
            _split_binary_array(column[order], np.append(starts, len(order)))
            for column in columns
        )
        batches.append(pa.record_batch([shard[starts], *arrays], schema=schema))
    return pa.Table.from_batches(batches, schema)


def _merge_partial_sums(parts: pa.Table, value_types: dict[str, str]) -> pa.Table:
    """Merge a shard's partial sums by id. `value_types` maps column names to Spark types."""

    def unpack_column(name: str, dtype: str) -> np.ndarray:
        arrays = (
            np.frombuffer(part.as_buffer(), _NUMPY_DTYPES[dtype])
            for part in parts[name]
        )
        return np.concatenate(list(arrays))

    id_indices, ids = pd.factorize(unpack_column("id", "bigint"))
    sums = {
        name: np.zeros(len(ids), _NUMPY_DTYPES[dtype])
        for name, dtype in value_types.items()
    }
    for name, dtype in value_types.items():
        np.add.at(sums[name], id_indices, unpack_column(name, dtype))
    return pa.table({"id": ids, **sums})
