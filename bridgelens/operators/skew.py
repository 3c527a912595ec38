"""Hot key detection and salted joins for skewed data.

Skew affects joins and windows, but not aggregations, where partial aggregation reduces hot keys
before the shuffle. Adaptive query execution cannot split a skewed join whose other side was just
aggregated on the same key. That pattern is common here, so hot keys are salted explicitly.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.session import get_shuffle_partitions

# Maps the hash of each hot key to its number of salt values.
HotKeys = Mapping[int, int]

_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 10
_MAX_HOT_KEYS = 2000
_HOT_KEY_PARTITION_FRACTION = 0.5
_SALTS_PER_PARTITION = 16
_ROWS_FOR_ONE_TASK = 100_000


def detect_hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    row_count: int | None = None,
    paired: bool = False,
) -> HotKeys:
    """Find the values of `key`, including null, that would fill at least half a shuffle partition.

    Each key's load is estimated from a sample and determines its number of salt values. Sampling
    only affects partitioning, never query results.

    Args:
        row_count: the number of rows, if known. Sampling is skipped for a DataFrame small enough
            for a single task, which speeds up the final rounds of iterative algorithms.
        paired: whether a key's load is quadratic in its row count, as in `salted_many_to_many_join`.
    """
    if row_count is not None and row_count < _ROWS_FOR_ONE_TASK:
        return {}
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_counts = (
        rows.select(*key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64(*key))
        .count()
    )
    load = F.col("count") ** (2 if paired else 1)
    hot_keys = (
        key_counts.withColumn(
            "partitions", load * num_partitions / key_counts.agg(F.sum(load)).scalar()
        )
        .filter(
            (F.col("count") >= _MIN_SAMPLED_ROWS)
            & (F.col("partitions") >= _HOT_KEY_PARTITION_FRACTION)
        )
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return {
        key_hash: min(
            math.ceil(_SALTS_PER_PARTITION * estimated_partitions), sample_count
        )
        for key_hash, sample_count, estimated_partitions in hot_keys.collect()
    }


def is_hot(key: Sequence[str], hot: HotKeys) -> Column:
    """Return a predicate that matches the keys found by `detect_hot_keys`."""
    return F.xxhash64(*key).isin(*hot) if hot else F.lit(False)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys to distribute their rows across partitions.

    Only the rows of `other` that belong to a hot key are replicated.

    Args:
        rows, other: the skewed side and the replicated side, respectively.
        spread_by: columns of `rows` that vary within a key. The salt is a hash of these rather
            than a random number, so partitioning is deterministic across task retries.
        how: inner, left, left_semi or left_anti.
        hot: the result of `detect_hot_keys`, if known or cheaper to compute from another DataFrame.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the replicated rows")
    if any(dict(rows.dtypes)[name] != dict(other.dtypes)[name] for name in key):
        raise TypeError(f"{key} must have the same types on both sides to hash alike")
    hot = detect_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(other, list(key), how)
    salted = with_salt(rows, key, spread_by, hot)
    return salted.join(replicate_per_salt(other, key, hot), [*key, "salt"], how).drop(
        "salt"
    )


def salted_many_to_many_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Run a salted inner join on many-to-many keys, where the output is far larger than the input.

    Spark plans by input size, so without the explicit repartition and merge hint it would coalesce
    the salted partitions or broadcast the replicated rows.
    """
    if not hot:
        return rows.join(other, list(key))
    salted_key = [*key, "salt"]
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    salted = with_salt(rows, key, spread_by, hot).repartition(
        num_partitions, *salted_key
    )
    return salted.join(
        replicate_per_salt(other, key, hot).hint("merge"), salted_key
    ).drop("salt")


def with_salt(
    rows: DataFrame, key: Sequence[str], spread_by: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Add a `salt` column, derived from a hash of `spread_by` for hot keys and 0 otherwise."""
    salt = F.pmod(F.hash(*spread_by), _parts(key, hot))
    return rows.withColumn("salt", F.when(is_hot(key, hot), salt).otherwise(0))


def replicate_per_salt(rows: DataFrame, key: Sequence[str], hot: HotKeys) -> DataFrame:
    """Replicate each row for every `salt` value that `with_salt` can assign to its key."""
    max_salt = F.when(is_hot(key, hot), _parts(key, hot) - 1).otherwise(0)
    return rows.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt)))


def _parts(key: Sequence[str], hot: HotKeys) -> Column:
    entries = (F.lit(value) for entry in hot.items() for value in entry)
    return F.create_map(*entries)[F.xxhash64(*key)] if hot else F.lit(1)
