"""Look up rows by key in a table that is much larger than the key set."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.bits import bit_mask
from bridgelens.operators.lineage import materialize_counted
from bridgelens.operators.skew import salted_join

_MAX_PUSHED_KEYS = 200
_MAX_BROADCAST_KEYS = 500_000
_FILTER_CELLS = 1 << 20
_KEYS_PER_FILTER_CELL = 4
# Above this many keys, the Bloom filter is too saturated to exclude many rows.
_MAX_HASHED_KEYS = 32 * _FILTER_CELLS
_BLOOM_HASH_SHIFTS = (46, 52, 58)


def sift(
    table: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split a table into possible key matches and definite non-matches without shuffling it.

    Uses a broadcast Bloom filter of bounded size. False positives increase as the filter fills up,
    but there are no false negatives.

    Args:
        keys: materialized key values for a subset of the table's columns.
        key_count: approximate number of keys, used to size the filter.
    """
    column_types = dict(table.dtypes)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(column_types[name]) for name in keys.columns)
    )
    cell_index = F.pmod(
        "_hashed", F.lit(min(key_count // _KEYS_PER_FILTER_CELL + 1, _FILTER_CELLS))
    )
    bits = (
        bit_mask(F.shiftright("_hashed", shift).bitwiseAND(63).cast("int"))
        for shift in _BLOOM_HASH_SHIFTS
    )
    mask = reduce(Column.bitwiseOR, bits)
    keys_by_cell = keys.withColumn("_hashed", key_hash).groupBy(
        cell_index.alias("_cell")
    )
    bloom_filter = F.broadcast(keys_by_cell.agg(F.bit_or(mask).alias("_mask")))
    probed_df = table.withColumn("_hashed", key_hash).join(
        bloom_filter, cell_index == F.col("_cell"), "left"
    )
    might_match = F.col("_mask").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_match).select(*table.columns), probed_df.filter(
        ~might_match
    ).select(*table.columns)


class KeySet:
    """A materialized set of distinct keys. The key count only affects the choice of query plan.

    Args:
        ready: whether the rows are already materialized and unique by key, which saves a shuffle
            and a copy.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], ready: bool = False):
        self.columns = list(columns)
        keys = rows.select(*columns)
        keys_and_count = (
            (keys, keys.count()) if ready else materialize_counted(keys.distinct())
        )
        self.rows, self.count = keys_and_count

    def within(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` that match one of the keys.

        Small key sets are pushed down to the scan, where Parquet statistics and Bloom filters skip
        non-matching data. Larger sets are broadcast. Sets too large to broadcast are used to
        prefilter the table before the shuffle, up to `_MAX_HASHED_KEYS` keys.
        """
        if self.count <= _MAX_PUSHED_KEYS:
            pushdown_values = [row[0] for row in self.rows.collect()]
            table = table.filter(F.col(self.columns[0]).isin(pushdown_values))
        if self.count <= _MAX_BROADCAST_KEYS:
            matched_df = table.join(F.broadcast(self.rows), self.columns, "left_semi")
        else:
            if self.count <= _MAX_HASHED_KEYS:
                table, _ = sift(table, self.rows, self.count)
            matched_df = salted_join(
                table, self.rows, self.columns, table.columns, "left_semi"
            )
        return matched_df.select(*table.columns)
