"""Materialized intermediate results with size statistics for choosing a join strategy."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.bits import bit_mask
from bridgelens.operators.lineage import materialize_measured
from bridgelens.operators.skew import detect_hot_keys, salted_join

BROADCAST_BYTES = 16 << 20
_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class Stored:
    """A checkpointed DataFrame with its row count and an upper bound on its size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    @property
    def side(self) -> DataFrame:
        """The DataFrame as input to a join without hot keys: broadcast if small, else shuffled."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def summary(self, aggregated: DataFrame) -> "Stored":
        """Wrap an aggregate that is no larger than this DataFrame, for use in a single join.

        An aggregate of a small DataFrame is also small, so it is not written just to be measured.
        """
        return replace(self, rows=aggregated) if self.is_small else store(aggregated)

    def sift(self, large_df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join to a large DataFrame with few matching rows, shuffling as little of it as possible.

        If this side is too large to broadcast, a fixed-size Bloom filter of its keys is broadcast
        instead, and only the rows of `large_df` that pass the filter are shuffled.
        """
        if self.is_small:
            return large_df.join(self.side, key, how)

        def get_bloom_position(rows: DataFrame) -> tuple[Column, Column]:
            value = rows[key].cast(self.rows.schema[key].dataType)
            return F.pmod(F.xxhash64(value), _FILTER_WORDS), F.pmod(F.hash(value), 64)

        word_idx, bit_idx = get_bloom_position(self.rows)
        bloom_filter = self.rows.groupBy(word_idx.alias("word")).agg(
            F.bit_or(bit_mask(bit_idx)).alias("bits")
        )
        word_idx, bit_idx = get_bloom_position(large_df)
        might_match = (word_idx == bloom_filter["word"]) & (
            F.getbit(bloom_filter["bits"], bit_idx) == 1
        )
        joined = large_df.join(
            F.broadcast(bloom_filter), might_match, "left_semi"
        ).join(self.rows, key, how)
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(
            large_df.join(F.broadcast(bloom_filter), might_match, "left_anti"), True
        )

    def attach_to(
        self, rows: DataFrame, key: Sequence[str], spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join to `rows` on a possibly skewed key: broadcast if small, else salt by `spread_by`."""
        if self.is_small:
            return rows.join(self.side, list(key), how)
        return salted_join(
            rows, self.rows, key, [spread_by], how, detect_hot_keys(rows, key)
        )


def store(rows: DataFrame) -> Stored:
    """Write `rows` to the shared checkpoint folder, collecting count and size in the same pass."""
    row_bytes = sum(
        (_estimate_column_bytes(name, dtype) for name, dtype in rows.dtypes), F.lit(8)
    )
    materialized, metrics = materialize_measured(
        rows, rows=F.count("*"), size=F.sum(row_bytes)
    )
    return Stored(materialized, metrics["rows"], metrics["size"] or 0)


def _estimate_column_bytes(name: str, kind: str) -> Column:
    if kind in ("string", "binary"):
        return F.coalesce(F.octet_length(name), F.lit(0)) + 8
    if kind.startswith("array"):
        return F.coalesce(F.array_size(name), F.lit(0)) * 8 + 8
    return F.lit(8)
