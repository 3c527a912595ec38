"""Bitsets for aggregating sets of small integers in constant memory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BITS = 64


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at `position` set (zero-based, modulo 64)."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def collect_bitset(position: Column, num_bits: int) -> Column:
    """Aggregate positions from 0 to `num_bits` - 1 into a bitset stored as an array of bigints."""
    word_index = F.shiftright(position, 6)
    word_indices = range(-(-num_bits // _WORD_BITS))
    return F.array(
        *(
            F.bit_or(F.when(word_index == index, bit_mask(position)))
            for index in word_indices
        )
    )


def has_bit(bitset: Column, position: Column) -> Column:
    """Check whether `position` is set in a `collect_bitset` result; false if the bitset is null."""
    word = F.get(bitset, F.shiftright(position, 6))
    return F.coalesce(word.bitwiseAND(bit_mask(position)) != 0, F.lit(False))
