"""Exact totals and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bridgelens.schemas import ETH


def eth_or_zero(amount: Column | str) -> Column:
    """Coalesce a null ETH amount to 0."""
    return F.coalesce(amount, F.lit(0).cast(ETH))


def sum_eth(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ETH amounts exactly, optionally filtered by `condition`; 0 if there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return eth_or_zero(
        F.sum(amount if condition is None else F.when(condition, amount))
    )


def sum_counts(count: Column | str, condition: Column | None = None) -> Column:
    """Sum counts, optionally filtered by `condition`; 0 if there are no values."""
    count = F.col(count) if isinstance(count, str) else count
    return F.coalesce(
        F.sum(count if condition is None else F.when(condition, count)), F.lit(0)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to two decimal places.

    Returns null if `total` is 0. Uses integer arithmetic to avoid floating-point rounding errors:
    23 out of 160 must round to 14.38, not 14.37.
    """
    basis_points = integer_divide(count * 20_000 + total, F.when(total != 0, total * 2))
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")
