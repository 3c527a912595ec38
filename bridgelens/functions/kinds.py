"""Predicates that identify transaction types from the transaction table's columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_TRANSFER = "0x"


def is_transfer() -> Column:
    """Match transactions with no calldata."""
    return F.col("method_id") == PLAIN_TRANSFER


def is_call() -> Column:
    """Match calls to an existing contract, including failed calls."""
    return F.col("to_address").isNotNull() & ~is_transfer()


def is_payment() -> Column:
    """Match successful transfers of a positive ETH amount to another address."""
    return (
        is_transfer()
        & (F.col("value_eth") > 0)
        & ~F.col("is_error")
        & (F.col("to_address") != F.col("from_address"))
    )
