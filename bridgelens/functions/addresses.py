"""Compact binary encoding of addresses, to reduce the size of transaction-level shuffles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ADDRESS_PATTERN = r"\A0x[0-9a-f]{40}\z"
# Longer than a 20-byte address, so the two encodings can be distinguished by length.
_NON_ADDRESS_MARKER = bytes(21)


def pack_address(column: str) -> Column:
    """Encode a lowercase hex address as 20 bytes.

    Any other string is stored in full after a marker prefix. Nulls are preserved.
    """
    text = F.col(column)
    fallback = F.concat(F.lit(_NON_ADDRESS_MARKER), text.cast("binary"))
    return F.when(
        text.rlike(_ADDRESS_PATTERN), F.unhex(F.substr(text, F.lit(3)))
    ).otherwise(fallback)


def unpack_address(column: str) -> Column:
    """Decode the output of `pack_address` back to the original string."""
    address = F.concat(F.lit("0x"), F.lower(F.hex(column)))
    fallback = F.substr(column, F.lit(len(_NON_ADDRESS_MARKER) + 1)).cast("string")
    return F.when(F.length(column) < len(_NON_ADDRESS_MARKER), address).otherwise(
        fallback
    )
