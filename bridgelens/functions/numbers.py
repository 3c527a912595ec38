"""Exact parsing of the numeric strings returned by block explorers.

Amounts in wei exceed 2^64 at about 18.4 ETH and lose precision as doubles long before that, so
they are parsed as 38-digit decimals. No expression here raises: overflow produces null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bridgelens.schemas import ETH, GWEI

WIDE_INTEGER = "decimal(38,0)"
_MAX_DIGITS = 38

# Regular expressions for the supported numeric formats.
HEX_PATTERN = "0[xX][0-9a-fA-F]*"
DIGITS_PATTERN = "[0-9]+"
INTEGER_PATTERN = "[+-]?[0-9]+"
FRACTION_PATTERN = r"[+-]?(?:[0-9]+\.[0-9]*|\.[0-9]+)"
NUMBER_PATTERN = rf"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE]{INTEGER_PATTERN})?"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _hex_digits(text: Column) -> Column:
    """Replace the x of the 0x prefix with a zero, so that a bare `0x` still has digits."""
    return F.overlay(text, F.lit("0"), 2, 1)


def hex_to_long(text: Column) -> Column:
    """Parse 0x-prefixed hex as a bigint; null if invalid or too large. A bare `0x` is 0."""
    is_valid = matches_pattern(text, "0[xX]0*+[0-7]?[0-9a-fA-F]{0,15}")
    return F.when(is_valid, F.conv(_hex_digits(text), 16, 10).cast("bigint"))


def hex_to_wide(text: Column) -> Column:
    """Parse 0x-prefixed hex as a 38-digit integer; null if invalid or too large.

    Values that overflow a bigint are converted in two 64-bit halves.
    """
    digits = F.lower(F.lpad(_hex_digits(text).substr(-32, 32), 32, "0"))
    is_valid = matches_pattern(text, "0[xX]0*+[0-9a-fA-F]{0,32}") & (
        digits < f"{10**_MAX_DIGITS:032x}"
    )
    high, low = (
        F.conv(digits.substr(pos, 16), 16, 10).cast("decimal(20,0)") for pos in (1, 17)
    )
    return F.coalesce(hex_to_long(text), F.when(is_valid, high * Decimal(2**64) + low))


def _truncate_to_integer(number: Column) -> Column:
    """Truncate a string in decimal or scientific notation toward zero.

    The decimal point is shifted within the string because a cast would round.
    """
    mantissa = F.regexp_extract(number, "[0-9.]+", 0)
    digits = F.ltrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    scale = F.length(F.regexp_extract(number, r"\.([0-9]*)", 1))
    exponent = F.coalesce(
        F.regexp_extract(number, "[eE](.+)", 1).try_cast("double"), F.lit(0.0)
    )
    integer_length = F.length(digits) - scale + exponent
    sign = F.when(number.startswith("-"), "-").otherwise("")
    integer_part = F.concat(sign, F.rpad(digits, integer_length.cast("int"), "0"))
    return (
        F.when((digits == "") | (integer_length <= 0), "0")
        .when(integer_length <= _MAX_DIGITS, integer_part)
        .cast(WIDE_INTEGER)
    )


def lenient_integer(text: Column) -> Column:
    """Parse a trimmed hex, decimal or scientific string as an integer, truncating toward zero.

    Null and non-numeric input return 0. A number of more than 38 digits returns null.
    """
    return (
        F.when(matches_pattern(text, INTEGER_PATTERN), text.try_cast(WIDE_INTEGER))
        .when(matches_pattern(text, HEX_PATTERN), hex_to_wide(text))
        .when(matches_pattern(text, NUMBER_PATTERN), _truncate_to_integer(text))
        .otherwise(F.lit(0).cast(WIDE_INTEGER))
    )


def parse_rounded_decimal(text: Column, data_type: str) -> Column:
    """Cast a decimal or scientific string to `data_type`, rounding half up.

    Returns null on invalid input or overflow.
    """
    # The cast fails on extreme exponents even when the value is effectively zero.
    is_negligible = F.abs(text.try_cast("double")) < 1e-40
    number = F.when(is_negligible, "0").otherwise(text)
    return F.when(matches_pattern(text, NUMBER_PATTERN), number).try_cast(data_type)


def _shift_decimal_point(integer: Column, places: int, data_type: str) -> Column:
    # Dividing a 38-digit decimal keeps only six decimal places, so append an exponent instead.
    return F.concat(integer.cast("string"), F.lit(f"E-{places}")).try_cast(data_type)


def wei_to_eth(wei: Column) -> Column:
    """Convert an integer amount of wei to ETH, preserving all 18 decimal places."""
    return _shift_decimal_point(wei, 18, ETH)


def wei_to_gwei(wei: Column) -> Column:
    """Convert an integer amount of wei to gwei; null for 10^20 wei or more."""
    return _shift_decimal_point(wei, 9, GWEI)
