"""Helpers for cleaning raw string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = " \t\n\r\f\v"


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def stripped(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and line breaks."""
    return F.trim(text, F.lit(_WHITESPACE))


def to_list_literal(items: Column) -> Column:
    """Format a string array as `['a', 'b']`; null elements become empty strings."""
    literal = F.concat(F.lit("['"), F.array_join(items, "', '", ""), F.lit("']"))
    return F.when(F.array_size(items) == 0, "[]").otherwise(literal)


def from_list_literal(text: Column) -> Column:
    """Parse a list literal of single- or double-quoted strings; null if it is malformed."""
    # The JSON parser ignores trailing text, so wrap the list in an outer array to detect it.
    nested_array = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), "array<array<string>>"
    )
    return F.get(nested_array, 0)
