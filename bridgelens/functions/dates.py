"""Date and time arithmetic in UTC.

Months are represented as month numbers (year * 12 + month - 1), so they can be subtracted and
aggregated as plain integers. They are formatted as strings only for the few output rows.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_EPOCH_SECONDS = 253_402_300_799


def midnight(day: date) -> Column:
    """Return the start-of-day timestamp for a date."""
    return F.lit(day.isoformat()).cast("timestamp")


def days(num_days: int) -> Column:
    """Return an interval of `num_days` days, each exactly 86,400 seconds long."""
    return F.make_dt_interval(F.lit(num_days))


def month_number(timestamp: Column | str) -> Column:
    """Convert a timestamp or date column to a month number."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def date_to_month_number(day: date) -> int:
    """Convert a Python date to a month number."""
    return day.year * 12 + day.month - 1


def first_day_of(month: int) -> date:
    """Convert a month number to the first day of that month."""
    return date(month // 12, month % 12 + 1, 1)


def month_start(month: Column) -> Column:
    """Convert a month number column to the first day of that month."""
    return F.add_months(F.lit("1970-01-01").cast("date"), month - 1970 * 12)


def format_month_number(month: Column) -> Column:
    """Format a month number as yyyy-MM."""
    return format_month(month_start(month))


def format_month(timestamp: Column | str) -> Column:
    """Format a timestamp or date as yyyy-MM."""
    return F.date_format(timestamp, "yyyy-MM")


def parse_month(year_month: Column) -> Column:
    """Parse a yyyy-MM string into a month number."""
    return (
        year_month.substr(1, 4).cast("int") * 12
        + year_month.substr(6, 2).cast("int")
        - 1
    )


def from_epoch(seconds: Column) -> Column:
    """Convert non-negative epoch seconds to a timestamp, or null if past the year 9999."""
    return F.timestamp_seconds(F.when(seconds <= _MAX_EPOCH_SECONDS, seconds))
