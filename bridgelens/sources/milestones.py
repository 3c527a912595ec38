"""Read product milestones from a manually maintained CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.functions.numbers import matches_pattern
from bridgelens.functions.text import empty_as_null
from bridgelens.sources.text_files import read_lines

_FIELDS = ("event_month", "feature", "description")


def read_milestones(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a milestones file."""
    return parse_milestones(read_lines(spark, path))


def parse_milestones(lines: DataFrame) -> DataFrame:
    """Return one row per line that starts with a valid yyyy-MM month.

    Descriptions contain unquoted commas and would be truncated by a CSV reader, so each line is
    split on its first two commas only.
    """
    parts = F.split("line_text", ",", len(_FIELDS))
    fields = {
        name: empty_as_null(F.trim(F.get(parts, index)))
        for index, name in enumerate(_FIELDS)
    }
    has_valid_month = matches_pattern(
        F.col("event_month"), "[0-9]{4}-(?:0[1-9]|1[0-2])"
    )
    return lines.withColumns(fields).select("line_no", *fields).filter(has_valid_month)
