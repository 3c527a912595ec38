"""Parse and validate untrusted CSV line by line.

Lines are parsed independently, so a file of any size can be split across tasks with consistent
results. The trade-off is that multiline values are not supported.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.functions.labels import first_matching_label
from bridgelens.functions.numbers import matches_pattern
from bridgelens.functions.text import empty_as_null
from bridgelens.operators.lineage import materialize_measured
from bridgelens.operators.rows import MissingColumnsError
from bridgelens.operators.skew import salted_join
from bridgelens.schemas import Schema
from bridgelens.sources.text_files import read_lines

LINE_STATE_COLUMN = "line_state"
WHOLE, PADDED, BLANK = "whole", "padded", "blank"

# A field is either quoted, with inner quotes doubled, or unquoted, with any inner quotes balanced.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,"]*+(?:"[^,"]*+"[^,"]*+)*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_well_formed = matches_pattern(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    return F.when(~line.contains('"'), F.split(line, ",")).when(is_well_formed, fields)


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def classify_lines(
    spark: SparkSession, path: str, schema: Schema, renames: Mapping[str, str]
) -> DataFrame:
    """Parse and classify every line after its file's header.

    Returns `file_path`, `line_no`, `line_text` and `line_state`, followed by the `schema` columns
    found in any header. The state is blank, unclosed_quote, extra_fields, bad_value, padded
    (missing fields are null) or whole. A line with an unclosed quote keeps the fields before its
    first quote, which may help identify the row.
    """
    lines = read_lines(spark, path)
    layouts, present_columns = _parse_header_layouts(lines, schema, renames)
    if not present_columns:
        raise MissingColumnsError(f"no header line with a known column in {path}")

    readable_fields = F.coalesce(
        "fields", F.split(F.substring_index("line_text", '"', 1), ",")
    )
    raw_values = F.transform(
        "places", lambda position: empty_as_null(unquoted(F.get("readable", position)))
    )
    raw_by_column = {
        name: F.get("texts", index) for index, name in enumerate(present_columns)
    }
    field_count_diff = F.array_size("fields") - F.col("width")
    state_rules = [
        (_is_blank(), BLANK),
        (F.col("fields").isNull(), "unclosed_quote"),
        (field_count_diff > 0, "extra_fields"),
        *(
            (raw_by_column[name].isNotNull() & F.col(name).isNull(), "bad_value")
            for name in present_columns
        ),
        (field_count_diff < 0, PADDED),
    ]
    return (
        salted_join(lines, layouts, ["file_path"], ["line_no"])
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("readable", readable_fields)
        .withColumn("texts", raw_values)
        .withColumns(
            {
                name: raw_by_column[name].try_cast(schema[name])
                for name in present_columns
            }
        )
        .select(
            *lines.columns,
            first_matching_label(state_rules, WHOLE).alias(LINE_STATE_COLUMN),
            *present_columns,
        )
    )


def _is_blank() -> Column:
    return F.trim("line_text") == ""


def _parse_header_layouts(
    lines: DataFrame, schema: Schema, renames: Mapping[str, str]
) -> tuple[DataFrame, list[str]]:
    """Return each file's header layout and the `schema` columns found in any header.

    A layout holds the header's line number, field count and column positions.
    """

    def resolve_column_name(field: Column) -> Column:
        rename_cases = (
            F.when(unquoted(field) == alias, name) for alias, name in renames.items()
        )
        return F.coalesce(*rename_cases, unquoted(field))

    header_line_numbers = (
        lines.filter(~_is_blank())
        .groupBy("file_path")
        .agg(F.min("line_no").alias("line_no"))
    )
    header = F.regexp_replace("line_text", "^\N{BYTE ORDER MARK}", "")
    names = F.transform(split_fields(header), resolve_column_name)
    headers, column_found = materialize_measured(
        lines.join(header_line_numbers, header_line_numbers.columns).withColumn(
            "names", names
        ),
        **{name: F.bool_or(F.array_contains("names", name)) for name in schema},
    )
    present_columns = [name for name in schema if column_found[name]]
    positions = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in present_columns)
    )
    field_count = F.coalesce(F.array_size("names"), F.lit(0))
    layouts = headers.select("file_path", "line_no", field_count, positions)
    return layouts.toDF("file_path", "header_no", "width", "places"), present_columns
