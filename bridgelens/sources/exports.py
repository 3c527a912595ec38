"""Parse CSV exports of processed transactions line by line.

Spark's CSV reader applies one header to all files and does not report the line numbers of
malformed records. These files have different headers and are accepted or rejected individually,
so they are split into numbered lines and each line is parsed against its own file's header.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.functions.labels import first_matching_label
from bridgelens.functions.numbers import (
    INTEGER_PATTERN,
    matches_pattern,
    parse_rounded_decimal,
)
from bridgelens.functions.text import empty_as_null
from bridgelens.operators.rows import REJECT_REASON_COLUMN, Screened, literal_rows
from bridgelens.operators.skew import salted_join
from bridgelens.schemas import TRANSACTION
from bridgelens.sources import files
from bridgelens.sources.csv_lines import split_fields, unquoted
from bridgelens.sources.text_files import read_lines

# Header names in processed transaction files that differ from the table's column names.
HEADER_NAMES = {
    "datetime": "block_time",
    "hash": "tx_hash",
    "from": "from_address",
    "to": "to_address",
    "methodId": "method_id",
    "functionName": "function_name",
}
COLUMN_TO_HEADER = {column: header for header, column in HEADER_NAMES.items()}

_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


class ExportBatch(NamedTuple):
    """A batch of exports: `files` has one `file_id` per file, `lines` the non-empty data lines."""

    files: DataFrame
    lines: DataFrame


def export_batch_from_texts(csv_texts: DataFrame) -> ExportBatch:
    """Build a batch from a DataFrame with one complete `csv_text` per `file_id`."""
    split_df = csv_texts.select("file_id", F.split("csv_text", r"\r?\n").alias("lines"))
    numbered_lines = (
        split_df.withColumn("layout", _parse_header_layout(F.get("lines", 0)))
        .select(
            "file_id", "layout", F.posexplode_outer("lines").alias("index", "line_text")
        )
        .withColumn("line_no", F.col("index").cast("bigint") + 1)
    )
    return ExportBatch(csv_texts.select("file_id"), _extract_data_lines(numbered_lines))


def export_batch_from_folder(spark: SparkSession, folder: str) -> ExportBatch:
    """Build a batch from a folder's files, including empty ones, numbered from 1 in name order.

    Large files are split across tasks. Spark skips files whose names start with an underscore or
    a dot, so a CSV file with such a name raises `ValueError`.
    """
    paths = files.list_file_uris(spark, folder)
    hidden_paths = {
        path for path in paths if path.rpartition("/")[2].startswith(("_", "."))
    }
    if hidden_csv_paths := sorted(
        path for path in hidden_paths if path.endswith(".csv")
    ):
        raise ValueError(
            f"rename these files so that Spark reads them: {hidden_csv_paths}"
        )
    numbered_paths = enumerate(
        (path for path in paths if path not in hidden_paths), start=1
    )
    files_df = literal_rows(
        spark, {"file_id": "bigint", "file_path": "string"}, numbered_paths
    )

    lines = read_lines(spark, folder)
    headers = lines.filter(F.col("line_no") == 1).join(files_df, "file_path")
    layouts = headers.select(
        "file_path", "file_id", _parse_header_layout(F.col("line_text")).alias("layout")
    )
    return ExportBatch(
        files_df,
        _extract_data_lines(salted_join(lines, layouts, ["file_path"], ["line_no"])),
    )


def _extract_data_lines(numbered_lines: DataFrame) -> DataFrame:
    data_lines = numbered_lines.filter(
        (F.col("line_no") > 1) & (F.col("line_text") != "")
    )
    return data_lines.select("file_id", "line_no", "line_text", "layout")


def _parse_header_layout(header: Column) -> Column:
    """Return the header's field count and the position of each table column (-1 if absent)."""
    names = F.transform(split_fields(header), unquoted)
    expected_names = F.lit(
        [COLUMN_TO_HEADER.get(column, column) for column in TRANSACTION]
    )
    positions = F.transform(
        expected_names, lambda name: F.array_position(names, name).cast("int") - 1
    )
    return F.struct(F.array_size(names).alias("width"), positions.alias("places"))


def _cast_or_null(text: Column, data_type: str) -> Column:
    """Cast text to `data_type`, returning null if it is empty, invalid or out of range."""
    if data_type == "string":
        return empty_as_null(text)
    if data_type.startswith("decimal"):
        return parse_rounded_decimal(text, data_type)
    pattern = {"timestamp": _TIMESTAMP_PATTERN, "boolean": "(?i)true|false"}.get(
        data_type, INTEGER_PATTERN
    )
    return F.when(matches_pattern(text, pattern), text).try_cast(data_type)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into transaction columns, setting `reject_reason` on malformed lines."""
    raw_values = F.transform(
        "layout.places", lambda position: unquoted(F.get("fields", position))
    )
    raw_by_column = {
        name: F.get("texts", index) for index, name in enumerate(TRANSACTION)
    }
    reject_rules = [
        (F.col("fields").isNull(), "unclosed quote"),
        (
            ~F.array_size("fields").eqNullSafe(F.col("layout.width")),
            "wrong number of fields",
        ),
        *(
            ((raw_by_column[name] != "") & F.col(name).isNull(), f"bad {name}")
            for name in TRANSACTION
        ),
    ]
    return (
        lines.withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("texts", raw_values)
        .withColumns(
            {
                name: _cast_or_null(raw_by_column[name], dtype)
                for name, dtype in TRANSACTION.items()
            }
        )
        .withColumn(REJECT_REASON_COLUMN, first_matching_label(reject_rules))
        .withColumn(
            "line_text",
            F.when(F.col(REJECT_REASON_COLUMN).isNotNull(), F.col("line_text")),
        )
        .select("file_id", "line_no", *TRANSACTION, "line_text", REJECT_REASON_COLUMN)
    )


def split_valid_and_rejected(parsed_lines: DataFrame) -> Screened:
    """Split `parse_lines` output into transactions and rejects, keeping file ID and line number."""
    position_columns = ["file_id", "line_no"]
    return Screened.split(
        parsed_lines,
        [*position_columns, *TRANSACTION],
        [*position_columns, "line_text"],
    )
