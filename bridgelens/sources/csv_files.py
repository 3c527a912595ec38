"""Read and write CSV folders with lossless round trips."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bridgelens.operators.rows import conform_to_schema
from bridgelens.schemas import Schema, to_ddl
from bridgelens.sources import files

# Escape quotes by doubling them, treat backslashes as literals, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable (one task reads each file), so keep the files small.
_ROWS_PER_FILE = 500_000
# Marker file, written last. Lists the columns and marks the folder as complete and well-formed.
_COLUMNS_FILE = "_COLUMNS"

SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROSECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(
    df: DataFrame, folder: str, timestamp_format: str = MICROSECONDS_FORMAT
) -> None:
    """Overwrite a folder with UTF-8 CSV. Nulls become empty fields and empty strings `""`."""
    options = {
        **_CSV_OPTIONS,
        "timestampFormat": timestamp_format,
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    df.write.mode("overwrite").options(**options).csv(folder)
    files.write_text(df.sparkSession, f"{folder}/{_COLUMNS_FILE}", ",".join(df.columns))


def is_managed_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the folder was written by `write_csv`. Use `csv_lines` for any other CSV."""
    return files.exists(spark, f"{path}/{_COLUMNS_FILE}")


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the `schema` columns present in a `write_csv` folder, failing on malformed records."""
    renames = renames or {}
    header = files.read_text(
        spark, files.require_path(spark, f"{folder}/{_COLUMNS_FILE}")
    ).split(",")
    df = spark.read.options(**_CSV_OPTIONS).csv(
        folder,
        schema=to_ddl(
            {name: schema.get(renames.get(name, name), "string") for name in header}
        ),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Use a sentinel that matches no value, so only unquoted empty fields are read as null.
        nullValue=uuid.uuid4().hex,
    )
    return select_known_columns(df, schema, renames)


def select_known_columns(
    df: DataFrame, schema: Schema, renames: Mapping[str, str]
) -> DataFrame:
    """Select the `schema` columns present in `df` after applying `renames`."""
    present_columns = {renames.get(name, name) for name in df.columns}
    return conform_to_schema(
        df,
        {name: dtype for name, dtype in schema.items() if name in present_columns},
        renames,
    )
