"""Read extracts from any producer, quarantining malformed lines instead of failing the job."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens import schemas
from bridgelens.operators.lineage import materialize_measured
from bridgelens.operators.rows import REJECT_REASON_COLUMN, literal_rows
from bridgelens.sources import files
from bridgelens.sources.csv_files import is_managed_csv, select_known_columns, read_csv
from bridgelens.sources.csv_lines import (
    BLANK,
    PADDED,
    LINE_STATE_COLUMN,
    WHOLE,
    classify_lines,
)
from bridgelens.sources.exports import HEADER_NAMES
from bridgelens.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractSpec:
    """The schema, column aliases and accepted line states for one type of extract."""

    name: str
    schema: schemas.Schema
    renames: Mapping[str, str]
    usable: tuple[str, ...]

    def read(self, path: str, workspace: Workspace) -> DataFrame:
        """Read the known columns of a Parquet or CSV file or folder, quarantining invalid lines."""
        spark = workspace.spark
        if files.require_path(spark, path).rstrip("/").endswith(".parquet"):
            return select_known_columns(
                spark.read.parquet(path), self.schema, self.renames
            )
        if is_managed_csv(spark, path):
            return read_csv(spark, path, self.schema, self.renames)
        return self.rows_of(self.recover(path, workspace))

    def recover(self, path: str, workspace: Workspace) -> DataFrame:
        """Return all classified CSV lines, after quarantining invalid ones and reporting counts."""
        state = F.col(LINE_STATE_COLUMN)
        is_rejected = ~state.isin(BLANK, *self.usable)
        lines, counts = materialize_measured(
            classify_lines(workspace.spark, path, self.schema, self.renames),
            **{
                name: F.count_if((state == name) & ~is_rejected)
                for name in (WHOLE, PADDED, BLANK)
            },
            quarantined=F.count_if(is_rejected),
        )
        rejected_df = lines.filter(is_rejected).select(
            *schemas.FILE_POSITION, "line_text", LINE_STATE_COLUMN
        )
        workspace.set_aside(
            f"{self.name}_lines",
            rejected_df.withColumnRenamed(LINE_STATE_COLUMN, REJECT_REASON_COLUMN),
        )
        report = literal_rows(
            workspace.spark, dict.fromkeys(counts, "bigint"), [counts.values()]
        )
        workspace.report(f"{self.name}_lines", report)
        log.log(
            logging.WARNING if counts["quarantined"] else logging.INFO,
            "%s: %s",
            path,
            counts,
        )
        return lines

    def rows_of(self, lines: DataFrame) -> DataFrame:
        """Return the accepted rows from the output of `recover`."""
        return select_known_columns(
            lines.filter(F.col(LINE_STATE_COLUMN).isin(*self.usable)), self.schema, {}
        )


# Truncated lines in raw extracts are padded with nulls because they are validated downstream.
# In typed extracts they are rejected, since the last number may have lost digits.
RAW_LOGS = ExtractSpec(
    "raw_log",
    {**schemas.PAGE_POSITION, **schemas.RAW_LOG},
    schemas.LOG_FIELDS,
    (WHOLE, PADDED),
)
RAW_TRANSACTIONS = ExtractSpec(
    "raw_transaction",
    {**schemas.ARRIVAL_ORDER, **schemas.RAW_TRANSACTION},
    schemas.TRANSACTION_FIELDS,
    (WHOLE, PADDED),
)
DEPOSITS = ExtractSpec(
    "deposit",
    schemas.DEPOSIT,
    {"timestamp": "unix_time", "datetime": "block_time"},
    (WHOLE,),
)
TRANSACTIONS = ExtractSpec("transaction", schemas.TRANSACTION, HEADER_NAMES, (WHOLE,))
