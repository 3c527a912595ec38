"""Jobs that turn raw extracts into processed files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens import schemas
from bridgelens.functions.measures import sum_counts
from bridgelens.ingest import logs, transactions
from bridgelens.operators.lineage import observe_metrics
from bridgelens.parallel import run_concurrently
from bridgelens.sources import exports, extracts
from bridgelens.sources.csv_files import SECONDS_FORMAT, write_csv
from bridgelens.sources.csv_lines import BLANK, LINE_STATE_COLUMN
from bridgelens.sources.workspace import Workspace

log = logging.getLogger(__name__)


def process_logs(source_path: str, workspace: Workspace) -> dict:
    """Decode the raw logs at `source_path` into processed deposit files, quarantining rejected rows."""
    decoded = logs.decode_logs(extracts.RAW_LOGS.read(source_path, workspace)).stored()
    deposits, write_metrics = observe_metrics(
        decoded.accepted,
        rows=F.count("*"),
        total_eth=F.try_sum("value_eth"),
        first_time=F.date_format(F.min("block_time"), SECONDS_FORMAT),
        last_time=F.date_format(F.max("block_time"), SECONDS_FORMAT),
    )
    _, rejected = run_concurrently(
        workspace.spark,
        lambda: write_csv(deposits, workspace.processed_deposits, SECONDS_FORMAT),
        lambda: workspace.set_aside("raw_logs", decoded.rejected),
    )

    report = {**write_metrics.get, "rejected": rejected}
    log.info("decoded logs: %s", report)
    return report


def recover_transactions(source_path: str, workspace: Workspace) -> DataFrame:
    """Recover the usable lines of corrupt raw CSV files into the workspace's raw transaction files.

    Returns every non-blank line with its `line_state`. For unusable lines, the position columns
    are populated and the transaction fields are null.
    """
    extract = extracts.RAW_TRANSACTIONS
    lines = extract.recover(source_path, workspace)
    write_csv(extract.rows_of(lines), workspace.raw_transactions)

    lines = lines.filter(F.col(LINE_STATE_COLUMN) != BLANK)
    position_columns = [
        name for name in ("row_no", *schemas.PAGE_POSITION) if name in lines.columns
    ]
    is_usable = F.col(LINE_STATE_COLUMN).isin(*extract.usable)
    fields = (name for name in schemas.RAW_TRANSACTION if name in lines.columns)
    values = (F.when(is_usable, F.col(name)).alias(name) for name in fields)
    return lines.select(
        *position_columns or schemas.FILE_POSITION, LINE_STATE_COLUMN, *values
    )


def process_transactions(source_path: str, workspace: Workspace) -> dict:
    """Normalize the raw rows at `source_path` into processed transaction files."""
    deduplicated, dedup_metrics = observe_metrics(
        transactions.deduplicate_transactions(
            extracts.RAW_TRANSACTIONS.read(source_path, workspace)
        ),
        raw_rows=sum_counts("copies"),
        duplicates_removed=sum_counts(F.col("copies") - 1),
    )
    normalized = transactions.coerce_types(deduplicated).stored()
    processed = normalized.accepted.withColumnsRenamed(exports.COLUMN_TO_HEADER)
    processed, write_metrics = observe_metrics(processed, rows=F.count("*"))
    _, rejected = run_concurrently(
        workspace.spark,
        lambda: write_csv(processed, workspace.processed_transactions, SECONDS_FORMAT),
        lambda: workspace.set_aside("raw_transactions", normalized.rejected),
    )

    report = {**dedup_metrics.get, **write_metrics.get, "rejected": rejected}
    log.info("normalized transactions: %s", report)
    return report
