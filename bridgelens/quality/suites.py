"""Validation suites that reconcile processed data with its raw source extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens import schemas
from bridgelens.functions.text import empty_as_null
from bridgelens.ingest.logs import hex_field
from bridgelens.operators.rows import conform_to_schema
from bridgelens.quality import checks
from bridgelens.quality.checks import WARNING, Audit, Check

ESSENTIAL_COLUMNS = ("tx_hash", "block_number", "from_address", "value_eth")
# Expected block number ranges for the base and target chains.
BASE_BLOCKS = (17_000_000, 30_000_000)
TARGET_BLOCKS = (0, 100_000_000)


def deposit_range_tests() -> dict[Check, Column]:
    """Return tests for negative amounts (error) and out-of-range blocks (warning)."""
    return {
        Check("negative_value"): F.col("value_eth") < 0,
        Check("block_range", WARNING): ~F.col("block_number").between(*BASE_BLOCKS),
    }


def transaction_range_tests() -> dict[Check, Column]:
    """Return tests for negative amounts or gas prices (error) and out-of-range blocks (warning)."""
    return {
        Check("negative_value"): F.col("value_eth") < 0,
        Check("negative_gas_price"): F.col("gas_price_gwei") < 0,
        Check("block_range", WARNING): ~F.col("block_number").between(*TARGET_BLOCKS),
    }


def _raw_hash() -> Column:
    return empty_as_null(F.col("tx_hash")).alias("tx_hash")


def reconcile_log_counts(raw_df: DataFrame, deposits_df: DataFrame) -> Audit:
    """Reconcile row counts, expecting one deposit per raw log."""
    raw_keys_df = raw_df.select(
        _raw_hash(), hex_field(F.col("log_index")).alias("log_index")
    )
    return checks.audit_row_counts(
        Check("row_count"), raw_keys_df, deposits_df.select(*schemas.DEPOSIT_KEY)
    )


def reconcile_transaction_counts(
    raw_df: DataFrame, transactions_df: DataFrame
) -> Audit:
    """Reconcile row counts, expecting one transaction per distinct raw hash."""
    raw_keys_df = raw_df.select(_raw_hash())
    processed_keys_df = transactions_df.select(*schemas.TRANSACTION_KEY)
    return checks.audit_row_counts(
        Check("row_count"), raw_keys_df, processed_keys_df, deduplicated=True
    )


def audit_logs(raw_df: DataFrame, processed_df: DataFrame) -> Audit:
    """Check decoded deposits for missing rows, duplicate keys, nulls and out-of-range values."""
    deposits_df = conform_to_schema(processed_df, schemas.DEPOSIT)
    tests = checks.build_not_null_tests(ESSENTIAL_COLUMNS) | deposit_range_tests()
    return checks.combine_audits(
        [
            checks.audit_required_columns(processed_df, ESSENTIAL_COLUMNS),
            reconcile_log_counts(raw_df, deposits_df),
            checks.audit_duplicate_rows(
                Check("duplicate_key"), deposits_df, schemas.DEPOSIT_KEY
            ),
            checks.audit_rows(deposits_df, tests),
        ]
    )


def audit_transactions(raw_df: DataFrame, processed_df: DataFrame) -> Audit:
    """Check normalized transactions for missing rows, duplicates, nulls and out-of-range values.

    Duplicate hashes are only a warning because they are rejected at load time.
    """
    transactions_df = conform_to_schema(processed_df, schemas.TRANSACTION)
    tests = checks.build_not_null_tests(ESSENTIAL_COLUMNS) | transaction_range_tests()
    return checks.combine_audits(
        [
            checks.audit_required_columns(processed_df, ESSENTIAL_COLUMNS),
            reconcile_transaction_counts(raw_df, transactions_df),
            checks.audit_duplicate_rows(
                Check("duplicate_hash", WARNING), transactions_df, ["tx_hash"]
            ),
            checks.audit_rows(transactions_df, tests),
        ]
    )
