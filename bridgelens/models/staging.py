"""Staging views that expose the warehouse tables with analyst-facing column names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.dates import midnight, format_month
from bridgelens.functions.labels import bucket_or_default, matching_bucket
from bridgelens.settings import DEFAULTS, Settings


def filter_to_analysis_window(
    deposits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep deposits from midnight on the start date to midnight on the end date, inclusive."""
    bounds = midnight(settings.start_date), midnight(settings.end_date)
    return deposits.filter(F.col("block_time").between(*bounds))


def build_staged_deposits(
    deposits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select and rename columns for deposits in the analysis window, leaving values unchanged."""
    return filter_to_analysis_window(deposits, settings).select(
        F.col("tx_hash").alias("transaction_hash"),
        "block_number",
        "log_index",
        F.col("message_hash").alias("unique_message_hash"),
        F.col("block_time").alias("block_timestamp"),
        F.col("unix_time").alias("block_timestamp_unix"),
        "from_address",
        "to_address",
        "value_eth",
        "fee_eth",
        "gas_price",
        "gas_used",
        "nonce",
        "loaded_at",
    )


def build_staged_transactions(transactions: DataFrame) -> DataFrame:
    """Select and rename columns for all transactions, leaving values unchanged."""
    return transactions.select(
        F.col("tx_hash").alias("transaction_hash"),
        "block_number",
        F.col("nonce_int").alias("nonce"),
        F.col("block_time").alias("block_timestamp"),
        "from_address",
        "to_address",
        "value_eth",
        "gas_price_gwei",
        F.col("gas_used_int").alias("gas_used"),
        F.col("is_error").alias("if_transaction_failed"),
        "tx_status",
        "method_id",
        "function_name",
        "loaded_at",
    )


def with_bucket(transactions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add an `activity_bucket` column derived from `function_name`."""
    # Use a separate projection to lowercase the signature once instead of once per rule.
    normalized = transactions.withColumn("_signature", F.lower("function_name"))
    signature = F.col("_signature")
    bucket = bucket_or_default(
        matching_bucket(signature, settings.bucket_rules), signature
    )
    return normalized.withColumn("activity_bucket", bucket).drop("_signature")


def categorize_transactions(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each transaction an activity bucket. Despite its name, `activity_hour` is a date."""
    return with_bucket(transactions, settings).select(
        F.col("tx_hash").alias("transaction_hash"),
        F.col("from_address").alias("user_address"),
        F.col("block_time").alias("block_timestamp"),
        format_month("block_time").alias("activity_month"),
        F.to_date("block_time").alias("activity_hour"),
        "function_name",
        "activity_bucket",
    )
