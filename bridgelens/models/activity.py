"""Monthly, lifetime and per-bucket aggregations of wallet activity on the target chain.

All transactions are included, even those that failed, came from wallets that never bridged,
or were sent before a wallet's first deposit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions import labels
from bridgelens.functions.bits import bit_mask
from bridgelens.functions.dates import format_month_number, month_number, format_month
from bridgelens.functions.measures import sum_eth, percent
from bridgelens.models.staging import with_bucket
from bridgelens.models.users import with_user_address, join_on_sender
from bridgelens.settings import DEFAULTS, Settings

_SEGMENT_AND_TIER = ["user_segment", "user_tier"]
BUCKET_GRAIN = ["activity_month", "activity_bucket", *_SEGMENT_AND_TIER]


def monthly_aggregates() -> dict[str, Column]:
    """Return a sender's monthly aggregates. A null `is_error` is neither success nor failure."""
    # Count days with a bitmask: a second distinct count would multiply rows before the shuffle.
    active_days = F.bit_count(F.bit_or(bit_mask(F.dayofmonth("block_time"))))
    return {
        "transaction_count": F.count("*"),
        "active_days": active_days.cast("bigint"),
        "unique_contracts_interacted": F.count_distinct("to_address"),
        "total_eth_transacted": F.sum("value_eth"),
        "first_tx_of_month": F.min("block_time"),
        "last_tx_of_month": F.max("block_time"),
        "successful_tx_count": F.count_if(~F.col("is_error")),
        "failed_tx_count": F.count_if("is_error"),
    }


def monthly_activity(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate transactions by sender and month, and classify each row's activity level."""
    return (
        with_user_address(transactions)
        .groupBy("user_address", month_number("block_time").alias("activity_month"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in monthly_aggregates().items()))
        .withColumn("activity_month", format_month_number(F.col("activity_month")))
        .withColumn(
            "activity_level",
            labels.activity_level(F.col("transaction_count"), settings),
        )
    )


def active_month_numbers() -> Column:
    """Collect a group's distinct transaction months. The set size is bounded by the date range."""
    return F.collect_set(month_number("block_time"))


def lifetime_aggregates() -> list[Column]:
    """Return a sender's lifetime aggregates, for use in batch or streaming queries."""
    months = active_month_numbers()
    return [
        F.size(months).cast("bigint").alias("active_months"),
        F.count("*").alias("lifetime_tx_count"),
        sum_eth("value_eth").alias("lifetime_eth_transacted"),
        format_month_number(F.array_min(months)).alias("first_active_month"),
        format_month_number(F.array_max(months)).alias("last_active_month"),
    ]


def aggregate_lifetime_activity(transactions: DataFrame) -> DataFrame:
    """Return each sender's active months, transaction count, ETH total and first and last month."""
    return (
        with_user_address(transactions)
        .groupBy("user_address")
        .agg(*lifetime_aggregates())
    )


def enrich_transactions(
    transactions: DataFrame, bridgers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each transaction's bucket and its sender's segment and tier (Unknown if unmatched)."""
    joined = join_on_sender(
        with_bucket(transactions, settings), bridgers, _SEGMENT_AND_TIER, "left"
    )
    return joined.fillna(labels.UNKNOWN, _SEGMENT_AND_TIER).select(
        F.col("tx_hash").alias("transaction_hash"),
        "user_address",
        format_month("block_time").alias("activity_month"),
        "activity_bucket",
        *_SEGMENT_AND_TIER,
    )


def count_by_bucket(
    transactions: DataFrame, bridgers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transactions and distinct wallets by month, bucket, segment and tier.

    Transactions are pre-aggregated by wallet, month and bucket. This avoids join skew from
    high-volume wallets and lets a plain row count give the number of distinct wallets.
    """
    wallet_counts = (
        with_user_address(with_bucket(transactions, settings))
        .groupBy(
            "user_address", month_number("block_time").alias("month"), "activity_bucket"
        )
        .count()
    )
    return (
        wallet_counts.join(
            bridgers.select("user_address", *_SEGMENT_AND_TIER), "user_address", "left"
        )
        .fillna(labels.UNKNOWN, _SEGMENT_AND_TIER)
        .groupBy(
            F.col("month").alias("activity_month"),
            "activity_bucket",
            *_SEGMENT_AND_TIER,
        )
        .agg(
            F.sum("count").alias("transaction_count"),
            F.count("*").alias("unique_users"),
        )
        .withColumn("activity_month", format_month_number(F.col("activity_month")))
    )


def build_activity_bucket_mart(
    transactions: DataFrame, bridgers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the bucket mart: `count_by_bucket` plus each row's share of monthly transactions."""
    return with_month_share(count_by_bucket(transactions, bridgers, settings))


def with_month_share(counts: DataFrame) -> DataFrame:
    """Add each row's percentage of its month's transactions."""
    tx_count = F.col("transaction_count")
    month_total = F.sum(tx_count).over(Window.partitionBy("activity_month"))
    return counts.withColumn("pct_of_month_txns", percent(tx_count, month_total))
