"""Bridged ETH volume: totals, trends over time and concentration across wallets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions import labels
from bridgelens.functions.dates import days, format_month_number, month_number
from bridgelens.functions.measures import (
    sum_counts,
    eth_or_zero,
    sum_eth,
    integer_divide,
)
from bridgelens.models.staging import filter_to_analysis_window
from bridgelens.models.users import with_user_address, build_cohorts, join_on_sender
from bridgelens.operators.ordering import with_position, with_running_values
from bridgelens.operators.skew import detect_hot_keys
from bridgelens.settings import DEFAULTS, Settings


def summary(deposits: DataFrame) -> DataFrame:
    """Return one row with the deposit count, total ETH and time range."""
    return deposits.agg(
        F.count("*").alias("total_rows"),
        sum_eth("value_eth").alias("total_eth"),
        F.min("block_time").alias("data_start"),
        F.max("block_time").alias("data_end"),
    )


def count_deposits_by_period(deposits: DataFrame, period_days: int = 360) -> DataFrame:
    """Return one row of deposit and wallet counts: overall and for the first and last period."""
    block_time = F.col("block_time")
    bounds = deposits.agg(
        F.struct(F.min(block_time).alias("start"), F.max(block_time).alias("end"))
    ).scalar()
    wallet_stats = (
        deposits.withColumn("bounds", bounds)
        .groupBy("from_address")
        .agg(
            F.min(block_time).alias("start"),
            F.max(block_time).alias("end"),
            F.count("*").alias("rows"),
            F.sum("value_eth").alias("eth"),
            F.count_if(block_time <= F.col("bounds.start") + days(period_days)).alias(
                "early"
            ),
            F.count_if(block_time >= F.col("bounds.end") - days(period_days)).alias(
                "late"
            ),
        )
    )
    return wallet_stats.agg(
        F.min("start").alias("data_start"),
        F.max("end").alias("data_end"),
        sum_counts("rows").alias("total_rows"),
        F.count("*").alias("total_wallets"),
        sum_eth("eth").alias("total_eth"),
        sum_counts("early").alias("first_rows"),
        F.count_if(F.col("early") > 0).alias("first_wallets"),
        sum_counts("late").alias("last_rows"),
        F.count_if(F.col("late") > 0).alias("last_wallets"),
    )


def compute_daily_volume(
    deposits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute volume for every date in the analysis window, with 7-day and cumulative totals."""
    daily_totals = (
        filter_to_analysis_window(deposits, settings)
        .groupBy(F.to_date("block_time").alias("bridge_date"))
        .agg(
            F.count("*").alias("deposit_count"),
            F.count_distinct("from_address").alias("wallets"),
            F.sum("value_eth").alias("bridged_eth"),
            F.sum("fee_eth").alias("fee_eth"),
        )
    )
    daily_new_wallets = (
        build_cohorts(deposits, settings)
        .groupBy(F.col("first_bridge_date").alias("bridge_date"))
        .agg(F.count("*").alias("new_wallets"))
    )
    dates = F.explode(F.sequence(F.lit(settings.start_date), F.lit(settings.end_date)))
    date_spine = deposits.sparkSession.range(1, numPartitions=1).select(
        dates.alias("bridge_date")
    )

    count_columns = ["deposit_count", "wallets", "new_wallets"]
    bridged_eth = eth_or_zero("bridged_eth")
    date_window = Window.orderBy("bridge_date")
    return (
        date_spine.join(daily_totals, "bridge_date", "left")
        .join(daily_new_wallets, "bridge_date", "left")
        .fillna(0, count_columns)
        .select(
            "bridge_date",
            *count_columns,
            bridged_eth.alias("bridged_eth"),
            eth_or_zero("fee_eth").alias("fee_eth"),
            F.sum(bridged_eth)
            .over(date_window.rowsBetween(-6, 0))
            .alias("trailing_7d_eth"),
            F.sum(bridged_eth).over(date_window).alias("cumulative_eth"),
        )
    )


def compute_volume_concentration(bridgers: DataFrame) -> DataFrame:
    """Compute the top wallets' volume share and the Gini coefficient, per cohort and overall."""
    cohort_labels = F.explode(F.array("cohort_month", F.lit(labels.ALL))).alias(
        "cohort_month"
    )
    volumes = bridgers.select(cohort_labels, "total_bridged_eth", "user_address")
    ranked = with_position(
        volumes, ["cohort_month"], [F.desc("total_bridged_eth"), "user_address"]
    )

    group_size = F.col("group_size")
    position = F.col("position")
    volume = F.col("total_bridged_eth")
    total_volume = F.sum("total_bridged_eth")

    def share_of_total(amount: Column) -> Column:
        return F.try_divide(F.sum(amount).cast("double"), total_volume.cast("double"))

    def top_quantile_volume(num_quantiles: int) -> Column:
        return F.when(
            position <= integer_divide(group_size + (num_quantiles - 1), num_quantiles),
            volume,
        )

    return ranked.groupBy("cohort_month").agg(
        F.count("*").alias("wallets"),
        total_volume.alias("total_eth"),
        share_of_total(top_quantile_volume(100)).alias("share_largest_1pct"),
        share_of_total(top_quantile_volume(10)).alias("share_largest_10pct"),
        share_of_total(
            (group_size + 1 - 2 * position) / group_size * volume.cast("double")
        ).alias("gini"),
    )


def build_tier_periods(deposits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build each bridger's tier history as SCD Type 2 validity periods.

    `valid_to` is exclusive, and null for the current tier.
    """
    user_deposits = with_user_address(filter_to_analysis_window(deposits, settings))
    eth_by_timestamp = user_deposits.groupBy("user_address", "block_time").agg(
        F.sum("value_eth").alias("eth")
    )
    running_totals = with_running_values(
        eth_by_timestamp,
        ["user_address"],
        ["block_time"],
        sums={"total": "eth"},
        sums_before={"total_before": "eth"},
        hot=detect_hot_keys(user_deposits, ["user_address"]),
    )
    prev_total = F.col("total_before")
    tier = labels.classify_tier(F.col("total"), settings)
    tier_changes = running_totals.filter(
        prev_total.isNull() | (labels.classify_tier(prev_total, settings) != tier)
    )
    valid_to = F.lead("block_time").over(
        Window.partitionBy("user_address").orderBy("block_time")
    )
    return tier_changes.select(
        "user_address",
        F.col("block_time").alias("valid_from"),
        valid_to.alias("valid_to"),
        tier.alias("user_tier"),
        F.col("total").alias("total_at_entry"),
        valid_to.isNull().alias("is_current"),
    )


def aggregate_activity_by_tier(
    tier_periods: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate monthly activity by the sender's point-in-time tier from `build_tier_periods`."""
    block_time = F.col("block_time")
    # Running totals never decrease, so a wallet has at most one period per tier.
    entries = F.collect_list(F.struct("valid_from", "user_tier")).alias("entries")
    tier_histories = tier_periods.groupBy("user_address").agg(entries)
    as_of_tier = F.array_max(
        F.filter("entries", lambda entry: entry["valid_from"] <= block_time)
    )["user_tier"]
    return (
        join_on_sender(transactions, tier_histories, ["entries"], "left")
        .withColumn("user_tier", F.coalesce(as_of_tier, F.lit(labels.UNKNOWN)))
        .groupBy(month_number(block_time).alias("activity_month"), "user_tier")
        .agg(
            F.count_distinct("user_address").alias("wallets"),
            F.count("*").alias("tx_count"),
            sum_eth("value_eth").alias("transacted_eth"),
        )
        .withColumn("activity_month", format_month_number(F.col("activity_month")))
    )
