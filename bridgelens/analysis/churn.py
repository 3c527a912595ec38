"""Churn history and survival analysis for bridgers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions import dates, labels
from bridgelens.functions.measures import percent
from bridgelens.models.activity import active_month_numbers
from bridgelens.models.staging import filter_to_analysis_window
from bridgelens.models.users import with_user_address
from bridgelens.settings import DEFAULTS, Settings


def compute_churn_history(
    deposits: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute point-in-time churn for the first day of each month, using only earlier events.

    Segments are also point-in-time, so a wallet can move from Retail to Whale.
    """
    month, as_of = F.col("month"), F.col("as_of")
    wallet_window = Window.partitionBy("user_address").orderBy(month)
    last_snapshot = dates.date_to_month_number(settings.end_date) + 1
    segment_history = (
        with_user_address(filter_to_analysis_window(deposits, settings))
        .groupBy("user_address", dates.month_number("block_time").alias("month"))
        .agg(F.sum("value_eth").alias("eth"))
        .select(
            "user_address",
            labels.classify_segment(F.sum("eth").over(wallet_window), settings).alias(
                "user_segment"
            ),
            F.sequence(
                month + 1, F.lead(month, 1, last_snapshot).over(wallet_window)
            ).alias("holds_on"),
        )
    )
    active_months = active_month_numbers().alias("months")
    activity = (
        with_user_address(transactions).groupBy("user_address").agg(active_months)
    )

    last_active = F.col("last_active")
    churned_count = F.count_if(
        last_active.isNull() | (last_active < as_of - settings.churn_months)
    )
    return (
        segment_history.join(activity, "user_address", "left")
        .withColumn("as_of", F.explode("holds_on"))
        .withColumn("last_active", F.array_max(F.filter("months", lambda m: m < as_of)))
        .groupBy("as_of", "user_segment")
        .agg(
            F.count("*").alias("bridgers"),
            F.count_if(last_active.isNull()).alias("never_active"),
            churned_count.alias("churned"),
            percent(churned_count, F.count("*")).alias("churn_rate"),
        )
        .withColumn("as_of", dates.month_start(as_of))
    )


def compute_survival_curves(
    bridgers: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each segment's Kaplan-Meier curve, in days from first deposit to last activity.

    Wallets that have not churned by the as-of date are censored: they count as at risk for their
    observed lifetime, but not as churn events. Each window partition has one row per day.
    """
    observed_txs = with_user_address(transactions).filter(
        F.col("block_time") <= dates.midnight(settings.as_of)
    )
    last_tx_times = observed_txs.groupBy("user_address").agg(
        F.max("block_time").alias("last_sent")
    )
    last_active = F.greatest("first_bridge_timestamp", "last_sent")
    cutoff = dates.first_day_of(
        dates.date_to_month_number(settings.as_of) - settings.churn_months
    )
    has_churned = last_active < dates.midnight(cutoff)

    segment_window = Window.partitionBy("user_segment")
    churned = F.col("churned")
    at_risk = F.sum(churned + F.col("censored")).over(
        segment_window.orderBy(F.desc("lifetime_days"))
    )
    survival_rate = F.product(1 - churned / F.col("at_risk")).over(
        segment_window.orderBy("lifetime_days")
    )
    return (
        bridgers.join(last_tx_times, "user_address", "left")
        .groupBy(
            "user_segment",
            F.datediff(last_active, "first_bridge_date").alias("lifetime_days"),
        )
        .agg(
            F.count_if(has_churned).alias("churned"),
            F.count_if(~has_churned).alias("censored"),
        )
        .select(
            "user_segment",
            "lifetime_days",
            at_risk.alias("at_risk"),
            churned,
            "censored",
        )
        .withColumn("survival", survival_rate)
    )
