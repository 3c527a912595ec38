"""Build bridger cohorts, segments and the user dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions import labels
from bridgelens.functions.dates import date_to_month_number, format_month, parse_month
from bridgelens.functions.measures import eth_or_zero
from bridgelens.models.staging import filter_to_analysis_window
from bridgelens.operators.ordering import with_position
from bridgelens.operators.skew import salted_join
from bridgelens.schemas import DEPOSIT_KEY
from bridgelens.settings import DEFAULTS, Settings

COHORT_AND_SEGMENT = ["cohort_month", "user_segment"]
RANK = "volume_rank_in_cohort"


def with_user_address(df: DataFrame) -> DataFrame:
    """Rename the sender column of deposits or transactions to `user_address`."""
    return df.withColumnRenamed("from_address", "user_address")


def build_cohorts(deposits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each bridger's first deposit, deposit count and volume within the analysis window."""
    first_deposit_time = F.min("block_time")
    return (
        with_user_address(filter_to_analysis_window(deposits, settings))
        .groupBy("user_address")
        .agg(
            first_deposit_time.alias("first_bridge_timestamp"),
            F.to_date(first_deposit_time).alias("first_bridge_date"),
            format_month(first_deposit_time).alias("cohort_month"),
            F.count("*").alias("total_bridge_count"),
            F.sum("value_eth").alias("total_bridged_eth"),
        )
    )


def build_bridgers(deposits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Extend `build_cohorts` with each wallet's segment and tier. Most analyses build on this."""
    total_eth = F.col("total_bridged_eth")
    return build_cohorts(deposits, settings).withColumns(
        {
            "user_segment": labels.classify_segment(total_eth, settings),
            "user_tier": labels.classify_tier(total_eth, settings),
        }
    )


def join_on_sender(
    df: DataFrame, wallets: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-wallet columns to transactions or deposits, salting skewed sender keys."""
    salt_cols = [name for name in DEPOSIT_KEY if name in df.columns]
    wallet_attributes = wallets.select("user_address", *columns)
    return salted_join(
        with_user_address(df), wallet_attributes, ["user_address"], salt_cols, how
    )


def with_volume_rank(wallets: DataFrame) -> DataFrame:
    """Add each bridger's volume rank within its cohort, breaking ties by address."""
    ranked_df = with_position(
        wallets, ["cohort_month"], [F.desc("total_bridged_eth"), "user_address"]
    )
    return ranked_df.select(*wallets.columns, F.col("position").alias(RANK))


def build_ranked_segments(
    deposits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return bridgers with their segment, tier and volume rank."""
    return with_volume_rank(build_bridgers(deposits, settings)).select(
        "user_address",
        "cohort_month",
        "first_bridge_date",
        "total_bridged_eth",
        "total_bridge_count",
        "user_segment",
        "user_tier",
        RANK,
    )


def with_lifecycle(
    wallets: DataFrame, lifetime_activity: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add lifetime activity, the churn flag and the engagement status to segmented bridgers.

    A wallet has churned if it was never active, or last active more than `churn_months` calendar
    months before the month of `as_of`. For example, as of January, a wallet last active in October
    has churned, while one last active in November has not.
    """
    active_months = F.coalesce("active_months", F.lit(0))
    last_active = parse_month(F.col("last_active_month"))
    churn_cutoff = date_to_month_number(settings.as_of) - settings.churn_months
    return wallets.join(lifetime_activity, "user_address", "left").withColumns(
        {
            "active_months": active_months,
            "lifetime_tx_count": F.coalesce("lifetime_tx_count", F.lit(0)),
            "lifetime_eth_transacted": eth_or_zero("lifetime_eth_transacted"),
            "is_churned": last_active.isNull() | (last_active < churn_cutoff),
            "engagement_status": labels.classify_engagement(
                active_months, F.col("user_segment"), settings
            ),
        }
    )


def user_dimension(
    segments: DataFrame, lifetime_activity: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the dimension from `build_ranked_segments` and `activity.aggregate_lifetime_activity`."""
    return with_lifecycle(segments, lifetime_activity, settings).select(
        "user_address",
        "cohort_month",
        "first_bridge_date",
        "user_segment",
        "user_tier",
        RANK,
        "total_bridged_eth",
        "total_bridge_count",
        "active_months",
        "lifetime_tx_count",
        "lifetime_eth_transacted",
        "first_active_month",
        "last_active_month",
        "is_churned",
        "engagement_status",
    )
