"""Cohort retention: bridger activity by month since the first deposit.

Transactions are pre-aggregated to one bit per wallet and month before the shuffle. A single join
on wallet address then adds each bridger's `offsets`, from which all metrics are counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.bits import collect_bitset, has_bit
from bridgelens.functions.dates import (
    first_day_of,
    midnight,
    format_month_number,
    month_number,
    date_to_month_number,
    parse_month,
)
from bridgelens.functions.measures import percent
from bridgelens.models.activity import active_month_numbers
from bridgelens.models.users import COHORT_AND_SEGMENT, with_user_address
from bridgelens.settings import DEFAULTS, Settings

OFFSET = "months_since_bridge"
RETENTION_GRAIN = [*COHORT_AND_SEGMENT, OFFSET]


def _get_tracked_months(settings: Settings) -> range:
    """Return the month numbers from the first cohort through the last cohort's horizon."""
    last_cohort = date_to_month_number(settings.end_date)
    return range(
        date_to_month_number(settings.start_date), last_cohort + settings.horizon + 1
    )


def active_month_bitmask(timestamp: Column | str, settings: Settings) -> Column:
    """Aggregate timestamps into a bitmask of the tracked months with activity."""
    months = _get_tracked_months(settings)
    return collect_bitset(month_number(timestamp) - months.start, len(months))


def active_offsets(bitmask: Column, cohort_month: Column, settings: Settings) -> Column:
    """Decode an `active_month_bitmask` to sorted offsets from a month number, up to the horizon."""
    cohort_index = cohort_month - _get_tracked_months(settings).start
    return F.filter(
        all_offsets(settings), lambda offset: has_bit(bitmask, cohort_index + offset)
    )


def all_offsets(settings: Settings, first: int = 0) -> Column:
    """Return an array of month offsets from `first` through the horizon."""
    return F.sequence(F.lit(first), F.lit(settings.horizon))


def is_observed(settings: Settings) -> Column:
    """Check whether cohort month plus offset is on or before the analysis window's last month."""
    month = parse_month(F.col("cohort_month")) + F.col(OFFSET)
    return month <= date_to_month_number(settings.end_date)


def with_offsets(
    bridgers: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `offsets`, an array of each bridger's active months relative to its cohort month."""
    months = _get_tracked_months(settings)
    start, stop = (
        midnight(first_day_of(month)) for month in (months.start, months.stop)
    )
    block_time = F.col("block_time")
    tracked_txns = with_user_address(transactions).filter(
        (block_time >= start) & (block_time < stop)
    )
    activity = tracked_txns.groupBy("user_address").agg(
        active_month_bitmask(block_time, settings).alias("_bits")
    )
    return (
        bridgers.withColumn("_cohort", month_number("first_bridge_date"))
        .join(activity, "user_address", "left")
        .withColumn(
            "offsets", active_offsets(F.col("_bits"), F.col("_cohort"), settings)
        )
        .drop("_bits", "_cohort")
    )


def compute_retention_counts(
    bridgers: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count wallets by cohort, segment and offset N up to the horizon, including zero counts.

    Except for `cohort_size`, only bridgers active in their cohort month are counted:
        month0_active_users: all such bridgers.
        activated_users: all except the bridge contract.
        active_users: those also active at offset N.
        cumulative_users: those with more than N active months, not necessarily consecutive.
        streak_users: those active in every month from 0 to N.
    """
    offsets = F.col("offsets")
    offset = F.col(OFFSET)
    is_month0_active = F.col("started")
    wallets = with_offsets(bridgers, transactions, settings).select(
        *COHORT_AND_SEGMENT,
        offsets,
        F.array_contains(offsets, 0).alias("started"),
        (F.lower("user_address") == settings.bridge_address.lower()).alias("is_bridge"),
    )
    return (
        wallets.withColumn(OFFSET, F.explode(all_offsets(settings)))
        .groupBy(*RETENTION_GRAIN)
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(is_month0_active).alias("month0_active_users"),
            F.count_if(is_month0_active & ~F.col("is_bridge")).alias("activated_users"),
            F.count_if(is_month0_active & F.array_contains(offsets, offset)).alias(
                "active_users"
            ),
            F.count_if(is_month0_active & (F.size(offsets) > offset)).alias(
                "cumulative_users"
            ),
            F.count_if(F.get(offsets, offset) == offset).alias("streak_users"),
        )
    )


def build_retention_matrix(
    bridgers: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the retention mart: one row per cohort, segment and offset with an active wallet."""
    return build_matrix_from_counts(
        compute_retention_counts(bridgers, transactions, settings)
    )


def build_matrix_from_counts(counts: DataFrame) -> DataFrame:
    """Build the retention mart from the output of `compute_retention_counts`.

    Rates are percentages of the cohort size. At offset 0, all three equal the activation rate.
    """
    is_bridge_month = F.col(OFFSET) == 0
    metric_type = F.when(is_bridge_month, "activation_rate").otherwise("retention_rate")

    def compute_rate(retained_users: Column | None) -> Column:
        user_count = F.when(is_bridge_month, F.col("activated_users")).otherwise(
            retained_users
        )
        return percent(user_count, F.col("cohort_size"))

    return counts.filter(F.col("active_users") > 0).select(
        *RETENTION_GRAIN,
        "cohort_size",
        "month0_active_users",
        "active_users",
        "cumulative_users",
        metric_type.alias("metric_type"),
        compute_rate(None).alias("activation_rate"),
        compute_rate(F.col("active_users")).alias("retention_rate"),
        compute_rate(F.col("cumulative_users")).alias("cumulative_retention_rate"),
        F.when(is_bridge_month, "Month 0 (Bridge Month)")
        .otherwise(F.concat(F.lit("Month "), F.col(OFFSET)))
        .alias("month_label"),
    )


def compute_relative_activity(
    bridgers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per bridger and active month from its cohort month on, with no horizon."""
    by_wallet = with_user_address(transactions).groupBy("user_address")
    active_months = by_wallet.agg(active_month_numbers().alias("months"))
    month = F.col("month")
    return (
        bridgers.join(active_months, "user_address")
        .withColumn("month", F.explode("months"))
        .select(
            "user_address",
            *COHORT_AND_SEGMENT,
            format_month_number(month).alias("activity_month"),
            (month - month_number("first_bridge_date")).alias(OFFSET),
        )
        .filter(F.col(OFFSET) >= 0)
    )


def compute_activity_spans(
    bridgers: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last active offset and active month count for each bridger active in month 0."""
    return (
        with_offsets(bridgers, transactions, settings)
        .filter(F.array_contains("offsets", 0))
        .select(
            "user_address",
            *COHORT_AND_SEGMENT,
            F.array_max("offsets").alias("last_offset"),
            F.size("offsets").alias("active_month_count"),
        )
    )
