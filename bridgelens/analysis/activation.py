"""Post-deposit analysis: activation, pass-through wallets and transaction attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.dates import days
from bridgelens.functions.measures import eth_or_zero, sum_eth, integer_divide
from bridgelens.models.staging import filter_to_analysis_window, with_bucket
from bridgelens.models.users import (
    COHORT_AND_SEGMENT,
    build_bridgers,
    with_user_address,
    join_on_sender,
)
from bridgelens.operators.lineage import materialize
from bridgelens.operators.ordering import with_position, with_running_values
from bridgelens.operators.rows import union_all
from bridgelens.settings import DEFAULTS, Settings

_FIRST_BRIDGE_COLUMN = "first_bridge_timestamp"


def compute_activation_funnel(
    deposits: DataFrame,
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
    activation_days: int = 7,
    return_days: int = 30,
) -> DataFrame:
    """Count bridgers at four funnel stages, each of which requires the previous one.

    A bridger is activated if it transacts within `activation_days` of its first deposit. It has
    returned if it transacts again on a later date within `return_days` of that deposit, and has
    rebridged if it deposits again after returning.
    """
    bridgers = build_bridgers(deposits, settings)
    block_time = F.col("block_time")
    first_bridge_time = F.col(_FIRST_BRIDGE_COLUMN)
    daily_first_tx_times = (
        join_on_sender(transactions, bridgers, [_FIRST_BRIDGE_COLUMN])
        .filter(
            block_time.between(first_bridge_time, first_bridge_time + days(return_days))
        )
        .groupBy("user_address", F.to_date(block_time))
        .agg(F.min(block_time).alias("opening"))
        .groupBy("user_address")
        .agg(F.sort_array(F.collect_list("opening")).alias("daily_openings"))
    )
    last_deposits = (
        with_user_address(filter_to_analysis_window(deposits, settings))
        .groupBy("user_address")
        .agg(F.max(block_time).alias("last_deposit"))
    )

    activation_time = F.get("daily_openings", 0)
    return_time = F.get("daily_openings", 1)
    is_activated = activation_time <= first_bridge_time + days(activation_days)
    return (
        bridgers.join(last_deposits, "user_address")
        .join(daily_first_tx_times, "user_address", "left")
        .groupBy(*COHORT_AND_SEGMENT)
        .agg(
            F.count("*").alias("bridged"),
            F.count_if(is_activated).alias("activated"),
            F.count_if(is_activated & return_time.isNotNull()).alias("returned"),
            F.count_if(is_activated & (F.col("last_deposit") > return_time)).alias(
                "rebridged"
            ),
        )
    )


def compute_activation_delay_percentiles(
    bridgers: DataFrame,
    transactions: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Compute exact percentiles of the seconds from first deposit to the next transaction."""
    tx_time = F.col("block_time")
    bridged_at = F.col(_FIRST_BRIDGE_COLUMN)
    delay = F.when(
        tx_time >= bridged_at, F.unix_seconds(tx_time) - F.unix_seconds(bridged_at)
    )
    tx_stats = (
        join_on_sender(transactions, bridgers, [_FIRST_BRIDGE_COLUMN])
        .groupBy("user_address")
        .agg(
            F.min(delay).alias("wait"),
            F.bool_or(tx_time < bridged_at).alias("active_before"),
        )
    )
    cohorts = bridgers.select("user_address", *COHORT_AND_SEGMENT)
    wallet_stats = materialize(cohorts.join(tx_stats, "user_address", "left"))

    def build_percentile_column(percentile: int) -> Column:
        position = integer_divide(F.col("group_size") * percentile + 99, 100)
        percentile_value = F.max(F.when(F.col("position") == position, F.col("wait")))
        return percentile_value.alias(f"p{percentile}_seconds")

    known_delays = wallet_stats.dropna(subset="wait")
    ranked = with_position(known_delays, COHORT_AND_SEGMENT, ["wait", "user_address"])
    delay_stats = ranked.groupBy(*COHORT_AND_SEGMENT).agg(
        *map(build_percentile_column, percentiles)
    )
    counts = wallet_stats.groupBy(*COHORT_AND_SEGMENT).agg(
        F.count("*").alias("cohort_size"),
        F.count("wait").alias("users_with_wait"),
        F.count_if("active_before").alias("users_active_before"),
    )
    return counts.join(delay_stats, COHORT_AND_SEGMENT, "left")


def flag_pass_through_wallets(
    deposits: DataFrame,
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
    exit_window_days: int = 7,
    exit_bucket: str = "Bridging",
) -> DataFrame:
    """Flag bridgers that bridged out within the exit window and sent no transactions after it."""
    bridgers = build_bridgers(deposits, settings)
    block_time = F.col("block_time")
    first_bridge_time = F.col(_FIRST_BRIDGE_COLUMN)
    is_after_window = block_time >= first_bridge_time + days(exit_window_days)
    is_bridge_out = ~F.col("is_error") & (F.col("activity_bucket") == exit_bucket)
    is_exit = is_bridge_out & (block_time >= first_bridge_time) & ~is_after_window

    deposit_totals = (
        join_on_sender(
            filter_to_analysis_window(deposits, settings),
            bridgers,
            [_FIRST_BRIDGE_COLUMN],
        )
        .groupBy("user_address")
        .agg(sum_eth("value_eth", ~is_after_window).alias("deposited_eth"))
    )
    tx_stats = (
        join_on_sender(
            with_bucket(transactions, settings), bridgers, [_FIRST_BRIDGE_COLUMN]
        )
        .groupBy("user_address")
        .agg(
            F.count_if(is_exit).alias("exit_count"),
            sum_eth("value_eth", is_exit).alias("exited_eth"),
            F.min(F.when(is_exit, block_time)).alias("first_exit_time"),
            F.count_if(is_after_window).alias("later_tx_count"),
        )
    )
    return (
        deposit_totals.join(tx_stats, "user_address", "left")
        .fillna(0, ["exit_count", "later_tx_count"])
        .withColumn("exited_eth", eth_or_zero("exited_eth"))
        .withColumn(
            "passed_through", (F.col("exit_count") > 0) & (F.col("later_tx_count") == 0)
        )
    )


def attribute_transactions_to_deposits(
    deposits: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate the transactions sent between each deposit and its sender's next deposit.

    Deposits are not filtered to the analysis window. This as-of join unions both inputs and
    forward-fills each wallet's latest deposit onto its transactions, avoiding a many-to-many join.
    Among deposits with the same timestamp, the highest log index and then hash takes precedence.
    """
    deposit_key = F.struct("log_index", "tx_hash").alias("deposit")
    events = union_all(
        [
            with_user_address(deposits).select(
                "user_address", "block_time", deposit_key
            ),
            with_user_address(transactions).select(
                "user_address", "block_time", "tx_hash", "value_eth"
            ),
        ]
    )
    attributed_events = with_running_values(
        events.withColumn("is_transaction", F.col("deposit").isNull()),
        ["user_address"],
        ["block_time", "is_transaction", "deposit"],
        previous={"last_deposit": "deposit"},
        spread_by=["tx_hash"],
    ).withColumn("deposit", F.coalesce("deposit", "last_deposit"))
    tx_time = F.when(F.col("is_transaction"), F.col("block_time"))
    return (
        attributed_events.filter(F.col("deposit").isNotNull())
        .groupBy("deposit.tx_hash", "deposit.log_index", "user_address")
        .agg(
            F.count(tx_time).alias("tx_count"),
            sum_eth("value_eth").alias("transacted_eth"),
            F.min(tx_time).alias("first_tx_time"),
            F.max(tx_time).alias("last_tx_time"),
        )
    )
