"""Wallet journey analysis: transaction sequences, bucket transitions and sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.measures import sum_counts, eth_or_zero, sum_eth, percent
from bridgelens.models import sessions
from bridgelens.models.staging import with_bucket
from bridgelens.models.users import with_user_address
from bridgelens.operators.ordering import with_running_values
from bridgelens.operators.rows import last_per_key
from bridgelens.operators.skew import detect_hot_keys, is_hot, salted_join
from bridgelens.settings import DEFAULTS, Settings

_CHAIN_ORDER = ["block_number", "nonce_order", "tx_hash"]


def _select_with_sort_keys(
    transactions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select `columns` along with the sender and chain-order sort keys; null nonces sort last."""
    txs = with_user_address(transactions).withColumn(
        "nonce_order", F.coalesce("nonce_int", F.lit(2**31))
    )
    return txs.select("user_address", *_CHAIN_ORDER, *columns)


def get_earliest_transactions(transactions: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` transactions in chain order, as a deterministic preview."""
    order_by = ["block_number", F.asc_nulls_last("nonce_int"), "tx_hash"]
    return transactions.orderBy(*order_by).limit(limit)


def build_wallet_ledger(transactions: DataFrame) -> DataFrame:
    """Return transactions with a per-sender sequence number, time gap and running ETH volume."""
    sum_columns = F.lit(1).alias("one"), eth_or_zero("value_eth").alias("eth")
    ledger = with_running_values(
        _select_with_sort_keys(transactions, "block_time", *sum_columns),
        ["user_address"],
        _CHAIN_ORDER,
        sums={"seq_no": "one", "running_eth": "eth"},
        previous={"time_before": "block_time"},
    )
    gap_seconds = F.unix_seconds("block_time") - F.unix_seconds("time_before")
    return ledger.select(
        "tx_hash",
        "user_address",
        "seq_no",
        "block_time",
        gap_seconds.alias("seconds_since_previous"),
        "running_eth",
    )


def count_bucket_transitions(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transitions between consecutive activity buckets, including Start and End states."""
    txs = _select_with_sort_keys(with_bucket(transactions, settings), "activity_bucket")
    lag_columns = {"before": "activity_bucket"}
    transitions = with_running_values(
        txs, ["user_address"], _CHAIN_ORDER, previous=lag_columns
    ).select("user_address", F.coalesce("before", F.lit("Start")), "activity_bucket")
    end_transitions = last_per_key(txs, ["user_address"], _CHAIN_ORDER).select(
        "user_address", "activity_bucket", F.lit("End")
    )
    outgoing_total = F.sum("step_count").over(Window.partitionBy("from_bucket"))
    return (
        transitions.union(end_transitions)
        .toDF("user_address", "from_bucket", "to_bucket")
        .groupBy("from_bucket", "to_bucket")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("user_address").alias("wallets"),
        )
        .withColumn("pct_of_from", percent(F.col("step_count"), outgoing_total))
    )


def sessionize_transactions(
    transactions: DataFrame, gap_minutes: int = 30
) -> DataFrame:
    """Group each wallet's transactions into sessions split by gaps of at least `gap_minutes`.

    Regular wallets use a single window. To limit skew, hot wallets are first aggregated into time
    bins as wide as the gap: a bin cannot span two sessions, and the date range bounds the number
    of bins.
    """
    gap_micros = gap_minutes * 60 * 10**6
    txs = with_user_address(transactions).withColumn(
        "micros", F.unix_micros("block_time")
    )
    is_hot_wallet = is_hot(["user_address"], detect_hot_keys(txs, ["user_address"]))

    def with_session_id(
        intervals: DataFrame, start_column: str, end_column: str
    ) -> DataFrame:
        wallet_window = Window.partitionBy("user_address").orderBy(start_column)
        is_same_session = (
            F.col(start_column) - F.lag(end_column).over(wallet_window) < gap_micros
        )
        with_starts = intervals.withColumn(
            "opens", F.when(is_same_session, None).otherwise(F.col(start_column))
        )
        return with_starts.withColumn("visit", F.max("opens").over(wallet_window))

    def aggregate_sessions(sessionized: DataFrame) -> DataFrame:
        return sessionized.groupBy("user_address", "visit").agg(
            F.min("block_time").alias("visit_start"),
            F.max("block_time").alias("visit_end"),
            F.count("*").alias("tx_count"),
            F.count_if("is_error").alias("failed_tx_count"),
            F.count_distinct("to_address").alias("recipients"),
            sum_eth("value_eth").alias("total_eth"),
        )

    binned_txs = txs.filter(is_hot_wallet).withColumn(
        "cell", F.col("micros") - F.pmod("micros", F.lit(gap_micros))
    )
    bin_keys = ["user_address", "cell"]
    bins = binned_txs.groupBy(*bin_keys).agg(
        F.min("micros").alias("start"), F.max("micros").alias("end")
    )
    hot_txs = salted_join(
        binned_txs, with_session_id(bins, "start", "end"), bin_keys, ["tx_hash"]
    )
    regular_txs = with_session_id(txs.filter(~is_hot_wallet), "micros", "micros")
    return (
        aggregate_sessions(regular_txs)
        .unionByName(aggregate_sessions(hot_txs))
        .drop("visit")
    )


def count_dominant_session_pairs(
    deposits: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count bridgers by their dominant trading sessions for deposits and for transactions."""
    bridge_sessions = sessions.trading_sessions(deposits, settings).select(
        "user_address",
        F.col("dominant_session").alias("bridge_session"),
        "total_eth_volume",
    )
    activity_sessions = sessions.build_session_profiles(transactions).select(
        "user_address",
        F.col("dominant_session").alias("activity_session"),
        "total_tx_count",
    )
    bridge_session_total = F.sum("wallets").over(Window.partitionBy("bridge_session"))
    return (
        bridge_sessions.join(activity_sessions, "user_address", "left")
        .fillna("none", ["activity_session"])
        .groupBy("bridge_session", "activity_session")
        .agg(
            F.count("*").alias("wallets"),
            F.sum("total_eth_volume").alias("bridged_eth"),
            sum_counts("total_tx_count").alias("tx_count"),
        )
        .withColumn(
            "pct_of_bridge_session", percent(F.col("wallets"), bridge_session_total)
        )
    )
