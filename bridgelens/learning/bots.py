"""Score wallets for automated or farmed behaviour.

There are no bot labels, so the score uses heuristic signals rather than a trained model. Each
signal scales from 0 at a level typical of humans to 1 at a level they rarely reach. Component
scores are also returned, so an analyst can see why a wallet was flagged. No signal depends on
unrelated wallets or increases with wallet age alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.addresses import pack_address, unpack_address
from bridgelens.graph.funding import trace_funding_sources
from bridgelens.graph.usage import materialize_call_counts, families
from bridgelens.operators.lineage import materialize_counted
from bridgelens.operators.ordering import with_running_values
from bridgelens.operators.skew import detect_hot_keys, salted_join

BOT_THRESHOLD = 0.5
_MIN_INTERVAL_COUNT = 8
_SHORT_INTERVAL_SECONDS = 5
# Power users also have long days and repeated calls, so these get half weight and cannot flag alone.
_WEAK_SIGNAL_WEIGHT = 0.5
# Maximum contribution of each component on its own. Funding needs a second signal to flag a wallet.
_WEIGHTS = {"timing_score": 0.9, "funding_score": 0.45, "call_score": 0.9}


def _linear_score(value: Column | str, human_level: float, bot_level: float) -> Column:
    """Scale linearly from 0 at `human_level` to 1 at `bot_level`, clamped. Null scores 0."""
    value = F.col(value) if isinstance(value, str) else value
    return F.least(
        F.greatest((value - human_level) / (bot_level - human_level), F.lit(0.0)),
        F.lit(1.0),
    )


def _with_group_size(df: DataFrame, key: str, output_column: str) -> DataFrame:
    df, row_count = materialize_counted(df)
    group_sizes = df.groupBy(key).agg(F.count("*").alias(output_column))
    return salted_join(
        df,
        group_sizes,
        [key],
        ["user_address"],
        hot=detect_hot_keys(df, [key], row_count),
    )


def _score_timing(transactions: DataFrame) -> DataFrame:
    """Score senders on regular intervals, very short intervals and active hours per day."""
    sent_df = transactions.select(
        pack_address("from_address"), "block_time", F.hash("tx_hash")
    )
    lagged_df = with_running_values(
        sent_df.toDF("sender", "block_time", "lot"),
        ["sender"],
        ["block_time"],
        previous={"time_before": "block_time"},
        spread_by=["lot"],
    )
    interval = F.unix_seconds("block_time") - F.unix_seconds("time_before")
    # In time order, each active day and hour has exactly one first transaction.
    is_new_day = ~F.to_date("block_time").eqNullSafe(F.to_date("time_before"))
    is_new_hour = is_new_day | (F.hour("block_time") != F.hour("time_before"))
    interval_count = F.when(F.count("*") > _MIN_INTERVAL_COUNT, F.count("*") - 1)
    relative_variance = (
        F.try_divide(
            interval_count * F.sum(interval.cast("double") ** 2), F.sum(interval) ** 2
        )
        - 1
    )
    signals = (
        _linear_score(F.sqrt(F.abs(relative_variance)), 0.5, 0.1),
        _linear_score(
            F.count_if(interval <= _SHORT_INTERVAL_SECONDS) / interval_count, 0.4, 0.9
        ),
        _WEAK_SIGNAL_WEIGHT
        * _linear_score(
            F.try_divide(F.count_if(is_new_hour), F.count_if(is_new_day)), 12, 20
        ),
    )
    scores = lagged_df.groupBy("sender").agg(
        F.count("*").alias("tx_count"), F.greatest(*signals).alias("timing_score")
    )
    return scores.select(
        unpack_address("sender").alias("user_address"), "tx_count", "timing_score"
    )


def _score_funding(deposits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Score each wallet's initial funding on chain length, funder fan-out and cycles."""
    funding_df = trace_funding_sources(deposits, transactions).withColumnRenamed(
        "address", "user_address"
    )
    cycle_signal = (F.col("root_kind") == "loop").cast("double")
    score = F.greatest(
        _linear_score("hops", 1, 4), _linear_score("siblings", 5, 50), cycle_signal
    )
    funding_df = _with_group_size(funding_df, "funder", "siblings")
    return funding_df.select("user_address", score.alias("funding_score"))


def _score_calls(transactions: DataFrame) -> DataFrame:
    """Score wallets on their number of verified similar wallets and daily calls per contract."""
    usage = materialize_call_counts(transactions)
    repeat_rates = usage.groupBy(F.col("wallet").alias("user_address")).agg(
        (F.sum("calls") / F.sum("days")).alias("repeats")
    )
    score = F.greatest(
        _linear_score("family_size", 1, 3),
        _WEAK_SIGNAL_WEIGHT * _linear_score("repeats", 10, 100),
    )
    features_df = repeat_rates.join(
        families(transactions, usage), "user_address", "left"
    )
    return features_df.select("user_address", score.alias("call_score"))


def score_wallets(deposits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per sender with `bot_score` (0 to 1), its three components and `is_bot`.

    Components combine as independent probabilities (noisy-OR), so several weak signals add up to
    a strong one.
    """
    human_probability = F.lit(1.0)
    for component, weight in _WEIGHTS.items():
        human_probability *= 1 - weight * F.col(component)
    return (
        _score_timing(transactions)
        .join(_score_funding(deposits, transactions), "user_address", "left")
        .join(_score_calls(transactions), "user_address", "left")
        .fillna(0.0, list(_WEIGHTS))
        .withColumns({component: F.round(component, 6) for component in _WEIGHTS})
        .withColumn("bot_score", F.round(1 - human_probability, 6))
        .withColumn("is_bot", F.col("bot_score") >= BOT_THRESHOLD)
    )


def exclude_bots(wallets: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop the rows of a per-wallet model that `score_wallets` flagged as bots."""
    return wallets.join(scores.filter("is_bot"), "user_address", "left_anti")
