"""Time-of-day profiles of wallet activity across global trading sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.labels import SESSION_HOURS, dominant_session, trading_session
from bridgelens.functions.measures import sum_eth, percent
from bridgelens.models.staging import filter_to_analysis_window
from bridgelens.models.users import with_user_address
from bridgelens.settings import DEFAULTS, Settings


def with_session(df: DataFrame) -> DataFrame:
    """Add the `trading_session` of each deposit or transaction."""
    return df.withColumn("trading_session", trading_session("block_time"))


def compute_session_stats(df: DataFrame) -> DataFrame:
    """Compute each sender's deposit or transaction count and ETH volume, by session and overall."""
    conditions = {name: F.col("trading_session") == name for name in SESSION_HOURS}
    conditions["total"] = F.lit(True)
    counts = (
        F.count_if(conditions[name]).alias(f"{name}_tx_count") for name in conditions
    )
    volumes = (
        sum_eth("value_eth", conditions[name]).alias(f"{name}_eth_volume")
        for name in conditions
    )
    return (
        with_user_address(with_session(df))
        .groupBy("user_address")
        .agg(*counts, *volumes)
    )


def build_session_profiles(df: DataFrame) -> DataFrame:
    """Extend `compute_session_stats` with each sender's dominant session and session shares."""
    counts = {name: F.col(f"{name}_tx_count") for name in SESSION_HOURS}
    total = F.col("total_tx_count")
    return compute_session_stats(df).select(
        "*",
        dominant_session(counts).alias("dominant_session"),
        *(
            percent(count, total).alias(f"{name}_tx_pct")
            for name, count in counts.items()
        ),
    )


def trading_sessions(deposits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the session mart from each bridger's deposits in the analysis window."""
    return build_session_profiles(filter_to_analysis_window(deposits, settings))
