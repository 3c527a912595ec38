"""Approximate aggregations using small, mergeable sketches. Only the sketches are shuffled."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bridgelens.functions.dates import format_month_number, month_number
from bridgelens.functions.labels import ALL
from bridgelens.operators.lineage import materialize

# 2^14 registers or retained hashes give a standard error of about 0.8%.
_LOG_SKETCH_SIZE = 14
# A KLL sketch of this size has a normalized rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4_000
# With this many counters, the count error is below 0.1% of the month's transactions.
_MAX_TRACKED_ADDRESSES = 4_096
_HEAVY_HITTER_THRESHOLD = 0.0075
_NUM_SHARDS = 256


def _group_by_month_and_shard(df: DataFrame, *columns: str) -> GroupedData:
    """Group for partial aggregation, so that no single task merges all of a month's sketches."""
    shard = F.spark_partition_id() % _NUM_SHARDS
    sharded_df = df.withColumns({"month": month_number("block_time"), "shard": shard})
    return sharded_df.groupBy(*columns, "month", "shard")


def build_daily_wallet_sketches(transactions: DataFrame) -> DataFrame:
    """Return one row per date with its transaction count and a HyperLogLog sketch of its senders."""
    return transactions.groupBy(F.to_date("block_time").alias("activity_date")).agg(
        F.count("*").alias("tx_count"),
        F.hll_sketch_agg("from_address", _LOG_SKETCH_SIZE).alias("senders"),
    )


def estimate_active_wallets(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active wallets per day, week, month and overall.

    Merges the sketches produced by `build_daily_wallet_sketches`.
    """
    day = F.col("activity_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(daily_sketches.columns, list(period_starts), "grain", "start")
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min(day)).alias("period_start"),
            F.sum("tx_count").alias("tx_count"),
            F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("approx_wallets"),
        )
        .drop("start")
    )


def estimate_month_overlaps(transactions: DataFrame) -> DataFrame:
    """Estimate the active wallets shared by each pair of months by intersecting Theta sketches."""
    monthly_sketches = materialize(
        _group_by_month_and_shard(transactions)
        .agg(F.theta_sketch_agg("from_address", _LOG_SKETCH_SIZE).alias("senders"))
        .groupBy("month")
        .agg(F.theta_union_agg("senders", _LOG_SKETCH_SIZE).alias("senders"))
    )
    later_months_window = Window.orderBy(F.desc("month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    intersection = F.theta_intersection("senders", "later_senders")
    return (
        monthly_sketches.select(
            "month",
            F.collect_list("month").over(later_months_window).alias("following"),
        )
        .select("month", F.explode("following").alias("later"))
        .join(monthly_sketches, "month")
        .join(monthly_sketches.toDF("later", "later_senders"), "later")
        .select(
            format_month_number(F.col("month")).alias("earlier_month"),
            format_month_number(F.col("later")).alias("later_month"),
            F.theta_sketch_estimate("senders").alias("approx_earlier"),
            F.theta_sketch_estimate(intersection).alias("approx_both"),
        )
    )


def estimate_amount_quantiles(
    deposits: DataFrame,
    transactions: DataFrame,
    percentiles: tuple[int, ...] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of deposit size, non-zero transaction value and gas price.

    Results are reported per month and overall (labelled All).
    """
    value = F.col("value_eth").cast("double")
    deposit_metrics = deposits.select("block_time", F.lit("deposit_eth"), value)
    tx_metrics = transactions.select(
        "block_time",
        F.when(F.col("value_eth") > 0, value).alias("tx_value_eth"),
        F.col("gas_price_gwei").cast("double"),
    ).unpivot("block_time", None, "metric", "amount")
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_double("sketch", ranks)
    return (
        _group_by_month_and_shard(
            tx_metrics.union(deposit_metrics).dropna(subset="amount"), "metric"
        )
        .agg(F.kll_sketch_agg_double("amount", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupingSets([["metric", "month"], ["metric"]], "metric", "month")
        .agg(F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .select("*", F.posexplode(quantiles).alias("index", "approx_value"))
        .select(
            "metric",
            F.coalesce(format_month_number(F.col("month")), F.lit(ALL)).alias(
                "block_month"
            ),
            F.get(F.lit(list(percentiles)), F.col("index")).alias("pct"),
            "value_count",
            "approx_value",
        )
    )


def find_heavy_hitters(transactions: DataFrame) -> DataFrame:
    """Find the senders and recipients with about 1% or more of a month's transactions.

    Uses one frequent-items sketch per month and side. The 0.75% threshold differs from both 1%
    and 0.5% by more than the sketch's error bound, so every address above 1% is returned and
    none below 0.5% is.
    """

    def accumulate_top_k(column: str) -> Column:
        return F.expr(
            f"approx_top_k_accumulate({column}, {_MAX_TRACKED_ADDRESSES})"
        ).alias(column)

    def estimate_top_k(column: str) -> Column:
        combine_sql = f"approx_top_k_combine({column}, {_MAX_TRACKED_ADDRESSES})"
        return F.expr(
            f"approx_top_k_estimate({combine_sql}, {int(1 / _HEAVY_HITTER_THRESHOLD) + 1})"
        )

    return (
        _group_by_month_and_shard(transactions)
        .agg(
            F.count("*").alias("count"),
            accumulate_top_k("from_address"),
            accumulate_top_k("to_address"),
        )
        .groupBy("month")
        .agg(
            F.sum("count").alias("month_tx_count"),
            estimate_top_k("from_address").alias("sender"),
            estimate_top_k("to_address").alias("recipient"),
        )
        .unpivot(["month", "month_tx_count"], None, "side", "leaders")
        .select("*", F.inline("leaders").alias("address", "approx_count"))
        .dropna(subset="address")
        .filter(
            F.col("approx_count") >= F.col("month_tx_count") * _HEAVY_HITTER_THRESHOLD
        )
        .withColumn("activity_month", format_month_number(F.col("month")))
        .select("activity_month", "side", "address", "month_tx_count", "approx_count")
    )
