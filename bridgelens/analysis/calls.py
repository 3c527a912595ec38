"""Contract call analysis: usage, gas fees and function classification coverage."""

from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions import labels
from bridgelens.functions.dates import format_month_number, month_number
from bridgelens.functions.kinds import is_call, is_transfer
from bridgelens.functions.measures import sum_counts, percent
from bridgelens.functions.numbers import wei_to_eth
from bridgelens.models.staging import with_bucket
from bridgelens.models.users import with_user_address
from bridgelens.operators.lineage import materialize, materialize_measured
from bridgelens.operators.ordering import top_per_group
from bridgelens.operators.rows import first_per_key
from bridgelens.operators.skew import detect_hot_keys, salted_join
from bridgelens.settings import DEFAULTS, Settings

_RULES_PER_PASS = 200


def get_top_contracts(
    bridgers: DataFrame, transactions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return top contracts by distinct callers per month and segment; non-bridgers are Unknown."""
    calls = with_user_address(transactions.filter(is_call())).withColumns(
        {"month": month_number("block_time"), "contract_address": F.col("to_address")}
    )
    call_counts = calls.groupBy("user_address", "month", "contract_address").count()
    segments = bridgers.select("user_address", "user_segment")
    hot_keys = detect_hot_keys(calls, ["user_address"])
    usage = (
        salted_join(
            call_counts,
            segments,
            ["user_address"],
            ["contract_address"],
            "left",
            hot_keys,
        )
        .fillna(labels.UNKNOWN, ["user_segment"])
        .groupBy("month", "user_segment", "contract_address")
        .agg(F.count("*").alias("wallets"), F.sum("count").alias("call_count"))
    )
    order_by = [F.desc("wallets"), F.desc("call_count"), "contract_address"]
    return top_per_group(
        usage, ["month", "user_segment"], order_by, top_n, "contract_rank"
    ).select(
        format_month_number(F.col("month")).alias("activity_month"),
        "user_segment",
        "contract_rank",
        "contract_address",
        "wallets",
        "call_count",
    )


def aggregate_gas_fees(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum exact gas fees per month and bucket, in total and for failed transactions."""
    # Multiply in integer wei to stay exact; gwei times gas would be rounded to fit the precision.
    price_wei = (F.col("gas_price_gwei") * 10**9).cast("decimal(20,0)")
    failed_count = F.count_if("is_error")
    return (
        with_bucket(transactions, settings)
        .withColumn("fee_wei", price_wei * F.col("gas_used_int"))
        .groupBy(month_number("block_time").alias("activity_month"), "activity_bucket")
        .agg(
            F.count("*").alias("tx_count"),
            F.count("fee_wei").alias("priced_tx_count"),
            failed_count.alias("failed_tx_count"),
            wei_to_eth(sum_counts("fee_wei")).alias("total_fee_eth"),
            wei_to_eth(sum_counts("fee_wei", F.col("is_error"))).alias(
                "failed_fee_eth"
            ),
            percent(failed_count, F.count("is_error")).alias("failure_rate"),
        )
        .withColumn("activity_month", format_month_number(F.col("activity_month")))
    )


def _classify_signatures(transactions: DataFrame, settings: Settings) -> DataFrame:
    """Count and classify each distinct `function_name`, evaluating rules once per signature."""
    return with_bucket(transactions.groupBy("function_name").count(), settings)


def get_top_unclassified_functions(
    transactions: DataFrame, settings: Settings = DEFAULTS, top_n: int = 100
) -> DataFrame:
    """Return the most called unclassified functions, grouped by name ignoring case and arguments."""
    normalized_name = F.lower(F.trim(F.substring_index("function_name", "(", 1)))
    is_unclassified = F.col("activity_bucket") == labels.UNCLASSIFIED
    signatures, totals = materialize_measured(
        _classify_signatures(transactions, settings).withColumn(
            "function_stem", normalized_name
        ),
        uncovered=sum_counts("count", is_unclassified),
    )
    unclassified = signatures.filter(is_unclassified)

    # The unpartitioned windows run after the limit, so they process at most `top_n` rows.
    order_by = [F.desc("tx_count"), "function_stem"]
    running_total = F.sum("tx_count").over(Window.orderBy(*order_by))
    top_functions = (
        unclassified.groupBy("function_stem")
        .agg(F.sum("count").alias("tx_count"))
        .orderBy(*order_by)
        .limit(top_n)
        .withColumn("stem_rank", F.row_number().over(Window.orderBy(*order_by)))
        .withColumn(
            "cumulative_pct",
            percent(running_total, F.lit(totals["uncovered"]).cast("bigint")),
        )
    )
    top_signatures = unclassified.select("function_name", "function_stem").join(
        top_functions, "function_stem"
    )
    return (
        salted_join(transactions, top_signatures, ["function_name"], ["tx_hash"])
        .groupBy(*top_functions.columns)
        .agg(
            F.count_distinct("from_address").alias("wallets"),
            F.count_distinct("to_address").alias("contracts"),
        )
        .select(
            "stem_rank",
            "function_stem",
            "tx_count",
            "wallets",
            "contracts",
            "cumulative_pct",
        )
    )


def compute_rule_change_impact(
    transactions: DataFrame, rules: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transactions by their current bucket and their bucket under the proposed rules.

    Rules are inlined into the query plan as literals in batches, so a rule table of any size can
    be evaluated without a cross join between rules and signatures.
    """
    proposed_bucket = F.col("proposed_bucket")
    function_name = F.col("function_name")
    signatures = _classify_signatures(transactions, settings).select(
        function_name,
        "count",
        F.lower(function_name).alias("lowered"),
        F.col("activity_bucket").alias("current_bucket"),
        F.lit(None).cast("string").alias("proposed_bucket"),
    )
    rule_iter = (
        rules.orderBy("rule_no")
        .select("like_pattern", "activity_bucket")
        .toLocalIterator()
    )
    while batch := list(islice(rule_iter, _RULES_PER_PASS)):
        matched_bucket = F.coalesce(
            proposed_bucket, labels.matching_bucket(F.col("lowered"), batch)
        )
        signatures = materialize(
            signatures.withColumn("proposed_bucket", matched_bucket)
        )
    signatures = signatures.withColumn(
        "proposed_bucket", labels.bucket_or_default(proposed_bucket, function_name)
    )

    bucket_columns = ["current_bucket", "proposed_bucket"]
    bucket_mapping = signatures.select(function_name, *bucket_columns)
    wallet_counts = (
        salted_join(
            transactions, bucket_mapping, ["function_name"], ["tx_hash"], "left"
        )
        .fillna(labels.UNKNOWN, bucket_columns)
        .groupBy(*bucket_columns)
        .agg(F.count_distinct("from_address").alias("wallets"))
    )
    counts = signatures.groupBy(*bucket_columns).agg(
        F.sum("count").alias("tx_count"), F.count(function_name).alias("signatures")
    )
    is_changed = (F.col("current_bucket") != proposed_bucket).alias("changed")
    return counts.join(wallet_counts, bucket_columns).select(
        *bucket_columns, "tx_count", "wallets", "signatures", is_changed
    )


def infer_function_names(transactions: DataFrame) -> DataFrame:
    """Resolve each unnamed call to the most frequent signature seen for its method selector."""
    calls = transactions.filter(~is_transfer())
    is_unnamed = F.col("function_name").isNull()
    candidates = (
        calls.filter(~is_unnamed)
        .groupBy("method_id", F.col("function_name").alias("resolved_name"))
        .agg(F.count("*").alias("support"), (-F.count("*")).alias("rarity"))
    )
    order_by = ["rarity", "resolved_name"]
    best_matches = first_per_key(
        candidates, ["method_id"], order_by, candidate_count=F.count("*")
    )
    return (
        salted_join(
            calls.filter(is_unnamed), best_matches, ["method_id"], ["tx_hash"], "left"
        )
        .select("tx_hash", "method_id", "resolved_name", "support", "candidate_count")
        .fillna(0)
    )
