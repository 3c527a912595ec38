"""ETH flows and balances on the target chain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.measures import sum_eth
from bridgelens.functions.numbers import wei_to_eth

_CREDIT_COLUMNS = ("bridged_in_eth", "received_eth")
_DEBIT_COLUMNS = ("sent_eth", "gas_fee_eth")


def compute_daily_balances(deposits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute credits, debits and the running balance for each address and day with an ETH flow.

    Only successful transactions transfer value, but all of them cost gas. Flows are aggregated by
    day before the shuffle, so a window partition has at most one row per day, even for hot keys.
    """

    def build_entry(address_column: str, entry_type: str, amount: Column) -> Column:
        fields = {
            "address": F.col(address_column),
            "kind": F.lit(entry_type),
            "amount": amount,
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    def explode_entries(df: DataFrame, *entries: Column) -> DataFrame:
        return df.select(
            F.to_date("block_time").alias("flow_date"), F.inline(F.array(*entries))
        )

    transferred_eth = F.when(~F.col("is_error"), F.col("value_eth"))
    price_wei = (F.col("gas_price_gwei") * 10**9).cast("decimal(20,0)")
    fee_eth = wei_to_eth(price_wei * F.col("gas_used_int"))
    ledger = explode_entries(
        deposits, build_entry("to_address", "bridged_in_eth", F.col("value_eth"))
    ).union(
        explode_entries(
            transactions,
            build_entry("to_address", "received_eth", transferred_eth),
            build_entry("from_address", "sent_eth", transferred_eth),
            build_entry("from_address", "gas_fee_eth", fee_eth),
        )
    )

    entry_type = F.col("kind")
    amount = F.col("amount")
    totals = (
        sum_eth(amount, entry_type == name).alias(name)
        for name in (*_CREDIT_COLUMNS, *_DEBIT_COLUMNS)
    )
    net_flow = F.sum(
        F.when(entry_type.isin(*_CREDIT_COLUMNS), amount).otherwise(-amount)
    ).alias("net")
    running_window = Window.partitionBy("address").orderBy("flow_date")
    return (
        ledger.filter(F.col("address").isNotNull() & (amount != 0))
        .groupBy("address", "flow_date")
        .agg(*totals, net_flow)
        .withColumn("balance_eth", F.sum("net").over(running_window))
        .drop("net")
    )
