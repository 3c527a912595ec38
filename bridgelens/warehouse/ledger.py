"""A unified ledger of deposits and transactions from both chains."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens import schemas
from bridgelens.functions.numbers import wei_to_gwei
from bridgelens.operators.lookup import KeySet
from bridgelens.operators.rows import conform_to_schema, literal_rows
from bridgelens.settings import DEFAULTS, Settings

LEDGER_SCHEMA = {"network": "string", "log_index": "int", **schemas.STORED_TRANSACTION}


def build_ledger(
    deposits: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union both tables using the transaction schema. The key is network, hash and log index."""
    base_rows = deposits.withColumns(
        {
            "network": F.lit(settings.base_network),
            "gas_price_gwei": wei_to_gwei(F.col("gas_price")),
        }
    )
    target_rows = transactions.withColumn("network", F.lit(settings.target_network))
    return conform_to_schema(
        base_rows, LEDGER_SCHEMA, {"gas_used": "gas_used_int"}
    ).union(conform_to_schema(target_rows, LEDGER_SCHEMA))


def filter_by_senders(ledger: DataFrame, wallets: Iterable[str]) -> DataFrame:
    """Return the ledger entries sent by `wallets`. The tables' sort order enables data skipping."""
    senders = literal_rows(
        ledger.sparkSession, {"from_address": "string"}, zip(wallets)
    )
    return (
        KeySet(senders, ["from_address"])
        .within(ledger)
        .select(
            F.col("from_address").alias("user_address"),
            *(
                "network",
                "tx_hash",
                "log_index",
                "block_number",
                "block_time",
                "to_address",
            ),
            *("value_eth", "is_error", "function_name"),
        )
    )
