"""Identify tracked wallets and select their transaction histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.dates import midnight
from bridgelens.functions.labels import first_matching_label
from bridgelens.functions.numbers import DIGITS_PATTERN, matches_pattern
from bridgelens.ingest.blocks import BlockRange
from bridgelens.operators.rows import MissingColumnsError
from bridgelens.operators.skew import salted_join
from bridgelens.settings import DEFAULTS, Settings

_SENDER_COLUMNS = ("_from", "from_address", "from")


def get_tracked_wallets(
    deposits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distinct `wallet` that sent a deposit since the start date, with no end date."""
    sender_column = next(
        (name for name in _SENDER_COLUMNS if name in deposits.columns), None
    )
    if sender_column is None:
        raise MissingColumnsError(f"none of {_SENDER_COLUMNS} among {deposits.columns}")
    recent_df = deposits.filter(F.col("block_time") >= midnight(settings.start_date))
    return recent_df.select(F.col(sender_column).alias("wallet")).dropna().distinct()


def filter_tracked_pages(transaction_pages: DataFrame, wallets: DataFrame) -> DataFrame:
    """Keep the pages that were requested for one of the given wallets."""
    return salted_join(transaction_pages, wallets, ["wallet"], ["page_id"], "left_semi")


def filter_records_in_range(records: DataFrame, block_range: BlockRange) -> DataFrame:
    """Keep raw transactions whose block number is plain digits and within the range."""
    return records.filter(_is_in_range(F.col("block_number"), block_range))


def get_wallets_in_range(parsed_pages: DataFrame, block_range: BlockRange) -> DataFrame:
    """Return each `wallet` with a transaction in range, reading only its records' block numbers."""
    has_block_in_range = F.exists(
        "records.blockNumber", lambda block: _is_in_range(block, block_range)
    )
    return parsed_pages.filter(has_block_in_range).select("wallet").distinct()


def _is_in_range(block: Column, block_range: BlockRange) -> Column:
    return block_range.holds_parsed(
        matches_pattern(block, DIGITS_PATTERN), block.try_cast("bigint")
    )


def extract_wallet_histories(
    transactions: DataFrame, wallets: DataFrame, block_range: BlockRange
) -> DataFrame:
    """Select each wallet's sent and received transactions in a block range from the full table.

    Each transaction is exploded into one row per party, which turns a join on either address
    into a single equi-join.
    """
    wallet = F.col("wallet")
    sender = F.col("from_address")
    recipient = F.col("to_address")
    parties = F.when(sender != recipient, F.array(sender, recipient)).otherwise(
        F.array(sender)
    )
    direction = first_matching_label(
        [(sender == recipient, "self"), (wallet == sender, "out")], "in"
    )
    exploded_df = (
        transactions.filter(block_range.holds(F.col("block_number")))
        .withColumn("wallet", F.explode(parties))
        .select(
            wallet,
            "tx_hash",
            direction.alias("direction"),
            "block_number",
            "block_time",
            sender,
            recipient,
            "value_eth",
        )
    )
    return salted_join(exploded_df, wallets, ["wallet"], ["tx_hash"], "left_semi")
