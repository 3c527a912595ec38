"""Filter the bridge's event logs and decode them into deposits, without any shuffles.

A deposit event has four topics (signature, sender, recipient, message hash) and a payload of
32-byte words that starts with the fee, the value and the bridge's message nonce.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.dates import from_epoch
from bridgelens.functions.labels import first_matching_label
from bridgelens.functions.numbers import (
    HEX_PATTERN,
    matches_pattern,
    hex_to_long,
    hex_to_wide,
    wei_to_eth,
)
from bridgelens.functions.text import empty_as_null, from_list_literal
from bridgelens.ingest.blocks import BlockRange
from bridgelens.operators.rows import REJECT_REASON_COLUMN, Screened, require_columns
from bridgelens.schemas import DEPOSIT
from bridgelens.settings import DEFAULTS, Settings

_WORD_DIGITS = 64
_FEE_WORD, _VALUE_WORD, _NONCE_WORD = range(3)

# Maps each deposit column parsed from hex to its raw source column.
_HEX_COLUMNS = {
    "block_number": "block_number",
    "unix_time": "time_stamp",
    "gas_price": "gas_price",
    "gas_used": "gas_used",
    "log_index": "log_index",
    "tx_index": "tx_index",
}


def filter_bridge_events(
    logs: DataFrame, settings: Settings = DEFAULTS, span: BlockRange | None = None
) -> DataFrame:
    """Filter raw logs to the bridge's deposit event, optionally within a block range."""
    first_topic = F.regexp_extract("topics", "\\A\\s*\\[\\s*(['\"])(.*?)\\1", 2)
    condition = (F.lower("address") == settings.bridge_address.lower()) & (
        F.lower(first_topic) == settings.event_topic.lower()
    )
    if span is not None:
        block = F.col("block_number")
        condition &= span.holds_parsed(
            matches_pattern(block, HEX_PATTERN), hex_to_long(block)
        )
    return logs.filter(condition)


def hex_field(text: Column) -> Column:
    """Parse a raw log's hex field as a bigint, defaulting to 0 if it is null or empty."""
    return F.when(text != "", hex_to_long(text)).otherwise(0)


def with_topics(logs: DataFrame) -> DataFrame:
    """Add the sender, recipient and message hash (null if missing), plus `topics_readable`."""
    topics = from_list_literal(F.coalesce(empty_as_null(F.col("topics")), F.lit("[]")))

    def get_topic(index: int) -> Column:
        return empty_as_null(F.get("_topics", index))

    def decode_address(index: int) -> Column:
        return F.concat(F.lit("0x"), F.lower(F.substr(get_topic(index), F.lit(-40))))

    decoded_cols = {
        "from_address": decode_address(1),
        "to_address": decode_address(2),
        "message_hash": get_topic(3),
        "topics_readable": F.col("_topics").isNotNull(),
    }
    return logs.withColumn("_topics", topics).withColumns(decoded_cols).drop("_topics")


def with_payload(logs: DataFrame) -> DataFrame:
    """Add the fee, value and nonce, plus `payload_readable`.

    All three are null if the value word is missing or truncated. If only the nonce word is, just
    the nonce is null. A word that is invalid hex or overflows marks the payload as unreadable.
    """
    payload = F.col("payload")

    def has_word(index: int) -> Column:
        return payload.substr(2 + _WORD_DIGITS * (index + 1), 1) != ""

    def extract_word(index: int, required_index: int) -> Column:
        digits = payload.substr(3 + _WORD_DIGITS * index, _WORD_DIGITS)
        return F.when(has_word(required_index), F.concat(payload.substr(1, 2), digits))

    word_cols = {
        "_fee_eth": extract_word(_FEE_WORD, required_index=_VALUE_WORD),
        "_value_eth": extract_word(_VALUE_WORD, required_index=_VALUE_WORD),
        "_nonce": extract_word(_NONCE_WORD, required_index=_NONCE_WORD),
    }
    decoded_cols = {
        "fee_eth": wei_to_eth(hex_to_wide(F.col("_fee_eth"))),
        "value_eth": wei_to_eth(hex_to_wide(F.col("_value_eth"))),
        "nonce": hex_to_long(F.col("_nonce")),
    }
    fee_valid, value_valid, nonce_valid = (
        F.col(f"_{name}").isNull() | F.col(name).isNotNull() for name in decoded_cols
    )
    decoded_logs = logs.withColumns(word_cols).withColumns(decoded_cols)
    return decoded_logs.withColumn(
        "payload_readable", fee_valid & value_valid & nonce_valid
    ).drop(*word_cols)


def decode_logs(logs: DataFrame, keep: Sequence[str] = ()) -> Screened:
    """Decode each raw log into one deposit. Undecodable rows are rejected with their raw values.

    Args:
        keep: additional columns of `logs` to pass through to the deposits.
    """
    require_columns(logs, ["tx_hash", "topics", "payload", *_HEX_COLUMNS.values()])
    numeric_cols = {
        name: F.get("_numbers", index).try_cast(DEPOSIT[name])
        for index, name in enumerate(_HEX_COLUMNS)
    }
    block_time = from_epoch(numeric_cols["unix_time"])
    derived_cols = {
        "tx_hash": empty_as_null(F.col("tx_hash")),
        "block_time": block_time,
        **numeric_cols,
    }
    deposit = F.struct(
        *(derived_cols.get(name, F.col(name)).alias(name) for name in DEPOSIT)
    )
    reject_rules = [
        (~F.col("topics_readable"), "bad topics"),
        (~F.col("payload_readable"), "bad payload"),
        *(
            (numeric_cols[name].isNull(), f"bad {source}")
            for name, source in _HEX_COLUMNS.items()
        ),
        (block_time.isNull(), "time after year 9999"),
    ]
    validated_logs = (
        with_payload(with_topics(logs))
        .withColumn("_numbers", F.transform(F.array(*_HEX_COLUMNS.values()), hex_field))
        .withColumns(
            {
                "_deposit": deposit,
                REJECT_REASON_COLUMN: first_matching_label(reject_rules),
            }
        )
    )
    return Screened.split(validated_logs, ["_deposit.*", *keep], logs.columns)
