"""Normalize raw wallet histories into typed transactions, deduplicated by hash."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.dates import from_epoch
from bridgelens.functions.labels import first_matching_label
from bridgelens.functions.numbers import (
    DIGITS_PATTERN,
    matches_pattern,
    lenient_integer,
    wei_to_eth,
    wei_to_gwei,
)
from bridgelens.functions.text import empty_as_null, stripped
from bridgelens.operators.rows import (
    REJECT_REASON_COLUMN,
    Screened,
    conform_to_schema,
    first_per_key,
    require_columns,
)
from bridgelens.schemas import ARRIVAL_ORDER, TRANSACTION

_LENIENT_COLUMNS = (
    "block_number",
    "value_wei",
    "gas_price",
    "gas_used",
    "nonce",
    "is_error",
    "receipt_status",
)
NUMBER_COLUMNS = ("time_stamp", *_LENIENT_COLUMNS)
_TEXT_COLUMNS = ("tx_hash", "from_address", "to_address", "method_id", "function_name")
_OPTIONAL_COLUMNS = ("is_error", "receipt_status", "method_id", "function_name")
_OVERFLOW_CHECK_COLUMNS = (
    "block_number",
    "value_eth",
    "gas_price_gwei",
    "gas_used_int",
    "nonce_int",
)


def deduplicate_transactions(raw_df: DataFrame) -> DataFrame:
    """Keep the first row per hash, with its row count in `copies`. Empty hashes count as null.

    A transaction appears under both of its wallets and again in every rerun. Rows are ordered by
    `row_no`, by page position, or, if neither exists, by file position. Call data, the bulk of a
    raw row, is dropped before the shuffle. Status and method columns are optional.
    """
    order_columns = [name for name in ARRIVAL_ORDER if name in raw_df.columns]
    if not order_columns:
        file_position = {
            "source_file": F.input_file_name(),
            "source_row": F.monotonically_increasing_id(),
        }
        raw_df, order_columns = raw_df.withColumns(file_position), list(file_position)

    input_columns = (*_TEXT_COLUMNS, *NUMBER_COLUMNS)
    require_columns(
        raw_df, (name for name in input_columns if name not in _OPTIONAL_COLUMNS)
    )
    order_schema = {
        name: dtype for name, dtype in raw_df.dtypes if name in order_columns
    }
    projected_df = conform_to_schema(
        raw_df, {**order_schema, **dict.fromkeys(input_columns, "string")}
    )
    keyed_df = projected_df.withColumn("tx_hash", empty_as_null(F.col("tx_hash")))
    return first_per_key(keyed_df, ["tx_hash"], order_columns, copies=F.count("*"))


def coerce_types(raw_df: DataFrame, keep: Sequence[str] = ()) -> Screened:
    """Cast raw string columns to the transaction schema.

    Non-numeric values become 0, and timestamps that are not plain digits become null. A row is
    rejected only on numeric overflow, since any default value would distort the totals.

    Args:
        keep: additional columns of `raw_df` to pass through to the transactions.
    """
    parsed_numbers = {
        name: F.get("_numbers", index) for index, name in enumerate(_LENIENT_COLUMNS)
    }
    numeric_strings = F.transform(F.array(*_LENIENT_COLUMNS), stripped)
    epoch = stripped(F.col("time_stamp"))
    typed_columns = {
        **{name: empty_as_null(F.col(name)) for name in _TEXT_COLUMNS},
        "from_address": F.lower(empty_as_null(F.col("from_address"))),
        "to_address": F.lower(empty_as_null(F.col("to_address"))),
        "block_time": from_epoch(
            F.when(matches_pattern(epoch, DIGITS_PATTERN), epoch).try_cast("bigint")
        ),
        "block_number": parsed_numbers["block_number"].try_cast("bigint"),
        "value_eth": wei_to_eth(parsed_numbers["value_wei"]),
        "gas_price_gwei": wei_to_gwei(parsed_numbers["gas_price"]),
        "gas_used_int": parsed_numbers["gas_used"].try_cast("bigint"),
        "nonce_int": parsed_numbers["nonce"].try_cast("int"),
        "is_error": ~parsed_numbers["is_error"].eqNullSafe(0),
        "tx_status": ~parsed_numbers["receipt_status"].eqNullSafe(0),
    }
    overflow_checks = (
        (F.col("_typed")[name].isNull(), f"{name} too large")
        for name in _OVERFLOW_CHECK_COLUMNS
    )
    validated_df = (
        raw_df.withColumn("_numbers", F.transform(numeric_strings, lenient_integer))
        .withColumn(
            "_typed",
            F.struct(*(typed_columns[name].alias(name) for name in TRANSACTION)),
        )
        .withColumn(REJECT_REASON_COLUMN, first_matching_label(overflow_checks))
    )
    return Screened.split(validated_df, [*keep, "_typed.*"], raw_df.columns)


def normalize(raw_df: DataFrame) -> Screened:
    """Deduplicate, then cast types. A rejected first row is not replaced by a later duplicate."""
    return coerce_types(deduplicate_transactions(raw_df))
