"""Tests for decoding raw logs and transactions into typed rows. Malformed values are synthetic."""

from decimal import Decimal

import pytest

from bridgelens.ingest import logs, transactions
from bridgelens.ingest.blocks import BlockRange, get_block_range_from_index
from bridgelens.ingest.wallets import get_tracked_wallets
from bridgelens.operators.rows import MissingColumnsError
from bridgelens.settings import DEFAULTS
from tests.builders import (
    WEI,
    address,
    utc_timestamp,
    deposit,
    create_df,
    payload,
    raw_log,
    raw_transaction,
    hex_word,
)
from tests.support import collect_records, tuples


def test_decodes_log_into_deposit(spark):
    log_row = raw_log(
        tx_hash="0xAB", payload=payload(100, 100 * 10**18 + 1, 42, 0, 0), gas_used=None
    )
    assert collect_records(
        logs.decode_logs(create_df(spark, "raw_logs", [log_row])).accepted
    ) == [
        {
            "tx_hash": "0xAB",
            "block_number": 22_000_000,
            "unix_time": 1_740_787_200,
            "block_time": utc_timestamp("2025-03-01"),
            "from_address": address(1),
            "to_address": address(2),
            "message_hash": hex_word(3),
            "value_eth": 100 + WEI,
            "fee_eth": 100 * WEI,
            "nonce": 42,
            "gas_price": 500,
            "gas_used": 0,
            "log_index": 1,
            "tx_index": 0,
        }
    ]


def test_truncated_payload_yields_nulls_instead_of_partial_values(spark):
    full_payload = payload(0, 10**18, 42)
    lengths = (2, 129, 130, 193, 194)
    raw_rows = [
        raw_log(tx_hash=f"{length:03}", payload=full_payload[:length])
        for length in lengths
    ]
    decoded_df = logs.decode_logs(create_df(spark, "raw_logs", raw_rows)).accepted
    assert tuples(decoded_df, "tx_hash", "fee_eth", "value_eth", "nonce") == [
        ("002", None, None, None),
        ("129", None, None, None),
        ("130", 0, 1, None),
        ("193", 0, 1, None),
        ("194", 0, 1, 42),
    ]


def test_undecodable_logs_are_rejected_with_raw_values_and_reason(spark):
    invalid_cases = {
        "bad topics": {"topics": "['0xabc', '0xd"},
        "bad payload": {"payload": payload(0, 2**256 - 1, 0)},
        "bad block_number": {"block_number": "pending"},
        "bad log_index": {"log_index": hex(2**31)},
        "time after year 9999": {"time_stamp": hex(253_402_300_800)},
    }
    raw_df = create_df(
        spark,
        "raw_logs",
        [
            raw_log(tx_hash=reason, **overrides)
            for reason, overrides in invalid_cases.items()
        ],
    )
    decoded = logs.decode_logs(raw_df).stored()
    assert decoded.accepted.isEmpty()
    assert tuples(decoded.rejected) == tuples(
        raw_df.withColumn("reason", raw_df.tx_hash)
    )


def test_events_are_filtered_by_contract_topic_and_block_range(spark):
    raw_rows = [
        raw_log(
            tx_hash="first", block_number="0xA", address=DEFAULTS.bridge_address.upper()
        ),
        raw_log(tx_hash="huge", block_number="0x" + "f" * 30),
        raw_log(block_number="0x9"),
        raw_log(block_number="10"),
        raw_log(address=address(5)),
        raw_log(topics=str([hex_word(1), DEFAULTS.event_topic])),
    ]
    raw_df = create_df(spark, "raw_logs", raw_rows)
    assert tuples(
        logs.filter_bridge_events(raw_df, span=BlockRange(10, 10)), "tx_hash"
    ) == [("first",)]
    assert logs.filter_bridge_events(raw_df, span=BlockRange(10, None)).count() == 2


def test_block_range_is_unbounded_when_date_has_no_earlier_block(spark):
    rows = [
        ("L1", 7, utc_timestamp("2026-01-27")),
        ("L1", 8, utc_timestamp("2026-01-27 00:00:01")),
        ("L2", 1, utc_timestamp("2020-01-01")),
    ]
    assert get_block_range_from_index(
        create_df(spark, "chain_blocks", rows), "L1"
    ) == BlockRange(None, 7)


def test_deduplication_keeps_first_row_per_hash_even_if_rejected(spark):
    raw_rows = [
        raw_transaction(row_no=2, tx_hash="a", nonce="2"),
        raw_transaction(row_no=1, tx_hash="a", nonce="1"),
        raw_transaction(row_no=3, tx_hash="b", nonce=str(2**31)),
        raw_transaction(row_no=4, tx_hash="b", nonce="4"),
        raw_transaction(row_no=5, tx_hash="", nonce="5"),
        raw_transaction(row_no=6, tx_hash=None, nonce="6"),
    ]
    normalized = transactions.normalize(create_df(spark, "raw_txs", raw_rows)).stored()
    assert tuples(normalized.accepted, "tx_hash", "nonce_int") == [("a", 1), (None, 5)]
    assert tuples(normalized.rejected, "row_no", "reject_reason") == [
        (3, "nonce_int too large")
    ]


def test_transaction_fields_are_parsed_leniently(spark):
    raw_row = raw_transaction(
        from_address="0xAB",
        to_address="",
        time_stamp="0x10",
        value_wei="1.5e18",
        gas_price=" 0X1F\t",
        gas_used="junk",
        nonce="-1.9",
        is_error="9" * 50,
        receipt_status=None,
    )
    (row,) = collect_records(
        transactions.normalize(create_df(spark, "raw_txs", [raw_row])).accepted
    )
    assert (row["from_address"], row["to_address"], row["block_time"]) == (
        "0xab",
        None,
        None,
    )
    assert (row["value_eth"], row["gas_price_gwei"]) == (
        Decimal("1.5"),
        Decimal("31e-9"),
    )
    assert (row["gas_used_int"], row["nonce_int"]) == (0, -1)
    assert (row["is_error"], row["tx_status"]) == (True, False)


def test_only_status_and_method_columns_are_optional(spark):
    raw_df = create_df(spark, "raw_txs", [raw_transaction()])
    optional_columns = ("is_error", "receipt_status", "method_id", "function_name")
    normalized = transactions.normalize(raw_df.drop(*optional_columns))
    assert tuples(normalized.accepted, "is_error", "tx_status", "method_id") == [
        (False, False, None)
    ]
    with pytest.raises(MissingColumnsError, match="value_wei"):
        transactions.normalize(raw_df.drop("value_wei"))


def test_wallets_are_tracked_from_start_date_using_any_sender_column(spark):
    timestamps = ["2025-01-26 23:59:59", "2025-01-27", "2030-01-01", "2030-01-01"]
    deposits_df = create_df(spark, "bridge_deposits", map(deposit, "abcc", timestamps))
    tracked_df = get_tracked_wallets(
        deposits_df.withColumnRenamed("from_address", "from")
    )
    assert tuples(tracked_df) == [("b",), ("c",)]
    with pytest.raises(MissingColumnsError):
        get_tracked_wallets(deposits_df.drop("from_address"))
