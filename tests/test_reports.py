"""Test reports on small inputs against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from bridgelens.analysis import queries
from tests.builders import (
    WEI,
    utc_timestamp,
    deposit,
    payment,
    transaction,
    write_tables,
)
from tests.support import tuples


@pytest.fixture
def report(spark, tmp_path):
    def run_query(query, deposits=(), transactions=()) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, bridge_deposits=deposits, wallet_txs=transactions
        )
        return tuples(query(spark, data_dir))

    return run_query


def build_transactions(**times_by_wallet: list[str]) -> list[dict]:
    return [
        transaction(wallet, time)
        for wallet, times in times_by_wallet.items()
        for time in times
    ]


def test_each_funnel_stage_requires_previous_stage(report):
    times_by_wallet = {
        "late": ["2025-02-28", "2025-03-08 00:00:01", "2025-03-09"],
        "same_day": ["2025-03-01", "2025-03-01 23:00", "2025-03-31 00:00:01"],
        "just_in_time": ["2025-03-08", "2025-03-31"],
        "again": ["2025-03-01", "2025-03-02"],
    }
    deposits = [*map(deposit, times_by_wallet), deposit("just_in_time", "2025-03-31")]
    deposits += [deposit("again", "2025-03-02 00:00:01"), deposit("late", "2025-04-01")]
    actual = report(
        queries.activation_funnel, deposits, build_transactions(**times_by_wallet)
    )
    assert actual == [("2025-03", "Retail", 4, 3, 2, 1)]


def test_survival_decreases_with_churn_but_not_with_censoring(report):
    deposits = [*map(deposit, "abc"), deposit("recent", "2025-10-30")]
    transactions = build_transactions(
        b=["2025-03-11", "2026-01-28"], c=["2025-11-01"], recent=["2025-11-04"]
    )
    assert report(queries.churn_survival, deposits, transactions) == [
        ("Retail", 0, 4, 1, 0, pytest.approx(0.75)),
        ("Retail", 5, 3, 0, 1, pytest.approx(0.75)),
        ("Retail", 10, 2, 1, 0, pytest.approx(0.375)),
        ("Retail", 245, 1, 0, 1, pytest.approx(0.375)),
    ]


def test_churn_history_is_point_in_time_correct(report):
    deposits = [deposit("a", "2025-10-05"), deposit("a", "2025-12-01", 10)]
    deposits += [deposit("b", "2026-01-01")]
    assert report(
        queries.churn_history,
        deposits,
        build_transactions(a=["2025-10-31", "2026-01-01"]),
    ) == [
        (date(2025, 11, 1), "Retail", 1, 0, 0, 0),
        (date(2025, 12, 1), "Retail", 1, 0, 0, 0),
        (date(2026, 1, 1), "Whale", 1, 0, 1, 100),
        (date(2026, 2, 1), "Retail", 1, 1, 1, 100),
        (date(2026, 2, 1), "Whale", 1, 0, 0, 0),
    ]


def test_transaction_is_attributed_to_latest_deposit(report):
    deposits = [deposit("a", tx_hash="x", log_index=1), deposit("a", tx_hash="y")]
    deposits += [deposit("a", "2025-03-05", tx_hash="z")]
    amounts = {"2025-02-28": 8, "2025-03-01": 1, "2025-03-04": 2, "2025-03-05": None}
    transactions = [
        transaction("a", day, value_eth=eth) for day, eth in amounts.items()
    ]
    assert report(queries.deposit_attribution, deposits, transactions) == [
        ("x", 1, "a", 2, 3, utc_timestamp("2025-03-01"), utc_timestamp("2025-03-04")),
        ("y", 0, "a", 0, 0, None, None),
        ("z", 0, "a", 1, 0, utc_timestamp("2025-03-05"), utc_timestamp("2025-03-05")),
    ]


def test_gap_of_exactly_30_minutes_starts_new_session(report):
    times = ["2025-03-01 23:50", "2025-03-02 00:19:59", "2025-03-02 00:49:59"]
    transactions = [payment("a", "b", time) for time in times]
    transactions += [transaction("a", times[2], is_error=True)]
    assert report(queries.activity_bursts, transactions=transactions) == [
        ("a", utc_timestamp(times[0]), utc_timestamp(times[1]), 2, 0, 1, 2),
        ("a", utc_timestamp(times[2]), utc_timestamp(times[2]), 2, 1, 1, 1),
    ]


def test_concentration_metrics_handle_uneven_and_zero_volume(report):
    deposits = [
        deposit("a"),
        deposit("b"),
        deposit("c", eth=6),
        deposit("d", "2025-04-01", 0),
    ]
    assert report(queries.bridge_concentration, deposits) == [
        ("2025-03", 3, 8, 0.75, 0.75, pytest.approx(10 / 24)),
        ("2025-04", 1, 0, None, None, None),
        ("All", 4, 8, 0.75, 0.75, 18 / 32),
    ]


def test_late_arriving_data_restates_only_affected_cells(report):
    late = {"loaded_at": utc_timestamp("2025-11-01")}
    deposits = [
        deposit("a"),
        deposit("b", "2025-05-01"),
        deposit("b", "2025-05-02", 10, **late),
    ]
    transactions = [
        *build_transactions(a=["2025-03-02"], b=["2025-05-03"]),
        transaction("a", "2025-04-01", **late),
    ]
    assert report(queries.retention_restatement, deposits, transactions) == [
        ("2025-03", "Retail", 0, 1, 1, 1, 1, False),
        ("2025-03", "Retail", 1, 1, 1, 0, 1, True),
        ("2025-05", "Retail", 0, 1, 0, 1, 0, True),
        ("2025-05", "Whale", 0, 0, 1, 0, 1, True),
    ]


def test_balances_deduct_gas_for_failed_payments_and_preserve_wei_precision(report):
    gas = {"gas_price_gwei": Decimal("0.000000001"), "gas_used_int": 3}
    transactions = [
        payment("a", "b", "2025-03-02"),
        payment("a", "c", "2025-03-03") | gas,
    ]
    transactions[1]["is_error"] = True
    deposits = [deposit("x", eth=1 + WEI, to_address="a"), deposit("x")]
    assert report(queries.wallet_balances, deposits, transactions) == [
        ("a", date(2025, 3, 1), 1 + WEI, 0, 0, 0, 1 + WEI),
        ("a", date(2025, 3, 2), 0, 0, 1, 0, WEI),
        ("a", date(2025, 3, 3), 0, 0, 0, 3 * WEI, -2 * WEI),
        ("b", date(2025, 3, 2), 0, 1, 0, 0, 1),
    ]
