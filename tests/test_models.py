"""Test the models against hand-calculated results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from bridgelens.analysis.retention import compute_streak_retention
from bridgelens.models import activity, publish, retention, sessions, staging, users
from bridgelens.settings import DEFAULTS, Settings
from tests.builders import WEI, deposit, create_df, transaction
from tests.support import collect_records, tuples


@pytest.fixture
def cohort(spark):
    """Return deposits and transactions for a five-wallet cohort that bridged in March 2025."""
    month_offsets = {
        "a": [0, 1, 2],
        "b": [0, 2, 3],
        "c": [1, 2],
        "d": [],
        "e": [-1, 0, 5, 13],
    }
    transactions = [
        transaction(
            wallet, f"{2025 + (2 + offset) // 12}-{(2 + offset) % 12 + 1:02}-02"
        )
        for wallet, offsets in month_offsets.items()
        for offset in offsets * 2
    ]
    deposits = [deposit(wallet, "2025-03-20") for wallet in month_offsets]
    return create_df(spark, "bridge_deposits", deposits), create_df(
        spark, "wallet_txs", transactions
    )


def test_retention_matrix_counts_and_rates(cohort):
    deposits, transactions = cohort
    matrix = retention.build_retention_matrix(
        users.build_bridgers(deposits), transactions
    )
    assert [row[2:] for row in tuples(matrix)] == [
        (0, 5, 3, 3, 3, "activation_rate", 60, 60, 60, "Month 0 (Bridge Month)"),
        (1, 5, 3, 1, 3, "retention_rate", None, 20, 60, "Month 1"),
        (2, 5, 3, 2, 2, "retention_rate", None, 40, 40, "Month 2"),
        (3, 5, 3, 1, 0, "retention_rate", None, 20, 0, "Month 3"),
        (5, 5, 3, 1, 0, "retention_rate", None, 20, 0, "Month 5"),
    ]


def test_streak_ends_at_first_inactive_month(cohort):
    deposits, transactions = cohort
    counts = tuples(
        compute_streak_retention(users.build_bridgers(deposits), transactions)
    )
    assert [row[4] for row in counts] == [3, 1, 1] + [0] * 10


def test_retention_respects_custom_window_and_horizon(cohort):
    deposits, transactions = cohort
    settings = replace(
        DEFAULTS, start_date=date(2020, 1, 1), horizon=13, bridge_address="A"
    )
    matrix = retention.build_retention_matrix(
        users.build_bridgers(deposits, settings), transactions, settings
    )
    rates = tuples(matrix, "months_since_bridge", "retention_rate")
    assert rates == [(0, 40), (1, 20), (2, 40), (3, 20), (5, 20), (13, 20)]


def test_date_window_bounds_are_inclusive_at_midnight(spark):
    times = ["2025-01-26 23:59:59", "2025-01-27", "2026-01-27", "2026-01-27 00:00:01"]
    deposits = create_df(
        spark, "bridge_deposits", [deposit(time, time) for time in times]
    )
    staged = staging.build_staged_deposits(deposits)
    assert tuples(staged, "from_address") == [("2025-01-27",), ("2026-01-27",)]


def test_settings_reject_start_date_after_end_date():
    with pytest.raises(ValueError, match="window"):
        Settings(start_date=date(2027, 1, 1))


def test_one_wei_above_threshold_assigns_next_tier(spark):
    totals = [
        Decimal(threshold) + delta
        for threshold in ("0.1", "1", "10", "100")
        for delta in (0, WEI)
    ]
    deposits = create_df(
        spark, "bridge_deposits", [deposit(str(eth), eth=eth) for eth in totals]
    )
    ranked = users.build_ranked_segments(deposits)
    assert tuples(ranked, "volume_rank_in_cohort", "user_segment", "user_tier") == [
        (1, "Whale", "Mega Whale (>100 ETH)"),
        (2, "Whale", "Whale (10-100 ETH)"),
        (3, "Whale", "Whale (10-100 ETH)"),
        (4, "Retail", "Mid-tier (1-10 ETH)"),
        (5, "Retail", "Mid-tier (1-10 ETH)"),
        (6, "Retail", "Retail (0.1-1 ETH)"),
        (7, "Retail", "Retail (0.1-1 ETH)"),
        (8, "Retail", "Micro (<0.1 ETH)"),
    ]


def test_activity_level_thresholds_are_inclusive(spark):
    levels = {
        2: "Minimal",
        3: "Casual",
        9: "Casual",
        10: "Active",
        49: "Active",
        50: "Power User",
    }
    transactions = [transaction(str(count)) for count in levels for _ in range(count)]
    monthly = activity.monthly_activity(create_df(spark, "wallet_txs", transactions))
    assert dict(tuples(monthly, "transaction_count", "activity_level")) == levels


def test_churn_uses_whole_months_before_as_of_date(spark):
    deposits = create_df(
        spark, "bridge_deposits", map(deposit, ["never", "november", "october"])
    )
    transactions = [
        transaction("october", "2025-10-31 23:59:59"),
        transaction("november", "2025-11-01"),
    ]
    lifetime = activity.aggregate_lifetime_activity(
        create_df(spark, "wallet_txs", transactions)
    )

    def get_churned_wallets(as_of: date) -> set[str]:
        wallets = users.with_lifecycle(
            users.build_bridgers(deposits), lifetime, Settings(as_of=as_of)
        )
        return {
            row["user_address"] for row in collect_records(wallets) if row["is_churned"]
        }

    assert get_churned_wallets(date(2026, 1, 31)) == {"never", "october"}
    assert get_churned_wallets(date(2026, 2, 1)) == {"never", "october", "november"}


def test_dominant_session_boundaries_and_tie_breaking(spark):
    session_by_hours = {
        (7,): "asian",
        (8,): "european",
        (15,): "european",
        (16,): "american",
        (21,): "american",
        (22,): "off_hours",
        (0, 8, 16, 23): "american",
        (0, 8): "european",
        (0, 23): "asian",
    }
    rows = [
        deposit(str(hours), f"2025-03-01 {hour:02}:59")
        for hours in session_by_hours
        for hour in hours
    ]
    mart = sessions.trading_sessions(create_df(spark, "bridge_deposits", rows))
    expected = {str(hours): session for hours, session in session_by_hours.items()}
    assert dict(tuples(mart, "user_address", "dominant_session")) == expected


def test_first_matching_rule_determines_activity_bucket(spark):
    expected_buckets = {
        "swapAndBridge(uint256 a)": "Bridging",
        "mint(address bridgeToken)": "Bridging",
        "approve(address a, uint256 b)": "Swapping",
        "execute(bytes commands, bytes[] inputs)": "Swapping",
        "unoswap(uint256 a)": "Swapping",
        "setApprovalForAll(address a, bool b)": "NFT",
        "approveDelegation(address a)": "DeFi",
        "claimRewards(address a)": "DeFi",
        "onChainGM()": "DAO_and_Campaigns",
        "TRANSFER(address a,\nuint256 b)": "Transfers",
        "claimAllRewards()": "Claims",
        "execute(address target)": "Unclassified",
        " deposit()": "Unclassified",
        "": "Unclassified",
        None: "Unknown",
    }
    signatures = create_df(
        spark, {"function_name": "string"}, [(name,) for name in expected_buckets]
    )
    assert dict(tuples(staging.with_bucket(signatures))) == expected_buckets
    custom_settings = Settings(bucket_rules=(("_NOSWAP%", "Own"),))
    assert (
        staging.with_bucket(signatures, custom_settings)
        .filter("activity_bucket = 'Own'")
        .count()
        == 1
    )


def test_republishing_overwrites_marts_and_registers_all_models(
    spark, cohort, workspace
):
    initial_inventory = tuples(
        publish.build_model_inventory(publish.publish_models(*cohort, workspace.marts))
    )
    publish.publish_models(*cohort, workspace.marts)
    registered = {row[0]: spark.table(row[0]) for row in initial_inventory}
    assert len(registered) == 10
    assert tuples(publish.build_model_inventory(registered)) == initial_inventory

    retention_mart = publish.read_marts(spark, workspace.marts)["cohort_retention"]
    assert [row["months_since_bridge"] for row in collect_records(retention_mart)] == [
        0,
        1,
        2,
        3,
        5,
    ]
