"""Tests for warehouse loads and merges: stored results, idempotency and failure recovery."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bridgelens import schemas
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.files import Journal
from bridgelens.sources.jdbc import Database
from bridgelens.sources.tables import Table
from bridgelens.warehouse import ledger, merges, refresh
from tests.builders import (
    EXPORT_HEADER,
    WEI,
    utc_timestamp,
    deposit,
    export_line,
    create_df,
    transaction,
)
from tests.support import (
    Stopped,
    assert_matches_sql_definition,
    session_conf,
    shuffle_volume,
    fail_after_calls,
    tuples,
)

INCREMENTAL_FROM = date(2025, 12, 1)


def test_merge_is_idempotent_and_sets_loaded_at_only_on_changed_rows(
    spark, workspace, monkeypatch
):
    names = ("kept", "same", "old", "new")
    target_only_tx, unchanged_tx, stale_tx, new_tx = (
        transaction(name, tx_hash=name) for name in names
    )
    table = workspace.transactions
    initial_rows = tuples(
        table.replace(
            create_df(
                spark,
                "wallet_txs",
                [target_only_tx, unchanged_tx, stale_tx | {"nonce_int": 1}],
            )
        )
    )
    source_rows = [
        unchanged_tx,
        stale_tx | {"block_time": utc_timestamp("2025-04-01")},
        new_tx,
        transaction(None),
    ]
    source_df = create_df(spark, schemas.TRANSACTION, source_rows)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_after_calls(patch, table, "publish", calls=0)
        merges.merge_transactions(source_df, workspace)
    assert tuples(table.read()) == initial_rows

    actions_df = merges.merge_transactions(source_df, workspace)
    assert tuples(actions_df) == [
        ("new", "inserted"),
        ("old", "updated"),
        ("same", "unchanged"),
    ]
    changed_df = table.read().filter("loaded_at > '2025-03-01'")
    assert tuples(changed_df, "tx_hash", "nonce_int") == [("new", None), ("old", None)]

    merged_rows = tuples(table.read())
    merges.merge_transactions(source_df, workspace)
    assert len(merged_rows) == 4 and tuples(table.read()) == merged_rows


def test_merge_does_not_shuffle_unmatched_target_rows(spark, workspace):
    large_df = spark.range(30_000).crossJoin(
        create_df(spark, "wallet_txs", [transaction("a")])
    )
    table = workspace.transactions
    table.replace(
        large_df.withColumn("tx_hash", F.nullif(F.hex("id"), F.lit("0"))).drop("id")
    )
    matched_rows = [
        transaction("a", tx_hash="1"),
        transaction("b", "2025-09-01", tx_hash="2"),
    ]
    source_df = create_df(
        spark, schemas.TRANSACTION, [*matched_rows, transaction("c", tx_hash="new")]
    )

    with shuffle_volume(spark) as shuffle_metrics:
        merged_df = merges.with_merge_actions(
            table, merges.merge_transactions(source_df, workspace)
        )
        assert tuples(merged_df.groupBy("from_address", "merge_action").count()) == [
            ("a", "kept", 29_998),
            ("a", "unchanged", 1),
            ("b", "updated", 1),
            ("c", "inserted", 1),
        ]
    assert 0 < shuffle_metrics["rows"] < 1000
    assert sum(part.rows for part in table.version().parts) == 30_001
    assert tuples(table.read(["2025-09"]), "tx_hash") == [("2",)]


def test_deposit_merge_applies_chain_reorgs_and_quarantines_ties(spark, workspace):
    def make_deposit(tx_hash: str, block_number: int, eth: int = 1) -> dict:
        return deposit(
            "a", eth=eth, tx_hash=tx_hash, message_hash=None, block_number=block_number
        )

    target_rows = [
        make_deposit("later", 5),
        make_deposit("earlier", 5),
        make_deposit("tied", 5),
    ]
    workspace.deposits.replace(create_df(spark, "bridge_deposits", target_rows))
    source_rows = [
        make_deposit("later", 6),
        make_deposit("later", 7),
        make_deposit("later", 7),
        make_deposit("earlier", 4),
    ]
    source_rows += [
        make_deposit("tied", 6),
        make_deposit("tied", 7),
        make_deposit("tied", 7, eth=2),
    ]
    actions_df = merges.merge_deposits(
        create_df(spark, schemas.DEPOSIT, source_rows), workspace
    )

    merged_df = merges.with_merge_actions(workspace.deposits, actions_df)
    assert tuples(merged_df, "tx_hash", "block_number", "merge_action") == [
        ("earlier", 5, "ignored"),
        ("later", 7, "moved"),
        ("tied", 5, "kept"),
    ]
    assert tuples(workspace.quarantine("merged_deposits").read(), "value_eth") == [
        (1,),
        (2,),
    ]


def test_refresh_resumes_after_failure_and_reprocesses_batch_with_new_rows(
    spark, workspace, awkward_dir, monkeypatch
):
    full_df = Dataset(spark, awkward_dir).transactions
    table = workspace.monthly_activity
    partial_df = full_df.filter("loaded_at < '2026-02-10'")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_after_calls(patch, Table, "swap", calls=1)
        refresh.refresh_monthly(partial_df, table, INCREMENTAL_FROM)

    resumed_batches = refresh.refresh_monthly(partial_df, table, INCREMENTAL_FROM)
    assert resumed_batches == ["2026-01", "2026-02"]
    assert refresh.refresh_monthly(partial_df, table, INCREMENTAL_FROM) == []

    unaffected_files = table.read(["2025-02"]).inputFiles()
    assert refresh.refresh_monthly(full_df, table, INCREMENTAL_FROM)[0] == "2026-02"
    assert table.read(["2025-02"]).inputFiles() == unaffected_files
    assert_matches_sql_definition(table.read(), "refresh_monthly_activity", awkward_dir)


def test_reprocessing_batch_replays_later_batches_even_after_failure(
    spark, workspace, monkeypatch
):
    def run_refresh(*load_dates: str) -> None:
        df = create_df(
            spark,
            "wallet_txs",
            [transaction("a", loaded_at=utc_timestamp(day)) for day in load_dates],
        )
        refresh.refresh_monthly(df, workspace.monthly_activity, INCREMENTAL_FROM)

    run_refresh("2025-03-02", "2026-01-01")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_after_calls(patch, Table, "publish", calls=1)
        run_refresh("2025-03-02", "2025-03-03", "2026-01-01")
    run_refresh("2025-03-02", "2025-03-03", "2026-01-01")
    summary_df = workspace.monthly_activity.read()
    assert tuples(summary_df, "transaction_count", "last_batch") == [(3, "2026-01")]


def test_monthly_refresh_applies_amount_sender_and_month_corrections(spark, workspace):
    def refresh_summary(load_date: str, **corrections) -> list[tuple]:
        row = (
            transaction("a", value_eth=Decimal(1), loaded_at=utc_timestamp(load_date))
            | corrections
        )
        df = create_df(
            spark, "wallet_txs", [transaction("b", value_eth=Decimal(7)), row]
        )
        refresh.refresh_monthly(df, workspace.monthly_activity, INCREMENTAL_FROM)
        return tuples(
            workspace.monthly_activity.read(),
            *refresh.MONTHLY_KEY,
            "total_eth_transacted",
        )

    assert refresh_summary("2026-01-01") == [("a", "2025-03", 1), ("b", "2025-03", 7)]
    assert refresh_summary("2026-01-02", value_eth=Decimal(5))[0] == ("a", "2025-03", 5)
    assert refresh_summary("2026-01-03", from_address="b") == [("b", "2025-03", 8)]
    summary_rows = refresh_summary(
        "2026-02-01", from_address="b", block_time=utc_timestamp("2025-04-01")
    )
    assert summary_rows == [("b", "2025-03", 7), ("b", "2025-04", 1)]


def test_sender_lookup_prunes_scan_and_includes_appended_rows(spark, workspace):
    sender_col = F.concat(F.lit("w"), F.col("id") % 50_000)
    large_df = spark.range(400_000).crossJoin(
        create_df(spark, "wallet_txs", [transaction("")])
    )
    large_df = large_df.withColumns(
        {"from_address": sender_col, "tx_hash": F.hex("id")}
    ).drop("id")
    workspace.copy_warehouse(
        create_df(spark, "bridge_deposits", [deposit("w7")]), large_df
    )
    workspace.transactions.append(create_df(spark, "wallet_txs", [transaction("w7")]))

    ledger_df = ledger.build_ledger(
        workspace.deposits.read(), workspace.transactions.read()
    )
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = ledger.filter_by_senders(ledger_df, ["w7", "w7", "unknown"])
        assert (
            sorted(row["network"] for row in matched_df.collect())
            == ["L1"] + ["L2"] * 9
        )
    leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    ]
    assert (
        10 <= sum(scan.longMetric("numOutputRows").value() for scan in scans) < 50_000
    )


def test_database_table_matches_last_successful_load(spark):
    def create_transactions_df(*row_overrides):
        transactions = (
            transaction("a", "2025-03-01 00:00:00.000001", **overrides)
            for overrides in row_overrides
        )
        return create_df(spark, "wallet_txs", transactions)

    database = Database.configured_or_embedded(spark)
    expected_df = create_transactions_df(
        {"value_eth": 10**9 + WEI, "function_name": " é "}, {"tx_hash": "NOT HEX"}
    )
    database.load(create_transactions_df({}), "sent", "tx_hash")
    assert database.load(expected_df, "sent", "tx_hash") == 2
    with pytest.raises(ValueError, match="tx_hash"):
        database.load(create_transactions_df({"tx_hash": "x" * 256}), "sent", "tx_hash")
    with pytest.raises(ValueError, match="value_eth"):
        database.load(create_transactions_df({"value_eth": Decimal(10**13)}), "sent")
    assert tuples(database.read(spark, "sent", "tx_hash")) == tuples(expected_df)
