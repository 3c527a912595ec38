"""Test that nightly runs produce the same marts as a full rebuild, even after corrections and interruptions."""

import pytest
from pyspark.sql import functions as F

from bridgelens import cli
from bridgelens.models import publish, updates
from bridgelens.operators.lookup import KeySet
from bridgelens.plans import nightly
from bridgelens.quality import model_tests
from bridgelens.settings import DEFAULTS
from bridgelens.warehouse import merges
from tests import builders as build
from tests.support import Stopped, shuffle_volume, fail_after_calls, tuples

STEADY, LEAVER, OVERTAKEN, NEWCOMER, MISNAMED, GROWER = map(build.address, range(1, 7))


def epoch_seconds(day: str) -> int:
    return int(build.utc_timestamp(day).timestamp())


def build_deposit_log(sender: str, day: str, eth: int, **overrides) -> dict:
    fields = {
        "topics": str(build.topics(int(sender, 16))),
        "time_stamp": hex(epoch_seconds(day)),
    }
    return build.raw_log(
        payload=build.payload(0, eth * 10**18, 0), **fields, **overrides
    )


def read_mart_rows(spark, marts_dir: str) -> dict[str, list]:
    return {
        name: tuples(mart)
        for name, mart in publish.read_marts(spark, marts_dir).items()
    }


def test_resumed_and_repeated_runs_match_full_rebuild(
    spark, workspace, tmp_path, monkeypatch
):
    deposits = [build.deposit(STEADY, "2025-02-01"), build.deposit(OVERTAKEN)]
    deposits += [build.deposit(LEAVER, "2025-04-01", tx_hash="moved")]
    deposits += [
        build.deposit(MISNAMED, "2025-05-01"),
        build.deposit(GROWER, "2025-06-01"),
    ]
    transactions = [
        build.transaction(row["from_address"], row["block_time"]) for row in deposits
    ]
    transactions += [build.transaction(MISNAMED, "2025-07-01", tx_hash="corrected")]
    workspace.copy_warehouse(
        build.create_df(spark, "bridge_deposits", deposits),
        build.create_df(spark, "wallet_txs", transactions),
    )
    logs = [
        build_deposit_log(LEAVER, "2026-02-01", 1, tx_hash="moved", log_index="0x0")
    ]
    logs += [
        build_deposit_log(NEWCOMER, "2025-03-05", 2),
        build_deposit_log(GROWER, "2025-08-01", 20),
    ]
    correction = {
        "from_address": GROWER,
        "time_stamp": str(epoch_seconds("2025-09-01")),
    }
    data_dir = build.write_tables(
        tmp_path,
        raw_logs=[*logs, build.raw_log(payload="0x" + "z" * 192)],
        raw_txs=[build.raw_transaction(tx_hash="corrected", **correction)],
    )
    paths = f"{data_dir}/raw_logs.parquet", f"{data_dir}/raw_txs.parquet"

    for module, function_name in (
        (merges, "merge_transactions"),
        (publish, "publish_retention"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            fail_after_calls(patch, module, function_name, calls=0)
            nightly.run_nightly(*paths, workspace)
    tables = workspace.deposits.read(), workspace.transactions.read()
    publish.publish_models(*tables, str(tmp_path / "rebuilt"))
    rebuilt = read_mart_rows(spark, str(tmp_path / "rebuilt"))

    fail_after_calls(monkeypatch, publish, "publish_models", calls=0)
    assert nightly.run_nightly(*paths, workspace) == ["update marts", "test models"]
    assert read_mart_rows(spark, workspace.marts) == rebuilt
    changes_table = workspace.table(nightly.CHANGED_BRIDGERS)
    assert dict(tuples(changes_table.read(), "user_address", "row_change")) == {
        LEAVER: "removed",
        OVERTAKEN: "reranked",
        NEWCOMER: "added",
        MISNAMED: "changed",
        GROWER: "changed",
    }
    assert workspace.quarantine("merged_raw_logs").read().count() == 1

    assert (
        cli.main(
            ["run-nightly", *paths, "--database", "night", "--out", workspace.folder]
        )
        == 0
    )
    assert tuples(spark.table("night.user_dimension")) == rebuilt["user_dimension"]
    assert (
        read_mart_rows(spark, workspace.marts) == rebuilt
        and changes_table.read().isEmpty()
    )
    assert tuples(workspace.table("warehouse/transactions").read()) == tuples(tables[1])


def test_incremental_update_selects_affected_senders_without_tx_hash(spark, workspace):
    deposits = build.create_df(
        spark, "bridge_deposits", [build.deposit(STEADY), build.deposit(LEAVER)]
    )
    transactions = build.create_df(spark, "wallet_txs", [build.transaction(STEADY)])
    workspace.copy_warehouse(deposits, transactions)
    updater = updates.IncrementalMartUpdater(
        workspace, {}, KeySet(transactions, ["from_address"]), DEFAULTS
    )
    for df in updater._new_rows:
        assert tuples(df, "from_address") == [(STEADY,)] and "tx_hash" not in df.columns


def test_detects_duplicate_hashes_without_shuffling_unique_hashes(spark):
    distinct_count = 50_000
    model_name = "stage_transactions"
    staged = spark.range(distinct_count + 2).select(
        F.sha2((F.col("id") % distinct_count).cast("string"), 256).alias(
            "transaction_hash"
        ),
        F.lit(STEADY).alias("from_address"),
        F.lit(build.utc_timestamp("2025-03-01")).alias("block_timestamp"),
    )
    with shuffle_volume(spark) as shuffle_metrics:
        audit = model_tests._audit_model(
            model_name, staged, model_tests.build_expectations()[model_name]
        )
        assert (
            tuples(audit.findings, "check_name", "violations")
            == [(f"{model_name}/unique/*", 1)] * 2
        )
    assert 0 < shuffle_metrics["bytes"] < 20 * distinct_count
