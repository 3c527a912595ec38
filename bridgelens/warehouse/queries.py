"""Warehouse loads exposed as queries over a data directory. Each uses its own scratch workspace."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens import schemas
from bridgelens.ingest.logs import decode_logs
from bridgelens.ingest.transactions import normalize
from bridgelens.models.users import build_cohorts
from bridgelens.operators.ordering import top_per_group
from bridgelens.operators.rows import union_all
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources import exports
from bridgelens.sources.csv_files import read_csv
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.jdbc import Database
from bridgelens.sources.workspace import Workspace
from bridgelens.warehouse import ledger, merges, refresh

FIRST_INCREMENTAL_LOAD = date(2025, 12, 1)


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw extract into a copy of the transaction table and return the result.

    Refetched transactions update existing rows; `merge_action` gives the outcome for each row.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    workspace.transactions.replace(dataset.transactions)
    actions = merges.merge_transactions(
        normalize(dataset.table("raw_txs")).accepted, workspace
    )
    return merges.with_merge_actions(workspace.transactions, actions)


def merge_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw logs into a copy of the deposit table and return the result.

    After a chain reorg, a log reappears in a higher block, and that version takes precedence.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    workspace.deposits.replace(dataset.deposits)
    actions = merges.merge_deposits(
        decode_logs(dataset.table("raw_logs")).accepted, workspace
    )
    return merges.with_merge_actions(workspace.deposits, actions)


def refresh_monthly_activity(
    spark: SparkSession, data_dir: str, initial_before: date = FIRST_INCREMENTAL_LOAD
) -> DataFrame:
    """Build the monthly activity table incrementally and return it.

    A late-arriving row updates its own month without re-aggregating the full history.
    """
    table = Workspace.scratch(spark).monthly_activity
    refresh.refresh_monthly(
        Dataset(spark, data_dir).transactions, table, initial_before
    )
    return table.read()


def wallet_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    wallets: Sequence[str] | None = None,
) -> DataFrame:
    """Write the deposit and transaction tables and return the ledger entries sent by `wallets`.

    Defaults to the top wallet by bridged volume in each cohort. The stored rows are sorted by
    sender, so a lookup reads only a few pages of each month.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    workspace.copy_warehouse(dataset.deposits, dataset.transactions)
    if wallets is None:
        volume_order = [F.desc("total_bridged_eth"), "user_address"]
        cohorts_df = build_cohorts(dataset.deposits, settings)
        top_wallets_df = top_per_group(
            cohorts_df, ["cohort_month"], volume_order, 1, "rank"
        )
        wallets = [row["user_address"] for row in top_wallets_df.collect()]
    ledger_df = ledger.build_ledger(
        workspace.deposits.read(), workspace.transactions.read(), settings
    )
    return ledger.filter_by_senders(ledger_df, wallets)
