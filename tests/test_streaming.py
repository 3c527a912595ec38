"""Streaming results match the full batch result regardless of micro-batch splits and restarts."""

from datetime import date
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from bridgelens import schemas
from bridgelens.settings import Settings
from bridgelens.sources import files
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.tables import TableLayout, Table
from bridgelens.sources.workspace import Workspace
from bridgelens.streaming.activation import Activations
from bridgelens.streaming.activity import LifetimeActivity, TrafficWindows
from bridgelens.streaming.job import StreamJob
from bridgelens.streaming.pages import DepositIngest, TransactionIngest
from bridgelens.streaming.retention import LiveRetention
from bridgelens.streaming.whales import WhaleAlerts
from bridgelens.warehouse import merges
from tests import awkward
from tests.builders import (
    api_response,
    utc_timestamp,
    deposit,
    create_df,
    page,
    transaction,
    write_tables,
)
from tests.support import (
    Stopped,
    assert_matches_sql_definition,
    run_ahead,
    fail_after_calls,
    tuples,
)

JOBS = {
    "checkpointed_ingest": TransactionIngest,
    "stream_decode_deposits": DepositIngest,
    "stream_activity_windows": TrafficWindows,
    "stream_lifetime_activity": LifetimeActivity,
    "stream_whale_alerts": WhaleAlerts,
    "stream_activation": Activations,
    "stream_cohort_retention": LiveRetention,
}
ARRIVAL_ORDER = {
    "tx_pages": ["page_id"],
    "log_pages": ["page_id"],
    "wallet_txs": ["tx_hash"],
    "bridge_deposits": ["loaded_at", "block_time", "tx_hash", "log_index"],
}


def generate_batches(num_batches: int) -> list[dict[str, list[dict]]]:
    """Split the edge-case tables into batches, with transactions out of event-time order."""
    tables = awkward.generate_tables(seed=2)
    batches = [{} for _ in range(num_batches)]
    for name, sort_columns in ARRIVAL_ORDER.items():
        rows = sorted(
            tables[name], key=lambda row: [row[column] for column in sort_columns]
        )
        for index, batch in enumerate(batches):
            batch[name] = rows[
                index
                * len(rows)
                // num_batches : (index + 1)
                * len(rows)
                // num_batches
            ]
    return batches


class FaultInjectingWorkspace(Workspace):
    """Workspace that simulates a crash immediately after the first commit to each table."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.changed = set()

    def table(self, name: str, layout: TableLayout = TableLayout()) -> Table:
        table = super().table(name, layout)
        original_publish = table.publish

        def publish_then_fail_once(*args, **kwargs) -> None:
            original_publish(*args, **kwargs)
            if name not in self.changed:
                self.changed.add(name)
                raise Stopped

        table.publish = publish_then_fail_once
        return table


def run_and_count_restarts(job: StreamJob) -> int:
    for restarts in count():
        try:
            job.catch_up()
            return restarts
        except StreamingQueryException as error:
            assert "Stopped" in str(error)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    root, (first_batch, second_batch, third_batch) = tmp_path_factory.mktemp(
        "streams"
    ), generate_batches(3)

    def run_in_three_batches(name: str) -> None:
        landing_dir = root / name / "landing"
        output_dir = root / name / "workspace"
        dataset = Dataset(spark, write_tables(landing_dir, **first_batch))
        job = JOBS[name](dataset, Workspace(spark, output_dir), files_per_batch=1)
        job.catch_up()

        write_tables(landing_dir, **second_batch)
        assert run_and_count_restarts(
            JOBS[name](
                dataset, FaultInjectingWorkspace(spark, output_dir), files_per_batch=1
            )
        )

        write_tables(landing_dir, **third_batch)
        assert_matches_sql_definition(job.catch_up(), name, landing_dir)

    with run_ahead(request, run_in_three_batches, "name") as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_batches_and_restarts_do_not_change_the_result(interrupted_runs, name):
    interrupted_runs[(name,)].result()


def test_failed_pages_and_records_without_hash_go_to_dead_letter_tables(
    spark, workspace, tmp_path
):
    raw_pages = [
        page(api_response([{"hash": "a"}, {"hash": ""}, {}])),
        page(api_response([])),
        page("<html>"),
    ]
    job = TransactionIngest(
        Dataset(spark, write_tables(tmp_path, tx_pages=raw_pages)), workspace
    )
    assert tuples(job.catch_up(), "tx_hash") == [("a",)]
    assert tuples(job.table("failed_pages").read(), "outcome") == [("unreadable",)]
    assert tuples(job.table("records_without_hash").read(), "record_no") == [(1,), (2,)]


def test_late_deposit_reassigns_wallet_activity_to_new_cohort(
    spark, workspace, tmp_path
):
    transactions = [transaction("a", "2025-02-15"), transaction("a", "2025-03-15")]
    write_tables(
        tmp_path, bridge_deposits=[deposit("a", "2025-03-01")], wallet_txs=transactions
    )
    job = LiveRetention(Dataset(spark, tmp_path), workspace)
    assert tuples(job.catch_up()) == [("2025-03", "Retail", 0, 1, 1)]

    write_tables(tmp_path, bridge_deposits=[deposit("a", "2025-02-01", 10)])
    assert tuples(job.catch_up()) == [
        ("2025-02", "Whale", 0, 1, 1),
        ("2025-02", "Whale", 1, 1, 1),
    ]


def test_alerts_are_never_duplicated_or_overwritten(spark, workspace, tmp_path):
    write_tables(
        tmp_path, bridge_deposits=[deposit("a", "2025-03-01", 11, tx_hash="first")]
    )
    job = WhaleAlerts(Dataset(spark, tmp_path), workspace)
    job.catch_up()

    late_deposit = deposit(
        "a", "2025-02-01", 90, tx_hash="late", loaded_at=utc_timestamp("2025-06-01")
    )
    write_tables(tmp_path, bridge_deposits=[late_deposit])
    alerts = tuples(
        job.catch_up(), "threshold_eth", "tx_hash", "running_eth", "deposit_count"
    )
    assert alerts == [(10, "first", 11, 1), (100, "late", 101, 2)]


def test_workspace_stream_counts_committed_rows_exactly_once(
    spark, workspace, monkeypatch
):
    def create_transactions_df(*tx_hashes: str, **overrides):
        transactions = (
            transaction("a", tx_hash=tx_hash, **overrides) for tx_hash in tx_hashes
        )
        return create_df(spark, "wallet_txs", transactions)

    table = workspace.transactions
    job = LifetimeActivity(Dataset(spark, workspace.folder), workspace)
    table.replace(create_transactions_df("first", "second"))
    assert tuples(job.catch_up(), "lifetime_tx_count") == [(2,)]

    source_df = create_transactions_df("second", "third", nonce_int=1).select(
        *schemas.TRANSACTION
    )
    merges.merge_transactions(source_df, workspace)
    for allowed_renames, tx_hash in enumerate(
        ["never committed", "committed just before a stop"]
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            fail_after_calls(patch, files, "rename", allowed_renames)
            table.append(create_transactions_df(tx_hash))
    assert (
        tuples(job.catch_up(), "lifetime_tx_count")
        == [(4,)]
        == [(table.read().count(),)]
    )

    table.replace(create_transactions_df("first"))
    with pytest.raises(ValueError, match="other inputs"):
        job.start()


def test_rejects_fractional_threshold(spark, workspace, tmp_path):
    dataset = Dataset(spark, write_tables(tmp_path, bridge_deposits=[]))
    with pytest.raises(ValueError, match="whole"):
        WhaleAlerts(dataset, workspace, Settings(whale_eth=Decimal("2.5"))).start()


def test_stream_cannot_resume_with_different_thresholds(spark, workspace, tmp_path):
    dataset = Dataset(spark, write_tables(tmp_path, bridge_deposits=[deposit("a")]))
    WhaleAlerts(dataset, workspace).catch_up()
    WhaleAlerts(dataset, workspace, Settings(as_of=date(2030, 1, 1))).catch_up()
    with pytest.raises(ValueError, match="other settings"):
        WhaleAlerts(dataset, workspace, Settings(whale_eth=Decimal(5))).start()
