"""Jobs that turn landed explorer pages into raw CSV files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.ingest import blocks, logs, wallets
from bridgelens.operators.lineage import (
    materialize,
    materialize_counted,
    observe_metrics,
)
from bridgelens.parallel import run_concurrently
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources import pages
from bridgelens.sources.csv_files import write_csv
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.workspace import Workspace

log = logging.getLogger(__name__)


def extract_logs(
    dataset: Dataset, workspace: Workspace, settings: Settings = DEFAULTS
) -> dict:
    """Write the bridge events in the configured date range and quarantine failed pages."""
    block_range = blocks.get_block_range_from_index(
        dataset.table("chain_blocks"), settings.base_network, settings
    )
    parsed_pages = materialize(pages.parse_log_pages(dataset.table("log_pages")))

    events = logs.filter_bridge_events(
        pages.explode_log_records(parsed_pages), settings, block_range
    )
    events, write_metrics = observe_metrics(events, rows=F.count("*"))
    _, failed_pages = run_concurrently(
        dataset.spark,
        lambda: write_csv(events, workspace.raw_logs),
        lambda: workspace.set_aside("log_pages", pages.failed_pages(parsed_pages)),
    )

    report = {"blocks": block_range, **write_metrics.get, "failed_pages": failed_pages}
    log.info("extracted logs: %s", report)
    return report


def extract_transactions(
    dataset: Dataset,
    deposits: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> dict:
    """Write the transactions of the wallets in the decoded `deposits` and quarantine failed pages."""
    block_range = blocks.get_block_range_from_index(
        dataset.table("chain_blocks"), settings.target_network, settings
    )
    tracked_wallets, tracked_count = materialize_counted(
        wallets.get_tracked_wallets(deposits, settings)
    )
    tracked_pages = wallets.filter_tracked_pages(
        dataset.table("tx_pages"), tracked_wallets
    )
    parsed_pages = materialize(pages.parse_transaction_pages(tracked_pages))

    records = wallets.filter_records_in_range(
        pages.explode_transaction_records(parsed_pages), block_range
    )
    records, write_metrics = observe_metrics(records, rows=F.count("*"))
    _, active_count, failed_pages = run_concurrently(
        dataset.spark,
        lambda: write_csv(records, workspace.raw_transactions),
        wallets.get_wallets_in_range(parsed_pages, block_range).count,
        lambda: workspace.set_aside(
            "transaction_pages", pages.failed_pages(parsed_pages)
        ),
    )

    report = {
        "wallets_tracked": tracked_count,
        "wallets_with_transactions": active_count,
        **write_metrics.get,
        "failed_pages": failed_pages,
    }
    log.info("extracted transactions: %s", report)
    return report
