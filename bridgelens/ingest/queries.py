"""Queries that read, extract and decode the contents of a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.ingest import backlog, blocks, logs, transactions, wallets
from bridgelens.ingest.blocks import BlockRange
from bridgelens.operators.rows import union_all
from bridgelens.plans import extract, transform
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources import exports, extracts, pages
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.milestones import parse_milestones
from bridgelens.sources.workspace import Workspace
from bridgelens.warehouse.ledger import build_ledger

# Date range covered by the block index.
FIRST_INDEXED = date(2024, 10, 1)
LAST_INDEXED = date(2026, 2, 16)


def ingest_log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log record in the landed pages, for all contracts and events.

    Shows what was downloaded before any filtering or decoding.
    """
    return pages.explode_log_records(
        pages.parse_log_pages(Dataset(spark, data_dir).table("log_pages"))
    )


def ingest_tx_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction record in the landed pages, for all wallets and blocks.

    Each row keeps its page and position, so that it can be traced to its download.
    """
    tx_pages = Dataset(spark, data_dir).table("tx_pages")
    return pages.explode_transaction_records(pages.parse_transaction_pages(tx_pages))


def classify_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as delivered, empty, or one of three failure types.

    Distinguishes failed downloads from those that returned no records.
    """
    dataset = Dataset(spark, data_dir)
    log_outcomes = pages.summarize_page_outcomes(dataset.table("log_pages"), "logs")
    return log_outcomes.unionByName(
        pages.summarize_page_outcomes(dataset.table("tx_pages"), "transactions")
    )


def filter_event_logs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter raw logs to the bridge's deposit event within the analysis window's block range.

    An extract may also contain other contracts' events, which would decode into false deposits.
    """
    dataset = Dataset(spark, data_dir)
    span = blocks.get_block_range_from_index(
        dataset.table("chain_blocks"), settings.base_network, settings
    )
    return logs.filter_bridge_events(dataset.table("raw_logs"), settings, span)


def extract_bridge_logs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the raw log files from the landed pages and return their contents.

    These files preserve the bridge's events unmodified, so downstream steps can be rerun.
    """
    workspace = Workspace.scratch(spark)
    extract.extract_logs(Dataset(spark, data_dir), workspace, settings)
    return extracts.RAW_LOGS.read(workspace.raw_logs, workspace)


def extract_wallet_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the raw transaction files for all tracked wallets and return their contents.

    Only wallets that have bridged matter for retention, so other pages are excluded.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    extract.extract_transactions(dataset, dataset.deposits, workspace, settings)
    return extracts.RAW_TRANSACTIONS.read(workspace.raw_transactions, workspace)


def decode_log_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sender, recipient and message hash from each raw log's topics.

    Unreadable rows are flagged rather than dropped, to help diagnose rejected logs.
    """
    return logs.with_topics(Dataset(spark, data_dir).table("raw_logs")).select(
        "tx_hash",
        "log_index",
        "from_address",
        "to_address",
        "message_hash",
        "topics_readable",
    )


def decode_log_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the fee, value and nonce from each raw log's payload.

    As with the topics, unreadable rows are flagged rather than dropped.
    """
    return logs.with_payload(Dataset(spark, data_dir).table("raw_logs")).select(
        "tx_hash", "log_index", "fee_eth", "value_eth", "nonce", "payload_readable"
    )


def decode_bridge_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed deposit files from the raw logs and return their contents.

    Hex is decoded into addresses, timestamps and exact ETH amounts; invalid rows are quarantined.
    """
    workspace = Workspace.scratch(spark)
    transform.process_logs(Dataset(spark, data_dir).path("raw_logs"), workspace)
    return extracts.DEPOSITS.read(workspace.processed_deposits, workspace)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw transactions by hash, keeping the first row and counting its copies.

    Wallet histories overlap, and the duplicates would inflate activity metrics.
    """
    return transactions.deduplicate_transactions(
        Dataset(spark, data_dir).table("raw_txs")
    )


def coerce_tx_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw transactions to the table schema and return the valid rows, including duplicates.

    `row_no` is retained so that each converted value can be compared with its raw string.
    """
    return transactions.coerce_types(
        Dataset(spark, data_dir).table("raw_txs"), keep=["row_no"]
    ).accepted


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed transaction files from the raw extract and return their contents.

    The result has one typed row per hash and is ready to be validated and loaded.
    """
    workspace = Workspace.scratch(spark)
    transform.process_transactions(Dataset(spark, data_dir).path("raw_txs"), workspace)
    return extracts.TRANSACTIONS.read(workspace.processed_transactions, workspace)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw extract with the records from the landed pages, keeping duplicates.

    Columns missing from either source are filled with null.
    """
    batches = {
        "extract": Dataset(spark, data_dir).table("raw_txs"),
        "pages": ingest_tx_pages(spark, data_dir),
    }
    return union_all(
        df.withColumn("batch", F.lit(name)) for name, df in batches.items()
    )


def conform_schema(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Conform deposits and transactions to one schema, keyed by network, hash and log index.

    Amounts and gas can then be aggregated over a single ledger covering both chains.
    """
    dataset = Dataset(spark, data_dir)
    return build_ledger(dataset.deposits, dataset.transactions, settings)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into typed rows and quarantine malformed lines.

    Suppliers may reorder or omit columns, so each file is parsed using its own header.
    """
    export_batch = exports.export_batch_from_texts(
        Dataset(spark, data_dir).table("tx_exports")
    )
    lines = exports.split_valid_and_rejected(
        exports.parse_lines(export_batch.lines)
    ).stored()
    Workspace.scratch(spark).quarantine("malformed_lines").replace(lines.rejected)
    return lines.accepted


def seed_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product milestone calendar into a table.

    Reports use it to annotate metrics with launches and campaigns.
    """
    milestones = parse_milestones(Dataset(spark, data_dir).table("milestone_lines"))
    return Workspace.scratch(spark).milestones.replace(milestones)


def block_by_date(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_INDEXED,
    last: date = LAST_INDEXED,
) -> DataFrame:
    """Find the closest blocks on either side of each midnight, per network.

    Maps calendar dates to the block ranges that explorer requests require.
    """
    return blocks.get_blocks_by_date(
        Dataset(spark, data_dir).table("chain_blocks"), first, last
    )


def block_range_chunks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    span: BlockRange | None = None,
) -> DataFrame:
    """Count the ingested deposits in each request chunk of a block range, with a running total.

    An empty chunk, or one at the explorer's result limit, suggests a gap in a backfill.
    """
    span = span or blocks.get_block_range_from_clock(settings.base_clock, settings)
    return blocks.compute_chunk_coverage(Dataset(spark, data_dir).deposits, span)


def unique_wallets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the tracked wallets: those that have bridged since the start date.

    The downloader must fetch the transaction history of each of them.
    """
    return wallets.get_tracked_wallets(Dataset(spark, data_dir).deposits, settings)


def wallet_transactions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    span: BlockRange | None = None,
) -> DataFrame:
    """Return each tracked wallet's incoming and outgoing transactions within a block range.

    Replaces per-wallet downloads when a table of the whole chain is available.
    """
    dataset = Dataset(spark, data_dir)
    tracked_wallets = wallets.get_tracked_wallets(dataset.deposits, settings)
    span = span or blocks.get_block_range_from_clock(settings.target_clock, settings)
    return wallets.extract_wallet_histories(dataset.transactions, tracked_wallets, span)


def wallet_fetch_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the next page to request for each tracked wallet, or null if its history is complete.

    Allows an interrupted download to resume.
    """
    dataset = Dataset(spark, data_dir)
    tracked_wallets = wallets.get_tracked_wallets(dataset.deposits, settings)
    return backlog.compute_wallet_backlog(tracked_wallets, dataset.table("tx_pages"))


def log_fetch_backlog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    span: BlockRange | None = None,
) -> DataFrame:
    """Find the block ranges in the analysis window that no completed log request covers.

    Deposits in these gaps are missing until the ranges are requested again.
    """
    span = span or blocks.get_block_range_from_clock(settings.base_clock, settings)
    return backlog.compute_log_backlog(
        Dataset(spark, data_dir).table("log_pages"), span
    )
