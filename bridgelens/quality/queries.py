"""Query entry points that run data quality checks against a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens import schemas
from bridgelens.functions import labels
from bridgelens.ingest.logs import decode_logs
from bridgelens.ingest.transactions import normalize
from bridgelens.models import publish
from bridgelens.operators.lineage import materialize
from bridgelens.operators.rows import union_all
from bridgelens.quality import (
    block_ranges,
    checks,
    constraints,
    model_tests,
    profiling,
    suites,
)
from bridgelens.quality.checks import Audit, Check
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.workspace import Workspace


def _materialize_decoded_deposits(data: Dataset) -> DataFrame:
    return materialize(decode_logs(data.table("raw_logs")).accepted)


def _materialize_normalized_transactions(data: Dataset) -> DataFrame:
    return materialize(normalize(data.table("raw_txs")).accepted)


def _union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return union_all(labeled_dfs)


def _run_table_audits(
    name: str, deposits: Audit, transactions: Audit, out: Workspace
) -> DataFrame:
    audits = {"deposits": deposits, "transactions": transactions}
    return _union_table_results(
        {table: audit.run(f"{table}_{name}", out) for table, audit in audits.items()}
    )


def _get_or_build_mart(data: Dataset, name: str, settings: Settings) -> DataFrame:
    """Read the published mart, or build it in a scratch workspace if it does not exist."""
    mart_table = publish.get_mart_table(
        data.spark, Workspace(data.spark, data.folder).marts, name
    )
    if mart_table.exists():
        return mart_table.read()
    marts_dir = Workspace.scratch(data.spark).marts
    return publish.publish_models(
        data.deposits, data.transactions, marts_dir, settings
    )[name]


def validate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate decoded deposits against the raw logs, reporting eight checks and a suite result.

    Run this before a load to detect rows that were dropped, duplicated or corrupted by decoding.
    """
    data = Dataset(spark, data_dir)
    audit = suites.audit_logs(
        data.table("raw_logs"), _materialize_decoded_deposits(data)
    )
    return audit.run("log_validation", Workspace.scratch(spark))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate normalized transactions against raw rows, reporting nine checks and a suite result.

    Deduplication is expected to drop rows; any other row loss is an error.
    """
    data = Dataset(spark, data_dir)
    audit = suites.audit_transactions(
        data.table("raw_txs"), _materialize_normalized_transactions(data)
    )
    return audit.run("transaction_validation", Workspace.scratch(spark))


def model_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the models and run all column tests and invariant checks on them.

    Verifies the uniqueness, not-null and accepted-value guarantees that dashboards rely on.
    """
    data = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    models = publish.publish_models(
        data.deposits, data.transactions, workspace.marts, settings
    )
    return model_tests.run_model_tests(models, workspace, settings)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse constraint violations, one per processed row and violated rule.

    Acts as a dry run of a load, and also writes the violation counts by table and rule.
    """
    data = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    deposits_df = materialize(decode_logs(data.table("raw_logs")).accepted.distinct())
    transactions_df = normalize(data.table("raw_txs")).accepted
    violation_dfs = [
        constraints.DEPOSIT_CONSTRAINTS.violations(deposits_df),
        constraints.TRANSACTION_CONSTRAINTS.violations(
            transactions_df, check_key=False
        ),
    ]
    violations_df = workspace.report("constraint_violations", union_all(violation_dfs))
    workspace.report("constraint_counts", constraints.count_violations(violations_df))
    return violations_df


def check_row_counts(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Count the rows lost while processing each raw extract.

    As with all standalone checks, the findings are written alongside the report.
    """
    data = Dataset(spark, data_dir)
    deposit_audit = suites.reconcile_log_counts(
        data.table("raw_logs"), _materialize_decoded_deposits(data)
    )
    transaction_audit = suites.reconcile_transaction_counts(
        data.table("raw_txs"), _materialize_normalized_transactions(data)
    )
    return _run_table_audits(
        "row_counts", deposit_audit, transaction_audit, out or Workspace.scratch(spark)
    )


def check_unique(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Count duplicated deposit keys, transaction keys and message hashes.

    Each row and each bridge message should be recorded exactly once.
    """
    data = Dataset(spark, data_dir)
    audits = [
        checks.unique_key(Check("message_hash"), data.deposits, ["message_hash"]),
        checks.unique_key(Check("deposit_key"), data.deposits, schemas.DEPOSIT_KEY),
        checks.unique_key(
            Check("transaction_key"), data.transactions, schemas.TRANSACTION_KEY
        ),
    ]
    return checks.combine_audits(audits).run(
        "unique_keys", out or Workspace.scratch(spark)
    )


def check_not_null(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Check for nulls in the required columns of both processed extracts.

    A row without a hash, sender or amount cannot be loaded or attributed.
    """
    data = Dataset(spark, data_dir)
    tests = checks.build_not_null_tests(suites.ESSENTIAL_COLUMNS)
    deposit_audit = checks.audit_rows(_materialize_decoded_deposits(data), tests)
    transaction_audit = checks.audit_rows(
        _materialize_normalized_transactions(data), tests
    )
    return _run_table_audits(
        "nulls", deposit_audit, transaction_audit, out or Workspace.scratch(spark)
    )


def check_ranges(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Report negative amounts, out-of-range blocks and block bounds for both processed extracts.

    Violations usually mean that a field was parsed incorrectly or the wrong chain was queried.
    """
    data = Dataset(spark, data_dir)
    dfs_by_table = {
        "deposits": _materialize_decoded_deposits(data),
        "transactions": _materialize_normalized_transactions(data),
    }
    deposit_audit = checks.audit_rows(
        dfs_by_table["deposits"], suites.deposit_range_tests()
    )
    transaction_audit = checks.audit_rows(
        dfs_by_table["transactions"], suites.transaction_range_tests()
    )
    report_df = _run_table_audits(
        "ranges", deposit_audit, transaction_audit, out or Workspace.scratch(spark)
    )
    return report_df.join(
        block_ranges.compute_block_bounds(dfs_by_table, "table_name"), "table_name"
    )


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out: Workspace | None = None,
) -> DataFrame:
    """Check the stored user dimension for unexpected segment, tier and engagement labels.

    Dashboard filters would silently exclude wallets with these labels.
    """
    users_df = _get_or_build_mart(Dataset(spark, data_dir), "user_dimension", settings)
    accepted_values = {
        "user_segment": (labels.WHALE, labels.RETAIL),
        "user_tier": (*(label for _, label in settings.tiers), settings.lowest_tier),
        "engagement_status": labels.engagement_labels(settings),
    }
    audits = (
        checks.accepted_values(Check(name), users_df, name, accepted_values[name])
        for name in accepted_values
    )
    return checks.combine_audits(audits).run(
        "accepted_values", out or Workspace.scratch(spark)
    )


def check_retention(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out: Workspace | None = None,
) -> DataFrame:
    """Check the invariants of the stored retention matrix.

    Active wallets must not exceed the cohort size, and retention rates must be between 0 and 100.
    """
    retention_df = _get_or_build_mart(
        Dataset(spark, data_dir), "cohort_retention", settings
    )
    tests = {
        Check(name): predicate
        for name, predicate in model_tests.retention_invariants().items()
    }
    return checks.audit_rows(retention_df, tests).run(
        "retention_cells", out or Workspace.scratch(spark)
    )


def check_whale_threshold(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out: Workspace | None = None,
) -> DataFrame:
    """Check that every whale in the stored user dimension exceeds the bridged ETH threshold.

    Detects a mart that is corrupted or was built before the threshold was raised.
    """
    users_df = _get_or_build_mart(Dataset(spark, data_dir), "user_dimension", settings)
    tests = {
        Check(name): predicate
        for name, predicate in model_tests.segment_invariants(settings).items()
    }
    return checks.audit_rows(users_df, tests).run(
        "whale_threshold", out or Workspace.scratch(spark)
    )


def block_range_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out: Workspace | None = None,
) -> DataFrame:
    """Report processed rows with inconsistent block numbers and timestamps by network and month.

    Detects parsing errors and incorrect requests, and also writes each extract's block bounds.
    """
    data = Dataset(spark, data_dir)
    dfs_by_network = {
        settings.base_network: _materialize_decoded_deposits(data),
        settings.target_network: _materialize_normalized_transactions(data),
    }
    workspace = out or Workspace.scratch(spark)
    blocks_df = data.table("chain_blocks")
    workspace.report(
        "block_extremes", block_ranges.compute_block_bounds(dfs_by_network, "network")
    )
    audit_dfs = (
        block_ranges.audit_periods(
            dfs_by_network[network], blocks_df, network, settings
        )
        for network in dfs_by_network
    )
    return union_all(audit_dfs)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the raw extracts with their row and distinct version counts.

    Exact duplicates are harmless, but for conflicting rows it matters which one is kept.
    """
    data = Dataset(spark, data_dir)
    log_duplicates_df = profiling.profile_duplicates(
        data.table("raw_logs"), schemas.DEPOSIT_KEY
    )
    tx_duplicates_df = profiling.profile_duplicates(
        data.table("raw_txs"), ["tx_hash"], ignore=["row_no", "wallet"]
    )
    return _union_table_results(
        {"raw_logs": log_duplicates_df, "raw_txs": tx_duplicates_df}
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hex, integer, fractional, scientific, missing and invalid values per raw numeric field.

    Missing and invalid values are parsed as 0, so use this profile to detect source format changes.
    """
    return profiling.profile_number_formats(Dataset(spark, data_dir).table("raw_txs"))


def nonce_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing nonces for the bridge and for each sender.

    On-chain nonces are consecutive, so every gap indicates rows that were not extracted.
    """
    data = Dataset(spark, data_dir)
    return profiling.find_nonce_gaps(data.deposits, data.transactions)


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving row counts and the maximum load delay by table and month.

    Indicates how long a month's metrics may continue to change.
    """
    data = Dataset(spark, data_dir)
    table_names = ("bridge_deposits", "wallet_txs")
    return _union_table_results(
        {name: profiling.profile_load_delays(data.table(name)) for name in table_names}
    )
