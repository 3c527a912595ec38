"""Nightly incremental load of new extracts into an existing warehouse and its marts."""

from functools import cache

from pyspark.sql import DataFrame

from bridgelens import schemas
from bridgelens.ingest.logs import decode_logs
from bridgelens.ingest.transactions import normalize
from bridgelens.models import updates
from bridgelens.operators.lookup import KeySet
from bridgelens.operators.rows import union_all
from bridgelens.parallel import run_concurrently
from bridgelens.plans.run import check_models, run_steps
from bridgelens.quality import suites
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources import extracts
from bridgelens.sources.workspace import Workspace
from bridgelens.warehouse import merges

CHANGED_BRIDGERS = "reports/changed_bridgers"


def run_nightly(
    raw_logs_path: str,
    raw_transactions_path: str,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> list[str]:
    """Merge the raw extracts, update the marts, and return the names of the steps that ran.

    Like the full run, it resumes after an interruption. Failed checks are recorded but do not
    stop the run.
    """
    deposits, transactions, senders = (
        workspace.table(f"nightly/{name}")
        for name in ("deposits", "transactions", "senders")
    )
    changed_bridgers = workspace.table(CHANGED_BRIDGERS)

    def stage_logs() -> None:
        raw = extracts.RAW_LOGS.read(raw_logs_path, workspace)
        decoded = decode_logs(raw).stored()
        workspace.set_aside("merged_raw_logs", decoded.rejected)
        suites.audit_logs(raw, deposits.replace(decoded.accepted)).run(
            "log_validation", workspace
        )

    def stage_transactions() -> None:
        raw = extracts.RAW_TRANSACTIONS.read(raw_transactions_path, workspace)
        normalized = normalize(raw).stored()
        workspace.set_aside("merged_raw_transactions", normalized.rejected)
        audit = suites.audit_transactions(
            raw, transactions.replace(normalized.accepted)
        )
        audit.run("transaction_validation", workspace)

    def record_affected_senders() -> None:
        deposit_keys = KeySet(deposits.read(), schemas.DEPOSIT_KEY)
        transaction_keys = KeySet(
            transactions.read(), schemas.TRANSACTION_KEY, ready=True
        )
        affected_senders = [
            _get_affected_senders(
                deposits.read(), workspace.deposits.read(), deposit_keys
            ),
            _get_affected_senders(
                transactions.read(), workspace.transactions.read(), transaction_keys
            ),
        ]
        senders.replace(
            union_all(affected_senders).distinct(),
            updates.capture_baseline(workspace, settings),
        )

    @cache
    def get_updater() -> updates.IncrementalMartUpdater:
        wallets = KeySet(senders.read(), ["from_address"])
        return updates.IncrementalMartUpdater(
            workspace, senders.last_batch(), wallets, settings
        )

    def run_model_checks() -> None:
        check_models(
            workspace.deposits.read(),
            workspace.transactions.read(),
            workspace,
            settings,
        )

    steps = {
        "screen extracts": lambda: run_concurrently(
            workspace.spark, stage_logs, stage_transactions
        ),
        "note senders": record_affected_senders,
        "merge deposits": lambda: merges.merge_deposits(deposits.read(), workspace),
        "merge transactions": lambda: merges.merge_transactions(
            transactions.read(), workspace
        ),
        "list changed bridgers": lambda: changed_bridgers.replace(
            get_updater().changed_bridgers()
        ),
        "update marts": lambda: get_updater().apply(changed_bridgers.read()),
        "test models": run_model_checks,
    }
    return run_steps(steps, [raw_logs_path, raw_transactions_path], workspace, settings)


def _get_affected_senders(
    incoming: DataFrame, existing: DataFrame, keys: KeySet
) -> DataFrame:
    """Return the senders of the incoming rows and of the existing rows they may overwrite."""
    matched = keys.within(existing.select(*keys.columns, "from_address"))
    return (
        incoming.select("from_address").union(matched.select("from_address")).dropna()
    )
