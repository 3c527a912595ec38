"""The end-to-end batch pipeline, from landed pages to tested marts."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from bridgelens.models import publish
from bridgelens.operators.lineage import materialize
from bridgelens.plans import extract, transform
from bridgelens.quality import model_tests, suites
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources import extracts
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.files import Journal
from bridgelens.sources.workspace import Workspace
from bridgelens.warehouse import loads

log = logging.getLogger(__name__)


def validate_logs(
    raw_path: str, processed_path: str, workspace: Workspace
) -> DataFrame:
    """Reconcile the processed deposit files with the raw logs and return the saved report."""
    deposits = materialize(extracts.DEPOSITS.read(processed_path, workspace))
    audit = suites.audit_logs(extracts.RAW_LOGS.read(raw_path, workspace), deposits)
    return audit.run("log_validation", workspace)


def validate_transactions(
    raw_path: str, processed_path: str, workspace: Workspace
) -> DataFrame:
    """Reconcile the processed transaction files with the raw files and return the saved report."""
    transactions = materialize(extracts.TRANSACTIONS.read(processed_path, workspace))
    audit = suites.audit_transactions(
        extracts.RAW_TRANSACTIONS.read(raw_path, workspace), transactions
    )
    return audit.run("transaction_validation", workspace)


def load(deposits_path: str, transactions_path: str, workspace: Workspace) -> DataFrame:
    """Fully refresh the warehouse tables from the processed files and return their status."""
    return loads.full_refresh(
        extracts.DEPOSITS.read(deposits_path, workspace),
        extracts.TRANSACTIONS.read(transactions_path, workspace),
        workspace,
    )


def check_models(
    deposits: DataFrame,
    transactions: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the model tests on the deposit and transaction views and the workspace's marts."""
    models = publish.open_models(deposits, transactions, workspace.marts, settings)
    return model_tests.run_model_tests(models, workspace, settings)


def build_steps(
    dataset: Dataset, workspace: Workspace, settings: Settings
) -> dict[str, Callable[[], object]]:
    """Return the pipeline steps in order. Each reads only persisted data and overwrites its output."""

    def read_deposits() -> DataFrame:
        return extracts.DEPOSITS.read(workspace.processed_deposits, workspace)

    def read_warehouse() -> tuple[DataFrame, DataFrame]:
        return workspace.deposits.read(), workspace.transactions.read()

    return {
        "extract logs": lambda: extract.extract_logs(dataset, workspace, settings),
        "decode logs": lambda: transform.process_logs(workspace.raw_logs, workspace),
        "validate logs": lambda: validate_logs(
            workspace.raw_logs, workspace.processed_deposits, workspace
        ),
        "extract transactions": lambda: extract.extract_transactions(
            dataset, read_deposits(), workspace, settings
        ),
        "normalize transactions": lambda: transform.process_transactions(
            workspace.raw_transactions, workspace
        ),
        "validate transactions": lambda: validate_transactions(
            workspace.raw_transactions, workspace.processed_transactions, workspace
        ),
        "load": lambda: load(
            workspace.processed_deposits, workspace.processed_transactions, workspace
        ),
        "publish marts": lambda: publish.publish_models(
            *read_warehouse(), workspace.marts, settings
        ),
        "test models": lambda: check_models(*read_warehouse(), workspace, settings),
    }


def run_all(
    dataset: Dataset, workspace: Workspace, settings: Settings = DEFAULTS
) -> list[str]:
    """Run the full pipeline and return the names of the steps that ran.

    If the workspace has an unfinished run with the same input and settings, it resumes from the
    interrupted step. Failed checks are logged and saved but do not stop the run, because the
    load step quarantines invalid rows.
    """
    return run_steps(
        build_steps(dataset, workspace, settings), [dataset.folder], workspace, settings
    )


def run_steps(
    steps: dict[str, Callable],
    input_paths: list[str],
    workspace: Workspace,
    settings: Settings,
) -> list[str]:
    """Resume an unfinished run with the same inputs and settings, or otherwise run all steps."""
    journal = Journal(workspace.spark, f"{workspace.folder}/progress")
    run_config = {"inputs": input_paths, "settings": repr(settings)}

    step_names = list(steps)
    last_entry = journal.latest()
    if (
        last_entry
        and last_entry["run"] == run_config
        and last_entry["finished"] in step_names[:-1]
    ):
        step_names = step_names[step_names.index(last_entry["finished"]) + 1 :]
    else:
        journal.add({"run": run_config, "finished": None})
    for name in step_names:
        log.info("step: %s", name)
        steps[name]()
        journal.add({"run": run_config, "finished": name})
    return step_names
