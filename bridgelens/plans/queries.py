"""Query entry points that run the scheduled pipelines on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bridgelens.models import publish, updates
from bridgelens.plans import nightly, run
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.workspace import Workspace


def full_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline on the landed pages and return the published retention matrix.

    This is the scheduled job; `run-all` runs the same pipeline in a resumable workspace.
    """
    workspace = Workspace.scratch(spark)
    run.run_all(Dataset(spark, data_dir), workspace, settings)
    return publish.read_marts(spark, workspace.marts)["cohort_retention"]


def incremental_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the raw extracts into a copy of the warehouse and return the changes per bridger.

    This is the nightly job, which updates the marts only for the affected wallets.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.scratch(spark)
    workspace.copy_warehouse(dataset.deposits, dataset.transactions)
    nightly.run_nightly(
        dataset.path("raw_logs"), dataset.path("raw_txs"), workspace, settings
    )
    user_dimension = publish.get_mart_table(
        spark, workspace.marts, "user_dimension"
    ).read()
    return updates.with_changes(
        user_dimension, workspace.table(nightly.CHANGED_BRIDGERS).read()
    )
