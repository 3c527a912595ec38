"""Output paths and tables for all jobs."""

from pyspark.sql import DataFrame, SparkSession

from bridgelens.scratch import scratch_path
from bridgelens.session import apply_required_conf
from bridgelens.sources.feeds import StreamableTable
from bridgelens.sources.files import Journal
from bridgelens.sources.tables import TableLayout, Table

_WAREHOUSE_TABLES = ("warehouse/deposits", "warehouse/transactions")
# Cluster each month by wallet; also sorting by hash lets a skewed wallet be split across tasks.
_SENDER_LAYOUT = TableLayout(
    "block_time", ("from_address", "tx_hash"), sought_by="tx_hash"
)
# These share the journal of the two warehouse tables, so a load commits all five atomically.
_LOAD_AUDIT_TABLES = (
    "quarantine/deposits",
    "quarantine/transactions",
    "reports/table_status",
)


class Workspace:
    """The fixed directory layout under an output folder. Jobs write only to these locations."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_required_conf(spark)
        self.folder = folder = str(folder).rstrip("/")

        self.raw_logs = f"{folder}/raw/logs"
        self.raw_transactions = f"{folder}/raw/transactions"
        self.processed_deposits = f"{folder}/processed/deposits"
        self.processed_transactions = f"{folder}/processed/transactions"
        self.exported_transactions = f"{folder}/exports/transactions"
        self.marts = f"{folder}/marts"

        self._load_journal = Journal(spark, f"{folder}/warehouse/journal")
        self.deposits, self.transactions = map(self.table, _WAREHOUSE_TABLES)
        wallet_layout = TableLayout("activity_month", ("user_address",))
        self.monthly_activity = self.table("warehouse/monthly_activity", wallet_layout)
        self.milestones = self.table("warehouse/milestones")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the session's shared scratch folder."""
        return cls(spark, scratch_path(spark, "workspace"))

    def table(self, name: str, layout: TableLayout = TableLayout()) -> Table:
        """Return the table at a path relative to the workspace."""
        path = f"{self.folder}/{name}"
        if name in _WAREHOUSE_TABLES:
            return StreamableTable(self.spark, path, _SENDER_LAYOUT, self._load_journal)
        journal = self._load_journal if name in _LOAD_AUDIT_TABLES else None
        return Table(self.spark, path, layout, journal)

    def copy_warehouse(self, deposits: DataFrame, transactions: DataFrame) -> None:
        """Atomically overwrite both warehouse tables with rows that already meet their constraints."""
        staged_version = self.transactions.stage(transactions)
        self.deposits.publish(
            self.deposits.stage(deposits), {self.transactions: staged_version}
        )

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table for failed pages or rejected rows."""
        return self.table(f"quarantine/{name}")

    def set_aside(self, name: str, rows: DataFrame) -> int:
        """Overwrite a quarantine table and return its row count."""
        table = self.quarantine(name)
        table.publish(version := table.stage(rows))
        return version.parts[0].rows

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a report table and read it back."""
        return self.table(f"reports/{name}").replace(rows)
