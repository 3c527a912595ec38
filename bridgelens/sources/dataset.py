"""Read a data folder containing one `<table>.parquet` file or folder per input table."""

from pyspark.sql import DataFrame, SparkSession

from bridgelens import schemas
from bridgelens.session import apply_required_conf
from bridgelens.sources import files
from bridgelens.sources.feeds import StreamableTable
from bridgelens.sources.workspace import Workspace


class Dataset:
    """The input tables in a folder, read with their declared schemas.

    The folder may also be a workspace, whose loaded tables then serve as deposits and transactions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_required_conf(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read one of the tables in `schemas.TABLES`."""
        if not files.exists(self.spark, self.path(table)):
            return self._loaded(table).read()
        return self.spark.read.schema(schemas.to_ddl(schemas.TABLES[table])).parquet(
            self.path(table)
        )

    def arrivals(self, table: str) -> str:
        """Return a glob pattern matching the files that contain a table's new rows.

        For a workspace table, this covers loaded, appended and inserted rows, but not updates.
        """
        if not files.exists(self.spark, self.path(table)):
            return self._loaded(table).arrivals()
        # A file stream source requires a folder or a glob; the glob also matches a single file.
        return f"{self.folder}/{{{table}.parquet}}"

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest files first.

        Without `max_files_per_trigger`, each micro-batch reads all files added since the last one.
        """
        reader = self.spark.readStream.schema(schemas.to_ddl(schemas.TABLES[table]))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.arrivals(table), recursiveFileLookup=True)

    @property
    def deposits(self) -> DataFrame:
        """The warehouse table of bridge deposits."""
        return self.table("bridge_deposits")

    @property
    def transactions(self) -> DataFrame:
        """The warehouse table of transactions on the target chain."""
        return self.table("wallet_txs")

    def _loaded(self, table: str) -> StreamableTable:
        workspace = Workspace(self.spark, self.folder)
        workspace_tables = {
            "bridge_deposits": workspace.deposits,
            "wallet_txs": workspace.transactions,
        }
        if table not in workspace_tables or not workspace_tables[table].exists():
            raise FileNotFoundError(f"input not found: {self.path(table)}")
        return workspace_tables[table]
