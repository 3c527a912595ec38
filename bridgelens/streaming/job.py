"""Base class for streaming jobs, with checkpointing and idempotent micro-batch processing."""

from abc import ABC, abstractmethod
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bridgelens.operators.lineage import materialize
from bridgelens.parallel import run_concurrently
from bridgelens.scratch import scratch_scope
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.feeds import KeyedTable
from bridgelens.sources.files import Journal
from bridgelens.sources.tables import TableLayout, Table
from bridgelens.sources.workspace import Workspace

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that maintains tables under `streams/<name>` in a workspace.

    On restart, Spark may replay the last batch with the same ID. This is safe because every table
    write is atomic and either idempotent or tagged with the batch ID. A stream that reads from a
    workspace consumes inserted rows and must be restarted from scratch after a full load.

    Args:
        files_per_batch: maximum files per batch. If set, files must land in row arrival order.
    """

    name: str
    inputs: tuple[str, ...]

    def __init__(
        self,
        data: Dataset,
        workspace: Workspace,
        settings: Settings = DEFAULTS,
        files_per_batch: int | None = None,
    ):
        self.data = data
        self.workspace = workspace
        self.settings = settings
        self.files_per_batch = files_per_batch

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the stream of new rows, or of updated rows for an aggregation."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of `changes` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def source(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return self.data.stream(table, self.files_per_batch)

    def table(self, name: str, layout: TableLayout = TableLayout()) -> Table:
        """Return a table owned by this job."""
        return self.workspace.table(f"streams/{self.name}/{name}", layout)

    def keyed_table(self, name: str, key: str) -> KeyedTable:
        """Return a table owned by this job with one row per key, sorted by that key."""
        return KeyedTable(self.table(name, TableLayout(sorted_by=[key])), [key])

    def set_aside(self, batch_id: int, **rejected_by_table: DataFrame) -> None:
        """Append a batch's failed pages and rejected records to the named quarantine tables."""
        append_tasks = (
            partial(self.table(name).append, rows, str(batch_id))
            for name, rows in rejected_by_table.items()
        )
        run_concurrently(self.workspace.spark, *append_tasks)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every `interval`, or if omitted, process all available data and stop."""
        spark = self.workspace.spark
        folder = f"{self.workspace.folder}/streams/{self.name}"
        self._keep_settings(Journal(spark, f"{folder}/settings"))
        # Per-wallet state outgrows the heap, so use RocksDB unless a state store is already set.
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
            spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                self.apply(materialize(batch, spark), batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has landed since the last run, and return the `result`."""
        self.start().awaitTermination()
        return self.result()

    def _keep_settings(self, journal: Journal) -> None:
        """Record settings and inputs on the first run, and raise if they differ on a later run."""
        current_config = {
            "settings": repr(replace(self.settings, as_of=self.settings.end_date)),
            "inputs": [self.data.arrivals(table) for table in self.inputs],
        }
        if (saved_config := journal.latest()) is None:
            journal.add(current_config)
        elif changed_keys := [
            name
            for name in current_config
            if saved_config[name] != current_config[name]
        ]:
            raise ValueError(
                f"{self.name} began with other {changed_keys[0]}; use a new workspace"
            )
