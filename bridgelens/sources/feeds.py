"""Tables used as streaming sources and as keyed state stores."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.operators.lookup import KeySet
from bridgelens.operators.rows import last_per_key
from bridgelens.schemas import Schema
from bridgelens.sources import files
from bridgelens.sources.tables import MAX_PARTS, TablePart, Table, TableVersion

_STAGED_PREFIX = "staged-"


class StreamableTable(Table):
    """A table whose new rows can be consumed by a file stream source.

    Only folders containing exclusively new rows are prefixed with the table generation, so streams
    never read updates or rewritten files as new data. These folders are staged and renamed after
    the journal commit, so failed loads are never read either. If a job stops between the commit
    and the rename, the next access completes the rename.
    """

    def arrivals(self) -> str:
        """Return a glob pattern for the folders of rows added since the table was last replaced."""
        return f"{self.path}/data/{self._existing().generation}-*"

    def publish(
        self,
        version: TableVersion,
        other_versions: Mapping[Table, TableVersion] | None = None,
    ) -> None:
        super().publish(version, other_versions)
        for table in (self, *(other_versions or ())):
            table._existing()

    def _write_new(self, df: DataFrame, version: TableVersion) -> list[TablePart]:
        folder = f"{version.generation}-{uuid.uuid4().hex}"
        return [
            part._replace(folder=folder)
            for part in self._write(df, _STAGED_PREFIX + folder)
        ]

    def _existing(self, entry_count: int | None = None) -> TableVersion:
        version = super()._existing(entry_count)
        data_path = f"{self.path}/data"
        for part in version.parts:
            staged_path = f"{data_path}/{_STAGED_PREFIX}{part.folder}"
            if part.folder.startswith(version.generation) and files.exists(
                self.spark, staged_path
            ):
                files.rename(self.spark, staged_path, f"{data_path}/{part.folder}")
        return version


class KeyedTable:
    """A merge-on-read table holding the latest row per key.

    Intended for keys such as wallets, whose updates are not clustered by date, so copy-on-write
    would rewrite every file on each batch. Instead, batches are appended, readers deduplicate by
    key, and the table is compacted every `compact_after` batches to drop superseded rows.
    """

    def __init__(
        self, table: Table, key: Sequence[str], compact_after: int = MAX_PARTS
    ):
        self.table = table
        self.key = key
        self.compact_after = min(compact_after, MAX_PARTS)

    def create(self, schema: Schema) -> "KeyedTable":
        """Create an empty table if it does not exist."""
        self.table.create({**schema, "batch_id": "bigint"})
        return self

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self.table.read())

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest stored rows for the keys in `keys_df`."""
        stored_df = self.table.read()
        return self._current(
            KeySet(keys_df, self.key).within(stored_df) if self._parts() else stored_df
        )

    def has_applied(self, batch_id: int) -> bool:
        """Return whether `batch_id` is the most recently committed batch."""
        return self.table.last_batch() == str(batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. Batch IDs must increase; replaying the last batch is a no-op."""
        if self.has_applied(batch_id):
            return
        batch_df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if self._parts() < self.compact_after:
            self.table.append(batch_df, str(batch_id))
        else:
            combined_df = self.table.read().unionByName(batch_df)
            self.table.replace(
                last_per_key(combined_df, self.key, ["batch_id"]), str(batch_id)
            )

    def _parts(self) -> int:
        return len(version.parts) if (version := self.table.version()) else 0

    def _current(self, df: DataFrame) -> DataFrame:
        if self._parts() > 1:
            df = last_per_key(df, self.key, ["batch_id"])
        return df.drop("batch_id")
