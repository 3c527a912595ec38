"""Parquet tables with atomic commits.

Spark's overwrite mode clears a folder before writing, and its append mode can leave partial output.
Here every change is a plain Parquet write to a new folder, committed by one small journal entry
that lists the table's current folders. A job that fails before the commit leaves the table
unchanged, and readers keep the snapshot they opened. Files are never deleted.
"""

import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bridgelens.functions.dates import format_month
from bridgelens.operators.lineage import (
    HEX_CODEC,
    materialize_measured,
    observe_metrics,
)
from bridgelens.operators.lookup import KeySet, sift
from bridgelens.schemas import Schema, to_ddl
from bridgelens.sources import files

FILE_COLUMN = "table_file"
MAX_PARTS = 16
_MONTH_PARTITION_COLUMN = "table_month"
_SMALL_FILE_ROWS = 10_000


class TableLayout(NamedTuple):
    """Partitioning, sort order and Bloom filter settings used for data skipping.

    Attributes:
        month_column: a timestamp, date or yyyy-MM string column to partition by month.
        sorted_by: the sort columns within a partition; the last one should be unique.
        sought_by: a lookup column outside the sort order that gets Parquet Bloom filters.
    """

    month_column: str | None = None
    sorted_by: Sequence[str] = ()
    sought_by: str | None = None


class TablePart(NamedTuple):
    """Metadata for one write: its folder, live row count, month partitions and superseded files."""

    folder: str
    rows: int
    months: Sequence[str]
    removed: Sequence[str] = ()


class TableVersion(NamedTuple):
    """A table snapshot. `generation` changes only on a full overwrite."""

    schema: dict
    generation: str
    parts: Sequence[TablePart] = ()
    batch: Any = None


class Table:
    """A versioned, single-writer table. Tables that share a `journal` can commit together."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = TableLayout(),
        journal: files.Journal | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.journal = journal or files.Journal(spark, f"{path}/journal")
        self.name = "/".join(path.split("/")[-2:])

    def version(self, entries: int | None = None) -> TableVersion | None:
        """Return the current version, or the version as of the given journal entry count."""
        entries = self.journal.count() if entries is None else entries
        if not (metadata := entries and self.journal.entry(entries - 1).get(self.name)):
            return None
        schema, generation, parts, batch = metadata
        return TableVersion(
            schema, generation, [TablePart(*part) for part in parts], batch
        )

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return self.version() is not None

    def last_batch(self) -> Any:
        """Return the batch ID of the latest commit."""
        return (version := self.version()) and version.batch

    def read(
        self, months: Collection[str] | None = None, entries: int | None = None
    ) -> DataFrame:
        """Read a `version` of the table, optionally pruned to the given yyyy-MM partitions."""
        return self._scan(self._existing(entries), months).drop(FILE_COLUMN)

    def months_of(self, rows: DataFrame) -> set[str]:
        """Return the month partitions of `rows`. Distinct months are few enough to collect."""
        return {row[0] for row in rows.select(self._month()).distinct().collect()}

    def superseded(self) -> list[str]:
        """List the folders unused by the current version, for cleanup while no job is running."""
        live_folders = {part.folder for part in self._existing().parts}
        data_dir = f"{self.path}/data"
        names = (
            files.list_subfolders(self.spark, data_dir)
            if files.exists(self.spark, data_dir)
            else []
        )
        return [f"{data_dir}/{name}" for name in names if name not in live_folders]

    def create(self, schema: Schema) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(
                TableVersion(
                    StructType.fromDDL(to_ddl(schema)).jsonValue(), uuid.uuid4().hex
                )
            )
        return self

    def stage(self, rows: DataFrame, batch: Any = None) -> TableVersion:
        """Write rows as an uncommitted version that overwrites the table once published."""
        empty_version = TableVersion(
            rows.schema.jsonValue(), uuid.uuid4().hex, batch=batch
        )
        return empty_version._replace(parts=self._write_new(rows, empty_version))

    def publish(
        self,
        version: TableVersion,
        other_versions: Mapping["Table", TableVersion] | None = None,
    ) -> None:
        """Commit a version atomically with any versions of other tables that share the journal."""
        changes = {
            table.name: new
            for table, new in {self: version, **(other_versions or {})}.items()
        }
        self.journal.add((self.journal.latest() or {}) | changes)

    def replace(self, rows: DataFrame, batch: Any = None) -> DataFrame:
        """Overwrite the table and read it back."""
        self.publish(self.stage(rows, batch))
        return self.read()

    def append(self, rows: DataFrame, batch: Any = None) -> None:
        """Append rows, unless `batch` is given and matches the batch ID of the latest commit."""
        version = self.create(dict(rows.dtypes))._existing()
        if batch is None or batch != version.batch:
            self._extend(version, self._write_new(rows, version), batch)

    def locate(self, keys: KeySet, months: Collection[str] | None = None) -> DataFrame:
        """Return the keys found in the table with their `table_file`, reading only key columns."""
        return keys.within(
            self._scan(self._existing(), months).select(*keys.columns, FILE_COLUMN)
        )

    def matching(
        self, keys: KeySet, months: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows for `keys` with their `table_file`, reading only files with a match."""
        matched_files = [
            row[0]
            for row in self.locate(keys, months)
            .select(FILE_COLUMN)
            .distinct()
            .collect()
        ]
        return keys.within(self._files(self._existing(), matched_files))

    def upsert(
        self, rows: DataFrame, key: Sequence[str], months: Collection[str] | None = None
    ) -> None:
        """Upsert materialized rows by key. If `months` is given, existing matches must be in it."""
        self.swap(
            self.create(dict(rows.dtypes)).locate(KeySet(rows, key), months), rows
        )

    def swap(
        self,
        delete_keys: DataFrame,
        updates: DataFrame,
        inserts: DataFrame | None = None,
        batch: Any = None,
    ) -> None:
        """Delete the rows for `delete_keys`, as returned by `locate`, and write updates and inserts.

        Only files with deleted rows are rewritten. Their remaining rows are already sorted, so they
        are copied without a shuffle, unless the files are small enough to be worth compacting.
        """
        version = self._existing()
        delete_keys, metrics = materialize_measured(
            delete_keys, files=F.collect_set(FILE_COLUMN), rows=F.count("*")
        )
        affected_files = sorted(metrics["files"])
        rewrite_rows = self._files(version, affected_files)
        folder_counts = rewrite_rows.groupBy(
            F.substring_index(FILE_COLUMN, "/", 1)
        ).count()
        removed_counts = dict(folder_counts.collect() if affected_files else ())

        copied_rows = None
        if sum(removed_counts.values()) > _SMALL_FILE_ROWS * len(affected_files):
            rewrite_rows, unmatched_rows = sift(
                rewrite_rows, delete_keys.drop(FILE_COLUMN), metrics["rows"]
            )
            copied_rows = unmatched_rows.drop(FILE_COLUMN)
        retained_rows = rewrite_rows.join(
            delete_keys, delete_keys.columns, "left_anti"
        ).drop(FILE_COLUMN)
        new_parts = self._write(
            updates.unionByName(retained_rows), uuid.uuid4().hex, copied_rows
        )
        new_parts += [] if inserts is None else self._write_new(inserts, version)

        parts = [
            part._replace(
                rows=part.rows - removed_counts.get(part.folder, 0),
                removed=[
                    *part.removed,
                    *(file for file in affected_files if file.startswith(part.folder)),
                ],
            )
            for part in version.parts
        ]
        self._extend(version._replace(parts=parts), new_parts, batch)

    def compact(self) -> str:
        """Compact the table into a single folder if needed, and return that folder's path."""
        version = self._existing()
        if len(version.parts) != 1 or version.parts[0].removed:
            parts = self._write(self.read(), uuid.uuid4().hex)
            self.publish(version := version._replace(parts=parts))
        return f"{self.path}/data/{version.parts[0].folder}"

    def _extend(
        self, version: TableVersion, new_parts: list[TablePart], batch: Any
    ) -> None:
        """Commit new parts. Above `MAX_PARTS`, run size-tiered compaction on the smallest parts."""
        parts = [part for part in (*version.parts, *new_parts) if part.rows]
        if len(parts) > MAX_PARTS:
            parts.sort(key=lambda part: -part.rows)
            small_parts = [parts.pop(), parts.pop()]
            while parts and parts[-1].rows <= 2 * sum(
                part.rows for part in small_parts
            ):
                small_parts.append(parts.pop())
            merged = self._scan(version._replace(parts=small_parts)).drop(FILE_COLUMN)
            parts += self._write(merged, uuid.uuid4().hex)
        self.publish(version._replace(parts=parts, batch=batch))

    def _write_new(self, rows: DataFrame, version: TableVersion) -> list[TablePart]:
        """Write newly inserted rows, as opposed to rewritten ones."""
        return self._write(rows, uuid.uuid4().hex)

    def _write(
        self, rows: DataFrame, folder: str, copied_rows: DataFrame | None = None
    ) -> list[TablePart]:
        """Write rows range-partitioned in layout order, so the file count scales with data size.

        Args:
            copied_rows: additional rows from the table's existing files, written without a shuffle.
        """
        partition_cols = [_MONTH_PARTITION_COLUMN] if self.layout.month_column else []
        partition_exprs = {name: self._month() for name in partition_cols}
        sort_cols = [*partition_cols, *self.layout.sorted_by]
        rows = (
            rows.withColumns(partition_exprs).repartitionByRange(*sort_cols)
            if sort_cols
            else rows
        )
        rows = (
            rows
            if copied_rows is None
            else rows.unionByName(copied_rows.withColumns(partition_exprs))
        )
        rows, observation = observe_metrics(rows, rows=F.count("*"))
        writer = (
            rows.sortWithinPartitions(*sort_cols) if sort_cols else rows
        ).write.partitionBy(partition_cols)
        if bloom_col := self.layout.sought_by:
            writer.option(f"parquet.bloom.filter.enabled#{bloom_col}", True)
            writer.option("parquet.bloom.filter.adaptive.enabled", True)
        writer.parquet(
            output_path := f"{self.path}/data/{folder}", compression=HEX_CODEC
        )
        partitions = (
            files.list_subfolders(self.spark, output_path) if partition_cols else ()
        )
        return [
            TablePart(
                folder,
                observation.get["rows"],
                [name.partition("=")[2] for name in partitions],
            )
        ]

    def _existing(self, entries: int | None = None) -> TableVersion:
        if (version := self.version(entries)) is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return version

    def _scan(
        self, version: TableVersion, months: Collection[str] | None = None
    ) -> DataFrame:
        folders = [part.folder for part in version.parts]
        if months is not None:
            partitions = (
                (part, month) for part in version.parts for month in part.months
            )
            folders = [
                f"{part.folder}/{_MONTH_PARTITION_COLUMN}={month}"
                for part, month in partitions
                if month in months
            ]
        rows = self._files(version, folders)
        removed_files = [file for part in version.parts for file in part.removed]
        return (
            rows.filter(~F.col(FILE_COLUMN).isin(removed_files))
            if removed_files
            else rows
        )

    def _files(self, version: TableVersion, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        reader = reader.option("recursiveFileLookup", True)
        rows = reader.parquet(*(f"{self.path}/data/{path}" for path in paths))
        return rows.withColumn(
            FILE_COLUMN, F.substring_index("_metadata.file_path", "/data/", -1)
        )

    def _month(self) -> Column:
        return format_month(F.col(self.layout.month_column).cast("timestamp"))
