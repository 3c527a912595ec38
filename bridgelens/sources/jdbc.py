"""Copy tables to and from a relational database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bridgelens.scratch import scratch_path
from bridgelens.session import is_local

CONF_PREFIX = "spark.bridgelens.jdbc."
_LOAD_ATTEMPTS = 3
_KEY_LENGTH = 255
_DERBY_DECIMAL_DIGITS = 31


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    Attributes:
        properties: additional connection options, such as `user` and `password`.
        connections: the maximum number of concurrent connections; the database is the bottleneck.
        decimal_digits: the maximum decimal precision the database supports.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    decimal_digits: int = 38

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """The database at `spark.bridgelens.jdbc.url`, with the other settings of that prefix."""
        properties = {
            key.removeprefix(CONF_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(CONF_PREFIX)
        }
        if "url" not in properties:
            raise RuntimeError(
                f"set {CONF_PREFIX}url to a database that all executors can reach"
            )
        limit_names = [
            name for name in ("connections", "decimal_digits") if name in properties
        ]
        limits = {name: int(properties.pop(name)) for name in limit_names}
        return cls(properties.pop("url"), properties, **limits)

    @classmethod
    def configured_or_embedded(cls, spark: SparkSession) -> "Database":
        """Like `configured`, but create an embedded database in local mode if no URL is set.

        The embedded Derby database runs in the driver process, so executors on a cluster could not
        reach it.
        """
        if spark.conf.get(f"{CONF_PREFIX}url", None) or not is_local(spark):
            return cls.configured(spark)
        folder = Path(urlparse(scratch_path(spark, "database")).path)
        folder.mkdir(parents=True)
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        url = f"jdbc:derby:{folder}/data;create=true"
        return cls(url, connections=4, decimal_digits=_DERBY_DECIMAL_DIGITS)

    def load(self, df: DataFrame, table: str, indexed_by: str | None = None) -> int:
        """Truncate and load a table, creating it if needed, and return the row count.

        If a value would be rounded or would not fit its target column, the load fails before
        the table is truncated.

        Args:
            indexed_by: a hash or address column to index when the table is created.
        """
        spark = df.sparkSession
        self._create(df, table, indexed_by)
        target_df = self._reader(spark).option("dbtable", table).load()
        expected_count = _validate_and_count_rows(df, target_df, indexed_by)
        writer = self._writer(df.repartition(self.connections), table, indexed_by)
        count_reader = self._reader(spark).option(
            "query", f"SELECT COUNT(*) AS held FROM {table}"
        )
        # A task retried after its commit inserts duplicates, so reload if the row counts differ.
        for _ in range(_LOAD_ATTEMPTS):
            writer.mode("overwrite").option("truncate", True).save()
            (actual_count,) = count_reader.load().first()
            if actual_count == expected_count:
                return expected_count
        raise RuntimeError(
            f"{table} holds {actual_count} rows after a load of {expected_count}"
        )

    def read(self, spark: SparkSession, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on a 0x-prefixed hex column.

        Unlike block numbers or timestamps, hashes are uniformly distributed, and an index on the
        column supports each range scan.
        """
        column = f'"{partition_column}"'
        num_partitions = self.connections
        bounds = [
            f"'0x{0x10000 * index // num_partitions:04x}'"
            for index in range(1, num_partitions)
        ] or ["''"]
        range_predicates = (
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        )
        edge_predicates = [
            f"{column} < {bounds[0]}",
            f"{column} >= {bounds[-1]}",
            f"{column} IS NULL",
        ]
        properties = {"fetchsize": "10000", **self.properties}
        df = spark.read.jdbc(
            self.url,
            table,
            predicates=[*range_predicates, *edge_predicates],
            properties=properties,
        )
        return df.coalesce(num_partitions)

    def _create(self, df: DataFrame, table: str, indexed_by: str | None) -> None:
        try:
            self._writer(df.limit(0), table, indexed_by).mode("errorifexists").save()
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
        else:
            if indexed_by:
                # Spark has no API for JDBC DDL, so run it as a reader's `sessionInitStatement`.
                index_ddl = f'CREATE INDEX {table}_by_key ON {table} ("{indexed_by}")'
                reader = self._reader(df.sparkSession).option(
                    "sessionInitStatement", index_ddl
                )
                reader.option("dbtable", table).load().collect()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(url=self.url, **self.properties)

    def _writer(
        self, df: DataFrame, table: str, indexed_by: str | None
    ) -> DataFrameWriter:
        options = {"url": self.url, "dbtable": table, "batchsize": 10_000}
        # Cap precision at the database limit but keep the scale, which Spark would reduce.
        column_types = [
            f"{column.name} decimal({self.decimal_digits},{column.dataType.scale})"
            for column in df.schema
            if isinstance(column.dataType, DecimalType)
            and column.dataType.precision > self.decimal_digits
        ]
        if indexed_by:
            column_types.append(f"{indexed_by} varchar({_KEY_LENGTH})")
        if column_types:
            options["createTableColumnTypes"] = ", ".join(column_types)
        return df.write.format("jdbc").options(**{**options, **self.properties})


def _validate_and_count_rows(
    df: DataFrame, target_df: DataFrame, indexed_by: str | None
) -> int:
    """Return the row count, or raise `ValueError` if the target cannot store a value losslessly."""
    target_types = {name.lower(): dtype for name, dtype in target_df.dtypes}
    loss_checks = {
        name: ~F.col(name)
        .try_cast(target_types[name.lower()])
        .try_cast(dtype)
        .eqNullSafe(F.col(name))
        for name, dtype in df.dtypes
        if target_types.get(name.lower(), dtype) != dtype
    }
    if indexed_by:
        loss_checks[indexed_by] = F.length(indexed_by) > _KEY_LENGTH
    row_count, *violation_counts = df.agg(
        F.count("*"), *map(F.count_if, loss_checks.values())
    ).first()
    incompatible_columns = [
        name for name, count in zip(loss_checks, violation_counts, strict=True) if count
    ]
    incompatible_columns += [
        name for name in df.columns if name.lower() not in target_types
    ]
    if incompatible_columns:
        raise ValueError(
            f"the database table cannot hold the values of {incompatible_columns}"
        )
    return row_count
