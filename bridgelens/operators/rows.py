"""DataFrame helpers for schema alignment, unions and deduplication."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgelens.operators.lineage import HEX_CODEC, materialize
from bridgelens.schemas import Schema, to_ddl

REJECT_REASON_COLUMN = "reject_reason"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` listing all missing columns, if there are any."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise MissingColumnsError(f"missing columns {missing}; found {rows.columns}")


def conform_to_schema(
    rows: DataFrame, schema: Schema, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename, cast and reorder columns to match a schema, dropping extras and null-filling missing ones."""
    source_columns = {(renames or {}).get(name, name): name for name in rows.columns}
    return rows.select(
        *(
            (F.col(source_columns[name]) if name in source_columns else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in schema.items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and null-filling missing columns."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order`, with optional aggregates over each group.

    Null keys are grouped like any other value. Partial aggregation means each task shuffles only
    one row per key, regardless of the number of duplicates.
    """
    return _one_per_key(rows, key, order, F.min, aggregates)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order`. See `first_per_key`."""
    return _one_per_key(rows, key, order, F.max, aggregates)


def _one_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*key, *order)]
    deduplicated = rows.groupBy(*key).agg(
        agg_func(F.struct(*order, *value_columns)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated.select("*", "_winner.*").select(*rows.columns, *aggregates)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Catalyst would push a plain filter below the projections that parse these columns and repeat
    the parsing for every reference. A generator expression is not pushed down.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(0))))
    ).drop("_kept")


@dataclass(frozen=True)
class Screened:
    """A validation result: accepted rows, and rejected rows with their `reject_reason`."""

    rows: DataFrame

    @classmethod
    def split(
        cls,
        rows: DataFrame,
        accepted_columns: Sequence[str],
        rejected_columns: Sequence[str],
    ) -> "Screened":
        """Split rows on whether `reject_reason` is set, selecting the columns for each output."""
        rejection = F.when(
            F.col(REJECT_REASON_COLUMN).isNotNull(),
            F.struct(*rejected_columns, REJECT_REASON_COLUMN),
        )
        return cls(rows.select(*accepted_columns, rejection.alias("_rejected")))

    @property
    def accepted(self) -> DataFrame:
        """The rows that passed validation."""
        return filter_without_pushdown(self.rows, F.col("_rejected").isNull()).drop(
            "_rejected"
        )

    @property
    def rejected(self) -> DataFrame:
        """The rows that failed validation, with their `reject_reason`."""
        return filter_without_pushdown(
            self.rows, F.col("_rejected").isNotNull()
        ).select("_rejected.*")

    def stored(self) -> "Screened":
        """Materialize the result so that reading both outputs does not recompute it."""
        return Screened(materialize(self.rows, codec=HEX_CODEC))


def fill_gaps(series: DataFrame, period_column: str) -> DataFrame:
    """Add a row of zero counts for every missing month number or date in a series.

    The series has one row per calendar period, so the unpartitioned window stays small.
    """
    count_columns = [name for name in series.columns if name != period_column]
    gap_end = F.coalesce(
        F.lead(period_column).over(Window.orderBy(period_column)) - 1,
        F.col(period_column),
    )
    expanded = series.withColumn("_until", gap_end).withColumn(
        "_step", F.explode(F.sequence(period_column, "_until"))
    )
    is_original = F.col("_step") == F.col(period_column)
    return expanded.select(
        F.col("_step").alias(period_column),
        *(
            F.when(is_original, F.col(name)).otherwise(0).alias(name)
            for name in count_columns
        ),
    )


def literal_rows(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, to avoid starting a Python worker."""
    records_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(records_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
