"""Helpers that apply a Python generator to each partition, using Arrow for input and output."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bridgelens.llm.arrays import rows_to_batches, rows_of


def map_batches_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to rows. `func` is not called for empty partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield from rows_to_batches(
                func(chain([first_batch], batches)), arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like `map_batches_to_rows`, but `func` receives an iterator of row tuples."""
    return map_batches_to_rows(df, lambda batches: func(rows_of(batches)), schema)
