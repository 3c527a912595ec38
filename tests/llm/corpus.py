"""Data helpers for the corpus tests. All texts, pages and labels are synthetic."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.definitions import load_sql_definition
from tests.builders import create_df
from tests.support import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key size count value score ids start length offset content bucket language label toxic "
    "host path site rule payload original shard rank kept component_id"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns to expose name collisions with the operators' internal columns."""
    missing_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("clutter")))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: str
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and any extra columns, plus conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, {"doc_id": "bigint", "text": "string", **extra_columns}, rows)
    )


def random_words(seed: int, length: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = Random(seed)
    return [f"w{rng.randrange(10**9)}" for _ in range(length)]


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    arrow_table = pq.read_table(Path(data_dir) / f"{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns), strict=True))


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `df` matches the named SQL definition run in DuckDB against `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        assert_same_rows(
            df.toArrow(), connection.sql(load_sql_definition(name)).to_arrow_table()
        )
