"""Helpers for reading corpus tables and for deduplicating and filtering documents by id."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.llm.joins import store
from bridgelens.session import apply_required_conf

# Texts are long, so the default of 10,000 rows would make Python workers hold tens of megabytes.
_ARROW_BATCH_BYTES = 4 << 20
_UNORDERABLE_TYPE_PATTERN = re.compile("map<|variant")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session and read `<name>.parquet` from a data folder."""
    apply_required_conf(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES
    )
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int, id_column: str = "doc_id") -> Column:
    """Return whether a row's id hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col(id_column).cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and, for each duplicated id, keep the row that sorts last.

    Duplicates are detected by shuffling only the ids. Full rows are shuffled only for duplicates.
    """
    df = df.filter(F.col(id_column).isNotNull())
    counts = df.groupBy(F.col(id_column).alias("id")).count()
    duplicate_ids = counts.filter(F.col("count") > 1).select(
        F.col("id").alias(id_column)
    )
    if not duplicate_ids.count():
        return df
    stored_duplicate_ids = store(duplicate_ids).side
    columns = [f"`{name}`" for name in df.columns]
    sort_columns = (
        f"`{name}`"
        for name, dtype in df.dtypes
        if not _UNORDERABLE_TYPE_PATTERN.search(dtype)
    )
    deduplicated = (
        df.join(stored_duplicate_ids, id_column, "left_semi")
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max_by(F.struct(*columns), F.struct(*sort_columns)).alias("greatest"))
    )
    unique_rows = df.join(stored_duplicate_ids, id_column, "left_anti").select(*columns)
    return unique_rows.union(deduplicated.select("greatest.*"))


def get_texts_by_id(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return `id` and `text`, deduplicated with `deduplicate_by_id`. Null texts become empty."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = documents.select(
        F.col(id_column).cast("bigint").alias("id"), text.alias("text")
    )
    return deduplicate_by_id(texts, "id")


def exclude_ids(
    documents: DataFrame, excluded: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the documents whose id is not in `excluded`, preserving all columns."""
    filtered = store(excluded.select(id_column)).sift(documents, id_column, "left_anti")
    return filtered.select(*(f"`{name}`" for name in documents.columns))
