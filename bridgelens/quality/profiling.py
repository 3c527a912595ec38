"""Data profiling for extracts: duplicate keys, number formats, nonce gaps and load delays."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions import numbers
from bridgelens.functions.dates import format_month_number, month_number
from bridgelens.functions.labels import first_matching_label
from bridgelens.functions.measures import percent
from bridgelens.functions.text import stripped
from bridgelens.ingest.transactions import NUMBER_COLUMNS
from bridgelens.operators.ordering import with_running_values
from bridgelens.operators.skew import detect_hot_keys

# The most common format is tried first; only the last pattern overlaps with the others.
_NUMBER_FORMATS = {
    "integer": numbers.INTEGER_PATTERN,
    "blank": "",
    "hex": numbers.HEX_PATTERN,
    "fraction": numbers.FRACTION_PATTERN,
    "scientific": numbers.NUMBER_PATTERN,
}


def profile_duplicates(
    df: DataFrame, key: Sequence[str], ignore: Collection[str] = ()
) -> DataFrame:
    """Find duplicate keys and flag those with conflicting rows. Skip rows without a `tx_hash`.

    Rows are compared by SHA-256 digest to avoid shuffling payloads and call data.

    Args:
        ignore: source metadata columns to exclude from the comparison, as they may safely differ.
    """
    content = F.struct(*(name for name in df.columns if name not in (*key, *ignore)))
    row_count = F.col("copies")
    version_count = F.col("versions")
    return (
        df.filter(F.col("tx_hash") != "")
        .select(*key, F.unhex(F.sha2(F.to_json(content), 256)).alias("digest"))
        .groupBy(*key)
        .agg(F.count("*").alias("copies"), F.count_distinct("digest").alias("versions"))
        .filter(row_count > 1)
        .select(*key, row_count, (row_count - 1).alias("surplus"), version_count)
        .withColumn("conflicting", version_count > 1)
    )


def profile_number_formats(
    raw_df: DataFrame, columns: Sequence[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Count values by column and number format, keeping the first occurrence as an example."""
    text = F.col("text")
    format_rules = [
        (numbers.matches_pattern(text, pattern), name)
        for name, pattern in _NUMBER_FORMATS.items()
    ]
    return (
        raw_df.unpivot("row_no", list(columns), "column_name", "value")
        .withColumn("text", stripped(F.col("value")))
        .withColumn(
            "value_form",
            first_matching_label([(text.isNull(), "missing"), *format_rules], "junk"),
        )
        .groupBy("column_name", "value_form")
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_no").alias("first_row_no"),
            F.min_by("value", "row_no").alias("example"),
        )
    )


def find_nonce_gaps(deposits_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Return the ranges of missing nonces for the bridge and for each sender."""
    sequence_key = ["sequence_kind", "owner_address"]
    bridge_nonces_df = deposits_df.select(F.lit("bridge"), F.lit("*"), "nonce")
    sender_nonces_df = transactions_df.select(
        F.lit("wallet"), "from_address", "nonce_int"
    )
    nonces_df = (
        bridge_nonces_df.union(sender_nonces_df)
        .toDF(*sequence_key, "nonce")
        .filter(F.col("nonce").isNotNull())
    )

    nonce = F.col("nonce")
    previous_nonce = F.col("before")
    lagged_df = with_running_values(
        nonces_df.distinct(),
        sequence_key,
        ["nonce"],
        previous={"before": "nonce"},
        hot=detect_hot_keys(nonces_df, sequence_key),
    )
    return lagged_df.filter(previous_nonce + 1 < nonce).select(
        *sequence_key,
        (previous_nonce + 1).alias("first_missing"),
        (nonce - 1).alias("last_missing"),
        (nonce - previous_nonce - 1).alias("missing_count"),
    )


def profile_load_delays(df: DataFrame, late_threshold_days: int = 1) -> DataFrame:
    """Summarize a table's load delays by month. Delays over `late_threshold_days` count as late."""
    delay_days = F.datediff("loaded_at", "block_time")
    late_count = F.count_if(delay_days > late_threshold_days)
    return (
        df.groupBy(month_number("block_time").alias("block_month"))
        .agg(
            F.count("*").alias("row_count"),
            late_count.alias("late_rows"),
            percent(late_count, F.count("*")).alias("late_pct"),
            F.max(delay_days).alias("longest_delay_days"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("block_month", format_month_number(F.col("block_month")))
    )
