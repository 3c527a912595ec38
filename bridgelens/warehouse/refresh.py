"""Incremental refresh of the monthly activity table."""

import logging
from collections import Counter
from datetime import date
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.dates import midnight, format_month
from bridgelens.models.activity import monthly_aggregates
from bridgelens.models.users import with_user_address
from bridgelens.operators.lineage import materialize
from bridgelens.operators.lookup import KeySet
from bridgelens.sources.tables import Table

log = logging.getLogger(__name__)

MONTHLY_KEY = ["user_address", "activity_month"]
_METRIC_COLUMNS = (
    "transaction_count",
    "active_days",
    "unique_contracts_interacted",
    "total_eth_transacted",
)


class _Batch(NamedTuple):
    """Metadata for the transactions loaded in one period. Timestamps are epoch microseconds."""

    first_loaded: int
    last_loaded: int
    name: str
    rows_by_month: dict[str, int]

    @property
    def extent(self) -> list[int]:
        """The row count and latest load time. An insert or update increases at least one."""
        return [sum(self.rows_by_month.values()), self.last_loaded]

    def is_within(self, checkpoint: dict[str, list[int]]) -> bool:
        """Return whether the batch is checkpointed and has had no inserts or updates since."""
        saved_extent = checkpoint.get(self.name)
        return bool(saved_extent) and all(
            new <= old for new, old in zip(self.extent, saved_extent)
        )


def refresh_monthly(
    transactions_df: DataFrame, table: Table, initial_before: date
) -> list[str]:
    """Apply pending batches to the table, oldest first, and return their names.

    All rows loaded before `initial_before` form the first batch, and every later month of
    `loaded_at` forms another. Distinct counts are not additive, so each batch recomputes the
    affected wallet-months from all their rows loaded so far, which is idempotent. Each write
    checkpoints the applied batches. Finally, wallet-months that lost rows to a delete or update
    are recomputed too.
    """
    df = with_user_address(transactions_df).withColumn(
        "activity_month", format_month("block_time")
    )
    batches = _list_batches(df, initial_before)
    table.create(dict(_aggregate_monthly(df, initial_before).dtypes))
    checkpoint = table.last_batch() or {}
    pending = list(dropwhile(lambda batch: batch.is_within(checkpoint), batches))

    for batch in pending:
        loaded_df = df.filter(
            F.col("loaded_at") <= F.timestamp_micros(F.lit(batch.last_loaded))
        )
        checkpoint = {
            applied.name: applied.extent
            for applied in batches[: batches.index(batch) + 1]
        }
        if batch == batches[0]:
            table.replace(
                materialize(_aggregate_monthly(loaded_df, initial_before)), checkpoint
            )
        else:
            loaded_df = _filter_by_months(loaded_df, list(batch.rows_by_month))
            batch_df = loaded_df.filter(
                F.col("loaded_at") >= F.timestamp_micros(F.lit(batch.first_loaded))
            )
            affected_keys = KeySet(batch_df, MONTHLY_KEY)
            summary_df = materialize(
                _aggregate_monthly(affected_keys.within(loaded_df), initial_before)
            )
            table.swap(
                table.locate(affected_keys, batch.rows_by_month),
                summary_df,
                batch=checkpoint,
            )
        log.info("monthly activity: applied %s", batch.name)

    if months := _find_overstated_months(table, batches):
        df = _filter_by_months(df, months)
        counts_df = df.groupBy(*MONTHLY_KEY).agg(
            F.count("*").alias("transaction_count")
        )
        stale_keys = KeySet(
            table.read(months).join(counts_df, counts_df.columns, "left_anti"),
            MONTHLY_KEY,
        )
        summary_df = materialize(
            _aggregate_monthly(stale_keys.within(df), initial_before)
        )
        table.swap(table.locate(stale_keys, months), summary_df, batch=checkpoint)
    return [batch.name for batch in pending]


def _batch_name(loaded_at: Column, initial_before: date) -> Column:
    return F.when(loaded_at < midnight(initial_before), "initial").otherwise(
        format_month(loaded_at)
    )


def _list_batches(df: DataFrame, initial_before: date) -> list[_Batch]:
    loaded_micros = F.unix_micros("loaded_at")
    name = _batch_name(F.col("loaded_at"), initial_before)
    batches_df = (
        df.groupBy(name.alias("name"), "activity_month")
        .agg(
            F.min(loaded_micros).alias("first"),
            F.max(loaded_micros).alias("last"),
            F.count("*").alias("rows"),
        )
        .groupBy("name")
        .agg(
            F.min("first").alias("first_loaded"),
            F.max("last").alias("last_loaded"),
            F.map_from_entries(F.collect_list(F.struct(MONTHLY_KEY[1], "rows"))).alias(
                "rows_by_month"
            ),
        )
    )
    return sorted(_Batch(**row.asDict()) for row in batches_df.collect())


def _find_overstated_months(table: Table, batches: list[_Batch]) -> list[str]:
    """Return the months whose stored transaction count differs from the source.

    Once all batches are applied, a mismatch can only come from rows removed from that month.
    """
    source_counts = sum((Counter(batch.rows_by_month) for batch in batches), Counter())
    stored_counts_df = table.read().groupBy("activity_month").sum("transaction_count")
    return [
        month
        for month, total in stored_counts_df.collect()
        if total != source_counts[month]
    ]


def _filter_by_months(df: DataFrame, months: list[str]) -> DataFrame:
    """Filter to the given months. The `block_time` bound lets the scan skip earlier files."""
    start_time = F.lit(min(months)).cast("timestamp")
    return df.filter(
        F.col("activity_month").isin(months) & (F.col("block_time") >= start_time)
    )


def _aggregate_monthly(df: DataFrame, initial_before: date) -> DataFrame:
    aggregates = monthly_aggregates()
    metrics = (aggregates[name].alias(name) for name in _METRIC_COLUMNS)
    last_batch = _batch_name(F.max("loaded_at"), initial_before)
    return df.groupBy(*MONTHLY_KEY).agg(*metrics, last_batch.alias("last_batch"))
