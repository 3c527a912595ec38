"""Retention counts that stay correct when late deposits change a wallet's cohort or segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions import labels
from bridgelens.functions.dates import format_month_number, month_number
from bridgelens.models import retention
from bridgelens.models.retention import RETENTION_GRAIN, OFFSET
from bridgelens.models.staging import filter_to_analysis_window
from bridgelens.models.users import with_user_address
from bridgelens.operators.rows import union_all
from bridgelens.streaming.job import StreamJob


class LiveRetention(StreamJob):
    """Publishes cohort sizes and active users after every batch.

    The state is one small row per wallet. When a wallet changes, its old contribution is retracted
    from the counts and its new one is added, so unchanged wallets are never recomputed.
    """

    name = "retention"
    inputs = ("bridge_deposits", "wallet_txs")

    def changes(self) -> DataFrame:
        deposits = with_user_address(
            filter_to_analysis_window(self.source("bridge_deposits"), self.settings)
        ).select(
            "user_address", month_number("block_time").alias("cohort"), "value_eth"
        )
        transactions = with_user_address(self.source("wallet_txs")).select(
            "user_address", "block_time"
        )
        by_wallet = union_all([deposits, transactions]).groupBy("user_address")
        return by_wallet.agg(
            F.min("cohort").alias("cohort"),
            F.sum("value_eth").alias("total"),
            retention.active_month_bitmask("block_time", self.settings).alias("bits"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        cohort = F.col("cohort")
        updates = batch.filter(cohort.isNotNull()).select(
            "user_address",
            format_month_number(cohort).alias("cohort_month"),
            labels.classify_segment(F.col("total"), self.settings).alias(
                "user_segment"
            ),
            retention.active_offsets(F.col("bits"), cohort, self.settings).alias(
                "offsets"
            ),
        )
        wallets = self.keyed_table("wallets", "user_address").create(
            dict(updates.dtypes)
        )
        increments = self._contributions(updates, 1)
        cells = self.table("cells").create(dict(increments.dtypes))
        if cells.last_batch() != str(batch_id):
            contributions = [
                cells.read(),
                increments,
                self._contributions(wallets.matching(updates), -1),
            ]
            sums = (F.sum(name).alias(name) for name in ("cohort_size", "active_users"))
            cells.replace(
                union_all(contributions).groupBy(*RETENTION_GRAIN).agg(*sums),
                str(batch_id),
            )
        self.table("counts").replace(cells.read().filter(F.col("active_users") > 0))
        # Upsert wallets last: their old contributions are needed until the cells are committed.
        wallets.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.table("counts").read()

    def _contributions(self, wallets: DataFrame, sign: int) -> DataFrame:
        is_active = F.array_contains("offsets", 0) & F.array_contains(
            "offsets", F.col(OFFSET)
        )
        return wallets.withColumn(
            OFFSET, F.explode(retention.all_offsets(self.settings))
        ).select(
            *RETENTION_GRAIN,
            F.lit(sign).cast("bigint").alias("cohort_size"),
            (is_active.cast("bigint") * sign).alias("active_users"),
        )
