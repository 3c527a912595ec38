"""Incrementally update the published marts for wallets whose source rows changed.

Two marts have one row per wallet. The other two aggregate across wallets and are updated by
subtracting a wallet's old contribution and adding its new one. Deposits and transactions of other
wallets are not re-aggregated. Each update starts from a `Baseline`, so retries are idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.labels import first_matching_label
from bridgelens.models import activity, publish, retention, sessions, users
from bridgelens.operators.lineage import materialize, materialize_measured
from bridgelens.operators.lookup import KeySet
from bridgelens.settings import Settings
from bridgelens.sources.tables import Table
from bridgelens.sources.workspace import Workspace

CHANGE = "row_change"
UNCHANGED = "unchanged"
REMOVED = "removed"
_WALLET_KEY = ["user_address"]
# The only deposit and transaction columns that the marts read.
_DEPOSIT_COLUMNS = ["from_address", "block_time", "value_eth"]
_TRANSACTION_COLUMNS = [*_DEPOSIT_COLUMNS, "function_name"]

# Maps each table name to its journal entry count when the marts were last up to date.
Baseline = dict[str, int]


def capture_baseline(workspace: Workspace, settings: Settings) -> Baseline:
    """Return the current table versions, first rebuilding the marts if they are missing or stale."""
    source_dfs = workspace.deposits.read(), workspace.transactions.read()
    if not publish.is_current(*source_dfs, workspace.marts, settings):
        publish.publish_models(*source_dfs, workspace.marts, settings)
    mart_names = "user_dimension", "activity_buckets", publish.RETENTION_COUNTS
    marts = (
        publish.get_mart_table(workspace.spark, workspace.marts, name)
        for name in mart_names
    )
    tables = workspace.deposits, workspace.transactions, *marts
    return {table.name: table.journal.count() for table in tables}


@dataclass(frozen=True)
class IncrementalMartUpdater:
    """Updates the marts, assuming only rows for `senders` have changed since the baseline."""

    workspace: Workspace
    since: Baseline
    senders: KeySet
    settings: Settings

    def changed_bridgers(self) -> DataFrame:
        """Return each changed bridger's new row (or last row, if removed) with its change type.

        Ranks are recomputed for every cohort that one of the senders belongs to or has left.
        """
        old_df = self._before(self._mart("user_dimension"))
        deposits, transactions = self._new_rows
        bridgers = users.build_bridgers(deposits, self.settings)
        lifetime_activity = activity.aggregate_lifetime_activity(transactions)
        updated_df = users.with_lifecycle(bridgers, lifetime_activity, self.settings)
        updated_df, metrics = materialize_measured(
            updated_df, cohorts=F.collect_set("cohort_month")
        )

        wallets = self.senders.rows.toDF(*_WALLET_KEY)
        old_cohorts = (
            old_df.join(wallets, _WALLET_KEY)
            .select("cohort_month")
            .distinct()
            .collect()
        )
        old_df = old_df.filter(
            F.col("cohort_month").isin(
                [*metrics["cohorts"], *(row[0] for row in old_cohorts)]
            )
        )
        other_wallets = old_df.join(wallets, _WALLET_KEY, "left_anti").drop(users.RANK)
        new_df = users.with_volume_rank(
            other_wallets.unionByName(updated_df.select(*other_wallets.columns))
        )

        old_row, new_row = F.col("was"), F.col("now")
        change_rules = [
            (old_row.isNull(), "added"),
            (new_row.isNull(), REMOVED),
            (
                old_row.dropFields(users.RANK).eqNullSafe(
                    new_row.dropFields(users.RANK)
                ),
                "reranked",
            ),
        ]
        return (
            old_df.select(*_WALLET_KEY, F.struct(*old_df.columns).alias("was"))
            .join(
                new_df.select(*_WALLET_KEY, F.struct(*old_df.columns).alias("now")),
                _WALLET_KEY,
                "full",
            )
            .filter(~old_row.eqNullSafe(new_row))
            .select(
                F.coalesce(new_row, old_row).alias("row"),
                first_matching_label(change_rules, "changed").alias(CHANGE),
            )
            .select("row.*", CHANGE)
        )

    def apply(self, changed_bridgers: DataFrame) -> None:
        """Write all four marts, given the materialized result of `changed_bridgers`."""
        dimension_table = self._mart("user_dimension")
        sessions_table = self._mart("trading_sessions")
        upserts = changed_bridgers.filter(F.col(CHANGE) != REMOVED).drop(CHANGE)
        dimension_table.swap(
            dimension_table.locate(KeySet(changed_bridgers, _WALLET_KEY)), upserts
        )

        wallet_keys = KeySet(self.senders.rows.toDF(*_WALLET_KEY), _WALLET_KEY)
        updated_sessions = sessions.trading_sessions(self._new_rows[0], self.settings)
        sessions_table.swap(sessions_table.locate(wallet_keys), updated_sessions)

        buckets = self._resummed(
            "activity_buckets", activity.BUCKET_GRAIN, self._bucket_counts
        )
        buckets = activity.with_month_share(
            buckets.filter(F.col("transaction_count") > 0)
        )
        publish.publish_mart("activity_buckets", buckets, self.workspace.marts)

        counts = self._resummed(
            publish.RETENTION_COUNTS, retention.RETENTION_GRAIN, self._retention_counts
        )
        source_dfs = self.workspace.deposits.read(), self.workspace.transactions.read()
        source_fingerprint = publish.compute_source_fingerprint(
            *source_dfs, self.settings
        )
        counts = materialize(counts.filter(F.col("cohort_size") > 0))
        publish.publish_retention(counts, self.workspace.marts, source_fingerprint)

    @cached_property
    def _old_rows(self) -> list[DataFrame]:
        return self._of_senders(self._before)

    @cached_property
    def _new_rows(self) -> list[DataFrame]:
        return self._of_senders(Table.read)

    def _of_senders(self, read_table: Callable[[Table], DataFrame]) -> list[DataFrame]:
        deposits = read_table(self.workspace.deposits).select(_DEPOSIT_COLUMNS)
        transactions = read_table(self.workspace.transactions).select(
            _TRANSACTION_COLUMNS
        )
        return [materialize(self.senders.within(df)) for df in (deposits, transactions)]

    def _resummed(
        self, mart_name: str, grain: Sequence[str], aggregate: Callable
    ) -> DataFrame:
        old_df = aggregate(*self._old_rows)
        new_df = aggregate(*self._new_rows)
        measure_cols = new_df.drop(*grain).columns
        retractions = old_df.select(
            *grain, *((-F.col(name)).alias(name) for name in measure_cols)
        )
        combined_df = (
            self._before(self._mart(mart_name))
            .select(*new_df.columns)
            .union(new_df)
            .unionByName(retractions)
        )
        return combined_df.groupBy(*grain).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )

    def _bucket_counts(self, deposits: DataFrame, transactions: DataFrame) -> DataFrame:
        bridgers = users.build_bridgers(deposits, self.settings)
        return activity.count_by_bucket(transactions, bridgers, self.settings)

    def _retention_counts(
        self, deposits: DataFrame, transactions: DataFrame
    ) -> DataFrame:
        bridgers = users.build_bridgers(deposits, self.settings)
        return retention.compute_retention_counts(bridgers, transactions, self.settings)

    def _mart(self, name: str) -> Table:
        return publish.get_mart_table(self.workspace.spark, self.workspace.marts, name)

    def _before(self, table: Table) -> DataFrame:
        return table.read(entries=self.since[table.name])


def with_changes(dimension: DataFrame, changed_bridgers: DataFrame) -> DataFrame:
    """Add the change type to the user dimension and append the last rows of removed bridgers."""
    change_types = changed_bridgers.select(*_WALLET_KEY, CHANGE)
    current_df = dimension.join(change_types, _WALLET_KEY, "left").fillna(
        UNCHANGED, [CHANGE]
    )
    return current_df.unionByName(changed_bridgers.filter(F.col(CHANGE) == REMOVED))
