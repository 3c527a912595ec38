"""Match deposits to their recipient's next transaction, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.dates import days
from bridgelens.operators.lineage import materialize
from bridgelens.operators.lookup import KeySet
from bridgelens.operators.ordering import with_running_values
from bridgelens.schemas import DEPOSIT_KEY
from bridgelens.sources.tables import TableLayout, Table
from bridgelens.streaming.job import StreamJob

_EVENT_COLUMNS = ["wallet", "block_time", "is_transaction", "tx_hash", "log_index"]
_DAILY_LAYOUT = TableLayout("day", ["day", "wallet", "tx_hash"])


class Activations(StreamJob):
    """Tracks, for each deposit, the first transaction that its recipient sent within a day.

    A stream-stream join would need unbounded state and pair each of a wallet's deposits with
    every transaction. Instead, events are stored by day and wallet, and each micro-batch rereads
    only the history of its own wallets on the same or adjacent days.
    """

    name = "activations"
    inputs = ("bridge_deposits", "wallet_txs")

    def changes(self) -> DataFrame:
        deposits = self.source("bridge_deposits").filter(
            F.col("to_address").isNotNull()
        )
        deposit_events = deposits.select(
            "to_address", "block_time", F.lit(False), "tx_hash", "log_index"
        )
        tx_events = self.source("wallet_txs").select(
            "from_address", "block_time", F.lit(True), "tx_hash", F.lit(None)
        )
        return (
            deposit_events.union(tx_events)
            .toDF(*_EVENT_COLUMNS)
            .withColumn("day", F.to_date("block_time"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        history = self.table("events", _DAILY_LAYOUT).create(dict(batch.dtypes))
        if history.last_batch() == str(batch_id):
            return
        events = (
            batch.unionByName(_get_nearby_events(history, batch))
            if history.version().parts
            else batch
        )
        new_matches = materialize(_match_first_transactions(events))
        matches = self.table(
            "matches", TableLayout("deposit_time", ["deposit_time", *DEPOSIT_KEY])
        )
        matches.upsert(new_matches, DEPOSIT_KEY, matches.months_of(new_matches))
        history.append(batch, str(batch_id))

    def result(self) -> DataFrame:
        return self.table("matches").read()


def _get_nearby_events(history: Table, batch: DataFrame) -> DataFrame:
    """Return the stored events within one calendar day of a batch event for the same wallet."""
    nearby_day = F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1))
    lookup_keys = KeySet(
        batch.select("wallet", nearby_day.alias("day")), ["wallet", "day"]
    )
    dates = [row["day"] for row in lookup_keys.rows.select("day").distinct().collect()]
    stored_events = history.read({day.isoformat()[:7] for day in dates}).filter(
        F.col("day").isin(dates)
    )
    return materialize(lookup_keys.within(stored_events))


def _match_first_transactions(events: DataFrame) -> DataFrame:
    """Match each deposit to its wallet's next transaction within a day (a forward as-of join)."""
    is_transaction = F.col("is_transaction")
    with_next_tx = with_running_values(
        events.withColumn(
            "sent", F.when(is_transaction, F.struct("tx_hash", "block_time"))
        ),
        ["wallet"],
        [F.desc("block_time"), F.desc("is_transaction"), F.desc("tx_hash")],
        previous={"next_sent": "sent"},
    )
    within_one_day = F.col("next_sent.block_time") <= F.col("block_time") + days(1)
    return with_next_tx.filter(~is_transaction & within_one_day).select(
        *DEPOSIT_KEY,
        F.col("wallet").alias("recipient"),
        F.col("block_time").alias("deposit_time"),
        F.col("next_sent.tx_hash").alias("first_tx_hash"),
        F.col("next_sent.block_time").alias("first_tx_time"),
    )
