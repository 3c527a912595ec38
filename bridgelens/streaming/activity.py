"""Running aggregates over the transaction stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.kinds import is_transfer
from bridgelens.functions.measures import sum_eth
from bridgelens.models.activity import lifetime_aggregates
from bridgelens.models.users import with_user_address
from bridgelens.streaming.job import StreamJob


class RunningAggregate(StreamJob):
    """A streaming aggregation whose changed groups are upserted by their `key`."""

    inputs = ("wallet_txs",)
    key: str

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.keyed_table("latest", self.key).upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.keyed_table("latest", self.key).read()


class TrafficWindows(RunningAggregate):
    """Aggregates traffic and failures over 24-hour windows that slide every six hours."""

    name = "traffic_windows"
    key = "window_start"

    def changes(self) -> DataFrame:
        metrics = {
            "tx_count": F.count("*"),
            "failed_tx_count": F.count_if("is_error"),
            "transfer_count": F.count_if(is_transfer()),
            "total_eth": sum_eth("value_eth"),
            "max_gas_price_gwei": F.max("gas_price_gwei"),
        }
        bounds = (
            F.col("window")[bound].alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        return (
            self.source("wallet_txs")
            .groupBy(F.window("block_time", "24 hours", "6 hours"))
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .select(*bounds, *metrics)
        )


class LifetimeActivity(RunningAggregate):
    """Tracks each wallet's lifetime aggregates and its latest transaction hash by block time."""

    name = "lifetime_activity"
    key = "user_address"

    def changes(self) -> DataFrame:
        last_hash = F.max(F.struct("block_time", "tx_hash"))["tx_hash"].alias(
            "last_tx_hash"
        )
        by_wallet = with_user_address(self.source("wallet_txs")).groupBy("user_address")
        return by_wallet.agg(*lifetime_aggregates(), last_hash)
