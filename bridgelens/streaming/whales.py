"""Alerts for wallets whose total bridged ETH exceeds a threshold."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.models.staging import filter_to_analysis_window
from bridgelens.models.users import with_user_address
from bridgelens.operators.ordering import with_running_values
from bridgelens.operators.rows import first_per_key, union_all
from bridgelens.operators.skew import HotKeys, detect_hot_keys
from bridgelens.schemas import ETH
from bridgelens.streaming.job import StreamJob

_ARRIVAL_ORDER = ["loaded_at", "block_time", "tx_hash", "log_index"]
_BALANCE_SCHEMA = {"user_address": "string", "value_eth": ETH, "deposits": "bigint"}
_ALERT_KEY = ["user_address", "threshold_eth"]
_ALERT_DETAIL_COLUMNS = [
    "tx_hash",
    "log_index",
    "block_time",
    "running_eth",
    "deposit_count",
]


class WhaleAlerts(StreamJob):
    """Appends one alert per wallet and threshold, for the deposit that crossed it in arrival order.

    Alerts use the whale and highest-tier thresholds. Balances are persisted in a table and seed
    each wallet's running total in a batch. A stateful operator would instead route all of a
    high-volume wallet's deposits through a single task.
    """

    name = "whale_alerts"
    inputs = ("bridge_deposits",)

    def changes(self) -> DataFrame:
        if any(threshold % 1 for threshold in self._thresholds()):
            raise ValueError(
                "alerts name their threshold in whole ETH, so it must be whole"
            )
        deposits = with_user_address(
            filter_to_analysis_window(self.source("bridge_deposits"), self.settings)
        )
        return deposits.select(
            "user_address", *_ARRIVAL_ORDER, "value_eth", F.lit(1).alias("deposits")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        balances = self.keyed_table("balances", "user_address").create(_BALANCE_SCHEMA)
        if balances.has_applied(batch_id):
            return
        entries = union_all(
            [batch, balances.matching(batch.select("user_address").distinct())]
        )
        crossings = self._crossings(entries, detect_hot_keys(batch, ["user_address"]))
        alerts = self.table("alerts").create(dict(crossings.dtypes))
        alerts.append(
            crossings.join(alerts.read(), _ALERT_KEY, "left_anti"), str(batch_id)
        )

        # Upsert balances last: a replayed batch must start from the same opening balances.
        totals = (F.sum(name).alias(name) for name in ("value_eth", "deposits"))
        balances.upsert(entries.groupBy("user_address").agg(*totals), batch_id)

    def result(self) -> DataFrame:
        return self.table("alerts").read()

    def _thresholds(self) -> list[Decimal]:
        return sorted({self.settings.whale_eth, max(self.settings.tiers)[0]})

    def _crossings(self, entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
        running_totals = with_running_values(
            entries,
            ["user_address"],
            _ARRIVAL_ORDER,
            sums={"running_eth": "value_eth", "deposit_count": "deposits"},
            hot=hot_keys,
        )
        above_threshold = (
            running_totals.withColumn("threshold", F.explode(F.lit(self._thresholds())))
            .filter(
                F.col("tx_hash").isNotNull()
                & (F.col("running_eth") > F.col("threshold"))
            )
            .withColumn("threshold_eth", F.col("threshold").cast("int"))
            .select(*_ALERT_KEY, *_ALERT_DETAIL_COLUMNS)
        )
        return first_per_key(above_threshold, _ALERT_KEY, ["deposit_count"])
