"""Streaming ingestion of block explorer pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens import schemas
from bridgelens.functions.labels import first_matching_label
from bridgelens.ingest import logs
from bridgelens.operators.lineage import materialize
from bridgelens.operators.lookup import KeySet
from bridgelens.operators.rows import REJECT_REASON_COLUMN, first_per_key, last_per_key
from bridgelens.sources import pages
from bridgelens.sources.tables import FILE_COLUMN, TableLayout
from bridgelens.streaming.job import StreamJob

_PAGE_POSITION_COLUMNS = list(schemas.PAGE_POSITION)
_REQUIRED_COLUMNS = ("tx_hash", "from_address", "value_eth")
_TX_HASH_LAYOUT = TableLayout(
    sorted_by=["tx_hash", *_PAGE_POSITION_COLUMNS], sought_by="tx_hash"
)


class TransactionIngest(StreamJob):
    """Deduplicates transactions by hash, keeping the first record however late duplicates arrive.

    Batches are deduplicated against the target table, so the hashes are not also held in a state
    store. The table is sorted by hash, so a batch reads only the relevant pages of that column.
    """

    name = "transactions"
    inputs = ("tx_pages",)

    def changes(self) -> DataFrame:
        return pages.parse_transaction_pages(self.source("tx_pages"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        records = pages.explode_transaction_records(batch)
        records = records.select(
            "tx_hash", *records.drop("tx_hash", "call_data").columns
        )
        has_hash = F.coalesce(F.col("tx_hash") != "", F.lit(False))
        self.set_aside(
            batch_id,
            failed_pages=pages.failed_pages(batch),
            records_without_hash=records.filter(~has_hash),
        )

        table = self.table("raw", _TX_HASH_LAYOUT).create(dict(records.dtypes))
        deduplicated = materialize(
            first_per_key(records.filter(has_hash), ["tx_hash"], _PAGE_POSITION_COLUMNS)
        )
        existing_keys = materialize(table.locate(KeySet(deduplicated, ["tx_hash"])))
        table.append(
            deduplicated.join(existing_keys, "tx_hash", "left_anti"), str(batch_id)
        )

    def result(self) -> DataFrame:
        return self.table("raw").read()


class DepositIngest(StreamJob):
    """Decodes bridge events and upserts the most recently landed version of each deposit."""

    name = "deposits"
    inputs = ("log_pages",)

    def changes(self) -> DataFrame:
        return pages.parse_log_pages(self.source("log_pages"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key = schemas.DEPOSIT_KEY
        events = logs.filter_bridge_events(
            pages.explode_log_records(batch), self.settings
        )
        decoded = logs.decode_logs(events, keep=_PAGE_POSITION_COLUMNS).stored()
        reject_reason = first_matching_label(
            (F.col(name).isNull(), f"no {name}") for name in _REQUIRED_COLUMNS
        )
        deposits = decoded.accepted.withColumn(REJECT_REASON_COLUMN, reject_reason)
        self.set_aside(
            batch_id,
            failed_pages=pages.failed_pages(batch),
            undecodable_records=decoded.rejected,
            incomplete_records=deposits.filter(F.col(REJECT_REASON_COLUMN).isNotNull()),
        )

        valid_deposits = deposits.filter(F.col(REJECT_REASON_COLUMN).isNull()).drop(
            REJECT_REASON_COLUMN
        )
        table = self.table("decoded", _TX_HASH_LAYOUT).create(
            dict(valid_deposits.dtypes)
        )
        position = F.struct(*_PAGE_POSITION_COLUMNS)
        existing = table.matching(KeySet(valid_deposits, key)).select(
            *key, FILE_COLUMN, position.alias("stored_place")
        )
        candidates = last_per_key(valid_deposits, key, _PAGE_POSITION_COLUMNS).join(
            existing, key, "left"
        )
        upserts = materialize(
            candidates.filter(
                F.col(FILE_COLUMN).isNull() | (position > F.col("stored_place"))
            )
        )
        table.swap(
            upserts.select(*key, FILE_COLUMN).dropna(),
            upserts.select(*valid_deposits.columns),
        )

    def result(self) -> DataFrame:
        return self.table("decoded").read().drop("record_no")
