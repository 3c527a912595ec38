"""Test data builders. All addresses, hashes and block explorer responses are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bridgelens import schemas
from bridgelens.settings import DEFAULTS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.ETH: pa.decimal128(38, 18),
    schemas.GWEI: pa.decimal128(20, 9),
}
_id_counter = count(1)

WEI = Decimal("1e-18")
EXPORT_HEADER = "datetime,block_number,hash,from,value_eth"


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def address(number: int) -> str:
    return f"0x{number:040x}"


def hex_word(number: int) -> str:
    return f"0x{number:064x}"


def payload(*words: int) -> str:
    return "0x" + "".join(f"{number:064x}" for number in words)


def topics(sender: int = 1, recipient: int = 2, message: int = 3) -> list[str]:
    return [
        DEFAULTS.event_topic,
        hex_word(sender),
        hex_word(recipient),
        hex_word(message),
    ]


def _base_record(sender: str, time: str | datetime) -> dict:
    time = utc_timestamp(time) if isinstance(time, str) else time
    return {
        "tx_hash": hex_word(next(_id_counter)),
        "block_number": 20_000_000,
        "block_time": time,
        "from_address": sender,
        "loaded_at": time,
    }


def transaction(sender: str, time: str | datetime = "2025-03-01", **values) -> dict:
    return _base_record(sender, time) | values


def contract_call(
    sender: str, contract: str, time: str | datetime = "2025-03-01", **values
) -> dict:
    return (
        transaction(sender, time, to_address=contract, method_id="0x12345678") | values
    )


def payment(sender: str, recipient: str, time: str | datetime = "2025-03-01") -> dict:
    fields = {
        "to_address": recipient,
        "method_id": "0x",
        "value_eth": Decimal(1),
        "is_error": False,
    }
    return transaction(sender, time, **fields)


def deposit(sender: str, time: str | datetime = "2025-03-01", eth=1, **values) -> dict:
    row = _base_record(sender, time)
    fields = {"log_index": 0, "value_eth": Decimal(eth), "message_hash": row["tx_hash"]}
    return row | fields | {"unix_time": int(row["block_time"].timestamp())} | values


def raw_log(**values) -> dict:
    defaults = {
        "tx_hash": hex_word(next(_id_counter)),
        "log_index": "0x1",
        "address": DEFAULTS.bridge_address,
        "topics": str(topics()),
        "payload": payload(100, 10**18, 42, 0, 0),
        "block_number": hex(22_000_000),
        "time_stamp": hex(1_740_787_200),
        "gas_price": "0x1f4",
        "gas_used": "0x5208",
        "tx_index": "0x",
    }
    return defaults | values


def raw_transaction(**values) -> dict:
    row_no = next(_id_counter)
    defaults = {
        "row_no": row_no,
        "wallet": address(1),
        "tx_hash": hex_word(row_no),
        "block_number": "15000000",
        "time_stamp": "1740787200",
        "from_address": address(1),
        "to_address": address(2),
        "value_wei": "1000000000000000000",
        "gas_price": "50000000",
        "gas_used": "21000",
        "nonce": "0",
        "is_error": "0",
        "receipt_status": "1",
        "method_id": "0x",
        "function_name": "",
    }
    return defaults | values


def export_line(number: int, value: str = "1.5") -> str:
    """Build a CSV line matching `EXPORT_HEADER`."""
    return f"2025-03-01 12:00:00,5,{hex_word(10**9 + number)},{address(1)},{value}"


def api_response(result, status: str = "1", message: str = "OK") -> str:
    return json.dumps({"status": status, "message": message, "result": result})


def log_record(raw: dict, log_topics: list[str] | None) -> dict:
    """Convert a raw log to the explorer API format."""
    fields = {field: raw.get(name) for field, name in schemas.LOG_FIELDS.items()}
    return fields | {"topics": log_topics}


def transaction_record(raw: dict) -> dict:
    """Convert a raw transaction to the explorer API format, omitting null fields."""
    fields = schemas.TRANSACTION_FIELDS.items()
    return {field: raw[name] for field, name in fields if raw.get(name) is not None}


def page(body: str | None, **values) -> dict:
    defaults = {
        "page_id": next(_id_counter),
        "wallet": address(1),
        "from_block": 0,
        "to_block": 1,
        "page_no": 1,
        "page_size": 3,
        "fetched_at": utc_timestamp("2026-02-17"),
        "http_status": 200,
        "body": body,
    }
    return defaults | values


def create_arrow_table(schema: schemas.Schema, rows: Iterable[dict]) -> pa.Table:
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def create_df(
    spark: SparkSession, schema: schemas.Schema | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, given a schema or an input table name."""
    schema = schemas.TABLES[schema] if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(create_arrow_table(schema, records))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table in `folder` and return the directory path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{next(_id_counter)}.parquet"
        pq.write_table(create_arrow_table(schemas.TABLES[name], rows), part_path)
    return str(folder)
