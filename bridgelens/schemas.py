"""Explicit schemas that map column names to Spark SQL types. Schema inference is never used."""

from collections.abc import Mapping

Schema = Mapping[str, str]

ETH = "decimal(38,18)"
GWEI = "decimal(20,9)"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


# Mappings from block explorer API fields to raw column names.
LOG_FIELDS = {
    "transactionHash": "tx_hash",
    "logIndex": "log_index",
    "address": "address",
    "topics": "topics",
    "data": "payload",
    "blockNumber": "block_number",
    "blockHash": "block_hash",
    "timeStamp": "time_stamp",
    "gasPrice": "gas_price",
    "gasUsed": "gas_used",
    "transactionIndex": "tx_index",
}
TRANSACTION_FIELDS = {
    "hash": "tx_hash",
    "blockNumber": "block_number",
    "timeStamp": "time_stamp",
    "from": "from_address",
    "to": "to_address",
    "value": "value_wei",
    "gasPrice": "gas_price",
    "gasUsed": "gas_used",
    "nonce": "nonce",
    "isError": "is_error",
    "txreceipt_status": "receipt_status",
    "methodId": "method_id",
    "functionName": "function_name",
    "input": "call_data",
}

_RESPONSE = {
    "page_no": "int",
    "page_size": "int",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
LOG_PAGE = {
    "page_id": "bigint",
    "from_block": "bigint",
    "to_block": "bigint",
    **_RESPONSE,
}
TRANSACTION_PAGE = {"page_id": "bigint", "wallet": "string", **_RESPONSE}

PAGE_POSITION = {"page_id": "bigint", "record_no": "int"}
FILE_POSITION = {"file_path": "string", "line_no": "bigint"}
ARRIVAL_ORDER = {"row_no": "bigint", **PAGE_POSITION, **FILE_POSITION}
RAW_LOG = dict.fromkeys(LOG_FIELDS.values(), "string")
RAW_TRANSACTION = dict.fromkeys(["wallet", *TRANSACTION_FIELDS.values()], "string")

DEPOSIT = {
    "tx_hash": "string",
    "block_number": "bigint",
    "unix_time": "bigint",
    "block_time": "timestamp",
    "from_address": "string",
    "to_address": "string",
    "message_hash": "string",
    "value_eth": ETH,
    "fee_eth": ETH,
    "nonce": "bigint",
    "gas_price": "bigint",
    "gas_used": "bigint",
    "log_index": "int",
    "tx_index": "int",
}
DEPOSIT_KEY = ["tx_hash", "log_index"]

TRANSACTION = {
    "block_time": "timestamp",
    "block_number": "bigint",
    "tx_hash": "string",
    "from_address": "string",
    "to_address": "string",
    "value_eth": ETH,
    "gas_price_gwei": GWEI,
    "gas_used_int": "bigint",
    "nonce_int": "int",
    "is_error": "boolean",
    "tx_status": "boolean",
    "method_id": "string",
    "function_name": "string",
}
TRANSACTION_KEY = ["tx_hash"]

STORED_DEPOSIT = {**DEPOSIT, "loaded_at": "timestamp"}
STORED_TRANSACTION = {**TRANSACTION, "loaded_at": "timestamp"}

TABLES = {
    "log_pages": LOG_PAGE,
    "tx_pages": TRANSACTION_PAGE,
    "raw_logs": RAW_LOG,
    "raw_txs": {"row_no": "bigint", **RAW_TRANSACTION},
    "tx_exports": {"file_id": "bigint", "csv_text": "string"},
    "bridge_deposits": STORED_DEPOSIT,
    "wallet_txs": STORED_TRANSACTION,
    "chain_blocks": {
        "network": "string",
        "block_number": "bigint",
        "block_time": "timestamp",
    },
    "milestone_lines": {"line_no": "bigint", "line_text": "string"},
    "bucket_rules": {
        "rule_no": "bigint",
        "like_pattern": "string",
        "activity_bucket": "string",
    },
}
