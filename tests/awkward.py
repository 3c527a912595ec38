"""Generate a small dataset dominated by edge cases. All data, even malformed text, is synthetic.

Timestamps combine a few base values with offsets that fall exactly on rule thresholds, so ties and
boundary values are common. One hot wallet sends a third of all rows, and some months are empty.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from bridgelens.settings import DEFAULTS
from tests import builders as build
from tests.builders import WEI, address, utc_timestamp, hex_word

_BASE_TIMESTAMPS = [
    "2024-11-30 23:30",
    "2025-01-27",
    "2025-02-01",
    "2025-03-02 07:30",
    "2025-03-31 21:30",
    "2025-09-01",
    "2025-10-31 16:00",
    "2025-11-01",
    "2025-12-28",
    "2026-01-27",
]
_TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 1440, 7 * 1440, 30 * 1440)
]
_TIME_JITTERS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 1_000_000, 700_000)
]
_AMOUNTS = [
    Decimal(text) for text in ("0", "0.1", "0.9", "1", "9", "10", "90", "100")
] + [WEI]
_SIGNATURES = [
    None,
    None,
    "",
    "swapAndBridge(uint256 a)",
    "mint(address bridgeToken)",
    "APPROVE(address a)",
    "safeMint(address a)",
    " stake(uint64 a)",
    "deposit()",
    "onChainGM()",
    "transfer(address a)",
    "transfer",
    "claimAllRewards()",
    "Échanger(uint256 é)",
    'say(string "a\\b", c)',
    " Say (x)",
]
_NUMERIC_STRINGS = [
    None,
    "",
    "0x",
    " 0X1F\t",
    "1.5e18",
    "-1.9",
    "+7",
    ".5",
    "5.",
    "12e-1",
    "0e99",
    "1e-400",
    "1e400",
    "0xzz",
    "1,000",
    "NaN",
    "2147483648",
    "9223372036854775808",
    "1" + "0" * 38,
    "0" * 50 + "9",
    "0x" + "f" * 64,
    "123456789012345678901234567",
]
_CALENDAR_LINES = [
    "month,a,b",
    "",
    '2025-02, Café ,a, "b", c ',
    "2025-02",
    " 2025-07 ,,x",
    "2025-13,a",
]
_ERROR_RESPONSES = [
    None,
    "",
    "<html>Bad gateway</html>",
    '{"status":"1","result":[{"hash":"0x1"},{"ha',
    "[1]",
    build.api_response([]),
    build.api_response([]) + " x",
    build.api_response("Too many calls", "0", "NOTOK"),
    build.api_response(None, "0", "NOTOK"),
    build.api_response([], "0", "No records found"),
    build.api_response("No transactions found", "0", "NOTOK"),
    build.api_response("[1]"),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _ChainGenerator(seed)
    transactions = [generator.transaction() for _ in range(500)] + generator.payments()
    deposits = [generator.deposit() for _ in range(110)]
    return {
        "wallet_txs": transactions,
        "bridge_deposits": deposits,
        "raw_logs": [generator.raw_log(deposits) for _ in range(90)] * 2,
        "raw_txs": [generator.raw_transaction(transactions) for _ in range(250)],
        "log_pages": [generator.log_page(deposits) for _ in range(50)],
        "tx_pages": [generator.transaction_page(transactions) for _ in range(150)],
        "tx_exports": [
            generator.export(file_id, transactions) for file_id in range(60)
        ],
        "chain_blocks": generator.blocks() * 2,
        "milestone_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(_CALENDAR_LINES, start=1)
        ],
        "bucket_rules": [
            {"rule_no": -rule_no, "like_pattern": pattern, "activity_bucket": bucket}
            for rule_no, (pattern, bucket) in enumerate(
                [
                    ("%a)", "NFT"),
                    ("ÉCH%", "DeFi"),
                    ("%a\\b%", "Odd"),
                    ("tr_nsfer", "Transfers"),
                ]
            )
        ],
    }


class _ChainGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def wallet_number(self) -> int:
        return 10 if self.random() < 1 / 3 else self.randrange(11, 60)

    def wallet(self) -> str:
        bridge = DEFAULTS.bridge_address
        return self.mostly(
            address(self.wallet_number()), address(10).upper(), bridge.upper()
        )

    def time(self) -> datetime:
        return (
            utc_timestamp(self.choice(_BASE_TIMESTAMPS))
            + self.choice(_TIME_OFFSETS)
            + self.choice(_TIME_JITTERS)
        )

    def stored(self, block_time: datetime) -> dict:
        loaded_at = block_time + timedelta(days=self.mostly(1, 40, 200))
        loaded_at = loaded_at.replace(hour=0, minute=0, second=0, microsecond=0)
        return {"tx_hash": hex_word(self.getrandbits(200)), "loaded_at": loaded_at}

    def transaction(self) -> dict:
        block_time = self.time()
        return build.transaction(
            self.wallet(),
            block_time,
            block_number=self.choice(
                [14_097_599, 14_097_600, 20_000_000, 29_865_600, 29_865_601]
            ),
            to_address=self.mostly(
                address(self.randrange(1000, 1030)), None, self.wallet()
            ),
            value_eth=self.choice([None, *_AMOUNTS]),
            gas_price_gwei=self.mostly(
                Decimal("0.123456789"), None, Decimal("98765.000000001")
            ),
            gas_used_int=self.mostly(self.randrange(21_000, 900_000), None, 0),
            nonce_int=self.mostly(self.randrange(12), None, 2**31 - 1, -3, 40_000),
            is_error=self.choice([False, False, True, None]),
            tx_status=self.choice([True, False, None]),
            method_id=self.choice([None, "0x", "0x01", "0x02", "0x0A", "0x0a"]),
            function_name=self.choice(_SIGNATURES),
            **self.stored(block_time),
        )

    def payments(self) -> list[dict]:
        """Generate a payment graph with a path, a cycle with an outgoing edge, and random edges."""
        edges = [(10, 100), *((n, n + 1) for n in range(100, 120))]
        edges += [(200, 201), (201, 202), (202, 200), (202, 203), (300, 301)]
        edges += [(self.randrange(40, 90), self.randrange(40, 90)) for _ in range(70)]
        return [
            build.payment(address(src), address(dst), self.time()) for src, dst in edges
        ]

    def deposit(self) -> dict:
        sender, block_time = self.wallet(), self.time()
        return build.deposit(
            sender,
            block_time,
            self.choice(_AMOUNTS),
            log_index=self.randrange(2),
            block_number=self.choice(
                [21_249_599, 21_249_600, 21_349_600, 23_877_600, 23_877_601]
            ),
            to_address=self.mostly(sender, None, self.wallet()),
            message_hash=self.mostly(hex_word(self.getrandbits(64)), None, hex_word(1)),
            fee_eth=self.choice([None, WEI]),
            nonce=self.mostly(self.randrange(150), None, 2**40),
            **self.stored(block_time),
        )

    def raw_hash(self, existing_rows: list[dict]) -> str | None:
        new_hash = hex_word(10**12 + self.randrange(150))
        existing_hash = self.choice(existing_rows[:20])["tx_hash"]
        return self.mostly(
            self.choice([new_hash, new_hash, new_hash, existing_hash]),
            None,
            "",
            hex_word(1) + "0",
        )

    def topics(self) -> list[str]:
        topics = build.topics(
            self.wallet_number(), self.wallet_number(), self.getrandbits(30)
        )
        return self.mostly(
            topics, [], topics[:1], topics[:2], [topic.upper() for topic in topics]
        )

    def raw_log(self, deposits: list[dict]) -> dict:
        value = self.mostly(self.randrange(20 * 10**18), 2**64, 10**38, 2**256 - 1)
        data = build.payload(5, value, self.mostly(7, 2**63 - 1, 2**63), 0)
        truncated = [data[:length] for length in (2, 129, 130, 193, 194)]
        topics = self.topics()
        return build.raw_log(
            tx_hash=self.raw_hash(deposits),
            log_index=self.mostly("0x", None, "", "0X1", hex(2**31)),
            address=self.mostly(
                DEFAULTS.bridge_address, DEFAULTS.bridge_address.upper(), None
            ),
            topics=self.mostly(str(topics), None, "", json.dumps(topics), "['0x1"),
            payload=self.mostly(
                data, None, *truncated, data.upper(), data[:99] + "z" + data[100:]
            ),
            block_number=self.mostly(
                hex(22_000_000 + self.randrange(2)), None, "pending", "0x9"
            ),
            time_stamp=self.mostly(
                hex(int(self.time().timestamp())), "0x", hex(253_402_300_800)
            ),
        )

    def raw_transaction(self, transactions: list[dict]) -> dict:
        epoch = str(int(self.time().timestamp()))
        row = build.raw_transaction(
            tx_hash=self.raw_hash(transactions),
            time_stamp=self.mostly(epoch, " 17 ", "0x10", "1.5", "9" * 30),
            from_address=self.mostly(self.wallet(), None, "", address(1) + "0"),
            method_id=self.mostly("0x12345678", None, "", "0x123456789"),
            function_name=self.choice(_SIGNATURES),
        )
        for name in (
            "block_number",
            "value_wei",
            "gas_price",
            "gas_used",
            "nonce",
            "is_error",
        ):
            row[name] = self.mostly(row[name], *_NUMERIC_STRINGS)
        return row

    def page(self, records: list[dict], **values) -> dict:
        body = (
            build.api_response(records)
            if self.random() < 0.7
            else self.choice(_ERROR_RESPONSES)
        )
        return build.page(body, http_status=self.mostly(200, None, 502), **values)

    def log_page(self, deposits: list[dict]) -> dict:
        logs = (self.raw_log(deposits) for _ in range(self.randrange(1, 6)))
        records = [
            build.log_record(raw, self.mostly(self.topics(), None)) for raw in logs
        ]
        from_block = self.randrange(21_100_000, 24_000_000, 50_000)
        return self.page(records, from_block=from_block, to_block=from_block + 199_999)

    def transaction_page(self, transactions: list[dict]) -> dict:
        rows = (self.raw_transaction(transactions) for _ in range(self.randrange(2, 6)))
        records = [build.transaction_record(raw) for raw in rows]
        return self.page(
            records, wallet=self.wallet(), page_no=self.choice([1, 1, 1, 2, 2, 3, 5])
        )

    def export(self, file_id: int, transactions: list[dict]) -> dict:
        def generate_row() -> dict[str, str]:
            return {
                "datetime": self.mostly(
                    "2025-03-01 12:00:00", "2025-02-30 00:00:00", "2025-03-01"
                ),
                "block_number": self.mostly("5", "+5", "5.0"),
                "hash": self.raw_hash(transactions) or "",
                "from": address(1),
                "value_eth": self.mostly(
                    "1.5e-05", "", "0.0000000000000000015", "1e20", " 1"
                ),
                "is_error": self.mostly("False", "TRUE", "", "1"),
                "functionName": self.mostly(
                    '"a(b, ""c"")\\"', '""', " a ", '"open', "a,b"
                ),
                "extra": "x",
            }

        header = self.sample(list(generate_row()), self.mostly(8, 7))
        lines = [
            header,
            *([*map(generate_row().get, header)] for _ in range(self.randrange(3))),
        ]
        text = self.choice(["\n", "\r\n", "\n\n"]).join(
            ",".join(line) for line in lines
        )
        return {"file_id": file_id, "csv_text": self.mostly(text + "\n", text, None)}

    def blocks(self) -> list[dict]:
        times = [
            "2024-09-01",
            "2025-01-27",
            "2025-01-27",
            "2025-05-05 12:00",
            "2026-01-26 23:59",
        ]
        heights = [1, 2, 3, 4, 22_000_000]
        return [
            {
                "network": network,
                "block_number": height,
                "block_time": utc_timestamp(block_time),
            }
            for network, offset in (("L1", 0), ("L2", 3), ("l2", 4))
            for height, block_time in list(zip(heights, times, strict=True))[offset:]
        ]
