"""Test classification of block explorer API responses. All responses are synthetic."""

import json

from bridgelens.ingest.backlog import compute_log_backlog, compute_wallet_backlog
from bridgelens.ingest.blocks import BlockRange
from bridgelens.sources import pages
from tests.builders import api_response, create_df, page
from tests.support import tuples


def test_classifies_api_response_outcomes(spark):
    pretty_json = json.dumps({"result": [{}], "status": "1"}, indent=2)
    cases = [
        (page(api_response([{}, {}, {}])), ("delivered", 3, True, None)),
        (page(pretty_json), ("delivered", 1, False, None)),
        (page(api_response([{}]), http_status=None), ("http_error", 0, False, None)),
        (page(api_response([{}, {}])[:-4]), ("unreadable", 0, False, None)),
        (page(api_response([{}]) + "<html>"), ("unreadable", 0, False, None)),
        (page(api_response([{}]).replace('"', "'")), ("unreadable", 0, False, None)),
        (page(f"[{api_response([{}])}]"), ("unreadable", 0, False, None)),
        (page(None), ("unreadable", 0, False, None)),
        (page(api_response([])), ("empty", 0, False, None)),
        (page(api_response("No records found", "0")), ("empty", 0, False, None)),
        (
            page(api_response("no records found", "0")),
            ("api_error", 0, False, "no records found"),
        ),
        (page(api_response("[{}]")), ("api_error", 0, False, "[{}]")),
        (page(api_response([{}], "0", "NOTOK")), ("api_error", 0, False, "NOTOK")),
    ]
    outcomes = pages.summarize_page_outcomes(
        create_df(spark, "log_pages", [row for row, _ in cases]), "logs"
    )
    assert [row[2:] for row in tuples(outcomes)] == [expected for _, expected in cases]


def test_exploded_records_preserve_position_and_text(spark):
    records = [
        {"topics": ["0xA", "0xb"], "data": "", "removed": False},
        None,
        {"topics": []},
    ]
    raw_pages = create_df(
        spark, "log_pages", [page(api_response(records), http_status=502)]
    )
    exploded_df = pages.explode_log_records(pages.parse_log_pages(raw_pages))
    assert tuples(exploded_df, "record_no", "topics", "payload") == [
        (0, "['0xA', '0xb']", ""),
        (1, None, None),
        (2, "[]", None),
    ]


def test_wallet_backlog_resumes_at_first_page_without_successful_attempt(spark):
    full_body = api_response([{}] * 3)
    short_body = api_response([{}])
    attempts_by_wallet = {
        "done": [(1, full_body), (2, short_body), (3, full_body)],
        "gap": [(1, full_body), (2, None), (3, short_body)],
        "grown": [(1, short_body), (1, full_body), (1, None)],
        "failed": [(1, api_response("No records found", "0"))],
        "silent": [(1, api_response([], "0", "No transactions found"))],
        "waiting": [],
    }
    raw_pages = [
        page(body, wallet=wallet, page_no=page_no)
        for wallet, attempts in attempts_by_wallet.items()
        for page_no, body in attempts
    ]
    wallets = create_df(
        spark, {"wallet": "string"}, [(wallet,) for wallet in attempts_by_wallet]
    )
    assert tuples(
        compute_wallet_backlog(wallets, create_df(spark, "tx_pages", raw_pages))
    ) == [
        ("done", "complete", None, 4),
        ("failed", "unfinished", 1, 0),
        ("gap", "unfinished", 2, 3),
        ("grown", "unfinished", 2, 3),
        ("silent", "complete", None, 0),
        ("waiting", "not_started", 1, 0),
    ]


def test_log_backlog_excludes_only_completed_block_ranges(spark):
    full_body = api_response([{}] * 3)
    short_body = api_response([{}])
    requests = [
        (0, 19, short_body),
        (12, 15, short_body),
        (20, 29, api_response([])),
        (30, 39, full_body),
    ]
    requests += [
        (40, 49, None),
        (45, 59, short_body),
        (55, 69, short_body),
        (200, 300, short_body),
    ]
    raw_pages = [
        page(body, from_block=start, to_block=end) for start, end, body in requests
    ]
    missing_ranges = compute_log_backlog(
        create_df(spark, "log_pages", raw_pages), BlockRange(10, 99)
    )
    assert tuples(missing_ranges) == [(30, 44, 15), (70, 99, 30)]
