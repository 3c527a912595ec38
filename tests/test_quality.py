"""Test that data quality checks pass on valid rows and fail on invalid rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from bridgelens.ingest.logs import decode_logs
from bridgelens.models import publish
from bridgelens.quality import constraints, model_tests, suites
from tests.builders import (
    address,
    deposit,
    create_df,
    raw_log,
    raw_transaction,
    transaction,
    hex_word,
)
from tests.support import collect_records, tuples


def get_failed_checks(report) -> dict[str, int]:
    return dict(tuples(report.filter(~report.passed), "check_name", "violations"))


def test_warning_does_not_fail_suite(spark):
    raw = create_df(spark, "raw_logs", [raw_log(), raw_log(block_number="0x1")])
    report = suites.audit_logs(raw, decode_logs(raw).stored().accepted).report()
    assert get_failed_checks(report) == {"block_range": 1}
    assert [row["suite_passed"] for row in collect_records(report)] == [True] * 8


def test_all_log_checks_detect_and_persist_violations(spark, workspace, caplog):
    raw = create_df(spark, "raw_logs", [raw_log() for _ in range(5)])
    null_row = deposit(None, tx_hash=None, block_number=None, value_eth=None)
    negative_row = deposit("a", eth=-1, block_number=1)
    processed = create_df(
        spark, "bridge_deposits", [null_row, null_row, null_row, negative_row]
    )
    report = suites.audit_logs(raw, processed).run("logs", workspace)
    assert get_failed_checks(report) == {
        "row_count": 1,
        "duplicate_key": 2,
        "null_tx_hash": 3,
        "null_block_number": 3,
        "null_from_address": 3,
        "null_value_eth": 3,
        "negative_value": 1,
        "block_range": 1,
    }
    assert report.filter("suite_passed").isEmpty()
    assert "duplicate_key" in caplog.text
    findings = dict(
        tuples(workspace.table("reports/logs_findings").read(), "check_name", "record")
    )
    assert findings.keys() == get_failed_checks(report).keys()
    assert '"from_address":"a"' in findings["negative_value"]


def test_transaction_row_count_check_accounts_for_deduplication(spark):
    raw = create_df(
        spark,
        "raw_txs",
        [raw_transaction(tx_hash=tx_hash) for tx_hash in ("a", "a", "b")],
    )
    valid_rows = [
        transaction("x", tx_hash=tx_hash, value_eth=Decimal(0)) for tx_hash in "ab"
    ]
    assert not get_failed_checks(
        suites.audit_transactions(
            raw, create_df(spark, "wallet_txs", valid_rows)
        ).report()
    )

    invalid_df = create_df(
        spark,
        "wallet_txs",
        [*valid_rows, valid_rows[0] | {"gas_price_gwei": Decimal(-1)}],
    )
    report = suites.audit_transactions(raw, invalid_df).report()
    assert get_failed_checks(report) == {
        "row_count": -1,
        "duplicate_hash": 1,
        "negative_gas_price": 1,
    }


def test_missing_column_fails_suite_on_empty_input(spark):
    processed = create_df(spark, "wallet_txs", []).drop("from_address")
    report = suites.audit_transactions(
        create_df(spark, "raw_txs", []), processed
    ).report()
    assert get_failed_checks(report) == {"missing_from_address": 1}
    assert report.filter("suite_passed").isEmpty()


def test_reject_reason_lists_all_violated_constraints(spark):
    rows = [
        deposit(address(1), tx_hash=hex_word(1)),
        deposit(address(1) + "0", tx_hash="long", value_eth=None),
        deposit("a", tx_hash="shared"),
        deposit(None, tx_hash="shared"),
    ]
    result = constraints.DEPOSIT_CONSTRAINTS.screen(
        create_df(spark, "bridge_deposits", rows)
    )
    assert tuples(result.accepted, "tx_hash") == [(hex_word(1),)]
    assert tuples(result.rejected, "tx_hash", "reject_reason") == [
        ("long", "not_null(value_eth), max_length(from_address)"),
        ("shared", "not_null(from_address), primary_key(*)"),
        ("shared", "primary_key(*)"),
    ]


def test_model_tests_report_exactly_the_injected_violations(spark, workspace):
    deposits = create_df(spark, "bridge_deposits", [deposit("a"), deposit("b")])
    transactions = create_df(spark, "wallet_txs", [transaction("a")])
    models = publish.publish_models(deposits, transactions, workspace.marts)

    def append_invalid_row(model_name: str, **overrides) -> None:
        invalid_df = (
            models[model_name]
            .limit(1)
            .withColumns({name: F.lit(overrides[name]) for name in overrides})
        )
        models[model_name] = models[model_name].union(invalid_df)

    append_invalid_row("user_cohorts", cohort_month=None)
    append_invalid_row("segment_users", user_address="c", user_segment="Whale")
    append_invalid_row("user_dimension", user_address="c", engagement_status="Retained")
    append_invalid_row("cohort_retention", cohort_month="x", active_users=0)
    append_invalid_row(
        "cohort_retention", cohort_month="y", active_users=9, retention_rate=101
    )

    report = model_tests.run_model_tests(models, workspace)
    assert report.count() == 46
    assert tuples(report.filter("NOT passed").drop("passed")) == [
        ("cohort_retention", "active_within_cohort", "*", 1),
        ("cohort_retention", "month_zero_active", "*", 1),
        ("cohort_retention", "rate_in_range", "*", 1),
        ("segment_users", "whale_threshold", "*", 1),
        ("user_cohorts", "not_null", "cohort_month", 1),
        ("user_cohorts", "unique", "*", 1),
        ("user_dimension", "accepted_values", "engagement_status", 1),
    ]
