"""Tests for running the jobs from the CLI and resuming a full pipeline run."""

import pytest
from pyspark.sql import functions as F

from bridgelens import cli
from bridgelens.models import publish
from bridgelens.plans import extract, run
from bridgelens.sources import extracts
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.jdbc import CONF_PREFIX, Database
from tests import builders as build
from tests.support import session_conf, tuples


@pytest.fixture
def invoke(workspace):
    return lambda *args: cli.main([*map(str, args), "--out", workspace.folder])


def test_pipeline_steps_run_individually(workspace, invoke, tmp_path):
    logs_response = build.api_response(
        [build.log_record(build.raw_log(), build.topics())]
    )
    tx_response = build.api_response(
        [build.transaction_record(build.raw_transaction())]
    )
    page_tables = {
        "log_pages": [build.page(logs_response)],
        "tx_pages": [build.page(tx_response)],
    }
    data_dir = build.write_tables(tmp_path, chain_blocks=[], **page_tables)
    calendar_path = tmp_path / "calendar.csv"
    calendar_path.write_text("2025-03,Launch\n")
    for command in (
        ["extract-logs", data_dir],
        ["process-logs"],
        ["extract-transactions", data_dir],
        ["process-transactions"],
        ["validate-transactions"],
        ["load"],
        ["status"],
        ["export-csv"],
        ["seed", calendar_path],
        ["stream", "transactions", data_dir],
    ):
        assert invoke(*command) == 0
    stream_table = workspace.table("streams/transactions/raw")
    for table in (
        workspace.deposits,
        workspace.transactions,
        workspace.milestones,
        stream_table,
    ):
        assert table.read().count() == 1


def test_extraction_reports_wallet_counts_and_quarantines_only_failed_pages(
    spark, workspace, tmp_path
):
    record = build.transaction_record(build.raw_transaction())
    responses = {
        "busy": build.api_response([record, record]),
        "idle": build.api_response([], "0", "No transactions found"),
        "unlucky": build.api_response("Too many calls", "0"),
        "untracked": build.api_response([record]),
    }
    pages = [build.page(body, wallet=wallet) for wallet, body in responses.items()]
    dataset = Dataset(
        spark, build.write_tables(tmp_path, tx_pages=pages, chain_blocks=[])
    )
    deposit_rows = map(build.deposit, ["busy", "idle", "unlucky"])
    deposits_df = build.create_df(spark, "bridge_deposits", deposit_rows)
    assert extract.extract_transactions(dataset, deposits_df, workspace) == {
        "wallets_tracked": 3,
        "wallets_with_transactions": 1,
        "rows": 2,
        "failed_pages": 1,
    }
    failed_df = workspace.quarantine("transaction_pages").read()
    assert tuples(failed_df, "wallet", "error_text") == [("unlucky", "Too many calls")]


def test_exit_code_reflects_validation_result(invoke, tmp_path):
    raw_path = (
        f"{build.write_tables(tmp_path, raw_logs=[build.raw_log()])}/raw_logs.parquet"
    )
    assert invoke("process-logs", "--raw", raw_path) == 0
    assert invoke("validate-logs", "--raw", raw_path) == 0
    build.write_tables(tmp_path, raw_logs=[build.raw_log()])
    assert invoke("validate-logs", "--raw", raw_path) == cli.CHECK_FAILED


@pytest.mark.parametrize(
    "name", ["process-logs", "process-transactions", "load", "build-marts"]
)
def test_missing_input_fails(invoke, name):
    assert invoke(name) == cli.INPUT_MISSING


@pytest.mark.parametrize("job", sorted(cli.STREAMS))
def test_stream_without_input_fails(invoke, tmp_path, job):
    assert invoke("stream", job, tmp_path) == cli.INPUT_MISSING


def test_individual_checks_detect_invalid_values_in_published_marts(
    spark, workspace, invoke, tmp_path
):
    tables = {
        "bridge_deposits": [build.deposit("a")],
        "wallet_txs": [build.transaction("a")],
    }
    assert invoke("build-marts", "--data", build.write_tables(tmp_path, **tables)) == 0
    marts = publish.read_marts(spark, workspace.marts)
    invalid_columns = {
        "user_dimension": {
            "user_segment": F.lit("Whale"),
            "user_tier": F.lit("Kraken"),
        },
        "cohort_retention": {"active_users": F.lit(2)},
    }
    for name, columns in invalid_columns.items():
        publish.publish_mart(name, marts[name].withColumns(columns), workspace.marts)

    for check, findings_name, expected_text in [
        ("check_accepted_values", "accepted_values", "Kraken"),
        ("check_retention", "retention_cells", '"active_users":2'),
        ("check_whale_threshold", "whale_threshold", '"user_address":"a"'),
    ]:
        invoke("query", check)
        assert set(
            tuples(workspace.table(f"reports/{check}").read(), "suite_passed")
        ) == {(False,)}
        ((record,),) = tuples(
            workspace.table(f"reports/{findings_name}_findings").read(), "record"
        )
        assert expected_text in record


def test_recovered_extract_can_be_processed(workspace, invoke, tmp_path):
    header = "hash,blockNumber,timeStamp,from,to,value,gasPrice,gasUsed,nonce"
    (tmp_path / "raw.csv").write_text(
        f'{header}\na,1,1,x,,1,1,1,7\n\nb,2,1,x\nc,"3\na,9'
    )
    assert invoke("recover-transactions", tmp_path / "raw.csv") == 0
    assert invoke("process-transactions") == 0
    processed_df = extracts.TRANSACTIONS.read(
        workspace.processed_transactions, workspace
    )
    assert tuples(processed_df, "tx_hash", "block_number") == [("a", 1), ("b", 2)]


def test_settings_apply_to_marts_and_model_checks(spark, workspace, invoke, tmp_path):
    data_dir = build.write_tables(
        tmp_path, bridge_deposits=[build.deposit("a", eth=5)], wallet_txs=[]
    )
    assert invoke("build-marts", "--data", data_dir, "--whale-eth", 4) == 0
    dimension_df = publish.read_marts(spark, workspace.marts)["user_dimension"]
    assert tuples(dimension_df, "user_segment") == [("Whale",)]
    assert invoke("check-models", "--data", data_dir, "--whale-eth", 4) == 0
    build.write_tables(
        tmp_path, bridge_deposits=[build.deposit("a", message_hash=None)]
    )
    assert (
        invoke("check-models", "--data", data_dir, "--whale-eth", 4) == cli.CHECK_FAILED
    )


def test_marts_are_queryable_via_catalog_sql_and_jdbc(spark, invoke, tmp_path, capsys):
    for wallet in "ab":
        data_dir = build.write_tables(
            tmp_path, bridge_deposits=[build.deposit(wallet)], wallet_txs=[]
        )
        assert invoke("build-marts", "--data", data_dir, "--database", "shared") == 0
    dimension_df = spark.table("shared.user_dimension")
    assert tuples(dimension_df, "user_address") == [("a",), ("b",)]

    statement = (
        "SELECT count(*) || ' wallets' FROM user_cohorts NATURAL JOIN user_dimension"
    )
    assert invoke("sql", statement, "--data", data_dir) == 0
    assert "2 wallets" in capsys.readouterr().out

    database = Database.configured_or_embedded(spark)
    jdbc_conf = {
        f"{CONF_PREFIX}url": database.url,
        f"{CONF_PREFIX}decimal_digits": "31",
    }
    with session_conf(spark, jdbc_conf):
        assert invoke("export-jdbc", "--marts") == 0
    assert tuples(database.read(spark, "user_dimension", "user_address")) == tuples(
        dimension_df
    )


def test_incremental_loads_populate_warehouse(workspace, invoke, tmp_path):
    raw_tables = {"raw_txs": [build.raw_transaction()], "raw_logs": [build.raw_log()]}
    data_dir = build.write_tables(tmp_path, **raw_tables)
    export_path = tmp_path / "delivered.csv"
    export_path.write_text(f"{build.EXPORT_HEADER}\n{build.export_line(1)}\n")
    assert invoke("merge-deposits", f"{data_dir}/raw_logs.parquet") == 0
    assert invoke("merge-transactions", f"{data_dir}/raw_txs.parquet") == 0
    assert invoke("append", export_path) == 0
    assert invoke("refresh-monthly", "2025-01-01") == 0
    assert invoke("superseded") == invoke("lookup", build.address(1)) == 0
    assert workspace.table("reports/wallet_lookup").read().count() == 3
    assert workspace.deposits.read().count() == 1
    assert tuples(workspace.monthly_activity.read(), "transaction_count") == [(2,)]


def test_query_applies_cli_options(workspace, invoke, tmp_path):
    data_dir = build.write_tables(
        tmp_path, bridge_deposits=[build.deposit("a", block_number=100_001)]
    )
    assert (
        invoke("query", "block_range_chunks", "--data", data_dir, "--span", "1-100001")
        == 0
    )
    chunks_df = workspace.table("reports/block_range_chunks").read()
    assert tuples(chunks_df) == [
        (1, 1, 100_000, 0, 0, False),
        (2, 100_001, 100_001, 1, 1, False),
    ]

    date_args = "--start-date", "2025-01-26", "--end-date", "2025-01-29"
    assert invoke("query", "block_range_chunks", "--data", data_dir, *date_args) == 0
    chunks_df = workspace.table("reports/block_range_chunks").read()
    assert tuples(chunks_df, "from_block", "to_block") == [(21_242_400, 21_264_000)]
