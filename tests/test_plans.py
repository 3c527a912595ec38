"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from bridgelens.catalog import QUERIES
from bridgelens.ingest.blocks import BlockRange
from bridgelens.ingest.logs import decode_logs
from bridgelens.ingest.wallets import get_wallets_in_range
from bridgelens.models import retention, users
from bridgelens.operators.lineage import materialize
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.pages import parse_transaction_pages
from tests.support import session_conf


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast joins disabled."""

    def explain(df) -> str:
        with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_retention_prunes_columns_and_shuffles_each_table_once(
    spark, sample_dir, plan_of
):
    dataset = Dataset(spark, sample_dir)
    plan = plan_of(
        retention.build_retention_matrix(
            users.build_bridgers(dataset.deposits), dataset.transactions
        )
    )
    assert get_plan_operators(plan).count("Exchange") == 3
    assert "ReadSchema: struct<block_time:timestamp,from_address:string>" in plan
    assert plan.count("GreaterThanOrEqual(block_time") == 2


def test_log_decoding_parses_json_once_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(decode_logs(Dataset(spark, sample_dir).table("raw_logs")).accepted)
    assert "Exchange" not in get_plan_operators(plan)
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("name", ["ingest_log_pages", "ingest_tx_pages"])
def test_page_ingestion_parses_json_once(spark, sample_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, sample_dir)).count("parseJson") == 1


def test_call_data_is_not_read_for_deduplication(spark, sample_dir, plan_of):
    assert "call_data" not in plan_of(QUERIES["dedup_transactions"](spark, sample_dir))


def test_active_wallets_are_counted_without_exploding_pages(spark, sample_dir, plan_of):
    parsed_pages = materialize(
        parse_transaction_pages(Dataset(spark, sample_dir).table("tx_pages"))
    )
    plan = plan_of(get_wallets_in_range(parsed_pages, BlockRange(0, 10**9)))
    assert "Generate" not in get_plan_operators(plan)
    assert (
        "ReadSchema: struct<wallet:string,records:array<struct<blockNumber:string>>>"
        in plan
    )


def test_top_contracts_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        QUERIES["top_contracts"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "block_by_date",
        "churn_history",
        "deposit_attribution",
        "milestone_impact",
        "rolling_active_wallets",
        "rule_change_impact",
        "wallet_transactions",
        "wallet_window_counts",
    ],
)
def test_range_and_as_of_queries_avoid_nested_loop_joins_and_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Python", " ".join(get_plan_operators(plan))
    )
