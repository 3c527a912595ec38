"""Test that sketch estimates match exact results within their documented error bounds."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bridgelens.analysis import queries, sketches
from tests.support import query, tuples


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_wallets(spark, folder):
    exact = {
        (grain, start): (tx_count, wallet_count)
        for grain in ("day", "week", "month", "all")
        for period in ["millennium" if grain == "all" else grain]
        for start, tx_count, wallet_count in query(
            folder,
            f"""SELECT min(date_trunc('{grain.replace("all", "day")}', block_time))::DATE,
                    count(*), count(DISTINCT from_address)
                FROM wallet_txs GROUP BY date_trunc('{period}', block_time)""",
        )
    }
    estimated = tuples(queries.approx_active_wallets(spark, folder))
    assert len(estimated) == len(exact)
    for grain, start, tx_count, wallet_count in estimated:
        assert tx_count == exact[grain, start][0]
        assert wallet_count == pytest.approx(exact[grain, start][1], rel=0.05, abs=2)


def test_month_overlaps(spark, folder):
    senders_sql = "SELECT strftime(block_time, '%Y-%m'), list(from_address) FROM wallet_txs GROUP BY 1"
    wallets_by_month = {
        month: set(senders) for month, senders in query(folder, senders_sql)
    }
    estimated = tuples(queries.approx_month_overlap(spark, folder))
    assert [row[:2] for row in estimated] == list(
        combinations(sorted(wallets_by_month), 2)
    )
    for earlier_month, later_month, earlier_count, overlap in estimated:
        earlier_set = wallets_by_month[earlier_month]
        later_set = wallets_by_month[later_month]
        assert earlier_count == pytest.approx(len(earlier_set), rel=0.05, abs=2)
        assert overlap == pytest.approx(
            len(earlier_set & later_set),
            abs=max(2, 0.05 * len(earlier_set | later_set)),
        )


def test_quantiles(spark, folder):
    sources = {
        "deposit_eth": "value_eth AS x FROM bridge_deposits",
        "tx_value_eth": "value_eth AS x FROM wallet_txs WHERE value_eth > 0",
        "gas_price_gwei": "gas_price_gwei AS x FROM wallet_txs",
    }
    values_by_group = {
        (metric, month): sorted_values
        for metric, source in sources.items()
        for month, sorted_values in query(
            folder,
            f"""SELECT m, list(x::DOUBLE ORDER BY x)
                FROM (SELECT unnest([strftime(block_time, '%Y-%m'), 'All']) AS m, {source})
                WHERE x IS NOT NULL GROUP BY m""",
        )
    }
    estimated = tuples(queries.approx_amount_quantiles(spark, folder))
    assert len(estimated) == 4 * len(values_by_group)
    for metric, month, pct, count, value in estimated:
        sorted_values = values_by_group[metric, month]
        lower_bound = sorted_values[max(math.floor((pct / 100 - 0.005) * count), 1) - 1]
        upper_bound = sorted_values[
            min(math.ceil((pct / 100 + 0.005) * count), count) - 1
        ]
        assert count == len(sorted_values) and lower_bound * (
            1 - 1e-15
        ) <= value <= upper_bound * (1 + 1e-15)


def test_heavy_hitters(spark, folder):
    exact = query(
        folder,
        """SELECT m, side, address, count(*), any_value(n) FROM (
               SELECT strftime(block_time, '%Y-%m') AS m, count(*) OVER (PARTITION BY m) AS n,
                   unnest(['sender', 'recipient']) AS side,
                   unnest([from_address, to_address]) AS address
               FROM wallet_txs
           ) WHERE address IS NOT NULL GROUP BY ALL""",
    )
    estimated = {
        row[:3]: row[3:] for row in tuples(queries.heavy_hitters(spark, folder))
    }
    for *key, count, total in exact:
        if tuple(key) in estimated:
            assert count >= total / 200
            assert estimated.pop(tuple(key)) == (
                total,
                pytest.approx(count, abs=total / 200),
            )
        else:
            assert count < total / 100
    assert not estimated


def test_estimates_stay_within_error_bounds_beyond_sketch_capacity(spark):
    """Use two months of 200,000 rows each, with 1% sent by one bot and half of the other senders in both months."""
    row_index = F.col("id") % 200_000
    month = F.floor(F.col("id") / 200_000)
    sender = F.when(row_index % 100 == 0, "bot").otherwise(
        (row_index + month * 100_000).cast("string")
    )
    transactions = spark.range(400_000).select(
        F.timestamp_seconds(month * 40 * 86_400).alias("block_time"),
        sender.alias("from_address"),
        F.lit(None).cast("string").alias("to_address"),
    )
    active_wallets = sketches.estimate_active_wallets(
        sketches.build_daily_wallet_sketches(transactions)
    )
    assert active_wallets.filter(
        "grain = 'all'"
    ).first().approx_wallets == pytest.approx(297_001, rel=0.05)
    overlap = sketches.estimate_month_overlaps(transactions).first().approx_both
    assert overlap == pytest.approx(99_001, abs=0.05 * 297_001)
    heavy_hitters = tuples(
        sketches.find_heavy_hitters(transactions), "address", "approx_count"
    )
    assert heavy_hitters == [("bot", pytest.approx(2_000, abs=1_000))] * 2
