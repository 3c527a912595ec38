"""Check that the ML models outperform simple baselines on held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bridgelens.definitions import load_sql_definition
from bridgelens.functions.labels import bucket_labels
from bridgelens.learning import bots, buckets, churn, personas, queries, recommendations
from bridgelens.learning.queries import TRAINING_CUTOFF
from bridgelens.settings import DEFAULTS
from bridgelens.sources.dataset import Dataset
from tests.builders import (
    utc_timestamp,
    contract_call,
    deposit,
    create_df,
    payment,
    transaction,
    write_tables,
)
from tests.support import query, collect_records, shuffle_volume, tuples

BEFORE_CUTOFF_FILTER = f"block_time < '{TRAINING_CUTOFF}'"


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def roc_auc(scores, labels) -> float:
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_churn_model_matches_recency_baseline_auc_and_is_calibrated(spark, folder):
    wallets, churned, probabilities = zip(
        *tuples(queries.churn_prediction(spark, folder)), strict=True
    )
    last_tx_sql = f"SELECT from_address, epoch(max(block_time)) FROM wallet_txs WHERE {BEFORE_CUTOFF_FILTER} GROUP BY 1"
    last_tx_times = dict(query(folder, last_tx_sql))
    baseline_auc = roc_auc(
        [-last_tx_times.get(wallet, 0) for wallet in wallets], churned
    )
    assert roc_auc(probabilities, churned) >= baseline_auc - 0.03
    assert np.mean(probabilities) == pytest.approx(np.mean(churned), abs=0.1)


def test_churn_probabilities_ignore_rows_after_cutoff(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)

    def predict_probabilities(deposits_df, transactions_df) -> dict:
        predictions_df = churn.predict_churn(
            deposits_df, transactions_df, TRAINING_CUTOFF
        )
        return dict(tuples(predictions_df, "user_address", "churn_probability"))

    expected = predict_probabilities(
        dataset.deposits.filter(BEFORE_CUTOFF_FILTER),
        dataset.transactions.filter(BEFORE_CUTOFF_FILTER),
    )
    assert predict_probabilities(
        dataset.deposits, dataset.transactions
    ) == pytest.approx(expected)


def test_churn_falls_back_to_inactivity_without_training_history(spark):
    deposits_df = create_df(
        spark, "bridge_deposits", [deposit(wallet, "2025-10-01") for wallet in "ab"]
    )
    transactions_df = create_df(spark, "wallet_txs", [transaction("a", "2025-10-30")])
    active, inactive = tuples(
        churn.predict_churn(deposits_df, transactions_df, TRAINING_CUTOFF)
    )
    assert 0 < active[2] < inactive[2] < 1


def test_persona_clusters_are_compact_with_correct_centroid_distances(spark, folder):
    bucket_counts = defaultdict(Counter)
    for _, wallet, *_, bucket in query(
        folder, load_sql_definition("categorize_functions")
    ):
        bucket_counts[wallet][bucket] += 1
    persona_rows = tuples(queries.wallet_personas(spark, folder))
    wallets, tx_counts, assignments, distances = zip(*persona_rows, strict=True)
    assert set(wallets) == {
        wallet for wallet, counts in bucket_counts.items() if counts.total() >= 10
    }

    count_vectors = [
        [bucket_counts[wallet][bucket] for bucket in bucket_labels(DEFAULTS)]
        for wallet in wallets
    ]
    profiles, assignments = np.array(count_vectors) / np.array(tx_counts)[
        :, None
    ], np.array(assignments)
    centroids = np.array(
        [profiles[assignments == persona].mean(axis=0) for persona in range(6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(wallets)), assignments], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == assignments) >= 0.95
    assert (
        np.square(distances).sum()
        <= np.square(profiles - profiles.mean(axis=0)).sum() / 2
    )


def test_identical_profiles_share_a_persona(spark):
    tx_rows = map(transaction, "a" * 10 + "b" * 20 + "c" * 9)
    result = personas.find_personas(create_df(spark, "wallet_txs", tx_rows))
    assert tuples(result.wallets) == [("a", 10, 0, 0.0), ("b", 20, 0, 0.0)]
    assert tuples(result.centres, "wallets", "Unknown", "NFT") == [(2, 1.0, 0.0)]


def test_bucket_classifier_outperforms_majority_class_baseline(spark, folder):
    predictions = tuples(queries.infer_buckets(spark, folder))
    labeled = [
        (actual, predicted)
        for _, actual, predicted, _ in predictions
        if actual != "Unknown"
    ]
    correct_count = sum(actual == predicted for actual, predicted in labeled)
    majority_count = max(Counter(actual for actual, _ in labeled).values())
    assert (correct_count - majority_count) / len(labeled) >= 0.2
    assert all(0 < confidence <= 1 for *_, confidence in predictions)


def test_bucket_predictions_ignore_label_leaking_columns(spark, awkward_dir):
    transactions_df = Dataset(spark, awkward_dir).transactions
    masked_df = transactions_df.withColumns(
        {
            "function_name": F.expr(f"if({BEFORE_CUTOFF_FILTER}, function_name, NULL)"),
            "to_address": F.expr(
                f"if({BEFORE_CUTOFF_FILTER}, to_address, left(to_address, 2))"
            ),
            "method_id": F.expr(
                f"if({BEFORE_CUTOFF_FILTER}, method_id, left(method_id, 3))"
            ),
        }
    )
    predictions_df = buckets.predict_buckets(transactions_df, TRAINING_CUTOFF)
    masked_predictions_df = buckets.predict_buckets(masked_df, TRAINING_CUTOFF)
    assert tuples(predictions_df.drop("rule_bucket")) == tuples(
        masked_predictions_df.drop("rule_bucket")
    )


def test_bucket_predictions_are_null_without_labeled_training_data(spark):
    calls_df = create_df(
        spark,
        "wallet_txs",
        [contract_call("a", "b"), contract_call("a", "b", "2025-11-01", tx_hash="x")],
    )
    assert tuples(buckets.predict_buckets(calls_df, TRAINING_CUTOFF)) == [
        ("x", "Unknown", None, None)
    ]


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark, folder):
    train_contracts = defaultdict(set)
    holdout_contracts = defaultdict(set)
    recs_by_wallet = defaultdict(list)
    calls_sql = f"""SELECT from_address, to_address, {BEFORE_CUTOFF_FILTER} FROM wallet_txs
                WHERE to_address IS NOT NULL AND method_id <> '0x'"""
    for wallet, contract, is_before_cutoff in query(folder, calls_sql):
        (train_contracts if is_before_cutoff else holdout_contracts)[wallet].add(
            contract
        )
    for wallet, *recommendation in tuples(queries.recommend_contracts(spark, folder)):
        recs_by_wallet[wallet].append(recommendation)
    user_counts = Counter(
        contract for used in train_contracts.values() for contract in used
    )
    popularity_ranking = sorted(
        user_counts, key=lambda contract: (-user_counts[contract], contract)
    )

    assert recs_by_wallet.keys() == train_contracts.keys()
    hits = baseline_hits = 0
    for wallet, used in train_contracts.items():
        ranks, recommended, scores = zip(*recs_by_wallet[wallet], strict=True)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(recommended) & user_counts.keys() - used) == 10
        popular = [contract for contract in popularity_ranking if contract not in used][
            :10
        ]
        hits += not holdout_contracts[wallet].isdisjoint(recommended)
        baseline_hits += not holdout_contracts[wallet].isdisjoint(popular)
    assert hits > baseline_hits


def test_recommends_unused_contracts_up_to_limit_for_every_wallet(spark):
    calls = [contract_call("bot", f"c{i}") for i in range(1500)]
    calls += [
        contract_call("loner", "own"),
        contract_call("late", "new", "2025-11-01"),
        contract_call("creator", None),
    ]
    recommendations_df = recommendations.recommend(
        create_df(spark, "wallet_txs", calls), TRAINING_CUTOFF, count=2
    )
    assert [row[:3] for row in tuples(recommendations_df)] == [
        ("bot", 1, "own"),
        ("loner", 1, "c0"),
        ("loner", 2, "c1"),
    ]


def test_scripted_and_sybil_wallets_are_flagged_and_excluded_from_retention(
    spark, tmp_path
):
    rng = Random(0)
    start = utc_timestamp("2025-03-01 09:00")
    organic_wallets = [f"person{n}" for n in range(20)]
    sybil_wallets = [f"farm{n}" for n in range(6)]

    def random_daytime_timestamp():
        return start + timedelta(days=rng.randrange(25), seconds=rng.randrange(30_000))

    tx_rows = [
        contract_call(wallet, f"c{rng.randrange(40)}", random_daytime_timestamp())
        for wallet in organic_wallets * 15
    ]
    tx_rows += [payment("person0", "person1"), transaction("once")]
    tx_rows += [
        contract_call("clock", "c1", start + timedelta(days=day)) for day in range(20)
    ]
    tx_rows += [contract_call("burst", f"c{i}", start) for i in range(20)]
    tx_rows += [payment(*edge) for edge in pairwise(sybil_wallets)]
    tx_rows += [
        contract_call(wallet, f"c{i}", random_daytime_timestamp())
        for wallet in sybil_wallets
        for i in range(8)
    ]
    deposit_rows = map(deposit, [*organic_wallets, "clock", "farm0", "idle"])
    data_dir = write_tables(tmp_path, wallet_txs=tx_rows, bridge_deposits=deposit_rows)

    scores = {
        row["user_address"]: row
        for row in collect_records(queries.bot_scores(spark, data_dir))
    }
    assert {wallet for wallet, row in scores.items() if row["is_bot"]} == {
        "clock",
        "burst",
        *sybil_wallets,
    }
    assert (
        scores["farm5"]["bot_score"]
        > scores["farm0"]["bot_score"]
        >= bots.BOT_THRESHOLD
    )
    assert scores["once"]["bot_score"] == 0
    retention_df = queries.organic_retention(spark, data_dir)
    assert tuples(retention_df, "cohort_size", "active_users") == [(21, 20)]


def test_bot_scores_ignore_unrelated_wallets_and_do_not_flag_single_contract_user(
    spark,
):
    rng = Random(0)
    start = utc_timestamp("2025-01-01 09:00")

    def random_daytime_timestamp():
        return start + timedelta(days=rng.randrange(365), seconds=rng.randrange(30_000))

    tx_rows = [
        contract_call("loyal", "favourite", random_daytime_timestamp())
        for _ in range(65)
    ]
    for wallet in range(240):
        contracts = [f"own{wallet}", *(f"farm{wallet // 3}-{i}" for i in range(8))]
        tx_rows += [
            contract_call(f"farm{wallet}", contract, random_daytime_timestamp())
            for contract in contracts
        ]
    transactions_df = create_df(spark, "wallet_txs", tx_rows)
    deposits_df = create_df(spark, "bridge_deposits", [])
    address_columns = {
        "from_address": F.hex(F.col("id") % 12_000),
        "to_address": F.hex(F.hash("id")),
    }
    unrelated_df = (
        spark.range(120_000)
        .crossJoin(transactions_df.limit(1))
        .withColumns(address_columns)
        .drop("id")
    )

    baseline_scores = tuples(
        bots.score_wallets(deposits_df, transactions_df),
        "user_address",
        "bot_score",
        "is_bot",
    )
    assert [address for address, _, is_bot in baseline_scores if not is_bot] == [
        "loyal"
    ]
    combined_scores_df = bots.score_wallets(
        deposits_df, transactions_df.union(unrelated_df)
    ).filter("user_address >= 'f'")
    assert (
        tuples(combined_scores_df, "user_address", "bot_score", "is_bot")
        == baseline_scores
    )


def test_similar_sender_addresses_do_not_collide(spark):
    # Synthetic addresses: one well-formed, plus strings that resemble it or its raw bytes.
    canonical = "0x" + "6a" * 20
    addresses = [
        canonical,
        canonical.upper(),
        "0x" + "6A" * 20,
        f"{canonical}\n",
        canonical[:-2],
        "j" * 20,
        "",
    ]
    rng = Random(0)
    start = utc_timestamp("2025-03-01")
    minutes = [60 * hour + rng.randrange(60) for hour in range(16) for _ in range(4)]
    tx_rows = [
        contract_call(address, address, start + timedelta(minutes=n))
        for address in addresses
        for n in minutes
    ]
    deposits_df = create_df(spark, "bridge_deposits", [])
    scores_df = bots.score_wallets(deposits_df, create_df(spark, "wallet_txs", tx_rows))
    actual = tuples(scores_df, "user_address", "tx_count", "timing_score", "call_score")
    assert actual == [(address, 64, 0.25, 0.3) for address in sorted(addresses)]


@pytest.mark.parametrize("job", [queries.bot_scores, queries.organic_retention])
def test_scoring_wallets_shuffles_few_bytes_per_transaction(spark, tmp_path, job):
    # Use random synthetic addresses so they compress no better than real ones.
    rng = Random(0)
    start = utc_timestamp("2025-03-01")
    wallets, contracts = (
        [f"0x{rng.randbytes(20).hex()}" for _ in range(1000)] for _ in "ab"
    )
    timestamps = (
        start + timedelta(seconds=rng.randrange(10**7)) for _ in range(30_000)
    )
    tx_rows = [
        contract_call(rng.choice(wallets), rng.choice(contracts), timestamp)
        for timestamp in timestamps
    ]
    data_dir = write_tables(
        tmp_path, wallet_txs=tx_rows, bridge_deposits=map(deposit, wallets)
    )
    with shuffle_volume(spark) as shuffle_metrics:
        assert collect_records(job(spark, data_dir))
    assert 0 < shuffle_metrics["bytes"] < 200 * len(tx_rows)


def test_wallet_is_churned_if_inactive_for_three_months_from_cutoff(spark):
    deposit_rows = [
        deposit(wallet, "2025-10-01") for wallet in ("before", "first", "last", "after")
    ]
    deposit_rows += [
        deposit("too early", "2025-01-26"),
        deposit("too late", "2025-11-01"),
    ]
    tx_times = {
        "before": "2025-10-31 23:59:59",
        "first": "2025-11-01",
        "last": "2026-01-31 23:59:59",
        "after": "2026-02-01",
    }
    transactions_df = create_df(
        spark, "wallet_txs", [transaction(*row) for row in tx_times.items()]
    )
    deposits_df = create_df(spark, "bridge_deposits", deposit_rows)
    predictions_df = churn.predict_churn(deposits_df, transactions_df, TRAINING_CUTOFF)
    churned = dict(tuples(predictions_df, "user_address", "churned"))
    assert churned == {"before": True, "first": False, "last": False, "after": True}
