"""Contract usage analyses: contract affinity and wallet similarity."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.addresses import pack_address, unpack_address
from bridgelens.functions.kinds import is_call
from bridgelens.operators import overlap, similarity
from bridgelens.operators.lineage import HEX_CODEC, materialize, materialize_counted
from bridgelens.operators.ordering import with_position
from bridgelens.operators.skew import detect_hot_keys, is_hot, salted_join
from bridgelens.session import get_shuffle_partitions

_TRANSACTIONS_PER_TASK = 250_000


def get_contract_usage(transactions: DataFrame) -> DataFrame:
    """Return the distinct (`wallet`, `contract`) pairs with at least one call."""
    calls = transactions.filter(is_call()).select("from_address", "to_address")
    return calls.toDF("wallet", "contract").distinct()


def materialize_call_counts(transactions: DataFrame) -> DataFrame:
    """Materialize the `get_contract_usage` pairs with their counts of `calls` and active `days`.

    Rows are partitioned and sorted by wallet, so downstream per-wallet aggregations shuffle one
    row per wallet. Only hot wallets remain spread across partitions.
    """

    def count_calls(df: DataFrame) -> DataFrame:
        daily_counts = df.groupBy("wallet", "contract", "day").count()
        return daily_counts.groupBy("wallet", "contract").agg(
            F.sum("count"), F.count("*")
        )

    calls = transactions.filter(is_call())
    is_hot_wallet = is_hot(["from_address"], detect_hot_keys(calls, ["from_address"]))
    columns = (
        pack_address("from_address"),
        pack_address("to_address"),
        F.to_date("block_time"),
    )
    hot_calls, other_calls = (
        calls.filter(condition).select(*columns).toDF("wallet", "contract", "day")
        for condition in (is_hot_wallet, ~is_hot_wallet)
    )
    num_partitions = transactions.count() // _TRANSACTIONS_PER_TASK
    repartitioned = other_calls.repartition(
        max(num_partitions, get_shuffle_partitions(calls.sparkSession)), "wallet"
    )
    call_counts = (
        count_calls(repartitioned)
        .union(count_calls(hot_calls))
        .toDF("wallet", "contract", "calls", "days")
    )
    addresses = {name: unpack_address(name) for name in ("wallet", "contract")}
    return materialize(
        call_counts.sortWithinPartitions("wallet").withColumns(addresses),
        codec=HEX_CODEC,
    )


@dataclass(frozen=True)
class Catalogue:
    """Contract usage with 1-based integer contract IDs, which make pairwise operations cheap.

    Attributes:
        contracts: the ID (`number`), address (`contract`) and user count (`users`).
        usage: `wallet` and contract `number`.
    """

    contracts: DataFrame
    usage: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame) -> "Catalogue":
        """Build a catalogue, assigning IDs to the called contracts in address order."""
        usage, row_count = materialize_counted(get_contract_usage(transactions))
        user_counts = usage.groupBy("contract").agg(F.count("*").alias("users"))
        ranked = with_position(user_counts, [], ["contract"]).withColumnRenamed(
            "position", "number"
        )
        contracts = materialize(ranked.select("number", "contract", "users"))
        hot_contracts = detect_hot_keys(usage, ["contract"], row_count)
        usage_with_ids = salted_join(
            usage, contracts, ["contract"], ["wallet"], hot=hot_contracts
        )
        return cls(contracts, materialize(usage_with_ids.select("wallet", "number")))

    def related(self, top_n: int) -> DataFrame:
        """For each contract ID `a`, return the `top_n` other contracts `b` by shared users.

        Also returns `shared`, `rank`, `contract_a`, `users_a`, `contract_b` and `users_b`.
        """
        top_overlaps = overlap.find_top_overlaps(
            self.usage.toDF("member", "owner"), top_n
        )
        top_overlaps, row_count = materialize_counted(top_overlaps)
        contracts_a, contracts_b = (
            self.contracts.toDF(side, f"contract_{side}", f"users_{side}")
            for side in "ab"
        )
        hot_contracts = detect_hot_keys(top_overlaps, ["b"], row_count)
        return salted_join(
            top_overlaps, contracts_b, ["b"], ["a"], hot=hot_contracts
        ).join(contracts_a, "a")


def compute_contract_affinities(transactions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each contract's `top_n` related contracts by shared users, with Jaccard similarity."""
    shared_count = F.col("shared")
    related = Catalogue.of(transactions).related(top_n)
    return related.select(
        F.col("contract_a").alias("contract_address"),
        F.col("rank").alias("affinity_rank"),
        F.col("contract_b").alias("related_address"),
        shared_count.alias("shared_wallets"),
        (shared_count / (F.col("users_a") + F.col("users_b") - shared_count)).alias(
            "jaccard"
        ),
    )


def find_similar_wallets(
    transactions: DataFrame,
    min_contracts: int = 8,
    threshold: Fraction = Fraction(4, 5),
    usage: DataFrame | None = None,
) -> similarity.SimilarSets:
    """Compare wallets with at least `min_contracts` contracts by Jaccard similarity.

    Args:
        usage: the precomputed result of `materialize_call_counts`, if available.
    """
    usage = materialize_call_counts(transactions) if usage is None else usage
    memberships = usage.select("wallet", "contract").toDF("owner", "member")
    return similarity.SimilarSets(memberships, min_contracts, threshold)


def families(transactions: DataFrame, usage: DataFrame | None = None) -> DataFrame:
    """Group transitively similar wallets into families, omitting wallets with no match."""
    wallet_families = find_similar_wallets(transactions, usage=usage).families()
    return wallet_families.toDF(
        "user_address", "family_id", "family_size", "contract_count"
    )
