"""Graph analysis queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bridgelens.graph import communities, funding, usage
from bridgelens.models import users
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources.dataset import Dataset


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each wallet to a cluster of wallets connected by payments and deposits.

    A cluster often has a single owner, so the cluster count is a lower bound on distinct users.
    """
    dataset = Dataset(spark, data_dir)
    return funding.find_owner_clusters(dataset.deposits, dataset.transactions)


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's PageRank in the transaction graph.

    Unlike a transaction count, it is hard to inflate with a single high-volume sender.
    """
    return funding.compute_address_pagerank(Dataset(spark, data_dir).transactions)


def whale_fund_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each address's distance from the nearest whale, in payment hops.

    Shows whether large deposits circulate or remain idle.
    """
    dataset = Dataset(spark, data_dir)
    return funding.find_reachable_from_whales(
        users.build_bridgers(dataset.deposits, settings), dataset.transactions
    )


def funding_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the original funding source of each address that never bridged.

    A depositor that funds many such addresses is a distributor or a wallet farm.
    """
    dataset = Dataset(spark, data_dir)
    return funding.trace_funding_sources(dataset.deposits, dataset.transactions)


def contract_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's top five related contracts, ranked by shared wallets.

    Contracts that are used together belong to one application or compete for the same users.
    """
    return usage.compute_contract_affinities(Dataset(spark, data_dir).transactions)


def similar_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallet pairs whose contract sets have a Jaccard similarity of at least 80%.

    Such overlap is rare between independent users but typical of wallets running the same script.
    """
    pairs = usage.find_similar_wallets(Dataset(spark, data_dir).transactions).pairs()
    return pairs.toDF("wallet_a", "wallet_b", "shared_contracts", "jaccard")


def wallet_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar wallets into families, omitting wallets with no match.

    Unlike the pairwise output, this has one row per wallet regardless of a wallet farm's size.
    """
    return usage.families(Dataset(spark, data_dir).transactions)


def wallet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each wallet and contract to the community where its calls are concentrated.

    Communities segment the chain's users without requiring labels.
    """
    return communities.find_communities(Dataset(spark, data_dir).transactions)
