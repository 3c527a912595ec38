"""Payment graph analyses: ownership clusters, PageRank, reachability and funding sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.kinds import is_payment
from bridgelens.functions.labels import WHALE, first_matching_label
from bridgelens.operators import graphs
from bridgelens.operators.lineage import materialize, materialize_counted
from bridgelens.operators.rows import first_per_key
from bridgelens.operators.skew import detect_hot_keys, salted_join


def _build_edges(df: DataFrame) -> DataFrame:
    without_self_loops = df.filter(F.col("from_address") != F.col("to_address"))
    return without_self_loops.select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst")
    )


def _select_sender_nodes(df: DataFrame) -> DataFrame:
    return df.select(F.col("from_address").alias("node"))


def find_owner_clusters(deposits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Cluster wallets that are connected by payments or by deposits made for one another.

    Only senders count as wallets. Receive-only addresses, such as exchange deposit addresses, do
    not connect wallets. The cluster ID is the lowest address in the cluster.
    """
    wallets = materialize(
        _select_sender_nodes(deposits)
        .union(_select_sender_nodes(transactions))
        .distinct()
    )
    transfers = _build_edges(deposits).union(
        _build_edges(transactions.filter(is_payment()))
    )
    recipients = wallets.toDF("dst")
    hot_recipients = detect_hot_keys(transfers, ["dst"])
    edges = salted_join(
        transfers.distinct(), recipients, ["dst"], ["src"], "left_semi", hot_recipients
    )

    members, member_count = materialize_counted(graphs.connected_components(edges))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    hot_components = detect_hot_keys(members, ["component"], member_count)
    clustered_wallets = salted_join(
        members, clusters, ["component"], ["node"], hot=hot_components
    )
    return wallets.join(clustered_wallets, "node", "left").select(
        F.col("node").alias("user_address"),
        F.coalesce("first", "node").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def compute_address_pagerank(
    transactions: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for all addresses, with edges weighted by transaction count."""
    edges = (
        _build_edges(transactions)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    return graphs.page_rank(edges, iterations).toDF("address", "score", "senders")


def find_reachable_from_whales(
    bridgers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find every address reachable from a whale through payments, ignoring their time order."""
    whales = (
        bridgers.filter(F.col("user_segment") == WHALE)
        .select("user_address")
        .toDF("node")
    )
    reachable = graphs.find_nearest_sources(
        _build_edges(transactions.filter(is_payment())), whales
    )
    return reachable.toDF("address", "hops", "nearest_whale")


def get_first_funders(transactions: DataFrame) -> DataFrame:
    """Return each `address` that received a payment, with its earliest `funder`."""
    order_cols = ["block_time", "tx_hash"]
    payments = transactions.filter(is_payment()).select(
        F.col("to_address").alias("address"),
        F.col("from_address").alias("funder"),
        *order_cols
    )
    return first_per_key(payments, ["address"], order_cols).select("address", "funder")


def trace_funding_sources(deposits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Trace each funded address that never deposited back through its first funders.

    Each path ends at a depositor, at an address that was never paid (unfunded), or in a cycle.
    """
    depositors = deposits.select(F.col("from_address").alias("address")).distinct()
    funded, funded_count = materialize_counted(
        get_first_funders(transactions).join(depositors, "address", "left_anti")
    )
    roots = graphs.find_roots(funded.toDF("node", "parent"))
    roots = roots.toDF("address", "root_address", "hops")

    depositor_flags = depositors.toDF("root_address").withColumn(
        "deposited", F.lit(True)
    )
    hot_roots = detect_hot_keys(roots, ["root_address"], funded_count)
    root_kind_rules = [
        (F.col("root_address").isNull(), "loop"),
        (F.col("deposited"), "depositor"),
    ]
    return (
        salted_join(
            roots, depositor_flags, ["root_address"], ["address"], "left", hot_roots
        )
        .join(funded, "address")
        .withColumn("root_kind", first_matching_label(root_kind_rules, "unfunded"))
        .select("address", "funder", "root_address", "hops", "root_kind")
    )
