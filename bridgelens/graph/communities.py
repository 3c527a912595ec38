"""Community detection on the bipartite graph of wallets and the contracts they call.

The iterations use 64-bit hashes of the addresses, which are several times cheaper to shuffle.
At worst, a hash collision assigns two addresses to the same community.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.graph.usage import get_contract_usage
from bridgelens.operators.lineage import (
    materialize,
    materialize_counted,
    materialize_measured,
)
from bridgelens.operators.rows import last_per_key, union_all
from bridgelens.operators.skew import detect_hot_keys, salted_join

_MIN_GAIN = 0.005
_OPPOSITE_NODE_TYPE = {"wallet": "contract", "contract": "wallet"}


def find_communities(transactions: DataFrame, min_gain: float = _MIN_GAIN) -> DataFrame:
    """Group wallets and contracts into communities with more internal edges than random ones.

    Contracts and wallets are alternately assigned to the community that most increases bipartite
    modularity (Barber, 2007). One node type is updated while the other is held fixed, so the
    updates are independent. Iteration stops when a pass over both gains less than `min_gain`.

    Returns one row per `address` and `node_kind`, with its degree (`links`) and community size.
    The community ID is the address of its most representative contract.
    """
    graph = UsageGraph(get_contract_usage(transactions))
    return graph.describe(graph.settle(min_gain))


class UsageGraph:
    """Materialized wallet-contract edges, each with the degrees of both endpoints."""

    def __init__(self, usage: DataFrame):
        self.usage, edge_count = materialize_counted(usage)
        self.size = max(edge_count, 1)
        hashed_edges = edges = self.usage.select(
            *(
                F.xxhash64(node_type).alias(node_type)
                for node_type in _OPPOSITE_NODE_TYPE
            )
        )
        self.hubs = {
            node_type: detect_hot_keys(hashed_edges, [node_type], self.size)
            for node_type in _OPPOSITE_NODE_TYPE
        }
        for node_type, opposite_type in _OPPOSITE_NODE_TYPE.items():
            degrees = hashed_edges.groupBy(node_type).agg(
                F.count("*").alias(f"{node_type}_degree")
            )
            edges = salted_join(
                edges, degrees, [node_type], [opposite_type], hot=self.hubs[node_type]
            )
        self.links = materialize(edges)

    def settle(self, min_gain: float = _MIN_GAIN) -> dict[str, DataFrame]:
        """Iterate to convergence and return each hashed node's `community`, keyed by node type."""
        wallets, previous_modularity = self.seeds(), 0.0
        while True:
            contracts, _ = self.move("contract", wallets)
            wallets, modularity = self.move("wallet", contracts)
            if modularity - previous_modularity < min_gain:
                return {"wallet": wallets, "contract": contracts}
            previous_modularity = modularity

    def seeds(self) -> DataFrame:
        """Seed each wallet's community with one of its contracts, preferring mid-range degrees."""
        contract_degree = F.col("contract_degree")
        candidates = self.links.withColumnRenamed("contract", "community")
        candidates = candidates.withColumn(
            "fit", F.least(contract_degree, self.size / contract_degree)
        )
        return materialize(last_per_key(candidates, ["wallet"], ["fit", "community"]))

    def move(
        self, node_type: str, fixed_assignments: DataFrame
    ) -> tuple[DataFrame, float]:
        """Return the best community for each node of `node_type`, and the resulting modularity."""
        opposite_type = _OPPOSITE_NODE_TYPE[node_type]
        degree_col = f"{node_type}_degree"
        volumes = fixed_assignments.groupBy("community").agg(
            F.sum(f"{opposite_type}_degree").alias("volume")
        )
        fixed_with_volumes = self._by_community(
            fixed_assignments.select(opposite_type, "community"), volumes, opposite_type
        )
        expected_edges = F.col("volume") / self.size * F.col(degree_col)
        candidates = (
            salted_join(
                self.links,
                fixed_with_volumes,
                [opposite_type],
                [node_type],
                hot=self.hubs[opposite_type],
            )
            .groupBy(node_type, degree_col, "community", "volume")
            .agg((F.count("*") - expected_edges).alias("surplus"))
            .drop("volume")
        )
        best_candidates = last_per_key(
            candidates, [node_type], ["surplus", "community"]
        )
        assignments, metrics = materialize_measured(
            best_candidates, surplus=F.sum("surplus")
        )
        return assignments, (metrics["surplus"] or 0.0) / self.size

    def describe(self, assignments: dict[str, DataFrame]) -> DataFrame:
        """Map hashed nodes back to their addresses and add community IDs and sizes."""
        nodes = materialize(
            union_all(
                self.usage.groupBy(F.col(node_type).alias("address"))
                .agg(F.lit(node_type).alias("node_kind"), F.count("*").alias("links"))
                .withColumn(node_type, F.xxhash64("address"))
                .join(communities.select(node_type, "community", "surplus"), node_type)
                .drop(node_type)
                for node_type, communities in assignments.items()
            )
        )
        is_contract = F.col("node_kind") == "contract"
        summaries = nodes.groupBy("community").agg(
            F.max(F.struct(is_contract, "surplus", "address"))["address"].alias(
                "community_id"
            ),
            F.count_if(~is_contract).alias("community_wallets"),
            F.count_if(is_contract).alias("community_contracts"),
        )
        return self._by_community(nodes, summaries, "address").drop(
            "community", "surplus"
        )

    def _by_community(
        self, nodes: DataFrame, summaries: DataFrame, node_col: str
    ) -> DataFrame:
        hot_communities = detect_hot_keys(nodes, ["community"], self.size)
        return salted_join(
            nodes, summaries, ["community"], [node_col], hot=hot_communities
        )
