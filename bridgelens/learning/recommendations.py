"""Recommend contracts by their popularity within a wallet's community."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.dates import midnight
from bridgelens.graph.communities import UsageGraph
from bridgelens.graph.usage import get_contract_usage
from bridgelens.operators.lineage import materialize, materialize_counted
from bridgelens.operators.ordering import top_per_group, with_running_values
from bridgelens.operators.rows import union_all
from bridgelens.operators.skew import detect_hot_keys, salted_join

_GLOBAL_AUDIENCE = "everyone"
_RANKS_PER_ROW = 1_000
# Counts in small communities are noisy, so smooth each community with this many average wallets.
_AVERAGE_WALLETS = 100


def recommend(transactions: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Recommend `count` contracts to each wallet that it had not called before `cutoff`.

    Contracts are ranked by user count in the wallet's community. For a wallet that has used n
    contracts, the best unused ones are in the top n + `count` of the community and global rankings.
    Limiting candidates to those is lossless and keeps the work linear in the number of usage rows.
    """
    graph = UsageGraph(
        get_contract_usage(transactions.filter(F.col("block_time") < midnight(cutoff)))
    )
    memberships = graph.settle()["wallet"].select(
        F.col("wallet").alias("node"),
        F.col("community").cast("string").alias("audience"),
    )
    memberships, wallet_count = materialize_counted(memberships)
    usage = graph.usage.withColumn("node", F.xxhash64("wallet"))
    usage = salted_join(
        usage, memberships, ["node"], ["contract"], hot=graph.hubs["wallet"]
    )
    audiences = F.explode(F.array("audience", F.lit(_GLOBAL_AUDIENCE))).alias(
        "audience"
    )
    usage = materialize(usage.select("wallet", "contract", audiences))

    candidate_ranks = materialize(_get_candidate_ranks(usage, count))
    join_keys = ["audience", "place"]
    candidates = salted_join(
        candidate_ranks,
        _rank_contracts_by_audience(usage, wallet_count),
        join_keys,
        ["wallet"],
    )
    unused_candidates = (
        union_all([candidates, graph.usage.withColumn("used", F.lit(True))])
        .groupBy("wallet", "contract")
        .agg(F.max("score").alias("score"), F.count("used").alias("used"))
        .filter(F.col("used") == 0)
    )
    recommendations = top_per_group(
        unused_candidates, ["wallet"], [F.desc("score"), "contract"], count, "rec_rank"
    )
    return recommendations.select(
        F.col("wallet").alias("user_address"),
        "rec_rank",
        F.col("contract").alias("contract_address"),
        "score",
    )


def _rank_contracts_by_audience(usage: DataFrame, wallet_count: int) -> DataFrame:
    """Compute contract `score` and rank (`place`) per `audience`. Global scores are a lower bound."""
    counts, row_count = materialize_counted(
        usage.groupBy("audience", "contract").count()
    )
    is_global = F.col("audience") == _GLOBAL_AUDIENCE
    global_counts = counts.filter(is_global).select(
        "contract", F.col("count").alias("users")
    )
    hot_contracts, hot_audiences = (
        detect_hot_keys(counts, [key], row_count) for key in ("contract", "audience")
    )
    pseudo_count = F.col("users") * (_AVERAGE_WALLETS / max(wallet_count, 1))
    score = F.when(is_global, 0).otherwise(F.col("count")) + pseudo_count
    scored_df = salted_join(
        counts, global_counts, ["contract"], ["audience"], hot=hot_contracts
    ).select("audience", "contract", score.alias("score"), F.lit(1).alias("one"))
    order_by = [F.desc("score"), "contract"]
    return with_running_values(
        scored_df, ["audience"], order_by, sums={"place": "one"}, hot=hot_audiences
    ).drop("one")


def _get_candidate_ranks(usage: DataFrame, count: int) -> DataFrame:
    """Generate enough ranks per wallet and audience to cover `count` unused contracts."""
    first_rank = F.col("first")
    last_rank = F.col("last")
    rank_range = F.sequence(
        first_rank, F.least(last_rank, first_rank + (_RANKS_PER_ROW - 1))
    )
    return (
        usage.groupBy("wallet", "audience")
        .agg((F.count("*") + count).alias("last"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), last_rank, F.lit(_RANKS_PER_ROW)))
        )
        .repartition("wallet", first_rank)
        .select("wallet", "audience", F.explode(rank_range).alias("place"))
    )
