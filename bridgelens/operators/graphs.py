"""Iterative graph algorithms on edge tables with `src` and `dst` columns.

Each iteration runs a few joins and aggregations and materializes the result in the shared
checkpoint directory. Convergence metrics are collected during that write.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.operators.lineage import (
    discard,
    materialize,
    materialize_counted,
    materialize_measured,
)
from bridgelens.operators.rows import first_per_key, union_all
from bridgelens.operators.skew import (
    detect_hot_keys,
    salted_join,
    replicate_per_salt,
    with_salt,
)
from bridgelens.session import get_shuffle_partitions

_LINKS_PER_TASK = 50_000
_MAX_BROADCAST_NODES = 50_000
_MAX_UNMERGED_STEPS = 16


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("src", "dst"), ("dst", "src")]
    edge_structs = (
        F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))
        for src, dst in directions
    )
    return edges.select(F.inline(F.array(*edge_structs)))


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Normalize edges so that `src` < `dst`, dropping self-loops."""
    endpoints = F.least(src_col, dst_col).alias("src"), F.greatest(
        src_col, dst_col
    ).alias("dst")
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints)


def _with_join_hint(labels: DataFrame, node_count: int) -> DataFrame:
    """Add a broadcast hint if the node count is small enough.

    Spark's own estimate uses total file size, which overstates a few rows spread over many files.
    """
    return F.broadcast(labels) if node_count <= _MAX_BROADCAST_NODES else labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration rehashes the nodes
    and merges each into the lowest-hashed of itself and its neighbours. The graph shrinks by a
    constant factor each time, so a long chain takes O(log n) iterations of decreasing cost.

    On alternate iterations, a leaf merges into its only neighbour regardless of hash, so a hub
    absorbs all its leaves at once. Doing this every time would make an isolated pair swap forever.

    Most iterations process a small residual graph, where shuffle overhead dominates. These shuffle
    only once: labels are broadcast, and duplicate edges are kept since they do not affect labels.
    """
    edges, edge_count = materialize_counted(_to_undirected_edges(edges, "src", "dst"))
    mappings = []
    for seed in count():
        hashed_endpoints = (
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("lot"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("src", "dst")
        )
        symmetric_edges = _symmetrize_edges(edges)
        representative = F.min(F.least(*hashed_endpoints))["node"]
        if seed % 2 == 0:
            representative = F.when(
                F.min("dst") == F.max("dst"), F.min("dst")
            ).otherwise(representative)
        mapping = symmetric_edges.groupBy(F.col("src").alias("node")).agg(
            representative.alias("component")
        )
        mapping, node_count = materialize_counted(mapping)
        mappings.append((mapping, node_count))

        hot_keys = detect_hot_keys(symmetric_edges, ["src"], edge_count)
        lookup_df = _with_join_hint(mapping, node_count)
        remapped_edges = salted_join(
            edges, lookup_df.toDF("src", "new_src"), ["src"], ["dst"], hot=hot_keys
        )
        remapped_edges = salted_join(
            remapped_edges,
            lookup_df.toDF("dst", "new_dst"),
            ["dst"],
            ["src"],
            hot=hot_keys,
        )
        remapped_edges = _to_undirected_edges(remapped_edges, "new_src", "new_dst")
        if edge_count > _LINKS_PER_TASK:
            remapped_edges = remapped_edges.distinct()
        contracted_edges, edge_count = materialize_counted(remapped_edges)
        discard(edges)
        edges = contracted_edges
        if not edge_count:
            break

    labels, label_count = mappings.pop()
    for mapping, node_count in reversed(mappings):
        final_labels = _with_join_hint(labels, label_count).toDF("component", "later")
        hot_keys = detect_hot_keys(mapping, ["component"], node_count)
        label_count = node_count
        joined_df = salted_join(
            mapping, final_labels, ["component"], ["node"], "left", hot_keys
        )
        labels = joined_df.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each `node`'s `root` and its distance in `hops` by pointer jumping.

    `parents` must be materialized, with one `parent` per node. Each iteration doubles the lookahead
    distance. Once an iteration resolves no more nodes, the rest lead into cycles and get a null
    `root` and `hops`.
    """
    is_resolved = F.col("done")
    unresolved_df = parents.select("node", F.col("parent").alias("root")).withColumns(
        {"hops": F.lit(1).cast("bigint"), "done": F.lit(False)}
    )
    resolved_dfs, unresolved_count = [], None
    while True:
        ancestors = union_all([unresolved_df, *resolved_dfs]).toDF(
            "root", "next_root", "next_hops", "next_done"
        )
        hot_keys = detect_hot_keys(unresolved_df, ["root"], unresolved_count)
        state, metrics = materialize_measured(
            salted_join(
                unresolved_df, ancestors, ["root"], ["node"], "left", hot_keys
            ).select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
                F.coalesce("next_done", F.lit(True)).alias("done"),
            ),
            arrived=F.count_if(is_resolved),
            unsettled=F.count_if(~is_resolved),
        )
        resolved_dfs.append(state.filter(is_resolved))
        unresolved_df = state.filter(~is_resolved)
        unresolved_count = metrics["unsettled"]
        if not (metrics["arrived"] and unresolved_count):
            break
    roots = union_all([*resolved_dfs, unresolved_df.select("node")])
    return roots.select("node", "root", F.col("hops").cast("int"))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node`'s nearest `source` and its distance in `hops`.

    Ties go to the lowest source. A shortest path never backtracks, so if an edge has exactly one
    predecessor other than its own reverse, that predecessor is its parent. `find_roots` collapses
    these chains, whether one-way or two-way, so the search only steps between branching nodes.
    """
    sources = materialize(sources.select("node"))
    non_loop_edges = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    edges, edge_count = materialize_counted(non_loop_edges.distinct())
    chain_candidates = (
        edges.groupBy(F.col("dst").alias("node"))
        .agg(
            F.count("*").alias("ways_in"),
            F.array(F.min("src"), F.max("src")).alias("payers"),
        )
        .filter(F.col("ways_in") <= 2)
        .join(sources, "node", "left_anti")
        .select(F.col("node").alias("src"), "payers")
    )
    predecessors = F.array_except("payers", F.array("dst"))
    parent_edge = F.struct(
        F.get(predecessors, 0).alias("src"), F.col("src").alias("dst")
    )
    hot_keys = detect_hot_keys(edges, ["src"], edge_count)
    edge_parents = materialize(
        salted_join(edges, chain_candidates, ["src"], ["dst"], "left", hot_keys)
        .filter(~F.array_size(predecessors).eqNullSafe(0))
        .select(
            F.struct("src", "dst"), F.when(F.array_size(predecessors) == 1, parent_edge)
        )
        .toDF("node", "parent")
    )

    has_parent = F.col("parent").isNotNull()
    direct_edges = edge_parents.filter(~has_parent).select(
        "node.src", "node.dst", F.lit(1)
    )
    chain_roots = find_roots(edge_parents.filter(has_parent)).dropna()
    shortcut_edges = chain_roots.select("root.src", "node.dst", F.col("hops") + 1)
    return _shortest_paths(
        direct_edges.union(shortcut_edges).toDF("node", "dst", "length"), sources
    )


def _shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Relax edges (`node`, `dst`, `length`) from the frontier until no distance improves.

    Each iteration materializes only the frontier, the nodes that just improved. These results are
    merged periodically and once more at the end.
    """
    edges, active_count = materialize_counted(edges)
    hot_keys = detect_hot_keys(edges, ["node"], active_count)
    distance_cols = ["hops", "source"]
    distance_dfs = [sources.withColumns({"hops": F.lit(0), "source": F.col("node")})]
    while active_count:
        candidates = salted_join(
            edges, distance_dfs[-1], ["node"], ["dst"], hot=hot_keys
        )
        candidates = candidates.select("dst", F.col("hops") + F.col("length"), "source")
        if len(distance_dfs) > _MAX_UNMERGED_STEPS:
            distance_dfs = [
                materialize(
                    first_per_key(union_all(distance_dfs), ["node"], distance_cols)
                )
            ]
        visited_df = (
            union_all(distance_dfs)
            .select("node", F.struct(*distance_cols))
            .toDF("seen", "at")
        )
        not_improved = (F.col("node") == F.col("seen")) & (
            F.struct(*distance_cols) >= F.col("at")
        )
        best_candidates = first_per_key(
            candidates.toDF("node", *distance_cols), ["node"], distance_cols
        )
        frontier, active_count = materialize_counted(
            best_candidates.join(visited_df, not_improved, "left_anti")
        )
        distance_dfs.append(frontier)
    return first_per_key(union_all(distance_dfs), ["node"], distance_cols)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over distinct edges with a `weight` column.

    Dangling nodes (those without outgoing edges) distribute their score across all nodes. Scores
    sum to 1, so the dangling mass can be derived from the senders' scores alone. All iterations but
    the last therefore skip edges into dangling nodes, which are the majority in blockchain data.

    Returns `node`, `score` and `in_degree`.
    """
    edges, edge_count = materialize_counted(edges)
    nodes, counts = materialize_measured(
        _compute_node_stats(edges), nodes=F.count("*"), senders=F.count("sent")
    )
    node_count = max(counts["nodes"], 1)
    senders = nodes.select("node", "sent").dropna()

    hot_src_keys, hot_dst_keys = (
        detect_hot_keys(edges, [endpoint], edge_count) for endpoint in ("src", "dst")
    )
    transitions = salted_join(
        edges, senders.toDF("src", "sent"), ["src"], ["dst"], hot=hot_src_keys
    )
    transitions = transitions.select(
        "src", "dst", (F.col("weight") / F.col("sent")).alias("share")
    )
    internal_edges = salted_join(
        transitions,
        senders.toDF("dst", "sent"),
        ["dst"],
        ["src"],
        "left_semi",
        hot_dst_keys,
    )

    # Cache the edges partitioned by join key so that only the scores are shuffled.
    internal_edges, internal_edge_count = materialize_counted(internal_edges)
    num_partitions = min(
        internal_edge_count // _LINKS_PER_TASK + 1,
        get_shuffle_partitions(edges.sparkSession),
    )
    internal_edges = (
        with_salt(internal_edges, ["src"], ["dst"], hot_src_keys)
        .repartition(num_partitions, "src", "salt")
        .persist()
    )
    try:
        base_score, total_contrib = 1 / node_count, 0.0
        contribs = edges.select("src", F.lit(0.0).alias("gain")).limit(0)
        for remaining_iterations in reversed(range(iterations)):
            dangling_mass = 1 - (base_score * counts["senders"] + total_contrib)
            active_edges = (
                internal_edges
                if remaining_iterations
                else with_salt(transitions, ["src"], ["dst"], hot_src_keys)
            )
            new_contribs = _propagate_scores(
                active_edges,
                replicate_per_salt(contribs, ["src"], hot_src_keys),
                base_score,
                damping,
            )
            new_contribs, metrics = materialize_measured(
                new_contribs, gained=F.sum("gain")
            )
            discard(contribs)
            contribs = new_contribs
            base_score, total_contrib = (
                1 - damping + damping * dangling_mass
            ) / node_count, metrics["gained"] or 0.0
    finally:
        internal_edges.unpersist()
    score = (F.coalesce("gain", F.lit(0.0)) + base_score).alias("score")
    return nodes.join(contribs.toDF("node", "gain"), "node", "left").select(
        "node", score, "in_degree"
    )


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each `node`'s total outgoing weight (`sent`, null if none) and `in_degree`."""
    endpoints = F.array(
        F.struct(F.col("src").alias("node"), F.col("weight").alias("sent")),
        F.struct(F.col("dst").alias("node"), F.lit(None).alias("sent")),
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(
            F.sum("sent").alias("sent"),
            F.count_if(F.col("sent").isNull()).alias("in_degree"),
        )
    )


def _propagate_scores(
    edges: DataFrame, contribs: DataFrame, base_score: float, damping: float
) -> DataFrame:
    """Sum each node's damped incoming contributions into `gain`.

    A sender's score is `base_score` plus its `gain` from the previous iteration.
    """
    edge_contrib = F.col("share") * (F.coalesce("gain", F.lit(0.0)) + base_score)
    return (
        edges.join(contribs, ["src", "salt"], "left")
        .groupBy(F.col("dst").alias("src"))
        .agg((F.sum(edge_contrib) * damping).alias("gain"))
    )
