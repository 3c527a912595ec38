"""Compare graph and set algorithms with brute-force results on adversarial inputs."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from bridgelens.graph import communities, queries
from bridgelens.operators import graphs, overlap, similarity
from tests.builders import contract_call, create_df
from tests.support import (
    assert_matches_sql_definition,
    collect_records,
    shuffle_volume,
    fail_after_calls,
    tuples,
)

EDGE_SCHEMA = {"src": "int", "dst": "int"}


def generate_edges(seed: int) -> list[tuple[int, int]]:
    """Return random edges (with self-loops and duplicates), a ring and a star with a long chain."""
    rng = Random(seed)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(170)]
    star = [(200, leaf) for leaf in range(201, 300)]
    ring = pairwise([300, 301, 302, 300])
    chain = pairwise([201, *range(400, 900)])
    return [*edges, *edges, *star, *ring, *chain]


def shortest_distances(edges: list[tuple[int, int]], source: int) -> dict[int, int]:
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            dst for src, dst in edges if src in frontier
        } - distances.keys(), hops + 1
    return distances


def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    edges = generate_edges(seed=1)
    fail_after_calls(monkeypatch, graphs, "materialize_counted", calls=30)
    components = {}
    for node, component in tuples(
        graphs.connected_components(create_df(spark, EDGE_SCHEMA, edges))
    ):
        components.setdefault(component, set()).add(node)

    undirected_edges = edges + [(dst, src) for src, dst in edges]
    assert all(
        nodes == shortest_distances(undirected_edges, label).keys()
        for label, nodes in components.items()
    )
    assert set().union(*components.values()) == {
        src for src, dst in undirected_edges if src != dst
    }


def test_star_and_isolated_edge_are_contracted_in_two_iterations(spark, monkeypatch):
    edges = [(-2, -1), *((0, leaf) for leaf in range(1, 3000))]
    monkeypatch.setattr(graphs, "discard", iteration_spy := Mock(wraps=graphs.discard))
    labels = tuples(
        graphs.connected_components(create_df(spark, EDGE_SCHEMA, edges)), "component"
    )
    assert sorted(Counter(labels).values()) == [2, 3000]
    assert iteration_spy.call_count == 2


def test_small_graph_is_shuffled_once_per_iteration(spark, monkeypatch):
    edges_df = create_df(spark, EDGE_SCHEMA, list(pairwise(range(40))))
    monkeypatch.setattr(graphs, "discard", iteration_spy := Mock(wraps=graphs.discard))
    with shuffle_volume(spark) as shuffle_metrics:
        labels = tuples(graphs.connected_components(edges_df), "component")
    assert list(Counter(labels).values()) == [40]
    assert shuffle_metrics["shuffles"] == iteration_spy.call_count


def test_small_graph_optimizations_do_not_change_component_labels(spark, monkeypatch):
    edges_df = create_df(
        spark,
        EDGE_SCHEMA,
        [*pairwise(range(12)), *combinations(range(20, 32), 2), (1, 0)],
    )
    small_graph_labels = tuples(graphs.connected_components(edges_df))
    monkeypatch.setattr(graphs, "_LINKS_PER_TASK", 0)
    monkeypatch.setattr(graphs, "_MAX_BROADCAST_NODES", 0)
    assert tuples(graphs.connected_components(edges_df)) == small_graph_labels


def test_find_roots_resolves_chains_and_returns_null_for_cycles(spark):
    parents = {node + 1: node for node in range(70)} | {
        100: 101,
        101: 100,
        102: 101,
        103: 103,
    }
    roots_df = graphs.find_roots(
        create_df(spark, {"node": "int", "parent": "int"}, parents.items())
    )
    expected = [
        (node, 0, node) if node < 100 else (node, None, None) for node in parents
    ]
    assert tuples(roots_df) == expected


@pytest.mark.parametrize("pays_back", [False, True])
def test_nearest_sources_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch, pays_back
):
    edges, sources = generate_edges(seed=2), [*range(0, 150, 9), 200, 999]
    if pays_back:
        edges += [
            *pairwise(range(899, 399, -1)),
            (301, 300),
            (600, 2000),
            (600, 300),
            (999, 899),
        ]
    fail_after_calls(monkeypatch, graphs, "materialize_measured", calls=30)
    sources_df = create_df(spark, {"node": "int"}, [(source,) for source in sources])
    nearest_df = graphs.find_nearest_sources(
        create_df(spark, EDGE_SCHEMA, edges), sources_df
    )

    distances = {source: shortest_distances(edges, source) for source in sources}
    expected = [
        (
            node,
            *min(
                (hops[node], source)
                for source, hops in distances.items()
                if node in hops
            ),
        )
        for node in sorted(set().union(*distances.values()))
    ]
    assert tuples(nearest_df) == expected


@pytest.mark.parametrize("edges", [generate_edges(seed=3), [(1, 2), (1, 3), (4, 3)]])
def test_page_rank_matches_power_iteration(spark, edges):
    weights = Counter(edges)
    nodes = sorted({node for edge in edges for node in edge})
    matrix = np.array(
        [[weights[src, dst] for dst in nodes] for src in nodes], dtype=float
    )
    matrix[matrix.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(4):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )

    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_df(spark, EDGE_SCHEMA | {"weight": "bigint"}, rows)
    actual_scores = dict(
        tuples(graphs.page_rank(edges_df, iterations=4), "node", "score")
    )
    assert actual_scores == pytest.approx(
        dict(zip(nodes, scores, strict=True)), rel=1e-9
    )


def create_memberships_df(spark, sets: dict[int, set[int]]):
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    return create_df(spark, {"owner": "int", "member": "int"}, rows)


def expected_best_overlaps(sets: dict[int, set[int]]) -> list[tuple]:
    expected = []
    for a, members in sets.items():
        counts = sorted((-len(members & sets[b]), b) for b in sets if b != a)
        top_matches = [
            (b, -negated_count)
            for negated_count, b in counts[:3]
            if negated_count <= -2
        ]
        expected += [
            (a, rank, *match) for rank, match in enumerate(top_matches, start=1)
        ]
    return expected


@pytest.mark.parametrize("narrow_limit", [0, 6, 50, 1000])
def test_top_overlaps_are_exact_for_any_hot_key_threshold(spark, narrow_limit):
    rng = Random(narrow_limit)
    sets = {owner: set(rng.sample(range(60), rng.randrange(9))) for owner in range(120)}
    for bot, fraction in ((100, 1.0), (101, 0.9), (102, 0.5), (103, 0.3)):
        for owner in rng.sample(list(sets), int(fraction * len(sets))):
            sets[owner].add(bot)

    overlaps_df = overlap.find_top_overlaps(
        create_memberships_df(spark, sets), 3, narrow_limit
    )
    assert tuples(overlaps_df, "a", "rank", "b", "shared") == expected_best_overlaps(
        sets
    )


@pytest.mark.parametrize("crowded_above", [1, 4, 1000])
def test_similar_sets_include_identical_sets_and_pairs_at_threshold(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(similarity, "_CROWDED_ABOVE", crowded_above)
    rng = Random(0)
    sets = dict.fromkeys(range(30), set(range(8)))
    sets |= {
        30: set(range(10)),
        31: set(range(10)),
        32: set(range(11)),
        33: set(range(7)),
    }
    sets |= {34: set(range(500))}
    sets |= {owner: set(rng.sample(range(100, 114), 11)) for owner in range(40, 70)}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations((owner for owner in sets if len(sets[owner]) >= 8), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    similar_sets = similarity.SimilarSets(
        create_memberships_df(spark, sets), 8, Fraction(4, 5)
    )
    assert tuples(similar_sets.pairs()) == expected

    edges = [edge for a, b, *_ in expected for edge in ((a, b), (b, a))]
    families = {
        owner: shortest_distances(edges, owner) for owner in sorted(dict(edges))
    }
    assert tuples(similar_sets.families()) == [
        (owner, min(family), len(family), len(sets[owner]))
        for owner, family in families.items()
    ]


def test_sets_sharing_only_frequent_members_are_not_compared(spark, monkeypatch):
    sets = {owner: {*range(8), 1000 + owner, 5000 + owner} for owner in range(2000)}
    sets[2000] = {*range(8), 1007}
    count_shared_spy = Mock(wraps=similarity.count_shared)
    monkeypatch.setattr(similarity, "count_shared", count_shared_spy)
    pairs_df = similarity.SimilarSets(
        create_memberships_df(spark, sets), 8, Fraction(4, 5)
    ).pairs()
    assert tuples(pairs_df) == [(7, 2000, 9, 0.9)]
    candidates_df = count_shared_spy.call_args.args[0]
    assert candidates_df.count() <= len(sets)


def test_false_positive_candidates_are_pruned_before_joining_members(
    spark, monkeypatch
):
    rng = Random(0)
    sets = {owner: set(rng.sample(range(24), 8)) for owner in range(400)}
    sets |= {400: set(range(100, 109)), 401: set(range(100, 110))}
    count_shared_spy = Mock(wraps=similarity.count_shared)
    monkeypatch.setattr(similarity, "count_shared", count_shared_spy)
    pairs_df = similarity.SimilarSets(
        create_memberships_df(spark, sets), 8, Fraction(4, 5)
    ).pairs()
    assert tuples(pairs_df.filter("jaccard < 1")) == [(400, 401, 9, 0.9)]
    _, members_df, pair_count = count_shared_spy.call_args.args
    assert pair_count < 20 and members_df.count() < 400


def test_near_duplicate_cluster_is_not_compared_pairwise(spark, monkeypatch):
    sets = {owner: {*range(12), 1000 + owner} for owner in range(1000)}
    count_shared_spy = Mock(wraps=similarity.count_shared)
    monkeypatch.setattr(similarity, "count_shared", count_shared_spy)
    families_df = similarity.SimilarSets(
        create_memberships_df(spark, sets), 8, Fraction(4, 5)
    ).families()
    assert tuples(families_df) == [(owner, 0, 1000, 13) for owner in sets]
    assert sum(call.args[2] for call in count_shared_spy.call_args_list) < 10 * len(
        sets
    )


def test_near_duplicate_cluster_does_not_inflate_shuffle_of_unrelated_sets(spark):
    cluster_sets = {owner: {*range(12), 1000 + owner} for owner in range(150)}
    unrelated_sets = {
        owner: set(range(10 * owner, 10 * owner + 8)) for owner in range(1000, 9000)
    }
    memberships_df = create_memberships_df(spark, cluster_sets | unrelated_sets)
    with shuffle_volume(spark) as shuffle_metrics:
        families = tuples(
            similarity.SimilarSets(memberships_df, 8, Fraction(4, 5)).families()
        )
    assert families == [(owner, 0, 150, 13) for owner in cluster_sets]
    assert 0 < shuffle_metrics["rows"] < 80 * len(unrelated_sets)


def test_leaders_are_selected_only_for_oversized_buckets(spark, monkeypatch):
    cluster_sets = {owner: {*range(12), 1000 + owner} for owner in range(150)}
    paired_sets = {
        owner: {owner // 2 * 100 + member for member in range(20 + owner % 2)}
        for owner in range(1000, 1200)
    }
    monkeypatch.setattr(
        similarity,
        "first_per_key",
        first_per_key_spy := Mock(wraps=similarity.first_per_key),
    )
    families_df = similarity.SimilarSets(
        create_memberships_df(spark, cluster_sets | paired_sets), 8, Fraction(4, 5)
    ).families()
    assert tuples(families_df, "owner", "family") == [
        *((owner, 0) for owner in cluster_sets),
        *((owner, owner - owner % 2) for owner in paired_sets),
    ]
    assert set(tuples(first_per_key_spy.call_args.args[0], "size")) == {(13,)}


def test_sets_exceeding_task_size_limit_match_smaller_sets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_MEMBERS_FOR_ONE_TASK", 9)
    sets = {size: set(range(size)) for size in (9, 10, 30)}
    pairs_df = similarity.SimilarSets(
        create_memberships_df(spark, sets), 8, Fraction(4, 5)
    ).pairs()
    assert tuples(pairs_df) == [(9, 10, 9, 0.9)]


def test_many_hot_keys_generate_few_candidate_pairs(spark, monkeypatch):
    """Five bots call all 900 contracts; 300 other wallets each call most of a 30-contract group."""
    rng = Random(0)
    sets = {
        owner: {
            *range(-5, 0),
            *(owner // 30 * 10 + n for n in rng.sample(range(10), 8)),
        }
        for owner in range(900)
    }
    count_shared_spy = Mock(wraps=overlap.count_shared)
    monkeypatch.setattr(overlap, "count_shared", count_shared_spy)
    overlaps_df = overlap.find_top_overlaps(
        create_memberships_df(spark, sets), 3, narrow_limit=10
    )
    assert tuples(overlaps_df, "a", "rank", "b", "shared") == expected_best_overlaps(
        sets
    )
    assert sum(call.args[2] for call in count_shared_spy.call_args_list) < 30 * len(
        sets
    )


def test_wallet_families_match_sql_definition_on_sample_data(spark, sample_dir):
    families_df = queries.wallet_families(spark, sample_dir)
    assert_matches_sql_definition(families_df, "look_alike_families", sample_dir)


def test_similar_wallets_match_sql_definition_on_sample_data(spark, sample_dir):
    pairs_df = queries.similar_wallets(spark, sample_dir)
    assert_matches_sql_definition(pairs_df, "similar_wallet_pairs", sample_dir)


def test_detects_planted_communities_despite_shared_hub_contract(spark):
    rng = Random(0)
    calls = [
        contract_call("transfers", "x", method_id="0x"),
        contract_call("creates", None),
    ]
    for group in "abcd":
        for wallet in (f"{group}{i}" for i in range(40)):
            app_ids = rng.choices(range(10), weights=range(10, 0, -1), k=7)
            calls += [contract_call(wallet, f"{group}-app{app}") for app in app_ids] + [
                contract_call(wallet, "router")
            ]
    nodes = collect_records(
        communities.find_communities(create_df(spark, "wallet_txs", calls))
    )

    wallets = [node for node in nodes if node["node_kind"] == "wallet"]
    assert len(wallets) == 160 and all(
        node["community_wallets"] == 40 for node in wallets
    )
    community_nodes = [node for node in nodes if node["address"] != "router"]
    assert all(
        node["address"][0] == node["community_id"][0] for node in community_nodes
    )
