"""Tests for the Jaccard similarity join against a brute-force reference."""

from itertools import combinations
from random import Random
from unittest.mock import Mock, patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bridgelens.llm import candidates, components, joins, near_copies, queries
from bridgelens.llm.near_copies import JaccardJoin
from bridgelens.llm.parity import ShingleSimilarity, fold_sketch, fold_to_common_width
from tests.builders import create_df
from tests.llm.corpus import (
    assert_matches_sql,
    create_documents_df,
    random_words,
    split_words,
)
from tests.support import tuples


def shingles(text: str | None) -> frozenset:
    words = split_words(text)
    starts = range(max(len(words) - 4, 1)) if words else ()
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def edge_case_texts() -> dict[int, str | None]:
    """Build threshold ties, an overlap chain, a loose cluster, boilerplate, and unusual texts."""
    rng = Random(0)
    long_doc = random_words(1, 60_000)
    passage = random_words(2, 60)
    docs = [random_words(3, 4 + size) for size in (3, 4, 48, 64, 86)] + [
        long_doc,
        long_doc[9_000:],
    ]
    docs += [random_words(4, 400)[start : start + 100] for start in range(0, 300, 12)]
    docs += [
        passage + random_words(100 + seed, rng.randrange(7, 30)) for seed in range(60)
    ]
    for _ in range(60):
        docs.append(
            [word if rng.random() > 0.02 else "other" for word in random_words(5, 130)]
        )
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
    ]
    edge_cases += ["a " * 9, "a " * 7]
    texts = [*map(" ".join, docs), *edge_cases, *[" ".join(random_words(5, 130))] * 40]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-20))


def brute_force_near_dedup(
    texts: dict[int, str | None],
) -> tuple[list[tuple], list[tuple]]:
    """Return component rows and the edges between the minimum IDs of distinct shingle sets."""
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups, edges = {doc_id: {doc_id} for doc_id in sets}, []
    min_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(sets.items(), reverse=True)
    }
    for a, b in combinations(sorted(sets), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= 75 * (
            union_size := len(sets[a]) + len(sets[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
            if min_ids[sets[a]] == a and min_ids[sets[b]] == b:
                edges.append((a, b, overlap / union_size))
    return [(a, len(sets[a]), min(groups[a])) for a in sorted(sets)], edges


def test_components_and_edges_match_brute_force(spark):
    texts = edge_case_texts() | {1000: "b"}
    join = JaccardJoin(
        create_documents_df(
            spark, [*texts.items(), (1000, "a"), (0, texts[0]), (None, "b")]
        )
    )
    assert (tuples(join.components()), tuples(join.links())) == brute_force_near_dedup(
        texts
    )


def test_skewed_segments_and_tiled_stars_preserve_components(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(candidates, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(near_copies, "TILE_ROWS", 5)
    texts = edge_case_texts()
    components_df = JaccardJoin(create_documents_df(spark, texts.items())).components()
    assert tuples(components_df) == brute_force_near_dedup(texts)[0]


def test_large_cluster_verification_is_linear_and_parallel(spark, monkeypatch):
    cluster = [
        (doc_id, " ".join([*random_words(0, 80), str(doc_id)]))
        for doc_id in range(1500)
    ]
    monkeypatch.setattr(
        near_copies, "salted_join", join_spy := Mock(wraps=near_copies.salted_join)
    )
    with patch.object(
        JaccardJoin, "_with", autospec=True, side_effect=JaccardJoin._with
    ) as fetch_spy:
        components_df = JaccardJoin(create_documents_df(spark, cluster)).components()
    assert set(tuples(components_df, "component_id")) == {(0,)}
    assert max(call.args[1].count for call in fetch_spy.call_args_list) < 5 * len(
        cluster
    )
    assert (
        max(
            num_salts
            for call in join_spy.call_args_list
            for num_salts in call.kwargs["hot"].values()
        )
        >= 8
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_intra_component_edges_are_traversed_once(spark, monkeypatch, broadcast_bytes):
    """Documents 1 to 6 form a chain, but comparing with star leaders finds only two edges."""
    texts = {
        doc_id: " ".join(random_words(4, 200)[12 * doc_id :][:100])
        for doc_id in range(1, 7)
    }
    texts |= {0: " ".join(random_words(5, 100)), 7: texts[4]}
    pairs = [(1, 2), (3, 4), *((0, doc_id) for doc_id in range(1, 7))]
    stars = joins.store(create_df(spark, {"leader": "bigint", "id": "bigint"}, pairs))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(near_copies, "stars", Mock(return_value=stars))
    with patch.object(
        near_copies, "lowest_reachable", wraps=components.lowest_reachable
    ) as label_spy:
        components_df = JaccardJoin(
            create_documents_df(spark, texts.items())
        ).components()
    assert tuples(components_df) == brute_force_near_dedup(texts)[0]
    assert tuples(label_spy.call_args.args[0]) == [(1, 3), (3, 5), (5, 6)]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(create_documents_df(spark, [])).components().isEmpty()


def test_sample_matches_sql_definition(spark, sample_dir):
    assert_matches_sql(
        queries.near_copy_groups(spark, sample_dir), "near_copy_groups", sample_dir
    )


def test_component_label_is_minimum_id(spark):
    edges = [(9, 2), (9, 7), (-1, 7), (5, 4), (4, 5), (4, 4), (8, 8)]
    labels = components.lowest_reachable(
        create_df(spark, {"src": "bigint", "dst": "bigint"}, edges)
    )
    assert tuples(labels.rows) == [(-1, -1), (2, -1), (4, 4), (5, 4), (7, -1), (9, -1)]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([30, 75, 90]),
    st.sampled_from([58, 64]),
)
def test_sets_at_threshold_pass_all_filters(overlap, split_ratio, percent, bits):
    """With 58-bit hashes, all shingles fall into a few segments."""
    similarity = ShingleSimilarity(percent=percent)
    diff_size = overlap * (100 - percent) // percent
    hashes = np.random.default_rng(overlap).integers(
        2**bits, size=overlap + diff_size, dtype=np.uint64
    )
    split_index = int(split_ratio * diff_size)
    left = np.sort(hashes[: split_index + overlap])
    right = np.sort(hashes[split_index:])

    def required_signatures(sketch: np.ndarray) -> set[int]:
        bands = similarity.signatures(sketch)
        return {
            value for signatures, slack in bands for value in sorted(signatures)[slack:]
        }

    assert required_signatures(left) & required_signatures(right)
    folded = fold_to_common_width([fold_sketch(left), fold_sketch(right)])
    assert similarity.may_link(len(left), folded[0], len(right), folded[1])
