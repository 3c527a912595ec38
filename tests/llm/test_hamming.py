"""Tests that multi-index hashing matches brute-force search exactly (recall of 1)."""

from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bridgelens.llm import hamming, queries
from bridgelens.llm.hamming import MultiIndex, find_nearest_codes, sign_code
from tests.builders import create_df
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from tests.support import tuples


def create_codes_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, {"vec_id": "bigint", "code": "binary"}, rows)
    )


def hamming_distance(left: bytes, right: bytes) -> int:
    return (
        int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
    ).bit_count()


@pytest.mark.parametrize(("width", "k"), [(3, 7), (9, 500)])
def test_matches_brute_force_with_ties_duplicates_and_nulls(spark, width, k):
    rng = Random(width)
    codes = (
        [rng.randbytes(width) for _ in range(200)]
        + [b"\xff" * width] * 100
        + [b"", b"\1"]
    )
    codes_by_id = dict(enumerate(codes, start=-5))
    query_codes = {vec_id: codes_by_id[vec_id] for vec_id in (-5, 0, 250, 295)}
    edge_cases = [(None, b"\0"), (900, None), (0, codes_by_id[0])]
    result_df = find_nearest_codes(
        create_codes_df(spark, [*codes_by_id.items(), *edge_cases]),
        create_codes_df(spark, [*query_codes.items(), *edge_cases]),
        k,
    )
    assert tuples(result_df) == [
        (query_id, rank, neighbour_id, distance)
        for query_id, query_code in query_codes.items()
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                (hamming_distance(query_code, code), vec_id)
                for vec_id, code in codes_by_id.items()
            )[:k],
            1,
        )
    ]


def test_search_terminates_early_once_top_k_is_final(monkeypatch):
    matrix = np.random.default_rng(0).integers(
        2**64, size=(100_000, 1), dtype=np.uint64
    )
    matrix[1:4] = matrix[0] ^ np.array([[1], [2**20 + 2**40], [2**63 + 15]], np.uint64)
    monkeypatch.setattr(hamming, "ranges", ranges_spy := Mock(wraps=hamming.ranges))
    distances, indices = MultiIndex(matrix, 4).nearest(matrix[0], 4)
    assert (distances.tolist(), indices.tolist()) == ([0, 1, 2, 5], [0, 1, 2, 3])
    assert sum(call.args[1].sum() for call in ranges_spy.call_args_list) < 200


def test_duplicate_codes_are_searched_once(monkeypatch):
    ids = list(range(30_000))
    query_ids = list(range(0, 30_000, 20))
    shard = {
        "id": ids + query_ids,
        "code": [b"\7\7" if vec_id % 3 else b"\7\6" for vec_id in ids + query_ids],
        "is_query": [False] * len(ids) + [True] * len(query_ids),
    }
    monkeypatch.setattr(
        hamming, "distinct", distinct_spy := Mock(wraps=hamming.distinct)
    )
    results = sorted(hamming._search_shard(2, 2, iter([pa.record_batch(shard)])))
    assert results == [
        (query_id, vec_id, 0)
        for query_id in query_ids
        for vec_id in ((1, 2) if query_id % 3 else (0, 3))
    ]
    assert sum(len(call.args[0]) for call in distinct_spy.call_args_list) == 4


def test_sign_code_encodes_signs_as_bits(spark):
    vector = F.lit([1.0, -1.0, 0.0, None, float("nan"), 2.0]).cast("array<float>")
    vectors = vector, F.lit(None).cast("array<float>"), F.array().cast("array<float>")
    assert tuples(spark.range(1).select(*map(sign_code, vectors))) == [
        (b"\x84", None, b"")
    ]


def test_empty_input_returns_no_neighbours(spark):
    assert find_nearest_codes(
        create_codes_df(spark, []), create_codes_df(spark, [(1, b"\0")])
    ).isEmpty()


def test_sample_matches_sql_definition(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, "nearest_embeddings", sample_dir)
