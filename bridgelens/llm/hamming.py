"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments, each with its own hash table. A code within distance d of a query
is within d / m of it in at least one segment. The search therefore probes the segments in turn at
increasing radii, verifies the candidates, and stops once no unvisited code can be as close as the
k-th result.

Rows are partitioned into shards and queries into blocks, both by id, so duplicate codes cause no
skew. Each task indexes only the k duplicates of a code that can win a tie and searches once per
distinct query code, so the cost of a large duplicate group is linear.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.llm.arrays import distinct, ranges
from bridgelens.llm.documents import deduplicate_by_id
from bridgelens.llm.tasks import map_batches_to_rows
from bridgelens.operators.lineage import materialize_measured

_SEGMENT_DTYPE = np.dtype("<u2")
_SEGMENT_BITS = 16


def sign_code(vector: Column | str) -> Column:
    """Pack a vector into bytes, one bit per component: 1 if positive, else 0 (also null and NaN)."""

    def pack_sign_bits(vectors: pa.Array) -> pa.Array:
        arrays = vectors.to_numpy(zero_copy_only=False)
        codes = (
            None if array is None else np.packbits(array > 0).tobytes()
            for array in arrays
        )
        return pa.array(codes, pa.binary())

    return F.arrow_udf(pack_sign_bits, "binary")(vector)


class MultiIndex:
    """Per-segment hash tables over a code matrix with one row of 64-bit words per code."""

    def __init__(self, codes: np.ndarray, segment_count: int):
        self._codes = codes
        values = np.arange((1 << _SEGMENT_BITS) + 1)
        popcounts = np.bitwise_count(values[:-1])
        self._flips = [
            (popcounts == radius).nonzero()[0] for radius in range(_SEGMENT_BITS + 1)
        ]
        self._tables = []
        for segment in codes.view(_SEGMENT_DTYPE).T[:segment_count]:
            rows = np.argsort(segment, kind="stable")
            self._tables.append((rows, np.searchsorted(segment[rows], values)))

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of the k nearest codes. Lower indices win ties.

        After step s, the probed radii plus one per segment sum to s + 1. Any unvisited code lies
        outside the radius in every segment, so its distance is greater than s.
        """
        num_codes = len(self._codes)
        segments = code.view(_SEGMENT_DTYPE).tolist()
        top_k = np.empty(0, np.int64)
        for step in range(_SEGMENT_BITS * len(self._tables) + 1):
            radius, segment = divmod(step, len(self._tables))
            rows, starts = self._tables[segment]
            probes = self._flips[radius] ^ segments[segment]
            candidates = rows[
                ranges(starts[probes], starts[probes + 1] - starts[probes])
            ]
            distances = np.bitwise_count(self._codes[candidates] ^ code).sum(
                axis=1, dtype=np.int64
            )
            sort_keys = distances * num_codes + candidates
            closer_keys = (
                sort_keys[sort_keys < top_k[-1]] if len(top_k) == k else sort_keys
            )
            top_k = distinct(np.append(top_k, closer_keys))[:k]
            if len(top_k) == num_codes or (
                len(top_k) == k and top_k[-1] // num_codes <= step
            ):
                break
        return np.divmod(top_k, num_codes)


def find_nearest_codes(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    code_column: str = "code",
    rows_per_shard: int = 1 << 20,
    queries_per_block: int = 1 << 18,
) -> DataFrame:
    """Return each query's k nearest rows: `query_id`, 1-based `rank`, `neighbour_id`, `distance`.

    Ties go to the lower id, and a query that is also in `rows` matches itself. Shorter codes are
    zero-padded. Rows and queries with a null id or code are dropped, and for duplicate ids the code
    that sorts last is used. If there are fewer than k rows, all are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (rows, row_metrics), (queries, query_metrics) = (
        _materialize_codes(df, id_column, code_column) for df in (rows, queries)
    )
    min_splits = math.ceil(math.sqrt(rows.sparkSession.sparkContext.defaultParallelism))
    num_shards = max(math.ceil(row_metrics["codes"] / rows_per_shard), min_splits)
    num_blocks = max(math.ceil(query_metrics["codes"] / queries_per_block), min_splits)

    def split_and_replicate(
        df: DataFrame,
        split_column: str,
        splits: int,
        replica_column: str,
        replicas: int,
    ) -> DataFrame:
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))).alias(
            replica_column
        )
        return df.select(
            "*", F.pmod(F.hash("id"), F.lit(splits)).alias(split_column), replica_id
        )

    grid = split_and_replicate(
        rows, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", F.lit(False))
    query_grid = split_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", F.lit(True))
    partition_id = F.col("shard") * num_blocks + F.col("block")
    grid = (
        grid.unionByName(query_grid)
        .repartitionById(num_shards * num_blocks, partition_id)
        .drop("shard", "block")
    )

    search = partial(
        _search_shard, k, max(row_metrics["width"] or 1, query_metrics["width"] or 1)
    )
    candidates = map_batches_to_rows(
        grid, search, "query_id bigint, neighbour_id bigint, distance int"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    )
    return ranked.filter(F.col("rank") <= k)


def _materialize_codes(
    df: DataFrame, id_column: str, code_column: str
) -> tuple[DataFrame, dict]:
    codes = df.select(F.col(id_column).cast("bigint"), code_column).toDF("id", "code")
    codes, metrics = materialize_measured(
        codes, codes=F.count("*"), width=F.max(F.length("code"))
    )
    return deduplicate_by_id(codes.dropna(), "id"), metrics


def get_first_k_occurrences(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of the first k occurrences of each code, in ascending order."""
    _, group_ids, counts = np.unique(
        codes, axis=0, return_inverse=True, return_counts=True
    )
    order = np.argsort(group_ids.ravel(), kind="stable")
    return np.sort(order[ranges(counts.cumsum() - counts, np.minimum(counts, k))])


def _search_shard(
    k: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Index one shard and run one block of queries against it."""
    partition = pa.Table.from_batches(batches).sort_by("id")
    rows = partition.filter(pc.invert(partition["is_query"]))
    queries = partition.filter(partition["is_query"])
    if not (len(rows) and len(queries)):
        return
    num_words = math.ceil(width / 8)

    def to_code_matrix(table: pa.Table) -> np.ndarray:
        padded = b"".join(
            code.ljust(8 * num_words, b"\0") for code in table["code"].to_pylist()
        )
        return np.frombuffer(padded, "<u8").reshape(-1, num_words)

    candidate_idx = get_first_k_occurrences(codes := to_code_matrix(rows), k)
    ids = rows["id"].to_numpy()[candidate_idx]
    index = MultiIndex(codes[candidate_idx], math.ceil(width / _SEGMENT_DTYPE.itemsize))
    unique_queries = queries.group_by("code", use_threads=False).aggregate(
        [("id", "list")]
    )
    for query_ids, code in zip(
        unique_queries["id_list"].to_pylist(),
        to_code_matrix(unique_queries),
        strict=True,
    ):
        distances, neighbour_idx = index.nearest(code, k)
        for neighbour_id, distance in zip(
            ids[neighbour_idx].tolist(), distances.tolist(), strict=True
        ):
            yield from ((query_id, neighbour_id, distance) for query_id in query_ids)
