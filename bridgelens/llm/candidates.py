"""Candidate pair generation: a pigeonhole join of parity sketches on their rare segments.

A *bucket* is the set of documents in a size band that match on a segment. Buckets can be huge, so
they are never expanded into all pairs. Each is emitted as a *star graph* that connects its members
to one leader.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.llm.arrays import (
    GOLDEN_RATIO_64,
    batch_by_weight,
    mix64,
    find_run_starts,
    count_values_partial,
)
from bridgelens.llm.joins import Stored, store
from bridgelens.llm.parity import BAND_BITS, ShingleSimilarity
from bridgelens.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
CROWDED_THRESHOLD = 5
_MAX_HOT_SIGNATURES = 200_000
_POSTINGS_PER_SHARD = 1 << 19
_BUCKET_SCHEMA = (
    "id bigint, band bigint, members bigint, bucket bigint, segments bigint"
)

# A posting holds a document id, a tag with its size band, and 32 bits of a signature. If the tag has
# one of these flags, those bits instead hold a hot signature's rank or the number of spare segments.
_CROWDED, _SPARE = 1 << BAND_BITS, 2 << BAND_BITS


def stars(
    texts: DataFrame,
    excluded_ids: Stored,
    shingle_count: int,
    similarity: ShingleSimilarity,
) -> Stored:
    """Return candidate pairs as (`leader`, `id`) edges.

    Any two matching documents either form a pair or share a leader.

    Args:
        texts: DataFrame with `id` and `text` columns.
        excluded_ids: the `id` of each document to exclude.
        shingle_count: total number of shingles in all texts, used to choose the shard count.
    """
    buckets = _find_shared_buckets(texts, shingle_count, similarity)
    buckets = buckets.join(excluded_ids.side.select("id"), "id", "left_anti")

    running_window = Window.partitionBy("id", "band").orderBy(
        F.desc("members"), "bucket"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_sum = F.sum("segments")
    excess_segments = {
        "place": segment_sum.over(running_window),
        "reach": segment_sum.over(full_window),
    }
    rare_buckets = buckets.withColumns(excess_segments).where(F.col("place") > 0)
    rare_buckets = store(
        rare_buckets.select("id", "band", "bucket", "reach").distinct().drop("band")
    )

    # The member that overlaps most with other documents is the most likely to match all of them.
    leader = F.min_by("id", F.struct(-F.col("reach"), "id")).alias("leader")
    leaders = rare_buckets.rows.groupBy("bucket").agg(
        leader, F.count("*").alias("members")
    )
    leaders = rare_buckets.summary(leaders.where(F.col("members") > 1).drop("members"))
    pairs = leaders.attach_to(rare_buckets.rows, ["bucket"], "id").select(
        "leader", "id"
    )
    return store(pairs.where(F.col("leader") != F.col("id")).distinct())


def _find_shared_buckets(
    texts: DataFrame, shingle_count: int, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the shared buckets of each document and band, with their `segments` counts.

    An extra sentinel row, whose `members` exceeds that of any bucket, holds the negated number of
    spare segments. There is nearly one posting per word, so postings are packed into one row per
    shard for the shuffle.
    """
    spark = texts.sparkSession
    shards = max(
        math.ceil(shingle_count / _POSTINGS_PER_SHARD), get_shuffle_partitions(spark)
    )
    hot_signatures = _find_hot_signatures(texts, similarity)
    packed = texts.mapInArrow(
        partial(_pack_postings, similarity, hot_signatures, shards),
        "shard int, tag array<tinyint>, value array<int>, id_step array<bigint>",
    )
    by_shard = packed.repartitionById(get_shuffle_partitions(spark), "shard").groupBy(
        "shard"
    )
    return by_shard.applyInArrow(_group_postings, _BUCKET_SCHEMA)


def _find_hot_signatures(texts: DataFrame, similarity: ShingleSimilarity) -> pd.Index:
    """Return the most frequent signatures in a sample, in ascending order of frequency.

    Their postings are spread across all shards and are not counted. This changes which segments
    are selected for a document, but every match is found regardless of segment order.
    """

    def count_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_values_partial(
            signatures for signatures, _, _ in _generate_postings(similarity, batches)
        )

    most_frequent = (
        texts.sample(SAMPLE_FRACTION, seed=0)
        .mapInArrow(count_signatures, "value bigint, count bigint")
        .groupBy("value")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= CROWDED_THRESHOLD)
        .orderBy(F.desc("count"), "value")
        .limit(_MAX_HOT_SIGNATURES)
    )
    return pd.Index(most_frequent.toArrow()["value"].to_numpy()[::-1].copy())


def _generate_postings(
    similarity: ShingleSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, int, int]]:
    for batch in batches:
        sketches = similarity.sketches(batch["text"])
        for doc_id, sketch in zip(batch["id"].to_pylist(), sketches, strict=True):
            for signatures, spare_count in similarity.signatures(sketch):
                yield signatures, doc_id, spare_count


def _pack_postings(
    similarity: ShingleSimilarity,
    crowded: pd.Index,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition postings by signature and pack them into one row per shard, delta-encoding the ids.

    Only 32 bits of each signature are kept, since they rarely collide within a shard.
    """
    postings = _generate_postings(similarity, batches)
    for group in batch_by_weight(
        postings, _POSTINGS_PER_SHARD, lambda posting: len(posting[0])
    ):
        signature_arrays, doc_ids, spare_counts = zip(*group, strict=True)
        lengths = np.array(list(map(len, signature_arrays)))
        signatures = np.concatenate(signature_arrays)
        ends = lengths.cumsum()
        ranks = crowded.get_indexer(signatures)
        bands = signatures % _CROWDED
        tags = np.insert(
            bands + (ranks >= 0) * _CROWDED, ends, bands[ends - 1] + _SPARE
        )
        values = np.insert(
            np.where(ranks >= 0, ranks, signatures >> BAND_BITS), ends, spare_counts
        )
        ids = np.repeat(np.array(doc_ids, np.int64), lengths + 1)

        partition_keys = np.where(tags < _CROWDED, values, ids).view(np.uint64)
        shard = (mix64(partition_keys) % shards).astype(np.min_scalar_type(shards))
        order = np.argsort(shard, kind="stable")
        starts = find_run_starts(shard[order])
        id_deltas = np.diff(ids[order], prepend=0)
        id_deltas[starts] = ids[order[starts]]

        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        columns = tags[order].astype(np.int8), values[order].astype(np.int32), id_deltas
        packed = (pa.ListArray.from_arrays(offsets, column) for column in columns)
        names = ["shard", "tag", "value", "id_step"]
        yield pa.record_batch(
            [shard[order[starts]].astype(np.int32), *packed], names=names
        )


def _group_postings(shard: pa.Table) -> pa.Table:
    """Group a shard's postings into buckets.

    A bucket's id is a hash of its members, so buckets with the same documents are merged.
    """
    list_columns = [
        shard[name].combine_chunks() for name in ("tag", "value", "id_step")
    ]
    tags, values, id_deltas = (column.flatten().to_numpy() for column in list_columns)
    lengths = list_columns[0].value_lengths().to_numpy()
    ids = id_deltas.cumsum()
    ids -= np.repeat((ids - id_deltas)[lengths.cumsum() - lengths], lengths)

    tags = tags.view(np.uint8).astype(np.int64)
    bucket_idx, keys = pd.factorize(tags << 32 | values.view(np.uint32))
    bucket_ids = np.zeros(len(keys), np.int64)
    np.add.at(
        bucket_ids,
        bucket_idx,
        mix64(ids.view(np.uint64) + GOLDEN_RATIO_64).view(np.int64),
    )
    is_counted = keys < _CROWDED << 32
    member_counts = np.where(is_counted, np.bincount(bucket_idx), keys)
    bucket_ids = np.where(is_counted, bucket_ids, keys)

    shared_idx = (member_counts[bucket_idx] > 1).nonzero()[0]
    tags = tags[shared_idx]
    bucket_idx = bucket_idx[shared_idx]
    columns = (
        ids[shared_idx],
        tags % _CROWDED,
        member_counts[bucket_idx],
        bucket_ids[bucket_idx],
    )
    segment_counts = np.where(tags >= _SPARE, -values[shared_idx], 1)
    table = pa.table(
        [*columns, segment_counts],
        names=["id", "band", "members", "bucket", "segments"],
    )
    grouped = table.group_by(table.column_names[:-1], use_threads=False)
    return grouped.aggregate([("segments", "sum")]).rename_columns(table.column_names)
