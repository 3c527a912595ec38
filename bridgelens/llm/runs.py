"""64-bit hashing and exact counting of token n-grams over a corpus.

A text is tokenized into its words followed by an end token, which also serves as the context of a
first word. An n-gram (the `run` column) of depth d has d + 1 tokens. Its `context` omits the last
token and its `suffix` omits the first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.arrays import (
    GOLDEN_RATIO_64,
    batch_by_weight,
    mix64,
    find_run_starts,
    hash_words,
    count_values_partial,
    iter_text_slices,
)
from bridgelens.session import get_shuffle_partitions

END_TOKEN = 0

_NGRAMS_PER_AGGREGATION = 1 << 20
_NGRAMS_PER_BATCH = 1 << 14
_RUNS_PER_BUCKET = 1 << 19
_NGRAMS_PER_FILTER_CELL = 4
_FILTER_CELLS = 1 << 22
_BLOOM_HASH_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class RunFilter:
    """A Bloom filter of n-gram hashes. No false negatives; false positives rise as it fills."""

    cells: np.ndarray

    @classmethod
    def of(cls, runs: DataFrame, row_count: int) -> "RunFilter":
        """Build a filter from the `run` column."""
        num_cells = min(
            1 << (row_count // _NGRAMS_PER_FILTER_CELL).bit_length(), _FILTER_CELLS
        )
        bits = (
            F.expr(f"shiftleft(1L, int(shiftright(run, {n}) & 63))")
            for n in _BLOOM_HASH_SHIFTS
        )
        mask = F.bit_or(reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)).alias("mask")
        cell_masks = (
            runs.groupBy(F.col("run").bitwiseAND(num_cells - 1).alias("cell"))
            .agg(mask)
            .toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
        return cls(cells)

    def passes(self, runs: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the n-gram hashes that may be in the filter."""
        cells = self.cells.take(runs & (len(self.cells) - 1))
        return (
            reduce(
                np.bitwise_and, (cells >> (runs >> n & 63) for n in _BLOOM_HASH_SHIFTS)
            )
            & 1
        ) > 0


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of the texts and the start offset of each text."""
    hashes, _, offsets = hash_words(texts)
    return np.insert(hashes.view(np.int64), offsets[1:], END_TOKEN), offsets[
        :-1
    ] + np.arange(len(texts))


def iter_ngram_hashes(
    tokens: np.ndarray, text_starts: np.ndarray, max_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 0, yield the hash of the n-gram ending at each token and a validity mask.

    An n-gram is valid if it lies within a single text.
    """
    hashes = tokens
    is_valid = np.ones(len(tokens), bool)
    yield hashes, is_valid
    for depth in range(1, max_depth + 1):
        hashes = _combine_hashes(np.roll(hashes, 1), hashes)
        is_valid = _shift_context_flags(is_valid, text_starts, depth)
        yield hashes, is_valid


def count_words(texts: DataFrame) -> DataFrame:
    """Return the `count` of each unigram `run`. Map-side aggregation limits skew from hot words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_values_partial(tokens for tokens, _ in _tokenize_batches(batches))

    partial_counts = texts.mapInArrow(count_partition, "value bigint, count bigint")
    return partial_counts.groupBy(F.col("value").alias("run")).agg(
        F.sum("count").alias("count")
    )


def count_ngrams(
    texts: DataFrame, depth: int, min_count: int, shorter: Broadcast, token_count: int
) -> DataFrame:
    """Count the n-grams of the given depth that occur at least `min_count` times.

    Returns the columns `run`, `context`, `suffix` and `count`. Most n-grams occur only once, so
    they are shuffled as one array per hash bucket rather than as individual rows.

    Args:
        shorter: a broadcast `RunFilter` for the previous depth, used to prune candidates. An n-gram
            cannot be more frequent than its context or its suffix.
        token_count: the total number of tokens, which determines the number of buckets.
    """
    buckets = max(
        get_shuffle_partitions(texts.sparkSession), token_count // _RUNS_PER_BUCKET
    )

    def aggregate_bucket(partial_counts: pa.Table) -> pa.Table:
        arrays = (
            np.frombuffer(blob.as_buffer(), np.int64)
            for blob in partial_counts["tallies"]
        )
        hashes, ngram_counts = _merge_ngram_counts(
            np.hstack([array.reshape(3, -1) for array in arrays])
        )
        is_frequent = ngram_counts[2] >= min_count
        return pa.table(
            [hashes[is_frequent], *ngram_counts[:, is_frequent]],
            ["run", "context", "suffix", "count"],
        )

    return (
        texts.mapInArrow(
            partial(_count_partition_ngrams, depth, shorter, buckets),
            "bucket bigint, tallies binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            aggregate_bucket, "run bigint, context bigint, suffix bigint, count bigint"
        )
    )


def _combine_hashes(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(
        ~contexts.view(np.uint64) * GOLDEN_RATIO_64 + suffixes.view(np.uint64)
    ).view(np.int64)


def _shift_context_flags(
    flags: np.ndarray, text_starts: np.ndarray, depth: int
) -> np.ndarray:
    """Shift each n-gram's flag to the next token. A first word has a context only at depth 1."""
    flags = np.roll(flags, 1)
    flags[text_starts] &= depth == 1
    return flags


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    columns = (batch["text"] for batch in batches)
    return (
        tokenize_texts(column[text_slice])
        for column in columns
        for text_slice in iter_text_slices(column)
    )


def _find_candidate_ngrams(
    depth: int, shorter: RunFilter, tokens: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    *_, (hashes, is_valid) = iter_ngram_hashes(tokens, text_starts, depth - 1)
    in_filter = is_valid & shorter.passes(hashes)
    end_indices = (
        in_filter & _shift_context_flags(in_filter, text_starts, depth)
    ).nonzero()[0]
    return np.stack([hashes[end_indices - 1], hashes[end_indices]])


def _merge_ngram_counts(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts per n-gram and sort by hash. `tallies` has context, suffix and count rows."""
    hashes = _combine_hashes(tallies[0], tallies[1])
    order = hashes.argsort()
    ngram_starts = find_run_starts(hashes := hashes[order])
    counts = np.add.reduceat(tallies[2][order], ngram_starts)
    return hashes[ngram_starts], np.vstack(
        [tallies[:2].take(order[ngram_starts], axis=1), counts]
    )


def _count_partition_ngrams(
    depth: int, shorter: Broadcast, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    candidates = (
        _find_candidate_ngrams(depth, shorter.value, *tokenized)
        for tokenized in _tokenize_batches(batches)
    )
    for group in batch_by_weight(
        candidates, _NGRAMS_PER_AGGREGATION, lambda pairs: pairs.shape[1]
    ):
        yield from _flush_partial_counts(group, buckets)


def _flush_partial_counts(
    group: list[np.ndarray], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the buffered (context, suffix) pairs in hash order, clearing `group`.

    The pairs are copied and emitted in small batches, because both the Python worker and its
    executor retain the memory allocated for their largest batch.
    """
    order = np.concatenate([_combine_hashes(*pairs) for pairs in group]).argsort()
    pairs = np.hstack(group)
    group.clear()
    for start in range(0, len(order), _NGRAMS_PER_BATCH):
        batch = pairs.take(order[start : start + _NGRAMS_PER_BATCH], axis=1)
        ngram_starts = find_run_starts(hashes := _combine_hashes(*batch))
        ngram_counts = np.vstack(
            [
                batch.take(ngram_starts, axis=1),
                np.diff(ngram_starts, append=len(hashes)),
            ]
        )
        bucket_starts = find_run_starts(
            bucket_ids := ((hashes[ngram_starts] >> 32) * buckets) >> 32
        )
        blobs = [
            chunk.tobytes() for chunk in np.hsplit(ngram_counts, bucket_starts[1:])
        ]
        yield pa.record_batch({"bucket": bucket_ids[bucket_starts], "tallies": blobs})
