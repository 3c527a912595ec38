"""NumPy and Arrow helpers for vectorized processing of text batches on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables for `bytes.translate` that map word bytes to 1 and separators to 0.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SLICE_BYTES = 1 << 19
_TALLY_VALUES = 1 << 22
_ROWS_PER_BATCH = 1 << 16


class HashedWords(NamedTuple):
    """Hashed words for a batch of texts. Text i spans `bounds[i]` to `bounds[i + 1]`."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `np.unique` for integers."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch of texts to keep temporary arrays small. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = find_run_starts((sizes.cumsum() - sizes) // _SLICE_BYTES).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def hash_words(texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> HashedWords:
    """Hash each word of each text to 64 bits after ASCII lowercasing. Null texts have no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    joined = b" ".join([*encoded, b" " * 8]).lower()
    is_word_byte = np.frombuffer(joined.translate(word_bytes), bool)
    starts, ends = np.diff(is_word_byte, prepend=False).nonzero()[0].reshape(-1, 2).T
    lengths = ends - starts

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    first_bytes = uint64_view[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    sums = first_bytes + lengths.astype(np.uint64) * GOLDEN_RATIO_64

    long_word_idx = (lengths > 8).nonzero()[0]
    extra_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_blocks)
    offsets = ranges(np.ones_like(extra_blocks), extra_blocks) * 8
    blocks = (
        uint64_view[starts[word_idx] + offsets]
        & BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    np.add.at(
        sums, word_idx, mix64(blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    )

    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return HashedWords(mix64(sums), first_bytes, np.searchsorted(starts, text_starts))


def count_values_partial(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count 64-bit values in bounded memory, yielding partial aggregates of `value` and `count`."""
    for batch in batch_by_weight(arrays, _TALLY_VALUES):
        values = np.concatenate(batch).view(np.int64)
        batch.clear()
        values.sort()
        starts = find_run_starts(values)
        counts = {"value": values[starts], "count": np.diff(starts, append=len(values))}
        yield from pa.table(counts).to_batches(_ROWS_PER_BATCH)


def batch_by_weight(items: Iterable, limit: int, weight_fn=len) -> Iterator[list]:
    """Group items into batches, yielding each batch once its total weight reaches `limit`."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item) + 1
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow record batches of a few megabytes. The inverse of `rows_of`."""

    def estimate_row_size(row: tuple) -> int:
        return sum(len(value) if hasattr(value, "__len__") else 32 for value in row)

    for batch in batch_by_weight(rows, 4 * _SLICE_BYTES, estimate_row_size):
        yield pa.record_batch(list(map(list, zip(*batch, strict=True))), schema=schema)
