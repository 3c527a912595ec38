"""Parity sketches of shingle sets, with the bounds needed for an exact similarity join.

Each shingle flips the bit indexed by its 64-bit hash. Shingles common to two sets cancel out, so
the Hamming distance between two sketches is at most the size of the sets' symmetric difference. A
sketch is stored as a sorted list of set-bit positions. It can be compressed in two ways that
preserve this bound: XOR folding, or splitting it into segments compared by their XOR digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bridgelens.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    find_run_starts,
    hash_words,
    iter_text_slices,
)

BAND_BITS = 6
_MIN_SEGMENTS = 64
_FOLDED_BITS_PER_SHINGLE = 4


def get_size_band(size: int) -> int:
    """Return the size band of a set. Band b covers sizes in (2^(b-1), 2^b]."""
    return (size - 1).bit_length()


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose `words`-word shingles have a Jaccard similarity of at least `percent`."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def sketches(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sketch. Texts with too few words get one shingle, or none if blank."""
        padding = self.words - 1
        for text_slice in iter_text_slices(texts):
            hashes, _, bounds = hash_words(texts[text_slice])
            padded = np.insert(hashes, np.repeat(bounds[1:], padding), 0)
            shingles = padded[: len(padded) - padding]
            for offset in range(1, self.words):
                shingles = (
                    shingles * GOLDEN_RATIO_64 + padded[offset : offset + len(shingles)]
                )
            shingles = mix64(shingles)
            starts = bounds[:-1] + padding * np.arange(len(bounds) - 1)
            for start, n_words in zip(
                starts.tolist(), np.diff(bounds).tolist(), strict=True
            ):
                yield distinct(
                    shingles[start : start + max(n_words - padding, min(n_words, 1))]
                )

    def max_difference(self, size, other_size):
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def signatures(self, sketch: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the segment digests, and how many can be pruned, for each candidate size band.

        A pair is compared in the band of its larger set. Matching sets differ in at most
        `max_difference` segments, which allows prefix filtering: under any global ordering, their
        first `max_difference + 1` digests must overlap. Empty segments carry no information and
        are omitted; the rare sets left with too few digests all share the sentinel digest 0.
        """
        size = len(sketch)
        max_match_size = size * 100 // self.percent
        for band in (
            range(get_size_band(size), get_size_band(max_match_size) + 1)
            if size
            else ()
        ):
            band_max = 1 << band
            segment_bits = get_size_band(
                max(self.max_difference(band_max, band_max) * 3 // 2, _MIN_SEGMENTS)
            )
            digests = np.bitwise_xor.reduceat(
                sketch, find_run_starts(sketch >> (64 - segment_bits))
            )
            prefix_length = self.max_difference(size, min(band_max, max_match_size)) + 1
            if len(digests) < prefix_length:
                digests = np.append(digests, np.uint64(0))
            yield (digests << BAND_BITS | band).view(np.int64), max(
                len(digests) - prefix_length, 0
            )

    def may_link(
        self,
        size: int,
        folded: np.ndarray,
        other_sizes: np.ndarray,
        other_folded: np.ndarray,
    ):
        """Return a mask of the candidates that pass both the size and Hamming distance filters."""
        distance = np.bitwise_count(folded ^ other_folded).sum(axis=-1, dtype=np.int64)
        return np.maximum(distance, abs(other_sizes - size)) <= self.max_difference(
            size, other_sizes
        )


def fold_sketch(sketch: np.ndarray) -> bytes:
    """XOR-fold a sketch to a few bits per shingle. The resulting width is a power of two."""
    width = max(_FOLDED_BITS_PER_SHINGLE << get_size_band(len(sketch)), 64)
    flip_counts = np.bincount((sketch & (width - 1)).view(np.int64), minlength=width)
    return np.packbits(flip_counts & 1).tobytes()


def fold_to_common_width(folded: list[bytes]) -> np.ndarray:
    """Refold sketches to the narrowest width among them and return them as matrix rows."""
    n_words = min(map(len, folded)) // 8
    matrices = (
        np.frombuffer(sketch, np.uint64).reshape(-1, n_words) for sketch in folded
    )
    return np.array([np.bitwise_xor.reduce(matrix) for matrix in matrices])
