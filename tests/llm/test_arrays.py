"""Tests for the array helpers against plain Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bridgelens.llm import arrays
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("aAbÉé\0 \t\n\v\x1c\xa0", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    hashes, _, bounds = arrays.hash_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(bounds).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_hash_depends_on_every_byte_of_long_word():
    words = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(arrays.hash_words(pa.array(words)).hashes)) == 100


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["x" * 2_000_000, None, "", *["y" * 300_000] * 5])
    batches = [
        texts[text_slice].to_pylist() for text_slice in arrays.iter_text_slices(texts)
    ]
    assert sum(batches, []) == texts.to_pylist() and len(batches) > 2


def test_partial_counts_sum_to_totals(monkeypatch):
    monkeypatch.setattr(arrays, "_TALLY_VALUES", 10)
    values = [np.arange(length) % 3 for length in range(9)]
    totals = Counter()
    for value, count in arrays.rows_of(arrays.count_values_partial(values)):
        totals[value] += count
    assert totals == Counter(np.concatenate(values).tolist())
