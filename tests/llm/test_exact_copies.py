"""Tests for exact deduplication and its hash index."""

import hashlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from bridgelens.llm import queries
from bridgelens.llm.exact_copies import Directory, HashIndex, find_exact_duplicates
from tests.llm.corpus import assert_matches_sql, create_documents_df
from tests.support import tuples

LONG_TEXT = "x" * 1_000_000
TEXTS = [
    None,
    "",
    " ",
    "Ab",
    "aB",
    "ab ",
    "É B",
    "É b",
    "é b",
    "İ",
    *(LONG_TEXT + suffix for suffix in "aAb"),
]
TEXTS += ["hot"] * 100 + [f"text {number % 150}" for number in range(200)]


def brute_force_exact_dedup(texts: dict[int, str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    )


def test_hash_collisions_are_chained_and_resolved_by_content(
    spark, tmp_path, nothing_is_small
):
    docs_df = create_documents_df(
        spark, [*enumerate(TEXTS), (3, "Ab"), (4, "A"), (None, "ab")]
    )
    result_df = find_exact_duplicates(
        docs_df, index_folder=str(tmp_path), bucket_capacity=9, key_bits=6
    )
    assert tuples(result_df) == brute_force_exact_dedup(dict(enumerate(TEXTS)))

    index = HashIndex(spark, str(tmp_path))
    entries = tuples(index.entries(), "bucket", "key", "link")
    buckets = index.directory().buckets
    assert len(set(entries)) == len(entries) and max(link for *_, link in entries) > 2
    assert all(
        len({key for entry_bucket, key, _ in entries if entry_bucket == bucket}) <= 9
        for bucket in buckets
    )

    new_docs_df = create_documents_df(
        spark, [(1, "HOT"), (2, None), *((n, f"new {n}") for n in range(3, 60))]
    )
    assert tuples(index.lookup(new_docs_df, docs_df)) == [(1, 112), (2, 1)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_matches_sql_definition(spark, sample_dir):
    result_df = queries.exact_copy_groups(spark, sample_dir)
    assert_matches_sql(result_df, "exact_copy_groups", sample_dir)


def test_splits_only_buckets_over_capacity():
    assert Directory.grown(60, [3, 3, 1, 1, 0, 1, 1, 1], 4).buckets == [
        0,
        3,
        2,
        2,
        1,
        1,
        1,
        1,
    ]
    assert Directory.grown(60, [1, 1, 1, 1], 4).buckets == [0]


@given(st.lists(st.integers(0, 5), min_size=16, max_size=16), st.integers(5, 40))
def test_no_bucket_exceeds_its_capacity(histogram, capacity):
    directory = Directory.grown(60, histogram, capacity)
    bucket_sizes = defaultdict(int)
    for prefix, key_count in enumerate(histogram):
        bucket_sizes[directory.buckets[prefix >> (4 - directory.depth)]] += key_count
    assert max(bucket_sizes.values()) <= capacity
