"""Tests that chunked BPE encoding produces the same token ids as single-pass encoding."""

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bridgelens.llm import bpe
from bridgelens.llm.pieces import PRE_TOKEN_PATTERN, pack_ids, get_tokenizer_path
from tests.builders import create_df
from tests.llm.corpus import create_documents_df, read_table_rows
from tests.support import tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "we'll 're''s  <|endoftext|>\r\n\n 12½ \0\x1c\x85\xa0 漢字😀é",
    "x" * 3000 + " " * 3000 + "'s" * 3000,
    "A long text, isn't it?\n\n" * 5000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("chunking", [{}, {"chunk_length": 97, "overlap": 9}])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, sample_dir, vocabulary, chunking
):
    texts = EDGE_CASE_TEXTS + [
        text for (text,) in read_table_rows(sample_dir, "documents", "text")[:100]
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (5, texts[5]), (None, "lost")]
    )
    result_df = bpe.encode(docs_df, vocabulary, **chunking)
    result_df = result_df.withColumn("text", bpe.decode("ids", vocabulary))
    reference = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    expected = [
        (reference.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert tuples(result_df) == [
        (doc_id, len(ids), pack_ids(ids), raw)
        for doc_id, (ids, raw) in enumerate(expected)
    ]


@settings(deadline=None, max_examples=1000)
@given(st.text("'relsa1. \n", max_size=40), st.integers(1, 9), st.integers(0, 6))
def test_merged_chunk_boundaries_match_single_pass(text, length, overlap):
    chunks = [
        bpe.find_chunk_boundaries(text[start : start + length + overlap], start)
        for start in range(0, len(text), length)
    ]
    assert (
        bpe.merge_chunk_boundaries(text, chunks)
        == np.cumsum([0, *map(len, PRE_TOKEN_PATTERN.findall(text))]).tolist()
    )


def test_decodes_partial_character_to_bytes_and_unknown_ids_to_null(spark, vocabulary):
    packed = [pack_ids([vocabulary.ranks[b"\xc3"]]), pack_ids([1, 10**6]), None]
    ids_df = create_df(spark, {"number": "int", "ids": "binary"}, enumerate(packed))
    decoded_df = ids_df.select("number", bpe.decode("ids", vocabulary))
    assert tuples(decoded_df) == [(0, b"\xc3"), (1, None), (2, None)]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(create_documents_df(spark, []), vocabulary).isEmpty()
