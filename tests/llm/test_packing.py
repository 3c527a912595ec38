"""Tests that sequence packing places each token exactly once, with no gaps and bounded padding."""

import zlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bridgelens.llm import packing, queries
from bridgelens.llm.packing import PackingConfig, Piece, pack_documents
from bridgelens.llm.pieces import (
    PRE_TOKEN_PATTERN,
    build_character_classes,
    pack_ids,
    pre_tokenize,
    get_tokenizer_path,
)
from tests.llm.corpus import create_documents_df, random_words, read_table_rows
from tests.support import collect_records, tuples

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
CHARACTER_CLASSES = build_character_classes()


def reference_token_ids(
    texts: dict[int, str | None], tokenizer_name: str = BYTE_LEVEL_TOKENIZER
) -> dict[int, list]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def validate_sequence_lengths(
    pieces: list[dict], token_ids: dict[int, list], capacity: int
) -> list[int]:
    """Assert that pieces cover documents and sequences exactly, and return the sequence lengths."""
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        tokens, start = token_ids[piece["doc_id"]], piece["start"]
        assert start == doc_offsets[piece["doc_id"]] and piece["doc_tokens"] == len(
            tokens
        )
        assert piece["ids_crc32"] == zlib.crc32(
            pack_ids(tokens[start : start + piece["length"]])
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == seq_lengths[piece["sequence_id"]] and piece["length"] > 0
        )
        seq_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert max(seq_lengths.values()) <= capacity
    return list(seq_lengths.values())


def windows(config: PackingConfig, lengths: list[int]) -> list[tuple[list[int], bool]]:
    pieces = (Piece(0, 0, length, pack_ids([0] * length)) for length in lengths)
    return [
        ([piece.length for piece in window], is_open)
        for window, is_open in config.windows(pieces)
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.text("''rrevlstdmS1½.\0é😀  \n\x1c\u3000", max_size=20), max_size=4))
def test_pre_tokenize_matches_regex(texts):
    assert pre_tokenize(texts, CHARACTER_CLASSES).to_pylist() == list(
        map(PRE_TOKEN_PATTERN.findall, texts)
    )


def test_uses_best_fit_and_evicts_fullest_window():
    actual = windows(
        PackingConfig(10, open_windows=2, max_padding=10), [5, 7, 2, 10, 6, 5]
    )
    assert actual == [([10], False), ([7, 2], False), ([5, 5], False), ([6], True)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 40)), st.integers(1, 4), st.integers(0, 16))
def test_open_windows_and_padding_stay_within_limits(
    lengths, open_windows, max_padding
):
    actual = windows(PackingConfig(16, open_windows, max_padding), lengths)
    assert sum(sum(window) for window, _ in actual) == sum(lengths)
    assert sum(is_open for _, is_open in actual) <= open_windows
    assert all(
        is_open or 16 - max_padding <= sum(window) <= 16 for window, is_open in actual
    )


def test_multilevel_merge_preserves_edge_case_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_PARTITIONS", 2)
    edge_cases = [
        None,
        "",
        "<|endoftext|> it's  \0\x85\xad 漢😀\n\n",
        "long " * 20_000,
        *["tie"] * 9,
    ]
    texts = dict(
        enumerate(
            [
                *edge_cases,
                *(" ".join(random_words(seed, seed % 17)) for seed in range(150)),
            ]
        )
    )
    docs_df = create_documents_df(
        spark, [*texts.items(), (3, texts[3]), (None, "lost")]
    )
    config = PackingConfig(64, open_windows=3, max_padding=4)
    pieces_df = queries.piece_layout(
        pack_documents(
            docs_df.repartition(5), get_tokenizer_path(BYTE_LEVEL_TOKENIZER), config
        )
    )
    assert (
        sum(
            length < 60
            for length in validate_sequence_lengths(
                collect_records(pieces_df), reference_token_ids(texts), 64
            )
        )
        <= 3
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    texts = {
        doc_id: "a" + " a" * (length - 2) for doc_id, length in enumerate([8, 5, 4, 2])
    }
    token_ids = reference_token_ids(texts)
    config = PackingConfig(capacity=8)
    pieces_df = pack_documents(
        create_documents_df(spark, texts.items()),
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        config,
    )
    assert sorted(
        tuples(packing.assemble_sequences(pieces_df, config, 9), "lengths", "ids")
    ) == [
        ([4], pack_ids(token_ids[2])),
        ([5, 2], pack_ids([*token_ids[1], *token_ids[3], 9])),
        ([8], pack_ids(token_ids[0])),
    ]


def test_supports_other_tokenizer_types(spark):
    texts = {1: "Hello,  World", 2: None}
    tokenizer_name = "word_bpe_49k.json"
    actual = tuples(
        pack_documents(
            create_documents_df(spark, texts.items()),
            get_tokenizer_path(tokenizer_name),
        ),
        "doc_id",
        "ids",
    )
    assert actual == [
        (doc_id, pack_ids(token_ids))
        for doc_id, token_ids in reference_token_ids(texts, tokenizer_name).items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        create_documents_df(spark, []), get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    ).isEmpty()


def test_sample_packing_efficiency_exceeds_99_percent(spark, sample_dir):
    token_ids = reference_token_ids(
        dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    )
    lengths = validate_sequence_lengths(
        collect_records(queries.packed_sequences(spark, sample_dir)), token_ids, 1024
    )
    assert sum(lengths) > 0.99 * 1024 * len(lengths)
