"""Byte-level BPE with parallel pre-tokenization of long texts.

A text is split into overlapping chunks, and each is scanned as if a pre-token began at its start.
That assumption may be wrong, but the scanner is stateless, so adjacent chunks agree from their
first shared boundary onward. The chunks are joined there, and BPE merges are applied by rank within
each pre-token. The token ids match those of a single scan over the whole text.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.arrays import iter_text_slices
from bridgelens.llm.documents import get_texts_by_id
from bridgelens.llm.pieces import ID_BYTES, PRE_TOKEN_PATTERN, PieceEncoder
from bridgelens.llm.tasks import map_batches_to_rows, map_rows
from bridgelens.session import get_shuffle_partitions

# Maximum characters the scanner reads past a boundary, e.g. to distinguish 'll from 'l.
_LOOKAHEAD = 2
_OFFSET_DTYPE = np.dtype("<i4")
_ENCODED_SCHEMA = "id bigint, ids binary"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from each token's bytes to its rank, which is also its token id."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def piece_encoder(self) -> PieceEncoder:
        """Build an encoder that applies BPE merges without pre-tokenizing its input again."""
        encoding = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )
        return PieceEncoder(encoding.encode_ordinary)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_length: int = 1 << 15,
    overlap: int = 256,
) -> DataFrame:
    """Return each document's id, `n_tokens` and token `ids` as little-endian 32-bit integers.

    Null or empty texts have no tokens. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. A text that fits in a single chunk is never shuffled.

    Args:
        chunk_length: the stride between chunk starts, in characters.
        overlap: extra characters scanned per chunk. Does not affect the token ids.
    """
    if chunk_length < 1 or overlap < 0:
        raise ValueError("a chunk needs a positive length and no negative overlap")
    texts = get_texts_by_id(documents, id_column, text_column)
    is_single_chunk = F.octet_length("text") <= chunk_length
    encode_single = partial(_encode_unchunked, vocabulary)
    single_chunk_df = map_batches_to_rows(
        texts.filter(is_single_chunk), encode_single, _ENCODED_SCHEMA
    )

    num_partitions = get_shuffle_partitions(documents.sparkSession)
    chunk_schema = "id bigint, start int, text string"
    chunks = map_rows(
        texts.filter(~is_single_chunk),
        partial(_split_into_chunks, chunk_length, overlap),
        chunk_schema,
    )
    chunks = chunks.repartition(num_partitions, "id", "start")
    scanned_df = map_rows(
        chunks, partial(_scan, chunk_length), f"{chunk_schema}, bounds binary"
    )
    grouped_df = (
        scanned_df.repartition(num_partitions, "id")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "text", "bounds"))).alias(
                "chunks"
            )
        )
    )
    multi_chunk_df = map_rows(
        grouped_df, partial(_encode_chunked, vocabulary), _ENCODED_SCHEMA
    )

    n_tokens = (F.length("ids") / ID_BYTES).cast("bigint").alias("n_tokens")
    return single_chunk_df.union(multi_chunk_df).select(
        F.col("id").alias(id_column), n_tokens, "ids"
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to raw bytes, since a token may hold only part of a character.

    The result is null if the ids are null or one of them is not in the vocabulary.
    """
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(tokens_by_id) + 1
    tokens = pa.array(map(tokens_by_id.get, range(unknown_id + 1)), pa.binary())

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        rows = packed_ids.fill_null(b"").to_pylist()
        token_bytes = tokens.take(
            np.minimum(np.frombuffer(b"".join(rows), "<u4"), unknown_id)
        )
        offsets = pa.array(np.cumsum([0, *map(len, rows)]) // ID_BYTES, pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=packed_ids.is_null()),
            b"",
        )

    return F.arrow_udf(decode_batch, "binary")(ids)


def find_chunk_boundaries(chunk: str, start: int) -> np.ndarray:
    """Find pre-token boundaries, assuming one at `start`. Omit unreliable ones near the chunk end."""
    offsets = np.cumsum([0, *map(len, PRE_TOKEN_PATTERN.findall(chunk))])
    return (start + offsets[offsets <= max(len(chunk) - _LOOKAHEAD, 0)]).astype(
        _OFFSET_DTYPE
    )


def merge_chunk_boundaries(text: str, chunks: list[np.ndarray]) -> list[int]:
    """Merge ordered per-chunk boundaries into the exact pre-token boundaries of the text.

    If a pre-token extends past the overlap, the text is rescanned until it realigns with a chunk.
    """
    bounds = [0]
    for candidates in [*chunks, np.array([len(text)])]:
        while bounds[-1] <= candidates[-1]:
            index = np.searchsorted(candidates, bounds[-1])
            if candidates[index] == bounds[-1]:
                bounds.extend(candidates[index + 1 :].tolist())
                break
            bounds.append(PRE_TOKEN_PATTERN.match(text, bounds[-1]).end())
    return bounds


def _encode_unchunked(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    encoder = vocabulary.piece_encoder()
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        encoded = encoder.encode_texts(batch["text"].to_pylist())
        yield from zip(batch["id"].to_pylist(), encoded, strict=True)


def _split_into_chunks(
    length: int, overlap: int, texts: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, text in texts:
        for start in range(0, len(text), length):
            yield doc_id, start, text[start : start + length + overlap]


def _scan(length: int, chunks: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, start, text in chunks:
        yield doc_id, start, text[:length], find_chunk_boundaries(text, start).tobytes()


def _encode_chunked(
    vocabulary: Vocabulary, documents: Iterator[tuple]
) -> Iterator[tuple]:
    encoder = vocabulary.piece_encoder()
    for doc_id, chunks in documents:
        text = "".join(chunk["text"] for chunk in chunks)
        bounds = merge_chunk_boundaries(
            text, [np.frombuffer(chunk["bounds"], _OFFSET_DTYPE) for chunk in chunks]
        )
        yield doc_id, encoder.encode(text[start:end] for start, end in pairwise(bounds))
