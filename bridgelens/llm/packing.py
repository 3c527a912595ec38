"""Online, bounded-space bin packing of tokenized documents into training sequences.

Each partition keeps a fixed number of windows (bins) open. A piece goes into the best-fitting
window. If it fits in none, the fullest window is emitted to make room (bounded best fit; Csirik
and Johnson, 2001). Only windows still open at the end are shuffled, to be repacked with those from
other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from bridgelens.llm.arrays import iter_text_slices
from bridgelens.llm.documents import get_texts_by_id
from bridgelens.llm.pieces import ID_BYTES, PieceEncoder, pack_ids
from bridgelens.llm.tasks import map_batches_to_rows, map_rows
from bridgelens.operators.lineage import materialize_measured
from bridgelens.operators.rows import union_all

MERGED_PARTITIONS = 8

_PLACEMENT_SCHEMA = (
    "id bigint, start bigint, doc_tokens bigint, ids binary, length bigint, "
    "sequence_id bigint, offset bigint, left_open_in int"
)


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, beginning at token offset `start`."""

    id: int
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in this piece."""
        return len(self.ids) // ID_BYTES

    def part(self, offset: int, length: int) -> "Piece":
        """Return a slice of up to `length` tokens, starting at `offset`."""
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return Piece(self.id, self.start + offset, self.doc_tokens, ids)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequence length, open windows per task and maximum padding.

    A window is never evicted with more than `max_padding` tokens free: the piece that does not fit
    is split to fill it. Set `max_padding` to `capacity` to split only documents that are longer
    than a sequence.
    """

    capacity: int = 1024
    open_windows: int = 128
    max_padding: int = 32

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1:
            raise ValueError("packing needs at least one window of at least one token")

    def windows(self, pieces: Iterable[Piece]) -> Iterator[tuple[list[Piece], bool]]:
        """Pack a stream of pieces, yielding each window's pieces and whether it is still open."""
        bins: list[tuple[int, int, list[Piece]]] = []
        chunks = (
            piece.part(offset, self.capacity)
            for piece in pieces
            for offset in range(0, piece.length, self.capacity)
        )
        for index, piece in enumerate(chunks):
            at_window_limit = len(bins) == self.open_windows
            if at_window_limit and bins[-1][0] < piece.length < self.capacity:
                remaining, _, fullest = bins.pop(0)
                if remaining > self.max_padding:
                    fullest.append(piece.part(0, remaining))
                    piece = piece.part(remaining, piece.length)
                yield fullest, False

            best_fit = bisect_left(bins, (piece.length,))
            remaining, _, window = (
                bins.pop(best_fit)
                if best_fit < len(bins)
                else (self.capacity, index, [])
            )
            window.append(piece)
            if remaining == piece.length:
                yield window, False
            else:
                insort(bins, (remaining - piece.length, index, window))
        for _, _, window in bins:
            yield window, True


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    packing: PackingConfig = PackingConfig(),
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize texts with a `tokenizers` file, append `eos_token_id` and pack them into sequences.

    Every token belongs to exactly one piece. Returns one row per piece with the document id,
    `start`, `length`, the packed `ids`, `doc_tokens`, `sequence_id` and `offset`. Offsets start at
    0 and leave no gaps; sequence ids are unique but not consecutive. Ties between windows go to the
    least recently used one.

    A null or empty text yields only the EOS token, and special token strings are encoded as
    ordinary text. Rows with a null id are dropped, and duplicate ids keep the maximum text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return _place_pieces(
            packing, 0, _tokenize(tokenizer_json, pack_ids([eos_token_id]), batches)
        )

    texts = get_texts_by_id(documents, id_column, text_column)
    placements = map_batches_to_rows(texts, tokenize_and_pack, _PLACEMENT_SCHEMA)
    levels = []
    is_open = F.col("left_open_in").isNotNull()
    while True:
        placements, metrics = materialize_measured(
            placements, last=F.max("left_open_in")
        )
        if metrics["last"] is None or (levels and not metrics["last"]):
            break
        levels.append(placements.filter(~is_open))
        target_partition = (F.col("left_open_in") / MERGED_PARTITIONS).cast("int")
        pending = (
            placements.filter(is_open)
            .repartitionById(metrics["last"] // MERGED_PARTITIONS + 1, target_partition)
            .sortWithinPartitions(F.desc("length"), "id", "start")
            .select(*Piece._fields)
        )
        placements = map_rows(
            pending, partial(_place_pieces, packing, len(levels)), _PLACEMENT_SCHEMA
        )
    columns = "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    return union_all([*levels, placements]).select(
        F.col("id").alias(id_column), *columns
    )


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig(), pad_token_id: int = 0
) -> DataFrame:
    """Return the token `ids` and piece `lengths` (for attention masking) of each `sequence_id`.

    A sequence is padded to capacity unless its length is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    n_tokens = F.col("filled")
    padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(packing.capacity)
        * ID_BYTES
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("filled")
    )
    return sequences.select(
        "sequence_id",
        F.rpad(ids, padded_bytes.cast("int"), F.lit(pack_ids([pad_token_id]))).alias(
            "ids"
        ),
        F.col("pieces.length").alias("lengths"),
    )


def _place_pieces(
    packing: PackingConfig, level: int, pieces: Iterator[tuple]
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    windows = packing.windows(map(Piece._make, pieces))
    for sequence_id, (window, is_open) in enumerate(
        windows, level << 58 | partition_id << 32
    ):
        offset = 0
        for piece in window:
            yield *piece, piece.length, sequence_id, offset, (
                partition_id if is_open else None
            )
            offset += piece.length


def _tokenize(
    tokenizer_json: str, eos_bytes: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = _build_piece_encoder(tokenizer)
    for batch in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        texts = batch["text"].to_pylist()
        if encoder is None:
            encodings = (
                tokenizer.encode(text, add_special_tokens=False) for text in texts
            )
            encoded = (pack_ids(encoding.ids) for encoding in encodings)
        else:
            encoded = encoder.encode_texts(texts)
        for doc_id, ids in zip(batch["id"].to_pylist(), encoded, strict=True):
            yield Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + eos_bytes)


def _build_piece_encoder(tokenizer: Tokenizer) -> PieceEncoder | None:
    """Build a caching pre-token encoder for plain byte-level BPE; otherwise return None."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_supported = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if not is_supported:
        return None
    # The model maps printable bytes to themselves and the rest to code points starting at 256.
    alphabet = set(map(ord, pre_tokenizer.alphabet()))
    byte_to_unicode = dict(
        zip((byte for byte in range(256) if byte not in alphabet), count(256))
    )
    model = tokenizer.model

    def encode_pre_token(pre_token: str) -> list[int]:
        translated = pre_token.encode().decode("latin-1").translate(byte_to_unicode)
        return [token.id for token in model.tokenize(translated)]

    return PieceEncoder(encode_pre_token)
