"""Pre-tokenization for byte-level BPE, and encoding of pre-tokens (pieces) as packed token ids."""

import os
import struct
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Splits text into pre-tokens. BPE merges never cross a pre-token boundary.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Contractions and character classes for the vectorized implementation of the same pattern.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CHARACTER_CLASS_PATTERN = regex.compile(r"(\s+)|(\p{L}+)|(\p{N}+)")
_WHITE_SPACE, _BETWEEN_TEXTS = 1, 4

# Token ids are stored as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_LENGTH = 64


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def build_character_classes() -> np.ndarray:
    """Build a code point lookup table: 1 for whitespace, 2 for letters, 3 for numbers, else 0."""
    code_points = np.arange(0x110000, dtype="<u4")
    class_table = np.zeros(len(code_points), np.uint8)
    for match in _CHARACTER_CLASS_PATTERN.finditer(
        code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        class_table[match.start() : match.end()] = match.lastindex
    return class_table


def pre_tokenize(texts: list[str], class_table: np.ndarray) -> pa.LargeListArray:
    """Find each text's `PRE_TOKEN_PATTERN` matches without creating a Python object per match."""
    joined = "".join(f"{text}\0" for text in texts) + "\0"
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64) - 1
    classes = class_table[code_points]
    classes[text_ends] = _BETWEEN_TEXTS
    is_start = np.append(True, classes[1:] != classes[:-1])
    is_start[text_ends] = True

    # The last whitespace character before non-whitespace starts a pre-token. If it is a space, it
    # becomes the prefix of what follows.
    is_last_whitespace = (
        is_start[1:] & (classes[:-1] == _WHITE_SPACE) & (classes[1:] != _BETWEEN_TEXTS)
    )
    is_start[:-1] |= is_last_whitespace
    is_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = (is_start & (code_points == ord("'"))).nonzero()[0]
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(contraction):
            matches = matches[code_points[matches + offset] == ord(char)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True

    data = joined.encode()
    starts = is_start.nonzero()[0]
    offsets = (np.frombuffer(data, np.uint8) >> 6 != 0b10).nonzero()[0][starts]
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (offsets, data))
    )
    bounds = np.append(0, np.searchsorted(starts, text_ends) - np.arange(len(texts)))
    is_text = classes[starts[:-1]] != _BETWEEN_TEXTS
    return pa.LargeListArray.from_arrays(bounds, pre_tokens.filter(is_text))


class PieceEncoder(dict):
    """Encodes pre-tokens with a BPE merge function, using a bounded cache because most repeat."""

    def __init__(self, merge_fn: Callable[[str], list[int]]):
        self._merge = merge_fn
        self._classes = build_character_classes()

    def __missing__(self, pre_token: str) -> bytes:
        packed = pack_ids(self._merge(pre_token))
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed
        return packed

    def encode(self, pre_tokens: Iterable[str]) -> bytes:
        """Encode pre-tokens and concatenate their packed token ids."""
        return b"".join(map(self.__getitem__, pre_tokens))

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token ids, looking up each distinct pre-token only once."""
        pre_tokens = pre_tokenize(texts, self._classes)
        dict_array = pre_tokens.values.dictionary_encode()
        packed = pa.array(
            map(self.__getitem__, dict_array.dictionary.to_numpy(False)),
            pa.large_binary(),
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            pre_tokens.offsets, packed.take(dict_array.indices)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
