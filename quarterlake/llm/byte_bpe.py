"""Byte-level BPE encoding, with character offsets, and decoding.

The ``tokenizers`` library operates on characters, so each byte is mapped to one printable character. Decoding
reverses that mapping. A token may contain only part of a multi-byte character. When encoding, that token's
offsets span the whole character; when decoding, a window of token ids may start or end mid-character.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from quarterlake.llm.batches import (
    arrow_schema,
    byte_lengths,
    from_binary,
    map_last_column,
    share,
    select_texts,
    to_binary,
    to_lists,
)
from quarterlake.llm.tokens import TEXT_BYTES_PER_BATCH, TOKEN_DTYPE, WordEncoder

# Pre-tokenization pattern. BPE merges never cross the boundaries of a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ENCODED_SCHEMA = (
    "n_tokens bigint, token_ids binary, char_starts array<int>, char_ends array<int>"
)
DECODED_SCHEMA = (
    "decoded binary, text string, leading_bytes binary, trailing_bytes binary"
)

# Printable Latin-1 bytes other than space map to themselves; the rest map to consecutive code points from 256.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
CHARACTER_OF_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
BYTE_OF_CHARACTER = {character: byte for byte, character in CHARACTER_OF_BYTE.items()}

_UTF8_CONTINUATION_PATTERN = re.compile(rb"[\x80-\xbf]{0,3}")


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a BPE rank file with one Base64-encoded token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer that always merges the adjacent pair whose concatenation has the lowest rank."""
    vocabulary = {
        token.decode("latin-1").translate(CHARACTER_OF_BYTE): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split_index in range(1, len(token))
        if token[:split_index] in vocabulary and token[split_index:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


@dataclass(frozen=True)
class ByteCodec:
    """Encodes and decodes DataFrames with a byte-level ``tokenizer``."""

    tokenizer: Tokenizer

    @classmethod
    def from_file(cls, path: str | Path) -> ByteCodec:
        """Load a codec from a ``tokenizers`` JSON file or a rank file."""
        is_json = Path(path).suffix == ".json"
        return cls(
            Tokenizer.from_file(str(path))
            if is_json
            else tokenizer_from_ranks(read_ranks(path))
        )

    def token_bytes(self) -> pa.Array:
        """Return the raw bytes of every token, indexed by token id."""
        tokens_by_id = {
            token_id: token for token, token_id in self.tokenizer.get_vocab().items()
        }
        tokens = (
            tokens_by_id.get(token_id, "") for token_id in range(max(tokens_by_id) + 1)
        )
        return pa.array(
            [token.translate(BYTE_OF_CHARACTER).encode("latin-1") for token in tokens],
            pa.binary(),
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize each row into ``doc_id, n_tokens, token_ids, char_starts, char_ends``, without special tokens.

        Token ``i`` spans the code points from ``char_starts[i]`` to ``char_ends[i]`` (exclusive). Null or empty text
        yields no tokens, and long text is never truncated. Rows are processed independently, so null ids and duplicate
        rows are preserved. Other columns are ignored, empty input yields empty output, and there is no shuffle.
        """
        broadcast = self._shared(docs_df)
        return map_last_column(
            select_texts(docs_df),
            lambda texts: _encode(texts, *broadcast.value),
            ENCODED_SCHEMA,
            TEXT_BYTES_PER_BATCH,
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids``, adding or replacing the columns ``decoded, text, leading_bytes, trailing_bytes``.

        ``decoded`` holds the exact bytes. A partial character at either end goes into ``leading_bytes`` or
        ``trailing_bytes`` instead of ``text``, so adjacent windows can be concatenated losslessly. Invalid bytes
        in between become U+FFFD. Null ``token_ids`` are treated as empty; an out-of-range id raises an error.
        """
        broadcast = share(df.sparkSession, self.token_bytes())
        passthrough_df = df.drop(*arrow_schema(DECODED_SCHEMA).names)
        nested_df = passthrough_df.select(
            F.struct("*").alias("row"),
            F.coalesce("token_ids", F.lit(b"")).alias("packed"),
        )
        decoded_df = map_last_column(
            nested_df,
            lambda packed_ids: _decode(packed_ids, broadcast.value),
            DECODED_SCHEMA,
        )
        return decoded_df.select("row.*", *decoded_df.columns[1:])

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Run the equivalent of :meth:`encode` then :meth:`decode` with one Python worker per task instead of two."""
        broadcast = self._shared(docs_df)

        def encode_and_decode(texts: pa.Array) -> list:
            encoder, token_bytes = broadcast.value
            n_tokens, packed_ids, *char_offsets = _encode(texts, encoder, token_bytes)
            return [
                n_tokens,
                packed_ids,
                *char_offsets,
                *_decode(packed_ids, token_bytes),
            ]

        return map_last_column(
            select_texts(docs_df),
            encode_and_decode,
            f"{ENCODED_SCHEMA}, {DECODED_SCHEMA}",
            TEXT_BYTES_PER_BATCH,
        )

    def _shared(self, df: DataFrame) -> Broadcast:
        return share(df.sparkSession, (WordEncoder(self.tokenizer), self.token_bytes()))


def _encode(texts: pa.Array, encoder: WordEncoder, token_bytes: pa.Array) -> list:
    token_ids, offsets = encoder.encode(texts)
    starts, ends = _character_offsets(
        texts, byte_lengths(token_bytes)[token_ids], offsets
    )
    return [
        np.diff(offsets),
        to_binary(token_ids, offsets),
        to_lists(starts, offsets),
        to_lists(ends, offsets),
    ]


def _decode(packed_ids: pa.Array, token_bytes: pa.Array) -> list:
    token_ids, offsets = from_binary(packed_ids, TOKEN_DTYPE)
    data, token_byte_offsets = from_binary(token_bytes.take(token_ids))
    windows = to_binary(data, token_byte_offsets[offsets])
    return [windows, *map(list, zip(*map(whole_characters, windows.to_pylist())))]


def whole_characters(data: bytes) -> tuple[str, bytes, bytes]:
    """Decode UTF-8 ``data`` and return the text plus the bytes of any leading and trailing partial characters."""
    leading_bytes = _UTF8_CONTINUATION_PATTERN.match(data)[0]
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    return (
        decoder.decode(data[len(leading_bytes) :]),
        leading_bytes,
        decoder.getstate()[0],
    )


def _character_offsets(
    texts: pa.Array, token_lengths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Derive each token's character span from its byte length, as tokens cover the bytes without gaps or overlaps."""
    data, text_byte_offsets = from_binary(texts)
    cumulative_chars = np.zeros(len(data) + 1, np.int32)
    np.cumsum(data & 0xC0 != 0x80, out=cumulative_chars[1:])
    text_starts = np.repeat(cumulative_chars[text_byte_offsets[:-1]], np.diff(offsets))
    byte_ends = np.cumsum(token_lengths)
    return (
        cumulative_chars[byte_ends - token_lengths + 1] - 1 - text_starts,
        cumulative_chars[byte_ends] - text_starts,
    )
