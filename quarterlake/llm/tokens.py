"""Tokenise Arrow batches with the ``tokenizers`` library, encoding each distinct word only once.

Between Spark stages, token ids are packed into one binary value of little-endian unsigned 32-bit integers.
Decode it with ``numpy.frombuffer(value, TOKEN_DTYPE)``. Spark's ``crc32`` and ``sha2`` can hash it directly.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quarterlake.llm.batches import (
    Batches,
    lengths_to_offsets,
    byte_lengths,
    from_binary,
    batch_slices,
    slices,
    to_binary,
)

TOKEN_DTYPE = np.dtype("<u4")
TEXT_BYTES_PER_BATCH = 4 << 20
TOKENIZER_BYTES_PER_BATCH = 1 << 15
MEMORY_BYTES = 40 << 20

_BYTES = np.arange(256)
_ASCII_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_ASCII_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_ASCII_PUNCTUATION = np.isin(_BYTES, list(b'!"#$%&()*+,-./'))
_ASCII_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_NON_SPACE_LEAD_BYTE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def vocabulary_path(file_name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / file_name


class WordEncoder:
    """Encodes text word by word, producing the same ids as running ``tokenizer`` on the full text.

    Text is split only at guaranteed token boundaries: before a space that precedes a visible character, before
    whitespace that follows one, and between a letter and a punctuation mark. This requires a tokenizer that splits
    there before merging and adds no prefix space. Broadcast the encoder so that each Python worker caches up to
    ``memory_bytes`` of words and their ids across tasks.
    """

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = MEMORY_BYTES):
        self._definition = tokenizer.to_str()
        self._tokenizer: Tokenizer | None = None
        self._memory_bytes = memory_bytes
        self._words = self._ids = pa.array([], pa.binary())
        self._ages = np.empty(0, np.int32)

    @classmethod
    def from_file(cls, path: str | Path) -> WordEncoder:
        """Load an encoder from a ``tokenizers`` JSON file. Executors do not need the file."""
        return cls(Tokenizer.from_file(str(path)))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Special-token strings are treated as plain text."""
        data, text_offsets = from_binary(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = to_binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_binary(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct ``words``, caching them with LRU eviction."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_hit = positions >= 0
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[is_hit]] = np.flatnonzero(is_hit)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        new_ids = [
            self._ask_library(new_words[word_slice])
            for word_slice in batch_slices(
                byte_lengths(new_words), TOKENIZER_BYTES_PER_BATCH
            )
        ]
        cached_words = pa.concat_arrays([self._words, new_words])
        cached_ids = pa.concat_arrays([self._ids, *new_ids])
        ages = np.concatenate(
            [np.where(is_hit, 0, self._ages + 1), np.zeros(len(new_words), np.int32)]
        )
        result = cached_ids.take(cache_indices)
        while cached_words.nbytes + cached_ids.nbytes > self._memory_bytes and len(
            ages
        ):
            keep_indices = np.argsort(ages, kind="stable")[: len(ages) * 3 // 4]
            cached_words = cached_words.take(keep_indices)
            cached_ids = cached_ids.take(keep_indices)
            ages = ages[keep_indices]
        self._words, self._ids, self._ages = cached_words, cached_ids, ages
        return result

    def _ask_library(self, words: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            # Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return to_binary(ids.values.to_numpy(), ids.offsets.to_numpy())


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(data < ord("0"))
    prev_byte, current_byte, next_byte = (
        data.take(candidates + shift, mode="clip") for shift in (-1, 0, 1)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        (current_byte == ord(" ")) & _NON_SPACE_LEAD_BYTE[next_byte]
        | _ASCII_SPACE[current_byte] & _ASCII_VISIBLE[prev_byte]
        | _ASCII_PUNCTUATION[current_byte] & _ASCII_LETTER[prev_byte]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class TokenGroup:
    """Consecutive documents of a partition with their token ids."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def iter_token_groups(
    batches: Batches, encoder: WordEncoder, end_id: int, group_tokens: int
) -> Iterator[TokenGroup]:
    """Tokenise ``doc_id, text`` batches, yielding groups of whole documents as they reach ``group_tokens``."""
    buffer: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def flush() -> TokenGroup:
        doc_ids, ids, lengths = zip(*buffer)
        buffer.clear()
        return TokenGroup(
            pa.concat_arrays(doc_ids),
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(lengths)),
        )

    remaining_tokens = group_tokens
    for batch in slices(batches, TEXT_BYTES_PER_BATCH):
        ids, offsets = encoder.encode(batch["text"], end_id)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_tokens)),
                len(batch),
            )
            chunk_ids = ids[offsets[start] : offsets[stop]]
            buffer.append(
                (
                    batch["doc_id"][start:stop],
                    chunk_ids,
                    np.diff(offsets[start : stop + 1]),
                )
            )
            remaining_tokens = remaining_tokens - len(chunk_ids)
            start = stop
            if remaining_tokens <= 0:
                remaining_tokens = group_tokens
                yield flush()
    if buffer:
        yield flush()
