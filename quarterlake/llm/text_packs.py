"""Pack many texts into one compressed row to reduce their size in the JVM, in Arrow and on disk."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quarterlake.llm.batches import lengths_to_offsets, to_binary

PACK_SCHEMA = "copies array<bigint>, lengths array<bigint>, texts binary"


def pack(copies: Mapping[bytes, int]) -> dict:
    """Pack texts and their occurrence counts into one compressed ``PACK_SCHEMA`` row."""
    compressed = pa.compress(b"".join(copies), "zstd", asbytes=True)
    return {
        "copies": list(copies.values()),
        "lengths": list(map(len, copies)),
        "texts": compressed,
    }


def unpack_text_counts(packs: pa.Table | pa.RecordBatch) -> Counter[bytes]:
    """Decompress ``packs`` and sum the occurrence counts for each distinct text."""
    text_counts = Counter()
    for counts, lengths, compressed in zip(
        packs["copies"], packs["lengths"], packs["texts"]
    ):
        offsets = lengths_to_offsets(lengths.as_py()).tolist()
        decompressed = pa.decompress(
            compressed.as_buffer(), offsets[-1], "zstd", asbytes=True
        )
        for (start, stop), count in zip(pairwise(offsets), counts.as_py()):
            text_counts[decompressed[start:stop]] += count
    return text_counts


def text_counts_to_table(copies: Mapping[bytes, int]) -> pa.Table:
    """Build an Arrow table with one row per ``text`` and its occurrence count in ``copies``."""
    texts = to_binary(
        np.frombuffer(b"".join(copies), np.uint8),
        lengths_to_offsets(list(map(len, copies))),
    )
    return pa.table({"text": texts.view(pa.string()), "copies": list(copies.values())})
