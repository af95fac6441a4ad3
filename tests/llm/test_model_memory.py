"""Check the memory usage of the context-mixing model."""

import platform
import tracemalloc
from mmap import PAGESIZE
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from quarterlake.llm import context_mixing, unigram
from quarterlake.llm.byte_counts import bit_counts, build_count_table
from quarterlake.llm.context_mixing import (
    LEVEL_BITS,
    Coder,
    Mixer,
    extract_events,
    iter_context_keys,
    iter_predictions,
    quantize_counters,
)
from tests.llm.support import generate_text


def measure_peak_memory(func, *args):
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_high_cardinality_event_lookup_has_low_memory_overhead():
    events = np.random.default_rng(0).integers(0, 1 << 63, 400_000).astype(np.uint64)
    ones = np.ones(len(events), np.int64)
    table = build_count_table((keys, 3 * ones) for keys in iter_context_keys(events))
    tracemalloc.start()
    try:
        chunk, log_odds, _ = next(iter_predictions([table], events, 2000, ones))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    assert peak_bytes < 115 * len(events)
    expected = [
        quantize_counters(bit_counts([table], keys) // 3 * 2).T >> LEVEL_BITS
        for keys in iter_context_keys(events[chunk])
    ]
    assert np.array_equal(log_odds, expected)


def test_coder_bounds_memory_by_processing_texts_in_chunks(monkeypatch):
    texts = pa.array([generate_text(number, 300) for number in range(4)] * 500)
    events, offsets = extract_events(texts[:4])
    tables = [
        build_count_table(
            (keys, np.ones(len(events), np.int64)) for keys in iter_context_keys(events)
        )
    ]
    expected = Coder(tables, Mixer()).costs(events, offsets)
    monkeypatch.setattr(context_mixing, "BYTES_AT_ONCE", 1 << 16)
    monkeypatch.setattr(context_mixing, "CELL_BITS", 16)
    (costs, sizes), peak_bytes = measure_peak_memory(
        Coder(tables, Mixer()).code_lengths, texts
    )
    assert np.array_equal(costs, np.tile(expected, 500))
    assert peak_bytes < 3 * sizes.sum()


def test_chunking_preserves_token_scores(monkeypatch):
    texts = pa.array(
        ["", *(generate_text(number) for number in range(30)), " völlig  FREMD "]
    )
    tokens = unigram.tokenise(pa.array([generate_text(0, 10)]))[0]
    frequent_tokens = unigram.FrequentTokens(tokens, np.arange(len(tokens)) / -7)
    expected = frequent_tokens.partial_scores(texts)
    monkeypatch.setattr(unigram, "SLICE_BYTES", 1000)
    assert frequent_tokens.partial_scores(texts) == expected
    assert expected[-1][-1].as_py() == ["völlig", "fremd"]


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="only glibc's allocator is asked to release memory",
)
def test_freed_numpy_memory_is_released_to_os():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * PAGESIZE

    pool_backend = pa.default_memory_pool().backend_name
    context_mixing.release_freed_memory()
    live_arrays = [np.ones(1 << 16, np.uint8) for _ in range(2001)][::100]
    rss_before = get_rss_bytes()
    context_mixing.release_freed_memory()
    assert rss_before - get_rss_bytes() > 64 << 20
    assert (
        all(map(np.all, live_arrays))
        and pa.default_memory_pool().backend_name == pool_backend
    )
