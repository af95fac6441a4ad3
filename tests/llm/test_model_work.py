"""Check that the context-mixing model avoids redundant computation and that its optimizations preserve results."""

import numpy as np
import pyarrow as pa
import pytest

from quarterlake.llm import byte_counts, context_mixing
from quarterlake.llm.byte_counts import bit_counts, build_count_table
from quarterlake.llm.context_mixing import (
    Coder,
    Mixer,
    extract_events,
    iter_context_keys,
    iter_predictions,
    tally,
)
from tests.llm.support import generate_text


def table_for(events):
    return build_count_table(
        (keys, np.ones(len(events), np.int64)) for keys in iter_context_keys(events)
    )


def record_result_sizes(monkeypatch, func_name):
    """Spy on a ``context_mixing`` function and return a list that collects the length of each result."""
    sizes = []
    original = getattr(context_mixing, func_name)

    def spy(*args):
        result = original(*args)
        sizes.append(len(result))
        return result

    monkeypatch.setattr(context_mixing, func_name, spy)
    return sizes


def test_coder_caches_counter_lookups_across_calls(monkeypatch):
    tables = [
        table_for(
            extract_events(pa.array([generate_text(number) for number in range(20)]))[0]
        )
    ]
    first = pa.array([generate_text(30, 500)])
    second = pa.array([generate_text(30, 500) + " völlig fremd"])
    lookup_sizes = record_result_sizes(monkeypatch, "bit_counts")
    expected = Coder(tables, Mixer()).code_lengths(second)
    uncached_lookups = sum(lookup_sizes)

    coder = Coder(tables, Mixer())
    coder.code_lengths(first)
    lookup_sizes.clear()
    assert np.array_equal(coder.code_lengths(second), expected)
    assert 0 < sum(lookup_sizes) < uncached_lookups / 10


def test_events_differing_only_in_word_context_share_other_keys(monkeypatch):
    events = np.arange(1000, dtype=np.uint64) | np.uint64(0x6162636465 << 24)
    table = table_for(events)
    key_counts = record_result_sizes(monkeypatch, "_keys_of_kind")
    list(iter_predictions([table], events, 100))
    assert sorted(key_counts) == [1, 1, 1, 1, 1000]


def test_preaggregating_shared_contexts_preserves_count_table():
    events = extract_events(pa.array([generate_text(number) for number in range(20)]))[
        0
    ]
    assert np.array_equal(
        build_count_table(context_mixing.count_context_keys(*tally(events))),
        table_for(events),
    )


def test_bit_counts_match_brute_force_including_min_and_max_keys():
    rng = np.random.default_rng(0)
    keys = np.array(
        [
            context << 8 | byte
            for context in (0, 1, 2, 9, 2**56 - 1)
            for byte in range(256)
        ],
        np.uint64,
    )
    counts = (
        rng.integers(1, 1 << 40, len(keys))
        * (rng.random(len(keys)) < 0.1)
        * (keys >> 8 != 2)
    )
    counts[[0, -1]] = 3
    is_odd = (keys >> 8) % 2 == 1
    tables = [
        build_count_table([(keys[mask], counts[mask])])
        for mask in (is_odd & (counts > 0), ~is_odd & (counts > 0))
    ]

    def count_matches(key, shift, bit):
        return counts[keys >> shift == key >> shift & ~1 | bit].sum()

    query_keys = rng.permutation(keys)
    expected = [
        [
            [count_matches(key, shift, bit) for bit in (0, 1)]
            for shift in range(7, -1, -1)
        ]
        for key in query_keys.tolist()
    ]
    assert bit_counts([build_count_table([]), *tables], query_keys).tolist() == expected


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_key_count_serialization_round_trips(size):
    keys = np.sort(np.random.default_rng(0).integers(0, 1 << 64, size, np.uint64))
    counts = np.arange(size) ** 4
    deserialized = byte_counts._deserialize_key_counts(
        byte_counts._serialize_key_counts(keys, counts)
    )
    assert [values.tolist() for values in deserialized] == [
        keys.tolist(),
        counts.tolist(),
    ]


@pytest.mark.parametrize("values", [[0], [5, 0, 5, 0], [7]])
def test_factorize_distinguishes_zero_from_empty_slot(values):
    distinct, codes = context_mixing.factorize(np.array(values, np.uint64))
    assert (
        sorted(distinct) == sorted(set(values)) and distinct[codes].tolist() == values
    )


def test_predictions_are_contiguous_in_mixer_layout():
    events = extract_events(pa.array([generate_text(0)]))[0]
    _, log_odds, levels = next(iter_predictions([table_for(events)], events, 100))
    assert log_odds.mT.shape == (context_mixing.CONTEXTS, 100, 8)
    assert log_odds.mT.flags.c_contiguous and levels.mT.flags.c_contiguous


def test_evidence_levels_match_formula_for_small_and_large_counts():
    totals = np.append(np.arange(3000), 1 << 40)
    entries = context_mixing.quantize_counters(
        np.stack([totals // 3, totals - totals // 3], axis=1)
    )
    assert np.array_equal(
        entries % context_mixing.EVIDENCE_LEVELS,
        np.ceil(np.log2(1 + totals) / 1.5).clip(0, 7),
    )


@pytest.mark.parametrize("size", [1, 512, 1301])
@pytest.mark.parametrize("least, most", [(-300, 900), (-4000, -3000)])
def test_adaptive_costs_match_summed_per_bit_log_loss(size, least, most):
    step_bits = 8 * context_mixing.STEP_BYTES
    log_odds = np.random.default_rng(0).integers(
        least, most, (1 + context_mixing.CONTEXTS, 8 * size)
    )
    batches = np.hsplit(log_odds, range(step_bits, 8 * size, step_bits))
    weights, expected = np.eye(len(log_odds))[0], 0
    for inputs in (batch * context_mixing.LOG_ODDS_UNIT for batch in batches):
        likelihood = 1 / (
            1 + np.exp(np.minimum(-weights @ inputs, 2 * context_mixing.MAX_LOG_ODDS))
        )
        expected -= np.log2(likelihood).sum()
        weights += inputs @ (1 - likelihood) * context_mixing.TEXT_RATE / step_bits

    costs = context_mixing._adaptive_costs(
        (batch.T.astype(np.float32) for batch in batches), np.array([0, size])
    )
    assert costs.tolist() == pytest.approx([expected], rel=1e-6)
