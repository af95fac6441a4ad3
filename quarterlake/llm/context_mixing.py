"""A byte-level language model based on online logistic context mixing (Mahoney, 2005).

Each text is lowercased, whitespace-normalized and terminated with a line feed, then predicted bit by bit:

1. Each context (the last one, two, three and four bytes, and the current word prefix) keeps a pair of counters
   per bit prefix of the current byte. Their log-odds are that context's prediction.
2. A gated mixer computes a weighted sum of the predictions. The gate selects the weight set from the bit
   position and the evidence levels of the most specific contexts.
3. An interpolated adaptive probability map (APM), indexed by the bit prefix, corrects the mixed log-odds.
4. A small final mixer is reset for each text and updated after every few hundred bytes.

All learning is online: a bit is always predicted before it is used for an update. Counts are summed over the whole
corpus, and the mixers and APMs trained on each block are averaged. Bytes with identical contexts are looked up once
per batch of texts.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.batches import (
    Batches,
    arrow_schema,
    lengths_to_offsets,
    byte_lengths,
    batch_slices,
    slices,
    concat_ranges,
    select_texts,
)
from quarterlake.llm.byte_counts import (
    KEY_BATCH_SIZE,
    HASH_MULTIPLIER,
    KEY_COUNTS_SCHEMA,
    ByteCounts,
    CountTables,
    KeyCounts,
    added,
    bit_counts,
    count_bytes,
    sorted_unique,
    serialize_fetched_counts,
    take_clipped,
    approx_argsort,
    run_starts,
    sum_counts_by_run,
)
from quarterlake.llm.corpus import sample_rows, limit_by_bytes
from quarterlake.llm.text_packs import (
    PACK_SCHEMA,
    text_counts_to_table,
    pack,
    unpack_text_counts,
)
from quarterlake.operators.joins import salted_join
from quarterlake.session import materialize

END = b"\n"
WORD_HASH = np.uint64(0xFFFFFF)
ORDERS = (1, 2, 3, 4)
CONTEXTS = len(ORDERS) + 1
PRIOR_COUNT = 0.2

LEVEL_BITS = 3
EVIDENCE_LEVELS = 1 << LEVEL_BITS
LOG_ODDS_UNIT = np.float32(1 / 128)
GATES = 8 * EVIDENCE_LEVELS**2
MAX_LOG_ODDS = 12
MAP_KNOTS = 2 * MAX_LOG_ODDS + 2
MIXER_RATE = 0.04
MAP_RATE = 0.03
TEXT_RATE = 0.25
STEP_BYTES = 512
MIN_BLOCKS = 16
MIN_STEPS = 128

BLOCK_BYTES = 16 << 20
BYTES_AT_ONCE = 2 << 20
CELL_BITS = 20
TALLIED_EVENTS = 1 << 20
DISTINCT_EVENTS_AT_ONCE = 3 << 18
EVENTS_AT_ONCE = 1 << 11
NUMBERS_AT_ONCE = 1 << 15
CACHE_LINE_BYTES = 64

# Indexed by byte and bit position (MSB first): the bit value, and the preceding bits prefixed with a sentinel 1.
_BIT = (np.arange(256)[:, None] >> (7 - np.arange(8)) & 1).astype(np.int16)
_BITS_SO_FAR = (np.arange(256, 512)[:, None] >> (8 - np.arange(8))).astype(np.int16)
# Out-of-range counts are clipped to the last entry, which is the highest level.
_LEVEL_OF_COUNT = (
    np.ceil(np.log2(np.arange(1, 1025)) / 1.5)
    .clip(0, EVIDENCE_LEVELS - 1)
    .astype(np.int16)
)
_LOWER_CASE_AND_SPACES = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
_PAIR_HASH = np.random.RandomState(0).randint(1 << 32, size=1 << 16, dtype=np.uint32)


def release_freed_memory() -> None:
    """Release unused memory from the Arrow and system (NumPy) allocators, as neither can reuse what the other frees."""
    for pool in pa.system_memory_pool(), pa.default_memory_pool():
        # release_unused() always acts on the current pool. The default pool is set last so that it stays current.
        pa.set_memory_pool(pool)
        pool.release_unused()


def _empty_aligned(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that fewer reads span two cache lines."""
    size = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(size + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        shape, dtype, buffer, offset=-buffer.ctypes.data % CACHE_LINE_BYTES
    )


def _normalize_whitespace(text: bytes) -> bytes:
    normalized = text.translate(_LOWER_CASE_AND_SPACES).strip()
    return b" ".join(normalized.split()) if b"  " in normalized else normalized


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one 64-bit event per byte to predict, and the offsets of the texts.

    From high to low bits, an event holds the byte, the four preceding bytes and a 24-bit hash of the word prefix.
    """
    streams = [
        _normalize_whitespace(text) + END
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    offsets = lengths_to_offsets(list(map(len, streams)))
    events = np.empty(offsets[-1], np.uint64)
    for batch in batch_slices(np.diff(offsets), 2 * NUMBERS_AT_ONCE):
        _fill_events(streams[batch], events[offsets[batch.start] : offsets[batch.stop]])
    # The first events of a text contain context bytes from the previous text. Replace those with line feeds.
    for position, mask in enumerate(
        np.array([0xFFFFFF, 0xFFFF, 0xFF], np.uint64) << 24
    ):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        events[indices] = events[indices] & ~mask | int.from_bytes(END * 8) & mask
    return events, offsets


def _fill_events(streams: list[bytes], events: np.ndarray) -> None:
    padded = b"".join([END * 7, *streams])
    windows = np.ndarray(len(events), "<u8", padded, strides=(1,))
    prev_pairs = np.ndarray(len(windows), "<u2", padded, offset=5, strides=(1,))
    prev_bytes = np.frombuffer(padded, np.uint8, len(windows), offset=6)

    hashes = np.cumsum(take_clipped(_PAIR_HASH, prev_pairs), dtype=np.uint32)
    word_starts = np.flatnonzero((prev_bytes == ord(" ")) | (prev_bytes == ord(END)))
    hashes -= take_clipped(hashes, word_starts).repeat(
        np.append(word_starts[1:], len(windows)) - word_starts
    )
    np.bitwise_and(windows, ~WORD_HASH, out=events)
    events |= hashes >> 8


def factorize(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct events and each event's index into them.

    Most events get their own hash table slot, so only those that collide need sorting.
    """
    codes = np.empty(len(events), np.int32)
    collisions = np.empty(len(events), bool)
    hash_table = np.zeros(1 << CELL_BITS, np.uint64)
    for chunk in _chunk_slices(len(events), NUMBERS_AT_ONCE):
        slots = (events[chunk] * HASH_MULTIPLIER >> (64 - CELL_BITS)).view(np.int64)
        codes[chunk], hash_table[slots] = slots, events[chunk]
    # Zero marks an empty slot, except in slot 0, where the zero event hashes to.
    occupied = hash_table != 0
    occupied[0] = not codes.all()
    slot_codes = np.cumsum(occupied, dtype=np.int32) - 1
    hash_table = hash_table.compress(occupied)
    for chunk in _chunk_slices(len(events), NUMBERS_AT_ONCE):
        codes[chunk] = take_clipped(slot_codes, codes[chunk])
        collisions[chunk] = take_clipped(hash_table, codes[chunk]) != events[chunk]
    collisions = np.flatnonzero(collisions)
    overflow, overflow_codes = _factorize_sorted(take_clipped(events, collisions))
    codes[collisions] = len(hash_table) + overflow_codes
    return np.append(hash_table, overflow), codes


def _factorize_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's index into them."""
    order = approx_argsort(keys)
    keys = take_clipped(keys, order)
    exact_order = keys.argsort(kind="stable")
    order = take_clipped(order, exact_order)
    keys = take_clipped(keys, exact_order)
    del exact_order
    is_new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(is_new, dtype=np.int32) - 1
    del order
    return keys.compress(is_new), codes


class EventBits(NamedTuple):
    """The eight bits of each event: their ``values`` and their bit prefixes (``so_far``)."""

    values: np.ndarray
    so_far: np.ndarray

    @classmethod
    def of(cls, events: np.ndarray) -> EventBits:
        """Unpack the bits, indexed by event and bit position."""
        byte = (events >> 56).astype(np.intp)
        return cls(take_clipped(_BIT, byte), take_clipped(_BITS_SO_FAR, byte))


def iter_context_keys(events: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the events' keys for each kind of context.

    From high to low bits, a key holds a 24-bit tag, up to four preceding bytes and the byte itself. The tag is the
    context order or, for the word context, a hash greater than any order. Word prefixes therefore share counters only
    if both their hash and their last four bytes match.
    """
    return (_keys_of_kind(events, kind) for kind in range(CONTEXTS))


def _keys_of_kind(events: np.ndarray, kind: int) -> np.ndarray:
    keys = np.empty_like(events)
    for chunk in _chunk_slices(len(events), NUMBERS_AT_ONCE):
        keys[chunk] = _chunk_context_keys(events[chunk], kind)
    return keys


def _chunk_context_keys(events: np.ndarray, kind: int) -> np.ndarray:
    byte, history = events >> 56, events << 8 >> 32
    if kind < len(ORDERS):
        return ORDERS[kind] << 40 | history >> (32 - 8 * ORDERS[kind]) << 8 | byte
    characters = history.astype("<u4").view(np.uint8)
    non_word_mask = ((characters == ord(" ")) | (characters == ord(END))).view(
        "<u4"
    ) * 255
    non_word_mask |= non_word_mask >> 8
    non_word_mask |= non_word_mask >> 16
    return (
        np.maximum(events & WORD_HASH, CONTEXTS) << 40
        | (history & ~non_word_mask) << 8
        | byte
    )


def _chunk_slices(size: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, size, chunk_size))


def tally(events: np.ndarray) -> KeyCounts:
    """Return the sorted distinct events and their counts. Sorts ``events`` in place."""
    events.sort()
    starts = run_starts(events)
    return take_clipped(events, starts), np.diff(starts, append=len(events))


def aggregate_event_counts(event_batches: Iterable[np.ndarray]) -> Iterator[KeyCounts]:
    """Pre-aggregate event counts across batches as far as memory allows, since counting bits is far more expensive.

    Each batch is sorted in place.
    """
    pending = []
    for batch_counts in map(tally, event_batches):
        pending.append(batch_counts)
        if sum(len(events) for events, _ in pending) >= TALLIED_EVENTS:
            pending = [added(pending)]
            if len(pending[0][0]) >= TALLIED_EVENTS:
                yield pending.pop()
    if pending:
        yield added(pending)


def count_context_keys(events: np.ndarray, times: np.ndarray) -> Iterator[KeyCounts]:
    """Yield the keys and counts of sorted ``events`` for each kind of context. Keys may repeat.

    A fixed-order context occupies the high bits of an event, so events that share it are adjacent and need one key.
    """
    yield _keys_of_kind(events, len(ORDERS)), times
    for kind in reversed(range(len(ORDERS))):
        unused_bits = 56 - 8 * ORDERS[kind]
        events, times = sum_counts_by_run(events >> unused_bits << unused_bits, times)
        yield _keys_of_kind(events, kind), times


def quantize_counters(pairs: np.ndarray) -> np.ndarray:
    """Pack each counter pair into a 16-bit entry: quantized log-odds followed by the evidence level."""
    zeros, ones = pairs.T.astype(np.float32)
    levels = take_clipped(_LEVEL_OF_COUNT, np.add(*pairs.T))
    log_odds = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT)).clip(
        -2 * MAX_LOG_ODDS, 2 * MAX_LOG_ODDS
    )
    return (np.rint(log_odds / LOG_ODDS_UNIT).astype(np.int16) << LEVEL_BITS | levels).T


def iter_predictions(
    tables: CountTables,
    events: np.ndarray,
    chunk_size: int,
    excluded: np.ndarray | None = None,
    recent: dict | None = None,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each chunk's slice, quantized log-odds and evidence levels, indexed by context, bit and event.

    The per-event counts in ``excluded`` are subtracted when reading the counters. If nothing is excluded, ``recent``
    can cache entries between calls that use the same tables. The bits of an event are contiguous in memory, so ``mT``
    gives the layout the mixer expects without a copy.
    """

    def lookup(
        events: np.ndarray, kind: int, excluded: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, codes = _factorize_sorted(_keys_of_kind(events, kind))
        if recent is None or excluded is not None:
            return (
                _lookup_entries(tables, keys, _counts_by_code(codes, excluded)),
                codes,
            )
        entries = (
            _lookup_entries_cached(tables, keys, *recent.pop(kind))
            if kind in recent
            else _lookup_entries(tables, keys)
        )
        recent[kind] = keys, entries
        return entries, codes

    # Fixed-order contexts do not use the word hash, and masking it leaves far fewer distinct events.
    ngrams, ngram_codes = factorize(events & ~WORD_HASH)
    ngram_excluded = _counts_by_code(ngram_codes, excluded)
    by_order = [lookup(ngrams, kind, ngram_excluded) for kind in range(len(ORDERS))]
    del ngrams, ngram_excluded
    word_entries, word_codes = lookup(events, len(ORDERS), excluded)
    release_freed_memory()
    for chunk in _chunk_slices(len(events), chunk_size):
        chunk_codes = ngram_codes[chunk].astype(np.intp)
        rows = [
            take_clipped(entries, take_clipped(codes, chunk_codes))
            for entries, codes in by_order
        ]
        chunk_entries = np.array(
            [*rows, take_clipped(word_entries, word_codes[chunk])]
        ).mT
        yield chunk, chunk_entries >> LEVEL_BITS, chunk_entries[-2:] & (
            EVIDENCE_LEVELS - 1
        )


def _counts_by_code(codes: np.ndarray, counts: np.ndarray | None) -> np.ndarray | None:
    return (
        None
        if counts is None
        else np.bincount(codes, counts).astype(np.min_scalar_type(counts.sum()))
    )


def _lookup_entries(
    tables: CountTables, keys: np.ndarray, excluded: np.ndarray | None = None
) -> np.ndarray:
    """Look up the eight entries for each key. ``keys`` must be sorted and distinct."""
    entries = np.empty((len(keys), 8), np.int16)
    # Split on context boundaries so that all excluded counts for a context are in the same chunk.
    starts = np.unique(keys.searchsorted(keys[::KEY_BATCH_SIZE] >> 8 << 8))
    for start, stop in pairwise([*starts, len(keys)]):
        pairs = bit_counts(
            tables, keys[start:stop], None if excluded is None else excluded[start:stop]
        )
        entries[start:stop] = quantize_counters(pairs)
    return entries


def _lookup_entries_cached(
    tables: CountTables,
    keys: np.ndarray,
    cached_keys: np.ndarray,
    cached_entries: np.ndarray,
) -> np.ndarray:
    """Look up entries, reading the tables only on cache misses. Recurring keys are the most expensive to read."""
    indices = cached_keys.searchsorted(keys)
    entries = take_clipped(cached_entries, indices)
    misses = np.flatnonzero(take_clipped(cached_keys, indices) != keys)
    entries[misses] = _lookup_entries(tables, take_clipped(keys, misses))
    return entries


class Mixture(NamedTuple):
    """Per-bit mixer output: gate, mixed log-odds, lower APM knot, interpolation fraction and refined log-odds."""

    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    beyond: np.ndarray
    refined: np.ndarray


class Mixer:
    """Gated weight sets and an adaptive probability map, both trained with AdaGrad."""

    def __init__(self, state: np.ndarray | None = None) -> None:
        """``state`` has two rows: all parameters, and their accumulated squared gradients."""
        defaults = np.append(
            np.full(CONTEXTS * GATES, 1 / CONTEXTS), np.zeros(256 * MAP_KNOTS)
        )
        self.state = np.array(
            [defaults, np.ones_like(defaults)] if state is None else state, np.float32
        )
        weights, corrections = np.hsplit(self.state, [CONTEXTS * GATES])
        self.weights = weights[0].reshape(CONTEXTS, GATES)
        self.corrections = corrections[0]
        self._squared_slopes = [weights[1].reshape(CONTEXTS, GATES), corrections[1]]

    def mix(self, bits: EventBits, log_odds: np.ndarray, levels: np.ndarray) -> Mixture:
        """Mix ``log_odds`` (context, event, bit), gated by the evidence ``levels`` of the two most specific contexts."""
        base_gates = np.tile(
            np.arange(0, GATES, EVIDENCE_LEVELS**2, np.int16), (len(bits.values), 1)
        )
        gates = (base_gates + levels[-2] * EVIDENCE_LEVELS + levels[-1]).astype(np.intp)
        weights = take_clipped(self.weights, gates, axis=1)
        mixed = np.einsum("ceb,ceb->eb", weights, log_odds).clip(
            -MAX_LOG_ODDS, MAX_LOG_ODDS
        )
        floor = np.floor(mixed)
        knots = (
            bits.so_far * MAP_KNOTS + MAX_LOG_ODDS + floor.astype(np.int16)
        ).astype(np.intp)
        frac = mixed - floor
        lower = take_clipped(self.corrections, knots)
        upper = take_clipped(self.corrections[1:], knots)
        return Mixture(
            gates, mixed, knots, frac, mixed + lower + frac * (upper - lower)
        )

    def learn(
        self,
        bits: EventBits,
        log_odds: np.ndarray,
        levels: np.ndarray,
        times: np.ndarray,
    ) -> None:
        """Predict the bits, then update the active weights and knots, weighting each event's error by ``times``."""
        pred = self.mix(bits, log_odds, levels)
        targets, times = bits.values.astype(np.float32), times.astype(
            np.float32
        ).repeat(8).reshape(-1, 8)
        mixer_error, map_error = (
            (targets - 1 / (1 + np.exp(-logit))) * times
            for logit in (pred.mixed, pred.refined)
        )
        gates = pred.gates.ravel()
        knots = pred.knots.ravel()
        weight_grads = np.array(
            [
                np.bincount(gates, (mixer_error * logit).ravel(), GATES)
                for logit in log_odds
            ]
        )
        map_grads = np.bincount(
            knots, ((1 - pred.beyond) * map_error).ravel(), len(self.corrections)
        )
        np.add.at(
            map_grads[1:], knots, (pred.beyond * map_error).ravel().astype(np.float64)
        )
        param_groups = (self.weights, weight_grads, MIXER_RATE), (
            self.corrections,
            map_grads,
            MAP_RATE,
        )
        for (parameters, grads, rate), squared_grads in zip(
            param_groups, self._squared_slopes
        ):
            squared_grads += grads**2
            parameters += rate * grads / np.sqrt(squared_grads)


@dataclass(frozen=True)
class Coder:
    """Scores texts with a trained ``mixer``. ``tables`` must hold every counted context of those texts."""

    tables: CountTables
    mixer: Mixer
    _recent: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score each text independently, returning its code length in bits and size in bytes with the terminator."""
        costs = np.empty(len(texts))
        sizes = np.empty(len(texts), np.int64)
        for indices in _batch_similar_texts(texts):
            release_freed_memory()
            events, offsets = extract_events(texts.take(indices))
            steps = self._inputs_by_step(events, _step_bounds(offsets))
            del events
            costs[indices], sizes[indices] = _adaptive_costs(steps, offsets), np.diff(
                offsets
            )
            steps.close()
        return costs, sizes

    def costs(self, events: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each event sequence."""
        return _adaptive_costs(
            self._inputs_by_step(events, _step_bounds(offsets)), offsets
        )

    def _inputs_by_step(
        self, events: np.ndarray, bounds: list[int]
    ) -> Iterator[np.ndarray]:
        """Yield the final mixer's quantized inputs. The buffer is reused, so each step overwrites the previous one.

        The range of steps is halved recursively until its distinct events fit in memory.
        """
        segment = events[bounds[0] : bounds[-1]]
        distinct, codes = (
            factorize(segment) if len(segment) <= 2 * BYTES_AT_ONCE else (segment, None)
        )
        if len(distinct) > DISTINCT_EVENTS_AT_ONCE:
            del distinct, codes
            yield from self._inputs_by_step(events, bounds[: len(bounds) // 2 + 1])
            yield from self._inputs_by_step(events, bounds[len(bounds) // 2 :])
            return
        del events, segment
        evidence = self._evidence(distinct)
        quantized, inputs = (
            _empty_aligned((STEP_BYTES, 8, 1 + CONTEXTS), dtype)
            for dtype in (np.int16, np.float32)
        )
        inputs_by_bit = inputs.reshape(-1, 1 + CONTEXTS)
        base = bounds[0]
        for start, stop in pairwise(bounds):
            size = stop - start
            inputs[:size] = evidence.take(
                codes[start - base : stop - base], 0, quantized[:size], "clip"
            )
            yield inputs_by_bit[: 8 * size]

    def _evidence(self, events: np.ndarray) -> np.ndarray:
        """Return the refined and per-context log-odds of the observed bit, indexed by event and bit."""
        evidence = _empty_aligned((len(events), 8, 1 + CONTEXTS), np.int16)
        for chunk, quantized, levels in iter_predictions(
            self.tables, events, EVENTS_AT_ONCE, recent=self._recent
        ):
            bits = EventBits.of(events[chunk])
            pred = self.mixer.mix(bits, quantized.mT * LOG_ODDS_UNIT, levels.mT)
            signs = 2 * bits.values - 1
            refined = np.rint(pred.refined / LOG_ODDS_UNIT).astype(np.int16)
            for column, log_odds in enumerate([refined, *quantized.mT]):
                evidence[chunk, :, column] = log_odds * signs
        return evidence


def _batch_similar_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of text indices. Similar texts are grouped because texts in one language share more events."""
    sizes = byte_lengths(texts) + len(END)
    for chunk in batch_slices(sizes, 2 * BLOCK_BYTES):
        indices = np.arange(chunk.start, chunk.stop)
        if sizes[chunk].sum() > 2 * BYTES_AT_ONCE:
            indices = indices[_order_by_byte_frequency(texts[chunk])]
        yield from (
            indices[batch] for batch in batch_slices(sizes[indices], 2 * BYTES_AT_ONCE)
        )


def _order_by_byte_frequency(texts: pa.Array) -> np.ndarray:
    """Return indices that sort the texts by the first principal component of their prefixes' byte frequencies."""
    freqs = np.empty((len(texts), 256), np.float32)
    for row, prefix in zip(
        freqs, pc.binary_slice(texts.cast(pa.binary()), 0, STEP_BYTES).to_pylist()
    ):
        row[:] = np.bincount(np.frombuffer(prefix + END, np.uint8), minlength=256)
    freqs /= freqs.sum(axis=1, keepdims=True)
    freqs **= 0.5
    freqs -= freqs.mean(axis=0)
    return (freqs @ np.linalg.eigh(freqs.T @ freqs).eigenvectors[:, -1]).argsort()


def _step_counts(offsets: np.ndarray) -> np.ndarray:
    return -(-np.diff(offsets) // STEP_BYTES)


def _step_bounds(offsets: np.ndarray) -> list[int]:
    """Return the boundaries that split each sequence into steps of at most ``STEP_BYTES``."""
    counts = _step_counts(offsets)
    return np.append(
        np.repeat(offsets[:-1], counts)
        + STEP_BYTES * concat_ranges(0 * counts, counts),
        offsets[-1],
    ).tolist()


def _adaptive_costs(steps: Iterator[np.ndarray], offsets: np.ndarray) -> np.ndarray:
    """Return each sequence's code length in bits. Its final mixer initially uses only the refined prediction."""
    # Weights are stored negated and scaled by LOG_ODDS_UNIT. That is a power of two, so the scaling is exact.
    costs = np.zeros(len(offsets) - 1)
    rate = np.full(1 + CONTEXTS, -TEXT_RATE * LOG_ODDS_UNIT**2 / (8 * STEP_BYTES))
    initial_weights = np.array([-LOG_ODDS_UNIT] + [0] * CONTEXTS, np.float32)
    # Mixing four bits per row with block-diagonal weights is twice as fast as using one short row per bit.
    block_weights = np.zeros((4, 1 + CONTEXTS, 4), np.float32)
    diagonal = np.einsum("bcb->bc", block_weights)
    matrix = block_weights.reshape(-1, 4)
    buffers = _empty_aligned((4, 8 * STEP_BYTES), np.float32)
    buffers[0], buffers[1] = 1, 2 * MAX_LOG_ODDS
    full_buffers = tuple(buffers)
    for seq_index, num_steps in enumerate(_step_counts(offsets).tolist()):
        weights, cost = initial_weights.copy(), 0.0
        for step, inputs in enumerate(islice(steps, num_steps), 1):
            ones, max_log_odds, error_odds, loss = (
                full_buffers if step < num_steps else buffers[:, : len(inputs)]
            )
            diagonal[...] = weights
            inputs.reshape(-1, len(matrix)).dot(matrix, error_odds.reshape(-1, 4))
            np.exp(np.minimum(error_odds, max_log_odds, out=error_odds), error_odds)
            np.add(error_odds, ones, loss)
            if step < num_steps:
                weights += np.divide(error_odds, loss, error_odds).dot(inputs) * rate
            cost += float(np.add.reduce(np.log2(loss, loss)))
        costs[seq_index] = cost
    return costs


@dataclass(frozen=True)
class ContextModel:
    """A fitted model: the ``counts`` of all training contexts, the ``mixer`` and the training texts in ``blocks``."""

    counts: ByteCounts
    mixer: Mixer
    blocks: DataFrame

    def map_texts(
        self,
        rows: DataFrame,
        func: Callable[[Coder, pa.Array], Sequence],
        schema: str,
        learned: Column | None = None,
    ) -> DataFrame:
        """Replace the last column, a non-null ``text``, with the columns returned by ``func(coder, texts)``.

        Texts are shuffled into blocks and deduplicated, and the results are joined back on their SHA-256 digest.
        ``learned`` may flag the rows the model was fitted on, and must flag no others: they reuse the blocks stored
        during training, which avoids shuffling them and fetching their counts again.
        """
        mixer = self.mixer
        keyed_schema = f"_digest binary, {schema}"
        pa_schema = arrow_schema(keyed_schema)

        def process_block(packs: pa.Table, tables: CountTables) -> pa.Table:
            texts = text_counts_to_table(unpack_text_counts(packs))["text"].chunk(0)
            release_freed_memory()
            digests = [hashlib.sha256(text.as_buffer()).digest() for text in texts]
            return pa.table(
                [digests, *func(Coder(tables, mixer), texts)], schema=pa_schema
            )

        is_training_row = F.lit(False) if learned is None else learned.eqNullSafe(True)
        join_keys = {"_digest": F.unhex(F.sha2("text", 256)), "_kept": is_training_row}
        keyed_df = materialize(
            rows.withColumns({**join_keys, "_size": F.octet_length("text")}).drop(
                "text"
            )
        )
        packs = _pack_texts_by_block(
            rows.where(~is_training_row),
            _estimate_block_count(keyed_df.where("NOT _kept"), F.col("_size")),
        )
        results = self.counts.map_blocks(
            packs, _keys_in_packs, process_block, keyed_schema
        ).withColumn("_kept", F.lit(False))
        if learned is not None:
            training_results = self.counts.map_kept_blocks(
                self.blocks, process_block, keyed_schema
            )
            results = results.unionByName(
                training_results.withColumn("_kept", F.lit(True))
            )
        return salted_join(keyed_df, results, list(join_keys)).drop(*join_keys, "_size")


def fit_context_model(
    docs: DataFrame,
    table_bits: int = 22,
    mixer_documents: int = 1000,
    mixer_bytes: int = 1 << 20,
) -> ContextModel:
    """Count the bytes that follow each context in ``docs`` and train the mixer online on all documents.

    At most ``2 ** table_bits`` counts are broadcast and the rest are fetched; this does not affect the results.
    The mixer is warm-started on at most ``mixer_documents`` complete texts totaling at most ``mixer_bytes``.
    Each text and its duplicates are excluded from the counts while it is predicted, so the mixer learns how reliable
    the counts are on unseen text. The model is independent of partitioning. With no training documents, each text
    starts at eight bits per byte.
    """
    texts = select_texts(docs)
    num_shards = _estimate_block_count(texts, F.octet_length("text"))
    # Counting and training read the same blocks, so they share one shuffle.
    packs = (
        _pack_texts_by_block(texts, num_shards)
        .repartition(num_shards, "block")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        counts = count_bytes(packs, _count_pack_keys, num_shards, 1 << table_bits)
        sample = limit_by_bytes(
            sample_rows(texts, mixer_documents), mixer_bytes
        ).select("text")
        initial_mixer = _train_initial_mixer(
            counts, texts.join(F.broadcast(sample), "text", "left_semi")
        )
        blocks = _train_blocks(counts, packs, initial_mixer)
    finally:
        packs.unpersist()
    return ContextModel(
        counts, _average_mixers(blocks, initial_mixer), blocks.drop("terms")
    )


def _train_initial_mixer(counts: ByteCounts, sample: DataFrame) -> Mixer:
    """Train a mixer in a single task. ``sample`` must have few distinct texts and include all their duplicates."""

    def train_block(block: pa.Table, tables: CountTables) -> pa.Table:
        mixer = Mixer()
        folds = (
            np.array(
                [
                    zlib.crc32(text)
                    for text in block["text"].cast(pa.binary()).to_pylist()
                ]
            )
            % MIN_BLOCKS
        )
        for fold in np.unique(folds):
            _train_leave_out(mixer, tables, block.filter(folds == fold))
        return pa.table({"state": [mixer.state.tolist()]})

    text_counts = materialize(
        sample.groupBy("text").agg(F.count("*").alias("copies"), F.expr("0L AS block"))
    )
    states = counts.map_blocks(
        text_counts, _block_context_keys, train_block, "state array<array<double>>"
    ).collect()
    return Mixer(states[0].state if states else None)


def _train_blocks(counts: ByteCounts, packs: DataFrame, start: Mixer) -> DataFrame:
    """Train and materialize one row per block: its texts, fetched counts and byte-weighted parameters (``terms``)."""
    schema = f"terms array<double>, {PACK_SCHEMA}, {KEY_COUNTS_SCHEMA}"
    pa_schema = arrow_schema(schema)

    def train_block(packs: pa.Table, tables: CountTables) -> pa.Table:
        text_counts = unpack_text_counts(packs)
        normalized_counts = Counter()
        record = pack(text_counts) | serialize_fetched_counts(tables)
        while text_counts:
            text, count = text_counts.popitem()
            normalized_counts[_normalize_whitespace(text)] += count
        mixer = Mixer(start.state)
        normalized_counts = text_counts_to_table(normalized_counts)
        num_bytes = _train_leave_out(mixer, tables, normalized_counts)
        record["terms"] = num_bytes * np.append(mixer.state[0].astype(np.float64), 1)
        return pa.Table.from_pylist([record], pa_schema)

    return materialize(
        counts.map_counted_blocks(packs, train_block, schema), rows_per_file=1
    )


def _pack_texts_by_block(texts: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition texts into packs by ``block``. Texts that are equal after normalization share a block."""
    schema = f"block bigint, {PACK_SCHEMA}"
    pa_schema = arrow_schema(schema)

    def pack_partition(batches: Batches) -> Batches:
        for chunk in slices(batches, 4 * BYTES_AT_ONCE):
            by_block = defaultdict(dict)
            for text, count in Counter(
                chunk["text"].cast(pa.binary()).to_pylist()
            ).items():
                by_block[zlib.crc32(_normalize_whitespace(text)) % num_blocks][
                    text
                ] = count
            yield pa.RecordBatch.from_pylist(
                [
                    {"block": block, **pack(counts)}
                    for block, counts in by_block.items()
                ],
                pa_schema,
            )

    return texts.select("text").mapInArrow(pack_partition, schema)


def _average_mixers(blocks: DataFrame, start: Mixer) -> Mixer:
    """Return the byte-weighted average of the per-block mixers trained from ``start``."""
    terms = blocks.select(F.posexplode_outer("terms").alias("at", "term"))
    # Sum as decimals so that the result does not depend on row order.
    sums = (
        terms.groupBy("at")
        .agg(F.sum(F.col("term").cast("decimal(28, 8)")).cast("double"))
        .collect()
    )
    totals = np.array([total for _, total in sorted(sums)])
    return (
        Mixer(np.array([totals[:-1] / totals[-1], start.state[1]])) if sums else start
    )


def _estimate_block_count(texts: DataFrame, size: Column) -> int:
    """Choose a partition count for the texts or their contexts so that partitions do not grow with the corpus."""
    total_bytes = texts.agg(F.sum(size + len(END))).first()[0] or 0
    return max(MIN_BLOCKS, -(-total_bytes // BLOCK_BYTES))


def _count_text_events(texts: pa.Array) -> Iterator[KeyCounts]:
    return aggregate_event_counts(
        extract_events(texts[batch])[0]
        for batch in batch_slices(byte_lengths(texts), BYTES_AT_ONCE)
    )


def _count_row_events(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct events, their unweighted counts and their counts weighted by ``copies``."""
    texts = rows["text"]
    copies = rows["copies"].to_numpy()
    release_freed_memory()
    events, counts = added(
        tally(extract_events(texts[batch])[0])
        for batch in batch_slices(byte_lengths(texts), 2 * BYTES_AT_ONCE)
    )
    release_freed_memory()
    weighted_counts = counts.copy()
    for num_copies in np.unique(copies[copies > 1]):
        for duplicate_events, counts_per_copy in _count_text_events(
            texts.filter(copies == num_copies)
        ):
            weighted_counts[events.searchsorted(duplicate_events)] += (
                num_copies - 1
            ) * counts_per_copy
    return events, counts, weighted_counts


def _count_pack_keys(packs: pa.Table) -> Iterator[KeyCounts]:
    events, _, counts = _count_row_events(
        text_counts_to_table(unpack_text_counts(packs))
    )
    return count_context_keys(events, counts)


def _block_context_keys(block: pa.Table) -> Iterator[np.ndarray]:
    """Yield the keys of all contexts in the block, one array per kind, ignoring the predicted bytes and their counts."""
    release_freed_memory()
    texts, event_batches = block["text"], []
    for batch in batch_slices(byte_lengths(texts), BYTES_AT_ONCE):
        events = extract_events(texts[batch])[0]
        events &= (1 << 56) - 1
        event_batches.append(sorted_unique(events))
        del events
    release_freed_memory()
    events = np.concatenate(event_batches)
    del event_batches
    events = sorted_unique(events)
    yield _keys_of_kind(events, len(ORDERS))
    yield from islice(
        iter_context_keys(take_clipped(events, run_starts(events & ~WORD_HASH))),
        len(ORDERS),
    )


def _keys_in_packs(packs: pa.Table) -> Iterator[np.ndarray]:
    return _block_context_keys(text_counts_to_table(unpack_text_counts(packs)))


def _train_leave_out(mixer: Mixer, tables: CountTables, rows: pa.Table) -> int:
    """Train once on each ``text``, excluding all ``copies`` of every row from the counts. Return the bytes trained on.

    Texts in ``rows`` must be unique. Identical events are grouped and processed in shuffled order.
    """
    events, counts, excluded = _count_row_events(rows)
    order = np.random.RandomState(0).permutation(len(events))
    for values in events, counts, excluded:
        values[:] = take_clipped(values, order)
    del order
    release_freed_memory()
    chunk_size = min(-(-len(events) // MIN_STEPS), EVENTS_AT_ONCE)
    for chunk, quantized, levels in iter_predictions(
        tables, events, chunk_size, excluded
    ):
        mixer.learn(
            EventBits.of(events[chunk]),
            quantized.mT * LOG_ODDS_UNIT,
            levels.mT,
            counts[chunk],
        )
    return int(counts.sum())
