"""Exact next-byte counts per context, in a store that scales with the number of contexts.

A key packs a 56-bit context followed by one byte. A count table is a two-row array: sorted keys with one padding slot
at the end, and the exclusive prefix sums of their counts. A size-limited table of the most frequent contexts is
broadcast. All other contexts stay in a sharded Spark table, from which each block of texts fetches those it needs.
Blocks that were counted skip the lookup request: their partial counts already tell each shard which contexts they use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quarterlake.llm.batches import (
    Batches,
    arrow_schema,
    lengths_to_offsets,
    concat_ranges,
)
from quarterlake.session import materialize

KeyCounts = tuple[np.ndarray, np.ndarray]
CountTables = Sequence[np.ndarray]

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
KEY_COUNTS_SCHEMA = "keys binary, counts binary"
CHUNKS_SCHEMA = f"shard bigint, block bigint, frequent boolean, {KEY_COUNTS_SCHEMA}"
KEY_BATCH_SIZE = 1 << 13
LEADING_BYTES_MASK = np.uint64(0xFFFFFF << 40)

_HIGHEST_BIT = np.array([(byte >> 1).bit_length() for byte in range(256)], np.uint64)


def take_clipped(values: np.ndarray, indices: np.ndarray, axis: int = 0) -> np.ndarray:
    """Return the values at ``indices``, clipping any that are out of range. Twice as fast as bounds checking."""
    return values.take(indices, axis, mode="clip")


def added(partial_counts: Iterable[KeyCounts]) -> KeyCounts:
    """Merge ``partial_counts`` into sorted distinct keys and their summed counts. Fastest on sorted inputs."""
    # Process one array at a time so that each is freed before the next is allocated.
    keys, counts = zip((np.empty(0, np.uint64), np.empty(0, np.int64)), *partial_counts)
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    order = keys.argsort(kind="stable")
    keys = take_clipped(keys, order)
    counts = take_clipped(counts, order)
    del order
    return sum_counts_by_run(keys, counts)


def sum_counts_by_run(keys: np.ndarray, counts: np.ndarray) -> KeyCounts:
    """Return the key and total count of each run of equal keys."""
    run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)[: len(keys)])
    totals = take_clipped(np.cumsum(counts), run_ends)
    totals[1:] -= totals[:-1]
    return take_clipped(keys, run_ends), totals


def approx_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort keys by their high bits. Indices are packed into the low bits, as ``sort`` is faster than ``argsort``."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def build_count_table(partial_counts: Iterable[KeyCounts]) -> np.ndarray:
    """Merge ``partial_counts`` into a count table of sorted keys and prefix sums."""
    keys, counts = added(partial_counts)
    table = np.zeros((2, len(keys) + 1), np.uint64)
    table[0, :-1] = keys
    np.cumsum(counts, out=table[1, 1:].view(np.int64))
    return table


def contains_context(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys whose context is in the table. Fastest on sorted keys in a narrow range."""
    table_keys, _ = _slice_table_for_keys(table, keys)
    if not len(table_keys):
        return np.zeros(len(keys), bool)
    return (
        take_clipped(table_keys, table_keys.searchsorted(keys >> 8 << 8)) ^ keys < 256
    )


def bit_counts(
    tables: CountTables, keys: np.ndarray, excluded_counts: np.ndarray | None = None
) -> np.ndarray:
    """For each key and each bit of its byte, count the zeros and ones seen after the same context and bit prefix.

    Fastest on sorted keys in a narrow range. Each context must appear in at most one of the ``tables``.
    ``excluded_counts`` is subtracted from the keys' counts, which requires distinct keys that were all counted.
    """
    mismatch_counts = np.zeros((9, len(keys)), np.int64)
    pending = np.arange(len(keys))
    for table in tables:
        pending_keys = take_clipped(keys, pending)
        table_keys, prefix_sums = _slice_table_for_keys(table, pending_keys)
        if len(table_keys):
            excluded = (
                None
                if excluded_counts is None
                else take_clipped(excluded_counts, pending)
            )
            pending = pending.compress(
                ~_count_first_bit_mismatches(
                    table_keys,
                    prefix_sums,
                    pending_keys,
                    excluded,
                    pending,
                    mismatch_counts,
                )
            )
    counts = np.empty((2, 8, len(keys)), np.int64)
    matching = mismatch_counts[8]
    byte = (keys & 255).view(np.int64)
    for position in reversed(range(8)):
        mismatching = mismatch_counts[position]
        swap_delta = (matching - mismatching) * (byte & 1)
        np.subtract(matching, swap_delta, out=counts[0, position])
        np.add(mismatching, swap_delta, out=counts[1, position])
        matching += mismatching
        byte >>= 1
    return counts.T


def _slice_table_for_keys(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the table keys within the context range of ``keys``, and the prefix sums before and after each."""
    table_keys, start, stop = table[0, :-1], 0, 0
    if len(keys):
        start = table_keys.searchsorted(keys.min() >> 8 << 8)
        stop = table_keys.searchsorted(keys.max() | 255, "right")
    return table_keys[start:stop], table[1, start : stop + 1].view(np.int64)


def _count_first_bit_mismatches(
    table_keys: np.ndarray,
    prefix_sums: np.ndarray,
    keys: np.ndarray,
    excluded_counts: np.ndarray | None,
    columns: np.ndarray,
    mismatch_counts: np.ndarray,
) -> np.ndarray:
    """Count the bytes in each key's context by the first bit at which they differ from the key's byte.

    Fills each key's column of ``mismatch_counts``, with exact matches in the last row, and returns a mask of the keys
    whose context was found. A range expands from the key over the nearest branch of other bytes until it covers the
    whole context, so only bits with a branch need a binary search. Most contexts have few or no branches.
    """
    low = table_keys.searchsorted(keys)
    found = take_clipped(table_keys, low) == keys
    high, indices = low + found, np.arange(len(keys))
    if excluded_counts is not None:
        excluded = np.zeros_like(prefix_sums)
        excluded[high.compress(found)] = excluded_counts.compress(found)
        prefix_sums = prefix_sums - np.cumsum(excluded)
    mismatch_counts[8][columns] = take_clipped(prefix_sums, high) - take_clipped(
        prefix_sums, low
    )
    while True:
        xor_below = take_clipped(table_keys, low - 1) ^ keys
        xor_above = take_clipped(table_keys, high) ^ keys
        xor_below[low == 0] = xor_above[high == len(table_keys)] = 256
        min_xor = np.minimum(xor_below, xor_above)
        active = np.flatnonzero(min_xor < 256)
        if not len(active):
            return found
        keys, low, high, indices, min_xor = (
            take_clipped(values, active)
            for values in (keys, low, high, indices, min_xor)
        )
        shift = take_clipped(_HIGHEST_BIT, min_xor.view(np.int64))
        branch = keys >> shift ^ 1
        branch_bit = branch & 1
        bound = (branch + branch_bit) << shift
        start = low + (high - low) * branch_bit.view(np.int64)
        end = table_keys.searchsorted(bound)
        # The upper bound of the largest possible key overflows to zero.
        end[bound < branch_bit] = len(table_keys)
        flat_indices = (7 - shift.view(np.int64)) * mismatch_counts.shape[
            1
        ] + take_clipped(columns, indices)
        mismatch_counts.reshape(-1)[flat_indices] = np.abs(
            take_clipped(prefix_sums, end) - take_clipped(prefix_sums, start)
        )
        low, high, found[indices] = np.minimum(low, end), np.maximum(high, end), True


@dataclass(frozen=True)
class ByteCounts:
    """A broadcast count table of the ``frequent`` contexts, with the ``others``, if any, split into ``shards`` shards.

    ``answers`` holds precomputed lookup results: the counts of the non-broadcast contexts in each counted block.
    """

    frequent: Broadcast
    others: DataFrame | None
    shards: int
    answers: DataFrame

    def map_blocks(
        self,
        df: DataFrame,
        get_required_keys: Callable[[pa.Table], Iterable[np.ndarray]],
        func: Callable[[pa.Table, CountTables], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each ``block``, passing count tables that cover the contexts of its required keys."""
        frequent = self.frequent
        num_shards = self.shards
        chunk_schema = arrow_schema(CHUNKS_SCHEMA)
        if self.others is None:
            return df.groupBy("block").applyInArrow(
                lambda block: func(block, [frequent.value]), schema
            )

        def build_requests(block):
            missing = [np.empty(0, np.uint64)]
            for keys in get_required_keys(block):
                contexts = sorted_unique(keys >> 8 << 8)
                for batch in np.split(
                    contexts, range(KEY_BATCH_SIZE, len(contexts), KEY_BATCH_SIZE)
                ):
                    missing.append(
                        batch.compress(~contains_context(frequent.value, batch))
                    )
            contexts, block_id = (
                sorted_unique(np.concatenate(missing)),
                block["block"][0].as_py(),
            )
            partitions = _partition_by_shard(contexts, num_shards)
            records = [
                {
                    "shard": shard,
                    "block": block_id,
                    "keys": _serialize_keys(contexts[indices]),
                }
                for shard, indices in partitions
            ]
            return pa.Table.from_pylist(records, chunk_schema)

        def serve_requests(batches: Batches) -> Batches:
            for _, chunks in groupby(_iter_records(batches), itemgetter("shard")):
                shard_record = next(chunks)
                if shard_record["block"] is not None:
                    continue
                for record in _lookup_requested_counts(
                    *_deserialize_key_counts(shard_record), chunks
                ):
                    yield pa.RecordBatch.from_pylist([record], chunk_schema)

        # A shard's row of counts has a null block, so it sorts before that shard's lookup requests.
        chunks_df = self.others.unionByName(
            df.groupBy("block").applyInArrow(build_requests, CHUNKS_SCHEMA)
        )
        responses_df = (
            chunks_df.repartition("shard")
            .sortWithinPartitions("shard", "block")
            .mapInArrow(serve_requests, CHUNKS_SCHEMA)
        )
        return self._map_answered(df, responses_df, func, schema)

    def map_counted_blocks(
        self,
        df: DataFrame,
        func: Callable[[pa.Table, CountTables], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`map_blocks`, but with precomputed lookups. ``df`` must hold the same rows that were counted."""
        return self._map_answered(df, self.answers, func, schema)

    def _map_answered(
        self,
        df: DataFrame,
        responses_df: DataFrame,
        func: Callable[[pa.Table, CountTables], pa.Table],
        schema: str,
    ) -> DataFrame:
        frequent = self.frequent

        def process_block(block, responses):
            return func(
                block,
                [frequent.value, _count_table_from_batches(responses.to_batches())],
            )

        return (
            df.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def map_kept_blocks(
        self,
        blocks_df: DataFrame,
        func: Callable[[pa.Table, CountTables], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`map_blocks`, but without a shuffle.

        Each block must be a single row that includes the columns from :func:`serialize_fetched_counts`.
        """
        frequent = self.frequent

        def process_batches(batches: Batches) -> Batches:
            for block in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                yield from func(
                    pa.table(block),
                    [frequent.value, _count_table_from_batches([block])],
                ).to_batches()

        return blocks_df.mapInArrow(process_batches, schema)


def serialize_fetched_counts(tables: CountTables) -> dict[str, bytes]:
    """Serialize a block's count ``tables``, excluding the broadcast table, into ``KEY_COUNTS_SCHEMA`` columns."""
    return _serialize_key_counts(
        *added(
            (table[0, :-1], np.diff(table[1].view(np.int64))) for table in tables[1:]
        )
    )


def count_bytes(
    df: DataFrame,
    count_block: Callable[[pa.Table], Iterable[KeyCounts]],
    num_shards: int,
    max_broadcast_keys: int,
) -> ByteCounts:
    """Aggregate the partial counts that ``count_block`` produces for each ``block``.

    ``num_shards`` and ``max_broadcast_keys`` do not affect the resulting counts.
    """
    chunk_schema = arrow_schema(CHUNKS_SCHEMA)

    def count_and_partition(block):
        keys, counts = added(starmap(_approx_sort_by_key, count_block(block)))
        block_id = block["block"][0].as_py()
        partitions = _partition_by_shard(keys, num_shards)
        records = [
            {
                "shard": shard,
                "block": block_id,
                **_serialize_key_counts(keys[indices], counts[indices]),
            }
            for shard, indices in partitions
        ]
        return pa.Table.from_pylist(records, chunk_schema)

    def aggregate_shards(batches: Batches) -> Batches:
        for shard, chunks in groupby(_iter_records(batches), itemgetter("shard")):
            chunks = list(chunks)
            buffer = [added([])]
            num_pending = 0
            for key_counts in map(_deserialize_key_counts, chunks):
                buffer.append(key_counts)
                num_pending += len(key_counts[0])
                if num_pending > 2 * len(buffer[0][0]):
                    buffer, num_pending = [added(buffer)], 0
            keys, counts = added(buffer)
            is_frequent = _in_frequent_context(
                keys, counts, max_broadcast_keys // num_shards
            )
            for frequent, mask in (True, is_frequent), (False, ~is_frequent):
                if mask.any():
                    record = {
                        "shard": shard,
                        "frequent": frequent,
                        **_serialize_key_counts(keys[mask], counts[mask]),
                    }
                    yield pa.RecordBatch.from_pylist([record], chunk_schema)
            for record in _lookup_requested_counts(
                keys[~is_frequent], counts[~is_frequent], chunks
            ):
                yield pa.RecordBatch.from_pylist([record], chunk_schema)

    chunks_df = (
        df.groupBy("block")
        .applyInArrow(count_and_partition, CHUNKS_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    counts_df = materialize(chunks_df.mapInArrow(aggregate_shards, CHUNKS_SCHEMA))
    broadcast_table = df.sparkSession.sparkContext.broadcast(
        _count_table_from_batches(counts_df.where("frequent").toArrow().to_batches())
    )
    infrequent_df = counts_df.where("NOT frequent")
    return ByteCounts(
        broadcast_table,
        None if infrequent_df.isEmpty() else infrequent_df,
        num_shards,
        counts_df.where("block IS NOT NULL"),
    )


def _approx_sort_by_key(keys: np.ndarray, counts: np.ndarray) -> KeyCounts:
    order = approx_argsort(keys)
    return take_clipped(keys, order), take_clipped(counts, order)


def _lookup_requested_counts(
    keys: np.ndarray, counts: np.ndarray, requests: Iterable[dict]
) -> Iterator[dict]:
    """Yield each request's ``block`` with the keys and counts of its requested contexts. ``keys`` must be sorted."""
    if not len(keys):
        return
    starts = run_starts(keys >> 8)
    contexts = take_clipped(keys, starts) >> 8
    sizes = np.diff(starts, append=len(keys))
    for request in requests:
        requested = _deserialize_keys(request["keys"]) >> 8
        requested = take_clipped(requested, run_starts(requested))
        context_indices = contexts.searchsorted(requested)
        context_indices = context_indices.compress(
            take_clipped(contexts, context_indices) == requested
        )
        key_indices = concat_ranges(
            take_clipped(starts, context_indices), take_clipped(sizes, context_indices)
        )
        yield {
            "block": request["block"],
            **_serialize_key_counts(
                take_clipped(keys, key_indices), take_clipped(counts, key_indices)
            ),
        }


def _in_frequent_context(
    keys: np.ndarray, counts: np.ndarray, max_keys: int
) -> np.ndarray:
    """Return a mask of the sorted keys in the most frequent contexts, limited to ``max_keys`` keys in total."""
    starts = run_starts(keys >> 8)
    sizes = np.diff(starts, append=len(keys))
    order = np.argsort(-np.add.reduceat(counts, starts), kind="stable")
    within_limit = np.empty(len(starts), bool)
    within_limit[order] = np.cumsum(sizes[order]) <= max_keys
    return np.repeat(within_limit, sizes)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort ``values`` in place and return the distinct values."""
    values.sort()
    return take_clipped(values, run_starts(values))


def _partition_by_shard(
    keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition keys by context, yielding each non-empty shard and the ascending indices of its keys."""
    shard_ids = (((keys >> 8) * HASH_MULTIPLIER >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = shard_ids.argsort(kind="stable")
    bounds = enumerate(pairwise(lengths_to_offsets(np.bincount(shard_ids))))
    return (
        (shard, order[start:stop]) for shard, (start, stop) in bounds if start < stop
    )


def _serialize_key_counts(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Compress sorted keys and their counts to reduce memory use in both the JVM and Arrow."""
    return {"keys": _serialize_keys(keys), "counts": _compress_array(counts)}


def _deserialize_key_counts(chunk: dict) -> KeyCounts:
    return _deserialize_keys(chunk["keys"]), _decompress_array(chunk["counts"]).view(
        np.int64
    )


def _serialize_keys(keys: np.ndarray) -> bytes:
    """Compress sorted keys, delta-encoding their leading bytes. The rest is text, which compresses better as is."""
    return _compress_array(
        np.append(keys[:1], keys[1:] - (keys[:-1] & LEADING_BYTES_MASK))
    )


def _deserialize_keys(data: bytes) -> np.ndarray:
    deltas = _decompress_array(data)
    return np.cumsum(deltas & LEADING_BYTES_MASK) | deltas & ~LEADING_BYTES_MASK


def _compress_array(values: np.ndarray) -> bytes:
    """Compress 64-bit values, prefixed with their uncompressed size. Byte shuffling improves the compression ratio."""
    shuffled_bytes = values.view(np.uint8).reshape(-1, 8).T.flatten()
    return len(shuffled_bytes).to_bytes(8) + pa.compress(
        shuffled_bytes, "zstd", asbytes=True
    )


def _decompress_array(data: bytes) -> np.ndarray:
    shuffled_bytes = pa.decompress(
        data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True
    )
    return (
        np.stack(np.frombuffer(shuffled_bytes, np.uint8).reshape(8, -1), axis=1)
        .reshape(-1)
        .view(np.uint64)
    )


def _count_table_from_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    return build_count_table(
        map(
            _deserialize_key_counts,
            _iter_records(batch.select(["keys", "counts"]) for batch in batches),
        )
    )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
