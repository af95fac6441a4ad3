"""Process text with NumPy inside Spark tasks, in slices sized independently of the session's batch size.

Sequences are stored as one flat array plus offsets: sequence ``i`` is ``flat_values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterlake.llm.corpus import text_or_empty

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 14
VECTOR_CHUNK = 1 << 13
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink Parquet and Arrow batches so text is read and sent to Python a few megabytes at a time.

    With Spark's defaults, a batch of full documents takes tens of megabytes, and an executor holds several copies.
    """
    original_conf = {key: spark.conf.get(key) for key in SMALL_BATCHES}
    try:
        for key, value in SMALL_BATCHES.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def batch_slices(
    sizes: np.ndarray, budget: int, max_items: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes total at most ``budget``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        budget_stop = (
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1
        )
        stop = min(max(budget_stop, start + 1), start + max_items)
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy()


def slices(
    batches: Iterable[pa.RecordBatch],
    budget: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Batches:
    """Split batches on row boundaries so the last column of each slice holds at most about ``budget`` bytes."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in batch_slices(
                byte_lengths(batch.columns[-1]), budget, max_rows
            )
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive sequences to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def from_binary(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null string or binary values to a flat ``dtype`` array and offsets, without copying the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def to_binary(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array and offsets to an Arrow binary array with one value per sequence."""
    offsets_buffer = pa.array(offsets * flat_values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(flat_values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to a flat array and offsets."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_lists(flat_values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array and offsets to an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat_values)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(f"struct<{schema}>"))


def map_last_column(
    df: DataFrame,
    transform: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Replace the last column, a non-null string or binary, with the columns that ``transform`` derives from it."""
    result_schema = arrow_schema(schema)
    output_cols = df.columns[:-1] + result_schema.names

    def process_partition(batches: Batches) -> Batches:
        for batch in slices(batches, slice_bytes, slice_rows):
            result_batch = pa.record_batch(
                list(transform(batch.columns[-1])), result_schema
            )
            yield pa.record_batch(
                batch.columns[:-1] + result_batch.columns, output_cols
            )

    return df.mapInArrow(
        process_partition,
        StructType(
            df.schema.fields[:-1] + StructType.fromDDL(f"struct<{schema}>").fields
        ),
    )


def select_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``extra_cols`` and ``text``, in that order, replacing null text with an empty string."""
    return docs_df.select(
        docs_df["doc_id"].cast("bigint").alias("doc_id"),
        *extra_cols,
        text_or_empty().alias("text"),
    )


class _SelfContainedPickle:
    """A wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definitions. Each Python worker loads it once for all tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def sum_partition_vectors(
    df: DataFrame,
    compute_vector: Callable[[Batches], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``compute_vector`` returns for each partition.

    The vectors are shuffled in compressed chunks and summed incrementally, so the driver collects only one
    vector regardless of the number of partitions.
    """
    schema = "start bigint, chunk binary"
    batch_schema = arrow_schema(schema)

    def compress_chunks(chunks: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        records = [
            {
                "start": start,
                "chunk": pa.compress(
                    chunk.astype(dtype).tobytes(), "zstd", asbytes=True
                ),
            }
            for start, chunk in chunks
            if chunk.any()
        ]
        return pa.RecordBatch.from_pylist(records, batch_schema)

    def sum_chunks(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
                num_bytes = min(VECTOR_CHUNK, size - start) * np.dtype(dtype).itemsize
                values = np.frombuffer(
                    pa.decompress(chunk.as_buffer(), num_bytes, "zstd"), dtype
                )
                totals[start] = totals.get(start, 0) + values
        return totals

    def map_to_chunks(batches: Batches) -> Batches:
        vector = compute_vector(batches)
        yield compress_chunks(
            (start, vector[start : start + VECTOR_CHUNK])
            for start in range(0, size, VECTOR_CHUNK)
        )

    def reduce_chunks(batches: Batches) -> Batches:
        yield compress_chunks(sum_chunks(batches).items())

    chunk_sums = (
        df.mapInArrow(map_to_chunks, schema)
        .repartition("start")
        .mapInArrow(reduce_chunks, schema)
        .toArrow()
    )
    total = np.zeros(size, dtype)
    for start, chunk in sum_chunks(chunk_sums.to_batches()).items():
        total[start : start + len(chunk)] = chunk
    return total
