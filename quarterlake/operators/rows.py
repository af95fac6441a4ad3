"""Arrow-based conversions between DataFrames and plain Python values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

RECORDS_PER_BATCH = 256
BYTES_PER_BATCH = 16 << 20
BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 64 << 10


def create_literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples. The data is embedded in the plan, so reading it starts no Python task."""
    spark_schema = StructType.fromDDL(f"struct<{schema}>")
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def map_records(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Stream each partition's records through ``func``. Intended for per-row file or network I/O."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in func(record for batch in batches for record in batch.to_pylist()):
            buffer.append(result)
            buffer_size += sum(
                len(value)
                for value in result.values()
                if isinstance(value, str | bytes)
            )
            if len(buffer) == RECORDS_PER_BATCH or buffer_size >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def repartition_by_read_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition file reads based on total ``size_bytes`` plus open cost, with at least one partition per core."""
    (total_cost_bytes,) = df.agg(F.sum(F.col("size_bytes") + OPEN_COST_BYTES)).first()
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min_partitions, (total_cost_bytes or 0) // BYTES_PER_TASK), *keys
    )


def as_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length numeric lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
