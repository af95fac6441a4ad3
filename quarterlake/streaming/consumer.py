"""Shared streaming logic: reading from an input folder, checkpointing and replaying an archive.

Late records must never be dropped, which rules out watermarks, and without a watermark Spark's
state store grows without bound. The streaming queries are therefore stateless and keep their state
in the target table: each micro-batch is merged into it under its batch ID. A batch retried after a
crash is recognised by that ID, which gives exactly-once results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterlake.session import temporary_stages
from quarterlake.sources.warehouse import Warehouse

NUM_DELIVERY_BATCHES = 3


class Consumer(ABC):
    """Base class for streams that update warehouse tables from Parquet files arriving in an input folder."""

    name: str
    schema: str
    files_per_batch = 1_000

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent, including when retried after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the consumer's target table."""

    def start(self, input_path: str, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        If ``every`` is set, run indefinitely at that trigger interval. Otherwise process the available files and stop.
        """
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        writer = reader.parquet(input_path).writeStream.foreachBatch(
            self._apply_and_tidy
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=f"{self.warehouse.folder(self.name)}/progress"
        )

    def catch_up(self, input_path: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_path).awaitTermination()

    def deliver(self, df: DataFrame) -> str:
        """Append ``df`` to the stream's input folder and return the folder's path."""
        input_path = f"{self.warehouse.folder(self.name)}/inbox"
        df.write.mode("append").parquet(input_path)
        return input_path

    def replay(
        self, archive_df: DataFrame, num_batches: int = NUM_DELIVERY_BATCHES
    ) -> DataFrame:
        """Replay an archived table through the stream in batches, restarting the query between them."""
        for batch_df in split_by_file_order(archive_df, num_batches):
            self.catch_up(self.deliver(batch_df))
        return self.result()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(self.spark):
            self.apply(batch_df, batch_id)


def split_by_file_order(archive_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a Parquet table into ``num_batches`` DataFrames by ranges of row index within each file."""
    row_index = F.col("_metadata.row_index")
    stride = (archive_df.agg(F.max(row_index)).first()[0] or 0) // num_batches + 1
    return [
        archive_df.where(row_index.between(i * stride, (i + 1) * stride - 1))
        for i in range(num_batches)
    ]
