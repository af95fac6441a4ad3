"""Catalog tables with exactly-once batch writes.

Each batch is written as a new version (edition). The table's directory list and the batch ID are then committed
atomically to the warehouse's pointer file, so replayed batches are detected and readers never see a partial batch.
Reads are plain Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.operators.joins import fits_broadcast
from quarterlake.operators.key_filter import MAY_MATCH, flag_by_broadcast
from quarterlake.session import (
    run_concurrently,
    estimate_size_bytes,
    materialize,
    temporary_stages,
)
from quarterlake.sources import storage
from quarterlake.sources.warehouse import Warehouse, build_folders_glob

INITIAL_BATCH = -1
PARTITION = "part"
# Size on disk above which a partition is worth rewriting in a separate job.
LARGE_PARTITION_BYTES = 4 << 20


class BatchTable:
    """Base class for append and merge tables."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self._editions = warehouse.editions(name)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._editions.current() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has already been committed."""
        return self.exists() and self._editions.current()["batch_id"] >= batch_id

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch."""
        return self.warehouse.last_load(self.name).get("batch_id", INITIAL_BATCH) + 1

    def read(self) -> DataFrame:
        """Read the table from the catalog."""
        return self.warehouse.read(self.name)

    def _folders(self) -> dict[str, str]:
        return self.warehouse.last_load(self.name).get("folders", {})

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        reader = self.warehouse.spark.read.schema(self._editions.current()["columns"])
        return reader.parquet(*map(self._editions.path, folders))

    def _publish(
        self,
        edition: str,
        new_folders: Mapping[str, str],
        rows: DataFrame,
        batch_id: int,
        **facts: str,
    ) -> None:
        folders = {**self._folders(), **new_folders}
        # An empty table has no data directories, so point it at the empty edition.
        location = build_folders_glob(folders.values()) if folders else edition
        self.warehouse.publish(
            self.name,
            location,
            rows.schema,
            folders=folders,
            batch_id=batch_id,
            **facts,
        )


class AppendTable(BatchTable):
    """An append-only table with one directory per batch."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it or a later one has already been committed."""
        if not self.has_batch(batch_id):
            edition = self._editions.new_name()
            rows.write.parquet(self._editions.path(edition))
            self._publish(edition, {str(batch_id): edition}, rows, batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given batch."""
        return self._scan([self._folders()[str(batch_id)]])


class MergeTable(BatchTable):
    """A partitioned, copy-on-write table of current rows. Each batch rewrites only the affected partitions.

    ``combine`` reduces the existing and incoming rows for each ``key``, for example by keeping the latest, summing
    or merging intervals. Keys must be non-null. ``partition_by`` is a SQL expression on the key that yields at most
    a few thousand distinct integers. It defaults to a hash of the first key column and is fixed at table creation.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: list[str],
        combine: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
    ):
        super().__init__(warehouse, name)
        self._key = key
        self._combine = combine
        self._partition_by = warehouse.last_load(name).get(
            "partition_by", partition_by or warehouse.by_hash(key[0])
        )

    def initialize(self, rows: DataFrame) -> None:
        """Write the initial rows if the table does not exist. They must already be reduced by key."""
        if not self.exists():
            self._replace_partitions(self._gathered(rows), INITIAL_BATCH)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch, unless it or a later one has already been committed. ``rows`` is evaluated more than once.

        Existing rows whose keys are not in the batch are copied without a shuffle. For large partitions this applies
        to nearly all such rows; for small partitions it applies only if the batch's keys can be broadcast.
        """
        if self.has_batch(batch_id):
            return
        partition_ids = self._partitions_of(rows) if self.exists() else []
        existing = self._stored_in(partition_ids) if self.exists() else rows.limit(0)
        keys = rows.select(*self._key)
        if (
            estimate_size_bytes(existing)
            > LARGE_PARTITION_BYTES * len(partition_ids)
            > 0
        ):
            self._merge_each_partition(rows, partition_ids, batch_id)
            return
        affected, unaffected = existing, existing.limit(0)
        if self.exists() and fits_broadcast(keys):
            affected, unaffected = (
                existing.join(F.broadcast(keys), self._key, how)
                for how in ("left_semi", "left_anti")
            )
        combined = self._gathered(self._combine(rows.unionByName(affected)))
        self._replace_partitions(
            combined.unionByName(self._placed(unaffected)), batch_id
        )

    def touched_by(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``rows`` map to."""
        return self._stored_in(self._partitions_of(rows))

    def _partitions_of(self, rows: DataFrame) -> list[int]:
        return [
            partition_id
            for (partition_id,) in rows.selectExpr(self._partition_by)
            .distinct()
            .collect()
        ]

    def _stored_in(self, partition_ids: Iterable[int]) -> DataFrame:
        partition_names = {
            f"{PARTITION}={partition_id}" for partition_id in partition_ids
        }
        return self._scan(
            folder
            for partition, folder in self._folders().items()
            if partition in partition_names
        )

    def _merge_each_partition(
        self, rows: DataFrame, partition_ids: Iterable[int], batch_id: int
    ) -> None:
        """Write each affected partition directly to its directory, since a partitioned write would sort all rows."""
        spark = self.warehouse.spark
        edition = self._editions.new_name()

        def rewrite_partition(batch: DataFrame, partition_id: int) -> DataFrame:
            incoming = batch.where(F.col(PARTITION) == partition_id).drop(PARTITION)
            existing = flag_by_broadcast(
                self._stored_in([partition_id]), incoming, self._key
            )
            affected, unaffected = (
                existing.where(F.col(MAY_MATCH) == flag).drop(MAY_MATCH)
                for flag in (True, False)
            )
            merged = self._combine(incoming.unionByName(affected)).unionByName(
                unaffected
            )
            merged.write.parquet(
                self._editions.path(f"{edition}/{PARTITION}={partition_id}")
            )
            return merged

        with temporary_stages(spark):
            batch = materialize(self._gathered(rows), PARTITION)
            merged_partitions = run_concurrently(
                spark,
                [
                    partial(rewrite_partition, batch, partition_id)
                    for partition_id in partition_ids
                ],
            )
        self._publish_partitions(edition, merged_partitions[0], batch_id)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PARTITION, F.expr(self._partition_by))

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it, so small partitions use one task and large ones are split."""
        return self._placed(rows).hint("rebalance", PARTITION)

    def _replace_partitions(self, partitioned_rows: DataFrame, batch_id: int) -> None:
        edition = self._editions.new_name()
        partitioned_rows.write.partitionBy(PARTITION).parquet(
            self._editions.path(edition)
        )
        self._publish_partitions(edition, partitioned_rows.drop(PARTITION), batch_id)

    def _publish_partitions(self, edition: str, rows: DataFrame, batch_id: int) -> None:
        names = (
            entry.base_name
            for entry in storage.list_folder(self._editions.path(edition))
        )
        new_folders = {
            name: f"{edition}/{name}"
            for name in names
            if name.startswith(f"{PARTITION}=")
        }
        self._publish(
            edition, new_folders, rows, batch_id, partition_by=self._partition_by
        )
