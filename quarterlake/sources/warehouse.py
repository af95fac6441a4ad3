"""Manage catalog tables and views, with one schema per layer."""

from __future__ import annotations

import time
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterlake.functions.text import quoted, sql_string
from quarterlake.session import (
    make_scratch_path,
    get_shuffle_partitions,
    generate_unique_token,
)
from quarterlake.sources import storage
from quarterlake.sources.editions import VersionedFolder

OWNER_MARKER = "Quarterlake table, layout"
MIN_PARTITIONS, MAX_PARTITIONS = 8, 256
LAYER_COMMENTS = {
    "bronze": "Text exactly as it was delivered",
    "silver": "Trimmed, typed and deduplicated tables",
    "gold": "The star model and tables derived from it",
    "serving": "Views for read-only users",
    "audit": "Row counts, rule violations and model scores",
}


@dataclass(frozen=True)
class Schemas:
    """The schema name for each layer."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    serving: str = "serving"
    audit: str = "audit"

    @classmethod
    def prefixed(cls, prefix: str) -> Schemas:
        """Return schema names such as ``<prefix>_bronze``, to isolate environments within one catalog."""
        return cls(*(f"{prefix}_{layer.name}" for layer in fields(cls)))


def get_layer(name: str) -> str:
    """Return the layer of a table or view based on its name prefix, where ``vw`` maps to serving."""
    prefix = name.partition("_")[0]
    layer = "serving" if prefix == "vw" else prefix
    if layer not in LAYER_COMMENTS:
        raise ValueError(
            f"{name!r} must start with 'vw' or with one of {sorted(LAYER_COMMENTS)}."
        )
    return layer


def build_folders_glob(folders: Iterable[str]) -> str:
    """Build a single glob pattern that lets Spark read all the given folders."""
    return "{" + ",".join(folders) + "}"


class Warehouse:
    """Parquet tables under one root, registered in the session's catalog.

    Replacing a table writes a new version (``edition``) and then points the catalog at it, so readers
    never see a partially written table. The files are the source of truth: a session with an empty
    catalog re-registers each table on :meth:`read`.

    If ``buckets`` is set (about one per gigabyte of fact data), large tables are bucketed by series.
    This adds a shuffle on write but avoids one in every query that reads them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Schemas = Schemas(),
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.schemas = schemas
        self.buckets = buckets
        self._created_layers: set[str] = set()
        self._registered: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with unique schema names in the shared scratch folder."""
        return cls(
            spark,
            make_scratch_path(spark, "warehouse"),
            Schemas.prefixed(f"run_{generate_unique_token()}"),
        )

    def qualified_name(self, name: str) -> str:
        """Return ``schema.name``, quoted for use in SQL."""
        return f"{quoted(getattr(self.schemas, get_layer(name)))}.{quoted(name)}"

    def folder(self, name: str) -> str:
        """Return the storage location of a table, export or model."""
        return f"{self.root}/{get_layer(name)}/{name}"

    def create_schemas(self, *layers: str) -> None:
        """Create any missing schemas for the given layers, or for all layers by default."""
        for layer in set(layers or LAYER_COMMENTS) - self._created_layers:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(getattr(self.schemas, layer))} "
                f"COMMENT {sql_string(LAYER_COMMENTS[layer])} LOCATION {sql_string(f'{self.root}/{layer}')}"
            )
            self._created_layers.add(layer)

    def editions(self, name: str) -> VersionedFolder:
        """Return the versioned folder of a table, export or model."""
        return VersionedFolder(self.folder(name))

    def by_hash(self, column: str, least: int = MIN_PARTITIONS) -> str:
        """Return a SQL expression that hash-partitions a merge table by ``column``.

        The partition count is the bucket count, clamped between ``least`` and ``MAX_PARTITIONS``.
        """
        return f"pmod(xxhash64({column}), {min(max(self.buckets or 0, least), MAX_PARTITIONS)})"

    def replace(
        self,
        table: str,
        df: DataFrame,
        bucket_by: Sequence[str] = (),
        run_id: str | None = None,
    ) -> DataFrame:
        """Overwrite a table and return the stored data.

        With ``bucket_by``, use the warehouse's bucket count, falling back to the number of shuffle partitions.
        """
        start_time = time.monotonic()
        version = self.editions(table).new_name()
        path = self.editions(table).path(version)
        layout = ""
        buckets = None
        if bucket_by:
            buckets = self.buckets or get_shuffle_partitions(self.spark)
            layout = self._write_buckets(table, df, bucket_by, buckets, path)
        else:
            df.write.parquet(path)
        timing = {
            "loaded_at": datetime.now(UTC).isoformat(),
            "load_seconds": time.monotonic() - start_time,
        }
        self.publish(
            table, version, df.schema, layout, run_id=run_id, buckets=buckets, **timing
        )
        return self.read(table)

    def supplement(self, table: str, df: DataFrame) -> DataFrame:
        """Add ``df`` to a table's base version without rewriting it, replacing any earlier supplement.

        ``df`` may add columns, which are null for the base rows. The table is no longer read as bucketed.
        """
        metadata = self.last_load(table)
        version = self.editions(table).new_name()
        df.write.parquet(self.editions(table).path(version))
        base_version = metadata.get("base", metadata["edition"])
        load_metadata = {
            name: metadata[name] for name in ("run_id", "loaded_at", "load_seconds")
        }
        self.publish(
            table,
            build_folders_glob([base_version, version]),
            df.schema,
            base=base_version,
            **load_metadata,
        )
        return self.read(table)

    def ensure(
        self, table: str, df: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table, first creating it from ``df`` if it does not exist."""
        return (
            self.read(table)
            if self.last_load(table)
            else self.replace(table, df, bucket_by)
        )

    def export(self, name: str, df: DataFrame, partition_by: str) -> DataFrame:
        """Overwrite an export, partitioned by ``partition_by``, and return the stored data.

        For a stable reference, use the export's catalog name or, from other tools, the pointer file in its folder.
        """
        version = self.editions(name).new_name()
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
            self.editions(name).path(version)
        )
        self.publish(
            name,
            version,
            StructType([*df.drop(partition_by).schema, df.schema[partition_by]]),
        )
        return self.read(name).select(*df.columns)

    def publish(
        self,
        table: str,
        edition: str,
        schema: StructType,
        layout: str = "",
        **facts: Any,
    ) -> None:
        """Commit a written version: update the pointer file, which stores ``facts`` as metadata, then the catalog."""
        columns_ddl = schema.toNullable().toDDL()
        self.editions(table).publish(
            edition=edition,
            columns=columns_ddl,
            definition=f"({columns_ddl}) USING parquet {layout}",
            **facts,
        )
        self.register(table)

    def last_load(self, table: str) -> Mapping[str, Any]:
        """Return the metadata of a table's current version, such as ``run_id``, or an empty mapping if it has none."""
        return self.editions(table).current() or {}

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table by its qualified name."""
        return self.spark.table(self.register(table))

    def register(self, table: str) -> str:
        """Register a table's current version in the catalog and return its qualified name."""
        name = self.qualified_name(table)
        versions = self.editions(table)
        metadata = versions.current()
        if metadata is None:
            raise LookupError(f"{table} has not been written under {self.root}.")
        if self._registered.get(table) != metadata["edition"]:
            self.create_schemas(get_layer(table))
            self._point_catalog(
                name, metadata["definition"], versions.path(metadata["edition"])
            )
            self._registered[table] = metadata["edition"]
        return name

    def publish_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view in the serving schema and return it as a DataFrame."""
        self.create_schemas(get_layer(view))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified_name(view)} AS {query}")
        return self.spark.table(self.qualified_name(view))

    def superseded(self) -> list[str]:
        """List the folders no longer referenced by any table. They can be purged while no job or query is running."""
        return [
            path
            for versions in self._all_editions().values()
            for path in versions.superseded()
        ]

    def reclaim(self) -> dict[str, int]:
        """Delete the superseded and incomplete versions written by this run, and return the bytes freed per table.

        Current versions are untouched, so this is safe to interrupt. Queries on superseded versions must have finished.
        """
        return {
            name: versions.reclaim() for name, versions in self._all_editions().items()
        }

    def all_stored_rows(self, table: str) -> DataFrame:
        """Read all data files of a table, including those outside its current version."""
        reader = self.spark.read.schema(self.last_load(table)["columns"])
        return reader.parquet(self.folder(table), recursiveFileLookup=True)

    def _all_editions(self) -> dict[str, VersionedFolder]:
        layer_paths = (f"{self.root}/{layer}" for layer in LAYER_COMMENTS)
        entries = (
            (path, entry.base_name)
            for path in layer_paths
            for entry in storage.list_folder(path)
        )
        return {name: VersionedFolder(f"{path}/{name}") for path, name in entries}

    def _write_buckets(
        self, table: str, df: DataFrame, columns: Sequence[str], buckets: int, path: str
    ) -> str:
        """Write one sorted file per bucket and return the DDL clause that declares this layout."""
        self.create_schemas(get_layer(table))
        # Bucketed writes require a catalog table. The table is external, so dropping it keeps the files.
        temp_table = self.qualified_name(f"{table}_{generate_unique_token()}")
        writer = (
            df.repartition(buckets, *columns)
            .write.bucketBy(buckets, *columns)
            .sortBy(*columns)
        )
        writer.saveAsTable(temp_table, format="parquet", path=path)
        self.spark.sql(f"DROP TABLE {temp_table}")
        columns_sql = ", ".join(map(quoted, columns))
        return f"CLUSTERED BY ({columns_sql}) SORTED BY ({columns_sql}) INTO {buckets} BUCKETS"

    def _point_catalog(self, name: str, definition: str, location: str) -> None:
        """Update the table's location atomically, or recreate the catalog entry if its schema or bucketing changed."""
        comment = f"{OWNER_MARKER} {zlib.crc32(definition.encode()):08x}"
        if self.spark.catalog.tableExists(name):
            entry = self.spark.catalog.getTable(name)
            if entry.description == comment:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {sql_string(location)}"
                )
                return
            if entry.tableType != "EXTERNAL" or not (
                entry.description or ""
            ).startswith(OWNER_MARKER):
                raise ValueError(f"{name} exists and was not created by a warehouse.")
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE {name} {definition} COMMENT '{comment}' LOCATION {sql_string(location)}"
        )
