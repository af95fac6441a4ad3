"""The landing area: byte-for-byte copies of the source files on shared storage.

::

    <root>/folders/<shard>/<folder_id>/   files and manifest of one source folder
    <root>/population/                    latest pull from the population service
    <root>/arrivals/                      journal of landed files, read by streaming queries
    <root>/staging/                       in-progress writes

Landed files are always listed, read and written on executors. Sharding keeps directories
small and allows them to be listed in parallel.

A file removed from the source is soft-deleted by adding it to its folder's withdrawal list, which hides it
from this library's readers until it is landed again. The data is retained so that an incorrect directory
listing cannot destroy the only copy; :meth:`LandingArea.withdrawn` lists the files that can be purged.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.ingest.manifest import (
    FILE_KEY,
    MANIFEST_FILE,
    serialize_manifest,
    parse_manifests,
)
from quarterlake.operators.relational import union_all
from quarterlake.operators.rows import Record, map_records, repartition_by_read_size
from quarterlake.session import materialize, make_scratch_path
from quarterlake.sources import storage

DEFAULT_SHARDS = 64
LAYOUT_FILE = "_layout.json"
WITHDRAWAL_FILE = ".withdrawn.json"
ARRIVAL_SCHEMA = "folder_id bigint, file_name string, size_bytes bigint"
ARRIVALS_PER_JOURNAL_FILE = 10_000
FILE_SPLIT_SCHEMA = "folder_id bigint, file_name string, start bigint, header string, header_line_no bigint, line_ends int, body string"
FILE_SPLIT_BYTES = 4 << 20
MAX_NAME_BYTES = 255
# Neither collides with an escaped name, where a percent sign is always followed by two hex digits.
EMPTY_NAME, DIGEST_MARK = "%", "%%"


def to_storage_name(file_name: str) -> str:
    """Encode a file name for storage. Names come from the source, so this must prevent path traversal.

    Only path-unsafe characters are percent-encoded. A name too long for the file system is replaced by its digest.
    """
    escaped = (
        re.sub(
            r"^\.|[%/:\\\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", file_name
        )
        or EMPTY_NAME
    )
    if len(escaped.encode()) <= MAX_NAME_BYTES:
        return escaped
    return DIGEST_MARK + hashlib.sha256(file_name.encode()).hexdigest()


@dataclass(frozen=True)
class LandingLayout:
    """Path resolution and file I/O. This is the part of a landing area that is serialized to executors."""

    root: str
    shards: int

    def folder(self, folder_id: int) -> str:
        """Return the storage directory of a source folder."""
        shard = zlib.crc32(str(folder_id).encode()) % self.shards
        return f"{self.root}/folders/{shard}/{folder_id}"

    def path(self, folder_id: int, file_name: str) -> str:
        """Return the storage path of a file."""
        return f"{self.folder(folder_id)}/{to_storage_name(file_name)}"

    def save(self, folder_id: int, file_name: str, chunks: Iterable[bytes]) -> int:
        """Write a file atomically and return its size. For a hashed name, first save the original in a sidecar file."""
        storage_name = to_storage_name(file_name)
        staging_dir = f"{self.root}/staging"
        if storage_name.startswith(DIGEST_MARK):
            storage.write_atomically(
                f"{self.folder(folder_id)}/.{storage_name}",
                [file_name.encode()],
                staging_dir,
            )
        return storage.write_atomically(
            self.path(folder_id, file_name), chunks, staging_dir
        )

    def real_name(self, folder_id: int, storage_name: str) -> str:
        """Return the original file name; the inverse of :func:`to_storage_name`."""
        if storage_name.startswith(DIGEST_MARK):
            return storage.read_text(f"{self.folder(folder_id)}/.{storage_name}")
        return "" if storage_name == EMPTY_NAME else unquote(storage_name)

    def with_header(self, file: Record) -> Record:
        """Return the file record with its current size and its first line as ``header``."""
        with storage.open_text(
            self.path(file["folder_id"], file["file_name"])
        ) as reader:
            return {**file, "size_bytes": reader.size, "header": reader.header}

    def with_piece(self, split: Record) -> Record:
        """Return the split record with the file's ``header`` and the split's lines as ``body``."""
        with storage.open_text(
            self.path(split["folder_id"], split["file_name"])
        ) as reader:
            body = reader.piece(split["start"], split["stop"])
        line_ends = body.count("\n") + body.count("\r") - body.count("\r\n")
        return dict(
            split,
            header=reader.header,
            header_line_no=reader.header_line_no,
            line_ends=line_ends,
            body=body,
        )

    def withdrawn_names(self, folder_id: int) -> set[str]:
        """Return the names of a folder's soft-deleted files."""
        return set(
            json.loads(
                storage.read_text(f"{self.folder(folder_id)}/{WITHDRAWAL_FILE}") or "[]"
            )
        )

    def update_withdrawals(self, folder_id: int, outcomes: Iterable[Record]) -> None:
        """Add ``removed`` files to the folder's withdrawal list and drop ``saved`` files from it."""
        previous_names = self.withdrawn_names(folder_id)
        updated_names = set(previous_names)
        for outcome in outcomes:
            if outcome["action"] == "removed":
                updated_names.add(outcome["file_name"])
            elif outcome["action"] == "saved":
                updated_names.discard(outcome["file_name"])
        if updated_names != previous_names:
            content = json.dumps(sorted(updated_names)).encode()
            storage.write_atomically(
                f"{self.folder(folder_id)}/{WITHDRAWAL_FILE}",
                [content],
                f"{self.root}/staging",
            )

    def files_in_shard(self, shard: int) -> Iterator[Record]:
        """Yield a record for each file in a shard, flagging soft-deleted files as ``gone``."""
        for folder in storage.list_folder(f"{self.root}/folders/{shard}"):
            if not re.fullmatch(r"-?[0-9]+", folder.base_name):
                continue
            folder_id = int(folder.base_name)
            sizes = {
                file.base_name: file.size
                for file in storage.list_folder(self.folder(folder_id))
                if file.is_file
            }
            withdrawn = (
                self.withdrawn_names(folder_id) if WITHDRAWAL_FILE in sizes else set()
            )
            for storage_name, size in sizes.items():
                if not storage_name.startswith("."):
                    name = self.real_name(folder_id, storage_name)
                    yield {
                        "folder_id": folder_id,
                        "file_name": name,
                        "size_bytes": size,
                        "gone": name in withdrawn,
                    }


class LandingArea:
    """A landing area at ``root``. Missing directories are created on initialization.

    ``shards`` is fixed when the area is created; choose about one per thousand source folders.
    """

    def __init__(self, spark: SparkSession, root: str, shards: int = DEFAULT_SHARDS):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.population = f"{self.root}/population"
        self.arrivals = f"{self.root}/arrivals"
        for name in ("folders", "population", "arrivals", "staging"):
            storage.make_folder(f"{self.root}/{name}")
        if not storage.exists(f"{self.root}/{LAYOUT_FILE}"):
            storage.write_atomically(
                f"{self.root}/{LAYOUT_FILE}", [json.dumps({"shards": shards}).encode()]
            )
        self.layout = LandingLayout(
            self.root,
            json.loads(storage.read_text(f"{self.root}/{LAYOUT_FILE}"))["shards"],
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> LandingArea:
        """Create an empty landing area in shared scratch storage, with a shard count sized for the cluster."""
        return cls(
            spark,
            make_scratch_path(spark, "landing"),
            max(DEFAULT_SHARDS, spark.sparkContext.defaultParallelism),
        )

    @classmethod
    def restore(cls, archive: DataFrame) -> LandingArea:
        """Create a scratch landing area populated from ``folder_id, file_name, body`` rows."""
        landing = cls.scratch(archive.sparkSession)
        landing.journal(landing.write(archive))
        return landing

    def land(self, files: DataFrame) -> None:
        """Write or overwrite ``folder_id, file_name, body`` as files and publish them. Only syncs update manifests."""
        self.announce(materialize(self.write(files)))

    def announce(self, arrivals: DataFrame) -> None:
        """Publish written files to all readers and streams, restoring any that were soft-deleted."""
        layout = self.layout

        def clear_withdrawals(records: Iterator[Record]) -> Iterator[Record]:
            for folder_id, saved_files in groupby(records, itemgetter("folder_id")):
                layout.update_withdrawals(folder_id, saved_files)
                yield {"folder_id": folder_id}

        self._for_each_folder(
            arrivals.select(*FILE_KEY, F.lit("saved").alias("action")),
            clear_withdrawals,
        )
        self.journal(arrivals)

    def write(self, files: DataFrame) -> DataFrame:
        """Return arrival records for ``files``. The files are written lazily, when the result is evaluated."""
        layout = self.layout

        def write_partition(records: Iterator[Record]) -> Iterator[Record]:
            for file in records:
                body = file.pop("body")
                yield {
                    **file,
                    "size_bytes": layout.save(
                        file["folder_id"], file["file_name"], [body]
                    ),
                }

        contents = files.select(*FILE_KEY, F.col("body").cast("binary")).hint(
            "rebalance", *FILE_KEY
        )
        return map_records(contents, write_partition, ARRIVAL_SCHEMA)

    def journal(self, arrivals: DataFrame) -> None:
        """Append arrival records to the journal that streaming queries read."""
        writer = arrivals.select(*FILE_KEY, "size_bytes").write.option(
            "maxRecordsPerFile", ARRIVALS_PER_JOURNAL_FILE
        )
        writer.mode("append").parquet(self.arrivals)

    def files(self, file_names: Collection[str] | None = None) -> DataFrame:
        """List the currently landed files in a single scan, optionally filtered to ``file_names``.

        Returns ``folder_id, file_name, size_bytes`` and ``body``, which is populated only for manifests.
        """
        layout = self.layout

        def list_active_files(files: Iterator[Record]) -> Iterator[Record]:
            for file in files:
                if file["gone"] or (
                    file_names is not None and file["file_name"] not in file_names
                ):
                    continue
                if file["file_name"] == MANIFEST_FILE:
                    file["body"] = storage.read_text(
                        layout.path(file["folder_id"], MANIFEST_FILE)
                    )
                yield file

        return materialize(
            self._walk(list_active_files, f"{ARRIVAL_SCHEMA}, body string")
        )

    def with_digests(self, files: DataFrame) -> DataFrame:
        """Return each file's size and ``sha256`` checksum, balancing the reads across tasks."""
        layout = self.layout

        def compute_checksums(records: Iterator[Record]) -> Iterator[Record]:
            for file in records:
                checksum = hashlib.sha256()
                for chunk in storage.read_chunks(
                    layout.path(file["folder_id"], file["file_name"])
                ):
                    checksum.update(chunk)
                yield {**file, "sha256": checksum.hexdigest()}

        repartitioned = repartition_by_read_size(
            files.select(*FILE_KEY, "size_bytes"), FILE_KEY
        )
        return materialize(
            map_records(
                repartitioned, compute_checksums, f"{ARRIVAL_SCHEMA}, sha256 string"
            )
        )

    def manifest(self) -> DataFrame:
        """Return ``folder_id, file_name, version`` for every tracked file; empty before the first sync."""
        return parse_manifests(self.files())

    def withdrawn(self) -> DataFrame:
        """List the soft-deleted files still in storage, with the ``path`` needed to purge them."""
        layout = self.layout

        def list_withdrawn_files(files: Iterator[Record]) -> Iterator[Record]:
            return (
                {**f, "path": layout.path(f["folder_id"], f["file_name"])}
                for f in files
                if f["gone"]
            )

        return self._walk(list_withdrawn_files, f"{ARRIVAL_SCHEMA}, path string")

    def with_headers(self, files: DataFrame) -> DataFrame:
        """Return each file's current size and ``header`` line (null if it has none)."""
        repartitioned = files.select(*FILE_KEY).repartition(
            self.spark.sparkContext.defaultParallelism, *FILE_KEY
        )
        return map_records(
            repartitioned,
            partial(map, self.layout.with_header),
            f"{ARRIVAL_SCHEMA}, header string",
        )

    def pieces(
        self, files: DataFrame, split_bytes: int = FILE_SPLIT_BYTES
    ) -> DataFrame:
        """Read files as ``FILE_SPLIT_SCHEMA`` rows, where each ``body`` holds complete lines after the ``header``.

        Large files are split into byte ranges that are read in parallel. Tasks only fetch the text; Spark parses it.
        """
        size, start = F.col("size_bytes"), F.col("start")
        offsets = F.sequence(
            F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(split_bytes)
        )
        byte_ranges = files.select(
            *FILE_KEY, size, F.explode(offsets).alias("start")
        ).withColumns(
            {
                "stop": F.when(start + split_bytes < size, start + split_bytes),
                "size_bytes": F.least(size - start, F.lit(split_bytes)),
            }
        )
        repartitioned = repartition_by_read_size(byte_ranges, [*FILE_KEY, "start"])
        return map_records(
            repartitioned, partial(map, self.layout.with_piece), FILE_SPLIT_SCHEMA
        )

    def commit(self, manifest: DataFrame, outcomes: DataFrame) -> None:
        """Write the ``manifest`` and withdrawal list for each folder in ``outcomes`` (one ``action`` per file).

        The withdrawal list is written first. If the job fails between the two writes, the removed files
        are still tracked, so the next sync removes them again and converges to the same state.
        """
        layout = self.layout

        def commit_partition(records: Iterator[Record]) -> Iterator[Record]:
            for folder_id, folder_records in groupby(records, itemgetter("folder_id")):
                groups = (
                    group
                    for _, group in groupby(folder_records, itemgetter("is_entry"))
                )
                layout.update_withdrawals(folder_id, next(groups))
                layout.save(
                    folder_id, MANIFEST_FILE, serialize_manifest(next(groups, []))
                )
                yield {"folder_id": folder_id}

        entries = manifest.join(
            outcomes.select("folder_id").distinct(), "folder_id", "left_semi"
        )
        combined = union_all(
            [outcomes.select(*FILE_KEY, "action"), entries]
        ).withColumn("is_entry", F.isnull("action"))
        self._for_each_folder(combined, commit_partition, "is_entry", "file_name")

    @staticmethod
    def _for_each_folder(
        df: DataFrame,
        func: Callable[[Iterator[Record]], Iterable[Record]],
        *sort_cols: str,
    ) -> None:
        """Eagerly run ``func`` on rows partitioned and sorted by folder, so that each folder has a single writer."""
        sorted_df = df.repartition("folder_id").sortWithinPartitions(
            "folder_id", *sort_cols
        )
        map_records(sorted_df, func, "folder_id bigint").write.format("noop").mode(
            "append"
        ).save()

    def _walk(
        self, transform: Callable[[Iterator[Record]], Iterable[Record]], schema: str
    ) -> DataFrame:
        """Apply ``transform`` to the file records, which are listed on executors each time the result is evaluated."""
        layout = self.layout

        def scan_shards(shards: Iterator[Record]) -> Iterable[Record]:
            return transform(
                file for shard in shards for file in layout.files_in_shard(shard["id"])
            )

        num_partitions = min(layout.shards, self.spark.sparkContext.defaultParallelism)
        return map_records(
            self.spark.range(layout.shards, numPartitions=num_partitions),
            scan_shards,
            schema,
        )
