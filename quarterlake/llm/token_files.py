"""Read and write token ids as patched frame-of-reference (PFOR) block files, sorted by ascending ``doc_id``.

The file format is self-describing and little-endian:

    blocks | block offsets, including the end offset, i64 | documents: id i64, has id u8, tokens i64 | footer

The ``manifest`` Parquet table in the same folder lists the files in order with their global token offsets. It is
written last and references only files from task attempts that Spark accepted, so task retries and executor
failures are safe.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterlake.llm.batches import (
    Batches,
    arrow_schema,
    lengths_to_offsets,
    batch_slices,
    share,
    select_texts,
    to_binary,
)
from quarterlake.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from quarterlake.llm.tokens import (
    TOKEN_DTYPE,
    TokenGroup,
    WordEncoder,
    iter_token_groups,
)
from quarterlake.session import get_shuffle_partitions, generate_unique_token
from quarterlake.sources import storage

MAGIC = b"QLPFOR01"
# Block count, document count and magic bytes.
FOOTER_FORMAT = "<qq8s"
BLOCK_START_DTYPE = np.dtype("<i8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
TOKENS_PER_BATCH = 1024 * BLOCK_SIZE

WRITTEN_FILES_SCHEMA = "part int, number int, file_name string, n_documents bigint, n_tokens bigint, n_bytes bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: WordEncoder,
    end_id: int,
    percentile: float = 0.9,
    file_tokens: int = 8 << 20,
) -> DataFrame:
    """Tokenise ``docs``, append ``end_id`` to each, write them to a new ``folder`` and return its manifest.

    Null or empty text is encoded as just ``end_id``. Null ids sort last, and rows with duplicate ids are all
    written, ordered by text. A file rolls over after the document that brings it to ``file_tokens``, so documents
    never span files. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    broadcast_encoder = share(spark, encoder)
    output_schema = arrow_schema(WRITTEN_FILES_SCHEMA)

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        attempt_id = generate_unique_token()
        for file_index, group in enumerate(
            iter_token_groups(batches, broadcast_encoder.value, end_id, file_tokens)
        ):
            file_name = f"tokens-{partition_id:06d}-{file_index:04d}-{attempt_id}.pfor"
            file_size = storage.write_atomically(
                f"{folder}/{file_name}", _serialise_token_group(group, percentile)
            )
            entry = (
                partition_id,
                file_index,
                file_name,
                len(group.doc_ids),
                len(group.ids),
                file_size,
            )
            yield pa.record_batch([[value] for value in entry], output_schema)

    id_order = F.asc_nulls_last("doc_id")
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(id_order)
        .sortWithinPartitions(id_order, "text")
    )
    # The unpartitioned window processes only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col(
        "n_tokens"
    )
    manifest = (
        sorted_docs.mapInArrow(write_partition, WRITTEN_FILES_SCHEMA)
        .withColumn("start", start_offset)
        .drop("part", "number")
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids`` per document in ``folder``; ``start`` is the global token offset."""
    folder = storage.qualify_path(spark, folder)
    manifest = spark.read.schema("file_name string, start bigint").parquet(
        f"{folder}/manifest"
    )
    read_partition = partial(
        _read_documents, folder=folder, layout=arrow_schema(DOCUMENTS_SCHEMA)
    )
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, DOCUMENTS_SCHEMA
    )


class TokenFile:
    """Random-access reader for one token file, usable from Spark tasks and training data loaders."""

    def __init__(self, uri: str):
        footer_size = struct.calcsize(FOOTER_FORMAT)
        footer_offset = storage.get_file_info(uri).size - footer_size
        num_blocks, num_documents, magic = struct.unpack(
            FOOTER_FORMAT, storage.read_range(uri, footer_offset, footer_size)
        )
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a complete token file.")
        index_size = (num_blocks + 1) * BLOCK_START_DTYPE.itemsize
        table_size = num_documents * DOCUMENT_DTYPE.itemsize
        metadata = storage.read_range(
            uri, footer_offset - index_size - table_size, index_size + table_size
        )
        self.uri = uri
        self.block_starts = np.frombuffer(metadata[:index_size], BLOCK_START_DTYPE)
        self.documents = np.frombuffer(metadata[index_size:], DOCUMENT_DTYPE)
        self.document_bounds = lengths_to_offsets(self.documents["n_tokens"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, fetching only the blocks that contain them."""
        stop = min(stop, self.document_bounds[-1])
        if start >= stop:
            return np.empty(0, TOKEN_DTYPE)
        offsets = self.block_starts[start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2]
        data = np.frombuffer(
            storage.read_range(self.uri, offsets[0], offsets[-1] - offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : stop - start
        ]


def _serialise_token_group(group: TokenGroup, percentile: float) -> Iterator[bytes]:
    sizes = []
    for start in range(0, len(group.ids), TOKENS_PER_BATCH):
        data, block_sizes = encode_blocks(
            group.ids[start : start + TOKENS_PER_BATCH], percentile
        )
        sizes.append(block_sizes)
        yield data.tobytes()
    block_starts = lengths_to_offsets(np.concatenate(sizes)).astype(BLOCK_START_DTYPE)
    yield block_starts.tobytes()

    documents = np.empty(len(group.doc_ids), DOCUMENT_DTYPE)
    documents["doc_id"] = group.doc_ids.fill_null(0)
    documents["has_id"] = group.doc_ids.is_valid()
    documents["n_tokens"] = np.diff(group.bounds)
    yield documents.tobytes()
    yield struct.pack(FOOTER_FORMAT, len(block_starts) - 1, len(documents), MAGIC)


def _read_documents(batches: Batches, folder: str, layout: pa.Schema) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        token_file = TokenFile(f"{folder}/{entry['file_name']}")
        for doc_slice in batch_slices(
            token_file.documents["n_tokens"], TOKENS_PER_BATCH
        ):
            documents = token_file.documents[doc_slice]
            offsets = token_file.document_bounds[doc_slice.start : doc_slice.stop + 1]
            doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
            token_ids = to_binary(
                token_file.read(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield pa.record_batch(
                [doc_ids, entry["start"] + offsets[:-1], np.diff(offsets), token_ids],
                layout,
            )
