"""Readers for JSON files containing one document each."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.operators.rows import Record, map_records, repartition_by_read_size
from quarterlake.sources import storage


def scan_json_document(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read each single-line or multiline JSON file at ``path`` as one row.

    Pass ``schema`` except when exploring: inference requires an extra scan of all files and cannot
    determine the element type of an empty array. For large file counts, see :func:`read_listed_texts`.
    """
    return spark.read.json(path, schema=schema, multiLine=True, allowSingleQuotes=False)


def scan_document_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at ``path`` as one row with its ``file_name`` and unparsed ``body``."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("content").cast("string").alias("body"),
    )


def read_listed_texts(files: DataFrame) -> DataFrame:
    """Read ``file_name, body`` for each file in a manifest of ``path, size_bytes``.

    This avoids listing directories or collecting paths on the driver.
    """

    def read_files(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            yield {
                "file_name": record["path"].rpartition("/")[2],
                "body": b"".join(storage.read_chunks(record["path"])),
            }

    texts = map_records(
        repartition_by_read_size(files, ["path"]).select("path"),
        read_files,
        "file_name string, body binary",
    )
    return texts.withColumn("body", F.col("body").cast("string"))


def parse_document(body: Column | str, schema: str) -> Column:
    """Parse JSON text into a struct matching the output of :func:`scan_json_document`."""
    return F.from_json(body, schema, {"allowSingleQuotes": "false"})
