"""File-level quality checks on DataFrames with columns ``folder_id, file_name, body``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.ingest.manifest import FILE_KEY, parse_manifests
from quarterlake.sources import tsv
from quarterlake.sources.http import OK


def detect_header_drift(
    files: DataFrame, schemas: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report header drift and ragged lines for each file, without a shuffle.

    ``schemas`` maps each file name to its expected columns.
    """
    expected_by_name = F.create_map(
        *(F.lit(part) for name in schemas for part in (name, list(schemas[name])))
    )
    lines_df = files.where(F.col("file_name").isin(*schemas)).select(
        *FILE_KEY,
        expected_by_name[F.col("file_name")].alias("expected"),
        tsv.split_lines("body").alias("lines"),
    )
    parsed_df = lines_df.select(
        *FILE_KEY,
        "expected",
        F.coalesce(tsv.parse_header_names(F.get("lines", 0)), F.array()).alias(
            "header"
        ),
        F.transform(
            "lines", lambda line: F.array_size(F.split(line, tsv.SEPARATOR))
        ).alias("widths"),
    )
    header = F.col("header")
    expected = F.col("expected")
    status = (
        F.when(F.array_size(header) == 0, "empty")
        .when(header == expected, "ok")
        .when(F.sort_array(header) == F.sort_array(expected), "reordered")
        .otherwise("changed")
    )
    mismatched_widths = F.filter("widths", lambda width: width != F.array_size(header))
    return parsed_df.select(
        *FILE_KEY,
        status.alias("status"),
        F.array_join(F.array_except(expected, header), ",").alias("missing_columns"),
        F.array_join(
            F.filter(header, lambda name: ~F.array_contains(expected, name)), ","
        ).alias("extra_columns"),
        F.greatest(F.array_size("widths") - 1, F.lit(0))
        .cast("bigint")
        .alias("data_lines"),
        F.array_size(mismatched_widths).cast("bigint").alias("ragged_lines"),
    )


def verify_landed_files(landed_files: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Compare each landed file with its source file by version and content.

    ``damaged`` files are the main risk: their version is current, so every sync skips them.
    Contents are compared by SHA-256 hash to avoid sending file bodies over the network.
    """
    digest = F.sha2("body", 256)
    size = F.octet_length("body").cast("bigint")
    landed_df = landed_files.select(
        *FILE_KEY, digest.alias("landed_digest"), size.alias("landed_bytes")
    )
    source_df = remote_files.where(F.col("http_status") == OK).select(
        *FILE_KEY,
        "last_modified",
        digest.alias("source_digest"),
        size.alias("source_bytes"),
    )
    same_version = F.col("last_modified") == F.col("version")
    same_content = F.col("landed_digest") == F.col("source_digest")
    status = (
        F.when(same_version & same_content, "intact")
        .when(same_version, "damaged")
        .when(same_content, "same_content")
        .otherwise("outdated")
    )
    joined_df = landed_df.join(source_df, FILE_KEY).join(
        parse_manifests(landed_files), FILE_KEY, "left"
    )
    return joined_df.select(
        *FILE_KEY, status.alias("status"), "landed_bytes", "source_bytes"
    )
