"""Validate, land and flatten the population service's JSON responses."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.functions.strict_json import (
    parse_array_member,
    escape_quoted_objects,
    is_json,
    quote_numeric_members,
)
from quarterlake.operators.rows import Record, map_records
from quarterlake.sources import storage
from quarterlake.sources.documents import read_listed_texts, scan_document_texts
from quarterlake.sources.editions import VersionedFolder
from quarterlake.sources.http import OK
from quarterlake.sources.inputs import build_string_schema

# The response field that holds the records, and the expected fields of each record.
RECORDS_MEMBER = "data"
RECORD_MEMBERS = ("Nation ID", "Nation", "Year", "Population")
OTHER_MEMBERS = "_other_members"

# Each snapshot is sharded into one folder per 1024 ids, alongside a report table with each response's status.
SHARD_BITS = 10
REPORT_FOLDER = "report"
REPORT_SCHEMA = "doc_id bigint, status string, record_count int, size_bytes bigint"


def count_json_records(
    docs_df: DataFrame, body_col: str = "body", field: str = RECORDS_MEMBER
) -> DataFrame:
    """Add ``record_count``, the length of the JSON array ``field``, or null if the body is invalid."""
    return docs_df.withColumn(
        "record_count", F.array_size(parse_array_member(body_col, field))
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``status`` and, for valid responses, its ``record_count``."""
    is_http_ok = F.col("http_status") == OK
    counted_df = count_json_records(
        responses.withColumn("body", F.when(is_http_ok, F.col("body")))
    )
    status = (
        F.when(~is_http_ok, "http_error")
        .when(F.isnotnull("record_count"), "landed")
        .when(is_json("body"), "no_data")
        .otherwise("not_json")
    )
    return counted_df.withColumn("status", status)


def land_responses(
    responses: DataFrame, folder: str, enough: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Land the valid bodies unchanged and return ``doc_id, status, record_count`` for all responses.

    Each snapshot is written to its own folder and replaces the previous one only once complete. ``enough`` is an
    aggregate, such as ``F.some`` or ``F.every``, that checks whether enough pages are valid to publish it. If the
    check fails, the previous snapshot is retained and the valid pages are reported as ``held_back``.
    """
    spark = responses.sparkSession
    snapshots = VersionedFolder(storage.qualify_path(spark, folder))
    version = snapshots.new_name()

    def write_responses(records: Iterator[Record]) -> Iterator[Record]:
        for response in records:
            body = response.pop("body")
            if response["status"] == "landed":
                response["size_bytes"] = storage.write_atomically(
                    response["path"], [body]
                )
            yield response

    validated_df = validate_responses(responses.hint("rebalance", "doc_id")).select(
        "doc_id",
        "status",
        "record_count",
        _response_path(snapshots.path(version)),
        F.col("body").cast("binary"),
    )
    map_records(validated_df, write_responses, REPORT_SCHEMA).write.parquet(
        f"{snapshots.path(version)}/{REPORT_FOLDER}"
    )
    report_df = _read_report(spark, snapshots.path(version)).drop("size_bytes")
    if (
        enough
        and snapshots.current()
        and not report_df.agg(enough(F.col("status") == "landed")).first()[0]
    ):
        return report_df.replace("landed", "held_back", "status")
    snapshots.publish(edition=version)
    return report_df


def read_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name, body`` from the current snapshot in ``folder``, using its report to locate the responses."""
    snapshot_path = VersionedFolder(storage.qualify_path(spark, folder)).current_path()
    landed_df = _read_report(spark, snapshot_path).where(F.col("status") == "landed")
    return read_listed_texts(
        landed_df.select(_response_path(snapshot_path), "size_bytes")
    )


def _read_report(spark: SparkSession, snapshot_path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{snapshot_path}/{REPORT_FOLDER}")


def _response_path(snapshot_path: str) -> Column:
    shard = F.shiftright("doc_id", SHARD_BITS)
    return F.format_string(
        "%s/%d/%d.json", F.lit(snapshot_path), shard, "doc_id"
    ).alias("path")


def _parse_declared_members(element: Column) -> Column:
    return F.from_json(element, build_string_schema(RECORD_MEMBERS))


def _parse_all_members(element: Column) -> Column:
    extra_fields = F.map_filter(
        F.from_json(element, "map<string, string>"),
        lambda name, _: ~name.isin(*RECORD_MEMBERS),
    )
    return _parse_declared_members(element).withField(
        OTHER_MEMBERS, F.nullif(F.to_json(extra_fields), F.lit("{}"))
    )


def explode_records(
    docs_df: DataFrame,
    parse_record: Callable[[Column], Column] = _parse_declared_members,
) -> DataFrame:
    """Explode each valid body's array into ``doc_id, record_no, record``, where ``record`` is a struct of strings."""
    body = escape_quoted_objects(quote_numeric_members("body", RECORD_MEMBERS))
    # Parse inside the generator; otherwise a downstream filter would repeat the parsing for each predicate.
    records = F.posexplode(
        F.transform(parse_array_member(body, RECORDS_MEMBER), parse_record)
    ).alias("index", "record")
    return docs_df.select("doc_id", records).select(
        "doc_id", (F.col("index") + 1).alias("record_no"), "record"
    )


def flatten_population_records(responses: DataFrame) -> DataFrame:
    """Flatten valid responses to one row per record, with string columns named after the source fields."""
    return explode_records(responses.where(F.col("http_status") == OK)).select(
        "doc_id", "record_no", "record.*"
    )


def read_raw_population(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the current snapshot at ``path``, or from a plain JSON file or folder there.

    Unexpected fields are preserved as JSON in one extra column to prevent schema drift.
    """
    snapshots = VersionedFolder(storage.qualify_path(spark, path))
    is_landed = (
        not storage.get_file_info(snapshots.root).is_file and snapshots.current()
    )
    files_df = (
        read_landed_responses(spark, path)
        if is_landed
        else scan_document_texts(spark, snapshots.root)
    )
    docs_df = files_df.withColumn(
        "doc_id", F.substring_index("file_name", ".", 1).try_cast("bigint")
    )
    return explode_records(docs_df, _parse_all_members).select(
        "doc_id", "record_no", "record.*"
    )
