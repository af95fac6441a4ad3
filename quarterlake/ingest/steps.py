"""Sync steps exposed as standalone jobs for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.ingest import listing, manifest, population, sync
from quarterlake.ingest.jobs import listing_file_names, sync_dry_run
from quarterlake.ingest.landing import LandingArea
from quarterlake.ingest.manifest import FILE_KEY, MANIFEST_FILE
from quarterlake.ingest.remote import CAPTURED, Source, resolve_source
from quarterlake.sources.http import OK
from quarterlake.sources.inputs import InputReader


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract linked file names from every directory listing, including the error pages that a sync ignores."""
    return listing.extract_links(
        InputReader(spark, data_dir)["listing_pages"].drop("url")
    )


def distinct_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct file names across all source folders."""
    return listing_file_names(spark, data_dir).select("file_name").distinct()


def first_file_names(
    spark: SparkSession, data_dir: str, *, count: int = 2
) -> DataFrame:
    """Return the first ``count`` distinct file names in sorted order."""
    return distinct_file_names(spark, data_dir).orderBy("file_name").limit(count)


def file_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed file's download URL: the folder URL followed by the file name."""
    return listing_file_names(spark, data_dir).drop("position")


def sorted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listed files, globally sorted by file name and then by folder."""
    return (
        listing_file_names(spark, data_dir)
        .select(*FILE_KEY)
        .orderBy("file_name", "folder_id")
    )


def probe_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | str = CAPTURED,
    contact: str | None = None,
) -> DataFrame:
    """Return each listed file's source version without reading its body."""
    source = resolve_source(InputReader(spark, data_dir), source, contact)
    return source.probe_versions(listing.listed_files(source.listings()))


def load_manifest(
    spark: SparkSession, data_dir: str, *, landing: LandingArea | None = None
) -> DataFrame:
    """Load the tracked files and their versions from a landing area's manifests."""
    manifest_files_df = InputReader(spark, data_dir)["landed_files"].where(
        F.col("file_name") == MANIFEST_FILE
    )
    return (landing or LandingArea.restore(manifest_files_df)).manifest()


def removable_entries(
    spark: SparkSession, data_dir: str, *, prefix: str = listing.FILE_PREFIX
) -> DataFrame:
    """Return the manifest entries eligible for removal: those with the publisher's file prefix."""
    return manifest.parse_manifests(InputReader(spark, data_dir)["landed_files"]).where(
        F.col("file_name").startswith(prefix)
    )


def detect_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each listed file must be fetched or can be skipped."""
    landed_df = InputReader(spark, data_dir)["landed_files"]
    plan_df = sync.detect_changed(
        probe_versions(spark, data_dir), manifest.parse_manifests(landed_df), landed_df
    )
    return plan_df.select(*FILE_KEY, "action", "reason")


def detect_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked files that the source no longer lists, with their last known versions."""
    manifest_df = manifest.parse_manifests(InputReader(spark, data_dir)["landed_files"])
    return sync.detect_removed(manifest_df, listing_file_names(spark, data_dir))


def fetch_files(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | str = CAPTURED,
    contact: str | None = None,
    landing: LandingArea | None = None,
) -> DataFrame:
    """Fetch every listed file regardless of version, as in an initial load, and return its status and size."""
    source = resolve_source(InputReader(spark, data_dir), source, contact)
    landing = landing or LandingArea.scratch(spark)
    fetched_df = source.fetch_files(listing.listed_files(source.listings()), landing)
    landing.announce(fetched_df.where(F.isnotnull("size_bytes")))
    return fetched_df


def update_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest entries as they will be after the next sync."""
    inputs = InputReader(spark, data_dir)
    plan_df = sync_dry_run(spark, data_dir).withColumnRenamed(
        "source_version", "version"
    )
    available_df = inputs["remote_files"].where(F.col("http_status") == OK)
    fetched_df = plan_df.where(F.col("action") == "fetch").join(
        available_df, FILE_KEY, "left_semi"
    )
    removed_df = plan_df.where(F.col("action") == "remove")
    return manifest.update_manifest(
        manifest.parse_manifests(inputs["landed_files"]), fetched_df, removed_df
    )


def count_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each population response regardless of HTTP status; null if the body is invalid."""
    return population.count_json_records(
        InputReader(spark, data_dir)["population_docs"]
    ).drop("body")


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and nation of each record in every parseable response, including error responses."""
    records_df = population.explode_records(
        InputReader(spark, data_dir)["population_docs"]
    )
    return records_df.select(
        "doc_id", "record_no", F.col("record.Nation").alias("nation")
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the records of valid responses into one string column per field, without landing anything."""
    return population.flatten_population_records(
        InputReader(spark, data_dir)["population_docs"]
    )
