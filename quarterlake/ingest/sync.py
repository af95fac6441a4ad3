"""Incrementally sync a landing area, downloading as few files as possible."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.ingest.landing import LandingArea
from quarterlake.ingest.listing import FILE_PREFIX, listed_files
from quarterlake.ingest.manifest import (
    FILE_KEY,
    flag_files,
    parse_manifests,
    update_manifest,
)
from quarterlake.ingest.remote import Source
from quarterlake.operators.relational import quantile_boundaries, union_all
from quarterlake.session import materialize
from quarterlake.sources.http import NOT_ATTEMPTED

OUTCOME_WITHOUT_DOWNLOAD = {"skip": "skipped", "remove": "removed"}
DOWNLOADS_PER_BATCH = 100_000
MAX_BATCHES = 50


def detect_changed(
    listing_df: DataFrame, manifest_df: DataFrame, landed_df: DataFrame
) -> DataFrame:
    """Decide whether to ``fetch`` or ``skip`` each file in ``listing_df``, which must include ``source_version``.

    A file is skipped only if it is still in the landing area and both versions are non-null and equal. Two null
    versions do not match; otherwise an unversioned file would never be refreshed.
    """
    tracked_df = manifest_df.select(
        *FILE_KEY,
        F.col("version").alias("tracked_version"),
        F.lit(True).alias("is_tracked"),
    )
    reason = (
        F.when(F.isnull("is_tracked"), "new")
        .when(F.isnull("source_version") | F.isnull("tracked_version"), "unversioned")
        .when(F.col("source_version") != F.col("tracked_version"), "changed")
        .when(~F.col("is_landed"), "lost")
        .otherwise("current")
    )
    action = F.when(reason == "current", "skip").otherwise("fetch")
    joined_df = flag_files(
        listing_df.join(tracked_df, FILE_KEY, "left"), landed_df, "is_landed"
    )
    return joined_df.select(
        *listing_df.columns,
        "tracked_version",
        action.alias("action"),
        reason.alias("reason"),
    )


def detect_removed(
    manifest_df: DataFrame, listing_df: DataFrame, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Return the manifest entries that match ``prefix`` and are no longer in their folder's listing.

    An empty listing most likely indicates an error page, so nothing is removed from that folder.
    """
    unlisted_df = manifest_df.where(F.col("file_name").startswith(prefix)).join(
        listing_df, FILE_KEY, "left_anti"
    )
    return unlisted_df.join(
        listing_df.select("folder_id").distinct(), "folder_id", "left_semi"
    )


def plan_sync(listing_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return each file's sync action and reason by comparing the probed listing with the landed files and manifests."""
    manifest_df = parse_manifests(landed_df)
    removals_df = detect_removed(manifest_df, listing_df).select(
        *FILE_KEY,
        F.col("version").alias("tracked_version"),
        F.lit("remove").alias("action"),
        F.lit("withdrawn").alias("reason"),
    )
    return union_all([detect_changed(listing_df, manifest_df, landed_df), removals_df])


def sync_in_batches(
    source: Source, landing: LandingArea, waves: int | None = None
) -> Iterator[DataFrame]:
    """Sync the files in batches, yielding a cumulative report after each batch is committed.

    Each batch writes its files before recording their versions in the manifests. After an interruption,
    the next run therefore repeats at most one batch of downloads and reaches the same final state.
    ``waves`` is the number of batches. It defaults to one per ``DOWNLOADS_PER_BATCH`` downloads, up to
    ``MAX_BATCHES``; beyond that, the batch size grows instead.
    """
    pages_df = source.listings()
    landed_df = landing.files()
    plan_df = materialize(
        plan_sync(source.probe_versions(listed_files(pages_df)), landed_df)
    )
    action = F.col("action")
    waves = waves or min(
        1 + plan_df.where(action == "fetch").count() // DOWNLOADS_PER_BATCH, MAX_BATCHES
    )
    plan_df = plan_df.withColumn("wave", _batch_number(plan_df, waves))
    refused_df = pages_df.join(
        plan_df.select("folder_id").distinct(), "folder_id", "left_anti"
    )
    refused_df = refused_df.select(
        "folder_id", _outcome_if_attempted("refused").alias("action"), "http_status"
    )

    outcome_dfs: list[DataFrame] = []
    for batch_index in range(waves):
        batch_df = plan_df.where(F.col("wave") == batch_index)
        fetched_df = source.fetch_files(batch_df.where(action == "fetch"), landing)
        landing.journal(fetched_df.where(F.isnotnull("size_bytes")))
        outcome_dfs += [
            fetched_df.withColumn("action", _download_outcome()),
            batch_df.where(action != "fetch")
            .select(*FILE_KEY, "action")
            .replace(OUTCOME_WITHOUT_DOWNLOAD, subset="action"),
        ]
        processed_df = union_all(outcome_dfs)
        saved_df = processed_df.where(action == "saved")
        removed_df = processed_df.where(action == "removed")
        landing.commit(
            update_manifest(parse_manifests(landed_df), saved_df, removed_df),
            processed_df,
        )
        yield union_all([processed_df, refused_df]).select(
            *FILE_KEY, "action", F.col("size_bytes").alias("bytes_saved"), "http_status"
        )


def sync(source: Source, landing: LandingArea, waves: int | None = None) -> DataFrame:
    """Sync ``landing`` with ``source`` and report ``folder_id, file_name, action, bytes_saved, http_status``.

    Each file is ``skipped``, ``saved``, ``failed`` (its existing copy is kept) or ``removed``. A folder with
    an empty listing is left unchanged and reported once as ``refused``. A file or folder that was not requested
    because its host requires a long backoff is ``not_attempted`` and is deferred to the next sync.
    """
    *_, report_df = sync_in_batches(source, landing, waves)
    return report_df


def _outcome_if_attempted(outcome: str) -> Column:
    return F.when(F.col("http_status") == NOT_ATTEMPTED, "not_attempted").otherwise(
        outcome
    )


def _download_outcome() -> Column:
    return F.when(F.isnull("size_bytes"), _outcome_if_attempted("failed")).otherwise(
        "saved"
    )


def _batch_number(plan_df: DataFrame, waves: int) -> Column:
    """Return a zero-based batch index that splits downloads evenly, hashing keys so each batch spans the source."""
    key_hash = F.hash(*FILE_KEY)
    batch_index = F.lit(0)
    for boundary in quantile_boundaries(
        plan_df.where(F.col("action") == "fetch"), key_hash, waves
    ):
        batch_index += (key_hash > boundary).cast("int")
    return batch_index
