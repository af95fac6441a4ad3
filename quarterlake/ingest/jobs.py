"""Jobs that mirror the source and report on the landing area.

Unless a job is given a landing area, it works on a fresh copy of the one archived in ``landed_files``.
``source`` is either ``captured`` (read from the input tables) or ``live``; ``contact`` is sent to live sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.ingest import listing, population
from quarterlake.ingest.landing import LandingArea
from quarterlake.ingest.manifest import (
    FILE_KEY,
    MANIFEST_FILE,
    flag_files,
    parse_manifests,
)
from quarterlake.ingest.remote import (
    CAPTURED,
    POPULATION_SETTING,
    Source,
    create_live_source,
    resolve_source,
)
from quarterlake.ingest.sync import plan_sync, sync, sync_in_batches
from quarterlake.operators.relational import union_all
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.sources.http import Politeness, Transport, urllib_transport
from quarterlake.sources.inputs import InputReader


def listing_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in each folder's directory listing, with their URLs and positions in sort order."""
    return listing.listed_files(InputReader(spark, data_dir)["listing_pages"])


def listing_preview(spark: SparkSession, data_dir: str, *, count: int = 2) -> DataFrame:
    """Return the first few listed files by name, to preview the source before a large sync."""
    return listing.preview(listing_file_names(spark, data_dir), count)


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tracked file with its version and whether it still exists in the landing area."""
    landed_files = InputReader(spark, data_dir)["landed_files"]
    return flag_files(parse_manifests(landed_files), landed_files, "is_landed")


def sync_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | str = CAPTURED,
    contact: str | None = None,
) -> DataFrame:
    """Report what a sync would fetch, skip or remove, and why, without downloading or modifying any files."""
    inputs = InputReader(spark, data_dir)
    source = resolve_source(inputs, source, contact)
    plan = plan_sync(
        source.probe_versions(listing.listed_files(source.listings())),
        inputs["landed_files"],
    )
    return plan.select(
        *FILE_KEY, "source_version", "tracked_version", "action", "reason"
    )


def landing_inventory(
    spark: SparkSession, data_dir: str, *, landing: LandingArea | None = None
) -> DataFrame:
    """List the files in the landing area, with their sizes and whether a manifest tracks them."""
    files = (
        landing or LandingArea.restore(InputReader(spark, data_dir)["landed_files"])
    ).files()
    data_files = files.where(F.col("file_name") != MANIFEST_FILE).select(
        *FILE_KEY, "size_bytes"
    )
    return flag_files(data_files, parse_manifests(files), "is_tracked")


def landing_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | str = CAPTURED,
    contact: str | None = None,
    waves: int | None = None,
    landing: LandingArea | None = None,
) -> DataFrame:
    """Fetch new, changed and missing files, soft-delete those removed upstream, and report each file's outcome."""
    inputs = InputReader(spark, data_dir)
    landing = landing or LandingArea.restore(inputs["landed_files"])
    return sync(resolve_source(inputs, source, contact), landing, waves).drop(
        "http_status"
    )


def landing_sync_restart(
    spark: SparkSession, data_dir: str, *, landing: LandingArea | None = None
) -> DataFrame:
    """Test crash recovery: interrupt a sync halfway, rerun it, and list the files with checksums and versions.

    The rerun relies only on persisted state. The result matches that of an uninterrupted sync.
    """
    inputs = InputReader(spark, data_dir)
    landing = landing or LandingArea.restore(inputs["landed_files"])
    next(sync_in_batches(resolve_source(inputs), landing, waves=2))

    reopened = LandingArea(spark, landing.root)
    sync(resolve_source(inputs), reopened)
    files = reopened.files()
    checksums = reopened.with_digests(files.where(F.col("file_name") != MANIFEST_FILE))
    return checksums.join(parse_manifests(files), FILE_KEY, "left")


def population_landing(
    spark: SparkSession, data_dir: str, *, landing: LandingArea | None = None
) -> DataFrame:
    """Validate the population responses, replace the previous pull with the valid ones, and report each status."""
    landing = landing or LandingArea.scratch(spark)
    return population.land_responses(
        InputReader(spark, data_dir)["population_docs"], landing.population
    )


def live_source_mirror(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: LandingArea | None = None,
    contact: str | None = None,
    waves: int | None = None,
    population_urls: Sequence[str] = (),
    politeness: Politeness = Politeness(),
    transport: Transport = urllib_transport,
) -> DataFrame:
    """Mirror the source folder URLs and the population service over live HTTP.

    Returns the :func:`landing_sync` report plus the last ``http_status`` (0 for no response, -1 if not requested).
    A blocked, rate-limited or unreachable host affects only its own files; their existing copies are kept, as is the
    last valid population data. Population pages have a null folder and their validation status as the action. If no
    population URL is set, one row reports ``not_configured``. Defaults come from the ``spark.quarterlake.contact`` and
    ``spark.quarterlake.populationUrls`` settings.
    """
    inputs = InputReader(spark, data_dir)
    landing = landing or LandingArea.restore(inputs["landed_files"])
    source = replace(
        create_live_source(inputs, contact, population_urls),
        politeness=politeness,
        transport=transport,
    )
    sync_report = sync(source, landing, waves)
    if source.population_urls:
        population_report = source.pull_population(landing).selectExpr(
            "url AS file_name", "status AS action", "http_status"
        )
    else:
        population_report = create_literal_dataframe(
            spark,
            [(POPULATION_SETTING, "not_configured")],
            "file_name string, action string",
        )
    return union_all([sync_report, population_report])
