"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quarterlake.sources import storage

Result = TypeVar("Result")

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
STAGES_PROPERTY = "quarterlake.stages"
MAX_CONCURRENT_JOBS = 12

# Tuning only: these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most landed files are a few kilobytes; the 4 MB default packs too few into each task.
    "spark.sql.files.openCostInBytes": "256k",
    # Reuse generated code across the many small queries in a refresh and across stream restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("quarterlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors.

    If the setting is missing, a local session falls back to a temporary directory. On a cluster this
    raises an error instead, because the data would be spread across the workers' local disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlsplit(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarterlake-"))
    return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on source file sizes, without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def generate_unique_token() -> str:
    """Generate a short random token for use in paths and SQL identifiers."""
    return uuid.uuid4().hex[:12]


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{generate_unique_token()}"


def materialize(
    rows: DataFrame, partition_by: str | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to the shared directory and return a DataFrame that reads the result.

    This truncates the lineage in a way that tolerates executor loss. It also gives the planner the actual
    size, so the result is broadcast only if it is small. ``partition_by`` enables partition pruning on
    that column. ``rows_per_file`` limits how many very large rows are buffered at once.
    """
    spark = rows.sparkSession
    path = f"{spark.sparkContext.getLocalProperty(STAGES_PROPERTY) or get_shared_folder(spark)}/stage-{generate_unique_token()}"
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Redirect materialized results to a temporary staging directory that is deleted on exit.

    Applies to the current thread and any actions it submits through :func:`run_concurrently`.
    Data needed after the block must be stored elsewhere.
    """
    sc = spark.sparkContext
    staging_dir = make_scratch_path(spark, "stages")
    previous_dir = sc.getLocalProperty(STAGES_PROPERTY)
    sc.setLocalProperty(STAGES_PROPERTY, staging_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(STAGES_PROPERTY, previous_dir)
        try:
            log.info(
                "Freed %d bytes of intermediate results.",
                storage.remove_folder(staging_dir),
            )
        except (OSError, ValueError) as error:
            log.warning(
                "The intermediate results in %s could not be freed: %s",
                staging_dir,
                error,
            )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
