"""Streaming jobs that replay an archived feed.

Each job splits the archive into several batches. The query is started and stopped for each batch,
so it has to resume from its checkpoint. For a live feed, create the same
consumer and call ``start(inbox, every="1 minute")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.ingest.landing import LandingArea
from quarterlake.ingest.remote import CAPTURED, Source, resolve_source
from quarterlake.ingest.sync import sync
from quarterlake.plans.bronze import DATA_FILE
from quarterlake.plans.silver import LABEL_LOOKUPS
from quarterlake.plans.snapshot import Snapshot
from quarterlake.sources.inputs import InputReader
from quarterlake.sources.warehouse import Warehouse
from quarterlake.streaming import changes
from quarterlake.streaming.dimension import SeriesDimension
from quarterlake.streaming.files import LandedDataFiles


def stream_landed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load each data file exactly once as it lands, and return its load status and row counts."""
    consumer = LandedDataFiles(
        warehouse or Warehouse.scratch(spark), landing or LandingArea.scratch(spark)
    )
    return consumer.replay(
        InputReader(spark, data_dir)["landed_files"].where(
            F.col("file_name") == DATA_FILE.name
        )
    )


def stream_synced_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | str = CAPTURED,
    contact: str | None = None,
    waves: int | None = None,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Sync the source, incrementally load the synced data files, and return the same facts as a full refresh.

    Any backlog of landed files is loaded first, so subsequent runs against the same landing area
    and warehouse parse only the folders that changed.
    """
    inputs = InputReader(spark, data_dir)
    landing = landing or LandingArea.restore(inputs["landed_files"])
    consumer = LandedDataFiles(warehouse or Warehouse.scratch(spark), landing)
    consumer.catch_up(landing.arrivals)
    sync(resolve_source(inputs, source, contact), landing, waves)
    consumer.catch_up(landing.arrivals)
    return consumer.current_facts()


def stream_change_log(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a cleaned, typed and deduplicated change log from the raw change feed."""
    consumer = changes.ChangeLog(warehouse or Warehouse.scratch(spark))
    return consumer.replay(InputReader(spark, data_dir)["observation_changes"])


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest state of each changed observation from the change feed."""
    consumer = changes.FactUpsert(warehouse or Warehouse.scratch(spark))
    return consumer.replay(InputReader(spark, data_dir)["observation_changes"])


def stream_series_dimension(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the labelled series dimension as change events add, recode and retire series."""
    snapshot = Snapshot(spark, data_dir)
    lookups = [snapshot.lookup(name) for name in LABEL_LOOKUPS]
    consumer = SeriesDimension(
        warehouse or Warehouse.scratch(spark), snapshot.series_codes(), lookups
    )
    return consumer.replay(snapshot["series_changes"])


def stream_best_year(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the best year for each series as revisions, deletions and new quarters arrive."""
    snapshot = Snapshot(spark, data_dir)
    consumer = changes.BestYear(
        warehouse or Warehouse.scratch(spark), snapshot.observations()
    )
    return consumer.replay(snapshot["observation_changes"])


def stream_daily_quality(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Monitor the change feed's volume, rule violations and lateness by publication date."""
    consumer = changes.DailyQuality(warehouse or Warehouse.scratch(spark))
    return consumer.replay(InputReader(spark, data_dir)["observation_changes"])


def stream_release_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Sessionize each series' changes into releases by publication time, with ``gap_minutes`` as the inactivity gap."""
    consumer = changes.ReleaseSessions(
        warehouse or Warehouse.scratch(spark), gap_minutes
    )
    return consumer.replay(InputReader(spark, data_dir)["observation_changes"])


def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 2.0,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Emit an alert when an incoming change substantially revises or removes a snapshot value."""
    snapshot = Snapshot(spark, data_dir)
    consumer = changes.RevisionAlerts(
        warehouse or Warehouse.scratch(spark), snapshot.facts(), threshold
    )
    return consumer.replay(snapshot["observation_changes"])
