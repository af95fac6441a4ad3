"""Jobs that apply, track and analyze revisions published after a snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.analytics.grid import build_snapshot_grid
from quarterlake.plans.bronze import DATA_FILE
from quarterlake.plans.snapshot import Snapshot
from quarterlake.revisions import feeds, observations, series
from quarterlake.revisions.snapshots import diff_data_files
from quarterlake.sources.http import OK
from quarterlake.sources.inputs import OBSERVATION_COLUMNS, InputReader
from quarterlake.sources.warehouse import Warehouse

MERGED_FACTS = "gold_fact_merged"
VINTAGES = "gold_observation_vintages"
SERIES_HISTORY = "gold_series_history"
CURRENT_SERIES_VIEW = "vw_current_series"
REPORT_DATES = ("2026-01-01", "2026-04-01", "2026-07-01")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each folder's remote data file against the landed copy to find added, revised and deleted rows."""
    inputs = InputReader(spark, data_dir)
    is_data_file = F.col("file_name") == DATA_FILE.name
    remote_files = inputs["remote_files"].where(
        is_data_file & (F.col("http_status") == OK)
    )
    return diff_data_files(inputs["landed_files"].where(is_data_file), remote_files)


def fact_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the facts and merge changes in batches, handling late and duplicate records.

    The first batch is replayed at the end to simulate a loader restarting without a checkpoint.
    The merge is idempotent because the latest published change per key always takes precedence.
    """
    snapshot = Snapshot(spark, data_dir)
    table = feeds.get_observation_table(
        warehouse or Warehouse.scratch(spark), MERGED_FACTS
    )
    table.initialize(feeds.facts_to_states(snapshot.facts()))
    change_batches = observations.split_by_receipt_time(
        snapshot["observation_changes"], batches
    )
    for batch in [*change_batches, change_batches[0]]:
        table.merge(
            feeds.changes_to_states(feeds.get_valid_changes(batch)),
            table.next_batch_id(),
        )
    active_facts = table.read().where(~F.col("is_deleted"))
    return active_facts.select(
        *OBSERVATION_COLUMNS, F.col("change_id").alias("last_change_id")
    )


def observation_vintages(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every published version of each observation with its validity interval."""
    snapshot = Snapshot(spark, data_dir)
    history = observations.build_vintages(
        snapshot.facts(), feeds.build_change_log(snapshot["observation_changes"])
    )
    return (warehouse or Warehouse.scratch(spark)).replace(VINTAGES, history)


def best_year_as_of(
    spark: SparkSession, data_dir: str, *, report_dates: Sequence[str] = REPORT_DATES
) -> DataFrame:
    """Reproduce the best-year report as of each report date, excluding revisions received later."""
    snapshot = Snapshot(spark, data_dir)
    dates = sorted({date.fromisoformat(date_str) for date_str in report_dates})
    changes = feeds.get_valid_changes(snapshot["observation_changes"])
    return observations.compute_best_years_as_of(
        snapshot.observations(), changes, dates
    )


def best_year_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series whose best-year result changes once all revisions are applied."""
    snapshot = Snapshot(spark, data_dir)
    return observations.compute_best_year_impact(
        snapshot.observations(),
        feeds.get_valid_changes(snapshot["observation_changes"]),
    )


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the differences between first and latest published values for each series."""
    snapshot = Snapshot(spark, data_dir)
    return observations.revision_summary(
        snapshot.observations(), feeds.build_change_log(snapshot["observation_changes"])
    )


def series_dimension_history(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 series dimension for reproducing past reports, and publish a view of current rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    history = series.build_code_history(
        snapshot.series_codes(), feeds.build_notice_log(snapshot["series_changes"])
    )
    stored_history = warehouse.replace(SERIES_HISTORY, history)
    warehouse.publish_view(
        CURRENT_SERIES_VIEW,
        f"SELECT * FROM {warehouse.register(SERIES_HISTORY)} WHERE is_current",
    )
    return stored_history


def changes_with_series_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each observation change with its series' sector and measure as of publication time."""
    snapshot = Snapshot(spark, data_dir)
    changes = feeds.build_change_log(snapshot["observation_changes"])
    notices = feeds.build_notice_log(snapshot["series_changes"])
    return series.with_codes_as_of(changes, snapshot.series_codes(), notices)


def successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired series to its final successor, across any number of hops."""
    return series.successor_chains(
        feeds.build_notice_log(InputReader(spark, data_dir)["series_changes"])
    )


def spliced_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spliced history for each continuing series, backfilled from its retired predecessors."""
    return series.spliced_histories(
        build_snapshot_grid(Snapshot(spark, data_dir)),
        successor_chains(spark, data_dir),
    )
