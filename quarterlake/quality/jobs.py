"""Data quality jobs for an input snapshot and the landing area."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.analytics.grid import build_snapshot_grid
from quarterlake.operators.expectations import Rules
from quarterlake.operators.relational import union_all
from quarterlake.plans import bronze, silver
from quarterlake.plans.snapshot import Snapshot
from quarterlake.quality import consistency, files, rows
from quarterlake.session import run_concurrently
from quarterlake.sources.inputs import InputReader
from quarterlake.sources.warehouse import Warehouse

ACCEPTED_TABLE = "bronze_pr_data_accepted"
QUARANTINE_TABLE = "bronze_pr_data_quarantine"


def expectation_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_rules: Mapping[str, Rules] | None = None,
) -> DataFrame:
    """Count the rows that pass and fail each bronze warning rule and silver drop rule.

    ``extra_rules`` adds rules per table, e.g. ``{"silver_pr_data": {"positive": "value > 0"}}``.
    """
    inputs = InputReader(spark, data_dir)
    cleaners = {
        "observations": silver.clean_observations,
        "series": silver.clean_series,
        "population": silver.build_population_cleaner(),
    }
    extra_by_table = extra_rules or {}
    reports = []
    for dataset, cleaner in cleaners.items():
        warn_rules = {
            **bronze.WARNINGS[cleaner.source],
            **extra_by_table.get(cleaner.source, {}),
        }
        raw_df = bronze.delivered(inputs, cleaner.source)
        counts = rows.count_rule_outcomes(
            raw_df,
            warn_rules,
            cleaner.with_rules(extra_by_table.get(cleaner.table, {})),
        )
        reports.append(
            counts.select(
                "layer",
                F.lit(dataset).alias("dataset"),
                "rule",
                "action",
                "passed",
                "failed",
            )
        )
    return union_all(reports)


def observation_quarantine(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the raw observations by the key rules and quarantine invalid rows, with failure reasons, for repair."""
    warehouse = warehouse or Warehouse.scratch(spark)
    valid_df, invalid_df = rows.split_by_rules(
        InputReader(spark, data_dir)["raw_observations"], silver.clean_observations
    )
    writes = [
        partial(warehouse.replace, ACCEPTED_TABLE, valid_df),
        partial(warehouse.replace, QUARANTINE_TABLE, invalid_df),
    ]
    _, quarantined_df = run_concurrently(spark, writes)
    return quarantined_df


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw year and value strings that fail to cast, with affected row and series counts."""
    return rows.find_cast_failures(InputReader(spark, data_dir)["raw_observations"])


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate observation keys, distinguishing exact duplicates from conflicting ones."""
    return rows.find_duplicate_keys(Snapshot(spark, data_dir).observations())


def population_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nations and years with conflicting population values from the API. Cleaning keeps the maximum."""
    records = bronze.delivered(InputReader(spark, data_dir), bronze.POPULATION_TABLE)
    return rows.find_population_conflicts(
        silver.build_population_cleaner(nation=None).valid(records)
    )


def dimension_fan_out_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report series whose facts and serving rows fan out because of duplicate series rows or lookup codes."""
    snapshot = Snapshot(spark, data_dir)
    lookups = {name: snapshot.lookup(name) for name in silver.LABEL_LOOKUPS}
    return consistency.find_dimension_fan_out(snapshot.series(), lookups)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift and ragged lines in the landed data and series files before they misalign columns."""
    schemas = {file.name: file.columns for file in bronze.DECLARED_FILES}
    return files.detect_header_drift(
        InputReader(spark, data_dir)["landed_files"], schemas
    )


def landing_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landed files for content mismatches with the source, especially those a version check would miss."""
    inputs = InputReader(spark, data_dir)
    return files.verify_landed_files(inputs["landed_files"], inputs["remote_files"])


def reference_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IDs and codes that would be unmatched in the star schema's joins."""
    snapshot = Snapshot(spark, data_dir)
    lookups = {
        name: snapshot.lookup(name)
        for name in bronze.LOOKUP_FILES
        if name != "footnote"
    }
    return consistency.find_unmatched_references(
        snapshot.facts(), snapshot.series(), lookups
    )


def series_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' declared year range with its actual range in the data."""
    snapshot = Snapshot(spark, data_dir)
    return consistency.coverage(snapshot.facts(), snapshot["raw_series"])


def annual_average_check(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.1
) -> DataFrame:
    """Reconcile every published annual average with the mean of its four quarters."""
    return consistency.check_annual_averages(
        Snapshot(spark, data_dir).observations(), tolerance
    )


def quarter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of missing quarters within each series."""
    return consistency.quarter_gaps(build_snapshot_grid(Snapshot(spark, data_dir)))


def identical_histories(
    spark: SparkSession, data_dir: str, *, min_readings: int = 8
) -> DataFrame:
    """Report series published under different IDs with identical quarterly histories."""
    return consistency.identical_histories(
        build_snapshot_grid(Snapshot(spark, data_dir)), min_readings
    )
