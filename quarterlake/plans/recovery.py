"""Backfill facts from data files rejected for schema drift (added or reordered columns)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.ingest.landing import LandingArea
from quarterlake.plans import bronze, gold, silver
from quarterlake.plans.bronze import DATA_FILE
from quarterlake.plans.refresh import REJECTED_FILES_TABLE
from quarterlake.session import materialize
from quarterlake.sources import tsv
from quarterlake.sources.warehouse import Warehouse

RECOVERY_TABLE = "audit_file_recovery"


def recover_rejected_files(landing: LandingArea, warehouse: Warehouse) -> DataFrame:
    """Backfill facts from rejected data files that have every expected column, and return the fact table.

    Only rejected files are read, with columns mapped by header name; existing facts are not rewritten.
    Backfilled rows are flagged with ``is_recovered``, and each file's status is logged to ``audit_file_recovery``.
    Rerunning the recovery replaces the backfilled rows, and a refresh drops them.
    """
    rejected_df = warehouse.read(REJECTED_FILES_TABLE).where(
        F.col("file_name") == DATA_FILE.name
    )
    files_df = materialize(landing.with_headers(rejected_df))
    header_cols = F.coalesce(tsv.parse_header_names("header"), F.array())
    expected_cols = F.lit(list(DATA_FILE.columns))
    is_recoverable = F.size(F.array_except(expected_cols, header_cols)) == 0

    raw_df = bronze.read_by_header(
        landing.pieces(files_df.where(is_recoverable)), DATA_FILE.columns
    )
    recovered_df = gold.build_observation_fact(
        silver.clean_observations(raw_df)
    ).withColumn("is_recovered", F.lit(True))
    fact_df = warehouse.supplement(gold.FACT, recovered_df)

    report_df = files_df.select(
        "folder_id",
        F.when(is_recoverable, "recovered").otherwise("rejected").alias("status"),
        _missing_columns(expected_cols, header_cols).alias("missing_columns"),
        _missing_columns(header_cols, expected_cols).alias("unexpected_columns"),
    )
    warehouse.replace(RECOVERY_TABLE, report_df)
    return fact_df.fillna(False, ["is_recovered"])


def _missing_columns(expected: Column, actual: Column) -> Column:
    return F.array_join(F.array_except(expected, actual), ",")
