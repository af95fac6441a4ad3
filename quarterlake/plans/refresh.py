"""Resumable full refresh of the bronze, silver and gold layers, with row count auditing."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.ingest.landing import LandingArea
from quarterlake.ingest.population import read_raw_population
from quarterlake.ingest.remote import Source
from quarterlake.ingest.sync import sync
from quarterlake.operators.expectations import Rules, count_violations
from quarterlake.operators.relational import folder_scoped_columns, union_all
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.plans import bronze, gold, serving, silver
from quarterlake.plans.snapshot import read_snapshot
from quarterlake.session import (
    run_concurrently,
    temporary_stages,
    generate_unique_token,
)
from quarterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AUDIT_TABLE = "audit_loads"
REJECTED_FILES_TABLE = "audit_rejected_files"
SYNC_TABLE = "audit_sync"
RESPONSES_TABLE = "audit_population_responses"
FREED_TABLE = "audit_freed_storage"
LOAD_SCHEMA = (
    "run_id string, table_name string, loaded_at timestamp_ltz, load_seconds double"
)
AUDIT_SCHEMA = (
    f"{LOAD_SCHEMA}, rows_in bigint, rows_rejected bigint, rows_deduplicated bigint, rows_out bigint, "
    "violations map<string, bigint>, failed_conversions map<string, bigint>"
)


class RefreshRun:
    """A resumable run that overwrites warehouse tables.

    The source republishes full snapshots, so each table is fully recomputed, which propagates
    upstream updates and deletes. Tables within a layer are written concurrently. Each is published
    together with the run ID, so a run restarted with the same ``run_id`` skips the tables it has
    already written.
    """

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.warehouse = warehouse
        self.run_id = run_id or generate_unique_token()
        self._stored: dict[str, DataFrame] = {}
        self._tallies: dict[str, DataFrame] = {}

    def bronze(
        self,
        raw_tables: Mapping[str, DataFrame],
        warning_rules: Mapping[str, Rules] = bronze.WARNINGS,
    ) -> RefreshRun:
        """Write raw tables unchanged. Violations of ``warning_rules`` are counted in the audit."""
        self._store(raw_tables)
        for table in raw_tables.keys() & warning_rules.keys():
            self._tallies[table] = self._stored[table].agg(
                count_violations(warning_rules[table]).alias("violations")
            )
        return self

    def silver(
        self,
        cleaners: Sequence[silver.Cleaning] | None = None,
        read_table: Callable[[str], DataFrame] | None = None,
    ) -> RefreshRun:
        """Write silver tables (all six by default), reading bronze via ``read_table`` or from the warehouse."""
        silver_tables = {}
        for cleaner in cleaners or silver.build_cleaners():
            raw_df = (read_table or self.warehouse.read)(cleaner.source)
            silver_tables[cleaner.table] = cleaner(raw_df)
            if cleaner.can_drop_rows():
                self._tallies[cleaner.table] = cleaner.tally(raw_df)
        return self._store(silver_tables)

    def gold(
        self,
        tables: Sequence[str] = gold.STAR,
        read_table: Callable[[str], DataFrame] | None = None,
    ) -> RefreshRun:
        """Write star schema tables, reading silver via ``read_table`` or from the warehouse."""
        return self._store(
            {
                table: gold.build(table, read_table or self.warehouse.read)
                for table in tables
            }
        )

    def audit(self) -> DataFrame:
        """Upsert one audit row per table, keyed by run ID and table name, and return this run's rows.

        ``rows_in`` is always the sum of ``rows_rejected``, ``rows_deduplicated`` and ``rows_out``. The counts
        are queried from the stored tables, since metrics observed during a write double-count retried stages.
        """

        def with_table_name(table: str, df: DataFrame) -> DataFrame:
            return df.withColumn("table_name", F.lit(table))

        def get_load_metadata(table: str) -> tuple[str, str, datetime, float]:
            last_load = self.warehouse.last_load(table)
            return (
                self.run_id,
                table,
                datetime.fromisoformat(last_load["loaded_at"]),
                last_load["load_seconds"],
            )

        spark = self.warehouse.spark
        tagged_df = union_all(
            with_table_name(table, df.select()) for table, df in self._stored.items()
        )
        metrics_df = union_all(
            [
                create_literal_dataframe(spark, [], AUDIT_SCHEMA),
                create_literal_dataframe(
                    spark, map(get_load_metadata, self._stored), LOAD_SCHEMA
                ),
                tagged_df.groupBy("table_name").agg(F.count("*").alias("rows_out")),
                *(
                    with_table_name(table, quality_df)
                    for table, quality_df in self._tallies.items()
                ),
            ]
        )
        non_null_aggs = (
            F.any_value(name, True).alias(name)
            for name in metrics_df.columns
            if name != "table_name"
        )
        audit_df = (
            metrics_df.groupBy("table_name")
            .agg(*non_null_aggs)
            .fillna(0, ["rows_out", "rows_rejected"])
            .withColumn("rows_in", F.coalesce("rows_in", "rows_out"))
            .withColumn(
                "rows_deduplicated", F.expr("rows_in - rows_rejected - rows_out")
            )
        )

        is_current_run = F.col("run_id") == self.run_id
        if self.warehouse.last_load(AUDIT_TABLE):
            is_superseded = is_current_run & F.col("table_name").isin(*self._stored)
            audit_df = (
                self.warehouse.read(AUDIT_TABLE)
                .where(~is_superseded)
                .unionByName(audit_df)
            )
        return self.warehouse.replace(AUDIT_TABLE, audit_df.coalesce(1)).where(
            is_current_run
        )

    def _store(self, tables: Mapping[str, DataFrame]) -> RefreshRun:
        def write_table(table: str, df: DataFrame) -> DataFrame:
            if self.warehouse.last_load(table).get("run_id") == self.run_id:
                log.info("Run %s has already stored %s.", self.run_id, table)
                return self.warehouse.read(table)
            log.info("Run %s is replacing %s.", self.run_id, table)
            is_bucketed = self.warehouse.buckets and table in (
                gold.FACT,
                gold.DIMENSION,
            )
            bucket_cols = folder_scoped_columns(df, "series_id") if is_bucketed else ()
            return self.warehouse.replace(
                table, df, bucket_by=bucket_cols, run_id=self.run_id
            )

        written_dfs = run_concurrently(
            self.warehouse.spark,
            [partial(write_table, *item) for item in tables.items()],
        )
        self._stored.update(zip(tables, written_dfs, strict=True))
        return self


def refresh_layers(
    spark: SparkSession,
    snapshot_dir: str,
    warehouse: Warehouse,
    population: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild all nineteen tables from the snapshot in ``snapshot_dir`` and return their row counts."""
    return row_counts(
        RefreshRun(warehouse, run_id)
        .bronze(read_snapshot(spark, snapshot_dir, population))
        .silver()
        .gold()
        .audit()
    )


def row_counts(audit_df: DataFrame) -> DataFrame:
    """Return ``table_name, layer, row_count`` from a run's audit rows."""
    return audit_df.selectExpr(
        "table_name",
        "substring_index(table_name, '_', 1) AS layer",
        "rows_out AS row_count",
    )


def load_declared_files(
    run: RefreshRun,
    landing: LandingArea,
    files_df: DataFrame,
    source_files: Sequence[bronze.SourceFile],
) -> RefreshRun:
    """Load the landed data or series files into bronze, and report files rejected for an invalid header.

    Existing report entries for other file types are preserved.
    """
    rejected_df = bronze.find_rejected_files(landing, files_df, source_files)
    if run.warehouse.last_load(REJECTED_FILES_TABLE):
        existing_df = run.warehouse.read(REJECTED_FILES_TABLE)
        rejected_df = existing_df.where(
            ~F.col("file_name").isin(bronze.get_file_names(source_files))
        ).unionByName(rejected_df)

    def load_file(source_file: bronze.SourceFile) -> None:
        run.bronze(
            {source_file.table: bronze.read_rows(landing, files_df, source_file)}
        )

    write_report = partial(run.warehouse.replace, REJECTED_FILES_TABLE, rejected_df)
    run_concurrently(
        landing.spark,
        [*(partial(load_file, file) for file in source_files), write_report],
    )
    return run


def refresh_folders(
    landing: LandingArea, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Rebuild all nineteen tables from a landing area and return the run's audit rows.

    Each source folder is an independent dataset, identified by ``folder_id`` in the shared tables.
    """
    spark = warehouse.spark
    run = RefreshRun(warehouse, run_id)
    with temporary_stages(spark):
        files_df = landing.files(bronze.get_file_names(bronze.ALL_FILES))
        load_tasks = [
            lambda: load_declared_files(run, landing, files_df, bronze.DECLARED_FILES),
            lambda: run.bronze(bronze.read_lookups(landing, files_df)),
            lambda: run.bronze(
                {
                    bronze.POPULATION_TABLE: read_raw_population(
                        spark, landing.population
                    )
                }
            ),
        ]
        run_concurrently(spark, load_tasks)
    return run.silver().gold().audit()


def run_project(
    source: Source, landing: LandingArea, warehouse: Warehouse, waves: int | None = None
) -> dict[str, DataFrame]:
    """Sync the files, fetch the population data, rebuild all layers, then publish and return the views."""
    spark = warehouse.spark
    warehouse.create_schemas()
    with temporary_stages(spark):
        ingest_tasks = [
            partial(sync, source, landing, waves),
            partial(source.pull_population, landing),
        ]
        reports = zip(
            (SYNC_TABLE, RESPONSES_TABLE),
            run_concurrently(spark, ingest_tasks),
            strict=True,
        )
        write_tasks = [
            partial(warehouse.replace, table, report_df) for table, report_df in reports
        ]
        run_concurrently(
            spark, [partial(refresh_folders, landing, warehouse), *write_tasks]
        )
    return {
        serving_view.view: serving_view.publish(warehouse)
        for serving_view in serving.SERVING_VIEWS
    }
