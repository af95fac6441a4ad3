"""Jobs that build the bronze, silver and gold layers and publish the serving views.

Each job writes to the given warehouse, or to a scratch one, and returns rows read back from it.
Rule violations, failed conversions and row counts are logged to ``audit_loads``. Serving jobs
reuse the warehouse's existing gold tables and build only the missing ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.functions.text import to_double
from quarterlake.ingest.landing import LandingArea
from quarterlake.ingest.population import (
    OTHER_MEMBERS,
    land_responses,
    read_raw_population,
)
from quarterlake.ingest.remote import (
    CAPTURED,
    Source,
    create_outage_source,
    resolve_source,
)
from quarterlake.ingest.sync import sync
from quarterlake.operators.joins import join_lookup
from quarterlake.operators.relational import folder_scoped_columns, union_all
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.plans import bronze, gold, lineage, recovery, serving, silver
from quarterlake.plans.refresh import (
    FREED_TABLE,
    RefreshRun,
    load_declared_files,
    refresh_folders,
    refresh_layers,
    row_counts,
    run_project,
)
from quarterlake.plans.snapshot import Snapshot, write_snapshot
from quarterlake.session import make_scratch_path
from quarterlake.sources.http import OK
from quarterlake.sources.inputs import InputReader
from quarterlake.sources.warehouse import Warehouse

LINEAGE_TABLE = "audit_best_year_lineage"


def source_to_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | str = CAPTURED,
    population_urls: Sequence[str] = (),
    contact: str | None = None,
    waves: int | None = None,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the pipeline end to end for every source folder and return each series' best year."""
    inputs = InputReader(spark, data_dir)
    landing = landing or LandingArea.restore(inputs["landed_files"])
    warehouse = warehouse or Warehouse.scratch(spark)
    views = run_project(
        resolve_source(inputs, source, contact, population_urls),
        landing,
        warehouse,
        waves,
    )
    return views[serving.BEST_YEAR_VIEW.view]


def source_outage_run(
    spark: SparkSession,
    data_dir: str,
    *,
    source: Source | str = CAPTURED,
    population_urls: Sequence[str] = (),
    contact: str | None = None,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Simulate a source outage: run the pipeline, then rerun it with every request failing.

    The second run logs its failures to ``audit_sync`` and ``audit_population_responses`` and rebuilds all layers
    from the last good files and population data. Returns the rebuilt facts joined to the population by year.
    """
    inputs = InputReader(spark, data_dir)
    landing = landing or LandingArea.restore(inputs["landed_files"])
    warehouse = warehouse or Warehouse.scratch(spark)
    run_project(
        resolve_source(inputs, source, contact, population_urls), landing, warehouse
    )
    run_project(
        create_outage_source(
            inputs["listing_pages"], population_urls or ["population service"]
        ),
        landing,
        warehouse,
    )
    fact_df = join_lookup(
        warehouse.read(gold.FACT), warehouse.read(gold.POPULATION), ["year"]
    )
    return fact_df.select("folder_id", *silver.OBSERVATION_KEY, "value", "population")


def reclaim_replaced_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh before and after a sync, then vacuum the superseded table versions.

    Returns each table's row count before the sync, after it, and across all versions left in storage.
    Only versions written by this run are deleted; ``audit_freed_storage`` records the bytes freed per table.
    """
    inputs = InputReader(spark, data_dir)
    source = resolve_source(inputs)
    landing = landing or LandingArea.restore(inputs["landed_files"])
    warehouse = warehouse or Warehouse.scratch(spark)
    source.pull_population(landing)
    counts_before = dict(
        refresh_folders(landing, warehouse).select("table_name", "rows_out").collect()
    )
    sync(source, landing)
    refresh_folders(landing, warehouse)
    bytes_freed = warehouse.reclaim()
    warehouse.replace(
        FREED_TABLE,
        create_literal_dataframe(
            spark, bytes_freed.items(), "table_name string, bytes_freed bigint"
        ),
    )

    def count_rows_by_table(
        count_col: str, read_table: Callable[[str], DataFrame]
    ) -> DataFrame:
        tagged_df = union_all(
            read_table(table).select(F.lit(table).alias("table_name"))
            for table in counts_before
        )
        return tagged_df.groupBy("table_name").agg(F.count("*").alias(count_col))

    return (
        create_literal_dataframe(
            spark, counts_before.items(), "table_name string, rows_before bigint"
        )
        .join(count_rows_by_table("rows_after", warehouse.read), "table_name", "left")
        .join(
            count_rows_by_table("rows_in_storage", warehouse.all_stored_rows),
            "table_name",
            "left",
        )
        .fillna(0)
    )


def refresh_all_layers(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the snapshot to files, rebuild all nineteen tables from them and return the row counts."""
    snapshot_dir = make_scratch_path(spark, "snapshot")
    write_snapshot(InputReader(spark, data_dir), snapshot_dir)
    return refresh_layers(spark, snapshot_dir, warehouse or Warehouse.scratch(spark))


def refresh_landed_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild all nineteen tables from the landing area without syncing, and return the row counts.

    Use this to reprocess after a change to the cleaning logic. Pass an interrupted run's ``run_id`` to resume it.
    """
    if landing is None:
        inputs = InputReader(spark, data_dir)
        landing = _restore_landing_area(inputs, bronze.ALL_FILES)
        land_responses(inputs["population_docs"], landing.population)
    return row_counts(
        refresh_folders(landing, warehouse or Warehouse.scratch(spark), run_id)
    )


def refresh_after_republish(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the fact table, land the republished data files and rebuild it, retaining no rows from replaced files."""
    inputs = InputReader(spark, data_dir)
    landing = landing or _restore_landing_area(inputs, [bronze.DATA_FILE])
    warehouse = warehouse or Warehouse.scratch(spark)
    _refresh_facts(landing, warehouse)
    is_republished = (F.col("file_name") == bronze.DATA_FILE.name) & (
        F.col("http_status") == OK
    )
    landing.land(inputs["remote_files"].where(is_republished))
    _refresh_facts(landing, warehouse)
    return warehouse.read(gold.FACT)


def drifted_file_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the fact table, then backfill it from data files rejected only for added or reordered columns."""
    landing = landing or _restore_landing_area(
        InputReader(spark, data_dir), [bronze.DATA_FILE]
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    _refresh_facts(landing, warehouse)
    return recovery.recover_rejected_files(landing, warehouse)


def best_year_lineage(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the source file lines behind each best-year result to the lineage table for auditing."""
    landing = landing or _restore_landing_area(
        InputReader(spark, data_dir), [bronze.DATA_FILE]
    )
    lines_df = lineage.parse_numbered_lines(
        landing.pieces(landing.files([bronze.DATA_FILE.name]))
    )
    return (warehouse or Warehouse.scratch(spark)).replace(
        LINEAGE_TABLE, lineage.trace_best_year_lines(lines_df)
    )


def refresh_restart_audit(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Interrupt a refresh midway through the silver layer, resume it and return the silver row reconciliation."""
    inputs = InputReader(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    cleaners = silver.build_cleaners()
    raw_tables = {
        cleaner.source: bronze.delivered(inputs, cleaner.source) for cleaner in cleaners
    }
    interrupted_run = (
        RefreshRun(warehouse).bronze(raw_tables).silver(cleaners[: len(cleaners) // 2])
    )

    reopened_warehouse = Warehouse(
        spark, warehouse.root, warehouse.schemas, warehouse.buckets
    )
    audit_df = (
        RefreshRun(reopened_warehouse, interrupted_run.run_id)
        .bronze(raw_tables)
        .silver(cleaners)
        .gold()
        .audit()
    )
    silver_audit_df = audit_df.where(
        F.col("table_name").isin([cleaner.table for cleaner in cleaners])
    )
    return silver_audit_df.select(
        "table_name", "rows_in", "rows_rejected", "rows_deduplicated", "rows_out"
    )


def bronze_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load every landed data file as strings. Files with an invalid header are logged to ``audit_rejected_files``."""
    return _load_bronze_table(
        InputReader(spark, data_dir), bronze.DATA_FILE, landing, warehouse
    )


def bronze_series(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load every landed series file as strings. Files with an invalid header are logged to ``audit_rejected_files``."""
    return _load_bronze_table(
        InputReader(spark, data_dir), bronze.SERIES_FILE, landing, warehouse
    )


def bronze_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: LandingArea | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load each folder's seven lookup files, mapping columns by header, and return all codes and descriptions."""
    landing = landing or _restore_landing_area(
        InputReader(spark, data_dir), list(bronze.LOOKUP_FILES.values())
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    files_df = landing.files(bronze.get_file_names(bronze.LOOKUP_FILES.values()))
    RefreshRun(warehouse).bronze(bronze.read_lookups(landing, files_df)).audit()
    return _union_lookups(
        {name: warehouse.read(file.table) for name, file in bronze.LOOKUP_FILES.items()}
    )


def bronze_population(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the valid population responses and load one raw row per record, for all nations."""
    population_dir = make_scratch_path(spark, "population")
    land_responses(InputReader(spark, data_dir)["population_docs"], population_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    RefreshRun(warehouse).bronze(
        {bronze.POPULATION_TABLE: read_raw_population(spark, population_dir)}
    ).audit()
    population_df = warehouse.read(bronze.POPULATION_TABLE).withColumn(
        "Population", to_double("Population")
    )
    return population_df.drop(OTHER_MEMBERS).toDF(
        "doc_id", "record_no", "nation_id", "nation", "year", "population"
    )


def silver_observations(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean, cast and deduplicate the observations, keeping the highest value per series, year and period."""
    cleaner = silver.clean_observations
    return _write_silver_tables(
        InputReader(spark, data_dir), [cleaner], warehouse
    ).read(cleaner.table)


def silver_series(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Trim the series IDs and codes, dropping only rows with a null ID."""
    return _write_silver_tables(
        InputReader(spark, data_dir), [silver.clean_series], warehouse
    ).read(silver.clean_series.table)


def silver_lookups(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean the measure, sector and seasonal lookups and return their trimmed codes and descriptions."""
    cleaners = {name: silver.lookup_cleaning(name) for name in silver.LABEL_LOOKUPS}
    target_warehouse = _write_silver_tables(
        InputReader(spark, data_dir), list(cleaners.values()), warehouse
    )
    return _union_lookups(
        {
            name: target_warehouse.read(cleaner.table)
            for name, cleaner in cleaners.items()
        }
    )


def silver_population(
    spark: SparkSession,
    data_dir: str,
    *,
    nation: str = silver.DEFAULT_NATION,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clean one nation's population records and deduplicate them to one row per year."""
    cleaner = silver.build_population_cleaner(nation)
    return _write_silver_tables(
        InputReader(spark, data_dir), [cleaner], warehouse
    ).read(cleaner.table)


def gold_series_dimension(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the series dimension: codes, their descriptions and a readable label."""
    return _write_gold_tables(
        Snapshot(spark, data_dir), [gold.DIMENSION], warehouse
    ).read(gold.DIMENSION)


def gold_star_build(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the fact, dimension and population tables and return them as one denormalised table."""
    target_warehouse = _write_gold_tables(
        Snapshot(spark, data_dir), gold.STAR, warehouse
    )
    return gold.denormalise_star(*map(target_warehouse.read, gold.STAR))


def population_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = serving.FIRST_YEAR,
    last_year: int = serving.LAST_YEAR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the mean and standard deviation of the national population over a range of years."""
    serving_view = serving.POPULATION_STATS_VIEW.with_parameters(
        first_year=first_year, last_year=last_year
    )
    return serving_view.publish(
        _ensure_gold_tables(Snapshot(spark, data_dir), serving_view.tables, warehouse)
    )


def series_best_year(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each series' label and best year, the year with the highest sum of quarterly values."""
    return serving.BEST_YEAR_VIEW.publish(
        _ensure_gold_tables(
            Snapshot(spark, data_dir), serving.BEST_YEAR_VIEW.tables, warehouse
        )
    )


def series_with_population(
    spark: SparkSession,
    data_dir: str,
    *,
    series_id: str = serving.HEADLINE_SERIES,
    period: str = serving.HEADLINE_PERIOD,
    view: str = serving.HEADLINE_VIEW.view,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the values for one series and period, joined to the population by year."""
    serving_view = serving.HEADLINE_VIEW.with_parameters(
        view, series_id=series_id, period=period
    )
    return serving_view.publish(
        _ensure_gold_tables(Snapshot(spark, data_dir), serving_view.tables, warehouse)
    ).orderBy("year")


def serving_views_publish(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the three views, count their rows and compare each with its DataFrame implementation."""
    target_warehouse = _ensure_gold_tables(
        Snapshot(spark, data_dir), gold.STAR, warehouse
    )
    return union_all(
        serving_view.publish_and_compare(target_warehouse)
        for serving_view in serving.SERVING_VIEWS
    )


def serve_stored_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_schema: str | None = None,
    serving_schema: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish all three views over existing gold tables, without modifying the tables, and return one report.

    If a warehouse is given, it is the only input and a missing table is an error. Otherwise a scratch
    warehouse is first populated from the input snapshot. The schema names default to the warehouse's.
    """
    warehouse = warehouse or _write_gold_tables(
        Snapshot(spark, data_dir), gold.STAR, None
    )
    default_schemas = warehouse.schemas
    schemas = replace(
        default_schemas,
        gold=gold_schema or default_schemas.gold,
        serving=serving_schema or default_schemas.serving,
    )
    return serving.serve_all_views(Warehouse(spark, warehouse.root, schemas))


def _refresh_facts(landing: LandingArea, warehouse: Warehouse) -> None:
    run = load_declared_files(
        RefreshRun(warehouse),
        landing,
        landing.files([bronze.DATA_FILE.name]),
        [bronze.DATA_FILE],
    )
    run.silver([silver.clean_observations]).gold([gold.FACT]).audit()


def _restore_landing_area(
    inputs: InputReader, source_files: Sequence[bronze.SourceFile]
) -> LandingArea:
    return LandingArea.restore(
        inputs["landed_files"].where(
            F.col("file_name").isin(bronze.get_file_names(source_files))
        )
    )


def _load_bronze_table(
    inputs: InputReader,
    source_file: bronze.SourceFile,
    landing: LandingArea | None,
    warehouse: Warehouse | None,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(inputs.spark)
    landing = landing or _restore_landing_area(inputs, [source_file])
    load_declared_files(
        RefreshRun(warehouse), landing, landing.files([source_file.name]), [source_file]
    ).audit()
    return warehouse.read(source_file.table)


def _write_silver_tables(
    inputs: InputReader,
    cleaners: Sequence[silver.Cleaning],
    warehouse: Warehouse | None,
) -> Warehouse:
    warehouse = warehouse or Warehouse.scratch(inputs.spark)
    RefreshRun(warehouse).silver(cleaners, partial(bronze.delivered, inputs)).audit()
    return warehouse


def _write_gold_tables(
    snapshot: Snapshot, tables: Sequence[str], warehouse: Warehouse | None
) -> Warehouse:
    return (
        RefreshRun(warehouse or Warehouse.scratch(snapshot.spark))
        .gold(tables, snapshot.cleaned)
        .warehouse
    )


def _ensure_gold_tables(
    snapshot: Snapshot, tables: Sequence[str], warehouse: Warehouse | None
) -> Warehouse:
    """Build only the missing gold tables, so that serving jobs never overwrite the output of a refresh."""
    missing_tables = [
        table for table in tables if not (warehouse and warehouse.last_load(table))
    ]
    return _write_gold_tables(snapshot, missing_tables, warehouse)


def _union_lookups(lookups: Mapping[str, DataFrame]) -> DataFrame:
    def align_schema(list_name: str, lookup_df: DataFrame) -> DataFrame:
        tagged_df = lookup_df.select(
            *folder_scoped_columns(lookup_df),
            F.lit(list_name),
            *bronze.LOOKUP_FILES[list_name].columns,
        )
        return tagged_df.toDF(
            *folder_scoped_columns(lookup_df, "list_name", "code", "code_text")
        )

    return union_all(
        align_schema(list_name, lookup_df) for list_name, lookup_df in lookups.items()
    )
