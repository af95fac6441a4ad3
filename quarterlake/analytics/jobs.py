"""Jobs that build descriptive reports from a source snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.analytics import codes, population, sectors, series, sketches
from quarterlake.analytics.grid import (
    INDEX_LEVEL,
    UNADJUSTED,
    YEAR_OVER_YEAR,
    build_snapshot_grid,
    filter_by_series_codes,
    pivot_by_period,
)
from quarterlake.functions.calendar import ANNUAL_AVERAGE, QUARTERS
from quarterlake.operators.relational import union_all
from quarterlake.plans.serving import FIRST_YEAR, LAST_YEAR
from quarterlake.plans.silver import DEFAULT_NATION, LABEL_LOOKUPS
from quarterlake.plans.snapshot import Snapshot
from quarterlake.revisions.feeds import build_change_log
from quarterlake.session import materialize
from quarterlake.sources.warehouse import Warehouse

WIDE_EXPORT = "gold_quarters_wide"
MONTHLY_SUMMARIES = "gold_monthly_change_summaries"


def series_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' years by the sum of their quarterly values, in descending order."""
    return series.rank_years(build_snapshot_grid(Snapshot(spark, data_dir)))


def series_range_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute the mean, standard deviation, min and max of each series over a range of years."""
    return series.compute_range_stats(
        build_snapshot_grid(Snapshot(spark, data_dir)), first_year, last_year
    )


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter, annualised and year-over-year growth for the index series."""
    return series.growth_rates(
        build_snapshot_grid(Snapshot(spark, data_dir), **INDEX_LEVEL)
    )


def trailing_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing four-quarter mean and year-to-date total for each series."""
    return series.compute_trailing_year_stats(
        build_snapshot_grid(Snapshot(spark, data_dir))
    )


def rebase_indexes(
    spark: SparkSession, data_dir: str, *, base_year: int = 2020
) -> DataFrame:
    """Rebase all index series to a common base year so they can be compared."""
    snapshot = Snapshot(spark, data_dir)
    return series.rebase(
        filter_by_series_codes(
            snapshot.facts(), snapshot.series_codes(), **INDEX_LEVEL
        ),
        base_year,
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest reading, its last change and its lag in quarters behind the most recent series."""
    return series.latest_readings(build_snapshot_grid(Snapshot(spark, data_dir)))


def fill_short_gaps(
    spark: SparkSession, data_dir: str, *, max_gap: int = 4
) -> DataFrame:
    """Fill short gaps in each series by linear interpolation and flag the filled rows."""
    return series.fill_short_gaps(
        build_snapshot_grid(Snapshot(spark, data_dir)), max_gap
    )


def decline_spells(
    spark: SparkSession, data_dir: str, *, min_quarters: int = 2
) -> DataFrame:
    """Find runs of at least ``min_quarters`` consecutive quarterly declines in the index series."""
    return series.decline_spells(
        build_snapshot_grid(Snapshot(spark, data_dir), **INDEX_LEVEL), min_quarters
    )


def value_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5
) -> DataFrame:
    """Detect outliers within each series, such as values with a misplaced decimal point."""
    return series.detect_outliers(
        build_snapshot_grid(Snapshot(spark, data_dir)), threshold
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the unadjusted series into a trend and fixed seasonal effects, and compute adjusted values."""
    return series.seasonal_decomposition(
        build_snapshot_grid(Snapshot(spark, data_dir), **UNADJUSTED)
    )


def growth_break_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarter of the strongest structural break in each year-over-year growth series."""
    return series.detect_structural_break(
        build_snapshot_grid(Snapshot(spark, data_dir), **YEAR_OVER_YEAR)
    )


def quarters_wide_export(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export one row per series and year with a column per quarter, partitioned by year."""
    grid = pivot_by_period(
        Snapshot(spark, data_dir).observations(), [*QUARTERS, ANNUAL_AVERAGE]
    )
    wide = grid.toDF("series_id", "year", "q1", "q2", "q3", "q4", "annual_average")
    return (warehouse or Warehouse.scratch(spark)).export(
        WIDE_EXPORT, wide, partition_by="year"
    )


def sector_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the readings by sector, measure and year with all subtotals, for dashboards."""
    snapshot = Snapshot(spark, data_dir)
    return sectors.build_measure_cube(
        build_snapshot_grid(snapshot), snapshot.series_codes()
    )


def sector_year_leaders(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Return the top series for each sector, duration and year, along with the peer group mean."""
    snapshot = Snapshot(spark, data_dir)
    return sectors.rank_top_series_by_year(
        build_snapshot_grid(snapshot), snapshot.series_codes(), places
    )


def sector_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up year-over-year growth through the sector hierarchy, so each sector includes its descendants."""
    snapshot = Snapshot(spark, data_dir)
    closure = sectors.build_sector_closure(snapshot["raw_sectors"])
    return sectors.roll_up_sector_hierarchy(
        build_snapshot_grid(snapshot, **YEAR_OVER_YEAR),
        snapshot.series_codes(),
        closure,
    )


def nation_population_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute the mean, standard deviation and annual growth of each reported nation's population."""
    return population.compute_nation_stats(
        Snapshot(spark, data_dir).population(nation=None), first_year, last_year
    )


def population_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "Q01",
    nation: str = DEFAULT_NATION,
) -> DataFrame:
    """Correlate each series' values for ``period`` (the first quarter by default) with the national population."""
    snapshot = Snapshot(spark, data_dir)
    population_by_year = materialize(snapshot.population(nation))
    return population.compute_population_correlation(
        snapshot.observations(), population_by_year, period
    )


def full_series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each series' full label, including class and duration, and count the series that share it."""
    snapshot = Snapshot(spark, data_dir)
    lookups = [snapshot.lookup(name) for name in (*LABEL_LOOKUPS, "class", "duration")]
    return codes.build_full_labels(snapshot.series_codes(), lookups)


def footnote_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each year's facts footnoted as preliminary, revised, estimated and so on."""
    snapshot = Snapshot(spark, data_dir)
    return codes.footnote_usage(snapshot.facts(), snapshot.lookup("footnote"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the readings for each measure and series type."""
    snapshot = Snapshot(spark, data_dir)
    return sketches.value_quantiles(
        build_snapshot_grid(snapshot), snapshot.series_codes()
    )


def approx_changed_series(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store mergeable sketches of each month's changes and estimate monthly and cumulative distinct counts."""
    summaries = sketches.summarize_monthly_changes(
        build_change_log(Snapshot(spark, data_dir)["observation_changes"])
    )
    return sketches.estimate_distinct_changes(
        (warehouse or Warehouse.scratch(spark)).replace(MONTHLY_SUMMARIES, summaries)
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw observations and series to detect drift in the source data."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        sketches.profile_columns(snapshot[table]).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("raw_observations", "raw_series")
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter series and years in the snapshot and change feed, such as a heavily duplicated series."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        sketches.frequent_values(snapshot[table], ["series_id", "year"], share).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("raw_observations", "observation_changes")
    )
