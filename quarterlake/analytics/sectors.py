"""Sector-level reports. ``codes`` must have one row per series."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.analytics.grid import series_window, aggregate_yearly_totals
from quarterlake.operators.chains import find_ancestors
from quarterlake.operators.relational import top_per_group, trim_columns

CUBE_COLUMNS = ("sector_code", "measure_code", "year")


def _non_empty_yearly_totals(grid: DataFrame) -> DataFrame:
    return aggregate_yearly_totals(grid).where(F.col("quarter_count") > 0)


def _cell_aggregates() -> list[Column]:
    return [
        F.count("*").alias("series"),
        F.sum("quarter_count").alias("readings"),
        F.sum("total").alias("total"),
    ]


def build_measure_cube(grid: DataFrame, codes: DataFrame) -> DataFrame:
    """Build a cube of readings by sector, measure and year, separately for each duration.

    ``totalled`` is a bitmask of the rolled-up columns: sector 4, measure 2, year 1. Only the finest-grain
    aggregates are expanded into the eight grouping sets. Series counts are exact without a distinct
    aggregation: a series has one sector and measure, and totals across years count only its first year.
    """
    is_first_year = F.col("year") == F.min("year").over(series_window())
    base_aggregates = (
        _non_empty_yearly_totals(grid)
        .withColumn("is_first_year", is_first_year)
        .join(codes, "series_id", "left")
        .groupBy("duration_code", *CUBE_COLUMNS)
        .agg(*_cell_aggregates(), F.count_if("is_first_year").alias("new_series"))
    )
    grouping_sets = [
        ("duration_code", *cols)
        for size in range(4)
        for cols in combinations(CUBE_COLUMNS, size)
    ]
    cube = base_aggregates.groupingSets(
        grouping_sets, "duration_code", *CUBE_COLUMNS
    ).agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.sum("readings").alias("reading_count"),
        F.when(F.grouping("year") == 1, F.sum("new_series"))
        .otherwise(F.sum("series"))
        .alias("series_count"),
        (F.sum("total") / F.sum("readings")).alias("mean_value"),
    )
    return cube.select(
        "duration_code",
        "totalled",
        *CUBE_COLUMNS,
        "reading_count",
        "series_count",
        "mean_value",
    )


def rank_top_series_by_year(grid: DataFrame, codes: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` series by yearly total for each sector, duration and year, with the peer group mean."""
    group_keys = ["sector_code", "duration_code", "year"]
    non_null_codes = codes.dropna(subset=["sector_code", "duration_code"])
    totals = (
        _non_empty_yearly_totals(grid)
        .join(non_null_codes, "series_id")
        .select(*group_keys, "series_id", "summed_value")
    )
    top_series = top_per_group(
        totals, group_keys, [F.desc("summed_value"), "series_id"], k, rank_as="place"
    )
    # A window would send a whole sector to one task; this aggregation and the top-k both reduce it before the shuffle.
    peer_stats = totals.groupBy(*group_keys).agg(
        F.count("*").alias("peer_count"), F.avg("summed_value").alias("peer_mean")
    )
    return top_series.join(peer_stats, group_keys).select(
        *group_keys, "place", "series_id", "summed_value", "peer_count", "peer_mean"
    )


def build_sector_closure(raw_sectors: DataFrame) -> DataFrame:
    """Build the closure table ``sector_code, covered_by``, pairing each sector with itself and all its ancestors."""
    sectors = trim_columns(raw_sectors, ["sector_code", "parent_code"]).dropna(
        subset="sector_code"
    )
    edges = sectors.groupBy(F.col("sector_code").alias("node")).agg(
        F.min("parent_code").alias("target")
    )
    return find_ancestors(edges).toDF("sector_code", "covered_by")


def roll_up_sector_hierarchy(
    grid: DataFrame, codes: DataFrame, closure: DataFrame
) -> DataFrame:
    """Compute counts and the mean reading per sector and year, including all descendant sectors.

    Readings are pre-aggregated by their own sector, so only those totals are joined to the closure table.
    """
    sector_totals = (
        _non_empty_yearly_totals(grid)
        .join(codes, "series_id")
        .groupBy("sector_code", "year")
        .agg(*_cell_aggregates())
    )
    return (
        sector_totals.join(closure, "sector_code")
        .groupBy(F.col("covered_by").alias("sector_code"), "year")
        .agg(
            F.sum("series").alias("series_count"),
            F.sum("readings").alias("reading_count"),
            (F.sum("total") / F.sum("readings")).alias("mean_value"),
        )
    )
