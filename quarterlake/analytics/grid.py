"""Reshape observations into the two formats used by reports: the year grid (wide) and readings (long).

The *grid* has one row per series and year and one column per period. Building it is the only step
that scans all rows. It keeps the maximum value for duplicate keys, exactly as cleaning does, so
it can be built from the fact table or directly from typed raw rows. It is a plain hash aggregation:
a series with many duplicates is partially aggregated before the shuffle, and afterwards each series
has at most one row per year. That bound keeps windows partitioned by series safe from skew.

A *reading* is a non-null value for one of the four quarters.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterlake.functions.calendar import QUARTERS, period_of, quarter_number
from quarterlake.functions.numbers import (
    round_for_comparison,
    count_non_null,
    sum_non_null,
)
from quarterlake.operators.relational import repartition_by_keys
from quarterlake.plans.snapshot import Snapshot

# The publisher's codes for the series types that reports filter on.
YEAR_OVER_YEAR = {"duration_code": "1"}
INDEX_LEVEL = {"duration_code": "3"}
UNADJUSTED = {"seasonal_code": "U"}


def pivot_by_period(
    observations: DataFrame, periods: Sequence[str] = QUARTERS, presence: bool = False
) -> DataFrame:
    """Pivot to ``series_id, year`` and one column per period, for years with a fact in any of the ``periods``.

    ``presence`` adds ``has_<period>`` columns, which distinguish a fact with a null value from a missing fact.
    """
    agg_exprs = [
        F.max(F.when(F.col("period") == period, F.col("value"))).alias(period)
        for period in periods
    ]
    if presence:
        agg_exprs += [
            F.bool_or(F.col("period") == period).alias(f"has_{period}")
            for period in periods
        ]
    return (
        observations.where(F.col("period").isin(*periods))
        .groupBy("series_id", "year")
        .agg(*agg_exprs)
    )


def aggregate_yearly_totals(grid: DataFrame) -> DataFrame:
    """Return ``quarter_count``, ``total`` and ``summed_value`` (the rounded total) of readings per series and year."""
    total = sum_non_null(QUARTERS)
    return grid.select(
        "series_id",
        "year",
        count_non_null(QUARTERS).alias("quarter_count"),
        total.alias("total"),
        round_for_comparison(total).alias("summed_value"),
    )


def readings(grid: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot the grid to one row per reading: ``series_id, year, period, value`` and a sequential ``quarter``."""
    exploded = grid.select(
        "series_id",
        "year",
        *extra_cols,
        F.posexplode(F.array(*QUARTERS)).alias("offset", "value"),
    )
    quarter = quarter_number(F.col("year"), F.col("offset"))
    return exploded.where(F.isnotnull("value")).select(
        "series_id",
        "year",
        period_of("offset").alias("period"),
        "value",
        quarter.alias("quarter"),
        *extra_cols,
    )


def unpivot_readings_by_series(grid: DataFrame, *extra_cols: str) -> DataFrame:
    """Return readings partitioned by series for windowing. Repartitioning first shuffles one row per four quarters."""
    return readings(repartition_by_keys(grid, "series_id"), *extra_cols)


def series_window() -> WindowSpec:
    """Return an unordered window partitioned by series."""
    return Window.partitionBy("series_id")


def ordered_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by quarter, so range frames are measured in quarters."""
    return series_window().orderBy("quarter")


def value_at_quarter_offset(offset: int) -> Column:
    """Return the reading exactly ``offset`` calendar quarters later (earlier if negative), or null if missing."""
    return F.max("value").over(ordered_series_window().rangeBetween(offset, offset))


def consecutive_run_id() -> Column:
    """Return an id for each run of consecutive quarters within a series (gaps and islands)."""
    return F.col("quarter") - F.row_number().over(ordered_series_window())


def has_codes(**code_filters: str) -> Column:
    """Return a predicate, never null, for series matching all ``code_filters``, e.g. ``duration_code="3"``."""
    return reduce(
        operator.and_,
        (F.col(column).eqNullSafe(value) for column, value in code_filters.items()),
    )


def filter_by_series_codes(
    rows: DataFrame, codes: DataFrame, **code_filters: str
) -> DataFrame:
    """Filter ``rows`` to the series that match ``code_filters``.

    Uses an inner join because Spark would push a semi join below the aggregation that produced ``rows``, sending
    all raw duplicates of a skewed series to one task. An inner join is not pushed down.
    """
    matching_ids = codes.where(has_codes(**code_filters)).select("series_id").distinct()
    return rows.join(matching_ids, "series_id")


def build_snapshot_grid(snapshot: Snapshot, **code_filters: str) -> DataFrame:
    """Build the grid for a source snapshot, optionally limited to the series that match ``code_filters``."""
    grid = pivot_by_period(snapshot.observations())
    return (
        filter_by_series_codes(grid, snapshot.series_codes(), **code_filters)
        if code_filters
        else grid
    )
