"""Referential integrity and consistency checks for the facts, series list and lookup tables."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.analytics.grid import (
    ordered_series_window,
    unpivot_readings_by_series,
    pivot_by_period,
)
from quarterlake.functions.calendar import ANNUAL_AVERAGE, QUARTERS, period_of, year_of
from quarterlake.functions.numbers import (
    sum_columns,
    round_for_comparison,
    count_non_null,
)
from quarterlake.functions.text import to_int
from quarterlake.operators.joins import join_lookup, join_lookups
from quarterlake.operators.relational import union_all
from quarterlake.session import materialize


def find_unmatched_references(
    facts: DataFrame, series: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``problem, code, affected`` for every unmatched join key in the star schema.

    ``lookups`` maps list names to cleaned lookup tables: ``period`` for the facts, the others for the series.
    Rows are aggregated by code before the join, so frequent codes do not cause skew.
    """
    code_counts = union_all(
        [
            _count_code_usage(facts, {"series": "series_id", "period": "period"}),
            _count_code_usage(
                series,
                {
                    "facts": "series_id",
                    **{n: f"{n}_code" for n in lookups if n != "period"},
                },
            ),
        ]
    )
    code_counts = materialize(code_counts)

    # Check series IDs in both directions: the series list against the facts, and vice versa.
    opposite_list = F.when(F.col("list") == "series", "facts").when(
        F.col("list") == "facts", "series"
    )
    valid_codes = union_all(
        [
            code_counts.select(opposite_list.alias("list"), "code"),
            *(
                df.select(F.lit(name), f"{name}_code").toDF("list", "code")
                for name, df in lookups.items()
            ),
        ]
    )
    problem = (
        F.when(F.col("list") == "series", "unlisted_series")
        .when(F.col("list") == "facts", "series_without_facts")
        .otherwise(F.concat(F.lit("unknown_"), "list"))
    )
    return code_counts.join(valid_codes, ["list", "code"], "left_anti").select(
        problem.alias("problem"), "code", "affected"
    )


def _count_code_usage(df: DataFrame, column_by_list: Mapping[str, str]) -> DataFrame:
    renamed_df = df.select(
        *(F.col(column).alias(name) for name, column in column_by_list.items())
    )
    codes = renamed_df.unpivot([], list(column_by_list), "list", "code")
    return codes.groupBy("list", "code").agg(F.count("*").alias("affected"))


def find_dimension_fan_out(
    series: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Find series that fan out to multiple dimension rows, and list the lookups that duplicate their codes.

    Row counts are computed by multiplying match counts, without materializing the fan-out.
    """
    match_counts = {
        f"{name}_code": df.groupBy(f"{name}_code").agg(F.count("*").alias(name))
        for name, df in lookups.items()
    }
    joined_df = join_lookups(series, match_counts).fillna(1, list(lookups))
    series_counts = joined_df.groupBy("series_id").agg(
        F.count("*").alias("series_rows"),
        F.sum(math.prod(map(F.col, lookups))).alias("dimension_rows"),
        F.concat_ws(",", *(F.when(F.max(name) > 1, name) for name in lookups)).alias(
            "repeating_lookups"
        ),
    )
    return series_counts.where(F.col("dimension_rows") > 1)


def coverage(facts: DataFrame, raw_series: DataFrame) -> DataFrame:
    """Compare each listed series' declared year range with its actual range in the facts."""
    declared_ranges = (
        raw_series.dropna(subset="series_id")
        .groupBy(F.trim("series_id").alias("series_id"))
        .agg(
            F.min(to_int("begin_year")).alias("declared_begin"),
            F.max(to_int("end_year")).alias("declared_end"),
        )
    )
    actual_ranges = facts.groupBy("series_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").alias("fact_count"),
    )
    first, last, begin, end = map(
        F.col, ["first_year", "last_year", "declared_begin", "declared_end"]
    )
    status = (
        F.when(first.isNull(), "no_data")
        .when(begin.isNull() | end.isNull(), "undeclared")
        .when((first < begin) | (last > end), "outside")
        .when((first != begin) | (last != end), "short")
        .otherwise("ok")
    )
    return (
        declared_ranges.join(actual_ranges, "series_id", "left")
        .fillna(0, "fact_count")
        .withColumn("status", status)
    )


def check_annual_averages(observations: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Compare each published annual average with the mean of its four quarters."""
    pivoted_df = pivot_by_period(observations, [*QUARTERS, ANNUAL_AVERAGE]).dropna(
        subset=ANNUAL_AVERAGE
    )
    quarter_mean = sum_columns(map(F.col, QUARTERS)) / len(QUARTERS)
    comparison_df = pivoted_df.select(
        "series_id",
        "year",
        F.col(ANNUAL_AVERAGE).alias("published_average"),
        count_non_null(QUARTERS).alias("quarter_count"),
        round_for_comparison(quarter_mean).alias("quarter_mean"),
        round_for_comparison(F.col(ANNUAL_AVERAGE) - quarter_mean).alias("difference"),
    )
    status = (
        F.when(F.col("quarter_count") < len(QUARTERS), "incomplete")
        .when(F.abs("difference") > tolerance, "mismatch")
        .otherwise("ok")
    )
    return comparison_df.withColumn("status", status)


def quarter_gaps(grid: DataFrame) -> DataFrame:
    """Find the ranges of missing quarters between consecutive readings of each series."""
    gap_bounds = unpivot_readings_by_series(grid).select(
        "series_id",
        (F.lag("quarter").over(ordered_series_window()) + 1).alias("start"),
        (F.col("quarter") - 1).alias("end"),
    )
    start, end = F.col("start"), F.col("end")
    return gap_bounds.where(start <= end).select(
        "series_id",
        year_of(start).alias("start_year"),
        period_of(start).alias("start_period"),
        year_of(end).alias("end_year"),
        period_of(end).alias("end_period"),
        (end - start + 1).alias("missing_quarters"),
    )


def identical_histories(grid: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find series with identical sets of readings, using each group's minimum series ID as its group ID.

    Series are grouped by the SHA-256 hash of their history's canonical string form. This avoids pairwise
    comparisons, so it scales to groups of any size.
    """
    # Adding zero normalizes -0.0 to 0.0; they are numerically equal but serialize differently.
    serialized_year = F.struct("year", *(F.col(name) + 0.0 for name in QUARTERS)).cast(
        "string"
    )
    histories = (
        grid.dropna("all", subset=list(QUARTERS))
        .repartition("series_id")
        .groupBy("series_id")
        .agg(
            F.sha2(
                F.array_join(F.sort_array(F.collect_list(serialized_year)), ""), 256
            ).alias("digest"),
            F.sum(count_non_null(QUARTERS)).alias("reading_count"),
        )
    )
    histories = materialize(histories.where(F.col("reading_count") >= min_readings))
    groups = histories.groupBy("digest").agg(
        F.min("series_id").alias("group_id"), F.count("*").alias("group_size")
    )
    duplicates = join_lookup(
        histories, groups.where(F.col("group_size") > 1), ["digest"], "inner"
    )
    return duplicates.select("series_id", "group_id", "group_size", "reading_count")
