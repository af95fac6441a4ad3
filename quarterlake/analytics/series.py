"""Time-series reports computed independently for each series. All except ``rebase`` take the year grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.analytics.grid import (
    ordered_series_window,
    readings,
    unpivot_readings_by_series,
    consecutive_run_id,
    value_at_quarter_offset,
    series_window,
    aggregate_yearly_totals,
)
from quarterlake.functions.calendar import QUARTERS, period_of, year_of
from quarterlake.functions.numbers import sum_columns, round_for_comparison
from quarterlake.operators.relational import rank_rows, top_per_group
from quarterlake.plans.serving import best_year_ordering
from quarterlake.session import materialize

# Median absolute deviation (MAD) of the standard normal distribution; makes scores comparable to z-scores.
NORMAL_MAD = 0.6745
# Weights of a centred four-quarter moving average, keyed by quarter offset.
CENTRED_MOVING_AVERAGE_WEIGHTS = {-2: 1 / 8, -1: 1 / 4, 0: 1 / 4, 1: 1 / 4, 2: 1 / 8}


def rank_years(grid: DataFrame) -> DataFrame:
    """Rank each series' years by descending total, with null totals last and the later year first on ties."""
    return rank_rows(
        aggregate_yearly_totals(grid).drop("total"),
        ["series_id"],
        best_year_ordering(),
        "year_rank",
    )


def compute_range_stats(grid: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each series' readings over a year range."""
    return (
        readings(grid.where(F.col("year").between(first_year, last_year)))
        .groupBy("series_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def growth_rates(grid: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter, annualised and year-over-year growth as percentages."""

    def ratio_to(base_col: str) -> Column:
        return F.try_divide("value", F.when(F.col(base_col) > 0, F.col(base_col)))

    with_lags = unpivot_readings_by_series(grid).withColumns(
        {
            "last_quarter": value_at_quarter_offset(-1),
            "last_year": value_at_quarter_offset(-4),
        }
    )
    return with_lags.select(
        "series_id",
        "year",
        "period",
        "value",
        (100 * (ratio_to("last_quarter") - 1)).alias("quarter_pct"),
        (100 * (ratio_to("last_quarter") ** 4 - 1)).alias("annualised_pct"),
        (100 * (ratio_to("last_year") - 1)).alias("year_pct"),
    )


def compute_trailing_year_stats(grid: DataFrame) -> DataFrame:
    """Return each reading with its trailing mean over four calendar quarters and its year-to-date total."""
    trailing_window = ordered_series_window().rangeBetween(-3, 0)
    ytd_window = (
        Window.partitionBy("series_id", "year")
        .orderBy("quarter")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return unpivot_readings_by_series(grid).select(
        "series_id",
        "year",
        "period",
        "value",
        F.count("*").over(trailing_window).cast("int").alias("window_count"),
        F.avg("value").over(trailing_window).alias("trailing_mean"),
        F.sum("value").over(ytd_window).alias("year_to_date"),
    )


def latest_readings(grid: DataFrame) -> DataFrame:
    """Return each series' latest reading, its change from the previous one and its lag behind the overall latest."""
    latest_two = top_per_group(
        readings(grid), ["series_id"], [F.desc("quarter")], k=2, rank_as="recency"
    )
    latest = latest_two.groupBy("series_id").agg(
        F.max("quarter").alias("quarter"),
        F.max(F.when(F.col("recency") == 1, F.col("value"))).alias("value"),
        F.max(F.when(F.col("recency") == 2, F.col("value"))).alias("previous_value"),
    )
    latest = materialize(latest)
    max_quarter = latest.agg(F.max("quarter")).scalar()
    return latest.select(
        "series_id",
        year_of("quarter").alias("year"),
        period_of("quarter").alias("period"),
        "value",
        "previous_value",
        round_for_comparison(F.col("value") - F.col("previous_value")).alias(
            "value_change"
        ),
        (max_quarter - F.col("quarter")).alias("quarters_behind"),
    )


def fill_short_gaps(grid: DataFrame, max_gap: int = 4) -> DataFrame:
    """Return all readings plus linearly interpolated values for interior gaps of at most ``max_gap`` quarters."""
    distance = F.lead("quarter").over(ordered_series_window()) - F.col("quarter")
    with_next = unpivot_readings_by_series(grid).withColumns(
        {
            "distance": distance,
            "next_value": F.lead("value").over(ordered_series_window()),
        }
    )
    fill_count = F.when(
        F.col("distance") - 1 <= max_gap, F.col("distance") - 1
    ).otherwise(0)
    exploded = with_next.withColumn("step", F.explode(F.sequence(F.lit(0), fill_count)))

    quarter = F.col("quarter") + F.col("step")
    is_filled = F.col("step") > 0
    interpolated = F.col("value") + (F.col("next_value") - F.col("value")) * F.col(
        "step"
    ) / F.col("distance")
    return exploded.select(
        "series_id",
        year_of(quarter).alias("year"),
        period_of(quarter).alias("period"),
        F.when(is_filled, interpolated).otherwise(F.col("value")).alias("value"),
        is_filled.alias("is_filled"),
    )


def decline_spells(grid: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Find the maximal runs of at least ``min_quarters`` consecutive quarter-over-quarter declines."""
    declines = (
        unpivot_readings_by_series(grid)
        .withColumn("before", value_at_quarter_offset(-1))
        .where(F.col("value") < F.col("before"))
    )
    runs = (
        declines.withColumn("run", consecutive_run_id())
        .groupBy("series_id", "run")
        .agg(
            F.min("quarter").alias("start"),
            F.count("*").cast("int").alias("quarter_count"),
            F.max("before").alias("peak_value"),
            F.min("value").alias("trough_value"),
        )
    )
    return runs.where(F.col("quarter_count") >= min_quarters).select(
        "series_id",
        year_of("start").alias("start_year"),
        period_of("start").alias("start_period"),
        "quarter_count",
        "peak_value",
        "trough_value",
    )


def detect_outliers(
    grid: DataFrame, threshold: float = 3.5, min_readings: int = 8
) -> DataFrame:
    """Return readings whose absolute modified z-score (Iglewicz and Hoaglin) exceeds ``threshold``.

    The score uses the exact median and MAD, so outliers cannot mask themselves by inflating the dispersion.
    """
    deviation = F.col("value") - F.col("series_median")
    scored = (
        unpivot_readings_by_series(grid)
        .withColumns(
            {
                "n": F.count("*").over(series_window()),
                "series_median": F.median("value").over(series_window()),
            }
        )
        .where(F.col("n") >= min_readings)
        .withColumn("mad", F.median(F.abs(deviation)).over(series_window()))
        .withColumn("score", F.try_divide(NORMAL_MAD * deviation, "mad"))
    )
    outliers = scored.where(F.abs(round_for_comparison("score")) > threshold)
    return outliers.select(
        "series_id", "year", "period", "value", "series_median", "mad", "score"
    )


def seasonal_decomposition(grid: DataFrame) -> DataFrame:
    """Apply classical additive decomposition: a moving-average trend and four fixed seasonal effects summing to 0."""
    is_contiguous = (
        F.lead("quarter", 2).over(ordered_series_window())
        - F.lag("quarter", 2).over(ordered_series_window())
        == 4
    )
    moving_average = sum_columns(
        weight * F.lead("value", offset).over(ordered_series_window())
        for offset, weight in CENTRED_MOVING_AVERAGE_WEIGHTS.items()
    )
    with_trend = unpivot_readings_by_series(grid).withColumn(
        "trend", F.when(is_contiguous, moving_average)
    )

    detrended = F.col("value") - F.col("trend")
    period_means = {
        period: F.avg(F.when(F.col("period") == period, detrended)).over(
            series_window()
        )
        for period in QUARTERS
    }
    current_period_mean = F.coalesce(
        *(F.when(F.col("period") == period, F.col(period)) for period in QUARTERS)
    )
    seasonal_effect = current_period_mean - sum_columns(map(F.col, QUARTERS)) / len(
        QUARTERS
    )
    return with_trend.withColumns(period_means).select(
        "series_id",
        "year",
        "period",
        "trend",
        seasonal_effect.alias("seasonal_effect"),
        (F.col("value") - seasonal_effect).alias("adjusted_value"),
    )


def detect_structural_break(grid: DataFrame, min_segment_size: int = 8) -> DataFrame:
    """Find the two-segment split of each series that maximises the explained variance.

    For n readings split into segments of size a and b, the explained sum of squares is a * b / n times the squared
    difference of the segment means, so one cumulative sum scores every split. Ties go to the earliest split.
    """
    preceding_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_sums = unpivot_readings_by_series(grid).withColumns(
        {
            "n_before": F.count("*").over(preceding_window),
            "sum_before": F.sum("value").over(preceding_window),
            "n": F.count("*").over(full_window),
            "sum": F.sum("value").over(full_window),
        }
    )
    n_before = F.col("n_before")
    n_after = F.col("n") - F.col("n_before")
    mean_before = F.try_divide("sum_before", n_before)
    mean_after = F.try_divide(F.col("sum") - F.col("sum_before"), n_after)
    candidates = with_sums.where(
        (n_before >= min_segment_size) & (n_after >= min_segment_size)
    ).select(
        "series_id",
        F.col("year").alias("break_year"),
        F.col("period").alias("break_period"),
        mean_before.alias("mean_before"),
        mean_after.alias("mean_after"),
        (n_before * n_after / F.col("n") * (mean_before - mean_after) ** 2).alias(
            "gain"
        ),
    )
    return top_per_group(
        candidates,
        ["series_id"],
        [round_for_comparison("gain").desc(), "break_year", "break_period"],
    )


def rebase(facts: DataFrame, base_year: int) -> DataFrame:
    """Express each fact as a percentage of its series' mean over the four quarters of ``base_year``.

    Series that are missing any of those quarters, or whose mean is not positive, are dropped.
    """
    base_year_value = F.when(F.col("year") == base_year, F.col("value"))
    quarter_values = (
        F.max(F.when(F.col("period") == period, base_year_value)).over(series_window())
        for period in QUARTERS
    )
    with_base_level = facts.withColumn(
        "base_level", round_for_comparison(sum_columns(quarter_values) / len(QUARTERS))
    ).where("base_level > 0")
    rebased = F.try_divide(100 * F.col("value"), "base_level")
    return with_base_level.select(
        "series_id", "year", "period", "base_level", rebased.alias("rebased_value")
    )
