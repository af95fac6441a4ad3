"""Model-based seasonal adjustment.

Each series is the sum of a smooth trend, a seasonal pattern that may drift, and noise: the trend's
second differences and the seasonal's sums over four quarters are random shocks (Akaike 1980,
Kitagawa and Gersch 1984). The three variances are estimated per series using the Whittle likelihood,
and the components are then fitted by penalised least squares. Missing quarters and outliers have
zero weight in the fit. Outliers remain in the adjusted values, as is usual in published statistics.

Spark splits each series into segments at long gaps, selects a log or linear scale and assembles the
result. A pandas UDF fits each batch of segments with vectorised NumPy operations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.analytics.grid import ordered_series_window, unpivot_readings_by_series
from quarterlake.functions.calendar import QUARTERS, period_of, year_of
from quarterlake.models.smoothing import (
    LeastSquaresTerm,
    solve_banded_least_squares,
    iter_padded_blocks,
)

MAX_BRIDGED_GAP = 8
MIN_READINGS_PER_QUARTER = 3
OUTLIER_DEVIATIONS = 5.0
OUTLIER_PASSES = 3

# Stiffness (the smoothing parameter) is the ratio of noise variance to a component's shock variance. Outlier
# detection uses heavy smoothing to avoid fitting the outliers; the final parameters are selected from this grid.
SCREENING_SMOOTHING = (40.0, 100.0)
TREND_STIFFNESS, SEASONAL_STIFFNESS = np.reshape(
    np.meshgrid(np.logspace(-2, 4, 13), np.logspace(-1, 4, 11)), (2, -1)
)


def seasonally_adjust(grid: DataFrame) -> DataFrame:
    """Return each reading with its ``trend``, ``seasonal_effect``, ``adjusted_value`` and ``is_outlier``.

    ``grid`` must have an ``is_level`` column. Strictly positive levels are fitted on a log scale,
    so their ``model`` is ``multiplicative``; others are ``additive``. A segment with fewer than three
    readings for any quarter of the year is marked ``too_short`` and its rows are kept with null results.
    """

    @F.pandas_udf(
        "trend array<double>, seasonal array<double>, is_outlier array<boolean>"
    )
    def decompose_segments(quarters: pd.Series, values: pd.Series) -> pd.DataFrame:
        valid_rows = np.flatnonzero(values.notna())
        offsets = [quarters.iloc[row] - quarters.iloc[row][0] for row in valid_rows]
        dense_series = [np.full(offset[-1] + 1, np.nan) for offset in offsets]
        for series, offset, row in zip(dense_series, offsets, valid_rows, strict=True):
            series[offset] = values.iloc[row]
        fitted = [([], [], [])] * len(values)
        for indices, block in iter_padded_blocks(dense_series):
            components = decompose(block)
            for column, index in enumerate(indices):
                fitted[valid_rows[index]] = tuple(
                    component[offsets[index], column] for component in components
                )
        return pd.DataFrame(fitted, columns=["trend", "seasonal", "is_outlier"])

    after_long_gap = (
        F.col("quarter") - F.lag("quarter").over(ordered_series_window())
        > MAX_BRIDGED_GAP + 1
    )
    min_quarter_count = F.least(
        *(F.count_if(F.col("period") == name) for name in QUARTERS)
    )
    model = (
        F.when(min_quarter_count < MIN_READINGS_PER_QUARTER, "too_short")
        .when(F.bool_and(F.col("is_level") & (F.col("value") > 0)), "multiplicative")
        .otherwise("additive")
    )
    segments_df = (
        unpivot_readings_by_series(grid, "is_level")
        .withColumn("opens", after_long_gap)
        .withColumn("stretch", F.count_if("opens").over(ordered_series_window()))
        .groupBy("series_id", "stretch")
        .agg(
            model.alias("model"),
            F.sort_array(F.collect_list(F.struct("quarter", "value"))).alias("reading"),
        )
    )

    is_log_scale = F.col("model") == "multiplicative"
    value = F.col("reading.value")
    quarter = F.col("reading.quarter")
    scaled = F.when(is_log_scale, F.transform(value, lambda x: F.ln(x))).when(
        F.col("model") == "additive", value
    )
    fits_df = segments_df.withColumn("fit", decompose_segments(quarter, scaled)).select(
        "series_id", "model", "reading", "fit.*"
    )
    exploded_df = fits_df.select(
        "series_id",
        "model",
        F.inline_outer(F.arrays_zip("reading", "trend", "seasonal", "is_outlier")),
    )

    def select_by_model(multiplicative: Column, additive: Column) -> Column:
        return F.when(is_log_scale, multiplicative).otherwise(additive)

    adjusted = select_by_model(
        value * F.exp(-F.col("seasonal")), value - F.col("seasonal")
    )
    return exploded_df.select(
        "series_id",
        year_of(quarter).alias("year"),
        period_of(quarter).alias("period"),
        value.alias("value"),
        select_by_model(F.exp("trend"), F.col("trend")).alias("trend"),
        (value - adjusted).alias("seasonal_effect"),
        adjusted.alias("adjusted_value"),
        "is_outlier",
        "model",
    )


def decompose(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trend, seasonal component and outlier flags for a block of series, with NaN as missing."""
    observed = ~np.isnan(values)
    in_range = np.logical_or.accumulate(observed[::-1])[::-1]
    inliers = observed.copy()
    trend, seasonal = _fit_components(values, inliers, in_range, *SCREENING_SMOOTHING)
    for _ in range(OUTLIER_PASSES):
        abs_residuals = np.where(inliers, np.abs(values - trend - seasonal), np.nan)
        robust_std = np.maximum(
            1.4826 * np.nanmedian(abs_residuals, axis=0),
            1e-6 * np.nanmax(np.abs(values), axis=0),
        )
        # An outlier also distorts the fit at neighbouring points, so reject only the largest residual within a year.
        rolling_max = sliding_window_view(
            np.pad(np.nan_to_num(abs_residuals), ((4, 4), (0, 0))), 9, axis=0
        ).max(axis=2)
        outliers = (abs_residuals > OUTLIER_DEVIATIONS * robust_std) & (
            abs_residuals == rolling_max
        )
        if not outliers.any():
            break
        inliers &= ~outliers
        trend, seasonal = _fit_components(
            values, inliers, in_range, *SCREENING_SMOOTHING
        )
    smoothing = _estimate_smoothing(
        np.where(inliers, values, trend + seasonal), in_range
    )
    return *_fit_components(values, inliers, in_range, *smoothing), observed & ~inliers


def _fit_components(
    values: np.ndarray,
    inliers: np.ndarray,
    in_range: np.ndarray,
    trend_smoothing: np.ndarray | float,
    seasonal_smoothing: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the trend and seasonal components for the given smoothing. The solution vector interleaves the two."""
    terms = [
        LeastSquaresTerm([1, 1], 1.0 * inliers, np.where(inliers, values, 0)),
        LeastSquaresTerm([1, 0, -2, 0, 1], trend_smoothing * in_range[2:]),
        LeastSquaresTerm([0, 1, 0, 1, 0, 1, 0, 1], seasonal_smoothing * in_range[3:]),
        # These terms force the padding to zero and keep the system non-singular if a quarter has only outliers.
        LeastSquaresTerm([1], 1.0 * ~in_range),
        LeastSquaresTerm([0, 1], ~in_range + 1e-8),
    ]
    solution = solve_banded_least_squares(terms, 2 * len(values), stride=2)
    return solution[0::2], solution[1::2]


def _estimate_smoothing(
    values: np.ndarray, in_range: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Grid-search each series' smoothing parameters by Whittle likelihood, after first and seasonal differencing."""
    differenced = np.diff(values[4:] - values[:-4], axis=0) * in_range[5:]
    # Taper to limit spectral leakage into the seasonal frequencies, where it would be mistaken for drift.
    taper = np.sin(
        np.pi * (np.arange(len(differenced))[:, None] + 0.5) / in_range[5:].sum(axis=0)
    )
    fft_size = 2 ** int(np.ceil(np.log2(len(values))) + 1)
    periodogram = np.abs(np.fft.rfft(differenced * taper, fft_size, axis=0)) ** 2
    lag = np.exp(-2j * np.pi * np.fft.rfftfreq(fft_size))[:, None]
    diff_gain = np.abs(1 - lag) ** 2
    yearly_sum_gain = np.abs(1 + lag + lag**2 + lag**3) ** 2
    spectra = (
        yearly_sum_gain / TREND_STIFFNESS
        + diff_gain**2 / SEASONAL_STIFFNESS
        + yearly_sum_gain * diff_gain**2
    )
    cost = (periodogram.T @ (1 / spectra)) * np.exp(np.log(spectra).mean(axis=0))
    best_idx = cost.argmin(axis=1)
    return TREND_STIFFNESS[best_idx], SEASONAL_STIFFNESS[best_idx]
