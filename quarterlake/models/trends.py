"""Linear and Hodrick-Prescott trend estimation for each series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.analytics.grid import (
    readings,
    unpivot_readings_by_series,
    consecutive_run_id,
)
from quarterlake.functions.calendar import period_of, year_of
from quarterlake.models.smoothing import (
    LeastSquaresTerm,
    solve_banded_least_squares,
    iter_padded_blocks,
)

TIME_ORIGIN = 2000
QUARTERLY_SMOOTHING = 1600.0


def fit_linear_trends(grid: DataFrame, min_readings: int = 8) -> DataFrame:
    """Fit a least-squares line to each series' readings, with time in years since 2000."""
    time = F.col("quarter") / 4 - TIME_ORIGIN
    has_variance = F.min("value") < F.max("value")
    fits_df = (
        readings(grid)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.when(has_variance, F.regr_slope("value", time))
            .otherwise(0.0)
            .alias("slope"),
            F.regr_intercept("value", time).alias("intercept"),
            F.when(has_variance, F.regr_r2("value", time)).alias("r_squared"),
        )
    )
    return fits_df.where(F.col("reading_count") >= min_readings)


def hodrick_prescott_filter(
    grid: DataFrame, smoothing: float = QUARTERLY_SMOOTHING, min_run: int = 8
) -> DataFrame:
    """Compute the Hodrick-Prescott trend and cycle for each run of at least ``min_run`` consecutive quarters."""

    @F.pandas_udf("array<double>")
    def fit_hp_trends(runs: pd.Series) -> pd.Series:
        trends = {}
        for indices, values in iter_padded_blocks(runs.to_numpy()):
            in_range = ~np.isnan(values)
            mean = np.nanmean(values, axis=0)
            residual_term = LeastSquaresTerm(
                [1], np.ones_like(values), np.where(in_range, values - mean, 0)
            )
            curvature_penalty = LeastSquaresTerm([1, -2, 1], smoothing * in_range[2:])
            fitted = (
                solve_banded_least_squares(
                    [residual_term, curvature_penalty], len(values)
                )
                + mean
            )
            trends |= {
                index: fitted[in_range[:, column], column]
                for column, index in enumerate(indices)
            }
        return pd.Series([trends[index] for index in range(len(runs))])

    runs_df = (
        unpivot_readings_by_series(grid)
        .withColumn("run", consecutive_run_id())
        .groupBy("series_id", "run")
        .agg(
            F.sort_array(F.collect_list(F.struct("quarter", "value"))).alias("reading")
        )
        .where(F.array_size("reading") >= min_run)
        .withColumn("trend", fit_hp_trends("reading.value"))
    )
    quarter = F.col("reading.quarter")
    return runs_df.select(
        "series_id", F.inline_outer(F.arrays_zip("reading", "trend"))
    ).select(
        "series_id",
        year_of(quarter).alias("year"),
        period_of(quarter).alias("period"),
        "trend",
        (F.col("reading.value") - F.col("trend")).alias("cycle"),
    )
