"""Forecast a year's four quarters from the previous twelve.

A single series has too little history to train on, so series of the same kind (duration and seasonal
code) share a linear model. Each training example is three complete years followed by a target year.
Examples are standardised by their own level and volatility, so series of any scale can be pooled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.calendar import QUARTERS
from quarterlake.functions.numbers import sum_columns
from quarterlake.operators.linear import dot, compute_gram_matrices
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.session import materialize

# Duration/seasonal code pairs with a dedicated model; all other series fall back to kind 0.
SERIES_KINDS = ["1/S", "1/U", "2/S", "2/U", "3/S", "3/U"]
NUM_LAGS = 12
NUM_FEATURES = NUM_LAGS + 2
# Clip standardised values so that outliers, such as a misplaced decimal point, cannot dominate the fit.
CLIP_LIMIT = 10.0
# Add this many pooled-average pseudo-examples to each kind to stabilise those with little training data.
BORROWED_EXAMPLES = 5
RIDGE_PENALTY = 1.0


def forecast_year(grid: DataFrame, codes: DataFrame, year: int) -> DataFrame:
    """Return ``forecast``, ``actual`` and naive ``baseline`` per quarter of ``year``, training only on earlier years.

    Only series with readings in all twelve preceding quarters are included.
    """
    windows = materialize(
        _build_history_windows(grid.where(F.col("year") <= year), codes)
    )
    examples = windows.where(
        (F.col("year") + 1 < year)
        & (F.array_size(F.array_compact("outcome")) == len(QUARTERS))
    )
    coefficients = _fit_ridge(examples)

    quarters = windows.where(F.col("year") == year - 1).join(
        F.broadcast(coefficients), "kind"
    )
    baseline = F.col("history")[F.col("offset") + NUM_LAGS - len(QUARTERS)]
    predicted = F.col("level") + F.col("volatility") * dot(_build_features(), "weights")
    return quarters.select(
        "series_id",
        "period",
        F.when(F.abs(predicted) < np.inf, predicted)
        .otherwise(baseline)
        .alias("forecast"),
        F.col("outcome")[F.col("offset")].alias("actual"),
        baseline.alias("baseline"),
    )


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the approximate median and the mean absolute error of forecast and baseline, skipping missing actuals."""
    errors = forecasts.dropna(subset="actual").unpivot(
        "actual", ["forecast", "baseline"], "method", "predicted"
    )
    absolute_error = F.abs(F.col("predicted") - F.col("actual"))
    return errors.groupBy("method").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(absolute_error, 0.5).alias("median_absolute_error"),
        F.avg(absolute_error).alias("mean_absolute_error"),
    )


def _build_history_windows(grid: DataFrame, codes: DataFrame) -> DataFrame:
    """Return ``history``, its scale and next year's ``outcome`` for each year ending twelve consecutive quarters."""
    series_window = Window.partitionBy("series_id").orderBy("year")
    year = F.col("year").cast("bigint")
    quarters = F.array(*QUARTERS)
    level = sum_columns(map(F.col, QUARTERS)) / len(QUARTERS)
    kind = F.array_position(
        F.lit(SERIES_KINDS), F.concat_ws("/", "duration_code", "seasonal_code")
    )
    trailing_window = series_window.rowsBetween(-2, 0)
    series_years = grid.join(codes, "series_id", "left").select(
        "series_id",
        "year",
        kind.alias("kind"),
        (
            (F.count(level).over(trailing_window) == 3)
            & (F.min(year).over(trailing_window) == year - 2)
        ).alias("is_unbroken"),
        F.concat(
            F.lag(quarters, 2).over(series_window),
            F.lag(quarters).over(series_window),
            quarters,
        ).alias("history"),
        F.when(
            F.lead(year).over(series_window) == year + 1,
            F.lead(quarters).over(series_window),
        ).alias("outcome"),
        level.alias("level"),
        F.avg(level)
        .over(series_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("usual_level"),
    )
    absolute_diffs = (
        F.abs(F.col("history")[i] - F.col("history")[i - 1]) for i in range(1, NUM_LAGS)
    )
    return series_years.where("is_unbroken").withColumn(
        "volatility", sum_columns(absolute_diffs) / (NUM_LAGS - 1)
    )


def _standardise_values(values: Column | str) -> Column:
    def standardise(value: Column) -> Column:
        score = F.coalesce(
            F.try_divide(value - F.col("level"), "volatility"), F.lit(0.0)
        )
        return F.greatest(F.least(score, F.lit(CLIP_LIMIT)), F.lit(-CLIP_LIMIT))

    return F.transform(values, standardise)


def _build_features() -> Column:
    return F.array_append(
        _standardise_values(F.array_append("history", F.col("usual_level"))), 1.0
    )


def _fit_ridge(examples: DataFrame) -> DataFrame:
    """Fit ridge regression via the normal equations and return ``weights`` per kind and quarter (28 rows)."""
    vector = F.concat(_build_features(), _standardise_values("outcome"))
    gram_matrices = compute_gram_matrices(
        examples,
        vector,
        NUM_FEATURES + len(QUARTERS),
        F.col("kind"),
        len(SERIES_KINDS) + 1,
    )
    pooled_gram = gram_matrices.sum(axis=0)
    mean_gram = pooled_gram / max(pooled_gram[NUM_FEATURES - 1, NUM_FEATURES - 1], 1)
    rows = []
    for kind, gram in enumerate(gram_matrices + BORROWED_EXAMPLES * mean_gram):
        weights = np.linalg.solve(
            gram[:NUM_FEATURES, :NUM_FEATURES] + RIDGE_PENALTY * np.eye(NUM_FEATURES),
            gram[:NUM_FEATURES, NUM_FEATURES:],
        )
        # Round so that Spark's floating-point summation order does not affect the forecasts.
        rows += [
            (kind, i, period, weights[:, i].round(7).tolist())
            for i, period in enumerate(QUARTERS)
        ]
    return create_literal_dataframe(
        examples.sparkSession,
        rows,
        "kind bigint, offset int, period string, weights array<double>",
    )
