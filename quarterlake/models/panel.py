"""Estimate year fixed effects in an unbalanced panel of series."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.analytics.grid import aggregate_yearly_totals
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.session import materialize

SERIES_PER_BATCH = 128
TOLERANCE = 1e-11
RESULT_SCHEMA = "year int, reading_count bigint, raw_mean double, year_effect double"


def fit_year_effects(grid: DataFrame) -> DataFrame:
    """Fit ``value = series effect + year effect`` by least squares, with year effects that sum to zero.

    A series' effect is its mean of value minus year effect. Substituting that leaves one equation
    per year, whose coefficients Spark sums over all series in a single pass. The system is sparse: only
    year pairs that share a series have a coefficient, so outlier years add few entries.
    """
    series = materialize(
        aggregate_yearly_totals(grid)
        .where(F.col("quarter_count") > 0)
        .repartition("series_id")
        .groupBy("series_id")
        .agg(
            F.collect_list(F.struct("year", "quarter_count", "total")).alias("years"),
            (F.sum("total") / F.sum("quarter_count")).alias("series_mean"),
        )
    )
    yearly_stats = (
        series.select("series_mean", F.inline("years"))
        .groupBy("year")
        .agg(
            F.sum("quarter_count"),
            F.sum("total"),
            F.expr("sum(total - quarter_count * series_mean)"),
        )
    )
    years, counts, totals, demeaned_totals = (
        column.to_numpy() for column in yearly_stats.toArrow().sort_by("year").columns
    )
    if len(years) == 0:
        return create_literal_dataframe(grid.sparkSession, [], RESULT_SCHEMA)

    overlaps = series.select("years").mapInArrow(
        _compute_year_overlaps, "year int, other int, weight double"
    )
    overlap_totals = overlaps.groupBy("year", "other").agg(F.sum("weight")).toArrow()
    year, other_year, weight = (column.to_numpy() for column in overlap_totals.columns)
    row_indices = np.searchsorted(years, year)
    col_indices = np.searchsorted(years, other_year)
    effects = _solve_conjugate_gradient(
        lambda x: np.bincount(row_indices, weight * x[col_indices], len(years)),
        counts,
        demeaned_totals,
    )
    rows = zip(years, counts, totals / counts, effects - effects.mean(), strict=True)
    return create_literal_dataframe(grid.sparkSession, rows, RESULT_SCHEMA)


def _compute_year_overlaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the weight with which the ``other`` year's effect enters the equation for ``year`` via the series means."""
    for batch in batches:
        for start in range(0, len(batch), SERIES_PER_BATCH):
            series = batch["years"][start : start + SERIES_PER_BATCH]
            series_years = series.flatten()
            years, year_indices = np.unique(
                series_years.field("year"), return_inverse=True
            )
            counts = np.zeros((len(series), len(years)))
            counts[series.value_parent_indices(), year_indices] = series_years.field(
                "quarter_count"
            )
            weights = counts.T @ (counts / counts.sum(axis=1, keepdims=True))
            row_indices, col_indices = np.nonzero(weights)
            yield pa.record_batch(
                {
                    "year": years[row_indices],
                    "other": years[col_indices],
                    "weight": weights[row_indices, col_indices],
                }
            )


def _solve_conjugate_gradient(
    overlap_matvec: Callable[[np.ndarray], np.ndarray],
    counts: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve ``counts * x - overlap_matvec(x) = rhs`` with the preconditioned conjugate gradient method.

    Starting from zero and preconditioning with ``counts`` gives the same solution as alternating demeaning,
    even when groups of years share no series and their relative offset is underdetermined.
    """
    effects = np.zeros(len(counts))
    residual = rhs.copy()
    direction = residual / counts
    norm_sq = residual @ direction
    convergence_threshold = TOLERANCE**2 * max(norm_sq, 1.0)
    for _ in range(10 * len(counts)):
        matrix_product = counts * direction - overlap_matvec(direction)
        curvature = direction @ matrix_product
        if not (
            norm_sq > convergence_threshold
            and curvature > TOLERANCE * (direction @ (counts * direction))
        ):
            break
        effects += norm_sq / curvature * direction
        residual -= norm_sq / curvature * matrix_product
        norm_sq, prev_norm_sq = residual @ (residual / counts), norm_sq
        direction = residual / counts + norm_sq / prev_norm_sq * direction
    return effects
