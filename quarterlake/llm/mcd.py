"""Robust per-group Mahalanobis distances, using minimum covariance determinant (MCD) estimates over all rows.

The MCD estimate is the mean and covariance of the subset of a group with the smallest covariance determinant. It is
found by concentration steps (C-steps) initialised at the medians (Rousseeuw and Van Driessen, 1999): select the rows
nearest to the current estimate and refit on them. A final reweighting step refits on all inliers.

A group's rows are never collected or sorted. Each step is one partial aggregation that sums moments in narrow distance
bins (shells). The nearest rows are those in the inner shells, plus a fraction of the boundary shell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.batches import Batches, arrow_schema
from quarterlake.operators.joins import join_lookup
from quarterlake.operators.rows import as_matrix
from quarterlake.session import materialize

ESTIMATES_SCHEMA = "group string, centre array<double>, whitening array<double>, log_determinant double, gain double"
BINS_PER_RESOLUTION = 4
SHELLS_PER_DOUBLING = 16
REWEIGHTING_QUANTILE = 0.975
NORMAL_INTERQUARTILE_RANGE = 1.349
MAX_STEPS = 30
# The C-steps have converged once no group's log-determinant decreases by more than this.
TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF by recurrence over the degrees of freedom."""
    half = value / 2
    probability = math.erf(math.sqrt(half)) if dof % 2 else 1 - math.exp(-half)
    for lower_dof in range(2 - dof % 2, dof, 2):
        probability -= (
            half ** (lower_dof / 2) * math.exp(-half) / math.gamma(lower_dof / 2 + 1)
        )
    return probability


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator that fits the ``support`` fraction of each group, skipping groups with under ``min_rows`` vectors.

    ``resolution`` gives a negligible difference for each coordinate. Its square is added to the variance,
    which keeps the covariance invertible when most rows share a value.
    """

    resolution: Sequence[float]
    support: float = 0.75
    min_rows: int = 50

    def fit(self, df: DataFrame) -> DataFrame:
        """Estimate ``group, centre, whitening`` from ``group, vector`` rows, deduplicating vectors within a group."""
        points = materialize(df.select("group", "vector").distinct())
        estimates = self._step(
            points, self._from_quartiles(points), self._nearest_share, self.support
        )
        for _ in range(MAX_STEPS):
            estimates = self._step(points, estimates, self._nearest_share, self.support)
            if estimates.where(F.col("gain") > TOLERANCE).count() == 0:
                break
        return self._step(
            points, estimates, self._no_outliers, REWEIGHTING_QUANTILE
        ).drop("gain")

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of ``vector``, using the ``centre`` and ``whitening`` columns."""
        n_dims = len(self.resolution)
        whitened = (
            " + ".join(
                f"whitening[{i * n_dims + j}] * (vector[{j}] - centre[{j}])"
                for j in range(i + 1)
            )
            for i in range(n_dims)
        )
        return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))

    def squared_distance_at(self, resolution: Column) -> Column:
        """Like :meth:`squared_distance`, but with a per-row ``resolution`` array instead of the estimator's."""
        n_dims = len(self.resolution)
        fitted_ridge = np.square(self.resolution)

        def compute_distances(*columns):
            is_valid = pc.and_(columns[0].is_valid(), columns[1].is_valid()).to_numpy(
                zero_copy_only=False
            )
            values = (
                column.filter(is_valid).flatten().to_numpy().reshape(-1, n_dims)
                for column in columns
            )
            vectors, centres, row_resolutions, whitening = values
            factors = np.linalg.inv(whitening.reshape(-1, n_dims, n_dims))
            offsets = (vectors - centres)[..., None]
            covariances = factors @ factors.mT + (row_resolutions**2 - fitted_ridge)[
                ..., None
            ] * np.eye(n_dims)
            distances = np.zeros(len(is_valid))
            distances[is_valid] = (offsets * np.linalg.solve(covariances, offsets)).sum(
                axis=(1, 2)
            )
            return pa.array(distances, mask=~is_valid)

        return F.arrow_udf(compute_distances, "double")(
            "vector", "centre", resolution, "whitening"
        )

    def _from_quartiles(self, points: DataFrame) -> DataFrame:
        """Initialise estimates from each coordinate's median and interquartile range, using a fine histogram."""
        n_dims = len(self.resolution)
        resolution = F.lit(list(self.resolution))[F.col("at")]
        values = points.select("group", F.posexplode("vector").alias("at", "value"))
        bin_width = resolution / BINS_PER_RESOLUTION
        rounded = (F.rint(F.col("value") / bin_width) * bin_width).alias("bin")
        histograms = (
            values.groupBy("group", "at", rounded).count().groupBy("group", "at")
        )

        quartiles = F.percentile("bin", [0.25, 0.5, 0.75], F.col("count"))
        scale = F.hypot(
            (quartiles[2] - quartiles[0]) / NORMAL_INTERQUARTILE_RANGE, resolution
        )
        axis = F.struct("at", quartiles[1].alias("median"), scale.alias("scale")).alias(
            "axis"
        )
        axes = histograms.agg(axis, F.sum("count").alias("rows")).where(
            F.col("rows") >= self.min_rows
        )
        whitening = ", ".join(
            f"{i == j:d} / axes[{i}].scale"
            for i in range(n_dims)
            for j in range(n_dims)
        )
        estimates = axes.groupBy("group").agg(
            F.sort_array(F.collect_list("axis")).alias("axes")
        )
        estimates = estimates.selectExpr(
            "group", "axes.median AS centre", f"array({whitening}) AS whitening"
        )
        return materialize(estimates.withColumn("log_determinant", F.lit(math.inf)))

    def _step(
        self,
        points: DataFrame,
        estimates: DataFrame,
        weight_fn: Callable[..., np.ndarray],
        coverage: float,
    ) -> DataFrame:
        """Refit on shells weighted by ``weight_fn``, which selects the ``coverage`` fraction of a normal sample."""
        n_dims = len(self.resolution)
        terms = ["1D", *(f"vector[{j}]" for j in range(n_dims))]
        sums = ", ".join(
            f"sum({terms[i]} * {terms[j]})"
            for i, j in zip(*np.triu_indices(n_dims + 1))
        )
        shell = F.floor(
            F.log2(1 + self.squared_distance()) * SHELLS_PER_DOUBLING
        ).alias("shell")
        shells = join_lookup(points, estimates, ["group"], "inner").groupBy(
            "group", "log_determinant", shell
        )
        shells = shells.agg(F.expr(f"array({sums})").alias("sums")).groupBy(
            "group", "log_determinant"
        )
        # Distances are finite, so a group has a few hundred shells at most.
        groups = shells.agg(
            F.sort_array(F.collect_list(F.struct("shell", "sums"))).alias("shells")
        )

        correction = coverage / chi_square_cdf(
            chi_square_quantile(coverage, n_dims), n_dims + 2
        )
        schema = arrow_schema(ESTIMATES_SCHEMA)

        def refit_groups(batches: Batches) -> Batches:
            for batch in batches:
                records = []
                for group, previous_log_det, group_shells in zip(*batch.columns):
                    shell_ids, moments = group_shells.values.flatten()
                    moments = as_matrix(moments, len(terms) * (len(terms) + 1) // 2)
                    estimate = self._from_moments(
                        weight_fn(shell_ids.to_numpy(), moments[:, 0]) @ moments,
                        correction,
                    )
                    gain = previous_log_det.as_py() - estimate["log_determinant"]
                    records.append({"group": group.as_py(), "gain": gain, **estimate})
                yield pa.RecordBatch.from_pylist(records, schema)

        return materialize(groups.mapInArrow(refit_groups, ESTIMATES_SCHEMA))

    def _nearest_share(self, shells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        remaining_support = self.support * counts.sum() - (np.cumsum(counts) - counts)
        return np.clip(remaining_support / counts, 0, 1)

    def _no_outliers(self, shells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        cutoff = (
            math.log2(
                1 + chi_square_quantile(REWEIGHTING_QUANTILE, len(self.resolution))
            )
            * SHELLS_PER_DOUBLING
        )
        return np.maximum(
            np.clip(cutoff - shells, 0, 1), self._nearest_share(shells, counts)
        )

    def _from_moments(self, sums: np.ndarray, correction: float) -> dict:
        """Build an estimate from ``sums``, the upper triangle of the summed outer products of ``(1, vector)``."""
        moments = np.zeros((len(self.resolution) + 1,) * 2)
        upper = np.triu_indices(len(moments))
        moments[upper] = moments.T[upper] = sums / sums[0]
        centre = moments[0, 1:]
        covariance = correction * (
            moments[1:, 1:] - np.outer(centre, centre)
        ) + np.diag(np.square(self.resolution))
        cholesky_factor = np.linalg.cholesky(covariance)
        return {
            "centre": centre,
            "whitening": np.linalg.inv(cholesky_factor).ravel(),
            "log_determinant": 2 * np.log(cholesky_factor.diagonal()).sum(),
        }
