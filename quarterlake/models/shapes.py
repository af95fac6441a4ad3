"""Shape-based comparison of series over the last decade: PCA, k-means clustering and nearest neighbours.

A series' *profile* is its vector of yearly means, standardised to mean 0 and standard deviation 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.analytics.grid import aggregate_yearly_totals
from quarterlake.operators.linear import dot, compute_gram_matrices, dot_product
from quarterlake.operators.neighbours import find_nearest_neighbours
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.session import materialize

DECADE = range(2015, 2025)
MIN_DEVIATION = 1e-6
PEER_REACH = 0.6


def profiles(grid: DataFrame, years: range = DECADE) -> DataFrame:
    """Return ``series_id, profile`` for series with a reading in each of ``years`` and non-constant yearly means."""
    yearly_df = aggregate_yearly_totals(
        grid.where(F.col("year").between(years[0], years[-1]))
    ).where(F.col("quarter_count") > 0)
    yearly_mean = F.try_divide("total", "quarter_count")
    stats_df = yearly_df.groupBy("series_id").agg(
        F.array(
            *(F.max(F.when(F.col("year") == year, yearly_mean)) for year in years)
        ).alias("means"),
        F.count("*").alias("year_count"),
        F.avg(yearly_mean).alias("level"),
        F.stddev_pop(yearly_mean).alias("deviation"),
    )
    is_valid = (F.col("year_count") == len(years)) & F.col("deviation").between(
        MIN_DEVIATION, np.finfo(float).max
    )
    profile = F.transform(
        "means", lambda value: F.try_divide(value - F.col("level"), "deviation")
    )
    return stats_df.where(is_valid).select("series_id", profile.alias("profile"))


def compute_principal_axes(
    profiles_df: DataFrame, width: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the profile count and the covariance eigenvalues and eigenvectors (rows), by descending eigenvalue."""
    (gram,) = compute_gram_matrices(
        profiles_df, F.array_prepend("profile", 1.0), width + 1
    )
    count = round(gram[0, 0])
    moments = gram / max(count, 1)
    variances, axes = np.linalg.eigh(
        moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    )
    return count, variances[::-1].clip(min=0), axes.T[::-1]


def compute_common_factors(
    profiles_df: DataFrame, years: range = DECADE, components: int = 3
) -> DataFrame:
    """Return yearly loadings of the top principal components, signed so each one's dominant loading is positive.

    The result is empty unless there are more profiles than years.
    """
    count, variances, axes = compute_principal_axes(profiles_df, len(years))
    rows = []
    for i, axis in enumerate(axes[: components if count > len(years) else 0]):
        loadings = axis * np.sign(axis[np.argmax(np.abs(axis).round(12))])
        variance_share = variances[i] / variances.sum() if variances.any() else None
        rows += [
            (i + 1, year, loading, variance_share)
            for year, loading in zip(years, loadings, strict=True)
        ]
    return create_literal_dataframe(
        profiles_df.sparkSession,
        rows,
        "component int, year int, loading double, variance_share double",
    )


def assign_clusters(
    profiles_df: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster the profiles with k-means and add a ``cluster_id`` column."""
    profiles_df = materialize(profiles_df)
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster_id", F.lit(0))
    # Profiles have a norm of about 3, so assignments rarely change once every centre moves by less than 0.02.
    kmeans = KMeans(k=num_clusters, seed=seed, tol=0.02, maxIter=50)
    centres = kmeans.fit(
        profiles_df.select(array_to_vector(F.col("profile")).alias("features"))
    ).clusterCenters()
    # The centre c nearest to a profile p maximises p.c - c.c / 2.
    scores = F.array(
        *(dot_product("profile", centre) - centre @ centre / 2 for centre in centres)
    )
    return profiles_df.withColumn(
        "cluster_id", (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    )


def compute_cluster_centres(
    clustered_df: DataFrame, width: int = len(DECADE)
) -> DataFrame:
    """Return each cluster's size and ``centre``, the mean of its members' profiles."""
    centre = F.array(*(F.avg(F.col("profile")[i]) for i in range(width)))
    return clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("series_count"), centre.alias("centre")
    )


def distances_to_centres(clustered_df: DataFrame, centres_df: DataFrame) -> DataFrame:
    """Return each series' cluster and squared distance to its centre. ``centres_df`` has one row per cluster."""
    offset = F.zip_with("profile", "centre", lambda value, centre: value - centre)
    joined_df = clustered_df.join(F.broadcast(centres_df), "cluster_id")
    return joined_df.select(
        "series_id", "cluster_id", dot(offset, offset).alias("squared_distance")
    )


def find_comoving_series(
    profiles_df: DataFrame,
    num_peers: int = 5,
    reach: float = PEER_REACH,
    width: int = len(DECADE),
) -> DataFrame:
    """Find each series' top ``num_peers`` peers by profile correlation. The result is exact when ``reach`` is 1.

    All profiles have the same norm, so maximising correlation is equivalent to minimising distance. They are
    first rotated onto their principal axes, which preserves distances and separates them with fewer splits.
    """
    profiles_df = materialize(profiles_df)
    _, _, axes = compute_principal_axes(profiles_df, width)
    # Round away floating-point noise so that rescaled copies of a series have identical profiles.
    rounded_df = profiles_df.withColumn(
        "profile", F.transform("profile", lambda value: F.rint(value * 1e9) / 1e9)
    )
    vector = F.array(*(dot_product("profile", axis) for axis in axes))
    points_df = rounded_df.select(
        F.col("series_id").alias("id"), vector.alias("vector")
    )
    correlation = F.greatest(1 - F.col("squared_distance") / (2 * width), F.lit(-1.0))
    neighbours_df = find_nearest_neighbours(points_df, width, num_peers, reach).select(
        "id", "place", "neighbour", correlation
    )
    return neighbours_df.toDF("series_id", "place", "peer_id", "correlation")
