"""Reports based on population data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.analytics.grid import pivot_by_period
from quarterlake.operators.joins import join_lookup


def compute_nation_stats(
    population: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute each nation's mean, sample standard deviation and compound annual growth factor over a year range."""
    first_population = F.min_by("population", "year")
    last_population = F.max_by("population", "year")
    year_span = F.max("year") - F.min("year")
    growth_factor = F.pow(
        F.try_divide(last_population, first_population),
        F.try_divide(F.lit(1), year_span),
    )
    return (
        population.where(F.col("year").between(first_year, last_year))
        .groupBy("nation")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.avg("population").alias("mean_population"),
            F.stddev_samp("population").alias("stddev_population"),
            F.when((first_population > 0) & (last_population > 0), growth_factor).alias(
                "growth_factor"
            ),
        )
    )


def compute_population_correlation(
    observations: DataFrame,
    population: DataFrame,
    period: str = "Q01",
    min_years: int = 3,
) -> DataFrame:
    """Compute the Pearson correlation between each series' values for ``period`` and population, joined on year."""
    joined = join_lookup(
        pivot_by_period(observations, [period]).dropna(subset=period),
        population,
        ["year"],
        "inner",
    )
    both_vary = (F.min(period) < F.max(period)) & (
        F.min("population") < F.max("population")
    )
    # Spark's built-in corr divides by zero when either column is constant, which raises an error in ANSI mode.
    pearson = F.try_divide(
        F.covar_pop(period, "population"),
        F.stddev_pop(period) * F.stddev_pop("population"),
    )
    correlations = joined.groupBy("series_id").agg(
        F.count("*").cast("int").alias("year_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.when(
            both_vary, F.signum(pearson) * F.least(F.abs(pearson), F.lit(1.0))
        ).alias("correlation"),
    )
    return correlations.where(F.col("year_count") >= min_years)
