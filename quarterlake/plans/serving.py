"""The three serving views, each implemented in both the DataFrame API and SQL."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.calendar import QUARTERS
from quarterlake.functions.numbers import COMPARISON_DECIMALS, round_for_comparison
from quarterlake.functions.text import sql_string
from quarterlake.operators.relational import (
    count_mismatched_rows,
    folder_scoped_columns,
    top_per_group,
    union_all,
)
from quarterlake.plans import gold
from quarterlake.sources.warehouse import Warehouse

# Default filter values for the published views.
FIRST_YEAR, LAST_YEAR = 2013, 2018
HEADLINE_SERIES = "PRS30006032"
HEADLINE_PERIOD = "Q01"


def population_stats(
    population: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return one row with the mean and sample standard deviation of the population over an inclusive year range."""
    return population.where(F.col("year").between(first_year, last_year)).select(
        F.mean("population").alias("mean_population"),
        F.stddev_samp("population").alias("stddev_population"),
    )


def population_stats_sql(
    population: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> str:
    """Return the SQL equivalent of :func:`population_stats` for the named table."""
    return f"""
        SELECT mean(population) AS mean_population, stddev_samp(population) AS stddev_population
        FROM {population}
        WHERE year BETWEEN {first_year:d} AND {last_year:d}"""


def sum_by_series_year(fact: DataFrame, periods: Sequence[str] = QUARTERS) -> DataFrame:
    """Sum values over ``periods`` by series and year. ``summed_value`` is null if all values are null."""
    filtered_df = fact.where(F.col("period").isin(*periods))
    return filtered_df.groupBy(*folder_scoped_columns(fact, "series_id", "year")).agg(
        round_for_comparison(F.sum("value")).alias("summed_value")
    )


def best_year_ordering() -> list[Column]:
    """Return the sort order for ranking years: highest sum first, nulls last, ties broken by latest year."""
    return [F.desc_nulls_last("summed_value"), F.desc("year")]


def select_best_years(
    yearly_sums_df: DataFrame, group_keys: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Return the top-ranked row per series from the output of :func:`sum_by_series_year`."""
    return top_per_group(yearly_sums_df, group_keys, best_year_ordering())


def series_best_year(
    fact: DataFrame, dimension: DataFrame, periods: Sequence[str] = QUARTERS
) -> DataFrame:
    """Return each series' label and the year with the highest sum of quarterly values.

    The annual average is not a quarter, so it is excluded by default. Incomplete years are included in the ranking.
    """
    series_keys = folder_scoped_columns(fact, "series_id")
    labelled_df = select_best_years(
        sum_by_series_year(fact, periods), series_keys
    ).join(dimension, series_keys, "left")
    return labelled_df.select(*series_keys, "series_label", "year", "summed_value")


def series_best_year_sql(
    fact: str,
    dimension: str,
    periods: Sequence[str] = QUARTERS,
    scope: Sequence[str] = (),
) -> str:
    """Return the SQL equivalent of :func:`series_best_year`. ``scope`` lists the tables' leading key columns."""
    series_keys = ", ".join([*scope, "series_id"])
    return f"""
        WITH totals AS (
            SELECT {series_keys}, year, round(sum(value), {COMPARISON_DECIMALS}) AS total
            FROM {fact}
            WHERE period IN ({", ".join(map(sql_string, periods))})
            GROUP BY {series_keys}, year
        ),
        winners AS (SELECT {series_keys}, max(struct(total, year)) AS best FROM totals GROUP BY {series_keys})
        SELECT {series_keys}, series_label, best.year AS year, best.total AS summed_value
        FROM winners LEFT JOIN {dimension} USING ({series_keys})"""


def series_with_population(
    fact: DataFrame,
    population: DataFrame,
    series_id: str = HEADLINE_SERIES,
    period: str = HEADLINE_PERIOD,
) -> DataFrame:
    """Return the values for one series and period, left-joined to the population and sorted by year."""
    filtered_df = fact.where(F.col("series_id") == series_id).where(
        F.col("period") == period
    )
    output_cols = folder_scoped_columns(
        fact, "series_id", "year", "period", "value", "population"
    )
    return (
        filtered_df.join(population, "year", "left")
        .select(*output_cols)
        .sort(*folder_scoped_columns(fact, "year"))
    )


def series_with_population_sql(
    fact: str,
    population: str,
    series_id: str = HEADLINE_SERIES,
    period: str = HEADLINE_PERIOD,
    scope: Sequence[str] = (),
) -> str:
    """Return the SQL equivalent of :func:`series_with_population` for the named tables."""
    return f"""
        SELECT {", ".join([*scope, "series_id"])}, year, period, value, population
        FROM (SELECT * FROM {fact} WHERE series_id = {sql_string(series_id)} AND period = {sql_string(period)})
        LEFT JOIN {population} USING (year)
        ORDER BY {", ".join([*scope, "year"])}"""


@dataclass(frozen=True)
class Answer:
    """A SQL view definition and its equivalent DataFrame implementation.

    ``sql`` takes the gold ``tables`` as names, and ``twin`` takes them as DataFrames.
    """

    view: str
    tables: Sequence[str]
    sql: Callable[..., str]
    twin: Callable[..., DataFrame]

    def with_parameters(
        self, view_name: str | None = None, **parameters: object
    ) -> Answer:
        """Return a copy with different year, period or series parameters and, optionally, a new view name."""
        return Answer(
            view_name or self.view,
            self.tables,
            partial(self.sql, **parameters),
            partial(self.twin, **parameters),
        )

    def publish(self, warehouse: Warehouse) -> DataFrame:
        """Create or replace the view and return its rows. It is not materialized and always reflects the current tables."""
        scope = folder_scoped_columns(warehouse.read(self.tables[0]))
        query = self.sql(
            *map(warehouse.register, self.tables), **({"scope": scope} if scope else {})
        )
        return warehouse.publish_view(self.view, query)

    def publish_and_compare(self, warehouse: Warehouse) -> DataFrame:
        """Publish the view and return its ``row_count`` and ``mismatched_rows`` against the DataFrame implementation."""
        comparison_df = count_mismatched_rows(
            self.publish(warehouse), self.twin(*map(warehouse.read, self.tables))
        )
        return comparison_df.select(
            F.lit(self.view).alias("view_name"), "row_count", "mismatched_rows"
        )


POPULATION_STATS_VIEW = Answer(
    "vw_population_stats", [gold.POPULATION], population_stats_sql, population_stats
)
BEST_YEAR_VIEW = Answer(
    "vw_series_best_year",
    [gold.FACT, gold.DIMENSION],
    series_best_year_sql,
    series_best_year,
)
HEADLINE_VIEW = Answer(
    "vw_pr30006032_q01",
    [gold.FACT, gold.POPULATION],
    series_with_population_sql,
    series_with_population,
)
SERVING_VIEWS = (POPULATION_STATS_VIEW, BEST_YEAR_VIEW, HEADLINE_VIEW)


def serve_all_views(warehouse: Warehouse) -> DataFrame:
    """Publish the three views over the stored gold tables and union their rows into one report.

    No tables are written. A missing table raises a ``LookupError`` naming it before any view is changed.
    """
    for table in gold.STAR:
        warehouse.register(table)
    view_dfs = (
        serving_view.publish(warehouse).withColumn(
            "answer", F.lit(serving_view.twin.__name__)
        )
        for serving_view in SERVING_VIEWS
    )
    report_df = union_all(view_dfs)
    metric_cols = [
        "value",
        "summed_value",
        "population",
        "mean_population",
        "stddev_population",
    ]
    return report_df.select(
        "answer",
        *folder_scoped_columns(
            report_df, "series_id", "series_label", "year", "period"
        ),
        *metric_cols,
    )
