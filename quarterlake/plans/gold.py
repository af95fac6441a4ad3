"""Gold layer: a star schema with a fact table, a series dimension and a population reference table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.text import label
from quarterlake.operators.joins import fan_out_join, join_lookup, join_lookups
from quarterlake.operators.relational import folder_scoped_columns
from quarterlake.plans.silver import LABEL_LOOKUPS, SERIES_CODES
from quarterlake.sources.inputs import OBSERVATION_COLUMNS

FACT = "gold_fact_productivity"
DIMENSION = "gold_dim_series"
POPULATION = "gold_population"
STAR = (FACT, DIMENSION, POPULATION)


def build_observation_fact(observations: DataFrame) -> DataFrame:
    """Build the fact table from all cleaned observations, including annual averages and null values."""
    return observations.select(
        *folder_scoped_columns(observations, *OBSERVATION_COLUMNS)
    )


def build_population_reference(population: DataFrame) -> DataFrame:
    """Build the reference table of population by year."""
    return population.select("year", "population")


def series_dimension(
    series: DataFrame, measure: DataFrame, sector: DataFrame, seasonal: DataFrame
) -> DataFrame:
    """Build the series dimension by adding code descriptions and a readable label to each series row.

    Unmatched codes have a null description and are omitted from the label. Inputs are not deduplicated,
    so duplicate lookup codes fan out the matching series rows. Labels are not unique; never group by them.
    """
    enriched_df = join_lookups(
        series,
        {"measure_code": measure, "sector_code": sector, "seasonal_code": seasonal},
    )
    return enriched_df.select(
        *folder_scoped_columns(series, "series_id"),
        label("measure_text", "sector_name", "seasonal_text").alias("series_label"),
        "sector_code",
        "sector_name",
        "measure_code",
        "measure_text",
        "seasonal_code",
        "seasonal_text",
        "class_code",
        "duration_code",
    )


def build(table: str, silver: Callable[[str], DataFrame]) -> DataFrame:
    """Build the given gold table, using ``silver`` to load silver tables by name."""
    if table == FACT:
        return build_observation_fact(silver("silver_pr_data"))
    if table == POPULATION:
        return build_population_reference(silver("silver_population"))
    return series_dimension(
        silver("silver_pr_series"),
        *(silver(f"silver_pr_{name}") for name in LABEL_LOOKUPS),
    )


def denormalise_star(
    fact_df: DataFrame, dim_df: DataFrame, population: DataFrame
) -> DataFrame:
    """Join each fact to its series label and the population for its year, either of which may be null."""
    keys = folder_scoped_columns(fact_df, "series_id")
    joined_df = fan_out_join(
        join_lookup(fact_df, population, ["year"]),
        dim_df.select(*keys, "series_label"),
        keys,
    )
    return joined_df.select(
        *keys, "series_label", "year", "period", "value", "footnote_codes", "population"
    )


def series_codes(series: DataFrame) -> DataFrame:
    """Deduplicate to one row per series, resolving conflicts with the minimum of each code column."""
    return series.groupBy("series_id").agg(
        *(F.min(code_column).alias(code_column) for code_column in SERIES_CODES)
    )


def deduplicate_lookup(lookup_df: DataFrame) -> DataFrame:
    """Deduplicate a cleaned lookup to one row per code, keeping the description that sorts first."""
    code_column, text_column = lookup_df.columns
    return lookup_df.groupBy(code_column).agg(F.min(text_column).alias(text_column))


def with_label(
    series: DataFrame, lookup_dfs: Sequence[DataFrame], label_column: str
) -> DataFrame:
    """Add a label with one description from each cleaned lookup, in order, deduplicating lookups to avoid fan-out."""
    enriched_df = join_lookups(
        series, {df.columns[0]: deduplicate_lookup(df) for df in lookup_dfs}
    )
    return enriched_df.select(
        *series.columns,
        label(*(df.columns[1] for df in lookup_dfs)).alias(label_column),
    )
