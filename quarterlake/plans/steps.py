"""Standalone jobs for each pipeline step from source files to serving views, for tracing a value's lineage.

Unlike the jobs that build the layers, these persist nothing unless the step itself is a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.functions.calendar import QUARTERS
from quarterlake.ingest import population
from quarterlake.ingest.landing import LandingArea
from quarterlake.operators import expectations, relational
from quarterlake.plans import bronze, gold, serving, silver
from quarterlake.plans.snapshot import Snapshot
from quarterlake.session import make_scratch_path
from quarterlake.sources import documents, tsv
from quarterlake.sources.inputs import InputReader
from quarterlake.sources.warehouse import Warehouse


def read_series_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series list as TSV and read it back, validating it against the declared schema."""
    path = make_scratch_path(spark, "series")
    tsv.write_tsv(InputReader(spark, data_dir)["raw_series"], path)
    return tsv.scan_tsv_schema(spark, path, bronze.SERIES_FILE.columns)


def read_data_file_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations as TSV and read them back, taking the column names from the header."""
    path = make_scratch_path(spark, "observations")
    tsv.write_tsv(InputReader(spark, data_dir)["raw_observations"], path)
    return tsv.scan_tsv_header(spark, path)


def read_population_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the population responses and return the page number and record count of each file's document."""
    responses = population.read_landed_responses(
        spark, _land_population(spark, data_dir)
    )
    parsed = documents.parse_document(
        "body", "page struct<number: string>, data array<string>"
    )
    pages = responses.select("file_name", parsed.alias("parsed"))
    return pages.selectExpr(
        "file_name",
        "parsed.page.number AS page_number",
        "array_size(parsed.data) AS record_count",
    )


def raw_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the population responses and flatten them into one row of strings per record."""
    return population.read_raw_population(
        spark, _land_population(spark, data_dir)
    ).drop(population.OTHER_MEMBERS)


def store_raw_population(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the population records to bronze with the API's original field names, including spaces."""
    records = bronze.delivered(InputReader(spark, data_dir), bronze.POPULATION_TABLE)
    return (warehouse or Warehouse.scratch(spark)).replace(
        bronze.POPULATION_TABLE, records
    )


def store_raw_observations(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the bronze observation table with the input rows."""
    raw_df = InputReader(spark, data_dir)["raw_observations"]
    return (warehouse or Warehouse.scratch(spark)).replace(
        bronze.DATA_FILE.table, raw_df
    )


def read_raw_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = bronze.SERIES_FILE.table,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Read a bronze table by its qualified name, creating it from the input data if it does not exist."""
    return (warehouse or Warehouse.scratch(spark)).ensure(
        table, bronze.delivered(InputReader(spark, data_dir), table)
    )


def publish_sector_view(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the series count per sector, showing how to add a metric as a view over the star schema."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.ensure(gold.DIMENSION, series_dimension(spark, data_dir))
    dimension = warehouse.register(gold.DIMENSION)
    query = f"SELECT sector_code, count(DISTINCT series_id) AS series_count FROM {dimension} GROUP BY sector_code"
    return warehouse.publish_view("vw_series_per_sector", query)


def raw_key_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw observations that pass and fail each key rule."""
    return expectations.expect_warn(
        InputReader(spark, data_dir)["raw_observations"],
        bronze.WARNINGS[bronze.DATA_FILE.table],
    )


def trimmed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the raw observations, leaving all columns as strings."""
    raw_df = InputReader(spark, data_dir)["raw_observations"]
    return relational.trim_columns(raw_df, raw_df.columns)


def cast_observations(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Cast the trimmed year and value to numeric types. Invalid values become null, or raise if ``strict``."""
    return relational.cast_columns(
        trimmed_observations(spark, data_dir),
        {"year": "int", "value": "double"},
        strict,
    )


def keyed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed observations that pass the key rules, before deduplication."""
    return expectations.expect_drop(
        cast_observations(spark, data_dir), silver.clean_observations.rules
    )


def deduplicated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated value for each series, year and period."""
    return relational.dedupe_by_key(
        keyed_observations(spark, data_dir).drop("footnote_codes"),
        silver.OBSERVATION_KEY,
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned observations."""
    return Snapshot(spark, data_dir).facts()


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned series list."""
    return Snapshot(spark, data_dir).series()


def clean_folder_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    list_name: str = "sector",
    landing: LandingArea | None = None,
) -> DataFrame:
    """Read the named lookup from every landing folder and trim its code and text columns."""
    lookup_file = bronze.LOOKUP_FILES[list_name]
    archived_files = InputReader(spark, data_dir)["landed_files"].where(
        F.col("file_name") == lookup_file.name
    )
    landing = landing or LandingArea.restore(archived_files)
    raw_df = bronze.read_lookups(
        landing, landing.files([lookup_file.name]), [lookup_file]
    )[lookup_file.table]
    return silver.clean_lookup(raw_df, list_name)


def clean_population(
    spark: SparkSession, data_dir: str, *, nation: str = silver.DEFAULT_NATION
) -> DataFrame:
    """Return the cleaned population data for one nation."""
    return Snapshot(spark, data_dir).population(nation)


def observation_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the observation fact table."""
    return gold.build(gold.FACT, Snapshot(spark, data_dir).cleaned)


def population_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the population reference table."""
    return gold.build(gold.POPULATION, Snapshot(spark, data_dir).cleaned)


def series_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series dimension table."""
    return gold.build(gold.DIMENSION, Snapshot(spark, data_dir).cleaned)


def series_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the six series file columns that the model uses, without trimming them."""
    fields = silver.clean_series.fields
    return InputReader(spark, data_dir)["raw_series"].select(
        *(field.raw().alias(field.name) for field in fields)
    )


def decoded_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series with its measure, sector and seasonal descriptions, which are null for unknown codes."""
    return series_dimension(spark, data_dir).select(
        "series_id", "measure_text", "sector_name", "seasonal_text"
    )


def series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series with its label."""
    return series_dimension(spark, data_dir).select("series_id", "series_label")


def labelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' codes and label, without the descriptions used to build the label."""
    return series_dimension(spark, data_dir).drop(
        "measure_text", "sector_name", "seasonal_text"
    )


def population_in_range(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = serving.FIRST_YEAR,
    last_year: int = serving.LAST_YEAR,
) -> DataFrame:
    """Filter the population reference to the inclusive year range used for the population statistics."""
    return population_reference(spark, data_dir).where(
        F.col("year").between(first_year, last_year)
    )


def mean_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean population over the reporting years using the DataFrame API."""
    return serving.population_stats(population_reference(spark, data_dir)).select(
        "mean_population"
    )


def population_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the population over the reporting years using the DataFrame API."""
    return serving.population_stats(population_reference(spark, data_dir)).select(
        "stddev_population"
    )


def quarterly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the facts to the four quarterly periods used in the best-year calculation."""
    return (
        Snapshot(spark, data_dir)
        .facts()
        .where(F.col("period").isin(*QUARTERS))
        .drop("footnote_codes")
    )


def yearly_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quarterly values by series and year."""
    return serving.sum_by_series_year(Snapshot(spark, data_dir).facts())


def ranked_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the yearly sums from best to worst within each series."""
    return relational.rank_rows(
        yearly_sums(spark, data_dir),
        ["series_id"],
        serving.best_year_ordering(),
        "year_rank",
    )


def winning_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked year for each series, without labels."""
    return serving.select_best_years(yearly_sums(spark, data_dir))


def labelled_best_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' best year and label using the DataFrame API."""
    return serving.series_best_year(
        Snapshot(spark, data_dir).facts(), series_dimension(spark, data_dir)
    )


def filter_facts_by_series_and_period(
    spark: SparkSession,
    data_dir: str,
    *,
    series_id: str = serving.HEADLINE_SERIES,
    period: str = serving.HEADLINE_PERIOD,
) -> DataFrame:
    """Return the facts that exactly match the given series and period."""
    return (
        observation_fact(spark, data_dir)
        .where(F.col("series_id") == series_id)
        .where(F.col("period") == period)
    )


def headline_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the headline series to the population reference using the DataFrame API."""
    return serving.series_with_population(
        Snapshot(spark, data_dir).facts(), population_reference(spark, data_dir)
    )


def answer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three serving views."""
    get_silver_table = Snapshot(spark, data_dir).cleaned
    return relational.union_all(
        serving_view.twin(
            *(gold.build(table, get_silver_table) for table in serving_view.tables)
        ).select(
            F.lit(serving_view.view).alias("view_name"), F.count("*").alias("row_count")
        )
        for serving_view in serving.SERVING_VIEWS
    )


def _land_population(spark: SparkSession, data_dir: str) -> str:
    folder = make_scratch_path(spark, "population")
    population.land_responses(InputReader(spark, data_dir)["population_docs"], folder)
    return folder
