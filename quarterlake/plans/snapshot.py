"""Read and write a published snapshot, either as input tables or as a folder of files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterlake.ingest.population import land_responses, read_raw_population
from quarterlake.plans import bronze, gold, silver
from quarterlake.session import run_concurrently
from quarterlake.sources import tsv
from quarterlake.sources.inputs import InputReader

POPULATION_FOLDER = "population"


class Snapshot(InputReader):
    """Input reader that also exposes the cleaned tables, which are computed on read and not persisted."""

    def observations(self) -> DataFrame:
        """Return typed observations with a valid key, including duplicates."""
        return silver.clean_observations.valid(self["raw_observations"])

    def facts(self) -> DataFrame:
        """Return observations deduplicated by series, year and period."""
        return silver.clean_observations(self["raw_observations"])

    def series(self) -> DataFrame:
        """Return the trimmed series rows, including duplicates."""
        return silver.clean_series(self["raw_series"])

    def series_codes(self) -> DataFrame:
        """Return one row of codes per series."""
        return gold.series_codes(self.series())

    def lookup(self, list_name: str) -> DataFrame:
        """Return the trimmed code and text columns of a lookup table."""
        return silver.clean_lookup(
            bronze.delivered(self, bronze.LOOKUP_FILES[list_name].table), list_name
        )

    def population(self, nation: str | None = silver.DEFAULT_NATION) -> DataFrame:
        """Return one population value per year for ``nation``, or for every nation if it is None."""
        return silver.clean_population(
            bronze.delivered(self, bronze.POPULATION_TABLE), nation
        )

    def cleaned(self, table: str) -> DataFrame:
        """Compute the silver table with the given name."""
        cleaner = {cleaner.table: cleaner for cleaner in silver.build_cleaners()}[table]
        return cleaner(bronze.delivered(self, cleaner.source))


def write_snapshot(inputs: InputReader, root: str) -> None:
    """Write the input tables to a new folder using the publisher's file names and formats.

    Each file is written as a directory of part files, so no single task has to write a whole table.
    """
    writes = [
        partial(tsv.write_tsv, bronze.delivered(inputs, f.table), f"{root}/{f.name}")
        for f in bronze.ALL_FILES
    ]
    writes.append(
        partial(
            land_responses, inputs["population_docs"], f"{root}/{POPULATION_FOLDER}"
        )
    )
    run_concurrently(inputs.spark, writes)


def read_snapshot(
    spark: SparkSession, root: str, population_path: str | None = None
) -> dict[str, DataFrame]:
    """Read the ten bronze tables from a folder of the publisher's files.

    Raises if the data or series file has an unexpected header, since nothing useful can be built without it.
    """
    return {
        **{
            f.table: tsv.scan_tsv_schema(spark, f"{root}/{f.name}", f.columns)
            for f in bronze.DECLARED_FILES
        },
        **{
            f.table: tsv.scan_tsv_header(spark, f"{root}/{f.name}", f.columns)
            for f in bronze.LOOKUP_FILES.values()
        },
        bronze.POPULATION_TABLE: read_raw_population(
            spark, population_path or f"{root}/{POPULATION_FOLDER}"
        ),
    }
