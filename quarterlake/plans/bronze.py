"""Bronze layer: raw source text with no trimming, casting or filtering."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.ingest.landing import LandingArea
from quarterlake.ingest.manifest import FILE_KEY
from quarterlake.ingest.population import flatten_population_records
from quarterlake.operators.expectations import not_null_rules
from quarterlake.session import materialize
from quarterlake.sources import tsv
from quarterlake.sources.inputs import OBSERVATION_COLUMNS, SERIES_COLUMNS, InputReader


@dataclass(frozen=True)
class SourceFile:
    """A source file's name, bronze table and columns (the code and text columns for a lookup)."""

    name: str
    table: str
    columns: Sequence[str]


def _lookup_source_file(list_name: str, text: str = "text") -> SourceFile:
    return SourceFile(
        f"pr.{list_name}",
        f"bronze_pr_{list_name}",
        (f"{list_name}_code", f"{list_name}_{text}"),
    )


# Source files. The data and series files have a declared schema; lookup columns are resolved from the header.
DATA_FILE = SourceFile("pr.data.1.AllData", "bronze_pr_data", OBSERVATION_COLUMNS)
SERIES_FILE = SourceFile("pr.series", "bronze_pr_series", SERIES_COLUMNS)
DECLARED_FILES = (DATA_FILE, SERIES_FILE)
LOOKUP_FILES = {
    "measure": _lookup_source_file("measure"),
    "sector": _lookup_source_file("sector", text="name"),
    "class": _lookup_source_file("class"),
    "duration": _lookup_source_file("duration"),
    "seasonal": _lookup_source_file("seasonal"),
    "period": _lookup_source_file("period"),
    "footnote": _lookup_source_file("footnote"),
}
ALL_FILES = (*DECLARED_FILES, *LOOKUP_FILES.values())
POPULATION_TABLE = "bronze_population"

# Warn-only data quality rules: violations are counted, but no rows are dropped.
WARNINGS = {
    DATA_FILE.table: not_null_rules("series_id", "year", "period"),
    SERIES_FILE.table: not_null_rules("series_id"),
    POPULATION_TABLE: not_null_rules("Year", "Population"),
}

OTHER_COLUMNS = "_other_columns"


def get_file_names(files: Iterable[SourceFile]) -> list[str]:
    """Return the published names of the given source files."""
    return [file.name for file in files]


def delivered(inputs: InputReader, table: str) -> DataFrame:
    """Read a bronze table's rows from the input tables instead of landed files."""
    if table == POPULATION_TABLE:
        return flatten_population_records(inputs["population_docs"])
    list_name = table.removeprefix("bronze_pr_")
    dedicated_tables = {
        "data": "raw_observations",
        "series": "raw_series",
        "measure": "raw_measures",
        "sector": "raw_sectors",
        "seasonal": "raw_seasonals",
    }
    if list_name in dedicated_tables:
        return inputs[dedicated_tables[list_name]]
    codes_df = inputs["raw_codes"].where(F.col("list_name") == list_name)
    return codes_df.select("code", "code_text").toDF(*LOOKUP_FILES[list_name].columns)


def read_rows(
    landing: LandingArea, landed_df: DataFrame, file: SourceFile
) -> DataFrame:
    """Read the data or series files in ``landed_df`` as a bronze table, skipping files with an invalid header."""
    chunks_df = landing.pieces(landed_df.where(F.col("file_name") == file.name))
    valid_df = chunks_df.where(tsv.has_header("header", file.columns)).select(
        "folder_id", "body"
    )
    return tsv.split_fields(tsv.explode_lines(valid_df), file.columns)


def find_rejected_files(
    landing: LandingArea, landed_df: DataFrame, files: Sequence[SourceFile]
) -> DataFrame:
    """Return ``folder_id, file_name, header`` for files with an invalid header. Reads only the start of each file."""
    has_valid_header = F.lit(False)
    for file in files:
        has_valid_header |= (F.col("file_name") == file.name) & tsv.has_header(
            "header", file.columns
        )
    headers_df = landing.with_headers(
        landed_df.where(F.col("file_name").isin(get_file_names(files)))
    )
    return headers_df.where(~has_valid_header).select(*FILE_KEY, "header")


def read_lookups(
    landing: LandingArea,
    landed_df: DataFrame,
    files: Collection[SourceFile] = LOOKUP_FILES.values(),
) -> dict[str, DataFrame]:
    """Read the lookup files in ``landed_df`` as bronze tables, resolving columns from each file's header.

    Every table has the same structure regardless of file contents: folder ID, code, text, and any extra
    columns as an array of ``name, value`` structs.
    """
    df = materialize(
        landing.pieces(landed_df.where(F.col("file_name").isin(get_file_names(files))))
    )
    return {
        file.table: read_by_header(
            df.where(F.col("file_name") == file.name), file.columns
        )
        for file in files
    }


def read_by_header(chunks_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract ``columns`` from each line by header name, using the first occurrence of a duplicate name."""
    lines_df = tsv.explode_lines(
        chunks_df.select(
            "folder_id", tsv.parse_header_names("header").alias("names"), "body"
        )
    )
    fields = F.transform(
        F.split("line", tsv.SEPARATOR), lambda text: F.when(text != "", text)
    )
    lines_df = lines_df.withColumn("fields", fields)

    def get_field(name: str) -> Column:
        return F.get("fields", (F.array_position("names", name) - 1).cast("int")).alias(
            name
        )

    def is_extra(entry: Column, index: Column) -> Column:
        return ~entry["name"].isin(*columns) | (
            F.array_position("names", entry["name"]) <= index
        )

    entries = F.transform(
        "names",
        lambda name, i: F.struct(name.alias("name"), F.get("fields", i).alias("value")),
    )
    return lines_df.select(
        "folder_id",
        *map(get_field, columns),
        F.filter(entries, is_extra).alias(OTHER_COLUMNS),
    )
