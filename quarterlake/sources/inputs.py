"""Input tables, each stored as a Parquet file or directory under a common data directory."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarterlake.functions.text import quoted

# The columns of the publisher's data file and series file, in file order.
OBSERVATION_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes")
SERIES_COLUMNS = (
    "series_id",
    "sector_code",
    "class_code",
    "measure_code",
    "duration_code",
    "seasonal",
    "base_year",
    "footnote_codes",
    "begin_year",
    "begin_period",
    "end_year",
    "end_period",
)


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which all ``columns`` are strings."""
    return ", ".join(f"{quoted(name)} string" for name in columns)


SCHEMAS = {
    "raw_observations": build_string_schema(OBSERVATION_COLUMNS),
    "raw_series": build_string_schema(SERIES_COLUMNS),
    "raw_measures": "measure_code string, measure_text string, sort_sequence string",
    "raw_sectors": "sector_code string, sector_name string, parent_code string",
    "raw_seasonals": "seasonal_code string, seasonal_text string",
    "raw_codes": "list_name string, code string, code_text string",
    "population_docs": "doc_id bigint, http_status int, body string",
    "listing_pages": "folder_id bigint, url string, http_status int, html string",
    "remote_files": "folder_id bigint, file_name string, last_modified string, http_status int, body string",
    "landed_files": "folder_id bigint, file_name string, body string",
    "observation_changes": (
        f"change_id bigint, op string, {build_string_schema(OBSERVATION_COLUMNS)}, "
        "published_at timestamp_ltz, received_at timestamp_ltz"
    ),
    "series_changes": (
        "notice_id bigint, op string, series_id string, sector_code string, class_code string, measure_code string, "
        "duration_code string, seasonal string, successor_id string, published_at timestamp_ltz"
    ),
}


@dataclass(frozen=True)
class InputReader:
    """Reads input tables with their declared schemas: ``InputReader(spark, data_dir)["raw_series"]``."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.data_dir}/{table}.parquet"
        )
