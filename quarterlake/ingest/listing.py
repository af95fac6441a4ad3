"""Discover published files from the source's HTML directory listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.sources.http import OK

# The publisher's file name prefix and link format; the regex group captures the name after the prefix.
FILE_PREFIX = "pr."
LINK_PATTERN = r'HREF="[^"]*/pr\.([^"/]+)"'


def extract_links(
    pages: DataFrame,
    html_col: str = "html",
    pattern: str = LINK_PATTERN,
    prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Explode each page's HTML into one row per distinct linked ``file_name``, with its ``position`` in sort order.

    Names are deduplicated and sorted within each page's row to avoid a shuffle.
    """
    passthrough_cols = [name for name in pages.columns if name != html_col]
    suffixes = F.sort_array(
        F.array_distinct(F.regexp_extract_all(html_col, F.lit(pattern), 1))
    )
    links = pages.select(
        *passthrough_cols, F.posexplode(suffixes).alias("index", "suffix")
    )
    file_name = F.concat(F.lit(prefix), "suffix")
    return links.select(
        *passthrough_cols,
        file_name.alias("file_name"),
        (F.col("index") + 1).alias("position"),
    )


def listed_files(pages: DataFrame) -> DataFrame:
    """Return the files listed in each folder with their URLs, ignoring HTTP error pages."""
    links = extract_links(pages.where(F.col("http_status") == OK))
    return links.select(
        "folder_id",
        "file_name",
        F.concat("url", "file_name").alias("file_url"),
        "position",
    )


def preview(files: DataFrame, limit: int = 2) -> DataFrame:
    """Return the first ``limit`` listed files by name, using a per-partition top-N instead of a full sort."""
    sort_cols = ["file_name", "folder_id"]
    position = F.row_number().over(Window.orderBy(*sort_cols)).alias("position")
    return (
        files.orderBy(*sort_cols)
        .limit(limit)
        .select(position, "folder_id", "file_name")
        .orderBy("position")
    )
