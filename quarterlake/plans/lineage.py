"""Row-level lineage from the best-year results back to lines in the landed data files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.calendar import QUARTERS
from quarterlake.functions.numbers import round_for_comparison
from quarterlake.operators.joins import join_lookup
from quarterlake.plans.bronze import DATA_FILE
from quarterlake.plans.serving import select_best_years
from quarterlake.plans.silver import clean_observations
from quarterlake.session import materialize
from quarterlake.sources import tsv

SERIES_YEAR_KEYS = ["folder_id", "series_id", "year"]


def parse_numbered_lines(splits_df: DataFrame) -> DataFrame:
    """Parse the splits of data files with a valid header into raw observations with a ``line_no``.

    Line numbers count blank lines too. Lines are numbered within each split, so only the per-split
    line counts are shuffled to a single task, regardless of file size.
    """
    accepted_df = materialize(
        splits_df.where(tsv.has_header("header", DATA_FILE.columns))
    )
    preceding_window = (
        Window.partitionBy("folder_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = accepted_df.select(
        "folder_id",
        "start",
        F.sum("line_ends").over(preceding_window).alias("lines_before"),
    )
    with_offsets_df = join_lookup(
        accepted_df, materialize(offsets_df.dropna()), ["folder_id", "start"]
    ).fillna(0, ["lines_before"])

    # Each split starts with the previous line's terminator.
    lines_df = with_offsets_df.select(
        "*", F.posexplode(F.split("body", r"\r\n|\r|\n")).alias("index", "line")
    )
    line_no = F.col("header_line_no") + F.col("lines_before") + F.col("index")
    return tsv.split_fields(
        lines_df.select("folder_id", line_no.alias("line_no"), "line"),
        DATA_FILE.columns,
    )


def trace_best_year_lines(lines_df: DataFrame) -> DataFrame:
    """Return the valid quarterly lines for each series' best year, flagging those kept by deduplication.

    ``lines_df`` is the output of :func:`parse_numbered_lines`.
    """
    valid_df = clean_observations.valid(
        lines_df, "line_no", F.col("value").alias("raw_value")
    )
    quarterly_df = valid_df.where(F.col("period").isin(*QUARTERS))

    max_record = F.max(
        F.struct("value", "footnote_codes", -F.col("line_no"), "line_no")
    ).alias("kept")
    yearly_sums_df = (
        quarterly_df.groupBy(*SERIES_YEAR_KEYS, "period")
        .agg(max_record)
        .groupBy(*SERIES_YEAR_KEYS)
        .agg(
            round_for_comparison(F.sum("kept.value")).alias("summed_value"),
            F.collect_list("kept.line_no").alias("kept_lines"),
        )
    )
    lineage_df = join_lookup(
        quarterly_df,
        materialize(select_best_years(yearly_sums_df, SERIES_YEAR_KEYS[:2])),
        SERIES_YEAR_KEYS,
        "inner",
    )
    is_kept = F.array_contains("kept_lines", F.col("line_no")).alias("is_kept")
    return lineage_df.select(
        "folder_id",
        "line_no",
        "series_id",
        "year",
        "period",
        "raw_value",
        "value",
        is_kept,
        "summed_value",
    )
