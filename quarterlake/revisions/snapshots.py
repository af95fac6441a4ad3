"""Derive change records by diffing two versions of a data file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.plans.bronze import DATA_FILE
from quarterlake.plans.silver import OBSERVATION_KEY, clean_observations
from quarterlake.sources import tsv


def diff_data_files(old_files: DataFrame, new_files: DataFrame) -> DataFrame:
    """Return the observations that differ between each folder's old and new data file.

    Both inputs have the columns ``folder_id, body``. A folder is skipped if its new file is missing or
    has an invalid header; an old file that is missing or has an invalid header is treated as empty.
    Unchanged files, usually the majority, are filtered out before parsing.
    """
    old_files = old_files.selectExpr("folder_id", "body AS old")
    new_files = new_files.selectExpr("folder_id", "body AS new")
    file_pairs = new_files.join(old_files, "folder_id", "left")
    changed = file_pairs.where(
        ~F.equal_null("old", "new")
        & tsv.has_header(tsv.extract_header_line("new"), DATA_FILE.columns)
    )
    files = changed.unpivot("folder_id", ["old", "new"], "edition", "body")
    files = files.where(
        tsv.has_header(tsv.extract_header_line("body"), DATA_FILE.columns)
    )
    observations = clean_observations.valid(
        tsv.parse_bodies(files, DATA_FILE.columns), "edition"
    )

    # Deduplicate both versions and align them by key in a single aggregation.
    payload = F.struct("value", "footnote_codes")
    paired = observations.groupBy("folder_id", *OBSERVATION_KEY).agg(
        *(
            F.max(F.when(F.col("edition") == edition, payload)).alias(edition)
            for edition in ("old", "new")
        )
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "deleted")
        .when(~F.equal_null("old.value", "new.value"), "revised")
        .otherwise("footnote")
    )
    return paired.where(~F.equal_null("old", "new")).select(
        "folder_id",
        *OBSERVATION_KEY,
        change_type.alias("change_type"),
        F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"),
        F.col("old.footnote_codes").alias("old_footnotes"),
        F.col("new.footnote_codes").alias("new_footnotes"),
    )
