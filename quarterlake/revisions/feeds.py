"""Change data capture (CDC) feeds for observation revisions and series notices.

Records can arrive late, out of order or duplicated. They are ordered by publication time, with the
ID as a tiebreaker. Operation ``D`` is a delete; any other upserts all fields, including nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.calendar import MICROS_PER_DAY, micros_between
from quarterlake.operators.expectations import expect_drop
from quarterlake.operators.relational import dedupe_by_key
from quarterlake.plans.silver import OBSERVATION_KEY, clean_observations, clean_series
from quarterlake.sources.merge_table import MergeTable
from quarterlake.sources.warehouse import Warehouse

CHANGE_ORDER = ["published_at", "change_id"]
NOTICE_ORDER = ["published_at", "notice_id"]
LATE_AFTER_MICROS = MICROS_PER_DAY
SPAN_YEARS, SPANS = 4, 16


def is_delete() -> Column:
    """Return whether a change or notice is a delete operation."""
    return F.col("op").eqNullSafe("D")


def is_late() -> Column:
    """Return whether a change was received more than 24 hours after it was published."""
    return micros_between("published_at", "received_at") > LATE_AFTER_MICROS


def cast_changes(raw_df: DataFrame) -> DataFrame:
    """Trim raw change records and cast them to the observation column types."""
    op = F.trim("op").alias("op")
    return raw_df.select(
        "change_id", op, *clean_observations.columns(), "published_at", "received_at"
    )


def get_valid_changes(raw_df: DataFrame) -> DataFrame:
    """Return typed changes with a valid key, including duplicates."""
    return expect_drop(cast_changes(raw_df), clean_observations.rules)


def build_change_log(raw_df: DataFrame) -> DataFrame:
    """Return deduplicated, typed changes with a valid key."""
    return get_valid_changes(raw_df).distinct()


def build_notice_log(raw_df: DataFrame) -> DataFrame:
    """Return deduplicated, trimmed notices that have a series ID."""
    notice_cols = [
        "notice_id",
        F.trim("op").alias("op"),
        F.trim("successor_id").alias("successor_id"),
        "published_at",
    ]
    return clean_series.valid(raw_df, *notice_cols).distinct()


def newest_per_observation(rows: DataFrame) -> DataFrame:
    """Return the latest published row per key. Any change supersedes a snapshot row, which has no publication time."""
    return dedupe_by_key(rows, OBSERVATION_KEY, CHANGE_ORDER)


def get_observation_table(warehouse: Warehouse, table_name: str) -> MergeTable:
    """Return the merge table of latest observations, partitioned by year range because most revisions are recent."""
    partition_by = f"{warehouse.by_hash('series_id', least=1)} * {SPANS} + pmod(year DIV {SPAN_YEARS}, {SPANS})"
    return MergeTable(
        warehouse, table_name, OBSERVATION_KEY, newest_per_observation, partition_by
    )


def newest_per_series(rows: DataFrame) -> DataFrame:
    """Return the latest published row per series. Any notice supersedes a snapshot row."""
    return dedupe_by_key(rows, ["series_id"], NOTICE_ORDER)


def changes_to_states(changes_df: DataFrame) -> DataFrame:
    """Convert each change to the resulting state of its key.

    Deletes are kept as tombstones so that an older, late-arriving change cannot reinsert the key.
    """
    value_cols = [
        F.when(~is_delete(), F.col(name)).alias(name)
        for name in ("value", "footnote_codes")
    ]
    return changes_df.select(
        *OBSERVATION_KEY,
        *value_cols,
        is_delete().alias("is_deleted"),
        "change_id",
        "published_at",
    )


def facts_to_states(facts_df: DataFrame) -> DataFrame:
    """Convert snapshot facts to the output schema of :func:`changes_to_states`."""
    return facts_df.withColumns(
        {
            "is_deleted": F.lit(False),
            "change_id": F.lit(None).cast("bigint"),
            "published_at": F.lit(None).cast("timestamp_ltz"),
        }
    )
