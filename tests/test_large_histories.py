"""Tests for SCD Type 2 histories with many keys, few of which change."""

from pyspark.sql import functions as F

from quarterlake.operators.key_filter import flag_by_first_key
from quarterlake.operators.timeline import build_scd2_history
from tests.support import (
    in_order,
    get_plan_operators,
    get_physical_plan,
    collect_sorted_rows,
)

KEYS = ["series", "year"]


def initial_and_events(spark):
    """Return an initial snapshot and change events for three series of 400 years each.

    Every other year of the first series changes, saturating its word in the key filter.
    One year of the second series changes.
    """
    initial_df = spark.range(1200).selectExpr(
        "id DIV 400 AS series", "id % 400 AS year", "nullif(id % 3, 0) AS value"
    )
    return initial_df, spark.range(0, 401, 2).selectExpr(
        "id DIV 400 series", "id % 400 year", "9L value", "5 time"
    )


def test_unchanged_keys_get_one_version_without_full_key_anti_join(unbroadcast):
    history_df = build_scd2_history(
        *initial_and_events(unbroadcast), KEYS, ["time"], F.lit(False)
    )
    changed_keys = range(0, 401, 2)
    first_versions = [
        (
            *divmod(key, 400),
            1,
            key % 3 or None,
            None,
            5 if key in changed_keys else None,
        )
        for key in range(1200)
    ]
    assert "LeftAnti" not in get_physical_plan(history_df)
    assert collect_sorted_rows(history_df) == in_order(
        first_versions + [(*divmod(key, 400), 2, 9, 5, None) for key in changed_keys]
    )


def test_rows_partitioned_by_first_key_are_flagged_without_extra_shuffle(unbroadcast):
    initial_df, events_df = initial_and_events(unbroadcast)
    assert (
        get_plan_operators(
            flag_by_first_key(initial_df.repartition(5, "series"), events_df, KEYS)
        ).count("Exchange")
        == 2
    )
