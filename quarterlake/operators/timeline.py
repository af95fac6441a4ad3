"""Skew-resistant window aggregates over each key's preceding and following events.

A standard window processes all events for a key in one task. This module first range-partitions
events by (key, order) into evenly sized slices. Windows run within each slice, and results for the
few keys that span a slice boundary are merged with one partial aggregate row per slice.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterlake.operators.key_filter import MAY_MATCH, flag_by_first_key
from quarterlake.operators.relational import union_all
from quarterlake.session import materialize

_SLICE_COLUMN = "_slice"


class TimelineAggregate(ABC):
    """An aggregate over a key's other events that can be merged from per-slice partial results."""

    looks_ahead = False

    def __init__(self, value: Column):
        self.value = value

    @abstractmethod
    def over(self, name: str, window: WindowSpec) -> Column:
        """Aggregate over a window of other events or other slices' partial aggregates, ordered nearest last."""

    @abstractmethod
    def summary(self, name: str, sort_key: Column) -> Column:
        """Return the partial aggregate for one slice."""

    @abstractmethod
    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        """Merge the within-slice and cross-slice results for a key."""


class PreviousValue(TimelineAggregate):
    """The last non-null value of an expression among the key's preceding events."""

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.last(name, ignorenulls=True).over(window)

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), sort_key))

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        return F.coalesce(within_slice, cross_slice)


class NextValue(PreviousValue):
    """The first non-null value of an expression among the key's following events."""

    looks_ahead = True

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.min_by(name, F.when(F.isnotnull(name), sort_key))


class MinBefore(TimelineAggregate):
    """The minimum value of an expression among the key's preceding events."""

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.min(name).over(window)

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.min(name)

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        return F.least(within_slice, cross_slice)


class CountBefore(TimelineAggregate):
    """The number of the key's preceding events that match a condition."""

    def __init__(self, condition: Column | bool = True):
        super().__init__(F.lit(condition).cast("int"))

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window)

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.sum(name)

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        return F.coalesce(within_slice, F.lit(0)) + F.coalesce(cross_slice, F.lit(0))


@dataclass(frozen=True)
class Timeline:
    """Events with non-null ``keys``, totally ordered within each key by ``order``, nulls first."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    keys_at_cuts: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_slices: int | None = None,
    ) -> Timeline:
        """Range-partition events into slices. By default, Spark picks the number of slices from the data size."""
        partitioned_df = df.repartitionByRange(
            *([num_slices] if num_slices else []), *keys, *order
        )
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        # Only the last key of a slice can extend into the next slice.
        last_keys_df = (
            sliced_df.groupBy(_SLICE_COLUMN)
            .agg(F.max(F.struct(*keys)).alias("key"))
            .select("key.*")
        )
        return cls(sliced_df, keys, order, last_keys_df)

    def where(self, condition: Column) -> Timeline:
        """Filter the timeline to events that match ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the events as a DataFrame, including any added aggregate columns."""
        return self.sliced.drop(_SLICE_COLUMN)

    def look(self, **aggs: TimelineAggregate) -> Timeline:
        """Add aggregate columns computed over each key's other events, excluding the current event."""
        events_df = self.sliced.withColumns(
            {name: agg.value for name, agg in aggs.items()}
        )

        def window_exprs(
            keys: Sequence[str], order: Sequence[str]
        ) -> dict[str, Column]:
            earlier = _preceding_window(keys, order)
            later = _preceding_window(keys, [F.desc(name) for name in order])
            return {
                name: agg.over(name, later if agg.looks_ahead else earlier)
                for name, agg in aggs.items()
            }

        # Both broadcasts contain at most two rows per slice, regardless of key cardinality.
        partials_df = (
            events_df.join(F.broadcast(self.keys_at_cuts), list(self.keys), "left_semi")
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *(
                    agg.summary(name, F.struct(*self.order)).alias(name)
                    for name, agg in aggs.items()
                )
            )
        )
        cross_slice_cols = (
            expr.alias(f"_{name}")
            for name, expr in window_exprs(self.keys, [_SLICE_COLUMN]).items()
        )
        cross_slice_df = F.broadcast(
            partials_df.select(*self.keys, _SLICE_COLUMN, *cross_slice_cols)
        )
        merged_cols = {
            name: aggs[name].combine(expr, F.col(f"_{name}"))
            for name, expr in window_exprs(
                [*self.keys, _SLICE_COLUMN], self.order
            ).items()
        }
        joined_df = events_df.join(cross_slice_df, [*self.keys, _SLICE_COLUMN], "left")
        return replace(
            self,
            sliced=joined_df.withColumns(merged_cols).drop(
                *(f"_{name}" for name in aggs)
            ),
        )


def _preceding_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def join_as_of(
    df: DataFrame, updates_df: DataFrame, keys: Sequence[str], time: str, tie_break: str
) -> DataFrame:
    """Add an ``as_of`` struct with the latest update for each row's key at or before its ``time``, or null if none.

    An update with a null time is treated as effective from the start.
    """
    payload = F.struct(
        *(name for name in updates_df.columns if name not in (*keys, time))
    )
    # Rows with the same key and time can be in any order; salt them with a hash so they can be split across slices.
    left_df = df.withColumns(
        {"_is_row": F.lit(True), "_spread": F.xxhash64(*df.columns)}
    )
    right_df = updates_df.withColumns(
        {"_is_row": F.lit(False), "_tie_break": F.col(tie_break), "as_of": payload}
    )
    events_df = union_all(
        [left_df, right_df.select(*keys, time, "_is_row", "_tie_break", "as_of")]
    )
    timeline = Timeline.of(events_df, keys, [time, "_is_row", "_tie_break", "_spread"])
    return (
        timeline.look(as_of=PreviousValue(F.col("as_of")))
        .rows()
        .where("_is_row")
        .select(*df.columns, "as_of")
    )


def build_scd2_history(
    initial_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and validity interval.

    ``initial_df`` has one row per key, and its non-key columns define the state. Each event replaces the
    full state, or deletes the key if ``is_delete`` is true. No-op events, such as duplicates, are ignored.
    The first column in ``order`` must be the event time. The result adds ``version``, ``valid_from``
    (null for an initial state) and ``valid_to`` (null for a current state). ``initial_df`` is read once,
    and avoids a full shuffle if it is partitioned by the first key.
    """
    keys, time = list(keys), order[0]
    state_columns = [name for name in initial_df.columns if name not in keys]
    state = F.struct(*state_columns)

    # Most keys never change. Nearly all of those skip the sort, and false positives pass through it unchanged.
    flagged_df = materialize(flag_by_first_key(initial_df, events_df, keys))
    unchanged_df = flagged_df.where(~F.col(MAY_MATCH)).select(
        *keys, F.lit(1).alias("version"), *state_columns
    )
    states_df = union_all(
        [
            events_df.select(*keys, *order, F.when(~is_delete, state).alias("state")),
            flagged_df.where(MAY_MATCH).select(*keys, state.alias("state")),
        ]
    )

    has_state = F.isnotnull("state")
    intervals_df = (
        Timeline.of(states_df, keys, order)
        .look(before=PreviousValue(F.struct("state")))
        .where(~F.col("state").eqNullSafe(F.col("before.state")))
        .look(earlier_versions=CountBefore(has_state), valid_to=NextValue(F.col(time)))
        .rows()
    )
    version = (F.col("earlier_versions") + 1).cast("int").alias("version")
    scd_df = intervals_df.where(has_state).select(
        *keys, version, "state.*", F.col(time).alias("valid_from"), "valid_to"
    )
    return union_all([scd_df, unchanged_df])
