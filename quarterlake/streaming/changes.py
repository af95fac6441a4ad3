"""Consumers of the observation change feed."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.analytics.grid import pivot_by_period, aggregate_yearly_totals
from quarterlake.functions.calendar import (
    MICROS_PER_MINUTE,
    QUARTERS,
    micros_between,
    utc_day,
)
from quarterlake.functions.numbers import round_for_comparison
from quarterlake.operators.joins import join_lookup
from quarterlake.operators.relational import dedupe_by_key
from quarterlake.plans.serving import select_best_years
from quarterlake.plans.silver import OBSERVATION_KEY, clean_observations
from quarterlake.quality.rows import split_by_rules
from quarterlake.revisions import feeds
from quarterlake.revisions.observations import compute_best_years_by_scenario
from quarterlake.session import run_concurrently, materialize
from quarterlake.sources.inputs import SCHEMAS
from quarterlake.sources.merge_table import INITIAL_BATCH, AppendTable, MergeTable
from quarterlake.sources.warehouse import Warehouse
from quarterlake.streaming.consumer import Consumer

RECEIPT_DAY_COLUMN = "receipt_day_number"


def append_new_changes(
    table: AppendTable, df: DataFrame, batch_df: DataFrame, batch_id: int
) -> None:
    """Append the rows of ``df``, derived from ``batch_df``, whose ``change_id`` is not yet in the table.

    Redelivered records are identical in every column, so only stored rows with the batch's receipt dates
    can match. Parquet statistics let the scan skip the rest of the table, regardless of its size.
    """
    if table.has_batch(batch_id):
        return
    receipt_day = F.unix_date(utc_day("received_at"))
    new_df = df.distinct().withColumn(RECEIPT_DAY_COLUMN, receipt_day)
    if table.exists():
        (receipt_days,) = batch_df.agg(F.collect_set(receipt_day)).first()
        existing_df = table.read().where(F.col(RECEIPT_DAY_COLUMN).isin(receipt_days))
        new_df = new_df.join(existing_df.select("change_id"), "change_id", "left_anti")
    table.append(new_df, batch_id)


class ChangeConsumer(Consumer):
    """Base class for consumers of observation changes."""

    schema = SCHEMAS["observation_changes"]


class DeduplicatingConsumer(ChangeConsumer):
    """Base class that deduplicates changes across batches, for consumers that count or append."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        received_table = AppendTable(self.warehouse, f"{self.name}_received")
        append_new_changes(received_table, batch_df, batch_df, batch_id)
        self.apply_new(
            received_table.batch(batch_id).drop(RECEIPT_DAY_COLUMN), batch_id
        )

    @abstractmethod
    def apply_new(self, raw_changes_df: DataFrame, batch_id: int) -> None:
        """Merge the changes that did not appear in any earlier batch."""


class ChangeLog(DeduplicatingConsumer):
    """Maintain a cleaned, typed and deduplicated change log. Changes with a missing key are quarantined."""

    name = "silver_change_log"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.log = AppendTable(warehouse, self.name)
        self.quarantine = AppendTable(warehouse, f"{self.name}_quarantine")

    def apply_new(self, raw_changes_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = split_by_rules(raw_changes_df, clean_observations)
        log_df = feeds.cast_changes(valid_df).withColumn("is_late", feeds.is_late())
        writes = [
            partial(self.log.append, log_df, batch_id),
            partial(self.quarantine.append, invalid_df, batch_id),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.log.read()


class FactUpsert(ChangeConsumer):
    """Upsert the latest state of each changed observation, including tombstones for deletes."""

    name = "silver_changed_observations"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.states = feeds.get_observation_table(warehouse, self.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.states.merge(
            feeds.changes_to_states(feeds.get_valid_changes(batch_df)), batch_id
        )

    def result(self) -> DataFrame:
        return self.states.read()


class SnapshotConsumer(ChangeConsumer):
    """Base class for consumers that join changes to a snapshot, which is written once and bucketed by ``key``."""

    def __init__(self, warehouse: Warehouse, snapshot_df: DataFrame, key: list[str]):
        super().__init__(warehouse)
        self._key = key
        self._snapshot = warehouse.ensure(f"{self.name}_snapshot", snapshot_df, key)
        self._buckets = warehouse.last_load(f"{self.name}_snapshot")["buckets"]

    def snapshot_for(self, changes_df: DataFrame) -> DataFrame:
        """Return the snapshot rows whose keys appear in ``changes_df``.

        The keys are repartitioned to match the buckets, which avoids shuffling the snapshot.
        """
        keys_df = (
            changes_df.select(*self._key)
            .distinct()
            .repartition(self._buckets, *self._key)
        )
        return self._snapshot.join(keys_df, self._key, "left_semi")


class BestYear(SnapshotConsumer):
    """Maintain the best year of each series, recomputing only the series affected by a batch.

    A downward revision can make any other year the best, so the snapshot is stored alongside the latest
    change for each revised quarter. The snapshot is pivoted by period and is never rewritten or shuffled.
    """

    name = "gold_current_best_year"

    def __init__(self, warehouse: Warehouse, observations: DataFrame):
        super().__init__(
            warehouse, pivot_by_period(observations, presence=True), ["series_id"]
        )
        self.revisions = MergeTable(
            warehouse,
            f"{self.name}_revisions",
            OBSERVATION_KEY,
            feeds.newest_per_observation,
        )
        keep_latest = partial(dedupe_by_key, keys=["series_id"], order_by=["batch_id"])
        self.answers = MergeTable(warehouse, self.name, ["series_id"], keep_latest)
        self.answers.initialize(
            self._numbered(
                select_best_years(aggregate_yearly_totals(self._snapshot)),
                INITIAL_BATCH,
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = feeds.get_valid_changes(batch_df).where(
            F.col("period").isin(*QUARTERS)
        )
        self.revisions.merge(
            changes_df.select(*OBSERVATION_KEY, *feeds.CHANGE_ORDER, "op", "value"),
            batch_id,
        )
        affected_series_df = changes_df.select("series_id").distinct()
        revisions_df = self.revisions.touched_by(affected_series_df).join(
            affected_series_df, "series_id", "left_semi"
        )
        best_years_df = materialize(
            compute_best_years_by_scenario(
                self.snapshot_for(affected_series_df), revisions_df, [F.lit(True)]
            )
        )
        # A series with no remaining quarters gets a tombstone (null year) that supersedes its previous result.
        self.answers.merge(
            self._numbered(
                best_years_df.select("series_id", F.inline_outer("best")), batch_id
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.answers.read().where(F.isnotnull("year")).drop("batch_id")

    @staticmethod
    def _numbered(df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(
            "series_id",
            "year",
            "summed_value",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )


class DailyQuality(DeduplicatingConsumer):
    """Track the feed's volume, null counts and late arrivals per UTC publication date."""

    name = "audit_daily_feed_quality"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.metrics = MergeTable(
            warehouse,
            self.name,
            ["published_day"],
            self._add_up,
            "quarter(published_day)",
        )

    def apply_new(self, raw_changes_df: DataFrame, batch_id: int) -> None:
        metric_conditions = {
            "change_count": F.lit(True),
            "delete_count": feeds.is_delete(),
            **{f"null_{name}": F.isnull(name) for name in OBSERVATION_KEY},
            "null_value": F.isnull("value") & ~feeds.is_delete(),
            "late_count": feeds.is_late(),
        }
        indicator_cols = [
            condition.cast("bigint").alias(name)
            for name, condition in metric_conditions.items()
        ]
        published_day = utc_day("published_at").alias("published_day")
        self.metrics.merge(
            feeds.cast_changes(raw_changes_df).select(published_day, *indicator_cols),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.metrics.read()

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        day_col, *metric_cols = counts_df.columns
        return counts_df.groupBy(day_col).agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )


class ReleaseSessions(DeduplicatingConsumer):
    """Sessionize each series' changes into releases, with at most ``gap_minutes`` between consecutive changes."""

    name = "gold_releases"

    def __init__(self, warehouse: Warehouse, gap_minutes: int = 30):
        super().__init__(warehouse)
        merge_sessions = partial(
            join_releases, gap_micros=gap_minutes * MICROS_PER_MINUTE
        )
        self.releases = MergeTable(warehouse, self.name, ["series_id"], merge_sessions)

    def apply_new(self, raw_changes_df: DataFrame, batch_id: int) -> None:
        single_change_sessions_df = feeds.get_valid_changes(raw_changes_df).select(
            "series_id",
            F.col("published_at").alias("started_at"),
            F.col("published_at").alias("ended_at"),
            F.lit(1).alias("change_count"),
            feeds.is_delete().cast("int").alias("delete_count"),
            F.col("year").alias("earliest_year"),
        )
        self.releases.merge(single_change_sessions_df, batch_id)

    def result(self) -> DataFrame:
        return self.releases.read()


def join_releases(releases: DataFrame, gap_micros: int) -> DataFrame:
    """Merge the release sessions of a series that overlap or are at most ``gap_micros`` apart.

    Releases that start in the same tumbling window of length ``gap_micros`` always belong to the same
    session, so they are pre-aggregated. The window functions then process at most one row per time
    slot, even for a high-volume series.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("change_count").alias("change_count"),
        F.sum("delete_count").alias("delete_count"),
        F.min("earliest_year").alias("earliest_year"),
    ]
    slots_df = releases.groupBy(
        "series_id", F.floor(F.unix_micros("started_at") / gap_micros).alias("slot")
    ).agg(*agg_exprs)
    series_window = Window.partitionBy("series_id").orderBy("slot")
    previous_end = F.max("ended_at").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots_df.withColumn(
            "opens", micros_between(previous_end, "started_at") > gap_micros
        )
        .withColumn("release", F.count_if("opens").over(series_window))
        .groupBy("series_id", "release")
        .agg(*agg_exprs)
        .drop("release")
    )


class RevisionAlerts(SnapshotConsumer):
    """Emit an alert for each change that withdraws a snapshot value or differs from it by more than ``threshold``."""

    name = "gold_revision_alerts"

    def __init__(self, warehouse: Warehouse, facts: DataFrame, threshold: float = 2.0):
        snapshot_df = facts.dropna(subset="value").select(
            *OBSERVATION_KEY, F.col("value").alias("snapshot_value")
        )
        super().__init__(warehouse, snapshot_df, OBSERVATION_KEY)
        self.threshold = threshold
        self.alerts = AppendTable(warehouse, self.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_value = F.when(~feeds.is_delete(), F.col("value"))
        difference = round_for_comparison(new_value - F.col("snapshot_value"))
        alert_type = F.when(new_value.isNull(), "withdrawn").when(
            F.abs(difference) > self.threshold, "large_revision"
        )
        snapshot_df = materialize(self.snapshot_for(feeds.get_valid_changes(batch_df)))
        joined_df = join_lookup(
            feeds.build_change_log(batch_df), snapshot_df, OBSERVATION_KEY, "inner"
        )
        alerts_df = joined_df.where(alert_type.isNotNull()).select(
            "change_id",
            *OBSERVATION_KEY,
            alert_type.alias("alert"),
            "snapshot_value",
            new_value.alias("new_value"),
            difference.alias("difference"),
            "received_at",
        )
        append_new_changes(self.alerts, alerts_df, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("received_at", RECEIPT_DAY_COLUMN)
