"""Impact of revisions on observations and reports. ``changes`` is the cleaned change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.analytics.grid import pivot_by_period
from quarterlake.functions.calendar import QUARTERS, utc_midnight
from quarterlake.functions.numbers import round_for_comparison, sum_non_null
from quarterlake.operators.relational import quantile_boundaries
from quarterlake.operators.timeline import build_scd2_history
from quarterlake.plans.silver import OBSERVATION_KEY
from quarterlake.revisions.feeds import CHANGE_ORDER, is_delete


def split_by_receipt_time(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split changes into about ``num_batches`` batches of similar size, ordered by receipt time."""
    split_points = quantile_boundaries(
        changes, F.unix_micros("received_at"), num_batches
    )
    bounds = [
        None,
        *(F.timestamp_micros(F.lit(micros)) for micros in split_points),
        None,
    ]

    def get_batch(lower: Column | None, upper: Column | None) -> DataFrame:
        batch = (
            changes if lower is None else changes.where(F.col("received_at") > lower)
        )
        return batch if upper is None else batch.where(F.col("received_at") <= upper)

    return [get_batch(lower, upper) for lower, upper in pairwise(bounds)]


def build_vintages(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each observation, with a validity interval per version."""
    return build_scd2_history(
        facts, changes, OBSERVATION_KEY, CHANGE_ORDER, is_delete()
    )


def compute_best_years_by_scenario(
    grid: DataFrame, changes: DataFrame, scenarios: Sequence[Column]
) -> DataFrame:
    """Return ``series_id, best``, where ``best`` holds one ``(summed_value, year)`` struct per scenario.

    An element is null if the series has no quarterly rows in that scenario. ``grid`` is the snapshot's
    year grid with its presence columns. Each scenario is a predicate selecting the changes to apply.
    Scenarios are evaluated as separate columns, so the snapshot is scanned and shuffled only once.
    """
    scenario_periods = [
        (index, period) for index in range(len(scenarios)) for period in QUARTERS
    ]
    is_upsert = ~is_delete()
    state = F.struct(
        *CHANGE_ORDER,
        is_upsert.alias("present"),
        F.when(is_upsert, F.col("value")).alias("value"),
    )
    latest_changes = (
        changes.where(F.col("period").isin(*QUARTERS))
        .groupBy("series_id", "year")
        .agg(
            *(
                F.max(F.when(scenarios[i] & (F.col("period") == p), state)).alias(
                    f"last_{i}_{p}"
                )
                for i, p in scenario_periods
            )
        )
    )

    def resolve_field(index: int, period: str, field: str, original: Column) -> Column:
        latest_change = F.col(f"last_{index}_{period}")
        return F.when(latest_change.isNull(), original).otherwise(latest_change[field])

    revised_grid = grid.join(latest_changes, ["series_id", "year"], "full").select(
        "series_id",
        "year",
        *(
            resolve_field(i, p, "value", F.col(p)).alias(f"value_{i}_{p}")
            for i, p in scenario_periods
        ),
        *(
            resolve_field(i, p, "present", F.col(f"has_{p}")).alias(f"present_{i}_{p}")
            for i, p in scenario_periods
        ),
    )

    def agg_best_year(index: int) -> Column:
        has_rows = F.greatest(*(f"present_{index}_{period}" for period in QUARTERS))
        total = round_for_comparison(
            sum_non_null([f"value_{index}_{period}" for period in QUARTERS])
        )
        return F.max(F.when(has_rows, F.struct(total.alias("summed_value"), "year")))

    return revised_grid.groupBy("series_id").agg(
        F.array(*map(agg_best_year, range(len(scenarios)))).alias("best")
    )


def compute_best_years_as_of(
    observations: DataFrame, changes: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute each series' best year using only changes received before the start (UTC) of each date."""
    scenarios = [
        F.col("received_at") < utc_midnight(report_date) for report_date in dates
    ]
    best_years = compute_best_years_by_scenario(
        pivot_by_period(observations, presence=True), changes, scenarios
    )
    best_by_date = F.explode(F.map_from_arrays(F.lit(list(dates)), "best")).alias(
        "report_date", "best"
    )
    reports = best_years.select("series_id", best_by_date).where(F.isnotnull("best"))
    return reports.select("report_date", "series_id", "best.year", "best.summed_value")


def compute_best_year_impact(observations: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the series whose best year or its sum differs between the snapshot and the fully revised state."""
    old, new = F.col("best")[0], F.col("best")[1]
    impact = (
        F.when(old.isNull(), "appeared")
        .when(new.isNull(), "vanished")
        .when(old.year != new.year, "year_moved")
        .otherwise("sum_changed")
    )
    best_years = compute_best_years_by_scenario(
        pivot_by_period(observations, presence=True),
        changes,
        [F.lit(False), F.lit(True)],
    )
    return best_years.where(~old.eqNullSafe(new)).select(
        "series_id",
        old.year.alias("old_year"),
        new.year.alias("new_year"),
        old.summed_value.alias("old_sum"),
        new.summed_value.alias("new_sum"),
        impact.alias("impact"),
    )


def revision_summary(observations: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute per-series revision statistics from the first and latest values of each republished key."""
    snapshot_values = observations.groupBy(*OBSERVATION_KEY).agg(
        F.max("value").alias("value")
    )
    sort_key = F.struct(*CHANGE_ORDER)
    republished = (
        changes.where(~is_delete() & F.isnotnull("value"))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.min_by("value", sort_key).alias("first_change"),
            F.max_by("value", sort_key).alias("last"),
            F.count("*").alias("changes"),
        )
        .join(snapshot_values, OBSERVATION_KEY, "left")
        .where(F.isnotnull("value") | (F.col("changes") > 1))
    )
    first_value = F.coalesce("value", "first_change")
    last_value = F.col("last")
    return republished.groupBy("series_id").agg(
        F.count("*").alias("republished_keys"),
        F.avg(last_value - first_value).alias("mean_revision"),
        F.avg(F.abs(last_value - first_value)).alias("mean_abs_revision"),
        F.max(F.abs(last_value - first_value)).alias("max_abs_revision"),
        F.count_if(F.signum(first_value) * F.signum(last_value) < 0).alias(
            "sign_flips"
        ),
    )
