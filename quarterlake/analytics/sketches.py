"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.analytics.grid import readings
from quarterlake.functions.calendar import utc_day
from quarterlake.functions.text import quoted

# 2 ** 14 HyperLogLog buckets: a standard error of 0.8% in 16 KB.
DISTINCT_PRECISION = 14
# Bounds the relative rank error of approximate quantiles at 1/1000.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def distinct_sketch(*columns: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch over ``columns``, ignoring rows where the first column is null."""
    # Hash first because the sketch accepts a single value and would skip empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(columns[0]), F.xxhash64(*columns)), DISTINCT_PRECISION
    )


def value_quantiles(grid: DataFrame, series_codes: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the readings for each measure and duration."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    aggregated = (
        readings(grid)
        .join(series_codes, "series_id", "left")
        .groupBy("measure_code", "duration_code")
        .agg(F.count("*").alias("reading_count"), estimates.alias("estimates"))
    )
    return aggregated.withColumns(
        {name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)}
    ).drop("estimates")


def summarize_monthly_changes(changes: DataFrame) -> DataFrame:
    """Count changes and sketch the affected series and keys for each UTC publication month."""
    return changes.groupBy(
        F.trunc(utc_day("published_at"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("change_count"),
        distinct_sketch("series_id").alias("series_sketch"),
        distinct_sketch("series_id", "year", "period").alias("key_sketch"),
    )


def estimate_distinct_changes(summaries: DataFrame) -> DataFrame:
    """Estimate distinct series and keys per month, and cumulative distinct series, from the monthly sketches."""
    # An unpartitioned window is safe here because the input has one row per month.
    cumulative_sketch = F.hll_union_agg("series_sketch").over(
        Window.orderBy("month_start")
    )
    return summaries.select(
        "month_start",
        "change_count",
        F.hll_sketch_estimate("series_sketch").alias("series_estimate"),
        F.hll_sketch_estimate("key_sketch").alias("key_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("series_to_date"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column in a single pass: null, blank and padded counts, max length and cardinality."""

    def build_profile(name: str) -> Column:
        column = F.col(quoted(name))
        is_blank = F.trim(column) == ""
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.count_if(is_blank).alias("blank_count"),
            F.count_if(
                ~is_blank & (column.startswith(" ") | column.endswith(" "))
            ).alias("padded_count"),
            F.max(F.length(column)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("distinct_estimate"),
        )

    return df.agg(F.array(*map(build_profile, df.columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find the trimmed values that make up at least ``support`` of a column's non-null values, in a single pass.

    Counts come from a frequent-items sketch, with a frequency error below a tenth of ``support``.
    The reporting threshold is 75% of ``support``, so every value that reaches ``support`` is
    returned and none below half of it is.
    """
    top_k = int(2 / support)
    max_items_tracked = int(40 / support)

    def build_summary(name: str) -> Column:
        sql = f"approx_top_k(trim({quoted(name)}), {top_k}, {max_items_tracked}) FILTER (WHERE {quoted(name)} IS NOT NULL)"
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted(name)).alias("value_count"),
            F.expr(sql).alias("top"),
        )

    summaries = df.agg(F.array(*map(build_summary, columns)).alias("summaries")).select(
        F.inline("summaries")
    )
    values = summaries.select(
        "column_name",
        F.inline("top").alias("key_value", "count_estimate"),
        "value_count",
    )
    return values.where(
        F.col("count_estimate") >= 0.75 * support * F.col("value_count")
    )
