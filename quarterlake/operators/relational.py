"""Type casting, deduplication, ranking, unions and comparison of DataFrames."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.text import CONVERSIONS
from quarterlake.session import estimate_size_bytes

FOLDER = "folder_id"
# During a sort, rows can take a hundred times their Parquet size in memory.
STORED_BYTES_PER_TASK = 2 << 20
MAX_TASKS = 1 << 16
# For DataFrames that are not file-backed, Spark's size estimate is a placeholder in the exabytes.
UNKNOWN_BYTES = 1 << 50


def folder_scoped_columns(rows: DataFrame, *columns: str) -> list[str]:
    """Return ``columns``, with ``folder_id`` prepended if ``rows`` has it.

    A table with that column holds one independent dataset per source folder, so the
    folder is part of every key and is carried through every step.
    """
    return [FOLDER, *columns] if FOLDER in rows.columns else list(columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input size.

    By default Spark sizes partitions by compressed shuffle bytes, a poor predictor of sort memory, and never
    exceeds the session's shuffle partition count. That default still applies to small and unknown sizes.
    """
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(size_bytes // STORED_BYTES_PER_TASK, MAX_TASKS)
    if (
        size_bytes >= UNKNOWN_BYTES
        or num_partitions <= rows.sparkSession.sparkContext.defaultParallelism
    ):
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def trim_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces. Tabs and non-breaking spaces are treated as data and preserved."""
    return rows.withColumns({name: F.trim(name) for name in columns})


def cast_columns(
    rows: DataFrame, column_types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast string columns to ``int``, ``bigint`` or ``double``.

    Invalid values become null, or fail the job if ``strict``.
    """

    def cast_column(name: str, dtype: str) -> Column:
        value = CONVERSIONS[dtype](name)
        if not strict:
            return value
        cast_error = F.raise_error(
            F.concat(F.lit(f"{name} is not of type {dtype}: "), name)
        )
        return F.coalesce(value, F.when(F.isnotnull(name), cast_error))

    return rows.withColumns(
        {name: cast_column(name, dtype) for name, dtype in column_types.items()}
    )


def rank_rows(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within each group. Each group runs in a single task, so its size must be bounded."""
    return rows.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )


def top_per_group(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, optionally with their rank.

    Groups may be of any size: for ``k`` up to 1000, Spark limits every group to ``k`` rows in
    each task before the shuffle.
    """
    rank_col = rank_as or "_rank"
    return (
        rank_rows(rows, partition_by, order_by, rank_col)
        .where(F.col(rank_col) <= k)
        .drop("_rank")
    )


def dedupe_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    keep: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_by`` (the least with ``keep=F.min``); nulls sort first.

    The remaining columns break ties in schema order, so the result never depends on row
    order or partitioning. Using an aggregation reduces duplicates map-side, before the shuffle.
    """
    sort_cols = list(
        dict.fromkeys([*order_by, *(name for name in rows.columns if name not in keys)])
    )
    if not sort_cols:
        return rows.distinct()
    deduped_df = rows.groupBy(*keys).agg(keep(F.struct(*sort_cols)).alias("_survivor"))
    return deduped_df.select(*keys, "_survivor.*").select(*rows.columns)


def quantile_boundaries(rows: DataFrame, value: Column, num_buckets: int) -> list[int]:
    """Return ascending upper bounds for about ``num_buckets`` equal-sized buckets; the last bucket is unbounded."""
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    return (
        sorted(
            set(rows.agg(F.percentile_approx(value, probabilities)).first()[0] or [])
        )
        if probabilities
        else []
    )


def count_mismatched_rows(
    left: DataFrame, right: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return one row with the ``row_count`` of ``left`` and the number of ``mismatched_rows`` found on only one side.

    Duplicates are counted, comparison is null-safe, and doubles match within the relative ``tolerance``.
    Exact matches cancel out in one aggregation. Any remaining rows (usually none) are paired in
    sorted order among rows that match on all non-double columns.
    """
    double_cols = [name for name, dtype in left.dtypes if dtype == "double"]
    exact_cols = [name for name in left.columns if name not in double_cols]
    combined_df = left.withColumn("_side", F.lit(1)).unionByName(
        right.withColumn("_side", F.lit(-1))
    )
    count_diff_df = (
        combined_df.groupBy(*left.columns)
        .agg(F.sum("_side").alias("surplus"))
        .where("surplus != 0")
    )
    unmatched_df = count_diff_df.select(
        F.struct(F.lit(0), *exact_cols).alias("identity"),
        F.array(*double_cols).cast("array<double>").alias("numbers"),
        (F.col("surplus") > 0).alias("is_left"),
        F.explode(F.sequence(F.lit(1), F.abs("surplus"))),
    )

    def is_close(a: Column, b: Column) -> Column:
        within_tolerance = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(
            within_tolerance & (F.abs(a - b) < math.inf), F.lit(False)
        )

    pairs_df = (
        rank_rows(unmatched_df, ["identity", "is_left"], ["numbers"])
        .groupBy("identity", "rank")
        .agg(
            F.count("*").alias("members"),
            F.min("numbers").alias("low"),
            F.max("numbers").alias("high"),
        )
    )
    is_match = (F.col("members") == 2) & F.forall(
        F.zip_with("low", "high", is_close), lambda x: x
    )
    mismatch_count_df = pairs_df.where(~is_match).agg(
        F.coalesce(F.sum("members"), F.lit(0))
    )
    return left.agg(F.count("*").alias("row_count")).withColumn(
        "mismatched_rows", mismatch_count_df.scalar()
    )
