"""Sort-based exact deduplication using only DataFrame operations.

Normalized texts are range-partitioned in byte order using sampled boundaries. Each partition is sorted
externally so that duplicates are adjacent, and every text is compared in full with the previous one.
Equality is never decided by a hash.

A range boundary consists of a text's prefix, its digest and a hash of its id. The two tie-breakers let
a boundary fall between texts with a common prefix, or even within a duplicate group, which prevents
partition skew. Runs of duplicates that span a boundary are merged by their full content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.llm.corpus import text_or_empty
from quarterlake.session import materialize, get_shuffle_partitions

RANGE_BOUNDARY_BYTES = 48
SAMPLE_PER_RANGE = 48
# Matches any run of whitespace except a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def mark_exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts of any length are duplicates if they match after collapsing each whitespace run to one space; null counts as
    empty. Exactly one row per group is kept, even among identical rows: one with the smallest ``doc_id``, nulls last.
    Other columns are ignored, and empty input gives empty output. The result does not depend on ``ranges``, which
    defaults to the session's number of shuffle partitions.
    """
    runs = _sorted_runs(docs.select("doc_id", "text"), ranges).drop("row")
    return _merge_split_runs(materialize(runs)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with all columns unchanged. Texts are shuffled once."""
    first_rows = _sorted_runs(docs, ranges).where("leads")
    return _merge_split_runs(materialize(first_rows)).where("kept").select("row.*")


def _normalized_content() -> Column:
    return F.regexp_replace(
        text_or_empty("row.text"), IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")


def _with_sort_prefix(docs: DataFrame) -> DataFrame:
    """Return each ``row`` with its digest and ``stem``, the sort key prefix that it shares with its duplicates."""
    df = docs.select(F.struct("*").alias("row")).withColumn(
        "content", _normalized_content()
    )
    df = df.withColumn("text_sha256", F.sha2("content", 256))
    sort_prefix = F.concat_ws(
        " ", F.hex(F.substring("content", 1, RANGE_BOUNDARY_BYTES)), "text_sha256"
    )
    return df.select("row", "text_sha256", sort_prefix.alias("stem"))


def _salted_sort_key() -> Column:
    return F.concat("stem", F.hex(F.xxhash64("row.doc_id")))


def _sample_range_boundaries(docs: DataFrame, ranges: int) -> list[str]:
    """Return up to ``ranges - 1`` sorted boundaries, evenly spaced in a sample of ``SAMPLE_PER_RANGE`` rows per range."""
    fraction = min(1.0, SAMPLE_PER_RANGE * ranges / max(docs.count(), 1))
    keys = sorted(
        row[0]
        for row in _with_sort_prefix(docs.sample(fraction, seed=0))
        .select(_salted_sort_key())
        .collect()
    )
    return (
        sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)})
        if keys
        else []
    )


def _partition_by_range(docs: DataFrame, boundaries: list[str]) -> DataFrame:
    """Repartition rows by ``range``, setting ``cut`` where a boundary may split the row's duplicate group."""
    lower_bounds = F.split(F.lit(",".join(["", *boundaries])), ",")
    strides = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def bisect_step(low: Column, stride: Column) -> Column:
        return F.when(
            F.get(lower_bounds, low + stride) <= _salted_sort_key(), low + stride
        ).otherwise(low)

    on_lower, on_upper = (
        F.get(lower_bounds, F.col("range") + offset).startswith(F.col("stem"))
        for offset in (0, 1)
    )
    df = _with_sort_prefix(docs).withColumn(
        "range", F.aggregate(strides, F.lit(0), bisect_step)
    )
    return (
        df.withColumn("cut", on_lower | on_upper)
        .drop("stem")
        .repartitionById(len(boundaries) + 1, "range")
    )


def _sorted_runs(docs: DataFrame, ranges: int | None) -> DataFrame:
    """Assign each row to a run of adjacent duplicates. Only the first row of a ``cut`` run keeps its ``content``."""
    df = _partition_by_range(
        docs,
        _sample_range_boundaries(
            docs, ranges or get_shuffle_partitions(docs.sparkSession)
        ),
    )
    df = df.withColumns(
        {"content": _normalized_content(), "doc_id": F.col("row.doc_id").cast("bigint")}
    )

    sort_window = Window.partitionBy("range").orderBy(
        "content", F.asc_nulls_last("doc_id")
    )
    is_run_start = ~F.lag("content").over(sort_window).eqNullSafe(F.col("content"))
    df = df.withColumns(
        {"leads": is_run_start, "position": F.row_number().over(sort_window)}
    )
    df = df.withColumn(
        "content", F.when(F.col("leads") & F.col("cut"), F.col("content"))
    )
    df = df.withColumn(
        "run", F.count_if("leads").over(Window.partitionBy("range").orderBy("position"))
    )

    run_window = Window.partitionBy("range", "run")
    return df.withColumns(
        {
            "run_id": F.min("doc_id").over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    ).drop("position")


def _merge_split_runs(runs: DataFrame) -> DataFrame:
    """Merge runs that span range boundaries and add ``keep_id, group_size, kept``.

    A run can only be split at its range's two boundaries, so at most two rows per range are broadcast.
    """
    window = Window.partitionBy("content")
    group_stats = F.struct(
        F.min("run_id").over(window).alias("id"),
        F.sum("run_size").over(window).alias("size"),
    )
    split_runs = runs.where(F.isnotnull("content")).select(
        "range", "run", group_stats.alias("whole")
    )
    df = runs.drop("content").join(F.broadcast(split_runs), ["range", "run"], "left")
    df = df.withColumns(
        {
            "keep_id": F.coalesce("whole.id", "run_id"),
            "group_size": F.coalesce("whole.size", "run_size"),
        }
    )
    return df.withColumn(
        "kept", F.col("leads") & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
