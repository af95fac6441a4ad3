"""Reports based on the lookup tables that the star schema does not use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.operators.joins import join_lookup
from quarterlake.plans.gold import deduplicate_lookup, with_label
from quarterlake.session import materialize


def build_full_labels(codes: DataFrame, lookups: Sequence[DataFrame]) -> DataFrame:
    """Build each series' label from all ``lookups`` and count the series that share it."""
    labels = materialize(
        with_label(codes, lookups, "full_label").select("series_id", "full_label")
    )
    # Aggregate and join back to avoid a skewed window: one label may cover a large share of the series.
    label_counts = labels.groupBy("full_label").agg(F.count("*").alias("shared_by"))
    return join_lookup(labels, label_counts, ["full_label"]).select(
        "series_id", "full_label", "shared_by"
    )


def footnote_usage(facts: DataFrame, footnotes: DataFrame) -> DataFrame:
    """Return the text, fact count, series count and share of the year's facts for each year and footnote code."""
    parsed_codes = F.transform(
        F.split(F.coalesce("footnote_codes", F.lit("")), ","), lambda code: F.trim(code)
    )
    # Add an empty sentinel code to every fact so the same aggregation also yields the total fact count per year.
    exploded = facts.select(
        "year",
        "series_id",
        F.explode(F.array_union(parsed_codes, F.lit([""]))).alias("footnote_code"),
    )
    is_footnote = F.col("footnote_code") != ""
    counts = exploded.groupBy("year", "footnote_code").agg(
        F.count("*").alias("fact_count"),
        F.count_distinct(F.when(is_footnote, F.col("series_id"))).alias("series_count"),
    )
    shares = counts.withColumn(
        "share",
        F.col("fact_count") / F.max("fact_count").over(Window.partitionBy("year")),
    )
    decoded = shares.where(is_footnote).join(
        deduplicate_lookup(footnotes), "footnote_code", "left"
    )
    return decoded.select(
        "year", "footnote_code", "footnote_text", "fact_count", "series_count", "share"
    )
