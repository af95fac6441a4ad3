"""Row-level quality checks for records that cleaning would drop, fail to cast or deduplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.text import CONVERSIONS
from quarterlake.operators.expectations import (
    Rules,
    combine_rules,
    expect_drop,
    failed_rules,
    violates,
)
from quarterlake.plans.silver import OBSERVATION_KEY, Cleaning, clean_observations


def split_by_rules(raw_df: DataFrame, cleaner: Cleaning) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid and invalid DataFrames using the cleaner's rules.

    Both keep their original values; the invalid rows also get a ``failed_rules`` column.
    """
    typed_df = cleaner.convert(raw_df, F.struct("*").alias("as_delivered"))
    valid_df = expect_drop(typed_df, cleaner.rules).select("as_delivered.*")
    invalid_df = typed_df.where(violates(combine_rules(cleaner.rules)))
    return valid_df, invalid_df.select(
        "as_delivered.*", failed_rules(cleaner.rules).alias("failed_rules")
    )


def count_rule_outcomes(
    raw_df: DataFrame, warn_rules: Rules, cleaner: Cleaning
) -> DataFrame:
    """Compute ``layer, action, rule, passed, failed`` for bronze ``warn_rules`` and the cleaner's rules in one scan."""

    def flag_violations(rules: Rules) -> Column:
        return F.array(*map(violates, rules.values()))

    flagged_df = raw_df.select(
        flag_violations(warn_rules).alias("_warn"),
        (~violates(cleaner.selection)).alias("_selected"),
        *cleaner.columns(),
    ).withColumn("_drop", flag_violations(cleaner.rules))
    layers = [
        ("bronze", "warn", warn_rules, F.lit(True)),
        ("silver", "drop", cleaner.rules, F.col("_selected")),
    ]
    metrics = []
    for layer, action, rules, in_scope in layers:
        for index, rule in enumerate(rules):
            is_violation = F.col(f"_{action}")[index]
            counts = F.count_if(in_scope & ~is_violation), F.count_if(
                in_scope & is_violation
            )
            metrics.append(F.struct(*map(F.lit, (layer, action, rule)), *counts))
    return flagged_df.agg(F.inline(F.array(*metrics))).toDF(
        "layer", "action", "rule", "passed", "failed"
    )


def find_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Find the raw year and value strings that fail to cast, with affected row and series counts."""
    failure_structs = [
        F.when(
            field.failed(),
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.trim(field.raw()).alias("bad_text"),
            ),
        )
        for field in clean_observations.fields
        if field.kind in CONVERSIONS
    ]
    failures = raw_df.select(
        F.trim("series_id").alias("series_id"), F.inline(F.array(*failure_structs))
    )
    return (
        failures.dropna(subset="column_name")
        .groupBy("column_name", "bad_text")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("series_id").alias("series_count"),
        )
    )


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Find duplicate keys, with the number of distinct variants and the value range for each."""
    variants = observations.groupBy(*OBSERVATION_KEY, "value", "footnote_codes").count()
    key_stats = variants.groupBy(*OBSERVATION_KEY).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return key_stats.where(F.col("copies") > 1).withColumn(
        "value_conflict", ~F.equal_null("min_value", "max_value")
    )


def find_population_conflicts(records: DataFrame) -> DataFrame:
    """Find nations and years whose valid records conflict, with the minimum and the retained (maximum) population."""
    population_stats = records.groupBy("nation", "year").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("population").alias("figure_count"),
        F.min("population").alias("least_population"),
        F.max("population").alias("kept_population"),
    )
    return population_stats.where(F.col("figure_count") > 1)
