"""Named data-quality rules.

A rule is a named SQL condition. A row passes if the condition is true; null counts as a failure.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]


def not_null_rules(*columns: str) -> dict[str, str]:
    """Build a not-null rule named ``valid_<column>`` for each column."""
    return {f"valid_{name.lower()}": f"`{name}` IS NOT NULL" for name in columns}


def violates(condition: str) -> Column:
    """Return a non-null boolean column that is true when a row fails the condition."""
    return ~F.expr(condition).eqNullSafe(True)


def combine_rules(rules: Rules) -> str:
    """Combine all rules into a single SQL condition with AND."""
    return " AND ".join(f"({condition})" for condition in rules.values()) or "true"


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row fails, or an empty string if it passes all."""
    return F.concat_ws(
        ",", *(F.when(violates(condition), name) for name, condition in rules.items())
    )


def expect_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Drop rows that fail any rule."""
    return df.where(combine_rules(rules))


def count_by_condition(conditions: Mapping[str, Column]) -> Column:
    """Build an aggregate that maps each name to the number of rows that meet its condition."""
    entries = [
        expr
        for name, condition in conditions.items()
        for expr in (F.lit(name), F.count_if(condition))
    ]
    return F.create_map(*entries).cast("map<string, bigint>")


def count_violations(rules: Rules) -> Column:
    """Build an aggregate that maps each rule to the number of rows that fail it."""
    return count_by_condition(
        {name: violates(condition) for name, condition in rules.items()}
    )


def expect_warn(df: DataFrame, rules: Rules) -> DataFrame:
    """Report ``rule, passed, failed`` for every rule in a single pass, without dropping any rows."""
    counts_df = df.agg(
        F.count("*").alias("tested"), count_violations(rules).alias("violations")
    )
    per_rule_df = counts_df.select(
        "tested", F.explode("violations").alias("rule", "failed")
    )
    return per_rule_df.select(
        "rule", (F.col("tested") - F.col("failed")).alias("passed"), "failed"
    )
