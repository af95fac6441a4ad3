"""Arithmetic helpers for numeric columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 6


def round_for_comparison(column: Column | str) -> Column:
    """Round ``column`` so that floating-point error does not affect ties or threshold checks."""
    return F.round(column, COMPARISON_DECIMALS)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum ``columns`` from left to right, returning null if any is null."""
    return reduce(operator.add, columns)


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return sum_columns(F.isnotnull(name).cast("int") for name in columns)


def sum_non_null(columns: Sequence[str]) -> Column:
    """Sum the non-null values across ``columns`` in each row, returning null if all are null."""
    return F.when(
        F.coalesce(*columns).isNotNull(),
        sum_columns(F.coalesce(name, F.lit(0)) for name in columns),
    )
