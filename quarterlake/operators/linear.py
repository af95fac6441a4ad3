"""Distributed aggregation of large tables into small matrices: the sufficient statistics of linear models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.operators.rows import as_matrix


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the results.

    Each task computes a partial sum and a shuffle merges them, so the driver receives one
    array of the given ``shape`` regardless of table size.
    """

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(compute_partial_sum, "cell bigint, amount double")
    sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return result


def compute_gram_matrices(
    df: DataFrame,
    vector: Column,
    width: int,
    group: Column | None = None,
    groups: int = 1,
) -> np.ndarray:
    """Compute the Gram matrix (the sum of outer products of ``vector``) for each zero-indexed ``group``."""

    def sum_outer_products(batch: pa.RecordBatch) -> np.ndarray:
        vectors = as_matrix(batch["vector"], width)
        group_ids = batch["group"].to_numpy()
        return np.stack(
            [
                (matrix := vectors[group_ids == group_id]).T @ matrix
                for group_id in range(groups)
            ]
        )

    vectors_df = df.select(
        vector.alias("vector"), (F.lit(0) if group is None else group).alias("group")
    )
    return sum_over_batches(vectors_df, sum_outer_products, (groups, width, width))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two array columns."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def dot_product(array_col: str, weights: Iterable[float]) -> Column:
    """Return the dot product of an array column and constant weights, unrolled to allow Spark code generation."""
    return F.expr(
        " + ".join(
            f"{array_col}[{i}] * {weight:.17e}" for i, weight in enumerate(weights)
        )
    )
