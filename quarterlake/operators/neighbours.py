"""K-nearest-neighbour search over low-dimensional vectors, without comparing all pairs.

The space is split at quantiles, one axis at a time, until every cell holds a bounded number of points,
regardless of their distribution. Each query searches its own cell first, which bounds the distance to its
k-th neighbour, and then probes only the cells within that distance. Split points are stored in
DataFrames, so nothing that grows with the data is collected or forced into a broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.numbers import sum_columns
from quarterlake.operators.joins import join_lookup
from quarterlake.operators.relational import top_per_group
from quarterlake.operators.rows import as_matrix
from quarterlake.session import materialize

FAN_OUT = 4
CELL_SIZE = 2048
MAX_BROADCAST_CELLS = 1 << 16
QUERIES_PER_BLOCK = 256
_NEIGHBOUR_SCHEMA = pa.schema(
    {"id": pa.string(), "neighbour": pa.string(), "squared_distance": pa.float64()}
)


@dataclass(frozen=True)
class _PartitionLevel:
    """One level of the partition tree: the split axis and each cell's split points along it."""

    depth: int
    axis: int
    cuts: DataFrame

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``cuts`` for each row's ``cell``. The level has at most ``FAN_OUT ** depth`` cells."""
        if self.depth == 0:
            return df.withColumn("cuts", F.lit(self.cuts.first().cuts))
        can_broadcast = FAN_OUT**self.depth <= MAX_BROADCAST_CELLS
        return df.join(F.broadcast(self.cuts) if can_broadcast else self.cuts, "cell")


def find_nearest_neighbours(
    points_df: DataFrame,
    width: int,
    k: int,
    reach: float = 1.0,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``id, neighbour, squared_distance, place`` for each point's ``k`` nearest neighbours, excluding itself.

    ``points_df`` must have a unique string ``id`` and a ``vector`` of ``width`` numbers. The result is exact
    when ``reach`` is 1. Smaller values skip cells near the edge of the search radius, which avoids
    most probes at a small cost in recall. Reported distances are always exact.
    """
    # Keep at most k + 1 duplicates of a vector as candidates. Any excess duplicates get the first k as neighbours.
    candidates_df = materialize(top_per_group(points_df, ["vector"], ["id"], k + 1))
    duplicates_df = (
        candidates_df.groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.array_size("ids") > k)
    )
    duplicate_neighbours_df = duplicates_df.select(
        "vector",
        F.get("ids", k).alias("last_kept"),
        F.explode(F.slice("ids", 1, k)).alias("neighbour"),
    )
    excess_df = join_lookup(
        points_df, duplicate_neighbours_df, ["vector"], "inner"
    ).where(F.col("id") > F.col("last_kept"))
    neighbours_df = excess_df.select(
        "id", "neighbour", F.lit(0.0).alias("squared_distance")
    )

    indexed_df, levels = _partition_points(candidates_df, width, cell_size)
    same_cell_df = _search_cells(
        indexed_df.withColumn("bound", F.lit(math.inf)), indexed_df, width, k
    )
    if levels:
        same_cell_df = materialize(same_cell_df)
        kth_distance = F.when(F.count("*") >= k, F.max("squared_distance")).alias(
            "bound"
        )
        queries_df = indexed_df.join(
            same_cell_df.groupBy("id").agg(kth_distance), "id", "left"
        ).fillna(math.inf, "bound")
        neighbours_df = neighbours_df.unionByName(
            _search_cells(
                _find_candidate_cells(queries_df, levels, reach), indexed_df, width, k
            )
        )
    return top_per_group(
        neighbours_df.unionByName(same_cell_df),
        ["id"],
        ["squared_distance", "neighbour"],
        k,
        rank_as="place",
    )


def _partition_points(
    points_df: DataFrame, width: int, cell_size: int
) -> tuple[DataFrame, list[_PartitionLevel]]:
    """Return the points with their assigned ``cell`` and the tree levels, splitting the widest axis first."""
    points_per_cell, *spreads = points_df.agg(
        F.count("*"), *(F.stddev_pop(F.col("vector")[i]) for i in range(width))
    ).first()
    indexed_df = points_df.withColumn("cell", F.lit(0).cast("bigint"))
    levels = []
    while points_per_cell > cell_size:
        axis = int(np.argmax(spreads))
        coordinate = F.col("vector")[axis]
        quantiles = F.percentile_approx(
            coordinate, [i / FAN_OUT for i in range(1, FAN_OUT)], 500
        )
        levels.append(
            _PartitionLevel(
                len(levels),
                axis,
                materialize(indexed_df.groupBy("cell").agg(quantiles.alias("cuts"))),
            )
        )
        child = sum_columns(
            (coordinate > F.col("cuts")[i]).cast("int") for i in range(FAN_OUT - 1)
        )
        indexed_df = materialize(
            levels[-1]
            .attach(indexed_df)
            .withColumn("cell", F.col("cell") * FAN_OUT + child)
            .drop("cuts")
        )
        spreads[axis] /= FAN_OUT
        points_per_cell /= FAN_OUT
    return indexed_df, levels


def _find_candidate_cells(
    queries_df: DataFrame, levels: Sequence[_PartitionLevel], reach: float
) -> DataFrame:
    """Pair each query point with every cell, except its own, closer than ``reach`` times its search radius."""
    gap_cols = {level.axis: f"gap_{level.axis}" for level in levels}
    probes_df = queries_df.withColumns(
        {"home": F.col("cell"), "cell": F.lit(0).cast("bigint")}
    )
    probes_df = probes_df.withColumns(dict.fromkeys(gap_cols.values(), F.lit(0.0)))
    for level in levels:
        coordinate = F.col("vector")[level.axis]
        child = F.col("child")
        gap = F.greatest(
            gap_cols[level.axis],
            F.get("cuts", child - 1) - coordinate,
            coordinate - F.get("cuts", child),
        )
        probes_df = (
            level.attach(probes_df)
            .withColumn("child", F.explode(F.lit(list(range(FAN_OUT)))))
            .withColumns(
                {gap_cols[level.axis]: gap, "cell": F.col("cell") * FAN_OUT + child}
            )
            .where(
                sum_columns(F.col(name) * F.col(name) for name in gap_cols.values())
                < F.col("bound") * reach**2
            )
            .drop("cuts", "child")
        )
    return probes_df.where(F.col("cell") != F.col("home"))


def _search_cells(
    probes_df: DataFrame, indexed_df: DataFrame, width: int, k: int
) -> DataFrame:
    """Find up to ``k`` nearest neighbours within ``bound`` for each query and cell, excluding self-matches."""

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [_NEIGHBOUR_SCHEMA.empty_table()]
        if candidate_table.num_rows == 0:
            return results[0]
        candidates = as_matrix(candidate_table["vector"], width)
        # Shift the origin into the cell to preserve precision for tiny distances in dense clusters.
        origin = candidates[0]
        candidates = candidates - origin
        squared_norms = np.square(candidates).sum(axis=1)
        num_neighbours = min(k, len(candidates))
        for batch in query_table.to_batches(QUERIES_PER_BLOCK):
            queries = as_matrix(batch["vector"], width) - origin
            scores = squared_norms - 2 * queries @ candidates.T
            self_idx = (
                pc.index_in(batch["id"], candidate_table["id"]).fill_null(-1).to_numpy()
            )
            scores[self_idx >= 0, self_idx[self_idx >= 0]] = np.inf
            nearest_idx = np.argpartition(scores, num_neighbours - 1, axis=1)[
                :, :num_neighbours
            ]
            distances = np.square(queries[:, None] - candidates[nearest_idx]).sum(
                axis=2
            )
            query_idx, match_idx = np.nonzero(
                (distances <= batch["bound"].to_numpy()[:, None])
                & (nearest_idx != self_idx[:, None])
            )
            columns = [
                batch["id"].take(query_idx),
                candidate_table["id"].take(nearest_idx[query_idx, match_idx]),
                distances[query_idx, match_idx],
            ]
            results.append(pa.table(columns, schema=_NEIGHBOUR_SCHEMA))
        return pa.concat_tables(results)

    # Both sides share the same lineage; without new aliases Spark rejects their columns as ambiguous.
    queries_df = probes_df.select(
        *(F.col(name).alias(name) for name in ("cell", "id", "vector", "bound"))
    )
    cogrouped = queries_df.groupBy("cell").cogroup(indexed_df.groupBy("cell"))
    return cogrouped.applyInArrow(
        search_cell, "id string, neighbour string, squared_distance double"
    )
