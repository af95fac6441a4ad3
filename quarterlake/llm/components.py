"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014).

A link is an edge from a ``node`` to a smaller ``root``. Both steps redirect links to smaller roots while preserving
connectivity, until every component is a star centered on its minimum node. The links of a high-degree node are never
collected in one task: each task first reduces that node's links to smaller nodes to a single link, and its links from
larger nodes go through a join whose skewed partitions Spark splits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.batches import Batches
from quarterlake.session import materialize

LINKS_SCHEMA = "node bigint, root bigint"
MAX_LINKS_IN_MEMORY = 1 << 19


def build_star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce node pairs to the fewest equivalent links: one from each non-root node to its component's minimum."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for every linked non-root node, where ``root`` is the minimum node of its component."""
    # The links representing a component can differ between task attempts, so materialize them before any shuffle.
    links_df = materialize(links_df)
    while True:
        links_df = materialize(links_df.distinct().mapInArrow(_contract, LINKS_SCHEMA))
        if _is_star_forest(links_df):
            return links_df.distinct()
        links_df = _large_star(_small_star(links_df))


def _contract(batches: Batches) -> Batches:
    """Contract components locally within a bounded buffer of links to reduce the number of iterations."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= MAX_LINKS_IN_MEMORY:
            yield build_star_links(*buffer)
            buffer = buffer[:, :0]
    yield build_star_links(*buffer)


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    assignments_df = links_df.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    )
    return (
        assignments_df.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .where("torn")
        .count()
        == 0
    )


def _min_root_per_node(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its other roots to its minimum root."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return links_df.join(_min_root_per_node(links_df), "node").select(
        node.alias("node"), F.col("least").alias("root")
    )


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node to its root's minimum root. Spark only splits a skewed join if both sides are plain shuffles."""
    links_df = materialize(links_df)
    min_roots_df = materialize(
        _min_root_per_node(links_df).withColumnRenamed("node", "root")
    )
    return links_df.join(min_roots_df, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )
