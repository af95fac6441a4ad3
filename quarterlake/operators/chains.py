"""Traversal of graphs in which every node has at most one outgoing edge.

Both operators use pointer jumping: each join doubles the distance covered, so a path of n edges takes about
log2(n) iterations. Both terminate on cycles. Each iteration is materialized to keep the query plan from growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.operators.joins import join_lookup
from quarterlake.session import materialize


def resolve_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node by following ``target``, which is null at the end of a chain.

    Returns ``node``, ``last`` (the first id with no outgoing edge), ``hops`` and ``last_is_node`` (whether
    that id has its own row). The last three are null for nodes in a cycle or leading into one.
    """
    is_terminal = F.isnull("target")
    paths_df = edges_df.select(
        "node",
        F.coalesce("target", "node").alias("last"),
        F.when(is_terminal, 0).otherwise(1).cast("bigint").alias("hops"),
        F.when(is_terminal, True).alias("last_is_node"),
    )
    paths_df = materialize(paths_df)
    while True:
        is_unresolved = F.isnull("last_is_node")
        successors_df = paths_df.select(
            F.col("node").alias("last"),
            F.struct("last", "hops", "last_is_node").alias("onward"),
        )
        extended_df = join_lookup(
            paths_df.where(is_unresolved), successors_df, ["last"]
        ).select(
            "node",
            F.coalesce("onward.last", "last").alias("last"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.when(F.isnull("onward"), False)
            .otherwise(F.col("onward.last_is_node"))
            .alias("last_is_node"),
        )
        resolved_df = paths_df.where(~is_unresolved).withColumn(
            "progressed", F.lit(False)
        )
        paths_df, progressed = _materialise_iteration(
            resolved_df.unionByName(
                extended_df.withColumn("progressed", ~is_unresolved)
            )
        )
        # Each iteration resolves the remaining node nearest a terminal, so no progress means only cycles are left.
        if not progressed:
            return paths_df.withColumns(
                {name: F.when(~is_unresolved, F.col(name)) for name in ("last", "hops")}
            )


def find_ancestors(edges_df: DataFrame) -> DataFrame:
    """Return distinct ``node, ancestor`` pairs for each node itself and every node reachable through ``target``.

    A target with no row of its own is not an ancestor. A node's ancestors are stored in a single row,
    which suits hierarchies that are shallow relative to their size.
    """
    paths_df = materialize(
        edges_df.select("node", F.array("node").alias("reached"), "target")
    )
    while True:
        successors_df = paths_df.select(
            F.col("node").alias("target"), F.struct("reached", "target").alias("onward")
        )
        ancestors = F.coalesce(F.array_union("reached", "onward.reached"), "reached")
        next_target = F.when(
            ~F.array_contains(ancestors, F.col("onward.target")), F.col("onward.target")
        )
        is_unresolved = F.isnotnull("target")
        extended_df = join_lookup(
            paths_df.where(is_unresolved), successors_df, ["target"]
        )
        extended_df = extended_df.select(
            "node", ancestors.alias("reached"), next_target.alias("target")
        )
        paths_df, progressed = _materialise_iteration(
            paths_df.where(~is_unresolved)
            .unionByName(extended_df)
            .withColumn("progressed", is_unresolved)
        )
        if not progressed:
            return paths_df.select("node", F.explode("reached").alias("ancestor"))


def _materialise_iteration(paths_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize an iteration and return its paths and whether any row has ``progressed`` set."""
    materialized_df = materialize(paths_df)
    return (
        materialized_df.drop("progressed"),
        not materialized_df.where("progressed").isEmpty(),
    )
