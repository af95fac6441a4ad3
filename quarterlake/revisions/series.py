"""Series code changes, retirements and successors. ``notices`` is the cleaned notice log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.analytics.grid import readings
from quarterlake.operators.chains import resolve_terminal_nodes
from quarterlake.operators.relational import dedupe_by_key, union_all
from quarterlake.operators.timeline import join_as_of, build_scd2_history
from quarterlake.revisions.feeds import NOTICE_ORDER, is_delete, newest_per_series


def build_code_history(codes: DataFrame, notices: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each series' codes, with a validity interval per version."""
    history = build_scd2_history(
        codes, notices, ["series_id"], NOTICE_ORDER, is_delete()
    )
    return history.withColumn("is_current", F.isnull("valid_to"))


def with_codes_as_of(
    changes: DataFrame, codes: DataFrame, notices: DataFrame
) -> DataFrame:
    """Join each change to its series' status, sector and measure as of the change's publication time."""
    states = union_all([codes, notices]).select(
        "series_id",
        *NOTICE_ORDER,
        F.when(is_delete(), "retired").otherwise("active").alias("status"),
        *(
            F.when(~is_delete(), F.col(code)).alias(code)
            for code in ("sector_code", "measure_code")
        ),
    )
    change_events = changes.select("change_id", "series_id", "published_at")
    joined = join_as_of(
        change_events, states, ["series_id"], time="published_at", tie_break="notice_id"
    )
    return joined.select(*change_events.columns, "as_of.*").fillna("unknown", "status")


def successor_chains(notices: DataFrame) -> DataFrame:
    """Resolve each retired series to its final successor (``final_id``) and the number of ``hops`` to it.

    The status is ``continued``, ``ended`` if the final series is also retired, or ``loop`` for a cycle.
    """
    retired = newest_per_series(
        notices.select("series_id", *NOTICE_ORDER, "op", "successor_id")
    ).where(is_delete())
    terminal_nodes = resolve_terminal_nodes(
        retired.selectExpr("series_id AS node", "successor_id AS target")
    )
    status = (
        F.when(F.col("last_is_node"), "ended")
        .when(~F.col("last_is_node"), "continued")
        .otherwise("loop")
    )
    return terminal_nodes.select(
        "node", "last", F.col("hops").cast("int"), status
    ).toDF("series_id", "final_id", "hops", "status")


def spliced_histories(grid: DataFrame, chains: DataFrame) -> DataFrame:
    """Build one history per continuing series, filling gaps in its readings from its nearest predecessors."""
    predecessors = chains.where(F.col("status") == "continued").select(
        "series_id", "final_id", "hops"
    )
    successors = predecessors.selectExpr(
        "final_id AS series_id", "final_id", "0 AS hops"
    ).distinct()
    candidates = readings(grid).join(predecessors.unionByName(successors), "series_id")
    candidates = candidates.select(
        "final_id",
        "year",
        "period",
        "value",
        F.col("series_id").alias("source_id"),
        "hops",
    )
    return dedupe_by_key(
        candidates, ["final_id", "year", "period"], ["hops", "source_id"], keep=F.min
    )
