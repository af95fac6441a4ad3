"""Tests for merging a batch into large partitions when its key set is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from quarterlake.operators import key_filter
from quarterlake.operators.relational import dedupe_by_key
from quarterlake.sources import merge_table
from quarterlake.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("words", "most_combined"), [(1 << 10, 1_000), (1, 10_610)])
def test_merge_copies_unmatched_rows_and_saturated_filter_drops_no_rows(
    unbroadcast, monkeypatch, words, most_combined
):
    monkeypatch.setattr(merge_table, "LARGE_PARTITION_BYTES", 1)
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_WORDS", words)
    dedupe_input_counts = []

    def count_and_dedupe(df):
        dedupe_input_counts.append(df.count())
        return dedupe_by_key(df, ["id"])

    table = merge_table.MergeTable(
        Warehouse.scratch(unbroadcast),
        "gold_versions",
        ["id"],
        count_and_dedupe,
        "id DIV 5000",
    )
    table.initialize(unbroadcast.range(15_000).withColumn("version", F.lit(0)))
    changed_keys = {*range(5_000, 15_250, 50)}
    batch_df = unbroadcast.range(5_000, 15_250, 50).selectExpr(
        "int(id) AS id", "1 AS version"
    )
    table.merge(batch_df.union(batch_df), 0)

    assert collect_sorted_rows(table.read()) == [
        (key, int(key in changed_keys))
        for key in sorted({*range(15_000), *changed_keys})
    ]
    assert sum(dedupe_input_counts) <= most_combined
