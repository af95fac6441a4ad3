"""Test the generic operators against plain Python reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarterlake.operators import chains, expectations, relational
from quarterlake.operators.joins import (
    BROADCAST_BYTES_CONFIG_KEY,
    fits_broadcast,
    join_lookup,
    salted_join,
)
from quarterlake.operators.linear import compute_gram_matrices
from quarterlake.operators.neighbours import find_nearest_neighbours
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.operators.timeline import (
    CountBefore,
    MinBefore,
    NextValue,
    PreviousValue,
    Timeline,
    join_as_of,
)
from quarterlake.session import materialize
from tests.support import (
    in_order,
    get_plan_operators,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedupe_by_key_is_independent_of_partitioning(spark, partitions):
    rows = [
        ("a", 1.0, "z"),
        ("a", 2.0, None),
        ("a", 2.0, "b"),
        ("a", None, "zz"),
        (None, None, None),
        (None, 0.0, ""),
    ]
    df = create_literal_dataframe(
        spark, rows, "key string, value double, note string"
    ).repartition(partitions)
    assert collect_sorted_rows(relational.dedupe_by_key(df, ["key"])) == [
        (None, 0.0, ""),
        ("a", 2.0, "b"),
    ]
    assert collect_sorted_rows(relational.dedupe_by_key(df, ["key"], ["note"])) == [
        (None, 0.0, ""),
        ("a", None, "zz"),
    ]


def test_invalid_cast_returns_null_unless_strict(spark):
    df = create_literal_dataframe(
        spark, [("2013.0", "-"), (None, " 1.5")], "year string, value string"
    )
    types = {"year": "int", "value": "double"}
    assert collect_sorted_rows(relational.cast_columns(df, types)) == [
        (None, None),
        (None, 1.5),
    ]
    assert collect_sorted_rows(
        relational.cast_columns(df.where("year IS NULL"), types, strict=True)
    ) == [(None, 1.5)]
    with pytest.raises(PySparkException, match="year is not of type int: 2013.0"):
        relational.cast_columns(df, types, strict=True).collect()


def test_rule_evaluating_to_null_counts_as_failure(spark):
    df = create_literal_dataframe(spark, [(1,), (-1,), (None,)], "n int")
    rules = {**expectations.not_null_rules("n"), "positive": "n > 0"}
    assert collect_sorted_rows(expectations.expect_warn(df, rules)) == [
        ("positive", 1, 2),
        ("valid_n", 2, 1),
    ]
    assert collect_sorted_rows(expectations.expect_drop(df, rules)) == [(1,)]
    assert collect_sorted_rows(df.select(expectations.failed_rules(rules))) == [
        ("",),
        ("positive",),
        ("valid_n,positive",),
    ]


@pytest.mark.parametrize(
    ("right", "mismatched"),
    [
        ([("a", 1.0), ("a", 1.0), (None, None)], 0),
        ([("a", 1.0 + 1e-12), ("a", 1.0 - 1e-12), (None, None)], 0),
        ([("a", 1.0), (None, None)], 1),
        ([("a", 1.0), ("a", 1.001), (None, None)], 2),
        ([("a", 1.0), ("a", float("inf")), (None, None)], 2),
        ([("a", 1.0), ("b", 1.0), (None, 0.0)], 4),
        ([], 3),
    ],
)
def test_count_mismatched_rows_handles_duplicates_nulls_and_float_tolerance(
    spark, right, mismatched
):
    left = [("a", 1.0), ("a", 1.0), (None, None)]
    dfs = (
        create_literal_dataframe(spark, rows, "name string, value double")
        for rows in (left, right)
    )
    assert collect_sorted_rows(relational.count_mismatched_rows(*dfs)) == [
        (3, mismatched)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_broadcasts_within_threshold_and_salts_above_it(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = create_literal_dataframe(
        session,
        [(key, n) for n, key in enumerate([1] * 300 + [2, 3, None])],
        "key int, n int",
    )
    lookup_df = create_literal_dataframe(
        session,
        [(1, "one"), (1, "uno"), (2, "two"), (4, "four"), (None, "no")],
        "key int, t string",
    )
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))

    broadcast_df = join_lookup(df, lookup_df, ["key"], how)
    session.conf.set(BROADCAST_BYTES_CONFIG_KEY, "1")
    salted_df = join_lookup(df, lookup_df, ["key"], how)
    assert "Broadcast" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(
        salted_df
    ) and "_salt" in get_physical_plan(salted_df)
    assert (
        collect_sorted_rows(broadcast_df) == collect_sorted_rows(salted_df) == expected
    )


def test_salted_join_distributes_identical_rows_across_partitions(unbroadcast):
    unbroadcast.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = unbroadcast.range(0, 6400, 1, 64).selectExpr(
        "if(id % 4 = 0, id, 1) AS key"
    )
    lookup_df = unbroadcast.range(6400).selectExpr("int(id) AS key", "-id AS negative")
    joined_rows = (
        salted_join(skewed_df, lookup_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(joined_rows) == 6400 and all(
        row.negative == -row.key for row in joined_rows
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 6400 / 2


def test_chained_salted_joins_scan_input_once(unbroadcast):
    df = unbroadcast.range(60).selectExpr("id % 2 AS a", "id % 3 AS b", "id % 5 AS c")
    for key in "abc":
        df = salted_join(
            df,
            create_literal_dataframe(unbroadcast, [(0,)], f"{key} bigint"),
            [key],
            "left_semi",
        )
    assert get_plan_operators(df).count("Range") == 1
    assert collect_sorted_rows(df) == [(0, 0, 0)] * 2


def test_fits_broadcast_uses_uncompressed_size(spark):
    compressible_df = materialize(
        spark.range(100_000).withColumn("text", F.repeat(F.lit("long "), 100))
    )
    assert fits_broadcast(compressible_df.select("id")) and not fits_broadcast(
        compressible_df
    )


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_sliced_timeline_matches_full_window_results(spark, slices):
    rng = random.Random(slices)
    keys = rng.choices(["hot", "hot", "hot", "a", "b", "z"], k=400)
    events = [
        (key, time, rng.choice([*[None] * 15, rng.randrange(99)]))
        for time, key in enumerate(keys)
    ]
    timeline = Timeline.of(
        create_literal_dataframe(spark, events, "key string, time int, v int"),
        ["key"],
        ["time"],
        slices,
    )
    v = F.col("v")
    windowed = timeline.look(
        back=PreviousValue(v),
        ahead=NextValue(v),
        least=MinBefore(v),
        seen=CountBefore(v > 20),
    )

    def compute_expected_row(key, time, value):
        preceding = [v for k, t, v in events if k == key and t < time and v is not None]
        following = [v for k, t, v in events if k == key and t > time and v is not None]
        adjacent_values = (preceding or [None])[-1], (following or [None])[0]
        return (
            key,
            time,
            value,
            *adjacent_values,
            min(preceding, default=None),
            sum(v > 20 for v in preceding),
        )

    assert collect_sorted_rows(windowed.rows()) == in_order(
        itertools.starmap(compute_expected_row, events)
    )
    max_window_size = (
        timeline.sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_window_size <= 2 * len(events) / slices


def test_as_of_join_matches_latest_update_at_or_before_row_time(spark):
    df = create_literal_dataframe(
        spark,
        [("a", 1), ("a", 5), ("a", 6), ("b", 1), ("c", 1)],
        "key string, time int",
    )
    updates = [("a", None, 0), ("a", 5, 2), ("a", 5, 1), ("a", 7, 3), ("b", 2, 4)]
    joined_df = join_as_of(
        df,
        create_literal_dataframe(spark, updates, "key string, time int, id int"),
        ["key"],
        "time",
        "id",
    )
    expected = [("a", 1, 0), ("a", 5, 2), ("a", 6, 2), ("b", 1, None), ("c", 1, None)]
    assert collect_sorted_rows(joined_df.select("key", "time", "as_of.id")) == expected


@pytest.fixture(scope="module")
def links():
    """Return a graph with a long chain and random edges covering terminal nodes, unknown targets, merges and cycles."""
    rng = random.Random(3)
    random_links = {
        node: rng.choice([None, 999, node, *rng.choices(range(120), k=20)])
        for node in range(120)
    }
    return (
        random_links
        | {node: node + 1 for node in range(200, 270)}
        | {300: 301, 301: 302, 302: 303, 303: 300}
    )


def follow_links(links, node):
    path = [node]
    while links.get(path[-1]) is not None and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


def test_chains_resolve_to_terminal_node_and_cycles_to_null(spark, links):
    def compute_expected_row(node):
        *hops, last_node = follow_links(links, node)
        return (
            (node, last_node, len(hops), last_node in links)
            if links.get(last_node) is None
            else (node, None, None, None)
        )

    terminal_nodes_df = chains.resolve_terminal_nodes(
        create_literal_dataframe(spark, links.items(), "node int, target int")
    )
    assert collect_sorted_rows(terminal_nodes_df) == in_order(
        map(compute_expected_row, links)
    )


def test_find_ancestors_returns_each_ancestor_once(spark, links):
    ancestors_df = chains.find_ancestors(
        create_literal_dataframe(spark, links.items(), "node int, target int")
    )
    assert collect_sorted_rows(ancestors_df) == in_order(
        (node, ancestor)
        for node in links
        for ancestor in follow_links(links, node)
        if ancestor in links
    )


def test_gram_matrices_are_summed_across_partitions(spark):
    vectors = np.random.default_rng(0).normal(size=(50, 3))
    df = create_literal_dataframe(
        spark,
        [(int(i >= 20), v.tolist()) for i, v in enumerate(vectors)],
        "g int, v array<double>",
    )
    gram_matrices = compute_gram_matrices(
        df.repartition(4), F.col("v"), 3, F.col("g"), groups=3
    )
    assert np.allclose(
        gram_matrices,
        [
            vectors[:20].T @ vectors[:20],
            vectors[20:].T @ vectors[20:],
            np.zeros((3, 3)),
        ],
    )


@pytest.mark.parametrize(("count", "cell_size"), [(1, 50), (4, 50), (60, 2), (900, 20)])
def test_nearest_neighbours_are_exact_with_duplicate_vectors(spark, count, cell_size):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, 3)) * [5, 1, 1]
    vectors[: count // 3] = vectors[0]
    vectors[count // 3 : count // 2] = 9 + 1e-7 * vectors[count // 3 : count // 2]
    points_df = create_literal_dataframe(
        spark,
        [(str(i), v.tolist()) for i, v in enumerate(vectors)],
        "id string, vector array<double>",
    )
    result_rows = (
        find_nearest_neighbours(points_df, width=3, k=5, cell_size=cell_size)
        .orderBy("place")
        .collect()
    )

    distances = np.square(vectors[:, None] - vectors).sum(axis=2)
    for point_id in range(count):
        neighbours = [row for row in result_rows if row.id == str(point_id)]
        assert (
            len({row.neighbour for row in neighbours} - {str(point_id)})
            == len(neighbours)
            == min(5, count - 1)
        )
        actual_distances = [row.squared_distance for row in neighbours]
        assert np.allclose(
            actual_distances, np.sort(distances[point_id])[1:6], rtol=1e-6, atol=0
        )
        assert np.allclose(
            actual_distances,
            [distances[point_id, int(row.neighbour)] for row in neighbours],
            rtol=1e-6,
            atol=0,
        )
