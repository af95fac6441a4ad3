"""Test the physical plan properties that determine whether a job scales to 1000x the data volume."""

import re

import pytest
from pyspark.sql import functions as F

from quarterlake.analytics import jobs as analytics
from quarterlake.cli import discover_jobs
from quarterlake.ingest import jobs as ingest
from quarterlake.plans import gold, serving, silver, steps
from quarterlake.plans.refresh import RefreshRun
from quarterlake.plans.snapshot import Snapshot
from quarterlake.quality import jobs as quality
from quarterlake.session import materialize
from quarterlake.sources.warehouse import Warehouse
from tests.support import get_plan_operators, get_physical_plan, collect_sorted_rows


def count_shuffles(df):
    return get_plan_operators(df).count("Exchange")


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("listing_file_names", 0),
        ("header_drift_report", 0),
        ("series_dimension", 0),
        ("clean_population", 1),
        ("annual_average_check", 1),
        ("clean_observations", 2),
        ("series_year_ranking", 2),
        ("trailing_year_stats", 2),
        ("value_outliers", 2),
        ("fill_short_gaps", 2),
        ("labelled_best_years", 3),
        ("decline_spells", 3),
        ("seasonal_decomposition", 3),
        ("growth_break_detection", 3),
        ("best_year_as_of", 3),
    ],
)
def test_reports_run_in_jvm_within_shuffle_limit(spark, tiny_dir, name, most_shuffles):
    result_df = discover_jobs()[name](spark, tiny_dir)
    assert count_shuffles(result_df) <= most_shuffles
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(result_df),
    )


def test_raw_observations_are_aggregated_before_first_shuffle(spark, tiny_dir):
    for result_df in (
        steps.clean_observations(spark, tiny_dir),
        analytics.trailing_year_stats(spark, tiny_dir),
    ):
        operators = get_plan_operators(result_df)
        assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_sector_leaders_apply_partial_top_n_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_physical_plan(analytics.sector_year_leaders(spark, tiny_dir)),
    )


def test_dry_run_prunes_remote_body_column(spark, tiny_dir):
    plan = get_physical_plan(ingest.sync_dry_run(spark, tiny_dir))
    schemas = re.findall(r"remote_files\.parquet.*?ReadSchema: (\S+)", plan, re.DOTALL)
    assert schemas and not any("body" in schema for schema in schemas)


def test_value_reports_prune_footnote_column(spark, tiny_dir):
    assert "footnote_codes" not in get_physical_plan(
        analytics.series_range_stats(spark, tiny_dir)
    )


def test_population_filters_do_not_duplicate_json_parsing(spark, tiny_dir):
    assert (
        get_physical_plan(steps.population_in_range(spark, tiny_dir)).count("from_json")
        == 2
    )


def test_bucketed_star_schema_avoids_shuffles_and_prunes_buckets(
    spark, tiny_dir, warehouse
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    bucketed_warehouse = Warehouse(
        session, warehouse.root, warehouse.schemas, buckets=4
    )
    RefreshRun(bucketed_warehouse).gold(gold.STAR, Snapshot(session, tiny_dir).cleaned)

    best_year_df = serving.BEST_YEAR_VIEW.publish(bucketed_warehouse)
    assert count_shuffles(best_year_df) == 0
    assert collect_sorted_rows(best_year_df) == collect_sorted_rows(
        steps.labelled_best_years(spark, tiny_dir)
    )
    headline_plan = get_physical_plan(serving.HEADLINE_VIEW.publish(bucketed_warehouse))
    assert (
        "SelectedBucketsCount: 1 out of 4" in headline_plan
        and "EqualTo(series_id,PRS30006032)" in headline_plan
    )


def test_non_broadcast_lookups_use_three_joins_and_one_scan_per_table(
    unbroadcast, tiny_dir
):
    snapshot = Snapshot(unbroadcast, tiny_dir)
    dfs = [snapshot.series(), *map(snapshot.lookup, silver.LABEL_LOOKUPS)]
    dfs_with_folder_id = [
        materialize(df.withColumn("folder_id", F.lit(1))) for df in dfs
    ]
    operators = get_plan_operators(gold.series_dimension(*dfs_with_folder_id))
    assert [
        operators.count(name) for name in ("SortMergeJoin", "Scan", "Exchange")
    ] == [3, 4, 6]


def test_denormalise_star_distributes_skewed_dimension_key_across_partitions(
    unbroadcast,
):
    unbroadcast.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = unbroadcast.range(30).selectExpr(
        "elt(int(id % 3) + 1, 'hot', 'usual', 'orphan') AS series_id",
        "int(id) AS year",
        "'Q01' AS period",
        "1D AS value",
        "'' AS footnote_codes",
    )
    dimension_df = unbroadcast.range(5001).selectExpr(
        "if(id = 0, 'usual', 'hot') AS series_id", "'same' AS series_label"
    )
    denormalised_df = gold.denormalise_star(
        fact_df,
        dimension_df,
        unbroadcast.range(1).selectExpr("int(id) AS year", "id AS population"),
    )
    assert dict(denormalised_df.groupBy("series_id").count().collect()) == {
        "hot": 50_000,
        "usual": 10,
        "orphan": 10,
    }
    assert (
        max(
            dict(
                denormalised_df.groupBy(F.spark_partition_id()).count().collect()
            ).values()
        )
        < 25_000
    )


def test_expectation_metrics_and_latest_readings_scan_observations_once(
    spark, tiny_dir
):
    assert (
        get_plan_operators(quality.expectation_metrics(spark, tiny_dir)).count("Scan")
        == 3
    )
    assert "raw_observations" not in get_physical_plan(
        analytics.latest_readings(spark, tiny_dir)
    )
