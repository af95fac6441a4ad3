"""Tests that streams reach the same final state regardless of event order, batch boundaries or crashes."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quarterlake.ingest.landing import LandingArea
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.plans.silver import LABEL_LOOKUPS
from quarterlake.plans.snapshot import Snapshot
from quarterlake.revisions import feeds
from quarterlake.revisions import jobs as revisions
from quarterlake.revisions.duckdb_sql import FACT_MERGE_SQL
from quarterlake.sources.editions import VersionedFolder
from quarterlake.sources.inputs import SCHEMAS
from quarterlake.sources.warehouse import Warehouse
from quarterlake.streaming import changes, jobs
from quarterlake.streaming.dimension import SeriesDimension
from quarterlake.streaming.files import LandedDataFiles
from tests.deliveries import at
from tests.support import (
    assert_matches_sql,
    get_plan_operators,
    get_physical_plan,
    collect_sorted_rows,
    get_reference_sql,
)

CONSUMERS = {
    "stream_change_log": lambda warehouse, _: changes.ChangeLog(warehouse),
    "stream_fact_upsert": lambda warehouse, _: changes.FactUpsert(warehouse),
    "stream_daily_quality": lambda warehouse, _: changes.DailyQuality(warehouse),
    "stream_release_sessions": lambda warehouse, _: changes.ReleaseSessions(warehouse),
    "stream_best_year": lambda warehouse, snapshot: changes.BestYear(
        warehouse, snapshot.observations()
    ),
    "stream_revision_alerts": lambda warehouse, snapshot: changes.RevisionAlerts(
        warehouse, snapshot.facts()
    ),
    "stream_series_dimension": lambda warehouse, snapshot: SeriesDimension(
        warehouse,
        snapshot.series_codes(),
        [snapshot.lookup(name) for name in LABEL_LOOKUPS],
    ),
    "stream_landed_files": lambda warehouse, _: LandedDataFiles(
        warehouse, LandingArea(warehouse.spark, f"{warehouse.root}-landing")
    ),
}
FEEDS = {
    "stream_series_dimension": "series_changes",
    "stream_landed_files": "landed_files",
}


@pytest.mark.parametrize("name", CONSUMERS)
def test_crash_after_first_write_in_batch_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, warehouse, monkeypatch, name
):
    snapshot = Snapshot(spark, awkward_dir)
    feed_df = snapshot[FEEDS.get(name, "observation_changes")]
    is_first_batch = F.xxhash64("_metadata.row_index") < 0
    consumer = CONSUMERS[name](warehouse, snapshot)
    consumer.catch_up(consumer.deliver(feed_df.where(is_first_batch)))
    source = consumer.deliver(feed_df.where(~is_first_batch))

    original_publish = VersionedFolder.publish

    def publish_and_crash(self, **kwargs):
        original_publish(self, **kwargs)
        raise OSError("lost the machine")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the machine"
    ):
        patch.setattr(VersionedFolder, "publish", publish_and_crash)
        consumer.catch_up(source)

    restarted_consumer = CONSUMERS[name](warehouse, snapshot)
    restarted_consumer.catch_up(source)
    assert_matches_sql(
        restarted_consumer.result(), get_reference_sql(getattr(jobs, name)), awkward_dir
    )


@pytest.mark.parametrize("name", ["stream_best_year", "stream_revision_alerts"])
def test_snapshot_is_not_shuffled_regardless_of_shuffle_partition_count(
    unbroadcast, awkward_dir, name
):
    snapshot = Snapshot(unbroadcast, awkward_dir)
    consumer = CONSUMERS[name](Warehouse.scratch(unbroadcast), snapshot)
    for num_partitions in (3, 8, 50):
        unbroadcast.conf.set("spark.sql.shuffle.partitions", num_partitions)
        matched_df = consumer.snapshot_for(
            feeds.get_valid_changes(snapshot["observation_changes"])
        )
        operators = get_plan_operators(matched_df)
        assert "Bucketed: true" in get_physical_plan(matched_df)
        assert "Exchange" not in operators[: operators.index("Scan", 1)]


@pytest.mark.parametrize("batches", [1, 10])
def test_fact_merge_is_independent_of_batch_boundaries(spark, awkward_dir, batches):
    assert_matches_sql(
        revisions.fact_merge(spark, awkward_dir, batches=batches),
        FACT_MERGE_SQL,
        awkward_dir,
    )


def test_second_run_parses_only_resynced_files(spark, sample_dir, warehouse):
    landing = LandingArea.restore(Snapshot(spark, sample_dir)["landed_files"])
    loaded_by_run = []
    for _ in range(2):
        facts_df = jobs.stream_synced_facts(
            spark, sample_dir, landing=landing, warehouse=warehouse
        )
        assert_matches_sql(
            facts_df, get_reference_sql(jobs.stream_synced_facts), sample_dir
        )
        loaded_by_run.append(
            set(
                LandedDataFiles(warehouse, landing)
                .raw.read()
                .select("folder_id", "batch_id")
                .collect()
            )
        )

    remote_files_df = Snapshot(spark, sample_dir)["remote_files"].where(
        "file_name = 'pr.data.1.AllData'"
    )
    unversioned_folder_ids = {
        row.folder_id
        for row in remote_files_df.where("last_modified IS NULL").collect()
    }
    assert {
        row.folder_id for row in loaded_by_run[1] - loaded_by_run[0]
    } <= unversioned_folder_ids


def make_change(change_id, offset_minutes, op="U", year="2020", value="1"):
    published_at = at("2026-01-01") + timedelta(minutes=offset_minutes)
    return change_id, op, "S", year, "Q01", value, None, published_at, published_at


def feed_consumer(consumer, *rows):
    consumer.catch_up(
        consumer.deliver(
            create_literal_dataframe(
                consumer.spark, rows, SCHEMAS["observation_changes"]
            )
        )
    )
    return consumer.result()


def test_late_change_merges_two_release_sessions(warehouse):
    consumer = changes.ReleaseSessions(warehouse)
    assert (
        collect_sorted_rows(
            feed_consumer(
                consumer, make_change(1, 0), make_change(2, 60), make_change(3, 91)
            ).select("change_count")
        )
        == [(1,)] * 3
    )
    assert collect_sorted_rows(
        feed_consumer(consumer, make_change(4, 30), make_change(1, 0)).select(
            "change_count"
        )
    ) == [(1,), (3,)]


def test_best_year_is_up_to_date_after_each_batch(spark, warehouse):
    facts = [("S", 2019, "Q01", 5.0), ("S", 2020, "Q01", 9.0)]
    consumer = changes.BestYear(
        warehouse,
        create_literal_dataframe(
            spark, facts, "series_id string, year int, period string, value double"
        ),
    )
    assert collect_sorted_rows(consumer.result()) == [("S", 2020, 9.0)]
    assert collect_sorted_rows(
        feed_consumer(consumer, make_change(1, 10, value="4"))
    ) == [("S", 2019, 5.0)]
    assert (
        collect_sorted_rows(
            feed_consumer(
                consumer, make_change(2, 20, "D"), make_change(3, 20, "D", year="2019")
            )
        )
        == []
    )
    assert (
        collect_sorted_rows(feed_consumer(consumer, make_change(4, 15, value="99")))
        == []
    )


def test_changes_with_invalid_keys_are_quarantined_once(warehouse):
    consumer = changes.ChangeLog(warehouse)
    for _ in range(2):
        assert collect_sorted_rows(
            feed_consumer(
                consumer, make_change(1, 0), make_change(2, 0, year="n/a")
            ).select("change_id")
        ) == [(1,)]
    assert collect_sorted_rows(
        consumer.quarantine.read().select("change_id", "year", "failed_rules")
    ) == [(2, "n/a", "valid_year")]


def test_running_stream_processes_new_input(spark, warehouse):
    consumer = changes.FactUpsert(warehouse)
    first_df, second_df = (
        create_literal_dataframe(
            spark, [make_change(n, n, value=str(n))], SCHEMAS["observation_changes"]
        )
        for n in (1, 2)
    )
    query = consumer.start(consumer.deliver(first_df), every="200 milliseconds")
    try:
        query.processAllAvailable()
        consumer.deliver(second_df)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(consumer.result().select("value")) == [(2.0,)]
