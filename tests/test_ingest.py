"""Tests for syncing a landing area. URLs, contacts and file contents are synthetic."""

import json

import pytest

from quarterlake.ingest import jobs, population, steps
from quarterlake.ingest.landing import WITHDRAWAL_FILE, LandingArea
from quarterlake.ingest.remote import CapturedSource
from quarterlake.ingest.sync import sync, sync_in_batches
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.plans import bronze
from quarterlake.plans.jobs import refresh_after_republish
from quarterlake.sources.editions import VersionedFolder
from quarterlake.sources.inputs import SCHEMAS
from tests.deliveries import DATA_HEADER, page, write_input_tables
from tests.support import local, collect_sorted_rows

TRACKED_VERSIONS = {
    "pr.same": "v1",
    "pr.changed": "v1",
    "pr.lost": "v1",
    "pr.unversioned": None,
    "pr.failing": "v1",
}
TRACKED_VERSIONS |= {"pr.gone": "v1", "other.txt": "v1"}
REMOTE_VERSIONS = {
    "pr.same": "v1",
    "pr.changed": "v2",
    "pr.lost": "v1",
    "pr.unversioned": None,
    "pr.new": "v1",
}


def table(spark, name, rows):
    return create_literal_dataframe(spark, rows, SCHEMAS[name])


def source(spark, file_versions, html=None, body="néw"):
    pages = [
        (
            1,
            "https://stats.example/",
            200,
            page(*file_versions, "pr.failing") if html is None else html,
        )
    ]
    files = [
        (1, name, version, 200, body) for name, version in file_versions.items()
    ] + [(1, "pr.failing", "v2", 500, "oops")]
    tables = {"listing_pages": pages, "remote_files": files, "population_docs": []}
    return CapturedSource(*(table(spark, name, rows) for name, rows in tables.items()))


def populate_landing(landing):
    files = [
        (1, name, "old")
        for name in [*TRACKED_VERSIONS, "pr.stray"]
        if name != "pr.lost"
    ]
    landing.land(
        table(
            landing.spark,
            "landed_files",
            [*files, (1, "_manifest.json", json.dumps(TRACKED_VERSIONS))],
        )
    )
    return landing


def get_actions_by_file(report_df):
    return {row.file_name: row.action for row in report_df.collect()}


def state(landing):
    return collect_sorted_rows(landing.with_digests(landing.files()))


def test_only_new_changed_missing_and_unversioned_files_are_fetched(spark, landing):
    assert get_actions_by_file(
        sync(source(spark, REMOTE_VERSIONS), populate_landing(landing))
    ) == {
        "pr.same": "skipped",
        **dict.fromkeys(["pr.changed", "pr.new", "pr.lost", "pr.unversioned"], "saved"),
        "pr.failing": "failed",
        "pr.gone": "removed",
    }
    sizes = {
        row.file_name: row.size_bytes
        for row in landing.files().where("body IS NULL").collect()
    }
    assert sizes == dict.fromkeys(REMOTE_VERSIONS, 4) | dict.fromkeys(
        ["pr.same", "pr.failing", "other.txt", "pr.stray"], 3
    )
    manifest = json.loads(local(landing.layout.path(1, "_manifest.json")).read_text())
    assert manifest == REMOTE_VERSIONS | {"pr.failing": "v1", "other.txt": "v1"}


def test_second_sync_saves_only_unversioned_files(spark, landing):
    sync(source(spark, REMOTE_VERSIONS), populate_landing(landing))
    state_before = state(landing)
    second_actions = get_actions_by_file(sync(source(spark, REMOTE_VERSIONS), landing))
    assert second_actions == dict.fromkeys(REMOTE_VERSIONS, "skipped") | {
        "pr.unversioned": "saved",
        "pr.failing": "failed",
    }
    assert state(landing) == state_before


def test_listing_without_links_leaves_landing_area_unchanged(spark, landing):
    state_before = state(populate_landing(landing))
    assert get_actions_by_file(
        sync(
            source(spark, REMOTE_VERSIONS, html=page(*REMOTE_VERSIONS).lower()), landing
        )
    ) == {None: "refused"}
    assert state(landing) == state_before


def test_withdrawn_file_is_excluded_from_reads_until_republished(spark, landing):
    def publish_and_count(*names):
        sync(
            source(
                spark,
                dict.fromkeys(names, "v1"),
                body=f"{DATA_HEADER}\nS\t2020\tQ01\t1\t",
            ),
            landing,
        )
        landed_df = landing.files()
        sectors_df = bronze.read_lookups(landing, landed_df)["bronze_pr_sector"]
        return (
            bronze.read_rows(landing, landed_df, bronze.DATA_FILE).count(),
            sectors_df.count(),
            landing.withdrawn().count(),
        )

    assert publish_and_count("pr.data.1.AllData", "pr.sector") == (1, 1, 0)
    assert publish_and_count("pr.notes") == (0, 0, 2)
    assert publish_and_count("pr.data.1.AllData", "pr.sector", "pr.notes") == (1, 1, 0)


def test_landing_area_records_withdrawn_files_and_paths_to_purge(spark, landing):
    sync(source(spark, REMOTE_VERSIONS), populate_landing(landing))
    folder = local(landing.layout.folder(1))
    assert json.loads((folder / WITHDRAWAL_FILE).read_text()) == ["pr.gone"]
    assert "pr.gone" not in json.loads((folder / "_manifest.json").read_text())
    assert [local(row.path) for row in landing.withdrawn().collect()] == [
        folder / "pr.gone"
    ]


def test_refresh_includes_file_republished_after_withdrawal(spark, landing, tmp_path):
    for file_name in ("pr.data.1.AllData", "pr.notes"):
        sync(source(spark, {file_name: "v1"}), landing)
    republished = (
        1,
        "pr.data.1.AllData",
        "v2",
        200,
        f"{DATA_HEADER}\nS\t2020\tQ01\t7\t",
    )
    data_dir = write_input_tables(tmp_path / "delivery", remote_files=[republished])
    assert collect_sorted_rows(
        refresh_after_republish(spark, data_dir, landing=landing)
    ) == [(1, "S", 2020, "Q01", 7.0, None)]


@pytest.fixture(scope="module")
def undisturbed(spark):
    landing = populate_landing(LandingArea.scratch(spark))
    sync(source(spark, REMOTE_VERSIONS), landing)
    return state(landing)


def test_sync_resumes_after_interruption_between_batches(spark, landing, undisturbed):
    first_actions = get_actions_by_file(
        next(
            sync_in_batches(
                source(spark, REMOTE_VERSIONS), populate_landing(landing), waves=2
            )
        )
    )
    saved_files = {
        name
        for name, action in first_actions.items()
        if action == "saved" and REMOTE_VERSIONS[name]
    }
    assert saved_files and state(landing) != undisturbed

    second_actions = get_actions_by_file(
        sync(source(spark, REMOTE_VERSIONS), LandingArea(spark, landing.root), waves=3)
    )
    assert {second_actions[name] for name in saved_files} == {"skipped"}
    assert state(landing) == undisturbed


def test_crash_before_commit_leaves_manifest_unchanged(
    spark, landing, undisturbed, monkeypatch
):
    def fail_commit(*_):
        raise OSError("lost the storage")

    monkeypatch.setattr(populate_landing(landing), "commit", fail_commit)
    with pytest.raises(OSError, match="lost the storage"):
        sync(source(spark, REMOTE_VERSIONS), landing)
    assert {
        row.file_name: row.version for row in landing.manifest().collect()
    } == TRACKED_VERSIONS

    sync(source(spark, REMOTE_VERSIONS), LandingArea(spark, landing.root))
    assert state(landing) == undisturbed


def test_file_names_cannot_cause_path_traversal(spark, landing, tmp_path):
    names = [
        "..",
        ".",
        "",
        "../../../../escaped",
        "/absolute",
        "%2E",
        "a b",
        ".withdrawn.json",
    ]
    names += ["%", "%%", "a\0b", "/" * 300]
    landing.land(table(spark, "landed_files", [(7, name, "x") for name in names]))
    assert sorted(row.file_name for row in landing.files().collect()) == sorted(names)
    output_dirs = {
        file.parent
        for file in tmp_path.rglob("*")
        if file.is_file() and file.read_bytes() == b"x"
    }
    assert output_dirs == {local(landing.layout.folder(7))}


def test_files_with_long_names_are_saved_then_skipped(spark, landing, tiny_dir):
    names = [
        "pr." + "é" * 44,
        "pr." + "é" * 126,
        "pr." + "é" * 500,
        "pr." + "é" * 500 + "x",
    ]
    captured_source = source(spark, dict.fromkeys(names, "v1"))
    assert get_actions_by_file(sync(captured_source, landing)) == dict.fromkeys(
        names, "saved"
    ) | {"pr.failing": "failed"}
    assert get_actions_by_file(sync(captured_source, landing)) == dict.fromkeys(
        names, "skipped"
    ) | {"pr.failing": "failed"}
    assert (local(landing.layout.folder(1)) / names[1]).read_text() == "néw"
    assert steps.fetch_files(spark, tiny_dir, source=captured_source).where(
        "size_bytes = 4"
    ).count() == len(names)


def test_population_snapshot_is_landed_verbatim_and_replaces_previous_one(
    spark, landing
):
    body = '{ "data" :\r\n[{"Nation ID": 1.50, "Nation": "\\u00e9 ", "Year": 2.013e3, "Population": -0, "x": 5}, 4] }'
    population.land_responses(
        table(spark, "population_docs", [(1, 200, '{"data": [{}]}')]),
        landing.population,
    )
    population.land_responses(
        table(spark, "population_docs", [(2, 200, body), (3, 200, "{")]),
        landing.population,
    )

    population_df = population.read_raw_population(spark, landing.population)
    assert collect_sorted_rows(population_df) == [
        (2, 1, "1.50", "é ", "2.013e3", "-0", '{"x":"5"}'),
        (2, 2, *[None] * 5),
    ]
    snapshot_dir = local(VersionedFolder(landing.population).current_path())
    assert [file.read_bytes() for file in snapshot_dir.rglob("*.json")] == [
        body.encode()
    ]


def test_population_snapshot_is_sharded_and_read_via_its_report(spark, landing):
    doc_ids = [-1, 1, 2, 5000]
    responses_df = table(
        spark,
        "population_docs",
        [(doc_id, 200, '{"data": [{}]}') for doc_id in doc_ids],
    )
    population.land_responses(responses_df, landing.population)
    snapshot_dir = local(VersionedFolder(landing.population).current_path())
    files = sorted(
        str(file.relative_to(snapshot_dir)) for file in snapshot_dir.rglob("*.json")
    )
    assert files == ["-1/-1.json", "0/1.json", "0/2.json", "4/5000.json"]

    population_df = population.read_raw_population(spark, landing.population)
    assert sorted(row.doc_id for row in population_df.collect()) == doc_ids
    assert all(file.endswith(".parquet") for file in population_df.inputFiles())


def test_contact_does_not_affect_source_selection(spark, tiny_dir):
    with_contact_df = jobs.sync_dry_run(
        spark, tiny_dir, contact="data-team@company.example"
    )
    assert (
        collect_sorted_rows(with_contact_df)
        == collect_sorted_rows(jobs.sync_dry_run(spark, tiny_dir))
        != []
    )
    with pytest.raises(ValueError, match="source must be"):
        jobs.sync_dry_run(spark, tiny_dir, source="elsewhere")


def test_listings_are_sorted_by_file_name_then_folder(spark, tmp_path):
    pages = [
        (folder, "https://stats.example/", 200, page("pr.b", "pr.a", f"pr.{folder}"))
        for folder in (9, 3)
    ]
    data_dir = write_input_tables(tmp_path, listing_pages=pages)
    expected = [
        (3, "pr.3"),
        (9, "pr.9"),
        (3, "pr.a"),
        (9, "pr.a"),
        (3, "pr.b"),
        (9, "pr.b"),
    ]
    assert steps.sorted_files(spark, data_dir).collect() == expected
    assert jobs.listing_preview(spark, data_dir, count=3).collect() == [
        (1, 3, "pr.3"),
        (2, 9, "pr.9"),
        (3, 3, "pr.a"),
    ]
    assert steps.first_file_names(spark, data_dir).collect() == [("pr.3",), ("pr.9",)]
