"""End-to-end tests from source files to the 19 tables and three serving views, using hand-computed synthetic data."""

import json
import math
from decimal import Decimal

import pytest

from quarterlake.ingest.landing import LandingArea
from quarterlake.operators.relational import dedupe_by_key
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.plans import bronze, gold, jobs, lineage, recovery, serving, silver
from quarterlake.plans.refresh import (
    AUDIT_TABLE,
    REJECTED_FILES_TABLE,
    RESPONSES_TABLE,
    SYNC_TABLE,
    RefreshRun,
    refresh_layers,
)
from quarterlake.plans.snapshot import Snapshot, read_snapshot
from quarterlake.quality import jobs as quality
from quarterlake.sources.inputs import SCHEMAS, InputReader
from quarterlake.sources.tsv import HeaderMismatch
from quarterlake.sources.warehouse import Warehouse
from tests.deliveries import DATA_HEADER, SERIES_HEADER, write_input_tables
from tests.support import assert_same_rows, collect_sorted_rows

FILES = {
    "pr.data.1.AllData": """series_id   |year|period|   value|footnote_codes
PRS30006011  |1995|Q01|  1.0|
PRS30006011  |1995|Q02|  2.0|
PRS30006011  |1996|Q01|  3.0|
PRS30006011  |1996|Q02|  4.0| R
PRS30006011|1996|Q02|4.0|R
PRS30006011|1995|Q05|99.0|
PRS30006032|2012|Q01|0.5|
PRS30006032|2013|Q01|1.5|
PRS30006032|2013|Q02|2.0|
PRS30006032|2018|Q01|-1.0|
PRS30006032|2020|Q01|-|
TIE|2000|Q01|5.0|
TIE|2001|Q01|2.0|
TIE|2001|Q04|3.0|
NEG|2000|Q01|-2.0|
NEG|2001|Q01||
ALLNULL|2000|Q01||
ALLNULL|2001|Q01||
ANNUAL|2000|Q05|8.0|
ORPHAN|2000|Q03|1.0|
|2000|Q01|1.0|
TIE||Q01|1.0|
TIE|2000||1.0|""",
    "pr.series": f"""{SERIES_HEADER}
PRS30006011  |3000|6|01|1|S|-||1995|Q01|1996|Q02
PRS30006032  |3000|6|03|2|S|-||2012|Q01|2020|Q01
TIE|9999|6|01|1|U|-||2000|Q01|2001|Q04
NEG|9999|6|99|1|X|-||2000|Q01|2001|Q01
ALLNULL|3000|6|01|2|S|-||2000|Q01|2001|Q01
ANNUAL|3000|6|03|3|U|-||2000|Q05|2000|Q05
|3000|6|01|1|S|-||2000|Q01|2000|Q01""",
    "pr.measure": "measure_code|measure_text|unused\n01|Jobs |x\n03|Hours|y",
    "pr.sector": "sector_code|sector_name\n3000 |Factories",
    "pr.seasonal": "Seasonal_code|Seasonal_text\nS|Adjusted\nU|Unadjusted",
    **{
        f"pr.{name}": f"{name}_code|{name}_text\n1|One"
        for name in ("class", "duration", "period", "footnote")
    },
}
POPULATION = [
    (2011, 80),
    (2013, 100),
    (2013, 100),
    (2014, 110.0),
    (2015, 120),
    (2016, 130),
    (2017, 140),
    (2018, 150),
]
POPULATION += [(2019, 160), (2019, None), (None, 1)]


def write_source_files(folder, **overrides):
    for name, text in {**FILES, **overrides}.items():
        (folder / name).write_text(text.replace("|", "\t"))
    records = [
        {"Nation": "United States", "Year": year, "Population": count}
        for year, count in POPULATION
    ]
    records.append(
        {"Nation ID": "XX", "Nation": "Elsewhere", "Year": 2012, "Population": 999}
    )
    (folder / "population.json").write_text(json.dumps({"data": records}, indent=2))
    return str(folder)


def refresh(warehouse, root):
    return refresh_layers(
        warehouse.spark, root, warehouse, population=f"{root}/population.json"
    )


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, write_source_files(tmp_path_factory.mktemp("published")))
    return warehouse


def test_audit_reconciles_row_counts_and_covers_all_tables(refreshed):
    audit = {row.table_name: row for row in refreshed.read(AUDIT_TABLE).collect()}
    counts = {
        name: (row.rows_in, row.rows_rejected, row.rows_deduplicated, row.rows_out)
        for name, row in audit.items()
    }
    assert len(audit) == 19 and all(
        row.loaded_at and row.load_seconds > 0 for row in audit.values()
    )
    assert counts["bronze_pr_data"] == (23, 0, 0, 23)
    assert counts["silver_pr_data"] == (23, 3, 1, 19)
    assert counts["silver_pr_series"] == (7, 1, 0, 6)
    assert counts["silver_population"] == (12, 3, 1, 8)
    assert audit["bronze_pr_data"].violations == {
        "valid_series_id": 1,
        "valid_year": 1,
        "valid_period": 1,
    }
    assert audit["bronze_population"].violations == {
        "valid_year": 1,
        "valid_population": 1,
    }
    assert audit["silver_pr_data"].failed_conversions == {"year": 0, "value": 1}


EXPECTED_ANSWERS = {
    "vw_population_stats": [(125.0, math.sqrt(350))],
    "vw_series_best_year": [
        ("PRS30006011", "Jobs - Factories - Adjusted", 1996, 7.0),
        ("PRS30006032", "Hours - Factories - Adjusted", 2013, 3.5),
        ("TIE", "Jobs - Unadjusted", 2001, 5.0),
        ("NEG", "", 2000, -2.0),
        ("ALLNULL", "Jobs - Factories - Adjusted", 2001, None),
        ("ORPHAN", None, 2000, 1.0),
    ],
    "vw_pr30006032_q01": [
        ("PRS30006032", year, "Q01", value, population)
        for year, value, population in [
            (2012, 0.5, None),
            (2013, 1.5, 100),
            (2018, -1.0, 150),
            (2020, None, None),
        ]
    ],
}


@pytest.mark.parametrize(
    "answer", serving.SERVING_VIEWS, ids=lambda answer: answer.view
)
def test_sql_view_and_dataframe_api_return_expected_rows(refreshed, answer):
    assert_same_rows(
        collect_sorted_rows(answer.publish(refreshed)), EXPECTED_ANSWERS[answer.view]
    )
    assert_same_rows(
        collect_sorted_rows(answer.twin(*map(refreshed.read, answer.tables))),
        EXPECTED_ANSWERS[answer.view],
    )


@pytest.mark.parametrize(
    ("answer", "parameters", "expected"),
    [
        (
            serving.POPULATION_STATS_VIEW,
            {"first_year": 2019, "last_year": 2030},
            [(160.0, None)],
        ),
        (
            serving.POPULATION_STATS_VIEW,
            {"first_year": 1900, "last_year": 1901},
            [(None, None)],
        ),
        (serving.BEST_YEAR_VIEW, {"periods": ["Q03"]}, [("ORPHAN", None, 2000, 1.0)]),
        (
            serving.HEADLINE_VIEW,
            {"series_id": "TIE", "period": "Q04"},
            [("TIE", 2001, "Q04", 3.0, None)],
        ),
        (serving.HEADLINE_VIEW, {"series_id": "x' OR 'a' = 'a"}, []),
    ],
)
def test_sql_view_and_dataframe_api_accept_parameters(
    refreshed, answer, parameters, expected
):
    variant = answer.with_parameters("vw_variant", **parameters)
    assert collect_sorted_rows(variant.publish(refreshed)) == expected
    assert collect_sorted_rows(variant.publish_and_compare(refreshed)) == [
        ("vw_variant", len(expected), 0)
    ]


def test_series_best_year_supports_decimal_values(spark, refreshed):
    fact_df = refreshed.read(gold.FACT).selectExpr(
        "series_id", "year", "period", "CAST(value AS DECIMAL(9, 3)) AS value"
    )
    best_row = (
        serving.series_best_year(fact_df, refreshed.read(gold.DIMENSION))
        .where("series_id = 'TIE'")
        .first()
    )
    assert (best_row.year, best_row.summed_value) == (2001, Decimal(5))


def test_refresh_overwrites_revised_values_and_updates_views(
    spark, warehouse, tmp_path
):
    first_run_rows = collect_sorted_rows(
        refresh(warehouse, write_source_files(tmp_path))
    )
    serving.HEADLINE_VIEW.publish(warehouse)
    assert collect_sorted_rows(refresh(warehouse, str(tmp_path))) == first_run_rows

    refresh(
        warehouse,
        write_source_files(
            tmp_path,
            **{"pr.data.1.AllData": f"{DATA_HEADER}\nPRS30006032|2013|Q01|-7|"},
        ),
    )
    view_df = spark.table(warehouse.qualified_name(serving.HEADLINE_VIEW.view))
    assert collect_sorted_rows(view_df) == [("PRS30006032", 2013, "Q01", -7.0, 100)]
    assert warehouse.read(AUDIT_TABLE).count() == 3 * 19


def test_header_drift_fails_snapshot_before_any_table_is_written(warehouse, tmp_path):
    with pytest.raises(HeaderMismatch):
        refresh(
            warehouse,
            write_source_files(tmp_path, **{"pr.series": "series_id|new|sector_code"}),
        )
    assert not warehouse.last_load("bronze_pr_data")


def test_resumed_run_writes_only_missing_tables_and_is_audited_once(
    spark, warehouse, tmp_path
):
    raw_tables = read_snapshot(
        spark, write_source_files(tmp_path), f"{tmp_path}/population.json"
    )
    RefreshRun(warehouse, "night").bronze(raw_tables).silver([silver.clean_series])
    completed_loads = {
        table: warehouse.last_load(table) for table in [*raw_tables, "silver_pr_series"]
    }
    assert not warehouse.last_load("silver_pr_data")

    for _ in range(2):
        RefreshRun(Warehouse(spark, warehouse.root, warehouse.schemas), "night").bronze(
            raw_tables
        ).silver().gold().audit()
    assert {
        table: warehouse.last_load(table) for table in completed_loads
    } == completed_loads
    assert warehouse.read(AUDIT_TABLE).count() == 19


def test_packed_deduplication_matches_dedupe_by_key(spark, awkward_dir):
    observations_df = Snapshot(spark, awkward_dir).observations().repartition(5)
    expected = collect_sorted_rows(
        dedupe_by_key(observations_df, silver.OBSERVATION_KEY)
    )
    assert collect_sorted_rows(silver.greatest_per_period(observations_df)) == expected


def test_cleaning_step_applies_custom_rules(refreshed, warehouse):
    cleaning_step = silver.clean_observations.with_rules({"not_negative": "value >= 0"})
    audit = (
        RefreshRun(warehouse).silver([cleaning_step], refreshed.read).audit().first()
    )
    assert (audit.violations["not_negative"], audit.rows_rejected, audit.rows_out) == (
        6,
        9,
        13,
    )


def test_expectation_metrics_include_custom_rules(spark, tiny_dir):
    metrics_df = quality.expectation_metrics(
        spark, tiny_dir, extra_rules={"silver_pr_data": {"never": "false"}}
    )
    assert metrics_df.count() == 13
    assert collect_sorted_rows(
        metrics_df.where("rule = 'never'").select("layer", "action", "passed")
    ) == [("silver", "drop", 0)]


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_dir, warehouse
):
    quarantined_df = quality.observation_quarantine(
        spark, awkward_dir, warehouse=warehouse
    ).drop("failed_rules")
    union_df = warehouse.read(quality.ACCEPTED_TABLE).unionByName(quarantined_df)
    assert collect_sorted_rows(union_df) == collect_sorted_rows(
        InputReader(spark, awkward_dir)["raw_observations"]
    )


def test_pipeline_is_idempotent_and_queries_do_not_reload_gold(
    spark, tiny_dir, warehouse
):
    landing = LandingArea.restore(InputReader(spark, tiny_dir)["landed_files"])
    first_run_rows, second_run_rows = (
        collect_sorted_rows(
            jobs.source_to_answers(
                spark, tiny_dir, landing=landing, warehouse=warehouse
            )
        )
        for _ in "12"
    )
    assert first_run_rows and first_run_rows == second_run_rows
    for serving_view in serving.SERVING_VIEWS:
        assert serving_view.publish_and_compare(warehouse).first().mismatched_rows == 0

    loads = [warehouse.last_load(table) for table in gold.STAR]
    for query_job in (
        jobs.population_stats,
        jobs.series_with_population,
        jobs.series_best_year,
    ):
        query_job(spark, tiny_dir, warehouse=warehouse).collect()
    assert [warehouse.last_load(table) for table in gold.STAR] == loads
    assert (
        collect_sorted_rows(
            spark.table(warehouse.qualified_name(serving.BEST_YEAR_VIEW.view))
        )
        == first_run_rows
    )


def test_bronze_loads_valid_files_and_reports_rejected_files(
    spark, warehouse, tmp_path
):
    bodies = [f"{DATA_HEADER}\nS\t2020", "year\tseries_id\n2020\tS", ""]
    data_dir = write_input_tables(
        tmp_path,
        landed_files=[(i, "pr.data.1.AllData", body) for i, body in enumerate(bodies)],
    )
    assert collect_sorted_rows(
        jobs.bronze_observations(spark, data_dir, warehouse=warehouse)
    ) == [(0, "S", "2020", *[None] * 3)]
    rejected_df = warehouse.read(REJECTED_FILES_TABLE).select("folder_id", "header")
    assert collect_sorted_rows(rejected_df) == [(1, "year\tseries_id"), (2, None)]


def test_bronze_load_overwrites_only_its_own_rejected_file_entries(
    spark, warehouse, tmp_path
):
    invalid_dir = write_input_tables(
        tmp_path / "broken",
        landed_files=[(1, "pr.data.1.AllData", "x"), (2, "pr.series", "y")],
    )
    jobs.bronze_observations(spark, invalid_dir, warehouse=warehouse)
    jobs.bronze_series(spark, invalid_dir, warehouse=warehouse)
    assert collect_sorted_rows(warehouse.read(REJECTED_FILES_TABLE)) == [
        (1, "pr.data.1.AllData", "x"),
        (2, "pr.series", "y"),
    ]

    corrected_dir = write_input_tables(
        tmp_path / "mended", landed_files=[(1, "pr.data.1.AllData", DATA_HEADER)]
    )
    jobs.bronze_observations(spark, corrected_dir, warehouse=warehouse)
    assert collect_sorted_rows(warehouse.read(REJECTED_FILES_TABLE)) == [
        (2, "pr.series", "y")
    ]


def test_lookups_have_fixed_schema_and_preserve_extra_columns(spark, landing):
    extra_columns = [f"c{i}" for i in range(100)]
    files = [
        (1, "pr.class", "Sort\tclass_code\tCLASS_CODE\n5\t01\t02"),
        (2, "pr.class", "class_text\nAll"),
    ]
    files.append((3, "pr.class", "\n".join(["\t".join(extra_columns)] * 2)))
    landing.land(create_literal_dataframe(spark, files, SCHEMAS["landed_files"]))
    classes_df = bronze.read_lookups(landing, landing.files())["bronze_pr_class"]
    assert classes_df.columns == [
        "folder_id",
        "class_code",
        "class_text",
        bronze.OTHER_COLUMNS,
    ]
    assert collect_sorted_rows(classes_df) == [
        (1, "01", None, [("sort", "5"), ("class_code", "02")]),
        (2, None, "All", []),
        (3, None, None, list(zip(extra_columns, extra_columns))),
    ]


def test_large_landed_file_is_read_in_parallel_without_raw_paths_in_plan(
    spark, landing
):
    body = "\r\n".join(
        [DATA_HEADER, *(f"S{i:0100}\t2020\tQ01\t1\t" for i in range(200_000))]
    )
    landing.land(
        create_literal_dataframe(
            spark, [(1, "pr.data.1.AllData", body)], SCHEMAS["landed_files"]
        )
    )
    df = bronze.read_rows(landing, landing.files(), bronze.DATA_FILE)
    tasks_df = df.selectExpr("series_id", "spark_partition_id() AS task")
    num_rows, num_series, num_tasks = tasks_df.selectExpr(
        "count(*)", "count(DISTINCT series_id)", "count(DISTINCT task)"
    ).first()
    assert num_rows == num_series == 200_000 and num_tasks > 1
    assert all(file.endswith(".parquet") for file in df.inputFiles())


def test_refresh_lists_landing_area_once(spark, tiny_dir, monkeypatch):
    original_walk, calls = LandingArea._walk, []
    monkeypatch.setattr(
        LandingArea, "_walk", lambda *args: calls.append(1) or original_walk(*args)
    )
    assert jobs.refresh_landed_layers(spark, tiny_dir).count() == 19
    assert len(calls) == 1


def test_headline_series_is_sorted_by_year_ascending(spark, sample_dir, warehouse):
    result_df = jobs.series_with_population(spark, sample_dir, warehouse=warehouse)
    view_df = spark.table(warehouse.qualified_name(serving.HEADLINE_VIEW.view))
    for df in (
        result_df,
        view_df,
        serving.HEADLINE_VIEW.twin(*map(warehouse.read, serving.HEADLINE_VIEW.tables)),
    ):
        years = [row.year for row in df.collect()]
        assert len(years) > 20 and years == sorted(years)


def test_serving_requires_only_gold_tables_and_reports_missing_table(
    spark, refreshed, warehouse
):
    loads = [refreshed.last_load(table) for table in gold.STAR]
    target_schema = warehouse.schemas.serving
    report_df = jobs.serve_stored_gold(
        spark, "/no/delivery", serving_schema=target_schema, warehouse=refreshed
    )
    row_counts = dict(report_df.groupBy("answer").count().collect())
    assert row_counts == {
        "population_stats": 1,
        "series_best_year": 6,
        "series_with_population": 4,
    }
    assert (
        spark.table(warehouse.qualified_name(serving.HEADLINE_VIEW.view)).count() == 4
    )
    assert [refreshed.last_load(table) for table in gold.STAR] == loads
    with pytest.raises(LookupError, match=gold.FACT):
        jobs.serve_stored_gold(spark, "/no/delivery", warehouse=warehouse)


def test_source_outage_is_reported_for_all_folders_and_population(
    spark, tiny_dir, warehouse
):
    assert (
        jobs.source_outage_run(spark, tiny_dir, warehouse=warehouse)
        .where("population > 0")
        .count()
        > 0
    )
    num_folders = InputReader(spark, tiny_dir)["listing_pages"].count()
    assert (
        collect_sorted_rows(warehouse.read(SYNC_TABLE).select("action", "http_status"))
        == [("refused", 503)] * num_folders
    )
    assert collect_sorted_rows(
        warehouse.read(RESPONSES_TABLE).select("status", "http_status")
    ) == [("http_error", 503)]


def test_recovery_reports_all_rejected_files_and_reruns_without_rewriting_facts(
    spark, landing, warehouse
):
    bodies = [
        f"{DATA_HEADER}\nA\t1\tQ01",
        f"note\t{DATA_HEADER}\n\tB\t1\tQ01",
        "year\tid\n1\tC",
    ]
    files = [(folder, "pr.data.1.AllData", body) for folder, body in enumerate(bodies)]
    landing.land(create_literal_dataframe(spark, files, SCHEMAS["landed_files"]))
    first_df = jobs.drifted_file_recovery(
        spark, "/no/delivery", landing=landing, warehouse=warehouse
    )
    second_df = recovery.recover_rejected_files(landing, warehouse)
    assert collect_sorted_rows(second_df.select("series_id", "is_recovered")) == [
        ("A", False),
        ("B", True),
    ]
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df) and set(
        first_df.inputFiles()
    ) & set(second_df.inputFiles())
    assert collect_sorted_rows(warehouse.read(recovery.RECOVERY_TABLE)) == [
        (1, "recovered", "", "note"),
        (2, "rejected", "series_id,period,value,footnote_codes", "id"),
    ]


def test_line_numbers_are_independent_of_split_size(spark, awkward_dir):
    landing = LandingArea.restore(InputReader(spark, awkward_dir)["landed_files"])
    files = landing.files([bronze.DATA_FILE.name])
    unsplit_df, split_df = (
        lineage.parse_numbered_lines(landing.pieces(files, size)).dropna(subset="year")
        for size in (1 << 30, 97)
    )
    assert collect_sorted_rows(unsplit_df) == collect_sorted_rows(split_df) != []
