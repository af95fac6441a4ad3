"""Tests that every job with a DuckDB reference query returns the same columns, types and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quarterlake.cli import discover_jobs
from quarterlake.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from tests.support import assert_matches_sql, get_reference_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
MAIN_JOBS = [name for name, job in JOBS.items() if job.__module__.endswith(".jobs")]

# Force large-data query plans on small inputs, and disable ANSI mode so its errors become silently wrong values.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_CONFIG_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ansi.enabled": "false",
}
# Rows expected on empty input: one per profiled column, and one reporting that no population URL is configured.
EMPTY_INPUT_ROW_COUNTS = {"approx_raw_profile": 17, "live_source_mirror": 1}
CASES = [
    *(("sample", name) for name in JOBS_WITH_SQL),
    *(("awkward", name) for name in JOBS_WITH_SQL),
    *(("awkward-as-if-large", name) for name in JOBS_WITH_SQL if name in MAIN_JOBS),
    *(
        ("odd", name)
        for name in JOBS_WITH_SQL
        if JOBS[name].__module__.endswith(("ingest.jobs", "plans.jobs"))
    ),
    *(
        ("odd", name)
        for name in (
            "fact_merge",
            "best_year_as_of",
            "stream_best_year",
            "stream_landed_files",
        )
    ),
    *(("empty", name) for name in MAIN_JOBS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, sample_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently and yield their futures; a single small job leaves most cores idle."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)
    scenarios = {
        "sample": (spark, sample_dir),
        "awkward": (spark, awkward_dir),
        "awkward-as-if-large": (large_data_session, awkward_dir),
        "odd": (spark, str(data_root / "odd")),
        "empty": (spark, empty_dir),
    }

    def check_job_output(delivery, name):
        session, data_dir = scenarios[delivery]
        result_df = JOBS[name](session, data_dir)
        if name in JOBS_WITH_SQL:
            assert_matches_sql(result_df, get_reference_sql(JOBS[name]), data_dir)
        else:
            assert result_df.count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["delivery"], case["name"]): pool.submit(check_job_output, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("delivery", "name"), CASES)
def test_job_returns_expected_output(request, comparisons, delivery, name):
    if delivery == "odd":
        request.getfixturevalue("odd_dir")
    comparisons[delivery, name].result()
