"""Test that per-series reports keep tasks small regardless of input size or series skew."""

import pytest

from quarterlake.cli import discover_jobs
from quarterlake.operators import relational
from tests.deliveries import QUARTERS, write_input_tables
from tests.support import assert_matches_sql, get_plan_operators, get_reference_sql

SERIES_FILTERED_REPORTS = [
    "growth_rates",
    "trend_cycle_split",
    "growth_break_detection",
    "seasonal_decomposition",
    "decline_spells",
    "rebase_indexes",
]
REPORTS = [
    *SERIES_FILTERED_REPORTS,
    "trailing_year_stats",
]


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    # Synthetic skewed data: 20 series, with one row of the first series heavily duplicated.
    keys = [
        (series, year, period)
        for series in range(20)
        for year in range(2010, 2022)
        for period in QUARTERS
    ]
    rows = [
        (f"S{series}", str(year), period, str(1 + n * n % 977))
        for n, (series, year, period) in enumerate(keys)
    ]
    series_rows = [
        (f"S{series}", "1", "1", "1", "13"[series % 2], "U") for series in range(20)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("flooded"),
        raw_observations=rows + rows[:1] * 5000,
        raw_series=series_rows,
    )


@pytest.mark.parametrize("name", SERIES_FILTERED_REPORTS)
def test_duplicates_are_aggregated_before_series_filter_join(spark, flooded_dir, name):
    operators = get_plan_operators(discover_jobs()[name](spark, flooded_dir))
    assert not any(
        "Join" in operator for operator in operators[: operators.index("HashAggregate")]
    )


@pytest.mark.parametrize("name", REPORTS)
def test_partition_count_scales_with_input_size(spark, flooded_dir, monkeypatch, name):
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(relational, "STORED_BYTES_PER_TASK", 1)
    monkeypatch.setattr(relational, "MAX_TASKS", max_tasks)
    job = discover_jobs()[name]
    result_df = job(spark, flooded_dir)
    assert result_df.rdd.getNumPartitions() == max_tasks
    if get_reference_sql(job):
        assert_matches_sql(result_df, get_reference_sql(job), flooded_dir)
