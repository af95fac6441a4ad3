"""Tests that sketch-based reports match the exact results within their error bounds."""

from quarterlake.analytics import jobs
from quarterlake.plans.duckdb_sql import CLEANED
from tests.support import connect_duckdb


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_quantiles_are_group_values_within_rank_error(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        f"""WITH {CLEANED} SELECT (measure_code, duration_code), list(value ORDER BY value)
        FROM readings LEFT JOIN codes USING (series_id) GROUP BY measure_code, duration_code"""
    )
    values_by_group = dict(groups.fetchall())
    rows = jobs.approx_value_quantiles(spark, data_dir).collect()
    assert len(rows) == len(values_by_group)
    for row in rows:
        sorted_values = values_by_group[row.measure_code, row.duration_code]
        assert row.reading_count == len(sorted_values) and row.p05 <= row.p50 <= row.p95
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            rank_errors = [
                abs(rank - quantile * len(sorted_values))
                for rank, value in enumerate(sorted_values, 1)
                if value == estimate
            ]
            assert min(rank_errors) <= 0.005 * len(sorted_values) + 1


def test_changed_series_are_estimated_from_stored_summaries(spark, data_dir, warehouse):
    exact = connect_duckdb(data_dir).sql(
        f"""WITH {CLEANED}, dated AS (SELECT *, date_trunc('month', published_at)::DATE AS month FROM changes)
        SELECT month, count(*), count(DISTINCT series_id), count(DISTINCT (series_id, year, period)),
               (SELECT count(DISTINCT series_id) FROM dated AS earlier WHERE earlier.month <= dated.month)
        FROM dated GROUP BY month ORDER BY month"""
    )
    rows = sorted(
        jobs.approx_changed_series(spark, data_dir, warehouse=warehouse).collect()
    )
    assert warehouse.read(jobs.MONTHLY_SUMMARIES).count() == len(rows)
    for row, expected in zip(rows, exact.fetchall(), strict=True):
        assert row[:2] == expected[:2] and all(map(is_near, row[2:], expected[2:]))


def test_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    connection = connect_duckdb(data_dir)
    rows = jobs.approx_raw_profile(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 17
    for row in rows:
        *exact_stats, distinct_count = connection.sql(
            f"""SELECT count(*), count(*) - count(text), count(*) FILTER (trim(text, ' ') = ''),
                   count(*) FILTER (trim(text, ' ') NOT IN ('', text)), max(length(text)), count(DISTINCT text)
            FROM (SELECT {row.column_name} AS text FROM {row.table_name})"""
        ).fetchall()[0]
        assert list(row[2:-1]) == exact_stats and is_near(
            row.distinct_estimate, distinct_count
        )


def test_frequent_keys_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    connection = connect_duckdb(data_dir)
    rows = jobs.approx_frequent_keys(spark, data_dir).collect()
    for table in ("raw_observations", "observation_changes"):
        for column in ("series_id", "year"):
            query = f"SELECT trim({column}, ' '), count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
            counts = dict(connection.sql(query).fetchall())
            total = sum(counts.values())
            reported = {
                row.key_value: row for row in rows if row[:2] == (table, column)
            }
            assert {
                value for value, count in counts.items() if count >= 0.01 * total
            } <= set(reported)
            for value, row in reported.items():
                assert row.value_count == total and counts[value] >= 0.005 * total
                assert abs(row.count_estimate - counts[value]) <= 0.005 * total
