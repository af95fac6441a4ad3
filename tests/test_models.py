"""Test the models against brute-force reference implementations, known components and held-out data."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from quarterlake.models import jobs, panel, shapes
from quarterlake.operators.neighbours import find_nearest_neighbours
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.plans.duckdb_sql import CLEANED
from quarterlake.sources.editions import VersionedFolder
from tests.deliveries import at, listed_series, make_quarterly_rows, write_input_tables
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows


def run_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(f"WITH {CLEANED} {sql}").df()


def readings(data_dir, condition="true"):
    return run_query(
        data_dir,
        f"FROM readings LEFT JOIN codes USING (series_id) WHERE {condition} ORDER BY quarter",
    )


def read_input_rows(data_dir, table):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def profiles(data_dir):
    means = (
        readings(data_dir, "year BETWEEN 2015 AND 2024")
        .groupby(["series_id", "year"])
        .value.mean()
        .unstack()
    )
    means = means[means.notna().all(axis=1) & (means.std(axis=1, ddof=0) >= 1e-6)]
    return means.sub(means.mean(axis=1), axis=0).div(means.std(axis=1, ddof=0), axis=0)


def test_hodrick_prescott_trend_matches_dense_solution(spark, data_dir):
    readings_pdf = readings(data_dir, "duration_code = '3'")
    expected = []
    for _, segment in readings_pdf.groupby(
        [
            "series_id",
            readings_pdf.quarter - readings_pdf.groupby("series_id").cumcount(),
        ]
    ):
        if len(segment) >= 8:
            second_diff = np.diff(np.eye(len(segment)), 2, axis=0)
            trend = np.linalg.solve(
                np.eye(len(segment)) + 1600 * second_diff.T @ second_diff, segment.value
            )
            expected += zip(
                segment.series_id,
                segment.year,
                segment.period,
                trend,
                segment.value - trend,
            )
    assert expected
    assert_same_rows(
        collect_sorted_rows(jobs.trend_cycle_split(spark, data_dir)), expected
    )


def reference_year_effects(readings_pdf):
    (series_idx, _), (year_idx, years) = pd.factorize(
        readings_pdf.series_id
    ), pd.factorize(readings_pdf.year)
    values = readings_pdf.value.to_numpy()
    counts = np.bincount(year_idx)
    year_effects = np.zeros(len(years))
    for _ in range(3000):
        series_effects = np.bincount(
            series_idx, values - year_effects[year_idx]
        ) / np.bincount(series_idx)
        year_effects = (
            np.bincount(year_idx, values - series_effects[series_idx]) / counts
        )
    return list(
        zip(
            years,
            counts,
            np.bincount(year_idx, values) / counts,
            year_effects - year_effects.mean(),
        )
    )


def test_year_effects_match_iterative_demeaning(spark, data_dir):
    expected = reference_year_effects(readings(data_dir, "duration_code = '1'"))
    assert_same_rows(
        collect_sorted_rows(jobs.panel_year_effects(spark, data_dir)), expected
    )


@pytest.mark.parametrize("more_years", [0, 200])
def test_year_effects_handle_disconnected_panel(spark, more_years):
    rows = [
        ("a", 1, 1.0, 2.0),
        ("a", 2, 5.0, None),
        ("b", 2, 0.0, 1.0),
        ("b", 3, 7.0, 7.0),
    ]
    rows += [("c", 8, 100.0, None), ("c", 9, 90.0, 95.0), ("d", 20, 3.0, 4.0)]
    rows += [
        (name, 100 + year, float(year % 7), float(ord(name)))
        for name in "ef"
        for year in range(more_years)
    ]
    readings_pdf = (
        pd.DataFrame(rows, columns=["series_id", "year", "Q01", "Q02"])
        .melt(["series_id", "year"])
        .dropna()
    )
    schema = (
        "series_id string, year int, Q01 double, Q02 double, Q03 double, Q04 double"
    )
    pivoted_df = create_literal_dataframe(
        spark, [(*row, None, None) for row in rows], schema
    )
    assert_same_rows(
        collect_sorted_rows(panel.fit_year_effects(pivoted_df)),
        reference_year_effects(readings_pdf),
    )


def test_common_factors_match_leading_singular_vectors(spark, data_dir):
    matrix = profiles(data_dir)
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(), full_matrices=False
    )
    expected = [
        (
            i + 1,
            year,
            loading * np.sign(component[np.abs(component).argmax()]),
            singular_values[i] ** 2 / (singular_values**2).sum(),
        )
        for i, component in enumerate(components[:3])
        for year, loading in zip(matrix.columns, component)
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.common_factors(spark, data_dir)), expected
    )


def test_clustering_converges_with_low_inertia_and_persists_centroids(
    spark, data_dir, warehouse
):
    matrix = profiles(data_dir)
    result_pdf = (
        jobs.series_shape_clusters(spark, data_dir, warehouse=warehouse)
        .toPandas()
        .set_index("series_id")
    )
    assert sorted(result_pdf.index) == sorted(matrix.index) and set(
        result_pdf.cluster_id
    ) <= set(range(8))

    result_pdf, centroids = (
        result_pdf.loc[matrix.index],
        matrix.groupby(result_pdf.cluster_id).mean(),
    )
    assert np.allclose(
        [
            row.centre
            for row in warehouse.read(jobs.CENTRES_TABLE).sort("cluster_id").collect()
        ],
        centroids,
    )
    assert np.allclose(
        result_pdf.squared_distance,
        np.square(matrix - centroids.loc[result_pdf.cluster_id].values).sum(axis=1),
    )
    min_distances = (
        np.square(matrix.values[:, None] - centroids.values).sum(axis=2).min(axis=1)
    )
    assert (result_pdf.squared_distance <= min_distances + 1e-9).mean() >= 0.95
    assert (
        result_pdf.squared_distance.sum()
        <= 0.6 * np.square(matrix - matrix.mean()).values.sum()
    )


def test_comoving_series_have_exact_correlations_and_high_recall(spark, data_dir):
    matrix = profiles(data_dir)
    correlations = matrix @ matrix.T / 10
    fifth_highest = pd.Series(
        np.sort(correlations.values, axis=1)[:, -6], correlations.index
    )
    result_pdf = (
        jobs.approx_comoving_series(spark, data_dir)
        .toPandas()
        .sort_values(["series_id", "place"])
    )

    assert list(result_pdf.place) == [1, 2, 3, 4, 5] * len(matrix)
    assert (
        not result_pdf.duplicated(["series_id", "peer_id"]).any()
        and (result_pdf.series_id != result_pdf.peer_id).all()
    )
    assert result_pdf.groupby("series_id").correlation.is_monotonic_decreasing.all()
    assert np.allclose(
        result_pdf.correlation,
        [
            correlations.at[pair]
            for pair in zip(result_pdf.series_id, result_pdf.peer_id)
        ],
        0,
        1e-7,
    )
    assert (
        result_pdf.correlation.values
        >= fifth_highest[result_pdf.series_id].values - 1e-6
    ).mean() >= 0.9


def test_reduced_search_radius_maintains_recall_with_many_small_cells(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 9))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points_df = create_literal_dataframe(
        spark,
        [(str(i), v.tolist()) for i, v in enumerate(vectors)],
        "id string, vector array<double>",
    )
    result_pdf = find_nearest_neighbours(
        points_df, width=9, k=5, reach=shapes.PEER_REACH, cell_size=16
    ).toPandas()
    fifth_nearest = np.sort(2 - 2 * vectors @ vectors.T, axis=1)[:, 5]
    assert len(result_pdf) == 5 * len(vectors)
    assert (
        result_pdf.squared_distance <= fifth_nearest[result_pdf.id.astype(int)] + 1e-9
    ).mean() >= 0.95


def test_forecasts_cover_exactly_the_active_series(spark, data_dir):
    expected = run_query(
        data_dir,
        """SELECT series_id, period, max(value) FILTER (year = 2024), max(value) FILTER (year = 2023) FROM readings
        WHERE series_id IN (
            SELECT series_id FROM readings WHERE year BETWEEN 2021 AND 2023 GROUP BY 1 HAVING count(*) = 12)
        GROUP BY ALL""",
    )
    result_df = jobs.series_forecast(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(result_df.drop("forecast")),
        expected.replace({np.nan: None}).itertuples(index=False),
    )
    assert np.isfinite(result_df.toPandas().forecast).all()


def test_forecasts_beat_naive_baseline_without_data_leakage(
    spark, sample_dir, warehouse, tmp_path
):
    result_df = jobs.series_forecast(spark, sample_dir, warehouse=warehouse)
    labelled_pdf = result_df.toPandas().dropna()
    errors = {
        method: (labelled_pdf[method] - labelled_pdf.actual).abs().median()
        for method in ("forecast", "baseline")
    }
    assert len(labelled_pdf) > 1000 and errors["forecast"] < 0.8 * errors["baseline"]
    reported_errors = {
        row.method: row.median_absolute_error
        for row in warehouse.read(jobs.BACKTEST_TABLE).collect()
    }
    assert reported_errors == pytest.approx(errors, rel=0.02)

    history_rows = [
        row
        for row in read_input_rows(sample_dir, "raw_observations")
        if (row[1] or "").strip() < "2024"
    ]
    history_dir = write_input_tables(
        tmp_path,
        raw_observations=history_rows,
        raw_series=read_input_rows(sample_dir, "raw_series"),
    )
    assert collect_sorted_rows(
        jobs.series_forecast(spark, history_dir).drop("actual")
    ) == collect_sorted_rows(result_df.drop("actual"))


def test_revision_labels_are_derived_from_next_change(spark, data_dir):
    expected = run_query(
        data_dir,
        """SELECT change_id, coalesce(lead(published_at) OVER by_key <= published_at + INTERVAL 2160 HOUR, false)
        FROM changes WINDOW by_key AS (PARTITION BY series_id, year, period ORDER BY published_at, change_id)
        QUALIFY op <> 'D' AND published_at >= '2026-04-01' AND published_at < '2026-06-01'""",
    )
    result_df = jobs.revision_likelihood(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(result_df.drop("probability")),
        expected.itertuples(index=False),
    )
    assert result_df.toPandas().probability.between(0, 1).all()


def test_revision_model_has_high_auc_without_data_leakage(
    spark, sample_dir, warehouse, tmp_path
):
    result_df = jobs.revision_likelihood(spark, sample_dir, warehouse=warehouse)
    scored_pdf = result_df.toPandas()
    positive_scores, negative_scores = (
        scored_pdf.probability[scored_pdf.changed_again == label].values
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.8
    assert warehouse.read(
        jobs.RISK_QUALITY_TABLE
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)
    assert (
        LogisticRegressionModel.load(
            VersionedFolder(warehouse.folder(jobs.RISK_MODEL)).current_path()
        ).numFeatures
        > 0
    )

    history_rows = [
        row
        for row in read_input_rows(sample_dir, "observation_changes")
        if row[7] < at("2026-06-01")
    ]
    history_result_df = jobs.revision_likelihood(
        spark, write_input_tables(tmp_path, observation_changes=history_rows)
    )
    assert_same_rows(
        collect_sorted_rows(history_result_df.drop("changed_again")),
        collect_sorted_rows(result_df.drop("changed_again")),
    )


def test_seasonal_adjustment_preserves_all_unadjusted_readings(spark, data_dir):
    expected = readings(data_dir, "seasonal_code = 'U'")[
        ["series_id", "year", "period", "value"]
    ]
    result_df = jobs.model_seasonal_adjustment(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(result_df.select(*expected.columns)),
        expected.itertuples(index=False),
    )
    fitted_pdf = result_df.where("model != 'too_short'").toPandas()
    assert len(fitted_pdf) > 0.8 * len(expected) and np.isfinite(fitted_pdf.trend).all()
    assert np.allclose(
        fitted_pdf.adjusted_value + fitted_pdf.seasonal_effect, fitted_pdf.value
    )
    assert fitted_pdf.is_outlier.mean() < 0.05


def test_seasonal_adjustment_recovers_time_varying_seasonality_with_outliers_and_gaps(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    time = np.arange(120)
    seasonal = np.tile([3.0, -1.0, -4.0, 2.0], 30) * (0.2 + time / 60)
    additive = 5 * np.sin(time / 15) + seasonal + rng.normal(0, 0.3, 120)
    series = {
        "additive": additive.copy(),
        "multiplicative": 100 * np.exp(time / 50 + additive / 100),
    }
    observations = make_quarterly_rows("too_short", 1990, range(9))
    for name, values in series.items():
        values[[30, 119]] *= 10
        observations += make_quarterly_rows(
            name,
            1990,
            [None if 60 <= t < 63 else value for t, value in enumerate(values)],
        )
    series_rows = [
        listed_series(name, "2" if name == "additive" else "3", "U")
        for name in [*series, "too_short"]
    ]
    data_dir = write_input_tables(
        tmp_path, raw_observations=observations, raw_series=series_rows
    )

    result_pdf = jobs.model_seasonal_adjustment(spark, data_dir).toPandas()
    result_pdf["time"] = (
        (result_pdf.year - 1990) * 4 + result_pdf.period.str[2].astype(int) - 1
    )
    assert (result_pdf.model == result_pdf.series_id).all() and result_pdf[
        result_pdf.model == "too_short"
    ].adjusted_value.isna().all()
    for name in series:
        series_pdf = result_pdf[result_pdf.series_id == name]
        effect = (
            series_pdf.seasonal_effect
            if name == "additive"
            else 100 * np.log(series_pdf.value / series_pdf.adjusted_value)
        )
        assert np.abs(effect - seasonal[series_pdf.time]).mean() < 0.2
        assert sorted(series_pdf.time[series_pdf.is_outlier.astype(bool)]) == [30, 119]
