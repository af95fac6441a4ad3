"""Jobs that fit models to a source snapshot or to the change feed."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.analytics.grid import (
    INDEX_LEVEL,
    UNADJUSTED,
    YEAR_OVER_YEAR,
    build_snapshot_grid,
    has_codes,
)
from quarterlake.functions.calendar import utc_midnight
from quarterlake.models import forecast, panel, revision_risk, seasonal, shapes, trends
from quarterlake.plans.snapshot import Snapshot
from quarterlake.revisions.feeds import build_change_log
from quarterlake.session import run_concurrently, materialize
from quarterlake.sources.inputs import InputReader
from quarterlake.sources.warehouse import Warehouse

BACKTEST_TABLE = "audit_forecast_backtest"
CENTRES_TABLE = "gold_shape_centres"
RISK_MODEL = "gold_revision_model"
RISK_QUALITY_TABLE = "audit_revision_model"


def series_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series and report its annual slope and goodness of fit."""
    return trends.fit_linear_trends(build_snapshot_grid(Snapshot(spark, data_dir)))


def trend_cycle_split(
    spark: SparkSession, data_dir: str, *, smoothing: float = trends.QUARTERLY_SMOOTHING
) -> DataFrame:
    """Decompose each index series into a long-run trend and a business cycle with the Hodrick-Prescott filter."""
    return trends.hodrick_prescott_filter(
        build_snapshot_grid(Snapshot(spark, data_dir), **INDEX_LEVEL), smoothing
    )


def model_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust every unadjusted series with a fitted model that allows for outliers and drift."""
    snapshot = Snapshot(spark, data_dir)
    unadjusted = snapshot.series_codes().where(has_codes(**UNADJUSTED))
    level_flags = unadjusted.select(
        "series_id", has_codes(**INDEX_LEVEL).alias("is_level")
    )
    return seasonal.seasonally_adjust(
        build_snapshot_grid(snapshot).join(level_flags, "series_id")
    )


def panel_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate year fixed effects across all growth series, controlling for series entering and leaving the panel."""
    return panel.fit_year_effects(
        build_snapshot_grid(Snapshot(spark, data_dir), **YEAR_OVER_YEAR)
    )


def series_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2024,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast a year's quarters for each active series and write backtest metrics against a naive baseline."""
    snapshot = Snapshot(spark, data_dir)
    forecasts = forecast.forecast_year(
        build_snapshot_grid(snapshot), snapshot.series_codes(), year
    )
    (warehouse or Warehouse.scratch(spark)).replace(
        BACKTEST_TABLE, forecast.backtest_errors(forecasts)
    )
    return forecasts


def series_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 8,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Cluster series by their shape over the last decade and write the cluster centres for review."""
    assignments = shapes.assign_clusters(
        shapes.profiles(build_snapshot_grid(Snapshot(spark, data_dir))), clusters
    )
    centres = (warehouse or Warehouse.scratch(spark)).replace(
        CENTRES_TABLE, shapes.compute_cluster_centres(assignments)
    )
    return shapes.distances_to_centres(assignments, centres)


def common_factors(
    spark: SparkSession, data_dir: str, *, components: int = 3
) -> DataFrame:
    """Compute the common time factors that explain the most variance across series."""
    return shapes.compute_common_factors(
        shapes.profiles(build_snapshot_grid(Snapshot(spark, data_dir))),
        components=components,
    )


def approx_comoving_series(
    spark: SparkSession,
    data_dir: str,
    *,
    peers: int = 5,
    reach: float = shapes.PEER_REACH,
) -> DataFrame:
    """Find each series' approximate nearest neighbours by co-movement over a decade, as proxies or cross-checks."""
    return shapes.find_comoving_series(
        shapes.profiles(build_snapshot_grid(Snapshot(spark, data_dir))), peers, reach
    )


def revision_likelihood(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: str = "2026-01-01",
    score_from: str = "2026-04-01",
    score_until: str = "2026-06-01",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict which newly published values will be revised within 90 days, so reports can flag them as provisional.

    Dates are UTC, and ``train_until`` and ``score_until`` are exclusive. Leave 90 days between training and
    scoring to avoid label leakage. Saves the model and its evaluation metrics on the scored rows.
    """

    def published_before(day: str) -> Column:
        return F.col("published_at") < utc_midnight(date.fromisoformat(day))

    examples = materialize(
        revision_risk.examples(
            build_change_log(InputReader(spark, data_dir)["observation_changes"])
        )
    )
    model = revision_risk.train_revision_model(
        examples.where(published_before(train_until))
    )
    predictions = revision_risk.predict(
        model,
        examples.where(~published_before(score_from) & published_before(score_until)),
    )

    warehouse = warehouse or Warehouse.scratch(spark)
    model_versions = warehouse.editions(RISK_MODEL)
    version = model_versions.new_name()
    write_metrics = partial(
        warehouse.replace, RISK_QUALITY_TABLE, revision_risk.quality(predictions)
    )
    run_concurrently(
        spark, [partial(model.save, model_versions.path(version)), write_metrics]
    )
    model_versions.publish(edition=version, features=revision_risk.FEATURE_COLUMNS)
    return predictions
