"""Model the probability that a newly published value is revised within a fixed horizon."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.calendar import (
    ANNUAL_AVERAGE,
    MICROS_PER_DAY,
    QUARTERS,
    micros_between,
    utc_day,
)
from quarterlake.operators.linear import dot_product
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.operators.timeline import (
    CountBefore,
    MinBefore,
    NextValue,
    PreviousValue,
    Timeline,
)
from quarterlake.plans.silver import OBSERVATION_KEY
from quarterlake.revisions.feeds import CHANGE_ORDER, is_delete

HORIZON_DAYS = 90
RELEASE_CYCLE_DAYS = 28
FEATURE_COLUMNS = [
    "is_early",
    "is_annual",
    "log_age",
    "freshness",
    "just_changed",
    "series_pace",
    "key_pace",
]
SCORE_DECIMALS = 4


def examples(changes: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Build features for each upsert, labelled by whether its key ``changed_again`` within the horizon.

    Features use only the current and earlier changes. Past activity is expressed as a rate rather than
    a count, since cumulative counts would push later examples outside the range seen in training.
    """
    published_at = F.col("published_at")
    series_timeline = Timeline.of(changes, ["series_id"], CHANGE_ORDER)
    series_timeline = series_timeline.look(
        series_changes=CountBefore(), first_seen=MinBefore(published_at)
    )
    key_timeline = Timeline.of(series_timeline.rows(), OBSERVATION_KEY, CHANGE_ORDER)
    key_timeline = key_timeline.look(
        key_changes=CountBefore(),
        previous_at=PreviousValue(published_at),
        next_at=NextValue(published_at),
    )

    def release_cycles_since(timestamp_col: str) -> Column:
        return micros_between(timestamp_col, published_at) / (
            RELEASE_CYCLE_DAYS * MICROS_PER_DAY
        )

    quarter = F.coalesce(
        F.nullif(F.array_position(F.lit(list(QUARTERS)), F.col("period")), F.lit(0)),
        F.lit(4),
    )
    elapsed_years = (
        F.year(utc_day(published_at))
        - F.col("year").cast("double")
        + (F.quarter(utc_day(published_at)) - quarter) / 4
    )
    age = F.greatest(elapsed_years, F.lit(0.0))
    features = {
        "is_early": F.col("footnote_codes").contains("P"),
        "is_annual": F.col("period") == ANNUAL_AVERAGE,
        "log_age": F.log1p(4 * age),
        "freshness": 1 / (1 + age),
        "just_changed": F.exp(-2 * release_cycles_since("previous_at")),
        "series_pace": F.log1p(
            F.col("series_changes")
            / (release_cycles_since("first_seen") + 1)
            / RELEASE_CYCLE_DAYS
        ),
        "key_pace": F.log1p(
            F.col("key_changes") / (release_cycles_since("first_seen") + 1)
        ),
    }
    changed_again = (
        micros_between(published_at, "next_at") <= horizon_days * MICROS_PER_DAY
    ).eqNullSafe(True)
    return (
        key_timeline.rows()
        .where(~is_delete())
        .select(
            "change_id",
            "published_at",
            changed_again.alias("changed_again"),
            *(
                F.coalesce(features[name].cast("double"), F.lit(0.0)).alias(name)
                for name in FEATURE_COLUMNS
            ),
        )
    )


def train_revision_model(labelled_examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``changed_again``."""
    # One all-zero example per class acts as a weak prior that keeps the fit well-defined on any training set.
    prior_rows = [(*[0.0] * len(FEATURE_COLUMNS), label) for label in (0.0, 1.0)]
    prior = create_literal_dataframe(
        labelled_examples.sparkSession,
        prior_rows,
        ", ".join(f"{name} double" for name in [*FEATURE_COLUMNS, "label"]),
    )
    training_data = labelled_examples.select(
        *FEATURE_COLUMNS, F.col("changed_again").cast("double").alias("label")
    ).unionByName(prior)
    vectors = training_data.select(
        array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features"), "label"
    )
    return LogisticRegression(family="binomial", regParam=0.01, maxIter=15).fit(vectors)


def predict(model: LogisticRegressionModel, labelled_examples: DataFrame) -> DataFrame:
    """Score each example and return ``change_id, probability, changed_again``."""
    # Round so that Spark's floating-point summation order does not affect the probabilities.
    log_odds = dot_product("features", model.coefficients.toArray().round(6)) + round(
        model.intercept, 6
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return labelled_examples.withColumn("features", F.array(*FEATURE_COLUMNS)).select(
        "change_id", probability, "changed_again"
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the prediction count, Brier score and ROC AUC.

    Probabilities are binned to four decimal places to bound the number of rows sorted for the running sum.
    """
    label = F.col("changed_again")
    bins = predictions.groupBy(
        F.round("probability", SCORE_DECIMALS).alias("score")
    ).agg(
        F.count_if(label).cast("double").alias("hits"),
        F.count_if(~label).cast("double").alias("misses"),
        F.sum((F.col("probability") - label.cast("double")) ** 2).alias(
            "squared_error"
        ),
    )
    ranked_bins = bins.withColumn(
        "outranked", F.sum("misses").over(Window.orderBy("score")) - F.col("misses") / 2
    )
    row_count = F.sum("hits") + F.sum("misses")
    return ranked_bins.agg(
        F.coalesce(row_count.cast("bigint"), F.lit(0)).alias("row_count"),
        F.try_divide(F.sum("squared_error"), row_count).alias("brier_score"),
        F.try_divide(
            F.sum(F.col("hits") * F.col("outranked")), F.sum("hits") * F.sum("misses")
        ).alias("area_under_roc"),
    )
